"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import Salting
from quotemill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its connected component, returned as `parent`.

    Input edges must point from `node` to a smaller `parent`. Convergence takes a logarithmic number
    of iterations, even for long chains. Each uses only aggregations and salted joins, so no single
    task holds a large component. The minimum node of a component has no output row.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        parent_salting = Salting.measure(edges, ["parent"], ["node"])
        node_salting = Salting.measure(edges, ["node"], ["parent"])
        edges = materialize(
            _small_star(_large_star(edges, parent_salting), node_salting)
        )
    return edges


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, parent_salting: Salting) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return parent_salting.join(edges, grandparents, "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, node_salting: Salting) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    return (
        node_salting.join(edges, _min_parent_per_node(edges))
        .selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    node_status = endpoints.groupBy("member").agg(
        F.expr("max(is_child) AND count(*) > 1 AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()
