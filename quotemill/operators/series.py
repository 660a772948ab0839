"""Fund returns packed into arrays, and exact pairwise comparisons within groups of funds.

A group is hashed into blocks of bounded size, and each pair of blocks forms one tile of work. No
task loads a whole group, and pairs exist only as entries of a matrix product within their tile.
The series are read several times, so callers should materialize them first.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotemill.functions.decimals import TICKS_PER_UNIT, to_double_ticks
from quotemill.kernels.correlation import compute_pair_metrics, spanning_links
from quotemill.operators.components import connected_components
from quotemill.operators.skew import Salting
from quotemill.operators.staging import RETURN_COLUMN
from quotemill.session import get_shuffle_parallelism
from quotemill.sources.scratch import materialize

BLOCK_SIZE = 1_000

_SERIES = ("group", "symbol", "days", "ticks")


def pack_series(returns: DataFrame) -> DataFrame:
    """Pack returns into one row per symbol: sorted epoch `days` and matching returns as `ticks`."""
    day = F.unix_date("price_date")
    ticks = to_double_ticks(F.col(RETURN_COLUMN))
    point = F.struct(day.alias("day"), ticks.alias("ticks"))
    points = returns.groupBy("symbol").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return points.selectExpr("symbol", "points.day AS days", "points.ticks AS ticks")


def is_non_constant() -> Column:
    """Return whether a packed series has more than one distinct value."""
    return F.array_max("ticks") > F.array_min("ticks")


def compare_within_groups(
    series: DataFrame, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute correlation and tracking error for pairs in a `group` sharing `min_days` or more."""
    pairs = _build_tiles(
        _assign_blocks(series, block_size), _candidate_blocks()
    ).applyInArrow(
        lambda tile: compute_pair_metrics(tile, min_days),
        "group string, symbol_a string, symbol_b string, shared_days bigint, correlation double,"
        " tracking_error double",
    )
    return pairs.withColumn("tracking_error", F.col("tracking_error") / TICKS_PER_UNIT)


def find_connected_components(
    series: DataFrame, min_days: int, threshold: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Map each non-root `node` to `parent`, the lowest symbol in its high-correlation component.

    The result is exact, but skips comparisons between funds already known to be connected.
    Identical series are deduplicated, and the rest are first compared with their group's first
    block. Each large component found becomes a `team`, whose members are then compared only with
    non-members. Each tile emits only a spanning forest.
    """

    def compute_edges(tiles: GroupedData) -> DataFrame:
        return tiles.applyInArrow(
            lambda tile: spanning_links(tile, min_days, threshold),
            "node string, parent string",
        )

    series = _with_canonical_symbol(
        series.filter(is_non_constant() & (F.size("days") >= min_days))
    )
    duplicates = series.filter(F.expr("symbol != twin") & F.lit(threshold < 1)).select(
        "symbol", "twin"
    )
    blocked = materialize(
        _assign_blocks(series.filter("symbol = twin").drop("twin"), block_size)
    )
    first_pass_blocks = F.when(F.col("own") == 0, _candidate_blocks()).otherwise(
        F.array(F.lit(0))
    )
    edges = connected_components(
        compute_edges(_build_tiles(blocked, first_pass_blocks)).union(duplicates)
    )

    remaining = blocked.filter("own > 0").select(*_SERIES)
    if remaining.isEmpty():
        return edges
    large_components = (
        edges.groupBy("parent").count().filter(F.col("count") >= block_size)
    )
    members = Salting.measure(edges, ["parent"], ["node"]).join(edges, large_components)
    labelled = remaining.join(
        members.selectExpr("node AS symbol", "parent AS team"), "symbol", "left"
    )
    tiles = _build_tiles(
        _assign_blocks(materialize(labelled), block_size), _candidate_blocks()
    )
    return connected_components(edges.union(compute_edges(tiles)))


def group_by_tile(rows: DataFrame, *tile_cols: str) -> GroupedData:
    """Group rows by tile without partition coalescing, as tiles are CPU-heavy for their size."""
    return rows.repartition(
        get_shuffle_parallelism(rows.sparkSession), *tile_cols
    ).groupBy(*tile_cols)


def _with_canonical_symbol(series: DataFrame) -> DataFrame:
    """Add `twin`, the lowest symbol in the group with an identical series."""
    digest = F.sha2(F.to_json(F.struct("group", "days", "ticks")), 256)
    hashed = series.withColumn("digest", digest)
    canonical_symbols = hashed.groupBy("digest").agg(F.min("symbol").alias("twin"))
    joined = Salting.measure(hashed, ["digest"], ["symbol"]).join(
        hashed, canonical_symbols
    )
    return materialize(joined.drop("digest"))


def _assign_blocks(series: DataFrame, block_size: int) -> DataFrame:
    """Add each fund's block ID (`own`) and its group's count of `blocks`; drop singleton groups.

    If a `team` column is present, each such component occupies blocks [`team_from`, `team_to`).
    """
    component = (
        F.col("team") if "team" in series.columns else F.lit(None).cast("string")
    )
    series = series.withColumn("team", F.array_compact(F.array(component)))
    group_window = Window.partitionBy("group")
    num_blocks = F.ceil(F.col("count") / block_size)
    sizes = series.groupBy("group", "team").count()
    sizes = sizes.withColumns(
        {
            "funds": F.sum("count").over(group_window),
            "blocks": F.sum(num_blocks).over(group_window),
            "team_to": F.sum(num_blocks).over(group_window.orderBy("team")),
        }
    ).withColumn("team_from", F.col("team_to") - num_blocks)
    return (
        Salting.measure(series, ["group", "team"], ["symbol"])
        .join(series, sizes.filter("funds > 1"))
        .withColumn(
            "own", F.col("team_from") + F.pmod(F.xxhash64("symbol"), num_blocks)
        )
    )


def _candidate_blocks() -> Column:
    """Return the blocks to compare a fund with: all in its group, except its own component's."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    component_blocks = F.sequence("team_from", F.col("team_to") - 1)
    return F.when(F.size("team") == 0, all_blocks).otherwise(
        F.array_except(all_blocks, component_blocks)
    )


def _build_tiles(blocked: DataFrame, candidate_blocks: Column) -> GroupedData:
    own_block = F.col("own")
    other_block = F.col("other")
    replicated = blocked.withColumn("other", F.explode(candidate_blocks)).select(
        *_SERIES,
        F.least(own_block, other_block).alias("left_block"),
        F.greatest(own_block, other_block).alias("right_block"),
        (own_block <= other_block).alias("is_left"),
        (own_block >= other_block).alias("is_right"),
    )
    return group_by_tile(replicated, "group", "left_block", "right_block")
