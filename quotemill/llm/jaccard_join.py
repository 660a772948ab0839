"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Based on Wang et al., "Local similarity search for unstructured text" (2016). Shingles are ordered
by document frequency. Two similar sets must share a prefix signature: either a single rare shingle
or a combination of frequent ones. Candidate pairs are then verified against the actual words.

The result is the connected components of the similarity graph. Texts already known to be in the
same component are never compared, so a large cluster of near-duplicates costs about one comparison
per text, with no loss of connectivity.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.bloom import bloom_prefilter
from quotemill.llm.columns import AliasedDocuments, with_non_inlined_columns, has_word
from quotemill.llm.distinct import (
    distinct_texts,
    join_results_by_text_key,
    with_text_key,
)
from quotemill.llm.kernels.shingles import (
    SimilarityConfig,
    meets_jaccard_threshold,
    hash_shingles,
    compute_signatures,
)
from quotemill.llm.kernels.words import iter_text_batches
from quotemill.llm.workspace import Materializer, keep, workspace
from quotemill.operators.components import connected_components
from quotemill.operators.skew import Salting

_LEADER_GROWTH_FACTOR = 16
_SETS_PER_BATCH = 200
_SIZE_FILTER = "size <= leader_max_partner AND leader_size <= max_partner"


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the row's connected component.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one
    shingle yields a single shingle of all its words. Null texts and texts without words have no
    shingles and match nothing. Rows with a null `doc_id` are clustered, but `component_id` is null
    only if every `doc_id` in the component is null. Duplicate rows get the same values. Shingles
    are counted by their 64-bit hashes.
    """
    aliased_docs = AliasedDocuments(docs)
    keyed_df = with_text_key(aliased_docs.rows)
    clustered_df = join_results_by_text_key(
        keyed_df, _cluster_distinct_texts(keyed_df, config)
    ).withColumns(
        {
            "n_shingles": F.coalesce("size", F.lit(0)).cast("long"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )
    return aliased_docs.restore(clustered_df, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, with the smallest `doc_id`, and all rows without words."""
    aliased_docs = AliasedDocuments(docs)
    keyed_df = with_text_key(aliased_docs.rows)
    canonical_df = (
        _cluster_distinct_texts(keyed_df, config)
        .filter("is_first")
        .withColumnRenamed("first_id", "doc_id")
    )
    # A composite key of text and id lets the join and the deduplication share one shuffle.
    composite_key = F.struct("text_key", "doc_id").alias("identity")
    matched_df = keyed_df.select("*", composite_key).join(
        canonical_df.select(composite_key), "identity", "left_semi"
    )
    blank_df = keyed_df.filter(~has_word(F.col("text")))
    return aliased_docs.restore(matched_df.dropDuplicates(["identity"])).union(
        aliased_docs.restore(blank_df)
    )


def _cluster_distinct_texts(keyed_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `size`, `first_id`, `component_id` and `is_first` for each distinct non-blank text.

    `is_first` marks the canonical text of each component.
    """
    with workspace(keyed_df.sparkSession) as materialize:
        texts = materialize(distinct_texts(keyed_df.filter(has_word(F.col("text")))))
        prefilter_results = materialize(_prefilter_texts(texts, config))
        candidate_nodes = prefilter_results.filter("may_link").select("node")
        candidates = materialize(
            bloom_prefilter(texts, candidate_nodes, "node").join(
                candidate_nodes, "node"
            )["node", "text"]
        )
        postings = materialize(
            _build_postings(
                materialize(_build_shingle_sets(candidates, config)),
                config,
                materialize,
            )
        )
        components = _find_components(postings, candidates, config, materialize)

        members = materialize(
            texts.select("node", "text_key", "first_id")
            .join(prefilter_results, "node")
            .join(components, "node", "left")
            .withColumn("root", F.coalesce("parent", "node"))
        )
        sort_key = F.struct(F.isnull("first_id"), "first_id", "text_key")
        canonical_df = materialize(
            members.groupBy("root").agg(F.min(sort_key).alias("first"))
        )
        return keep(
            Salting.measure(members, ["root"], ["node"])
            .join(members, canonical_df)
            .selectExpr(
                "text_key",
                "size",
                "first_id",
                "first.first_id AS component_id",
                "text_key = first.text_key AS is_first",
            )
        )


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hash_shingles_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_shingles(chunk, config.words) for chunk in iter_text_batches(batch)]
        )

    shingle_sets = with_non_inlined_columns(texts, tokens=hash_shingles_udf("text"))
    return shingle_sets.select("node", F.size("tokens").alias("size"), "tokens")


def _prefilter_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's shingle count (`size`) and whether it could have a match (`may_link`).

    A text is ruled out if more of its shingles are unique to it than the threshold allows. For
    most texts, counting the shingles in a slightly larger fraction of the hash range is enough to
    prove this. The remaining texts go to the next stage with their full shingle sets.
    """
    sample_fraction = min(1.4 * (100 - config.percent) / 100 + 0.01, 0.75)
    hash_cutoff = int(sample_fraction * 2**64) - 2**63
    # A unique sentinel token above the cutoff ensures that every node appears in the result.
    sentinel = 2**63 - 1 - F.col("node")
    return (
        _build_shingle_sets(texts, config)
        .select(
            "node",
            "size",
            F.explode(F.concat("tokens", F.array(sentinel))).alias("token"),
        )
        .filter((F.col("token") <= hash_cutoff) | (F.col("token") == sentinel))
        .groupBy("token")
        .agg(
            F.count("*").alias("texts"),
            F.max("node").alias("node"),
            F.max("size").alias("size"),
        )
        .filter("texts = 1")
        .groupBy("node", "size")
        .agg(
            F.expr(
                f"100 * (size - count(*) + 1) >= {config.percent}L * size AS may_link"
            )
        )
    )


def _build_postings(
    shingle_sets: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Build an inverted index with one row per `signature` and `node`.

    Each row holds the node's `size` and two bounds. A match that shares no earlier signature is
    missing `lacking` of the node's tokens, so its own size can be at most `max_partner`.
    """
    tokens = shingle_sets.select("node", "size", F.explode("tokens").alias("token"))
    shared_tokens = materialize(tokens.groupBy("token").count().filter("count > 1"))
    sorted_tokens = (
        Salting.measure(tokens, ["token"], ["node"])
        .join(tokens, shared_tokens)
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ordered"))
        .select("node", "size", "ordered.token", "ordered.count")
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_PER_BATCH):
                chunk = batch.slice(start, _SETS_PER_BATCH)
                signatures = [
                    compute_signatures(row["size"], row["token"], row["count"], config)
                    for row in chunk.to_pylist()
                ]
                column = pa.array(signatures, pa.map_(pa.int64(), pa.int32()))
                yield chunk.select(["node", "size"]).append_column("found", column)

    max_partner_expr = (
        f"{100 + config.percent}L * (size - lacking) div {config.percent} - size"
    )
    return (
        sorted_tokens.mapInArrow(
            generate_signatures, "node long, size int, found map<long,int>"
        )
        .select("node", "size", F.explode("found").alias("signature", "lacking"))
        .withColumn("max_partner", F.expr(max_partner_expr))
    )


def _find_components(
    postings: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Map each matched `node` to its `parent`, the smallest node in its connected component.

    The first pass compares every text with one likely match, which resolves most components. For
    each signature bucket that still spans several components, leaders are sampled from outside the
    largest one, compared with members of the other components, and removed from the bucket. The
    sample grows each iteration until no unresolved bucket remains.
    """
    salting = Salting.measure(postings, ["signature"], ["node"])
    edges = _verify_candidate_pairs(
        _hub_candidate_pairs(postings, salting, materialize), texts, config, materialize
    )
    components = connected_components(edges)
    num_leaders = _LEADER_GROWTH_FACTOR
    while True:
        labelled_postings = postings.join(components, "node", "left")
        labelled_postings = materialize(
            labelled_postings.withColumn("parent", F.coalesce("parent", "node"))
        )
        buckets = materialize(_find_unresolved_buckets(labelled_postings))
        max_unresolved = buckets.agg(F.max("outsiders")).first()[0]
        if max_unresolved is None:
            return components

        uniform_hash = "pmod(xxhash64(node), 1000000007) / 1000000007"
        is_leader = F.expr(
            f"parent != largest AND {uniform_hash} * outsiders < {num_leaders}"
        )
        members = bloom_prefilter(labelled_postings, buckets, "signature")
        members = salting.join(members, buckets, only_if="max_partner >= smallest")
        members = materialize(members.withColumn("leads", is_leader))
        edges = _verify_candidate_pairs(
            _leader_candidate_pairs(members, salting), texts, config, materialize
        )
        if not edges.isEmpty():
            components = connected_components(components.unionByName(edges))
        if max_unresolved <= num_leaders:
            return components
        postings = members.filter("NOT leads").select(*postings.columns)
        num_leaders *= _LEADER_GROWTH_FACTOR


def _hub_candidate_pairs(
    postings: DataFrame, salting: Salting, materialize: Materializer
) -> DataFrame:
    """Pair each `node` with one `leader` that shares a signature with it.

    The leader is the candidate with the fewest tokens rarer than that signature (`lacking`).
    """
    hub = F.expr("struct(lacking, size, node, max_partner)")
    hubs = (
        postings.filter("size <= max_partner")
        .groupBy("signature")
        .agg(F.min(hub).alias("hub"))
    )
    hubs = hubs.selectExpr(
        "*", "hub.size AS leader_size", "hub.max_partner AS leader_max_partner"
    )
    return (
        salting.join(
            postings, materialize(hubs), only_if=f"node != hub.node AND {_SIZE_FILTER}"
        )
        .groupBy("node")
        .agg(F.min("hub").node.alias("leader"))
    )


def _find_unresolved_buckets(labelled_postings: DataFrame) -> DataFrame:
    """Return the signature buckets that still span multiple components.

    Each row holds the `largest` component, the number of nodes outside it (`outsiders`) and the
    `smallest` eligible set size.
    """
    eligible_size = F.when(F.col("size") <= F.col("max_partner"), F.col("size"))
    return (
        labelled_postings.groupBy("signature", "parent")
        .agg(F.count("*").alias("members"), F.min(eligible_size).alias("size"))
        .groupBy("signature")
        .agg(
            F.expr("max_by(parent, members) AS largest"),
            F.expr("sum(members) - max(members) AS outsiders"),
            F.expr("min(size) AS smallest"),
        )
        .filter("outsiders > 0 AND smallest IS NOT NULL")
    )


def _leader_candidate_pairs(members: DataFrame, salting: Salting) -> DataFrame:
    leaders = members.filter("leads").selectExpr(
        "signature",
        "node AS leader",
        "parent AS leader_parent",
        "size AS leader_size",
        "max_partner AS leader_max_partner",
    )
    join_condition = (
        f"parent != leader_parent AND (NOT leads OR node < leader) AND {_SIZE_FILTER}"
    )
    return (
        salting.join(members, leaders, only_if=join_condition)
        .select("node", "leader")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return pairs that meet the threshold as edges from the higher `node` to the lower `parent`."""

    @F.arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        text_pairs = zip(left, right, strict=True)
        return pa.array(
            [
                meets_jaccard_threshold(a.as_py(), b.as_py(), config)
                for a, b in text_pairs
            ],
            pa.bool_(),
        )

    pairs = materialize(pairs)
    candidate_nodes = pairs.select(F.explode(F.array("node", "leader")).alias("node"))
    node_texts = bloom_prefilter(texts, candidate_nodes, "node").selectExpr(
        "node", "binary(text) AS ours"
    )
    leader_texts = node_texts.toDF("leader", "theirs")
    return materialize(
        Salting.measure(pairs, ["leader"], ["node"])
        .join(pairs.join(node_texts, "node"), leader_texts)
        .filter(is_similar_udf("ours", "theirs"))
        .selectExpr("greatest(node, leader) AS node", "least(node, leader) AS parent")
    )
