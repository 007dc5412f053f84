"""Near-duplicate detection using MinHash and an LSH forest, with every edge verified on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with its longest-common-prefix neighbours in the forest. This takes only a
   few comparisons per node and connects almost all members of each near-duplicate cluster.
3. Forest regions that still contain multiple connected components are searched exhaustively.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.forest import (
    find_closest_neighbours,
    build_lsh_forest,
    compute_num_trees,
)
from barhouse.llm.lookups import (
    checksum,
    filter_kept_rows,
    skew_safe_left_join,
    row_key,
)
from barhouse.llm.region_search import find_region_edges
from barhouse.llm.shingles import (
    SimilarityConfig,
    hash_shingle_sets,
    build_shingle_sets,
    compute_minhash_signatures,
)
from barhouse.llm.texts import extract_text_features
from barhouse.operators.components import connected_components
from barhouse.operators.joins import broadcast_if_small
from barhouse.storage.scratch import materialise


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`) to a near-duplicate cluster.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`
    (whether the row has that id). Words are split on ASCII whitespace, and only A to Z are lowercased.

    Texts are never truncated. A text shorter than the shingle size yields a single shingle. Null or
    blank text has no shingles and matches nothing. Duplicate rows are all returned with the same
    result. A row with a null id is matched normally, but is kept only if every id in its component
    is null. Empty input returns an empty result.
    """
    num_trees = compute_num_trees(config.threshold, config.miss_rate)
    signatures = materialise(_compute_signatures(docs, config, num_trees))
    by_digest = signatures.filter(F.col("size") > 0).groupBy("digest", "size")
    distinct_sets = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
    )
    nodes = materialise(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    forest = materialise(build_lsh_forest(nodes, num_trees, config.leaf_size))
    candidates = materialise(
        nodes.drop("signature").join(forest.select("node").distinct(), "node")
    )
    shingle_sets = materialise(_build_shingle_sets(docs, candidates, config))
    edges = materialise(
        _verify_candidate_pairs(
            find_closest_neighbours(forest, config.neighbours), shingle_sets, config
        )
    )
    components = _assign_components(candidates, edges)
    region_edges = materialise(
        find_region_edges(
            forest.select("region", "node").join(components, "node"),
            shingle_sets,
            config,
        )
    )
    if not region_edges.isEmpty():
        components = _assign_components(candidates, edges.unionByName(region_edges))

    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    near_matches = skew_safe_left_join(components, min_ids, "component", "node").select(
        "digest", "least_id"
    )
    exact_matches = by_digest.agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("rows")
    ).filter(F.col("rows") > 1)
    matches_by_digest = near_matches.unionByName(
        exact_matches.select(*near_matches.columns)
    ).groupBy("digest")
    labelled = skew_safe_left_join(
        signatures,
        matches_by_digest.agg(F.min("least_id").alias("least_id")),
        "digest",
        "doc_id",
    )
    component_id = F.coalesce("least_id", "doc_id")
    return labelled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with all columns: the one with the smallest id, nulls last."""
    keyed_docs = docs.select(
        row_key(F.col("doc_id"), checksum(F.col("text"))).alias("doc_id"), "text"
    )
    return filter_kept_rows(
        docs,
        find_near_duplicates(keyed_docs, config).withColumnRenamed("doc_id", "row_key"),
    )


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, num_trees: int
) -> DataFrame:
    def minhash_batch(texts: pa.Array) -> list:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        return [
            list(map(len, shingle_sets)),
            hash_shingle_sets(shingle_sets),
            list(compute_minhash_signatures(shingle_sets, num_trees, config.seed)),
        ]

    return extract_text_features(
        docs,
        lambda: minhash_batch,
        "size BIGINT, digest BINARY, signature ARRAY<BIGINT>",
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` for candidate nodes only, since shingle sets are larger than the source text."""

    def shingle_batch(texts: pa.Array) -> list:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        return [hash_shingle_sets(shingle_sets), shingle_sets]

    candidate_ids = broadcast_if_small(candidates.select("doc_id"))
    candidate_docs = docs.join(
        candidate_ids, docs["doc_id"].eqNullSafe(candidate_ids["doc_id"]), "left_semi"
    )
    shingle_sets = extract_text_features(
        candidate_docs, lambda: shingle_batch, "digest BINARY, shingles ARRAY<BIGINT>"
    ).drop("doc_id")
    return (
        shingle_sets.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "shingles")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `neighbour`) pairs that meet the Jaccard threshold as (`source`, `target`) edges."""
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("neighbour", "others"), "neighbour"
    )
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("BIGINT")
    verified = joined.filter(
        config.reached(
            intersection_size, F.size("shingles") - intersection_size + F.size("others")
        )
    )
    return verified.select(
        F.col("node").alias("source"), F.col("neighbour").alias("target")
    )


def _assign_components(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = candidates.join(connected_components(edges), "node", "left")
    return materialise(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
