"""Exact deduplication by a tree merge of sorted runs of digests, using only built-in Spark functions.

Rows are hashed by id into salt buckets (lanes), and each lane splits its digests into sorted runs,
one per shard of the digest space. Each round merges the runs of adjacent lanes within a shard and
keeps one entry per text, with the smallest id. The rounds form a binomial tree that ends in a single
lane. Shards keep each run short, and lanes mitigate skew from heavily duplicated texts.
"""

from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.lookups import checksum, filter_kept_rows, row_key
from barhouse.operators.joins import broadcast_if_small
from barhouse.storage.scratch import materialise


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, length and checksum."""


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    lanes: int = 64,
    fan_in: int = 4,
    run_length: int = 4096,
    with_checksum: bool = False,
) -> DataFrame:
    """Map each row of `docs` (`doc_id`, `text`) to the row to keep among those with identical text.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and, optionally, `checksum`.
    `keep` selects which id to retain. Each round merges `fan_in` runs: 2 gives a plain binomial tree, and 4
    covers two of its levels in one shuffle. `run_length` is the target number of entries in a fully merged run.

    At every level, entries with the same digest are merged only if their length and an independent
    checksum also match. Finally, all duplicate texts are compared byte for byte, and
    `DigestCollisionError` is raised instead of returning an incorrect result.

    A null text is treated as empty, and texts are hashed in full. Duplicate rows are all returned
    and counted, with the same result. A null id is kept only if its text has no other id.
    Empty input gives an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "Keep the 'smallest' or the 'largest' id, and merge at least two runs at once."
        )

    def rank(doc_id: Column) -> Column:
        """Map ids so that the one to keep sorts first. The mapping is its own inverse."""
        return doc_id if keep == "smallest" else F.bitwise_not(doc_id)

    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("BINARY").alias("text")
    )
    lane = F.pmod(F.xxhash64("doc_id"), lanes).alias("lane")
    fingerprints = materialise(
        texts.select("doc_id", lane, _fingerprint(F.col("text")).alias("fingerprint"))
    )
    partial_aggregates = fingerprints.groupBy("lane", "fingerprint").agg(
        F.min(rank(F.col("doc_id"))).alias("rank"), F.count("*").alias("copies")
    )

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = _tree_aggregate(
        partial_aggregates,
        lanes,
        fan_in,
        shards=max(ceil(fingerprints.count() / run_length), 8 * num_partitions),
    )
    duplicate_groups = groups.filter(F.col("copies") > 1)
    # Salt the join: replicate each group to the lanes containing its text, so its rows don't all land in one task.
    salted_groups = partial_aggregates.select("lane", "fingerprint").join(
        duplicate_groups, "fingerprint"
    )
    annotated_docs = materialise(
        fingerprints.join(salted_groups, ["lane", "fingerprint"], "left")
    )
    _check_digest_collisions(texts, annotated_docs.filter(F.col("copies").isNotNull()))

    keep_id = F.coalesce(rank(F.col("rank")), "doc_id")
    return annotated_docs.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.equal_null("doc_id", keep_id).alias("kept"),
        F.lower(F.hex("fingerprint.sha256")).alias("text_sha256"),
        *(["fingerprint.checksum"] if with_checksum else []),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return exactly one row of `docs` per distinct text, with all columns, even if ids are null or duplicated."""
    duplicates = find_exact_duplicates(docs, keep, with_checksum=True).filter(
        F.col("group_size") > 1
    )
    return filter_kept_rows(
        docs,
        duplicates.withColumn("row_key", row_key(F.col("doc_id"), F.col("checksum"))),
    )


def _fingerprint(text: Column) -> Column:
    """Build a struct of the digest used to sort runs, plus the length and checksum used to verify a match."""
    digest = F.unhex(F.sha2(text, 256))
    return F.struct(
        digest.alias("sha256"),
        F.length(text).alias("bytes"),
        checksum(text).alias("checksum"),
    )


def _tree_aggregate(
    partial_aggregates: DataFrame, lanes: int, fan_in: int, shards: int
) -> DataFrame:
    """Merge the per-lane aggregates into one entry (`fingerprint`, `rank`, `copies`) per text."""
    shard = F.pmod(F.xxhash64("fingerprint.sha256"), shards).alias("shard")
    entries = F.collect_list(F.struct("fingerprint", "rank", "copies"))
    runs = partial_aggregates.groupBy("lane", shard).agg(
        F.sort_array(entries).alias("run")
    )
    while lanes > 1:
        lanes = ceil(lanes / fan_in)
        grouped_runs = runs.groupBy(
            F.floor(F.col("lane") / fan_in).alias("lane"), "shard"
        )
        # The JVM's sort detects already sorted runs in its input and merges them.
        runs = _aggregate_by_fingerprint(
            grouped_runs.agg(
                F.sort_array(F.flatten(F.collect_list("run"))).alias("run")
            )
        )
    # With plain inline, Catalyst would infer a filter that recomputes the run's group boundaries for every entry.
    return runs.select(F.inline_outer("run"))


def _aggregate_by_fingerprint(runs: DataFrame) -> DataFrame:
    """Reduce each sorted run to one entry per fingerprint, with the minimum rank and the total number of copies."""
    run, boundaries = F.col("run"), F.col("borders")

    def is_boundary(index: Column) -> Column:
        return ~F.equal_null(
            F.get(run, index - 1)["fingerprint"], F.get(run, index)["fingerprint"]
        )

    def slice_group(index: Column) -> Column:
        return F.slice(
            run, boundaries[index - 1] + 1, boundaries[index] - boundaries[index - 1]
        )

    def merge_entries(entries: Column) -> Column:
        return F.struct(
            entries[0]["fingerprint"].alias("fingerprint"),
            F.array_min(entries["rank"]).alias("rank"),
            F.aggregate(
                entries["copies"],
                F.lit(0).cast("BIGINT"),
                lambda acc, count: acc + count,
            ).alias("copies"),
        )

    runs_with_boundaries = runs.withColumn(
        "borders", F.filter(F.sequence(F.lit(0), F.size(run)), is_boundary)
    )
    groups = F.transform(F.sequence(F.lit(1), F.size(boundaries) - 1), slice_group)
    return runs_with_boundaries.select(
        "lane", "shard", F.transform(groups, merge_entries).alias("run")
    )


def _check_digest_collisions(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise if any duplicate group contains different texts. Each task shuffles only its distinct texts."""
    ids = broadcast_if_small(duplicates.select("doc_id"))
    distinct_texts = (
        texts.join(ids, texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
        .select("text")
        .distinct()
    )
    collisions = (
        distinct_texts.groupBy(_fingerprint(F.col("text")))
        .count()
        .filter(F.col("count") > 1)
    )
    if collisions.count():
        raise DigestCollisionError("Different texts have the same fingerprint.")
