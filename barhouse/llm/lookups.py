"""Joins between a corpus and narrow lookup tables that avoid shuffling document text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.joins import broadcast_if_small
from barhouse.storage.scratch import materialise

MAX_BROADCAST_ROWS = 200_000
NUM_SALTS = 4096


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join `df`, which may be heavily skewed on `key`, to a narrow `lookup` table with one row per key.

    The lookup table is counted and broadcast if it is small. Otherwise the join key is salted using
    the `salt_by` column, and each lookup row is replicated only for the salts that occur with its key.
    """
    lookup = materialise(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, "left")
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), NUM_SALTS))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def checksum(text: Column) -> Column:
    """Return a 64-bit hash of the text, treating null as an empty string."""
    return F.xxhash64(F.coalesce(text.cast("BINARY"), F.lit(b"")))


def row_key(doc_id: Column, text_checksum: Column) -> Column:
    """Build a key that identifies a document even if its id is null or duplicated. Keys sort by id, nulls last."""
    return F.struct(
        doc_id.isNull().alias("is_nameless"),
        doc_id.alias("id"),
        text_checksum.alias("checksum"),
    )


def filter_kept_rows(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `row_key` is marked as not `kept`, and deduplicate the rest by that key.

    `dedup_results` must contain a row for every row of `docs` that has a duplicate.
    """
    key = row_key(docs["doc_id"], checksum(docs["text"]))
    key_counts = materialise(
        dedup_results.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")
    )
    dropped_keys = broadcast_if_small(key_counts.filter("NOT kept").select("row_key"))
    remaining = docs.join(dropped_keys, key == dropped_keys["row_key"], "left_anti")
    # Deduplicating shuffles the text, so skip it unless some kept rows have the same id and text.
    if key_counts.filter("kept").isEmpty():
        return remaining
    return (
        remaining.select(key.alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
        .select("row.*")
    )
