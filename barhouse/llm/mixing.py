"""Mix data sources by target weight, fitting each source's word budget as a subset-sum problem.

Each source is repeated for as many full epochs as its target allows. To fill the remaining word
budget, its documents are counted by exact length, and a bounded knapsack decides how many of each
length to select. Those documents are then sampled by a seeded hash. Only the length histogram is
ever collected into a single task: a source of n words has at most sqrt(2n) + 1 distinct lengths.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.joins import broadcast_if_small, null_safe_join
from barhouse.operators.large_groups import with_row_numbers
from barhouse.storage.scratch import materialise

WORD = r"[^\x20\x09-\x0D]+"

# Words of each budget reserved for the knapsack solver. The rest is allocated proportionally across lengths.
KNAPSACK_WORDS = 32_768

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of `docs` (`doc_id`, `source`, `text`) appears in the mix.

    A budget of `share` times the total word count is split across sources by `weights`: either a
    mapping, where missing sources have zero weight, or a sequence cycled over the sources in code
    point order. Each target is capped at `max_epochs` times the source size, and the excess is
    redistributed to the other sources.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`,
    `source`, and the number of `copies`. Documents are never split, so a source meets its rounded
    target exactly unless its document lengths are too few or too large, in which case the error is
    smaller than its longest document. Sampling depends on `seed` and the rows, never on partitioning.

    A null source is treated as its own source and sorts last. Null or empty text has size 0 and is
    included once per full epoch of its source. Duplicate rows and rows with a null id are treated
    as regular documents. Empty input produces an empty result.
    """
    return _build_plan(docs, weights, share, max_epochs, seed).drop("row_key")


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated as many times as `plan_mix` specifies."""
    plan_df = _build_plan(docs, weights, share, max_epochs, seed)
    copies_df = materialise(
        plan_df.groupBy("row_key").agg(
            F.sum("copies").alias("copies"), F.count("*").alias("rows")
        )
    )
    keyed_df = docs.select(_row_key(), F.struct("*").alias("row"))
    # Deduplicate on id, source and text. The remaining row gets the group's total copy count.
    if not copies_df.filter(F.col("rows") > 1).isEmpty():
        keyed_df = keyed_df.dropDuplicates(["row_key"])
    sampled_df = keyed_df.join(
        broadcast_if_small(copies_df.filter(F.col("copies") > 0).drop("rows")),
        "row_key",
    )
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the document counts per length that best fit `budget`, which must not exceed the total word count."""
    rng = np.random.default_rng(seed)
    proportional_budget = max(budget - KNAPSACK_WORDS, 0)
    expected = counts * (proportional_budget / max(lengths @ counts, 1)) * (lengths > 0)
    selected = np.floor(expected).astype(np.int64)

    # Always rounding down would exclude rare lengths, so randomly round some up, weighted by fractional part.
    fractional = np.flatnonzero(expected > selected)
    round_up_order = fractional[
        np.argsort(rng.random(len(fractional)) / (expected - selected)[fractional])
    ]
    selected[
        round_up_order[
            np.cumsum(lengths[round_up_order])
            <= proportional_budget - lengths @ selected
        ]
    ] += 1
    return selected + _bounded_knapsack(
        lengths, counts - selected, budget - lengths @ selected, rng
    )


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return counts, bounded by `counts`, whose total length is closest to `budget`. Ties go to the lower total."""
    # Binary decomposition: bundles of 1, 2, 4, ... documents can sum to any count.
    bundles = []
    for length_idx in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)):
        remaining = min(counts[length_idx], 2 * budget // lengths[length_idx])
        bundle_size = 1
        while remaining:
            bundles.append((length_idx, min(bundle_size, remaining)))
            remaining = remaining - bundles[-1][1]
            bundle_size = 2 * bundle_size
    rng.shuffle(bundles)

    # Track the bundle that first reached each sum. Sums of twice the budget or more are no closer than 0.
    backpointers = np.full(2 * budget + 1, -1, np.int32)
    reachable = np.arange(len(backpointers)) == 0
    for bundle_idx, (length_idx, num_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        num_words = lengths[length_idx] * num_docs
        new_sums = (
            np.flatnonzero(reachable[:-num_words] > reachable[num_words:]) + num_words
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        length_idx, num_docs = bundles[backpointers[total]]
        selected[length_idx] += num_docs
        total -= lengths[length_idx] * num_docs
    return selected


def _row_key() -> Column:
    """Build a key that identifies a row even if its id is null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64(F.isnull("source"), "source", "text").alias("checksum")
    ).alias("row_key")


def _build_plan(
    docs: DataFrame, weights: Weights, share: float, max_epochs: int, seed: int
) -> DataFrame:
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("BIGINT")
        .alias("size")
    )
    doc_sizes_df = materialise(docs.select("doc_id", "source", word_count, _row_key()))
    histogram_df = materialise(doc_sizes_df.groupBy("source", "size").count())
    sources_df = histogram_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets_df = _with_targets(_with_weights(sources_df, weights), share, max_epochs)

    budgets_df = null_safe_join(histogram_df, targets_df, ["source"]).withColumn(
        "seed", F.xxhash64("source", F.lit(seed))
    )
    quota_schema = "source STRING, size BIGINT, source_size BIGINT, target DOUBLE, epochs BIGINT, quota BIGINT"
    quotas_df = budgets_df.groupBy("source").applyInArrow(
        _allocate_source_quotas, quota_schema
    )

    hashed_df = doc_sizes_df.withColumn("lot", F.xxhash64("row_key", F.lit(seed)))
    ranked_df = null_safe_join(
        with_row_numbers(hashed_df, ["source", "size"], ["lot"]),
        quotas_df,
        ["source", "size"],
    )
    copies = (
        F.col("epochs") + (F.col("position") <= F.col("quota")).cast("BIGINT")
    ).alias("copies")
    sampled_words = (copies * F.col("size")).alias("taken")
    return ranked_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies,
        "row_key",
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.equal_null("source", F.lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    cycled_weight = F.lit([float(weight) for weight in weights])[
        F.pmod(F.col("position") - 1, len(weights))
    ]
    return with_row_numbers(sources_df, [], [F.asc_nulls_last("source")]).withColumn(
        "weight", cycled_weight
    )


def _with_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Assign targets by water-filling: raise words per unit weight until uncapped sources exhaust the budget."""
    sources_df = materialise(sources_df)
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, remaining_words, remaining_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return sources_df.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _allocate_source_quotas(lengths: pa.Table) -> pa.Table:
    """Compute one source's full epochs and its `quota` of additional documents for each length."""
    lengths = lengths.sort_by("size")
    (source,) = lengths.slice(0, 1).to_pylist()
    epochs, budget = divmod(round(source["target"]), max(source["source_size"], 1))
    quota = select_counts_for_budget(
        lengths["size"].to_numpy(),
        lengths["count"].to_numpy(),
        budget,
        source["seed"] % 2**64,
    )
    result = lengths.select(["source", "size", "source_size", "target"])
    return result.append_column("epochs", [np.full_like(quota, epochs)]).append_column(
        "quota", [quota]
    )
