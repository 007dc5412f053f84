"""Upper bounds on a passage's cosine similarity to each template, computed from its words without a shuffle.

A passage can contain a term only if it contains the term's longest word, so each term's squared unit
weight in a template is assigned to that word. The sum of these weights over a passage's words, its
coverage, is an upper bound on the sum over the terms that the passage and the template share.
"""

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exceeds the maximum rounding error in a cosine similarity.
_ROUNDING_TOLERANCE = 1e-6


class CosineBounds:
    """Prefilter that prunes a template for an array of words only if it cannot reach `min_similarity`.

    `known` indexes `num_templates` templates by `term`, with `idf` and `postings`. Other terms use `unknown_idf`.
    """

    def __init__(
        self,
        known: DataFrame,
        num_templates: int,
        unknown_idf: Column,
        min_similarity: float,
    ):
        word_weights = defaultdict(lambda: [0] * num_templates)
        scales = [0] * num_templates
        for term, idf, postings in known.select("term", "idf", "postings").collect():
            for posting in postings:
                word_weights[max(term.split(" "), key=len)][posting.template] += (
                    posting.unit_weight**2
                )
                scales[posting.template] = max(
                    scales[posting.template], idf / posting.unit_weight
                )
        self._credits = _large_literal(word_weights, "MAP<STRING, ARRAY<DOUBLE>>")
        self._scales = _large_literal(scales, "ARRAY<DOUBLE>")
        self._unknown_idf = unknown_idf
        self._least = max(min_similarity - _ROUNDING_TOLERANCE, 0)

    def candidates(self, words: Column) -> Column:
        """Return the word weights (`credits`) and `scales` of the templates that part of a text may match, or null.

        Cosine similarity is at most the square root of the coverage, and no passage covers more than the full text.
        """

        def build_candidates(shared_words: Column, indices: Column) -> Column:
            def gather(values: Column) -> Column:
                return F.transform(indices, lambda index: values[index])

            word_weights = F.map_from_arrays(
                shared_words,
                F.transform(
                    shared_words, lambda word: once(self._credits[word], gather)
                ),
            )
            return F.when(
                F.size(indices) > 0,
                F.struct(
                    word_weights.alias("credits"), gather(self._scales).alias("scales")
                ),
            )

        def filter_by_coverage(shared_words: Column) -> Column:
            coverages = _coverage(shared_words, self._credits, self._scales)
            indices = F.transform(
                coverages,
                lambda coverage, index: F.when(coverage >= self._least**2, index),
            )
            return once(
                F.filter(indices, lambda index: index.isNotNull()),
                lambda indices: build_candidates(shared_words, indices),
            )

        return once(
            F.array_intersect(words, F.map_keys(self._credits)), filter_by_coverage
        )

    def may_match(self, words: Column, candidates: Column) -> Column:
        """Check whether a passage may match one of its text's `candidates`, accounting for out-of-vocabulary words.

        Its dot product with a template is at most its maximum term frequency, times the coverage, times
        the template's scale (the maximum ratio of idf to unit weight). Its norm is at least that of its
        out-of-vocabulary words and the bigrams that all but the last of them start.
        """
        word_weights = candidates["credits"]
        scales = candidates["scales"]

        def compute_word_stats(words: Column) -> Column:
            shared_words = F.array_intersect(words, F.map_keys(word_weights))
            num_distinct = F.size(F.array_distinct(words))
            return F.struct(
                shared_words.alias("shared"),
                num_distinct.alias("distinct"),
                F.size(words).alias("all"),
            )

        def may_reach_threshold(stats: Column) -> Column:
            num_unknown = stats["distinct"] - F.size(stats["shared"])
            min_norm = self._unknown_idf * F.sqrt(
                F.greatest(2 * num_unknown - 1, F.lit(0))
            )
            max_frequency = 1 + F.log(stats["all"] - stats["distinct"] + 1)
            products = F.zip_with(
                _coverage(stats["shared"], word_weights, scales),
                scales,
                lambda coverage, scale: F.when(
                    coverage >= self._least**2, coverage * scale
                ),
            )
            return F.coalesce(
                max_frequency * F.array_max(products) >= self._least * min_norm,
                F.lit(False),
            )

        return once(once(words, compute_word_stats), may_reach_threshold)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _coverage(shared_words: Column, word_weights: Column, scales: Column) -> Column:
    def add_word_weights(acc: Column, word: Column) -> Column:
        return F.zip_with(acc, word_weights[word], lambda total, weight: total + weight)

    return F.aggregate(
        shared_words, F.array_repeat(F.lit(0.0), F.size(scales)), add_word_weights
    )


def _large_literal(value: list | dict, schema: str) -> Column:
    """Build a large literal from JSON to avoid a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)
