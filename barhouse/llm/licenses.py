"""Licence detection for each file in a directory tree, using only built-in Spark functions.

Passages are scored against templates by the cosine similarity of their sparse TF-IDF vectors, using
a join on terms. A passage is pruned only if its words prove that it cannot match. A file without its
own licence inherits from the nearest ancestor directory with a licence file, using a join on
ancestor paths.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.llm.license_bounds import CosineBounds, once
from barhouse.llm.license_templates import HOMOGRAPHS, FALLBACK_LICENSE, TEMPLATES
from barhouse.llm.lookups import skew_safe_left_join
from barhouse.operators.joins import null_safe_join
from barhouse.storage.scratch import materialise

# Reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*|\.lesser)?(\.(txt|md|rst))?$"
)
_SPDX_TAG = r"(?i)spdx-licen[cs]e-identifier:\s*[\w.-]+"
_WORD = r"\d+\.\d+|[\p{L}\d]+"
_HOMOGRAPH_NAMES = "|".join(HOMOGRAPHS)
_NON_LICENSE_HOMOGRAPH = (
    rf"\A(?:[^\p{{L}}\d]|(?!{_HOMOGRAPH_NAMES})(?i:{_HOMOGRAPH_NAMES}))*+\z"
)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence that applies to each row of `files` (`doc_id`, `path`, `text`).

    Returns `doc_id`, `path`, `license`, the `similarity` to its template, and `inherited_from`: the
    directory of the licence file, or null if not inherited. All three are null if no licence is found.
    Every line, sentence and block of lines is scored, anywhere in the text. So is every span of blocks
    that a notice as long as the longest template could cover, and the full text of a licence file.
    The best match of at least `min_similarity` is chosen, with ties going to the first name. An
    unmatched licence file is `NOASSERTION` and overrides those in ancestor directories. `templates` maps
    each licence to its texts, which are embedded in the query plan and broadcast. Outside licence
    files, a standalone name from `HOMOGRAPHS` counts as a licence only in upper case.

    A null text is treated as empty. Empty path segments are ignored, and the root directory is "". A
    file with a null path inherits nothing. Rows with the same id and path, null or not, are all returned,
    with the best match across their texts. Empty input gives an empty result.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE), F.lit(False)
    ).alias("is_license_file")
    files = files.select("doc_id", "path", "text", is_license_file)
    template_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    template_texts += [(name, f"SPDX-License-Identifier: {name}") for name in templates]
    template_index = materialise(
        _build_template_index(files.sparkSession, template_texts)
    )
    bounds = CosineBounds(
        template_index,
        len(template_texts),
        _unknown_idf(len(template_texts)),
        min_similarity,
    )
    passages = materialise(
        _extract_passages(
            files, bounds, _get_max_template_words(files.sparkSession, template_texts)
        )
    )
    # Most headers appear in many files, so deduplicate passages before scoring.
    scores = _find_best_templates(
        passages.select("wording", "passage").distinct(),
        template_index,
        len(template_texts),
        min_similarity,
    )
    matches = skew_safe_left_join(passages.drop("passage"), scores, "wording", "path")
    direct_matches = matches.groupBy("doc_id", "path").agg(
        F.min("match").alias("match")
    )

    unrecognised = F.when(
        F.col("is_license_file"), _match_struct(F.lit(UNRECOGNISED), F.lit(0.0))
    )
    scored_files = null_safe_join(
        files.drop("text"), direct_matches, ["doc_id", "path"], "left"
    ).withColumns(
        {
            "match": F.coalesce("match", unrecognised),
            "directory": _path_key(_parent_directories("path")),
        }
    )
    scored_files = materialise(scored_files)
    resolved_files = skew_safe_left_join(
        scored_files, _resolve_inherited_licenses(scored_files), "directory", "path"
    )

    match = F.coalesce("match", "inherited.match")
    ancestor = F.array_join(
        F.slice(_parent_directories("path"), 1, F.col("inherited.depth")), "/"
    )
    return resolved_files.select(
        "doc_id",
        "path",
        match["license"].alias("license"),
        (1 - match["distance"]).alias("similarity"),
        F.when(F.col("match").isNull(), ancestor).alias("inherited_from"),
    )


def _extract_passages(
    files: DataFrame, bounds: CosineBounds, max_words: int
) -> DataFrame:
    """Extract and normalise each candidate `passage`, with its digest in `wording`."""
    text, blocks, candidates, is_license_file = map(
        F.col, ("text", "blocks", "candidates", "is_license_file")
    )

    def may_match(words: Column) -> Column:
        return bounds.may_match(words, candidates)

    segments = F.concat(F.split(text, r"\n|\.\s"), F.split(text, r"\n"), blocks)
    candidate_segments = F.filter(
        F.array_distinct(segments), lambda segment: may_match(_tokenise(segment))
    )
    selected_segments = F.when(is_license_file, F.array_append(segments, text)).when(
        candidates.isNotNull(), candidate_segments
    )
    tags_and_segments = F.array_union(
        F.regexp_extract_all(text, F.lit(_SPDX_TAG), 0),
        selected_segments.otherwise(F.array()),
    )
    spans = once(
        F.transform(blocks, _tokenise),
        lambda words: _find_candidate_spans(words, max_words, may_match),
    )
    spans = F.when(candidates.isNotNull() & (F.size(blocks) > 1), spans).otherwise(
        F.array()
    )

    split_files = files.withColumns(
        {
            "blocks": F.split(text, r"\n[ \t\r]*\n"),
            "candidates": bounds.candidates(_tokenise(text)),
        }
    )
    split_files = split_files.withColumn(
        "blocks", F.filter(blocks, lambda block: block.rlike(_WORD))
    )
    # Spans overlap, so build their text only after exploding them into rows. Unlike inline,
    # inline_outer does not make Spark recompute the array to check whether it is empty.
    file_columns = "doc_id", "path", "is_license_file"
    zipped = split_files.select(
        *file_columns,
        blocks,
        F.arrays_zip(tags_and_segments.alias("part"), spans.alias("run")).alias(
            "found"
        ),
    )
    exploded = zipped.select(
        *file_columns, blocks, F.inline_outer("found").alias("part", "run")
    )
    span_text = F.array_join(
        F.slice(blocks, F.col("run.first"), F.col("run.count")), "\n\n"
    )
    passages = exploded.select(
        *file_columns, F.explode(F.array("part", span_text)).alias("passage")
    ).dropna(subset="passage")
    passages = passages.filter(
        is_license_file | ~F.col("passage").rlike(_NON_LICENSE_HOMOGRAPH)
    )
    normalised = passages.select(
        "doc_id", "path", _normalise_text(F.col("passage")).alias("passage")
    )
    return normalised.withColumn("wording", F.unhex(F.sha2("passage", 256)))


def _find_candidate_spans(
    blocks: Column, max_words: int, may_match: Callable[[Column], Column]
) -> Column:
    """Return `first` and `count` for each candidate span of two or more `blocks` (non-empty arrays of words).

    A notice may start and end mid-block, so only a span's interior blocks count towards `max_words`.
    """

    def add_block(acc: Column, size: Column) -> Column:
        num_words = acc["words"] + size
        return F.struct(
            num_words.alias("words"),
            (acc["count"] + (num_words <= max_words).cast("INT")).alias("count"),
        )

    def find_spans_from(start: Column, sizes: Column) -> Column:
        initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("count"))
        num_interior = F.aggregate(
            F.slice(sizes, start + 1, max_words), initial, add_block
        )["count"]
        counts = F.sequence(
            F.lit(2), F.least(num_interior + 2, F.size(blocks) - start + 1)
        )
        counts = F.filter(
            counts, lambda count: may_match(F.flatten(F.slice(blocks, start, count)))
        )
        return F.transform(
            counts, lambda count: F.struct(start.alias("first"), count.alias("count"))
        )

    starts = F.sequence(F.lit(1), F.size(blocks) - 1)
    sizes = F.transform(blocks, lambda words: F.size(words))
    return once(
        sizes,
        lambda sizes: F.flatten(
            F.transform(starts, lambda start: find_spans_from(start, sizes))
        ),
    )


def _get_max_template_words(
    spark: SparkSession, template_texts: list[tuple[str, str]]
) -> int:
    """Return the word count of the longest template."""
    word_counts = F.transform(
        F.lit([text for _, text in template_texts]),
        lambda text: F.size(_tokenise(text)),
    )
    return spark.range(1, numPartitions=1).select(F.array_max(word_counts)).first()[0]


def _normalise_text(text: Column) -> Column:
    """Lower-case the text and normalise the spelling of "licence" to "license"."""
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _tokenise(text: Column) -> Column:
    return F.regexp_extract_all(_normalise_text(text), F.lit(_WORD), 0)


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled `frequency` of each `term` in a `passage`: a word, a version number, or a bigram."""
    tokens = passages.select(*keys, _tokenise(F.col("passage")).alias("words"))
    words = tokens.select(
        *keys, "words", F.posexplode_outer("words").alias("place", "word")
    )
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    terms = words.select(
        *keys, F.explode(F.array("word", bigram)).alias("term")
    ).dropna(subset="term")
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_template_index(
    spark: SparkSession, template_texts: list[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each `term` with its `idf` and `postings`: weights L2-normalised per template."""
    exploded = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(map(list, template_texts))))
    )
    templates = exploded.selectExpr(
        "pos AS template", "col[0] AS license", "col[1] AS passage"
    ).coalesce(1)
    idf = _idf(len(template_texts), F.count("*").over(Window.partitionBy("term")))
    terms = _compute_term_frequencies(templates, "template", "license").withColumn(
        "idf", idf
    )
    weight = F.col("frequency") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    terms = terms.withColumn("unit_weight", weight / norm)
    postings = F.collect_list(F.struct("template", "license", "unit_weight"))
    return terms.groupBy("term").agg(
        F.max("idf").alias("idf"), postings.alias("postings")
    )


def _find_best_templates(
    passages: DataFrame,
    template_index: DataFrame,
    num_templates: int,
    min_similarity: float,
) -> DataFrame:
    """Return the best template `match` for each passage digest (`wording`) that reaches `min_similarity`."""
    terms = _compute_term_frequencies(passages.repartition("wording"), "wording").join(
        F.broadcast(template_index), "term", "left"
    )

    weight = F.col("frequency") * F.coalesce("idf", _unknown_idf(num_templates))
    shared_term = F.when(
        F.col("postings").isNotNull(), F.struct(weight.alias("weight"), "postings")
    )
    norm = F.sqrt(F.sum(weight * weight)).alias("norm")
    vectors = terms.groupBy("wording").agg(
        norm, F.collect_list(shared_term).alias("shared")
    )
    products = vectors.select("wording", "norm", F.inline("shared")).select(
        "*", F.inline("postings")
    )
    cosine = F.round(
        F.sum(F.col("weight") * F.col("unit_weight") / F.col("norm")), 9
    ).alias("cosine")
    similarities = (
        products.groupBy("wording", "template", "license")
        .agg(cosine)
        .filter(F.col("cosine") >= min_similarity)
    )
    return similarities.groupBy("wording").agg(
        F.min(_match_struct(F.col("license"), F.col("cosine"))).alias("match")
    )


def _idf(num_templates: int, doc_frequency: Column) -> Column:
    return 1 + F.log((1 + num_templates) / (1 + doc_frequency))


def _unknown_idf(num_templates: int) -> Column:
    """Return the IDF of an out-of-vocabulary term, treated as if it occurred in a quarter of the templates."""
    return _idf(num_templates, F.lit(num_templates / 4))


def _match_struct(name: Column, similarity: Column) -> Column:
    """Build a struct from a licence and its similarity, ordered so that the best match sorts first."""
    is_weak = name.isin(FALLBACK_LICENSE, UNRECOGNISED)
    return F.struct(
        is_weak.alias("is_weak"),
        (1 - similarity).alias("distance"),
        name.alias("license"),
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the `depth` and `match` of the nearest licence file in or above each `directory`, if any, as `inherited`."""
    license_files = files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    directories = (
        files.select("directory", _parent_directories("path").alias("parts"))
        .dropna()
        .distinct()
    )
    depths = directories.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("parts"))).alias("depth")
    )
    ancestors = depths.select(
        "directory",
        "depth",
        _path_key(F.slice("parts", 1, F.col("depth"))).alias("ancestor"),
    )
    ancestor_matches = skew_safe_left_join(
        ancestors,
        license_files.agg(F.min("match").alias("match")),
        "ancestor",
        "directory",
    )
    return (
        ancestor_matches.dropna(subset="match")
        .groupBy("directory")
        .agg(F.max(F.struct("depth", "match")).alias("inherited"))
    )


def _parent_directories(path_column: str) -> Column:
    """Split a file's path into the names of its parent directories."""
    return F.array_remove(F.split(F.regexp_replace(path_column, "[^/]*$", ""), "/"), "")


def _path_key(directories: Column) -> Column:
    """Hash a directory path of any length into a fixed-size join key."""
    return F.unhex(F.sha2(F.array_join(directories, "/"), 256))
