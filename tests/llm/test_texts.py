import pyarrow as pa

from barhouse.llm.texts import BATCH_BYTES, map_texts, split_words, iter_text_slices


def test_slices_are_bounded_without_splitting_texts():
    texts = ["aaa", None, "bb", "c" * 20, "", "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], size=4)
    ]
    assert slices == [["aaa", None, "bb"], ["c" * 20], ["", "d"]]


def test_splits_words_on_ascii_whitespace_only():
    words, offsets = split_words(
        pa.array(["skipped", " a\x0bb\xa0c\x1cd ", "", "\n", "a"]).slice(1)
    )
    assert (words.to_pylist(), offsets.tolist()) == (
        ["a", "b\xa0c\x1cd", "a"],
        [0, 2, 2, 2, 3],
    )


def test_map_texts_limits_batch_bytes_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('a', 100000) || id AS text"
    )
    assert (
        max(row.size for row in map_texts(df, get_batch_sizes, "size BIGINT").collect())
        < 2 * BATCH_BYTES
    )
