import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hearthline.llm.corpus import sanitize_text
from hearthline.llm.words import split_letter_words, split_search_words
from hearthline.llm.workers import BATCH_BYTES, map_batches, map_column
from tests.llm.support import tokenize_words


def group_words_by_text(words):
    return [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


@given(st.lists(st.text() | st.text("aZ9 _é́漢🙂"), max_size=6))
@settings(deadline=None)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    batch = pa.array(["sliced off", *texts])[1:]
    assert group_words_by_text(split_search_words(batch)) == [
        tokenize_words(text) for text in texts
    ]
    assert group_words_by_text(split_letter_words(batch)) == [
        regex.findall(r"\p{M}*\p{L}[\p{L}\p{M}]*", text) for text in texts
    ]


def test_worker_batch_size_is_bounded(spark):
    texts_df = spark.range(400, numPartitions=1).select(
        expr("repeat(string(id % 10), 100000) AS text")
    )
    batch_sizes_df = map_batches(
        texts_df, lambda batch: [{"size": [batch.nbytes]}], "size bigint"
    )
    batch_size_col = map_column(
        spark, col("text"), lambda batch: pa.repeat(batch.nbytes, len(batch)), "bigint"
    )
    assert (
        batch_sizes_df.union(texts_df.select(batch_size_col))
        .agg(F.max("size"))
        .first()[0]
        < 1.1 * BATCH_BYTES
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert invalid_df.select(F.hex(sanitize_text())).first()[0] == "61EFBFBD62"
