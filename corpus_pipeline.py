"""Five-stage preprocessing pipeline from raw documents to training tokens.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.corpus import read_table
from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.language import filter_identified, train_language_model
from hearthline.llm.line_dedup import deduplicate_lines
from hearthline.llm.queries import encode_and_decode
from hearthline.llm.simhash import drop_near_duplicates
from hearthline.runtime import materialize_result


def reject_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled rows and drop texts that clearly match no known language.

    Null texts and texts with no letters are dropped. Texts that match several languages equally well are kept, and
    duplicate rows are kept or dropped together. A null ``lang`` does not cause a row to be dropped and stays null.
    """
    return filter_identified(docs, train_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences, update ``n_chars``, and drop documents left empty.

    Null and empty texts pass through, and rows with the same id and text are treated identically.
    """
    return deduplicate_lines(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2).

    Null ids sort last. Duplicate rows form one cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that also appear in the ``benchmark`` table.

    Null and empty texts pass through, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for each input row, with hashes of the ids and the decoded text. Null text has no tokens."""
    return encode_and_decode(docs)


STAGES = [
    ("language_id", reject_unidentified),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet and deleted once the next stage's output is written, so the shared
    directory never holds more than two versions of the corpus.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
