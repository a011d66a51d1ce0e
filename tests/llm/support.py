"""Small test corpora and helpers. All texts here and in the test modules are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import sample_folder

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "digest",
    "count",
    "score",
    "runs",
    "kept",
    "start",
    "end",
    "fingerprint",
    "token_ids",
    "line",
    "n_words",
    "scan",
    "best",
    "counts",
    "signals",
    "votes",
    "payload",
    "uri",
    "is_first",
    "a.b",
)


def random_text(rng: random.Random, n_words: int, letters: str = "aeiostnrlk") -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n \n"),
    (903, "12 + 34 = 46 !!!"),
    (904, "İSTANBUL ÉTÉ Straße ΟΔΟΣ é 漢字かな 🙂🙂   x\x00y <|endoftext|> we'll"),
    (905, "A row that is delivered twice."),
    (905, "A row that is delivered twice."),
    (906, "One id with two texts: the first."),
    (906, "One id with two texts: another."),
    (None, "A document without an id."),
    (None, None),
    (907, random_text(random.Random(0), 30_000)),
    (908, "z" * 70_000),
    (-5, "A negative id."),
]
# Simulates data skew: combined with the sample corpus, these duplicates make up a third of all rows.
HOT_KEY_ROWS = [
    (50_000 + i, "\n".join(random_text(random.Random(seed), 12) for seed in (1, 2, 3)))
    for i in range(520)
]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding potentially conflicting columns."""
    ids, texts, languages = (
        [(*row, None)[column] for row in rows] for column in range(3)
    )
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(languages, pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
        }
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(spark, folder, rows, **tables: DataFrame) -> str:
    for name, df in {"documents": documents(spark, rows), **tables}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(sample_folder("sf0.01") / f"{table}.parquet").to_pydict()
    return list(zip(*(values[column] for column in columns)))


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of column values, converting lists to tuples."""
    rows = df.select(*columns or ["*"]).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
