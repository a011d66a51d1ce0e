"""Helpers for reading corpus tables, normalizing text and filtering documents by key."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from hearthline.runtime import is_small

DOCUMENT_KEY_TYPE = "struct<rank: bigint, content: bigint>"
# The language code for "undetermined".
UNDETERMINED_LANG = "und"
MAX_BROADCAST_BYTES = 8 << 20
_NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id, text) or ``pages`` (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower_text() -> Column:
    """Return :func:`sanitize_text` with only the ASCII letters A-Z lowercased."""
    return translate(sanitize_text(), ascii_uppercase, ascii_lowercase)


def phrase_at(words: Column, start: Column, n_words: int) -> Column:
    """Join up to ``n_words`` array elements with spaces, beginning at the 0-based index ``start``.

    Avoids ``slice``, which would copy the whole array for every phrase when used inside a lambda.
    """
    return concat_ws(" ", *(get(words, start + offset) for offset in range(n_words)))


def document_key(docs: DataFrame) -> Column:
    """Build a document key that tolerates null or duplicate ids and sorts by id, nulls last.

    Rows share a key only if both id and text match. The key is independent of row order, so it is deterministic
    across scans and retries.
    """
    doc_id = docs["doc_id"].cast("bigint")
    return struct(
        coalesce(doc_id, lit(_NULL_ID_RANK)).alias("rank"),
        xxhash64(doc_id, docs["text"]).alias("content"),
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its files are small, to avoid shuffling texts; otherwise allow a shuffle."""
    return broadcast(table) if is_small(table, MAX_BROADCAST_BYTES) else table


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc_key`` values of the materialized table ``excluded``, keeping all columns."""
    keys = broadcast_if_small(excluded.select("doc_key"))
    return docs.join(keys, document_key(docs) == keys["doc_key"], "left_anti")
