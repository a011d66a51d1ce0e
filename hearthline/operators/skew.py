"""Salted joins for skewed data, where one join key may account for a large share of the left side.

Adaptive query execution also splits skewed joins, but not when the next step reuses their partitioning. Both joins
here return exactly the same rows as a regular inner, left, semi or anti join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

NUM_SALT_BUCKETS = 64
# Number of hot keys to salt. A key outside the top N cannot account for more than 1/N of all rows.
LARGEST_KEYS = 200


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join with every key salted by the hash of the ``spread_by`` column, distributing its rows across tasks.

    ``summary`` is replicated once per salt bucket, so it should be much smaller than ``rows``, e.g. one row per site.
    """
    left, right = (
        df.withColumn("_salts", lit(NUM_SALT_BUCKETS)) for df in (rows, summary)
    )
    return _join_on_salt(left, right, keys, spread_by, how)


def hot_key_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`salted_join`, but salt only the most frequent keys so the right side can be any size.

    Scans ``rows`` twice unless ``counts`` provides a precomputed ``count`` for every repeated key.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys = counts.orderBy(desc("count"), *keys).limit(LARGEST_KEYS)
    salt_counts = broadcast(
        hot_keys.select(*keys, lit(NUM_SALT_BUCKETS).alias("_salts"))
    )
    left, right = (df.join(salt_counts, list(keys), "left") for df in (rows, other))
    return _join_on_salt(left, right, keys, spread_by, how)


def _join_on_salt(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    salted = left.withColumn(
        "_salt", expr(f"pmod(hash(`{spread_by}`), coalesce(_salts, 1))")
    ).drop("_salts")
    replicated = right.withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    ).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
