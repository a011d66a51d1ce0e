"""Sorted CSV exports for users and tools that cannot read Parquet."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EXPORT_DAY = "export_day"

# Options for a lossless round trip: no trimming, full precision and RFC 4180 quoting.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_sorted(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write CSV files to a new directory, globally sorted by ``order`` when read in filename order."""
    rows.orderBy(*order).write.options(**_CSV_OPTIONS).csv(path)


def export_by_day(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write sorted CSV files partitioned by ``export_day``, overwriting only the partitions present in ``rows``."""
    writer = rows.orderBy(EXPORT_DAY, *order).write.partitionBy(EXPORT_DAY)
    writer.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_CSV_OPTIONS
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export using the schema it was written with."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )


def make_unique_headers(names: Iterable[str]) -> list[str]:
    """Make column names case-insensitively unique by appending underscores to duplicate or empty names."""
    headers: dict[str, str] = {}
    for name in names:
        while name.lower() in headers or not name:
            name += "_"
        headers[name.lower()] = name
    return list(headers.values())
