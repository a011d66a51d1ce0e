"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr, isnull

from hearthline.runtime import collect_config_rows, is_small

HOPPER_COLUMNS = tuple(f"hopper_{number:02d}" for number in range(1, 20))
PAYLOAD_SCHEMA = "array<struct<field_name: string, amount: double>>"

SCHEMAS = {
    "workbooks": """file_id bigint, site_id bigint, source_name string, file_path string, mtime bigint,
        size_bytes bigint, fetched_at timestamp, report_date date""",
    "sheet_cells": """file_id bigint, site_id bigint, sheet_idx int, sheet_name string, row_no int, col_no int,
        kind string, txt string, num double, ts timestamp_ntz""",
    "sheet_specs": """spec_id bigint, feed string, source_name string, folder string, file_tag string, pick string,
        sheet_name string, header_row int, first_col int, last_col int, table_name string, material_code string,
        offline_code string""",
    "field_rules": """rule_id bigint, spec_id bigint, field_name string, label_text string, col_no int,
        keywords array<string>, material_code string""",
    "materials": "material_id bigint, material_code string, material_name string, is_active boolean",
    "inbox_files": "upload_id bigint, site_id bigint, file_name string, mtime bigint, file_bytes binary",
    "folder_listings": """site_id bigint, poll_ts timestamp, folder string, file_name string, file_path string,
        size_bytes bigint, mtime bigint, is_dir boolean""",
    "hopper_history": "snapshot_id bigint, site_id bigint, date_time timestamp, "
    + ", ".join(f"{hopper} string" for hopper in HOPPER_COLUMNS),
    "stored_rows": f"""row_id bigint, target_name string, site_id bigint, table_name string, row_key string,
        date_time timestamp, payload {PAYLOAD_SCHEMA}""",
    "staged_rows": f"""stage_id bigint, batch_no bigint, site_id bigint, table_name string, row_key string,
        local_ts timestamp_ntz, is_delete boolean, payload {PAYLOAD_SCHEMA}""",
    "batch_events": """event_id bigint, import_batch_id string, target_name string, site_id bigint,
        event_ts timestamp, status string, feed string, file_path string, file_sha256 string, row_count bigint,
        error_count bigint, meta_json string""",
    "check_runs": """run_id bigint, site_id bigint, checked_at timestamp, is_manual boolean, edge_error string,
        cloud_error string, mail_ok boolean""",
    "check_arrivals": "arrival_id bigint, run_id bigint, received_at timestamp",
}

# Configuration tables shared by all sites. They are broadcast below the size limit and shuffled above it.
LOOKUP_TABLES = ("sheet_specs", "field_rules", "materials")
MAX_LOOKUP_BYTES = 1024 * 1024
_NUM_ID_BUCKETS = 16


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate, suitable for Parquet pushdown, that covers all values of an integer column in ``df``.

    Values are bucketed with one range per bucket, so an outlier does not widen the filter to the whole span.
    """
    min_value, max_value, has_null = df.agg(
        F.min(column), F.max(column), bool_or(isnull(column))
    ).first()
    conditions = [f"{column} IS NULL"] if has_null else []
    if min_value is not None:
        buckets = df.dropna(subset=column).groupBy(
            expr(f"{column} div {(max_value - min_value) // _NUM_ID_BUCKETS + 1}")
        )
        bounds = buckets.agg(F.min(column), F.max(column)).collect()
        conditions += [
            f"{column} BETWEEN {low} AND {high}" for _, low, high in sorted(bounds)
        ]
    return expr(" OR ".join(conditions) or "false")


class PlantData:
    """Lazily loaded input tables under one folder, accessed by name: ``data["workbooks"]``.

    DataFrames passed as keyword arguments override the stored tables of the same name.
    """

    def __init__(self, spark: SparkSession, folder: str, **tables: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._given = tables
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
            should_broadcast = name in LOOKUP_TABLES and is_small(df, MAX_LOOKUP_BYTES)
            self._tables[name] = broadcast(df) if should_broadcast else df
        return self._tables[name]

    def refresh(self) -> None:
        """Reload the stored tables on next access, so that newly added files are picked up."""
        self._tables = dict(self._given)
        vars(self).pop("specs", None)

    def workbooks_of(self, *feeds: str) -> DataFrame:
        """Return the workbooks whose source is read by any of the given feeds."""
        sources = sorted(
            {spec.source_name for spec in self.specs if spec.feed in feeds}
        )
        return self["workbooks"].where(col("source_name").isin(sources))

    def with_feeds(self, workbooks: DataFrame) -> DataFrame:
        """Join each workbook to every ``feed`` that reads its source."""
        return workbooks.join(
            self["sheet_specs"].select("source_name", "feed").distinct(), "source_name"
        )

    def replace(self, **tables: DataFrame) -> "PlantData":
        """Return a copy with the given tables overridden."""
        new_data = PlantData(self.spark, self.folder, **(self._tables | tables))
        if "sheet_specs" not in tables:
            new_data.specs = self.specs
        return new_data

    def only_source(self, source_name: str) -> "PlantData":
        """Filter the data to the workbooks of one source (report type)."""
        return self.replace(
            workbooks=self["workbooks"].where(col("source_name") == source_name)
        )

    def only_workbooks(self, workbooks: DataFrame) -> "PlantData":
        """Filter the data to the given workbooks, pushing their id ranges down to skip most of the cell table."""
        return self.replace(
            workbooks=workbooks,
            sheet_cells=self["sheet_cells"].where(
                build_range_filter(workbooks, "file_id")
            ),
        )

    def files(self, name: str) -> DataFrame:
        """Return one row per file of a stored table. Files are opened only if ``content`` is used."""
        return self.spark.read.format("binaryFile").load(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the file source accepts both single-file and directory tables.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    @cached_property
    def specs(self) -> list[Row]:
        """The sheet specs collected to the driver, for building query plans that depend on them."""
        return sorted(
            collect_config_rows(self["sheet_specs"], "sheet specs"),
            key=lambda spec: spec.spec_id,
        )
