"""Ingest raw inbox files into the workbook and cell tables that the feeds read."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from hearthline.feeds import charge
from hearthline.functions.filenames import (
    is_excel_name,
    name_contains,
    name_forms,
    report_day,
)
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.sheets import VERSION_ORDER
from hearthline.runtime import materialize
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from hearthline.sources.xlsx import UNREADABLE


def _list_inbox_workbooks(data: PlantData) -> DataFrame:
    """Return the inbox's Excel files in the ``workbooks`` schema, using the modification time as ``fetched_at``."""
    return (
        data["inbox_files"]
        .where(is_excel_name(col("file_name")))
        .selectExpr(
            "upload_id AS file_id",
            "site_id",
            "file_name AS file_path",
            "mtime",
            "timestamp_seconds(coalesce(mtime, 0)) AS fetched_at",
        )
    )


def match_tags(data: PlantData) -> DataFrame:
    """Return one row per Excel file and source where the file name contains the source's tag."""
    source_tags = sorted({(spec.source_name, spec.file_tag) for spec in data.specs})
    source_exprs = [
        when(name_contains(col("name"), name_forms(lit(tag))), source)
        for source, tag in source_tags
    ]
    workbooks = _list_inbox_workbooks(data).withColumn("name", name_forms("file_path"))
    matched_sources = array_compact(array(*source_exprs).cast("array<string>"))
    return workbooks.withColumn("source_name", explode(matched_sources)).drop("name")


def find_latest_charge_logs(data: PlantData) -> DataFrame:
    """Return the latest file per site and day whose name exactly matches that day's charge log name."""
    tag = next(
        spec.file_tag for spec in data.specs if spec.source_name == charge.SOURCE
    )
    logs = _list_inbox_workbooks(data).withColumns(
        {
            "source_name": lit(charge.SOURCE),
            "report_date": report_day("file_path", tag),
        }
    )
    return keep_latest_per_key(
        logs.where("report_date IS NOT NULL"), ["site_id", "report_date"], VERSION_ORDER
    )


def ingest_uploads(
    data: PlantData,
    warehouse: Warehouse,
    workbooks: DataFrame,
    decode: Callable[[DataFrame, Warehouse], DataFrame],
) -> PlantData:
    """Decode the files in ``workbooks``, quarantine unreadable ones, and replace the workbook and cell input tables."""
    workbooks = materialize(workbooks)
    uploads = data["inbox_files"].join(
        workbooks, col("upload_id") == col("file_id"), "left_semi"
    )
    cells = decode(uploads, warehouse).withColumnRenamed("upload_id", "file_id")
    is_unreadable = col("kind") == UNREADABLE
    file_status = (
        uploads.selectExpr(
            "upload_id AS file_id", "sha2(file_bytes, 256) AS file_sha256"
        )
        .join(cells.where(is_unreadable).select("file_id", "kind"), "file_id", "left")
        .selectExpr("file_id", "file_sha256", "kind IS NULL AS is_readable")
    )
    workbooks = materialize(workbooks.join(file_status, "file_id"))
    warehouse.save(workbooks.where("NOT is_readable"), "quarantine")
    return data.replace(workbooks=workbooks, sheet_cells=cells.where(~is_unreadable))
