"""Streaming ingestion of raw files from the inbox."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline.feeds import charge
from hearthline.feeds.runner import FEEDS
from hearthline.feeds.stored import stored_amounts
from hearthline.feeds.upkeep import load_changed
from hearthline.feeds.uploads import find_latest_charge_logs, match_tags, ingest_uploads
from hearthline.filesystem import exists, publish_text, read_text
from hearthline.operators.batches import LIVE_TARGET
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.sheets import VERSION_ORDER
from hearthline.runtime import materialize
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from hearthline.sources.xlsx import scan_workbooks
from hearthline.streaming.microbatch import Pace, follow

SELECTED_CHARGE_LOGS = TableSpec(
    "chosen_charge_logs", ("site_id", "report_date"), "report_date"
)
_STREAM_NAME = "inbox"


def inbox_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    feeds: Sequence[str] = tuple(FEEDS),
    run_at: datetime | None = None,
) -> DataFrame:
    """Ingest raw workbooks as they arrive, decoding each once, and return the feed tables with each row's source file.

    The final tables match a single batch run over the whole inbox, regardless of arrival order. An older file that
    arrives late overwrites nothing, and a superseded charge log leaves no rows, even if its replacement is unreadable.
    Dates of sheets named by day are resolved backwards from ``run_at``, which defaults to the batch's processing time.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    selected_logs = warehouse.table(SELECTED_CHARGE_LOGS)

    def process_batch(uploads: DataFrame, batch_id: int) -> None:
        batch = data.replace(inbox_files=uploads)
        run = warehouse.next_run()
        logs = materialize(find_latest_charge_logs(batch))
        superseded = None
        if selected_logs.exists():
            existing = selected_logs.read_around(logs).join(
                logs, selected_logs.keys, "left_semi"
            )
            latest = materialize(
                keep_latest_per_key(
                    logs.unionByName(existing), selected_logs.keys, VERSION_ORDER
                )
            )
            logs = logs.join(latest, "file_id", "left_semi")
            superseded = existing.join(latest, "file_id", "left_anti")
        reports = union_all(
            [match_tags(batch).where(col("source_name") != charge.SOURCE), logs]
        )
        feed_workbooks = batch.replace(workbooks=reports).workbooks_of(*feeds)
        feed_workbooks = feed_workbooks.withColumn(
            "received_at", lit(run_at or datetime.now(UTC))
        )
        ingested = ingest_uploads(
            batch, run, feed_workbooks, partial(_get_or_decode_cells, batch_id=batch_id)
        )
        # A raw file always holds a complete workbook, so the file hash can serve as the cell digest.
        workbooks = ingested["workbooks"].selectExpr(
            "*", "bigint(NULL) AS cell_count", "file_sha256 AS cell_digest"
        )
        load_changed(
            ingested, run, _STREAM_NAME, workbooks, feeds, withdrawn=superseded
        )
        selected_logs.upsert(logs)

    follow(data, "inbox_files", warehouse, _STREAM_NAME, pace, process_batch)
    return stored_amounts(warehouse, LIVE_TARGET, "file_id AS upload_id")


def _get_or_decode_cells(
    uploads: DataFrame, run: Warehouse, batch_id: int
) -> DataFrame:
    """Decode, persist and return the cells of a batch's files. A retried batch reuses its first attempt's output."""
    spark = run.spark
    marker_dir = f"{run.root}/checkpoints/{_STREAM_NAME}/decoded"
    cells = scan_workbooks(uploads.select("site_id", "upload_id", "file_bytes"))
    marker = f"{marker_dir}/{batch_id}"
    if not exists(spark, marker):
        run.save(cells, "cells")
        publish_text(spark, marker, run.run_path("cells"), marker_dir)
    return spark.read.schema(cells.schema).parquet(read_text(spark, marker))
