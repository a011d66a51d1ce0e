"""Raw file ingestion jobs: decode workbooks and load them into the tables through the feeds."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from hearthline.feeds import charge
from hearthline.feeds.base import PART_COLUMN, Feed, FeedRun, ParsedFeed, LoadScope
from hearthline.feeds.runner import FEEDS, validate_feed_names, publish, run_feeds
from hearthline.feeds.uploads import find_latest_charge_logs, match_tags, ingest_uploads
from hearthline.functions.filenames import is_excel_name
from hearthline.functions.numbers import row_total
from hearthline.operators.merge import union_all
from hearthline.runtime import materialize, scratch_scope
from hearthline.settings import PlantSettings, use_settings
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.folders import land_uploads
from hearthline.sources.tables import PlantData
from hearthline.sources.xlsx import scan_workbooks

_LOAD_METRICS = ("rows_found", "rows_stored", "amount_sum")


def workbook_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write inbox workbooks to a landing folder and decode them into a cell table; a corrupt file yields one row."""
    uploads = PlantData(spark, data_dir)["inbox_files"].where(
        is_excel_name(col("file_name"))
    )
    with scratch_scope(spark):
        cells = _decode_uploads(uploads, Warehouse(spark, out_dir))
    return cells.select(
        "upload_id",
        "sheet_idx",
        "row_no",
        "col_no",
        "site_id",
        "sheet_name",
        "kind",
        "txt",
        "num",
        "ts",
    )


def daily_charge_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest charge log per site and day from the inbox, and return one audited outcome for each.

    If that file is invalid, the day fails: falling back to an older upload would silently miss the last charges.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def load_and_audit(feed: Feed, run: FeedRun, reading: ParsedFeed) -> DataFrame:
        return charge.build_load_audit(
            run, reading.layouts, publish(feed, run, reading)
        )

    with scratch_scope(spark):
        loads = run_feeds(
            ingest_uploads(
                data, warehouse, find_latest_charge_logs(data), _decode_uploads
            ),
            warehouse,
            ["charge"],
            load_and_audit,
        )["charge"]
        outcomes = loads.selectExpr(
            "site_id",
            "report_date",
            "file_id AS upload_id",
            "coalesce(error, 'succeeded') AS outcome",
            "row_count AS charges",
            "total_mt",
            "file_sha256",
        )
        return warehouse.save(outcomes, "outcomes")


def inbox_ingest_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
    days: tuple[date, date] | None = None,
    run_at: datetime | None = None,
    settings: PlantSettings | None = None,
) -> DataFrame:
    """Ingest raw inbox workbooks into the tables through the feeds, and return one outcome per file and feed.

    A file matches every source whose tag appears in its name, and recency is determined by modification time. Dates
    of sheets named by day are resolved backwards from ``run_at``, which defaults to now. For a loaded file,
    ``rows_found`` is the number of rows it would produce in isolation, while ``rows_stored`` and ``amount_sum``
    cover the final rows that it contributes.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    scope = LoadScope(days)
    feeds = validate_feed_names(feeds)
    with use_settings(settings), scratch_scope(spark):
        matches = materialize(match_tags(data))
        source_feeds = data["sheet_specs"].select("source_name", "feed").distinct()
        reports = union_all(
            [
                matches.where(col("source_name") != charge.SOURCE),
                find_latest_charge_logs(data),
            ]
        )
        selected_workbooks = data.replace(workbooks=reports).workbooks_of(*feeds)
        selected_workbooks = selected_workbooks.withColumn(
            "received_at", lit(run_at or datetime.now(UTC))
        )
        ingested = ingest_uploads(data, warehouse, selected_workbooks, _decode_uploads)
        metrics = union_all(
            list(
                run_feeds(
                    ingested, warehouse, feeds, _load_and_collect_metrics, scope
                ).values()
            )
        )

        join_keys = ["file_id", "feed"]
        matched_feeds = (
            matches.join(source_feeds, "source_name").select(*join_keys).distinct()
        )
        read_status = (
            ingested["workbooks"]
            .join(source_feeds, "source_name")
            .select(*join_keys, "is_readable")
            .distinct()
        )
        files = data["inbox_files"].select(
            col("upload_id").alias("file_id"), "site_id", "file_name"
        )
        outcome = when(~is_excel_name(col("file_name")), "ignored").otherwise(
            expr("""CASE
            WHEN feed IS NULL THEN 'unmatched'
            WHEN is_readable IS NULL THEN 'passed_over'
            WHEN NOT is_readable THEN 'unreadable'
            WHEN rows_found > 0 THEN 'loaded'
            ELSE 'no_rows'
        END""")
        )
        outcomes = (
            files.join(matched_feeds, "file_id", "left")
            .join(read_status, join_keys, "left")
            .join(metrics, join_keys, "left")
            .select(
                col("file_id").alias("upload_id"),
                "feed",
                "site_id",
                outcome.alias("outcome"),
                *_LOAD_METRICS
            )
            .fillna({"feed": "", **dict.fromkeys(_LOAD_METRICS, 0)})
        )
        return warehouse.save(outcomes.where(col("feed").isin("", *feeds)), "outcomes")


def _load_and_collect_metrics(
    feed: Feed, run: FeedRun, reading: ParsedFeed
) -> DataFrame:
    entries = materialize(reading.entries)
    published_rows = publish(
        feed, run, ParsedFeed(reading.layouts, entries, reading.findings)
    )
    per_file_rows = feed.resolve_days(
        run,
        entries.withColumn(PART_COLUMN, col("file_id")),
        run.scope.covers(),
        [PART_COLUMN],
    )
    stored_amounts = [
        feed.table_rows(table, published_rows).select(
            "file_id",
            row_total(name for name in payload if name in feed.measures).alias(
                "amount"
            ),
        )
        for table, payload in feed.payloads.items()
    ]
    return materialize(
        union_all([per_file_rows.select("file_id", "is_stored"), *stored_amounts])
        .groupBy("file_id")
        .agg(
            lit(feed.name).alias("feed"),
            count_if("is_stored").alias("rows_found"),
            count("amount").alias("rows_stored"),
            F.sum("amount").alias("amount_sum"),
        )
    )


def _decode_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.save(
        scan_workbooks(land_uploads(uploads, warehouse.run_path("landed"))), "cells"
    )
