"""Jobs that report on feeds without having to load their tables: data quality findings, orphaned rows and metric points."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size, struct

from hearthline.feeds.base import PART_COLUMN, Feed, FeedRun, ParsedFeed
from hearthline.feeds.runner import (
    FEEDS,
    Outputs,
    validate_feed_names,
    load_feeds,
    run_feeds,
    select_sheets,
)
from hearthline.feeds.stock import SINTER_SOURCE
from hearthline.feeds.stored import filled_amounts, row_identity, sum_of
from hearthline.operators.merge import union_all
from hearthline.operators.sheets import VERSION_ORDER, expected_sheets
from hearthline.operators.skew import hot_key_join
from hearthline.runtime import (
    materialize,
    materialize_with_parallelism,
    materialize_result,
    scratch_scope,
)
from hearthline.sinks.points import POINT_KEY, get_points_table
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

FINDINGS = TableSpec(
    "feed_findings", ("fetched_at", "file_id", "spec_id", "finding"), "fetched_at"
)


def feed_findings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Count the items that each feed skips, drops or rejects, validating each workbook independently.

    The run's ``quarantine`` output lists the individual findings with their sheet, row and the affected code, field,
    cast number or anchor. Revalidating a workbook replaces its previous findings.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(FINDINGS)
    replace_keys = ["file_id", "spec_id"]

    def list_findings(feed: Feed, run: FeedRun, reading: ParsedFeed) -> DataFrame:
        finding_dfs = [
            *feed.sheet_findings(run, reading),
            *feed.workbook_findings(run, reading.entries),
        ]
        return materialize_with_parallelism(
            union_all(finding_dfs).withColumn("feed", lit(feed.name)), reading.tasks
        )

    with scratch_scope(spark):
        selection = select_sheets(data, validate_feed_names(feeds), findings_only=True)
        findings_by_feed = run_feeds(
            data, warehouse, feeds, list_findings, selection=selection, single_use=True
        )
        findings = union_all(list(findings_by_feed.values()))
        workbooks = data.workbooks_of(*feeds)
        nonempty_files = (
            data["sheet_cells"]
            .select("file_id", lit(True).alias("has_cells"))
            .distinct()
        )
        enriched = findings.join(
            workbooks.select("file_id", "fetched_at").join(
                nonempty_files, "file_id", "left"
            ),
            "file_id",
        )
        classified = enriched.selectExpr(
            "* EXCEPT (has_cells, problem)",
            "if(has_cells, problem, 'no_cells') AS finding",
        )
        counts = (
            warehouse.save(classified, "quarantine")
            .groupBy(*FINDINGS.keys, "site_id", "feed")
            .agg(F.sum("occurrences").alias("items"))
        )
    validated = expected_sheets(
        workbooks, data["sheet_specs"].where(col("feed").isin(*feeds))
    )
    table.rewrite(
        workbooks,
        lambda existing: counts.unionByName(
            existing.join(validated, replace_keys, "left_anti")
        ),
        counts.limit(0),
    )
    return table.read().drop("fetched_at")


def orphaned_rows(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Find loaded rows that are no longer in their source report, since loads do not propagate row deletions.

    A row is orphaned if its file was later modified and the latest non-empty version, loaded on its own, has no row
    with the same key. Versions without a modification time are skipped, as is sinter stock, which has delete markers.
    """
    data = PlantData(spark, data_dir)
    report_key = ["site_id", "source_name", "file_path"]

    def find_orphans() -> DataFrame:
        versions = materialize(
            data["workbooks"].join(
                data["sheet_cells"].select("file_id").distinct(), "file_id"
            )
        )
        latest = (
            versions.fillna(0, ["mtime"])
            .groupBy(*report_key)
            .agg(F.max(struct("mtime", *VERSION_ORDER)).alias("last"))
        )
        outdated = materialize(
            hot_key_join(versions, latest, report_key, spread_by="file_id")
            .where(f"last.mtime > mtime AND source_name != '{SINTER_SOURCE}'")
            .selectExpr("file_id", f"last.file_id AS {PART_COLUMN}")
        )
        orphans_by_feed = run_feeds(
            data,
            Warehouse(spark),
            feeds,
            partial(_find_feed_orphans, outdated=outdated),
        )
        return (
            union_all(list(orphans_by_feed.values()))
            .withColumns(
                {
                    "filled": size("amounts"),
                    "amount_sum": sum_of("amounts"),
                }
            )
            .drop("amounts")
            .withColumnRenamed(PART_COLUMN, "last_file_id")
        )

    return materialize_result(spark, find_orphans)


def _find_feed_orphans(
    feed: Feed, run: FeedRun, reading: ParsedFeed, outdated: DataFrame
) -> DataFrame:
    """Find one feed's orphaned rows.

    ``outdated`` maps each superseded workbook to the file ID of its latest version, held in ``PART_COLUMN``.
    """
    entries = materialize_with_parallelism(reading.entries, reading.tasks)
    latest_entries = entries.withColumn(PART_COLUMN, col("file_id")).join(
        outdated, PART_COLUMN, "left_semi"
    )
    latest_keys = (
        feed.resolve(run, latest_entries, [PART_COLUMN])
        .where("is_stored")
        .select(PART_COLUMN, *feed.keys)
    )

    def filter_orphans(rows: DataFrame) -> DataFrame:
        return (
            rows.join(outdated, "file_id")
            .join(latest_keys, [PART_COLUMN, *feed.keys], "left_anti")
            .drop(PART_COLUMN)
        )

    orphans = materialize_with_parallelism(
        feed.resolve_chosen(run, entries, filter_orphans), reading.tasks
    )
    return union_all(
        [
            rows.join(outdated, "file_id").select(
                *row_identity(table),
                lit(feed.name).alias("feed"),
                "file_id",
                PART_COLUMN,
                filled_amounts(rows).alias("amounts"),
            )
            for table in feed.tables
            for rows in [feed.table_rows(table, orphans)]
        ]
    )


def feed_metric_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_tables: bool = False,
) -> DataFrame:
    """Write chemistry, production, casts, stock and dust as time-series points and return one row per point and field.

    Points contain the sheet values before the material master and load rules are applied. If ``with_tables`` is set,
    the same pass also loads those feeds' tables.
    """
    warehouse = Warehouse(spark, out_dir)
    feeds = [feed for feed in FEEDS.values() if feed.measurement]
    outputs = Outputs(tables=with_tables, points=True)
    load_feeds(
        PlantData(spark, data_dir),
        warehouse,
        [feed.name for feed in feeds],
        outputs=outputs,
    )
    points = union_all(
        [get_points_table(warehouse, feed.measurement).read() for feed in feeds]
    )
    return points.select(
        "measurement", *POINT_KEY, explode("fields").alias("field_name", "amount")
    )
