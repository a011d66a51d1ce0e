"""Jobs that track changes between saved versions of a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, max_by, struct, when

from hearthline.feeds import hot_metal, sinter
from hearthline.feeds.base import LOOKBACK_DAYS
from hearthline.feeds.readings import read_cast_entries, read_sinter_samples
from hearthline.functions.dates import local_day
from hearthline.operators.diffs import count_cell_changes
from hearthline.operators.ordered import Series, keep_latest_per_key, label_streaks
from hearthline.operators.sheets import VERSION_ORDER
from hearthline.runtime import materialize, scratch_scope
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

LATEST_FINGERPRINTS = TableSpec(
    "sinter_latest_fingerprints", sinter.HALF_SHIFT_KEYS, "anchor"
)


def revision_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells added, removed, retyped to the same number, or overwritten per workbook version and sheet."""
    data = PlantData(spark, data_dir)
    return count_cell_changes(data["sheet_cells"], data["workbooks"])


def sinter_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the change log of sinter results: each half-shift's first sample and every later correction to it."""
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    with scratch_scope(spark):
        samples = materialize(sinter.get_latest_samples(read_sinter_samples(data)))
        labelled = label_streaks(
            samples,
            Series.in_time(sinter.HALF_SHIFT_KEYS, *VERSION_ORDER),
            "fingerprint",
        )
        changes = labelled.where("streak_row = 1").selectExpr(
            *sinter.HALF_SHIFT_KEYS,
            "int(streak_no) AS change_no",
            "if(streak_no = 1, 'event', 'correction') AS change_kind",
            "file_id",
            "row_no",
            *sinter.MEASURES,
            "fingerprint",
        )
        change_log = warehouse.save(changes, "sinter_changes")
    latest = keep_latest_per_key(
        change_log, sinter.HALF_SHIFT_KEYS, ["change_no"]
    ).select(*sinter.HALF_SHIFT_KEYS, "fingerprint", "file_id")
    warehouse.table(LATEST_FINGERPRINTS).upsert(latest)
    return change_log.drop("fingerprint")


def backfill_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return casts entered or corrected outside the watcher's lookback window, with the date of their backfill."""
    entries = read_cast_entries(PlantData(spark, data_dir))
    within_lookback = datediff(local_day("fetched_at"), local_day("date_time")).between(
        0, LOOKBACK_DAYS
    )
    payload = struct(*hot_metal.PAYLOAD_COLUMNS)
    sort_key = struct(*hot_metal.ENTRY_ORDER)
    versions = entries.groupBy(*hot_metal.CAST_TABLE.keys).agg(
        max_by(payload, sort_key).alias("latest"),
        max_by(payload, when(within_lookback, sort_key)).alias("watched"),
    )
    diff_count_sql = " + ".join(
        f"int(latest.{name} IS DISTINCT FROM watched.{name})"
        for name in hot_metal.PAYLOAD_COLUMNS
    )
    backlog = versions.where("latest IS DISTINCT FROM watched").withColumn(
        "cast_day", local_day("latest.date_time")
    )
    return backlog.selectExpr(
        *hot_metal.CAST_TABLE.keys,
        "if(watched IS NULL, 'missing', 'stale') AS problem",
        "cast_day",
        f"CASE WHEN watched IS NOT NULL THEN {diff_count_sql} END AS differing",
        "next_day(cast_day, 'Sunday') AS backfill_sunday",
    )
