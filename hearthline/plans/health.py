"""System health jobs: data freshness, furnace outages, alerting, replica drift and load reliability."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    inline,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from hearthline.functions.dates import local_day, local_hour_start, to_instant
from hearthline.monitoring.alert_store import (
    AlertStore,
    is_current_at,
    with_arrival_times,
)
from hearthline.monitoring.availability import (
    DUE_MINUTE,
    RUN_KEY,
    summarize_runs,
    due_checks,
    observe_furnaces,
    run_checks,
    run_recent_checks,
)
from hearthline.monitoring.furnace import (
    STATE_COLUMNS,
    Thresholds,
    apply_alert_suppression,
    summarize_outages,
    track_confirmations,
    track_status,
)
from hearthline.operators.batches import with_key_time
from hearthline.operators.merge import union_all
from hearthline.operators.replicas import find_drift
from hearthline.runtime import materialize, scratch_scope
from hearthline.sinks.audit import summarize_load_events
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from hearthline.streaming.microbatch import rewind

ALERTS = TableSpec("alerts", RUN_KEY, "checked_at")
MONITOR_HISTORY = TableSpec("monitor_history", RUN_KEY, "checked_at")


def expected_check_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's expected check windows with the run count for that hour; 0 means the check was skipped."""
    runs = PlantData(spark, data_dir)["check_runs"].where("NOT is_manual")
    run_hours = runs.select(
        "site_id", "run_id", unix_seconds(local_hour_start("checked_at")).alias("hour")
    )
    site_ranges = run_hours.groupBy("site_id").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    days = site_ranges.selectExpr(
        "*", "explode(sequence(first, last, 86400)) AS start"
    ).repartition("site_id", "start")
    hour_spine = days.selectExpr(
        "site_id", "explode(sequence(start, least(start + 86399, last), 3600)) AS hour"
    )
    run_counts = (
        union_all([run_hours, hour_spine])
        .groupBy("site_id", "hour")
        .agg(count("run_id").alias("runs"))
    )
    return due_checks(
        run_counts.withColumn("hour_start", timestamp_seconds("hour"))
    ).selectExpr(
        "site_id",
        f"timestamp_seconds(hour + 60 * {DUE_MINUTE}) AS due_at",
        "table_name",
        "window_hours",
        "window_start",
        "runs",
    )


def availability_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every scheduled check per due table and target, regardless of furnace state."""
    data = PlantData(spark, data_dir)
    return run_checks(
        data["check_runs"].where("NOT is_manual"), data["stored_rows"]
    ).select(
        "run_id",
        "table_name",
        "target_name",
        "site_id",
        "window_start",
        "window_end",
        "status",
        "row_count",
        "latest",
    )


def furnace_state_history(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each furnace's status after every scheduled check, with the streak counts that drive transitions."""
    data = PlantData(spark, data_dir)
    return track_status(
        observe_furnaces(data["check_runs"], data["stored_rows"]), thresholds=thresholds
    ).selectExpr(
        "run_id",
        "site_id",
        "checked_at",
        "observation",
        "status",
        f"if(status = 'NORMAL', streak, {thresholds.down}) AS missing_streak",
        "if(status = 'NORMAL', 0, streak) AS available_streak",
    )


def outage_episodes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per furnace shutdown with its start, detection, email confirmation and end times."""
    data = PlantData(spark, data_dir)
    return summarize_outages(
        track_status(
            observe_furnaces(data["check_runs"], data["stored_rows"]),
            thresholds=thresholds,
        )
    )


def availability_monitor_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Process new scheduled checks incrementally and return all alerts raised so far.

    State is persisted for every check. A late-arriving check is inserted in event-time order and subsequent checks
    are replayed, so it raises its own alert and may shift a shutdown's boundaries. Alerts are written to a table,
    at most one per check; sending emails is left to downstream consumers.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    alerts = warehouse.table(ALERTS)
    history = warehouse.table(MONITOR_HISTORY)
    runs = data["check_runs"].where("NOT is_manual")
    prior_state = None
    with scratch_scope(spark):
        if history.exists():
            runs = materialize(runs.join(history.read(), RUN_KEY, "left_anti"))
        run_summaries = summarize_runs(run_recent_checks(runs, data["stored_rows"]))
        if history.exists():
            prior_state, runs_to_replay = rewind(
                history, runs, ["site_id"], tiebreak=["run_id"]
            )
            run_summaries = run_summaries.unionByName(
                runs_to_replay.select(run_summaries.columns)
            )
        run_states = materialize(
            track_confirmations(run_summaries, prior_state, thresholds)
        )
        # Write state last: if the job fails between the two writes, a retry upserts the same alerts idempotently.
        alerts.upsert(
            apply_alert_suppression(run_states), deletes=run_states.select(*RUN_KEY)
        )
        history.upsert(run_states.select(*run_summaries.columns, *STATE_COLUMNS))
    return alerts.read().drop("lines")


def late_check_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrived_by: datetime | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Update and return the versioned log of alerts raised, changed or retracted as checks arrive.

    A check's arrival time is its first receipt, falling back to its event time. Each version is valid from
    ``known_at`` to ``known_until``, and current versions are also stored in ``standing_alerts``. Each call processes
    the new checks that arrived by the ``arrived_by`` cutoff. Only those checks are evaluated against the data, and
    their sites are replayed from the last healthy streak before them. No email is sent.
    """
    data = PlantData(spark, data_dir)
    store = AlertStore(Warehouse(spark, out_dir), thresholds)
    runs = with_arrival_times(data["check_runs"], data["check_arrivals"])
    store.take(
        runs.where(col("arrived_at") <= lit(arrived_by)) if arrived_by else runs,
        data["stored_rows"],
    )
    return store.entries.read()


def daily_alert_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compare each day's alerts as of end of day (local midnight) with their current versions.

    Identifies daily reports made stale by late-arriving checks. Returns one row per site and day whose checks ever
    had an alert, with the end-of-day count (``reported``), the current count (``standing``), the number of alerts
    since raised, changed or retracted, and the time of the day's last log entry (``settled_at``). The alert log is
    refreshed first.
    """
    alert_log = late_check_replay(spark, data_dir, out_dir, thresholds=thresholds)
    day_end = to_instant(date_add("check_day", 1))
    alert_kind = col("alert_kind")
    checks = (
        alert_log.withColumn("check_day", local_day("checked_at"))
        .groupBy("site_id", "check_day", "run_id")
        .agg(
            F.max(when(is_current_at(day_end), alert_kind)).alias("old_kind"),
            F.max(when(isnull("known_until"), alert_kind)).alias("new_kind"),
            F.max("known_at").alias("known_at"),
        )
    )
    return checks.groupBy("site_id", "check_day").agg(
        count("old_kind").alias("reported"),
        count("new_kind").alias("standing"),
        expr("count_if(old_kind IS NULL AND new_kind IS NOT NULL) AS raised_later"),
        expr("count_if(old_kind != new_kind) AS changed_later"),
        expr("count_if(old_kind IS NOT NULL AND new_kind IS NULL) AS withdrawn_later"),
        F.max("known_at").alias("settled_at"),
    )


def availability_manual_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every table for each manual run, ignoring schedule and furnace state, and return the alert lines."""
    data = PlantData(spark, data_dir)
    results = run_checks(
        data["check_runs"].where("is_manual"), data["stored_rows"], ignore_schedule=True
    )
    alerts = Warehouse(spark, out_dir).save(
        summarize_runs(results).where("size(lines) > 0").select(*RUN_KEY, "lines"),
        "alerts",
    )
    return alerts.select("run_id", "site_id", inline("lines")).select(
        "run_id",
        "table_name",
        "target_name",
        "site_id",
        "status",
        "window_start",
        "window_end",
        "row_count",
        "latest",
        "error_text",
    )


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose rows differ between the two targets, which can drift as no transaction spans both."""
    return find_drift(
        with_key_time(PlantData(spark, data_dir)["stored_rows"])
    ).selectExpr(
        "site_id",
        "table_name",
        "row_key",
        "coalesce(cloud.date_time, edge.date_time) AS date_time",
        "CASE WHEN cloud IS NULL THEN 'only_edge' WHEN edge IS NULL THEN 'only_cloud' ELSE 'differs' END AS problem",
        "array_join(sort_array(differing), ',') AS differing_fields",
        "edge.row_id AS edge_row_id",
        "cloud.row_id AS cloud_row_id",
    )


def load_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unfinished and retried loads, and reloads of the same file, per site, target and day."""
    loads = materialize(
        summarize_load_events(PlantData(spark, data_dir)["batch_events"]).drop(
            "metadata", "file_path"
        )
    )
    file_key = ["site_id", "target_name", "file_sha256"]
    successes = loads.where("status = 'succeeded' AND file_sha256 IS NOT NULL")
    first_successes = successes.groupBy(*file_key).agg(
        F.min("started_at").alias("first_success")
    )
    group_columns = [
        "site_id",
        "target_name",
        local_day("started_at").alias("load_day"),
    ]
    return (
        loads.join(first_successes, file_key, "left")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("loads"),
            expr("count_if(status = 'succeeded') AS succeeded"),
            expr("count_if(status = 'failed') AS failed"),
            expr("count_if(status = 'running') AS unfinished"),
            expr("count_if(attempts > 1) AS retried"),
            expr("count_if(first_success < started_at) AS reloads"),
            expr(
                "coalesce(sum(row_count) FILTER (WHERE status = 'succeeded'), 0) AS rows_loaded"
            ),
            expr(
                "avg(unix_micros(completed_at) - unix_micros(started_at)) / 1E6 AS mean_seconds"
            ),
        )
    )
