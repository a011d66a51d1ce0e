"""Freshness checks that verify each target has recent rows in its monitored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from hearthline.functions.dates import local_hour_start, add_hours, to_local
from hearthline.operators.batches import TARGETS
from hearthline.operators.merge import union_all
from hearthline.operators.skew import salted_join
from hearthline.runtime import materialize
from hearthline.settings import FreshnessCheck, plant_settings

CHARGE_TABLE = "charge_data"
DUE_MINUTE = 5

RUN_KEY = ["site_id", "checked_at", "run_id"]
MONITORED_TABLE_KEY = ["site_id", "table_name", "target_name"]


def due_checks(
    hours: DataFrame,
    checks: Sequence[FreshnessCheck] = (),
    ignore_schedule: bool = False,
) -> DataFrame:
    """Expand each row to one row per table due at its ``hour_start``, adding ``window_hours`` and ``window_start``.

    ``checks`` defaults to the checks in the plant settings.
    """
    check_structs = ", ".join(
        f"struct('{check.table}' AS table_name, {check.window_hours} AS window_hours, "
        f"array({', '.join(map(str, check.due_hours))}) AS due_hours)"
        for check in checks or plant_settings().checks
    )
    rows = hours.selectExpr("*", f"inline(array({check_structs}))")
    if not ignore_schedule:
        rows = rows.where(array_contains("due_hours", F.hour(to_local("hour_start"))))
    return rows.withColumn(
        "window_start", add_hours("hour_start", -col("window_hours"))
    ).drop("due_hours")


def count_due_checks(after: Column, until: Column) -> Column:
    """Count the per-table checks that are due in the interval ``(after, until]``."""
    checks_per_hour = lit(
        [
            sum(hour in check.due_hours for check in plant_settings().checks)
            for hour in range(24)
        ]
    )
    first_due = unix_seconds(local_hour_start(after)) + 60 * DUE_MINUTE
    due_seconds = sequence(
        first_due, greatest(first_due, unix_seconds(until)), lit(3600)
    )
    due_times = F.filter(
        transform(due_seconds, timestamp_seconds),
        lambda due: (due > after) & (due <= until),
    )
    return aggregate(
        due_times,
        lit(0).cast("bigint"),
        lambda acc, due: acc + checks_per_hour[F.hour(to_local(due))],
    )


def run_checks(
    runs: DataFrame,
    stored: DataFrame,
    checks: Sequence[FreshnessCheck] = (),
    ignore_schedule: bool = False,
) -> DataFrame:
    """Return the ``status``, windowed ``row_count`` and ``latest`` row timestamp per run, due table and target.

    A check window covers a number of full hours plus the partial hour up to the run. Full hours are counted from
    hourly aggregates and the partial hour from a running count, which avoids a range join between runs and rows.
    """
    checks = checks or plant_settings().checks
    stack_args = ", ".join(f"'{target}', {target}_error" for target in TARGETS)
    probes = due_checks(
        runs.withColumn("hour_start", local_hour_start("checked_at")),
        checks,
        ignore_schedule,
    )
    probes = probes.selectExpr(
        *RUN_KEY,
        "mail_ok",
        "table_name",
        "hour_start",
        "window_hours",
        "window_start",
        "checked_at AS at",
        f"stack({len(TARGETS)}, {stack_args}) AS (target_name, error_text)",
    )
    rows = stored.where(
        col("table_name").isin([check.table for check in checks])
    ).select(
        *MONITORED_TABLE_KEY,
        local_hour_start("date_time").alias("hour_start"),
        "date_time",
    )
    hour_key = [*MONITORED_TABLE_KEY, "hour_start"]
    agg_exprs = [
        count("date_time").alias("row_count"),
        F.max("date_time").alias("latest"),
    ]

    hourly = (
        union_all([rows, probes.select(*hour_key, "window_hours")])
        .groupBy(*hour_key)
        .agg(*agg_exprs, F.max("window_hours").alias("window_hours"))
    )
    hourly_window = Window.partitionBy(*MONITORED_TABLE_KEY).orderBy(
        unix_seconds("hour_start")
    )
    full_hours_row_count = coalesce(
        *(
            when(
                col("window_hours") == hours,
                F.sum("row_count").over(hourly_window.rangeBetween(-3600 * hours, -1)),
            )
            for hours in sorted({check.window_hours for check in checks})
        )
    )
    prior_totals = hourly.withColumns(
        {
            "row_count": full_hours_row_count,
            "latest": F.max("latest").over(
                hourly_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).where("window_hours IS NOT NULL")

    # Nulls sort first, so prior totals (null ``at``) lead each hour and a run follows rows with the same timestamp.
    timeline = union_all(
        [
            probes,
            rows.groupBy(*hour_key, col("date_time").alias("at")).agg(*agg_exprs),
            prior_totals,
        ]
    )
    running_window = (
        Window.partitionBy(*hour_key)
        .orderBy("at", "run_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = timeline.withColumns(
        {
            "row_count": F.sum("row_count").over(running_window),
            "latest": F.max("latest").over(running_window),
        }
    )
    return running_totals.where("run_id IS NOT NULL").selectExpr(
        *RUN_KEY,
        "mail_ok",
        "table_name",
        "target_name",
        "window_start",
        "checked_at AS window_end",
        "error_text",
        "CASE WHEN error_text IS NOT NULL THEN 'ERROR' WHEN row_count > 0 THEN 'OK' ELSE 'MISSING' END AS status",
        "CASE WHEN error_text IS NULL THEN coalesce(row_count, 0) END AS row_count",
        "CASE WHEN error_text IS NULL THEN latest END AS latest",
    )


def summarize_runs(results: DataFrame) -> DataFrame:
    """Aggregate check results to one row per run, with its furnace ``observation`` and alert ``lines``.

    The observation is AVAILABLE if any target has charge rows, and MISSING only if all targets were reachable and
    have none, so a database error is never mistaken for missing data. A table that fails its check on any target
    gets a line for every target.
    """
    charge_filter = f"FILTER (WHERE table_name = '{CHARGE_TABLE}')"
    line_struct = struct(
        "table_name",
        "target_name",
        "status",
        "window_start",
        "window_end",
        "row_count",
        "latest",
        "error_text",
    )
    summaries = results.groupBy(*RUN_KEY, "mail_ok").agg(
        expr(
            f"""CASE WHEN bool_or(status = 'OK') {charge_filter} THEN 'AVAILABLE'
            WHEN bool_and(status = 'MISSING') {charge_filter} THEN 'MISSING' ELSE 'UNKNOWN' END AS observation"""
        ),
        sort_array(collect_list(line_struct)).alias("lines"),
    )
    return summaries.withColumn(
        "lines",
        expr(
            "filter(lines, line -> exists(lines, other -> other.table_name = line.table_name AND other.status != 'OK'))"
        ),
    )


def run_recent_checks(
    runs: DataFrame,
    stored: DataFrame,
    summarize: Callable[[DataFrame], DataFrame] = lambda results: results,
) -> DataFrame:
    """Like :func:`run_checks`, but optimized for runs that cover a small part of the stored history.

    Only rows within the time range of the runs' windows are counted. Older rows are read only to backfill ``latest``
    for tables with no rows in that range, and only for the results that ``summarize`` keeps.
    """
    start, end = _window_bounds(runs, plant_settings().checks)
    results = materialize(
        summarize(run_checks(runs, stored.where(col("date_time").between(start, end))))
    )
    needs_backfill = expr("latest IS NULL AND status = 'MISSING'")
    stale_tables = [
        row.table_name
        for row in results.where(needs_backfill)
        .select("table_name")
        .distinct()
        .collect()
    ]
    if not stale_tables:
        return results
    older = stored.where(
        col("table_name").isin(stale_tables) & (col("date_time") < start)
    )
    last_seen = older.groupBy(*MONITORED_TABLE_KEY).agg(
        F.max("date_time").alias("long_ago")
    )
    joined = salted_join(
        results, last_seen, MONITORED_TABLE_KEY, spread_by="run_id", how="left"
    )
    return joined.withColumn(
        "latest", when(needs_backfill, col("long_ago")).otherwise(col("latest"))
    ).drop("long_ago")


def observe_furnaces(runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``observation`` of each scheduled run, reading only rows in the time range of the runs' windows."""
    runs = runs.where("NOT is_manual")
    checks = [check for check in plant_settings().checks if check.table == CHARGE_TABLE]
    if not checks:
        raise ValueError(
            f"a furnace's state cannot be told without a check on {CHARGE_TABLE}"
        )
    recent = stored.where(col("date_time").between(*_window_bounds(runs, checks)))
    return summarize_runs(run_checks(runs, recent, checks)).drop("lines")


def _window_bounds(
    runs: DataFrame, checks: Sequence[FreshnessCheck]
) -> tuple[Column, Column]:
    """Return start and end timestamps that cover all the runs' windows, as literals to allow predicate pushdown."""
    start_seconds, end_seconds = runs.agg(
        unix_seconds(F.min("checked_at")), unix_seconds(F.max("checked_at")) + 1
    ).first()
    max_window_hours = max(check.window_hours for check in checks)
    return add_hours(
        timestamp_seconds(lit(start_seconds)), -max_window_hours - 1
    ), timestamp_seconds(lit(end_seconds))
