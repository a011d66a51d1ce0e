"""Incrementally update the alert version log, at a cost proportional to new checks rather than the full history.

A late-arriving check can change the alerts of all later checks, so those are recomputed. This requires the monitor's
state before the late check at every relevant point in time. A short streak of AVAILABLE checks resets the state
regardless of history, so the replay starts at the most recent such streak and older checks are not read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from hearthline.functions.dates import local_day
from hearthline.monitoring.alert_log import build_alert_versions
from hearthline.monitoring.availability import (
    RUN_KEY,
    summarize_runs,
    run_recent_checks,
)
from hearthline.monitoring.furnace import Thresholds
from hearthline.operators.skew import salted_join
from hearthline.runtime import materialize, scratch_scope
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse

ARRIVED_CHECKS = TableSpec("arrived_checks", RUN_KEY, "checked_at")
ALERT_LOG = TableSpec("alert_log", [*RUN_KEY, "known_at"], "checked_at")
ACTIVE_ALERTS = TableSpec("standing_alerts", RUN_KEY, "checked_at")


def with_arrival_times(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return scheduled runs with ``arrived_at`` set to their earliest receipt time, falling back to ``checked_at``."""
    first_receipts = receipts.groupBy("run_id").agg(
        F.min("received_at").alias("arrived_at")
    )
    scheduled = runs.where("NOT is_manual").join(first_receipts, "run_id", "left")
    return scheduled.withColumn("arrived_at", coalesce("arrived_at", "checked_at"))


def is_current_at(as_of: Column) -> Column:
    """Return whether a log entry was its check's current version at ``as_of``. At most one entry per check matches."""
    return (col("known_at") <= as_of) & coalesce(col("known_until") > as_of, lit(True))


class AlertStore:
    """Warehouse tables for the alert log (``entries``), active alerts (``standing``) and check results (``checks``)."""

    def __init__(self, warehouse: Warehouse, thresholds: Thresholds = Thresholds()):
        self.checks, self.entries, self.standing = map(
            warehouse.table, (ARRIVED_CHECKS, ALERT_LOG, ACTIVE_ALERTS)
        )
        self._spark = warehouse.spark
        self._thresholds = thresholds

    def take(self, runs: DataFrame, stored: DataFrame) -> None:
        """Check the ``stored`` rows for runs that are new or whose arrival time changed, and record the results."""
        with scratch_scope(self._spark):
            runs = materialize(runs)
            if self.checks.exists():
                runs = materialize(
                    runs.join(
                        self.checks.read_around(runs),
                        [*RUN_KEY, "arrived_at"],
                        "left_anti",
                    )
                )
                if runs.isEmpty():
                    return
            summaries = summarize_runs(run_recent_checks(runs, stored)).join(
                runs.select(*RUN_KEY, "arrived_at"), RUN_KEY
            )
            self.record(
                materialize(
                    summaries.selectExpr(
                        "* EXCEPT (lines)",
                        "array_join(array_distinct(lines.table_name), ',') AS affected",
                    )
                )
            )

    def record(self, new_checks: DataFrame) -> None:
        """Record materialized checks with the input schema of :func:`build_alert_versions`, in any order.

        Each site's log entries are rewritten from its earliest new check onward.
        """
        checks = self.checks_to_replay(new_checks)
        recomputed = checks.where("checked_at >= cut").selectExpr(
            *RUN_KEY, "mail_ok AS delivered"
        )
        versions = build_alert_versions(checks, self._thresholds)
        versions = materialize(
            versions.join(recomputed, RUN_KEY, "left_semi").select(versions.columns)
        )
        self.entries.rewrite(
            recomputed,
            lambda existing: versions.unionByName(
                existing.join(recomputed, RUN_KEY, "left_anti")
            ),
            versions.limit(0),
        )
        alerts = versions.where(
            "known_until IS NULL AND alert_kind IS NOT NULL"
        ).select(*RUN_KEY, "alert_kind", "affected")
        self.standing.upsert(alerts.join(recomputed, RUN_KEY), deletes=recomputed)
        # Upsert the checks last, so that a retry after an earlier failure rewrites the same entries.
        self.checks.upsert(new_checks)

    def checks_to_replay(self, new_checks: DataFrame) -> DataFrame:
        """Return the checks needed to recompute alerts from each site's earliest new check (``cut``) onward.

        Older partitions are read only if some site has no replay start in the recent ones.
        """
        cutoffs = new_checks.groupBy("site_id").agg(F.min("checked_at").alias("cut"))
        if not self.checks.exists():
            return materialize(_join_site_summary(new_checks, cutoffs))
        recent, older = self.checks.read_split(new_checks)
        checks = materialize(
            _join_site_summary(
                new_checks.unionByName(recent.join(new_checks, RUN_KEY, "left_anti")),
                cutoffs,
            )
        )
        starts = _find_replay_starts(checks, self._thresholds.up)
        sites_without_start = starts.where("start IS NULL").select("site_id", "cut")
        if older is not None and not sites_without_start.isEmpty():
            checks = checks.unionByName(
                materialize(_join_site_summary(older, sites_without_start))
            )
            starts = _find_replay_starts(checks, self._thresholds.up)
        return materialize(
            _join_site_summary(checks, starts.drop("cut"))
            .where("(checked_at < start) IS NOT TRUE")
            .drop("start")
        )


def _join_site_summary(checks: DataFrame, summary: DataFrame) -> DataFrame:
    return salted_join(checks, summary, ["site_id"], spread_by="run_id")


def _find_replay_starts(checks: DataFrame, streak_length: int) -> DataFrame:
    """Return each site's ``start`` of the last ``streak_length`` consecutive AVAILABLE checks before ``cut``, or null.

    A streak counts only if all its checks arrived no later than the first arrival among checks at or after ``cut``.
    The window is partitioned by day, so streaks spanning midnight are missed. This is safe because an earlier start
    produces the same entries.
    """
    deadlines = (
        checks.where("checked_at >= cut")
        .groupBy("site_id")
        .agg(F.min("arrived_at").alias("needed_by"))
    )
    is_eligible = expr(
        "observation = 'AVAILABLE' AND checked_at < cut AND arrived_at <= needed_by"
    )
    day_window = Window.partitionBy("site_id", local_day("checked_at")).orderBy(
        "checked_at", "run_id"
    )
    eligible_count = count_if(is_eligible).over(
        day_window.rowsBetween(0, streak_length - 1)
    )
    candidates = _join_site_summary(checks, deadlines).withColumn(
        "start", when(eligible_count == streak_length, col("checked_at"))
    )
    return materialize(
        candidates.groupBy("site_id", "cut").agg(F.max("start").alias("start"))
    )
