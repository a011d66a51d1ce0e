"""Derive furnace status (running or shut down) from freshness check observations, with hysteresis.

No sequential replay is needed. A streak of identical observations that reaches its threshold is a trigger, and the
status after a run is set by the most recent trigger at or before that run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hearthline.monitoring.availability import RUN_KEY
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import (
    Series,
    label_streaks,
    with_preceding_max,
    rank_rows,
)
from hearthline.runtime import materialize

STATE_COLUMNS = ["status", "streak", "notified"]


@dataclass(frozen=True)
class Thresholds:
    """Consecutive observations required to declare a shutdown (``down``, MISSING) or end one (``up``, AVAILABLE)."""

    down: int = 4
    up: int = 2


def _ordered_run_series() -> Series:
    return Series.in_time(["site_id"], "checked_at", "run_id", "lead_in")


def track_status(
    observations: DataFrame,
    saved_state: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add each run's resulting ``status``, the ``streak`` toward the next transition, and the prior ``was_down`` flag.

    All runs in a shutdown, including the run that ends it, share an ``episode``. ``saved_state`` holds the last
    processed run and its state for each site with history. It is replayed as seed rows numbered by ``lead_in``.
    """
    rows = observations.withColumn("lead_in", lit(None).cast("int"))
    if saved_state is not None:
        rows = union_all([rows, _build_seed_observations(saved_state, thresholds)])
    streaks = materialize(
        label_streaks(materialize(rows), _ordered_run_series(), "observation")
    )
    is_shutdown_trigger = (
        f"(observation = 'MISSING' AND streak_row = {thresholds.down})"
    )
    is_recovery_trigger = (
        f"(observation = 'AVAILABLE' AND streak_row = {thresholds.up})"
    )
    with_triggers = with_preceding_max(
        streaks,
        _ordered_run_series(),
        last_stop=expr(f"if({is_shutdown_trigger}, position, 0)"),
        episode=expr(f"if({is_recovery_trigger}, position, 0)"),
    ).fillna(0, ["last_stop", "episode"])
    is_down = (
        f"({is_shutdown_trigger} OR last_stop > episode AND NOT {is_recovery_trigger})"
    )
    return with_triggers.withColumns(
        {
            "was_down": expr("last_stop > episode"),
            "status": expr(f"if({is_down}, 'SHUTDOWN', 'NORMAL')"),
            "streak": expr(
                f"int(if(observation = if({is_down}, 'AVAILABLE', 'MISSING'), streak_row, 0))"
            ),
        }
    )


def track_confirmations(
    observations: DataFrame,
    saved_state: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Extend :func:`track_status` with ``must_confirm`` (a shutdown email is due) and ``notified`` (one was delivered).

    Each shutdown is confirmed by a single email, which is retried on every run until it is delivered.
    """
    with_last_mail = with_preceding_max(
        track_status(observations, saved_state, thresholds),
        _ordered_run_series(),
        last_mail=expr("CASE WHEN status = 'SHUTDOWN' AND mail_ok THEN position END"),
    )
    already_confirmed = "coalesce(last_mail > episode, false)"
    return with_last_mail.where("lead_in IS NULL").withColumns(
        {
            "must_confirm": expr(f"status = 'SHUTDOWN' AND NOT {already_confirmed}"),
            "notified": expr(
                f"status = 'SHUTDOWN' AND (mail_ok OR {already_confirmed})"
            ),
        }
    )


def _build_seed_observations(
    saved_state: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Build the shortest sequence of observations that reproduces each saved state from the initial state."""
    observations_sql = f"""if(status = 'SHUTDOWN',
        concat(array_repeat('MISSING', {thresholds.down}), array_repeat('AVAILABLE', streak)),
        array_repeat('MISSING', streak))"""
    return saved_state.selectExpr(
        *RUN_KEY,
        "notified AS mail_ok",
        f"posexplode({observations_sql}) AS (lead_in, observation)",
    )


def apply_alert_suppression(tracked_runs: DataFrame) -> DataFrame:
    """Return the alerts to send. During a shutdown, routine alerts are suppressed and only the confirmation is sent."""
    alerts = tracked_runs.where("must_confirm OR status = 'NORMAL' AND size(lines) > 0")
    return alerts.selectExpr(
        "run_id",
        "site_id",
        "checked_at",
        "if(must_confirm, 'shutdown', 'routine') AS alert_kind",
        "CASE WHEN NOT must_confirm THEN array_join(array_distinct(lines.table_name), ',') END AS affected",
        "mail_ok AS delivered",
        "CASE WHEN NOT must_confirm THEN lines END AS lines",
    )


def summarize_outages(tracked_runs: DataFrame) -> DataFrame:
    """Return one row per shutdown, numbered per site, with first-missing, detection, confirmation and recovery times."""
    onset_filter = "FILTER (WHERE NOT was_down)"
    episodes = (
        tracked_runs.where("was_down OR status = 'SHUTDOWN'")
        .groupBy("site_id", "episode")
        .agg(
            expr(f"min(streak_start) {onset_filter} AS silent_since"),
            expr(f"min(checked_at) {onset_filter} AS detected_at"),
            expr(
                "min(checked_at) FILTER (WHERE status = 'SHUTDOWN' AND mail_ok) AS confirmed_at"
            ),
            expr("min(checked_at) FILTER (WHERE status = 'NORMAL') AS recovered_at"),
            expr("count_if(status = 'SHUTDOWN') AS runs_down"),
        )
    )
    numbered = rank_rows(
        materialize(episodes),
        Series.in_time(["site_id"], "detected_at", "episode"),
        "episode_no",
    )
    return numbered.selectExpr(
        "site_id",
        "int(episode_no) AS episode_no",
        "silent_since",
        "detected_at",
        "confirmed_at",
        "recovered_at",
        "runs_down",
        "(unix_micros(recovered_at) - unix_micros(detected_at)) / 3.6E9 AS hours_down",
    )
