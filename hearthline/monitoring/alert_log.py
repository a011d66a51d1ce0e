"""Build the version history of the monitor's alerts as of each check's arrival time.

The monitor is a small state machine over a site's checks. Checks are split into fixed-size blocks. For each subset
of its checks that was known at some point, a block is summarized as a transition function (the ``transfer`` column)
that maps each start state to an end state. Two consecutive AVAILABLE checks reset the state regardless of history, so
most transition functions are constant. The rest are composed with their predecessors in a prefix scan that doubles
its span until they are constant too. This gives every block its start states, so blocks are replayed independently:
no task holds a site's full history or does work quadratic in its length.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    unix_micros,
)

from hearthline.monitoring.furnace import Thresholds
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import Series, rank_rows
from hearthline.runtime import materialize

CHECKS_PER_BLOCK = 16
_BLOCK_KEY = ["site_id", "block"]
_OBSERVATIONS = ("AVAILABLE", "MISSING", "UNKNOWN")
_INPUTS = list(product(_OBSERVATIONS, (False, True)))
_MIN_TIME_SENTINEL = f"{-2 ** 62}L"


class _MonitorStateMachine:
    """The :mod:`hearthline.monitoring.furnace` rules as SQL lookups by state and input. New sites start in state 0."""

    def __init__(self, thresholds: Thresholds):
        states = [(False, streak, False) for streak in range(thresholds.down)]
        states += product([True], range(thresholds.up), (False, True))
        successors, alerts = [], []
        for (is_down, streak, is_notified), (observation, mail_ok) in product(
            states, _INPUTS
        ):
            streak = (
                streak + 1
                if observation == ("AVAILABLE" if is_down else "MISSING")
                else 0
            )
            if streak == (thresholds.up if is_down else thresholds.down):
                is_down, streak, is_notified = not is_down, 0, False
            successors.append(
                str(
                    states.index(
                        (is_down, streak, is_down and (is_notified or mail_ok))
                    )
                )
            )
            alerts.append(
                "'routine'" if not is_down else "NULL" if is_notified else "'shutdown'"
            )
        self.n_states = len(states)
        self._successors, self._alerts = (
            f"array({', '.join(table)})" for table in (successors, alerts)
        )

    def state_after(self, state: str) -> str:
        """Return SQL for the state after ``run``. The state is unchanged if the run had not arrived by ``moment``."""
        return f"if(run.arrival <= moment, {self._successors}[{state} * {len(_INPUTS)} + run.input], {state})"

    def alert(self, state: str) -> str:
        """Return SQL for the kind of alert that ``run`` raises from ``state``, or null if it raises none."""
        kind = f"{self._alerts}[{state} * {len(_INPUTS)} + run.input]"
        return f"if(run.arrival <= moment AND (run.affected != '' OR {kind} = 'shutdown'), {kind}, NULL)"


def build_alert_versions(
    checks: DataFrame,
    thresholds: Thresholds = Thresholds(),
    checks_per_block: int = CHECKS_PER_BLOCK,
) -> DataFrame:
    """Return one row per check and ``known_at`` time at which its alert was raised, changed or withdrawn.

    ``checks`` must be materialized and contain all checks for the sites it covers, with ``observation``, the
    ``affected`` tables (or an empty string), ``mail_ok`` and ``arrived_at``, the time the monitor received the check.
    """
    ranked = rank_rows(
        checks, Series.in_time(["site_id"], "checked_at", "run_id"), "place"
    ).withColumns(
        {
            "block": expr(f"(place - 1) div {checks_per_block}"),
            "arrival": unix_micros("arrived_at"),
            "input": expr(
                f"2 * (find_in_set(observation, '{','.join(_OBSERVATIONS)}') - 1) + int(mail_ok)"
            ),
        }
    )
    run_struct = struct(
        "place", "run_id", "checked_at", "arrival", "input", "affected", "mail_ok"
    )
    blocks = materialize(
        ranked.groupBy(*_BLOCK_KEY).agg(
            sort_array(collect_list(run_struct)).alias("runs"),
            F.min("arrival").alias("first_arrival"),
        )
    )
    state_machine = _MonitorStateMachine(thresholds)
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("moment")
    arrivals = blocks.selectExpr(
        *_BLOCK_KEY, "explode(array_distinct(runs.arrival)) AS moment"
    )
    events = union_all([_compute_block_start_states(blocks, state_machine), arrivals])
    alert_kinds = expr(
        f"""aggregate(runs, (entering AS state, CAST(array() AS array<string>) AS kinds), (so_far, run) -> (
        {state_machine.state_after('so_far.state')} AS state,
        concat(so_far.kinds, array({state_machine.alert('so_far.state')})) AS kinds)).kinds"""
    )
    changes = (
        events.withColumn("entering", last("entering", True).over(block_window))
        .join(blocks, _BLOCK_KEY)
        .withColumn("kinds", alert_kinds)
        .withColumn("before", lag("kinds").over(block_window))
        .selectExpr(
            *_BLOCK_KEY,
            "timestamp_micros(moment) AS known_at",
            """inline(filter(
            transform(runs, (run, slot) -> (run AS run, kinds[slot] AS alert_kind, before[slot] AS old_kind)),
            entry -> entry.alert_kind IS DISTINCT FROM entry.old_kind))""",
        )
    )
    return changes.selectExpr(
        "run.run_id",
        "known_at",
        "site_id",
        "run.checked_at",
        "CASE WHEN old_kind IS NULL THEN 'raised' ELSE if(alert_kind IS NULL, 'withdrawn', 'changed') END AS action",
        "alert_kind",
        "CASE WHEN alert_kind = 'routine' THEN run.affected END AS affected",
        "old_kind",
        "old_kind IS NOT NULL AND run.mail_ok AS was_mailed",
        "lead(known_at) OVER (PARTITION BY site_id, block, run.run_id ORDER BY known_at) AS known_until",
    )


def _compute_block_start_states(
    blocks: DataFrame, state_machine: _MonitorStateMachine
) -> DataFrame:
    """Return each block's start state (``entering``) as of each ``moment``, from its earliest arrival onward."""
    transition_sql = f"""transform(sequence(0, {state_machine.n_states - 1}), initial ->
        aggregate(runs, initial, (state, run) -> {state_machine.state_after('state')})) AS transfer"""
    block_versions = blocks.selectExpr(
        "*",
        f"explode(array_union(array({_MIN_TIME_SENTINEL}), runs.arrival)) AS moment",
    )
    seeds = blocks.where("block = 0").selectExpr(
        *_BLOCK_KEY, _MIN_TIME_SENTINEL, f"array_repeat(0, {state_machine.n_states})"
    )
    # For each block, the composed transition function of the preceding ``span`` blocks, versioned by ``moment``.
    prefixes = block_versions.selectExpr(
        "site_id", "block + 1 AS block", "moment", transition_sql
    ).union(seeds)
    prefixes = prefixes.join(blocks.select(*_BLOCK_KEY, "first_arrival"), _BLOCK_KEY)
    span = 1
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("moment")
    while True:
        changes = prefixes.withColumn(
            "before", lag("transfer").over(block_window)
        ).where("transfer IS DISTINCT FROM before")
        is_needed = coalesce(
            lead("moment").over(block_window) > col("first_arrival"), lit(True)
        )
        changes = materialize(changes.drop("before").withColumn("is_needed", is_needed))
        needed = changes.where("is_needed")
        if needed.where("array_min(transfer) != array_max(transfer)").isEmpty():
            return needed.selectExpr(
                *_BLOCK_KEY,
                "greatest(moment, first_arrival) AS moment",
                "transfer[0] AS entering",
            )
        shifted = changes.selectExpr(
            "site_id", f"block + {span} AS block", "moment", "transfer AS earlier"
        )
        aligned = union_all([changes, shifted]).select(
            *_BLOCK_KEY,
            "moment",
            *(
                last(name, True).over(block_window).alias(name)
                for name in ("earlier", "transfer", "first_arrival")
            ),
        )
        composed = expr(
            "coalesce(transform(earlier, state -> transfer[state]), transfer)"
        )
        prefixes = (
            aligned.where("transfer IS NOT NULL")
            .withColumn("transfer", composed)
            .drop("earlier")
        )
        span = 2 * span
