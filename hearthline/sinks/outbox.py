"""Outbox pattern for at-least-once delivery of changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.runtime import materialize
from hearthline.sinks.tables import KeyedTable

_ACCEPTED, _PENDING, _NEW = range(3)


def get_pending_changes_table(state: KeyedTable) -> KeyedTable:
    """Return the small outbox table, stored alongside ``state``, that holds unacknowledged changes."""
    return KeyedTable(state.spark, f"{state.path}_pending", state.table)


def deliver_changes(
    state: KeyedTable,
    rows: DataFrame,
    send: Callable[[DataFrame], object],
    version_cols: Sequence[str] = (),
) -> None:
    """Send the ``rows`` whose ``fingerprint`` differs from the one committed to ``state`` for their key.

    Changes are stored as pending before they are sent, and committed only after ``send`` returns. Changes left
    pending by an earlier run are therefore resent, while committed ones are not. If ``version_cols`` is given,
    rows older than the recorded version are ignored. Only the partitions of these rows are read and rewritten.
    """
    outbox = get_pending_changes_table(state)
    latest = rows
    changes = rows
    if outbox.exists():
        rows_by_stage = {_NEW: rows, _PENDING: outbox.read()}
        if state.exists():
            rows_by_stage[_ACCEPTED] = state.read_around(
                union_all(list(rows_by_stage.values()))
            )
        key_window = Window.partitionBy(*state.keys)
        stage = col("_stage")
        tagged = [
            df.withColumn("_stage", lit(stage_no))
            for stage_no, df in rows_by_stage.items()
        ]
        compared = union_all(tagged).withColumns(
            {
                "_accepted": F.max(when(stage == _ACCEPTED, col("fingerprint"))).over(
                    key_window
                ),
                "_in_doubt": bool_or(stage == _PENDING).over(key_window),
            }
        )
        uncommitted = materialize(
            keep_latest_per_key(compared, state.keys, [*version_cols, "_stage"]).where(
                stage != _ACCEPTED
            )
        )
        latest = uncommitted.select(rows.columns)
        changes = uncommitted.where(
            "_in_doubt OR fingerprint IS DISTINCT FROM _accepted"
        ).select(rows.columns)
    outbox.replace(changes)
    send(outbox.read())
    state.upsert(latest)
    outbox.replace(rows.limit(0))
