"""Streaming jobs over check runs. Runs act as clock ticks that expose missing data, which a row stream cannot do."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from hearthline.monitoring.alert_store import AlertStore, with_arrival_times
from hearthline.monitoring.availability import (
    RUN_KEY,
    MONITORED_TABLE_KEY,
    observe_furnaces,
    run_recent_checks,
)
from hearthline.monitoring.furnace import STATE_COLUMNS, Thresholds, track_confirmations
from hearthline.operators.merge import union_all
from hearthline.runtime import materialize
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData, build_range_filter
from hearthline.streaming.microbatch import (
    Pace,
    accumulate,
    follow,
    rewind,
    run_batches,
)

FRESHNESS_BOARD = TableSpec("freshness_board", MONITORED_TABLE_KEY, "checked_at")
FURNACE_HISTORY = TableSpec("furnace_history", RUN_KEY, "checked_at")
_STATUS_COUNT_COLUMNS = {
    "OK": "ok_checks",
    "MISSING": "missing_checks",
    "ERROR": "error_checks",
}
_RUN_ORDER = ["checked_at", "run_id"]


def freshness_board_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest check result and cumulative status counts per site, target and table."""
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    board = warehouse.table(FRESHNESS_BOARD)

    def process_batch(runs: DataFrame, batch_id: int) -> None:
        summary = run_recent_checks(
            runs.where("NOT is_manual"), data["stored_rows"], _aggregate_check_results
        )
        accumulate(
            board, summary, batch_id, list(_STATUS_COUNT_COLUMNS.values()), _RUN_ORDER
        )

    follow(data, "check_runs", warehouse, "freshness_board", pace, process_batch)
    return board.read().select(
        *MONITORED_TABLE_KEY,
        "checked_at",
        "status",
        "latest",
        *_STATUS_COUNT_COLUMNS.values(),
    )


def _aggregate_check_results(results: DataFrame) -> DataFrame:
    """Return the latest result and the count of each status for every monitored table."""
    summary = results.groupBy(*MONITORED_TABLE_KEY).agg(
        F.max(struct(*_RUN_ORDER, "status", "latest")).alias("last"),
        *(
            expr(f"count_if(status = '{status}') AS {name}")
            for status, name in _STATUS_COUNT_COLUMNS.items()
        ),
    )
    return summary.select(
        *MONITORED_TABLE_KEY, "last.*", *_STATUS_COUNT_COLUMNS.values()
    )


def furnace_state_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Track each furnace's current state, its shutdown count, and whether an ongoing shutdown has been confirmed.

    State is persisted after every run, so a late run is inserted in order and only subsequent runs are replayed.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    history = warehouse.table(FURNACE_HISTORY)

    def process_batch(runs: DataFrame, _: int) -> None:
        observations = observe_furnaces(runs, data["stored_rows"])
        prior_state = None
        if history.exists():
            prior_state, replay_rows = rewind(
                history, runs.where("NOT is_manual"), ["site_id"], tiebreak=["run_id"]
            )
            observations = observations.unionByName(
                replay_rows.select(observations.columns).join(
                    runs, RUN_KEY, "left_anti"
                )
            )
        states = track_confirmations(observations, prior_state, thresholds)
        history.upsert(
            materialize(
                states.select(*observations.columns, *STATE_COLUMNS, "was_down")
            )
        )

    follow(data, "check_runs", warehouse, "furnace_state", pace, process_batch)
    furnaces = (
        history.read()
        .groupBy("site_id")
        .agg(
            F.max(struct(*_RUN_ORDER, "observation", *STATE_COLUMNS)).alias("last"),
            expr("count_if(status = 'SHUTDOWN' AND NOT was_down) AS shutdowns"),
        )
    )
    return furnaces.selectExpr(
        "site_id",
        "last.status",
        "last.observation AS last_observation",
        "last.checked_at AS updated_at",
        "last.streak",
        "shutdowns",
        "last.notified",
    )


def alert_log_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Maintain the log of raised, changed and retracted alerts as runs and arrival records come in, in any order.

    The final log matches the output of ``late_check_replay``, and either job can resume from the other's log. Each
    batch looks up only the run IDs it contains. An arrival record ingested before its run is picked up with the run.
    A run ingested first is treated as on time, and its entries are restated if its arrival record shows it was late.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store = AlertStore(warehouse, thresholds)
    tables = ("check_runs", "check_arrivals")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_ids = materialize(batch_df.distinct(), spark)
        range_filter = build_range_filter(run_ids, "run_id")
        runs, arrivals = (
            data[table].where(range_filter).join(run_ids, "run_id", "left_semi")
            for table in tables
        )
        store.take(with_arrival_times(runs, arrivals), data["stored_rows"])

    run_id_stream = union_all(
        [data.stream(table, pace.files_per_batch).select("run_id") for table in tables]
    )
    run_batches(data, run_id_stream, warehouse, "alert_log", pace, process_batch)
    return store.entries.read()
