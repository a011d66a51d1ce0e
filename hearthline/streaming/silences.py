"""Detect when a site's freshness checker stops reporting.

An outage produces no rows, so each site keeps an event-time timer in Spark's state store. Heartbeats (check arrivals)
from other sites advance the watermark, and the timer fires once the watermark passes the site's deadline.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta
from time import sleep

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearthline.monitoring.availability import count_due_checks
from hearthline.runtime import materialize
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from hearthline.streaming.microbatch import Pace, run_batches

SILENCES = TableSpec("checker_silences", ("site_id", "last_heard"), "last_heard")
# Single-row table holding the latest heartbeat time across all sites.
CLOCK = TableSpec("checker_clock", ("micros",), None)
CHECK_TIME_LIMIT = timedelta(minutes=10)
SILENCE_LIMIT = timedelta(hours=1) + CHECK_TIME_LIMIT

_MICROSECOND = timedelta(microseconds=1)
# Without a watermark delay, heartbeats with the same timestamp in the next batch would be dropped as late.
_WATERMARK_LAG_MS = 1
_GAP_COLUMN_TYPES = {
    "site_id": "bigint",
    "last_heard": "bigint",
    "resumed_at": "bigint",
    "is_silence": "boolean",
}


def silent_checker_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    limit: timedelta = SILENCE_LIMIT,
) -> DataFrame:
    """Report each period longer than ``limit`` in which no scheduled check was received from a site.

    A silence is stored as soon as any other site reports after ``silent_at``, and its ``resumed_at`` is set when the
    affected site reports again. ``windows_missed`` counts the per-table checks that were due in the meantime.
    The state is one timestamp and one flag per site. Arrival records must be appended in the order they were
    received, and after their runs; a record older than a previous batch may be ignored.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    silences = warehouse.table(SILENCES)
    clock = warehouse.table(CLOCK)
    limit_micros = limit // _MICROSECOND

    def process_batch(batch_df: DataFrame, _: int) -> None:
        raw_gaps = materialize(batch_df, spark)
        times = raw_gaps.select("last_heard").union(
            clock.read(if_absent="micros bigint")
        )
        clock.replace(times.agg(F.max("last_heard").alias("micros")))
        gaps = raw_gaps.selectExpr(
            "site_id",
            "timestamp_micros(last_heard) AS last_heard",
            f"timestamp_micros(last_heard + {limit_micros}) AS silent_at",
            "timestamp_micros(resumed_at) AS resumed_at",
            "is_silence",
        )
        false_alarms = gaps.where("NOT is_silence AND resumed_at IS NOT NULL")
        silences.upsert(
            gaps.where("is_silence").drop("is_silence"), deletes=false_alarms
        )

    # A running query never refreshes the file listing of the runs, so a continuous job restarts it every interval.
    while True:
        data.refresh()
        heartbeats = _read_heartbeats(data, pace, limit_micros).withWatermark(
            "heard_at", f"{_WATERMARK_LAG_MS} milliseconds"
        )
        gap_stream = heartbeats.groupBy("site_id").applyInPandasWithState(
            _make_gap_tracker(limit_micros),
            ", ".join(map(" ".join, _GAP_COLUMN_TYPES.items())),
            "last_heard bigint, is_overdue boolean",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        run_batches(
            data,
            gap_stream,
            warehouse,
            "silent_checkers",
            Pace(pace.files_per_batch),
            process_batch,
        )
        if pace.interval_seconds is None:
            break
        sleep(pace.interval_seconds)

    latest_micros = (
        clock.read(if_absent="micros bigint").agg(F.max("micros")).first()[0]
    )
    end = coalesce("resumed_at", timestamp_micros(lit(latest_micros).cast("bigint")))
    stored = silences.read(
        if_absent="site_id bigint, last_heard timestamp, silent_at timestamp, resumed_at timestamp"
    )
    missed = count_due_checks(
        col("last_heard"),
        timestamp_micros(unix_micros(end) - CHECK_TIME_LIMIT // _MICROSECOND),
    )
    return stored.where(end > col("silent_at")).withColumn("windows_missed", missed)


def _read_heartbeats(data: PlantData, pace: Pace, limit_micros: int) -> DataFrame:
    """Return a stream of heartbeat timestamps per site.

    A silence cannot fit inside a time slot as wide as the limit, so each task emits only a slot's min and max time.
    """

    def aggregate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = (
                pa.table(batch)
                .group_by(["site_id", "slot"])
                .aggregate([("micros", "min"), ("micros", "max")])
            )
            yield from slots.select(
                ["site_id", "micros_min", "micros_max"]
            ).to_batches()

    scheduled_runs = (
        data["check_runs"].where("NOT is_manual").select("run_id", "site_id")
    )
    arrivals = (
        data.stream("check_arrivals", pace.files_per_batch)
        .join(scheduled_runs, "run_id")
        .selectExpr(
            "site_id",
            "unix_micros(received_at) AS micros",
            f"unix_micros(received_at) div {limit_micros} AS slot",
        )
    )
    slots = arrivals.mapInArrow(
        aggregate_slots, "site_id bigint, micros_min bigint, micros_max bigint"
    )
    times = slots.selectExpr(
        "site_id", "explode(array_distinct(array(micros_min, micros_max))) AS micros"
    )
    return times.withColumn("heard_at", timestamp_micros("micros"))


def _make_gap_tracker(
    limit_micros: int,
) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Build the state function that classifies the gaps closed by a site's new heartbeats and the trailing open gap.

    Timers have millisecond precision, so one may fire slightly early, within the millisecond of its deadline. A gap
    flagged as a silence is therefore re-evaluated when it closes.
    """
    columns = list(_GAP_COLUMN_TYPES)
    lag_ms = _WATERMARK_LAG_MS

    def track_gaps(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        site_id = int(key[0])
        times = sorted({time for pdf in batches for time in pdf["micros"].tolist()})
        last_seen, is_overdue = state.get if state.exists else (times[0], False)
        closed_gaps = []
        for time in times:
            if time > last_seen:
                if is_overdue or time - last_seen > limit_micros:
                    closed_gaps.append(
                        (site_id, last_seen, time, time - last_seen > limit_micros)
                    )
                last_seen, is_overdue = time, False
        timeout_ms = (last_seen + limit_micros) // 1_000 - lag_ms - 1
        is_overdue = timeout_ms < state.getCurrentWatermarkMs()
        state.update((last_seen, is_overdue))
        if not is_overdue:
            state.setTimeoutTimestamp(timeout_ms)
        yield pd.DataFrame(
            [*closed_gaps, (site_id, last_seen, None, is_overdue)],
            columns=columns,
            dtype=object,
        )

    return track_gaps
