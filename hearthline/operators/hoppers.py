"""Track the material in each furnace hopper over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    expr,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    unix_micros,
    when,
)

from hearthline.functions.dates import local_day, to_instant
from hearthline.functions.text import trim_to_null
from hearthline.operators.ordered import (
    Series,
    keep_latest_per_key,
    label_streaks,
    asof_join_small_groups,
    with_preceding_max,
)
from hearthline.sources.tables import HOPPER_COLUMNS

HOPPER_NUMBERS = range(1, len(HOPPER_COLUMNS) + 1)


def with_material_codes(history: DataFrame) -> DataFrame:
    """Return snapshots with a ``codes`` array: each hopper's lowercase material code, or null if it is empty."""
    codes = transform(array(*HOPPER_COLUMNS), lambda value: lower(trim_to_null(value)))
    return history.select("site_id", "snapshot_id", "date_time", codes.alias("codes"))


def snapshots_for_days(history: DataFrame, days: DataFrame) -> DataFrame:
    """Return the snapshots for each site and date in ``days``, plus the latest earlier one, flagged as ``carried``."""
    keys = ["site_id", "report_date"]
    days = days.select(*keys).dropna().distinct()
    snapshots = with_material_codes(history).withColumn(
        "report_date", local_day("date_time")
    )
    closing = snapshots.groupBy(*keys).agg(
        F.max(struct("date_time", "snapshot_id", "codes")).alias("closing")
    )
    opening = asof_join_small_groups(
        days, closing, ["site_id"], "report_date", "closing", strict=True
    )
    carried_forward = opening.where("closing IS NOT NULL").select(
        *keys, "closing.*", lit(True).alias("carried")
    )
    return (
        snapshots.join(days, keys, "left_semi")
        .withColumn("carried", lit(False))
        .unionByName(carried_forward)
    )


def find_restated_intervals(snapshots: DataFrame) -> DataFrame:
    """Return the intervals whose charges may change when ``is_known`` snapshots replace ``is_applied`` snapshots.

    A snapshot with only one of the two flags affects the interval from ``valid_from`` to the next known snapshot,
    ``valid_to``, which is null if there is none. If the date of a site's first snapshot changes, so does the date
    from which its logs are accepted.
    """
    with_reverse_keys = snapshots.withColumns(
        {"ago": -unix_micros("date_time"), "rank": bitwise_not("snapshot_id")}
    )
    latest_first = Series(["site_id"], ["ago", "rank"], expr("floor(ago / 8.64E10)"))
    with_next_known = with_preceding_max(
        with_reverse_keys,
        latest_first,
        next_ago=expr("CASE WHEN is_known THEN ago END"),
    )
    changed_intervals = with_next_known.where("is_known != is_applied").selectExpr(
        "site_id", "date_time AS valid_from", "timestamp_micros(-next_ago) AS valid_to"
    )
    first_known_day, first_applied_day = (
        local_day(F.min(when(col(flag), col("date_time"))))
        for flag in ("is_known", "is_applied")
    )
    first_snapshots = snapshots.groupBy("site_id").agg(
        F.min("date_time").alias("at"),
        first_known_day.eqNullSafe(first_applied_day).alias("stays"),
    )
    first_day_intervals = first_snapshots.where("NOT stays").select(
        "site_id", to_instant(local_day("at")), "at"
    )
    return changed_intervals.union(first_day_intervals).where(
        "valid_from IS DISTINCT FROM valid_to"
    )


def occupancy_periods(history: DataFrame) -> DataFrame:
    """Return the periods in which a hopper held one material: ``valid_from``, ``valid_to`` and a ``snapshots`` count."""
    snapshots = keep_latest_per_key(
        with_material_codes(history), ["site_id", "date_time"], ["snapshot_id"]
    )
    slots = snapshots.select(
        "site_id", "date_time", posexplode("codes").alias("slot", "hopper_code")
    )
    streaks = label_streaks(
        slots, Series.in_time(["site_id", "slot"], "date_time"), "hopper_code"
    )
    # Emit the first snapshot of each streak twice, because it also closes the previous streak.
    with_end_markers = streaks.withColumn(
        "ends", expr("explode(if(streak_row = 1, array(false, true), array(false)))")
    )
    periods = with_end_markers.groupBy(
        "site_id", "slot", expr("streak_no - int(ends)")
    ).agg(
        expr("min(date_time) FILTER (WHERE NOT ends) AS valid_from"),
        expr("max(hopper_code) FILTER (WHERE NOT ends) AS hopper_code"),
        expr("max(date_time) FILTER (WHERE ends) AS valid_to"),
        expr("count_if(NOT ends) AS snapshots"),
    )
    return periods.where("hopper_code IS NOT NULL").selectExpr(
        "site_id",
        "slot + 1 AS hopper_no",
        "valid_from",
        "hopper_code",
        "valid_to",
        "snapshots",
    )
