"""Window operations and as-of joins that stay parallel when keys are skewed.

A window over ``partitionBy(site)`` would process a large site's entire history in one task. These operators split
each key's rows into segments, usually days. Windows run within each segment, and state is carried across segment
boundaries by one pre-aggregated summary row per segment. Results are identical to those of a plain window.

Except for :func:`keep_latest_per_key` and :func:`asof_join_small_groups`, they scan their input twice, so pass them
a materialized table or a cheap projection of one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

_SEGMENT = "_segment"


def _day_number(time_col: str) -> Column:
    return expr(f"floor(unix_seconds(`{time_col}`) / 86400)")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``. ``segment`` must be non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[str]
    segment: Column

    @classmethod
    def in_time(cls, keys: Sequence[str], time_col: str, *tiebreakers: str) -> "Series":
        """Create a series ordered by a timestamp column and segmented by day."""
        return cls(keys, [time_col, *tiebreakers], _day_number(time_col))

    @property
    def segment_keys(self) -> list[str]:
        return [*self.keys, _SEGMENT]

    @property
    def inside_segment(self) -> WindowSpec:
        return Window.partitionBy(*self.segment_keys).orderBy(*self.order)

    @property
    def across_segments(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SEGMENT)


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Each task deduplicates locally before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(
        *(desc(column) for column in order_by)
    )
    return (
        df.withColumn("_place", row_number().over(latest_first))
        .where("_place = 1")
        .drop("_place")
    )


def rank_rows(df: DataFrame, series: Series, output_col: str) -> DataFrame:
    """Add each row's 1-based rank within its series. Ties share a rank and leave gaps."""
    df = df.withColumn(_SEGMENT, series.segment)
    offsets = (
        df.groupBy(*series.segment_keys)
        .count()
        .select(
            *series.segment_keys,
            F.sum("count")
            .over(_preceding_frame(series.across_segments))
            .alias("_offset"),
        )
    )
    ranked = df.withColumn(output_col, F.rank().over(series.inside_segment)).join(
        offsets, series.segment_keys, "left"
    )
    return ranked.withColumn(
        output_col, col(output_col) + coalesce("_offset", lit(0))
    ).drop(_SEGMENT, "_offset")


def with_preceding_max(df: DataFrame, series: Series, **values: Column) -> DataFrame:
    """Add one column per keyword argument, holding its maximum over the preceding rows of the series.

    For a struct that starts with the order columns, this gives the previous non-null value.
    """
    df = df.withColumns({_SEGMENT: series.segment, **values})
    segment_maxima = df.groupBy(*series.segment_keys).agg(
        *(F.max(name).alias(name) for name in values)
    )
    prior_maxima = struct(
        *(
            F.max(name).over(_preceding_frame(series.across_segments)).alias(name)
            for name in values
        )
    )
    return (
        df.withColumns(
            {
                name: F.max(name).over(_preceding_frame(series.inside_segment))
                for name in values
            }
        )
        .join(
            segment_maxima.select(*series.segment_keys, prior_maxima.alias("_carried")),
            series.segment_keys,
            "left",
        )
        .withColumns({name: greatest(name, f"_carried.{name}") for name in values})
        .drop(_SEGMENT, "_carried")
    )


def label_streaks(df: DataFrame, series: Series, value_col: Column | str) -> DataFrame:
    """Label streaks of consecutive rows with the same ``value_col`` (gaps and islands), treating nulls as equal.

    Adds ``position`` (row number within the series), ``streak_no`` (streak number) and ``streak_row`` (row number
    within the streak), all 1-based, and ``streak_start`` (the first order column's value at the streak's first row).
    """
    row_window = series.inside_segment
    segment_window = series.across_segments
    time_col = col(series.order[0])
    df = df.withColumns(
        {_SEGMENT: series.segment, "_value": struct(value_col)}
    ).withColumns(
        {
            "_row": row_number().over(row_window).cast("bigint"),
            "_breaks": lag("_value").over(row_window) != col("_value"),
        }
    )

    def make_start(position: Column, start_time: Column) -> Column:
        return struct(position.alias("position"), start_time.alias("at"))

    # For each segment, compute the number of preceding rows and streaks, and where its first row's streak started.
    segment_stats = (
        df.groupBy(*series.segment_keys)
        .agg(
            count("*").alias("size"),
            count_if("_breaks").alias("breaks"),
            F.min(time_col).alias("first_time"),
            min_by("_value", "_row").alias("first_value"),
            max_by("_value", "_row").alias("last_value"),
            F.max(when(col("_breaks"), make_start(col("_row"), time_col))).alias(
                "last_break"
            ),
        )
        .withColumns(
            {
                "_before": coalesce(
                    F.sum("size").over(_preceding_frame(segment_window)), lit(0)
                ),
                "opens": ~lag("last_value")
                .over(segment_window)
                .eqNullSafe(col("first_value")),
            }
        )
    )
    row_offset = col("_before")
    last_break = col("last_break")
    boundary_start = when(col("opens"), make_start(row_offset + 1, col("first_time")))
    last_start = when(last_break.isNull(), boundary_start).otherwise(
        make_start(row_offset + last_break["position"], last_break["at"])
    )
    segment_state = segment_stats.select(
        *series.segment_keys,
        "_before",
        coalesce(
            boundary_start, F.max(last_start).over(_preceding_frame(segment_window))
        ).alias("_first_start"),
        (
            F.sum(expr("breaks + int(opens)")).over(_cumulative_frame(segment_window))
            - col("breaks")
        ).alias("_first_streak"),
    )

    df = df.withColumns(
        {
            "_break_count": count_if("_breaks").over(_cumulative_frame(row_window)),
            "_break": F.max(
                when(col("_breaks"), make_start(col("_row"), time_col))
            ).over(_cumulative_frame(row_window)),
        }
    )
    return (
        df.join(segment_state, series.segment_keys, "left")
        .withColumns(
            {
                "position": expr("_before + _row"),
                "streak_no": expr("_first_streak + _break_count"),
                "streak_row": expr(
                    "coalesce(_row - _break.position, _before + _row - _first_start.position) + 1"
                ),
                "streak_start": expr("coalesce(_break.at, _first_start.at)"),
            }
        )
        .drop(
            _SEGMENT,
            "_value",
            "_row",
            "_breaks",
            "_break_count",
            "_break",
            "_before",
            "_first_start",
            "_first_streak",
        )
    )


def asof_join_small_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tiebreaker: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """As-of join for keys whose groups are known to be small, such as one day at one site.

    Adds to each left row the ``value_col`` of the latest right row with the same keys at or before its ``time_col``,
    or strictly before it if ``strict`` is set. Ties on time go to the right row with the greatest ``tiebreaker``.
    """
    rank = col(tiebreaker) if tiebreaker else lit(0)
    tagged_right = right.select(
        *keys, time_col, value_col, rank.alias("_rank"), lit(False).alias("_is_left")
    )
    unioned = left.withColumn("_is_left", lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    side_order = desc("_is_left") if strict else asc("_is_left")
    window = _cumulative_frame(
        Window.partitionBy(*keys).orderBy(time_col, side_order, "_rank")
    )
    return (
        unioned.withColumn(value_col, last(value_col, True).over(window))
        .where("_is_left")
        .drop("_is_left", "_rank")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tiebreaker: str,
    strict: bool = False,
) -> DataFrame:
    """Like :func:`asof_join_small_groups`, for groups of any size. ``time_col`` is a timestamp; lookback is unbounded.

    The latest earlier right row is carried forward into each day that has left rows, so days are joined independently.
    """
    daily_keys = [*keys, _SEGMENT]
    left = left.withColumn(_SEGMENT, _day_number(time_col))
    right = right.select(
        *keys,
        _day_number(time_col).alias(_SEGMENT),
        time_col,
        col(tiebreaker).alias("_tiebreak"),
        value_col,
    )
    latest_per_day = right.groupBy(*daily_keys).agg(
        max_by(
            struct(time_col, "_tiebreak", value_col), struct(time_col, "_tiebreak")
        ).alias("_closing")
    )
    days = asof_join_small_groups(
        left.select(*daily_keys).distinct(),
        latest_per_day,
        keys,
        _SEGMENT,
        "_closing",
        strict=True,
    )
    carried_forward = days.where("_closing IS NOT NULL").select(
        *daily_keys, "_closing.*"
    )
    return asof_join_small_groups(
        left,
        right.unionByName(carried_forward),
        daily_keys,
        time_col,
        value_col,
        "_tiebreak",
        strict,
    ).drop(_SEGMENT)


def with_trailing_sums(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add to each row the sums of the facts' ``amount_cols`` over ``(time - window_seconds, time]``, or 0 if none.

    Time is bucketed into blocks of the window length, so each window is a suffix of one block plus a prefix of the
    next. Both are running sums, which keeps the cost linear however much the windows overlap.
    """
    window_micros = window_seconds * 1_000_000
    block_columns = {
        "_offset": expr(f"pmod(unix_micros(`{time_col}`), {window_micros})"),
        "_block": expr(
            f"(unix_micros(`{time_col}`) - pmod(unix_micros(`{time_col}`), {window_micros})) DIV {window_micros}"
        ),
    }
    totals = (
        facts.groupBy(*keys, time_col)
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .withColumns(block_columns)
    )
    replicated_totals = totals.drop(time_col).withColumn(
        "_age", expr("explode(array(0, 1))")
    )
    unioned = df.withColumns(block_columns).unionByName(
        replicated_totals.withColumn("_block", expr("_block + _age")),
        allowMissingColumns=True,
    )
    # Rows of df have a null _age. At equal offsets they sort after facts when ascending, and before when descending.
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = _cumulative_frame(
        block_window.orderBy("_offset", asc_nulls_last("_age"))
    )
    suffix_window = _cumulative_frame(
        block_window.orderBy(desc("_offset"), asc_nulls_first("_age"))
    )
    sums = {
        name: expr(f"sum(if(_age = 0, coalesce(`{name}`, 0), 0))").over(prefix_window)
        + expr(f"sum(if(_age = 1, coalesce(`{name}`, 0), 0))").over(suffix_window)
        for name in amount_cols
    }
    return (
        unioned.withColumns(sums)
        .where("_age IS NULL")
        .drop("_offset", "_block", "_age")
    )
