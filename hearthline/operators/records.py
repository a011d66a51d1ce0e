"""Convert the cells below a header into one typed record per sheet row, and aggregate those records."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    forall,
    lag,
    last,
    posexplode,
    struct,
    transform,
    when,
)

from hearthline.functions.cells import is_non_blank
from hearthline.functions.numbers import is_short
from hearthline.operators.sheets import TABLE_KEY, join_cells

# Kept on every record to trace it to its source sheet and rank it against other versions of the workbook.
LINEAGE_COLUMNS = [*TABLE_KEY, "site_id", "fetched_at"]


def body_cells(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the stored cells below each table's header and within its column range, joined to their layout."""
    return join_cells(cells, layouts).where(
        "row_no > header_row AND col_no BETWEEN first_col AND last_col"
    )


def agg_field(field: str, value: Column) -> Column:
    """Return an aggregate over a row's cells that evaluates ``value`` for the cell in column ``<field>_col``."""
    return F.max(when(expr(f"col_no = {field}_col"), value))


def agg_fields(fields: Iterable[str], value_col: str = "number") -> list[Column]:
    """Like :func:`agg_field`, for several fields that all read ``value_col``. Each is aliased to its field name."""
    return [
        expr(f"max({value_col}) FILTER (WHERE col_no = {field}_col) AS {field}")
        for field in fields
    ]


def any_field_has_value(fields: Iterable[str], value_col: str = "number") -> Column:
    """Return the aggregate ``has_measure``, which is true if any of the fields is non-null.

    Filter on this one column. A filter that references every measure makes Spark's constraint inference exponential.
    """
    field_columns = ", ".join(f"{field}_col" for field in fields)
    return expr(
        f"bool_or({value_col} IS NOT NULL AND col_no IN ({field_columns})) AS has_measure"
    )


def to_records(
    body: DataFrame,
    *aggregates: Column,
    carry: Sequence[str] = (),
    texts: Sequence[Column] = (),
) -> DataFrame:
    """Build one record per non-blank row, with its lineage, ``row_no``, ``carry`` layout columns and ``aggregates``.

    Parse text inside the aggregates where possible: Spark uses hash aggregation for fixed-width values, but falls
    back to sort aggregation for strings. Pass strings as ``texts`` instead, each non-null in at most one cell per
    row. They act as extra grouping keys, so only a few partial aggregates per row are sorted. All ``aggregates`` must
    then be ``max`` aggregates.
    """
    row_keys = [*LINEAGE_COLUMNS, *carry, "row_no"]
    records = body.groupBy(*row_keys, *texts).agg(
        bool_or(is_non_blank()).alias("_filled"), *aggregates
    )
    if texts:
        records = records.groupBy(*row_keys).agg(
            *(
                F.max(name).alias(name)
                for name in records.columns
                if name not in row_keys
            )
        )
    return records.where("_filled").drop("_filled")


def _table_row_window() -> WindowSpec:
    return Window.partitionBy(*TABLE_KEY).orderBy("row_no")


def truncate_at_marker(df: DataFrame, marker_col: str) -> DataFrame:
    """Drop each table's rows from the first one where ``marker_col`` is true onwards, then drop the column."""
    has_ended = bool_or(marker_col).over(_table_row_window())
    return (
        df.withColumn(marker_col, has_ended)
        .where(f"{marker_col} IS NOT TRUE")
        .drop(marker_col)
    )


def truncate_at_gap(df: DataFrame, blank_rows: Column | int) -> DataFrame:
    """Drop each table's rows after the first gap of at least ``blank_rows`` missing row numbers. Null means no limit."""
    follows_gap = col("row_no") - lag("row_no").over(_table_row_window()) > blank_rows
    return truncate_at_marker(df.withColumn("follows_gap", follows_gap), "follows_gap")


def forward_fill(df: DataFrame, column: str, is_present: Column) -> DataFrame:
    """Forward-fill ``column`` from the most recent row where ``is_present`` is true, even if its value is null."""
    last_present = last(when(is_present, struct(column)), ignorenulls=True).over(
        _table_row_window()
    )
    return df.withColumn(column, last_present[column])


def summarize_measures(
    records: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    agg_func: Callable[[Column], Column],
    alone: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Apply ``agg_func`` to each measure's non-null values, grouping each table's records by ``keys``.

    ``agg_func`` may also reference the column ``group_rows``. Returns one row per group with at least one non-null
    result. Measures are unpivoted before aggregating, so the query plan stays small however many there are.

    ``alone`` is an optional fast path: the equivalent of ``agg_func`` for one value that satisfies :func:`is_short`.
    If it is given, single-record groups containing only such values skip the unpivot and the aggregation.
    """
    keys = [*LINEAGE_COLUMNS, *keys]
    packed = records.select(*keys, array(*measures).alias("numbers"))
    packed = packed.withColumn(
        "is_short", forall("numbers", lambda value: value.isNull() | is_short(value))
    )
    with_group_size = packed.repartition(*keys).withColumn(
        "group_rows", count("*").over(Window.partitionBy(*keys))
    )

    def aggregate_groups(df: DataFrame) -> DataFrame:
        unpivoted = df.select(
            *keys, "group_rows", posexplode("numbers").alias("place", "value")
        )
        groups = unpivoted.where("value IS NOT NULL").groupBy(*keys, "place")
        summaries = groups.agg(agg_func(col("value")).alias("value")).where(
            "value IS NOT NULL"
        )
        return pivot_to_columns(
            summaries, keys, "place", dict(enumerate(measures)), "value"
        )

    if alone is None:
        return aggregate_groups(with_group_size)
    use_fast_path = expr("group_rows = 1 AND is_short")
    # Adding 0 normalizes -0.0 to 0.0, matching the result of a sum.
    singletons = with_group_size.where(use_fast_path).withColumn(
        "numbers", transform("numbers", lambda value: alone(value + 0.0))
    )
    singletons = singletons.where("array_max(numbers) IS NOT NULL").selectExpr(
        *keys, *(f"numbers[{index}] AS {name}" for index, name in enumerate(measures))
    )
    return aggregate_groups(with_group_size.where(~use_fast_path)).unionByName(
        singletons
    )


def pivot_to_columns(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[int, str],
    value_col: str,
) -> DataFrame:
    """Pivot ``value_col`` into the named ``columns``. Expects at most one value per key and ``pivot_col`` value."""
    return df.groupBy(*keys).agg(
        *(
            expr(
                f"max({value_col}) FILTER (WHERE {pivot_col} = {pivot_value}) AS {name}"
            )
            for pivot_value, name in columns.items()
        )
    )
