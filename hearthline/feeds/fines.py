"""Sieve analysis feed: size fractions per material and shift, from sheets with merged date cells and free-form headers."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    bround,
    col,
    expr,
    find_in_set,
    lit,
    map_filter,
    map_from_arrays,
    transform,
)

from hearthline.feeds.base import Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_date, cell_number, is_non_blank
from hearthline.functions.dates import to_instant
from hearthline.functions.numbers import exact_mean
from hearthline.functions.shifts import shift_hour, shift_start
from hearthline.functions.sieves import SIEVE_CLASSES, parse_sieve_class
from hearthline.functions.text import trimmed
from hearthline.operators.headers import (
    resolve_fixed_headers,
    locate_fields,
    match_rules,
    extended_last_col,
)
from hearthline.operators.records import (
    body_cells,
    truncate_at_gap,
    forward_fill,
    agg_field,
    summarize_measures,
    to_records,
)
from hearthline.runtime import materialize
from hearthline.sinks.tables import TableSpec

FINES_TABLE = TableSpec(
    "material_fines_analysis", ("site_id", "material_code", "date_time"), "date_time"
)

# Laboratories add sieve columns to the right of the spec's range, and write notes far below the table.
EXTRA_COLUMNS = 20
MAX_BLANK_ROWS = 50
DECIMAL_PLACES = 3


def find_layouts(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Locate the date and shift columns and add ``classes``, a map from size column to position in ``SIEVE_CLASSES``."""
    headers = resolve_fixed_headers(sheets).withColumn(
        "last_col", extended_last_col(EXTRA_COLUMNS)
    )
    all_classes = lit(",".join(SIEVE_CLASSES))
    positions = transform(
        "header", lambda cell: find_in_set(parse_sieve_class(cell["text"]), all_classes)
    )
    classes = map_filter(
        map_from_arrays("header.col_no", positions),
        lambda _, position: position.isNotNull(),
    )
    return locate_fields(
        match_rules(headers, rules).withColumn("classes", classes), ["date", "shift"]
    )


def read_samples(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the rows that have a date and a shift. If a sieve class has several columns, use the leftmost number."""
    body = body_cells(cells, layouts).withColumn("number", cell_number())
    body = body.withColumn(
        "place",
        expr("CASE WHEN number IS NOT NULL THEN try_element_at(classes, col_no) END"),
    )
    rows = to_records(
        body,
        agg_field("date", is_non_blank()).alias("has_date"),
        agg_field("date", cell_date()).alias("sheet_date"),
        agg_field("shift", shift_hour(trimmed("txt"))).alias("shift_hour"),
        *(
            expr(
                f"min_by(number, CASE WHEN place = {position} THEN col_no END) AS {name}"
            )
            for position, name in enumerate(SIEVE_CLASSES, start=1)
        ),
        carry=["material_code", "shift_col"],
    )
    filled = forward_fill(
        truncate_at_gap(rows, MAX_BLANK_ROWS), "sheet_date", col("has_date")
    )
    start_time = shift_start("sheet_date", expr("if(shift_col IS NULL, 0, shift_hour)"))
    return filled.withColumn("date_time", to_instant(start_time)).where(
        "date_time IS NOT NULL"
    )


def average_by_shift(samples: DataFrame) -> DataFrame:
    """Average the size fractions per sheet and shift. Values are rounded before averaging, and zeros are included."""
    with_day = samples.withColumnRenamed("sheet_date", "day")
    group_keys = ["material_code", "date_time", "day"]
    return summarize_measures(
        with_day,
        group_keys,
        SIEVE_CLASSES,
        lambda value: exact_mean(bround(value, DECIMAL_PLACES)),
        alone=lambda value: value,
    )


class FinesFeed(Feed):
    """Loads each shift's size fractions from the latest workbook, and reports sheets missing date or size columns."""

    name = "fines"
    payloads = {FINES_TABLE: SIEVE_CLASSES}
    measures = SIEVE_CLASSES
    judges_rows = False

    def body_cells(self, spec: Row) -> str:
        return f"row_no > {spec.header_row} AND col_no BETWEEN {spec.first_col} AND {spec.last_col + EXTRA_COLUMNS}"

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = materialize(find_layouts(run.sheets, run.data["field_rules"]))
        incomplete = layouts.where("date_col IS NULL OR size(classes) = 0")
        missing_columns = finding(
            incomplete, "missing_column", expr("if(date_col IS NULL, 'date', 'size')")
        )
        return ParsedFeed(
            layouts,
            average_by_shift(read_samples(run.book.cells, layouts)),
            [missing_columns],
        )
