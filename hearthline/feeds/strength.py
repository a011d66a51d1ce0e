"""Strength tests of coke (M-40, M-10, CRI, CSR) and sinter (AI, TI, RDI, RI), read from fixed columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_json

from hearthline.feeds.base import Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_date, cell_number, cell_text
from hearthline.functions.clocks import parse_strict_time
from hearthline.functions.dates import timestamp_at_seconds, to_instant
from hearthline.operators.headers import (
    resolve_fixed_headers,
    locate_fields,
    match_rules,
)
from hearthline.operators.records import (
    body_cells,
    any_field_has_value,
    agg_field,
    agg_fields,
    to_records,
)
from hearthline.operators.sheets import VERSION_ORDER
from hearthline.runtime import materialize
from hearthline.sinks.exports import export_sorted
from hearthline.sinks.tables import TableSpec

STRENGTH_TABLE = TableSpec(
    "raw_material_strength_analysis",
    ("site_id", "material_code", "date_time"),
    "date_time",
)
PROPERTY_COLUMNS = ("property_1", "property_2", "property_3", "property_4")


def find_layouts(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return sheet layouts with header ``mismatches``: the expected and actual text, and the column it moved to."""
    mismatches = expr("""transform(misses, rule -> struct(
        rule.rule_id AS rule_id,
        rule.col_no AS col_no,
        rule.label_text AS expected,
        get(filter(header, cell -> cell.col_no = rule.col_no), 0).text AS found,
        get(filter(header, cell -> cell.key = rule.key), 0).col_no AS moved_to))""")
    matched = match_rules(resolve_fixed_headers(sheets), rules).withColumn(
        "mismatches", mismatches
    )
    return locate_fields(matched, ["date", "clock", *PROPERTY_COLUMNS])


def read_test_results(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse timestamped test results from sheets with no header mismatches.

    If a sheet has a time column, rows without a valid time are dropped.
    """
    body = body_cells(cells, layouts.where("size(mismatches) = 0")).withColumn(
        "number", cell_number()
    )
    rows = to_records(
        body,
        agg_field("date", cell_date()).alias("day"),
        agg_field("clock", parse_strict_time(cell_text(), col("num"))).alias("clock"),
        any_field_has_value(PROPERTY_COLUMNS),
        *agg_fields(PROPERTY_COLUMNS),
        carry=["material_code", "clock_col"],
    )
    test_time = to_instant(
        timestamp_at_seconds("day", expr("if(clock_col IS NULL, 0, clock)"))
    )
    return rows.withColumn("date_time", test_time).where(
        "date_time IS NOT NULL AND has_measure"
    )


class StrengthFeed(Feed):
    """Stores the latest result per key. The export keeps duplicates, and values are never averaged or set to null."""

    name = "strength"
    payloads = {STRENGTH_TABLE: PROPERTY_COLUMNS}
    measures = PROPERTY_COLUMNS
    code_statuses = ("active", "inactive")
    blanks_non_positive = False
    judges_rows = False

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = materialize(find_layouts(run.sheets, run.data["field_rules"]))
        results = run.keep(
            read_test_results(run.book.cells, layouts).where(run.scope.covers())
        )
        layout_findings = finding(
            layouts.where("size(mismatches) > 0"),
            "layout_mismatch",
            to_json("mismatches"),
        )
        return ParsedFeed(layouts, results, [layout_findings])

    def entry_order(self) -> list[str]:
        return [*VERSION_ORDER, "sheet_idx", "row_no"]

    def export(
        self, run: FeedRun, reading: ParsedFeed, rows: DataFrame, path: str
    ) -> None:
        results = self.admit(run, reading.entries).select(
            *STRENGTH_TABLE.keys, *PROPERTY_COLUMNS, *self.entry_order()
        )
        export_sorted(
            results, path, [*reversed(STRENGTH_TABLE.keys), *self.entry_order()]
        )
