"""Temperature, metal and slag chemistry per cast, from monthly sheets with specification limits below the header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, trunc, when

from hearthline.feeds.base import Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_date, cell_number, cell_text
from hearthline.functions.clocks import parse_lenient_time
from hearthline.functions.dates import timestamp_at_seconds, to_instant
from hearthline.functions.text import normalize_identifier
from hearthline.operators.headers import (
    resolve_fixed_headers,
    header_at,
    select_header_cells,
    locate_fields,
    match_rules,
)
from hearthline.operators.merge import find_duplicate_keys
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.records import (
    body_cells,
    any_field_has_value,
    agg_field,
    agg_fields,
    to_records,
)
from hearthline.operators.sheets import VERSION_ORDER, CellSelector
from hearthline.operators.skew import salted_join
from hearthline.runtime import materialize
from hearthline.sinks.points import measured
from hearthline.sinks.tables import TableSpec

CAST_TABLE = TableSpec(
    "hot_metal_slag_analysis",
    ("site_id", "cast_no"),
    "date_time",
    index="struct(site_id, cast_no)",
)
MEASURES = (
    "hmt_gt_1480c",
    *(
        f"chem_pct_{element}"
        for element in ("c", "mn", "si", "s", "p", "ti", "cr", "fe")
    ),
    *(
        f"slag_pct_{oxide}"
        for oxide in (
            "sio2",
            "cao",
            "mgo",
            "al2o3",
            "feo",
            "mno",
            "s",
            "na2o",
            "k2o",
            "tio2",
        )
    ),
    "slag_basicity",
    "slag_t_basicity",
)
ID_COLUMNS = ("cast_no", "lab_sample_id")
PAYLOAD_COLUMNS = ("date_time", "lab_sample_id", *MEASURES)
# Deduplication order for a cast's entries: latest workbook, then latest day, then last row.
ENTRY_ORDER = [*VERSION_ORDER, "day", "sheet_idx", "row_no"]

# The sheet records when the laboratory received a sample, which is this many minutes after the cast.
TRANSIT_MINUTES = 16
LIMIT_ROWS = 1

# Metal and slag sulphur share the header %S; only the metal column has a limit below it.
_HAS_LIMIT = "array_contains(limits.col_no, cell.col_no)"
_SULPHUR_CONDITIONS = {"chem_pct_s": _HAS_LIMIT, "slag_pct_s": f"NOT {_HAS_LIMIT}"}


def header_cells(specs: Sequence[Row]) -> CellSelector:
    """Select the header row and the limits row below it."""
    return select_header_cells(specs, rows_below=LIMIT_ROWS)


def match_headers(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Match headers against the field rules and add ``limits``, the row below the header."""
    with_limits = resolve_fixed_headers(sheets).withColumn(
        "limits", header_at(col("header_row") + LIMIT_ROWS)
    )
    return match_rules(with_limits, rules, _SULPHUR_CONDITIONS)


def find_layouts(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Detect sheet layouts, setting ``header_row`` to the limits row because the data starts below it."""
    layouts = locate_fields(
        match_headers(sheets, rules), ["date", "clock", *ID_COLUMNS, *MEASURES]
    )
    return layouts.withColumn("header_row", col("header_row") + LIMIT_ROWS).drop(
        "limits"
    )


def read_entries(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse all rows dated in their sheet's month, as entered. A missing or unparseable time defaults to midnight."""
    normalized_id = when(
        expr("col_no IN (cast_no_col, lab_sample_id_col)"),
        normalize_identifier(cell_text()),
    )
    rows = to_records(
        body_cells(cells, layouts).withColumns(
            {"number": cell_number(), "id": normalized_id}
        ),
        agg_field("date", cell_date()).alias("sheet_date"),
        agg_field("clock", parse_lenient_time(cell_text())).alias("clock"),
        any_field_has_value(MEASURES),
        *agg_fields(MEASURES),
        carry=["period_start"],
        texts=[
            expr(f"CASE WHEN col_no = {name}_col THEN id END AS {name}")
            for name in ID_COLUMNS
        ],
    )
    cast_time = timestamp_at_seconds(
        "sheet_date", expr(f"coalesce(clock - {TRANSIT_MINUTES} * 60, 0)")
    )
    in_month = rows.where("trunc(sheet_date, 'month') = period_start")
    return in_month.withColumns(
        {"date_time": to_instant(cast_time), "day": cast_time.cast("date")}
    )


class HotMetalFeed(Feed):
    """Loads the latest entry per cast, and reports missing and duplicate cast numbers.

    Date filters apply after deduplication, so a stale entry inside the range cannot overwrite a correction outside it.
    """

    name = "hot_metal"
    payloads = {CAST_TABLE: PAYLOAD_COLUMNS}
    measures = MEASURES
    code_statuses = ()
    key_fixes_day = False
    measurement = "hotmetal_slag_updated_data"

    def header_cells(self, specs: Sequence[Row]) -> CellSelector:
        """Select the header row and the limits row below it."""
        return select_header_cells(specs, rows_below=LIMIT_ROWS)

    def sheets_for(
        self, sheets: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Prune only versions older than a site's first in-range one, as any later one may move a cast out of range."""
        # A sample received just after midnight was cast the day before.
        in_range = col("period_start").between(
            trunc(first_day, "month"), date_add(last_day, 1)
        )
        first_versions = (
            sheets.where(in_range)
            .groupBy("site_id")
            .agg(F.min("fetched_at").alias("first_save"))
        )
        joined = salted_join(sheets, first_versions, ["site_id"], spread_by="file_id")
        return joined.where("fetched_at >= first_save").drop("first_save")

    def sheets_covering(
        self, zone_map: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Select sheets with casts in range, plus later ones with overlapping cast numbers that may move a cast out."""
        site_bounds = (
            super()
            .sheets_covering(zone_map, first_day, last_day)
            .groupBy("site_id")
            .agg(
                F.min("fetched_at").alias("since"),
                F.min("first_key").alias("low"),
                F.max("last_key").alias("high"),
            )
        )
        joined = salted_join(zone_map, site_bounds, ["site_id"], spread_by="file_id")
        return joined.where(
            "fetched_at >= since AND first_key <= high AND last_key >= low"
        ).select(zone_map.columns)

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = materialize(find_layouts(run.sheets, run.data["field_rules"]))
        entries = read_entries(run.book.cells, layouts)
        entries = run.keep(
            entries.where(run.scope.covers()) if run.scope.recent_only else entries
        )
        in_scope = entries.where(run.scope.covers())
        duplicates = find_duplicate_keys(
            in_scope.where("cast_no IS NOT NULL"),
            ["site_id", "file_id", "spec_id", "cast_no"],
        )
        return ParsedFeed(
            layouts,
            entries,
            [
                finding(in_scope.where("cast_no IS NULL"), "no_cast_no"),
                finding(duplicates, "repeated_cast", col("cast_no")),
            ],
        )

    def record(self, run: FeedRun, parsed: ParsedFeed) -> DataFrame:
        return parsed.entries.where("cast_no IS NOT NULL")

    def sheet_days(self, run: FeedRun, parsed: ParsedFeed) -> DataFrame:
        return self.record(run, parsed).withColumnRenamed("cast_no", "row_key")

    def entry_order(self) -> list[str]:
        return ENTRY_ORDER

    def resolve(
        self, run: FeedRun, entries: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        return super().resolve(run, entries.where("cast_no IS NOT NULL"), by)

    def points(self, run: FeedRun, entries: DataFrame) -> DataFrame:
        """Build time-series points from rows with a measure, even those without a cast number. Retimed casts keep both points."""
        samples = entries.where(run.scope.covers() & col("has_measure"))
        latest = keep_latest_per_key(
            samples, ["site_id", "date_time", *ID_COLUMNS], ENTRY_ORDER
        )
        return measured(latest, "date_time", MEASURES, *ID_COLUMNS)
