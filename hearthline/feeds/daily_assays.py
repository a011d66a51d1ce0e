"""Assay feeds aggregated to a daily mean per material: basic dust, chemical dust and fuel ash analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from hearthline.feeds.base import Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_date, cell_number
from hearthline.functions.numbers import exact_mean
from hearthline.functions.text import compact_key
from hearthline.operators.headers import (
    find_best_matching_headers,
    resolve_fixed_headers,
    locate_fields,
    match_rules,
)
from hearthline.operators.materials import has_active_code
from hearthline.operators.merge import find_duplicate_keys
from hearthline.operators.records import (
    LINEAGE_COLUMNS,
    body_cells,
    any_field_has_value,
    agg_field,
    agg_fields,
    summarize_measures,
    to_records,
)
from hearthline.operators.sheets import CellSelector, select_cells_for_specs
from hearthline.runtime import materialize
from hearthline.settings import plant_settings
from hearthline.sinks.tables import TableSpec

DUST_BASIC_TABLE = TableSpec(
    "dust_basic_analysis", ("site_id", "material_code", "sample_date"), "sample_date"
)
DUST_CHEMICAL_TABLE = TableSpec(
    "dust_chemical_analysis", DUST_BASIC_TABLE.keys, "sample_date"
)
ASH = TableSpec(
    "ash_chemical_analysis", ("site_id", "material_type", "sample_date"), "sample_date"
)

DECIMAL_PLACES = 4
ASH_REQUIRED_FIELDS = ("date", "im", "ash", "vm", "fc", "sio2")
ASH_HEADER_SEARCH_ROWS = 15


def find_ash_headers(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Use the row that matches the most fields as the header, since ash tables have no fixed position."""
    return find_best_matching_headers(
        sheets, rules, ASH_REQUIRED_FIELDS, ASH_HEADER_SEARCH_ROWS
    )


def read_samples(
    cells: DataFrame, layouts: DataFrame, measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Parse the rows that have a date and at least one measure. Negative values become null; zeros are kept."""
    body = body_cells(cells, layouts).withColumn("number", cell_number())
    rows = to_records(
        body.withColumn("number", expr("CASE WHEN number >= 0 THEN number END")),
        agg_field("date", cell_date()).alias("sample_date"),
        any_field_has_value(measures),
        *agg_fields(measures),
        *extra_aggs,
        carry=["material_code"],
    )
    return rows.where("sample_date IS NOT NULL AND has_measure")


class _DailyAssayFeed(Feed):
    """Base class for feeds that load each day's means from the latest workbook containing that day."""

    blanks_non_positive = False

    def _daily_means(self, samples: DataFrame) -> DataFrame:
        means = summarize_measures(
            samples,
            ["material_code", "sample_date"],
            self.measures,
            lambda value: exact_mean(value, DECIMAL_PLACES),
            alone=lambda value: value,
        )
        return means.withColumn("day", col("sample_date"))


class _DustFeed(_DailyAssayFeed):
    def _layouts(self, run: FeedRun, *fields: str) -> DataFrame:
        matched = match_rules(
            resolve_fixed_headers(run.sheets), run.data["field_rules"]
        )
        return materialize(locate_fields(matched, [*fields, *self.measures]))

    def admit(self, run: FeedRun, rows: DataFrame) -> DataFrame:
        if not has_active_code(run.data["materials"]):
            raise ValueError(
                f"cannot load {self.tables[0].name}: the material master has no active code"
            )
        return super().admit(run, rows)


class BasicDustFeed(_DustFeed):
    """Loads a sheet's side-by-side blocks, each defined by a spec's column numbers, and reports duplicate dates."""

    name = "dust_basic"
    measures = ("fe_total", "loi", "ash", "vm", "fc")
    payloads = {DUST_BASIC_TABLE: measures}
    measurement = DUST_BASIC_TABLE.name

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = self._layouts(run, "date")
        samples = read_samples(run.book.cells, layouts, self.measures)
        samples = run.keep(samples.where(run.scope.covers("sample_date")))
        duplicates = find_duplicate_keys(samples, [*LINEAGE_COLUMNS, "sample_date"])
        duplicate_findings = finding(
            duplicates, "averaged_repeat", col("sample_date"), "entries - 1"
        )
        return ParsedFeed(layouts, self._daily_means(samples), [duplicate_findings])


class ChemicalDustFeed(_DustFeed):
    """Filters multi-furnace sheets to the configured furnace, and reports sheets missing a date or plant column."""

    name = "dust_chemical"
    measures = (
        "fe2o3",
        "sio2",
        "al2o3",
        "tio2",
        "mno",
        "cao",
        "mgo",
        "na2o",
        "k2o",
        "p2o5",
        "so3",
        "cr2o3",
        "zno",
        "pbo",
        "loi",
    )
    payloads = {DUST_CHEMICAL_TABLE: measures}
    judges_rows = False
    measurement = DUST_CHEMICAL_TABLE.name

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = self._layouts(run, "date", "plant")
        is_target_furnace = agg_field(
            "plant",
            compact_key("txt").rlike(rf"^bf0*{plant_settings().dust_furnace}\z"),
        )
        samples = read_samples(
            run.book.cells, layouts, self.measures, is_target_furnace.alias("is_ours")
        ).where("is_ours")
        incomplete = layouts.where("date_col IS NULL OR plant_col IS NULL")
        missing_columns = finding(
            incomplete, "missing_column", expr("if(date_col IS NULL, 'date', 'plant')")
        )
        return ParsedFeed(layouts, self._daily_means(samples), [missing_columns])


class AshFeed(_DailyAssayFeed):
    """Loads ash analyses per fuel type. Fuel types are not listed in the material master."""

    name = "ash"
    measures = (
        "im",
        "ash",
        "vm",
        "fc",
        "sio2",
        "al2o3",
        "cao",
        "mgo",
        "fe2o3",
        "s_in_material",
        "p_in_material",
        "na2o",
        "k2o",
        "total_alkali_in_material",
        "tio2",
    )
    payloads = {ASH: measures}
    code_statuses = ()
    judges_rows = False

    def header_cells(self, specs: Sequence[Row]) -> CellSelector:
        """Select all text cells near the top of the sheet, since any of them could be part of the header."""
        return select_cells_for_specs(
            specs, f"row_no <= {ASH_HEADER_SEARCH_ROWS} AND txt IS NOT NULL"
        )

    def read(self, run: FeedRun) -> ParsedFeed:
        matched = find_ash_headers(run.sheets, run.data["field_rules"])
        layouts = materialize(locate_fields(matched, ["date", *self.measures]))
        means = self._daily_means(read_samples(run.book.cells, layouts, self.measures))
        missing_headers = finding(layouts.where("header_row IS NULL"), "no_header")
        return ParsedFeed(
            layouts,
            means.withColumnRenamed("material_code", "material_type"),
            [missing_headers],
        )
