"""Daily production feed: parses monthly crosstabs with dates as columns and inconsistently labelled metrics as rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    inline,
    lit,
    map_zip_with,
    split,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from hearthline.feeds.base import Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_number
from hearthline.functions.dates import to_instant
from hearthline.functions.text import words_key
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.records import LINEAGE_COLUMNS
from hearthline.operators.sheets import (
    TABLE_KEY,
    CellSelector,
    select_cells_for_specs,
    join_cells,
    open_sheets,
    top_cell_timestamp,
)
from hearthline.runtime import materialize
from hearthline.settings import ProductionLayout, plant_settings
from hearthline.sinks.tables import TableSpec
from hearthline.sources.tables import PlantData

PRODUCTION_TABLE = TableSpec("dpr_data", ("site_id", "date_time"), "date_time")
_GRADE_COUNTS = {
    "ore": 11,
    "flux": 3,
    "coke": 2,
    "nut_coke": 2,
    "sinter": 4,
    "pellet": 1,
}
TONNAGE_COLUMNS = (
    *(
        f"{material}_{grade}_mt"
        for material, grade_count in _GRADE_COUNTS.items()
        for grade in range(1, grade_count + 1)
    ),
    "pci_mt",
    "total_hot_metal_mt",
    "slag_generation_mt",
    "flue_dust_mt",
    "gcp_dust_mt",
    "stock_house_dust_mt",
    "cast_house_dust_mt",
)
NUM_LABEL_COLUMNS = 7


def read_labels(data: PlantData) -> DataFrame:
    """Return ``site_id`` and ``label_words`` for every text cell in the label columns, using a single scan."""
    specs = [spec for spec in data.specs if spec.feed == "production"]
    sheet_set = open_sheets(
        data["sheet_cells"],
        data.workbooks_of("production"),
        data["sheet_specs"].where("feed = 'production'"),
        select_cells_for_specs(
            specs, f"col_no <= {NUM_LABEL_COLUMNS} AND kind = 'text'"
        ),
        body_cells="false",
    )
    labels = sheet_set.sheets.select("site_id", explode("top_cells.text").alias("text"))
    return labels.select("site_id", words_key("text").alias("label_words"))


def _normalize_aliases(rules: DataFrame) -> DataFrame:
    return rules.select(
        "spec_id",
        "rule_id",
        "field_name",
        "label_text",
        words_key("label_text").alias("label_words"),
    )


def find_metric_rows(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each table and field, find the top row of the first matching alias and count the rows matching any alias.

    Aliases are alternatives, so their rows are never summed.
    """
    labels = sheets.select(*TABLE_KEY, inline("top_cells")).where(
        col("col_no") <= NUM_LABEL_COLUMNS
    )
    matches = labels.withColumn("label_words", words_key("text")).join(
        _normalize_aliases(rules), ["spec_id", "label_words"]
    )
    first_matches = matches.groupBy(*TABLE_KEY, "field_name").agg(
        F.min(struct("rule_id", "row_no", "label_text")).alias("first"),
        count_distinct("row_no").alias("matching_rows"),
    )
    return first_matches.selectExpr(
        *TABLE_KEY,
        "field_name",
        "first.label_text AS alias_text",
        "first.row_no",
        "matching_rows",
    )


def find_closest_aliases(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each distinct ``label_words`` to a field by exact alias, falling back to the largest word overlap."""
    word = explode(array_distinct(split("label_words", " "))).alias("word")
    alias_words = _normalize_aliases(rules).select(
        "rule_id", "field_name", col("label_words").alias("alias_words"), word
    )
    overlaps = (
        labels.select("label_words")
        .distinct()
        .select("label_words", word)
        .join(alias_words, "word")
        .groupBy(
            "label_words",
            "rule_id",
            "field_name",
            expr("label_words = alias_words AS is_exact"),
        )
        .agg(count("*").cast("int").alias("shared"))
    )
    return keep_latest_per_key(
        overlaps, ["label_words"], ["is_exact", "shared", -col("rule_id")]
    ).drop("rule_id")


def _get_sheet_setting(
    get_setting: Callable[[ProductionLayout], Column], default: Column
) -> Column:
    """Return a setting from the sheet's layout override, or ``default`` if it is not set."""
    layouts = plant_settings().production_layouts
    return coalesce(
        *(
            when(col("sheet_name") == name, get_setting(layouts[name]))
            for name in layouts
        ),
        default,
    )


def find_day_columns(sheets: DataFrame) -> DataFrame:
    """Add ``days``, a map from column to date. Months without a sheet fall back to the workbook's latest sheet."""
    bounds = {
        bound: _get_sheet_setting(
            lambda layout: lit(getattr(layout, bound)), col(bound)
        )
        for bound in ("header_row", "first_col", "last_col")
    }
    dates = transform(
        expr(
            "filter(top_cells, cell -> cell.row_no = header_row AND cell.col_no BETWEEN first_col AND last_col)"
        ),
        lambda cell: struct(
            cell["col_no"],
            top_cell_timestamp(cell, month_first=True).cast("date").alias("day"),
        ),
    )
    months = collect_set("period_start").over(Window.partitionBy("file_id", "spec_id"))
    days = expr(
        """map_from_entries(filter(dates, column -> period_start = if(
        array_contains(months, trunc(column.day, 'month')), trunc(column.day, 'month'), array_max(months))))"""
    )
    with_dates = sheets.withColumns(bounds).withColumns(
        {"dates": dates, "months": months}
    )
    return with_dates.select(
        *LINEAGE_COLUMNS, "sheet_name", "top_cells", days.alias("days")
    )


def find_layouts(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Extend :func:`find_day_columns` with ``metrics``, a map from field to row. Configured rows override alias matches."""

    def get_configured_rows(layout: ProductionLayout) -> Column:
        return create_map(
            *(lit(item) for pair in layout.metric_rows.items() for item in pair)
        )

    with_days = materialize(find_day_columns(sheets))
    empty_map = create_map().cast("map<string, int>")
    matched_rows = (
        find_metric_rows(with_days, rules)
        .groupBy(*TABLE_KEY)
        .agg(
            expr("map_from_entries(collect_list(struct(field_name, row_no))) AS found")
        )
    )
    metrics = map_zip_with(
        _get_sheet_setting(get_configured_rows, empty_map),
        coalesce("found", empty_map),
        lambda _, override, row: coalesce(override, row),
    )
    return with_days.join(matched_rows, TABLE_KEY, "left").select(
        *LINEAGE_COLUMNS, "days", metrics.alias("metrics")
    )


def read_daily_metrics(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Transpose each table into one row per day column, keeping those with at least one numeric metric."""
    layouts = layouts.selectExpr(
        *LINEAGE_COLUMNS,
        "days",
        *(f"metrics['{name}'] AS {name}_row" for name in TONNAGE_COLUMNS),
    )
    values = join_cells(cells, layouts).withColumns(
        {
            "day": try_element_at("days", "col_no"),
            "number": cell_number(),
        }
    )
    metric_rows = ", ".join(f"{name}_row" for name in TONNAGE_COLUMNS)
    daily_metrics = (
        values.where("day IS NOT NULL")
        .groupBy(*LINEAGE_COLUMNS, "col_no", "day")
        .agg(
            expr(
                f"bool_or(number IS NOT NULL AND row_no IN ({metric_rows})) AS has_measure"
            ),
            *(
                expr(f"max(CASE WHEN row_no = {name}_row THEN number END) AS {name}")
                for name in TONNAGE_COLUMNS
            ),
        )
    )
    return daily_metrics.where("has_measure").withColumn("date_time", to_instant("day"))


class ProductionFeed(Feed):
    """Loads each day's metrics from the latest workbook, and reports metrics missing from a sheet."""

    name = "production"
    payloads = {PRODUCTION_TABLE: TONNAGE_COLUMNS}
    measures = TONNAGE_COLUMNS
    code_statuses = ()
    judges_rows = False
    measurement = PRODUCTION_TABLE.name

    def header_cells(self, specs: Sequence[Row]) -> CellSelector:
        """Select both crosstab headers: the date row and the label columns on the left."""
        layouts = [*specs, *plant_settings().production_layouts.values()]
        date_row_predicates = [
            f"row_no = {layout.header_row}" for layout in layouts if layout.header_row
        ]
        return select_cells_for_specs(
            specs,
            " OR ".join(
                [
                    f"col_no <= {NUM_LABEL_COLUMNS} AND txt IS NOT NULL",
                    *date_row_predicates,
                ]
            ),
        )

    def body_cells(self, spec: Row) -> str:
        layouts = [spec, *plant_settings().production_layouts.values()]
        first_cols, last_cols = (
            [getattr(layout, bound) or spec[bound] for layout in layouts]
            for bound in ("first_col", "last_col")
        )
        return f"col_no BETWEEN {min(first_cols)} AND {max(last_cols)}"

    def sheets_for(
        self, sheets: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Select the sheets for the months in range, plus each workbook's latest sheet as a fallback for missing months."""
        month = col("period_start")
        with_latest_month = sheets.withColumn(
            "latest", F.max(month).over(Window.partitionBy("file_id", "spec_id"))
        )
        in_range = month.between(trunc(first_day, "month"), last_day)
        return with_latest_month.where(in_range | (month == col("latest"))).drop(
            "latest"
        )

    def read(self, run: FeedRun) -> ParsedFeed:
        rules = run.data["field_rules"]
        layouts = materialize(find_layouts(run.sheets, rules))
        expected_fields = layouts.join(
            rules.select("spec_id", "field_name").distinct(), "spec_id"
        )
        missing_fields = finding(
            expected_fields.where("metrics[field_name] IS NULL"),
            "missing_field",
            col("field_name"),
        )
        return ParsedFeed(
            layouts, read_daily_metrics(run.book.cells, layouts), [missing_fields]
        )

    def entry_order(self) -> list[str]:
        return [*super().entry_order(), "col_no"]
