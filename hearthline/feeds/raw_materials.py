"""Per-shift chemistry of fuels, fluxes and ores, from one laboratory sheet per material."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    upper,
    when,
)

from hearthline.feeds.base import Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_number, cell_strict_date
from hearthline.functions.dates import to_instant
from hearthline.functions.numbers import exact_mean
from hearthline.functions.shifts import shift_hour, shift_start
from hearthline.functions.text import trimmed
from hearthline.operators.headers import (
    resolve_fixed_headers,
    locate_fields,
    match_rules,
    measure_matches,
)
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.records import (
    body_cells,
    agg_field,
    agg_fields,
    summarize_measures,
    to_records,
)
from hearthline.operators.sheets import VERSION_ORDER
from hearthline.runtime import materialize
from hearthline.sinks.exports import export_sorted
from hearthline.sinks.points import measured
from hearthline.sinks.tables import TableSpec

KEY_COLUMNS = ("site_id", "material_code", "date_time")
TABLE_MEASURES = {
    TableSpec("fuel_chemistry", KEY_COLUMNS, "date_time"): (
        "tm",
        "moisture",
        "ash",
        "vm",
        "fc",
    ),
    TableSpec("flux_chemistry", KEY_COLUMNS, "date_time"): (
        "tm",
        "cao",
        "mgo",
        "sio2",
        "al2o3",
        "fe2o3",
        "loi",
        "tio2",
    ),
    TableSpec("ore_chemistry", KEY_COLUMNS, "date_time"): (
        "tm",
        "cao",
        "mgo",
        "sio2",
        "al2o3",
        "loi",
        "tio2",
        "fe_t",
        "p",
        "mno",
        "na2o",
        "k2o",
    ),
}
MEASURES = tuple(
    dict.fromkeys(
        measure for measures in TABLE_MEASURES.values() for measure in measures
    )
)

# Any of these values in any cell of a row indicates that the belt was not running.
STOP_MARKERS = ("STOP", "-", "")
# Statuses of samples taken from the belt; all others come from the yard.
ONLINE_STATUS_PATTERN = "ONLINE|INHOUSE"
# Minimum percentage of a shift's samples that must be numeric to compute a mean.
# The SPLIT_ settings apply to sheets with a status column.
MIN_NUMERIC_PERCENT = 50
SPLIT_MIN_NUMERIC_PERCENT = 80
SPLIT_DECIMAL_PLACES = 3


def find_layouts(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return sheet layouts with each field's column, the matched ``measures`` and a ``has_status`` flag."""
    matched = match_rules(resolve_fixed_headers(sheets), rules).withColumn(
        "measures", measure_matches()
    )
    layouts = locate_fields(matched, ["date", "shift", "status", *MEASURES])
    return layouts.withColumn("has_status", expr("status_col IS NOT NULL"))


def read_samples(
    cells: DataFrame, layouts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Parse each data row into its date, shift, online flag and measures.

    ``verdict`` is ``kept`` for valid rows and holds the rejection reason otherwise.
    """
    body = body_cells(cells, layouts).withColumns(
        {"text": upper(trimmed("txt")), "number": cell_number()}
    )
    text = col("text")
    samples = to_records(
        body,
        agg_field("date", cell_strict_date()).alias("sheet_date"),
        agg_field("shift", shift_hour(text)).alias("shift_hour"),
        coalesce(
            agg_field("status", text.rlike(ONLINE_STATUS_PATTERN)), lit(False)
        ).alias("is_online"),
        bool_or(text.isin(*STOP_MARKERS)).alias("is_marked"),
        *agg_fields(MEASURES),
        *extra_aggs,
        carry=["has_status"],
    )
    return samples.withColumn(
        "verdict",
        expr("""CASE
        WHEN sheet_date IS NULL THEN 'bad_date'
        WHEN shift_hour IS NULL THEN 'bad_shift'
        WHEN is_marked THEN 'marked'
        ELSE 'kept'
    END"""),
    )


def meets_numeric_threshold(
    value: Column, sample_count: Column, min_percent: int
) -> Column:
    """Return an aggregate that checks that at least ``min_percent`` of the samples are numeric, including zeros."""
    return count(value) * 100 >= sample_count * min_percent


def shift_mean(
    value: Column,
    sample_count: Column,
    min_percent: int,
    decimal_places: int | None = None,
) -> Column:
    """Return an aggregate for the mean of the non-zero values, or null if too few samples are numeric."""
    return when(
        meets_numeric_threshold(value, sample_count, min_percent),
        exact_mean(when(value != 0, value), decimal_places),
    )


def average_by_shift(samples: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per sheet, material and shift that has a mean. Yard samples use a separate material code."""
    timestamped = samples.withColumns(
        {
            "from_yard": expr("has_status AND NOT is_online"),
            "date_time": to_instant(shift_start("sheet_date", col("shift_hour"))),
            "day": col("sheet_date"),
        }
    )

    def mean(value: Column) -> Column:
        row_count = F.max("group_rows")
        split_mean = shift_mean(
            value, row_count, SPLIT_MIN_NUMERIC_PERCENT, SPLIT_DECIMAL_PLACES
        )
        return when(col("has_status"), split_mean).otherwise(
            shift_mean(value, row_count, MIN_NUMERIC_PERCENT)
        )

    shift_keys = ["has_status", "from_yard", "date_time", "day"]
    means = summarize_measures(
        timestamped,
        shift_keys,
        MEASURES,
        mean,
        alone=lambda value: when(value != 0, value),
    )
    with_codes = means.join(
        specs.select("spec_id", "table_name", "material_code", "offline_code"),
        "spec_id",
    )
    return with_codes.withColumn(
        "material_code", expr("if(from_yard, offline_code, material_code)")
    )


class RawMaterialFeed(Feed):
    """Writes per-shift means to each material's table and reports rejected rows."""

    name = "rm"
    payloads = TABLE_MEASURES
    measures = MEASURES
    measurement = "rm_updated_data"

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = materialize(find_layouts(run.sheets, run.data["field_rules"]))
        in_scope_or_undated = (
            run.scope.covers("sheet_date") | col("sheet_date").isNull()
        )
        samples = run.keep(
            read_samples(run.book.cells, layouts).where(in_scope_or_undated)
        )
        shift_means = average_by_shift(
            samples.where("verdict = 'kept'"), run.data["sheet_specs"]
        )
        return ParsedFeed(
            layouts,
            shift_means,
            [finding(samples.where("verdict != 'kept'"), col("verdict"))],
        )

    def record(self, run: FeedRun, reading: ParsedFeed) -> DataFrame:
        return reading.entries.where("material_code != ''")

    def table_rows(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        return super().table_rows(table, rows.where(col("table_name") == table.name))

    def export(
        self, run: FeedRun, reading: ParsedFeed, rows: DataFrame, path: str
    ) -> None:
        export_sorted(
            rows.select(*KEY_COLUMNS, "table_name", *MEASURES), path, KEY_COLUMNS[::-1]
        )

    def points(self, run: FeedRun, entries: DataFrame) -> DataFrame:
        """Build one metric point per site and shift, with fields such as ``ore_1_pct_fe_t`` for every material."""
        valid_entries = entries.where(run.scope.covers() & (col("material_code") != ""))
        latest_shifts = materialize(
            keep_latest_per_key(valid_entries, KEY_COLUMNS, VERSION_ORDER)
        )
        material_points = union_all(
            [
                measured(
                    latest_shifts.where(col("table_name") == table.name),
                    "date_time",
                    measures,
                    "material_code",
                )
                for table, measures in TABLE_MEASURES.items()
            ]
        )
        fields = expr(
            "transform(payload, f -> struct(key_tag || '_pct_' || f.field_name AS field_name, f.amount))"
        )
        return material_points.groupBy("site_id", "point_time", "sample_tag").agg(
            sort_array(flatten(collect_list(fields))).alias("payload"),
            lit("").alias("key_tag"),
        )
