"""Data quality jobs that profile the source sheets: labels, dates, clock times, values and rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    when,
    xxhash64,
)

from hearthline.feeds import hot_metal, raw_materials
from hearthline.feeds.base import finding
from hearthline.feeds.readings import read_cast_entries
from hearthline.feeds.runner import load_feed_sheets
from hearthline.functions.cells import cell_number, cell_text, is_non_blank
from hearthline.functions.clocks import parse_lenient_time, parse_strict_time
from hearthline.functions.dates import (
    TIMESTAMP_PATTERN,
    parse_timestamp,
    parse_strict_date,
)
from hearthline.functions.numbers import parse_lenient_number
from hearthline.functions.text import (
    compact_key,
    snake_key,
    spaces_key,
    trimmed,
    words_key,
)
from hearthline.operators.headers import (
    resolve_fixed_headers,
    locate_fields,
    match_rules,
    measure_matches,
)
from hearthline.operators.merge import union_all
from hearthline.operators.records import body_cells
from hearthline.operators.sheets import TABLE_KEY
from hearthline.runtime import materialize
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

# 2^14 registers give a relative standard error of about 0.8%.
_SKETCH_PRECISION = 14


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct text value with its four join keys. Aggregates first so each is normalized only once."""
    cells = PlantData(spark, data_dir)["sheet_cells"].where(
        "kind = 'text' AND txt IS NOT NULL"
    )
    text_counts = cells.groupBy(col("txt").alias("raw_text")).agg(
        count("*").alias("occurrences")
    )
    key_columns = [
        key_fn("raw_text").alias(key_fn.__name__)
        for key_fn in (spaces_key, words_key, compact_key, snake_key)
    ]
    return text_counts.select("raw_text", *key_columns, "occurrences")


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse date strings with day-first, month-first and strict rules; flag ``ambiguous`` where the order matters."""
    data = PlantData(spark, data_dir)
    text_cells = (
        data["sheet_cells"]
        .where("kind = 'text'")
        .select("file_id", trimmed("txt").alias("date_text"))
    )
    date_text = col("date_text")
    workbook_counts = (
        text_cells.where(date_text.rlike(TIMESTAMP_PATTERN))
        .groupBy("file_id", "date_text")
        .count()
    )
    date_counts = (
        workbook_counts.join(data["workbooks"], "file_id")
        .groupBy("source_name", "date_text")
        .agg(F.sum("count").alias("occurrences"))
    )
    return date_counts.withColumns(
        {
            "day_first": parse_timestamp(date_text),
            "month_first": parse_timestamp(date_text, month_first=True),
            "strict_date": parse_strict_date(date_text),
        }
    ).selectExpr(
        "source_name",
        "date_text",
        "day_first",
        "month_first",
        "strict_date",
        "day_first IS DISTINCT FROM month_first AS ambiguous",
        "occurrences",
    )


def standardize_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse clock times in the hot-metal and strength sheets with lenient and strict rules, and compare the results."""
    data = PlantData(spark, data_dir)
    feed_sheets = load_feed_sheets(data, "hot_metal", "strength")
    matched = match_rules(
        resolve_fixed_headers(feed_sheets.sheets),
        data["field_rules"].where("field_name = 'clock'"),
    )
    last_header_row = expr(
        f"header_row + if(feed = 'hot_metal', {hot_metal.LIMIT_ROWS}, 0)"
    )
    layouts = materialize(
        locate_fields(matched, ["clock"]).withColumn("header_row", last_header_row)
    )
    clock_cells = body_cells(feed_sheets.cells, layouts).where(
        expr("col_no = clock_col") & is_non_blank()
    )
    distinct_values = clock_cells.groupBy(
        "feed", "kind", cell_text().alias("clock_text")
    ).agg(F.max("num").alias("num"), count("*").alias("occurrences"))
    clock_text = col("clock_text")
    parsed = distinct_values.withColumns(
        {
            "lenient_seconds": parse_lenient_time(clock_text),
            "strict_seconds": parse_strict_time(clock_text, col("num")),
        }
    )
    return parsed.selectExpr(
        "feed",
        "kind",
        "clock_text",
        "lenient_seconds",
        "strict_seconds",
        "coalesce(lenient_seconds = strict_seconds, false) AS agree",
        "occurrences",
    )


def measure_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, zero, negative, blank, leniently parsed and unparseable lab values per site, feed and measure."""
    data = PlantData(spark, data_dir)
    feed_sheets = load_feed_sheets(data, "rm", "sinter", "dust_chemical")
    matched = match_rules(
        resolve_fixed_headers(feed_sheets.sheets), data["field_rules"]
    )
    layouts = materialize(
        locate_fields(matched.withColumn("measures", measure_matches()), [])
    )

    non_blank_cells = (
        body_cells(feed_sheets.cells, layouts)
        .where(is_non_blank())
        .withColumn("number", cell_number())
    )
    row_counts = non_blank_cells.groupBy(*TABLE_KEY).agg(
        count_distinct("row_no").alias("total")
    )
    column_counts = non_blank_cells.groupBy(*TABLE_KEY, "col_no").agg(
        count("*").alias("filled"),
        expr("count_if(number > 0) AS positives"),
        expr("count_if(number = 0) AS zeros"),
        expr("count_if(number < 0) AS negatives"),
        count(when(col("number").isNull(), parse_lenient_number("txt"))).alias(
            "rescued"
        ),
    )
    metric_names = ["total", "filled", "positives", "zeros", "negatives", "rescued"]
    measures = layouts.join(row_counts, TABLE_KEY).select(
        *TABLE_KEY, "site_id", "feed", "total", inline("measures")
    )
    totals = (
        measures.join(column_counts, [*TABLE_KEY, "col_no"], "left")
        .groupBy("site_id", "feed", "field_name")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names))
    )
    return totals.selectExpr(
        "site_id",
        "feed",
        "field_name",
        "total",
        "positives",
        "zeros",
        "negatives",
        "total - filled AS blanks",
        "rescued",
        "filled - positives - zeros - negatives - rescued AS junk",
    )


def rm_row_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each raw-material sheet's rows by outcome, and quarantine rejected rows with their position and reason."""
    data = PlantData(spark, data_dir)
    feed_sheets = load_feed_sheets(data, "rm")
    layouts = materialize(
        raw_materials.find_layouts(feed_sheets.sheets, data["field_rules"])
    )
    samples = raw_materials.read_samples(feed_sheets.cells, layouts)
    rows = materialize(
        samples.select(
            *TABLE_KEY, "site_id", "row_no", "sheet_date", "shift_hour", "verdict"
        )
    )
    Warehouse(spark, out_dir).save(
        finding(rows.where("verdict != 'kept'"), col("verdict")), "quarantine"
    )
    sheet_key = ["file_id", "spec_id", "site_id"]
    return (
        union_all([layouts.select(*sheet_key), rows])
        .groupBy(*sheet_key)
        .agg(
            count("verdict").alias("data_rows"),
            *(
                expr(f"count_if(verdict = '{verdict}') AS {verdict}")
                for verdict in ("bad_date", "bad_shift", "marked", "kept")
            ),
            expr(
                """count_if(verdict = 'kept')
            - count(DISTINCT CASE WHEN verdict = 'kept' THEN sheet_date END, shift_hour) AS collapsed"""
            ),
        )
    )


def duplicate_cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cast numbers duplicated within a workbook, flagging those whose entries have conflicting measures."""
    entries = read_cast_entries(PlantData(spark, data_dir))
    return (
        entries.withColumn("measures", array(*hot_metal.MEASURES))
        .groupBy("file_id", "cast_no", "site_id")
        .agg(
            count("*").alias("entries"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
            (F.min("measures") != F.max("measures")).alias("conflicting"),
        )
        .where("entries > 1")
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's columns by position, with an approximate distinct count, to help write sheet specs."""
    data = PlantData(spark, data_dir)
    # Project cells down to a few bytes each before joining them to their workbooks.
    cells = (
        data["sheet_cells"]
        .where(is_non_blank())
        .select(
            "file_id",
            "col_no",
            cell_number().isNotNull().alias("is_number"),
            expr("kind = 'datetime' AS is_date"),
            length("txt").alias("length"),
            xxhash64("kind", "txt", "num", "ts").alias("value"),
        )
    )
    sources = materialize(data["workbooks"].select("file_id", "source_name"))
    return (
        cells.join(sources, "file_id")
        .groupBy("source_name", "col_no")
        .agg(
            count("*").alias("cell_count"),
            count_if("is_number").alias("number_cells"),
            count_if("is_date").alias("date_cells"),
            F.max("length").alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg("value", _SKETCH_PRECISION)).alias(
                "distinct_values"
            ),
        )
    )
