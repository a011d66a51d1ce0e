"""Jobs that expose intermediate feed results: individual samples, stock lines and hopper weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    nullif,
    struct,
    try_element_at,
    when,
)

from hearthline.feeds import charge, raw_materials, stock
from hearthline.feeds.readings import read_hopper_weights, read_sinter_samples
from hearthline.feeds.runner import load_feed_sheets
from hearthline.functions.cells import cell_text
from hearthline.functions.dates import to_local
from hearthline.functions.numbers import exact_sum
from hearthline.functions.shifts import shift_letter
from hearthline.functions.text import concat_sorted_distinct
from hearthline.operators.hoppers import occupancy_periods, snapshots_for_days
from hearthline.operators.materials import join_active_codes
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.sheets import VERSION_ORDER, TABLE_KEY
from hearthline.runtime import collect_config_rows, materialize, scratch_scope
from hearthline.sinks.exports import EXPORT_DAY, export_by_day
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

STOCK_REPORT = TableSpec("stock_report", ("site_id", "stock_day"), "stock_day")


def online_offline_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average belt (ON) and yard (OFF) samples per shift, falling back to the cell text if too few are numeric."""
    data = PlantData(spark, data_dir)
    rules = data["field_rules"]
    specs_with_status = data["sheet_specs"].join(
        rules.where("field_name = 'status'"), "spec_id", "left_semi"
    )
    sheet_set = load_feed_sheets(data.replace(sheet_specs=specs_with_status), "rm")
    layouts = materialize(
        raw_materials.find_layouts(sheet_set.sheets, rules).where("has_status")
    )
    cell = struct(
        "col_no", struct("number", nullif(cell_text(), lit("")).alias("text"))
    )
    samples = raw_materials.read_samples(
        sheet_set.cells, layouts, map_from_entries(collect_list(cell)).alias("cells")
    )
    values = (
        samples.where("verdict = 'kept'")
        .join(layouts.select(*TABLE_KEY, inline("measures")), TABLE_KEY)
        .select(
            "file_id",
            "spec_id",
            "sheet_date",
            shift_letter("shift_hour").alias("shift"),
            expr("if(is_online, 'ON', 'OFF') AS side"),
            "field_name",
            "site_id",
            try_element_at("cells", "col_no").alias("cell"),
        )
    )
    number = col("cell.number")
    min_percent = raw_materials.SPLIT_MIN_NUMERIC_PERCENT
    return values.groupBy(*values.columns[:-1]).agg(
        count("*").alias("samples"),
        raw_materials.shift_mean(
            number, count("*"), min_percent, raw_materials.SPLIT_DECIMAL_PLACES
        ).alias("mean_value"),
        when(
            ~raw_materials.meets_numeric_threshold(number, count("*"), min_percent),
            concat_sorted_distinct("cell.text", " | "),
        ).alias("texts"),
    )


def sinter_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sinter sample's half-shift, event time, time source and fingerprint."""
    samples = read_sinter_samples(PlantData(spark, data_dir))
    return samples.select(
        "file_id",
        "sheet_idx",
        "row_no",
        "site_id",
        "anchor",
        "event_time",
        "time_source",
        "fingerprint",
    )


def sinter_stock_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sinter stock or delete marker for each site and day from the monthly cross-tabs."""
    sheet_set = load_feed_sheets(
        PlantData(spark, data_dir).only_source(stock.SINTER_SOURCE), "stock"
    )
    daily_stock = stock.read_sinter_stock(
        sheet_set.cells, materialize(sheet_set.sheets.drop("top_cells"))
    )
    latest = keep_latest_per_key(daily_stock, ["site_id", "stock_day"], VERSION_ORDER)
    return latest.select("site_id", "stock_day", "stock_mt", "is_delete", "file_id")


def stock_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site's yard labels to their report key and material master code, if any."""
    data = PlantData(spark, data_dir)
    sheet_set = load_feed_sheets(data, "stock")
    lines = stock.read_yard_lines(
        sheet_set.cells, materialize(stock.find_layouts(sheet_set.sheets))
    ).where("label_text IS NOT NULL")
    labels = lines.groupBy("site_id", "spec_id", "label_text").agg(
        count("*").alias("line_count"),
        expr("count_if(stock_mt IS NULL) AS blank_stock"),
    )
    return stock.map_material_codes(
        labels, data["field_rules"], data["materials"]
    ).select(
        "site_id",
        "label_text",
        "report_key",
        "db_code",
        "match_kind",
        "material_code",
        "line_count",
        "blank_stock",
    )


def stock_wide_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot stock per site and day into one column per report key, overwriting the previous report.

    Report keys that are missing from the material master are included.
    """
    data = PlantData(spark, data_dir)
    report = Warehouse(spark, out_dir).table(STOCK_REPORT)
    key_cols = list(STOCK_REPORT.keys)
    report_keys = [*_report_keys(data), stock.SINTER_REPORT_KEY]
    with scratch_scope(spark):
        sheet_set = load_feed_sheets(data, "stock")
        entries = stock.read_stock(
            data, sheet_set.cells, materialize(stock.find_layouts(sheet_set.sheets))
        ).entries
        grouped_by_day = stock.get_report_totals(entries).groupBy(
            *key_cols, "date_time"
        )
        report.replace(grouped_by_day.pivot("report_key", report_keys).max("stock_mt"))
    return report.read()


def _report_keys(data: PlantData) -> Sequence[str]:
    spec_ids = [
        spec.spec_id for spec in data.specs if spec.source_name == stock.YARD_SOURCE
    ]
    rules = (
        data["field_rules"]
        .where(col("spec_id").isin(spec_ids))
        .select("rule_id", "field_name")
    )
    return list(
        dict.fromkeys(
            rule.field_name
            for rule in sorted(collect_config_rows(rules, "stock rules"))
        )
    )


def charge_hopper_detail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the weight, material code and material name for each charge and hopper, and export them by day."""
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    enriched = join_active_codes(
        read_hopper_weights(data),
        data["materials"],
        "hopper_code",
        master_name="master_name",
    )
    detail = materialize(
        enriched.selectExpr(
            "site_id",
            "date_time",
            "hopper_no",
            "kg",
            "snapshot_id",
            "hopper_code",
            "coalesce(master_name, hopper_code) AS material_name",
            f"report_date AS {EXPORT_DAY}",
        )
    )
    export_by_day(
        detail,
        warehouse.run_path("hopper_detail"),
        ["site_id", "date_time", "hopper_no"],
    )
    return detail.drop(EXPORT_DAY)


def charge_unmapped_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weighed tonnes not mapped to any charge table column, by site, day, reason and hopper code."""
    unmapped = (
        read_hopper_weights(PlantData(spark, data_dir))
        .where("loss_reason IS NOT NULL")
        .fillna("", ["hopper_code"])
    )
    unmapped = unmapped.withColumnsRenamed(
        {"report_date": "charge_day", "loss_reason": "reason"}
    )
    return unmapped.groupBy("site_id", "charge_day", "reason", "hopper_code").agg(
        count_distinct("date_time").alias("charges"),
        (exact_sum(col("kg")) / 1000).alias("lost_mt"),
    )


def hopper_snapshots_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hopper snapshots that apply to each report day's charges, with validity intervals clipped to the day."""
    data = PlantData(spark, data_dir)
    reports = data["workbooks"].where(col("source_name") == charge.SOURCE)
    day_window = Window.partitionBy("site_id", "report_date").orderBy(
        "date_time", "snapshot_id"
    )
    saved_at = to_local("date_time")
    day = col("report_date")
    return snapshots_for_days(data["hopper_history"], reports).select(
        "site_id",
        "report_date",
        "snapshot_id",
        "carried",
        greatest(saved_at, day.cast("timestamp_ntz")).alias("valid_from"),
        least(
            lead(saved_at).over(day_window), date_add(day, 1).cast("timestamp_ntz")
        ).alias("valid_to"),
    )


def hopper_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each hopper held each material."""
    return occupancy_periods(PlantData(spark, data_dir)["hopper_history"])
