"""Jobs for raw-material chemistry in wide format: one row per shift and one column per material and property."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    startswith,
    xxhash64,
)

from hearthline.feeds import raw_materials
from hearthline.feeds.runner import load_feed_sheets
from hearthline.operators.batches import CHEMISTRY_TABLES, get_live_rows
from hearthline.operators.materials import with_code_status
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.routing import (
    material_category,
    material_tables,
    route_by_material,
    pivot_by_material,
)
from hearthline.operators.sheets import VERSION_ORDER
from hearthline.runtime import collect_config_rows, materialize
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

SHIFT = ["site_id", "date_time"]
# Wider reports are split into blocks of roughly this many columns.
BLOCK_COLUMNS = 2_000


def _tables(data: PlantData) -> dict[str, str]:
    return material_tables(spec for spec in data.specs if spec.feed == "rm")


def rm_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot raw-material averages to one row per site and shift, before the material master and load rules apply."""
    data = PlantData(spark, data_dir)
    feed_sheets = load_feed_sheets(data, "rm")
    layouts = materialize(
        raw_materials.find_layouts(feed_sheets.sheets, data["field_rules"])
    )
    samples = raw_materials.read_samples(feed_sheets.cells, layouts).where(
        "verdict = 'kept'"
    )
    shift_averages = keep_latest_per_key(
        raw_materials.average_by_shift(samples, data["sheet_specs"]),
        raw_materials.KEY_COLUMNS,
        VERSION_ORDER,
    )
    measures = {
        table.name: names for table, names in raw_materials.TABLE_MEASURES.items()
    }
    return pivot_by_material(
        shift_averages,
        SHIFT,
        {code: measures[table] for code, table in _tables(data).items()},
    )


def split_wide_report(
    wide_report: DataFrame | Iterable[DataFrame], data: PlantData, warehouse: Warehouse
) -> DataFrame:
    """Route a wide report, or its column blocks, into one output per table, and report the inactive categories."""
    tables = _tables(data)
    blocks = [wide_report] if isinstance(wide_report, DataFrame) else wide_report
    routed = union_all([route_by_material(block, SHIFT, tables) for block in blocks])
    routed = materialize(with_code_status(routed, data["materials"]))
    active = routed.where("code_status = 'active'").drop("code_status")
    warehouse.save_all(
        inactive_categories=routed.where("code_status != 'active'")
        .groupBy("material_code", "code_status")
        .count(),
        **{
            table: active.where(col("table_name") == table)
            for table in set(tables.values())
        },
    )
    return active


def pivot_stored_chemistry(data: PlantData) -> Iterator[DataFrame]:
    """Pivot the live chemistry rows into column blocks, keeping only columns prefixed with a material category."""
    fields = get_live_rows(data["stored_rows"], *CHEMISTRY_TABLES).select(
        "*", inline("payload")
    )
    fields = fields.withColumn(
        "header", expr("concat(replace(row_key, '_', ' '), ' ', field_name)")
    )
    prefixes = lit([f"{material_category(code)} " for code in _tables(data)]).cast(
        "array<string>"
    )
    matched_fields = fields.where(
        exists(prefixes, lambda prefix: startswith("header", prefix))
    )
    values = materialize(
        matched_fields.groupBy(*SHIFT, "header").agg(
            max_by("amount", "row_id").alias("amount")
        )
    )
    n_blocks = values.select("header").distinct().count() // BLOCK_COLUMNS + 1
    for block_no in range(n_blocks):
        block = values.where(pmod(xxhash64("header"), lit(n_blocks)) == block_no)
        headers = sorted(
            row.header
            for row in collect_config_rows(block.select("header").distinct(), "columns")
        )
        rows = block.groupBy(*SHIFT).agg(
            expr("map_from_entries(collect_list(struct(header, amount))) AS amounts")
        )
        yield rows.select(*SHIFT, *(col("amounts")[name] for name in headers)).toDF(
            *SHIFT, *headers
        )


def route_wide_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the stored chemistry into a wide report, and route each column to its material's table."""
    data = PlantData(spark, data_dir)
    return split_wide_report(
        pivot_stored_chemistry(data), data, Warehouse(spark, out_dir)
    )
