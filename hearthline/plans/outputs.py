"""Jobs that publish data downstream: CSV reports, metric points and the load audit table."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
)

from hearthline.functions.dates import local_day, to_instant, to_local
from hearthline.operators.batches import deduplicate_staged, get_live_rows
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import Series, rank_rows
from hearthline.runtime import (
    collect_config_rows,
    materialize,
    run_concurrently,
    scratch_scope,
)
from hearthline.sinks.audit import MAX_ERROR_LENGTH, summarize_load_events
from hearthline.sinks.exports import (
    EXPORT_DAY,
    export_by_day,
    read_export,
    make_unique_headers,
)
from hearthline.sinks.points import value_counts, write_with_metrics
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

EXPORTED_DAYS = TableSpec("exported_days", ("table_name", EXPORT_DAY), EXPORT_DAY)
_EXPORT_LINE_COLUMNS = [EXPORT_DAY, "line_no", "site_id", "row_key", "local_ts"]


def report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the live rows as numbered CSV lines under ``exports/<table>/<day>``, then read them back and return them.

    Each field becomes a column. Re-exporting a day overwrites only that partition. Schemas can therefore differ
    between days, so each day's fields are recorded and used as its read schema.
    """
    warehouse = Warehouse(spark, out_dir)
    manifest = warehouse.table(EXPORTED_DAYS)
    rows = get_live_rows(PlantData(spark, data_dir)["stored_rows"]).select(
        "table_name",
        local_day("date_time").alias(EXPORT_DAY),
        "site_id",
        "row_key",
        to_local("date_time").alias("local_ts"),
        map_from_entries("payload").alias("amounts"),
    )
    line_order = Series(
        manifest.keys, ["site_id", "local_ts", "row_key"], segment=col("site_id")
    )

    def get_export_path(table: str) -> str:
        return f"{warehouse.root}/exports/table_name={quote(table, safe='')}"

    def pivot_fields(table: str, fields: list[str]) -> DataFrame:
        wide = lines.where(col("table_name") == table).select(
            *_EXPORT_LINE_COLUMNS, *(col("amounts")[field] for field in fields)
        )
        return wide.toDF(*make_unique_headers([*_EXPORT_LINE_COLUMNS, *fields]))

    def read_partitions(table: str, fields: list[str], days: list[str]) -> DataFrame:
        schema = pivot_fields(table, fields).schema
        value_columns = [
            col("`{}`".format(name.replace("`", "``")))
            for name in schema.names[len(_EXPORT_LINE_COLUMNS) :]
        ]
        return (
            read_export(spark, get_export_path(table), schema)
            .where(col(EXPORT_DAY).isin(days))
            .select(
                lit(table).alias("table_name"),
                *_EXPORT_LINE_COLUMNS,
                array_compact(array(*value_columns).cast("array<double>")).alias(
                    "values"
                ),
            )
        )

    with scratch_scope(spark):
        materialized_rows = materialize(rows)
        lines = materialize(rank_rows(materialized_rows, line_order, "line_no"))
        used_fields = materialized_rows.select(
            *manifest.keys, explode_outer(map_keys("amounts")).alias("field")
        ).distinct()
        tables = materialize(
            used_fields.groupBy("table_name").agg(
                sort_array(collect_set("field")).alias("fields"),
                collect_set(EXPORT_DAY).alias("days"),
            )
        )
        run_concurrently(
            spark,
            {
                table: partial(
                    export_by_day,
                    pivot_fields(table, fields),
                    get_export_path(table),
                    ["line_no"],
                )
                for table, fields in collect_config_rows(tables.drop("days"), "tables")
            },
        )
        manifest.upsert(
            tables.select("table_name", explode("days").alias(EXPORT_DAY), "fields")
        )

    schema_groups = (
        manifest.read()
        .groupBy("table_name", "fields")
        .agg(collect_list(col(EXPORT_DAY).cast("string")))
    )
    exports = [
        read_partitions(*group)
        for group in collect_config_rows(schema_groups, "sets of columns")
    ]
    empty_lines = rows.limit(0).selectExpr(
        "*", "0L AS line_no", "map_values(amounts) AS values"
    )
    return (
        union_all([empty_lines, *exports])
        .fillna("", ["row_key"])
        .selectExpr(
            "table_name",
            *_EXPORT_LINE_COLUMNS,
            "size(values) AS filled",
            "CASE WHEN size(values) > 0 THEN aggregate(values, 0D, (total, value) -> total + value) END AS amount_sum",
        )
    )


def _write_staged_points(
    data: PlantData, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    def save_points(points: DataFrame) -> DataFrame:
        return warehouse.save(
            points.select("stage_id", "measurement", "point_time", "tags", "fields"),
            "points",
        )

    staged = deduplicate_staged(data["staged_rows"].where("NOT is_delete"))
    tags = {"site": col("site_id"), "key": col("row_key")}
    return write_with_metrics(
        staged, col("table_name"), to_instant("local_ts"), tags, save_points
    )


def point_write_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staged rows as points, and return this write's written and skipped totals per measurement and field.

    If the write fails, the error propagates and no totals are saved.
    """
    warehouse = Warehouse(spark, out_dir)
    _, totals = _write_staged_points(PlantData(spark, data_dir), warehouse)
    return warehouse.save(totals, "totals")


def metric_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staged rows as points tagged with site and key, count skipped values, and return one row per field."""
    warehouse = Warehouse(spark, out_dir)
    points, totals = _write_staged_points(PlantData(spark, data_dir), warehouse)
    warehouse.save(value_counts(totals), "value_counts")
    return points.selectExpr("*", "explode(fields) AS (field_name, amount)").selectExpr(
        "stage_id",
        "field_name",
        "measurement",
        "point_time",
        "tags['site'] AS site_tag",
        "tags['key'] AS key_tag",
        "amount",
    )


def import_batch_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one lineage row per past load and target. The saved table retains the full merged metadata."""
    audit = Warehouse(spark, out_dir).save(
        summarize_load_events(PlantData(spark, data_dir)["batch_events"]),
        "import_batches",
    )
    return audit.selectExpr(
        "* EXCEPT (metadata)",
        "metadata['run_date'] AS run_date",
        "metadata['attempt'] AS attempt",
        f"left(metadata['error'], {MAX_ERROR_LENGTH}) AS error_text",
        "size(metadata) AS meta_keys",
    )
