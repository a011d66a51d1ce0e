"""Jobs that validate staged batches and merge them into the targets.

Each target's merged rows are stored in a keyed warehouse table. Before a target's first merge, its rows are read
from the ``stored_rows`` input instead.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline_outer,
    lit,
    nullif,
    size,
    when,
)

from hearthline.functions.shifts import anchor_violation_reason
from hearthline.functions.text import code_key, concat_sorted_distinct
from hearthline.operators.batches import (
    BATCH_KEY,
    CAST_KEY,
    IS_CAST,
    LIVE_TARGET,
    MATERIAL_TABLES,
    ROW_KEY,
    classify_staged,
    delete_rows,
    deduplicate_staged,
    project_to_target_schemas,
    replicate_per_target,
    get_last_batch_rows,
    get_loadable_rows,
    compute_net_changes,
    nullify_non_positive,
    replace_rows,
    get_target_schemas,
    get_target_rows,
    upsert_rows,
)
from hearthline.operators.materials import with_code_status, has_active_code
from hearthline.operators.merge import union_all
from hearthline.operators.skew import hot_key_join, salted_join
from hearthline.runtime import (
    PartialFailureError,
    materialize,
    run_concurrently,
    scratch_scope,
)
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

STORED_ROWS = TableSpec(
    "stored_rows",
    ROW_KEY,
    "date_time",
    section="table_name",
    movable=IS_CAST,
    index=CAST_KEY,
)
ROW_COLUMNS = ["site_id", "table_name", "row_key", "date_time"]


def get_initial_rows(data: PlantData, target: str) -> DataFrame:
    """Return a target's rows before its first merge."""
    return get_target_rows(data["stored_rows"], target).withColumn(
        "stage_id", lit(None).cast("bigint")
    )


def _read_current_rows(data: PlantData, warehouse: Warehouse, target: str) -> DataFrame:
    table = warehouse.target_table(target, STORED_ROWS)
    return table.read() if table.exists() else get_initial_rows(data, target)


def _merge_into_target(
    data: PlantData,
    warehouse: Warehouse,
    target: str,
    changes: DataFrame,
    merge_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Write ``merge_fn(rows, changes)`` to the target table and return the merged rows."""
    table = warehouse.target_table(target, STORED_ROWS)
    table.rewrite(
        changes, lambda rows: merge_fn(rows, changes), get_initial_rows(data, target)
    )
    return table.read()


def sinter_grid_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return sinter rows not aligned to the half-shift anchors. Any violation quarantines its batch; the rest pass."""
    staged = deduplicate_staged(
        PlantData(spark, data_dir)["staged_rows"].where(
            "table_name = 'sinter_chemistry'"
        )
    )
    validated = materialize(
        staged.withColumn(
            "reason", when(~col("is_delete"), anchor_violation_reason(col("local_ts")))
        )
    )
    batch_stats = validated.groupBy(*BATCH_KEY).agg(
        expr("count_if(NOT is_delete) AS batch_rows"),
        count("reason").alias("offenders"),
    )
    rows = materialize(
        hot_key_join(validated, batch_stats, BATCH_KEY, spread_by="stage_id")
    )
    warehouse = Warehouse(spark, out_dir)
    warehouse.save_all(
        passed=rows.where("offenders = 0").select(staged.columns),
        quarantine=rows.where("offenders > 0"),
    )
    return rows.where("reason IS NOT NULL").select(
        "stage_id", "batch_no", "site_id", "local_ts", "reason", "batch_rows"
    )


def unknown_material_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pass staged material rows with an active code, quarantine the rest, and return the rejected codes.

    If the material master has no active codes, it is treated as unavailable and no rows are rejected.
    """
    data = PlantData(spark, data_dir)
    is_material_row = col("table_name").isin(*MATERIAL_TABLES) & expr(
        "NOT is_delete AND row_key IS NOT NULL"
    )
    staged = deduplicate_staged(data["staged_rows"].where(is_material_row))
    rows = materialize(with_code_status(staged, data["materials"], "row_key"))
    is_rejected = (col("code_status") != "active") & has_active_code(data["materials"])
    rejected = rows.where(is_rejected)
    Warehouse(spark, out_dir).save_all(
        passed=rows.where(~is_rejected).drop("code_status"), quarantine=rejected
    )
    code_columns = [
        code_key("row_key").alias("material_code"),
        col("code_status").alias("reason"),
    ]
    return rejected.groupBy("site_id", "table_name", *code_columns).agg(
        count("*").alias("row_count"), count_distinct("batch_no").alias("batches")
    )


def prepare_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the load rules, quarantine staged rows missing a key or value, and return ready rows exploded by field."""
    staged = classify_staged(
        deduplicate_staged(
            PlantData(spark, data_dir)["staged_rows"].where("NOT is_delete")
        )
    )
    rows = materialize(staged.drop("is_delete", "local_ts", "key_time"))
    ready = nullify_non_positive(rows.where("outcome = 'ready'"))
    quarantine = rows.where("outcome != 'ready'")
    Warehouse(spark, out_dir).save_all(ready=ready, quarantine=quarantine)
    fields = union_all([ready.select("*", inline_outer("payload")), quarantine]).fillna(
        "", ["field_name"]
    )
    return fields.select("stage_id", "field_name", "outcome", *ROW_COLUMNS, "amount")


def upsert_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all batches into the live target, updating only supplied fields, and return one row per field."""
    data = PlantData(spark, data_dir)
    with scratch_scope(spark):
        changes = materialize(
            compute_net_changes(get_loadable_rows(data["staged_rows"]))
        )
        merged = _merge_into_target(
            data, Warehouse(spark, out_dir), LIVE_TARGET, changes, upsert_rows
        )
    return merged.select("row_id", *ROW_COLUMNS, inline_outer("payload"))


def strict_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert batches with no duplicate keys, quarantine the other batches in full, and return each batch's outcome."""
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    stored_keys = (
        _read_current_rows(data, warehouse, LIVE_TARGET).select(*ROW_KEY).distinct()
    )
    rows = materialize(get_loadable_rows(deduplicate_staged(data["staged_rows"])))
    batch_stats = materialize(
        rows.groupBy("batch_no", *ROW_KEY)
        .count()
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            expr("count_if(count > 1) AS repeated_keys"),
        )
    )
    rows_with_stats = materialize(
        hot_key_join(rows, batch_stats, BATCH_KEY, spread_by="stage_id")
    )
    valid_rows = rows_with_stats.where("repeated_keys = 0")
    run_concurrently(
        spark,
        {
            "merge": lambda: _merge_into_target(
                data,
                warehouse,
                LIVE_TARGET,
                materialize(compute_net_changes(valid_rows)),
                upsert_rows,
            ),
            "quarantine": lambda: warehouse.save(
                rows_with_stats.where("repeated_keys > 0"), "quarantine"
            ),
        },
    )
    first_batch_per_key = valid_rows.groupBy(*ROW_KEY).agg(
        F.min("batch_no").alias("batch_no")
    )
    insert_counts = (
        first_batch_per_key.join(stored_keys, ROW_KEY, "left_anti")
        .groupBy(*BATCH_KEY)
        .agg(count("*").alias("inserted"))
    )
    return (
        batch_stats.join(insert_counts, BATCH_KEY, "left")
        .fillna(0, ["inserted"])
        .selectExpr(
            *BATCH_KEY,
            "if(repeated_keys > 0, 'rejected', 'applied') AS outcome",
            "row_count",
            "repeated_keys",
            "inserted",
            "if(repeated_keys > 0, 0, row_count - inserted) AS updated",
        )
    )


def replace_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each batch to the live target as a delete-and-insert by key, and return one row per field."""
    data = PlantData(spark, data_dir)
    with scratch_scope(spark):
        latest_rows = get_last_batch_rows(
            materialize(get_loadable_rows(deduplicate_staged(data["staged_rows"])))
        )
        latest_rows = materialize(
            latest_rows.select(*ROW_KEY, "date_time", "payload", "stage_id")
        )
        merged = _merge_into_target(
            data, Warehouse(spark, out_dir), LIVE_TARGET, latest_rows, replace_rows
        )
    return merged.select("row_id", "stage_id", *ROW_COLUMNS, inline_outer("payload"))


def delete_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete rows matching the delete markers from every target, and return deleted and remaining row counts."""
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    deletes = classify_staged(data["staged_rows"].where("is_delete")).where(
        "outcome = 'delete'"
    )
    markers = materialize(
        deletes.select(*ROW_KEY, col("key_time").alias("date_time")).distinct()
    )
    stored_keys = union_all(
        [
            _read_current_rows(data, warehouse, target).select(
                *ROW_KEY, lit(target).alias("target_name")
            )
            for target in warehouse.targets
        ]
    )
    warehouse.write_targets(
        lambda target: _merge_into_target(data, warehouse, target, markers, delete_rows)
    )

    key_stats = (
        union_all([stored_keys, replicate_per_target(markers)])
        .groupBy("target_name", *ROW_KEY)
        .agg(
            expr("count_if(date_time IS NULL) AS stored"),
            expr("count(date_time) > 0 AS is_marked"),
        )
    )
    return key_stats.groupBy("target_name", "site_id", "table_name").agg(
        count_if("is_marked").alias("markers"),
        expr("sum(if(is_marked, stored, 0)) AS deleted"),
        expr("count_if(stored = 0) AS unmatched"),
        expr("sum(if(is_marked, 0, stored)) AS remaining"),
    )


def conform_to_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project staged rows onto each target's schema, and report the kept and dropped fields per batch."""
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    staged = deduplicate_staged(data["staged_rows"].where("NOT is_delete"))
    conformed = materialize(
        project_to_target_schemas(
            staged, get_target_schemas(data["stored_rows"]), spread_by="stage_id"
        )
    )

    def write_target(target: str) -> None:
        target_rows = conformed.where("has_table").where(col("target_name") == target)
        warehouse.save(target_rows.select(staged.columns), f"conformed/{target}")

    warehouse.write_targets(write_target)

    fields = conformed.selectExpr(
        "target_name",
        *BATCH_KEY,
        "has_table",
        "size(payload) AS kept",
        "posexplode_outer(concat(payload, dropped)) AS (place, entry)",
    )
    is_kept = col("place") < col("kept")
    field_name = col("entry.field_name")
    outcome = (
        when(~col("has_table"), "unknown_table")
        .when(bool_or(~is_kept), "trimmed")
        .otherwise("complete")
    )
    return (
        fields.groupBy("target_name", *BATCH_KEY, "has_table")
        .agg(
            outcome.alias("outcome"),
            concat_sorted_distinct(when(is_kept, field_name), ",").alias("kept_fields"),
            concat_sorted_distinct(when(~is_kept, field_name), ",").alias(
                "dropped_fields"
            ),
            count(when(~is_kept, col("entry.amount"))).alias("lost_values"),
        )
        .drop("has_table")
    )


def write_all_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all batches into every target. If a target lacks a batch's table, only that batch fails on it.

    A write error on a target fails all batches. The error is re-raised after the failures have been saved.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    schemas = materialize(get_target_schemas(data["stored_rows"]))
    rows = materialize(get_loadable_rows(data["staged_rows"]))
    changes = project_to_target_schemas(
        materialize(compute_net_changes(rows)), schemas, spread_by="date_time"
    ).where("has_table")

    def write_target(target: str) -> None:
        _merge_into_target(
            data,
            warehouse,
            target,
            changes.where(col("target_name") == target),
            upsert_rows,
        )

    def report_outcomes(failed_targets: Iterable[str]) -> DataFrame:
        written_tables = schemas.where(~col("target_name").isin(list(failed_targets)))
        outcomes = materialize(_batch_outcomes(rows, written_tables, warehouse.targets))
        warehouse.save(outcomes.where("NOT committed"), "failures")
        return outcomes

    try:
        warehouse.write_targets(write_target)
    except PartialFailureError as error:
        report_outcomes(error.failures)
        raise
    return report_outcomes([])


def _batch_outcomes(
    rows: DataFrame, written_tables: DataFrame, targets: Sequence[str]
) -> DataFrame:
    targets_by_table = written_tables.groupBy("table_name").agg(
        collect_list("target_name").alias("takers")
    )
    batch_stats = rows.groupBy(*BATCH_KEY).agg(
        count_distinct("row_key", "key_time").alias("keys")
    )
    failed_targets = array_except(lit(sorted(targets)), coalesce("takers", array()))
    return salted_join(
        batch_stats, targets_by_table, ["table_name"], spread_by="batch_no", how="left"
    ).select(
        *BATCH_KEY,
        *(
            when(array_contains("takers", target), col("keys")).alias(f"{target}_rows")
            for target in targets
        ),
        nullif(array_join(failed_targets, ","), lit("")).alias("failed_targets"),
        (size(failed_targets) == 0).alias("committed"),
    )
