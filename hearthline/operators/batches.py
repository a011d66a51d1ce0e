"""Merge staged batches into stored rows, handling any number of tables and batches in one query plan.

All tables share one schema, with their fields in ``payload``. Batches are not applied sequentially: the net change
of the whole sequence is computed per key and applied to the stored rows once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from hearthline.functions.dates import to_instant
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.skew import hot_key_join, salted_join
from hearthline.runtime import materialize

CASTS_TABLE = "hot_metal_slag_analysis"
# Strength indices are the only measures for which zero and negative values are stored.
SIGNED_TABLE = "raw_material_strength_analysis"
CHEMISTRY_TABLES = (
    "fuel_chemistry",
    "flux_chemistry",
    "ore_chemistry",
    "sinter_chemistry",
)
MATERIAL_TABLES = (*CHEMISTRY_TABLES, "raw_material_stock", SIGNED_TABLE)

TARGETS = ("edge", "cloud")
LIVE_TARGET = "cloud"

BATCH_KEY = ["batch_no", "site_id", "table_name"]
ROW_KEY = ["site_id", "table_name", "row_key", "key_time"]
# Only a cast's timestamp can be updated; for all other rows the timestamp is part of the key.
IS_CAST = f"table_name = '{CASTS_TABLE}'"
CAST_KEY = f"CASE WHEN {IS_CAST} THEN struct(site_id, row_key) END"


def with_key_time(rows: DataFrame) -> DataFrame:
    """Add ``key_time``. It is constant for casts, which are keyed by number so their timestamp can be corrected."""
    return rows.withColumn(
        "key_time", expr(f"if({IS_CAST}, timestamp_seconds(0), date_time)")
    )


def get_target_rows(stored: DataFrame, target: str) -> DataFrame:
    """Return all stored rows for one target, with ``key_time`` added."""
    return with_key_time(stored.where(col("target_name") == target).drop("target_name"))


def get_live_rows(stored: DataFrame, *tables: str) -> DataFrame:
    """Return the live target's latest row per key, optionally filtered to ``tables``."""
    rows = get_target_rows(stored, LIVE_TARGET)
    return keep_latest_per_key(
        rows.where(col("table_name").isin(*tables)) if tables else rows,
        ROW_KEY,
        ["row_id"],
    )


def payload_amount(field_name: str) -> Column:
    """Return the amount of the named ``payload`` field, or null if it is absent."""
    return expr(
        f"get(payload.amount, int(array_position(payload.field_name, '{field_name}')) - 1)"
    )


def replicate_per_target(rows: DataFrame) -> DataFrame:
    """Return one copy of each row per ``target_name``."""
    return rows.withColumn("target_name", explode(lit(list(TARGETS))))


def deduplicate_staged(staged: DataFrame) -> DataFrame:
    """Deduplicate on ``stage_id``. Rows that share one are exact duplicates, so any of them can be kept."""
    return staged.dropDuplicates(["stage_id"])


def classify_staged(staged: DataFrame) -> DataFrame:
    """Add ``date_time``, ``key_time`` and ``outcome`` to staged rows.

    In order of precedence, the outcome is ``no_key`` if the key is incomplete, ``delete`` for a delete marker,
    ``empty`` if the row has nothing to store, and ``ready`` otherwise.
    """
    rows = with_key_time(staged.withColumn("date_time", to_instant("local_ts")))
    return rows.withColumn(
        "outcome",
        expr(f"""CASE
        WHEN row_key IS NULL OR key_time IS NULL THEN 'no_key'
        WHEN is_delete THEN 'delete'
        WHEN array_max(payload.amount) IS NOT NULL THEN 'ready'
        WHEN {IS_CAST} AND date_time IS NOT NULL THEN 'ready'
        ELSE 'empty'
    END"""),
    )


def nullify_non_positive(rows: DataFrame) -> DataFrame:
    """Null out non-positive ``payload`` amounts, except in ``SIGNED_TABLE``. In source sheets they mean "not measured"."""
    return rows.withColumn(
        "payload",
        expr(
            f"""transform(payload, entry -> struct(
        entry.field_name AS field_name,
        CASE WHEN entry.amount > 0 OR table_name = '{SIGNED_TABLE}' THEN entry.amount END AS amount))"""
        ),
    )


def get_loadable_rows(staged: DataFrame) -> DataFrame:
    """Return the rows to load. The empty check runs before nullification, so an all-zero row is stored with nulls."""
    return nullify_non_positive(classify_staged(staged).where("outcome = 'ready'"))


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Compact a sequence of batches into one change per key, with its last written timestamp and field values.

    Within a batch, deletes apply first and only the last row per key is used, so redelivery is idempotent.
    ``was_deleted`` means any previously stored row is deleted, and ``is_written`` means a write followed any deletes.
    """
    latest_per_batch = keep_latest_per_key(
        changes, [*ROW_KEY, "batch_no", "is_delete"], ["stage_id"]
    )
    field_changes = latest_per_batch.selectExpr(
        *ROW_KEY,
        "date_time",
        "if(is_delete, NULL, batch_no) AS written_in",
        "if(is_delete, batch_no, NULL) AS deleted_in",
        "inline_outer(payload)",
    )
    latest_aggs = [
        F.max("written_in").alias("written_in"),
        F.max("deleted_in").alias("deleted_in"),
        max_by("date_time", "written_in").alias("date_time"),
    ]
    per_field = field_changes.groupBy(*ROW_KEY, "field_name").agg(
        *latest_aggs, expr("max_by(amount, written_in) AS amount")
    )
    per_key = per_field.groupBy(*ROW_KEY).agg(
        *latest_aggs,
        expr(
            "sort_array(collect_list(struct(field_name, amount, written_in))) AS fields"
        ),
    )
    return per_key.selectExpr(
        *ROW_KEY,
        "date_time",
        """transform(
            filter(fields, f -> f.field_name IS NOT NULL AND f.written_in >= coalesce(deleted_in, f.written_in)),
            f -> struct(f.field_name, f.amount)) AS payload""",
        "deleted_in IS NOT NULL AS was_deleted",
        "coalesce(written_in >= coalesce(deleted_in, written_in), false) AS is_written",
    )


def upsert_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of :func:`compute_net_changes`: update all stored rows with a matching key and insert new keys."""
    # A single aggregation finds both duplicate stored keys (count > 1) and new keys (count = 0).
    keys = union_all(
        [stored.select(*ROW_KEY, lit(1).alias("stored")), changes.select(*ROW_KEY)]
    )
    key_counts = materialize(
        keys.groupBy(*ROW_KEY).agg(count("stored").alias("count")).where("count != 1")
    )
    updates = changes.select(*ROW_KEY, struct("date_time", "payload").alias("change"))
    updated = hot_key_join(
        stored, updates, ROW_KEY, "row_id", "left", key_counts
    ).withColumns(
        {
            "date_time": expr("if(change IS NULL, date_time, change.date_time)"),
            "payload": expr("""if(change IS NULL, payload, concat(
            filter(payload, entry -> NOT array_contains(change.payload.field_name, entry.field_name)),
            change.payload))"""),
        }
    )
    inserted = changes.join(key_counts.where("count = 0"), ROW_KEY, "left_semi")
    return union_all(
        [updated.drop("change"), inserted.select(*ROW_KEY, "date_time", "payload")]
    )


def delete_rows(stored: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the stored rows whose key does not match any delete marker."""
    return hot_key_join(
        stored,
        markers.select(*ROW_KEY).distinct(),
        ROW_KEY,
        spread_by="row_id",
        how="left_anti",
    )


def replace_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Delete all stored rows that share a key with ``rows``, then insert ``rows``."""
    return union_all([delete_rows(stored, rows), rows])


def get_last_batch_rows(loadable: DataFrame) -> DataFrame:
    """Return all rows from each key's latest batch, as if every batch overwrote the keys it contains."""
    last_batches = loadable.groupBy(*ROW_KEY).agg(F.max("batch_no").alias("batch_no"))
    return hot_key_join(
        loadable,
        last_batches,
        [*ROW_KEY, "batch_no"],
        spread_by="stage_id",
        how="left_semi",
    )


def replay_changes(base: DataFrame, change_log: DataFrame) -> DataFrame:
    """Apply a change log of ``ready`` and ``delete`` rows to ``base``."""
    changes = materialize(compute_net_changes(change_log))
    return upsert_rows(
        base.join(changes.where("was_deleted"), ROW_KEY, "left_anti"),
        changes.where("is_written"),
    )


def get_target_schemas(stored: DataFrame) -> DataFrame:
    """Return one row per target and table, with the sorted field names in use as ``table_columns``."""
    field_names = stored.select(
        "target_name",
        "table_name",
        explode_outer("payload.field_name").alias("field_name"),
    )
    return (
        field_names.distinct()
        .groupBy("target_name", "table_name")
        .agg(sort_array(collect_list("field_name")).alias("table_columns"))
    )


def project_to_target_schemas(
    rows: DataFrame, target_schemas: DataFrame, spread_by: str
) -> DataFrame:
    """Replicate rows per target, projecting ``payload`` to the target's schema and moving other fields to ``dropped``.

    ``has_table`` is false if the target lacks the row's table. ``spread_by`` names a high-cardinality column used to
    salt the join.
    """
    is_in_schema = "coalesce(array_contains(table_columns, entry.field_name), false)"
    joined = salted_join(
        replicate_per_target(rows),
        target_schemas,
        ["target_name", "table_name"],
        spread_by,
        how="left",
    )
    return joined.withColumns(
        {
            "has_table": expr("table_columns IS NOT NULL"),
            "payload": expr(f"filter(payload, entry -> {is_in_schema})"),
            "dropped": expr(f"filter(payload, entry -> NOT {is_in_schema})"),
        }
    ).drop("table_columns")
