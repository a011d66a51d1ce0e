"""Merge wide-format rows into a keyed table. Upserts and deletes return the table's new contents."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, struct
from pyspark.sql.types import StructType


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(
    df: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Select the columns present in the target schema and cast them to its types. Both sides must have every key.

    If the schema has an ``updated_at`` column and ``df`` does not, it is set to the current timestamp.
    """
    missing_keys = [
        key for key in keys if key not in schema.names or key not in df.columns
    ]
    if missing_keys:
        raise ValueError(f"missing key columns: {', '.join(missing_keys)}")
    if "updated_at" not in df.columns:
        df = df.withColumn("updated_at", current_timestamp())
    common_fields = [field for field in schema if field.name in df.columns]
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in common_fields
        )
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Update existing keys and insert new ones. Only columns in ``updates`` are overwritten, including with nulls.

    Both sides must have one row per key. With ``version`` columns, an update older than the target row is ignored.
    """
    update_condition = "_update IS NOT NULL"
    if version:
        new_version, old_version = (
            ", ".join(f"{prefix}`{name}`" for name in version)
            for prefix in ("_update.", "")
        )
        update_condition += f" AND struct({new_version}) >= struct({old_version})"
    update_columns = [name for name in updates.columns if name not in keys]
    source = updates.select(*keys, struct(*update_columns).alias("_update"))
    return target.join(source, list(keys), "full").selectExpr(
        *(
            (
                f"if({update_condition}, _update.`{name}`, `{name}`) AS `{name}`"
                if name in update_columns
                else f"`{name}`"
            )
            for name in target.columns
        )
    )


def apply_tombstones(
    target: DataFrame,
    tombstones: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Delete the rows that match a tombstone. With ``version`` columns, a tombstone older than the row is ignored."""
    delete_keys = tombstones.selectExpr(
        *(f"`{name}` AS `_marker_{name}`" for name in [*keys, *version])
    ).distinct()
    join_conditions = [col(name) == col(f"_marker_{name}") for name in keys]
    if version:
        join_conditions.append(
            struct(*(f"_marker_{name}" for name in version)) >= struct(*version)
        )
    return target.join(delete_keys, join_conditions, "left_anti")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``entries``."""
    return df.groupBy(*keys).agg(count("*").alias("entries")).where("entries > 1")
