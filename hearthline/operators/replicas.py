"""Detect and reconcile drift between the edge and cloud replicas, key by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from hearthline.operators.batches import ROW_KEY, TARGETS


def find_drift(df: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return the keys whose latest rows differ, with those rows as the nullable structs ``edge`` and ``cloud``.

    If both exist, ``differing`` lists the common fields whose amounts differ, plus ``date_time`` if it differs.
    """
    latest_by_target = df.groupBy(*ROW_KEY).agg(
        *(
            F.max(
                when(
                    col("target_name") == target,
                    struct(*order_by, "date_time", "payload"),
                )
            ).alias(target)
            for target in TARGETS
        )
    )
    timestamp_differs = "edge.date_time IS DISTINCT FROM cloud.date_time"
    differing_fields = expr(
        f"""CASE WHEN edge IS NOT NULL AND cloud IS NOT NULL THEN concat(
        filter(edge.payload, ours -> exists(cloud.payload, theirs ->
            theirs.field_name = ours.field_name AND theirs.amount IS DISTINCT FROM ours.amount)).field_name,
        if({timestamp_differs}, array('date_time'), array())) END"""
    )
    mismatched = latest_by_target.where(
        f"edge.payload IS DISTINCT FROM cloud.payload OR {timestamp_differs}"
    )
    return mismatched.withColumn("differing", differing_fields).where(
        "differing IS DISTINCT FROM array()"
    )


def plan_drift_repairs(drift: DataFrame) -> DataFrame:
    """For each key from :func:`find_drift`, return the ``row`` to write to ``target_name`` and the ``action``.

    A missing row is copied in full. Otherwise edge is updated with cloud's timestamp and amounts for common fields.
    """
    merged_payload = expr(
        """transform(edge.payload, ours ->
        coalesce(get(filter(cloud.payload, theirs -> theirs.field_name = ours.field_name), 0), ours))"""
    )
    corrected_row = (
        col("edge")
        .withField("date_time", col("cloud.date_time"))
        .withField("payload", merged_payload)
    )
    is_missing = col("differing").isNull()
    return drift.select(
        expr("if(cloud IS NULL, 'cloud', 'edge') AS target_name"),
        *ROW_KEY,
        "differing",
        when(is_missing, "inserted").otherwise("corrected").alias("action"),
        when(is_missing, coalesce("cloud", "edge"))
        .otherwise(corrected_row)
        .alias("row"),
    )
