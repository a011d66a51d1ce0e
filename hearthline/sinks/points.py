"""Convert rows to tagged time-series points for a metrics store."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_prepend,
    col,
    count,
    create_map,
    expr,
    from_json,
    inline,
    lit,
    map_filter,
    posexplode,
    struct,
    transform,
    when,
)

from hearthline.functions.dates import to_instant
from hearthline.runtime import materialize
from hearthline.sinks.tables import KeyedTable, TableSpec
from hearthline.sinks.warehouse import Warehouse

POINT_KEY = ("site_id", "point_time", "key_tag", "sample_tag")
# Capacity of the top-k sketch that counts (measurement, field, outcome) combinations during a write.
MAX_OBSERVED = 20_000
_OUTCOME_SCHEMA = "struct<measurement: string, field_name: string, outcome: string>"
_OF_VALUES = ("written", "skipped", "untimed")
_OF_ROWS = ("points", "rows_dropped")


def to_points(
    df: DataFrame, measurement: Column, timestamp: Column, tags: Mapping[str, Column]
) -> DataFrame:
    """Add ``measurement``, ``point_time`` and the ``tags`` and ``fields`` maps to rows with a ``payload``.

    Null or empty tags and null amounts are omitted; zero and negative amounts are kept. Rows with a null timestamp
    or no fields are dropped.
    """
    tag_map = create_map(
        *(
            part
            for name, tag in tags.items()
            for part in (lit(name), tag.cast("string"))
        )
    )
    points = df.withColumns(
        {
            "measurement": measurement,
            "point_time": timestamp,
            "tags": map_filter(tag_map, lambda _, tag: tag != ""),
            "fields": expr(
                "map_from_entries(filter(payload, entry -> entry.amount IS NOT NULL))"
            ),
        }
    )
    return points.where("point_time IS NOT NULL AND size(fields) > 0")


def measured(
    df: DataFrame, time: str, measures: Sequence[str], *tags: str
) -> DataFrame:
    """Project site rows to ``POINT_KEY`` and ``payload``, using up to two ``tags`` columns. Dates map to midnight."""
    fields = ", ".join(
        f"('{name}' AS field_name, `{name}` AS amount)" for name in measures
    )
    timestamp = col(time) if dict(df.dtypes)[time] == "timestamp" else to_instant(time)
    key_tag, sample_tag = [*tags, "''", "''"][:2]
    return df.withColumn("point_time", timestamp).selectExpr(
        "site_id",
        "point_time",
        f"coalesce({key_tag}, '') AS key_tag",
        f"coalesce({sample_tag}, '') AS sample_tag",
        f"array({fields}) AS payload",
    )


def get_points_table(
    warehouse: Warehouse, measurement: str, found_by: Sequence[str] = ()
) -> KeyedTable:
    """Return a measurement's points table: ``POINT_KEY``, ``measurement`` and the ``tags`` and ``fields`` maps."""
    index = f"struct({', '.join(found_by)})" if found_by else None
    return warehouse.table(
        TableSpec(f"points/{measurement}", POINT_KEY, "point_time", index=index)
    )


def write_points(
    warehouse: Warehouse,
    measurement: str,
    df: DataFrame,
    replaced: DataFrame | None = None,
) -> None:
    """Upsert :func:`measured` rows into the measurement's table and save the written and skipped value counts.

    Stored points that match a row of ``replaced`` on all of its columns are deleted first, in any partition.
    """
    tags = {"site": col("site_id"), "key": col("key_tag"), "sample": col("sample_tag")}
    points, totals = write_with_metrics(
        df, lit(measurement), col("point_time"), tags, materialize
    )
    table = get_points_table(
        warehouse, measurement, () if replaced is None else replaced.columns
    )
    stale_points = None
    if replaced is not None and table.exists():
        stale_points = table.read_matching(replaced).join(
            replaced, replaced.columns, "left_semi"
        )
    table.upsert(points, deletes=stale_points)
    warehouse.save(value_counts(totals), f"point_counts/{measurement}")


def write_with_metrics(
    df: DataFrame,
    measurement: Column,
    timestamp: Column,
    tags: Mapping[str, Column],
    write_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Write the output of :func:`to_points` and return the written points and their totals.

    ``write_fn`` must store its input unchanged. For each ``measurement`` and ``field_name``, the totals count the
    values that were ``written``, ``skipped`` (null) and ``untimed``, along with the measurement's ``points`` and
    ``rows_dropped``. A measurement with no fields gets a single row with an empty field name.

    Totals are observed in the write tasks, which Spark counts once regardless of retries. They are collected in a
    fixed-size sketch that is exact until full. The input is only rescanned if the sketch exceeds half its capacity.
    """
    value_outcomes = transform(
        "payload",
        lambda entry: struct(
            measurement,
            entry["field_name"],
            when(timestamp.isNull(), "untimed")
            .when(entry["amount"].isNull(), "skipped")
            .otherwise("written"),
        ),
    ).cast(f"array<{_OUTCOME_SCHEMA}>")
    is_point = timestamp.isNotNull() & array_max("payload.amount").isNotNull()
    row_outcome = struct(
        measurement, lit(None), when(is_point, "points").otherwise("rows_dropped")
    ).cast(_OUTCOME_SCHEMA)
    outcomes = df.select(
        struct("*").alias("row"), posexplode(array_prepend(value_outcomes, row_outcome))
    ).selectExpr("CASE WHEN pos = 0 THEN row END AS row", "to_json(col) AS item")
    observation = Observation()
    observed_df = outcomes.observe(
        observation,
        count("*").alias("items"),
        approx_count_distinct("item").alias("kinds"),
        expr(f"to_json(approx_top_k(item, {MAX_OBSERVED}, {MAX_OBSERVED})) AS counts"),
    )
    input_df = observed_df.where("row IS NOT NULL").select("row.*")
    written_df = write_fn(
        to_points(input_df, measurement, timestamp, tags).drop("payload")
    )

    metrics = observation.get
    n_counted = sum(entry["count"] for entry in json.loads(metrics["counts"]))
    if 2 * metrics["kinds"] < MAX_OBSERVED and n_counted == metrics["items"]:
        sketch_counts = from_json(
            lit(metrics["counts"]), "array<struct<item: string, count: bigint>>"
        )
        return written_df, _compute_totals(
            df.sparkSession.range(0, 1, 1, 1).select(inline(sketch_counts))
        )
    return written_df, _compute_totals(outcomes.groupBy("item").count())


def value_counts(totals: DataFrame) -> DataFrame:
    """Return the ``written`` and ``skipped`` counts per field, counting both null and untimed values as skipped."""
    return totals.where("written + skipped + untimed > 0").selectExpr(
        "measurement", "field_name", "written", "skipped + untimed AS skipped"
    )


def _compute_totals(counts: DataFrame) -> DataFrame:
    outcomes = counts.select(
        from_json("item", _OUTCOME_SCHEMA).alias("item"), "count"
    ).select("item.*", "count")
    field_totals = outcomes.groupBy("measurement", "field_name").agg(
        *(
            expr(f"sum(if(outcome = '{name}', count, 0)) AS {name}")
            for name in (*_OF_VALUES, *_OF_ROWS)
        )
    )
    totals = field_totals.selectExpr(
        "measurement",
        "field_name",
        *_OF_VALUES,
        *(
            f"sum({name}) OVER (PARTITION BY measurement) AS {name}"
            for name in _OF_ROWS
        ),
        "count(field_name) OVER (PARTITION BY measurement) AS n_fields",
    )
    return (
        totals.where("field_name IS NOT NULL OR n_fields = 0")
        .drop("n_fields")
        .fillna("", ["field_name"])
    )
