"""The audit trail: an append-only log of status events, and its aggregation to one row per load and target."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    from_json,
    lit,
    posexplode_outer,
    struct,
    substring,
    when,
)

from hearthline.runtime import PartialFailureError
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import SCHEMAS

LOAD_KEY = ["import_batch_id", "target_name"]
MAX_ERROR_LENGTH = 1_000

# Validate with a regex because Spark's JSON parser also accepts numeric values, single quotes and trailing text.
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = rf'{_JSON_SPACE}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"{_JSON_SPACE}'
_JSON_MEMBERS = rf"(?:{_JSON_STRING}:{_JSON_STRING}(?:,{_JSON_STRING}:{_JSON_STRING})*+|{_JSON_SPACE})"
_JSON_OBJECT_OF_STRINGS = rf"^{_JSON_SPACE}\{{{_JSON_MEMBERS}\}}{_JSON_SPACE}\z"


def build_load_id(warehouse: Warehouse, feed: str) -> Column:
    """Build a load ID from the run ID, the feed and the row's ``file_id``."""
    return concat_ws("-", lit(f"{warehouse.run_id}-{feed}"), "file_id")


def with_file_metadata(workbooks: DataFrame) -> DataFrame:
    """Add defaults for ``file_sha256`` and ``is_readable``, which are present only if the raw files were available."""
    if "file_sha256" in workbooks.columns:
        return workbooks
    return workbooks.selectExpr(
        "*", "string(NULL) AS file_sha256", "true AS is_readable"
    )


@contextmanager
def audited(warehouse: Warehouse, feed: str, loads: DataFrame) -> Iterator[None]:
    """Log loads as running on entry, and as succeeded or failed per target on exit.

    ``loads`` has one row per workbook: ``site_id``, ``file_id``, ``file_path``, ``file_sha256``, ``row_count``,
    ``error_count`` and, for a rejected workbook, ``error``.
    """
    loads = loads.withColumns(
        {
            "import_batch_id": build_load_id(warehouse, feed),
            "target_name": explode(lit(list(warehouse.targets))),
            "feed": lit(feed),
        }
    )
    null_count = lit(None).cast("bigint")
    _write_audit_events(
        warehouse,
        loads.withColumns(
            {
                "status": lit("running"),
                "row_count": null_count,
                "error_count": null_count,
                "error": lit(None).cast("string"),
            }
        ),
    )
    try:
        yield
    except Exception as error:
        failures = (
            error.failures
            if isinstance(error, PartialFailureError)
            else dict.fromkeys(warehouse.targets, error)
        )
        _write_audit_events(warehouse, _with_final_status(loads, failures))
        raise
    _write_audit_events(warehouse, _with_final_status(loads, {}))


def _with_final_status(
    loads: DataFrame, failures: Mapping[str, BaseException]
) -> DataFrame:
    target_errors = [
        when(col("target_name") == target, str(error))
        for target, error in failures.items()
    ]
    error = substring(coalesce("error", *target_errors), 1, MAX_ERROR_LENGTH)
    return loads.withColumn("error", error).withColumns(
        {
            "status": F.expr("if(error IS NULL, 'succeeded', 'failed')"),
            "row_count": F.expr("if(error IS NULL, row_count, 0)"),
            "error_count": F.expr(
                "if(error IS NULL, error_count, greatest(error_count, 1))"
            ),
        }
    )


def _write_audit_events(warehouse: Warehouse, loads: DataFrame) -> None:
    events = loads.selectExpr(
        "xxhash64(import_batch_id, target_name, status) AS event_id",
        *LOAD_KEY,
        "site_id",
        "current_timestamp() AS event_ts",
        "status",
        "feed",
        "file_path",
        "file_sha256",
        "row_count",
        "error_count",
        "to_json(struct(error)) AS meta_json",
    )
    events.write.parquet(f"{warehouse.root}/audit/{uuid.uuid4().hex}")


def read_audit_log(warehouse: Warehouse) -> DataFrame:
    """Read all status events logged by loads into this warehouse."""
    return warehouse.spark.read.schema(SCHEMAS["batch_events"]).parquet(
        f"{warehouse.root}/audit/*"
    )


def summarize_load_events(events: DataFrame) -> DataFrame:
    """Return one row per started load and target, summarizing its latest attempt.

    Counts take their latest non-null value, and ``metadata`` is merged across the attempt's events (last write wins).
    Each latest value is computed over all events and then discarded if it precedes the latest start, so two plain
    aggregations suffice regardless of how many events a load has.
    """
    metadata = when(
        col("meta_json").rlike(_JSON_OBJECT_OF_STRINGS),
        from_json("meta_json", "map<string,string>"),
    )
    entries = events.distinct().select(
        "*",
        struct("event_ts", "event_id").alias("at"),
        posexplode_outer(metadata).alias("place", "key", "value"),
    )
    last_value_exprs = {
        "start": "CASE WHEN status = 'running' THEN struct(at, site_id, feed, file_path, file_sha256) END",
        "ending": "struct(at, status)",
        "last_rows": "CASE WHEN row_count IS NOT NULL THEN struct(at, row_count) END",
        "last_errors": "CASE WHEN error_count IS NOT NULL THEN struct(at, error_count) END",
    }
    per_metadata_key = entries.groupBy(*LOAD_KEY, "key").agg(
        F.expr("count_if(status = 'running' AND coalesce(place, 0) = 0) AS attempts"),
        F.expr(
            "max(struct(at, place, key, value)) FILTER (WHERE key IS NOT NULL) AS entry"
        ),
        *(F.expr(f"max({expr}) AS {name}") for name, expr in last_value_exprs.items()),
    )
    per_load = per_metadata_key.groupBy(*LOAD_KEY).agg(
        F.sum("attempts").alias("attempts"),
        collect_list("entry").alias("entries"),
        *(F.max(name).alias(name) for name in last_value_exprs),
    )
    return per_load.where("attempts > 0").selectExpr(
        *LOAD_KEY,
        "start.site_id",
        "start.feed",
        "start.file_path",
        "start.file_sha256",
        "ending.status",
        "attempts",
        "start.at.event_ts AS started_at",
        "CASE WHEN ending.status != 'running' THEN ending.at.event_ts END AS completed_at",
        "CASE WHEN last_rows.at >= start.at THEN last_rows.row_count END AS row_count",
        "if(last_errors.at >= start.at, last_errors.error_count, 0) AS error_count",
        "map_from_entries(transform(filter(entries, e -> e.at >= start.at), e -> (e.key, e.value))) AS metadata",
    )
