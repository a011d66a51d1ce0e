"""Streaming merge of staged upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    inline_outer,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from hearthline.operators.batches import (
    CAST_KEY,
    IS_CAST,
    ROW_KEY,
    classify_staged,
    deduplicate_staged,
    get_live_rows,
    nullify_non_positive,
    replay_changes,
)
from hearthline.operators.merge import apply_tombstones
from hearthline.operators.skew import hot_key_join
from hearthline.runtime import materialize, run_concurrently
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from hearthline.streaming.microbatch import Pace, follow

MERGED_ROWS = TableSpec(
    "merged_rows",
    ROW_KEY,
    "date_time",
    section="table_name",
    movable=IS_CAST,
    index=CAST_KEY,
)
# Full change history of every key, partitioned by each change's own timestamp.
CHANGE_LOG = TableSpec(
    "change_log",
    ROW_KEY,
    "date_time",
    section="table_name",
    movable=IS_CAST,
    index=CAST_KEY,
)
KEYLESS_CHANGES = TableSpec(
    "keyless_changes", ["stage_id"], "date_time", movable="false"
)


def merge_changes_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Merge staged changes into the live rows in batch order, regardless of arrival order; return one row per field.

    A late-arriving change can invalidate the effect of a higher-numbered one, so changes are logged by id and every
    key in a micro-batch is recomputed from its log. This also makes the merge idempotent under redelivery.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    merged_table, change_log, quarantine = map(
        warehouse.table, (MERGED_ROWS, CHANGE_LOG, KEYLESS_CHANGES)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        classified_df = materialize(classify_staged(deduplicate_staged(batch_df)))
        changes = nullify_non_positive(
            classified_df.where("outcome IN ('ready', 'delete')")
        )
        run_concurrently(
            spark,
            {
                "log": lambda: change_log.rewrite(
                    changes,
                    lambda df: deduplicate_staged(df.unionByName(changes)),
                    changes.limit(0),
                ),
                "quarantine": lambda: quarantine.upsert(
                    classified_df.where("outcome = 'no_key'")
                ),
            },
        )
        changed_keys = changes.select(*ROW_KEY).distinct()
        history_df = hot_key_join(
            change_log.read_around(changes),
            changed_keys,
            ROW_KEY,
            spread_by="stage_id",
            how="left_semi",
        )
        base_df = get_live_rows(_prune_stored_rows(data["stored_rows"], changes)).join(
            changed_keys, ROW_KEY, "left_semi"
        )
        replayed_df = materialize(replay_changes(materialize(base_df), history_df))
        affected_df = changes.select(*ROW_KEY, "date_time").union(
            replayed_df.select(*ROW_KEY, "date_time")
        )
        initial_df = get_live_rows(data["stored_rows"])
        merged_table.rewrite(
            affected_df,
            lambda df: apply_tombstones(df, changed_keys, ROW_KEY).unionByName(
                replayed_df
            ),
            initial_df,
        )

    follow(data, "staged_rows", warehouse, "merge_changes", pace, process_batch)
    return merged_table.read().select(
        "site_id", "table_name", "row_key", "date_time", inline_outer("payload")
    )


def _prune_stored_rows(stored_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter stored rows to the time range of the non-cast changes, plus all cast rows if any cast changed."""
    seconds = unix_seconds(when(~expr(IS_CAST), col("date_time")))
    start, end, has_casts = changes.agg(
        F.min(seconds), F.max(seconds) + 1, bool_or(expr(IS_CAST))
    ).first()
    in_range = col("date_time").between(
        timestamp_seconds(lit(start)), timestamp_seconds(lit(end))
    )
    return stored_df.where(in_range | expr(IS_CAST) if has_casts else in_range)
