"""Jobs that apply sparse updates to large tables, using indexes and digests to avoid full scans."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from hearthline.functions.dates import local_day
from hearthline.operators.batches import (
    CAST_KEY,
    CASTS_TABLE,
    IS_CAST,
    LIVE_TARGET,
    ROW_KEY,
    classify_staged,
    get_live_rows,
    nullify_non_positive,
    replay_changes,
)
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.replicas import find_drift, plan_drift_repairs
from hearthline.plans.merges import STORED_ROWS, get_initial_rows
from hearthline.runtime import materialize, run_concurrently, scratch_scope
from hearthline.sinks.change_lists import ChangeList
from hearthline.sinks.digest_trees import (
    DIGEST_NODES,
    RANGE_KEY,
    ROW_ORDER,
    accept_differences,
    current_rows,
    find_mismatched_ranges,
    digest_tree,
    with_row_day,
)
from hearthline.sinks.tables import UNDATED_PARTITION, KeyedTable, TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

CASTS_BY_DAY = TableSpec(
    "casts_by_day", ROW_KEY, "date_time", grain="day", index=CAST_KEY
)
REPAIR_LOG = TableSpec(
    "repair_log", ["repair_no", "target_name", *ROW_KEY], None, section="repair_no"
)
_CHANGE_TYPES = ("inserted", "deleted", "moved_in", "moved_out", "corrected")


def cast_period_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the staged casts into a table partitioned by day, and count the changes per site and day.

    A cast's key has no timestamp, so a secondary index determines which partitions to read. Only partitions with
    changed casts are rewritten; counts for the rest come from the index. The table is seeded with the live casts
    before the first merge. After an interrupted run, the next run also counts the changes that it had applied.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.target_table(LIVE_TARGET, CASTS_BY_DAY)
    if not table.exists():
        table.replace(get_live_rows(data["stored_rows"], CASTS_TABLE))
    change_list = ChangeList(warehouse, CASTS_BY_DAY.name, [table])
    change_list.open()
    with scratch_scope(spark):
        staged = classify_staged(data["staged_rows"].where(IS_CAST)).where(
            "outcome IN ('ready', 'delete')"
        )
        staged = materialize(nullify_non_positive(staged))
        existing = materialize(
            table.read_matching(staged).join(
                staged.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi"
            )
        )
        merged = materialize(replay_changes(existing, staged))
        changes = materialize(_classify_cast_changes(existing, merged))
        upserts = merged.join(changes, ROW_KEY, "left_semi")
        table.rewrite(
            changes,
            lambda rows: rows.join(changes, ROW_KEY, "left_anti").unionByName(upserts),
        )

    period = coalesce(
        local_day("date_time").cast("string"), lit(UNDATED_PARTITION)
    ).alias("period")
    events = _classify_cast_changes(
        *table.changes_since(change_list.start_of(table))
    ).select("site_id", period, "move")
    casts = table.index().read().selectExpr("key.site_id", "held_in", "'casts_after'")
    counts = (
        events.union(casts)
        .groupBy("site_id", "period")
        .agg(
            *(
                count_if(col("move") == name).alias(name)
                for name in (*_CHANGE_TYPES, "casts_after")
            )
        )
    )
    return change_list.deliver(
        counts.selectExpr(
            "site_id",
            "period",
            "casts_after - inserted - moved_in + deleted + moved_out AS casts_before",
            *_CHANGE_TYPES,
            "casts_after",
            f"{' + '.join(_CHANGE_TYPES)} > 0 AS changed",
        )
    )


def _classify_cast_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per changed cast and affected day, with the change type (``move``) and a ``date_time`` in that day."""
    content = struct(
        "date_time",
        local_day("date_time").alias("day"),
        sort_array("payload").alias("fields"),
    )
    old = before.select(*ROW_KEY, content.alias("old"))
    new = after.select(*ROW_KEY, content.alias("new"))
    changes = (
        old.join(new, ROW_KEY, "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "*",
            """explode(CASE
        WHEN old IS NULL THEN array('inserted')
        WHEN new IS NULL THEN array('deleted')
        WHEN old.day <=> new.day THEN array('corrected')
        ELSE array('moved_out', 'moved_in')
    END) AS move""",
        )
    )
    return changes.selectExpr(
        *ROW_KEY,
        "move",
        "if(move IN ('deleted', 'moved_out'), old, new).date_time AS date_time",
    )


def replica_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the two targets, comparing only days with mismatched digests and rewriting only their partitions.

    A key missing from one target is copied from the other, and cloud wins on conflict; no keys are deleted.
    Days that differ only in fields missing from one target are marked as accepted and skipped in later comparisons.
    Every key is recorded in ``repair_log`` before it is written, and the compared ranges are saved as ``ranges``.
    Returns post-repair statistics per target, site, table and day, with repair counts across all attempts of this repair.
    """
    data = PlantData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    replicas = {
        target: warehouse.target_table(target, STORED_ROWS)
        for target in warehouse.targets
    }
    repair_log = warehouse.table(REPAIR_LOG)
    accepted_diffs = warehouse.table(DIGEST_NODES)
    change_list = ChangeList(warehouse, "replica_repair")

    def initialize_replica(target: str) -> None:
        if not replicas[target].exists():
            replicas[target].replace(get_initial_rows(data, target))

    def apply_repairs(target: str) -> None:
        upserts = repairs.where(col("target_name") == target).select(*ROW_KEY, "row.*")
        identity_col = {"identity": struct(*ROW_ORDER)}
        join_keys = [*ROW_KEY, "identity"]
        replicas[target].rewrite(
            upserts,
            lambda existing: upserts.unionByName(
                existing.withColumns(identity_col)
                .join(upserts.withColumns(identity_col), join_keys, "left_anti")
                .drop("identity")
            ),
        )

    warehouse.write_targets(initialize_replica)
    change_list.open()
    with scratch_scope(spark):
        ranges, drift = _compare_replicas(replicas, accepted_diffs)
        warehouse.save(_summarize_range_drift(ranges, drift), "ranges")
        repairs = materialize(plan_drift_repairs(drift))
        repair_log.upsert(repairs.withColumn("repair_no", lit(change_list.number)))
        if not repairs.isEmpty():
            warehouse.write_targets(apply_repairs)
            ranges, drift = _compare_replicas(replicas, accepted_diffs)
            if not drift.isEmpty():
                raise RuntimeError(
                    f"{drift.count():,} keys still differ; was a target written during the repair?"
                )
        accept_differences(accepted_diffs, ranges)

    key_cols = ["target_name", *ROW_KEY]
    current = keep_latest_per_key(
        _union_targets(
            {target: replica.read() for target, replica in replicas.items()}
        ),
        key_cols,
        ROW_ORDER,
    )
    actions = (
        repair_log.read()
        .where(col("repair_no") == change_list.number)
        .select(*key_cols, "action")
    )
    amounts = array_compact("payload.amount")
    grouped_by_day = current.join(actions, key_cols, "left").groupBy(
        "target_name", "site_id", "table_name", local_day("date_time").alias("row_day")
    )
    return change_list.deliver(
        grouped_by_day.agg(
            count("*").alias("row_count"),
            *(
                count_if(col("action") == action).alias(action)
                for action in ("inserted", "corrected")
            ),
            F.sum(size(amounts)).alias("filled"),
            F.sum(_sum_amounts(amounts)).alias("amount_sum"),
        ),
        "repaired",
    )


def _compare_replicas(
    replicas: Mapping[str, KeyedTable], accepted_diffs: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges with mismatched digests and the drifted keys within them."""
    spark = accepted_diffs.spark
    trees = run_concurrently(
        spark,
        {target: partial(digest_tree, replica) for target, replica in replicas.items()},
    )
    ranges = find_mismatched_ranges(*trees.values(), accepted_diffs)
    rows_by_target = run_concurrently(
        spark,
        {
            target: partial(current_rows, replica, ranges)
            for target, replica in replicas.items()
        },
    )
    return ranges, materialize(find_drift(_union_targets(rows_by_target), ROW_ORDER))


def _summarize_range_drift(ranges: DataFrame, drift: DataFrame) -> DataFrame:
    """Count ``drifted_keys`` per compared range. A cast that moved to another day is counted on both days."""
    replica_rows = drift.selectExpr(
        *ROW_KEY, "inline(array_compact(array(edge, cloud)))"
    )
    counts = (
        with_row_day(replica_rows)
        .groupBy(*RANGE_KEY)
        .agg(count_distinct("row_key", "key_time").alias("drifted_keys"))
    )
    return (
        ranges.select(*RANGE_KEY)
        .join(counts, RANGE_KEY, "left")
        .fillna(0, ["drifted_keys"])
    )


def _union_targets(rows_by_target: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            df.withColumn("target_name", lit(target))
            for target, df in rows_by_target.items()
        ]
    )


def _sum_amounts(amounts: Column) -> Column:
    return when(
        size(amounts) > 0,
        aggregate(amounts, lit(0.0), lambda total, amount: total + amount),
    )
