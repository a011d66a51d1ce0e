"""Merkle-style digest trees for finding differences between two replicas without scanning the ranges that match.

A tree has three levels: table and month, then site and month, then site and day (a *range*). Each node stores the
digest of the current rows under it. A tree is stored alongside its table and shares that table's version number, so
it can be refreshed incrementally by reading only the partitions written since that version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, trunc

from hearthline.functions.dates import local_day, to_instant
from hearthline.operators.batches import ROW_KEY
from hearthline.operators.digests import LANES, cancels_out, combine_lanes, hash_row
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.runtime import materialize
from hearthline.sinks.indexed import IndexedTable
from hearthline.sinks.tables import KeyedTable, TableSpec

RANGE_KEY = ["table_name", "site_id", "row_day"]
# Sort order for the stored rows of a key; the last row is the current one.
ROW_ORDER = ["row_id", "stage_id"]
# For non-leaf nodes, row_day is the first day of the month.
DIGEST_NODES = TableSpec(
    "range_digests",
    ["height", *RANGE_KEY],
    "row_day",
    section="table_name",
    grain="month",
)
# Sentinel row_day for casts with no timestamp.
_UNDATED_SENTINEL = "DATE '9999-12-31'"


def with_row_day(rows: DataFrame) -> DataFrame:
    """Add ``row_day``, the local date of ``date_time`` or a sentinel date if it is null."""
    return rows.withColumn(
        "row_day", coalesce(local_day("date_time"), expr(_UNDATED_SENTINEL))
    )


def current_rows(replica: IndexedTable, ranges: DataFrame) -> DataFrame:
    """Return the current rows in the given ranges, using the index to look up each cast's other stored rows."""
    midnight = to_instant(expr(f"nullif(row_day, {_UNDATED_SENTINEL})"))
    partition_rows = replica.read_around(
        ranges.withColumns(
            {"date_time": midnight, "key_time": midnight, "row_key": lit("")}
        )
    )
    candidates = materialize(
        keep_latest_per_key(
            with_row_day(partition_rows).join(ranges, RANGE_KEY, "left_semi"),
            ROW_KEY,
            ROW_ORDER,
        )
    )
    latest = (
        replica.read_matching(candidates)
        .where(replica.table.movable)
        .groupBy(*ROW_KEY)
        .agg(F.max(struct(*ROW_ORDER)).alias("latest"))
    )
    is_current = col("latest").isNull() | (struct(*ROW_ORDER) == col("latest"))
    return candidates.join(latest, ROW_KEY, "left").where(is_current).drop("latest")


def digest_tree(replica: IndexedTable) -> KeyedTable:
    """Build or refresh a replica's digest tree to match its current version, and return the table of nodes."""
    nodes = KeyedTable(
        replica.spark, f"{replica.path}/{DIGEST_NODES.name}", DIGEST_NODES
    )
    version = replica.version()

    def compute_row_hashes(rows: DataFrame) -> DataFrame:
        return rows.select(
            *RANGE_KEY,
            *hash_row(
                "site_id", "row_key", "date_time", "to_json(sort_array(payload))"
            ),
        )

    if not nodes.exists():
        nodes.replace(
            _build_tree(
                compute_row_hashes(
                    with_row_day(
                        keep_latest_per_key(replica.read(), ROW_KEY, ROW_ORDER)
                    )
                )
            ),
            version,
        )
    elif nodes.version() < version:
        before, after = replica.changes_since(nodes.version())
        # A cast's new row may supersede its previous row in a partition that was not rewritten.
        affected_rows = before.union(replica.read_around(before.union(after)))
        stale_ranges = materialize(
            with_row_day(affected_rows).select(*RANGE_KEY).distinct()
        )
        new_hashes = compute_row_hashes(current_rows(replica, stale_ranges))
        nodes.rewrite(
            stale_ranges,
            lambda existing: _build_tree(
                new_hashes.union(
                    _select_leaf_nodes(existing).join(
                        stale_ranges, RANGE_KEY, "left_anti"
                    )
                )
            ),
            number=version,
        )
    return nodes


def find_mismatched_ranges(*trees: KeyedTable) -> DataFrame:
    """Return the ranges whose digests do not cancel out across the trees, with their residual hash lanes.

    The search runs top-down from the month level and descends only into mismatched nodes.
    """

    def find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
        return materialize(
            nodes.groupBy(*RANGE_KEY).agg(*combine_lanes()).where(~cancels_out())
        )

    trees = [tree for tree in trees if tree.exists()]
    mismatched = find_mismatched_nodes(
        union_all([tree.read() for tree in trees]).where("height = 2")
    )
    candidate_nodes = union_all(
        [tree.read_around(mismatched) for tree in trees]
    ).withColumn("month", trunc("row_day", "month"))
    for height, parent_keys in (
        (1, ["table_name", "month"]),
        (0, ["table_name", "month", "site_id"]),
    ):
        parents = mismatched.withColumnRenamed("row_day", "month")
        mismatched = find_mismatched_nodes(
            candidate_nodes.where(col("height") == height).join(
                parents, parent_keys, "left_semi"
            )
        )
    return mismatched


def accept_differences(accepted_diffs: KeyedTable, ranges: DataFrame) -> None:
    """Merge the result of :func:`find_mismatched_ranges` into one of its input trees, suppressing those mismatches until a row changes."""
    accepted_diffs.rewrite(
        ranges,
        lambda existing: _build_tree(_select_leaf_nodes(existing).union(ranges)),
        _build_tree(ranges.limit(0)),
    )


def _select_leaf_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where("height = 0").select(*RANGE_KEY, *LANES)


def _build_tree(digests: DataFrame) -> DataFrame:
    """Aggregate row hashes or partial range digests into all three tree levels."""
    leaves = (
        digests.groupBy(*RANGE_KEY)
        .agg(*combine_lanes())
        .withColumn("month", trunc("row_day", "month"))
    )
    ancestors = leaves.selectExpr(
        "table_name",
        *LANES,
        """inline(array(
        (0 AS height, site_id AS site_id, row_day AS row_day),
        (1 AS height, site_id AS site_id, month AS row_day),
        (2 AS height, bigint(NULL) AS site_id, month AS row_day)))""",
    )
    return ancestors.groupBy(*DIGEST_NODES.keys).agg(*combine_lanes())
