"""Distributed suffix array, longest common prefix (LCP) array and repeat detection over many integer sequences.

The input has the columns ``sequence`` (a number that orders the sequences) and ``symbols`` (non-negative integers).
No task holds more than one sequence or one block of the array, no matter how often a symbol or substring repeats.

- Suffixes are sorted by prefix doubling (Manber and Myers, 1993); a sequence exits the loop once its ties are resolved.
- Only irreducible LCP values are computed by comparison, as in Kärkkäinen, Manzini and Puglisi (2009).
- A suffix's longest previous factor is the depth of the deepest LCP interval that it shares with an earlier suffix
  (Crochemore and Ilie, 2008).
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from hearthline.llm.workers import prepare_workers
from hearthline.runtime import materialize, materialize_result

INITIAL_PREFIX_LENGTH = 8
SUFFIXES_PER_BLOCK = 4_096
_SEQUENCE_WINDOW = "PARTITION BY sequence ORDER BY offset"
# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_BITS = 33


def add_ordered_ids(
    df: DataFrame, id_column: str, *order_by: str | Column
) -> DataFrame:
    """Materialize ``df`` with unique, non-consecutive ids that increase along ``order_by``, which must have no ties."""
    return materialize(
        df.orderBy(*order_by).withColumn(id_column, monotonically_increasing_id())
    )


def build_suffix_array(
    sequences: DataFrame, head: int = INITIAL_PREFIX_LENGTH
) -> DataFrame:
    """Return each suffix (``sequence``, ``offset``) with its zero-based sort position ``place`` and ``lcp``, the length
    of its common prefix with the preceding suffix. Prefix doubling starts from prefixes of ``head`` symbols.
    """
    ranked = materialize_result(
        sequences.sparkSession, lambda: _place(_run_prefix_doubling(sequences, head))
    )
    return _add_lcp(ranked, sequences, head)


def _run_prefix_doubling(sequences: DataFrame, head: int) -> DataFrame:
    """Assign each suffix a short ``key`` with the same sort order as the suffix.

    The initial key is the first ``head`` symbols. Each iteration ranks all keys, and a suffix that is still tied
    appends the rank of the suffix that starts where its own key ends, doubling the prefix length the key covers.
    """
    suffixes = sequences.selectExpr(
        "sequence",
        "size(symbols) AS length",
        f"posexplode(transform(symbols, (symbol, at) -> slice(symbols, at + 1, {head}))) AS (offset, key)",
    )
    resolved, prefix_length = [], head
    while True:
        ranks = add_ordered_ids(suffixes.groupBy("key").count(), "rank", "key")
        doubled = materialize(
            suffixes.join(ranks, "key")
            .withColumn(
                "tied", expr(f"count > 1 AND offset + {prefix_length} <= length")
            )
            .withColumn(
                "following",
                expr(f"lead(rank, {prefix_length}, -1L) OVER ({_SEQUENCE_WINDOW})"),
            )
            .selectExpr(
                "sequence",
                "length",
                "offset",
                "if(tied, array_append(key, following), key) AS key",
                f"bool_or(tied AND offset + {2 * prefix_length} <= length) OVER (PARTITION BY sequence) AS unsettled",
            )
        )
        resolved.append(doubled.where("NOT unsettled"))
        suffixes = doubled.where("unsettled").drop("unsettled")
        prefix_length = 2 * prefix_length
        if suffixes.isEmpty():
            return reduce(DataFrame.unionByName, resolved).drop("unsettled")


def _place(suffixes: DataFrame) -> DataFrame:
    """Assign consecutive sort positions. Equal suffixes are ordered by hash, which keeps their blocks reducible."""
    ordered = add_ordered_ids(suffixes, "id", "key", xxhash64("sequence"), "sequence")
    ordered = ordered.withColumn("part", shiftright("id", _ROW_BITS))
    # One row per partition of the sorted data.
    starts = (
        ordered.groupBy("part")
        .count()
        .agg(expr("sort_array(collect_list(struct(part, count))) AS parts"))
    )
    starts = starts.selectExpr("inline(parts)").selectExpr(
        "part", "sum(count) OVER (ORDER BY part) - count AS first"
    )
    return ordered.join(broadcast(starts), "part").selectExpr(
        "sequence",
        "length",
        "offset",
        "key",
        f"first + id - shiftleft(part, {_ROW_BITS}) AS place",
    )


def _add_lcp(ranked: DataFrame, sequences: DataFrame, head: int) -> DataFrame:
    lagged = ranked.selectExpr(
        "place + 1 AS place",
        "sequence AS other",
        "offset AS other_offset",
        "key AS other_key",
    )
    pairs = materialize(
        ranked.join(lagged, "place", "left")
        .withColumn(
            "agreeing",
            expr(
                "coalesce(array_position(array_append(zip_with(key, other_key, (a, b) -> a <=> b), false), false) - 1, 0)"
            ),
        )
        .selectExpr(
            "sequence",
            "offset",
            "place",
            "other",
            "other_offset",
            # The keys give the exact LCP within the initial prefix, and a lower bound within a factor of two beyond it.
            f"int(least(if(agreeing < {head}, agreeing, shiftleft({head}L, int(agreeing) - {head})), length - offset))"
            " AS at_least",
        )
        .withColumn(
            "continues",
            expr(
                f"lag(struct(other, other_offset + 1 AS other_offset, at_least > 0 AS shares)) OVER ({_SEQUENCE_WINDOW})"
                " <=> struct(other, other_offset, true AS shares)"
            ),
        )
    )
    symbols = sequences.selectExpr("sequence", "posexplode(symbols) AS (at, symbol)")
    irreducible_lcps = (
        pairs.where(f"at_least >= {head} AND NOT continues")
        .withColumn("step", expr("explode(sequence(at_least, 2 * at_least - 1))"))
        .selectExpr(
            "sequence",
            "offset",
            "other",
            "step",
            "offset + step AS at",
            "other_offset + step AS other_at",
        )
        .join(symbols, ["sequence", "at"], "left")
        .join(
            symbols.toDF("other", "other_at", "other_symbol"),
            ["other", "other_at"],
            "left",
        )
        .where("(symbol = other_symbol) IS NOT TRUE")
        .groupBy("sequence", "offset")
        .agg(F.min("step").alias("measured"))
    )
    # A reducible pair continues the match of the pair one symbol earlier, so both matches end at the same offset.
    match_end = "if(continues, NULL, offset + coalesce(measured, at_least))"
    return pairs.join(irreducible_lcps, ["sequence", "offset"], "left").selectExpr(
        "sequence",
        "offset",
        "place",
        f"last({match_end}, true) OVER ({_SEQUENCE_WINDOW}) - offset AS lcp",
    )


def longest_previous_factors(
    suffixes: DataFrame, block: int = SUFFIXES_PER_BLOCK
) -> DataFrame:
    """For each suffix from :func:`build_suffix_array`, return the ``length`` of its longest prefix that occurs earlier.

    Suffixes with no such prefix are omitted. LCP intervals are scanned in blocks. Each block resolves all but the few
    suffixes whose interval crosses a block boundary, and those are rescanned in much larger blocks.
    """
    prepare_workers(suffixes.sparkSession)
    schema = "sequence bigint, offset int, place bigint, lcp int, length int, pending boolean"
    pending = materialize(
        suffixes.select("sequence", "offset", "place", "lcp", lit(0).alias("length"))
    )
    n_suffixes = pending.count()
    block_size = block
    resolved = []
    while True:
        blocks = pending.withColumn("block", expr(f"place div {block_size}")).groupBy(
            "block"
        )
        scanned = materialize(blocks.applyInArrow(_scan_lcp_intervals, schema))
        if block_size >= n_suffixes:
            factors = reduce(DataFrame.unionByName, resolved, scanned)
            return factors.where("length > 0").select("sequence", "offset", "length")
        resolved.append(scanned.where("NOT pending"))
        pending = scanned.where("pending").drop("pending")
        block_size = block_size * block


def _scan_lcp_intervals(block: pa.Table) -> pa.Table:
    """Match each suffix in a block with the nearest earlier-starting suffix on each side of it in sort order.

    A suffix that is missing either match stays ``pending``. Its ``lcp`` is then relative to the previous pending
    suffix, so the pending rows of adjacent blocks again form a suffix array.
    """
    columns = block.drop_columns("block").sort_by("place").to_pydict()
    starts = list(zip(columns["sequence"], columns["offset"]))
    lcp = columns["lcp"]
    length = columns["length"]
    pending, stack = [False] * len(starts), []
    for row, start in enumerate(starts):
        depth = lcp[row]
        while stack and starts[stack[-1][0]] > start:
            popped_row, popped_depth = stack.pop()
            length[popped_row] = max(length[popped_row], depth)
            depth = min(depth, popped_depth)
        if stack:
            length[row] = max(length[row], depth)
        pending[row] = not stack
        stack.append((row, depth))
    for row, _ in stack:
        pending[row] = True
    for row in range(1, len(starts)):
        if not pending[row - 1]:
            lcp[row] = min(lcp[row], lcp[row - 1])
    return pa.table(columns, block.drop_columns("block").schema).append_column(
        "pending", pa.array(pending)
    )
