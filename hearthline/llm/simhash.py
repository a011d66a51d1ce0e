"""Near-duplicate detection with SimHash and an anchor-point similarity join.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014). Each distinct
fingerprint is indexed under its covering anchor and probes the anchors within the covering radius plus the distance
threshold, where it is compared with the indexed fingerprints. There are no false negatives. Only fingerprints are
shuffled, and exact duplicates share one. Every table here grows with the corpus and is far larger in memory than on
disk, so none is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from hearthline.llm.corpus import (
    broadcast_if_small,
    document_key,
    drop_documents,
    ascii_lower_text,
    phrase_at,
)
from hearthline.llm.covering import (
    find_anchors_within,
    generate_bit_masks,
    find_covering_anchors,
)
from hearthline.llm.workers import map_batches, map_column
from hearthline.operators.components import connected_components
from hearthline.runtime import materialize, materialize_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum comparisons per probe of an anchor's bucket; larger buckets are linked through midpoints instead.
MAX_BUCKET_SIZE = 64
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Selects bits 0 and 32, so that a single sum counts two bit positions of the hashes.
_PACKED_COUNTER_MASK = np.uint64(1 << 32 | 1)
_PROBE_BATCH_SIZE = 1_024


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of more
    than half the shingles, regardless of their number, so a tie leaves it unset. A text with fewer than
    ``shingle_words`` words is a single shingle; a null or blank text has fingerprint 0.

    Returns one row per input row: ``doc_id``, ``doc_key``, ``fingerprint`` (signed), ``component_id`` (the group's
    smallest id) and ``is_first`` (whether this is that document). Null ids sort last, a hash of the text breaks ties,
    and duplicate rows get identical results. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    words = regexp_extract_all(ascii_lower_text(), lit(_WORD_PATTERN), 0)
    hashed = docs.select(
        "doc_id", document_key(docs).alias("doc_key"), words.alias("words")
    ).select(
        "doc_id",
        "doc_key",
        _shingle_hashes(col("words"), shingle_words).alias("hashes"),
    )
    fingerprint = map_column(spark, col("hashes"), _majority_bits, "bigint")
    fingerprinted = materialize(
        hashed.select("doc_id", "doc_key", fingerprint.alias("fingerprint"))
    )

    def cluster_fingerprints() -> DataFrame:
        min_aggs = F.min("doc_id").alias("doc_id"), F.min("doc_key").alias("doc_key")
        distinct = materialize(fingerprinted.groupBy("fingerprint").agg(*min_aggs))
        roots = connected_components(
            link_fingerprints(distinct, max_distance, max_bucket_size)
        )
        members = materialize(
            distinct.join(
                roots.hint("merge"), expr("fingerprint = node"), "left"
            ).selectExpr(
                "fingerprint",
                "doc_id",
                "doc_key",
                "coalesce(root, fingerprint) AS root",
            )
        )
        representatives = materialize(members.groupBy("root").agg(*min_aggs))
        return (
            members.select("fingerprint", "root")
            .join(representatives.hint("merge"), "root")
            .selectExpr("fingerprint", "doc_id AS component_id", "doc_key AS first_key")
        )

    # Both sides of these joins are materialized, so adaptive query execution can split skewed partitions.
    return fingerprinted.join(
        materialize_result(spark, cluster_fingerprints).hint("merge"), "fingerprint"
    ).selectExpr(
        "doc_id",
        "doc_key",
        "fingerprint",
        "component_id",
        "doc_key = first_key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each group of :func:`near_duplicate_groups`."""

    def find_duplicate_keys() -> DataFrame:
        groups = near_duplicate_groups(docs, shingle_words, max_distance)
        return (
            groups.groupBy("doc_key", "is_first")
            .count()
            .where("NOT is_first OR count > 1")
        )

    duplicate_keys = materialize_result(docs.sparkSession, find_duplicate_keys)
    retained = drop_documents(docs, duplicate_keys)
    repeated_keys = broadcast_if_small(duplicate_keys.where("is_first"))
    if repeated_keys.isEmpty():
        return retained
    repeated_docs = docs.join(
        repeated_keys, document_key(docs) == repeated_keys["doc_key"], "left_semi"
    )
    return retained.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def link_fingerprints(
    distinct: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Every pair within that distance is connected, either directly or transitively.
    """

    def assign_anchors(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {
            "anchor": find_covering_anchors(batch["fingerprint"].to_numpy()),
            "resident": batch["fingerprint"],
        }

    def generate_probes(batch: pa.RecordBatch) -> Iterator[dict]:
        for start in range(0, len(batch), _PROBE_BATCH_SIZE):
            queries = batch["fingerprint"].slice(start, _PROBE_BATCH_SIZE).to_numpy()
            query_indices, anchors = find_anchors_within(queries, max_distance)
            # Two close fingerprints reach each other's covering anchor, so probing only the greater one is enough.
            is_needed = anchors >= find_covering_anchors(queries)[query_indices]
            yield {
                "anchor": anchors[is_needed],
                "visitor": queries[query_indices[is_needed]],
            }

    fingerprints = distinct.select("fingerprint")
    buckets = materialize(
        map_batches(fingerprints, assign_anchors, "anchor bigint, resident bigint")
    )
    hot_anchors = materialize(
        buckets.groupBy("anchor").count().where(col("count") > max_bucket_size)
    )
    small_buckets = buckets.join(hot_anchors.hint("merge"), "anchor", "left_anti")
    # Replace each oversized bucket with a sentinel row (null ``resident``) that flags every probe of its anchor.
    anchor_index = small_buckets.unionByName(
        hot_anchors.select("anchor"), allowMissingColumns=True
    )
    probes = map_batches(fingerprints, generate_probes, "anchor bigint, visitor bigint")
    # Spark estimates the probes to be as small as their source fingerprints and would broadcast them without the hint.
    matches = materialize(
        probes.hint("merge")
        .join(anchor_index, "anchor")
        .where(
            f"resident IS NULL OR bit_count(visitor ^ resident) BETWEEN 1 AND {max_distance}"
        )
        .selectExpr("visitor AS a", "resident AS b")
    )
    hot_probes = matches.where("b IS NULL").select("a").distinct()
    return matches.where("b IS NOT NULL").unionByName(
        _link_at_midpoints(hot_probes, max_distance)
    )


def _link_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints ``a`` that probe oversized buckets, without pairwise comparisons.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint, a 64-bit value halfway between
    them. A midpoint has a fixed number of neighbours (65 for a distance of 2) regardless of the bucket size, and each
    neighbour is linked to a single representative.
    """
    bit_masks = lit(generate_bit_masks(64, (max_distance + 1) // 2))
    is_near = bit_count("step") <= max_distance // 2
    return (
        fingerprints.select("a", explode(bit_masks).alias("step"))
        .withColumn("midpoint", expr("a ^ step"))
        .select(
            "a",
            F.min(when(is_near, col("a")))
            .over(Window.partitionBy("midpoint"))
            .alias("b"),
        )
        .where("a != b")
    )


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash (with Spark's seed of 42) of every shingle, or null if there are no words."""
    starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
    hashes = transform(
        starts, lambda start: xxhash64(phrase_at(words, start, shingle_words))
    )
    return when(size(words) > 0, hashes)


def _majority_bits(lists: pa.ListArray) -> pa.Array:
    hashes = lists.flatten().to_numpy().view(np.uint64)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    bit_counts = np.zeros((len(lists), 64), np.int64)
    for bit in range(32):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _PACKED_COUNTER_MASK, starts)
        bit_counts[non_empty, bit + 32], bit_counts[non_empty, bit] = np.divmod(
            sums, np.uint64(1 << 32)
        )
    return pa.array(
        np.packbits(2 * bit_counts > sizes[:, None], bitorder="little").view("<i8")
    )
