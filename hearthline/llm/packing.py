"""Packing of documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark aggregates the pieces into a length histogram, from which :mod:`hearthline.llm.linear_grouping` builds a single
plan. Each piece is then joined to its placement by its rank among pieces of the same length. The corpus is packed
globally rather than per partition, so partitions do not each end in a partially filled sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from hearthline.llm.bpe import load_codec
from hearthline.llm.corpus import sanitize_text
from hearthline.llm.linear_grouping import Placement, plan_packing
from hearthline.llm.words import ranges
from hearthline.llm.workers import map_batches
from hearthline.operators.ordered import Series, rank_rows
from hearthline.runtime import collect_config_rows, materialize

SEQUENCE_CAPACITY = 4_096
NUM_LENGTH_GROUPS = 512
# Pieces up to this fraction of the sequence capacity count as small.
SMALL_PIECE_RATIO = 1 / 3


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_definition: str,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``packed_ids``
    (token ids as little-endian 32-bit integers). A null or empty text gives one piece containing only ``eos_id``.
    Rows with null or duplicate ids and duplicate rows each produce their own pieces, other columns are ignored, and
    empty input gives empty output. No shuffle is required.
    """
    codec = docs.sparkSession.sparkContext.broadcast(load_codec(tokenizer_definition))

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        encoded = codec.value.encode(batch["text"])
        doc_lengths = encoded.value_lengths().to_numpy() + 1
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_id
        ).astype("<u4")
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = ranges(np.zeros_like(doc_lengths), n_pieces)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(np.append(0, np.cumsum(piece_lengths)) * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "packed_ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_lengths), buffers
            ),
        }

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_batches(
        texts_df,
        tokenize_batch,
        "doc_id bigint, piece int, start bigint, length bigint, packed_ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    n_groups: int = NUM_LENGTH_GROUPS,
    small_ratio: float = SMALL_PIECE_RATIO,
) -> DataFrame:
    """Pack rows by ``length``, adding or replacing ``sequence_id`` (zero-based) and ``offset`` (contiguous from 0).

    Rounding large lengths up within ``n_groups`` groups adds at most as many sequences as one group has pieces. Pieces
    of equal length, including duplicate rows, are assigned in read order. All other columns pass through unchanged and
    are materialized and shuffled once. Empty input gives empty output. Raises ``ValueError`` if a length is null or
    not between 1 and ``capacity``.
    """
    is_valid_length = col("length").between(1, capacity)
    numbered_df = materialize(
        pieces_df.select(
            struct("*").alias("row"),
            when(is_valid_length, col("length")).cast("bigint").alias("length"),
            spark_partition_id().alias("reader"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    histogram = dict(
        collect_config_rows(
            numbered_df.groupBy("length").count(), "lengths", capacity + 1
        )
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity:,}"
        )
    plan = plan_packing(histogram, capacity, n_groups, int(capacity * small_ratio))
    strides_df, placements_df = (
        broadcast(pieces_df.sparkSession.createDataFrame(table))
        for table in _lookup_tables(plan)
    )

    # Rank each input partition separately so that a length shared by a third of all pieces is not a hot key.
    ranked_df = rank_rows(
        numbered_df, Series(["length"], ["row_no"], col("reader")), "rank"
    ).join(strides_df, "length")
    packed_df = (
        ranked_df.withColumn("stretch", expr("(rank - 1) div stride"))
        .join(placements_df, ["length", "stretch"])
        .withColumn("place", expr("rank - 1 - before"))
        .where("place >= 0 AND place < pieces")
    )
    updated_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + place div per_sequence"))
        .withField("offset", expr("offset + place % per_sequence * length"))
    )
    return packed_df.select(updated_row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``n_tokens``, ``packed_ids`` and ``pieces`` (for building attention masks)."""
    piece_struct = struct(
        "offset",
        struct("doc_id", "piece", "offset", "length").alias("piece"),
        "packed_ids",
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("parts"),
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.piece AS pieces",
        "aggregate(parts.packed_ids, X'', (ids, more) -> concat(ids, more)) AS packed_ids",
    )


def _lookup_tables(plan: list[Placement]) -> tuple[pa.Table, pa.Table]:
    """Convert the plan to equi-join tables: a bucket width (``stride``) per length, and placements by rank bucket.

    Each length has about as many buckets (``stretch``) as placements, so a piece joins to only a few placements
    besides its own.
    """
    columns = dict(
        zip(
            Placement._fields,
            np.array(sorted(plan), np.int64).reshape(-1, len(Placement._fields)).T,
        )
    )
    lengths, first_indices, length_ids, placement_counts = np.unique(
        columns["length"], return_index=True, return_inverse=True, return_counts=True
    )
    piece_counts = columns["pieces"]
    global_offsets = np.cumsum(piece_counts) - piece_counts
    rank_offsets = global_offsets - global_offsets[first_indices][length_ids]
    strides = np.add.reduceat(piece_counts, first_indices) // placement_counts
    first_bucket = rank_offsets // strides[length_ids]
    last_bucket = (rank_offsets + piece_counts - 1) // strides[length_ids]
    placements = {
        name: np.repeat(values, last_bucket - first_bucket + 1)
        for name, values in (columns | {"before": rank_offsets}).items()
    }
    placements["stretch"] = ranges(first_bucket, last_bucket - first_bucket + 1)
    return pa.table({"length": lengths, "stride": strides}), pa.table(placements)
