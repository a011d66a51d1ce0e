"""Persistent positional inverted index with exact phrase and proximity search.

The index is partitioned by document. Each batch of documents becomes a *segment* with its own posting lists, so
indexing needs no shuffle, new documents are simply appended, and even the most frequent term's posting list is
bounded by the segment size. A search filters to the posting lists of the query terms and intersects them per
segment, rarest term first.

A segment's rows are stored contiguously, so it is searched by the task that reads it. Only segments that the scan
splits across tasks, at a Parquet row group boundary, need a shuffle.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from hearthline.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    document_key,
    sanitize_text,
)
from hearthline.llm.words import ranges, split_search_words
from hearthline.llm.workers import (
    map_batches,
    map_partitions,
    group_consecutive_rows,
    make_struct_array,
)
from hearthline.runtime import materialize

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 2 << 20
_CANDIDATE_BATCH_SIZE = 1 << 20
# A posting is packed into an int64: the term code in the high 32 bits and the position in the low 32 bits.
_TERM_SHIFT = 32

# A segment has one row per term, enclosed by two sentinel rows with this term. The first lists its documents.
_BOUNDARY_TERM = ""
_SCHEMA = f"""segment bigint, term string, positions array<int>,
    documents array<struct<doc_id: bigint, doc_key: {DOCUMENT_KEY_TYPE}, n_words: bigint>>"""


class PositionalIndex:
    """The index in the folder ``path``. Words are as in :func:`hearthline.llm.words.search_words`.

    Its files may be copied but not rewritten, since the order of their rows matters.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def add(self, docs: DataFrame) -> None:
        """Index the full ``text`` of every row, including duplicates. Null texts are treated as empty."""
        input_df = docs.select(
            col("doc_id").cast("bigint"),
            document_key(docs).alias("doc_key"),
            sanitize_text().alias("text"),
            monotonically_increasing_id().alias("row_no"),
        )
        # Parquet v2 stores sorted positions as bit-packed deltas and prefix-compresses sorted terms.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        map_batches(
            input_df, _build_segment_postings, _SCHEMA, SEGMENT_BYTES
        ).write.options(**write_options).parquet(
            f"{self._path}/addition={uuid.uuid4().int >> 65}"
        )

    def documents(self) -> DataFrame:
        """Return ``entry`` (the key within this index), ``doc_id``, ``doc_key`` and ``n_words`` per indexed row."""
        exploded_df = self._rows().select(
            "segment", posexplode("documents").alias("doc_no", "document")
        )
        return exploded_df.select(
            struct("segment", "doc_no").alias("entry"), "document.*"
        )

    def search(
        self,
        queries: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Search all documents for the phrases in ``queries`` (``query_id``, ``text``).

        Each query is split into sliding windows of ``window`` words. If it is shorter, or ``window`` is not set, the
        whole query is one phrase. A match contains the phrase's words in order, with at most ``slop`` intervening
        words in total.

        Returns ``entry``, ``doc_id``, ``query_id``, ``exact`` (no intervening words) and the word offsets ``start``
        and ``end`` (exclusive). Overlapping matches with the same query and ``exact`` value are merged into one row.
        Queries are broadcast in blocks of about ``block_bytes``, so there is no limit on their number.
        """
        queries = materialize(
            queries.select("query_id", sanitize_text().alias("text")).distinct()
        )
        total_bytes = queries.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
        n_blocks = ceil(total_bytes / block_bytes)
        block_id = pmod(xxhash64("query_id", "text"), lit(n_blocks))
        match_dfs = [
            self._search_block(queries.where(block_id == block), window, slop)
            for block in range(n_blocks)
        ]
        return reduce(DataFrame.unionByName, match_dfs)

    def _search_block(
        self, queries: DataFrame, window: int | None, slop: int
    ) -> DataFrame:
        phrases = _build_phrase_batch(queries.toArrow(), window)
        phrases_bc = self._spark.sparkContext.broadcast(phrases)

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for segment, segment_batches in group_consecutive_rows(batches, "segment"):
                rows = pa.Table.from_batches(segment_batches)
                if (
                    len(rows) > 1
                    and rows["term"][0].as_py()
                    == rows["term"][-1].as_py()
                    == _BOUNDARY_TERM
                ):
                    yield _search_segment(rows, phrases_bc.value, slop)
                else:
                    # This task has only part of the segment. Flag it with a row that is null except for the segment.
                    yield defaultdict(
                        lambda: pa.nulls(1), segment=pa.repeat(segment, 1)
                    )

        def search_shuffled_segment(rows: pa.Table) -> pa.Table:
            return pa.table(_search_segment(rows, phrases_bc.value, slop))

        schema = (
            "segment struct<addition: bigint, segment: bigint>, doc_no int, doc_id bigint, "
            f"query_id {queries.schema['query_id'].dataType.simpleString()}, exact boolean, start bigint, end bigint"
        )
        terms_df = self._spark.createDataFrame(
            pa.table({"term": [_BOUNDARY_TERM, *phrases.terms.to_pylist()]})
        )
        postings_df = self._rows().join(broadcast(terms_df), "term", "left_semi")
        results_df = materialize(map_partitions(postings_df, search_partition, schema))
        matches_df = results_df.where("doc_no IS NOT NULL")
        split_segments_df = results_df.where("doc_no IS NULL").select("segment")
        if not split_segments_df.isEmpty():
            split_postings_df = postings_df.join(
                broadcast_if_small(materialize(split_segments_df.distinct())),
                "segment",
                "left_semi",
            )
            matches_df = matches_df.union(
                materialize(
                    split_postings_df.groupBy("segment").applyInArrow(
                        search_shuffled_segment, schema
                    )
                )
            )
        phrases_bc.destroy()
        return matches_df.selectExpr(
            "struct(segment, doc_no) AS entry",
            "doc_id",
            "query_id",
            "exact",
            "start",
            "end",
        )

    def _rows(self) -> DataFrame:
        index_df = self._spark.read.schema(f"{_SCHEMA}, addition bigint").parquet(
            self._path
        )
        return index_df.select(
            struct("addition", "segment").alias("segment"),
            "term",
            "positions",
            "documents",
        )


def _build_segment_postings(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the rows of one segment, keyed by the batch's first ``row_no``. Positions continue across documents."""
    segment = batch["row_no"][0].as_py()
    words = split_search_words(batch["text"])
    documents = make_struct_array(
        doc_id=batch["doc_id"], doc_key=batch["doc_key"], n_words=words.counts
    )
    sentinel_row = {
        "segment": [segment],
        "term": [_BOUNDARY_TERM],
        "positions": pa.nulls(1),
        "documents": pa.nulls(1),
    }
    yield sentinel_row | {
        "documents": pa.ListArray.from_arrays([0, len(documents)], documents)
    }
    terms, codes = words.distinct()
    postings = np.sort(codes.astype(np.int64) << _TERM_SHIFT | np.arange(len(codes)))
    bounds = np.append(0, np.cumsum(np.bincount(codes))).astype(np.int32)
    order = pc.sort_indices(terms)
    yield {
        "segment": np.full(len(terms), segment),
        "term": terms.take(order),
        "documents": pa.nulls(len(terms)),
        "positions": pa.ListArray.from_arrays(bounds, postings.astype(np.int32)).take(
            order
        ),
    }
    yield sentinel_row


class _PhraseBatch(NamedTuple):
    """Dictionary-encoded phrases for a block of queries. Phrase ``i`` belongs to query ``query_no[i]`` and consists
    of the term codes ``codes[first[i]:first[i] + length[i]]``."""

    query_ids: pa.Array
    terms: pa.Array
    codes: np.ndarray
    query_no: np.ndarray
    first: np.ndarray
    length: np.ndarray


def _build_phrase_batch(queries: pa.Table, window: int | None) -> _PhraseBatch:
    words = split_search_words(queries["text"].combine_chunks())
    terms, codes = words.distinct()
    phrase_lengths = np.minimum(words.counts, window or words.counts)
    phrases_per_query = np.where(
        phrase_lengths > 0, words.counts - phrase_lengths + 1, 0
    )
    query_no = np.repeat(np.arange(len(queries)), phrases_per_query)
    phrase_starts = ranges(words.bounds[:-1], phrases_per_query)
    query_ids = queries["query_id"].combine_chunks()
    return _PhraseBatch(
        query_ids,
        terms,
        codes.astype(np.int64),
        query_no,
        phrase_starts,
        phrase_lengths[query_no],
    )


def _search_segment(rows: pa.Table, phrases: _PhraseBatch, slop: int) -> dict:
    documents = rows["documents"].drop_null()[0].values
    doc_bounds = np.append(0, np.cumsum(documents.field("n_words").to_numpy()))
    posting_lists = pa.table(
        {
            "code": pc.index_in(rows["term"], phrases.terms),
            "positions": rows["positions"],
        }
    )
    posting_lists = posting_lists.drop_null().sort_by("code")
    term_freqs = np.zeros(len(phrases.terms), np.int64)
    term_freqs[posting_lists["code"].to_numpy()] = pc.list_value_length(
        posting_lists["positions"]
    ).to_numpy()
    postings = np.repeat(np.arange(len(term_freqs)) << _TERM_SHIFT, term_freqs)
    postings = np.append(
        postings | pc.list_flatten(posting_lists["positions"]).to_numpy(),
        np.iinfo(np.int64).max,
    )

    # Spans are packed like postings, with a (query, exact) group key in the high 32 bits.
    starts = ends = np.empty(0, np.int64)
    for length in np.unique(phrases.length):
        phrase_indices = np.flatnonzero(phrases.length == length)
        codes = phrases.codes[phrases.first[phrase_indices, None] + np.arange(length)]
        for phrase, start, end in _intersect_postings(
            postings, term_freqs, codes, slop
        ):
            in_one_document = (
                end <= doc_bounds[np.searchsorted(doc_bounds, start, "right")]
            )
            group_key = (
                phrases.query_no[phrase_indices[phrase]] * 2 + (end - start == length)
            ) << _TERM_SHIFT
            starts, ends = _merge_overlaps(
                np.append(starts, (group_key | start)[in_one_document]),
                np.append(ends, (group_key | end)[in_one_document]),
            )

    group_key, start = np.divmod(starts, 1 << _TERM_SHIFT)
    doc_no = np.searchsorted(doc_bounds, start, "right") - 1
    return {
        "segment": pa.repeat(rows["segment"][0], len(doc_no)),
        "doc_no": doc_no.astype(np.int32),
        "doc_id": documents.field("doc_id").take(doc_no),
        "query_id": phrases.query_ids.take(group_key // 2),
        "exact": group_key % 2 == 1,
        "start": start - doc_bounds[doc_no],
        "end": start - doc_bounds[doc_no] + ends - starts,
    }


def _intersect_postings(
    postings: np.ndarray, term_freqs: np.ndarray, codes: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (row, start, end) matches for equal-length phrases, given as one phrase per row of ``codes``.

    Candidate starts come from the rarest term's positions minus its offset in the phrase. Each remaining term, from
    rarest to most frequent, filters out the candidates that lack it at its own offset (within ``slop``).
    """

    def next_position(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first position at or after ``position``, or a value beyond all positions if it has none."""
        next_posting = postings[
            np.searchsorted(postings, term << _TERM_SHIFT | position)
        ]
        return next_posting - (term << _TERM_SHIFT)

    offsets_by_freq = np.argsort(term_freqs[codes], axis=1)
    rarest_terms = codes[np.arange(len(codes)), offsets_by_freq[:, 0]]
    list_starts = np.cumsum(term_freqs) - term_freqs
    batch_ids = (
        np.cumsum(term_freqs[rarest_terms]) * (slop + 1) // _CANDIDATE_BATCH_SIZE
    )
    for batch in np.split(
        np.arange(len(codes)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        sizes = term_freqs[rarest_terms[batch]]
        phrase = np.repeat(batch, sizes)
        start = (
            postings[ranges(list_starts[rarest_terms[batch]], sizes)]
            % (1 << _TERM_SHIFT)
            - offsets_by_freq[phrase, 0]
        )
        phrase = np.repeat(phrase, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase = phrase[start >= 0]
        start = start[start >= 0]
        for offsets in offsets_by_freq.T[1:]:
            expected_pos = start + offsets[phrase]
            within_slop = (
                next_position(codes[phrase, offsets[phrase]], expected_pos)
                <= expected_pos + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]

        # So far each term was checked on its own. Scan them in phrase order to verify the total gap is within the slop.
        end = start
        for offset in range(codes.shape[1]):
            match_pos = next_position(codes[phrase, offset], end)
            is_match = match_pos <= start + offset + (slop if offset else 0)
            phrase = phrase[is_match]
            start = start[is_match]
            end = match_pos[is_match] + 1
        yield phrase, start, end


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    gap_indices = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.append(starts[:1], starts[gap_indices + 1]), np.append(
        ends[gap_indices], ends[-1:]
    )
