"""Distributed BPE encoding by tree merging, and decoding.

A long text is recursively split at its midpoint into short leaves, so it does not need to contain whitespace. Spark
encodes the leaves in parallel across the cluster. The encodings are then merged pairwise up the tree. At each
boundary, a window of text is re-encoded and doubled in size until its tokens match both halves.

The result is exact because a token sequence is the BPE encoding of its text if and only if every adjacent token pair
is. Two encodings can therefore be spliced wherever they share tokens at the same position.
"""

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    expr,
    flatten,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    substr,
    transform,
)

from hearthline.llm.corpus import document_key, sanitize_text
from hearthline.llm.pre_tokens import PreTokenizer
from hearthline.llm.vocabulary import (
    MergeTable,
    UnsupportedTokenizerError,
    load_tokenizer,
)
from hearthline.llm.workers import map_column, make_struct_array

LEAF_CHARS = 65_536
_INITIAL_WINDOW_CHARS = 64
# A split can change how the next three characters are pre-tokenized, as in "we|'ll".
_CONTEXT_TOKENS = 4
_BASE_CHARACTER = regex.compile(r"\P{M}")


def encode_texts(
    docs: DataFrame, definition: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, identical to encoding the full text with tokenizer ``definition``.

    No special tokens are added. ``leaf_chars`` does not affect the result; texts up to that length form a single leaf
    and are not shuffled. Null and empty texts produce no tokens. Rows with null or duplicate IDs and duplicate rows
    are all preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    codec = _get_codec_broadcast(spark.sparkContext, definition)
    token_ids = map_column(
        spark, col("text"), lambda texts: codec.value.encode(texts), "array<int>"
    )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf_no")
        nodes = [
            _Node(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(leaves["text"], leaves["token_ids"])
        ]
        ids = _merge_nodes(codec.value, nodes).ids
        return (
            leaves.select(["doc_id", "copies"])
            .slice(0, 1)
            .append_column("token_ids", pa.array([ids]))
        )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    is_long = (octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    leaves = (
        texts.where(is_long)
        .withColumn("doc_key", document_key(texts))
        .select(
            "doc_id",
            "doc_key",
            posexplode(_split_into_leaves(col("text"), leaf_chars)).alias(
                "leaf_no", "text"
            ),
        )
        .groupBy("doc_id", "doc_key", "leaf_no", "text")
        .agg(count("*").alias("copies"))
    )
    encoded_long_docs = (
        leaves.withColumn("token_ids", token_ids)
        .groupBy("doc_key")
        .applyInArrow(
            merge_leaves, "doc_id bigint, copies bigint, token_ids array<int>"
        )
        .withColumn("copy", expr("explode(sequence(1L, copies))"))
    )
    encoded_short_docs = texts.where(~is_long).select(
        "doc_id", token_ids.alias("token_ids")
    )
    return encoded_short_docs.unionByName(
        encoded_long_docs.select("doc_id", "token_ids")
    )


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """Decode ``token_ids``, adding or replacing the ``decoded`` and ``packed_ids`` columns.

    ``decoded`` is the text, including special tokens. ``packed_ids`` holds the IDs that were decoded as little-endian
    32-bit integers, the format used by training shards. Null and empty lists produce an empty string and empty bytes;
    null and out-of-vocabulary IDs are skipped.
    """
    spark = encoded.sparkSession
    codec = _get_codec_broadcast(spark.sparkContext, definition)
    decoded_struct = map_column(
        spark,
        col("token_ids"),
        lambda ids: codec.value.decode(ids),
        "struct<text: string, packed_ids: binary>",
    )
    return encoded.withColumn("decoded", decoded_struct).withColumns(
        {
            "decoded": col("decoded.text"),
            "packed_ids": col("decoded.packed_ids"),
        }
    )


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    def split_in_half(chunk: Column) -> Column:
        middle = shiftright(F.length(chunk), 1)
        return array(F.left(chunk, middle), substr(chunk, middle + 1))

    levels = sequence(lit(1), ceil(log2(F.length(text) / leaf_chars)).cast("int"))
    root = array(text).cast("array<string>")
    return aggregate(
        levels, root, lambda chunks, _: flatten(transform(chunks, split_in_half))
    )


class _Node(NamedTuple):
    text: str
    ids: np.ndarray


def _merge_nodes(codec: "Codec", nodes: list[_Node]) -> _Node:
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    left = _merge_nodes(codec, nodes[:middle])
    right = _merge_nodes(codec, nodes[middle:])
    window_chars = _INITIAL_WINDOW_CHARS
    while (ids := _splice_encodings(codec, left, right, window_chars)) is None:
        window_chars *= 2
    return _Node(left.text + right.text, ids)


def _splice_encodings(
    codec: "Codec", left: _Node, right: _Node, window_chars: int
) -> np.ndarray | None:
    """Splice two encodings by re-encoding ``window_chars`` characters on each side. Return ``None`` on a mismatch.

    Each side of the window is also encoded on its own. It shares one end with the window and the other with its node,
    which guarantees that tokens common to all three are at the same position, even in periodic text.
    """
    tail_text = left.text[-window_chars:]
    head_text = right.text[:window_chars]
    window, tail, head = (
        ids.values.to_numpy()
        for ids in codec.encode(pa.array([tail_text + head_text, tail_text, head_text]))
    )
    left_overlap = _common_prefix_length(tail[::-1], left.ids[::-1])
    right_overlap = _common_prefix_length(head, right.ids)
    sides = (
        (
            left,
            tail_text,
            _common_prefix_length(tail, window) + left_overlap - len(tail),
        ),
        (
            right,
            head_text,
            _common_prefix_length(head[::-1], window[::-1]) + right_overlap - len(head),
        ),
    )
    for node, text, num_matched in sides:
        # Normalization reorders and composes across any number of combining marks, so the window must cover them all.
        if len(text) < len(node.text) and (
            num_matched < codec.context_tokens or not _BASE_CHARACTER.search(text)
        ):
            return None
    boundary_ids = window[
        len(tail) - left_overlap : len(window) - len(head) + right_overlap
    ]
    return np.concatenate(
        [
            left.ids[: len(left.ids) - left_overlap],
            boundary_ids,
            right.ids[right_overlap:],
        ]
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))


class Codec:
    """Batch encoder and decoder that applies BPE merges once per distinct pre-token in a batch.

    Tokenizers with unsupported steps fall back to the tokenizer library, which encodes one text at a time.
    """

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self._decoder = tokenizer.decoder
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
        )
        special_tokens = (
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.context_tokens = _CONTEXT_TOKENS + max(map(len, special_tokens), default=0)
        try:
            self._pre_tokenizer = PreTokenizer(definition)
            self._merges = MergeTable(definition)
            self._library = None
        except UnsupportedTokenizerError:
            self._library = tokenizer

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        id_list_type = pa.large_list(pa.int32())
        if self._library:
            encodings = (
                self._library.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array([encoding.ids for encoding in encodings], id_list_type)
        distinct_pre_tokens, indices, offsets = self._pre_tokenizer.split(texts)
        special_ids = pa.array(
            [[token_id] for token_id in self._pre_tokenizer.specials.values()],
            id_list_type,
        )
        ids_by_pre_token = pa.concat_arrays(
            [special_ids, self._merges.apply(distinct_pre_tokens)]
        ).take(indices)
        return pa.LargeListArray.from_arrays(
            ids_by_pre_token.offsets.take(offsets), ids_by_pre_token.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StructArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        invalid_indices = np.flatnonzero((ids < 0) | (ids >= len(self._tokens)))
        ids, offsets = np.delete(ids, invalid_indices), offsets - np.searchsorted(
            invalid_indices, offsets
        )
        tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(ids))
        if self._decoder is None:
            texts = pc.binary_join(tokens, " ")
        else:
            texts = pa.array(
                [self._decoder.decode(row.as_py()) for row in tokens], pa.string()
            )
        packed_ids = pa.array(
            [
                ids[start:end].astype("<u4").tobytes()
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        )
        return make_struct_array(text=texts, packed_ids=packed_ids)


@lru_cache(maxsize=2)
def load_codec(definition: str) -> Codec:
    return Codec(definition)


@lru_cache(maxsize=2)
def _get_codec_broadcast(context: SparkContext, definition: str) -> Broadcast:
    """Return a cached broadcast of the codec, so that each worker holds a single copy of the vocabulary."""
    return context.broadcast(load_codec(definition))
