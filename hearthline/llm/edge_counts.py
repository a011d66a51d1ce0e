"""Count the edges of a word-level de Bruijn graph, along with the endings of the text segments that contain them.

Every word starts one fixed-length n-gram, padded with empty words at the end of its segment. A full n-gram is an
edge, and a padded one is a segment ending. Most n-grams occur once, so they are packed into text blocks rather than
one row each and shuffled to the shard of their source node. Each shard rolls up the infrequent edges of a node, and
the infrequent nodes of a shorter phrase, into a single sum. This keeps every flow exact and leaves few rows for the
final Spark aggregation.

Two mechanisms limit shard size. The edges of a *hub* (a high-degree node) are salted across all shards, and a shard
that is still too large is aggregated in chunks. Both skip the roll-up, so the result is the same.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from hearthline.llm.words import (
    boundary_mask,
    first_occurrence_indices,
    hash_words,
    is_byte_in,
    join_words,
    number_pairs,
    pieces,
    text_bytes,
)
from hearthline.llm.workers import map_batches, map_partitions, group_consecutive_rows

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
# Target input text size per shard, and the total block size above which a shard is aggregated in chunks.
SHARD_BYTES = 5 << 20
MAX_SHARD_BYTES = 24 << 20
# A node is a hub if it has more than this many distinct edges within one batch of texts.
HUB_EDGES = 256
_BLOCK_SCHEMA = (
    "shard bigint, lang string, is_hub boolean, grams string, weights array<int>"
)
_WEIGHT_SCHEMA = "lang string, phrase string, n_words int, onward bigint, ends bigint"
_HASH_MULTIPLIER = 1_000_003


def compute_phrase_weights(
    texts: DataFrame, ngram_size: int, min_count: int
) -> DataFrame:
    """Attribute each word of ``texts`` (``lang``, ``text``) to one ``phrase`` of ``n_words`` that starts at it.

    For a phrase of ``ngram_size`` words, ``onward`` is its count; all that meet ``min_count`` are included. For a
    shorter phrase, ``ends`` counts the segments that end with it and ``onward`` counts the occurrences whose
    continuation is too infrequent to be included. The total count of a frequent phrase is therefore the sum of both
    columns over the phrase itself and all returned phrases that have it as a prefix.
    """
    n_shards = ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / SHARD_BYTES
    )
    hub_edges, max_bytes = HUB_EDGES, MAX_SHARD_BYTES

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, shard in group_consecutive_rows(batches, "shard"):
            for blocks, is_complete in _split_shard(shard, max_bytes):
                yield _aggregate_shard(
                    blocks, ngram_size, min_count if is_complete else 0
                )

    blocks = map_batches(
        texts,
        lambda batch: _shard_ngram_counts(batch, ngram_size, n_shards, hub_edges),
        _BLOCK_SCHEMA,
    )
    weights = map_partitions(
        blocks.repartition("shard").sortWithinPartitions("shard"),
        aggregate_shards,
        _WEIGHT_SCHEMA,
    )
    return weights.groupBy("lang", "phrase", "n_words").agg(
        *(F.sum(name).alias(name) for name in ("onward", "ends"))
    )


def _shard_ngram_counts(
    batch: pa.RecordBatch, ngram_size: int, n_shards: int, hub_edges: int
) -> Iterator[dict]:
    """Count the n-grams in a batch and pack them into one block per shard, language and hub flag."""
    vocab, text_indices, ngrams = _extract_ngrams(batch["text"], ngram_size)
    if not len(text_indices):
        return
    languages = batch["lang"].dictionary_encode()
    lang_ids = languages.indices.to_numpy()[text_indices]
    node_ids = reduce(number_pairs, ngrams.T[:-1], lang_ids)
    edge_ids = number_pairs(node_ids, ngrams[:, -1])
    first_indices = first_occurrence_indices(edge_ids)
    weights = np.bincount(edge_ids)
    lang_ids = lang_ids[first_indices]
    node_ids = node_ids[first_indices]
    ngrams = ngrams[first_indices]

    hashes = hash_words(vocab)[ngrams.T]
    node_hashes = reduce(
        lambda acc, word_hash: acc * _HASH_MULTIPLIER + word_hash, hashes[:-1]
    )
    is_hub = np.bincount(node_ids)[node_ids] > hub_edges
    # Leave one edge of each hub unsalted, so the node's own shard knows that it has edges in other shards.
    is_salted = is_hub.copy()
    is_salted[first_occurrence_indices(node_ids)] = False
    shards = (
        np.where(is_salted, node_hashes * _HASH_MULTIPLIER + hashes[-1], node_hashes)
        >> 16
    ) % n_shards

    block_ids = number_pairs(shards, 2 * lang_ids + is_hub)
    order = np.argsort(block_ids)
    sizes = np.bincount(block_ids)
    first_rows = first_occurrence_indices(block_ids)
    offsets = np.append(0, np.cumsum(sizes))
    yield {
        "shard": shards[first_rows],
        "lang": languages.dictionary.take(lang_ids[first_rows]),
        "is_hub": is_hub[first_rows],
        "grams": join_words(vocab.take(ngrams[order].ravel()), offsets * ngram_size),
        "weights": pa.LargeListArray.from_arrays(offsets, weights[order]),
    }


def _extract_ngrams(
    texts: pa.Array, ngram_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (with the empty padding word last) and each n-gram's text index and word ids."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    is_word_byte = ~is_byte_in(data, SEGMENT_DELIMITERS + WORD_SEPARATORS)
    boundaries = np.flatnonzero(boundary_mask(is_word_byte, offsets))
    is_word = is_word_byte[boundaries[:-1]]
    words = pieces(data, offsets, boundaries, keep=is_word)
    (vocab, word_ids), text_indices = words.distinct(), words.owners
    segment_ids = (
        np.cumsum(
            np.logical_or.reduceat(
                is_byte_in(data, SEGMENT_DELIMITERS), boundaries[:-1]
            )
        )[is_word]
        + text_indices
    )
    ngrams = np.full((len(word_ids), ngram_size), len(vocab), np.int32)
    for shift in range(min(ngram_size, len(word_ids))):
        stop = len(word_ids) - shift
        np.copyto(
            ngrams[:stop, shift],
            word_ids[shift:],
            where=segment_ids[shift:] == segment_ids[:stop],
        )
    return pa.concat_arrays([vocab, pa.array([""], vocab.type)]), text_indices, ngrams


def _split_shard(
    shard: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield a shard's blocks in chunks of about ``max_bytes``, flagging whether each is known to be the whole shard."""
    buffered, is_complete = [], True
    for blocks in shard:
        buffered.append(blocks)
        if sum(batch.nbytes for batch in buffered) > max_bytes:
            yield pa.concat_batches(buffered), False
            buffered, is_complete = [], False
    if buffered:
        yield pa.concat_batches(buffered), is_complete


def _aggregate_shard(blocks: pa.RecordBatch, ngram_size: int, min_count: int) -> dict:
    """Sum a shard's n-gram counts, rolling infrequent edges up to their node and infrequent nodes up to their prefix."""
    words = pc.split_pattern(blocks["grams"], " ").flatten().dictionary_encode()
    ngrams = words.indices.to_numpy().reshape(-1, ngram_size)
    weights = blocks["weights"].flatten().to_numpy()
    sizes = blocks["weights"].value_lengths().to_numpy()
    languages = blocks["lang"].dictionary_encode()
    lang_ids = np.repeat(languages.indices.to_numpy(), sizes)
    # prefix_ids[n] holds the id of each n-gram's prefix of n words.
    prefix_ids = list(accumulate(ngrams.T, number_pairs, initial=lang_ids))

    def sum_over_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values)[group_ids]

    is_hub = (
        sum_over_group(
            prefix_ids[-2],
            np.repeat(blocks["is_hub"].to_numpy(zero_copy_only=False), sizes),
        )
        > 0
    )
    rollup_length = ngram_size - sum(
        (sum_over_group(ids, weights) < min_count) & ~is_hub for ids in prefix_ids[-2:]
    )
    unpadded_length = (ngrams != words.dictionary.index("").as_py()).sum(axis=1)
    n_words = np.minimum(rollup_length, unpadded_length)
    is_end = unpadded_length <= np.minimum(rollup_length, ngram_size - 1)

    phrase_ids = number_pairs(n_words, np.choose(n_words, prefix_ids))
    first_indices = first_occurrence_indices(phrase_ids)
    n_words = n_words[first_indices]
    phrase_words = words.dictionary.take(
        ngrams[first_indices][np.arange(ngram_size) < n_words[:, None]]
    )
    return {
        "lang": languages.dictionary.take(lang_ids[first_indices]),
        "phrase": join_words(phrase_words, np.append(0, np.cumsum(n_words))),
        "n_words": n_words,
        "onward": np.bincount(phrase_ids, weights * ~is_end),
        "ends": np.bincount(phrase_ids, weights * is_end),
    }
