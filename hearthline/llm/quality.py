"""Weakly supervised text quality classifier that needs no labeled documents.

Overlapping heuristic labeling functions vote on every document, a label model combines their votes, and its
posteriors are used to train a logistic regression on hashed features. The classifier uses tokens and token shapes
rather than the heuristics' thresholds, so it can also score documents on which they abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from xxhash import xxh32_intdigest

from hearthline.llm.corpus import sanitize_text
from hearthline.llm.weak_labels import (
    LabelingFunction,
    LabelModel,
    apply_labeling_functions,
    fit_label_model,
    sigmoid,
)
from hearthline.llm.words import (
    CAPITAL,
    DIGIT,
    LETTER,
    SMALL,
    SPACE,
    STOP,
    SYMBOL,
    Words,
    classify_bytes,
    boundary_mask,
    character_classes,
    pieces,
    text_bytes,
)
from hearthline.llm.workers import map_column, make_struct_array
from hearthline.runtime import materialize, scratch_scope

# The conditions reference the output columns of :func:`compute_text_signals`.
LABELING_FUNCTIONS = (
    LabelingFunction("length", good="n_tokens >= 50", bad="n_tokens < 10"),
    LabelingFunction("letters", good="lettered >= 0.9", bad="lettered < 0.7"),
    LabelingFunction("symbols", good="symbolic <= 0.05", bad="symbolic > 0.2"),
    LabelingFunction("shouting", good="shouted <= 0.1", bad="shouted > 0.4"),
    LabelingFunction("plain_words", good="plain >= 0.8", bad="plain < 0.6"),
    LabelingFunction(
        "function_words",
        good="brief BETWEEN 0.15 AND 0.65",
        bad="brief NOT BETWEEN 0.08 AND 0.8",
    ),
    LabelingFunction(
        "sentences",
        good="stops BETWEEN 0.03 AND 0.25",
        bad="stops NOT BETWEEN 0.01 AND 0.4",
    ),
    LabelingFunction("stutter", good="stuttered <= 0.05", bad="stuttered > 0.2"),
    LabelingFunction("dominant_token", good="commonest <= 0.15", bad="commonest > 0.3"),
    LabelingFunction("variety", good="variety >= 0.8", bad="variety < 0.65"),
)
HASH_BITS = 18
TRAINING_DOCS = 40_000
_SHARD_BYTES = 4 << 20
_STEPS = 120
_STEP_SIZE = 2.0
_MOMENTUM = 0.9
_PENALTY = 1e-5
_MAX_SHAPE_LENGTH = 12
_SIGNALS = (
    "lettered",
    "symbolic",
    "shouted",
    "plain",
    "brief",
    "stops",
    "stuttered",
    "commonest",
    "variety",
)


@dataclass(frozen=True)
class QualityModel:
    """The label model that produced the training targets, and the classifier's weight for each hash bucket."""

    labels: LabelModel
    weights: np.ndarray


def compute_text_signals(texts: DataFrame) -> DataFrame:
    """Return ``text``, ``n_tokens`` (whitespace-delimited) and the fraction of tokens in each of these categories:

    - ``lettered``: contains a letter
    - ``symbolic``: contains a symbol
    - ``shouted``: is all caps and longer than one character
    - ``stops``: contains sentence-ending punctuation
    - ``plain``: has a lowercase letter, has no digit or symbol, and differs from the previous token
    - ``brief``: is plain and at most three characters long
    - ``stuttered``: repeats the previous token
    - ``commonest``: equals the text's most frequent token

    ``variety`` is log(distinct tokens) / log(total tokens). All signals are 0 for a text with no tokens.
    """
    result_type = (
        f"struct<n_tokens: bigint, {', '.join(f'{name}: double' for name in _SIGNALS)}>"
    )
    signals = map_column(
        texts.sparkSession, col("text"), _compute_batch_signals, result_type
    )
    return (
        texts.select(sanitize_text().alias("text"))
        .withColumn("signals", signals)
        .select("text", "signals.*")
    )


def train_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    training_docs: int = TRAINING_DOCS,
) -> QualityModel:
    """Fit the label model on all documents' votes, and the classifier on about ``training_docs`` distinct texts.

    Texts are sampled by hash, so duplicates do not affect the sample size. The sample is split into shards of a few
    megabytes, each shard is fitted on an executor, and the weights are averaged. With no text, all weights are zero.
    """
    votes = apply_labeling_functions(labeling_functions).alias("votes")
    with scratch_scope(docs.sparkSession):
        votes_df = materialize(
            compute_text_signals(docs)
            .where("n_tokens > 0")
            .select(votes, xxhash64("text").alias("hash"))
        )
        label_model = fit_label_model(votes_df, len(labeling_functions))
        n_texts = votes_df.select("hash").distinct().count()
        is_sampled = pmod(xxhash64("text"), lit(max(n_texts, 1))) < training_docs
        sample_df = materialize(
            compute_text_signals(docs.where(is_sampled).select("text").distinct())
            .where("n_tokens > 0")
            .select("text", votes)
            .select("text", label_model.posterior(col("votes")).alias("target"))
        )
        n_shards = ceil(
            (sample_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / _SHARD_BYTES
        )
        avg_weights = (
            sample_df.groupBy(pmod(F.hash("text"), lit(n_shards)))
            .applyInArrow(_fit_shard, "bucket bigint, weight double")
            .groupBy("bucket")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[avg_weights["bucket"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that the text is good) and ``keep`` (``score >= threshold``).

    Null and blank texts score 0, and long texts are not truncated. Rows with null or duplicate ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output. Scoring needs no shuffle.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        token_buckets, text_buckets = _hash_features(tokens)
        counts = tokens.words.counts
        weight_sums = tokens.words.sum_by_text(
            sum(weights_bc.value[buckets] for buckets in token_buckets)
        )
        return pa.array(
            (counts > 0)
            * sigmoid(
                weight_sums / np.maximum(counts, 1) + weights_bc.value[text_buckets]
            )
        )

    score = map_column(docs.sparkSession, sanitize_text(), score_batch, "double")
    return docs.select("doc_id", score.alias("score")).withColumn(
        "keep", col("score") >= threshold
    )


class _TokenFeatures(NamedTuple):
    """Per-token features: index into ``distinct``, character class bitmask, capped length and consecutive-repeat flag."""

    words: Words
    distinct: pa.Array
    codes: np.ndarray
    classes: np.ndarray
    lengths: np.ndarray
    repeats: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenFeatures:
    data, offsets = text_bytes(texts)
    classes = classify_bytes(data, character_classes())
    boundaries = np.flatnonzero(boundary_mask(classes == SPACE, offsets))
    classes = np.bitwise_or.reduceat(classes, boundaries[:-1])
    words = pieces(data, offsets, boundaries, keep=classes != SPACE)
    distinct, codes = words.distinct()
    lengths = np.minimum(pc.utf8_length(distinct).to_numpy(), _MAX_SHAPE_LENGTH).astype(
        np.uint8
    )[codes]
    return _TokenFeatures(
        words,
        distinct,
        codes,
        classes[classes != SPACE],
        lengths,
        codes == _lag_within_text(codes, words, -1),
    )


def _lag_within_text(values: np.ndarray, words: Words, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[words.bounds[:-1][words.counts > 0]] = fill_value
    return shifted


def _compute_batch_signals(texts: pa.Array) -> pa.StructArray:
    words, _, codes, classes, lengths, is_repeat = _tokenize(texts)
    is_plain = (classes & (SMALL | DIGIT | SYMBOL) == SMALL) & ~is_repeat
    signal_masks = {
        "lettered": classes & LETTER > 0,
        "symbolic": classes & SYMBOL > 0,
        "shouted": (classes & LETTER == CAPITAL) & (lengths > 1),
        "plain": is_plain,
        "brief": is_plain & (lengths <= 3),
        "stops": classes & STOP > 0,
        "stuttered": is_repeat,
    }
    text_token_keys, term_freqs = np.unique(
        words.owners << 32 | codes, return_counts=True
    )
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, text_token_keys >> 32, term_freqs)
    n_distinct = np.bincount(text_token_keys >> 32, minlength=len(texts))
    n_tokens = np.maximum(words.counts, 1)
    return make_struct_array(
        n_tokens=words.counts,
        **{
            name: words.sum_by_text(mask) / n_tokens
            for name, mask in signal_masks.items()
        },
        commonest=max_term_freqs / n_tokens,
        variety=np.log(np.maximum(n_distinct, 1)) / np.log(np.maximum(n_tokens, 2)),
    )


def _hash_features(tokens: _TokenFeatures) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hash buckets for the per-token features (text, shape, shape bigram) and the per-text length feature."""

    def hash_to_bucket(values: np.ndarray, namespace: int) -> np.ndarray:
        # Fibonacci hashing: multiply by 2^32 / golden ratio and keep the top bits.
        return (values.astype(np.uint32) * 4 + namespace) * np.uint32(
            0x9E3779B9
        ) >> 32 - HASH_BITS

    token_hashes = np.fromiter(
        map(xxh32_intdigest, tokens.distinct.cast(pa.large_binary()).to_pylist()),
        np.uint32,
    )
    shapes = (
        tokens.classes.astype(np.uint32) << 5 | tokens.lengths << 1 | tokens.repeats
    )
    shape_bigrams = _lag_within_text(shapes, tokens.words, 0) << 13 | shapes
    token_buckets = [
        hash_to_bucket(token_hashes, 0)[tokens.codes],
        hash_to_bucket(shapes, 1),
        hash_to_bucket(shape_bigrams, 2),
    ]
    return token_buckets, hash_to_bucket(
        np.log2(np.clip(tokens.words.counts, 1, 64)), 3
    )


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit a logistic regression on soft labels using gradient descent with momentum."""
    shard = shard.sort_by("text")
    tokens = _tokenize(shard["text"].combine_chunks())
    targets = shard["target"].to_numpy()
    token_buckets, text_buckets = _hash_features(tokens)
    row_keys = tokens.words.owners << 32
    cell_keys, counts = np.unique(
        np.concatenate([row_keys | buckets for buckets in token_buckets]),
        return_counts=True,
    )
    rows = np.append(cell_keys >> 32, np.arange(len(shard)))
    buckets = np.append(cell_keys & 0xFFFFFFFF, text_buckets)
    values = np.append(
        counts / tokens.words.counts[cell_keys >> 32], np.ones(len(shard))
    )

    active_buckets, columns = np.unique(buckets, return_inverse=True)
    weights = np.zeros(len(active_buckets))
    velocity = np.zeros(len(active_buckets))
    for _ in range(_STEPS):
        errors = sigmoid(np.bincount(rows, weights[columns] * values)) - targets
        gradient = (
            np.bincount(columns, errors[rows] * values) / len(shard)
            + _PENALTY * weights
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    return pa.table({"bucket": active_buckets, "weight": weights})
