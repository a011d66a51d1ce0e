"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A word in any
language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word gets the mean
score of its longest known n-grams. The predicted language is the one with the best mean score over the text's words.

The model is a set of tables of any size. Only the *vocabulary cache*, the most frequent words up to a byte limit, is
sent to the workers; all other words are scored with joins. Each score is stored as a fixed-point *gain* relative to
a language that lacks the feature, so that sums are sparse and independent of summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    try_divide,
    when,
    xxhash64,
)

from hearthline.llm.corpus import (
    UNDETERMINED_LANG,
    broadcast_if_small,
    document_key,
    drop_documents,
    sanitize_text,
)
from hearthline.llm.words import (
    first_occurrence_indices,
    hash_words,
    split_letter_words,
    number_pairs,
    ranges,
    strings_from_offsets,
    text_bytes,
)
from hearthline.llm.workers import map_batches, map_column, shared, make_struct_array
from hearthline.operators.merge import union_all
from hearthline.runtime import materialize, materialize_result, run_concurrently

VOCAB_CACHE_BYTES = 24 << 20
# A text is rejected if its mean word gain is below this fraction of its best language's training mean ...
MIN_FIT = 0.5
# ... and more than this many standard errors below that mean, which allows for the variance of short texts.
_STANDARD_ERRORS = 4
# The ``size`` value for whole-word features; for an n-gram, ``size`` is its length in characters.
_WHOLE_WORD_SIZE = 0
# Smoothing: a feature unseen in a language is treated as this many times rarer than the rarest retained feature.
_UNSEEN_PENALTY = 10
_GAIN_SCALE = 1 << 24
# Cache overhead per word, excluding its characters, and again per language that contains the word.
_ENTRY_BYTES = 20
_COUNTS_SCHEMA = "lang string, size int, feature string, count bigint"
_SCAN_SCHEMA = """struct<n_words: bigint, gains: array<struct<lang: string, gain: bigint>>,
    rare: array<struct<feature: string, times: bigint>>>"""


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model, stored as three materialized tables.

    ``words`` and ``grams`` hold each ``feature`` with its ``count`` and per-language ``gains``. ``languages`` holds
    the mean and standard deviation of the leave-one-out word gain for each ``lang``.
    """

    words: DataFrame
    grams: DataFrame
    languages: DataFrame
    longest_gram: int


def train_language_model(
    docs: DataFrame, max_ngram_size: int = 4, table_size: int | None = None
) -> LanguageModel:
    """Train a model from the word and n-gram counts of rows with a non-null ``lang``. Reads only ``lang`` and ``text``.

    By default all features are retained, for any number of languages. If ``table_size`` is set, each language retains
    only its most frequent features, up to an equal share of ``table_size`` per feature size. Features with the same
    count are retained or pruned together, and pruned words are scored by their n-grams. If no labelled text contains
    a letter, the model has no languages.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[dict]:
        for size in range(1, max_ngram_size + 1):
            ngrams, word_indices = _extract_features(batch["feature"], size)
            yield _sum_feature_counts(
                ngrams,
                size,
                batch["lang"],
                word_indices,
                batch["count"].to_numpy()[word_indices],
            )

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return materialize(
            counts_df.groupBy("lang", "size", "feature").agg(
                F.sum("count").alias("count")
            )
        )

    def build_feature_table(counts_df: DataFrame) -> DataFrame:
        gain_entry = expr(
            f"struct(lang, bigint((ln(count / total) - floor) * {_GAIN_SCALE}) AS gain)"
        )
        retained_df = (
            counts_df.join(smoothing_df, ["lang", "size"])
            .where("count >= least")
            .repartition("feature")
        )
        return materialize(
            retained_df.groupBy("size", "feature").agg(
                F.sum("count").alias("count"), collect_list(gain_entry).alias("gains")
            )
        )

    def compute_calibration_stats() -> DataFrame:
        leave_one_out_gain = expr(
            "if(count > least, ln((count - 1) / total) - floor, 0)"
        )
        moments_df = (
            word_counts_df.join(smoothing_df, ["lang", "size"])
            .withColumn("gain", leave_one_out_gain)
            .groupBy("lang")
            .agg(
                expr("sum(gain * count / total) AS mean"),
                expr("sum(gain * gain * count / total) AS square"),
            )
        )
        return materialize(
            moments_df.selectExpr(
                "lang", "mean", "sqrt(greatest(square - mean * mean, 0)) AS deviation"
            )
        )

    labelled_df = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    word_counts_df = aggregate_counts(
        map_batches(labelled_df, _count_words, _COUNTS_SCHEMA)
    )
    ngram_counts_df = aggregate_counts(
        map_batches(word_counts_df, count_ngrams, _COUNTS_SCHEMA)
    )
    max_features = (
        None
        if table_size is None
        else table_size // max(word_counts_df.select("lang").distinct().count(), 1)
    )
    smoothing_df = broadcast_if_small(
        materialize(
            _compute_smoothing_stats(
                word_counts_df.unionByName(ngram_counts_df), max_features
            )
        )
    )
    tables = run_concurrently(
        docs.sparkSession,
        {
            "words": lambda: build_feature_table(word_counts_df),
            "grams": lambda: build_feature_table(ngram_counts_df),
            "languages": compute_calibration_stats,
        },
    )
    return LanguageModel(**tables, longest_gram=max_ngram_size)


def identify_languages(
    docs: DataFrame, model: LanguageModel, cache_bytes: int = VOCAB_CACHE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its full text.

    The score is the predicted language's normalized likelihood for an average word. Ties resolve to the first language
    in sort order. Null texts, texts without letters, and all texts under a model with no languages get ``und`` with
    score 0. Long texts are not truncated, and ``cache_bytes`` does not affect the results. Rows with null or duplicate
    ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    n_languages, default_lang = model.languages.agg(count("*"), F.min("lang")).first()
    softmax_denominator = expr(
        f"""coalesce(aggregate(
        ranking, ({n_languages} - size(ranking)) * exp(best.loss / units),
        (odds, other) -> odds + exp((best.loss - other.loss) / units)), {n_languages})"""
    )
    is_classifiable = (col("n_words") > 0) & (n_languages > 0)
    return materialize_result(
        docs.sparkSession,
        lambda: _rank_languages(docs, model, cache_bytes).select(
            "doc_id",
            when(is_classifiable, coalesce("best.lang", lit(default_lang)))
            .otherwise(UNDETERMINED_LANG)
            .alias("lang_pred"),
            when(is_classifiable, try_divide(lit(1), softmax_denominator))
            .otherwise(0.0)
            .alias("score"),
        ),
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_fit: float = MIN_FIT
) -> DataFrame:
    """Drop rows whose text is clearly in none of the model's languages, and return the rest unchanged.

    A text is dropped if none of its letters is known to any language, or if its mean word gain in its best language
    is both significantly below that language's training mean and less than ``min_fit`` times that mean. Scores in
    other languages are ignored, so closely related languages and ties never cause a drop. Duplicate rows are kept or
    dropped together. A model with no languages drops only texts without letters.
    """
    if model.languages.isEmpty():
        return docs.where(sanitize_text().rlike(r"\p{L}"))

    def find_unidentified_keys() -> DataFrame:
        ranked_df = _rank_languages(docs, model, VOCAB_CACHE_BYTES).withColumn(
            "lang", col("best.lang")
        )
        threshold_sql = f"least({min_fit} * mean, mean - {_STANDARD_ERRORS} * deviation / sqrt(greatest(n_words, 1)))"
        calibrated_df = ranked_df.join(
            broadcast_if_small(model.languages), "lang", "left"
        )
        return (
            calibrated_df.where(
                f"lang IS NULL OR best.word_gain / units < {threshold_sql}"
            )
            .select("doc_key")
            .distinct()
        )

    return drop_documents(
        docs, materialize_result(docs.sparkSession, find_unidentified_keys)
    )


def _rank_languages(
    docs: DataFrame, model: LanguageModel, cache_bytes: int
) -> DataFrame:
    """Return each row's ``ranking`` of the languages with any gain, and its ``best`` entry.

    ``units`` is the divisor that converts a fixed-point sum of gains to a per-word mean.
    """
    spark = docs.sparkSession
    with shared(
        spark, _VocabCache(_collect_top_words(model.words, cache_bytes))
    ) as vocab_cache:
        scan_col = map_column(
            spark,
            sanitize_text(),
            lambda texts: vocab_cache.value.scan(texts),
            _SCAN_SCHEMA,
        )
        scanned_df = docs.select(
            "doc_id", document_key(docs).alias("doc_key"), scan_col.alias("scan")
        )
        numbered_df = scanned_df.withColumn("row_no", monotonically_increasing_id())
        texts_df = materialize(
            numbered_df.select("row_no", "doc_id", "doc_key", "scan.*")
        )
    # Materialize the join output directly so AQE can split skewed keys, such as a word found in a third of the texts.
    lookup_df = texts_df.select("row_no", inline("rare")).join(
        model.words.hint("merge"), "feature", "left"
    )
    uncached_df = materialize(
        lookup_df.selectExpr(
            "row_no",
            "times",
            "gains",
            "if(gains IS NULL, struct(monotonically_increasing_id() AS use_no, feature AS word), NULL) AS unseen",
        )
    )
    word_gains_df = texts_df.selectExpr("row_no", "1L AS times", "gains").unionByName(
        uncached_df.drop("unseen")
    )
    gain_dfs = [
        word_gains_df.select("row_no", "times", inline("gains")).withColumn(
            "word_gain", col("gain")
        ),
        *_back_off_to_ngrams(
            uncached_df.where("unseen IS NOT NULL").select(
                "row_no", "times", "unseen.*"
            ),
            model,
        ),
    ]
    scores_df = (
        union_all(gain_dfs)
        .groupBy("row_no", "lang")
        .agg(
            expr("-sum(times * gain) AS loss"),
            expr("coalesce(sum(times * word_gain), 0) AS word_gain"),
        )
    )
    rankings_df = scores_df.groupBy("row_no").agg(
        expr("sort_array(collect_list(struct(loss, lang, word_gain))) AS ranking")
    )
    return texts_df.join(rankings_df, "row_no", "left").withColumns(
        {
            "best": get("ranking", 0),
            "units": greatest("n_words", lit(1)) * _GAIN_SCALE,
        }
    )


def _back_off_to_ngrams(oov_df: DataFrame, model: LanguageModel) -> Iterator[DataFrame]:
    """For each n-gram size, longest first, yield the mean known n-gram gains of OOV words with no longer match."""
    key_cols = ["use_no", "row_no", "times"]
    for size in range(model.longest_gram, 0, -1):
        if oov_df.isEmpty():
            return
        padded_word = expr("concat(' ', word, ' ')" if size > 1 else "word")
        ngram = explode(regexp_extract_all(padded_word, lit(f"(?=(.{{{size}}})).")))
        matched_df = (
            oov_df.repartition("use_no")
            .select(*key_cols, ngram.alias("feature"))
            .join(broadcast_if_small(model.grams.where(col("size") == size)), "feature")
        )
        sums_df = (
            matched_df.select(*key_cols, posexplode("gains").alias("place", "entry"))
            .groupBy(*key_cols, "entry.lang")
            .agg(
                F.sum("entry.gain").alias("gain"), expr("count_if(place = 0) AS grams")
            )
        )
        means_df = materialize(
            sums_df.selectExpr(
                *key_cols,
                "lang",
                "gain div (sum(grams) OVER (PARTITION BY use_no)) AS gain",
            )
        )
        yield means_df
        oov_df = materialize(
            oov_df.join(means_df.select("use_no").distinct(), "use_no", "left_anti")
        )


def _collect_top_words(words: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words that fit in ``max_bytes``. Ties are included or excluded together."""
    total_bytes = F.sum(
        expr(f"octet_length(feature) + {_ENTRY_BYTES} * (1 + size(gains))")
    ).alias("bytes")
    histogram = (
        words.groupBy("count")
        .agg(total_bytes)
        .orderBy(desc("count"))
        .limit(max_bytes // (2 * _ENTRY_BYTES))
        .toArrow()
    )
    included_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["bytes"].to_numpy()) <= max_bytes
    ]
    is_frequent = (
        col("count") >= int(included_counts[-1]) if len(included_counts) else lit(False)
    )
    return (
        words.where(is_frequent)
        .select(xxhash64("feature").alias("hash"), "feature", "gains")
        .toArrow()
    )


class _VocabCache:
    """Words and their gains, sorted by hash so that a lookup is a binary search rather than a scan of the model."""

    def __init__(self, words: pa.Table):
        words = words.sort_by("hash")
        gains = words["gains"].combine_chunks()
        languages = gains.flatten().field("lang").dictionary_encode()
        self._hashes = words["hash"].to_numpy()
        self._words = words["feature"].combine_chunks()
        self._bounds = np.append(0, np.cumsum(gains.value_lengths().to_numpy()))
        self._languages = languages.dictionary
        self._language_no = languages.indices.to_numpy()
        self._gains = gains.flatten().field("gain").to_numpy()

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, its summed gains from cached words, and the count of each uncached word."""
        words = split_letter_words(texts)
        distinct_words, word_ids = words.distinct()
        distinct_words = pc.utf8_lower(distinct_words)
        hit_ids, positions = self._find(distinct_words)
        entry_counts = self._bounds[positions + 1] - self._bounds[positions]
        entry_indices = ranges(self._bounds[positions], entry_counts)
        entry_word_ids = np.repeat(hit_ids, entry_counts)
        lang_ids = self._language_no[entry_indices]
        gain_sums = [np.empty((3, 0), np.int64)]
        for lang_id in np.unique(lang_ids):
            gains = np.zeros(len(distinct_words))
            lang_mask = lang_ids == lang_id
            gains[entry_word_ids[lang_mask]] = self._gains[entry_indices[lang_mask]]
            totals = words.sum_by_text(gains[word_ids]).astype(np.int64)
            rows = np.flatnonzero(totals)
            gain_sums.append(
                np.stack([rows, np.full(len(rows), lang_id), totals[rows]])
            )
        gain_sums = np.hstack(gain_sums)
        rows, lang_ids, totals = gain_sums[
            :, np.argsort(gain_sums[0], kind="stable")
        ].copy()

        is_uncached = np.isin(word_ids, hit_ids, invert=True)
        text_indices = words.owners[is_uncached]
        word_ids = word_ids[is_uncached]
        pair_ids = number_pairs(text_indices, word_ids)
        first_indices = first_occurrence_indices(pair_ids)
        text_range = np.arange(len(texts) + 1)
        return make_struct_array(
            n_words=words.counts,
            gains=pa.LargeListArray.from_arrays(
                np.searchsorted(rows, text_range),
                make_struct_array(lang=self._languages.take(lang_ids), gain=totals),
            ),
            rare=pa.LargeListArray.from_arrays(
                np.searchsorted(text_indices[first_indices], text_range),
                make_struct_array(
                    feature=distinct_words.take(word_ids[first_indices]),
                    times=np.bincount(pair_ids),
                ),
            ),
        )

    def _find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``words`` that are cached, and their positions in the cache."""
        positions = np.searchsorted(self._hashes, hash_words(words))
        hits = np.flatnonzero(positions < len(self._hashes))
        hits = hits[
            pc.equal(self._words.take(positions[hits]), words.take(hits)).to_numpy(
                zero_copy_only=False
            )
        ]
        return hits, positions[hits]


def _compute_smoothing_stats(
    counts_df: DataFrame, max_features: int | None
) -> DataFrame:
    """Compute the pruning and smoothing statistics for each language and feature size.

    ``total`` is the total count, ``least`` the minimum retained count, and ``floor`` the log frequency of an unseen
    feature. The ``max_features`` cutoff comes from a histogram of the counts, so no task sorts a language's vocabulary.
    """
    count_desc_window = Window.partitionBy("lang", "size").orderBy(desc("count"))
    is_within_limit = (
        lit(True)
        if max_features is None
        else F.sum("features").over(count_desc_window) <= max_features
    )
    min_log_freq = F.min(expr("ln(least / total)")).over(Window.partitionBy("size"))
    return (
        counts_df.groupBy("lang", "size", "count")
        .agg(count("*").alias("features"))
        .withColumn("fits", is_within_limit)
        .groupBy("lang", "size")
        .agg(
            expr("min(count) FILTER (WHERE fits) AS least"),
            expr("sum(count * features) AS total"),
        )
        .withColumn("floor", min_log_freq - log(_UNSEEN_PENALTY))
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[dict]:
    words = split_letter_words(pc.utf8_lower(batch["text"]))
    yield _sum_feature_counts(
        words.values,
        _WHOLE_WORD_SIZE,
        batch["lang"],
        words.owners,
        np.ones(len(words.values), np.int64),
    )


def _sum_feature_counts(
    features: pa.Array,
    size: int,
    languages: pa.Array,
    row_indices: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Sum ``counts`` by feature and by the language of each feature's source row."""
    encoded_langs = languages.dictionary_encode()
    table = pa.table(
        {
            "lang": encoded_langs.indices.take(row_indices),
            "feature": features,
            "count": counts,
        }
    )
    sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return {
        "lang": encoded_langs.dictionary.take(sums["lang"].combine_chunks()),
        "size": np.full(len(sums), size),
        "feature": sums["feature"].combine_chunks(),
        "count": sums["count_sum"].combine_chunks(),
    }


def _extract_features(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the whole words or all their n-grams, with the index of each feature's source word.

    For sizes above one, words are padded with a space on both sides to mark their boundaries.
    """
    if size == _WHOLE_WORD_SIZE or not len(words):
        return words, np.arange(len(words))
    padding = pa.scalar(" " if size > 1 else "", words.type)
    separator = pa.scalar("", words.type)
    padded_words = pc.binary_join_element_wise(padding, words, padding, separator)
    data, _ = text_bytes(padded_words)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_to_word = np.repeat(
        np.arange(len(words)), pc.utf8_length(padded_words).to_numpy()
    )
    ngrams, word_indices = [], []
    # N-grams that start ``size`` characters apart are contiguous, so each phase is a zero-copy view of the buffer.
    for phase in range(min(size, len(char_offsets))):
        ngram_starts = np.arange(phase, len(char_to_word) - size + 1, size)
        is_within_word = (
            char_to_word[ngram_starts] == char_to_word[ngram_starts + size - 1]
        )
        ngrams.append(
            strings_from_offsets(data, char_offsets[phase::size]).filter(is_within_word)
        )
        word_indices.append(char_to_word[ngram_starts[is_within_word]])
    return pa.concat_arrays(ngrams), np.concatenate(word_indices)
