"""Detect and collapse periodic runs (repeated word sequences) using a dictionary of basic factors.

Following Karp, Miller and Rosenberg (1972), each factor (n-gram) of 1, 2, 4, ... words gets an id derived from the
ids of its two halves. When a factor recurs within twice its length, its occurrences form an arithmetic progression
whose step is a candidate period. A run with at least three repeats always becomes a candidate at the first factor
length that reaches its period, and by the Fine-Wilf theorem the only step it can have is its smallest period.

A factor that occurs once in its text cannot be part of a longer repeat, so ordinary prose terminates after a few
iterations. Only one factor length is held in memory at a time, and no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from hearthline.llm.corpus import sanitize_text
from hearthline.llm.words import (
    Words,
    join_words,
    number_pairs,
    ranges,
    split_on_whitespace,
)
from hearthline.llm.workers import map_column, make_struct_array

MIN_WORDS = 24
MIN_REPEATS = 3
_RUNS_RESULT_TYPE = """struct<
    n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"""


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of words whose
    smallest ``period`` cannot be extended in either direction. It is reported if its ``length`` is at least
    ``min_words`` and at least ``min_repeats`` periods. Runs are sorted by ``start`` and then period, and may overlap
    or nest. The collapsed text drops every word after the first period of any run and joins the rest with single
    spaces.

    Null and blank texts have no words and collapse to an empty string. Long texts are not truncated; memory use is
    linear in their length. Rows with null or duplicate ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    if min_repeats < 3:
        raise ValueError(
            "only runs that repeat at least three times are certain to be found"
        )

    def collapse_runs(texts: pa.Array) -> pa.StructArray:
        words = split_on_whitespace(texts)
        starts, lengths, periods = _runs(words, min_words, min_repeats)
        size = len(words.values) + 1
        deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
            starts + lengths, minlength=size
        )
        keep_mask = np.cumsum(deltas)[:-1] == 0
        run_bounds = np.searchsorted(starts, words.bounds)
        local_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_bounds))
        return make_struct_array(
            n_words=words.counts,
            runs=pa.LargeListArray.from_arrays(
                run_bounds,
                make_struct_array(start=local_starts, length=lengths, period=periods),
            ),
            collapsed=join_words(
                words.values.filter(keep_mask),
                np.append(0, np.cumsum(keep_mask))[words.bounds],
            ),
        )

    result_col = map_column(
        docs.sparkSession, sanitize_text(), collapse_runs, _RUNS_RESULT_TYPE
    )
    return docs.select("doc_id", result_col.alias("findings")).select(
        "doc_id", "findings.*"
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there is none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_ratio)


def _runs(words: Words, min_words: int, min_repeats: int) -> np.ndarray:
    """Return the batch-relative starts, lengths and periods of all runs, sorted by start and then period."""
    _, codes = words.distinct()
    text_ends = np.repeat(words.bounds[1:], words.counts)
    run_chunks = [np.empty((3, 0), np.int64)]
    for length, positions, steps in _iter_basic_factors(codes, text_ends):
        starts, ends, periods = _find_maximal_progressions(length, positions, steps)
        # Each word in a run's first period yields a candidate. Deduplicate by keeping the first, which is the only
        # one that cannot be extended to the left.
        prev_pos = starts - 1
        is_duplicate = (
            (prev_pos >= 0)
            & (text_ends[prev_pos] > starts)
            & (codes[prev_pos] == codes[prev_pos + periods])
        )
        starts, ends, periods = (
            values[~is_duplicate] for values in (starts, ends, periods)
        )
        lengths = _extend_run_ends(codes, ends, periods, text_ends[starts]) - starts
        run_chunks.append(
            np.stack([starts, lengths, periods])[
                :, lengths >= np.maximum(min_words, min_repeats * periods)
            ]
        )
    runs = np.hstack(run_chunks)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_basic_factors(
    codes: np.ndarray, text_ends: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, positions, steps)`` for each power-of-two factor length, with positions sorted by factor id.

    A step is the distance to the next occurrence of the same factor in the same text, or 0 if there is none.
    """
    length = 1
    positions = np.arange(len(codes))
    factor_ids = codes
    while len(positions):
        packed_keys = np.sort(factor_ids.astype(np.int64) << 32 | positions)
        factor_ids = packed_keys >> 32
        positions = packed_keys & 0xFFFFFFFF
        limits = text_ends[positions]
        has_successor = np.append(
            (factor_ids[1:] == factor_ids[:-1]) & (positions[1:] < limits[:-1]), False
        )
        yield length, positions, has_successor * np.diff(positions, append=0)

        is_repeated = has_successor | np.roll(has_successor, 1)
        id_by_pos = np.full(len(codes), -1, np.int32)
        id_by_pos[positions[is_repeated]] = factor_ids[is_repeated]
        positions = positions[is_repeated & (positions + 2 * length <= limits)]
        positions = positions[id_by_pos[positions + length] >= 0]
        length, factor_ids = 2 * length, number_pairs(
            id_by_pos[positions], id_by_pos[positions + length]
        )


def _find_maximal_progressions(
    length: int, positions: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and step of each maximal progression with ``length / 2 < step <= length``."""
    is_candidate = (steps <= length) & (2 * steps > length)
    is_first, is_last = (
        is_candidate & (steps != np.roll(steps, shift)) for shift in (1, -1)
    )
    return (
        positions[is_first],
        positions[is_last] + steps[is_last] + length,
        steps[is_first],
    )


def _extend_run_ends(
    codes: np.ndarray, ends: np.ndarray, periods: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Extend each run to the right for as long as its period holds.

    The extension is always shorter than one period; otherwise the progression would have continued.
    """
    limits = np.minimum(ends + periods - 1, text_ends)
    positions = ranges(ends, limits - ends)
    run_indices = np.repeat(np.arange(len(ends)), limits - ends)
    is_mismatch = codes[positions] != codes[positions - periods[run_indices]]
    np.minimum.at(limits, run_indices[is_mismatch], positions[is_mismatch])
    return limits
