import random
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from hearthline.llm.periodic_runs import find_periodic_runs
from hearthline.llm.queries import periodic_runs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    count_rows_by,
    write_corpus,
)


def brute_force_periodic_runs(text, min_words=24, min_repeats=3):
    """Find periodic runs by comparing the word sequence with itself at every offset.

    Each run is assigned its smallest period. Return the word count, the runs and the collapsed text.
    """
    words = [word.decode() for word in (text or "").encode().split()]
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(words),
        tuple(runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )


def expected_summary(doc_id, text):
    _, runs, collapsed = brute_force_periodic_runs(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(sha256(part.encode()).hexdigest() for part in (runs_csv, collapsed)),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 5 * len(unit))]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(1, 3), (24, 3), (5, 4)])
def test_overlapping_and_nested_runs_match_brute_force(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    fibonacci = ["a", "a b"]
    for _ in range(13):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randint(1, 4))) for _ in range(300)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(200)]
    texts += [*fibonacci, "a a", "a", "a a a", "a\tA\r\na\vA\fa  A", "x\xa0y " * 30]
    runs_df = find_periodic_runs(
        documents(spark, list(enumerate(texts))), min_words, min_repeats
    )
    assert count_rows_by(runs_df) == Counter(
        (doc_id, *brute_force_periodic_runs(text, min_words, min_repeats))
        for doc_id, text in enumerate(texts)
    )


def test_summary_matches_brute_force_with_edge_cases_and_ties(spark, tmp_path):
    rows = [*read_sample_rows("documents", "doc_id", "text"), *EDGE_CASE_ROWS]
    rows += [
        (2000, "x " * 24 + "a b " * 24),
        (2001, "a b " * 24 + "x " * 24),
        (2002, "a b c " * 8),
        (2003, "x " * 23),
    ]
    assert count_rows_by(
        periodic_runs(spark, write_corpus(spark, tmp_path, rows))
    ) == Counter(expected_summary(*row) for row in rows)


def test_searches_multi_megabyte_text_without_truncation(spark):
    unit = " ".join(f"w{i}" for i in range(400_000))
    prefix = random_text(random.Random(1), 50)
    (row,) = find_periodic_runs(
        documents(spark, [(1, f"{prefix} {unit} {unit} {unit} w0 end")])
    ).collect()
    assert (row.runs, row.collapsed) == (
        [(50, 1_200_001, 400_000)],
        f"{prefix} {unit} end",
    )


def test_handles_empty_input_and_rejects_min_repeats_below_three(spark):
    assert not count_rows_by(find_periodic_runs(documents(spark, [])))
    assert count_rows_by(find_periodic_runs(documents(spark, [(1, None)]))) == Counter(
        [(1, 0, (), "")]
    )
    with pytest.raises(ValueError, match="three times"):
        find_periodic_runs(documents(spark, []), min_repeats=2)
