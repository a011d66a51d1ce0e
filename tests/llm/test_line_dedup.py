import os.path
import random
from collections import Counter

import pytest

from hearthline.llm import corpus
from hearthline.llm.line_dedup import (
    BoilerplateRule,
    remove_repeated_runs,
    deduplicate_lines,
)
from hearthline.llm.queries import line_dedup
from hearthline.llm.suffixes import longest_previous_factors, build_suffix_array
from hearthline.runtime import materialize
from tests.llm.support import (
    HOT_KEY_ROWS,
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    count_rows_by,
    write_corpus,
)


def shared_length(first, second) -> int:
    return len(os.path.commonprefix([first, second]))


def find_boilerplate_lines(rows) -> set[str]:
    texts = [text for _, text in set(rows) if text is not None]
    frequencies = Counter(
        line
        for text in texts
        for line in {line.strip(" \t\r") for line in text.split("\n")}
    )
    thresholds = [
        len(texts) + 1,
        max(50, len(texts) / 100),
        max(20, len(texts) / 1_000),
        max(5, len(texts) / 100_000),
    ]
    return {
        line
        for line, frequency in frequencies.items()
        if frequency
        >= thresholds[min(sum(any(map(str.isalnum, word)) for word in line.split()), 3)]
    }


def brute_force_line_dedup(rows, min_lines, min_chars) -> Counter:
    """Deduplicate lines by comparing the suffix at each line with every earlier suffix starting with that line."""
    seen_suffixes = {}
    results = {}
    boilerplate = find_boilerplate_lines(rows)
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        raw_lines = [] if text is None else text.split("\n")
        lines, removed = [line.strip(" \t\r") for line in raw_lines], set()
        for i, line in enumerate(lines):
            length = max(
                (
                    shared_length(lines[i:], other)
                    for other in seen_suffixes.get(line, [])
                ),
                default=0,
            )
            run = lines[i : i + length]
            if length >= min_lines and (
                sum(map(len, run)) >= min_chars or boilerplate.intersection(run)
            ):
                removed.update(range(i, i + length))
            seen_suffixes.setdefault(line, []).append(lines[i:])
        deduped_text = "\n".join(
            line for i, line in enumerate(raw_lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(raw_lines),
            len(removed),
        )
    return Counter(results[row] for row in rows)


def test_suffix_array_lcp_and_previous_factors_match_brute_force(spark):
    rng = random.Random(1)
    base = rng.choices(range(3), k=30)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [
        base,
        base[:21] + [5] + base[22:],
        base[7:],
        base,
        [1] * 19,
        [0, 2] * 8,
        [1] * 16,
        [4],
    ]
    df = spark.createDataFrame(
        list(enumerate(sequences)), "sequence bigint, symbols array<bigint>"
    )
    suffix_array = materialize(build_suffix_array(materialize(df), head=2))
    rows = suffix_array.orderBy("place").collect()
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert suffixes == sorted(
        symbols[i:] for symbols in sequences for i in range(len(symbols))
    )
    assert [row.place for row in rows] == list(range(len(rows)))
    assert [row.lcp for row in rows] == list(
        map(shared_length, [[], *suffixes], suffixes)
    )

    suffix_by_pos = {
        (row.sequence, row.offset): suffix for row, suffix in zip(rows, suffixes)
    }
    expected_lpf = {
        pos: max(
            (
                shared_length(suffix, other)
                for other_pos, other in suffix_by_pos.items()
                if other_pos < pos
            ),
            default=0,
        )
        for pos, suffix in suffix_by_pos.items()
    }
    assert count_rows_by(longest_previous_factors(suffix_array, block=8)) == Counter(
        (*pos, size) for pos, size in expected_lpf.items() if size
    )


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "broadcast_bytes"), [(1, 7, 0), (3, 0, 1 << 20)]
)
def test_removes_repeated_runs_that_meet_length_thresholds(
    spark, monkeypatch, min_lines, min_chars, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(min_lines)
    lines = ["a", "bb", " bb\r", "cccc", "", "a long line"]
    rows = [
        (
            doc_id,
            "\n".join(rng.choices([*lines, f"only {doc_id}"], k=rng.randint(1, 14))),
        )
        for doc_id in range(60)
    ]
    rows += [
        (100, rows[3][1]),
        (101, "x\n" * 15),
        (None, rows[5][1]),
        rows[7],
        (102, None),
        (103, ""),
    ]
    result = remove_repeated_runs(documents(spark, rows), min_lines, min_chars)
    assert count_rows_by(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == brute_force_line_dedup(rows, min_lines, min_chars)


def test_removes_short_boilerplate_and_keeps_incidental_repeats(spark):
    # Synthetic test lines.
    banner = "Sign up for our weekly letter."
    footer = "Zurück zur Übersicht"
    rare = "So it was."
    shared_lines = (
        [f"Yes.\n{banner}"]
        + [banner] * 29
        + [footer] * 5
        + [rare] * 4
        + ["Yes.", "", "* * *"] * 30
    )
    rows = [
        (doc_id, f"above {doc_id}\n{line}\nbelow {doc_id}")
        for doc_id, line in enumerate(shared_lines)
    ]
    rows += [rows[shared_lines.index(rare)]] * 5
    duplicate_ids = {*range(1, 30), *range(31, 35)}
    assert count_rows_by(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(
        (doc_id, f"above {doc_id}\nbelow {doc_id}" if doc_id in duplicate_ids else text)
        for doc_id, text in rows
    )


def test_removes_boilerplate_in_any_script_using_relative_document_frequency(spark):
    # Synthetic test lines.
    line_counts = {
        "Privacy Policy": 25,
        "版权所有未经许可不得转载": 6,
        "สงวนลิขสิทธิ์": 6,
        "Advertisement": 60,
        "}": 60,
        "好的。": 40,
    }
    lines = list(Counter(line_counts).elements())
    docs = documents(
        spark,
        [
            (doc_id, f"above {doc_id}\n{line}\nbelow {doc_id}")
            for doc_id, line in enumerate(lines)
        ],
    )

    def count_removed_lines(**options) -> Counter:
        return Counter(
            lines[row.doc_id]
            for row in remove_repeated_runs(docs, **options).collect()
            if row.n_removed
        )

    assert count_removed_lines() == {
        line: count - 1 for line, count in list(line_counts.items())[:4]
    }
    assert count_removed_lines(
        boilerplate=[BoilerplateRule(words=2, docs=2, share=0.1)]
    ) == {"Privacy Policy": 24}


def test_sample_corpus_with_edge_cases_matches_brute_force(spark, tmp_path):
    rows = [
        *read_sample_rows("documents", "doc_id", "text"),
        *((doc_id and doc_id * 10, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    rows += HOT_KEY_ROWS
    result = count_rows_by(
        line_dedup(spark, write_corpus(spark, tmp_path, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    )
    assert result == brute_force_line_dedup(rows, 1, 50)
    assert 0 < sum(row[3] for row in result) < sum(row[2] for row in result) / 2


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    result = deduplicate_lines(docs)
    assert (result.columns, result.count()) == (docs.columns, 0)
