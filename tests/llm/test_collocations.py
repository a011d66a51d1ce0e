import random
import re
from collections import Counter, defaultdict

import pytest

from hearthline.llm import edge_counts
from hearthline.llm.collocations import (
    PhraseGraph,
    get_top_collocations,
    build_phrase_graph,
    count_phrases,
    score_collocations,
)
from hearthline.llm.queries import phrase_collocations
from tests.llm.support import (
    HOT_KEY_ROWS,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    read_sample_rows,
    count_rows_by,
    write_corpus,
)


def count_ngrams(rows, max_words) -> Counter:
    counts = Counter()
    for _, text, lang in ((*row, None)[:3] for row in rows):
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^ \t]+", clause)
            counts.update(
                ("und" if lang is None else lang, *words[i : i + size])
                for i in range(len(words))
                for size in range(min(max_words, len(words) - i) + 1)
            )
    return counts


def brute_force_collocations(
    rows, max_words=3, min_count=10, per_language=2_000
) -> Counter:
    counts = count_ngrams(rows, max_words)
    subsumed = set()
    by_language = defaultdict(list)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    for (lang, *words), count in candidates.items():
        subphrases = [
            (lang, *words[i : i + size])
            for size in range(2, len(words))
            for i in range(len(words) - size + 1)
        ]
        subsumed.update(key for key in subphrases if 100 * count >= 50 * counts[key])
    for (lang, *words), count in candidates.items():
        split_counts = [
            (counts[lang, *words[:i]], counts[lang, *words[i:]])
            for i in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (l * r), i, l, r)
            for i, (l, r) in enumerate(split_counts)
        )
        if (lang, *words) not in subsumed:
            by_language[lang].append(
                (" ".join(words), count, left, right, counts[lang,], score)
            )
    return Counter(
        (lang, rank, *row)
        for lang, phrases in by_language.items()
        for rank, row in enumerate(
            sorted(phrases, key=lambda r: (-r[5], -r[1], r[0].encode()))[:per_language],
            1,
        )
    )


def generate_documents(seed):
    rng = random.Random(seed)
    tokens = [
        *"aaaabbcde",
        "É",
        "é",
        "x\xa0y",
        "🙂",
        "￿",
        ".",
        "\n",
        "\t",
        "well known name",
    ]
    passage = " ".join(f"p{i}" for i in range(23))
    return [
        (
            doc_id,
            " ".join(
                rng.choices([*tokens, f"rare{doc_id}", passage], k=rng.randint(0, 40))
            ),
            rng.choice(["aa", "aa", "", "b b", "und", None]),
        )
        for doc_id in range(150)
    ]


def test_sample_corpus_with_edge_cases_matches_brute_force(spark, tmp_path):
    rows = [
        *read_sample_rows("documents", "doc_id", "text", "lang"),
        *EDGE_CASE_ROWS,
        *HOT_KEY_ROWS,
        *generate_documents(0),
    ]
    assert count_rows_by(
        phrase_collocations(spark, write_corpus(spark, tmp_path, rows))
    ) == brute_force_collocations(rows)


@pytest.mark.parametrize(
    ("max_words", "hub_edges", "max_shard_bytes"),
    [
        (2, 256, 1 << 20),
        (3, 2, 1 << 20),
        (4, 3, 2_500),
    ],
)
def test_splitting_hubs_and_shards_does_not_change_results(
    spark, monkeypatch, max_words, hub_edges, max_shard_bytes
):
    monkeypatch.setattr(edge_counts, "SHARD_BYTES", 1_500)
    monkeypatch.setattr(edge_counts, "HUB_EDGES", hub_edges)
    monkeypatch.setattr(edge_counts, "MAX_SHARD_BYTES", max_shard_bytes)
    rows = generate_documents(max_words)
    graph = build_phrase_graph(
        documents(spark, rows, partitions=5), max_words, min_count=3
    )
    assert count_rows_by(count_phrases(graph)) == Counter(
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in count_ngrams(rows, max_words).items()
        if count >= 3
    )
    top_df = get_top_collocations(score_collocations(graph), 25)
    assert count_rows_by(
        top_df, "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    ) == brute_force_collocations(rows, max_words, 3, 25)


def test_paths_split_at_merges_branches_and_text_boundaries(spark):
    passage = "a b c d e f g h i j k l m n o p q r s t"
    texts = [passage] * 2 + ["c d x", "f g", "z " * 6]
    graph = build_phrase_graph(documents(spark, list(enumerate(texts))), min_count=2)
    assert {("".join(path.words), path.weight) for path in graph.paths.collect()} == {
        ("abcd", 2),
        ("cdefg", 2),
        ("fghijklmnopqrst", 2),
        ("zzz", 4),
    }


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 - 1
    left = 10**15
    right = 3 * 10**15
    paths = spark.createDataFrame(
        [("aa", count, ["x", "y"])], "lang string, weight bigint, words array<string>"
    )
    stubs = spark.createDataFrame(
        [("aa", "x", 1, left - count, 0), ("aa", "y", 1, 0, right)],
        "lang string, phrase string, n_words int, onward bigint, ends bigint",
    )
    assert count_rows_by(
        score_collocations(PhraseGraph(paths, stubs, 2, 10))
    ) == Counter(
        [
            (
                "aa",
                "x y",
                count,
                left,
                right,
                left + right,
                10**6 * count * count // (left * right),
            )
        ]
    )


def test_long_path_is_fully_expanded(spark):
    words_expr = "CAST(sequence(id, 199999) AS array<string>) AS words"
    paths = spark.range(1).selectExpr("'aa' AS lang", "10L AS weight", words_expr)
    stubs = spark.createDataFrame(
        [], "lang string, phrase string, n_words int, onward bigint, ends bigint"
    )
    edges = count_phrases(PhraseGraph(paths, stubs, 2, 10)).where("n_words = 2")
    assert sorted(edges.toArrow()["phrase"].to_pylist()) == sorted(
        f"{i} {i + 1}" for i in range(199_999)
    )


def test_multi_megabyte_text_is_fully_counted(spark):
    graph = build_phrase_graph(
        documents(spark, [(1, "Tick tock " * 900_000)]), edge_words=2
    )
    assert count_rows_by(count_phrases(graph), "phrase", "count") == Counter(
        [
            ("", 1_800_000),
            ("tick", 900_000),
            ("tock", 900_000),
            ("tick tock", 900_000),
            ("tock tick", 899_999),
        ]
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["empty", "blank"])
def test_empty_or_blank_input_returns_no_rows(spark, tmp_path, rows):
    assert not count_rows_by(
        phrase_collocations(spark, write_corpus(spark, tmp_path, rows))
    )
