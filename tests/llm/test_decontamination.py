import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from hearthline.llm.decontamination import drop_contaminated, find_contamination
from hearthline.llm.phrase_index import PositionalIndex
from hearthline.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    count_rows_by,
    with_conflicting_columns,
    tokenize_words,
    write_corpus,
)
from tests.support import written_plans


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def word_ngrams(text, size):
    words = tokenize_words(text)
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    ]


def test_hits_match_brute_force_scan(spark, tmp_path):
    items = [
        *read_sample_rows("benchmark", "item_id", "text"),
        (9, "DELIVERED twice"),
        (100, "a row"),
        (100, "a row"),
    ]
    items += [
        (101, None),
        (102, "?!"),
        (None, "without an id"),
        (103, "the first one id"),
        (104, "ha " * 20),
    ]
    rows = [
        *read_sample_rows("documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        (2000, "ha " * 5_000),
        (2001, "ha " * 12),
    ]
    rows += [(2002, "a row" + " x" * 38), (2003, "a row" + " x" * 39)]
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(text, 13):
            item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    hits.update(range(i, i + size))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        expected[
            doc_id,
            len(words),
            len(hits),
            len(matched_ids),
            digest,
            bool(hits) and 20 * len(hits) >= len(words),
        ] += 1
    folder = write_corpus(
        spark, tmp_path, rows, benchmark=make_benchmark_df(spark, items)
    )
    assert (
        count_rows_by(benchmark_contamination(spark, folder).drop("n_near_hit"))
        == expected
    )
    assert sum(row[-1] for row in expected) > 5


def test_proximity_search_across_two_appends_and_multiple_query_blocks(spark, tmp_path):
    rng, slop = random.Random(2), 2
    rows = [
        (i, " ".join(rng.choices("abcdef", [8, 5, 3, 2, 1, 1], k=rng.randint(0, 40))))
        for i in range(60)
    ]
    queries = [
        (i, " ".join(rng.choices("abcdefg", k=rng.randint(1, 7)))) for i in range(30)
    ]
    PositionalIndex(spark, str(tmp_path)).add(documents(spark, rows[:25]))
    index = PositionalIndex(spark, str(tmp_path))
    index.add(documents(spark, rows[25:]))
    matches = index.search(
        spark.createDataFrame(queries, "query_id int, text string"),
        4,
        slop,
        block_bytes=400,
    )

    expected = set()
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows):
        for query_id, ngram in (
            (query_id, ngram)
            for query_id, text in queries
            for ngram in word_ngrams(text, 4)
        ):
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                for end in range(start + len(ngram), start + len(ngram) + slop + 1):
                    remaining = iter(words[start:end])
                    if all(word in remaining for word in ngram):
                        expected |= {
                            (doc_id, query_id, end - start == len(ngram), i)
                            for i in range(start, end)
                        }
                        break
    covered = [
        (row.doc_id, row.query_id, row.exact, i)
        for row in matches.collect()
        for i in range(row.start, row.end)
    ]
    assert sorted(covered) == sorted(expected)


@pytest.mark.parametrize("row_group_bytes", [2_000, 128 << 20])
def test_shuffles_only_segments_split_across_scan_partitions(
    spark, tmp_path, row_group_bytes
):
    rng = random.Random(4)
    session = spark.newSession()
    for setting in ("parquet.block.size", "spark.sql.files.maxPartitionBytes"):
        session.conf.set(setting, row_group_bytes)
    long_rows, short_rows = (
        [(first_id + i, random_text(rng, size)) for i in range(8)]
        for first_id, size in ((0, 500), (8, 5))
    )
    index = PositionalIndex(session, str(tmp_path))
    for rows in (long_rows, short_rows):
        index.add(documents(session, rows, partitions=2))
    suffix_queries = [
        (doc_id, " ".join(text.split()[-5:])) for doc_id, text in long_rows + short_rows
    ]
    with written_plans() as plans:
        matches = index.search(
            session.createDataFrame(suffix_queries, "query_id int, text string")
        )
    assert count_rows_by(matches, "doc_id", "query_id", "end") == Counter(
        (doc_id, doc_id, len(text.split())) for doc_id, text in long_rows + short_rows
    )
    assert any("FlatMapGroupsInArrow" in plan for plan in plans) == (
        row_group_bytes == 2_000
    )


def test_near_match_with_inserted_words_is_reported_but_not_dropped(spark):
    item = random_text(random.Random(3), 14).split()
    docs = documents(
        spark,
        [
            (1, " ".join(item)),
            (2, " ".join([*item[:7], "um", "er", *item[7:]])),
            (3, None),
        ],
    )
    benchmark = make_benchmark_df(spark, [(7, " ".join(item))])
    result = count_rows_by(
        find_contamination(docs, benchmark), "doc_id", "n_hit", "n_near_hit", "item_ids"
    )
    assert result == Counter([(1, 14, 14, ("7",)), (2, 0, 16, ()), (3, 0, 0, ())])
    assert count_rows_by(drop_contaminated(docs, benchmark)) == count_rows_by(
        docs.where("doc_id > 1")
    )


def test_empty_tables(spark):
    assert not count_rows_by(
        find_contamination(documents(spark, []), make_benchmark_df(spark, [(1, "a b")]))
    )
    result = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert count_rows_by(result, "doc_id", "n_words", "contaminated") == Counter(
        [(1, 2, False), (2, 0, False)]
    )
