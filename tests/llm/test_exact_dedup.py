from collections import Counter
from hashlib import sha256
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq
import pytest

from hearthline.llm import exact_dedup
from hearthline.llm.exact_dedup import DigestIndex, deduplicate
from hearthline.llm.queries import exact_duplicates
from tests.llm.support import (
    HOT_KEY_ROWS,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    read_sample_rows,
    count_rows_by,
    write_corpus,
)


def brute_force_exact_dedup(rows) -> Counter:
    groups = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups.setdefault(ascii_lower(text), []).append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_matches_reference_sql_and_brute_force(spark, tmp_path):
    rows = [
        *read_sample_rows("documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *HOT_KEY_ROWS,
    ]
    rows += [
        (2000, "Été"),
        (2001, "éTé"),
        (2002, "été"),
        (None, "ÉTé"),
        (2**62 + 1, "big"),
        (2**62, "BIG"),
    ]
    folder = write_corpus(spark, tmp_path, rows)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(
            files("hearthline.llm").joinpath("sql/exact_duplicates.sql").read_text()
        ).fetchall()
    assert (
        count_rows_by(exact_duplicates(spark, folder))
        == Counter(expected)
        == brute_force_exact_dedup(rows)
    )


def test_index_persists_across_reopen_and_batch_replay_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "an index")
    next_batch = documents(spark, [(5, "A"), (6, "c"), (7, "C")])
    with DigestIndex(spark, path, buckets=3) as index:
        assert not count_rows_by(deduplicate(documents(spark, []), index, commits=2))
        deduplicate(documents(spark, [(1, "a"), (2, "b")]), index)
    with DigestIndex(spark, path, buckets=5) as index:
        for _ in range(2):
            result = count_rows_by(
                deduplicate(next_batch, index),
                "doc_id",
                "keep_id",
                "group_size",
                "kept",
            )
            assert result == Counter(
                [(5, 1, 1, False), (6, 7, 2, False), (7, 7, 2, True)]
            )
        assert (index.buckets, count_rows_by(index.entries(), "keep_id")) == (
            3,
            Counter([(1,), (2,), (7,)]),
        )
    assert len(list((tmp_path / "an index").glob("*.parquet"))) > 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]


def test_only_new_digests_are_shuffled_and_sorted(spark, tmp_path, capsys):
    with DigestIndex(spark, str(tmp_path), buckets=3) as index:
        new_digests = spark.range(10).selectExpr(
            "id AS doc_id", "unhex(md5(string(id))) AS digest"
        )
        index.add(new_digests.where("doc_id < 6"))
        index.add(new_digests)
        for join in (index.unknown, index.look_up):
            join(new_digests).explain()
            plan = capsys.readouterr().out
            assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
            assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_runs_beyond_merge_limit_are_still_searched(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_MERGED_RUNS", 1)
    new_digests = spark.range(100).selectExpr(
        "id AS doc_id", "unhex(md5(string(id))) AS digest"
    )
    with DigestIndex(spark, str(tmp_path), buckets=2) as index:
        for end in (10, 70, 90):
            index.add(new_digests.where(f"doc_id < {end}"))
        assert count_rows_by(index.unknown(new_digests), "doc_id") == Counter(
            (doc_id,) for doc_id in range(90, 100)
        )
        assert count_rows_by(
            index.look_up(new_digests), "doc_id", "keep_id"
        ) == Counter((doc_id, doc_id if doc_id < 90 else None) for doc_id in range(100))


@pytest.mark.parametrize("buckets", [3, 5])
def test_merging_an_index_writes_one_sorted_file_per_bucket(spark, tmp_path, buckets):
    with DigestIndex(spark, f"{tmp_path}/old", 3) as source, DigestIndex(
        spark, f"{tmp_path}/new", buckets
    ) as target:
        for start in (0, 40):
            source.add(
                spark.range(start, start + 60).selectExpr(
                    "id AS doc_id", "unhex(md5(string(id))) AS digest"
                )
            )
        target.absorb(source)
        digests_per_file = [
            pq.read_table(path)["digest"].to_pylist()
            for path in tmp_path.glob("new/*.parquet")
        ]
        target.absorb(source)
        assert count_rows_by(target.entries()) == count_rows_by(source.entries())
    assert (len(digests_per_file), sum(map(len, digests_per_file))) == (buckets, 100)
    assert all(digests == sorted(digests) for digests in digests_per_file)
