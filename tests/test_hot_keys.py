"""Tests that skew-resistant operators, which spread hot keys across tasks, match their naive equivalents."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from hearthline.operators import skew
from hearthline.operators.components import connected_components
from hearthline.operators.ordered import (
    Series,
    asof_join,
    label_streaks,
    with_preceding_max,
    rank_rows,
    with_trailing_sums,
)
from tests.support import assert_same_rows, collect_sorted_tuples

SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "at": pa.timestamp("us", "UTC"),
        "id": pa.int64(),
        "value": pa.int64(),
    }
)


def generate_events(seed, count=400):
    """Generate rows in series order, with one hot key, many ties, empty days, pre-1970 times and multi-day streaks."""
    rng = random.Random(seed)
    keys = rng.choices([1, 2, 3], [30, 5, 1], k=count)
    timestamps = [
        datetime(1969, 12, 20) + timedelta(hours=6 * rng.randrange(120)) for _ in keys
    ]
    rows, value = [], None
    for row_id, (key, ts) in enumerate(sorted(zip(keys, timestamps))):
        value = rng.choice([None, 1, 2]) if rng.random() < 0.15 else value
        rows.append(dict(key=key, at=ts, id=row_id, value=value))
    return rows


def make_shuffled_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(random.Random(0).sample(rows, len(rows)), SCHEMA)
    )


def make_series():
    return Series.in_time(["key"], "at", "id")


@pytest.mark.parametrize("seed", range(3))
def test_streaks_continue_across_days(spark, seed):
    expected = []
    for _, history in groupby(generate_events(seed), lambda row: row["key"]):
        streaks = groupby(enumerate(history, start=1), lambda item: item[1]["value"])
        for streak_no, streak in enumerate(
            (list(items) for _, items in streaks), start=1
        ):
            expected += [
                dict(
                    row,
                    position=position,
                    streak_no=streak_no,
                    streak_row=streak_row,
                    streak_start=streak[0][1]["at"],
                )
                for streak_row, (position, row) in enumerate(streak, start=1)
            ]
    assert_same_rows(
        label_streaks(
            make_shuffled_df(spark, generate_events(seed)), make_series(), "value"
        ),
        expected,
    )


def test_preceding_max_has_unbounded_lookback(spark):
    rows = generate_events(3)
    marked_rows = [row for row in rows if row["value"] == 2]
    expected = [
        dict(
            row,
            mark=max(
                (
                    m["id"]
                    for m in marked_rows
                    if m["key"] == row["key"] and m["id"] < row["id"]
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        with_preceding_max(
            make_shuffled_df(spark, rows),
            make_series(),
            mark=expr("if(value = 2, id, NULL)"),
        ),
        expected,
    )


def test_ties_share_a_rank(spark):
    rows = generate_events(4)
    expected = [
        dict(
            row,
            rank=1 + sum(r["key"] == row["key"] and r["at"] < row["at"] for r in rows),
        )
        for row in rows
    ]
    assert_same_rows(
        rank_rows(make_shuffled_df(spark, rows), Series.in_time(["key"], "at"), "rank"),
        expected,
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_latest_row_with_unbounded_lookback(spark, strict):
    left = generate_events(5)
    right = generate_events(6, count=40)

    def find_expected_match(row):
        earlier = [
            r
            for r in right
            if r["at"] < row["at"] or r["at"] == row["at"] and not strict
        ]
        return max((r["id"] for r in earlier if r["key"] == row["key"]), default=None)

    right_df = make_shuffled_df(spark, right).withColumn("match", col("id"))
    joined_df = asof_join(
        make_shuffled_df(spark, left), right_df, ["key"], "at", "match", "id", strict
    )
    assert_same_rows(
        joined_df, [dict(row, match=find_expected_match(row)) for row in left]
    )


def test_trailing_sums_exclude_window_start_and_include_window_end(spark):
    probes = generate_events(7)
    facts = generate_events(8)
    window_length = timedelta(hours=18)

    def compute_expected_sum(row):
        return sum(
            f["value"] or 0
            for f in facts
            if f["key"] == row["key"]
            and row["at"] - window_length < f["at"] <= row["at"]
        )

    sums_df = with_trailing_sums(
        make_shuffled_df(spark, probes).drop("value"),
        make_shuffled_df(spark, facts),
        ["key"],
        "at",
        18 * 3600,
        ["value"],
    )
    assert_same_rows(
        sums_df, [dict(row, value=compute_expected_sum(row)) for row in probes]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [skew.salted_join, skew.hot_key_join])
def test_salting_does_not_change_join_result(spark, monkeypatch, join, how):
    monkeypatch.setattr(skew, "LARGEST_KEYS", 2)
    left_df = make_shuffled_df(spark, generate_events(9))
    join_keys = ["key", "value"]
    right_df = make_shuffled_df(spark, generate_events(10, count=30)).selectExpr(
        *join_keys, "id AS other_id"
    )
    assert_same_rows(
        join(left_df, right_df, join_keys, "id", how),
        left_df.join(right_df, join_keys, how),
    )


def test_connected_components_merges_long_shuffled_chain(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (102, 101), (200, 200)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 60)),
        (101, 100),
        (102, 100),
    ]
