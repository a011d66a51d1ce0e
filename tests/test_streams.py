"""Tests that streaming results are unaffected by batching, out-of-order or duplicate input, and restarts."""

import random
import shutil
from datetime import date, datetime

import pytest

from hearthline.feeds import charge, hot_metal
from hearthline.sinks.warehouse import GRAIN_SETTING, Warehouse
from hearthline.streaming import changes, checks
from tests.models import watching
from tests.support import (
    Tables,
    add_rows,
    assert_same_rows,
    read_library_sql,
    payload,
    collect_sorted_tuples,
    write_tables,
)


def make_cast_sheet(cast_no):
    return {
        "Apr 26": [[], [], [], ["DATE", "CAST NO"], [], [date(2026, 4, 1), cast_no]]
    }


def query_freshness_board(tables):
    return tables.query(read_library_sql("streaming", "freshness_board"))


def split_table_in_three(tables, table_name, dest_dir):
    """Copy all tables except ``table_name`` to ``dest_dir`` and return that table's rows in three random batches."""
    shutil.copytree(
        tables.folder, dest_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    rows = [vars(row) for row in getattr(tables, table_name)]
    random.Random(0).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    "stream, table, model, time",
    [
        (
            checks.furnace_state_stream,
            "check_runs",
            watching.furnace_state_stream,
            "checked_at",
        ),
    ],
)
def test_stream_restores_site_state_after_multi_day_gap(
    spark, messy, tmp_path, stream, table, model, time
):
    session = spark.newSession()
    session.conf.set(GRAIN_SETTING, "day")
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    cutoff = datetime(2026, 4, 3)
    rows = [
        row for batch in split_table_in_three(messy, table, data_dir) for row in batch
    ]
    rows = [
        row
        for row in rows
        if row["site_id"] != 1 or not datetime(2026, 3, 29) <= row[time] < cutoff
    ]
    for is_before_cutoff in (True, False):
        add_rows(
            data_dir,
            table,
            [row for row in rows if (row[time] < cutoff) == is_before_cutoff],
        )
        result_df = stream(session, str(data_dir), output_dir)
    assert_same_rows(result_df, model(Tables(data_dir)))


def test_cast_batch_does_not_rewrite_unrelated_change_log_partitions(spark, tmp_path):
    def make_staged_cast(cast_no, month):
        return dict(
            stage_id=month,
            batch_no=month,
            site_id=1,
            table_name=hot_metal.CAST_TABLE.name,
            row_key=cast_no,
            local_ts=datetime(2026, month, 9),
            is_delete=False,
            payload=payload(**{f"field_{month}": 1}),
        )

    data_dir = write_tables(
        tmp_path / "data",
        staged_rows=[make_staged_cast("K1", 1), make_staged_cast("K2", 2)],
    )
    output_dir = str(tmp_path / "out")
    change_log = Warehouse(spark, output_dir).table(changes.CHANGE_LOG)
    changes.merge_changes_stream(spark, data_dir, output_dir)
    files_before = set(change_log.read().inputFiles())
    add_rows(tmp_path / "data", "staged_rows", [make_staged_cast("K2", 3)])
    merged_df = changes.merge_changes_stream(spark, data_dir, output_dir)
    assert collect_sorted_tuples(
        merged_df.selectExpr("row_key", "month(date_time)", "field_name")
    ) == [
        ("K1", 1, "field_1"),
        ("K2", 3, "field_2"),
        ("K2", 3, "field_3"),
    ]
    assert [
        "2026-01" in path for path in files_before & set(change_log.read().inputFiles())
    ] == [True]
