"""Tests for keyed tables, the outbox, scratch storage and failure handling."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from hearthline.runtime import (
    PartialFailureError,
    collect_config_rows,
    is_small,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from hearthline.sinks.outbox import deliver_changes
from hearthline.sinks.points import measured, get_points_table, write_points
from hearthline.sinks.tables import GRAINS, KeyedTable, TableSpec
from hearthline.sinks.warehouse import Warehouse
from tests.support import failing_writes, read_latest_output, collect_sorted_tuples

MARCH = date(2026, 3, 31)
APRIL = date(2026, 4, 1)
MAY = date(2026, 5, 1)
READINGS = TableSpec("readings", ["key"], "day")


@pytest.fixture
def rows(spark):
    def create_df(columns, *values):
        return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*values)))))

    return create_df


@pytest.fixture(params=GRAINS)
def table(request, spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "a table"), READINGS, request.param)
    table.upsert(rows("key day a b", (1, MARCH, 1, 2), (2, APRIL, 3, 4)))
    return table


def test_upsert_updates_only_supplied_columns_including_nulls(table, rows):
    table.upsert(rows("key day a unknown", (1, MARCH, None, 9), (3, None, 5, 9)))
    assert collect_sorted_tuples(table.read()) == [
        (1, MARCH, None, 2),
        (2, APRIL, 3, 4),
        (3, None, 5, None),
    ]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    files_before = set(table.read().inputFiles())
    table.upsert(rows("key day a", (2, APRIL, 7)))
    assert set(table.read().inputFiles()) & files_before == {
        path for path in files_before if "2026-03" in path
    }


def test_upsert_moves_row_between_partitions_without_duplicating(table, rows):
    table.upsert(rows("key day", (1, MAY)))
    assert collect_sorted_tuples(table.read()) == [(1, MAY, 1, 2), (2, APRIL, 3, 4)]


def test_deletes_are_applied_before_upsert(table, rows):
    table.upsert(
        rows("key day a", (2, APRIL, 7)),
        deletes=rows("key day", (1, MARCH), (2, APRIL)),
    )
    assert collect_sorted_tuples(table.read()) == [(2, APRIL, 7, None)]


def test_upsert_ignores_stale_versions(table, rows):
    table.upsert(
        rows("key day a b", (1, MAY, 0, 9), (2, APRIL, 3, 9), (3, MAY, 0, 9)),
        version=["a"],
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, MARCH, 1, 2),
        (2, APRIL, 3, 9),
        (3, MAY, 0, 9),
    ]


def test_upsert_ignores_stale_tombstones(table, rows):
    table.upsert(
        rows("key day a", (3, MAY, 0)),
        ["a"],
        deletes=rows("key day a", (1, MARCH, 1), (2, APRIL, 2)),
    )
    assert collect_sorted_tuples(table.read(), "key") == [(2,), (3,)]


def test_upsert_sets_updated_at_when_column_exists(table, rows):
    old_timestamp = datetime(2000, 1, 1)
    table.replace(
        rows("key day updated_at", (1, MARCH, old_timestamp), (2, MARCH, old_timestamp))
    )
    table.upsert(rows("key day", (2, MARCH)))
    assert collect_sorted_tuples(
        table.read().where("year(updated_at) > 2000"), "key"
    ) == [(2,)]


def test_upsert_raises_on_missing_key_column(table, rows):
    with pytest.raises(ValueError, match="missing key"):
        table.upsert(rows("day a", (MARCH, 1)))


def test_failed_upsert_leaves_table_unchanged(table, rows):
    rows_before = collect_sorted_tuples(table.read())
    with failing_writes("a table"), pytest.raises(OSError):
        table.upsert(rows("key day a", (1, MARCH, 7)))
    assert collect_sorted_tuples(table.read()) == rows_before


def test_failed_target_does_not_block_or_roll_back_other_target(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    updates_df = rows("key day", (1, MARCH))
    with failing_writes("/edge/"), pytest.raises(PartialFailureError) as exc_info:
        warehouse.write_targets(
            lambda target: warehouse.target_table(target, READINGS).upsert(updates_df)
        )
    assert list(exc_info.value.failures) == ["edge"]
    assert [
        warehouse.target_table(target, READINGS).exists()
        for target in ("edge", "cloud")
    ] == [False, True]


def test_outbox_retries_pending_changes_and_skips_delivered_changes(
    spark, tmp_path, rows
):
    state_table = KeyedTable(spark, str(tmp_path), READINGS)
    sent_batches = []

    def deliver(*values, error=None):
        def send(pending_df):
            sent_batches.append(collect_sorted_tuples(pending_df, "key", "fingerprint"))
            if error:
                raise error

        deliver_changes(state_table, rows("key day fingerprint", *values), send)

    deliver((1, MARCH, "a"), (2, APRIL, "b"))
    with pytest.raises(OSError):
        deliver((1, MARCH, "a"), (2, APRIL, "c"), error=OSError())
    deliver((3, MAY, "d"))
    deliver((1, MARCH, "a"), (2, APRIL, "c"))
    assert sent_batches == [[(1, "a"), (2, "b")], [(2, "c")], [(2, "c"), (3, "d")], []]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (scratch_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        scratch_file = Path(scratch_file.removeprefix("file://"))
        assert scratch_file.exists() and scratch_file.is_relative_to(
            get_shared_dir(spark)
        )
    assert not scratch_file.exists()


def test_shared_dir_must_be_configured_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": "yarn",
        },
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_config_rows_over_limit_raise_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 columns"):
        collect_config_rows(spark.range(3), "columns", limit=2)


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.upsert(rows("key day", (2, APRIL)))
    assert table.superseded_folders() == []
    table.upsert(rows("key day", (1, MARCH)))
    (folder,) = table.superseded_folders()
    assert Path(folder).exists() and not any(
        Path(folder).name in path for path in table.read().inputFiles()
    )


def test_write_points_maps_dates_to_local_midnight_and_is_idempotent(
    spark, tmp_path, rows
):
    readings_df = rows(
        "site_id code day ash loi",
        (1, "a", APRIL, 0.0, None),
        (2, "b", MAY, None, None),
        (3, "c", None, 1.0, 1.0),
    )
    for _ in range(2):
        warehouse = Warehouse(spark, str(tmp_path))
        write_points(
            warehouse, "dust", measured(readings_df, "day", ["ash", "loi"], "code")
        )
    assert collect_sorted_tuples(
        get_points_table(warehouse, "dust").read(),
        "measurement",
        "point_time",
        "tags",
        "fields",
    ) == [
        (
            "dust",
            datetime(2026, 3, 31, 18, 30),
            [("site", "1"), ("key", "a")],
            [("ash", 0.0)],
        )
    ]
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "point_counts/dust")
    ) == [("dust", "ash", 1, 2), ("dust", "loi", 0, 3)]


def test_unrelated_files_and_missing_old_versions_do_not_affect_reads(table, rows):
    table.upsert(rows("key day a", (1, MARCH, 7)))
    versions_dir = Path(table.path) / "versions"
    (versions_dir / "00000001.json").unlink()
    for name in ("notes.txt", "99999999.json.bak", "Thumbs.db"):
        (versions_dir / name).touch()
    table.upsert(rows("key day a", (2, APRIL, 8)))
    assert collect_sorted_tuples(table.read(), "a") == [(7,), (8,)]


def test_is_small_returns_false_for_unknown_size(spark):
    assert not is_small(spark.range(10**11), 2**40)
    assert is_small(materialize(spark.range(3)), 2**20)
