"""Tests for partition pruning in merges and repairs, and for totals collected during a write."""

from datetime import date, datetime

import pytest

from hearthline.operators.batches import CASTS_TABLE
from hearthline.plans import outputs, repairs, wide_reports
from hearthline.plans.merges import STORED_ROWS
from hearthline.runtime import PartialFailureError
from hearthline.sinks import points
from hearthline.sinks.warehouse import Warehouse
from tests.models import upkeep
from tests.support import (
    Tables,
    add_rows,
    assert_same_rows,
    failing_writes,
    read_library_sql,
    payload,
    read_latest_output,
    corrupt_parquet_files,
    collect_sorted_tuples,
    write_tables,
    written_plans,
)


def stored(row_id, target, key, month, table=CASTS_TABLE, **amounts):
    return dict(
        row_id=row_id,
        target_name=target,
        site_id=1,
        table_name=table,
        row_key=key,
        date_time=datetime(2026, month, 9),
        payload=payload(**amounts),
    )


def test_cast_merge_touches_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    def make_staged_cast(key, month, silicon):
        return dict(
            stage_id=int(key[1:]),
            batch_no=1,
            site_id=1,
            table_name=CASTS_TABLE,
            row_key=key,
            is_delete=False,
            local_ts=month and datetime(2026, month, 9, 5, 30),
            payload=payload(si=silicon),
        )

    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(
        data_dir,
        stored_rows=[
            stored(month, "cloud", f"K{month}", month, si=0.4) for month in range(1, 13)
        ],
    )
    table = Warehouse(spark, str(output_dir)).target_table(
        "cloud", repairs.CASTS_BY_DAY
    )
    repairs.cast_period_changes(spark, str(data_dir), str(output_dir))
    files_before = set(table.read().inputFiles())

    corrupt_parquet_files(
        output_dir,
        "period=2026-*/*.parquet",
        but=("2026-02", "2026-03", "2026-04", "2026-05"),
    )
    add_rows(
        data_dir,
        "staged_rows",
        [
            make_staged_cast("K2", 3, 0.5),
            make_staged_cast("K4", 4, 0.4),
            make_staged_cast("K5", None, 0.4),
        ],
    )
    with failing_writes("/index/"), pytest.raises(OSError):
        repairs.cast_period_changes(spark, str(data_dir), str(output_dir))
    version = table.version()
    assert_same_rows(
        repairs.cast_period_changes(spark, str(data_dir), str(output_dir)),
        upkeep.cast_period_changes(Tables(data_dir)),
    )
    assert table.version() == table.index().version() == version
    rewritten_months = sorted(
        path.split("period=")[1][:7]
        for path in files_before - set(table.read().inputFiles())
    )
    assert rewritten_months == ["2026-02", "2026-03", "2026-05"]


def test_replica_repair_compares_only_mismatched_ranges_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        stored(1, "edge", "ore_1", 1, "ore_chemistry", p=1),
        stored(2, "cloud", "ore_1", 1, "ore_chemistry", p=1),
        stored(3, "edge", "ore_1", 2, "ore_chemistry", p=1),
        stored(4, "cloud", "ore_1", 2, "ore_chemistry", p=1, s=2),
        stored(5, "edge", "ore_1", 3, "ore_chemistry", p=3),
        # Both targets have the same two rows for this cast, but disagree on which is the latest.
        stored(6, "edge", "K1", 4, si=1),
        stored(7, "edge", "K1", 5, si=2),
        stored(9, "cloud", "K1", 4, si=1),
        stored(8, "cloud", "K1", 5, si=2),
    ]
    data_dir = write_tables(tmp_path / "data", stored_rows=rows)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    edge_table, cloud_table = (
        warehouse.target_table(target, STORED_ROWS) for target in warehouse.targets
    )
    with failing_writes("/cloud/stored_rows/versions/00000002"), pytest.raises(
        PartialFailureError
    ):
        repairs.replica_repair(spark, data_dir, warehouse.root)
    assert collect_sorted_tuples(
        read_latest_output(spark, warehouse.root, "ranges"), "row_day", "drifted_keys"
    ) == [(date(2026, month, 9), int(month > 2)) for month in (2, 3, 4, 5)]
    repaired_df = repairs.replica_repair(spark, data_dir, warehouse.root)
    assert_same_rows(repaired_df, upkeep.replica_repair(Tables(tmp_path / "data")))
    assert collect_sorted_tuples(
        edge_table.changes_since(1)[1].selectExpr("row_id", "month(date_time)")
    ) == [(6, 4), (7, 4)]
    assert collect_sorted_tuples(
        warehouse.table(repairs.REPAIR_LOG).read(), "target_name", "row_key", "action"
    ) == [
        ("cloud", "ore_1", "inserted"),
        ("edge", "K1", "corrected"),
    ]
    repairs.replica_repair(spark, data_dir, warehouse.root)
    assert (
        read_latest_output(spark, warehouse.root, "ranges").isEmpty()
        and edge_table.version() == cloud_table.version() == 2
    )


@pytest.mark.parametrize(("sketch_size", "scans"), [(points.MAX_OBSERVED, 1), (8, 2)])
def test_totals_skip_second_scan_when_sketch_is_exact(
    spark, messy, monkeypatch, sketch_size, scans
):
    monkeypatch.setattr(points, "MAX_OBSERVED", sketch_size)
    with written_plans() as plans:
        totals_df = outputs.point_write_totals(spark, str(messy.folder))
    assert_same_rows(totals_df, messy.query(read_library_sql("plans", "point_totals")))
    assert "".join(plans).count("FileScan") == scans


def test_totals_are_not_written_when_point_write_fails(spark, tmp_path):
    row = dict(
        stage_id=1,
        batch_no=1,
        site_id=1,
        table_name="trial",
        local_ts=datetime(2026, 1, 1),
        is_delete=False,
    )
    data_dir = write_tables(
        tmp_path / "data", staged_rows=[dict(row, payload=payload(twice=1) * 2)]
    )
    with pytest.raises(Exception, match="DUPLICATED_MAP_KEY"):
        outputs.point_write_totals(spark, data_dir, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/runs/*/totals"))
    data_dir = write_tables(tmp_path / "fieldless", staged_rows=[dict(row, payload=[])])
    assert collect_sorted_tuples(outputs.point_write_totals(spark, data_dir)) == [
        ("trial", "", 0, 0, 0, 0, 1)
    ]


def test_wide_report_is_routed_in_column_blocks(spark, messy, monkeypatch):
    monkeypatch.setattr(wide_reports, "BLOCK_COLUMNS", 5)
    routed_df = wide_reports.route_wide_report(spark, str(messy.folder))
    assert_same_rows(routed_df, messy.query(read_library_sql("plans", "routed_values")))
