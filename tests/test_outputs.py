"""Tests for the outputs and rerun behavior of the merge, export and monitoring jobs."""

from datetime import date, datetime

import pytest

from hearthline.plans import (
    details,
    health,
    merges,
    outputs,
    quality,
    revisions,
    wide_reports,
)
from hearthline.runtime import PartialFailureError
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from tests.models import feeds, inspection, storing, watching
from tests.models.sheets import active
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    failing_writes,
    payload,
    collect_dicts,
    read_latest_output,
    collect_sorted_tuples,
    write_tables,
)

UTC_TIME = datetime(2026, 4, 1, 1, 30)
LOCAL_TIME = datetime(2026, 4, 1, 7)


def stored(
    row_id, target="cloud", table="ore_chemistry", key="ore_1", at=UTC_TIME, **amounts
):
    return dict(
        row_id=row_id,
        target_name=target,
        site_id=1,
        table_name=table,
        row_key=key,
        date_time=at,
        payload=payload(**amounts),
    )


def make_staged_row(
    stage_id,
    batch_no=1,
    table="ore_chemistry",
    key="ore_1",
    at=LOCAL_TIME,
    is_delete=False,
    **amounts,
):
    return dict(
        stage_id=stage_id,
        batch_no=batch_no,
        site_id=1,
        table_name=table,
        row_key=key,
        local_ts=at,
        is_delete=is_delete,
        payload=payload(**amounts),
    )


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Return a function that runs a job on the given tables, reusing the warehouse at ``tmp_path``."""
    return lambda job, **tables: job(
        spark, write_tables(tmp_path_factory.mktemp("data"), **tables), str(tmp_path)
    )


def collect_target_fields(spark, output_dir, target):
    target_df = (
        Warehouse(spark, str(output_dir))
        .target_table(target, merges.STORED_ROWS)
        .read()
    )
    return collect_sorted_tuples(target_df.selectExpr("row_key", "inline(payload)"))


@pytest.mark.parametrize("name", ["upsert_merge", "replace_by_key"])
def test_merge_is_idempotent(spark, messy, tmp_path, name):
    job = getattr(merges, name)
    job(spark, str(messy.folder), str(tmp_path))
    assert_same_rows(
        job(spark, str(messy.folder), str(tmp_path)), getattr(storing, name)(messy)
    )


def test_strict_upsert_quarantines_entire_batch(spark, run, tmp_path):
    rows = [
        make_staged_row(1, p=1),
        make_staged_row(2, p=2),
        make_staged_row(3, key="ore_2", p=3),
        *[make_staged_row(4, batch_no=2, fe_t=0)] * 2,
    ]
    run(merges.strict_upsert, stored_rows=[stored(1, fe_t=60, p=9)], staged_rows=rows)
    assert collect_target_fields(spark, tmp_path, "cloud") == [
        ("ore_1", "fe_t", None),
        ("ore_1", "p", 9),
    ]
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "quarantine"), "stage_id"
    ) == [(1,), (2,), (3,)]


def test_delete_by_key_is_idempotent(spark, run, tmp_path):
    tables = dict(
        stored_rows=[stored(1), stored(2), stored(3, key="ore_2", p=1)],
        staged_rows=[make_staged_row(1, is_delete=True)],
    )
    columns = "target_name", "deleted", "unmatched", "remaining"
    assert collect_sorted_tuples(run(merges.delete_by_key, **tables), *columns) == [
        ("cloud", 2, 0, 1),
        ("edge", 0, 1, 0),
    ]
    assert collect_sorted_tuples(run(merges.delete_by_key, **tables), *columns) == [
        ("cloud", 0, 1, 1),
        ("edge", 0, 1, 0),
    ]
    assert collect_target_fields(spark, tmp_path, "cloud") == [("ore_2", "p", 1)]


def test_writes_conform_to_each_target_schema(spark, run, tmp_path):
    tables = dict(
        stored_rows=[
            stored(1, fe_t=60, p=1),
            stored(2, "edge", fe_t=60),
            stored(3, table="dpr_data", key="", pci_mt=1),
        ],
        staged_rows=[
            make_staged_row(1, table="dpr_data", key="", pci_mt=2),
            make_staged_row(2, batch_no=2, fe_t=61, p=2, zn=3),
        ],
    )
    for _ in range(2):
        run(merges.write_all_targets, **tables)
        assert collect_target_fields(spark, tmp_path, "edge") == [("ore_1", "fe_t", 61)]
        assert collect_target_fields(spark, tmp_path, "cloud") == [
            ("", "pci_mt", 2),
            ("ore_1", "fe_t", 61),
            ("ore_1", "p", 2),
        ]
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "failures"), "batch_no", "failed_targets"
    ) == [(1, "edge")]

    with failing_writes("/cloud/"), pytest.raises(PartialFailureError):
        run(merges.write_all_targets, **tables)
    failures_df = read_latest_output(spark, tmp_path, "failures")
    assert collect_sorted_tuples(failures_df, "batch_no", "failed_targets") == [
        (1, "cloud,edge"),
        (2, "cloud"),
    ]

    run(merges.conform_to_target, **tables)
    conformed_dfs = [
        read_latest_output(spark, tmp_path, f"conformed/{target}")
        for target in ("cloud", "edge")
    ]
    assert [
        collect_sorted_tuples(df, "payload.field_name") for df in conformed_dfs
    ] == [
        [(["fe_t", "p"],), (["pci_mt"],)],
        [(["fe_t"],)],
    ]


@pytest.mark.parametrize(
    "job, passed, refused",
    [
        (merges.sinter_grid_violations, "passed", [1, 2]),
        (merges.unknown_material_codes, "passed", [3]),
        (merges.prepare_load, "ready", [2, 4]),
    ],
)
def test_every_staged_row_either_passes_or_is_quarantined(
    spark, run, tmp_path, job, passed, refused
):
    table = "sinter_chemistry"
    run(
        job,
        staged_rows=[
            make_staged_row(1, 1, table, p=1),
            make_staged_row(2, 1, table, at=None),
            make_staged_row(3, 2, table, "x", p=0),
            make_staged_row(4, 2, table),
        ],
    )
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "quarantine"), "stage_id"
    ) == [(n,) for n in refused]
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, passed), "stage_id"
    ) == [(n,) for n in range(1, 5) if n not in refused]


def test_no_rows_rejected_when_material_master_has_no_active_codes(run):
    assert run(
        merges.unknown_material_codes,
        staged_rows=[make_staged_row(1, key="x")],
        materials=[],
    ).isEmpty()


def test_metric_points_keep_zeros_and_count_skipped_values(spark, run, tmp_path):
    run(
        outputs.metric_points,
        staged_rows=[
            make_staged_row(1, key="", p=0, fe_t=None),
            make_staged_row(2, at=None, p=1),
        ],
    )
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "points"), "tags", "fields"
    ) == [([("site", "1")], [("p", 0)])]
    counts_df = read_latest_output(spark, tmp_path, "value_counts")
    assert collect_sorted_tuples(counts_df, "field_name", "written", "skipped") == [
        ("fe_t", 0, 1),
        ("p", 1, 1),
    ]


def test_reexport_overwrites_only_affected_day_partition(run, tmp_path):
    next_day_ts = datetime(2026, 4, 1, 18, 30, 0, 1)
    run(
        outputs.report_export,
        stored_rows=[
            stored(1, p=0.1 + 0.2),
            stored(2, key="", p=None),
            stored(3, at=next_day_ts, p=3),
        ],
    )
    export_df = run(outputs.report_export, stored_rows=[stored(4, at=next_day_ts, p=4)])
    assert collect_sorted_tuples(
        export_df, "export_day", "line_no", "row_key", "amount_sum"
    ) == [
        (date(2026, 4, 1), 1, "", None),
        (date(2026, 4, 1), 2, "ore_1", 0.1 + 0.2),
        (date(2026, 4, 2), 1, "ore_1", 4),
    ]
    assert read_csv_rows(
        tmp_path / "exports/table_name=ore_chemistry/export_day=2026-04-02"
    ) == [
        dict(
            line_no="1",
            site_id="1",
            row_key="ore_1",
            local_ts="2026-04-02T00:00:00.000001",
            p="4.0",
        )
    ]


def test_monitor_resumes_from_saved_state(spark, messy, run, tmp_path):
    steps = list(watching.replay_checker(messy))
    # Cut off the input once during an unconfirmed shutdown and once in the middle of a streak.
    cutoff_runs = [
        next(step.run for step in steps if step.is_down and not step.notified),
        next(step.run for step in reversed(steps) if step.streak == 2),
    ]
    for cutoff in [
        *sorted((check_run.checked_at, check_run.run_id) for check_run in cutoff_runs),
        (datetime.max, 0),
    ]:
        check_runs = [
            vars(row)
            for row in messy.check_runs
            if (row.checked_at, row.run_id) <= cutoff
        ]
        alerts_df = run(
            health.availability_monitor_run,
            check_runs=check_runs,
            stored_rows=map(vars, messy.stored_rows),
        )
    assert_same_rows(alerts_df, watching.availability_monitor_run(messy))

    for alert in collect_dicts(
        Warehouse(spark, str(tmp_path))
        .table(health.ALERTS)
        .read()
        .where("alert_kind = 'routine'")
    ):
        lines = [(line["table_name"], line["target_name"]) for line in alert["lines"]]
        assert lines == [
            (table, target)
            for table in alert["affected"].split(",")
            for target in ("cloud", "edge")
        ]


def test_stock_report_overwrites_previous_report(spark, messy, run, tmp_path):
    assert not details.stock_wide_report(
        spark, str(messy.folder), str(tmp_path)
    ).isEmpty()
    assert run(details.stock_wide_report).isEmpty()


def test_dropped_sample_rows_are_quarantined(spark, messy, tmp_path):
    quality.rm_row_quality(spark, str(messy.folder), str(tmp_path))
    dropped_count = sum(
        row["data_rows"] - row["kept"] for row in inspection.rm_row_quality(messy)
    )
    quarantine_df = read_latest_output(spark, tmp_path, "quarantine")
    assert (
        quarantine_df.select("file_id", "spec_id", "row_no").distinct().count()
        == dropped_count
    )


def test_sinter_corrections_store_latest_fingerprint_per_half_shift(
    spark, messy, tmp_path
):
    revisions.sinter_corrections(spark, str(messy.folder), str(tmp_path))
    latest_file_ids = {
        (row["site_id"], row["source_name"], row["anchor"]): row["file_id"]
        for row in inspection.sinter_corrections(messy)
    }
    state_df = (
        Warehouse(spark, str(tmp_path)).table(revisions.LATEST_FINGERPRINTS).read()
    )
    assert collect_sorted_tuples(state_df.drop("fingerprint")) == sorted(
        (*key, file_id) for key, file_id in latest_file_ids.items()
    )


def test_wide_shift_report_unpivots_to_original_averages(spark, messy, tmp_path):
    wide_df = wide_reports.rm_shift_report(spark, str(messy.folder))
    routed_df = wide_reports.split_wide_report(
        wide_df, PlantData(spark, str(messy.folder)), Warehouse(spark, str(tmp_path))
    )
    assert_same_rows(
        routed_df,
        [
            dict(
                site_id=site,
                date_time=timestamp,
                material_code=code,
                property=name,
                table_name=table,
                amount=mean,
            )
            for (site, code, timestamp), (table, means) in feeds.rm_shifts(
                messy
            ).items()
            for name, mean in means.items()
            if mean is not None and active(messy, code)
        ],
    )
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "inactive_categories"), "material_code"
    ) == [("ore_9",)]
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "fuel_chemistry")
        .select("table_name")
        .distinct()
    ) == [("fuel_chemistry",)]


def test_each_export_partition_is_read_with_its_own_schema(run):
    next_day_ts = datetime(2026, 4, 2, 12)
    run(
        outputs.report_export,
        stored_rows=[
            stored(1, p=1),
            stored(2, at=next_day_ts, p=2),
            stored(3, table="other", p=7),
        ],
    )
    export_df = run(
        outputs.report_export, stored_rows=[stored(4, at=next_day_ts, fe_t=60, p=3)]
    )
    assert collect_sorted_tuples(
        export_df, "table_name", "export_day", "filled", "amount_sum"
    ) == [
        ("ore_chemistry", date(2026, 4, 1), 1, 1),
        ("ore_chemistry", date(2026, 4, 2), 2, 63),
        ("other", date(2026, 4, 1), 1, 7),
    ]


def test_late_arriving_check_adds_alert_and_recomputes_shutdown(run):
    checks = [
        dict(
            run_id=n,
            site_id=1,
            checked_at=datetime(2026, 4, 1, n, 35),
            is_manual=False,
            mail_ok=True,
        )
        for n in range(1, 6)
    ]
    run(health.availability_monitor_run, check_runs=[checks[0], *checks[2:]])
    for _ in range(2):
        assert collect_sorted_tuples(
            run(health.availability_monitor_run, check_runs=checks),
            "run_id",
            "alert_kind",
        ) == [
            (1, "routine"),
            (2, "routine"),
            (3, "routine"),
            (4, "shutdown"),
        ]


def test_single_charge_upsert_reads_and_rewrites_only_its_partition(
    spark, run, tmp_path
):
    table_names = ("charge_data", "ore_chemistry", "hot_metal_slag_analysis")
    history = [
        stored(
            n,
            table=table_names[n % 3],
            key=f"{n}",
            at=UTC_TIME.replace(month=1 + n % 4),
            p=1,
        )
        for n in range(12)
    ]
    run(merges.upsert_merge, stored_rows=history)
    other_files = [
        file
        for file in tmp_path.glob("targets/cloud/**/*.parquet")
        if "04-01_charge_data" not in str(file)
    ]
    original_contents = {file: file.read_bytes() for file in other_files}
    for file in other_files:
        # Corrupt these files so the merge fails if it reads any of them.
        file.write_bytes(bytes(len(original_contents[file])))
    merged_df = run(
        merges.upsert_merge,
        staged_rows=[make_staged_row(1, table="charge_data", key="3", p=2)],
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    unchanged_files = {
        f"file://{file}"
        for file in other_files
        if "/stored_rows/index/" not in str(file)
    }
    assert len(unchanged_files) == 11 and unchanged_files < set(merged_df.inputFiles())
    assert collect_sorted_tuples(merged_df.where("amount = 2"), "row_id") == [(3,)]
