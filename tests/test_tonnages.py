"""Hopper weights become tonnages inside each charge's own row, so that no task holds a table of all its hoppers."""

import re
from datetime import date, datetime

from hearthline.feeds import charge
from hearthline.feeds.runner import publish, run_feeds
from hearthline.plans import feed_reports
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from tests.support import WorkbookBuilder, collect_sorted_tuples
from tests.test_plans import get_query_plan

CODES = ["ore_1", "ore_1", "ore_1", "coke_1", "online", "pci_1", "mystery"]
WEIGHTS = [0.1, 0.2, -0.3, 0.1, 0.2, 1500, 7]


def write_single_charge(output_dir) -> str:
    """Write a charge log with one charge at noon, plus a hopper snapshot from the previous evening."""
    builder = WorkbookBuilder()
    headers = [f"HOPPER {number} ACT" for number in range(1, len(CODES) + 1)]
    charge_log = [["DATETIME", *headers], [datetime(2026, 3, 31, 12), *WEIGHTS]]
    builder.add("charge", {"SH": charge_log}, report_date=date(2026, 3, 31))
    snapshot = {
        f"hopper_{number:02d}": code for number, code in enumerate(CODES, start=1)
    }
    snapshot |= dict(snapshot_id=1, site_id=1, date_time=datetime(2026, 3, 30, 20))
    return builder.write(output_dir, hopper_history=[snapshot])


def aggregates_weights(plans) -> bool:
    return any(
        re.search(r"Generate \w+\(weights|Aggregate.*\bkg#", plan) for plan in plans
    )


def test_orphaned_rows_sums_tonnages_only_for_orphaned_charges(
    spark, tmp_path, monkeypatch
):
    builder = WorkbookBuilder()
    row_counts = []
    sum_tonnages = charge.sum_tonnages
    charge_log = [
        ["DATETIME", "HOPPER 1 ACT"],
        *([datetime(2026, 3, 31, hour), hour * 1000] for hour in (9, 10, 11)),
    ]
    for mtime, rows in enumerate([charge_log, charge_log[:-1]], start=1):
        builder.add("charge", {"SH": rows}, report_date=date(2026, 3, 31), mtime=mtime)
    snapshot = dict(
        snapshot_id=1, site_id=1, date_time=datetime(2026, 3, 30, 20), hopper_01="ore_1"
    )
    monkeypatch.setattr(
        charge,
        "sum_tonnages",
        lambda df, by: row_counts.append(df.count()) or sum_tonnages(df, by),
    )
    orphans_df = feed_reports.orphaned_rows(
        spark, builder.write(tmp_path, hopper_history=[snapshot]), ["charge"]
    )
    assert collect_sorted_tuples(
        orphans_df, "file_id", "last_file_id", "amount_sum"
    ) == [(1, 2, 11.0)]
    assert row_counts[-1] == 1


def test_detects_unmapped_codes_without_transforming_weights_array(spark, tmp_path):
    def get_findings(feed, run, read_result):
        return feed.workbook_findings(run, read_result.entries)[0]

    findings_df = run_feeds(
        PlantData(spark, write_single_charge(tmp_path)),
        Warehouse(spark),
        ["charge"],
        get_findings,
    )["charge"]
    assert "transform(weights" not in get_query_plan(findings_df)
    assert collect_sorted_tuples(findings_df, "problem", "detail") == [
        ("unmapped_code", "mystery")
    ]


def test_tonnage_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    builder = WorkbookBuilder()
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    original_conf = spark.conf.getAll
    sites = range(1, 8 * default_partitions + 1)
    charge_log = [["DATETIME", "HOPPER 1 ACT"], [datetime(2026, 3, 31, 12), 1500]]
    for site in sites:
        builder.add(
            "charge", {"SH": charge_log}, site_id=site, report_date=date(2026, 3, 31)
        )
    history = [
        dict(
            snapshot_id=site,
            site_id=site,
            date_time=datetime(2026, 3, 1),
            hopper_01="pci",
        )
        for site in sites
    ]
    monkeypatch.setattr(charge, "CELLS_PER_TASK", 16)
    data = PlantData(spark, builder.write(tmp_path, hopper_history=history))
    published_df = run_feeds(data, Warehouse(spark), ["charge"], publish)["charge"]
    assert len(published_df.inputFiles()) > default_partitions
    assert collect_sorted_tuples(published_df, "site_id", "pci_mt") == [
        (site, 1.5) for site in sites
    ]
    assert spark.conf.getAll == original_conf
