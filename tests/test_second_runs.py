"""Tests for loads into populated tables, where later workbooks move, update or delete existing rows."""

from datetime import date, datetime
from functools import partial

import pytest
from hearthline.plans import feed_reports
from tests.support import WorkbookBuilder, read_latest_output, collect_sorted_tuples

DAY = date(2026, 3, 31)
MIDNIGHT = datetime(2026, 3, 30, 18, 30)
SIX = datetime(2026, 3, 31, 0, 30)


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Return a function that runs a job on a builder's current workbooks, reusing the warehouse at ``tmp_path``."""
    return lambda job, builder, **tables: job(
        spark, builder.write(tmp_path_factory.mktemp("in"), **tables), str(tmp_path)
    )


def test_revalidating_workbook_replaces_its_findings(spark, run, tmp_path):
    builder = WorkbookBuilder()
    job = partial(feed_reports.feed_findings, feeds=["hot_metal"])
    builder.add("hot_metal", {})
    assert collect_sorted_tuples(run(job, builder), "finding", "items") == [
        ("no_cells", 1)
    ]
    builder = WorkbookBuilder()
    builder.add(
        "hot_metal",
        {"Mar 26": [[], [], [], ["DATE", "CAST NO"], [], [DAY], [DAY, "nan"]]},
    )
    assert collect_sorted_tuples(run(job, builder), "finding", "items") == [
        ("no_cast_no", 2)
    ]
    assert collect_sorted_tuples(
        read_latest_output(spark, tmp_path, "quarantine"), "sheet_idx", "row_no"
    ) == [(1, 6), (1, 7)]
