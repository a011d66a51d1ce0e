"""Tests for the physical plan properties that determine whether a job scales."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from hearthline.plans import analysis, details, files, health, quality, revisions

# Columns that limit a window partition to a bounded range of one key's history.
BOUNDING_COLUMN_PATTERN = (
    r"\b(_segment|_block|hour_start|report_date|date_time|key_time|stock_day|file_id)#"
)


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        analysis.burden_iron_input,
        analysis.cast_burden_window,
        analysis.fuel_rate_by_period,
        details.charge_unmapped_materials,
        details.hopper_occupancy,
        details.sinter_stock_lookup,
        files.changed_sources,
        files.expected_period_files,
        files.feed_readiness,
        health.availability_checks,
        health.furnace_state_history,
        revisions.revision_cell_diff,
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_unbounded_window_partitions(
    spark, messy, job
):
    plan = get_query_plan(job(spark, str(messy.folder)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|MapInArrow", plan
    )
    for window_spec in re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan
    ):
        partition_spec = " ".join(
            part for part in window_spec.split(", ") if " NULLS " not in part
        )
        is_preaggregated = re.search(
            r"\b(_segment|report_date|_w\d)#\d+L? ASC", window_spec
        )
        assert (
            re.search(BOUNDING_COLUMN_PATTERN, partition_spec) or is_preaggregated
        ), window_spec


def test_filters_are_pushed_down_to_scans(spark, messy):
    assert "EqualTo(kind,text)" in get_query_plan(
        quality.standardize_labels(spark, str(messy.folder))
    )
    plan = get_query_plan(analysis.cast_burden_window(spark, str(messy.folder)))
    assert (
        "EqualTo(target_name,cloud)" in plan
        and "EqualTo(table_name,charge_data)" in plan
    )
