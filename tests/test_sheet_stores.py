"""Tests for the zone map and content store, which enable data skipping in later runs."""

from datetime import date

import pytest

from hearthline.feeds.content_store import ContentStore
from hearthline.feeds.readings import explode_cells, read_raw_records
from hearthline.feeds.runner import load_feed_sheets
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData
from tests.models import feeds, inspection, runs
from tests.support import (
    WorkbookBuilder,
    Tables,
    assert_same_rows,
    written_plans,
)
from tests.test_plans import get_query_plan

MARCH, JUNE = date(2026, 3, 31), date(2026, 6, 2)


def make_sinter_sheet(day, iron=54):
    return {"BELT SINTER": [[], ["DATE", "SHIFT", "%Fe(T)"], [day, "A", iron]]}


def test_reading_lab_records_requires_single_shuffle(spark, tmp_path):
    builder = WorkbookBuilder()
    tables = Tables(tmp_path)
    builder.add("bf2_bunker", make_sinter_sheet(MARCH))
    records_df = read_raw_records(
        load_feed_sheets(PlantData(spark, builder.write(tmp_path)), "sinter", "fines")
    )
    assert get_query_plan(records_df).count("hashpartitioning") == 1
    assert_same_rows(explode_cells(records_df), inspection.sheet_records(tables))


def test_content_store_writes_without_extra_shuffle(spark, tmp_path):
    builder = WorkbookBuilder()
    store = ContentStore(Warehouse(spark, str(tmp_path / "out")))
    builder.add("bf2_bunker", make_sinter_sheet(MARCH))
    with written_plans() as plans:
        store.refresh(PlantData(spark, builder.write(tmp_path / "data")))
    append_plans = [
        plan for plan in plans if "AS addition" in plan and "row_no" in plan
    ]
    assert len(append_plans) == 2 and not any(
        "REBALANCE" in plan for plan in append_plans
    )
    assert store.cells().count() == len(builder.cells)
