"""Tests for plant settings with non-default values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import unix_seconds
from hearthline.functions.dates import to_instant, to_local
from hearthline.settings import PlantSettings, use_settings
from hearthline.streaming import checks
from tests.support import collect_sorted_tuples, write_tables

DAY = date(2026, 3, 31)
SETTINGS = PlantSettings.from_json("""{
    "zone": "-03:00",
    "hopper_columns": {"Smith's mix": "ore_2_mt"},
    "dust_furnace": 1,
    "production_layouts": {"Mar 26": {"header_row": 1, "first_col": 2, "metric_rows": {"pci_mt": 3}}},
    "checks": [{"table": "dpr_data", "window_hours": 24, "due_hours": [9]}]
}""")


@pytest.mark.parametrize(
    "zone, hours", [("-03:30", [15.5, 15.5]), ("Europe/London", [12, 11])]
)
def test_timestamp_conversion_uses_configured_time_zone(spark, zone, hours):
    local_noon_df = spark.sql(
        "SELECT explode(array(TIMESTAMP_NTZ '2026-01-01 12:00', TIMESTAMP_NTZ '2026-07-01 12:00')) AS at"
    )
    with use_settings(PlantSettings(zone=zone)):
        converted_df = local_noon_df.select(
            unix_seconds(to_instant("at")) % 86_400 / 3600,
            to_local(to_instant("at")) == local_noon_df.at,
        )
    assert converted_df.collect() == [(hour, True) for hour in hours]


def test_stream_uses_configured_check_schedule(spark, tmp_path):
    runs = [
        dict(
            run_id=hour,
            site_id=1,
            checked_at=datetime(2026, 4, 2, hour),
            is_manual=False,
        )
        for hour in (9, 12)
    ]
    rows = [
        dict(
            row_id=day,
            target_name=target,
            site_id=1,
            table_name="dpr_data",
            date_time=datetime(2026, month, day, 12),
        )
        for target, month, day in [("cloud", 4, 1), ("edge", 1, 5)]
    ]
    with use_settings(SETTINGS):
        freshness_df = checks.freshness_board_stream(
            spark, write_tables(tmp_path, check_runs=runs, stored_rows=rows)
        )
    assert collect_sorted_tuples(
        freshness_df, "target_name", "latest", "ok_checks", "missing_checks"
    ) == [
        ("cloud", datetime(2026, 4, 1, 12), 1, 0),
        ("edge", datetime(2026, 1, 5, 12), 0, 1),
    ]
