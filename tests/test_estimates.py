"""Tests that jobs with approximate or implementation-dependent results stay within their guaranteed bounds."""

import bisect
import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from hearthline.analytics.limits import compute_sigma_clipped_limits
from hearthline.plans import analysis, details, quality
from tests.models import inspection, storing
from tests.models.values import group_by_key, number, text
from tests.support import (
    WorkbookBuilder,
    Tables,
    assert_same_rows,
    payload,
    collect_dicts,
    read_latest_output,
    collect_sorted_tuples,
    write_tables,
)

SHARE_COLUMNS = ["sinter_share", "ore_share", "pellet_share"]


@pytest.fixture(params=["messy", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_fingerprints_match_if_and_only_if_measures_match(spark, tables):
    actual = collect_dicts(details.sinter_sample_times(spark, str(tables.folder)))
    expected = list(inspection.sinter_sample_times(tables))
    for rows in (actual, expected):
        rows.sort(key=lambda row: (row["file_id"], row["row_no"]))
    pairs = {
        (actual_row.pop("fingerprint"), expected_row.pop("measures"))
        for actual_row, expected_row in zip(actual, expected, strict=True)
    }
    assert_same_rows(actual, expected)
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )
    assert {len(bytes.fromhex(fingerprint)) for fingerprint, _ in pairs} == {32}


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    amounts = [
        (row.key[1], *field)
        for row in storing.live_rows(tables)
        for field in row.fields.items()
        if field[1] is not None
    ]
    groups = group_by_key(amounts, lambda amount: amount[:2])
    quantile_rows = collect_dicts(
        analysis.measure_quantiles_approx(spark, str(tables.folder))
    )
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        values = sorted(
            amount[2] for amount in groups[row["table_name"], row["field_name"]]
        )
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_column_profiles_are_exact_except_for_distinct_count(spark, tables):
    source_by_file = {
        workbook.file_id: workbook.source_name for workbook in tables.workbooks
    }
    cells_by_column = group_by_key(
        filter(text, tables.sheet_cells),
        lambda cell: (source_by_file[cell.file_id], cell.col_no),
    )
    profiles = collect_dicts(quality.column_profile_approx(spark, str(tables.folder)))
    assert len(profiles) == len(cells_by_column)
    for row in profiles:
        cells = cells_by_column[row["source_name"], row["col_no"]]
        assert row["cell_count"] == len(cells)
        assert row["number_cells"] == sum(number(cell) is not None for cell in cells)
        assert row["date_cells"] == sum(cell.kind == "datetime" for cell in cells)
        assert row["max_length"] == max(
            (len(cell.txt) for cell in cells if cell.txt), default=None
        )
        assert row["distinct_values"] == pytest.approx(
            len({(c.kind, c.txt, c.num, c.ts) for c in cells}), rel=0.05, abs=3
        )


def test_sigma_clipping_matches_exact_arithmetic(spark):
    groups = {
        "peeled one by one": [1.0, 1.1] * 10 + [30.0**power for power in range(1, 5)],
        "exactly on the limits": [0.04, *[0.05] * 17, 0.06],
        "equal but for one": [0.1] * 30 + [1.0],
        "two": [1.0, -2.0],
        "far from zero": [1e6 + step / 8 for step in range(20)] + [1e12],
    }
    rows = [
        dict(name=name, value=value)
        for name, values in (groups | {"single": [1.0]}).items()
        for value in values
    ]
    limits_df = compute_sigma_clipped_limits(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["name"]
    )
    assert_same_rows(
        limits_df,
        [
            dict(storing.sigma_clip(values), name=name)
            for name, values in groups.items()
        ],
    )


def test_label_families_are_transitive_and_do_not_truncate_long_labels(spark, tmp_path):
    chain = ["b" * n + "a" * (12 - n) for n in range(13)]
    long_label = "".join(f"note{n}" for n in range(400))
    builder = WorkbookBuilder()
    builder.add(
        "production",
        {
            "Any": [
                [label]
                for label in [
                    *chain,
                    chain[5],
                    long_label,
                    long_label[:-1],
                    long_label + "xy",
                ]
            ]
        },
    )
    families_df = analysis.label_families(spark, builder.write(tmp_path))
    assert_same_rows(families_df, inspection.label_families(Tables(tmp_path)))
    assert collect_sorted_tuples(families_df.select("family_size").distinct()) == [
        (1,),
        (2,),
        (13,),
    ]


def test_forecast_scores_latest_casts_per_site(spark, tables):
    casts = [
        row
        for row in storing.live_rows(tables)
        if row.key[1] == storing.CAST_TABLE
        and row.fields.get("chem_pct_si") is not None
    ]
    expected = []
    for site, rows in group_by_key(
        sorted(casts, key=lambda row: (row.date_time, row.key)), lambda row: row.key[0]
    ).items():
        train_size = len(rows) - 3 * len(rows) // 10
        baseline = np.mean([row.fields["chem_pct_si"] for row in rows[:train_size]])
        expected += [
            dict(
                site_id=site,
                cast_no=row.key[2],
                date_time=row.date_time,
                actual=row.fields["chem_pct_si"],
                baseline=baseline,
            )
            for row in rows[train_size:]
        ]
    scored = collect_dicts(analysis.silicon_forecast(spark, str(tables.folder)))
    assert all(math.isfinite(row.pop("predicted")) for row in scored)
    assert_same_rows(scored, expected)


def test_forecast_beats_baseline_without_target_leakage(spark, sample, tmp_path):
    scored = collect_dicts(analysis.silicon_forecast(spark, str(sample.folder)))
    errors = {
        name: math.dist(
            [row[name] for row in scored], [row["actual"] for row in scored]
        )
        for name in ("predicted", "baseline")
    }
    assert len(scored) >= 100 and errors["predicted"] <= 0.8 * errors["baseline"]

    cutoff = sorted(row["date_time"] for row in scored)[-10]
    masked_keys = {
        (row["site_id"], row["cast_no"]) for row in scored if row["date_time"] >= cutoff
    }
    altered_rows = [
        vars(row)
        | (
            {"payload": payload(chem_pct_si=9.0)}
            if (row.site_id, row.row_key) in masked_keys
            else {}
        )
        for row in sample.stored_rows
    ]
    rescored = collect_dicts(
        analysis.silicon_forecast(
            spark, write_tables(tmp_path, stored_rows=altered_rows)
        )
    )
    assert_same_rows(
        *(
            [dict(row, actual=None) for row in rows if row["date_time"] <= cutoff]
            for rows in (rescored, scored)
        )
    )


def test_regime_clusters_are_compact_consistent_and_ordered(
    spark, tables, sample, tmp_path
):
    charges = collect_dicts(
        analysis.burden_regimes(spark, str(tables.folder), str(tmp_path))
    )
    points = np.array([[row[share] for share in SHARE_COLUMNS] for row in charges])
    labels = np.array([row.pop("regime") for row in charges]) - 1
    centroids = np.array([points[labels == regime].mean(axis=0) for regime in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
    assert np.allclose(
        [
            row[1:]
            for row in collect_sorted_tuples(
                read_latest_output(spark, tmp_path, "regimes"), "regime", *SHARE_COLUMNS
            )
        ],
        centroids,
    )
    if tables is sample:
        assert (
            assigned_distances.sum()
            <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
        )

    expected = []
    for row in storing.live_rows(tables):
        tonnes = [
            sum(
                max(x or 0, 0)
                for name, x in row.fields.items()
                if name.startswith(share[:-5]) and name.endswith("_mt")
            )
            for share in SHARE_COLUMNS
        ]
        if row.key[1] == "charge_data" and sum(tonnes):
            shares = {
                share: amount / sum(tonnes)
                for share, amount in zip(SHARE_COLUMNS, tonnes)
            }
            expected.append(
                dict(
                    shares,
                    row_id=row.row_id,
                    site_id=row.key[0],
                    date_time=row.date_time,
                )
            )
    assert_same_rows(charges, expected)


def test_identical_shares_get_same_regime_even_if_other_clusters_are_empty(
    spark, tmp_path
):
    stored_rows = [
        dict(
            row_id=n,
            target_name="cloud",
            site_id=1,
            table_name="charge_data",
            row_key="",
            date_time=datetime(2026, 4, 1) + timedelta(n),
            payload=payload(sinter_1_mt=n % 2 * 3.0, ore_1_mt=1.0),
        )
        for n in range(4)
    ]
    regimes_df = analysis.burden_regimes(
        spark, write_tables(tmp_path, stored_rows=stored_rows)
    )
    assert collect_sorted_tuples(regimes_df, "row_id", "regime") == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_slightly_different_shares_get_distinct_regimes(spark, tmp_path):
    stored_rows = [
        dict(
            row_id=n,
            target_name="cloud",
            site_id=1,
            table_name="charge_data",
            row_key="",
            date_time=datetime(2026, 4, 1) + timedelta(n),
            payload=payload(sinter_1_mt=900.0 - n % 4, ore_1_mt=900.0),
        )
        for n in range(8)
    ]
    regimes_df = analysis.burden_regimes(
        spark, write_tables(tmp_path, stored_rows=stored_rows)
    )
    assert collect_sorted_tuples(regimes_df, "row_id", "regime") == [
        (n, n % 4 + 1) for n in range(8)
    ]
