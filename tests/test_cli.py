"""Tests for the command-line interface."""

import pytest

from hearthline.cli import main
from tests.support import collect_sorted_tuples


def test_backfill_writes_summary_and_prints_its_path(spark, messy, tmp_path, capsys):
    main(
        [
            "backfill",
            "2026-03-29",
            "2026-04-01",
            "--feeds",
            "ash",
            "--data",
            str(messy.folder),
            "--out",
            str(tmp_path),
        ]
    )
    summary_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted_tuples(summary_df.select("table_name").distinct()) == [
        ("ash_chemical_analysis",)
    ]


def test_every_option_is_rejected_for_batch_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "replica_drift", "--every", "60", "--data", "in", "--out", "out"])
    assert "not a streaming job" in capsys.readouterr().err
