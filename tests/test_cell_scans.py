"""Performance tests for per-cell operations, which must stay cheap because they run over the whole cell table."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

from pyspark import TaskContext
from pyspark.sql.functions import col, expr

from hearthline import runtime
from hearthline.feeds import runner
from hearthline.feeds.readings import read_cast_entries
from hearthline.feeds.runner import FEEDS, load_feed_sheets
from hearthline.functions.clocks import parse_strict_time
from hearthline.functions.shifts import parse_shift_slot
from hearthline.operators import sheets
from hearthline.plans.feed_reports import feed_findings
from hearthline.runtime import materialize, materialize_partitioned
from hearthline.sources.tables import PlantData
from tests.support import WorkbookBuilder, collect_sorted_tuples, written_plans
from tests.test_plans import get_query_plan

DAY = date(2026, 3, 31)
CAST_SHEETS = {"Mar 26": [[], [], [], ["DATE", "CAST NO"], [], [DAY, "K1"], [DAY, 2]]}


def test_few_workbooks_prune_cell_scan_regardless_of_table_size(
    spark, tmp_path, monkeypatch
):
    builder = WorkbookBuilder()
    for _ in range(2):
        builder.add("hot_metal", CAST_SHEETS)
    data = PlantData(spark, builder.write(tmp_path))
    padding = "transform(sequence(1, 2000), n -> md5(string(n))) AS padding"
    wide_df = materialize(
        data["workbooks"].where("file_id = 1").selectExpr("*", padding)
    )
    monkeypatch.setattr(sheets, "MAX_BROADCAST_WORKBOOK_BYTES", 20_000)
    feed_sheets = load_feed_sheets(data.replace(workbooks=wide_df), "hot_metal")
    assert collect_sorted_tuples(feed_sheets.cells.select("file_id").distinct()) == [
        (1,)
    ]


def test_sheet_name_normalization_is_not_repeated_per_feed(spark, messy):
    data = PlantData(spark, str(messy.folder))
    single_feed_plan, all_feeds_plan = (
        get_query_plan(load_feed_sheets(data, *feeds).sheets)
        for feeds in (["hot_metal"], FEEDS)
    )
    normalize_expr = "regexp_replace(lower(sheet_name"
    assert (
        all_feeds_plan.count(normalize_expr)
        == single_feed_plan.count(normalize_expr)
        > 0
    )


def test_partitioned_write_uses_concurrent_writers_and_restores_config(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"

    def append_task_config(batches):
        max_writers = int(TaskContext.get().getLocalProperty(config_key) or 0)
        for batch in batches:
            yield batch.append_column("open_files", [max_writers] * len(batch))

    df = spark.range(3, numPartitions=1)
    original_value = spark.conf.get(config_key)
    partitioned_df = materialize_partitioned(
        df.mapInArrow(append_task_config, "id bigint, open_files bigint"), "id"
    )
    assert collect_sorted_tuples(
        partitioned_df.where(f"open_files >= {len(FEEDS)}"), "id"
    ) == [(0,), (1,), (2,)]
    assert spark.conf.get(config_key) == original_value


def test_cast_cells_are_aggregated_before_any_sort(spark, tmp_path):
    builder = WorkbookBuilder()
    builder.add("hot_metal", CAST_SHEETS)
    entries_df = read_cast_entries(PlantData(spark, builder.write(tmp_path)))
    assert (
        re.findall(
            r"^\(\d+\) (Sort|HashAggregate)\b", get_query_plan(entries_df), re.M
        )[0]
        == "HashAggregate"
    )
    assert collect_sorted_tuples(entries_df, "cast_no", "day") == [
        ("2", DAY),
        ("K1", DAY),
    ]


def test_join_cells_avoids_sort_and_scales_partitions_with_sheet_count(
    spark, monkeypatch
):
    monkeypatch.setattr(sheets, "MAX_BROADCAST_WORKBOOK_BYTES", 0)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    sheets_df = materialize(
        spark.range(num_tasks * sheets.SHEETS_PER_TASK).selectExpr(
            "id AS file_id", "1 AS sheet_idx"
        )
    )
    joined_df = sheets.join_cells(
        materialize(spark.range(-2, 3).selectExpr("id AS file_id", "1 AS sheet_idx")),
        sheets_df,
    )
    assert (
        "Sort" not in get_query_plan(joined_df)
        and joined_df.rdd.getNumPartitions() >= num_tasks
    )
    assert collect_sorted_tuples(joined_df) == [(0, 1), (1, 1), (2, 1)]


def test_partitioned_write_does_not_leak_config_to_concurrent_writes(
    spark, monkeypatch
):
    observed_configs = []
    original_config = spark.conf.getAll
    original_store = runtime._store
    monkeypatch.setattr(
        runtime,
        "_store",
        lambda *args: observed_configs.append(spark.conf.getAll)
        or original_store(*args),
    )
    assert (
        materialize_partitioned(
            spark.range(2).selectExpr("id", "id AS folder"), "folder"
        ).count()
        == 2
    )
    assert observed_configs == [original_config]


def test_sheet_selection_codegen_fits_jit_method_size_limit(spark, messy):
    sheets_df = load_feed_sheets(PlantData(spark, str(messy.folder)), *FEEDS).sheets
    assert sheets_df.collect()
    with redirect_stdout(StringIO()) as codegen_output:
        sheets_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        <= 8_000
    )


def test_missing_time_and_shift_components_are_never_cast(spark, monkeypatch):
    text = col("text")
    monkeypatch.setattr(type(text), "try_cast", type(text).cast)
    text_df = spark.range(1).selectExpr(
        "explode(array('A', 'b/2', '1:05', '1.4')) AS text"
    )
    parsed_df = text_df.select(
        text,
        parse_shift_slot(text).alias("slot"),
        parse_strict_time(text, expr("double(NULL)")).alias("at"),
    )
    assert collect_sorted_tuples(parsed_df) == [
        ("1.4", None, 6_000),
        ("1:05", None, 3_900),
        ("A", None, None),
        ("b/2", 2, None),
    ]


def test_findings_do_not_materialize_unused_cells_or_aggregate_unused_measures(
    spark, tmp_path, monkeypatch
):
    builder = WorkbookBuilder()
    materialized_feeds = []
    builder.add("hot_metal", {"Mar 26": [*CAST_SHEETS["Mar 26"], [DAY, "K1"], [DAY]]})
    builder.add("dust_oxides", {"CATCHER DUST": [[], ["DATE"], [DAY]]})
    monkeypatch.setattr(
        runner,
        "cells_by_feed",
        lambda *args: materialized_feeds.extend(args[1]) or sheets.cells_by_feed(*args),
    )
    with written_plans() as plans:
        findings_df = feed_findings(
            spark, builder.write(tmp_path), feeds=["hot_metal", "dust_chemical"]
        )
    assert materialized_feeds == ["hot_metal"]
    assert not any("max(number" in plan for plan in plans)
    assert collect_sorted_tuples(
        findings_df.where("finding NOT IN ('missing_sheet', 'rejected_code')"),
        "file_id",
        "finding",
    ) == [
        (1, "no_cast_no"),
        (1, "repeated_cast"),
        (2, "missing_column"),
    ]
