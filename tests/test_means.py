"""Tests that the fast path for single-sample groups skips decimal arithmetic without changing the mean."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hearthline.functions.numbers import exact_mean
from hearthline.operators.records import LINEAGE_COLUMNS, summarize_measures

LOW_PRECISION_VALUES = [0.1, 61.237, -4.5, 0.0, -0.0, 0.001, 999_999_999.999]
EDGE_CASE_VALUES = [
    0.0625,
    1 / 3,
    1.2345678901234567e-10,
    1e15,
    float("inf"),
    float("nan"),
]


def collect_means(spark, groups, agg_fn, **options) -> list[str]:
    samples = [
        (group_id, value, None)
        for group_id, values in enumerate(groups)
        for value in values
    ]
    records_df = spark.createDataFrame(samples, "shift int, fe double, cao double")
    records_df = records_df.withColumns(dict.fromkeys(LINEAGE_COLUMNS, lit(1)))
    summary_df = summarize_measures(
        records_df, ["shift"], ["fe", "cao"], agg_fn, **options
    )
    return [
        repr(tuple(row))
        for row in sorted(summary_df.select("shift", "fe", "cao").collect())
    ]


def test_aggregates_only_multi_sample_groups_or_high_precision_values(spark):
    actual = collect_means(
        spark,
        [[0.5], [0.0625], [1.0, 2.0], [None]],
        lambda value: -F.sum(value),
        alone=lambda value: value,
    )
    assert actual == ["(0, 0.5, None)", "(1, -0.0625, None)", "(2, -3.0, None)"]


def test_single_sample_fast_path_is_bit_identical_to_exact_mean(spark):
    groups = [
        *([value] for value in [*LOW_PRECISION_VALUES, *EDGE_CASE_VALUES, None]),
        [0.1, 0.2],
        [0.1, None],
    ]
    for agg_fn in (exact_mean, lambda value: exact_mean(value, 3)):
        assert collect_means(
            spark, groups, agg_fn, alone=lambda value: value
        ) == collect_means(spark, groups, agg_fn)
