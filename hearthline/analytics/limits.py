"""Plausibility limits from iterative sigma clipping: remove outliers around the mean until none remain."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx

from hearthline.operators.merge import union_all
from hearthline.runtime import materialize

# Limits are inclusive; this tolerance stops floating-point error from clipping a value exactly on the limit.
_TOLERANCE_FACTOR = 1 + 1e-10


def compute_sigma_clipped_limits(
    df: DataFrame, keys: Sequence[str], num_sigmas: float = 3.0
) -> DataFrame:
    """Return limits on ``value``, the ``kept`` count and the clipping ``rounds`` for groups with two or more values.

    Values are pre-aggregated into counts. Each iteration is then one aggregation over the remaining values of the
    unconverged groups, so a group's values are never collected. Sums are centred on the median to preserve precision.
    """
    keys = list(keys)
    value_counts = materialize(df.groupBy(*keys, "value").count())
    groups = value_counts.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        percentile_approx("value", 0.5, 100).alias("median"),
    )
    inliers = materialize(
        value_counts.join(materialize(groups.where("value_count > 1")), keys)
    )
    converged = []
    for iteration in count():
        stats = materialize(
            _compute_group_stats(inliers, keys, num_sigmas * _TOLERANCE_FACTOR)
        )
        converged.append(stats.where("is_settled").withColumn("rounds", lit(iteration)))
        unconverged = stats.where("NOT is_settled").select(*keys, "centre", "reach")
        if unconverged.isEmpty():
            break
        inliers = materialize(
            inliers.join(unconverged, keys)
            .where("abs(value - centre) <= reach")
            .select(inliers.columns)
        )
    return union_all(converged).selectExpr(
        *keys,
        "value_count",
        "kept",
        "rounds",
        "centre",
        f"centre - {num_sigmas}D * deviation AS lower_limit",
        f"centre + {num_sigmas}D * deviation AS upper_limit",
    )


def _compute_group_stats(
    value_counts: DataFrame, keys: list[str], num_sigmas: float
) -> DataFrame:
    sums = value_counts.groupBy(*keys, "value_count", "median").agg(
        F.sum("count").alias("kept"),
        expr("sum(count * (value - median)) / sum(count) AS shift"),
        expr("sum(count * pow(value - median, 2)) AS squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return sums.selectExpr(
        *keys,
        "value_count",
        "kept",
        "if(low = high, low, median + shift) AS centre",
        "if(low = high, 0, sqrt((squares - kept * shift * shift) / (kept - 1))) AS deviation",
        f"{num_sigmas}D * deviation AS reach",
        "greatest(centre - low, high - centre) <= reach AS is_settled",
    )
