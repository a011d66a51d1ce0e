"""Forecasting of each cast's silicon content, the standard proxy for hearth temperature.

Silicon depends on the coke share charged a few hours earlier and drifts slowly between casts. The model is a linear
regression on both, with features centred on per-site means. It is stored as a table with one row per site.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, struct

from hearthline.operators.ordered import Series, asof_join, rank_rows
from hearthline.operators.skew import salted_join
from hearthline.runtime import materialize

TEST_PERCENT = 30
# Features are centred on the site mean; missing values are imputed as 0.
_FEATURES = {
    "coke": "coke_share - usual_coke_share",
    "previous_coke": "previous.coke_share - usual_coke_share",
    "previous_silicon": "previous.silicon - baseline",
}


def _feature_column(name: str) -> Column:
    return expr(f"coalesce({_FEATURES[name]}, 0)")


def _join_on_site(casts: DataFrame, site_df: DataFrame) -> DataFrame:
    return salted_join(casts, site_df, ["site_id"], spread_by="cast_no", how="left")


def build_examples(casts: DataFrame) -> DataFrame:
    """Join each cast that has a silicon value to the latest strictly earlier one.

    ``is_scored`` marks the test set: the most recent ``TEST_PERCENT`` percent of each site's casts.
    """
    casts = materialize(
        casts.where("silicon IS NOT NULL").drop("charges", "burden_mt", "coke_mt")
    )
    ranked = rank_rows(
        casts, Series.in_time(["site_id"], "date_time", "cast_no"), "number"
    )
    train_test_split = _join_on_site(
        ranked, casts.groupBy("site_id").count()
    ).selectExpr(
        "site_id",
        "cast_no",
        f"number > count - count * {TEST_PERCENT} DIV 100 AS is_scored",
    )
    lag_features = casts.withColumn("previous", struct("silicon", "coke_share"))
    with_previous = asof_join(
        casts,
        lag_features,
        ["site_id"],
        "date_time",
        "previous",
        "cast_no",
        strict=True,
    )
    return with_previous.join(train_test_split, ["site_id", "cast_no"])


def fit(train_df: DataFrame) -> DataFrame:
    """Fit least squares across all sites. Spark aggregates the normal equations; the driver only solves them."""
    site_means = materialize(
        train_df.groupBy("site_id").agg(
            avg("silicon").alias("baseline"),
            avg("coke_share").alias("usual_coke_share"),
        )
    )
    terms = [*map(_feature_column, _FEATURES), expr("silicon - baseline")]
    sums = (
        _join_on_site(train_df, site_means)
        .agg(*(F.sum(left * right) for left in terms[:-1] for right in terms))
        .first()
    )
    equations = np.nan_to_num(np.array(sums, dtype=float), posinf=0, neginf=0).reshape(
        len(_FEATURES), -1
    )
    weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0]
    return site_means.withColumns(
        {
            f"{name}_weight": lit(float(weight))
            for name, weight in zip(_FEATURES, weights)
        }
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``predicted`` columns using a model returned by :func:`fit`."""
    prediction = sum(
        (_feature_column(name) * col(f"{name}_weight") for name in _FEATURES),
        col("baseline"),
    )
    return _join_on_site(examples, model).withColumn("predicted", prediction)
