"""K-means clustering of charges into burden regimes by their shares of sinter, ore and pellets."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, get, lit, rint, struct

from hearthline.analytics.burden import sum_matching_columns

MATERIALS = ("sinter", "ore", "pellet")
SHARE_COLUMNS = tuple(f"{material}_share" for material in MATERIALS)
NUM_REGIMES = 4

# Two shares determine the third, so the histogram has at most (_BASE_GRID_SIZE + 1)^2 bins for any number of charges.
_BASE_GRID_SIZE = 60
# At this refinement level, the bin width reaches the limit of floating-point precision.
_MAX_GRID_LEVEL = 8
_NUM_RESTARTS = 16
_INIT_ITERATIONS = 25
_CONVERGENCE_THRESHOLD = 0.002


def compute_burden_shares(charges: DataFrame) -> DataFrame:
    """Compute each material's share of a charge's iron-bearing tonnage, skipping charges that have none."""
    tonnages = [
        sum_matching_columns(rf"(?s)^(?={material}_).*_mt\z", positive=True).alias(
            material
        )
        for material in MATERIALS
    ]
    total_expr = " + ".join(MATERIALS)
    return (
        charges.select("row_id", "site_id", "date_time", *tonnages)
        .where(f"{total_expr} > 0")
        .selectExpr(
            "row_id",
            "site_id",
            "date_time",
            *(
                f"{material} / ({total_expr}) AS {material}_share"
                for material in MATERIALS
            ),
        )
    )


def cluster_regimes(shares: DataFrame, num_regimes: int = NUM_REGIMES) -> DataFrame:
    """Add a ``regime`` label, numbered by descending mean sinter share. ``shares`` is scanned several times.

    Centroids are initialized from a coarse histogram, then refined over all charges until the fraction of
    reassigned charges is at most ``_CONVERGENCE_THRESHOLD``.
    """
    histogram = _build_histogram(shares, num_regimes)
    if not len(histogram):
        return shares.withColumn("regime", lit(1))

    centroids = _init_centroids(histogram[:, 1:], histogram[:, 0], num_regimes)
    means, _ = _update_centroids(shares, centroids, centroids)
    while True:
        next_means, reassigned_fraction = _update_centroids(shares, means, centroids)
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            break
        centroids, means = means, next_means
    regime_ids = np.argsort(np.argsort(-means[:, 0], kind="stable")) + 1
    return shares.withColumn(
        "regime", get(lit(regime_ids.tolist()), _nearest_centroid(centroids))
    )


def _build_histogram(shares: DataFrame, min_bins: int) -> np.ndarray:
    """Return the count and mean shares of each non-empty bin, refining the grid until there are enough bins.

    The grid is only refined while it has fewer than ``min_bins`` non-empty bins, so the result size stays bounded.
    """
    for level in range(1, _MAX_GRID_LEVEL + 1):
        bins = shares.groupBy(
            *(rint(col(share) * _BASE_GRID_SIZE**level) for share in SHARE_COLUMNS[:2])
        )
        is_uniform = F.min(struct(*SHARE_COLUMNS)) == F.max(struct(*SHARE_COLUMNS))
        rows = sorted(
            bins.agg(
                is_uniform.alias("is_uniform"), count("*"), *map(avg, SHARE_COLUMNS)
            ).collect()
        )
        if len(rows) >= min_bins or all(row.is_uniform for row in rows):
            break
    return np.array([row[3:] for row in rows], dtype=float)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid. Centroids of empty clusters are NaN and are skipped."""
    distances = [
        "struct({} AS distance, {} AS index)".format(
            " + ".join(
                f"pow({share} - {float(value)!r}D, 2)"
                for share, value in zip(SHARE_COLUMNS, centroid)
            ),
            index,
        )
        for index, centroid in enumerate(centroids)
        if not np.isnan(centroid).any()
    ]
    return expr(f"array_min(array({', '.join(distances)})).index")


def _update_centroids(
    shares: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each cluster's mean and the fraction of charges assigned differently under ``prev_centroids``."""
    assigned = shares.withColumns(
        {
            "centre": _nearest_centroid(centroids),
            "previous": _nearest_centroid(prev_centroids),
        }
    )
    clusters = (
        assigned.groupBy("centre")
        .agg(
            count("*").alias("charges"),
            expr("count_if(centre != previous) AS changed"),
            array(*map(avg, SHARE_COLUMNS)).alias("mean"),
        )
        .collect()
    )
    means = np.full_like(centroids, np.nan)
    for cluster in clusters:
        means[cluster.centre] = cluster.mean
    return means, sum(cluster.changed for cluster in clusters) / sum(
        cluster.charges for cluster in clusters
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_regimes: int
) -> np.ndarray:
    """Run weighted k-means++ on the histogram bins several times and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < num_regimes and sampling_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_INIT_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    np.average(points[labels == i], 0, weights[labels == i])
                    for i in np.unique(labels)
                ]
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
