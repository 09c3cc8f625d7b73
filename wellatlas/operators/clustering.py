"""K-means clustering on a small number of standardized features.

A single k-means run often converges to a poor local optimum, and restarts on a large table
multiply the runtime. All restarts therefore run together: one aggregation over all rows performs
an iteration of each and computes its cost. The lowest-cost restart is then run to convergence.
Only centroids are collected to the driver.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import create_literal_df, materialize, quoted

RESTARTS = 16
# The best restart is selected once an iteration reduces the lowest cost by less than this fraction.
MIN_IMPROVEMENT = 0.003
MAX_PASSES = 100

# Squared distances to a centroid up to this value are treated as floating-point error.
ZERO_DISTANCE_TOLERANCE = 1e-20


class ClusteringResult(NamedTuple):
    """The input rows with their ``cluster_no``, and each cluster's ``size`` and centroid."""

    assignments: DataFrame
    centres: DataFrame


def k_means(
    df: DataFrame, features: Sequence[str], k: int, seed: int, tolerance: float = 0.02
) -> ClusteringResult:
    """Cluster rows after scaling each feature to unit variance. All features must be finite.

    Iteration stops once the fraction of rows closer to another cluster's mean than to their own is
    at most ``tolerance``. Centroids are reported in the original units.
    """
    feature_cols = [quoted(name) for name in features]
    row_count, means, stddevs = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'nvl(avg({c}), 0)' for c in feature_cols)})",
        f"array({', '.join(f'if(min({c}) < max({c}), stddev_pop({c}), 0)' for c in feature_cols)})",
    ).first()
    scaled_cols = [f"_z{i}" for i in range(len(features))]
    points_df = df.selectExpr(
        "*",
        *(
            f"({name} - {mean}D) * {1 / stddev if stddev else 0}D AS {scaled_col}"
            for name, mean, stddev, scaled_col in zip(
                feature_cols, means, stddevs, scaled_cols
            )
        ),
    )

    centroids, sizes, cluster_means = np.zeros((1, len(scaled_cols))), [], []
    if row_count:
        initial_centroids = _init_centroids(
            materialize(points_df.groupBy(*scaled_cols).count()), scaled_cols, k, seed
        )
        centroids, sizes, cluster_means = _run_lloyd_iterations(
            points_df, scaled_cols, initial_centroids, k, tolerance * row_count
        )

    summary_rows = [
        (cluster_no, size, *(centroid * stddevs + means).tolist())
        for cluster_no, (size, centroid) in enumerate(zip(sizes, cluster_means))
    ]
    schema = "cluster_no int, size bigint, " + ", ".join(
        f"{name} double" for name in feature_cols
    )
    assignments_df = points_df.withColumn(
        "cluster_no", F.expr(_nearest_centroid_sql(scaled_cols, centroids))
    ).drop(*scaled_cols)
    return ClusteringResult(
        assignments_df, create_literal_df(df.sparkSession, summary_rows, schema)
    )


def _squared_distances_sql(scaled_cols: Sequence[str], centroids: np.ndarray) -> str:
    distance_exprs = (
        " + ".join(
            f"({col} - {coord}D) * ({col} - {coord}D)"
            for col, coord in zip(scaled_cols, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centroid_sql(scaled_cols: Sequence[str], centroids: np.ndarray) -> str:
    distances_sql = _squared_distances_sql(scaled_cols, centroids)
    return f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"


def _centroid_sql(scaled_cols: Sequence[str]) -> str:
    return f"array({', '.join(f'avg({col})' for col in scaled_cols)}) AS point"


def _init_centroids(
    points_df: DataFrame, scaled_cols: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Return the centroids of the best of several k-means++ runs (Arthur and Vassilvitskii, 2007).

    Points are weighted by their ``count`` column.
    """
    run_centroids: list[list[list[float]]] = [[] for _ in range(RESTARTS)]
    for draw in range(k):
        # Weighted sampling: each exponential key is the minimum with probability proportional to its rate.
        uniform_sql = (
            f"(pmod(xxhash64({seed}, {draw}, run, point), {2**52}) + 1) / {2**52}"
        )
        sample_key_sql = f"try_divide(-ln({uniform_sql}), count * nvl(gap, 1))"
        sampled_df = (
            _assign_clusters(points_df, scaled_cols, run_centroids)
            .groupBy("run")
            .agg(F.expr(f"min_by(point, {sample_key_sql})"))
        )
        for run, point in sampled_df.collect():
            run_centroids[run] += [point] if point else []

    best_cost = np.inf
    for _ in range(MAX_PASSES):
        weighted_mean_sql = ", ".join(
            f"sum(count * {col}) / sum(count)" for col in scaled_cols
        )
        clusters_df = (
            _assign_clusters(points_df, scaled_cols, run_centroids)
            .groupBy("run", "nearest")
            .agg(F.expr("sum(count * gap)"), F.expr(f"array({weighted_mean_sql})"))
        )
        run_centroids, costs = [[] for _ in run_centroids], np.zeros(RESTARTS)
        for run, _, cost, centroid in sorted(clusters_df.collect()):
            run_centroids[run].append(centroid)
            costs[run] += cost
        if costs.min() >= (1 - MIN_IMPROVEMENT) * best_cost:
            break
        best_cost = costs.min()
    return np.array(run_centroids[costs.argmin()])


def _assign_clusters(
    points_df: DataFrame,
    scaled_cols: Sequence[str],
    run_centroids: list[list[list[float]]],
) -> DataFrame:
    """Return each point once per ``run`` with its ``nearest`` centroid and squared distance ``gap``."""
    # Index into a single literal of all centroids so every iteration reuses the generated code.
    centroids_lit = F.from_json(
        F.lit(json.dumps(run_centroids)), "array<array<array<double>>>"
    )
    diff_exprs = [
        [
            f"({col} - get(centres, {cluster_idx})[{dim}])"
            for dim, col in enumerate(scaled_cols)
        ]
        for cluster_idx in range(max(1, *map(len, run_centroids)))
    ]
    distances_sql = ", ".join(
        " + ".join(f"{diff} * {diff}" for diff in diffs) for diffs in diff_exprs
    )
    return (
        points_df.select("*", F.posexplode(centroids_lit).alias("run", "centres"))
        .selectExpr(
            "*",
            f"array({', '.join(scaled_cols)}) AS point",
            f"array({distances_sql}) AS gaps",
        )
        .selectExpr(
            "*", "array_min(gaps) AS gap", "array_position(gaps, gap) AS nearest"
        )
    )


def _run_lloyd_iterations(
    points_df: DataFrame,
    scaled_cols: Sequence[str],
    centroids: np.ndarray,
    k: int,
    max_reassigned: float,
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Run Lloyd's algorithm on all rows and return the final centroids, cluster sizes and means."""
    candidate = None
    for _ in range(MAX_PASSES):
        prev_cluster_sql = (
            _nearest_centroid_sql(scaled_cols, candidate[0]) if candidate else "-1"
        )
        clusters = sorted(
            points_df.selectExpr(
                *scaled_cols,
                f"{_nearest_centroid_sql(scaled_cols, centroids)} AS now",
                f"{prev_cluster_sql} AS before",
            )
            .groupBy("now")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("count_if(now != before) AS moved"),
                F.expr(_centroid_sql(scaled_cols)),
            )
            .collect()
        )
        if candidate and sum(cluster.moved for cluster in clusters) <= max_reassigned:
            return candidate
        means = np.array([cluster.point for cluster in clusters])
        new_centroid = (
            _farthest_point(points_df, scaled_cols, means) if len(means) < k else None
        )
        if new_centroid is None and len(means) == len(centroids):
            candidate = (centroids, [cluster.size for cluster in clusters], means)
        else:
            candidate = None
        centroids = means if new_centroid is None else np.vstack([means, new_centroid])
    raise RuntimeError(
        f"k-means did not settle within {MAX_PASSES} passes; raise the tolerance."
    )


def _farthest_point(
    points_df: DataFrame, scaled_cols: Sequence[str], centroids: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster.

    Returns None if every point coincides with a centroid.
    """
    min_distance_sql = f"array_min({_squared_distances_sql(scaled_cols, centroids)})"
    distance, *point = points_df.selectExpr(
        f"max(struct({min_distance_sql}, {', '.join(scaled_cols)}))"
    ).first()[0]
    return point if distance > ZERO_DISTANCE_TOLERANCE else None
