"""K-means built on grouped aggregations, with two features that Spark ML's estimator lacks.

It accepts caller-supplied initial centres, which makes results independent of partitioning.
It also fits several clusterings at once, so comparing seven of them takes no more passes over
the data than fitting one. Every column of ``points`` is a coordinate. Only per-cluster
aggregates leave the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.draws import Draws
from sojourn.functions.literals import nested_literal

# One row per centre, one column per coordinate.
Centres = np.ndarray

MAX_ITERATIONS = 20
_ROUNDING_TOLERANCE = 1e-12


class ClusteringMetrics(NamedTuple):
    """Metrics for one clustering: sum of squared distances, mean silhouette and cluster sizes."""

    cost: float
    silhouette: float
    sizes: list[int]


def assign(
    rows: DataFrame, coordinates: Sequence[str], clusterings: Sequence[Centres]
) -> DataFrame:
    """Emit each row once per ``clustering`` with its ``nearest`` centre and ``squared_distance``.

    Ties go to the lowest centre index. Centres are passed as data rather than inlined constants,
    so the generated code is compiled once and reused in every iteration.
    """
    slots = range(max(map(len, clusterings)))
    exploded = rows.select(
        "*",
        F.posexplode(_flatten_clusterings(clusterings)).alias("clustering", "_centres"),
    )
    min_distance_sql = f"least({', '.join(f'to_{slot}' for slot in slots)}, NULL)"
    when_clauses = " ".join(f"WHEN to_{slot} THEN {slot}" for slot in slots)
    return (
        _with_distances(exploded, coordinates, slots)
        .selectExpr("*", f"{min_distance_sql} AS squared_distance")
        .selectExpr("*", f"CASE squared_distance {when_clauses} END AS nearest")
    )


def _flatten_clusterings(clusterings: Sequence) -> Column:
    """Build a nested array literal with one flattened array per clustering."""
    return nested_literal(
        [np.ravel(values).tolist() for values in clusterings], "array<array<double>>"
    )


def _with_distances(
    rows: DataFrame, coordinates: Sequence[str], slots: range
) -> DataFrame:
    """Add the squared distance to each of the row's ``_centres`` as ``to_0``, ``to_1`` and so on.

    Uses SQL strings because wide expressions are slow to build with the Python Column API.
    """

    def squared_distance(slot: int) -> str:
        indexed_cols = enumerate(coordinates, start=slot * len(coordinates))
        return " + ".join(
            f"pow({name} - get(_centres, {index}), 2D)" for index, name in indexed_cols
        )

    return rows.selectExpr(
        "*", *(f"{squared_distance(slot)} AS to_{slot}" for slot in slots)
    )


def run_lloyd(
    points: DataFrame,
    initial_centres: Sequence[Centres],
    max_iterations: int = MAX_ITERATIONS,
    keep_occupied: bool = False,
) -> list[Centres]:
    """Run Lloyd's algorithm from each initialization until convergence or ``max_iterations``.

    Cache ``points`` first. An empty cluster keeps its previous centre. With ``keep_occupied``,
    the clustering instead stops and returns the last centres that had no empty cluster.
    """
    centres = [np.array(initial, dtype=float) for initial in initial_centres]
    last_nonempty = list(centres)
    active_ids = list(range(len(centres)))
    mean = F.array(*map(F.avg, points.columns))
    # The extra pass checks whether the final update left any cluster empty.
    for _ in range(max_iterations + 1 if keep_occupied else max_iterations):
        if not active_ids:
            break
        assigned = assign(
            points, points.columns, [centres[run_id] for run_id in active_ids]
        )
        means = assigned.groupBy("clustering", "nearest").agg(mean).collect()
        for index, run_id in enumerate(list(active_ids)):
            cluster_means = {
                slot: centre
                for clustering, slot, centre in means
                if clustering == index
            }
            previous = centres[run_id]
            updated = np.array(
                [
                    _stabilize_centre(old, cluster_means.get(n, old))
                    for n, old in enumerate(previous)
                ]
            )
            has_empty_cluster = len(cluster_means) < len(previous)
            if not has_empty_cluster:
                last_nonempty[run_id] = previous
            if (keep_occupied and has_empty_cluster) or np.array_equal(
                updated, previous
            ):
                active_ids.remove(run_id)
            centres[run_id] = updated
    return last_nonempty if keep_occupied else centres


def _stabilize_centre(old: np.ndarray, new: Sequence[float]) -> Sequence[float]:
    """Ignore updates within rounding error, which could break ties between equal centres."""
    return (
        old
        if np.allclose(new, old, rtol=_ROUNDING_TOLERANCE, atol=_ROUNDING_TOLERANCE)
        else new
    )


def init_kmeans_plus_plus(points: DataFrame, k: int, seed: int) -> Centres:
    """Choose ``k`` distinct points by k-means++, or all of them if there are fewer.

    Any prefix of the result is a k-means++ initialization for a smaller ``k``. Each centre is the
    point with the smallest weighted, hash-based exponential draw. This samples in proportion to
    squared distance from the nearest centre chosen so far and is independent of partitioning.
    """
    features = F.array(*points.columns)
    rng = Draws(features, seed)
    centres: list[list[float]] = []
    for index in range(k):
        if centres:
            weighted = assign(points, points.columns, [np.array(centres)])
        else:
            weighted = points.withColumn("squared_distance", F.lit(1.0))
        sampling_key = F.try_divide(
            rng.exponential(f"centre:{index}", 1.0), "squared_distance"
        )
        next_centre = weighted.agg(F.min_by(features, sampling_key)).first()[0]
        if next_centre is None:
            break
        centres.append(next_centre)
    return np.array(centres).reshape(len(centres), len(points.columns))


def evaluate(
    points: DataFrame, clusterings: Sequence[Centres]
) -> list[ClusteringMetrics]:
    """Evaluate all clusterings in two passes. Each must have two or more clusters, none empty.

    Under squared Euclidean distance, a point's mean distance to a cluster is its distance to the
    cluster's mean plus the cluster's variance. This gives the exact silhouette score without
    computing pairwise distances.
    """
    coordinates = points.columns
    assigned = assign(points, coordinates, clusterings)
    clusters = sorted(
        assigned.groupBy("clustering", "nearest")
        .agg(
            F.count("*").alias("size"),
            F.sum("squared_distance").alias("cost"),
            F.array(*map(F.avg, coordinates)).alias("mean"),
            sum(map(F.var_pop, coordinates)).alias("variance"),
        )
        .collect()
    )
    sizes, costs, means, variances = (
        [
            [c[name] for c in clusters if c.clustering == n]
            for n in range(len(clusterings))
        ]
        for name in ("size", "cost", "mean", "variance")
    )
    silhouettes = _mean_silhouettes(assigned, coordinates, sizes, means, variances)
    return [
        ClusteringMetrics(sum(costs[n]), silhouettes[n], sizes[n])
        for n in range(len(clusterings))
    ]


def _mean_silhouettes(
    assigned: DataFrame,
    coordinates: Sequence[str],
    sizes: list,
    means: list,
    variances: list,
) -> dict[int, float]:
    """Return each clustering's mean silhouette. Lists are indexed by clustering, then cluster."""
    slots = range(max(map(len, sizes)))
    clustering = F.col("clustering")
    cluster_id = F.col("nearest")
    cluster_means = _flatten_clusterings(means)[clustering].alias("_centres")
    centre_distances = F.array(*(f"to_{slot}" for slot in slots))
    cluster_distances = F.zip_with(
        centre_distances,
        _flatten_clusterings(variances)[clustering],
        lambda a, b: a + b,
    )
    size = _flatten_clusterings(sizes)[clustering][cluster_id]
    distances = (
        assigned.select(*coordinates, clustering, cluster_id, cluster_means)
        .transform(_with_distances, coordinates, slots)
        .withColumn("to_clusters", cluster_distances)
        .select(
            clustering,
            F.try_divide(F.get("to_clusters", cluster_id) * size, size - 1).alias(
                "within"
            ),
            F.array_min(
                F.filter("to_clusters", lambda _, slot: slot != cluster_id)
            ).alias("between"),
        )
    )
    # A point in a singleton cluster has no intra-cluster distance and scores 0.
    silhouette = F.try_divide(
        F.col("between") - F.col("within"), F.greatest("between", "within")
    )
    return dict(
        distances.groupBy(clustering).agg(F.avg(F.zeroifnull(silhouette))).collect()
    )
