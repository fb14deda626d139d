"""Tests for client segmentation against a NumPy reference implementation of k-means."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pytest

from sojourn.operators import kmeans, segmentation
from sojourn.operators.clients import FEATURES, Scaling
from sojourn.plans.segments import queries
from sojourn.plans.statements import statement, prepend_dependency_ctes
from tests.helpers import assert_same_rows, run_sql, to_tuples


class ReferenceSegmentation(NamedTuple):
    """In-memory reference model for the deterministic segmentation."""

    profiles: list[tuple]
    mean: np.ndarray
    deviation: np.ndarray
    centres: np.ndarray

    def place(self, profile: tuple) -> tuple[int | None, float | None]:
        point = np.array(profile[1:6], dtype=float)
        if not np.isfinite(point).all():
            return None, None
        distances = np.linalg.norm(
            (point - self.mean) / self.deviation - self.centres, axis=1
        )
        return int(distances.argmin()), float(distances.min())

    def segments(self) -> dict[str | None, int | None]:
        return {profile[0]: self.place(profile)[0] for profile in self.profiles}

    def cost(self) -> float:
        return sum((self.place(profile)[1] or 0) ** 2 for profile in self.profiles)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def fit_in_memory(profiles: list[tuple]) -> ReferenceSegmentation:
    sorted_profiles = sorted(
        profiles, key=lambda profile: (profile[0] is None, profile[0])
    )
    features = np.array([profile[1:] for profile in sorted_profiles], dtype=float)
    features = features[np.isfinite(features).all(axis=1)]
    mean = features.mean(axis=0)
    stddev = features.std(axis=0, ddof=1)
    points = (features - mean) / stddev
    centroids = points[:4].copy()
    for _ in range(20):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return ReferenceSegmentation(
        profiles, mean, stddev, np.array(sorted(centroids.tolist()))
    )


def make_profiles(spark, points):
    rows = [(f"c{index:04d}", *point) for index, point in enumerate(points)]
    return spark.createDataFrame(rows, ["client_id", *FEATURES])


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fitted(data_dir):
    return fit_in_memory(to_tuples(run_sql(data_dir, statement("client_profiles"))))


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repeatable_segments_match_lloyds_algorithm(
    spark, settings, data_dir, fitted, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = [(*profile, fitted.place(profile)[0]) for profile in fitted.profiles]
    assert_same_rows(
        to_tuples(queries.segment_clients_repeatable(spark, data_dir)), expected
    )


def test_segment_profiles_average_client_features(spark, data_dir, fitted):
    features_by_segment = defaultdict(list)
    for profile in fitted.profiles:
        features_by_segment[fitted.place(profile)[0]].append(profile[1:])

    def mean(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) / len(non_null) if non_null else None

    expected = [
        (segment, len(rows), *map(mean, zip(*rows)))
        for segment, rows in features_by_segment.items()
    ]
    assert_same_rows(to_tuples(queries.segment_profiles(spark, data_dir)), expected)


def test_destination_mix_counts_each_reservation_once(spark, data_dir, fitted):
    sql = prepend_dependency_ctes(
        "SELECT destination, client_id, total_price FROM clean_reservations"
    )
    segments = fitted.segments()
    rows = [
        (row[0], segments[row[1]], *row[1:])
        for row in to_tuples(run_sql(data_dir, sql))
    ]
    expected = []
    for destination, segment in {row[:2] for row in rows}:
        group = [row for row in rows if row[:2] == (destination, segment)]
        share = len(group) / sum(row[0] == destination for row in rows)
        lift = share * len(rows) / sum(row[1] == segment for row in rows)
        clients = {row[2] for row in group} - {None}
        revenue = sum(row[3] for row in group)
        expected.append(
            (destination, segment, len(group), len(clients), revenue, share, lift)
        )
    assert_same_rows(
        to_tuples(queries.segment_destination_mix(spark, data_dir)), expected
    )


def test_assign_segments_uses_model_trained_before_cutoff(spark, data_dir, fitted):
    cutoff_clause = (
        "FROM reservations WHERE landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'\n"
    )
    sql = statement("client_profiles").replace("FROM reservations\n", cutoff_clause)
    prior_model = fit_in_memory(to_tuples(run_sql(data_dir, sql)))
    prior_segments = prior_model.segments()
    assert sum(p[1] for p in prior_model.profiles) < sum(p[1] for p in fitted.profiles)
    expected = [
        (p[0], prior_segments.get(p[0]), *prior_model.place(p)) for p in fitted.profiles
    ]
    assert_same_rows(to_tuples(queries.assign_segments(spark, data_dir)), expected)


def test_published_segments_meet_clustering_quality_thresholds(spark, data_dir, fitted):
    rows = to_tuples(queries.segment_clients(spark, data_dir))
    assert_same_rows([row[:6] for row in rows], fitted.profiles)
    assert all((row[6] is None) == (fitted.place(row)[0] is None) for row in rows)
    segmented = np.array([row[1:] for row in rows if row[6] is not None])
    points = (segmented[:, :5] - fitted.mean) / fitted.deviation
    labels = segmented[:, 5].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    distances = squared_distances(
        points, [points[labels == n].mean(axis=0) for n in range(4)]
    )
    assert (distances.argmin(axis=1) == labels).mean() > 0.95
    assert distances[np.arange(len(labels)), labels].sum() < 1.5 * fitted.cost()


def test_choose_segment_count_evaluates_k_from_two_to_eight(spark, data_dir, fitted):
    rows = sorted(queries.choose_segment_count(spark, data_dir).collect())
    n_clients = sum(segment is not None for segment in fitted.segments().values())
    assert [(row.k, row.n_clients) for row in rows] == [
        (k, n_clients) for k in range(2, 9)
    ]
    assert all(0 < row.cost < 5 * (n_clients - 1) for row in rows)
    assert all(1 <= row.smallest_segment <= n_clients / row.k for row in rows)
    assert rows[2].cost < 1.5 * fitted.cost()
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.silhouette)
    ]


def test_silhouette_matches_pairwise_reference(spark):
    points = np.vstack([np.random.default_rng(5).normal(size=(60, 2)), [[40.0, 40.0]]])
    centroid_sets = [points[:2], points[-4:]]
    results = kmeans.evaluate(
        spark.createDataFrame(points.tolist(), ["x", "y"]), centroid_sets
    )
    pairwise_distances = squared_distances(points, points)
    for centroids, metrics in zip(centroid_sets, results, strict=True):
        centroid_distances = squared_distances(points, centroids)
        labels, scores = centroid_distances.argmin(axis=1), []
        for distances, cluster in zip(pairwise_distances, labels):
            n_peers = (labels == cluster).sum() - 1
            inter_dist = min(
                distances[labels == other].mean() for other in set(labels) - {cluster}
            )
            intra_dist = distances[labels == cluster].sum() / max(n_peers, 1)
            scores.append(
                (inter_dist - intra_dist) / max(inter_dist, intra_dist)
                if n_peers
                else 0
            )
        assert metrics.silhouette == pytest.approx(np.mean(scores))
        assert metrics.cost == pytest.approx(centroid_distances.min(axis=1).sum())
        assert metrics.sizes == np.bincount(labels).tolist()


def test_recovers_synthetic_clusters(spark):
    noise = np.random.default_rng(2).normal(size=(200, 5))
    centroids = (
        np.array([[0, 0, 0, 0, 0], [1, 1, 0, 0, 1], [0, 1, 1, 1, 0], [1, 0, 1, 0, 0]])
        * 100
    )
    profiles = make_profiles(spark, (noise + np.tile(centroids, (50, 1))).tolist())
    for fit in (segmentation.fit, segmentation.fit_repeatable):
        labels = [
            row.segment for row in sorted(fit(profiles).assign(profiles).collect())
        ]
        assert sorted(labels[:4]) == [0, 1, 2, 3]
        assert labels == labels[:4] * 50
    assert (
        segmentation.compare_segment_counts(profiles).filter("is_best").first().k == 4
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, distinct):
    rare_points = [
        [1.0, 10.0 ** (-3 * index), 1.0, 1.0, 1.0] for index in range(distinct - 1)
    ]
    profiles = make_profiles(spark, [[1.0, 0.0, 1.0, 1.0, 1.0]] * 300 + rare_points)
    segments = (
        segmentation.fit(profiles)
        .assign(profiles)
        .select("avg_spend", "segment")
        .distinct()
    )
    assert sorted(row.segment for row in segments.collect()) == list(range(distinct))
    metrics = segmentation.compare_segment_counts(profiles)
    assert sorted(row.k for row in metrics.collect()) == list(range(2, distinct + 1))


def test_identical_initial_centroids_keep_stable_order(spark):
    profiles = make_profiles(
        spark, [[value, 1.0, 1.0, 1.0, 1.0] for value in (0.1, 0.1, 0.1, 0.7)]
    )
    assigned = segmentation.fit_repeatable(profiles).assign(profiles)
    assert [row.segment for row in sorted(assigned.collect())] == [0, 0, 0, 3]


def test_constant_feature_scales_to_zero_despite_rounding_error(spark):
    means_of_equal_values = [0.1, (0.1 + 0.1 + 0.1) / 3, 0.1]
    points = [
        [n + 1.0, mean, 5.0, 0.0, 1.0] for n, mean in enumerate(means_of_equal_values)
    ]
    profiles = make_profiles(spark, points)
    scaled = sorted(Scaling.fit(profiles).apply(profiles).collect())
    assert [row[1:] for row in scaled] == [
        (z, 0.0, 0.0, 0.0, 0.0) for z in (-1.0, 0.0, 1.0)
    ]
