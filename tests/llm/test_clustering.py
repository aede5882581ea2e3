"""Tests comparing k-means with distance bounds against a brute-force reference."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.clustering import assign_vectors, cluster_vectors
from stallwise.llm.drift_bounds import (
    approach_bounds,
    nearest_centroid_distances,
    reassign,
    assign_by_full_scan,
)
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows

EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 0.0],
    [0.0, 0.0, 0.0],
]


def embeddings(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["cluster", "vector", "distance", "point"], F.lit("extra")
    )
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(conflicting_columns).repartition(3)


def reference_kmeans(rows, clusters, rounds, scale):
    def get_sampling_key(row):
        digest = (
            "z"
            if row[0] is None
            else hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()
        )
        return digest, row[1]

    points = [
        (vec_id, [math.floor(scale * x) for x in vector]) for vec_id, vector in rows
    ]
    centroids = [point for _, point in sorted(points, key=get_sampling_key)[:clusters]]

    def find_nearest_centroid(point):
        sq_distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        ]
        return sq_distances.index(min(sq_distances)), min(sq_distances)

    for _ in range(rounds):
        assignments = [(find_nearest_centroid(point)[0], point) for _, point in points]
        for cluster in range(len(centroids)):
            if members := [point for label, point in assignments if label == cluster]:
                centroids[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


@pytest.mark.parametrize("dimensions", [1, 2, 3, 8])
def test_distance_decrease_is_bounded_for_points_within_cluster_radius(dimensions):
    rng = np.random.default_rng(dimensions)
    before = rng.integers(-60, 60, (30, dimensions))
    after = before + rng.integers(-15, 16, before.shape) * (rng.random((30, 1)) < 0.9)
    radii = rng.random(30) * 40 * (rng.random(30) < 0.9)
    bounds = approach_bounds(before, after, radii)

    offsets = rng.normal(size=(30, 2000, 1, dimensions))
    offsets /= np.linalg.norm(offsets, axis=3, keepdims=True)
    offsets *= rng.choice([1, 1, 0.7, 0.2], (30, 2000, 1, 1))
    points = before[:, None, None] + offsets * radii[:, None, None, None]
    decreases = np.linalg.norm(points - before, axis=3) - np.linalg.norm(
        points - after, axis=3
    )
    off_diagonal = ~np.eye(30, dtype=bool)
    assert (decreases.max(axis=1) <= bounds + 1e-9)[off_diagonal].all()
    assert (
        bounds[off_diagonal].mean()
        < 0.7 * np.linalg.norm(after - before, axis=1).mean()
    )


def test_tight_bounds_avoid_scans_for_perpendicular_centroid_drift():
    before = np.array([[0, 0], [100, 0]])
    after = np.array([[0, 0], [100, 95]])
    points = np.random.default_rng(12).integers(-7, 8, (200, 2))
    initial = assign_by_full_scan(points, before)
    tight_bounds = approach_bounds(before, after, np.array([10.0, 0.0])).max(axis=1)
    scan_counts = [
        reassign(
            points, initial.cluster, initial.lower, after, drift_bounds, np.zeros(2)
        )[1].sum()
        for drift_bounds in (tight_bounds, np.array([95.0, 0.0]))
    ]
    assert scan_counts[0] == 0 and scan_counts[1] > 50


@pytest.mark.parametrize(
    ("clusters", "rounds", "scale"), [(7, 5, 64), (9, 3, 1), (1, 2, 64)]
)
def test_clusters_match_reference_kmeans(spark, clusters, rounds, scale):
    rng = np.random.default_rng(clusters)
    points = rng.normal(size=(500, 2)) / 2 + rng.integers(-1, 2, (500, 2)) * 3
    rows = [*enumerate(points.tolist()), (None, [9.0, 9.0]), *[(7, [-0.01, 0.5])] * 250]
    invalid_rows = list(enumerate(EDGE_CASE_VECTORS, 1000))
    result = cluster_vectors(
        embeddings(spark, rows + invalid_rows), clusters, rounds, 2, scale
    )

    members, centroids = reference_kmeans(rows, clusters, rounds, scale)
    assert_same_rows(result.members.drop("scans"), members)
    distances = [[d for _, label, d in members if label == n] for n in range(clusters)]
    expected = [
        (n, centroids[n], len(dists), sum(dists)) for n, dists in enumerate(distances)
    ]
    assert_same_rows(result.centroids, expected)
    assert result.inertia == sum(map(sum, distances))
    assert result.members.agg(F.avg("scans")).first()[0] < 1 + 0.8 * rounds
    assert_same_rows(
        assign_vectors(embeddings(spark, rows + invalid_rows), result.centroids, scale),
        members,
    )


@pytest.mark.parametrize("extent", [4, 10**9], ids=["many ties", "beyond doubles"])
def test_bounds_preserve_exact_assignments_across_centroid_updates(extent):
    rng = np.random.default_rng(extent)
    points, centroids = (
        rng.integers(-extent, extent, (count, 2)) for count in (2000, 6)
    )
    assignments, n_scans = assign_by_full_scan(points, centroids), 0
    for _ in range(25):
        new_centroids = centroids + rng.integers(-1, 2, centroids.shape) * (
            extent // 100 + 1
        )
        radii = np.sqrt(
            [
                assignments.distance[assignments.cluster == n].max(initial=0)
                for n in range(6)
            ]
        )
        bounds = approach_bounds(centroids, new_centroids, radii).max(
            axis=1
        ), nearest_centroid_distances(new_centroids)
        assignments, scanned = reassign(
            points, assignments.cluster, assignments.lower, new_centroids, *bounds
        )
        sq_distances = ((points[:, None] - new_centroids) ** 2).sum(axis=2)
        assert np.array_equal(assignments.cluster, sq_distances.argmin(axis=1))
        assert np.array_equal(assignments.distance, sq_distances.min(axis=1))
        centroids = new_centroids
        n_scans = n_scans + scanned.sum()
    assert n_scans < 25 * len(points) * (0.2 if extent > 4 else 1)


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (None, [2.0, -1.0])]]
)
def test_centroid_count_is_capped_at_vector_count(spark, rows):
    result = cluster_vectors(embeddings(spark, rows), dimensions=2)
    assert_same_rows(result.members.drop("scans"), reference_kmeans(rows, 16, 3, 64)[0])
    assert result.centroids.count() == len(rows)


def test_rejects_vectors_whose_distances_would_overflow(spark):
    with pytest.raises(InputError, match="scale the vectors down"):
        cluster_vectors(embeddings(spark, [(1, [1e30, 0.0])]), dimensions=2)
