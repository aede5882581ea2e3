"""K-means clustering of embeddings, using integers so results do not depend on partitioning.

Vectors are never shuffled. Each iteration reads the vectors and their distance bounds from the last
checkpoint, and rescans only those whose assignment the bounds cannot confirm (see
``drift_bounds``). Only per-centroid aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import encode_varints, decode_varints
from stallwise.llm.drift_bounds import (
    approach_bounds,
    nearest_centroid_distances,
    reassign,
    assign_by_full_scan,
)
from stallwise.llm.frames import Columns, discard, map_batches, checkpoint_and_cleanup
from stallwise.operators.columns import require_columns
from stallwise.operators.small import create_local_dataframe, collect_settings_rows

# Centroids are capped because they are broadcast and the driver computes their pairwise bounds.
MAX_CLUSTERS = 4096
MAX_CENTROID_ELEMENTS = 1 << 22

_ELEMENTS_PER_BATCH = 1 << 21
_STATE_SCHEMA = (
    "vec_id long, point binary, cluster int, distance long, lower double, scans int"
)
_CENTROIDS_SCHEMA = "cluster int, centroid array<long>, size long, inertia long"


@dataclass(frozen=True)
class Clustering:
    """The result of :func:`cluster_vectors`.

    ``members`` has each vector's ``vec_id``, ``cluster``, squared ``distance`` and ``scans``, the
    number of times it was compared against all centroids. ``centroids`` has each ``cluster`` with
    its ``centroid``, ``size`` and ``inertia``, in at most ``MAX_CLUSTERS`` rows.
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int


@dataclass(frozen=True)
class _ClusterStats:
    sums: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    radii: np.ndarray


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int = 16,
    max_iterations: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> Clustering:
    """Cluster the ``embedding`` of each ``vec_id``, quantizing components to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid, with ties going to the lower cluster id,
    and updates each non-empty cluster's centroid to the floor of its mean. The returned assignments
    use the final centroids.

    Vectors are dropped if they are null, do not have ``dimensions`` components, or contain a null
    or non-finite value. Rows are not deduplicated. During initialization, null ids sort last and
    duplicate ids are ordered by vector. Fewer than ``n_clusters`` vectors yield fewer centroids,
    and empty input yields an empty result. Other columns are ignored. Components large enough for
    a squared distance to overflow 63 bits raise an error.
    """
    if (
        not 0 < n_clusters <= MAX_CLUSTERS
        or not 0 < n_clusters * dimensions <= MAX_CENTROID_ELEMENTS
    ):
        raise InputError(
            f"use 1 to {MAX_CLUSTERS} centroids, {MAX_CENTROID_ELEMENTS} cells in all"
        )
    spark = embeddings.sparkSession
    valid_df = _filter_valid_vectors(embeddings, dimensions)
    centroids = _init_centroids(valid_df, n_clusters, dimensions, scale, seed)
    state = checkpoint_and_cleanup(_assign_initial_clusters(valid_df, centroids, scale))
    stats = _aggregate_cluster_stats(state, centroids)
    for _ in range(max_iterations):
        means = stats.sums // np.maximum(stats.sizes, 1)[:, None]
        new_centroids = np.where(stats.sizes[:, None] > 0, means, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        drift_bounds = approach_bounds(centroids, new_centroids, stats.radii).max(
            axis=1
        )
        prev_state = state
        state = checkpoint_and_cleanup(
            _reassign_clusters(state, new_centroids, drift_bounds)
        )
        discard(prev_state)
        centroids = new_centroids
        stats = _aggregate_cluster_stats(state, new_centroids)

    sizes = stats.sizes.tolist()
    inertias = stats.inertias.tolist()
    rows = zip(range(len(centroids)), centroids.tolist(), sizes, inertias)
    members = state.select("vec_id", "cluster", "distance", "scans")
    return Clustering(
        members, create_local_dataframe(spark, rows, _CENTROIDS_SCHEMA), sum(inertias)
    )


def assign_vectors(
    embeddings: DataFrame, centroids: DataFrame, scale: int = 64
) -> DataFrame:
    """Assign vectors to existing ``centroids``, returning ``vec_id``, ``cluster`` and ``distance``.

    Centroids are not updated and no shuffle is needed. Vectors are filtered and quantized as in
    :func:`cluster_vectors`.
    """
    rows = sorted(
        collect_settings_rows(
            centroids.select("cluster", "centroid"), MAX_CLUSTERS, "centroids"
        )
    )
    if not rows or [row.cluster for row in rows] != list(range(len(rows))):
        raise InputError("the centroids must be numbered from 0, without gaps")
    points = np.array([row.centroid for row in rows], np.int64)
    assigned = _assign_initial_clusters(
        _filter_valid_vectors(embeddings, points.shape[1]), points, scale
    )
    return assigned.select("vec_id", "cluster", "distance")


def _filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Keep vectors with exactly ``dimensions`` components, all non-null and finite.

    Spark orders NaN above infinity, so checking the min and max catches every non-finite value.
    """
    require_columns(embeddings, ["vec_id", "embedding"], "the embeddings")
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return vectors.filter(
        (F.array_size("vector") == dimensions)
        & (F.array_size(F.array_compact("vector")) == dimensions)
        & (F.array_max("vector") < math.inf)
        & (F.array_min("vector") > -math.inf)
    )


def _init_centroids(
    valid_df: DataFrame, n_clusters: int, dimensions: int, scale: int, seed: int
) -> np.ndarray:
    sort_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled_rows = (
        valid_df.orderBy(sort_hash.asc_nulls_last(), "vector")
        .limit(n_clusters)
        .collect()
    )
    return _quantize(np.array([row.vector for row in sampled_rows]), dimensions, scale)


def _quantize(components: np.ndarray, dimensions: int, scale: int) -> np.ndarray:
    max_magnitude = math.isqrt((2**63 - 1) // dimensions) // 2 / scale
    if np.abs(components).max(initial=0) > max_magnitude:
        raise InputError(
            f"a component is beyond {max_magnitude:g}; scale the vectors down"
        )
    return np.floor(components * scale).astype(np.int64).reshape(-1, dimensions)


def _assign_initial_clusters(
    valid_df: DataFrame, centroids: np.ndarray, scale: int
) -> DataFrame:
    centroids_bc = valid_df.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches, centroids_bc.value):
            points = _quantize(
                batch["vector"].flatten().to_numpy(), centroids_bc.value.shape[1], scale
            )
            yield vars(assign_by_full_scan(points, centroids_bc.value)) | {
                "vec_id": batch["vec_id"],
                "point": _encode_points(points),
                "scans": np.ones(len(points), np.int32),
            }

    return map_batches(valid_df, assign, _STATE_SCHEMA)


def _reassign_clusters(
    state: DataFrame, centroids: np.ndarray, drift_bounds: np.ndarray
) -> DataFrame:
    centroids_bc = state.sparkSession.sparkContext.broadcast(centroids)
    bounds = drift_bounds, nearest_centroid_distances(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_batches(batches, centroids_bc.value):
            previous = batch["cluster"].to_numpy(), batch["lower"].to_numpy()
            assignments, scanned = reassign(
                _decode_points(batch["point"]), *previous, centroids_bc.value, *bounds
            )
            yield vars(assignments) | {
                "vec_id": batch["vec_id"],
                "point": batch["point"],
                "scans": batch["scans"].to_numpy() + scanned,
            }

    return map_batches(state, assign, _STATE_SCHEMA)


def _aggregate_cluster_stats(state: DataFrame, centroids: np.ndarray) -> _ClusterStats:
    """Compute each cluster's component sums, size, inertia and radius.

    Each task pre-aggregates to one row per cluster, with size and inertia appended to the sums.
    """
    n_clusters, dimensions = centroids.shape

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((n_clusters, dimensions + 2), np.int64)
        max_distance = np.zeros(n_clusters, np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            distance = batch["distance"].to_numpy()
            terms = [_decode_points(batch["point"]), np.ones_like(distance), distance]
            np.add.at(sums, cluster, np.column_stack(terms))
            np.maximum.at(max_distance, cluster, distance)
        nonempty = np.flatnonzero(sums[:, dimensions])
        yield {
            "cluster": nonempty,
            "sums": list(sums[nonempty]),
            "farthest": max_distance[nonempty],
        }

    aggregates = (
        map_batches(
            state, aggregate_partition, "cluster int, sums array<long>, farthest long"
        )
        .select("cluster", "farthest", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum("part"), F.max("farthest"))
        .toArrow()
    )
    cluster, position, total, max_distance = (
        column.to_numpy() for column in aggregates.columns
    )
    sums = np.zeros((n_clusters, dimensions + 2), np.int64)
    radii = np.zeros(n_clusters)
    sums[cluster, position], radii[cluster] = total, np.sqrt(max_distance)
    return _ClusterStats(
        sums[:, :dimensions], sums[:, dimensions], sums[:, dimensions + 1], radii
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_ELEMENTS_PER_BATCH // max(centroids.shape), 1)
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
        )


def _encode_points(points: np.ndarray) -> pa.Array:
    """Encode points as ZigZag varints, so small components of either sign take one byte."""
    return encode_varints(
        (points << 1 ^ points >> 63).ravel(), np.full(len(points), points.shape[1])
    )


def _decode_points(encoded: pa.Array) -> np.ndarray:
    zigzag = decode_varints(encoded)
    return (zigzag >> 1 ^ -(zigzag & 1)).reshape(len(encoded), -1)
