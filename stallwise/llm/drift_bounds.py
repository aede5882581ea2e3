"""Reassign points after a k-means centroid update, using distance bounds to skip full scans.

Based on Ryšavý and Hamerly, "Geometric Methods to Accelerate k-means Algorithms" (2016). Each point
keeps a lower bound on its distance to all centroids but its own. When a centroid moves, the
triangle inequality subtracts its full drift from that bound, although only points directly in its
direction of movement get that much closer. A tighter update uses each cluster's bounding sphere:
the plane through the sphere's centre and the centroid's two positions gives the points' minimum
offset from the line of movement. Bounds that become loose over many iterations are refreshed from
the distances between centroids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Relative safety margin on the bounds, so that floating-point rounding can only cause an
# unnecessary scan.
_TOLERANCE = 1e-6
_CENTROIDS_PER_BATCH = 256


@dataclass(frozen=True)
class Assignment:
    """Each point's ``cluster``, exact squared ``distance`` to its centroid and ``lower`` bound."""

    cluster: np.ndarray
    distance: np.ndarray
    lower: np.ndarray


def approach_bounds(
    old_centroids: np.ndarray, new_centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on how much closer each centroid has moved to each cluster's points.

    Entry ``[i, j]`` covers centroid *j* and any point in the bounding sphere of cluster *i*.

    Measured from the midpoint of the move, let ``projection`` be a point's component along the
    move and ``angle`` its angle to it. The squared distances to the two centroid positions differ
    by ``2 * drift * projection``. The distances sum to at least the drift, and to at least twice
    the point's distance from the midpoint, so they differ by at most ``2 * projection`` and at most
    ``drift * cos(angle)``. Within a sphere the angle is smallest along a tangent from the midpoint.
    """
    centres = old_centroids.astype(float)
    shifts = (new_centroids - old_centroids).astype(float)
    bounds = np.zeros((len(old_centroids), len(old_centroids)))
    for j in np.flatnonzero(shifts.any(axis=1)):
        drift = np.linalg.norm(shifts[j])
        direction = shifts[j] / drift
        from_midpoint = centres - (centres[j] + shifts[j] / 2)
        projection = from_midpoint @ direction
        perp_dist = np.linalg.norm(
            from_midpoint - np.outer(projection, direction), axis=1
        )
        sq_dist = projection**2 + perp_dist**2
        intersects_ray = (sq_dist <= radii**2) | (
            (perp_dist <= radii) & (projection > 0)
        )
        tangent = np.sqrt(np.maximum(sq_dist - radii**2, 0))
        cosine = np.divide(
            projection * tangent + perp_dist * radii,
            sq_dist,
            out=np.ones(len(radii)),
            where=~intersects_ray,
        )
        max_decrease = np.minimum(drift * cosine, 2 * (projection + radii))
        bounds[:, j] = np.clip(max_decrease, 0, drift) + drift * _TOLERANCE
    np.fill_diagonal(bounds, 0)
    return bounds


def nearest_centroid_distances(centroids: np.ndarray) -> np.ndarray:
    """Return a lower bound on each centroid's distance to the nearest other centroid."""
    batches = np.array_split(centroids, len(centroids) // _CENTROIDS_PER_BATCH + 1)
    return np.concatenate(
        [assign_by_full_scan(batch, centroids).lower for batch in batches]
    )


def assign_by_full_scan(points: np.ndarray, centroids: np.ndarray) -> Assignment:
    """Assign integer points by exact distance to every centroid. Ties go to the lowest index."""
    sq_dists = _squared_norms(points)[:, None] + _squared_norms(centroids)
    # Floating-point products are much faster, and exact as long as every sum fits in 53 bits.
    dtype = float if sq_dists.max(initial=0) < 2**53 else np.int64
    sq_dists -= 2 * (points.astype(dtype) @ centroids.T.astype(dtype)).astype(np.int64)
    rows = np.arange(len(points))
    nearest = sq_dists.argmin(axis=1)
    lower_bounds = np.sqrt(sq_dists) * (1 - _TOLERANCE)
    lower_bounds[rows, nearest] = np.inf
    return Assignment(nearest, sq_dists[rows, nearest], lower_bounds.min(axis=1))


def reassign(
    points: np.ndarray,
    labels: np.ndarray,
    lower_bounds: np.ndarray,
    centroids: np.ndarray,
    bound_decrements: np.ndarray,
    centroid_dists: np.ndarray,
) -> tuple[Assignment, np.ndarray]:
    """Return the assignment to the updated centroids and a mask of points that needed a full scan.

    ``bound_decrements`` is the amount to subtract from each cluster's lower bounds, and
    ``centroid_dists`` is the result of :func:`nearest_centroid_distances` after the update.
    """
    sq_dist = _squared_norms(points - centroids[labels])
    lower_bounds = np.maximum(
        lower_bounds - bound_decrements[labels],
        centroid_dists[labels] - np.sqrt(sq_dist),
    )
    assignment = Assignment(labels.copy(), sq_dist, lower_bounds)
    needs_scan = np.sqrt(sq_dist) >= assignment.lower
    scanned = assign_by_full_scan(points[needs_scan], centroids)
    for name, values in vars(scanned).items():
        getattr(assignment, name)[needs_scan] = values
    return assignment, needs_scan


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
