"""Cluster cohesion and separation metrics: inertia, Davies-Bouldin index and silhouette.

The first two are exact. An exact Euclidean silhouette needs all pairwise distances, and Spark ML's
uses squared distances, so it is estimated in two stages. First, every sample's silhouette is
approximated from its distances to the centroids. Then exact silhouettes are computed for a bounded
random subset (the probes) against all samples, and each cluster's mean is corrected by the mean
approximation error of its probes.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from sunwake.learning.blocks import Block, CachedBlocks
from sunwake.learning.kmeans import cluster_sums, membership_matrix, squared_distances

PROBE_BATCH_SIZE = 64


class ClusterStats(NamedTuple):
    """Statistics for one clustering. Each field has one entry per non-empty cluster."""

    positions: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    centroids: np.ndarray
    inertia: np.ndarray | None = None
    scatter: np.ndarray | None = None

    def worst_ratios(self) -> np.ndarray | None:
        """Return per-cluster Davies-Bouldin ratios, whose mean is the index; None for one cluster."""
        if len(self.sizes) < 2:
            return None
        separation = np.sqrt(squared_distances(self.centroids.T, self.centroids))
        separation[separation == 0] = np.inf
        return ((self.scatter + self.scatter[:, None]) / separation).max(axis=1)


def _dispersion_sums(block: Block, shapes: Sequence[ClusterStats]) -> tuple:
    points, sums = block[0], []
    for stats in shapes:
        members = membership_matrix(points, stats.centers).astype(float)
        inertia = ((points - stats.centers.T @ members) ** 2).sum(axis=0)
        distance = np.sqrt(((points - stats.centroids.T @ members) ** 2).sum(axis=0))
        sums.append((members @ inertia, members @ distance))
    return tuple(sums)


def compute_cluster_stats(
    blocks: CachedBlocks, clusterings: Sequence[np.ndarray]
) -> list[ClusterStats]:
    """Compute ``ClusterStats`` for each set of centres in two shared passes over the data."""
    totals = blocks.total(lambda block: cluster_sums(block[0], clusterings))
    cluster_stats = []
    for centers, sums in zip(clusterings, totals, strict=True):
        non_empty = np.flatnonzero(sums[:, -1])
        sizes = sums[non_empty, -1].astype(np.int64)
        cluster_stats.append(
            ClusterStats(
                non_empty,
                centers[non_empty],
                sizes,
                sums[non_empty, :-1] / sizes[:, None],
            )
        )
    dispersions = blocks.total(partial(_dispersion_sums, shapes=cluster_stats))
    return [
        stats._replace(inertia=inertia, scatter=distance_sums / stats.sizes)
        for stats, (inertia, distance_sums) in zip(
            cluster_stats, dispersions, strict=True
        )
    ]


def _silhouettes(
    distances: np.ndarray, members: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from mean point-to-cluster distances that include the point itself."""
    cluster_size = sizes @ members
    intra_dist = (
        (distances * members).sum(axis=0)
        * cluster_size
        / np.maximum(cluster_size - 1, 1)
    )
    inter_dist = np.where(members, np.inf, distances).min(axis=0)
    return np.where(
        cluster_size > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist).clip(1e-300),
        0,
    )


def _approx_silhouette_sums(
    points: np.ndarray, members: np.ndarray, shape: ClusterStats
) -> np.ndarray:
    distances = np.sqrt(
        squared_distances(points, shape.centroids) + shape.scatter[:, None] ** 2
    )
    return members @ _silhouettes(distances, members, shape.sizes)


def _sample_probes(block: Block, shapes: Sequence[ClusterStats], count: int) -> tuple:
    (points, random_values), probes = block, []
    for stats in shapes:
        sampling_rates = count / len(stats.sizes) / stats.sizes
        probes.append(
            [
                points[
                    :,
                    random_values
                    < sampling_rates @ membership_matrix(points, stats.centers),
                ]
            ]
        )
    return tuple(probes)


def _distance_sums(
    points: np.ndarray, members: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Sum probe-to-point distances by cluster into an (n_clusters, n_probes) matrix."""
    right = np.vstack(
        [points, (points**2).sum(axis=0), np.ones(points.shape[1])], dtype="f4"
    )
    left = np.vstack(
        [-2 * probes, np.ones(probes.shape[1]), (probes**2).sum(axis=0)], dtype="f4"
    ).T
    weights, sums = members.T.astype("f4"), []
    for start in range(0, len(left), PROBE_BATCH_SIZE):
        sq_distances = left[start : start + PROBE_BATCH_SIZE] @ right
        sums.append(
            np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances) @ weights
        )
    return np.vstack(sums).T.astype(float)


def _silhouette_sums(
    block: Block, shapes: Sequence[ClusterStats], probes: np.ndarray
) -> tuple:
    """Return approximate silhouette sums and all probes' ``_distance_sums`` for each clustering."""
    points = block[0]
    members = [membership_matrix(points, stats.centers) for stats in shapes]
    approx_sums = map(partial(_approx_silhouette_sums, points), members, shapes)
    distances = _distance_sums(points, np.vstack(members), probes)
    end_offsets = np.cumsum([len(stats.sizes) for stats in shapes])
    return tuple(zip(approx_sums, np.split(distances, end_offsets[:-1]), strict=True))


def estimate_silhouettes(
    blocks: CachedBlocks, shapes: Sequence[ClusterStats], probe_count: int
) -> list[np.ndarray | None]:
    """Estimate each cluster's mean silhouette; None for clusterings with one non-empty cluster.

    A clustering's ``probe_count`` probes are allocated evenly across its clusters. The result is
    exact for clusters no larger than their allocation. Probes largely overlap between clusterings,
    so they are deduplicated and their distances are computed only once.
    """
    scorable_stats = [stats for stats in shapes if len(stats.sizes) > 1]
    if not scorable_stats:
        return [None] * len(shapes)
    probe_batches = blocks.total(
        partial(_sample_probes, shapes=scorable_stats, count=probe_count)
    )
    probe_sets = [np.hstack(batches) for batches in probe_batches]
    unique_probes, probe_indices = np.unique(
        np.hstack(probe_sets), axis=1, return_inverse=True
    )
    probe_indices = np.split(
        probe_indices, np.cumsum([probes.shape[1] for probes in probe_sets])[:-1]
    )
    totals = blocks.total(
        partial(_silhouette_sums, shapes=scorable_stats, probes=unique_probes)
    )
    estimates = []
    for stats, indices, (approx_sums, distance_sums) in zip(
        scorable_stats, probe_indices, totals, strict=True
    ):
        probes, distances = unique_probes[:, indices], distance_sums[:, indices]
        members = membership_matrix(probes, stats.centers)
        exact_sums = members @ _silhouettes(
            distances / stats.sizes[:, None], members, stats.sizes
        )
        correction = (
            exact_sums - _approx_silhouette_sums(probes, members, stats)
        ) / members.sum(axis=1).clip(1)
        estimates.append((approx_sums / stats.sizes + correction).clip(-1, 1))
    return [estimates.pop(0) if len(stats.sizes) > 1 else None for stats in shapes]
