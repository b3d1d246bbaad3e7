"""K-means for multiple values of k and multiple initialisations at once.

Spark ML fits one initialisation at a time and does not accept initial centres, so a sweep over
nine values of k with ten initialisations would scan the data thousands of times. Here all
unconverged fits share each pass. A small weighted sample is used only to choose initial centres.
Every fit then runs on the full dataset until it converges or reaches the iteration limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from sunwake.learning.blocks import Block, CachedBlocks
from sunwake.schema import SEED

SEEDING_SAMPLE_ROWS = 4096


@dataclass(frozen=True)
class KMeansSettings:
    """K-means settings. A fit converges when its total squared centre shift is within ``tolerance``."""

    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = SEED


class Clustering(NamedTuple):
    """Cluster ``centers`` (one row each) and cluster ``sizes`` from the last iteration."""

    centers: np.ndarray
    sizes: np.ndarray

    @property
    def explained(self) -> float:
        """The explained sum of squares: the samples' total sum of squares minus the inertia."""
        return float(self.sizes @ (self.centers**2).sum(axis=1))


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared distances to each column of ``points``, with one row per centre."""
    return np.array(
        [((points - center[:, None]) ** 2).sum(axis=0) for center in centers]
    )


def membership_matrix(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return a boolean mask of nearest-centre assignments, with one row per centre.

    One matrix product assigns nearly all points; near-ties are resolved by computing distances
    directly. Exact ties go to the first centre.
    """
    scores = centers @ points
    scores -= (centers**2).sum(axis=1, keepdims=True) / 2
    members = scores >= scores.max(axis=0) - 1e-9
    if np.count_nonzero(members) > points.shape[1]:
        near_ties = np.flatnonzero(members.sum(axis=0) > 1)
        nearest = squared_distances(points[:, near_ties], centers).argmin(axis=0)
        members[:, near_ties] = nearest == np.arange(len(centers))[:, None]
    return members


def cluster_sums(
    points: np.ndarray, fits: Sequence[np.ndarray], weights: np.ndarray | float = 1.0
) -> tuple[np.ndarray, ...]:
    """For each set of centres, return one row per cluster: weighted feature sums, then count."""
    weighted_points = (np.vstack([points, np.ones(points.shape[1])]) * weights).T
    return tuple(
        membership_matrix(points, centers).astype(float) @ weighted_points
        for centers in fits
    )


def _run_lloyd_iterations(
    compute_sums: Callable[[list[np.ndarray]], Sequence[np.ndarray]],
    starts: Sequence[np.ndarray],
    settings: KMeansSettings,
) -> list[Clustering]:
    """Update each fit's centres to the cluster means until convergence, skipping empty clusters."""
    fits = [Clustering(centers, np.zeros(len(centers))) for centers in starts]
    unconverged = list(range(len(fits)))
    for _ in range(settings.max_iterations):
        if not unconverged:
            break
        indexed_sums = zip(
            unconverged,
            compute_sums([fits[index].centers for index in unconverged]),
            strict=True,
        )
        unconverged = []
        for index, sums in indexed_sums:
            old_centers = fits[index].centers
            sizes = sums[:, -1:]
            new_centers = np.divide(
                sums[:, :-1], sizes, out=old_centers.copy(), where=sizes > 0
            )
            fits[index] = Clustering(new_centers, sizes.ravel())
            if ((new_centers - old_centers) ** 2).sum() > settings.tolerance:
                unconverged.append(index)
    return fits


def refine(
    blocks: CachedBlocks, starts: Sequence[np.ndarray], settings: KMeansSettings
) -> list[Clustering]:
    """Run Lloyd's algorithm on all samples from each initialisation, one shared pass per iteration."""

    def compute_sums(fits: list[np.ndarray]) -> Sequence[np.ndarray]:
        return blocks.total(lambda block: cluster_sums(block[0], fits))

    return _run_lloyd_iterations(compute_sums, starts, settings)


def _sample_coreset(block: Block, rate: float) -> list[np.ndarray]:
    """Sample weighted points, favouring outliers so that small, distant clusters are represented.

    This is the lightweight coreset of Bachem et al. (2018) for standardised features.
    """
    points, random_values = block
    probabilities = np.minimum(1, rate * (1 + (points**2).mean(axis=0)) / 2)
    return [
        np.vstack([points, 1 / probabilities, random_values])[
            :, random_values < probabilities
        ]
    ]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with greedy k-means++, picking the lowest-inertia candidate at each step."""
    centers = []
    sq_distances = np.full(len(weights), np.inf)
    for _ in range(k):
        sampling_weights = (
            weights * sq_distances if centers and sq_distances.any() else weights
        )
        trials = 2 + int(math.log(k)) if centers else 1
        candidates = points.T[
            rng.choice(
                len(sampling_weights),
                trials,
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        candidate_sq_distances = np.minimum(
            sq_distances, squared_distances(points, candidates)
        )
        best_index = (candidate_sq_distances @ weights).argmin()
        centers.append(candidates[best_index])
        sq_distances = candidate_sq_distances[best_index]
    return np.array(centers)


def _find_farthest_point(
    block: Block, centers: np.ndarray
) -> tuple[float, list[float]]:
    sq_distances = squared_distances(block[0], centers).min(axis=0)
    return sq_distances.max(), block[0][:, sq_distances.argmax()].tolist()


def _fill_empty_clusters(
    blocks: CachedBlocks, fit: Clustering, settings: KMeansSettings
) -> Clustering:
    """Reinitialise each empty cluster at the farthest sample, unless all samples lie on a centre."""
    for _ in fit.centers:
        if fit.sizes.all():
            break
        sq_distance, point = blocks.total(
            partial(_find_farthest_point, centers=fit.centers), combine=max
        )
        if sq_distance < 1e-18:
            break
        centers = fit.centers.copy()
        centers[fit.sizes.argmin()] = point
        (fit,) = refine(blocks, [centers], settings)
    return fit


def fit_kmeans(
    blocks: CachedBlocks, counts: Sequence[int], settings: KMeansSettings
) -> list[np.ndarray]:
    """Fit k-means for each cluster count and return the centres of its lowest-inertia fit."""
    rate = SEEDING_SAMPLE_ROWS / blocks.row_count
    coreset = np.hstack(blocks.total(partial(_sample_coreset, rate=rate)))
    coreset = np.ascontiguousarray(coreset[:, coreset[-1].argsort()])
    points, weights = coreset[:-2], coreset[-2]
    compute_sums = partial(cluster_sums, points, weights=weights)
    starts = []
    for k in counts:
        rng = np.random.default_rng([settings.seed, k])
        initial_centers = [
            _init_kmeans_plus_plus(points, weights, k, rng)
            for _ in range(settings.starts)
        ]
        starts += [
            fit.centers
            for fit in _run_lloyd_iterations(compute_sums, initial_centers, settings)
        ]
    fits = sorted(refine(blocks, starts, settings), key=lambda fit: fit.explained)
    best_fit_by_k = {len(fit.centers): fit for fit in fits}
    return [
        _fill_empty_clusters(blocks, best_fit_by_k[k], settings).centers for k in counts
    ]
