"""Tests for k-means clustering, cluster metrics and PCA against NumPy reference implementations."""

import numpy as np
import pytest

from sunwake.errors import MissingInputError
from sunwake.learning import kmeans
from sunwake.learning.regimes import (
    REGIME_FEATURES,
    REGIME_NAMES,
    RegimeModel,
    RegimeFeatureSpace,
)
from sunwake.plans import regimes
from sunwake.plans.inputs import SAMPLE_ID, load_archive
from sunwake.plans.regimes_sql import STANDARDIZED_FEATURES
from tests.comparison import run_sql

FEATURES = list(REGIME_FEATURES)


def to_pandas(df, index_col):
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


@pytest.fixture
def points(data_dir):
    table = run_sql(f"{STANDARDIZED_FEATURES} ORDER BY sample_id", data_dir)
    return table.to_pandas()[FEATURES].to_numpy()


@pytest.fixture
def stored(data_dir):
    table = run_sql("FROM regime_centers ORDER BY cluster_id", data_dir)
    return table.to_pandas().set_index("cluster_id")[FEATURES]


def squared_distances(points, centers):
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def fit_lloyd_kmeans(points, centers):
    centers, labels = centers.copy(), None
    for _ in range(300):
        labels, previous_labels = (
            squared_distances(points, centers).argmin(axis=1),
            labels,
        )
        for cluster in np.unique(labels):
            centers[cluster] = points[labels == cluster].mean(axis=0)
        if np.array_equal(labels, previous_labels):
            break
    return centers, labels


def min_inertia(points, k):
    rng = np.random.default_rng(k)
    fits = (
        fit_lloyd_kmeans(points, rng.choice(points, k, replace=False))[0]
        for _ in range(10)
    )
    return min(squared_distances(points, centers).min(axis=1).sum() for centers in fits)


def exact_silhouettes(points, labels):
    membership = labels[:, None] == np.unique(labels)
    sq_norms = (points**2).sum(axis=1)
    chunks = np.array_split(np.arange(len(points)), 50)
    sq_distances = (
        sq_norms[idx, None] + sq_norms - 2 * points[idx] @ points.T for idx in chunks
    )
    distance_sums = np.vstack(
        [np.sqrt(chunk.clip(0)) @ membership for chunk in sq_distances]
    )
    cluster_size = membership @ membership.sum(axis=0)
    intra_dist = distance_sums[membership] / (cluster_size - 1).clip(1)
    inter_dist = np.where(
        membership, np.inf, distance_sums / membership.sum(axis=0)
    ).min(axis=1)
    return np.where(
        cluster_size > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def test_three_regime_inertia_is_comparable_to_reference(spark, data_dir, points):
    actual = to_pandas(regimes.kmeans_three_regimes(spark, data_dir), "sample_id")
    means = np.array(
        [points[actual.cluster_id == cluster].mean(axis=0) for cluster in range(3)]
    )
    expected_distances = np.linalg.norm(points - means[actual.cluster_id], axis=1)
    np.testing.assert_allclose(
        np.sqrt(actual.squared_distance), expected_distances, atol=0.05
    )
    assert actual.squared_distance.sum() <= 1.02 * min_inertia(points, 3)


def test_k_sweep_metrics_match_reference(spark, data_dir, points):
    sweep = to_pandas(regimes.kmeans_k_sweep(spark, data_dir), "k")
    assert list(sweep.index) == list(range(2, 11))
    assert list(sweep.index[sweep.is_best]) == [sweep.silhouette.idxmax()]
    for k, row in sweep.iterrows():
        sq_distances = squared_distances(points, np.stack(row.centers))
        assert len(np.unique(sq_distances.argmin(axis=1))) == k
        assert row.inertia == pytest.approx(sq_distances.min(axis=1).sum())
        exact = exact_silhouettes(points, sq_distances.argmin(axis=1)).mean()
        assert row.silhouette == pytest.approx(exact, abs=0.01)
    assert all(sweep.inertia[k] <= 1.05 * min_inertia(points, k) for k in (2, 6, 10))


def test_ten_initializations_per_k_converge_on_full_dataset(
    spark, data_dir, points, monkeypatch
):
    original_refine, results = kmeans.refine, []

    def refine_spy(blocks, initializations, settings):
        results.append(original_refine(blocks, initializations, settings))
        return results[-1]

    monkeypatch.setattr(kmeans, "refine", refine_spy)
    RegimeFeatureSpace.of(load_archive(spark, data_dir), SAMPLE_ID).sweep([3, 6])
    assert [len(fit.centers) for fit in results[0]] == [3] * 10 + [6] * 10
    for centers, sizes in results[0]:
        labels = squared_distances(points, centers).argmin(axis=1)
        means = [
            points[labels == cluster].mean(axis=0) for cluster in range(len(centers))
        ]
        assert sizes.sum() == len(points) and ((means - centers) ** 2).sum() < 1e-3


def test_regime_discovery_assigns_cluster_id_and_name_to_every_sample(
    spark, awkward_dir
):
    actual = to_pandas(regimes.discover_wind_regimes(spark, awkward_dir), "sample_id")
    (k,) = actual.k.unique()
    assert len(actual) == 700 and set(actual.cluster_id) == set(range(k))
    names = [*REGIME_NAMES, *(f"Cluster {cluster}" for cluster in range(3, k))]
    assert list(actual.cluster_name) == [
        names[cluster] for cluster in actual.cluster_id
    ]


def test_refit_matches_reference_lloyd_kmeans(spark, data_dir, points, stored):
    centers, labels = fit_lloyd_kmeans(points, stored.to_numpy())
    refitted = to_pandas(regimes.refit_regime_centers(spark, data_dir), "cluster_id")
    assert list(refitted.index) == list(stored.index)
    assert list(refitted.sample_count) == list(
        np.bincount(labels, minlength=len(stored))
    )
    np.testing.assert_allclose(refitted[FEATURES], centers, atol=1e-9)
    np.testing.assert_allclose(
        refitted["shift"], np.linalg.norm(centers - stored, axis=1)
    )


def test_silhouette_scores_approximate_exact_values(spark, data_dir, points, stored):
    labels = stored.index.to_numpy()[
        squared_distances(points, stored.to_numpy()).argmin(axis=1)
    ]
    exact = exact_silhouettes(points, labels)
    rows = regimes.regime_silhouette(spark, data_dir).collect()
    assert [row.cluster_id for row in rows] == list(np.unique(labels))
    for cluster, size, silhouette, overall in rows:
        assert size == (labels == cluster).sum()
        assert silhouette == pytest.approx(exact[labels == cluster].mean(), abs=0.01)
        assert overall == pytest.approx(exact.mean(), abs=0.01)


def test_pca_components_and_projections_match_svd(spark, data_dir, points, stored):
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    loadings = regimes.principal_components(spark, data_dir).toArrow()
    assert loadings["feature"].to_pylist() == FEATURES * 2
    np.testing.assert_allclose(loadings["loading"], axes.ravel(), atol=1e-9)
    ratios = singular_values[:2] ** 2 / (singular_values**2).sum()
    np.testing.assert_allclose(
        loadings["explained_variance_ratio"], ratios.repeat(len(FEATURES))
    )
    projected = to_pandas(
        regimes.project_samples_and_centers(spark, data_dir), "sample_id"
    )
    np.testing.assert_allclose(projected[["pc1", "pc2"]], points @ axes.T, atol=1e-9)
    centers = stored.loc[projected.cluster_id] @ axes.T
    np.testing.assert_allclose(
        projected[["center_pc1", "center_pc2"]], centers, atol=1e-9
    )


def test_rare_points_among_duplicates_form_separate_clusters(spark):
    speed_expr = "CASE id WHEN 1 THEN 401D WHEN 2 THEN 9000D ELSE 400D END AS sw_speed"
    space = RegimeFeatureSpace.of(
        spark.range(200_000).selectExpr("id", speed_expr), ["id"]
    )
    sizes = space.fit().assign(space.rows).groupBy("cluster_id").count()
    assert sorted(sizes.collect()) == [(0, 199_998), (1, 1), (2, 1)]


def test_separation_metrics_are_null_for_single_cluster(spark):
    space = RegimeFeatureSpace.of(
        spark.range(9).selectExpr("id", "double(id) AS sw_speed"), ["id"]
    )
    model = RegimeModel(space.scaling, [4, 5], np.array([[0.0], [99.0]]))
    assert space.silhouettes(model).collect() == [(4, 9, None, None)]
    assert space.separation(model).select("worst_ratio", "davies_bouldin").first() == (
        None,
        None,
    )


def test_clustering_requires_at_least_one_feature(spark):
    with pytest.raises(MissingInputError, match="None of the regime features"):
        RegimeFeatureSpace.of(spark.range(3), ["id"])
