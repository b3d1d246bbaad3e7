"""Queries that cluster samples into solar-wind regimes or analyze the stored regimes."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.jobs.cluster import REGIME_MODEL, discover_regimes
from sunwake.jobs.workspace import Workspace
from sunwake.learning import regimes
from sunwake.learning.components import PrincipalComponents
from sunwake.learning.regimes import RegimeModel, RegimeFeatureSpace
from sunwake.plans.inputs import SAMPLE_ID, load_archive
from sunwake.sources.storage import read_input


def _load_regime_space(spark: SparkSession, data_dir: str) -> RegimeFeatureSpace:
    return RegimeFeatureSpace.of(load_archive(spark, data_dir), SAMPLE_ID)


def _load_space_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[RegimeFeatureSpace, RegimeModel]:
    centers = read_input(spark, data_dir, "regime_centers")
    space = _load_regime_space(spark, data_dir)
    return space, RegimeModel.from_table(centers, space.scaling)


def _assign_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    space, model = _load_space_and_model(spark, data_dir)
    return model.assign(space.rows)


def standardize_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the 14 regime features with medians and scale them to zero mean and unit variance."""
    space = _load_regime_space(spark, data_dir)
    scaled_columns = space.scaling.columns()
    return space.rows.withColumns(scaled_columns).select("sample_id", *scaled_columns)


def discover_wind_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster samples into regimes, selecting k by silhouette score, and save the model."""
    return discover_regimes(
        load_archive(spark, data_dir), SAMPLE_ID, Workspace.at(spark, output)
    )


def kmeans_three_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a k-means model with the default k=3, and return the cluster assignments."""
    space = _load_regime_space(spark, data_dir)
    model = space.fit()
    workspace = Workspace.at(spark, output)
    model.save(spark, workspace.model(REGIME_MODEL))
    assignments = model.assign(space.rows).selectExpr(
        "sample_id", "int(cluster_id) AS cluster_id", "squared_distance"
    )
    workspace.report("regime_sizes", regimes.compute_regime_profiles(assignments))
    return assignments


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia, silhouette and Davies-Bouldin index for k=2 to 10, flagging the best k."""
    return _load_regime_space(spark, data_dir).sweep().scores


def refit_regime_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored cluster centers until the assignments converge."""
    space, model = _load_space_and_model(spark, data_dir)
    return space.refit(model)


def assign_nearest_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to the nearest stored cluster center and add the regime name."""
    columns = ("sample_id", "cluster_id", regimes.regime_name(), "squared_distance")
    return _assign_regimes(spark, data_dir).select(*columns)


def regime_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each stored regime's size and feature means, and save them as a report."""
    profiles = regimes.compute_regime_profiles(_assign_regimes(spark, data_dir))
    return Workspace.at(spark, output).report("regime_profiles", profiles)


def regime_flare_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flare count, major flare count and flare rate for each stored regime."""
    return regimes.compute_flare_rates(_assign_regimes(spark, data_dir))


def regime_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored regimes' scaled profiles for the eight most discriminative features."""
    return regimes.build_radar_profiles(
        regimes.compute_regime_profiles(_assign_regimes(spark, data_dir))
    )


def regime_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-cluster scatter and the Davies-Bouldin index for the stored regimes."""
    space, model = _load_space_and_model(spark, data_dir)
    return space.separation(model)


def regime_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Euclidean silhouette score for each stored regime and overall."""
    space, model = _load_space_and_model(spark, data_dir)
    return space.silhouettes(model)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the first two principal components of the regime features."""
    space = _load_regime_space(spark, data_dir)
    return PrincipalComponents.fit(space.rows, space.scaling).loadings(spark)


def project_samples_and_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sample and its stored cluster center onto the first two principal components."""
    space, model = _load_space_and_model(spark, data_dir)
    projected = model.place_on_map(
        space.rows, PrincipalComponents.fit(space.rows, space.scaling)
    )
    return projected.select(
        "sample_id", "cluster_id", "pc1", "pc2", "center_pc1", "center_pc2"
    )
