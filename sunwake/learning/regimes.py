"""Clustering and profiling of solar-wind regimes: groups of samples with similar conditions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunwake.errors import MissingInputError
from sunwake.functions.numbers import percent, sql_double
from sunwake.learning.blocks import CachedBlocks
from sunwake.learning.cluster_quality import (
    ClusterStats,
    estimate_silhouettes,
    compute_cluster_stats,
)
from sunwake.learning.components import PrincipalComponents
from sunwake.learning.kmeans import KMeansSettings, fit_kmeans, refine
from sunwake.learning.scaling import FeatureScaler
from sunwake.operators.features import add_features
from sunwake.operators.olap import IS_FLARE, IS_MAJOR_FLARE
from sunwake.operators.reshape import (
    melt,
    slot_to_column_name,
    create_small_df,
    with_totals,
)
from sunwake.schema import double_columns_ddl, existing_columns
from sunwake.sources.storage import read_table, save_table

# The features that define a regime: nine measurements and five derived quantities.
REGIME_FEATURES = (
    "sw_speed",
    "proton_density",
    "imf_b_avg",
    "bz_gse",
    "flow_pressure",
    "temperature",
    "kp_index",
    "dst_index",
    "ae_index",
    "solar_wind_energy",
    "bz_magnitude",
    "imf_total",
    "dynamic_pressure",
    "temp_proxy",
)
# Regime names, indexed by cluster ID. Higher IDs fall back to "Cluster 3" and so on.
REGIME_NAMES = ("Quiet Solar Wind", "Moderate Solar Wind", "Turbulent / Storm-Prone")

DEFAULT_REGIMES = 3
REGIME_COUNTS = range(2, 11)
MAX_STORED_REGIMES = 256
RADAR_FEATURES = 8
SWEEP_PROBES = 768
PROBES_PER_REGIME = 768


@dataclass(frozen=True)
class RegimeCounts:
    """The inclusive range of candidate regime counts. Equal bounds fix the count."""

    fewest: int = min(REGIME_COUNTS)
    most: int = max(REGIME_COUNTS)

    def __post_init__(self) -> None:
        if not 2 <= self.fewest <= self.most <= MAX_STORED_REGIMES:
            raise ValueError(
                f"Numbers of regimes must ascend within 2 to {MAX_STORED_REGIMES}."
            )

    @property
    def choices(self) -> range:
        """The regime counts to evaluate."""
        return range(self.fewest, self.most + 1)


def regime_name() -> Column:
    """Return an expression that maps ``cluster_id`` to ``cluster_name``."""
    cases = " ".join(
        f"WHEN {cluster_id} THEN '{name}'"
        for cluster_id, name in enumerate(REGIME_NAMES)
    )
    return F.expr(
        f"CASE cluster_id {cases} ELSE 'Cluster ' || cluster_id END AS cluster_name"
    )


@dataclass(frozen=True)
class RegimeModel:
    """Standardised regime centres, ordered by cluster ID, and the scaler they were fitted with."""

    scaling: FeatureScaler
    ids: Sequence[int]
    centers: np.ndarray

    @classmethod
    def from_table(cls, centers: DataFrame, scaler: FeatureScaler) -> RegimeModel:
        """Build a model from a table of centres with a ``cluster_id`` and one column per feature."""
        rows = sorted(
            centers.select("cluster_id", *scaler.features).take(MAX_STORED_REGIMES + 1)
        )
        if not 0 < len(rows) <= MAX_STORED_REGIMES:
            raise ValueError(f"A regime model needs 1 to {MAX_STORED_REGIMES} centres.")
        return cls(
            scaler, [row[0] for row in rows], np.array([row[1:] for row in rows])
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster_id`` and ``squared_distance``. Ties go to the lowest ID."""
        self.scaling.check(df)
        scaled_columns = self.scaling.columns(prefix="scaled_")
        distances = {}
        for index, center in enumerate(self.centers):
            diffs = (
                f"({name} - {sql_double(coord)})"
                for name, coord in zip(scaled_columns, center, strict=True)
            )
            distances[f"to_{index}"] = F.expr(
                " + ".join(f"{diff} * {diff}" for diff in diffs)
            )
        cases = " ".join(
            f"WHEN to_{index} THEN {cluster_id}L"
            for index, cluster_id in enumerate(self.ids)
        )
        return (
            df.withColumns(scaled_columns)
            .withColumns(distances)
            .withColumn(
                "squared_distance", F.expr(f"least({', '.join(distances)}, NULL)")
            )
            .withColumn("cluster_id", F.expr(f"CASE squared_distance {cases} END"))
            .select(*df.columns, "cluster_id", "squared_distance")
        )

    def place_on_map(self, df: DataFrame, components: PrincipalComponents) -> DataFrame:
        """Assign rows to clusters and add the PCA coordinates of each row and its cluster centre."""
        projected_df = components.project(self.assign(df))
        for component, center_coords in enumerate(
            components.axes @ self.centers.T, start=1
        ):
            pairs = zip(self.ids, map(sql_double, center_coords), strict=True)
            cases = " ".join(
                f"WHEN {cluster_id} THEN {coord}" for cluster_id, coord in pairs
            )
            projected_df = projected_df.withColumn(
                f"center_pc{component}", F.expr(f"CASE cluster_id {cases} END")
            )
        return projected_df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the centres and their scaler, overwriting any existing model."""
        rows = zip(self.ids, *self.centers.T, strict=True)
        centers_df = create_small_df(
            spark,
            rows,
            f"cluster_id bigint, {double_columns_ddl(self.scaling.features)}",
        )
        save_table(centers_df.coalesce(1), f"{folder}/centers")
        self.scaling.save(spark, f"{folder}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RegimeModel:
        """Load a model written by ``save``."""
        centers_df = read_table(spark, f"{folder}/centers")
        return cls.from_table(
            centers_df, FeatureScaler.load(spark, f"{folder}/scaling")
        )


class SweepResult(NamedTuple):
    """The ``scores`` for every cluster count evaluated, and the ``best`` model."""

    scores: DataFrame
    best: RegimeModel


@dataclass(frozen=True)
class RegimeFeatureSpace:
    """Samples with their regime features before imputation, and the scaler that standardises them."""

    rows: DataFrame
    identity: Sequence[str]
    scaling: FeatureScaler
    settings: KMeansSettings = field(default_factory=KMeansSettings)

    @classmethod
    def of(
        cls,
        samples_df: DataFrame,
        key_columns: Sequence[str],
        settings: KMeansSettings | None = None,
    ) -> RegimeFeatureSpace:
        """Derive the regime features whose input columns are present, and fit a scaler to them."""
        features_df = add_features(samples_df, (), REGIME_FEATURES)
        features = existing_columns(features_df, REGIME_FEATURES)
        if not features:
            raise MissingInputError("None of the regime features is present.")
        return cls(
            features_df,
            key_columns,
            FeatureScaler.fit(features_df, features),
            settings or KMeansSettings(),
        )

    def _blocks(self, balance: bool = True) -> CachedBlocks:
        return CachedBlocks(
            self.rows, self.scaling.vector(), self.identity, balance=balance
        )

    def _fit(self, blocks: CachedBlocks, k_values: Sequence[int]) -> list[RegimeModel]:
        """Fit one model per k, numbering centres from quiet to active to match ``REGIME_NAMES``."""
        return [
            RegimeModel(
                self.scaling,
                range(len(centers)),
                centers[centers.sum(axis=1).argsort()],
            )
            for centers in fit_kmeans(blocks, k_values, self.settings)
        ]

    def fit(self, count: int = DEFAULT_REGIMES) -> RegimeModel:
        """Fit a model with ``count`` regimes."""
        with self._blocks() as blocks:
            return self._fit(blocks, [count])[0]

    def sweep(self, k_values: Sequence[int] = REGIME_COUNTS) -> SweepResult:
        """Fit and score each k, and select the highest silhouette. Ties go to the first k."""
        with self._blocks() as blocks:
            models = self._fit(blocks, k_values)
            cluster_stats = compute_cluster_stats(
                blocks, [model.centers for model in models]
            )
            cluster_silhouettes = estimate_silhouettes(
                blocks, cluster_stats, SWEEP_PROBES
            )
        silhouettes = list(
            map(
                _weighted_mean,
                cluster_silhouettes,
                (stats.sizes for stats in cluster_stats),
            )
        )
        best_model = models[
            np.argmax([-np.inf if mean is None else mean for mean in silhouettes])
        ]
        columns = {
            "k int": k_values,
            "inertia double": [stats.inertia.sum() for stats in cluster_stats],
            "silhouette double": silhouettes,
            "davies_bouldin double": [
                _weighted_mean(stats.worst_ratios()) for stats in cluster_stats
            ],
            "is_best boolean": [model is best_model for model in models],
            "centers array<array<double>>": [
                model.centers.tolist() for model in models
            ],
        }
        rows = zip(*columns.values(), strict=True)
        return SweepResult(
            create_small_df(self.rows.sparkSession, rows, ", ".join(columns)),
            best_model,
        )

    def refit(self, model: RegimeModel) -> DataFrame:
        """Refine a model's centres until assignments converge, and return them with their shifts."""
        strict_settings = KMeansSettings(
            max_iterations=self.settings.max_iterations, tolerance=1e-26
        )
        with self._blocks() as blocks:
            (fit,) = refine(blocks, [model.centers], strict_settings)
        shifts = np.linalg.norm(fit.centers - model.centers, axis=1)
        center_coords = dict(zip(self.scaling.features, fit.centers.T, strict=True))
        return self._per_regime(
            model.ids, fit.sizes.astype(np.int64), shift=shifts, **center_coords
        )

    def separation(self, model: RegimeModel) -> DataFrame:
        """Return inertia, scatter and Davies-Bouldin ratio per non-empty regime, and the overall index."""
        with self._blocks(balance=False) as blocks:
            (stats,) = compute_cluster_stats(blocks, [model.centers])
        return self._per_regime(
            _non_empty_cluster_ids(model, stats),
            stats.sizes,
            inertia=stats.inertia,
            scatter=stats.scatter,
            worst_ratio=stats.worst_ratios(),
            davies_bouldin=_weighted_mean(stats.worst_ratios()),
        )

    def silhouettes(self, model: RegimeModel) -> DataFrame:
        """Estimate the mean silhouette for each non-empty regime and across all samples."""
        with self._blocks(balance=False) as blocks:
            (stats,) = compute_cluster_stats(blocks, [model.centers])
            (means,) = estimate_silhouettes(
                blocks, [stats], PROBES_PER_REGIME * len(stats.sizes)
            )
        return self._per_regime(
            _non_empty_cluster_ids(model, stats),
            stats.sizes,
            silhouette=means,
            overall_silhouette=_weighted_mean(means, stats.sizes),
        )

    def _per_regime(
        self, ids: Sequence[int], sizes: np.ndarray, **values: np.ndarray | float | None
    ) -> DataFrame:
        columns = (np.broadcast_to(value, len(ids)) for value in values.values())
        return create_small_df(
            self.rows.sparkSession,
            zip(ids, sizes, *columns, strict=True),
            f"cluster_id bigint, sample_count bigint, {double_columns_ddl(values)}",
        )


def _non_empty_cluster_ids(model: RegimeModel, stats: ClusterStats) -> list[int]:
    return [model.ids[index] for index in stats.positions]


def _weighted_mean(
    values: np.ndarray | None, weights: np.ndarray | None = None
) -> float | None:
    return None if values is None else float(np.average(values, weights=weights))


def compute_regime_profiles(assigned_df: DataFrame) -> DataFrame:
    """Compute each regime's size and feature means in physical units, without imputation."""
    features = existing_columns(assigned_df, REGIME_FEATURES)
    mean_exprs = (F.expr(f"avg({name}) AS {name}") for name in features)
    regimes_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("sample_count"), *mean_exprs
    )
    sample_pct = percent("sample_count", "samples").alias("sample_pct")
    return with_totals(regimes_df, samples="sum(sample_count)").select(
        "cluster_id", "sample_count", sample_pct, *features
    )


def compute_flare_rates(assigned_df: DataFrame) -> DataFrame:
    """Compute each regime's flare count, major flare count and flare rate."""
    conditions = {
        "sample_count": "true",
        "flare_count": IS_FLARE,
        "major_flares": IS_MAJOR_FLARE,
    }
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    flare_rate = percent("flare_count", "sample_count").alias("flare_rate_pct")
    regimes_df = assigned_df.groupBy("cluster_id").agg(*count_exprs)
    return regimes_df.select("cluster_id", regime_name(), *conditions, flare_rate)


def build_radar_profiles(
    profiles_df: DataFrame, count: int = RADAR_FEATURES
) -> DataFrame:
    """Min-max scale each regime's profile and keep the features that vary most across regimes."""
    features = existing_columns(profiles_df, REGIME_FEATURES)
    regime_window = Window.partitionBy("cluster_id")
    rank_window = regime_window.orderBy(F.desc_nulls_last("spread"), "slot")
    return (
        melt(profiles_df, features, ["cluster_id"])
        .withColumns(
            {
                "low": F.min("value").over(regime_window),
                "high": F.max("value").over(regime_window),
            }
        )
        .withColumn(
            "scaled_value", F.expr("(value - low) / if(low = high, 1, high - low)")
        )
        .withColumn(
            "spread", F.stddev_samp("scaled_value").over(Window.partitionBy("slot"))
        )
        .withColumns(
            {
                "position": F.row_number().over(rank_window),
                "feature": slot_to_column_name(features),
            }
        )
        .where(F.col("position") <= count)
        .select("cluster_id", "feature", "position", "scaled_value", "spread")
    )
