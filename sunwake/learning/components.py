"""Principal component analysis (PCA) of standardised features, for plotting samples in 2D."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.functions.numbers import sql_double
from sunwake.learning.scaling import FeatureScaler
from sunwake.operators.reshape import melt, create_small_df


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-length principal ``axes`` and their explained variance ratios, in descending order."""

    scaling: FeatureScaler
    axes: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, scaler: FeatureScaler, count: int = 2
    ) -> PrincipalComponents:
        """Compute the covariance matrix in one pass and take its leading eigenvectors.

        ``scaler`` must be fitted on ``df`` so that every feature has mean 0. The sign of each
        axis is chosen to make its largest-magnitude entry positive.
        """
        features = scaler.features
        melted_df = melt(df.withColumns(scaler.columns()), features, keep=features)
        covariance_df = melted_df.groupBy("slot").agg(
            *(F.expr(f"avg(value * {name})") for name in features)
        )
        covariance = np.zeros((len(features), len(features)))
        for feature_index, *row in covariance_df.collect():
            covariance[feature_index] = row
        variances, eigenvectors = np.linalg.eigh(covariance)
        axes = eigenvectors.T[::-1][:count]
        max_abs_indices = np.abs(axes).round(12).argmax(axis=1, keepdims=True)
        axes = axes * np.sign(np.take_along_axis(axes, max_abs_indices, axis=1))
        return cls(
            scaler, axes, variances[::-1][:count].clip(0) / (variances.sum() or 1)
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loadings, with one row per component and feature."""
        components = zip(self.axes.tolist(), self.variance_shares.tolist(), strict=True)
        return create_small_df(
            spark,
            (
                (component, name, loading, variance_ratio)
                for component, (axis, variance_ratio) in enumerate(components, start=1)
                for name, loading in zip(self.scaling.features, axis, strict=True)
            ),
            "component int, feature string, loading double, explained_variance_ratio double",
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Project each row onto the components, adding columns ``pc1``, ``pc2`` and so on."""
        coordinates = {}
        for component, axis in enumerate(self.axes, start=1):
            weighted_scales = zip(axis, self.scaling.scales, strict=True)
            terms = (
                f"{sql_double(weight)} * {scale.standardized()}"
                for weight, scale in weighted_scales
            )
            coordinates[f"pc{component}"] = F.expr(" + ".join(terms))
        return df.withColumns(coordinates)
