"""Median imputation and standardisation of features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.errors import MissingInputError
from sunwake.functions.numbers import sql_double
from sunwake.operators.quantiles import OrderStatistics
from sunwake.operators.reshape import melt, create_small_df
from sunwake.sources.storage import read_table, save_table


def exact_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Return each feature's exact median, or None if it has no non-null values."""
    return {
        name: median
        for name, (median,) in OrderStatistics(df, features).quantiles([0.5]).items()
    }


def fill_with_medians(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, int]:
    """Impute nulls with exact medians, and return the result and the number of imputed values."""
    total, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({name})" for name in features)
    ).first()
    null_counts = {
        name: total - n
        for name, n in zip(features, non_null_counts, strict=True)
        if 0 < n < total
    }
    imputed_df = df.fillna(exact_medians(df, list(null_counts))) if null_counts else df
    return imputed_df, sum(null_counts.values())


class FeatureScale(NamedTuple):
    """A feature's imputation and scaling parameters. ``deviation`` is 0 if it is constant or empty."""

    feature: str
    median: float | None
    mean: float | None
    deviation: float

    def standardized(self) -> str:
        """Return a SQL expression for the standardised feature that never evaluates to null."""
        if not self.deviation:
            return "0D"
        factor = 1 / self.deviation
        scaled_expr = (
            f"({self.feature} - {sql_double(self.mean)}) * {sql_double(factor)}"
        )
        return (
            f"coalesce({scaled_expr}, {sql_double((self.median - self.mean) * factor)})"
        )


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted imputation and scaling parameters, stored to transform new data consistently."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], scale_on: DataFrame | None = None
    ) -> FeatureScaler:
        """Compute medians from ``df``, then the imputed values' mean and population stddev.

        If ``scale_on`` is given (e.g. the training set), the mean and stddev are computed from it.
        """
        medians = exact_medians(df, features)
        imputed_exprs = [
            f"coalesce({name}, {sql_double(median)})"
            for name, median in medians.items()
        ]
        moments_df = (
            melt(df if scale_on is None else scale_on, imputed_exprs)
            .groupBy("slot")
            .agg(
                F.avg("value"),
                F.expr("if(min(value) < max(value), stddev_pop(value), 0)"),
            )
        )
        moments = {
            feature_index: values for feature_index, *values in moments_df.collect()
        }
        return cls(
            tuple(
                FeatureScale(
                    name, medians[name], *moments.get(feature_index, (None, 0.0))
                )
                for feature_index, name in enumerate(features)
            )
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in the same order as ``vector``."""
        return [scale.feature for scale in self.scales]

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """Return the standardised feature columns, keyed by ``prefix`` plus the feature name."""
        return {
            prefix + scale.feature: F.expr(scale.standardized())
            for scale in self.scales
        }

    def vector(self) -> Column:
        """Return all standardised features as a single array column."""
        return F.expr(
            f"array({', '.join(scale.standardized() for scale in self.scales)})"
        )

    def check(self, df: DataFrame) -> None:
        """Raise ``MissingInputError`` if any feature column is missing from ``df``."""
        if missing_columns := [
            name for name in self.features if name not in df.columns
        ]:
            raise MissingInputError(
                f"The model needs the missing columns {', '.join(missing_columns)}."
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a table with one row per feature."""
        rows = ((position, *scale) for position, scale in enumerate(self.scales))
        schema = (
            "position int, feature string, median double, mean double, deviation double"
        )
        save_table(create_small_df(spark, rows, schema).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureScaler:
        """Load a scaler written by ``save``."""
        rows = sorted(read_table(spark, path).collect())
        return cls(tuple(FeatureScale(*values) for _, *values in rows))
