"""Tests that exact quantiles match NumPy and approximations stay within their error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sunwake.operators.quantiles import FAN_OUT, OrderStatistics
from sunwake.plans.cleaning import approx_winsor_bounds
from sunwake.plans.cleaning_sql import DISTINCT_READINGS
from sunwake.plans.exploration import approx_station_quartiles, density_curves
from sunwake.schema import MEASURES
from tests.comparison import run_sql

PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.99, 1)


def assert_rank_within(values, estimate, prob, error):
    ranks = (
        math.floor((prob - error) * len(values)),
        math.ceil((prob + error) * len(values)) + 1,
    )
    low, high = np.sort(values)[np.clip(ranks, 1, len(values)) - 1]
    assert low <= estimate <= high


@pytest.mark.parametrize("fan_out", [8, FAN_OUT])
def test_quantiles_are_exact_across_distributions(spark, fan_out):
    rng = np.random.default_rng(5)
    columns = {
        "wide": rng.choice([-1, 1], 3000) * 10 ** rng.uniform(-50, 42, 3000),
        "narrow": 1e9 + rng.normal(0, 1e-3, 3000),
        "mostly_zero": np.where(rng.random(3000) < 0.7, 0, rng.normal(size=3000)),
        "whole": rng.integers(0, 9, 3000),
        "constant": np.full(3000, 0.1),
    }
    statistics = OrderStatistics(
        spark.createDataFrame(pa.table(columns)), list(columns), fan_out
    )
    for name, actual in statistics.quantiles(PROBABILITIES).items():
        values = columns[name]
        low = actual[1]
        high = actual[-2]
        np.testing.assert_allclose(
            actual, np.quantile(values, PROBABILITIES), rtol=1e-12
        )
        outlier_counts = (values < low).sum(), (values > high).sum()
        assert statistics.count_outside(name, low, high) == outlier_counts


def test_integer_ranks_are_unaffected_by_floating_point_error(spark):
    statistics = OrderStatistics(spark.range(101), ["id"])
    assert statistics.quantiles([0.07, 0.29]) == {"id": [7, 29]}
    assert statistics.count_outside("id", 7, 29) == (7, 71)


def test_empty_column_returns_null_quantiles(spark):
    assert OrderStatistics(spark.range(0), ["id"]).quantiles([0.5]) == {"id": [None]}


def test_rejects_non_finite_values(spark):
    with pytest.raises(ValueError, match="finite"):
        OrderStatistics(spark.range(3), ["if(id = 0, double('nan'), id)"])


def test_approx_winsor_bounds_are_within_rank_error(spark, data_dir):
    readings = run_sql(DISTINCT_READINGS, data_dir)
    rows = approx_winsor_bounds(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(MEASURES)
    for feature, count, low, high, outlier_count in rows:
        values = readings[feature].drop_null().to_numpy()
        assert count == len(values)
        if not count:
            assert (low, high, outlier_count) == (None, None, 0)
            continue
        assert_rank_within(values, low, 0.01, 0.001)
        assert_rank_within(values, high, 0.99, 0.001)
        assert outlier_count == ((values < low) | (values > high)).sum()


def test_approx_station_quartiles_are_within_rank_error(spark, data_dir):
    stations = run_sql("FROM labeled_hours", data_dir).to_pandas().groupby("station_id")
    rows = approx_station_quartiles(spark, data_dir).collect()
    assert len(rows) == len(stations) * len(MEASURES)
    for station, feature, count, min_value, *quartiles, max_value in rows:
        values = stations.get_group(station)[feature].dropna().to_numpy()
        assert count == len(values)
        if not count:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values.min(), values.max())
        assert quartiles == sorted(quartiles)
        for estimate, prob in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_rank_within(values, estimate, prob, 0.005)


def test_density_curves_approximate_exact_kde(spark, data_dir):
    samples = run_sql("FROM labeled_hours", data_dir)
    curves = density_curves(spark, data_dir).toArrow().to_pandas().sort_values("point")
    assert curves.feature.nunique() >= 7
    for feature, curve in curves.groupby("feature"):
        values = samples[feature].drop_null().to_numpy()
        low, high = np.quantile(values, [0.01, 0.99])
        trimmed = values[(values >= low) & (values <= high)]
        x = np.linspace(
            trimmed.min() - np.ptp(trimmed) / 2,
            trimmed.max() + np.ptp(trimmed) / 2,
            1000,
        )
        bandwidth = trimmed.std(ddof=1) * len(trimmed) ** -0.2
        kernel_means = np.array(
            [np.exp(-0.5 * ((xi - trimmed) / bandwidth) ** 2).mean() for xi in x]
        )
        exact = kernel_means / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.x, x, atol=1e-9)
        np.testing.assert_allclose(
            curve.density, exact, rtol=0, atol=0.003 * exact.max()
        )


def test_values_are_preaggregated_before_group_by(spark, monkeypatch):
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "id % 5 a", "nullif(id % 3, 0) b"
    )
    original_group_by = type(df).groupBy
    row_counts = []

    def group_by_spy(input_df, *keys):
        row_counts.append(input_df.count())
        return original_group_by(input_df, *keys)

    monkeypatch.setattr(type(df), "groupBy", group_by_spy)
    statistics = OrderStatistics(df, ["a", "b"])
    assert statistics.quantiles([0, 0.5, 1]) == {"a": [0, 2, 4], "b": [1, 1.5, 2]}
    assert statistics.count("b") == 20_000 and row_counts == [2 * (5 + 2)]
