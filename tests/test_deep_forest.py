"""Tests for forests trained on the executors. All data is synthetic."""

import numpy as np
import pytest

from sunwake.jobs.backtest import backtest
from sunwake.learning import blocks
from sunwake.plans.inputs import SAMPLE_ID
from sunwake.schema import LABEL


def make_examples(spark, count, label_expr):
    features_expr = "array(double(id), sin(id), cos(id * 7), sin(id * 3)) AS features"
    columns = (
        "id AS example_id",
        f"int({label_expr}) AS {LABEL}",
        "'train' AS split",
        features_expr,
    )
    return spark.range(count).selectExpr(*columns)


def tree_depth(children, node=0):
    child_ids = children[2 * node : 2 * node + 2]
    return (
        0
        if child_ids[0] == child_ids[1]
        else 1 + max(tree_depth(children, child) for child in child_ids)
    )


def hourly_samples(spark):
    """Build one station's hourly samples around January 2020, with major flares when IMF is high."""
    return spark.range(0, 4000, numPartitions=1).selectExpr(
        "id AS sample_id",
        "1L AS station_id",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2019-10-01') AS ts",
        "3 + 10 * (id div 500 % 2) + sin(id) AS imf_b_avg",
        f"int(4 * (id div 500 % 2)) AS {LABEL}",
    )


def test_large_forest_predicts_next_day_major_flares(spark, workspace):
    forecasts_df = backtest(hourly_samples(spark), SAMPLE_ID, workspace)
    mean_scores = dict(forecasts_df.groupBy("major_ahead").avg("major_score").collect())
    assert mean_scores[1] > mean_scores[0] + 0.3


@pytest.fixture
def shuffled_vectors(monkeypatch):
    """Capture the first vector of each DataFrame that is shuffled into blocks."""
    original_balanced, vectors = blocks._balanced, []

    def spy_balanced(df, row_count):
        vectors.append(df.first().vector)
        return original_balanced(df, row_count)

    monkeypatch.setattr(blocks, "_balanced", spy_balanced)
    return vectors
