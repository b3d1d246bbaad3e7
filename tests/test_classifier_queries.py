"""Tests for the schemas, rows and saved outputs of the built-in model training queries."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sunwake.jobs.backtest import backtest
from sunwake.plans.inputs import SAMPLE_ID, load_archive
from sunwake.schema import LABEL

PREDICTION_DTYPES = [("sample_id", "bigint"), (LABEL, "int"), ("split", "string")]
CALL = ("predicted_class", "int")
CHANCES = ("probabilities", "array<double>")


def test_backtest_scores_are_null_without_training_history(
    spark, awkward_dir, workspace
):
    recent_df = load_archive(spark, awkward_dir).where(F.year("ts") >= 2020)
    forecasts_df = backtest(recent_df, SAMPLE_ID, workspace)
    assert forecasts_df.select("major_score").distinct().collect() == [(None,)]
