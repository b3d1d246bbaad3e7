"""Queries that evaluate external forecasts against the archive and score the current risk."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.jobs.workspace import Workspace
from sunwake.operators import evaluation
from sunwake.operators.risk import (
    RISK_MEASURES,
    get_current_conditions,
    add_risk_scores,
)
from sunwake.plans.inputs import load_archive, load_wind_readings
from sunwake.schema import LABEL
from sunwake.sources.feeds import timestamped_readings
from sunwake.sources.storage import read_input, save_csv, save_table


def _load_labeled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load_archive(spark, data_dir).select("sample_id", LABEL)
    return read_input(spark, data_dir, "flare_forecasts").join(labels, "sample_id")


def _count_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.count_calls(
        _load_labeled_forecasts(spark, data_dir), "forecaster"
    )


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's confusion matrix as counts and row-normalized proportions."""
    return evaluation.confusion_matrix(
        _count_predictions(spark, data_dir), "forecaster"
    )


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 by forecaster and class, with macro and weighted averages."""
    return evaluation.class_report(_count_predictions(spark, data_dir), "forecaster")


def forecaster_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare forecasters on accuracy and weighted metrics, and save the result as a table and CSV."""
    comparison = evaluation.compare_predictors(
        _count_predictions(spark, data_dir), "forecaster"
    )
    workspace = Workspace.at(spark, output)
    saved_df = save_table(comparison, workspace.table("forecaster_comparison"))
    save_csv(saved_df, workspace.csv("forecaster_comparison"))
    return saved_df


def forecast_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's ROC curve and AUC for flare vs. no flare."""
    return evaluation.roc_curve(
        _load_labeled_forecasts(spark, data_dir), "forecaster", "flare_probability"
    )


def live_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's current risk (0-100) and band it as calm, elevated, high or extreme."""
    conditions = get_current_conditions(
        timestamped_readings(load_wind_readings(spark, data_dir), RISK_MEASURES)
    )
    return add_risk_scores(conditions, load_archive(spark, data_dir))
