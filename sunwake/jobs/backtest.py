"""Backtest next-day forecasts of major flares using a chronological train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunwake.jobs.workspace import Workspace
from sunwake.learning.classifier import TrainingSet, labelled_features
from sunwake.learning.forest import ForestSettings
from sunwake.operators.evaluation import roc_curve
from sunwake.operators.olap import IS_MAJOR_FLARE
from sunwake.operators.reshape import join_lookup
from sunwake.schema import LABEL
from sunwake.sources.storage import materialize, save_table, scratch_space

HORIZON_HOURS = 24
# The first year of solar cycle 25.
FIRST_TEST_YEAR = 2020


def build_flare_labels(samples: DataFrame) -> DataFrame:
    """Return 0/1 flags per station and hour for a major flare in the next and past 24 hours.

    Hours with no samples in the next 24 hours are dropped. Samples are first aggregated to one row
    per station and hour, so window partition size is bounded by the time range, not sample count.
    """
    hourly_df = samples.groupBy("station_id", "ts").agg(
        F.expr(f"max(int({IS_MAJOR_FLARE})) AS major")
    )
    epoch_hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', ts)")
    window = Window.partitionBy("station_id").orderBy(epoch_hour)
    frames = {"major_ahead": (1, HORIZON_HOURS), "major_before": (1 - HORIZON_HOURS, 0)}
    flags = {
        name: F.max("major").over(window.rangeBetween(*bounds))
        for name, bounds in frames.items()
    }
    return hourly_df.withColumns(flags).where("major_ahead IS NOT NULL").drop("major")


def backtest(
    samples: DataFrame,
    id_columns: Sequence[str],
    workspace: Workspace,
    first_test_year: int = FIRST_TEST_YEAR,
    forest_settings: ForestSettings | None = None,
) -> DataFrame:
    """Save flare labels and a random forest's ``major_score`` from ``first_test_year`` onward.

    Training data ends a day before that year to prevent leakage, including through the labels.
    The score is null if there are no training rows. The forest's ROC AUC is reported alongside
    that of a persistence baseline, which predicts a repeat of the past 24 hours.
    """
    key_columns = list(dict.fromkeys([*id_columns, "station_id", "ts"]))
    test_start = f"TIMESTAMP_NTZ '{first_test_year:04d}-01-01'"
    with scratch_space(workspace.spark):
        features_df = labelled_features(samples, key_columns)
        labeled_df = join_lookup(
            features_df, build_flare_labels(samples), ["station_id", "ts"]
        )
        labeled_df = materialize(labeled_df.withColumn(LABEL, F.col("major_ahead")))
        train_df = labeled_df.where(
            f"ts < {test_start} - INTERVAL {HORIZON_HOURS} HOURS"
        )
        test_df, score_expr = labeled_df.where(f"ts >= {test_start}"), "double(NULL)"
        if not train_df.isEmpty():
            training_set = TrainingSet.of_split(
                train_df.withColumn("split", F.lit("train")), id_columns
            )
            test_df, score_expr = (
                training_set.fit_forest(forest_settings).predict(test_df),
                "probabilities[1]",
            )
        scored_df = test_df.selectExpr(
            *key_columns, "major_ahead", "major_before", f"{score_expr} AS major_score"
        )
        saved_df = save_table(scored_df, workspace.table("next_day_forecasts"))
        unpivot_expr = "stack(2, 'forest', major_score, 'naive', double(major_before)) AS (model, chance)"
        roc_df = roc_curve(
            saved_df.selectExpr(f"major_ahead AS {LABEL}", unpivot_expr),
            "model",
            "chance",
        )
        workspace.report("next_day_skill", roc_df.select("model", "auc").distinct())
    return saved_df
