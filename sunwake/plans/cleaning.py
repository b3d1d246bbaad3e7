"""Queries that validate and clean the wind readings feed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.jobs.clean import clean_and_save
from sunwake.jobs.workspace import Workspace
from sunwake.operators import cleaning, quality
from sunwake.operators.reshape import first_per_key
from sunwake.plans.inputs import load_wind_readings
from sunwake.schema import MEASURES
from sunwake.sources.feeds import (
    READING_KEYS,
    READING_ORDER,
    distinct_readings,
    timestamped_readings,
)
from sunwake.sources.storage import materialize, scratch_space

log = logging.getLogger(__name__)

BOUND_RANK_ERROR = 0.001


def _load_filled_readings(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    readings = timestamped_readings(load_wind_readings(spark, data_dir), measures)
    return cleaning.fill_gaps(readings, READING_ORDER, drop_copies=True)


def _bounds(spark: SparkSession, data_dir: str, rank_error: float) -> DataFrame:
    with scratch_space(spark):
        readings = materialize(
            distinct_readings(load_wind_readings(spark, data_dir)).select(*MEASURES)
        )
        return cleaning.compute_clipping_bounds(readings, rank_error=rank_error)


def clean_wind_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill gaps, drop sparse rows and clip outliers, then save and return the readings."""
    readings = timestamped_readings(load_wind_readings(spark, data_dir))
    workspace = Workspace.at(spark, output)
    return clean_and_save(readings, READING_ORDER, workspace, drop_copies=True)


def first_reading_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station and timestamp, keeping the earliest received."""
    readings = timestamped_readings(
        load_wind_readings(spark, data_dir), ("received_at", *MEASURES)
    )
    dropped_count = F.expr("count(DISTINCT reading_id) - 1 AS dropped_readings")
    deduped_df = first_per_key(
        readings, ("station_id", "ts"), ("received_at", "reading_id"), dropped_count
    )
    return deduped_df.select(
        "station_id", "ts", "reading_id", "received_at", *deduped_df.columns[4:]
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and bucket the measures by missing value rate."""
    return quality.profile_missing_values(
        distinct_readings(load_wind_readings(spark, data_dir))
    )


def forward_fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill field and plasma values for up to six consecutive missing readings."""
    filled_df = _load_filled_readings(spark, data_dir, cleaning.FORWARD_FILL_MEASURES)
    return filled_df.selectExpr(
        *READING_KEYS, *cleaning.FORWARD_FILL_MEASURES, "forward_filled AS filled_count"
    )


def interpolate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of any length in each station's activity indices."""
    filled_df = _load_filled_readings(spark, data_dir, cleaning.INTERPOLATED_MEASURES)
    return filled_df.select(*READING_KEYS, *cleaning.INTERPOLATED_MEASURES)


def drop_sparse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with over 60 percent null measures, after zero-filling missing proton flux."""
    readings = distinct_readings(load_wind_readings(spark, data_dir)).fillna(
        0.0, list(cleaning.ZERO_FILL_MEASURES)
    )
    flagged_df = cleaning.flag_sparse_rows(readings)
    log.info("Dropping %d sparse readings", flagged_df.where("sparse").count())
    return flagged_df.where("NOT sparse").drop("sparse")


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact 1st and 99th percentiles and count the values outside them."""
    return _bounds(spark, data_dir, rank_error=0)


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clipping bounds within a relative rank error of 0.001, with exact outlier counts."""
    bounds = _bounds(spark, data_dir, BOUND_RANK_ERROR)
    outlier_count = F.expr("below_count + above_count")
    return bounds.withColumn("outlier_count", outlier_count).drop(
        "below_count", "above_count"
    )


def winsorize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each measure to its 1st and 99th percentiles."""
    readings = materialize(distinct_readings(load_wind_readings(spark, data_dir)))
    return cleaning.winsorize(readings, cleaning.compute_clipping_bounds(readings))


def validate_physical_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings below, within and above each measure's plausible range."""
    measures = list(quality.PLAUSIBLE_RANGES)
    return quality.check_ranges(
        distinct_readings(load_wind_readings(spark, data_dir), measures)
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize values filled by each rule, rows removed and remaining nulls per station."""
    flagged_df = cleaning.flag_sparse_rows(
        _load_filled_readings(spark, data_dir, MEASURES)
    )
    return cleaning.summarize_cleaning(flagged_df, ["station_id"])
