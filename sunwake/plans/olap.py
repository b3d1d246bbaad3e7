"""Roll-up, drill-down, slice, dice, pivot and cube queries over the labeled archive."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sunwake.jobs.workspace import Workspace
from sunwake.operators import olap
from sunwake.operators.reshape import computed
from sunwake.plans.inputs import SAMPLE_KEYS, load_archive
from sunwake.schema import MAJOR_CLASS

log = logging.getLogger(__name__)


def flare_rollup_month_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count flares by month and by year, and save the yearly totals as a report."""
    rollup_df = computed(olap.roll_up_months(load_archive(spark, data_dir)))
    Workspace.at(spark, output).report("flares_per_year", olap.yearly_totals(rollup_df))
    return rollup_df


def flare_drilldown_year(
    spark: SparkSession, data_dir: str, year: int = 2015
) -> DataFrame:
    """Count flares by month for the given year."""
    return olap.drill_down(load_archive(spark, data_dir), year)


def slice_one_year(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Count total samples and flare samples for the given year."""
    return olap.slice_year(load_archive(spark, data_dir), year)


def dice_major_flares_fast_wind(
    spark: SparkSession,
    data_dir: str,
    min_class: int = MAJOR_CLASS,
    speed_above: float = olap.FAST_WIND_SPEED,
) -> DataFrame:
    """Return samples with flare class at least ``min_class`` and wind speed over ``speed_above``."""
    filtered_df = olap.dice(load_archive(spark, data_dir), min_class, speed_above)
    log.info("%d samples have a major flare in fast wind", filtered_df.count())
    return filtered_df.select(*SAMPLE_KEYS, "flare_class", "sw_speed")


def flare_pivot_class_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot flare counts to one row per class and one column per year, and save the report."""
    pivot_df = olap.pivot_class_by_year(load_archive(spark, data_dir))
    return Workspace.at(spark, output).report("flares_by_class_and_year", pivot_df)


def wind_condition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of flare counts and rates over solar cycle and wind categories."""
    return olap.build_condition_cube(load_archive(spark, data_dir))


def flare_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance as per-class counts and percentages of all and of flare samples."""
    return olap.class_distribution(load_archive(spark, data_dir))
