"""Queries that profile the labelled archive."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.jobs.explore import explore
from sunwake.jobs.workspace import Workspace
from sunwake.operators import statistics, trends
from sunwake.operators.distributions import DISTRIBUTION_MEASURES, TrimmedColumns
from sunwake.operators.features import add_features
from sunwake.plans.inputs import SAMPLE_ORDER, load_archive
from sunwake.schema import LABEL, MEASURES
from sunwake.sources.reports import report


def _load_trimmed_columns(spark: SparkSession, data_dir: str) -> TrimmedColumns:
    return TrimmedColumns(load_archive(spark, data_dir), DISTRIBUTION_MEASURES)


def explore_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run and save the full exploratory analysis, and return the summary statistics."""
    return explore(load_archive(spark, data_dir), Workspace.at(spark, output))


def highly_skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and engineered features with an absolute skewness above 2."""
    features_df = add_features(load_archive(spark, data_dir), SAMPLE_ORDER)
    summary_df = statistics.moments(
        features_df, statistics.numeric_columns(features_df)
    )
    return report(statistics.strongly_skewed(summary_df), "skewed_columns")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the key measures and the flare class."""
    return statistics.correlations(
        load_archive(spark, data_dir), [*statistics.KEY_MEASURES, LABEL]
    )


def top_flare_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the key measures by their correlation with the flare class."""
    return statistics.rank_against(correlation_matrix(spark, data_dir), LABEL)


def trimmed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and medians after trimming one percent from each tail."""
    return _load_trimmed_columns(spark, data_dir).centers()


def density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin density histograms after trimming one percent from each tail."""
    return _load_trimmed_columns(spark, data_dir).histograms()


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed density curves after trimming one percent from each tail."""
    return _load_trimmed_columns(spark, data_dir).density_curves()


def box_stats_by_flare_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers of wind conditions for each flare class."""
    return statistics.box_stats(load_archive(spark, data_dir), statistics.BOX_MEASURES)


def approx_station_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact range and approximate quartiles of each measure per station."""
    return statistics.sketch_quartiles(
        load_archive(spark, data_dir), "station_id", MEASURES
    )


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily means and 30-day moving averages per station, including days without samples."""
    return trends.smooth_daily_means(load_archive(spark, data_dir))


def storm_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's geomagnetic storm days with their major flare sample counts."""
    return trends.find_storm_days(load_archive(spark, data_dir))


def major_flare_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all M- and X-class flare samples with their daily mean wind conditions."""
    return trends.major_flares_with_conditions(load_archive(spark, data_dir))
