"""Feature engineering queries."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.functions.physics import FORMULAS
from sunwake.functions.times import CALENDAR_FIELDS
from sunwake.jobs.clean import clean
from sunwake.learning.classifier import CLASSIFIER_FEATURES, labelled_features
from sunwake.learning.scaling import fill_with_medians
from sunwake.operators import features
from sunwake.operators.merging import (
    join_flares,
    aggregate_flares_by_hour,
    round_to_nearest_hour,
)
from sunwake.plans.inputs import (
    SAMPLE_ID,
    SAMPLE_KEYS,
    SAMPLE_ORDER,
    load_archive,
    load_wind_readings,
    load_flare_reports,
)
from sunwake.schema import LABEL, existing_columns
from sunwake.sources.feeds import READING_ORDER, timestamped_readings

log = logging.getLogger(__name__)

SINGLE_SERIES_FEATURES = (
    "sw_speed_3h_mean",
    "sw_speed_24h_mean",
    "sw_speed_24h_std",
    "bz_gse_6h_std",
    "kp_index_lag_1h",
    "dst_index_lag_24h",
    "sw_speed_delta_1h",
    "proton_density_delta_6h",
)
FLARE_PRECURSORS = (
    "sw_speed",
    "solar_wind_energy",
    "epsilon",
    "sw_speed_24h_std",
    "kp_index_lag_6h",
    "dst_index_lag_24h",
    "imf_b_avg_delta_6h",
)


def _derive_features(
    samples: DataFrame, keys: Sequence[str], names: Iterable[str]
) -> DataFrame:
    return features.add_features(samples, SAMPLE_ORDER, list(names), keep=keys)


def _derive_window_features(
    samples: DataFrame, specs: Iterable[features.WindowFeature]
) -> DataFrame:
    return _derive_features(samples, SAMPLE_KEYS, (spec.name for spec in specs))


def engineer_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all 90 calendar, physics, rolling, lag and delta features to each sample."""
    return features.add_features(load_archive(spark, data_dir), SAMPLE_ORDER)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten calendar features for each sample."""
    return _derive_features(
        load_archive(spark, data_dir), ("sample_id", "ts"), CALENDAR_FIELDS
    )


def physics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, field, pressure, coupling and interaction features for each sample."""
    return _derive_features(load_archive(spark, data_dir), SAMPLE_ID, FORMULAS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and standard deviations over the trailing 3, 6 and 24 rows per station."""
    return _derive_window_features(load_archive(spark, data_dir), features.ROLLING)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features at offsets of 1, 3, 6, 12 and 24 rows per station."""
    return _derive_window_features(load_archive(spark, data_dir), features.LAGS)


def delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-row and 6-row differences in speed, field and density per station."""
    return _derive_window_features(load_archive(spark, data_dir), features.DELTAS)


def single_series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row numbers and window features over the whole archive as a single time series."""
    specs = [features.WINDOW_FEATURES[name] for name in SINGLE_SERIES_FEATURES]
    samples = load_archive(spark, data_dir).select(
        *SAMPLE_ORDER, *{spec.source for spec in specs}
    )
    windowed = features.add_window_features(
        samples, None, SAMPLE_ORDER, specs, position="position"
    )
    return windowed.select("sample_id", "position", *SINGLE_SERIES_FEATURES)


def classifier_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 28 classifier features, imputing nulls with column medians."""
    features_df = labelled_features(load_archive(spark, data_dir), SAMPLE_ID)
    matrix, imputed_count = fill_with_medians(
        features_df, existing_columns(features_df, CLASSIFIER_FEATURES)
    )
    log.info("Filled %d feature values with medians", imputed_count)
    return matrix


def cleaned_conditions_by_flare_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw readings and average the precursor features by solar cycle and flare class."""
    readings = timestamped_readings(load_wind_readings(spark, data_dir))
    cleaned = round_to_nearest_hour(
        clean(readings, READING_ORDER, drop_copies=True).cleaned
    )
    names = ("solar_cycle", *FLARE_PRECURSORS)
    features_df = features.add_features(
        cleaned, READING_ORDER, names, keep=("station_id", "ts")
    )
    merged = join_flares(
        features_df, aggregate_flares_by_hour(load_flare_reports(spark, data_dir))
    )
    return merged.groupBy("solar_cycle", LABEL).agg(
        F.count("*").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        *(F.avg(name).alias(f"mean_{name}") for name in FLARE_PRECURSORS),
    )
