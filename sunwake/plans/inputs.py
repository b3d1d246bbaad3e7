"""Loaders for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.sources.storage import read_input

SAMPLE_ID = ("sample_id",)
SAMPLE_KEYS = ("sample_id", "station_id", "ts")
SAMPLE_ORDER = ("ts", "sample_id")


def load_wind_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed but uncleaned wind readings, which may contain duplicates."""
    return read_input(spark, data_dir, "wind_readings")


def load_flare_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flare reports for the stations in the wind readings feed."""
    return read_input(spark, data_dir, "flare_reports")


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly samples labeled with a flare class."""
    return read_input(spark, data_dir, "labeled_hours")
