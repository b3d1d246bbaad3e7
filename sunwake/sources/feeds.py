"""Batch and streaming helpers for the live wind reading and flare report feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.numbers import finite_or_null
from sunwake.schema import MEASURES, READING_SCHEMA, REPORT_SCHEMA, double_columns_ddl

READING_KEYS = ("reading_id", "station_id", "ts")
READING_ORDER = ("ts", "reading_id")
# Approximate limit on input bytes per micro-batch when processing a backlog.
BATCH_BYTES = 10**10


def readings_schema(measures: Sequence[str]) -> str:
    """Return the DDL schema of ``timestamped_readings`` for the given measures."""
    return f"reading_id bigint, station_id bigint, ts timestamp_ntz, {double_columns_ddl(measures)}"


def timestamped_readings(
    feed: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Drop readings with no timestamp and set non-finite measures to null. Duplicates are kept."""
    readings = feed.where("ts IS NOT NULL").select(*READING_KEYS, *columns)
    return readings.withColumns(
        {name: finite_or_null(name) for name in columns if name in MEASURES}
    )


def distinct_readings(feed: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return ``timestamped_readings`` with duplicate rows removed."""
    return timestamped_readings(feed, columns).distinct()


def _read_stream(
    spark: SparkSession, inbox: str, schema: str, batch_bytes: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(inbox)
    )


def reading_stream(
    spark: SparkSession, inbox: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream wind readings from Parquet files arriving in the ``inbox`` directory."""
    return _read_stream(spark, inbox, READING_SCHEMA, batch_bytes)


def report_stream(
    spark: SparkSession, inbox: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream flare reports from Parquet files arriving in the ``inbox`` directory."""
    return _read_stream(spark, inbox, REPORT_SCHEMA, batch_bytes)
