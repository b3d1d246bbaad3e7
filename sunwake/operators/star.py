"""Warehouse star schema: a fact table with time, wind and flare class dimensions.

A fact row's ``event_id`` is the join key for both ``time_id`` and ``sw_id``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwake.functions.bins import wind_categories
from sunwake.functions.times import calendar_fields
from sunwake.operators.reshape import create_small_df
from sunwake.operators.series import BlockedSeries
from sunwake.schema import FLARE_CLASSES, LABEL, existing_columns

FACT_MEASURES = (
    "sw_speed",
    "bz_gse",
    "imf_b_avg",
    "proton_density",
    "flow_pressure",
    "kp_index",
    "dst_index",
    "ae_index",
)
CATEGORIZED_MEASURES = ("sw_speed", "proton_density", "bz_gse")
TIME_ATTRIBUTES = (
    "year",
    "month",
    "day",
    "hour",
    "day_of_week",
    "quarter",
    "is_weekend",
    "season",
)


class StarSchema(NamedTuple):
    """The fact table and its three dimension tables."""

    fact: DataFrame
    time: DataFrame
    wind: DataFrame
    flare_class: DataFrame


def assign_event_ids(
    df: DataFrame, tiebreaker: str, drop_copies: bool = False
) -> DataFrame:
    """Add a consecutive, 1-based ``event_id``, ordered by timestamp across all stations."""
    order = ("ts", tiebreaker)
    series = BlockedSeries.of(
        df, None, order, drop_copies=drop_copies, read_twice=drop_copies
    )
    return series.numbered("event_id").rows


def build_fact_table(events: DataFrame) -> DataFrame:
    """Select the keys, flare class and main measures, including ``event_id`` if present."""
    keys = ("event_id", "reading_id", "station_id", "ts")
    return events.select(
        *existing_columns(
            events, (*keys, LABEL, *FACT_MEASURES, "peak_flux", "duration")
        )
    )


def build_time_dimension(events: DataFrame) -> DataFrame:
    """Build the time dimension with calendar attributes for each event."""
    time_df = events.selectExpr("event_id AS time_id", "ts")
    return time_df.withColumns(calendar_fields("ts", TIME_ATTRIBUTES))


def build_wind_dimension(events: DataFrame) -> DataFrame:
    """Build the wind dimension with categories for each event. Missing measures map to Unknown."""
    missing_columns = set(CATEGORIZED_MEASURES).difference(events.columns)
    categories = wind_categories()
    return (
        events.withColumns({name: F.expr("double(NULL)") for name in missing_columns})
        .withColumns(categories)
        .selectExpr(
            "event_id AS sw_id", *existing_columns(events, ["reading_id"]), *categories
        )
    )


def build_flare_class_dimension(spark: SparkSession) -> DataFrame:
    """Build the dimension with the name, severity level and description of the six class codes."""
    ddl = "class_id int, class_name string, severity_level string, description string"
    return create_small_df(spark, FLARE_CLASSES, ddl)


def join_dimensions(star: StarSchema) -> DataFrame:
    """Join the fact table to its three dimensions."""
    return (
        star.fact.join(star.time.drop("ts"), F.expr("event_id = time_id"))
        .join(star.wind.drop("reading_id"), F.expr("event_id = sw_id"))
        .join(F.broadcast(star.flare_class), F.expr(f"{LABEL} = class_id"))
        .drop("time_id", "sw_id", "class_id")
    )


def build_activity_report(star: StarSchema) -> DataFrame:
    """Aggregate counts and activity by year, season, flare class, wind speed and field polarity."""
    return (
        join_dimensions(star)
        .groupBy(
            "year",
            "season",
            "class_name",
            "severity_level",
            "speed_category",
            "bz_polarity",
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("kp_index").alias("mean_kp"),
            F.min("dst_index").alias("min_dst"),
            F.max("peak_flux").alias("max_peak_flux"),
        )
    )
