"""Queries that merge wind readings and flare reports into the warehouse and its star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunwake.errors import MissingInputError
from sunwake.jobs import merge
from sunwake.jobs.workspace import Workspace
from sunwake.operators import star
from sunwake.operators.merging import (
    join_flares,
    aggregate_flares_by_hour,
    round_to_nearest_hour,
    summarize_merge,
)
from sunwake.plans.inputs import load_wind_readings, load_flare_reports
from sunwake.schema import LABEL
from sunwake.sources.feeds import READING_KEYS, distinct_readings, timestamped_readings
from sunwake.sources.layout import days_per_partition
from sunwake.sources.storage import exists, save_table

IS_LATE_REPORT = "received_at > start_time + INTERVAL 2 HOURS"


def _load_events(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    readings = round_to_nearest_hour(
        timestamped_readings(load_wind_readings(spark, data_dir), measures)
    )
    return star.assign_event_ids(readings, "reading_id", drop_copies=True)


def _load_events_with_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _load_events(spark, data_dir, star.FACT_MEASURES)
    return join_flares(
        events, aggregate_flares_by_hour(load_flare_reports(spark, data_dir))
    )


def _save_to_workspace(table: DataFrame, name: str, output: str | None) -> DataFrame:
    return save_table(table, Workspace.at(table.sparkSession, output).table(name))


def hourly_flare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe flare class, peak flux and total duration per station and hour."""
    return aggregate_flares_by_hour(load_flare_reports(spark, data_dir))


def build_flare_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join readings to hourly flares and save the warehouse, star schema and summary reports."""
    readings = distinct_readings(load_wind_readings(spark, data_dir))
    try:
        reports = load_flare_reports(spark, data_dir)
    except MissingInputError:
        reports = None
    workspace = Workspace.at(spark, output)
    return merge.merge_and_save(readings, reports, "reading_id", workspace)


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with and without a flare, and unmatched flare hours, for each station."""
    readings = round_to_nearest_hour(
        distinct_readings(load_wind_readings(spark, data_dir), columns=())
    )
    return summarize_merge(
        readings, aggregate_flares_by_hour(load_flare_reports(spark, data_dir))
    )


def upsert_late_flares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the warehouse from on-time reports, then upsert those more than two hours late."""
    feed = load_wind_readings(spark, data_dir)
    reports = load_flare_reports(spark, data_dir)
    workspace = Workspace.at(spark, output)
    has_layout = exists(spark, workspace.table(merge.REVISABLE_WAREHOUSE))
    partition_days = None if has_layout else days_per_partition(feed, "ts")
    warehouse = merge.get_revisable_warehouse(workspace, partition_days)
    on_time_reports = reports.where(f"NOT {IS_LATE_REPORT}")
    merge.initialize_revisable_warehouse(
        warehouse, distinct_readings(feed), on_time_reports
    )
    merge.merge_late_reports(warehouse, reports.where(IS_LATE_REPORT), "late-reports")
    class_columns = ("previous_class_encoded", LABEL, "flare_class")
    return warehouse.read().select(
        *READING_KEYS, *class_columns, "peak_flux", "duration", "revised"
    )


def star_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the fact table, with consecutive IDs in time order across all stations."""
    return _save_to_workspace(
        star.build_fact_table(_load_events_with_flares(spark, data_dir)),
        merge.FACT_TABLE,
        output,
    )


def star_time_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the time dimension, with calendar attributes for each fact row."""
    return _save_to_workspace(
        star.build_time_dimension(_load_events(spark, data_dir, ())),
        merge.TIME_DIMENSION,
        output,
    )


def star_wind_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the speed, density, polarity and energy categories for each fact row."""
    events = _load_events(spark, data_dir, star.CATEGORIZED_MEASURES)
    return _save_to_workspace(
        star.build_wind_dimension(events), merge.WIND_DIMENSION, output
    )


def star_join_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the star schema and query it for activity by year, season, class, speed and polarity."""
    events = _load_events_with_flares(spark, data_dir)
    return star.build_activity_report(
        merge.save_star_schema(events, Workspace.at(spark, output))
    )


def export_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four star schema tables to CSV, then read the exports back and join them."""
    workspace = Workspace.at(spark, output)
    tables = merge.save_star_schema(
        _load_events_with_flares(spark, data_dir), workspace
    )
    return star.join_dimensions(merge.export_star(tables, workspace))
