"""Ingestion queries over the archived lines of raw wind and flare files."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.jobs.load import load_wind_lines, get_or_load_wind
from sunwake.jobs.workspace import Workspace
from sunwake.operators.quality import summarize_coverage
from sunwake.sources.flare_files import describe_headers
from sunwake.sources.storage import materialize, read_input
from sunwake.sources.wind_files import audit_files, parse_fields, parse_observations


def _read_wind_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_input(spark, data_dir, "wind_lines")
    return lines.select("station_id", "file_name", "line_no", "raw_line")


def parse_wind_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw wind lines into 42 numeric fields, setting fill and malformed values to null."""
    return parse_fields(_read_wind_lines(spark, data_dir))


def wind_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted lines and the rejected lines by reason for each wind file."""
    return audit_files(
        materialize(parse_observations(_read_wind_lines(spark, data_dir), measures=()))
    )


def saved_wind_table_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize coverage by station and measure from the saved wind table.

    The first ``get_or_load_wind`` call builds the missing table; the second reads it from storage.
    """

    def load(workspace: Workspace) -> DataFrame:
        return load_wind_lines(_read_wind_lines(spark, data_dir), workspace)

    workspace = Workspace.at(spark, output)
    get_or_load_wind(load, workspace)
    return summarize_coverage(get_or_load_wind(load, workspace), ["station_id"])


def resolve_flare_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the time, class, flux and duration columns in each flare file's header."""
    return describe_headers(read_input(spark, data_dir, "flare_lines"))
