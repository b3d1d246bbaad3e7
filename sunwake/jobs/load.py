"""Load the raw wind and flare files into typed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.errors import MissingInputError
from sunwake.jobs.workspace import FLARES, LOADED_WIND, Workspace
from sunwake.operators.quality import summarize_coverage
from sunwake.session import run_concurrently
from sunwake.sources.flare_files import (
    FLARE_FILE_PATTERN,
    describe_headers,
    parse_flares,
)
from sunwake.sources.reports import log_warnings
from sunwake.sources.storage import (
    is_saved,
    materialize,
    save_csv,
    save_table,
    scratch_space,
)
from sunwake.sources.text_lines import FILE_KEYS, add_line_numbers, read_text
from sunwake.sources.wind_files import (
    WIND_FILE_PATTERN,
    parse_observations,
    report_skipped_files,
    filter_valid_lines,
    build_wind_table,
)


def _save_wind(observations: DataFrame, workspace: Workspace) -> DataFrame:
    """Save one row per station and hour in time order, with a CSV export and a coverage report."""
    hourly_df, is_empty, _ = run_concurrently(
        workspace.spark,
        lambda: build_wind_table(observations),
        lambda: filter_valid_lines(observations).isEmpty(),
        lambda: report_skipped_files(
            observations, workspace.table("skipped_wind_files")
        ),
    )
    if is_empty:
        reason = "was found" if observations.isEmpty() else "could be loaded"
        raise MissingInputError(f"No wind file {reason}.")
    saved_df = save_table(hourly_df, workspace.table(LOADED_WIND))
    run_concurrently(
        workspace.spark,
        lambda: save_csv(saved_df, workspace.csv(LOADED_WIND)),
        lambda: workspace.report("wind_coverage", summarize_coverage(saved_df)),
    )
    return saved_df


def load_wind(
    folder: str,
    workspace: Workspace,
    pattern: str = WIND_FILE_PATTERN,
    station_id: int | None = None,
) -> DataFrame:
    """Load the wind files under ``folder``, overwriting the saved table.

    Expects one subfolder per station, unless ``station_id`` assigns all files to a single station.
    """
    with scratch_space(workspace.spark):
        raw_df = read_text(workspace.spark, folder, pattern)
        return _save_wind(
            add_line_numbers(parse_observations(raw_df), station_id), workspace
        )


def load_wind_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Like ``load_wind``, but load from a DataFrame of lines with file names and line numbers."""
    with scratch_space(workspace.spark):
        return _save_wind(materialize(parse_observations(lines)), workspace)


def get_or_load_wind(
    loader: Callable[[Workspace], DataFrame], workspace: Workspace, reload: bool = False
) -> DataFrame:
    """Return the saved wind table. Call ``loader`` only if it is missing or ``reload`` is set."""
    if reload or not is_saved(workspace.spark, workspace.table(LOADED_WIND)):
        return loader(workspace)
    return workspace.read(LOADED_WIND)


def _report_headers(lines: DataFrame, workspace: Workspace) -> None:
    path = workspace.table("flare_file_columns")
    skipped_files = (
        save_table(describe_headers(lines), path).where("NOT usable").select(*FILE_KEYS)
    )
    log_warnings(
        skipped_files, "Station %d: skipped %s, as it has no time column", path
    )


def load_flares(
    folder: str, workspace: Workspace, station_id: int | None = None
) -> DataFrame:
    """Load the flare logs under ``folder`` using each file's own header. See also ``load_wind``."""
    with scratch_space(workspace.spark):
        lines = add_line_numbers(
            read_text(workspace.spark, folder, FLARE_FILE_PATTERN), station_id
        )
        parsed_df, _ = run_concurrently(
            workspace.spark,
            lambda: materialize(parse_flares(lines)),
            lambda: _report_headers(lines, workspace),
        )
        group_key = F.expr(
            "explode(array(coalesce(flare_class_letter, 'none'), 'all'))"
        )
        by_letter = parsed_df.withColumn("letter", group_key).groupBy("letter")
        totals = by_letter.agg(
            F.count("start_time").alias("flares"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
            F.expr("count_if(start_time IS NULL) AS invalid_times"),
        )
        flares, _ = run_concurrently(
            workspace.spark,
            lambda: save_table(
                parsed_df.where("start_time IS NOT NULL"), workspace.table(FLARES)
            ),
            lambda: workspace.report("flares_by_letter", totals),
        )
    return flares
