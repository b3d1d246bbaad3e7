"""Clean wind readings and save the result."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from sunwake.jobs.workspace import CLEANED_WIND, Workspace
from sunwake.operators.cleaning import (
    CleaningLimits,
    compute_clipping_bounds,
    fill_gaps,
    flag_sparse_rows,
    summarize_cleaning,
    summarize_fills,
    winsorize,
    add_null_bitmask,
)
from sunwake.operators.quality import check_ranges
from sunwake.session import run_concurrently
from sunwake.sources.storage import materialize, save_csv, save_table, scratch_space


class CleaningResult(NamedTuple):
    """The ``cleaned`` rows, the ``filled`` rows before filtering, and the clipping ``bounds``."""

    cleaned: DataFrame
    filled: DataFrame
    bounds: DataFrame


def clean(
    readings: DataFrame,
    order_by: Sequence[str],
    *,
    limits: CleaningLimits | None = None,
    drop_copies: bool = False,
) -> CleaningResult:
    """Fill gaps, drop sparse rows, then winsorize using the percentiles of the remaining rows."""
    limits = limits or CleaningLimits()
    flagged_df = add_null_bitmask(readings)
    filled_df = fill_gaps(
        flagged_df,
        order_by,
        max_carried=limits.max_carried_rows,
        drop_copies=drop_copies,
    )
    filled_df = materialize(flag_sparse_rows(filled_df, limits.max_missing_share))
    valid_df = filled_df.where("NOT sparse")
    bounds_df = compute_clipping_bounds(valid_df, limits.clip_shares)
    return CleaningResult(
        winsorize(valid_df, bounds_df).select(*readings.columns), filled_df, bounds_df
    )


def clean_and_save(
    readings: DataFrame,
    order_by: Sequence[str],
    workspace: Workspace,
    *,
    limits: CleaningLimits | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Overwrite the cleaned table and its CSV export, and save the data quality reports."""
    with scratch_space(workspace.spark):
        cleaned_df, filled_df, bounds_df = clean(
            readings, order_by, limits=limits, drop_copies=drop_copies
        )
        saved_df, *_ = run_concurrently(
            workspace.spark,
            lambda: save_table(cleaned_df, workspace.table(CLEANED_WIND)),
            lambda: save_csv(cleaned_df, workspace.csv(CLEANED_WIND)),
            lambda: workspace.report("missing_and_filled", summarize_fills(filled_df)),
            lambda: workspace.report("clipped_values", bounds_df),
            lambda: workspace.report("physical_ranges", check_ranges(cleaned_df)),
            lambda: workspace.report("cleaning_totals", summarize_cleaning(filled_df)),
        )
    return saved_df
