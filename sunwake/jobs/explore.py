"""Exploratory data analysis of the warehouse. Saves chart data without rendering the charts."""

from functools import partial

from pyspark.sql import DataFrame

from sunwake.jobs.workspace import Workspace
from sunwake.operators import statistics, trends
from sunwake.operators.distributions import DISTRIBUTION_MEASURES, TrimmedColumns
from sunwake.operators.olap import class_distribution
from sunwake.schema import LABEL, existing_columns
from sunwake.session import run_concurrently
from sunwake.sources.storage import save_table


def _report_summary(rows: DataFrame, workspace: Workspace) -> DataFrame:
    columns = statistics.numeric_columns(rows)
    summary = workspace.report("summary", statistics.describe(rows, columns))
    workspace.report("skewed_columns", statistics.strongly_skewed(summary))
    return summary


def _report_correlations(rows: DataFrame, workspace: Workspace) -> None:
    if measures := existing_columns(rows, statistics.KEY_MEASURES):
        matrix = workspace.report(
            "correlations", statistics.correlations(rows, [*measures, LABEL])
        )
        workspace.report("flare_correlations", statistics.rank_against(matrix, LABEL))


def _report_distributions(rows: DataFrame, workspace: Workspace) -> None:
    if measures := existing_columns(rows, DISTRIBUTION_MEASURES):
        trimmed = TrimmedColumns(rows, measures)
        run_concurrently(
            workspace.spark,
            lambda: workspace.report("trimmed_centers", trimmed.centers()),
            lambda: workspace.report("histograms", trimmed.histograms()),
            lambda: workspace.report("density_curves", trimmed.density_curves()),
        )


def _report_class_box_stats(rows: DataFrame, workspace: Workspace) -> None:
    workspace.report("flare_class_shares", class_distribution(rows))
    if measures := existing_columns(rows, statistics.BOX_MEASURES):
        workspace.report("boxes_by_flare_class", statistics.box_stats(rows, measures))


def _report_trends(rows: DataFrame, workspace: Workspace) -> None:
    save_table(trends.smooth_daily_means(rows), workspace.table("daily_trends"))
    save_table(
        trends.major_flares_with_conditions(rows), workspace.table("major_flares")
    )
    if "dst_index" in rows.columns:
        save_table(trends.find_storm_days(rows), workspace.table("storm_days"))


def explore(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Run and save every analysis whose input columns exist, and return the summary statistics."""
    analyses = (
        _report_summary,
        _report_correlations,
        _report_distributions,
        _report_class_box_stats,
        _report_trends,
    )
    return run_concurrently(
        workspace.spark, *(partial(analysis, rows, workspace) for analysis in analyses)
    )[0]
