"""Build the warehouse: readings joined with flares, the star schema, and engineered features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.jobs.workspace import MERGED, WAREHOUSE, Workspace
from sunwake.operators import olap, star
from sunwake.operators.features import add_features
from sunwake.operators.merging import (
    FLARE_COLUMNS,
    merge_late_flares,
    join_flares,
    aggregate_flares_by_hour,
    round_to_nearest_hour,
)
from sunwake.operators.reshape import computed
from sunwake.schema import LABEL, MEASURES
from sunwake.session import run_concurrently
from sunwake.sources.feeds import readings_schema
from sunwake.sources.layout import Layout
from sunwake.sources.storage import materialize, save_csv, save_table, scratch_space
from sunwake.sources.upserts import PartitionedTable, newest_by

FACT_TABLE = "star_fact"
TIME_DIMENSION = "star_time"
WIND_DIMENSION = "star_wind"
CLASS_DIMENSION = "star_flare_class"
STAR_TABLES = (FACT_TABLE, TIME_DIMENSION, WIND_DIMENSION, CLASS_DIMENSION)
REVISABLE_WAREHOUSE = "revisable_warehouse"


def merge(readings: DataFrame, reports: DataFrame | None) -> DataFrame:
    """Round readings to the hour and join each hour's most severe flare. Reports are optional."""
    hourly_flares = None if reports is None else aggregate_flares_by_hour(reports)
    return join_flares(round_to_nearest_hour(readings), hourly_flares)


def save_star_schema(events: DataFrame, workspace: Workspace) -> star.StarSchema:
    """Save events with IDs as the fact table, then derive and save its dimension tables."""
    fact_df = save_table(star.build_fact_table(events), workspace.table(FACT_TABLE))
    class_dim = star.build_flare_class_dimension(workspace.spark).coalesce(1)
    dimensions = run_concurrently(
        workspace.spark,
        lambda: save_table(
            star.build_time_dimension(fact_df), workspace.table(TIME_DIMENSION)
        ),
        lambda: save_table(
            star.build_wind_dimension(fact_df), workspace.table(WIND_DIMENSION)
        ),
        lambda: save_table(class_dim, workspace.table(CLASS_DIMENSION)),
    )
    return star.StarSchema(fact_df, *dimensions)


def export_star(tables: star.StarSchema, workspace: Workspace) -> star.StarSchema:
    """Overwrite the CSV exports of the four star schema tables and return the exported tables."""
    exports = zip(tables, map(workspace.csv, STAR_TABLES), strict=True)
    return star.StarSchema(
        *run_concurrently(
            workspace.spark, *(partial(save_csv, *export) for export in exports)
        )
    )


def save_warehouse_reports(
    merged_df: DataFrame, workspace: Workspace, olap_params: olap.Focus
) -> DataFrame:
    """Overwrite the summary reports using a single scan, and return the five OLAP results."""
    monthly_df = computed(olap.aggregate_monthly_cells(merged_df, olap_params))
    totals = monthly_df.selectExpr(
        "coalesce(sum(samples), 0) AS readings",
        "min(ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "coalesce(sum(flares), 0) AS flare_readings",
        "coalesce(sum(samples - flares), 0) AS quiet_readings",
    )
    reports = {
        "olap_answers": olap.run_olap_operations(monthly_df, olap_params),
        "flares_per_year": olap.yearly_totals(
            olap.roll_up_months(monthly_df, count="samples")
        ),
        "flares_by_class_and_year": olap.pivot_class_by_year(
            monthly_df, count="samples"
        ),
        "flare_class_shares": olap.class_distribution(monthly_df, count="samples"),
        "warehouse_totals": totals,
    }
    save_tasks = (partial(workspace.report, *report) for report in reports.items())
    return run_concurrently(workspace.spark, *save_tasks)[0]


def query_warehouse(
    workspace: Workspace, olap_params: olap.Focus = olap.Focus()
) -> DataFrame:
    """Roll up, drill down, slice, dice and pivot the warehouse saved by a previous run."""
    return save_warehouse_reports(workspace.read(MERGED), workspace, olap_params)


def merge_and_save(
    readings: DataFrame,
    reports: DataFrame | None,
    tiebreaker_col: str,
    workspace: Workspace,
    olap_params: olap.Focus = olap.Focus(),
) -> DataFrame:
    """Overwrite the merged table, the star schema, their CSV exports and the summary reports.

    ``tiebreaker_col`` distinguishes readings within the same hour.
    """
    merged_df = save_table(merge(readings, reports), workspace.table(MERGED))

    def save_and_export_star() -> None:
        events = star.assign_event_ids(star.build_fact_table(merged_df), tiebreaker_col)
        export_star(save_star_schema(events, workspace), workspace)

    run_concurrently(
        workspace.spark,
        save_and_export_star,
        lambda: save_csv(merged_df, workspace.csv(MERGED)),
        lambda: save_warehouse_reports(merged_df, workspace, olap_params),
    )
    return merged_df


def engineer_features_and_save(
    merged_df: DataFrame, order_by: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Add all features to the merged rows and overwrite the warehouse, partitioned by year."""
    return save_table(
        add_features(merged_df, order_by), workspace.table(WAREHOUSE), ["year"]
    )


def get_revisable_warehouse(
    workspace: Workspace,
    partition_days: int | None = None,
    station_buckets: int | None = None,
) -> PartitionedTable:
    """Return the table of merged feed readings, partitioned for upserting late-arriving reports.

    The partition layout is persisted on first use. Later calls may omit it but cannot change it.
    """
    revision_columns = "previous_class_encoded int, revised boolean"
    schema = f"{readings_schema(MEASURES)}, {FLARE_COLUMNS}, {revision_columns}"
    spark = workspace.spark
    folder = workspace.table(REVISABLE_WAREHOUSE)
    layout = Layout.of_folder(spark, folder, partition_days, station_buckets)
    partition_expr = layout.part(layout.period("ts"))
    return PartitionedTable(
        spark, f"{folder}/rows", schema, partition_expr, newest_by("reading_id")
    )


def initialize_revisable_warehouse(
    warehouse: PartitionedTable, readings: DataFrame, reports: DataFrame
) -> None:
    """Rebuild a ``get_revisable_warehouse`` table from the readings and reports received so far."""
    revision_defaults = {
        "previous_class_encoded": F.col(LABEL),
        "revised": F.lit(False),
    }
    warehouse.create(merge(readings, reports).withColumns(revision_defaults))


def merge_late_reports(
    warehouse: PartitionedTable, reports: DataFrame, batch_id: str
) -> None:
    """Upsert the hours affected by late-arriving reports. Idempotent per ``batch_id``."""

    def build_updates() -> DataFrame:
        hourly_flares = materialize(aggregate_flares_by_hour(reports))
        affected_keys = hourly_flares.selectExpr("station_id", "hour_ts AS ts")
        return merge_late_flares(
            warehouse.read_like(affected_keys, "station_id", "ts"), hourly_flares
        )

    with scratch_space(warehouse.spark):
        warehouse.upsert(batch_id, build_updates)
