"""Aggregate flare reports by hour and join them to solar wind readings.

Reports are aggregated before any join, so the flare side has one row per station and hour and a
join never duplicates readings. Skewed hours are split across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.flares import flare_class_name, flare_severity
from sunwake.functions.numbers import finite_or_null
from sunwake.functions.times import round_to_hour
from sunwake.operators.reshape import join_lookup, create_small_df
from sunwake.schema import LABEL

FLARE_HOUR_SCHEMA = (
    "station_id bigint, hour_ts timestamp_ntz, flare_class_letter string, severity int, "
    "peak_flux double, duration double, report_count bigint"
)
FLARE_COLUMNS = (
    f"peak_flux double, duration double, flare_class string, {LABEL} int, has_flare int"
)

_HOUR_KEYS = ["station_id", "ts"]


def reports_to_hourly_rows(reports_df: DataFrame) -> DataFrame:
    """Convert each report with a start time to an hourly flare row, without aggregating."""
    severity_df = reports_df.where("start_time IS NOT NULL").withColumn(
        "severity", flare_severity("flare_class")
    )
    return severity_df.select(
        "station_id",
        round_to_hour("start_time").alias("hour_ts"),
        flare_class_name("severity").alias("flare_class_letter"),
        "severity",
        finite_or_null("peak_flux").alias("peak_flux"),
        finite_or_null("duration").alias("duration"),
        F.lit(1).alias("report_count"),
    )


def aggregate_flares_by_hour(reports_df: DataFrame) -> DataFrame:
    """Return the most severe class, peak flux and total duration per station and nearest hour."""
    return combine_flare_hours(reports_to_hourly_rows(reports_df))


def combine_flare_hours(partial_hours: DataFrame) -> DataFrame:
    """Merge partial flare aggregates into one row per station and hour."""
    hourly_df = partial_hours.groupBy("station_id", "hour_ts").agg(
        F.expr("max(severity) AS severity"),
        F.expr("max(peak_flux) AS peak_flux"),
        F.expr("coalesce(sum(duration), 0) AS duration"),
        F.expr("sum(report_count) AS report_count"),
    )
    class_letter = flare_class_name("severity").alias("flare_class_letter")
    return hourly_df.select(
        "station_id", "hour_ts", class_letter, *hourly_df.columns[2:]
    )


def round_to_nearest_hour(readings_df: DataFrame) -> DataFrame:
    """Round ``ts`` to the nearest hour, without deduplicating readings in the same hour."""
    return readings_df.withColumn("ts", round_to_hour("ts"))


def _with_flare_class(df: DataFrame, severity_sql: str) -> DataFrame:
    has_flare = F.expr(f"int({severity_sql} > 0)")
    columns = {
        "flare_class": flare_class_name(severity_sql),
        LABEL: F.expr(severity_sql),
        "has_flare": has_flare,
    }
    return df.withColumns(columns)


def join_flares(
    readings_df: DataFrame, hourly_flares_df: DataFrame | None
) -> DataFrame:
    """Left join hourly flares to hour-aligned readings by station and hour, adding ``FLARE_COLUMNS``.

    Readings with no classified report are labelled 'No Flare', as are all readings if
    ``hourly_flares_df`` is None.
    """
    if hourly_flares_df is None:
        hourly_flares_df = create_small_df(
            readings_df.sparkSession, [], FLARE_HOUR_SCHEMA
        )
    flares_df = hourly_flares_df.selectExpr(
        "station_id", "hour_ts AS ts", "peak_flux", "duration", "severity"
    )
    merged_df = join_lookup(readings_df, flares_df, _HOUR_KEYS, "left")
    merged_df = merged_df.select(
        *readings_df.columns, "peak_flux", "duration", "severity"
    )
    return _with_flare_class(merged_df, "coalesce(severity, 0)").drop("severity")


def merge_late_flares(warehouse_df: DataFrame, late_flares_df: DataFrame) -> DataFrame:
    """Merge late-arriving hourly flares into rows that already have flare columns.

    Matched rows are marked ``revised`` and store their previous class in
    ``previous_class_encoded``. Unmatched rows are unchanged.
    """
    updates_df = late_flares_df.selectExpr(
        "station_id", "hour_ts AS ts", "struct(severity, peak_flux, duration) AS late"
    )
    update_exprs = {
        "previous_class_encoded": f"if(late IS NULL, previous_class_encoded, {LABEL})",
        "revised": "revised OR late IS NOT NULL",
        "peak_flux": "greatest(peak_flux, late.peak_flux)",
        "duration": "coalesce(duration + late.duration, duration, late.duration)",
    }
    merged_df = join_lookup(warehouse_df, updates_df, _HOUR_KEYS, "left")
    merged_df = merged_df.withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    )
    return _with_flare_class(merged_df, f"greatest({LABEL}, late.severity)").select(
        *warehouse_df.columns
    )


def summarize_merge(readings_df: DataFrame, hourly_flares_df: DataFrame) -> DataFrame:
    """Count matched and unmatched readings, and unmatched flare hours, per station with readings."""
    reading_counts_df = readings_df.groupBy(*_HOUR_KEYS).agg(
        F.count("*").alias("readings")
    )
    flares_df = hourly_flares_df.where("severity IS NOT NULL").selectExpr(
        "station_id", "hour_ts AS ts", "true AS flared"
    )
    agg_exprs = (
        "sum(readings) AS readings",
        "min(ts) FILTER (WHERE readings IS NOT NULL) AS first_ts",
        "max(ts) FILTER (WHERE readings IS NOT NULL) AS last_ts",
        "sum(if(flared, readings, 0)) AS flare_readings",
        "sum(if(flared, 0, readings)) AS quiet_readings",
        "count_if(readings IS NULL) AS unmatched_flare_hours",
    )
    summary_df = (
        reading_counts_df.join(flares_df, _HOUR_KEYS, "full")
        .groupBy("station_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return summary_df.where("first_ts IS NOT NULL")
