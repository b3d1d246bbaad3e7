"""Daily conditions per station: trends, storm days and major flare days.

Samples are aggregated by day before any window runs, so each station's window partition has one
row per calendar day regardless of its sample count.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sunwake.functions.flares import flare_class_name
from sunwake.operators.olap import IS_MAJOR_FLARE
from sunwake.operators.reshape import join_lookup
from sunwake.schema import LABEL, existing_columns

TREND_MEASURES = ("sw_speed", "bz_gse", "proton_density", "dst_index")
TREND_DAYS = 30
# A day with a mean Dst index below this threshold is a geomagnetic storm day.
STORM_DST_THRESHOLD = -50


def _group_by_station_day(df: DataFrame) -> GroupedData:
    return df.groupBy("station_id", F.to_date("ts").alias("day"))


def daily_means(df: DataFrame) -> DataFrame:
    """Compute ``sample_count`` and ``<measure>_daily`` means per station and day with samples."""
    means = (
        F.avg(name).alias(f"{name}_daily")
        for name in existing_columns(df, TREND_MEASURES)
    )
    return _group_by_station_day(df).agg(F.count("*").alias("sample_count"), *means)


def smooth_daily_means(df: DataFrame, window_days: int = TREND_DAYS) -> DataFrame:
    """Return ``daily_means`` and their moving averages for every day in a station's date range."""
    measures = existing_columns(df, TREND_MEASURES)
    station_window = Window.partitionBy("station_id").orderBy("day")
    gap_end = F.coalesce(F.date_sub(F.lead("day").over(station_window), 1), "day")
    all_days_df = (
        daily_means(df)
        .withColumn("until", gap_end)
        .withColumn("covered", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "station_id",
            "covered AS day",
            "if(covered = day, sample_count, 0) AS sample_count",
            *(
                f"if(covered = day, {name}_daily, NULL) AS {name}_daily"
                for name in measures
            ),
        )
    )
    rolling_window = station_window.rowsBetween(1 - window_days, 0)
    return all_days_df.withColumns(
        {
            f"{name}_{window_days}d": F.avg(f"{name}_daily").over(rolling_window)
            for name in measures
        }
    )


def is_storm(mean_dst: str) -> Column:
    """Check whether a day's mean Dst index is below the storm threshold; false if it is null."""
    return F.expr(f"coalesce({mean_dst} < {STORM_DST_THRESHOLD}, false)")


def find_storm_days(df: DataFrame) -> DataFrame:
    """Return each station's storm days with Dst statistics and major flare sample counts."""
    daily_df = _group_by_station_day(df).agg(
        F.avg("dst_index").alias("mean_dst"),
        F.min("dst_index").alias("min_dst"),
        F.count("dst_index").alias("dst_count"),
        F.expr(f"count_if({IS_MAJOR_FLARE}) AS major_flares"),
    )
    return daily_df.where(is_storm("mean_dst"))


def major_flares_with_conditions(df: DataFrame) -> DataFrame:
    """Join each M- and X-class sample to the ``daily_means`` for its station and day."""
    keys = existing_columns(df, ("sample_id", "reading_id", "station_id", "ts"))
    flares = df.where(IS_MAJOR_FLARE).select(
        *keys,
        flare_class_name(LABEL).alias("flare_class"),
        F.to_date("ts").alias("day"),
    )
    daily_df = daily_means(df).drop("sample_count")
    joined_df = join_lookup(flares, daily_df, ["station_id", "day"])
    return joined_df.select(
        *keys, "flare_class", *daily_df.drop("station_id", "day").columns
    )
