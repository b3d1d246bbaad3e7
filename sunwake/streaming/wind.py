"""Streaming tables for ingested wind files, latest conditions and daily storm flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.bins import CONDITION_CATEGORIES, wind_categories
from sunwake.operators.reshape import first_per_key
from sunwake.operators.trends import TREND_MEASURES, daily_means, is_storm
from sunwake.schema import MEASURES, double_columns_ddl
from sunwake.session import run_concurrently
from sunwake.sources.feeds import (
    READING_KEYS,
    READING_ORDER,
    readings_schema,
    timestamped_readings,
)
from sunwake.sources.text_lines import add_line_numbers
from sunwake.sources.upserts import PartitionedTable, newest_by
from sunwake.sources.wind_files import (
    HOUR_KEYS,
    LINE_ORDER,
    parse_observations,
    report_skipped_files,
    filter_valid_lines,
)
from sunwake.streaming.live_table import LiveTable

MONITORED_MEASURES = ("sw_speed", "proton_density", "bz_gse", "kp_index", "dst_index")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return first_per_key(lines, HOUR_KEYS, LINE_ORDER)


class LiveWindFiles(LiveTable):
    """Maintain the wind table from a ``text_stream`` of new and redelivered files.

    Each hourly row stores its source file and line number, so late-arriving files are
    deduplicated with the same precedence as in a batch load.
    """

    @property
    def result(self) -> PartitionedTable:
        base_schema = (
            "station_id bigint, ts timestamp_ntz, file_name string, line_no bigint"
        )
        return self._table(
            "hours",
            f"{base_schema}, {double_columns_ddl(MEASURES)}",
            _deduplicate_lines,
        )

    def merge_batch(self, batch: DataFrame, change_id: str) -> None:
        observations = add_line_numbers(parse_observations(batch))
        run_concurrently(
            self.spark,
            lambda: self._merge_lines(observations, change_id),
            lambda: report_skipped_files(
                observations, f"{self.folder}/skipped/change={change_id}"
            ),
        )

    def _merge_lines(self, observations: DataFrame, change_id: str) -> None:
        valid_lines = filter_valid_lines(observations).select(
            *HOUR_KEYS, *LINE_ORDER, *MEASURES
        )
        self.result.upsert(change_id, lambda: _deduplicate_lines(valid_lines))


def _latest_per_station(readings: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*READING_ORDER, *MONITORED_MEASURES)).alias("latest")
    latest_readings = (
        readings.groupBy("station_id").agg(latest).select("station_id", "latest.*")
    )
    return latest_readings.withColumns(wind_categories(CONDITION_CATEGORIES))


class LiveConditions(LiveTable):
    """Maintain each station's latest reading and its categories from the reading stream."""

    input_columns = (*READING_KEYS, *MONITORED_MEASURES)

    @property
    def result(self) -> PartitionedTable:
        categories_ddl = ", ".join(f"{name} string" for name in CONDITION_CATEGORIES)
        schema = (
            "station_id bigint, reading_id bigint, ts timestamp_ntz, "
            f"{double_columns_ddl(MONITORED_MEASURES)}, {categories_ddl}"
        )
        path = f"{self.folder}/stations"
        bucket = self.layout.part(F.lit(0))
        return PartitionedTable(self.spark, path, schema, bucket, _latest_per_station)

    def merge_batch(self, batch: DataFrame, change_id: str) -> None:
        new_readings = timestamped_readings(batch, MONITORED_MEASURES)
        self.result.upsert(change_id, lambda: _latest_per_station(new_readings))


class LiveStormWatch(LiveTable):
    """Maintain daily means and a storm flag per station from the reading stream.

    Readings are stored alongside the daily aggregates, so redelivered readings are deduplicated
    no matter how late they arrive.
    """

    input_columns = (*READING_KEYS, *TREND_MEASURES)

    @property
    def result(self) -> PartitionedTable:
        means_ddl = double_columns_ddl(f"{name}_daily" for name in TREND_MEASURES)
        schema = f"station_id bigint, day date, readings bigint, {means_ddl}, is_storm boolean"
        return self._table("days", schema, newest_by("station_id", "day"), time="day")

    def merge_batch(self, batch: DataFrame, change_id: str) -> None:
        new_readings = timestamped_readings(batch, TREND_MEASURES)
        schema = readings_schema(TREND_MEASURES)
        readings = self._table(
            "readings", schema, lambda df: df.drop("revision").distinct()
        )
        readings.upsert(change_id, new_readings.distinct)

        def recompute_affected_days() -> DataFrame:
            return (
                daily_means(
                    readings.read_like(new_readings, "station_id", F.to_date("ts"))
                )
                .withColumnRenamed("sample_count", "readings")
                .withColumn("is_storm", is_storm("dst_index_daily"))
            )

        self.result.upsert(change_id, recompute_affected_days)
