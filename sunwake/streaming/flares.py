"""Streaming tables for hourly flare aggregates and the warehouse that joins them to readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.operators.merging import (
    FLARE_COLUMNS,
    FLARE_HOUR_SCHEMA,
    join_flares,
    combine_flare_hours,
    aggregate_flares_by_hour,
    round_to_nearest_hour,
)
from sunwake.sources.feeds import readings_schema, timestamped_readings
from sunwake.sources.upserts import PartitionedTable, newest_by
from sunwake.streaming.live_table import LiveTable

WAREHOUSE_MEASURES = ("sw_speed", "bz_gse", "dst_index")
REPORT_COLUMNS = ("station_id", "start_time", "flare_class", "peak_flux", "duration")


class LiveFlareHours(LiveTable):
    """Maintain the most severe flare per station and hour from the report stream."""

    input_columns = REPORT_COLUMNS

    @property
    def result(self) -> PartitionedTable:
        return self._table(
            "flare_hours", FLARE_HOUR_SCHEMA, combine_flare_hours, time="hour_ts"
        )

    def merge_batch(self, batch: DataFrame, change_id: str) -> None:
        self.result.upsert(change_id, lambda: aggregate_flares_by_hour(batch))


def union_readings_and_reports(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Union both feeds into one stream so the warehouse has a single checkpoint and writer."""
    hourly_readings = round_to_nearest_hour(
        timestamped_readings(readings, WAREHOUSE_MEASURES)
    )
    return hourly_readings.select(F.struct("*").alias("reading")).unionByName(
        reports.select(F.struct(*REPORT_COLUMNS).alias("report")),
        allowMissingColumns=True,
    )


class LiveWarehouse(LiveTable):
    """Maintain readings joined to hourly flares from the ``union_readings_and_reports`` stream.

    Hourly flares are stored even without a matching reading, so either side can arrive first.
    """

    @property
    def result(self) -> PartitionedTable:
        schema = f"{readings_schema(WAREHOUSE_MEASURES)}, {FLARE_COLUMNS}"
        return self._table("warehouse", schema, newest_by("reading_id"))

    def merge_batch(self, batch: DataFrame, change_id: str) -> None:
        readings = batch.where("reading IS NOT NULL").select("reading.*")
        new_flares = aggregate_flares_by_hour(
            batch.where("report IS NOT NULL").select("report.*")
        )
        flare_table = self._table(
            "flare_hours", FLARE_HOUR_SCHEMA, combine_flare_hours, time="hour_ts"
        )
        flare_table.upsert(change_id, lambda: new_flares)

        def build_upsert_rows() -> DataFrame:
            flare_keys = new_flares.selectExpr("station_id", "hour_ts AS ts")
            affected_rows = self.result.read_like(flare_keys, "station_id", "ts")
            readings_to_upsert = (
                affected_rows.select(*readings.columns).union(readings).distinct()
            )
            join_keys = flare_keys.union(readings.select(flare_keys.columns)).toDF(
                "station_id", "hour_ts"
            )
            return join_flares(
                readings_to_upsert, flare_table.read_like(join_keys, *join_keys.columns)
            )

        self.result.upsert(change_id, build_upsert_rows)
