"""Tests that streaming tables match batch results regardless of arrival order or restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sunwake.cli import main
from sunwake.errors import LayoutError
from sunwake.jobs.merge import (
    initialize_revisable_warehouse,
    merge,
    merge_late_reports,
    get_revisable_warehouse,
)
from sunwake.operators.features import add_features
from sunwake.operators.merging import aggregate_flares_by_hour
from sunwake.operators.reshape import create_small_df
from sunwake.plans.inputs import load_wind_readings, load_flare_reports
from sunwake.schema import MEASURES, READING_SCHEMA
from sunwake.sources.feeds import (
    distinct_readings,
    reading_stream,
    report_stream,
)
from sunwake.streaming.flares import LiveFlareHours, LiveWarehouse
from sunwake.streaming.wind import LiveConditions, LiveStormWatch, LiveWindFiles
from tests.awkward_tables import make_wind_line, write_files
from tests.comparison import assert_same_rows

MIDNIGHT = datetime(2020, 1, 1)


def write_to_inbox(df, inbox):
    df.coalesce(1).write.mode("append").parquet(str(inbox))
    return str(inbox)


def make_readings(spark, values_by_hour):
    """Create station 1 readings, using each hour as the ID and its value for every measure."""
    rows = (
        (hour, 1, MIDNIGHT + timedelta(hours=hour), *[value] * len(MEASURES), MIDNIGHT)
        for hour, value in values_by_hour.items()
    )
    return create_small_df(spark, rows, READING_SCHEMA)


def run_stream_with_restart(table, stream, monkeypatch):
    """Fail after a batch is merged but before it is checkpointed, then restart to replay it."""
    original_merge_batch = table.merge_batch

    def merge_then_fail(batch_df, change_id):
        original_merge_batch(batch_df, change_id)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(table, "merge_batch", merge_then_fail)
        table.follow(stream).awaitTermination()
    table.follow(stream).awaitTermination()


def test_later_file_overwrites_hours_only_if_its_name_sorts_earlier(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "live")
    hours_by_file = {"wind_b.dat": (0, 1), "wind_c.dat": (1, 2), "wind_a.dat": (0,)}
    for name, hours in hours_by_file.items():
        write_files(
            inbox, {f"1/{name}": [make_wind_line(2015, 1, hour) for hour in hours]}
        )
        assert (
            main(
                ["follow", "wind-files", "--wind-files", str(inbox), "--output", output]
            )
            == 0
        )
    actual = (
        LiveWindFiles(spark, output).read().select(F.hour("ts"), "file_name", "line_no")
    )
    expected = [(0, "wind_a.dat", 1), (1, "wind_b.dat", 2), (2, "wind_c.dat", 2)]
    assert sorted(actual.collect()) == expected


def test_replayed_batch_does_not_double_count_duration(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reports = load_flare_reports(spark, awkward_dir)
    table = LiveFlareHours(spark, str(tmp_path / "live"))
    for predicate in ("report_id >= 200", "report_id < 200"):
        stream = report_stream(
            spark, write_to_inbox(reports.where(predicate), tmp_path / "inbox")
        )
        run_stream_with_restart(table, stream, monkeypatch)
    assert_same_rows(table.read(), aggregate_flares_by_hour(reports))


def test_restart_reuses_partition_layout_and_rejects_mismatch(
    spark, awkward_dir, tmp_path, caplog
):
    reports = load_flare_reports(spark, awkward_dir)
    output = str(tmp_path / "live")

    def run_follow(predicate, *options):
        inbox = write_to_inbox(reports.where(predicate), tmp_path / "inbox")
        return main(
            [
                "follow",
                "flare-hours",
                f"--reports={inbox}",
                f"--output={output}",
                *options,
            ]
        )

    assert run_follow("report_id % 2 = 0", "--partition-days=30", "--compact") == 0
    assert run_follow("report_id % 2 = 1", "--partition-days=7") == 1
    assert "is stored with Layout(days=30" in caplog.text
    assert run_follow("false", "--compact") == 0
    actual = spark.read.parquet(f"{output}/flare_hours").drop("part")
    assert_same_rows(actual, aggregate_flares_by_hour(reports))


def test_late_row_rewrites_only_its_station_bucket(spark, awkward_dir, tmp_path):
    reports = load_flare_reports(spark, awkward_dir)
    table = LiveFlareHours(spark, str(tmp_path), 10_000)
    late_df = reports.where("start_time IS NOT NULL").orderBy("report_id").limit(1)
    files = []
    for batch_id, batch_df in enumerate((reports, late_df)):
        table.merge_batch(batch_df, f"batch-{batch_id}")
        table.result.compact()
        files.append(set(Path(table.result.path).glob("part=*/*.parquet")))
    assert (
        len(files[0]) > 1 and len(files[0] - files[1]) == len(files[1] - files[0]) == 1
    )
    assert_same_rows(table.read(), aggregate_flares_by_hour(reports.union(late_df)))


def test_backlog_is_processed_in_size_limited_micro_batches(
    spark, awkward_dir, tmp_path
):
    reports = load_flare_reports(spark, awkward_dir)
    table = LiveFlareHours(spark, str(tmp_path / "live"))
    for remainder in range(3):
        inbox = write_to_inbox(
            reports.where(f"report_id % 3 = {remainder}"), tmp_path / "inbox"
        )
    query = table.follow(report_stream(spark, inbox, batch_bytes=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_same_rows(table.read(), aggregate_flares_by_hour(reports))


def test_warehouse_matches_batch_join_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    readings = load_wind_readings(spark, awkward_dir)
    reports = load_flare_reports(spark, awkward_dir)
    output = str(tmp_path / "live")
    for reading_filter, report_filter in [
        ("false", "report_id < 200"),
        ("true", "false"),
        ("station_id = 2", "report_id >= 200"),
    ]:
        args = [
            "--readings",
            write_to_inbox(readings.where(reading_filter), tmp_path / "readings"),
        ]
        args += [
            "--reports",
            write_to_inbox(reports.where(report_filter), tmp_path / "reports"),
        ]
        assert main(["follow", "warehouse", *args, "--output", output]) == 0
    actual = LiveWarehouse(spark, output).read()
    assert_same_rows(
        actual, merge(distinct_readings(readings), reports).select(actual.columns)
    )


def test_out_of_order_reading_does_not_overwrite_latest(spark, tmp_path):
    table = LiveConditions(spark, str(tmp_path / "live"))
    for values_by_hour in ({5: float("nan"), 4: 600.0}, {3: 300.0}):
        inbox = write_to_inbox(make_readings(spark, values_by_hour), tmp_path / "inbox")
        table.follow(reading_stream(spark, inbox)).awaitTermination()
    latest = table.read().select("reading_id", "sw_speed", "speed_category")
    assert latest.collect() == [(5, None, "Unknown")]


def test_late_reading_clears_storm_flag_and_duplicate_does_not_restore_it(
    spark, tmp_path
):
    table = LiveStormWatch(spark, str(tmp_path / "live"))
    snapshots = []
    for values_by_hour in ({5: -90.0}, {1: -10.0}, {5: -90.0}):
        inbox = write_to_inbox(make_readings(spark, values_by_hour), tmp_path / "inbox")
        table.follow(reading_stream(spark, inbox)).awaitTermination()
        snapshots += (
            table.read().select("readings", "dst_index_daily", "is_storm").collect()
        )
    assert snapshots == [(1, -90, True), (2, -50, False), (2, -50, False)]


def test_merge_late_reports_is_idempotent(spark, awkward_dir, workspace):
    readings = distinct_readings(load_wind_readings(spark, awkward_dir))
    reports = load_flare_reports(spark, awkward_dir)
    warehouse = get_revisable_warehouse(workspace, partition_days=30)
    initialize_revisable_warehouse(
        warehouse, readings, reports.where("report_id < 300")
    )
    merge_late_reports(warehouse, reports.where("report_id >= 300"), "march")
    snapshot = warehouse.read().toArrow()
    with pytest.raises(LayoutError):
        get_revisable_warehouse(workspace, partition_days=7)
    warehouse = get_revisable_warehouse(workspace)
    merge_late_reports(warehouse, reports.where("report_id >= 300"), "march")
    assert_same_rows(warehouse.read(), snapshot)
    assert_same_rows(
        snapshot.drop(["previous_class_encoded", "revised"]), merge(readings, reports)
    )
