"""Test that joins too large to broadcast split a skewed key holding a third of the rows."""

import pytest

from sunwake.jobs.merge import merge
from sunwake.operators.trends import major_flares_with_conditions
from sunwake.plans.forecasts import forecast_confusion_matrix
from sunwake.schema import LABEL

ROW_COUNT = 60_000

# Disable automatic broadcast joins and scale the AQE skew thresholds down to the test data size.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def crowded(spark, configure):
    """Skewed major flare samples, with a third of the rows sharing one station and hour."""
    for key, value in SKEW_JOIN_CONF.items():
        configure(key, value)
    hour_offset = "make_dt_interval(0, int(if(id % 3 = 0, 0, id)))"
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "xxhash64(id) AS reading_id",
        "if(id % 3 = 0, 0, id % 50) AS station_id",
        f"TIMESTAMP_NTZ '2015-01-01' + {hour_offset} AS ts",
        "400 + sin(id) AS sw_speed",
        f"4 AS {LABEL}",
    )


def assert_complete_skew_join(joined_df, capsys):
    assert joined_df.toArrow().num_rows == ROW_COUNT
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_flare_join_splits_skewed_hour(crowded, capsys):
    reports_df = crowded.selectExpr(
        "station_id",
        "ts AS start_time",
        "'M1' AS flare_class",
        "1D AS peak_flux",
        "1D AS duration",
    )
    assert_complete_skew_join(merge(crowded.drop(LABEL), reports_df), capsys)


def test_daily_means_join_splits_skewed_day(crowded, capsys):
    assert_complete_skew_join(major_flares_with_conditions(crowded), capsys)


def test_forecast_join_splits_skewed_sample_id(spark, crowded, tmp_path, capsys):
    samples_df = crowded.withColumnRenamed("reading_id", "sample_id")
    skewed_id_expr = "if(station_id = 0, xxhash64(0L), sample_id) AS sample_id"
    forecasts_df = samples_df.selectExpr(
        skewed_id_expr, "string(sample_id % 999) AS forecaster", "4 predicted_class"
    )
    samples_df.write.parquet(str(tmp_path / "labeled_hours.parquet"))
    forecasts_df.write.parquet(str(tmp_path / "flare_forecasts.parquet"))
    matrix_df = forecast_confusion_matrix(spark, str(tmp_path))
    assert sum(row.pair_count for row in matrix_df.collect()) == ROW_COUNT
    matrix_df.explain()
    assert "skew=true" in capsys.readouterr().out
