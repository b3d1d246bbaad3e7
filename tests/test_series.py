"""Tests that BlockedSeries matches pandas for any block size and balances skewed data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sunwake.operators import series as layout
from sunwake.operators.rolling import append_rolling
from sunwake.operators.series import BlockedSeries, lag_value

ORDER = ["ts", "id"]


@pytest.fixture(autouse=True)
def several_sample_ranges(monkeypatch):
    monkeypatch.setattr(layout, "SAMPLES_PER_TASK", 700)


@pytest.fixture(scope="module")
def frame():
    """Build one long series with a skewed hour and a multi-block null gap, plus a few short ones."""
    rng = np.random.default_rng(3)
    hours = np.where(rng.random(1500) < 0.4, 50, rng.integers(0, 400, 1500))
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(1500),
            "station": rng.choice([1, 2, 3, 4], 1500, p=[0.7, 0.2, 0.099, 0.001]),
            "ts": np.datetime64("2021-03-12T00:00:00.000001")
            + hours.astype("timedelta64[h]"),
            "x": np.where(rng.random(1500) < 0.3, np.nan, rng.normal(400, 50, 1500)),
        }
    )
    pdf.loc[(hours < 20) | ((hours > 60) & (hours < 300)) | (hours > 370), "x"] = np.nan
    pdf.loc[pdf.station == 3, "x"] = np.nan
    return pdf.sort_values(ORDER, ignore_index=True)


def to_spark(spark, pdf):
    table = pa.Table.from_pandas(
        pdf.sample(frac=1, random_state=0), preserve_index=False
    )
    return spark.createDataFrame(
        table, "id long, station long, ts timestamp_ntz, x double"
    )


def assert_equal_by_id(series, expected):
    actual = series.rows.toArrow().to_pandas().sort_values(ORDER, ignore_index=True)
    pd.testing.assert_frame_equal(actual, expected, check_like=True, rtol=0, atol=1e-7)


@pytest.mark.parametrize("block_rows", [1, 60, 5000])
@pytest.mark.parametrize("key", ["station", None])
def test_windows_and_row_numbers_are_independent_of_block_size(
    spark, frame, key, block_rows
):
    by_series = frame.groupby(key or np.zeros(len(frame))).x
    expected = frame.assign(
        back=by_series.shift(24),
        place=by_series.cumcount() + 1,
        mean=by_series.transform(lambda x: x.rolling(24, min_periods=1).mean()),
        std=by_series.transform(lambda x: x.rolling(6, min_periods=1).std()),
    )
    duplicated_df = to_spark(spark, pd.concat([frame, frame[::3]]))
    series = (
        BlockedSeries.of(
            duplicated_df, key, ORDER, reach=24, drop_copies=True, block_rows=block_rows
        )
        .trailing(["x"], [24], {"back": lag_value("x", 24)})
        .numbered("place")
        .rolling({"mean": ("x", "mean", 24), "std": ("x", "std", 6)})
    )
    assert series.is_cut == (block_rows < len(frame))
    assert_equal_by_id(series, expected)


def test_running_totals_span_blocks_without_double_counting_overlap(spark, frame):
    series = BlockedSeries.of(
        to_spark(spark, frame), "station", ORDER, reach=6, block_rows=60
    )
    expected = frame.assign(total=frame.groupby("station").id.cumsum())
    assert_equal_by_id(series.running_totals({"total": "id"}), expected)


@pytest.mark.parametrize("block_rows", [1, 60, 5000])
def test_interpolation_fills_gaps_spanning_multiple_blocks(spark, frame, block_rows):
    filled = frame.groupby("station").x.transform(
        lambda x: x.interpolate(limit_direction="both")
    )
    series = BlockedSeries.of(
        to_spark(spark, frame), "station", ORDER, reach=6, block_rows=block_rows
    )
    assert_equal_by_id(series.interpolated(["x"]), frame.assign(x=filled))


@pytest.mark.parametrize(
    "hot_rows",
    [("0 AS station", "id AS ts", "id"), ("0", "0", "id"), ("0", "0", "0")],
    ids=["station", "timestamp", "copies"],
)
def test_hot_keys_do_not_cause_partition_skew(spark, configure, hot_rows):
    # AQE would coalesce partitions this small regardless of how balanced they are.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uniform_df = spark.range(100_000, 300_000).selectExpr(
        "id div 100 AS station", "id AS ts", "id"
    )
    df = uniform_df.union(spark.range(100_000).selectExpr(*hot_rows))
    series = BlockedSeries.of(df, "station", ORDER, reach=24, drop_copies=True)
    sizes = [
        size
        for _, size in series.blocked.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.25 * df.count()
    assert sum(sizes) < 1.05 * df.count()
    assert series.rows.count() == df.distinct().count()


def test_rolling_windows_span_batches_but_not_series():
    table = pa.table(
        {"key": [None, None, 1, 1, 1, 1], "x": [5.0, 7.0, 0.1, 0.1, None, 0.1]}
    )
    statistics = {"mean": ("x", "mean", 3), "std": ("x", "std", 3)}
    for batch_size in (1, 2, 6):
        batches = append_rolling(
            statistics, ["key"], iter(table.to_batches(batch_size))
        )
        result = pa.Table.from_batches(batches).to_pydict()
        assert result["mean"] == [5, 6, 0.1, 0.1, 0.1, 0.1]
        assert result["std"] == [None, 2**0.5, None, 0, 0, 0]
