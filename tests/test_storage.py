"""Tests for scratch directories, table persistence and checkpoint recovery."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sunwake.errors import MissingInputError
from sunwake.learning import blocks
from sunwake.operators import reshape
from sunwake.operators.reshape import broadcast_if_small
from sunwake.sources import storage

SCHEMA = "key int, total bigint"


def add_up(df):
    return df.groupBy("key").agg(F.sum("total").alias("total"))


def test_scratch_space_removes_only_directories_created_in_its_scope(spark):
    outer_dir = Path(storage.scratch_folder(spark))
    with storage.scratch_space(spark):
        inner_dir = Path(storage.scratch_folder(spark))
        assert storage.materialize(spark.range(3)).count() == 3
        assert (
            inner_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            and inner_dir.exists()
        )
    assert outer_dir.exists() and not inner_dir.exists()


def test_materialize_limits_file_count_by_row_count(spark):
    df = spark.range(0, 90, 1, 9)
    row_counts = (None, 90, 2 * storage.NARROW_ROWS_PER_FILE, 10**12)
    assert [
        len(storage.materialize(df, count).inputFiles()) for count in row_counts
    ] == [9, 1, 3, 9]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_lost_blocks_are_recovered_from_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    with blocks.CachedBlocks(
        spark.range(10), F.expr("array(double(id))"), ["id"]
    ) as cached:
        for doublings in (1, 2, 3):
            cached.update(lambda block: (2 * block[0], block[1]))
            assert cached.total(lambda block: block[0].sum()) == 45 * 2**doublings
        # Unpersist the cached blocks to simulate executor loss.
        cached._cached[-1].unpersist(blocking=True)
        assert cached.total(lambda block: block[0].sum()) == 360
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_partially_written_table_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="No complete table"):
        storage.read_table(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="wind_readings"):
        storage.read_input(spark, str(tmp_path), "wind_readings")


def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(reshape, "MAX_BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
