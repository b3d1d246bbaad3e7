"""Regression tests for the physical plan properties that queries need to scale."""

import re

import pytest

from sunwake.operators import reshape, series, star
from sunwake.plans import cleaning, features, olap, regimes
from sunwake.plans.inputs import load_wind_readings
from sunwake.sources.storage import materialize, read_input
from sunwake.sources.wind_files import parse_observations, build_wind_table


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_drilldown_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(olap.flare_drilldown_year)
    assert "GreaterThanOrEqual(ts,2015-01-01T00:00)" in plan
    assert "ReadSchema: struct<ts:timestamp_ntz,flare_class_encoded:int>" in plan


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        return re.sub("ReusedExchange.*", "ReusedExchange", plan)

    return run_and_explain


def test_block_summaries_reuse_shuffle_exchange(
    spark, sample_dir, final_plan, monkeypatch
):
    monkeypatch.setattr(series, "MIN_BLOCK_ROWS", 200)
    events_df = star.assign_event_ids(
        load_wind_readings(spark, sample_dir).dropna(), "reading_id", True
    )
    for df in (cleaning.interpolate_indices(spark, sample_dir), events_df):
        plan = final_plan(df)
        assert plan.count("FileScan") == plan.count("REPARTITION_BY_COL") == 1
        assert "ReusedExchange" in plan


def test_wind_load_deduplicates_and_sorts_in_one_shuffle(spark, sample_dir, final_plan):
    observations_df = materialize(
        parse_observations(read_input(spark, sample_dir, "wind_lines"))
    )
    plan = final_plan(build_wind_table(observations_df))
    assert re.findall(r"Exchange (\w+)\([^)]*\bts#", plan) == ["rangepartitioning"]


def test_hot_key_is_partially_aggregated_before_sort(spark, final_plan, monkeypatch):
    monkeypatch.setattr(reshape, "HOT_KEY_ROWS", 100)
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 5, id div 2) AS key", "-id AS line"
    )
    deduplicated_df = reshape.sorted_first_per_key(df, ["key"], ["line"])
    assert "partial_min" in final_plan(deduplicated_df)
    assert deduplicated_df.collect() == sorted(df.groupBy("key").min("line").collect())
