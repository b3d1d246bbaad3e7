"""Tests for association rules, risk scoring and exploration on small, hand-checkable tables."""

from datetime import datetime, timedelta

import pytest

from sunwake.cli import main
from sunwake.jobs.explore import explore
from sunwake.jobs.merge import get_revisable_warehouse
from sunwake.jobs.mine import mine_rules
from sunwake.operators.features import add_features
from sunwake.operators.reshape import create_small_df
from sunwake.operators.risk import (
    RISK_MEASURES,
    get_current_conditions,
    add_risk_scores,
)
from sunwake.operators.rules import RuleThresholds, Transactions
from sunwake.plans.exploration_sql import STORM_DAYS
from sunwake.plans.forecasts import live_risk_bands
from sunwake.plans.inputs import (
    SAMPLE_KEYS,
    SAMPLE_ORDER,
    load_archive,
    load_wind_readings,
)
from sunwake.schema import LABEL, double_columns_ddl
from sunwake.sources.feeds import distinct_readings, readings_schema
from sunwake.sources.storage import read_input
from tests.comparison import assert_matches_sql

NOW = datetime(2020, 1, 1, 12)


@pytest.fixture
def borderline(spark):
    """Samples where fast wind -> major flare has exactly support 0.01, confidence 0.3, lift 1.5."""
    rows = [(600.0, 4)] * 3 + [(600.0, 0)] * 7 + [(300.0, 4)] * 57 + [(300.0, 0)] * 233
    return create_small_df(
        spark, [*rows, (None, 4), (1001.0, 4)], f"sw_speed double, {LABEL} int"
    )


def test_rule_thresholds_are_inclusive(borderline):
    transactions = Transactions(borderline)
    assert (transactions.kept_rows, transactions.dropped_rows) == (300, 2)
    (rule,) = transactions.flare_rules().collect()
    assert rule[:2] == ("WindSpeed=Fast", "Flare_Event=Flare_MX")
    assert rule[2:] == pytest.approx((0.01, 0.3, 1.5))


def test_zhang_metric_compares_confidence_with_and_without_antecedent(borderline):
    rule_df = (
        Transactions(borderline)
        .rules()
        .where("antecedents_str = 'WindSpeed=Fast' AND lift > 1")
    )
    assert rule_df.first().zhang_metric == pytest.approx((3 / 10 - 57 / 290) / (3 / 10))


def test_returns_empty_table_when_no_rule_meets_thresholds(borderline, workspace):
    for samples_df in (borderline, borderline.limit(0)):
        rules_df = mine_rules(samples_df, workspace, RuleThresholds(min_lift=1.501))
        assert rules_df.isEmpty() and rules_df.columns[-1] == "lift"


def test_features_and_exploration_skip_missing_measure_columns(
    spark, awkward_dir, workspace
):
    speeds_df = load_archive(spark, awkward_dir).select(*SAMPLE_KEYS, "sw_speed", LABEL)
    features_df = add_features(speeds_df, SAMPLE_ORDER)
    assert len(features_df.columns) == len(speeds_df.columns) + 10 + 5 + 5 + 2
    summary_df = explore(features_df, workspace)
    assert [row.feature for row in summary_df.collect()] == features_df.drop(
        *SAMPLE_KEYS
    ).columns


def test_query_runs_from_cli(spark, awkward_dir, tmp_path, capsys):
    output = str(tmp_path / "storms")
    assert (
        main(["query", "storm_days", "--tables", awkward_dir, "--output", output]) == 0
    )
    assert "mean_dst" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(f"{output}/tables/storm_days"), STORM_DAYS, awkward_dir
    )
    assert main(["query", "storm_days", "--tables", str(tmp_path)]) == 1


def test_rerunning_query_overwrites_previous_output(
    spark, awkward_dir, workspace, tmp_path
):
    for name in ("wind_readings", "flare_reports"):
        subset_df = read_input(spark, awkward_dir, name).where("station_id != 1")
        subset_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    row_counts = []
    for tables_dir in (awkward_dir, str(tmp_path)):
        command = ["query", "upsert_late_flares", f"--tables={tables_dir}"]
        assert main([*command, f"--output={workspace.root}"]) == 0
        row_counts.append(
            distinct_readings(load_wind_readings(spark, tables_dir)).count()
        )
        assert get_revisable_warehouse(workspace).read().count() == row_counts[-1]
    assert row_counts[0] > row_counts[1] == workspace.read("upsert_late_flares").count()


def test_long_report_is_truncated_in_log_and_saved_in_full(spark, workspace, caplog):
    caplog.set_level("INFO", "sunwake")
    workspace.report("squares", spark.range(100).selectExpr("id * id AS square"))
    title, header, *preview = caplog.messages[-1].split()
    squares = [str(number**2) for number in range(100)]
    assert (title, header, preview) == (
        "squares",
        "square",
        [*squares[:20], "...", *squares[-20:]],
    )
    assert (
        spark.read.csv(f"{workspace.root}/reports/squares", header=True).count() == 100
    )


def test_risk_score_is_max_of_flare_and_storm_scores(spark):
    history = [(13.0, 650.0, 1.0, 0.0, 4)] * 45 + [(3.0, 350.0, 1.0, 0.0, 0)] * 45
    archive_df = create_small_df(
        spark, history, f"{double_columns_ddl(RISK_MEASURES)}, {LABEL} int"
    )
    readings = [
        (1, 1, NOW, 3.0, 350.0, 1.0, 5.0),
        (2, 2, NOW, 12.5, None, 1.0, 0.0),
        (3, 2, NOW - timedelta(hours=6), 3.0, 610.0, 9.0, 0.0),
        (4, 3, NOW, 3.0, 350.0, 4.0, -75.0),
        (5, 4, NOW, None, 9e9, 99.0, None),
        (6, 4, NOW - timedelta(hours=7), 13.0, 650.0, 9.0, -400.0),
    ]
    conditions_df = get_current_conditions(
        create_small_df(spark, readings, readings_schema(RISK_MEASURES))
    )
    scored_df = add_risk_scores(conditions_df, archive_df).drop("ts", *RISK_MEASURES)
    assert sorted(scored_df.collect()) == [
        (1, 5, 10, 10, "calm"),
        (2, 95, 10, 95, "extreme"),
        (3, 5, 70, 70, "high"),
        (4, 50, None, 50, "elevated"),
    ]


def test_every_reporting_station_has_risk_score(spark, data_dir):
    stations_df = (
        load_wind_readings(spark, data_dir)
        .dropna(subset="ts")
        .select("station_id")
        .distinct()
    )
    scored_rows = live_risk_bands(spark, data_dir).collect()
    assert sorted(row[:1] for row in scored_rows) == sorted(stations_df.collect())
    assert all(0 <= row.risk_score <= 100 for row in scored_rows)
