"""End-to-end tests that run the pipeline through the CLI on synthetic raw files."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sunwake.cli import main
from sunwake.jobs.merge import STAR_TABLES
from sunwake.jobs.settings import Settings
from sunwake.jobs.steps import Run, run_steps
from sunwake.jobs.workspace import (
    CLEANED_WIND,
    LOADED_WIND,
    MERGED,
    WAREHOUSE,
    Workspace,
)
from sunwake.learning.regimes import RegimeModel
from sunwake.operators.features import ALL_FEATURES
from sunwake.operators.olap import filter_by_year
from sunwake.sources.storage import CSV_FORMAT
from tests.awkward_tables import make_wind_line, write_files
from tests.comparison import assert_same_rows

HOUR_COUNT = 240
_RANDOM = random.Random(1)
SPEEDS = np.array([_RANDOM.randrange(300, 600) for _ in range(HOUR_COUNT)])
MAGNETIC_FIELDS = [_RANDOM.randrange(-9, 9) for _ in range(HOUR_COUNT)]
FLARE_MASK = (SPEEDS > 500) & (np.arange(HOUR_COUNT) >= 24)
FLARE_COUNT = FLARE_MASK.sum()
LOWEST, HIGHEST = np.quantile(SPEEDS, [0.01, 0.99])
CLIPPED_SPEEDS = SPEEDS.clip(LOWEST, HIGHEST)
TRIMMED_SPEEDS = CLIPPED_SPEEDS[
    CLIPPED_SPEEDS == CLIPPED_SPEEDS.clip(*np.quantile(CLIPPED_SPEEDS, [0.01, 0.99]))
]

# Each report maps to a filter selecting a single row and a subset of that row's expected values.
SPEED_FILTER = "feature == 'sw_speed'"
EXPECTED_REPORTS = {
    "wind_coverage": (SPEED_FILTER, {"row_count": HOUR_COUNT, "missing_count": 0}),
    "missing_and_filled": (
        "feature == 'temperature'",
        {"missing_before": 8, "filled": 6},
    ),
    "clipped_values": (
        SPEED_FILTER,
        {"lower_bound": LOWEST, "above_count": (SPEEDS > HIGHEST).sum()},
    ),
    "physical_ranges": (SPEED_FILTER, {"valid_count": HOUR_COUNT, "below_min": 0}),
    "cleaning_totals": (
        "rows_before > 0",
        {"rows_after": HOUR_COUNT, "missing_cells": 2},
    ),
    "flares_by_letter": ("letter == 'M'", {"flares": FLARE_COUNT}),
    "flares_per_year": ("year > 0", {"year": 2015, "flare_count": FLARE_COUNT}),
    "flares_by_class_and_year": (
        "flare_class == 'M'",
        {"y2014": 0, "y2015": FLARE_COUNT},
    ),
    "flare_class_shares": (
        "flare_class == 'M'",
        {"pct_of_all": 100 * FLARE_MASK.mean()},
    ),
    "warehouse_totals": (
        "readings > 0",
        {"readings": HOUR_COUNT, "quiet_readings": HOUR_COUNT - FLARE_COUNT},
    ),
    "olap_answers": (
        "operation == 'drilldown'",
        {"row_count": HOUR_COUNT - 24, "flare_count": FLARE_COUNT},
    ),
    "summary": (
        SPEED_FILTER,
        {"mean": CLIPPED_SPEEDS.mean(), "p25": np.quantile(CLIPPED_SPEEDS, 0.25)},
    ),
    "skewed_columns": ("feature == 'month'", {"mean": 2.1, "skewness": 8 / 3}),
    "correlations": (
        "feature_a == 'sw_speed' and feature_b == 'flare_class_encoded'",
        {"correlation": np.corrcoef(CLIPPED_SPEEDS, FLARE_MASK)[0, 1]},
    ),
    "trimmed_centers": (
        SPEED_FILTER,
        {"kept_count": len(TRIMMED_SPEEDS), "trimmed_mean": TRIMMED_SPEEDS.mean()},
    ),
    "histograms": (
        f"{SPEED_FILTER} and bin == 7",
        {"value_count": np.histogram(TRIMMED_SPEEDS, 50)[0][7]},
    ),
    "boxes_by_flare_class": (
        f"{SPEED_FILTER} and flare_class_encoded == 4",
        {"value_count": FLARE_COUNT, "median": np.median(CLIPPED_SPEEDS[FLARE_MASK])},
    ),
    "class_scores": (
        "model == 'random_forest' and class_label == '4'",
        {"support": round(FLARE_COUNT / 5)},
    ),
    "top_flare_rules": ("position == 1", {"consequents_str": "Flare_Event=Flare_MX"}),
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline on ten days spanning a new year, with M flares in 2015's fast-wind hours."""
    root = tmp_path_factory.mktemp("run")
    temperatures = ["9999999" if 100 <= hour < 108 else 1 for hour in range(HOUR_COUNT)]
    wind_lines = [
        make_wind_line(
            2015, 1, hour - 24, sw_speed=speed, bz_gse=field, temperature=temperature
        )
        for hour, (speed, field, temperature) in enumerate(
            zip(SPEEDS, MAGNETIC_FIELDS, temperatures)
        )
    ]
    flare_times = (divmod(hour, 24) for hour in np.flatnonzero(FLARE_MASK))
    flare_lines = [
        "time,class",
        *(f"2015-01-{day:02} {hour:02}:10,M1" for day, hour in flare_times),
    ]
    config = Run(
        Workspace(spark, str(root / "output")),
        write_files(root / "wind", {"1/wind_2015.dat": wind_lines}),
        write_files(root / "flares", {"1/flares.csv": flare_lines}),
    )
    input_args = [
        "--wind-files",
        config.wind_folder,
        "--flare-files",
        config.flare_folder,
    ]
    assert main(["run", *input_args, "--output", config.workspace.root]) == 0
    return config


def read_report(config, report_name):
    (path,) = Path(config.workspace.root, "reports", report_name).glob("*.csv")
    return pd.read_csv(path)


def copy_table(name, source, workspace):
    source.workspace.read(name).write.parquet(workspace.table(name))
    return Run(workspace)


def test_pipeline_writes_warehouse_and_star_schema(finished):
    warehouse = finished.workspace.read(WAREHOUSE)
    assert warehouse.count() == HOUR_COUNT and set(ALL_FEATURES) < set(
        warehouse.columns
    )
    row_counts = {
        "star_fact": HOUR_COUNT,
        "star_time": HOUR_COUNT,
        "star_wind": HOUR_COUNT,
        "star_flare_class": 6,
    }
    assert {
        name: finished.workspace.read(name).count() for name in row_counts
    } == row_counts


def test_pipeline_detects_synthetic_speed_flare_association(finished):
    rules = read_report(finished, "flare_rules")[["antecedents_str", "consequents_str"]]
    assert ("WindSpeed=Fast", "Flare_Event=Flare_MX") in rules.itertuples(index=False)
    assert read_report(finished, "flare_correlations").feature[0] == "sw_speed"
    accuracies = read_report(finished, "model_comparison").accuracy
    assert len(accuracies) == 2 and min(accuracies) > 0.85


@pytest.mark.parametrize("title", EXPECTED_REPORTS)
def test_saved_report_contains_expected_values(finished, title):
    row_filter, expected = EXPECTED_REPORTS[title]
    (row,) = (
        read_report(finished, title)
        .query(row_filter)[list(expected)]
        .to_dict("records")
    )
    assert row == pytest.approx(expected)


def test_saved_density_and_trends_match_input_speeds(finished):
    curve = read_report(finished, "density_curves").query(SPEED_FILTER).sort_values("x")
    assert np.trapezoid(curve.density * curve.x, curve.x) == pytest.approx(
        TRIMMED_SPEEDS.mean(), rel=1e-3
    )
    trends = finished.workspace.read("daily_trends").orderBy("day").toArrow()
    np.testing.assert_allclose(
        trends["sw_speed_daily"], CLIPPED_SPEEDS.reshape(-1, 24).mean(axis=1)
    )
    assert finished.workspace.read("major_flares").count() == FLARE_COUNT
    assert finished.workspace.read("storm_days").isEmpty()


def test_model_and_rule_reports_are_consistent(finished):
    confusion = read_report(finished, "confusion_matrices")
    correct = (
        confusion.query("true_class == predicted_class")
        .groupby("model")
        .pair_count.sum()
    )
    accuracies = read_report(finished, "model_comparison").set_index("model").accuracy
    assert (correct / (HOUR_COUNT / 5)).to_dict() == pytest.approx(accuracies.to_dict())
    top_features = (
        read_report(finished, "feature_importances").query("position == 1").feature
    )
    assert len(top_features) == 2 and set(top_features) <= {
        "sw_speed",
        "solar_wind_energy",
    }
    rule_count = read_report(finished, "rule_confidences").rule_count.sum()
    assert rule_count == len(read_report(finished, "flare_rules"))


def test_regime_reports_match_saved_cluster_assignments(finished):
    sizes = Counter(
        row.cluster_id for row in finished.workspace.read("regime_map").collect()
    )
    scores = read_report(finished, "regime_count_scores").set_index("k")
    assert scores.silhouette.idxmax() == scores.is_best.idxmax() == len(sizes)
    profiles = read_report(finished, "regime_profiles").set_index("cluster_id")
    assert profiles.sample_count.to_dict() == sizes
    assert profiles.sw_speed @ profiles.sample_count == pytest.approx(
        CLIPPED_SPEEDS.sum()
    )
    assert read_report(finished, "regime_flare_rates").major_flares.sum() == FLARE_COUNT
    assert (
        read_report(finished, "regime_radar").groupby("cluster_id").size().eq(8).all()
    )
    axes = read_report(finished, "regime_map_axes")
    assert (axes.loading**2).groupby(axes.component).sum().tolist() == pytest.approx(
        [1, 1]
    )


@pytest.mark.parametrize("name", [LOADED_WIND, CLEANED_WIND, MERGED, *STAR_TABLES])
def test_csv_export_matches_source_table(spark, finished, name):
    table = finished.workspace.read(name)
    path = finished.workspace.csv(name)
    csv_df = spark.read.options(**CSV_FORMAT).csv(
        path, table.schema, enforceSchema=False
    )
    assert_same_rows(csv_df, table)


def test_olap_command_applies_slice_dice_and_drilldown_options(
    finished, workspace, caplog
):
    command = ["olap", f"--output={workspace.root}"]
    assert main(command) == 1 and "No complete table" in caplog.text
    config = copy_table(MERGED, finished, workspace)
    for year, hours, speed in ((2014, 24, 550), (2015, HOUR_COUNT - 24, 580)):
        year_args = [f"--slice-year={year}", f"--drill-year={year}"]
        assert main([*command, *year_args, f"--speed-above={speed}"]) == 0
        counts = read_report(config, "olap_answers").set_index("operation").row_count
        assert (counts["slice"], counts["dice"]) == (
            hours,
            (FLARE_MASK & (SPEEDS > speed)).sum(),
        )
        assert ("drilldown" in counts) == (year == 2015)


def test_clustering_step_accepts_single_k_or_range(spark, finished, workspace):
    command = ["run", f"--output={workspace.root}", "--first-step=7", "--last-step=7"]
    config = copy_table(WAREHOUSE, finished, workspace)
    for regimes_arg, k_values in (("4-5", [4, 5]), ("3", [3])):
        assert main([*command, f"--regimes={regimes_arg}"]) == 0
        assert sorted(read_report(config, "regime_count_scores").k) == k_values
        assert len(RegimeModel.load(spark, workspace.model("regimes")).ids) in k_values
    with pytest.raises(SystemExit):
        main([*command, "--regimes=5-4"])


def test_year_filter_uses_partition_pruning(finished, capsys):
    year_df = filter_by_year(finished.workspace.read(WAREHOUSE), 2014)
    year_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(year" in capsys.readouterr().out
    assert year_df.count() == 24


def test_restart_is_idempotent_and_needs_no_wind_files(finished):
    workspace = finished.workspace
    before = workspace.read(WAREHOUSE).toArrow()
    cleaned_files = sorted(Path(workspace.table(CLEANED_WIND)).iterdir())
    assert list(run_steps(Run(workspace, None, finished.flare_folder), 3, 4)) == [3, 4]
    assert_same_rows(workspace.read(WAREHOUSE), before)
    assert sorted(Path(workspace.table(CLEANED_WIND)).iterdir()) == cleaned_files


@pytest.mark.parametrize("flare_folder", ["absent", "empty"])
def test_missing_flare_files_label_all_hours_no_flare(
    finished, workspace, tmp_path, flare_folder
):
    (tmp_path / "empty").mkdir()
    copy_table(CLEANED_WIND, finished, workspace)
    run_steps(Run(workspace, None, str(tmp_path / flare_folder)), 3, 4)
    classes = (
        workspace.read(WAREHOUSE)
        .groupBy("flare_class", "has_flare", "peak_flux")
        .count()
    )
    assert classes.collect() == [("No Flare", 0, None, HOUR_COUNT)]


def test_single_station_run_reads_flat_directory_and_applies_settings(
    workspace, tmp_path
):
    speeds = (400, "9999.", "9999.", 700)
    files = {
        "y2015.txt": [
            make_wind_line(2015, 1, hour, sw_speed=speed)
            for hour, speed in enumerate(speeds)
        ],
        "seen.csv": ["date,class", "2015-01-01 02:45,X1"],
        "run.toml": ["[cleaning]", "max_carried_rows = 1", "clip_shares = [0, 1]"],
    }
    raw = write_files(tmp_path / "raw", files)
    input_args = [
        f"--wind-files={raw}",
        "--wind-pattern=y*.txt",
        f"--flare-files={raw}/seen.csv",
    ]
    options = ["--station=3", f"--settings={raw}/run.toml", "--last-step=3"]
    assert main(["run", *input_args, *options, f"--output={workspace.root}"]) == 0
    merged = (
        workspace.read(MERGED)
        .orderBy("ts")
        .select("station_id", "sw_speed", "has_flare")
    )
    assert merged.collect() == [(3, 400, 0), (3, 400, 0), (3, None, 0), (3, 700, 1)]


@pytest.mark.parametrize("text", ["[forests]", "forest = 5", "[forest]\ntree = 5"])
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError, match="forest"):
        Settings.from_toml(text)


def test_failed_step_is_logged_and_aborts_pipeline(workspace, caplog):
    assert main(["run", "--output", workspace.root, "--first-step", "4"]) == 1
    assert "Step 4 (engineer features) failed: No complete table" in caplog.text
    assert "Step 5" not in caplog.text


@pytest.mark.parametrize(("first", "last"), [(0, 8), (9, 8), (5, 4), (1, 9)])
def test_rejects_invalid_step_range(workspace, first, last):
    with pytest.raises(ValueError, match="Steps run from 1 to 8"):
        run_steps(Run(workspace), first, last)
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--output",
                workspace.root,
                f"--first-step={first}",
                f"--last-step={last}",
            ]
        )
