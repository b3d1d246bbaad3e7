"""Tests for raw file ingestion. All file contents, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from sunwake.errors import MissingInputError
from sunwake.jobs.load import load_flares, load_wind, get_or_load_wind
from sunwake.jobs.workspace import LOADED_WIND
from sunwake.sources import reports
from sunwake.sources.flare_files import parse_flares
from sunwake.sources.text_lines import add_line_numbers, read_text
from tests.awkward_tables import make_wind_line, write_files


def test_line_numbers_continue_across_splits_and_file_parts(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "300")
    numbers = [str(number) for number in range(1, 701)]
    files = {
        "station_id=7/log a+b.csv": numbers[:400],
        "station_id=7/log a+b.csv.2": numbers[400:650],
        "station_id=7/log a+b.csv.10": numbers[650:],
        "north/8/%5Flog.csv": numbers[:3],
        "north/9/%2Ecsv": numbers[:1],
        "north/8/notes.txt": ["ignored"],
    }
    lines_df = read_text(spark, write_files(tmp_path, files), "*.csv")
    assert lines_df.select("path", "split_start").distinct().count() > len(files)
    expected = [(7, "log a+b.csv", int(number), number) for number in numbers]
    expected += [(8, "_log.csv", int(number), number) for number in numbers[:3]]
    assert sorted(add_line_numbers(lines_df).collect()) == [
        *expected,
        (9, ".csv", 1, "1"),
    ]


def test_load_wind_deduplicates_by_station_and_hour(spark, workspace, tmp_path, caplog):
    files = {
        "1/wind_2015.dat": [
            make_wind_line(2015, 1, 1, sw_speed=410),
            make_wind_line(2015, 1, 0, sw_speed="9999."),
            make_wind_line(2015, 1, 0, sw_speed=400),
            "# recorder restarted",
        ],
        "1/wind_2015_again.dat": [
            make_wind_line(2015, 1, hour, sw_speed=500) for hour in (1, 2)
        ],
        "1/wind_2014.dat": [
            make_wind_line(2015, 1, 0, sw_speed=600),
            make_wind_line(2014, 1, 0) + " 1",
        ],
        "2/wind_2015.dat": ["2015 1 0\r"],
    }
    wind_df = load_wind(write_files(tmp_path / "wind", files), workspace)
    rows = wind_df.select("station_id", "obs_hour", "sw_speed").collect()
    assert rows == [(1, 0, None), (2, 0, None), (1, 1, 410), (1, 2, 500)]
    assert "skipped wind_2014.dat, as line 2" in caplog.text
    csv_df = spark.read.csv(workspace.csv(LOADED_WIND), wind_df.schema, header=True)
    assert csv_df.collect() == wind_df.collect()


def test_saves_all_skipped_files_but_limits_logging(
    workspace, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(reports, "LOGGED_ROWS", 2)
    line = make_wind_line(2015, 1, 0)
    files = {
        f"{station}/wind_2015.dat": [line + " 1" * station] for station in range(5)
    }
    assert load_wind(write_files(tmp_path / "wind", files), workspace).count() == 1
    assert (
        caplog.text.count("skipped wind_2015.dat") == 2
        and "4 such cases" in caplog.text
    )
    assert workspace.read("skipped_wind_files").count() == 4


@pytest.mark.parametrize(
    ("files", "problem"),
    [
        ({}, "folder .* is missing"),
        ({"1/readme.txt": ["hello"]}, "was found"),
        ({"1/wind_2015.dat": ["junk"]}, "could be loaded"),
    ],
)
def test_load_wind_raises_descriptive_error_without_valid_input(
    workspace, tmp_path, files, problem
):
    with pytest.raises(MissingInputError, match=problem):
        load_wind(write_files(tmp_path / "wind", files), workspace)


def test_reuses_saved_table_until_reload(workspace, tmp_path):
    def load(target_workspace):
        return load_wind(str(tmp_path / "wind"), target_workspace)

    write_files(tmp_path / "wind", {"1/wind_2015.dat": [make_wind_line(2015, 1, 0)]})
    assert get_or_load_wind(load, workspace).count() == 1
    write_files(tmp_path / "wind", {"1/wind_2016.dat": [make_wind_line(2016, 1, 0)]})
    assert get_or_load_wind(load, workspace).count() == 1
    assert get_or_load_wind(load, workspace, reload=True).count() == 2


def test_each_flare_file_is_parsed_using_its_own_header(workspace, tmp_path, caplog):
    files = {
        "1/a.csv": ["timestamp,flare_class", "2015-01-01 03:00:00,m2.3", "soon,X1"],
        "1/b.csv": [
            '"note, free",Length,Type,Date,peak',
            '"a, ""b""",12,Q1,2015/01/02 04:05,1e-6',
        ],
        "2/a.csv": ["zone,class", "Z1,C1"],
    }
    assert sorted(
        load_flares(write_files(tmp_path / "flares", files), workspace).collect()
    ) == [
        (1, "a.csv", 2, datetime(2015, 1, 1, 3), "m2.3", "M", None, None),
        (1, "b.csv", 2, datetime(2015, 1, 2, 4, 5), "Q1", None, 1e-6, 12),
    ]
    assert "Station 2: skipped a.csv, as it has no time column" in caplog.text
    assert workspace.read("flare_file_columns").count() == 3


def test_parse_flares_does_not_apply_header_regex_to_data_rows(spark, tmp_path, capsys):
    files = {
        "1/log.csv": ["date,class", "2015-01-02 03:00:00,M1.0"],
        "2/log.csv": ["a", "date"],
    }
    flares_df = parse_flares(
        add_line_numbers(read_text(spark, write_files(tmp_path, files), "*.csv"))
    )
    actual = flares_df.select("station_id", "start_time", "flare_class").collect()
    assert actual == [(1, datetime(2015, 1, 2, 3), "M1.0")]
    flares_df.explain()
    assert "(?i)datetime" not in capsys.readouterr().out
