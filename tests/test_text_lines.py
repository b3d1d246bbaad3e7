"""Tests for reading text files and adding line numbers."""

from sunwake.sources.text_lines import add_line_numbers, read_text
from tests.awkward_tables import write_files


def test_reading_numbered_lines_does_not_recompute_line_counts(spark, tmp_path, capsys):
    (tmp_path / "a.dat").write_text("first\nsecond\n")
    lines = add_line_numbers(read_text(spark, str(tmp_path), "*.dat"), station=7)
    assert sorted(lines.collect()) == [
        (7, "a.dat", 1, "first"),
        (7, "a.dat", 2, "second"),
    ]
    lines.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_many_small_files_are_listed_and_read_by_few_tasks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    context = spark.sparkContext
    stations = range(20 * context.defaultParallelism)
    input_dir = write_files(
        tmp_path, {f"{station}/a.dat": ["line"] for station in stations}
    )
    context.setLocalProperty("spark.jobGroup.id", "reading")
    lines = add_line_numbers(read_text(spark, input_dir, "*.dat"))
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("reading"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < len(stations) / 2
    assert sorted(lines.collect()) == [
        (station, "a.dat", 1, "line") for station in stations
    ]
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
