"""Command-line interface for the batch pipeline, streaming jobs and individual queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sunwake.errors import LayoutError, MissingInputError, StepFailedError
from sunwake.jobs.merge import query_warehouse
from sunwake.jobs.settings import Settings
from sunwake.jobs.steps import STEPS, Run, run_steps
from sunwake.jobs.workspace import Workspace
from sunwake.learning.regimes import RegimeCounts
from sunwake.operators.olap import Focus
from sunwake.plans.catalog import discover_queries
from sunwake.session import start_session
from sunwake.sources.feeds import BATCH_BYTES, reading_stream, report_stream
from sunwake.sources.storage import exists, save_table
from sunwake.sources.text_lines import text_stream
from sunwake.sources.wind_files import WIND_FILE_PATTERN
from sunwake.streaming.features import LiveFeatures, LiveScores
from sunwake.streaming.flares import (
    LiveFlareHours,
    LiveWarehouse,
    union_readings_and_reports,
)
from sunwake.streaming.wind import LiveConditions, LiveStormWatch, LiveWindFiles

log = logging.getLogger("sunwake")

# Maps each streaming table to its class and required input options.
STREAMING_TABLES = {
    "wind-files": (LiveWindFiles, ["wind_files"]),
    "conditions": (LiveConditions, ["readings"]),
    "storm-watch": (LiveStormWatch, ["readings"]),
    "flare-hours": (LiveFlareHours, ["reports"]),
    "warehouse": (LiveWarehouse, ["readings", "reports"]),
    "features": (LiveFeatures, ["readings"]),
    "scores": (LiveScores, ["readings", "model"]),
}
INPUT_HELP = {
    "wind_files": "folder with a subfolder of wind_*.dat files per station",
    "readings": "folder into which Parquet files of wind readings are delivered",
    "reports": "folder into which Parquet files of flare reports are delivered",
    "model": "folder of a saved flare classifier",
}


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    regime_counts = options.regimes or options.settings.regimes
    config = Run(
        Workspace(spark, options.output),
        wind_folder=options.wind_files,
        flare_folder=options.flare_files,
        wind_pattern=options.wind_pattern,
        station=options.station,
        settings=replace(options.settings, regimes=regime_counts),
        oversample=options.oversample,
    )
    run_steps(config, options.first_step, options.last_step)


def _read_input_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if "wind_files" in options:
        return text_stream(spark, options.wind_files, WIND_FILE_PATTERN)
    streams = [
        read_stream(spark, getattr(options, feed), options.batch_bytes)
        for feed, read_stream in (
            ("readings", reading_stream),
            ("reports", report_stream),
        )
        if feed in options
    ]
    return union_readings_and_reports(*streams) if len(streams) > 1 else streams[0]


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    table_cls, input_names = STREAMING_TABLES[options.table]
    for folder in (getattr(options, name) for name in input_names):
        if not exists(spark, folder):
            raise MissingInputError(f"The input folder is missing: {folder}")
    model_kwargs = {"model_folder": options.model} if "model" in options else {}
    table = table_cls(
        spark,
        options.output,
        options.partition_days,
        options.station_buckets,
        **model_kwargs,
    )
    table.follow(_read_input_stream(spark, options), options.every).awaitTermination()
    if options.compact:
        table.result.compact()


def _olap(spark: SparkSession, options: argparse.Namespace) -> None:
    olap_params = Focus(*(getattr(options, field.name) for field in fields(Focus)))
    result_df = query_warehouse(Workspace(spark, options.output), olap_params)
    result_df.show(result_df.count(), truncate=False)


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the Spark session and the input table folder."""
    return list(inspect.signature(query).parameters.values())[2:]


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(options.query)
    }
    result_df = options.query(spark, options.tables, **query_kwargs)
    if options.output:
        result_df = save_table(
            result_df, Workspace(spark, options.output).table(options.query.__name__)
        )
    result_df.show(truncate=False)


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _read_regimes(text: str) -> RegimeCounts:
    min_count, _, max_count = text.partition("-")
    try:
        return RegimeCounts(int(min_count), int(max_count or min_count))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_run)
    parser.add_argument(
        "--output", required=True, help="folder for tables, reports and models"
    )
    parser.add_argument("--wind-files", help=INPUT_HELP["wind_files"])
    parser.add_argument(
        "--flare-files", help="folder with a subfolder of *.csv logs per station"
    )
    parser.add_argument(
        "--wind-pattern", default=WIND_FILE_PATTERN, help="names of the wind files"
    )
    parser.add_argument(
        "--station", type=int, help="the id of all files, if they have no subfolders"
    )
    parser.add_argument(
        "--settings", type=_read_settings, default=Settings(), help="a TOML file"
    )
    parser.add_argument("--first-step", type=int, choices=STEPS, default=min(STEPS))
    parser.add_argument("--last-step", type=int, choices=STEPS, default=max(STEPS))
    parser.add_argument(
        "--oversample", action="store_true", help="train on balanced classes"
    )
    parser.add_argument(
        "--regimes", type=_read_regimes, help="their number, or a range such as 4-6"
    )


def _add_olap_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_olap)
    parser.add_argument(
        "--output", required=True, help="folder of a run that has reached step 3"
    )
    for field in fields(Focus):
        parser.add_argument(
            _to_cli_flag(field.name), type=field.type, default=field.default
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_follow)
    subparsers = parser.add_subparsers(dest="table", required=True)
    for name, (table_cls, input_names) in STREAMING_TABLES.items():
        subparser = subparsers.add_parser(
            name, help=table_cls.__doc__.partition(", following")[0]
        )
        for input_name in input_names:
            subparser.add_argument(
                _to_cli_flag(input_name), required=True, help=INPUT_HELP[input_name]
            )
        subparser.add_argument(
            "--output", required=True, help="folder for the table and checkpoint"
        )
        for layout_flag in ("--partition-days", "--station-buckets"):
            subparser.add_argument(
                layout_flag, type=int, help="for a new table, which remembers it"
            )
        if "wind_files" not in input_names:
            subparser.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)
        subparser.add_argument(
            "--compact", action="store_true", help="end with plain Parquet files"
        )
        subparser.add_argument(
            "--every", help="keep running, such as '1 minute'; default: catch up"
        )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in discover_queries().items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.set_defaults(action=_query, query=query)
        subparser.add_argument(
            "--tables", required=True, help="folder of the input Parquet tables"
        )
        subparser.add_argument(
            "--output", help="folder for the whole result and all else it saves"
        )
        for param in _get_query_parameters(query):
            if param.name != "output":
                subparser.add_argument(
                    _to_cli_flag(param.name),
                    type=param.annotation,
                    default=param.default,
                )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sunwake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    commands = parser.add_subparsers(required=True)
    steps_help = "Steps: " + ", ".join(
        f"{number} {name}" for number, (name, _) in STEPS.items()
    )
    _add_run_options(
        commands.add_parser("run", help="run the batch steps", description=steps_help)
    )
    _add_olap_options(
        commands.add_parser("olap", help="slice and dice a run's saved warehouse")
    )
    _add_stream_options(commands.add_parser("follow", help="keep a live table current"))
    _add_query_options(
        commands.add_parser("query", help="show a ready-made query's first rows")
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _parser()
    options = parser.parse_args(argv)
    if "first_step" in options and options.first_step > options.last_step:
        parser.error("--first-step must not come after --last-step")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(options.master)
    try:
        options.action(spark, options)
    except (LayoutError, MissingInputError, StepFailedError) as error:
        log.error("%s", error)
        return 1
    return 0
