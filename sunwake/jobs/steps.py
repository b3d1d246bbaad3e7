"""The end-to-end pipeline from raw files to models and rules, restartable at any step.

Steps exchange data only through tables saved in the workspace.
"""

import logging
import time
from dataclasses import dataclass

from sunwake.errors import MissingInputError, StepFailedError
from sunwake.jobs.classify import train_and_compare
from sunwake.jobs.clean import clean_and_save
from sunwake.jobs.cluster import discover_regimes
from sunwake.jobs.explore import explore
from sunwake.jobs.load import load_flares, load_wind
from sunwake.jobs.merge import engineer_features_and_save, merge_and_save
from sunwake.jobs.mine import mine_rules
from sunwake.jobs.settings import Settings
from sunwake.jobs.workspace import (
    CLEANED_WIND,
    LOADED_WIND,
    MERGED,
    WAREHOUSE,
    Workspace,
)
from sunwake.sources.storage import exists
from sunwake.sources.wind_files import WIND_FILE_PATTERN

log = logging.getLogger(__name__)

# After loading, each station has one row per hour, so the timestamp is a sufficient sort key.
_ORDER_COLUMNS = ("ts",)
_KEY_COLUMNS = ("station_id", "ts")


@dataclass(frozen=True)
class Run:
    """Input and output configuration for a run. Without flare files, every hour is 'No Flare'.

    Expects one input folder per station, unless ``station`` assigns all files to a single station.
    """

    workspace: Workspace
    wind_folder: str | None = None
    flare_folder: str | None = None
    wind_pattern: str = WIND_FILE_PATTERN
    station: int | None = None
    settings: Settings = Settings()
    oversample: bool = False


def _load(run: Run) -> None:
    if run.wind_folder is None:
        raise MissingInputError("Loading needs the folder of the wind files.")
    load_wind(run.wind_folder, run.workspace, run.wind_pattern, run.station)


def _clean(run: Run) -> None:
    loaded_df = run.workspace.read(LOADED_WIND)
    clean_and_save(
        loaded_df, _ORDER_COLUMNS, run.workspace, limits=run.settings.cleaning
    )


def _merge(run: Run) -> None:
    readings_df = run.workspace.read(CLEANED_WIND)
    flares_df = None
    if run.flare_folder is not None and exists(run.workspace.spark, run.flare_folder):
        flares_df = load_flares(run.flare_folder, run.workspace, run.station)
    else:
        log.warning(
            "There is no folder of flare files, so every hour is marked 'No Flare'"
        )
    merge_and_save(
        readings_df, flares_df, "station_id", run.workspace, run.settings.olap
    )


def _engineer_features(run: Run) -> None:
    engineer_features_and_save(
        run.workspace.read(MERGED), _ORDER_COLUMNS, run.workspace
    )


def _explore(run: Run) -> None:
    explore(run.workspace.read(WAREHOUSE), run.workspace)


def _classify(run: Run) -> None:
    train_and_compare(
        run.workspace.read(WAREHOUSE),
        _KEY_COLUMNS,
        run.workspace,
        forest=run.settings.forest,
        boosting=run.settings.boosting,
        oversample=run.oversample,
    )


def _cluster(run: Run) -> None:
    samples_df = run.workspace.read(WAREHOUSE)
    k_values = run.settings.regimes.choices
    discover_regimes(
        samples_df,
        _KEY_COLUMNS,
        run.workspace,
        counts=k_values,
        settings=run.settings.kmeans,
    )


def _mine_rules(run: Run) -> None:
    mine_rules(run.workspace.read(WAREHOUSE), run.workspace, run.settings.rules)


STEPS = {
    1: ("load wind files", _load),
    2: ("clean readings", _clean),
    3: ("merge flares", _merge),
    4: ("engineer features", _engineer_features),
    5: ("explore", _explore),
    6: ("train classifiers", _classify),
    7: ("discover regimes", _cluster),
    8: ("mine rules", _mine_rules),
}


def run_steps(
    run: Run, first_step: int = 1, last_step: int = len(STEPS)
) -> dict[int, float]:
    """Run ``first_step`` through ``last_step`` and return each step's duration in seconds."""
    if not 1 <= first_step <= last_step <= len(STEPS):
        raise ValueError(
            f"Steps run from 1 to {len(STEPS)}, not from {first_step} to {last_step}."
        )
    durations = {}
    for step_number in range(first_step, last_step + 1):
        name, step = STEPS[step_number]
        start_time = time.monotonic()
        try:
            step(run)
        except Exception as error:
            raise StepFailedError(
                f"Step {step_number} ({name}) failed: {error}"
            ) from error
        durations[step_number] = time.monotonic() - start_time
        log.info("Step %d (%s) took %.1f s", step_number, name, durations[step_number])
    log.info("All steps took %.1f s", sum(durations.values()))
    return durations
