"""A space-weather risk score from 0 to 100 for each station's current conditions.

The score is the maximum of two components. Flare risk is the percentage of archived hours with
similar conditions that had a flare of class C or above. Storm risk interpolates the Kp and Dst
indices between the standard thresholds for disturbed, storm and severe conditions.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.operators.quality import PLAUSIBLE_RANGES
from sunwake.schema import LABEL

# Upper bound of each band, exclusive except for the last.
RISK_BANDS = {"calm": 30, "elevated": 60, "high": 80, "extreme": 100}

# Breakpoints for linear interpolation of storm risk, in ascending order of index value.
STORM_SCALES = {
    "kp_index": {0: 0, 3: 30, 5: 60, 7: 80, 9: 100},
    "dst_index": {-250: 100, -100: 80, -50: 60, -30: 30, 0: 0},
}

# Conditions are considered similar if these measures fall in the same bins.
CONDITION_BIN_WIDTHS = {"imf_b_avg": 2, "sw_speed": 100}
NOTABLE_CLASS = 3
# Weight of the prior, in hours, when smoothing sparse bins toward the archive's overall flare rate.
PRIOR_HOURS = 5
MAX_AGE_HOURS = 6

RISK_MEASURES = (*CONDITION_BIN_WIDTHS, *STORM_SCALES)


def _nullify_out_of_range(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(F.col(name).between(*PLAUSIBLE_RANGES[name]), F.col(name))
            for name in RISK_MEASURES
        }
    )


def get_current_conditions(readings_df: DataFrame) -> DataFrame:
    """Return each station's latest ``ts`` and latest in-range values. Stale values become null."""
    latest_exprs = (
        F.expr(
            f"max(if({name} IS NULL, NULL, struct(ts, reading_id, {name} AS value))) AS {name}"
        )
        for name in RISK_MEASURES
    )
    fresh_exprs = (
        f"if({name}.ts >= ts - INTERVAL {MAX_AGE_HOURS} HOURS, {name}.value, NULL) AS {name}"
        for name in RISK_MEASURES
    )
    latest_df = (
        _nullify_out_of_range(readings_df)
        .groupBy("station_id")
        .agg(F.max("ts").alias("ts"), *latest_exprs)
    )
    return latest_df.selectExpr("station_id", "ts", *fresh_exprs)


def _with_condition_bins(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"{name}_step": F.floor(F.col(name) / width)
            for name, width in CONDITION_BIN_WIDTHS.items()
        }
    )


def _aggregate_flare_history(archive_df: DataFrame) -> DataFrame:
    """Count archived ``hours`` and notable ``flares`` per bin combination; null means all bins."""
    bin_columns = [f"{name}_step" for name in CONDITION_BIN_WIDTHS]
    counts_df = (
        _with_condition_bins(_nullify_out_of_range(archive_df))
        .fillna(-1, bin_columns)
        .groupBy(*bin_columns)
        .agg(
            F.count("*").alias("hours"),
            F.expr(f"count_if({LABEL} >= {NOTABLE_CLASS}) AS flares"),
        )
    )
    return counts_df.cube(*bin_columns).agg(
        F.sum("hours").alias("hours"), F.sum("flares").alias("flares")
    )


def _interpolate_score(column: str, scale: Mapping[int, int]) -> Column:
    """Linearly interpolate a score from an index column, clamping values outside the scale."""
    clamped = f"least(greatest({column}, {min(scale)}), {max(scale)})"
    when_clauses = " ".join(
        f"WHEN {clamped} <= {x1} THEN {y0} + ({clamped} - ({x0})) * {y1 - y0} / {x1 - x0}"
        for (x0, y0), (x1, y1) in pairwise(scale.items())
    )
    return F.expr(f"CASE WHEN {column} IS NULL THEN NULL {when_clauses} END")


def add_risk_scores(conditions_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Add ``flare_risk``, ``storm_risk``, ``risk_score`` and ``risk_band`` to current conditions.

    The broadcast history has at most a few hundred rows, because only in-range values are binned.
    """
    bin_columns = [f"{name}_step" for name in CONDITION_BIN_WIDTHS]
    history_df = _aggregate_flare_history(archive_df).select(
        F.struct(*bin_columns).alias("steps"), "hours", "flares"
    )
    overall_rate = (
        archive_df.selectExpr(f"avg(int({LABEL} >= {NOTABLE_CLASS}))").first()[0] or 0.0
    )
    flare_risk = (F.zeroifnull("flares") + PRIOR_HOURS * overall_rate) / (
        F.zeroifnull("hours") + PRIOR_HOURS
    )
    storm_risk = F.greatest(
        *(_interpolate_score(name, scale) for name, scale in STORM_SCALES.items())
    )
    *lower_bands, top_band = RISK_BANDS
    when_clauses = " ".join(
        f"WHEN risk_score < {RISK_BANDS[band]} THEN '{band}'" for band in lower_bands
    )
    return (
        _with_condition_bins(conditions_df)
        .withColumn("steps", F.struct(*bin_columns))
        .join(F.broadcast(history_df), "steps", "left")
        .withColumns({"flare_risk": 100 * flare_risk, "storm_risk": storm_risk})
        .select(*conditions_df.columns, "flare_risk", "storm_risk")
        .withColumn("risk_score", F.greatest("flare_risk", "storm_risk"))
        .withColumn("risk_band", F.expr(f"CASE {when_clauses} ELSE '{top_band}' END"))
    )
