"""Impute nulls, drop sparse rows and clip outliers in per-station solar wind time series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.numbers import null_count, percent, sql_double
from sunwake.operators.quantiles import OrderStatistics
from sunwake.operators.reshape import create_small_df
from sunwake.operators.series import BlockedSeries, lag_value
from sunwake.schema import MEASURES, existing_columns

# Magnetic field and plasma values change quickly, so they are only forward-filled over short gaps.
# Activity indices change slowly and are interpolated. A missing proton flux means none was detected.
FORWARD_FILL_MEASURES = (
    "sw_speed",
    "proton_density",
    "temperature",
    "flow_pressure",
    "imf_b_avg",
    "bx_gse",
    "by_gse",
    "bz_gse",
)
INTERPOLATED_MEASURES = ("kp_index", "dst_index", "ae_index", "r_sunspot")
ZERO_FILL_MEASURES = ("proton_flux_10mev",)
FILL_RULES = {
    "forward_filled": FORWARD_FILL_MEASURES,
    "interpolated": INTERPOLATED_MEASURES,
    "zero_filled": ZERO_FILL_MEASURES,
}

MAX_FORWARD_FILL_ROWS = 6
MAX_MISSING_FRACTION = 0.6
CLIP_QUANTILES = (0.01, 0.99)

# Each loaded row also has four non-null time columns, which count towards its total cell count.
TIME_CELLS = 4


@dataclass(frozen=True)
class CleaningLimits:
    """The forward-fill row limit, maximum null fraction per row, and clipping quantiles."""

    max_carried_rows: int = MAX_FORWARD_FILL_ROWS
    max_missing_share: float = MAX_MISSING_FRACTION
    clip_shares: tuple[float, float] = CLIP_QUANTILES


def fill_gaps(
    readings: DataFrame,
    order_by: Sequence[str],
    *,
    max_carried: int = MAX_FORWARD_FILL_ROWS,
    drop_copies: bool = False,
) -> DataFrame:
    """Fill nulls in each measure column present, using its rule in ``FILL_RULES``.

    Gaps are measured in rows per station, sorted by ``order_by``, not in hours. Only original
    values are used for forward filling and interpolation. One added column per rule counts the
    cells filled in each row. All rules share one shuffle.
    """
    measures = {
        rule: existing_columns(readings, names) for rule, names in FILL_RULES.items()
    }
    ffill_columns = measures["forward_filled"]
    lags = range(1, max_carried + 1)
    ffill_exprs = {
        name: F.coalesce(name, *(lag_value(name, lag) for lag in lags))
        for name in ffill_columns
    }
    with_null_counts = readings.withColumns(
        {rule: null_count(names) for rule, names in measures.items()}
    )
    series = BlockedSeries.of(
        with_null_counts,
        "station_id",
        order_by,
        reach=max_carried if ffill_columns else 0,
        drop_copies=drop_copies,
        read_twice=bool(measures["interpolated"]),
    )
    filled = (
        series.trailing(ffill_columns, lags, ffill_exprs)
        .interpolated(measures["interpolated"])
        .rows
    )
    return filled.fillna(0.0, measures["zero_filled"]).withColumns(
        {rule: F.col(rule) - null_count(names) for rule, names in measures.items()}
    )


def add_null_bitmask(readings: DataFrame) -> DataFrame:
    """Add ``gaps``, a bitmask of null measures, so reports do not need to rescan the raw rows."""
    measures = existing_columns(readings, MEASURES)
    bits = (
        f"shiftleft(int({name} IS NULL), {bit})" for bit, name in enumerate(measures)
    )
    return readings.withColumn("gaps", F.expr(" | ".join(bits)))


def summarize_fills(filled: DataFrame) -> DataFrame:
    """Count, per measure, the nulls recorded by ``add_null_bitmask`` and how many were filled."""
    counts_sql = ", ".join(
        f"struct('{name}' AS feature, count_if(getbit(gaps, {bit}) = 1) AS missing_before, "
        f"count(*) - count({name}) AS missing_after)"
        for bit, name in enumerate(existing_columns(filled, MEASURES))
    )
    null_counts = filled.selectExpr(f"array({counts_sql}) AS measures").select(
        F.inline("measures")
    )
    return null_counts.withColumn("filled", F.expr("missing_before - missing_after"))


def flag_sparse_rows(
    readings: DataFrame, max_missing_fraction: float = MAX_MISSING_FRACTION
) -> DataFrame:
    """Add each row's ``null_count`` and a ``sparse`` flag for rows with too many nulls to keep."""
    measures = existing_columns(readings, MEASURES)
    max_nulls = max_missing_fraction * (len(measures) + TIME_CELLS)
    with_null_counts = readings.withColumn("null_count", null_count(measures))
    return with_null_counts.withColumn("sparse", F.col("null_count") > max_nulls)


def summarize_cleaning(flagged: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Summarize the results of ``fill_gaps`` and ``flag_sparse_rows``, per group or overall."""
    cells_per_row = len(existing_columns(flagged, MEASURES)) + TIME_CELLS
    totals = flagged.groupBy(*group_keys).agg(
        F.expr("count(*) AS rows_before"),
        F.expr("count_if(NOT sparse) AS rows_after"),
        *(F.expr(f"sum({rule}) AS {rule}") for rule in FILL_RULES),
        F.expr("sum(if(sparse, 0, null_count)) AS missing_cells"),
    )
    return totals.select(
        *group_keys,
        "rows_before",
        "rows_after",
        percent("rows_before - rows_after", "rows_before").alias("removed_pct"),
        *FILL_RULES,
        "missing_cells",
        percent("missing_cells", f"{cells_per_row} * rows_after").alias("missing_pct"),
    )


def compute_clipping_bounds(
    readings: DataFrame,
    quantiles: tuple[float, float] = CLIP_QUANTILES,
    rank_error: float = 0,
) -> DataFrame:
    """Compute each measure's lower and upper quantiles, with exact counts of values outside them.

    A non-zero ``rank_error`` allows that relative rank error in the bounds, which saves passes
    over the data.
    """
    statistics = OrderStatistics(readings, existing_columns(readings, MEASURES))
    if rank_error:
        bounds = statistics.enclosing_range(*quantiles, rank_error)
    else:
        bounds = statistics.quantiles(quantiles)
    return create_small_df(
        readings.sparkSession,
        (
            (
                name,
                statistics.count(name),
                *limits,
                *statistics.count_outside(name, *limits),
            )
            for name, limits in bounds.items()
        ),
        "feature string, value_count bigint, lower_bound double, upper_bound double, "
        "below_count bigint, above_count bigint",
    )


def winsorize(readings: DataFrame, bounds: DataFrame) -> DataFrame:
    """Clip measures to ``compute_clipping_bounds``, preserving nulls, and add ``clipped_count``."""
    limits = {
        row.feature: (sql_double(row.lower_bound), sql_double(row.upper_bound))
        for row in bounds.collect()
        if row.value_count
    }
    outlier_flags = (
        f"if({name} < {low} OR {name} > {high}, 1, 0)"
        for name, (low, high) in limits.items()
    )
    clipped = {
        name: F.expr(f"if({name} < {low}, {low}, if({name} > {high}, {high}, {name}))")
        for name, (low, high) in limits.items()
    }
    return readings.withColumns(
        {**clipped, "clipped_count": F.expr(" + ".join(outlier_flags) or "0")}
    )
