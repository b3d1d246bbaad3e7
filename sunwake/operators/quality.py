"""Data quality reports on missing and physically implausible values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.numbers import percent, sql_double
from sunwake.operators.reshape import top_n
from sunwake.schema import MEASURES, existing_columns

# Minimum and maximum physically plausible value for each measure.
PLAUSIBLE_RANGES = {
    "sw_speed": (200, 1000),
    "proton_density": (0.1, 100),
    "imf_b_avg": (0, 50),
    "temperature": (1e4, 1e7),
    "kp_index": (0, 9),
    "dst_index": (-500, 100),
    "ae_index": (0, 2500),
}

# Exclusive lower bound of each band, as a percentage of missing values.
MISSING_BANDS = {"high": 50, "medium": 20, "low": 0}


def summarize_coverage(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count, time range and null count of each measure, per key or overall."""
    null_counts_sql = ", ".join(
        f"struct('{name}' AS feature, count(*) - count({name}) AS missing_count)"
        for name in existing_columns(df, MEASURES)
    )
    totals_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.expr(f"array({null_counts_sql}) AS missing"),
    )
    return totals_df.select("*", F.inline("missing")).select(
        *keys,
        "feature",
        "row_count",
        "first_ts",
        "last_ts",
        "missing_count",
        percent("missing_count", "row_count").alias("missing_pct"),
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Rank the measures by null rate and assign each a severity band."""
    when_clauses = " ".join(
        f"WHEN 100 * missing_count > {threshold} * row_count THEN '{band}'"
        for band, threshold in MISSING_BANDS.items()
    )
    profile_df = summarize_coverage(df).selectExpr(
        "feature",
        "missing_count",
        "row_count - missing_count AS present_count",
        "missing_pct",
        f"CASE {when_clauses} ELSE 'none' END AS band",
    )
    ranked_df = top_n(profile_df, [F.desc("missing_count"), "feature"], len(MEASURES))
    return ranked_df.select(*profile_df.columns, "position")


def check_ranges(df: DataFrame) -> DataFrame:
    """Count each measure's values below, above and inside its plausible range."""
    checks = []
    for name in existing_columns(df, PLAUSIBLE_RANGES):
        low, high = map(sql_double, PLAUSIBLE_RANGES[name])
        checks.append(
            f"struct('{name}' AS feature, {low} AS min_allowed, {high} AS max_allowed, "
            f"count_if({name} < {low}) AS below_min, count_if({name} > {high}) AS above_max, "
            f"count_if({name} >= {low} AND {name} <= {high}) AS valid_count, "
            f"count(*) - count({name}) AS missing_count)"
        )
    totals_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(checks)}) AS checks"
    )
    return (
        totals_df.select(F.inline("checks"), "row_count")
        .withColumn("valid_pct", percent("valid_count", "row_count"))
        .drop("row_count")
    )
