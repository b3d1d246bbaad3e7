"""Roll-up, drill-down, slice, dice, pivot and cube over rows with a timestamp and a flare class.

The ``count`` parameter is a SQL expression for the number of samples each row represents, so
functions that accept it also work on the pre-aggregated output of ``aggregate_monthly_cells``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.functions.bins import CONDITION_CATEGORIES, wind_categories
from sunwake.functions.flares import flare_class_name
from sunwake.functions.numbers import percent
from sunwake.functions.times import calendar_fields
from sunwake.operators.reshape import with_totals
from sunwake.schema import LABEL, MAJOR_CLASS

REPORT_YEARS = range(2010, 2026)
FAST_WIND_SPEED = 500

IS_FLARE = f"{LABEL} > 0"
IS_MAJOR_FLARE = f"{LABEL} >= {MAJOR_CLASS}"


@dataclass(frozen=True)
class Focus:
    """Years for drill-down and slice, and flare class and wind speed thresholds for dice."""

    drill_year: int = 2015
    slice_year: int = 2020
    min_class: int = MAJOR_CLASS
    speed_above: float = FAST_WIND_SPEED


def filter_by_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to one calendar year, allowing partition pruning and row group skipping."""
    year_start_sql = "cast(make_date({:d}, 1, 1) AS timestamp_ntz)"
    df = df.where(
        f"ts >= {year_start_sql.format(year)} AND ts < {year_start_sql.format(year + 1)}"
    )
    return df.where(F.col("year") == year) if "year" in df.columns else df


def _flares_per_month(df: DataFrame, count: str = "1") -> DataFrame:
    flares_df = df.where(IS_FLARE).withColumns(calendar_fields("ts", ("year", "month")))
    return flares_df.groupBy("year", "month").agg(
        F.expr(f"sum({count}) AS flare_count")
    )


def roll_up_months(df: DataFrame, count: str = "1") -> DataFrame:
    """Count flares per month and per year. Yearly subtotals have month 0."""
    grouping_sets = [["year", "month"], ["year"]]
    grouped = _flares_per_month(df, count).groupingSets(grouping_sets, "year", "month")
    return grouped.agg(F.sum("flare_count").alias("flare_count")).selectExpr(
        "year",
        "coalesce(month, 0) AS month",
        "if(month IS NULL, 'year', 'month') AS level",
        "flare_count",
    )


def yearly_totals(rollup_df: DataFrame) -> DataFrame:
    """Return the yearly subtotals from ``roll_up_months``, sorted by year."""
    return (
        rollup_df.where("level = 'year'").select("year", "flare_count").orderBy("year")
    )


def drill_down(df: DataFrame, year: int) -> DataFrame:
    """Count flares by month for the given year."""
    return _flares_per_month(filter_by_year(df, year)).drop("year")


def slice_year(df: DataFrame, year: int) -> DataFrame:
    """Return one row with the total and flare sample counts for the given year."""
    return filter_by_year(df, year).selectExpr(
        f"{year:d} AS year",
        "count(*) AS sample_count",
        f"count_if({IS_FLARE}) AS flare_count",
    )


def _dice_condition(min_class: int, speed_above: float) -> Column:
    return (F.col(LABEL) >= min_class) & (F.col("sw_speed") > speed_above)


def dice(
    df: DataFrame, min_class: int = MAJOR_CLASS, speed_above: float = FAST_WIND_SPEED
) -> DataFrame:
    """Filter by the flare class and wind speed thresholds, and add the class name."""
    filtered_df = df.where(_dice_condition(min_class, speed_above))
    return filtered_df.withColumn("flare_class", flare_class_name(LABEL))


def pivot_class_by_year(
    df: DataFrame, years: Sequence[int] = REPORT_YEARS, count: str = "1"
) -> DataFrame:
    """Pivot flare counts to a row per class and a column per given year, plus ``other_years``."""
    year = F.year("ts")
    pivot_column = F.when(year.isin(*years), F.concat(F.lit("y"), year)).otherwise(
        "other_years"
    )
    grouped = df.where(IS_FLARE).groupBy(LABEL, pivot_column.alias("column"))
    counts_df = grouped.agg(F.expr(f"sum({count}) AS count"))
    return (
        counts_df.groupBy(flare_class_name(LABEL).alias("flare_class"))
        .pivot("column", [*(f"y{year}" for year in years), "other_years"])
        .sum("count")
        .fillna(0)
    )


def build_condition_cube(df: DataFrame) -> DataFrame:
    """Build a cube of flare counts and rates over solar cycle and the wind categories.

    Rows are pre-aggregated at the finest grain, so the cube only expands a small number of cells.
    """
    dimensions = {
        **calendar_fields("ts", ["solar_cycle"]),
        **wind_categories(CONDITION_CATEGORIES),
    }
    count_predicates = {
        "sample_count": "true",
        "flare_count": IS_FLARE,
        "major_count": IS_MAJOR_FLARE,
    }
    base_counts_df = (
        df.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in count_predicates.items()
            )
        )
    )
    cube_df = base_counts_df.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in count_predicates)
    )
    return cube_df.select(
        *(F.expr(f"coalesce(string({name}), 'All') AS {name}") for name in dimensions),
        *count_predicates,
        percent("flare_count", "sample_count").alias("flare_rate_pct"),
    )


def class_distribution(df: DataFrame, count: str = "1") -> DataFrame:
    """Count samples per flare class, with percentages of all samples and of flare samples."""
    class_counts_df = df.groupBy(LABEL).agg(F.expr(f"sum({count}) AS sample_count"))
    flare_total_sql = f"sum(if({IS_FLARE}, sample_count, 0))"
    return with_totals(
        class_counts_df, samples="sum(sample_count)", flares=flare_total_sql
    ).select(
        LABEL,
        flare_class_name(LABEL).alias("flare_class"),
        "sample_count",
        percent("sample_count", "samples").alias("pct_of_all"),
        percent(f"if({IS_FLARE}, sample_count, NULL)", "flares").alias("pct_of_flares"),
    )


def aggregate_monthly_cells(df: DataFrame, params: Focus) -> DataFrame:
    """Aggregate sample, flare and dice counts and the ``ts`` range per month and flare class."""
    is_diced = _dice_condition(params.min_class, params.speed_above)
    dated_df = df.withColumns(calendar_fields("ts", ("year", "month")))
    return dated_df.groupBy("year", "month", LABEL).agg(
        F.count("*").alias("samples"),
        F.expr(f"count_if({IS_FLARE}) AS flares"),
        F.count_if(is_diced if "sw_speed" in df.columns else F.lit(False)).alias(
            "diced"
        ),
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
    )


def _aggregate_operation(
    operation: str, cells_df: DataFrame, **keys: Column
) -> DataFrame:
    """Count the rows and flare rows of each group, or of all cells if there are no keys."""
    counts_df = cells_df.groupBy(*(key.alias(name) for name, key in keys.items())).agg(
        F.expr("coalesce(sum(samples), 0) AS row_count"),
        F.expr(f"coalesce(sum(if({IS_FLARE}, samples, 0)), 0) AS flare_count"),
    )
    defaults = {"operation": operation, "year": 0, "month": 0, "flare_class": "All"}
    labels = (
        name if name in keys else F.lit(value).alias(name)
        for name, value in defaults.items()
    )
    return counts_df.select(*labels, "row_count", "flare_count")


def run_olap_operations(cells_df: DataFrame, params: Focus) -> DataFrame:
    """Run roll-up, drill-down, slice, dice and pivot on the output of ``aggregate_monthly_cells``.

    Returns one row per ``operation`` and group. Unused dimensions default to 0 for year and month
    and 'All' for class. The pivot pairs every year that has flares with every observed class.
    """
    year = F.col("year")
    flares_df = cells_df.where(IS_FLARE)
    drill_df = cells_df.where(year == params.drill_year)
    slice_df = _aggregate_operation("slice", cells_df.where(year == params.slice_year))
    class_year_df = (
        with_totals(flares_df, codes=f"collect_set({LABEL})")
        .withColumn("code", F.explode("codes"))
        .withColumn("samples", F.expr(f"if(code = {LABEL}, samples, 0)"))
    )
    result_dfs = (
        _aggregate_operation("rollup", cells_df, year=year).where("flare_count > 0"),
        _aggregate_operation(
            "drilldown", drill_df, year=year, month=F.col("month")
        ).where("flare_count > 0"),
        slice_df.withColumn("year", F.lit(params.slice_year)),
        _aggregate_operation("dice", cells_df.withColumn("samples", F.col("diced"))),
        _aggregate_operation(
            "pivot", class_year_df, year=year, flare_class=flare_class_name("code")
        ),
    )
    return reduce(DataFrame.union, result_dfs).orderBy(
        "operation", "year", "month", "flare_class"
    )
