"""Trimmed column distributions: central tendency, histograms and kernel density estimates."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.numbers import sql_double
from sunwake.operators.quantiles import OrderStatistics
from sunwake.operators.reshape import (
    computed,
    melt,
    slot_to_column_name,
    create_small_df,
)

# The measures whose distributions are reported.
DISTRIBUTION_MEASURES = (
    "sw_speed",
    "proton_density",
    "imf_b_avg",
    "bz_gse",
    "flow_pressure",
    "temperature",
    "kp_index",
    "dst_index",
)
TRIM_QUANTILES = (0.01, 0.99)
HISTOGRAM_BINS = 50
CURVE_POINTS = 1000

# Density estimation uses this many bins per bandwidth and replaces values with their bin's mean,
# which changes a kernel's height by under 0.2%. Kernels are truncated at KERNEL_RADIUS bandwidths.
CELLS_PER_BANDWIDTH = 8
KERNEL_RADIUS = 6


def compute_value_ranges(melted: DataFrame) -> DataFrame:
    """Compute and materialize the count, min, max, mean and standard deviation per ``slot``."""
    ranges = melted.groupBy("slot").agg(
        F.count("*").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("deviation"),
    )
    return computed(ranges)


def compute_histogram(melted: DataFrame, ranges: DataFrame, num_bins: int) -> DataFrame:
    """Count values per ``slot`` in equal-width bins, including empty bins.

    The bins span the ``ranges`` returned by ``compute_value_ranges``.
    """
    margin = "if(least = greatest, 0.5D, 0)"
    bin_specs = ranges.withColumn("start", F.expr(f"least - {margin}"))
    bin_specs = bin_specs.withColumn(
        "width", F.expr(f"(greatest + {margin} - start) / {num_bins}")
    )
    bin_index = F.expr(
        f"int(least(floor((value - start) / width + 1e-9), {num_bins - 1}))"
    )
    counts = (
        melted.join(F.broadcast(bin_specs), "slot")
        .groupBy("slot", bin_index.alias("bin"))
        .count()
    )
    return (
        bin_specs.withColumn("bin", F.expr(f"explode(sequence(0, {num_bins - 1}))"))
        .join(counts, ["slot", "bin"], "left")
        .selectExpr(
            "slot",
            "bin",
            "start + bin * width AS bin_start",
            "start + (bin + 1) * width AS bin_end",
            "coalesce(count, 0) AS value_count",
            "coalesce(count, 0) / (total * width) AS density",
            "mean",
        )
    )


class TrimmedColumns:
    """Columns trimmed independently to the values between two exact quantiles, inclusive."""

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        quantiles: tuple[float, float] = TRIM_QUANTILES,
    ):
        self._feature = slot_to_column_name(columns).alias("feature")
        self._statistics = OrderStatistics(rows, columns)
        self._bounds = self._statistics.quantiles(quantiles)
        trim_exprs = [
            f"if({name} >= {sql_double(low)} AND {name} <= {sql_double(high)}, {name}, NULL)"
            for name, (low, high) in self._bounds.items()
        ]
        self._cells = melt(rows, trim_exprs).where("value IS NOT NULL")
        self._ranges = compute_value_ranges(self._cells)

    def centers(self) -> DataFrame:
        """Return the trim bounds and the count, mean and exact median of the values within them."""
        median_ranks = {}
        for name, bounds in self._bounds.items():
            below, above = self._statistics.count_outside(name, *bounds)
            median_ranks[name] = [
                Fraction(below + self._statistics.count(name) - above - 1, 2)
            ]
        medians = self._statistics.at_ranks(median_ranks)
        quantile_stats = create_small_df(
            self._cells.sparkSession,
            (
                (slot, *self._bounds[name], *medians[name])
                for slot, name in enumerate(medians)
            ),
            "slot int, lower_bound double, upper_bound double, median double",
        )
        return quantile_stats.join(self._ranges, "slot", "left").select(
            self._feature,
            "lower_bound",
            "upper_bound",
            F.expr("coalesce(total, 0) AS kept_count"),
            F.expr("mean AS trimmed_mean"),
            F.expr("if(total > 0, median, NULL) AS trimmed_median"),
        )

    def histograms(self, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return equal-width histograms whose densities integrate to 1."""
        return compute_histogram(self._cells, self._ranges, num_bins).select(
            self._feature, "bin", "bin_start", "bin_end", "value_count", "density"
        )

    def density_curves(self, num_points: int = CURVE_POINTS) -> DataFrame:
        """Estimate Gaussian kernel densities with Scott's bandwidth, over twice the value range.

        Values are first aggregated into narrow bins, and each bin contributes to the grid points
        within its kernel radius, so the data is aggregated once regardless of ``num_points``.
        """
        grids = self._ranges.where("least < greatest").selectExpr(
            "slot",
            "total",
            "least - (greatest - least) / 2 AS origin",
            f"2 * (greatest - least) / {num_points - 1} AS step",
            "deviation * pow(total, -0.2D) AS bandwidth",
        )
        bin_index = F.expr(
            f"floor((value - origin) / bandwidth * {CELLS_PER_BANDWIDTH})"
        )
        binned = (
            self._cells.join(F.broadcast(grids), "slot")
            .groupBy("slot", bin_index)
            .agg(F.count("*").alias("weight"), F.avg("value").alias("center"))
        )
        first_point = f"greatest(0, floor((center - {KERNEL_RADIUS} * bandwidth - origin) / step))"
        last_point = f"least({num_points - 1}, ceil((center + {KERNEL_RADIUS} * bandwidth - origin) / step))"
        kernel = "exp(-0.5D * pow((origin + point * step - center) / bandwidth, 2))"
        kernel_sums = (
            binned.join(F.broadcast(grids), "slot")
            .withColumn(
                "point",
                F.expr(f"explode(sequence(int({first_point}), int({last_point})))"),
            )
            .groupBy("slot", "point")
            .agg(F.expr(f"sum(weight * {kernel}) AS height"))
        )
        return (
            grids.withColumn("point", F.expr(f"explode(sequence(0, {num_points - 1}))"))
            .join(kernel_sums, ["slot", "point"], "left")
            .select(
                self._feature,
                "point",
                F.expr("origin + point * step AS x"),
                F.expr(
                    "coalesce(height, 0) / (total * bandwidth * sqrt(2 * pi())) AS density"
                ),
            )
        )
