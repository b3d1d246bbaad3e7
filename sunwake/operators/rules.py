"""Association rule mining over binned wind conditions and flare activity.

A transaction has one label for each of a few attributes, so there are only a few thousand distinct
transactions regardless of the sample count. A single aggregation counts them, and itemsets and
rules are derived from the counts. Unlike FP-growth's rules, these may have multiple consequents.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.errors import MissingInputError
from sunwake.functions.bins import Bins
from sunwake.operators.distributions import compute_histogram, compute_value_ranges
from sunwake.operators.reshape import computed, melt, create_small_df, top_n
from sunwake.schema import LABEL

FLARE_ATTRIBUTE = "Flare_Event"

# Source column, bin labels and bin edges for each transaction attribute.
ATTRIBUTES = {
    "WindSpeed": Bins("sw_speed", ("Slow", "Moderate", "Fast"), (0, 350, 500, 1000)),
    "BZ_State": Bins(
        "bz_gse", ("Southward", "Neutral", "Northward"), (-100, -2, 2, 100)
    ),
    "Density": Bins("proton_density", ("Low", "Medium", "High"), (0, 8, 16, 100)),
    "IMF_Strength": Bins("imf_b_avg", ("Weak", "Moderate", "Strong"), (0, 4, 8, 50)),
    "Kp_Level": Bins("kp_index", ("Quiet", "Active", "Storm"), (0, 3, 5, 9)),
    "Dst_Level": Bins(
        "dst_index", ("Storm", "Disturbed", "Quiet"), (-500, -50, -30, 100)
    ),
    FLARE_ATTRIBUTE: Bins(
        LABEL, ("No_Flare", "Flare_AB", "Flare_C", "Flare_MX"), (0, 0, 2, 3, 5)
    ),
}

BINNED_MEASURES = tuple(
    bins.value for bins in ATTRIBUTES.values() if bins.value != LABEL
)
CONFIDENCE_BINS = 20

RULE_KEYS = ("antecedents_str", "consequents_str")


@dataclass(frozen=True)
class RuleThresholds:
    """Inclusive thresholds for itemsets and rules. ``min_lift`` applies to flare rules only."""

    min_support: float = 0.01
    min_confidence: float = 0.3
    min_lift: float = 1.5
    max_items: int = 4


def with_items(
    rows: DataFrame, attributes: Mapping[str, Bins] = ATTRIBUTES
) -> DataFrame:
    """Add ``items``, a sorted array of ``Name=Label`` strings, or null if any value has no bin.

    Attributes whose source column is missing are skipped.
    """
    bins_by_prefix = {
        f"{name}=": bins
        for name, bins in attributes.items()
        if bins.value in rows.columns
    }
    if not bins_by_prefix:
        raise MissingInputError("None of the columns to mine is present.")
    items = F.array(
        *(bins_by_prefix[prefix].label(prefix) for prefix in sorted(bins_by_prefix))
    )
    all_in_range = " AND ".join(
        f"{bins.value} BETWEEN {bins.edges[0]} AND {bins.edges[-1]}"
        for bins in bins_by_prefix.values()
    )
    return rows.withColumn("items", F.when(F.expr(all_in_range), items))


def _ratio_at_least(
    numerators: list[str], denominators: list[str], threshold: float
) -> Column:
    """Check whether a count ratio meets a threshold, using integer arithmetic so ties are exact."""
    fraction = Fraction(str(threshold))

    def product_sql(counts: list[str], factor: int) -> str:
        return " * ".join(
            [*(f"cast({count} AS decimal(16, 0))" for count in counts), str(factor)]
        )

    return F.expr(
        f"{product_sql(numerators, fraction.denominator)} >= {product_sql(denominators, fraction.numerator)}"
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per subset (``chosen``) and its complement (``rest``)."""
    masks = "explode(sequence(0, shiftleft(1, size(items)) - 1)) AS mask"
    return itemsets.selectExpr("*", masks).withColumns(
        {
            "chosen": F.expr("filter(items, (item, i) -> getbit(mask, i) = 1)"),
            "rest": F.expr("filter(items, (item, i) -> getbit(mask, i) = 0)"),
        }
    )


class Transactions:
    """Frequent itemsets mined from a DataFrame, which is scanned once at construction."""

    def __init__(
        self,
        rows: DataFrame,
        limits: RuleThresholds | None = None,
        attributes: Mapping[str, Bins] = ATTRIBUTES,
    ):
        self._limits = limits or RuleThresholds()
        counts = with_items(rows, attributes).groupBy("items").count().collect()
        valid_counts = [(items, count) for items, count in counts if items is not None]
        self.kept_rows = sum(count for _, count in valid_counts)
        self.dropped_rows = sum(count for _, count in counts) - self.kept_rows
        self._counts = computed(
            _explode_subsets(
                create_small_df(
                    rows.sparkSession, valid_counts, "items array<string>, count bigint"
                )
            )
            .where(f"bit_count(mask) BETWEEN 1 AND {self._limits.max_items}")
            .groupBy(F.col("chosen").alias("items"))
            .agg(F.sum("count").alias("count"))
        )
        self._is_frequent = _ratio_at_least(
            ["count"], [str(self.kept_rows)], self._limits.min_support
        )
        self._frequent = self._counts.where(self._is_frequent)

    def itemsets(self) -> DataFrame:
        """Return the itemsets that meet the minimum support."""
        return self._frequent.selectExpr(
            "array_join(items, ', ') AS itemset",
            "size(items) AS item_count",
            "count AS sample_count",
            f"count / {self.kept_rows} AS support",
        )

    def rules(self, min_lift: float = 0) -> DataFrame:
        """Return the rules that meet the confidence and lift thresholds, with standard metrics."""
        total = str(self.kept_rows)
        strong_rules = (
            _explode_subsets(self._frequent)
            .join(self._frequent.toDF("chosen", "given"), "chosen")
            .join(self._frequent.toDF("rest", "implied"), "rest")
            .where(_ratio_at_least(["count"], ["given"], self._limits.min_confidence))
            .where(_ratio_at_least(["count", total], ["given", "implied"], min_lift))
        )
        return strong_rules.selectExpr(
            "array_join(chosen, ', ') AS antecedents_str",
            "array_join(rest, ', ') AS consequents_str",
            f"given / {total} AS antecedent_support",
            f"implied / {total} AS consequent_support",
            f"count / {total} AS support",
            "count / given AS confidence",
            "confidence / consequent_support AS lift",
            "support - antecedent_support * consequent_support AS leverage",
            "try_divide(1 - consequent_support, 1 - confidence) AS conviction",
            "coalesce(try_divide(leverage, greatest(support * (1 - antecedent_support), "
            "antecedent_support * (consequent_support - support))), 0) AS zhang_metric",
        )

    def flare_rules(self) -> DataFrame:
        """Return the ``rules`` that have a flare consequent and meet the minimum lift."""
        rules = self.rules(self._limits.min_lift)
        flare_rules_df = rules.where(
            F.col("consequents_str").contains(f"{FLARE_ATTRIBUTE}=")
        )
        return flare_rules_df.select(*RULE_KEYS, "support", "confidence", "lift")

    def verify(self, rules: DataFrame) -> DataFrame:
        """Evaluate rules mined from another dataset on this one and add a ``still_holds`` flag.

        Also adds ``matched_rows`` (rows with the antecedents), ``confirmed_rows`` (those that also
        have the consequents), and support, confidence and lift, each null if its denominator is 0.
        """
        antecedents, consequents = (F.split(key, ", ") for key in RULE_KEYS)
        itemsets = {
            "given": antecedents,
            "implied": consequents,
            "count": F.sort_array(F.concat(antecedents, consequents)),
        }
        joined_df, total = rules, str(self.kept_rows)
        for name, items in itemsets.items():
            counts = self._counts.toDF("items", name)
            joined_df = joined_df.withColumn("items", items).join(
                counts, "items", "left"
            )
        meets_thresholds = (
            (F.col("count") > 0)
            & self._is_frequent
            & _ratio_at_least(["count"], ["given"], self._limits.min_confidence)
            & _ratio_at_least(
                ["count", total], ["given", "implied"], self._limits.min_lift
            )
        )
        return (
            joined_df.fillna(0, list(itemsets))
            .withColumn("still_holds", meets_thresholds)
            .selectExpr(
                *rules.drop("support", "confidence", "lift").columns,
                "given AS matched_rows",
                "count AS confirmed_rows",
                f"try_divide(count, {total}) AS support",
                "try_divide(count, given) AS confidence",
                f"try_divide(double(count) * {total}, double(given) * implied) AS lift",
                "still_holds",
            )
        )


def order_by_lift() -> list[Column | str]:
    """Return sort keys for descending lift, treating floating-point noise as a tie."""
    return [F.round("lift", 9).desc(), *RULE_KEYS]


def top_rules(rules: DataFrame, count: int = 10) -> DataFrame:
    """Return the rules with the highest lift, ranked from 1."""
    return top_n(rules, order_by_lift(), count)


def confidence_histogram(
    rules: DataFrame, num_bins: int = CONFIDENCE_BINS
) -> DataFrame:
    """Return a histogram of rule confidence, along with the mean confidence."""
    long_df = melt(rules, ["confidence"])
    return compute_histogram(
        long_df, compute_value_ranges(long_df), num_bins
    ).selectExpr(
        "bin",
        "bin_start",
        "bin_end",
        "value_count AS rule_count",
        "mean AS mean_confidence",
    )
