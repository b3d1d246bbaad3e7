"""Binning of solar-wind measures into labeled ranges.

There are two conventions. Warehouse categories have no outer bounds and label every row, so a
speed of 350 is Moderate and a null speed is Unknown. Rule-mining bins are right-closed and
reject implausible values, so 350 is Slow and 1001 has no bin.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunwake.functions.physics import FORMULAS


class Categories(NamedTuple):
    """Labels chosen by the first matching condition, else the last label. Null maps to Unknown."""

    value: str
    labels: Sequence[str]
    tests: Sequence[str]

    def label(self) -> Column:
        """Return the category label for each row."""
        cases = " ".join(
            f"WHEN {self.value} {condition} THEN '{label}'"
            for condition, label in zip(self.tests, self.labels[:-1], strict=True)
        )
        return F.expr(
            f"CASE WHEN {self.value} IS NULL THEN 'Unknown' {cases} ELSE '{self.labels[-1]}' END"
        )


class Bins(NamedTuple):
    """Labeled right-closed bins. The first bin also includes the lowest edge."""

    value: str
    labels: Sequence[str]
    edges: Sequence[float]

    def label(self, prefix: str = "") -> Column:
        """Return the bin label with ``prefix`` prepended; null for null or out-of-range values."""
        cases = " ".join(
            f"WHEN {self.value} <= {edge} THEN '{prefix}{label}'"
            for edge, label in zip(self.edges[1:], self.labels, strict=True)
        )
        return F.expr(f"CASE WHEN {self.value} < {self.edges[0]} THEN NULL {cases} END")


# The categories of the warehouse's wind dimension.
WIND_CATEGORIES = {
    "speed_category": Categories(
        "sw_speed", ("Slow", "Moderate", "Fast"), ("< 350", "< 500")
    ),
    "density_category": Categories(
        "proton_density", ("Low", "Medium", "High"), ("< 8", "< 16")
    ),
    "bz_polarity": Categories(
        "bz_gse", ("Southward", "Neutral", "Northward"), ("< -2", "<= 2")
    ),
    "energy_level": Categories(
        FORMULAS["solar_wind_energy"], ("Low", "Medium", "High"), ("< 1e-3", "< 5e-3")
    ),
}
CONDITION_CATEGORIES = ("speed_category", "density_category", "bz_polarity")


def wind_categories(names: Iterable[str] = WIND_CATEGORIES) -> dict[str, Column]:
    """Return label expressions for the given warehouse categories (all by default)."""
    return {name: WIND_CATEGORIES[name].label() for name in names}
