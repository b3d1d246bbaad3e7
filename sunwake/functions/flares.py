"""Conversions between flare class strings, codes and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunwake.schema import FLARE_CLASSES


def flare_severity(class_col: str) -> Column:
    """Map a class such as ``M2.3`` to its code (1-5); null unless it starts with a class letter."""
    cases = " ".join(
        f"WHEN substring({class_col}, 1, 1) IN ('{flare.name}', '{flare.name.lower()}') "
        f"THEN {flare.code}"
        for flare in FLARE_CLASSES[1:]
    )
    return F.expr(f"CASE {cases} END")


def flare_class_name(code_col: str) -> Column:
    """Return ``No Flare`` for code 0, the class letter for codes 1 to 5, and null otherwise."""
    cases = " ".join(
        f"WHEN {flare.code} THEN '{flare.name}'" for flare in FLARE_CLASSES
    )
    return F.expr(f"CASE {code_col} {cases} END")
