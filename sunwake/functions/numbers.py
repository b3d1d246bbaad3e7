"""Numeric expressions. Throughout the library a missing number is null, never NaN or infinite."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunwake.schema import SEED


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double literal without loss of precision."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def parse_decimal(text: str) -> Column:
    """Parse a decimal number with an optional exponent. Return null for any other string.

    A cast alone would also accept forms such as ``1d`` and ``0x1p3``.
    """
    return F.when(
        F.expr(f"{text} NOT RLIKE '[^-+.0-9eE ]'"),
        finite_or_null(f"try_cast({text} AS double)"),
    )


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns) or "0")


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.expr(f"try_divide(100D * ({part}), {total})")


def deterministic_uniform(
    id_columns: Sequence[str], salt: str, seed: int = SEED
) -> Column:
    """Hash a row's ID columns to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across partitioning, row order and task retries.
    Different salts give independent draws.
    """
    hash_expr = f"xxhash64('{salt}', {seed}, {', '.join(id_columns)})"
    return F.expr(f"shiftrightunsigned({hash_expr}, 11) * {sql_double(2.0**-53)}")
