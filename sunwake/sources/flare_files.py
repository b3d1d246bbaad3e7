"""Parse flare log CSVs with varying schemas by matching columns on their header names.

Spark's CSV reader applies one schema to all files, and reading each file separately would not
scale. Instead, the logs are read as text, each header is resolved to column positions, and the
positions are joined back to the data lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwake.functions.flares import flare_class_name, flare_severity
from sunwake.functions.numbers import parse_decimal
from sunwake.functions.times import parse_log_timestamp
from sunwake.operators.reshape import broadcast_if_small
from sunwake.sources.storage import materialize
from sunwake.sources.text_lines import FILE_KEYS

FLARE_FILE_PATTERN = "*.csv"

# Header keywords for each column role, highest priority first. Roles are resolved in this order.
ROLE_KEYWORDS = {
    "time": ("timestamp", "datetime", "date", "time"),
    "class": ("class", "type", "category"),
    "flux": ("flux", "peak", "intensity", "magnitude"),
    "duration": ("duration", "length", "time"),
}
# A column cannot match a role if its name contains that role's excluded keyword.
ROLE_EXCLUDED_KEYWORDS = {"duration": "start"}

# A quoted or unquoted field and its trailing comma. Possessive quantifiers prevent backtracking
# on long fields.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def _split_fields(line_col: str) -> Column:
    return F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )


def _unquote_sql(field: str) -> str:
    is_quoted = f"""length({field}) > 1 AND startswith({field}, '"') AND endswith({field}, '"')"""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"if({is_quoted}, {unquoted}, {field})"


def _role_position(role: str, resolved_roles: list[str]) -> Column:
    """Return the zero-based index of the unassigned column that best matches the role.

    Matches are ranked by keyword priority, then from left to right.
    """
    constraints = [f"NOT i <=> {other_role}_at" for other_role in resolved_roles]
    if role in ROLE_EXCLUDED_KEYWORDS:
        constraints.append(f"name NOT RLIKE '(?i){ROLE_EXCLUDED_KEYWORDS[role]}'")
    predicates = (
        " AND ".join([f"name RLIKE '(?i){keyword}'", *constraints])
        for keyword in ROLE_KEYWORDS[role]
    )
    first_matches = (
        f"array_min(transform(names, (name, i) -> if({predicate}, i, NULL)))"
        for predicate in predicates
    )
    return F.expr(f"coalesce({', '.join(first_matches)})")


def _resolve_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its column ``names`` and each role's index in ``<role>_at``."""
    headers = (
        lines.where("line_no = 1")
        .withColumn("names", _split_fields("raw_line"))
        .selectExpr(
            *FILE_KEYS, f"transform(names, name -> {_unquote_sql('name')}) AS names"
        )
    )
    resolved_roles: list[str] = []
    for role in ROLE_KEYWORDS:
        headers = headers.withColumn(f"{role}_at", _role_position(role, resolved_roles))
        resolved_roles.append(role)
    return headers


def describe_headers(lines: DataFrame) -> DataFrame:
    """Return each file's role-to-column mapping, data line count and whether it can be loaded."""
    line_counts = lines.groupBy(*FILE_KEYS).agg(F.expr("count(*) - 1 AS data_lines"))
    role_columns = (f"get(names, {role}_at) AS {role}_column" for role in ROLE_KEYWORDS)
    usable_expr = "time_at IS NOT NULL AS usable"
    column_mappings = _resolve_headers(lines).selectExpr(
        *FILE_KEYS, *role_columns, usable_expr
    )
    return column_mappings.join(line_counts, list(FILE_KEYS))


def parse_flares(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, skipping files without a time column.

    ``start_time`` is null if the line has no valid timestamp.
    """
    # Materialize to block predicate pushdown, which would make Spark parse every line as a header.
    positions = materialize(_resolve_headers(lines).drop("names")).where(
        "time_at IS NOT NULL"
    )
    raw_fields = (
        lines.where("line_no > 1")
        .join(broadcast_if_small(positions), list(FILE_KEYS))
        .withColumn("fields", _split_fields("raw_line"))
        .withColumns(
            {
                f"{role}_text": F.expr(f"get(fields, {role}_at)")
                for role in ROLE_KEYWORDS
            }
        )
    )
    text_columns = [f"{role}_text" for role in ROLE_KEYWORDS]
    return (
        raw_fields.withColumns(
            {name: F.expr(f"nullif({_unquote_sql(name)}, '')") for name in text_columns}
        )
        .withColumn("severity", flare_severity("class_text"))
        .select(
            *FILE_KEYS,
            "line_no",
            parse_log_timestamp("time_text").alias("start_time"),
            F.col("class_text").alias("flare_class"),
            flare_class_name("severity").alias("flare_class_letter"),
            parse_decimal("flux_text").alias("peak_flux"),
            parse_decimal("duration_text").alias("duration"),
        )
    )
