"""Parse yearly solar wind files: headerless numeric text with one line per hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.numbers import sql_double
from sunwake.functions.times import timestamp_from_day_of_year
from sunwake.operators.reshape import (
    broadcast_if_small,
    first_per_key,
    join_lookup,
    sorted_first_per_key,
)
from sunwake.schema import MEASURES
from sunwake.sources.reports import log_warnings
from sunwake.sources.storage import save_table
from sunwake.sources.text_lines import FILE_KEYS

WIND_FILE_PATTERN = "wind_*.dat"

# Field names in the order they appear on each line.
WIND_FIELDS = (
    "obs_year",
    "obs_doy",
    "obs_hour",
    "obs_minute",
    "id_imf",
    "id_plasma",
    "n_imf_avg",
    "n_plasma_avg",
    "percent_interp",
    "timeshift",
    "rms_timeshift",
    "rms_phase",
    "time_btwn_obs",
    "imf_b_avg",
    "bx_gse",
    "by_gsm",
    "bz_gsm",
    "by_gse",
    "bz_gse",
    "rms_sd_b",
    "rms_sd_bv",
    "sw_speed",
    "vx_gse",
    "vy_gse",
    "vz_gse",
    "proton_density",
    "temperature",
    "flow_pressure",
    "electric_field",
    "plasma_beta",
    "alfven_mach",
    "kp_index",
    "r_sunspot",
    "dst_index",
    "ae_index",
    "proton_flux_1mev",
    "proton_flux_2mev",
    "proton_flux_4mev",
    "proton_flux_10mev",
    "proton_flux_30mev",
    "proton_flux_60mev",
    "flag",
)
TIME_FIELDS = WIND_FIELDS[:3]

# Sentinel values that indicate missing data in any field.
FILL_VALUES = (99.99, 999.99, 9999, 9999.9, 9999.99, 99999, 99999.9, 999999.9, 9999999)

HOUR_KEYS = ("station_id", "ts")
LINE_ORDER = ("file_name", "line_no")

# Replace non-decimal characters with "?" so the cast accepts only decimal numbers and rejects
# forms such as "1d", "0x1p3" or "NaN". Most lines have no such characters, so a fast path skips
# the replacement when every character is in the ASCII range from space to "9".
_SANITIZED_LINE = r"if(raw_line RLIKE '^[ -9]*\\z', raw_line, regexp_replace(raw_line, '[^\t -9eE]', '?'))"
_TOKENS = rf"regexp_extract_all({_SANITIZED_LINE}, '[!-~]+', 0)"


def parse_fields(lines: DataFrame, fields: Sequence[str] = WIND_FIELDS) -> DataFrame:
    """Replace ``raw_line`` with its ``field_count`` and the requested fields as doubles.

    Missing fields, fill values and anything other than a finite decimal number become null.
    """
    other_columns = lines.drop("raw_line").columns
    positions = {name: WIND_FIELDS.index(name) for name in fields}
    is_requested = f"i < {len(WIND_FIELDS)} AND getbit({sum(2**i for i in positions.values())}L, i) = 1"
    parsed_expr = f"transform({_TOKENS}, (token, i) -> if({is_requested}, try_cast(token AS double), NULL))"
    null_values = ", ".join(
        [*map(sql_double, FILL_VALUES), "double('inf')", "double('-inf')"]
    )
    cleaned_expr = f"transform({parsed_expr}, number -> if(number IN ({null_values}), NULL, number)) AS numbers"
    return lines.selectExpr(*other_columns, cleaned_expr).selectExpr(
        *other_columns,
        "size(numbers) AS field_count",
        *(
            f"get(numbers, {position}) AS {name}"
            for name, position in positions.items()
        ),
    )


def parse_observations(
    lines: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse the measures and integer time fields, and derive ``ts`` (null if invalid)."""
    return (
        parse_fields(lines, (*TIME_FIELDS, *measures))
        .withColumns({name: F.expr(f"try_cast({name} AS int)") for name in TIME_FIELDS})
        .withColumn("ts", timestamp_from_day_of_year(*TIME_FIELDS))
    )


def find_malformed_files(observations: DataFrame) -> DataFrame:
    """Return files that have too many fields on any line, with the first offending ``line_no``.

    These files are corrupt or use a different layout, so none of their field positions is reliable.
    """
    malformed_lines = observations.where(F.col("field_count") > len(WIND_FIELDS))
    return malformed_lines.groupBy(*FILE_KEYS).agg(F.min("line_no").alias("line_no"))


def report_skipped_files(observations: DataFrame, path: str) -> None:
    """Save the result of ``find_malformed_files`` as a table and log warnings for those files."""
    skipped_files = save_table(find_malformed_files(observations), path)
    log_warnings(
        skipped_files, "Station %d: skipped %s, as line %d has too many fields", path
    )


def filter_valid_lines(observations: DataFrame) -> DataFrame:
    """Return lines with a valid timestamp, excluding those from malformed files.

    ``observations`` is scanned more than once, so materialize it first to avoid reparsing.
    """
    skipped_files = broadcast_if_small(
        find_malformed_files(observations).select(*FILE_KEYS)
    )
    timestamped_lines = observations.where("ts IS NOT NULL").drop("field_count")
    return join_lookup(timestamped_lines, skipped_files, FILE_KEYS, "left_anti")


def first_line_per_hour(observations: DataFrame) -> DataFrame:
    """Return the first valid line per station and hour, ranked by file name and line number."""
    return first_per_key(filter_valid_lines(observations), HOUR_KEYS, LINE_ORDER)


def build_wind_table(observations: DataFrame) -> DataFrame:
    """Return one typed row per station and hour, sorted by timestamp."""
    hourly_df = sorted_first_per_key(
        filter_valid_lines(observations), ("ts", "station_id"), LINE_ORDER
    )
    return hourly_df.select(*HOUR_KEYS, *TIME_FIELDS, *MEASURES)


def audit_files(observations: DataFrame) -> DataFrame:
    """Count kept, duplicate and invalid-timestamp lines per file, and flag skipped files."""
    file_stats = observations.groupBy(*FILE_KEYS).agg(
        F.expr(f"max(field_count) > {len(WIND_FIELDS)} AS skipped"),
        F.count("*").alias("line_count"),
        F.count("ts").alias("timed"),
    )
    deduplicated_stats = (
        first_line_per_hour(
            observations.select(*FILE_KEYS, "line_no", "field_count", "ts")
        )
        .groupBy(*FILE_KEYS)
        .agg(
            *map(
                F.expr,
                ("count(*) AS kept", "min(ts) AS first_ts", "max(ts) AS last_ts"),
            )
        )
    )
    return file_stats.join(deduplicated_stats, list(FILE_KEYS), "left").selectExpr(
        *FILE_KEYS,
        "skipped",
        "line_count",
        "if(skipped, 0, line_count - timed) AS invalid_lines",
        "if(skipped, 0, timed - coalesce(kept, 0)) AS duplicate_lines",
        "coalesce(kept, 0) AS kept_lines",
        "first_ts",
        "last_ts",
    )
