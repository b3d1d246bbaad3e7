"""Timestamp expressions. Values are timezone-naive UTC, so the session time zone has no effect."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar attributes of a timestamp ``{t}``. Weeks start on Monday (0), seasons in December (0),
# and solar cycle 25 in 2020.
CALENDAR_FIELDS = {
    "year": "year({t})",
    "month": "month({t})",
    "day": "day({t})",
    "hour": "hour({t})",
    "day_of_week": "weekday({t})",
    "day_of_year": "dayofyear({t})",
    "quarter": "quarter({t})",
    "is_weekend": "int(weekday({t}) >= 5)",
    "solar_cycle": "24 + int(year({t}) >= 2020)",
    "season": "int(month({t}) % 12 div 3)",
}

# Timestamp formats accepted in flare logs.
LOG_TIMESTAMP_PATTERNS = (
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d",
    r"\d{4}/\d\d/\d\d \d\d:\d\d",
)

_MAX_CALENDAR_HOURS = 9999 * 366 * 24


def calendar_fields(
    ts_col: str, names: Iterable[str] = CALENDAR_FIELDS
) -> dict[str, Column]:
    """Return the given calendar attributes of a timestamp (all by default)."""
    return {name: F.expr(CALENDAR_FIELDS[name].format(t=ts_col)) for name in names}


def round_to_hour(ts_col: str) -> Column:
    """Round a timestamp to the nearest hour. Exact half hours round to the even hour."""
    half_hour = f"if(hour({ts_col}) % 2 = 1, INTERVAL 1800 SECONDS, INTERVAL 1799.999999 SECONDS)"
    shifted = f"{ts_col} + {half_hour}"
    return F.expr(
        f"cast(date({shifted}) AS timestamp_ntz) + make_dt_interval(0, hour({shifted}))"
    )


def timestamp_from_day_of_year(year: str, day: str, hour: str) -> Column:
    """Build a timestamp from integer year, day-of-year and hour columns.

    Days and hours may roll over past the end of the year or day. The result is null if any input is
    null, or if the year or the result is outside the years 1 to 9999.
    """
    offset_hours = f"(({day} - 1L) * 24 + {hour})"
    ts_expr = f"cast(make_date({year}, 1, 1) AS timestamp_ntz) + make_dt_interval(0, int({offset_hours}))"
    return F.expr(
        f"CASE WHEN {year} BETWEEN 1 AND 9999 AND abs({offset_hours}) < {_MAX_CALENDAR_HOURS} "
        f"THEN CASE WHEN year({ts_expr}) BETWEEN 1 AND 9999 THEN {ts_expr} END END"
    )


def parse_log_timestamp(text: str) -> Column:
    """Parse a flare log timestamp. Return null for unsupported formats or invalid datetimes."""
    pattern = rf"\A *(?!0000)(?:{'|'.join(LOG_TIMESTAMP_PATTERNS)}) *\z"
    parsed_ts = F.expr(f"try_cast(replace(trim({text}), '/', '-') AS timestamp_ntz)")
    return F.when(F.expr(text).rlike(pattern), parsed_ts)


def period_index(ts_col: str, days: int) -> Column:
    """Return the index of a timestamp or date's ``days``-day period since the Unix epoch."""
    return F.expr(f"int(floor(unix_date(date({ts_col})) / {days}))")
