"""DuckDB SQL for parsing and validating raw wind and flare lines."""

from sunwake.schema import MEASURES
from sunwake.sources.wind_files import FILL_VALUES, WIND_FIELDS


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that casts a string to double, or NULL if it is not a finite decimal number."""
    pattern = r"[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?"
    value = f"try_cast({expr} AS double)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


_MEASURES = ", ".join(MEASURES)
_FIELDS = ", ".join(
    f"CASE WHEN numbers[{index}] NOT IN {FILL_VALUES} THEN numbers[{index}] END AS {name}"
    for index, name in enumerate(WIND_FIELDS, start=1)
)

PARSED_WIND_LINES = rf"""
WITH split AS (SELECT *, regexp_extract_all(raw_line, '[^ \t]+') AS tokens FROM wind_lines),
typed AS (SELECT *, [{parse_decimal_sql("token")} FOR token IN tokens] AS numbers FROM split)
SELECT station_id, file_name, line_no, len(tokens)::int AS field_count, {_FIELDS} FROM typed
"""

VALIDATED_WIND_LINES = f"""
WITH parts AS (
    SELECT * REPLACE (
            try_cast(trunc(obs_year) AS int) AS obs_year,
            try_cast(trunc(obs_doy) AS int) AS obs_doy,
            try_cast(trunc(obs_hour) AS int) AS obs_hour),
        max(field_count) OVER (PARTITION BY station_id, file_name) > 42 AS skipped
    FROM ({PARSED_WIND_LINES})),
counted AS (
    SELECT *, CASE WHEN obs_year BETWEEN 1 AND 9999 THEN try(
        make_date(obs_year, 1, 1) + to_hours((obs_doy::bigint - 1) * 24 + obs_hour)) END AS moment
    FROM parts),
timed AS (SELECT *, CASE WHEN year(moment) BETWEEN 1 AND 9999 THEN moment END AS ts FROM counted)
SELECT *, NOT skipped AND ts IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY station_id, ts, skipped ORDER BY file_name, line_no) AS kept
FROM timed
"""

LOADED_WIND = f"""
SELECT station_id, ts, obs_year, obs_doy, obs_hour, {_MEASURES}
FROM ({VALIDATED_WIND_LINES}) WHERE kept
"""

WIND_FILE_AUDIT = f"""
SELECT station_id, file_name, skipped, count(*) AS line_count,
    count(*) FILTER (NOT skipped AND ts IS NULL) AS invalid_lines,
    count(*) FILTER (NOT skipped AND ts IS NOT NULL AND NOT kept) AS duplicate_lines,
    count(*) FILTER (kept) AS kept_lines,
    min(ts) FILTER (kept) AS first_ts, max(ts) FILTER (kept) AS last_ts
FROM ({VALIDATED_WIND_LINES}) GROUP BY ALL
"""

WIND_TABLE_COVERAGE = f"""
SELECT station_id, feature, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) - count(value) AS missing_count,
    100 * (count(*) - count(value)) / count(*) AS missing_pct
FROM ({LOADED_WIND}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({_MEASURES}))
GROUP BY ALL
"""

FLARE_LINE_FIELDS = """
SELECT station_id, file_name, line_no, [
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM flare_lines
"""


def _header_position_sql(keywords: str, predicate: str) -> str:
    matches = (
        f"[i FOR i IN range(1, len(fields) + 1) IF fields[i] ILIKE '%{keyword}%' AND {predicate}][1]"
        for keyword in keywords.split()
    )
    return f"coalesce({', '.join(matches)}, 0)"


_IS_DURATION_CANDIDATE = (
    "i NOT IN (time_at, class_at, flux_at) AND fields[i] NOT ILIKE '%start%'"
)

FLARE_ROLE_POSITIONS = f"""
WITH timed AS (
    SELECT *, {_header_position_sql("timestamp datetime date time", "true")} AS time_at
    FROM ({FLARE_LINE_FIELDS}) WHERE line_no = 1),
classed AS (SELECT *, {_header_position_sql("class type category", "i != time_at")} AS class_at FROM timed),
fluxed AS (
    SELECT *,
        {_header_position_sql("flux peak intensity magnitude", "i NOT IN (time_at, class_at)")} AS flux_at
    FROM classed)
SELECT *, {_header_position_sql("duration length time", _IS_DURATION_CANDIDATE)} AS duration_at
FROM fluxed
"""

FLARE_HEADER_ROLES = f"""
SELECT station_id, file_name, fields[time_at] AS time_column, fields[class_at] AS class_column,
    fields[flux_at] AS flux_column, fields[duration_at] AS duration_column,
    time_at > 0 AS usable, data_lines
FROM ({FLARE_ROLE_POSITIONS})
JOIN (SELECT station_id, file_name, count(*) - 1 AS data_lines FROM flare_lines GROUP BY ALL)
    USING (station_id, file_name)
"""
