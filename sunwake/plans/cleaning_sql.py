"""DuckDB reference SQL for validating and cleaning the wind readings feed."""

from sunwake.operators.cleaning import FORWARD_FILL_MEASURES, INTERPOLATED_MEASURES
from sunwake.schema import MEASURES

_MEASURES = ", ".join(MEASURES)
_KEYS = "reading_id, station_id, ts"


def _null_count_sql(columns: tuple[str, ...]) -> str:
    return "(" + " + ".join(f"({name} IS NULL)::int" for name in columns) + ")"


def _interpolate_sql(name: str) -> str:
    known_point = f"CASE WHEN {name} IS NOT NULL THEN [place, {name}] END IGNORE NULLS"
    before = f"(last_value({known_point}) OVER earlier)"
    after = f"(first_value({known_point}) OVER later)"
    interpolated = f"{before}[2] + ({after}[2] - {before}[2]) * (place - {before}[1]) / ({after}[1] - {before}[1])"
    return f"coalesce({name}, {interpolated}, {before}[2], {after}[2]) AS {name}"


def fill_gaps_sql(source: str, order_by: str) -> str:
    """Build SQL that fills gaps in ``source`` and adds each rule's null count before filling."""
    forward_fills = (
        f"last_value({name} IGNORE NULLS) OVER recent AS {name}"
        for name in FORWARD_FILL_MEASURES
    )
    return f"""
    SELECT * EXCLUDE (place) REPLACE (
            {", ".join(forward_fills)}, {", ".join(map(_interpolate_sql, INTERPOLATED_MEASURES))},
            coalesce(proton_flux_10mev, 0) AS proton_flux_10mev),
        {_null_count_sql(FORWARD_FILL_MEASURES)} AS carried_gaps, {_null_count_sql(INTERPOLATED_MEASURES)} AS index_gaps,
        (proton_flux_10mev IS NULL)::int AS flux_gaps
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {order_by}) AS place
        FROM ({source}))
    WINDOW series AS (PARTITION BY station_id ORDER BY place),
        recent AS (series ROWS 6 PRECEDING), earlier AS (series ROWS UNBOUNDED PRECEDING),
        later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    """


def percentile_sql(value: str, quantile: str) -> str:
    """Build a SQL aggregate for an interpolated percentile, using exact decimals for the rank."""
    sorted_values = f"list_sort(list({value}) FILTER ({value} IS NOT NULL))"
    rank = f"({quantile} * (count({value}) - 1))"
    lower, upper = (
        f"{sorted_values}[1 + {round_fn}({rank})::bigint]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({rank} % 1)::double)"


def _winsorize_sql(source: str) -> str:
    bounds = (
        f"[{percentile_sql(m, '0.01')}, {percentile_sql(m, '0.99')}] AS {m}_ends"
        for m in MEASURES
    )
    clipped = (
        f"CASE WHEN {m} < {m}_ends[1] THEN {m}_ends[1] WHEN {m} > {m}_ends[2] THEN {m}_ends[2] "
        f"ELSE {m} END AS {m}"
        for m in MEASURES
    )
    outlier_conditions = (
        f"coalesce({m} NOT BETWEEN {m}_ends[1] AND {m}_ends[2], false)"
        for m in MEASURES
    )
    return f"""
    WITH unclipped AS MATERIALIZED ({source})
    SELECT unclipped.* REPLACE ({", ".join(clipped)}),
        {" + ".join(f"{condition}::int" for condition in outlier_conditions)} AS clipped_count
    FROM unclipped JOIN (SELECT {", ".join(bounds)} FROM unclipped) ON true
    """


def cleaned(source: str, order_by: str) -> str:
    """Build SQL that applies all five cleaning rules to ``source``."""
    filtered_sql = f"SELECT * FROM ({fill_gaps_sql(source, order_by)}) WHERE {_null_count_sql(MEASURES)} < 12"
    helper_columns = "carried_gaps, index_gaps, flux_gaps, clipped_count"
    return f"SELECT * EXCLUDE ({helper_columns}) FROM ({_winsorize_sql(filtered_sql)})"


_FINITE = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASURES
)

RECEIVED_READINGS = f"""
SELECT DISTINCT {_KEYS}, received_at, {_FINITE} FROM wind_readings WHERE ts IS NOT NULL
"""
DISTINCT_READINGS = f"SELECT * EXCLUDE (received_at) FROM ({RECEIVED_READINGS})"
FILLED_READINGS = fill_gaps_sql(DISTINCT_READINGS, "ts, reading_id")
CLEANED_READINGS = cleaned(DISTINCT_READINGS, "ts, reading_id")
WINSORIZED_READINGS = _winsorize_sql(DISTINCT_READINGS)

_UNPIVOTED_READINGS = (
    f"({DISTINCT_READINGS}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({_MEASURES}))"
)

FIRST_READINGS = f"""
SELECT station_id, ts, reading_id, received_at, {_MEASURES},
    count(*) OVER (PARTITION BY station_id, ts) - 1 AS dropped_readings
FROM ({RECEIVED_READINGS})
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at, reading_id) = 1
"""

MISSING_VALUE_PROFILE = f"""
SELECT *,
    CASE WHEN missing_pct > 50 THEN 'high' WHEN missing_pct > 20 THEN 'medium'
        WHEN missing_pct > 0 THEN 'low' ELSE 'none' END AS band,
    (row_number() OVER (ORDER BY missing_count DESC, feature))::int AS position
FROM (SELECT feature, count(*) - count(value) AS missing_count, count(value) AS present_count,
        100 * (count(*) - count(value)) / count(*) AS missing_pct
    FROM {_UNPIVOTED_READINGS} GROUP BY ALL)
"""

FORWARD_FILLED_READINGS = f"""
SELECT {_KEYS}, {", ".join(FORWARD_FILL_MEASURES)}, carried_gaps - {_null_count_sql(FORWARD_FILL_MEASURES)} AS filled_count
FROM ({FILLED_READINGS})
"""

INTERPOLATED_INDICES = (
    f"SELECT {_KEYS}, {', '.join(INTERPOLATED_MEASURES)} FROM ({FILLED_READINGS})"
)

DENSE_READINGS = f"""
SELECT *, {_null_count_sql(MEASURES)} AS null_count
FROM (SELECT * REPLACE (coalesce(proton_flux_10mev, 0) AS proton_flux_10mev)
    FROM ({DISTINCT_READINGS}))
WHERE null_count <= 11
"""

WINSOR_BOUNDS = f"""
WITH cells AS (FROM {_UNPIVOTED_READINGS}),
bounds AS (
    SELECT feature, count(value) AS value_count, {percentile_sql("value", "0.01")} AS lower_bound,
        {percentile_sql("value", "0.99")} AS upper_bound
    FROM cells GROUP BY feature)
SELECT bounds.*, count(*) FILTER (value < lower_bound) AS below_count,
    count(*) FILTER (value > upper_bound) AS above_count
FROM bounds JOIN cells USING (feature) GROUP BY ALL
"""

PHYSICAL_RANGE_COUNTS = f"""
WITH ranges(feature, low, high) AS (VALUES
    ('sw_speed', 200e0, 1000e0), ('proton_density', 0.1, 100), ('imf_b_avg', 0, 50),
    ('temperature', 1e4, 1e7), ('kp_index', 0, 9), ('dst_index', -500, 100), ('ae_index', 0, 2500))
SELECT feature, low AS min_allowed, high AS max_allowed,
    count(*) FILTER (value < low) AS below_min, count(*) FILTER (value > high) AS above_max,
    count(*) FILTER (value BETWEEN low AND high) AS valid_count,
    count(*) - count(value) AS missing_count, 100 * valid_count / count(*) AS valid_pct
FROM (FROM {_UNPIVOTED_READINGS}) JOIN ranges USING (feature) GROUP BY feature, low, high
"""

CLEANING_SUMMARY = f"""
SELECT station_id, count(*) AS rows_before, count(*) FILTER (holes < 12) AS rows_after,
    100 * (rows_before - rows_after) / rows_before AS removed_pct,
    sum(carried_gaps - {_null_count_sql(FORWARD_FILL_MEASURES)})::bigint AS forward_filled,
    sum(index_gaps - {_null_count_sql(INTERPOLATED_MEASURES)})::bigint AS interpolated,
    sum(flux_gaps)::bigint AS zero_filled,
    coalesce(sum(holes) FILTER (holes < 12), 0)::bigint AS missing_cells,
    100 * missing_cells / nullif(19 * rows_after, 0) AS missing_pct
FROM (SELECT *, {_null_count_sql(MEASURES)} AS holes FROM ({FILLED_READINGS})) GROUP BY station_id
"""
