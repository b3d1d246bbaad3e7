"""DuckDB SQL for the OLAP operations: roll-up, drill-down, slice, dice, pivot and cube."""

from sunwake.plans.warehouse_sql import CLASS_NAMES, WIND_CATEGORIES

_FLARES = "labeled_hours WHERE flare_class_encoded > 0"
_CLASS = f"{CLASS_NAMES}[flare_class_encoded + 1] AS flare_class"
_YEARS = ", ".join(
    f"count(*) FILTER (year(ts) = {year}) AS y{year}" for year in range(2010, 2026)
)

FLARES_BY_MONTH_AND_YEAR = f"""
SELECT year(ts)::int AS year, month(ts)::int AS month, 'month' AS level, count(*) AS flare_count
FROM {_FLARES} GROUP BY ALL
UNION ALL SELECT year(ts)::int, 0, 'year', count(*) FROM {_FLARES} GROUP BY ALL
"""

FLARES_BY_MONTH_OF_2015 = f"""
SELECT month(ts)::int AS month, count(*) AS flare_count
FROM {_FLARES} AND year(ts) = 2015 GROUP BY ALL
"""

SLICE_OF_2020 = """
SELECT 2020 AS year, count(*) AS sample_count,
    count(*) FILTER (flare_class_encoded > 0) AS flare_count
FROM labeled_hours WHERE year(ts) = 2020
"""

MAJOR_FLARES_IN_FAST_WIND = f"""
SELECT sample_id, station_id, ts, {_CLASS}, sw_speed
FROM labeled_hours WHERE flare_class_encoded >= 4 AND sw_speed > 500
"""

FLARES_BY_CLASS_AND_YEAR = f"""
SELECT {_CLASS}, {_YEARS}, count(*) FILTER (year(ts) NOT BETWEEN 2010 AND 2025) AS other_years
FROM {_FLARES} GROUP BY ALL
"""

WIND_CONDITION_CUBE = f"""
SELECT coalesce(s.solar_cycle, 'All') AS solar_cycle,
    coalesce(s.speed_category, 'All') AS speed_category,
    coalesce(s.density_category, 'All') AS density_category,
    coalesce(s.bz_polarity, 'All') AS bz_polarity,
    count(*) AS sample_count, count(*) FILTER (flare_class_encoded > 0) AS flare_count,
    count(*) FILTER (flare_class_encoded >= 4) AS major_count,
    100 * flare_count / sample_count AS flare_rate_pct
FROM (SELECT *, if(year(ts) < 2020, '24', '25') AS solar_cycle, {WIND_CATEGORIES}
    FROM labeled_hours) s
GROUP BY CUBE (s.solar_cycle, s.speed_category, s.density_category, s.bz_polarity)
"""

FLARE_CLASS_SHARES = f"""
SELECT flare_class_encoded, {_CLASS}, count(*) AS sample_count,
    100 * count(*) / (SELECT count(*) FROM labeled_hours) AS pct_of_all,
    if(flare_class_encoded > 0, 100 * count(*) / (SELECT count(*) FROM {_FLARES}), NULL)
        AS pct_of_flares
FROM labeled_hours GROUP BY flare_class_encoded
"""
