"""DuckDB SQL for the exploratory analysis."""

from collections.abc import Iterable

from sunwake.operators.distributions import DISTRIBUTION_MEASURES
from sunwake.operators.statistics import BOX_MEASURES, KEY_MEASURES
from sunwake.operators.trends import TREND_MEASURES
from sunwake.plans.cleaning_sql import percentile_sql
from sunwake.plans.features_sql import ALL_FEATURES
from sunwake.plans.warehouse_sql import CLASS_NAMES
from sunwake.schema import LABEL, MEASURES


def _cells(columns: Iterable[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT sample_id, {LABEL}, '{name}' AS feature, {name}::double AS value "
        "FROM labeled_hours"
        for name in columns
    )


def _moments_sql(unpivoted_sql: str) -> str:
    return f"""
    SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS p50,
        quantile_cont(value, 0.75) AS p75, max(value) AS max_value,
        100 * (count(*) - count(value)) / count(*) AS missing_pct,
        if(min_value < max_value, avg(gap ** 3) / avg(gap ** 2) ** 1.5, NULL) AS skewness,
        if(min_value < max_value, avg(gap ** 4) / avg(gap ** 2) ** 2 - 3, NULL) AS kurtosis
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS gap FROM ({unpivoted_sql}))
    GROUP BY feature
    """


STATISTICAL_SUMMARY = _moments_sql(_cells((*MEASURES, LABEL)))

_UNPIVOTED_FEATURES = f"""
FROM (SELECT COLUMNS(* EXCLUDE (sample_id, station_id, ts))::double FROM ({ALL_FEATURES}))
UNPIVOT (value FOR feature IN (COLUMNS(*)))
"""

SKEWED_FEATURES = f"""
SELECT feature, mean, std, skewness FROM ({_moments_sql(_UNPIVOTED_FEATURES)}) WHERE abs(skewness) > 2
"""

CORRELATIONS = f"""
WITH cells AS ({_cells((*KEY_MEASURES, LABEL))}),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (sample_id))
SELECT feature_a, feature_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY feature_a, feature_b
"""

FLARE_CORRELATION_RANKING = f"""
SELECT feature_a AS feature, correlation,
    (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature_a))::int AS position
FROM ({CORRELATIONS}) WHERE feature_b = '{LABEL}' AND feature_a != feature_b
"""

_TRIMMED = f"""
WITH cells AS ({_cells(DISTRIBUTION_MEASURES)}),
bounds AS (
    SELECT feature, {percentile_sql("value", "0.01")} AS lower_bound,
        {percentile_sql("value", "0.99")} AS upper_bound
    FROM cells GROUP BY feature),
kept AS (
    SELECT feature, value FROM cells JOIN bounds USING (feature)
    WHERE value BETWEEN lower_bound AND upper_bound)
"""

TRIMMED_STATS = f"""
{_TRIMMED}
SELECT bounds.*, count(value) AS kept_count, avg(value) AS trimmed_mean,
    median(value) AS trimmed_median
FROM bounds LEFT JOIN kept USING (feature) GROUP BY ALL
"""


def histogram_sql(table: str, num_bins: int) -> str:
    """Build SQL for per-feature histograms of a table with ``feature`` and ``value`` columns."""
    return f"""
    WITH ranges AS (
        SELECT feature, count(*) AS total, avg(value) AS mean,
            min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            (max(value) + if(min(value) = max(value), 0.5, 0) - low) / {num_bins} AS width
        FROM {table} GROUP BY feature),
    placed AS (
        SELECT feature, least(floor((value - low) / width + 1e-9), {num_bins - 1})::int AS bin, value
        FROM {table} JOIN ranges USING (feature))
    SELECT feature, bin, low + bin * width AS bin_start, low + bin * width + width AS bin_end,
        count(value) AS value_count, count(value) / (total * width) AS density, mean
    FROM (SELECT *, unnest(range({num_bins}))::int AS bin FROM ranges)
    LEFT JOIN placed USING (feature, bin) GROUP BY feature, bin, low, width, total, mean
    """


DENSITY_HISTOGRAMS = (
    f"{_TRIMMED} SELECT * EXCLUDE (mean) FROM ({histogram_sql('kept', 50)})"
)

BOX_STATS_BY_FLARE_CLASS = f"""
WITH cells AS (
    FROM ({_cells(BOX_MEASURES)})
    WHERE value IS NOT NULL AND ({LABEL} > 0 OR (SELECT count(*) FROM labeled_hours) <= 1000)),
boxes AS (
    SELECT {LABEL}, feature, {percentile_sql("value", "0.25")} AS q1, median(value) AS median,
        {percentile_sql("value", "0.75")} AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM cells GROUP BY {LABEL}, feature),
judged AS (
    SELECT *, value BETWEEN q1 - reach AND q3 + reach AS inside
    FROM cells JOIN boxes USING ({LABEL}, feature))
SELECT {LABEL}, feature, count(*) AS value_count,
    least(q1, min(value) FILTER (inside)) AS whisker_low, q1, median, q3,
    greatest(q3, max(value) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM judged GROUP BY {LABEL}, feature, q1, median, q3
"""

_DAILY_COLUMNS = ", ".join(f"{name}_daily" for name in TREND_MEASURES)
_DAILY_MEANS = f"""
SELECT station_id, ts::date AS day, count(*) AS samples,
    {", ".join(f"avg({name}) AS {name}_daily" for name in TREND_MEASURES)}
FROM labeled_hours GROUP BY ALL
"""

DAILY_TRENDS = f"""
WITH days AS (
    SELECT station_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::date AS day
    FROM (SELECT station_id, min(ts)::date AS first_day, max(ts)::date AS last_day
        FROM labeled_hours GROUP BY ALL))
SELECT station_id, day, coalesce(samples, 0) AS sample_count, {_DAILY_COLUMNS},
    {", ".join(f"avg({name}_daily) OVER recent AS {name}_30d" for name in TREND_MEASURES)}
FROM days LEFT JOIN ({_DAILY_MEANS}) USING (station_id, day)
WINDOW recent AS (PARTITION BY station_id ORDER BY day ROWS 29 PRECEDING)
"""

STORM_DAYS = f"""
SELECT station_id, ts::date AS day, avg(dst_index) AS mean_dst, min(dst_index) AS min_dst,
    count(dst_index) AS dst_count, count(*) FILTER ({LABEL} >= 4) AS major_flares
FROM labeled_hours GROUP BY ALL HAVING mean_dst < -50
"""

MAJOR_FLARE_TIMELINE = f"""
SELECT sample_id, station_id, ts, {CLASS_NAMES}[{LABEL} + 1] AS flare_class, {_DAILY_COLUMNS}
FROM (SELECT *, ts::date AS day FROM labeled_hours WHERE {LABEL} >= 4)
JOIN ({_DAILY_MEANS}) USING (station_id, day)
"""
