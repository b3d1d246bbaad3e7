"""DuckDB SQL for the warehouse and its star schema."""

from sunwake.plans.cleaning_sql import DISTINCT_READINGS

CLASS_NAMES = "['No Flare', 'A', 'B', 'C', 'M', 'X']"

WIND_CATEGORIES = """
CASE WHEN sw_speed < 350 THEN 'Slow' WHEN sw_speed < 500 THEN 'Moderate'
    WHEN sw_speed >= 500 THEN 'Fast' ELSE 'Unknown' END AS speed_category,
CASE WHEN proton_density < 8 THEN 'Low' WHEN proton_density < 16 THEN 'Medium'
    WHEN proton_density >= 16 THEN 'High' ELSE 'Unknown' END AS density_category,
CASE WHEN bz_gse < -2 THEN 'Southward' WHEN bz_gse <= 2 THEN 'Neutral'
    WHEN bz_gse > 2 THEN 'Northward' ELSE 'Unknown' END AS bz_polarity
"""


def _nearest_hour_sql(time_col: str) -> str:
    micros_since_midnight = (
        f"(epoch_us({time_col}) - epoch_us({time_col}::date::timestamp))"
    )
    return f"{time_col}::date + to_hours(round_even({micros_since_midnight} / 3.6e9, 0)::bigint)"


def hourly_flares_sql(reports_sql: str) -> str:
    """Return SQL that aggregates flare reports by station and hour."""
    return f"""
    SELECT station_id, {_nearest_hour_sql("start_time")} AS hour_ts,
        {CLASS_NAMES}[max(code) + 1] AS flare_class_letter, max(code) AS severity,
        max(peak_flux) FILTER (isfinite(peak_flux)) AS peak_flux,
        coalesce(sum(duration) FILTER (isfinite(duration)), 0) AS duration,
        count(*) AS report_count
    FROM (SELECT *, list_position(['A', 'B', 'C', 'M', 'X'], upper(flare_class[1]))::int AS code
        FROM ({reports_sql}))
    WHERE start_time IS NOT NULL GROUP BY station_id, hour_ts
    """


def _round_readings_to_hour_sql(readings_sql: str) -> str:
    return f"SELECT * REPLACE ({_nearest_hour_sql('ts')} AS ts) FROM ({readings_sql})"


def join_flares_sql(readings_sql: str, reports_sql: str) -> str:
    """Return SQL that left-joins readings to hourly flare aggregates on station and hour."""
    return f"""
    SELECT r.*, peak_flux, duration, coalesce(flare_class_letter, 'No Flare') AS flare_class,
        coalesce(severity, 0) AS flare_class_encoded, (severity IS NOT NULL)::int AS has_flare
    FROM ({_round_readings_to_hour_sql(readings_sql)}) r
    LEFT JOIN ({hourly_flares_sql(reports_sql)}) h ON r.station_id = h.station_id AND ts = hour_ts
    """


HOURLY_FLARES = hourly_flares_sql("FROM flare_reports")
FLARE_WAREHOUSE = join_flares_sql(DISTINCT_READINGS, "FROM flare_reports")

MERGE_SUMMARY = f"""
WITH warehouse AS ({FLARE_WAREHOUSE}),
unmatched AS (
    SELECT station_id, count(*) AS hours
    FROM (SELECT station_id, hour_ts FROM ({HOURLY_FLARES}) WHERE severity > 0
        EXCEPT SELECT station_id, ts FROM warehouse)
    GROUP BY ALL)
SELECT station_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (has_flare = 1) AS flare_readings,
    count(*) FILTER (has_flare = 0) AS quiet_readings,
    coalesce(max(hours), 0) AS unmatched_flare_hours
FROM warehouse LEFT JOIN unmatched USING (station_id) GROUP BY station_id
"""

_LATE_REPORTS = "FROM flare_reports WHERE received_at - start_time > INTERVAL 2 HOURS"
_ON_TIME_REPORTS = (
    "FROM flare_reports WHERE received_at - start_time <= INTERVAL 2 HOURS"
)

WAREHOUSE_AFTER_LATE_FLARES = f"""
SELECT w.reading_id, w.station_id, w.ts, early.flare_class_encoded AS previous_class_encoded,
    w.flare_class_encoded, w.flare_class, w.peak_flux, w.duration,
    late.duration IS NOT NULL AS revised
FROM ({FLARE_WAREHOUSE}) w
JOIN ({join_flares_sql(DISTINCT_READINGS, _ON_TIME_REPORTS)}) early USING (reading_id)
JOIN ({join_flares_sql(DISTINCT_READINGS, _LATE_REPORTS)}) late USING (reading_id)
"""

_EVENT_ID = "row_number() OVER (ORDER BY ts, reading_id)"

STAR_FACTS = f"""
SELECT {_EVENT_ID} AS event_id, reading_id, station_id, ts, flare_class_encoded, sw_speed, bz_gse,
    imf_b_avg, proton_density, flow_pressure, kp_index, dst_index, ae_index, peak_flux, duration
FROM ({FLARE_WAREHOUSE})
"""

STAR_TIME_DIMENSION = f"""
SELECT {_EVENT_ID} AS time_id, ts, year(ts)::int AS year, month(ts)::int AS month,
    day(ts)::int AS day, hour(ts)::int AS hour, isodow(ts)::int - 1 AS day_of_week,
    quarter(ts)::int AS quarter, (isodow(ts) > 5)::int AS is_weekend,
    (month(ts) % 12 // 3)::int AS season
FROM ({FLARE_WAREHOUSE})
"""

STAR_WIND_DIMENSION = f"""
SELECT {_EVENT_ID} AS sw_id, reading_id, {WIND_CATEGORIES},
    CASE WHEN energy < 0.001 THEN 'Low' WHEN energy < 0.005 THEN 'Medium'
        WHEN energy >= 0.005 THEN 'High' ELSE 'Unknown' END AS energy_level
FROM (SELECT *, 0.5 * proton_density * sw_speed ** 2 / 1e6 AS energy FROM ({FLARE_WAREHOUSE}))
"""

STAR_ACTIVITY = f"""
SELECT year(ts)::int AS year, (month(ts) % 12 // 3)::int AS season, flare_class AS class_name,
    ['None', 'Minimal', 'Low', 'Moderate', 'High', 'Extreme'][flare_class_encoded + 1]
        AS severity_level,
    speed_category, bz_polarity, count(*) AS readings, avg(kp_index) AS mean_kp,
    min(dst_index) AS min_dst, max(peak_flux) AS max_peak_flux
FROM (SELECT *, {WIND_CATEGORIES} FROM ({FLARE_WAREHOUSE})) GROUP BY ALL
"""

STAR_JOINED = f"""
SELECT fact.*, times.* EXCLUDE (time_id, ts), winds.* EXCLUDE (sw_id, reading_id),
    {CLASS_NAMES}[flare_class_encoded + 1] AS class_name,
    ['None', 'Minimal', 'Low', 'Moderate', 'High', 'Extreme'][flare_class_encoded + 1]
        AS severity_level,
    ['Normal solar conditions', 'Background level', 'Minor flare', 'Small flare with minor effects',
        'Medium flare with radio blackouts', 'Major flare with widespread impacts']
        [flare_class_encoded + 1] AS description
FROM ({STAR_FACTS}) fact
JOIN ({STAR_TIME_DIMENSION}) times ON event_id = time_id
JOIN ({STAR_WIND_DIMENSION}) winds ON event_id = sw_id
"""
