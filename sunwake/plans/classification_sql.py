"""DuckDB reference SQL for training data preparation."""

BALANCED_CLASS_WEIGHTS = """
SELECT flare_class_encoded, count(*) AS sample_count,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM labeled_hours GROUP BY flare_class_encoded
"""

NEXT_DAY_OUTLOOKS = """
SELECT sample_id, station_id, ts,
    max((flare_class_encoded >= 4)::int) OVER (PARTITION BY station_id ORDER BY ts
        RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 24 HOURS FOLLOWING) AS major_ahead,
    max((flare_class_encoded >= 4)::int) OVER (PARTITION BY station_id ORDER BY ts
        RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW) AS major_before
FROM labeled_hours QUALIFY major_ahead IS NOT NULL AND year(ts) >= 2020
"""

NEXT_DAY_OUTLOOKS = """
SELECT now.sample_id, now.station_id, now.ts,
       max((near.flare_class_encoded >= 4)::INT) FILTER (near.ts > now.ts) AS major_ahead,
       max((near.flare_class_encoded >= 4)::INT) FILTER (near.ts <= now.ts) AS major_before
FROM labeled_hours now JOIN labeled_hours near ON near.station_id = now.station_id
 AND near.ts > now.ts - INTERVAL 24 HOURS AND near.ts <= now.ts + INTERVAL 24 HOURS
WHERE year(now.ts) >= 2020
GROUP BY ALL HAVING major_ahead IS NOT NULL
"""
