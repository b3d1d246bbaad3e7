"""DuckDB SQL for the engineered features."""

from collections.abc import Iterable

from sunwake.learning.classifier import CLASSIFIER_FEATURES
from sunwake.operators.features import (
    DELTAS,
    LAGS,
    ROLLING,
    WINDOW_FEATURES,
    WindowFeature,
)
from sunwake.plans.cleaning_sql import CLEANED_READINGS
from sunwake.plans.features import FLARE_PRECURSORS, SINGLE_SERIES_FEATURES
from sunwake.plans.warehouse_sql import join_flares_sql

_CALENDAR = """
year(ts)::int AS year, month(ts)::int AS month, day(ts)::int AS day, hour(ts)::int AS hour,
isodow(ts)::int - 1 AS day_of_week, dayofyear(ts)::int AS day_of_year, quarter(ts)::int AS quarter,
(isodow(ts) > 5)::int AS is_weekend, if(year(ts) < 2020, 24, 25) AS solar_cycle,
(month(ts) % 12 // 3)::int AS season
"""

PHYSICS_COLUMNS = """
0.5 * proton_density * sw_speed ** 2 / 1e6 AS solar_wind_energy,
sqrt(bx_gse ** 2 + by_gse ** 2 + bz_gse ** 2) AS imf_total,
abs(bz_gse) AS bz_magnitude,
if(bz_gse < 0, 1, 0) AS bz_negative,
if(bz_gse < 0, abs(bz_gse), 0) AS bz_southward_strength,
flow_pressure / nullif(proton_density + 1e-10, 0) AS temp_proxy,
1.67e-6 * proton_density * sw_speed ** 2 AS dynamic_pressure,
sw_speed * abs(bz_gse) * 1e-3 AS electric_field_calc,
if(bz_gse < 0, sw_speed ** 2 * abs(bz_gse) / 1e6, 0) AS epsilon,
sw_speed * proton_density AS speed_density_product,
bz_gse * sw_speed AS bz_speed_product,
imf_b_avg / nullif(sw_speed + 1e-10, 0) AS imf_speed_ratio
"""

_WINDOW_TEMPLATES = {
    "mean": "avg({source}) OVER ({series} ROWS {span} - 1 PRECEDING)",
    "std": "stddev_samp({source}) OVER ({series} ROWS {span} - 1 PRECEDING)",
    "lag": "lag({source}, {span}) OVER ({series})",
    "delta": "{source} - lag({source}, {span}) OVER ({series})",
}


def _window_columns_sql(features: Iterable[WindowFeature], window_spec: str) -> str:
    return ", ".join(
        f"{_WINDOW_TEMPLATES[feature.kind].format(series=window_spec, **feature._asdict())} AS {feature.name}"
        for feature in features
    )


def add_features_sql(source_sql: str, order_by: str) -> str:
    """Build SQL that adds all 90 features to the rows of ``source_sql``."""
    window_columns = _window_columns_sql(
        WINDOW_FEATURES.values(), f"PARTITION BY station_id ORDER BY {order_by}"
    )
    return f"SELECT *, {window_columns} FROM (SELECT *, {_CALENDAR}, {PHYSICS_COLUMNS} FROM ({source_sql}))"


ALL_FEATURES = add_features_sql("FROM labeled_hours", "ts, sample_id")
CALENDAR_FEATURES = f"SELECT sample_id, ts, {_CALENDAR} FROM labeled_hours"
PHYSICS_FEATURES = f"SELECT sample_id, {PHYSICS_COLUMNS} FROM labeled_hours"


def _select_features_sql(features: Iterable[WindowFeature]) -> str:
    names = ", ".join(feature.name for feature in features)
    return f"SELECT sample_id, station_id, ts, {names} FROM ({ALL_FEATURES})"


ROLLING_FEATURES = _select_features_sql(ROLLING)
LAG_FEATURES = _select_features_sql(LAGS)
DELTA_FEATURES = _select_features_sql(DELTAS)

SINGLE_SERIES_WINDOWS = f"""
SELECT sample_id, row_number() OVER (ORDER BY ts, sample_id) AS position,
    {_window_columns_sql(map(WINDOW_FEATURES.get, SINGLE_SERIES_FEATURES), "ORDER BY ts, sample_id")}
FROM labeled_hours
"""

_MEDIAN_FILLED = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) AS {name}"
    for name in CLASSIFIER_FEATURES[:-4]
)

CLASSIFIER_MATRIX = f"""
SELECT sample_id, flare_class_encoded, {_MEDIAN_FILLED}, hour, month, day_of_week, day_of_year
FROM ({ALL_FEATURES})
"""

CONDITIONS_BY_FLARE_CLASS = f"""
SELECT solar_cycle, flare_class_encoded, count(*) AS readings,
    count(DISTINCT station_id) AS stations,
    {", ".join(f"avg({name}) AS mean_{name}" for name in FLARE_PRECURSORS)}
FROM ({add_features_sql(join_flares_sql(CLEANED_READINGS, "FROM flare_reports"), "ts, reading_id")}) GROUP BY ALL
"""
