"""DuckDB SQL for the stored solar-wind regimes."""

from sunwake.learning.regimes import REGIME_FEATURES
from sunwake.plans.features_sql import PHYSICS_COLUMNS


def _format_per_feature(template: str) -> str:
    return ", ".join(template.format(name=name) for name in REGIME_FEATURES)


_SAMPLES = f"SELECT *, {PHYSICS_COLUMNS} FROM labeled_hours"
_FILLED = _format_per_feature("coalesce({name}, median({name}) OVER ()) AS {name}")
_SCALED = _format_per_feature(
    "if(min({name}) OVER () < max({name}) OVER (), "
    "({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER (), 0) AS {name}"
)

STANDARDIZED_FEATURES = f"""
SELECT sample_id, {_SCALED} FROM (SELECT sample_id, {_FILLED} FROM ({_SAMPLES}))
"""

_ASSIGNED = f"""
WITH points AS (SELECT sample_id, [{_format_per_feature("{name}")}] AS point FROM ({STANDARDIZED_FEATURES})),
centers AS (SELECT cluster_id, [{_format_per_feature("{name}")}] AS center FROM regime_centers),
nearest AS (
    SELECT *, list_distance(point, center) ** 2 AS squared_distance FROM points JOIN centers ON true
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY squared_distance, cluster_id) = 1),
assigned AS (
    SELECT *, CASE cluster_id WHEN 0 THEN 'Quiet Solar Wind' WHEN 1 THEN 'Moderate Solar Wind'
        WHEN 2 THEN 'Turbulent / Storm-Prone' ELSE 'Cluster ' || cluster_id END AS cluster_name
    FROM nearest JOIN ({_SAMPLES}) USING (sample_id))
"""

NEAREST_REGIMES = f"""
{_ASSIGNED} SELECT sample_id, cluster_id, cluster_name, squared_distance FROM assigned
"""

REGIME_PROFILES = f"""
{_ASSIGNED}
SELECT cluster_id, count(*) AS sample_count,
    100 * count(*) / (SELECT count(*) FROM labeled_hours) AS sample_pct,
    {_format_per_feature("avg({name}) AS {name}")}
FROM assigned GROUP BY cluster_id
"""

REGIME_FLARE_RATES = f"""
{_ASSIGNED}
SELECT cluster_id, cluster_name, count(*) AS sample_count,
    count(*) FILTER (flare_class_encoded > 0) AS flare_count,
    count(*) FILTER (flare_class_encoded >= 4) AS major_flares,
    100 * flare_count / sample_count AS flare_rate_pct
FROM assigned GROUP BY cluster_id, cluster_name
"""

REGIME_RADAR = f"""
WITH scaled AS (
    SELECT cluster_id, feature, min(mean) OVER regime AS low, max(mean) OVER regime AS high,
        if(low = high, 0 * mean, (mean - low) / (high - low)) AS scaled_value
    FROM ({REGIME_PROFILES}) UNPIVOT INCLUDE NULLS (mean FOR feature IN ({_format_per_feature("{name}")}))
    WINDOW regime AS (PARTITION BY cluster_id)),
ranked AS (
    SELECT feature, stddev_samp(scaled_value) AS spread, row_number() OVER (
        ORDER BY spread DESC NULLS LAST, list_position({list(REGIME_FEATURES)}, feature)) AS place
    FROM scaled GROUP BY feature)
SELECT cluster_id, feature, place::int AS position, scaled_value, spread
FROM scaled JOIN ranked USING (feature) WHERE place <= 8
"""

_CENTROID = ", ".join(
    f"avg(point[{index + 1}])" for index in range(len(REGIME_FEATURES))
)

REGIME_SEPARATION = f"""
{_ASSIGNED},
centroids AS (SELECT cluster_id, [{_CENTROID}] AS centroid FROM assigned GROUP BY cluster_id),
shapes AS (
    SELECT cluster_id, centroid, count(*) AS sample_count, sum(squared_distance) AS inertia,
        avg(list_distance(point, centroid)) AS scatter
    FROM assigned JOIN centroids USING (cluster_id) GROUP BY ALL),
ratios AS (
    SELECT a.cluster_id, a.sample_count, a.inertia, a.scatter, max(if(a.centroid = b.centroid, 0,
        (a.scatter + b.scatter) / list_distance(a.centroid, b.centroid))) AS worst_ratio
    FROM shapes a LEFT JOIN shapes b ON a.cluster_id != b.cluster_id GROUP BY ALL)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin FROM ratios
"""
