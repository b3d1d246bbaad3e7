"""DuckDB SQL for forecast evaluation metrics."""

_PAIRS = """
WITH pairs AS (
    SELECT forecaster, flare_class_encoded AS true_class, predicted_class
    FROM flare_forecasts JOIN labeled_hours USING (sample_id) WHERE predicted_class IS NOT NULL),
classes AS (
    SELECT forecaster, true_class AS code FROM pairs
    UNION SELECT forecaster, predicted_class FROM pairs),
scores AS (
    SELECT forecaster, code, count(*) FILTER (true_class = code) AS support,
        count(*) FILTER (true_class = code AND predicted_class = code) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted_class = code), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes JOIN pairs USING (forecaster) GROUP BY forecaster, code)
"""

FORECAST_CONFUSION = f"""
{_PAIRS}
SELECT a.forecaster, a.code AS true_class, b.code AS predicted_class,
    count(pairs.forecaster) AS pair_count,
    pair_count / nullif(a.support, 0) AS row_share
FROM scores a JOIN classes b USING (forecaster)
LEFT JOIN pairs ON pairs.forecaster = a.forecaster AND pairs.true_class = a.code
    AND pairs.predicted_class = b.code
GROUP BY a.forecaster, a.code, b.code, a.support
"""

FORECAST_CLASS_SCORES = f"""
{_PAIRS}
SELECT forecaster, code::varchar AS class_label, p AS precision_score, r AS recall_score,
    f AS f1_score, support
FROM scores
UNION ALL SELECT forecaster, 'macro avg', avg(p), avg(r), avg(f), sum(support)::bigint
FROM scores GROUP BY forecaster
UNION ALL SELECT forecaster, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support),
    sum(support)::bigint
FROM scores GROUP BY forecaster
"""

FORECASTER_COMPARISON = f"""
{_PAIRS}
SELECT forecaster, sum(support)::bigint AS pair_count, sum(hits) / sum(support) AS accuracy,
    wavg(p, support) AS weighted_precision, wavg(r, support) AS weighted_recall,
    wavg(f, support) AS weighted_f1
FROM scores GROUP BY forecaster
"""

FORECAST_ROC = """
WITH pairs AS (
    SELECT forecaster, flare_probability AS threshold, (flare_class_encoded > 0)::int AS flared,
        rank() OVER (PARTITION BY forecaster ORDER BY threshold)
            + (count(*) OVER (PARTITION BY forecaster, threshold) - 1) / 2 AS mid_rank
    FROM flare_forecasts JOIN labeled_hours USING (sample_id) WHERE isfinite(flare_probability)),
totals AS (
    SELECT forecaster, nullif(sum(flared), 0) AS flares, nullif(sum(1 - flared), 0) AS quiet,
        (sum(flared * mid_rank) - flares * (flares + 1) / 2) / (flares * quiet) AS auc
    FROM pairs GROUP BY forecaster)
SELECT DISTINCT forecaster, threshold, sum(flared) OVER above / flares AS true_positive_rate,
    sum(1 - flared) OVER above / quiet AS false_positive_rate, auc
FROM pairs JOIN totals USING (forecaster)
WINDOW above AS (PARTITION BY forecaster ORDER BY threshold DESC)
"""
