"""DuckDB reference SQL for the ``evaluation`` queries that have exact results."""

from stationcast.operators.features import TREE_FEATURES
from stationcast.plans.common_sql import (
    SERIES_WINDOW,
    INDEXED_OBSERVATIONS,
    expand_template,
)

_SCORABLE = """(
SELECT *, y_pred - y_true AS residual FROM forecasts WHERE isfinite(y_true) AND isfinite(y_pred))"""

_MATCHED_FORECASTS = f"""(
SELECT f.*, datetime, hour(datetime)::INTEGER AS hour, humidity
FROM {_SCORABLE} f JOIN {INDEXED_OBSERVATIONS} USING (obs_id))"""

_BEST_MODEL = f"(SELECT model FROM {_SCORABLE} GROUP BY model ORDER BY avg(abs(residual)), model LIMIT 1)"

_ERROR_METRICS = """
avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
CASE WHEN count(*) < 2 THEN NULL
     WHEN count(DISTINCT y_true) = 1 THEN bool_and(residual = 0)::DOUBLE
     ELSE 1 - sum(residual * residual) / (var_pop(y_true) * count(*)) END AS r2"""

_SMAPE = (
    "100 * avg(2 * abs(residual) / greatest(abs(y_true) + abs(y_pred), 0.001)) AS smape"
)

_HAS_TREND = "count(humidity) > 8 AND count(DISTINCT humidity) > 1"
_TREND = expand_template(
    f"CASE WHEN {_HAS_TREND} THEN regr_{{0}}(residual, humidity) END AS {{0}}",
    ("slope", "intercept"),
)

_FEATURE_WEIGHTS = f"""(
SELECT *, {list(TREE_FEATURES)}[pos % 36 + 1] AS name, (71 - pos // 36)::VARCHAR AS lag
FROM feature_weights WHERE isfinite(importance) AND pos BETWEEN 0 AND 2591)"""

RANKING = f"""
SELECT model, (row_number() OVER (ORDER BY avg(abs(residual)), model))::INTEGER AS place,
       count(*) AS n, {_ERROR_METRICS}, {_SMAPE}
FROM {_SCORABLE} GROUP BY model
"""

MODEL_LEADERBOARD = f"""
SELECT *, {expand_template("printf('%.3f', {0}) AS {0}_text", ("mae", "rmse", "r2", "smape"))} FROM ({RANKING})
"""

BEST_MODEL_BY_STATION = f"""
SELECT station, model, count(*) AS n, {_ERROR_METRICS}, {_SMAPE} FROM {_SCORABLE} GROUP BY station, model
QUALIFY row_number() OVER (PARTITION BY station ORDER BY mae, model) = 1
"""

BEST_MODEL_RESIDUALS = f"""
SELECT forecast_id, model, station, datetime, hour, humidity, residual, abs(residual) AS abs_error
FROM {_MATCHED_FORECASTS} WHERE model = {_BEST_MODEL}
"""

FORECAST_TAIL = f"""
SELECT station,
       (row_number() OVER w - 1 - greatest(count(*) OVER whole - 360, 0))::INTEGER AS point_no,
       model, forecast_id, datetime, y_true, y_pred
FROM {_MATCHED_FORECASTS} WHERE model = {_BEST_MODEL}
WINDOW w AS ({SERIES_WINDOW}, forecast_id), whole AS (PARTITION BY station) QUALIFY point_no >= 0
"""

HOURLY_MAE = f"""
SELECT model, station, hour::INTEGER AS hour, count(residual) AS n, avg(abs(residual)) AS mae
FROM (SELECT *, unnest(range(24)) AS hour FROM (SELECT DISTINCT model, station FROM {_MATCHED_FORECASTS}))
LEFT JOIN {_MATCHED_FORECASTS} USING (model, station, hour) GROUP BY ALL
"""

RESIDUAL_TREND = f"""
SELECT model, station, count(*) AS n, {_TREND}
FROM {_MATCHED_FORECASTS} WHERE humidity IS NOT NULL GROUP BY ALL
"""

RESIDUAL_TREND_LINE = f"""
SELECT model, point_no::INTEGER AS point_no, lo + (hi - lo) * point_no / 99 AS humidity,
       intercept + slope * humidity AS fitted
FROM (SELECT model, {_TREND}, min(humidity) AS lo, max(humidity) AS hi,
             unnest(range(100)) AS point_no
      FROM {_MATCHED_FORECASTS} GROUP BY model HAVING {_HAS_TREND})
"""

RESIDUAL_HISTOGRAM = f"""
WITH bins AS (
    SELECT model, CASE count(DISTINCT residual) WHEN 1 THEN 0.5 ELSE 0 END AS margin,
           min(residual) - margin AS lo, max(residual) + margin AS hi, unnest(range(48)) AS bin
    FROM {_SCORABLE} GROUP BY model)
SELECT model, bin::INTEGER AS bin_no, lo + bin * (hi - lo) / 48 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 48 AS bin_high,
       count(*) FILTER (least(47, floor(48 * (residual - lo) / (hi - lo))) = bin) AS n
FROM bins JOIN {_SCORABLE} USING (model) GROUP BY ALL
"""

SKILL_OVER_NO_CHANGE = f"""
SELECT model, station, count(*) AS n, avg(abs(residual)) AS mae,
       avg(abs(baseline - y_true)) AS baseline_mae, 1 - mae / nullif(baseline_mae, 0) AS skill
FROM {_SCORABLE}
JOIN (SELECT obs_id, lag(temp, 12) OVER ({SERIES_WINDOW}) AS baseline FROM observations) USING (obs_id)
WHERE isfinite(baseline) GROUP BY model, station
"""

TOP_FEATURES = f"""
SELECT model,
       (row_number() OVER (PARTITION BY model ORDER BY importance DESC, pos))::INTEGER AS place,
       pos, name || '_t-' || lag AS feature, importance, coalesce(model = {_BEST_MODEL}, false) AS is_best
FROM {_FEATURE_WEIGHTS} QUALIFY place <= 15
"""

IMPORTANCE_ROLLUP = f"""
WITH items AS (
    SELECT model, 'feature' AS axis, name AS item, importance FROM {_FEATURE_WEIGHTS}
    UNION ALL SELECT model, 'lag', lag, importance FROM {_FEATURE_WEIGHTS})
SELECT model, axis, item, sum(importance) AS importance,
       sum(importance) / nullif(any_value(total), 0) AS share
FROM items JOIN (SELECT model, sum(importance) AS total FROM {_FEATURE_WEIGHTS} GROUP BY 1) USING (model)
GROUP BY ALL
"""

BENCHMARK_DASHBOARD = f"""
WITH matched AS (FROM {_MATCHED_FORECASTS} WHERE model = {_BEST_MODEL}),
hours AS (
    SELECT hour, avg(abs(residual)) AS mae FROM range(24) h(hour) LEFT JOIN matched USING (hour)
    GROUP BY hour),
trend AS (SELECT {_TREND} FROM matched)
SELECT model, n, mae, rmse,
       (SELECT list(n ORDER BY bin_no)
        FROM ({RESIDUAL_HISTOGRAM}) WHERE model = {_BEST_MODEL}) AS histogram,
       (SELECT list(mae ORDER BY hour) FROM hours) AS hourly_mae,
       (SELECT slope FROM trend) AS slope, (SELECT intercept FROM trend) AS intercept,
       (SELECT coalesce(list(pos ORDER BY importance DESC, pos)[:15], []) FROM feature_weights
        WHERE model = {_BEST_MODEL} AND isfinite(importance)) AS top_positions
FROM ({RANKING}) WHERE place = 1
"""

EXPLODE_HORIZONS = """
WITH steps AS (
    SELECT *, unnest(generate_series(1, greatest(len(y_true), len(y_pred))))::INTEGER AS step
    FROM horizon_forecasts),
pairs AS (
    SELECT window_id, step, station, target, origin_time + to_minutes(30 * step) AS valid_time,
           CASE WHEN isfinite(y_true[step]) THEN y_true[step] END AS y_true,
           CASE WHEN isfinite(y_pred[step]) THEN y_pred[step] END AS y_pred
    FROM steps)
SELECT *, y_pred - y_true AS residual FROM pairs
"""

TARGET_METRICS = f"""
WITH scores AS (
    SELECT station, target, count(*) AS n, {_ERROR_METRICS} FROM ({EXPLODE_HORIZONS})
    WHERE residual IS NOT NULL AND target IN ('temp', 'pressure', 'wind_speed', 'visibility')
    GROUP BY station, target)
SELECT * FROM scores
UNION ALL
SELECT station, 'average', sum(n)::BIGINT, avg(mae), avg(rmse),
       CASE WHEN bool_and(r2 IS NOT NULL) THEN avg(r2) END
FROM scores GROUP BY station
"""

HORIZON_STEP_METRICS = f"""
SELECT target, step, count(*) AS n, avg(residual) AS bias, {_ERROR_METRICS}
FROM ({EXPLODE_HORIZONS}) WHERE residual IS NOT NULL GROUP BY target, step
"""

FORECAST_CONTEXT = f"""
SELECT forecast_id, model, station, idx AS target_idx, datetime AS target_time,
       hour(datetime)::INTEGER AS hour, humidity, origin_time,
       date_diff('microsecond', origin_time, datetime) // 60000000 AS lead_minutes,
       CASE WHEN isfinite(y_true) AND isfinite(y_pred) THEN y_pred - y_true END AS residual
FROM forecasts
JOIN (SELECT *, lag(datetime, 12) OVER ({SERIES_WINDOW}) AS origin_time FROM {INDEXED_OBSERVATIONS})
USING (station, obs_id)
"""
