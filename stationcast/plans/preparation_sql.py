"""DuckDB reference SQL for the ``preparation`` queries that have exact results."""

from stationcast.operators.features import (
    CALENDAR,
    HORIZON_FEATURES,
    TARGETS,
    TREE_FEATURES,
)
from stationcast.plans import series_sql
from stationcast.plans.common_sql import (
    TIME_INDEX,
    SERIES_WINDOW,
    INDEXED_OBSERVATIONS,
    cuts,
    expand_template,
)

_TREE_INPUTS = ("temp", "pressure", "wind_speed", "humidity")
_COVARIATES = ("temp", "pressure", "wind_speed", "visibility", "humidity")
_VISIBILITY_INPUTS = (
    "visibility",
    "wind_speed",
    "temp",
    "dew_point",
    "humidity",
    "pressure",
)

_SPLIT_BOUNDS_BY_COUNT = f"(SELECT *, {cuts('n')} FROM {INDEXED_OBSERVATIONS})"
_SPLIT_BOUNDS_BY_LAST_IDX = f"(SELECT *, {cuts('n - 1')} FROM {INDEXED_OBSERVATIONS})"
_TARGET_SPLIT = (
    "CASE WHEN idx < a THEN 'train' WHEN idx < b THEN 'validation' ELSE 'test' END"
)
_SAMPLE_FRAME = "w ROWS BETWEEN 83 PRECEDING AND 12 PRECEDING"

_MEDIAN = "quantile_cont({0}, 0.5) FILTER (idx < a)"
_IQR = "quantile_cont({0}, 0.75) FILTER (idx < a) - quantile_cont({0}, 0.25) FILTER (idx < a)"
_SPREAD = f"CASE WHEN {_IQR} < 1e-9 THEN 1 ELSE {_IQR} END"
_ROBUST_FIT = f"{_MEDIAN} AS {{0}}_center, {_SPREAD} AS {{0}}_spread"
_SCALED = "({0} - {0}_center) / {0}_spread"

SPLIT_COUNTS = f"""
WITH sizes AS (
    SELECT station, count(temp + pressure + wind_speed + humidity) AS size, {cuts("size")}
    FROM {INDEXED_OBSERVATIONS} GROUP BY station)
SELECT station, size AS n, a AS train_cut, b AS validation_cut, len(range(83, a)) AS n_train,
       len(range(greatest(83, a), b)) AS n_validation, len(range(greatest(83, b), size)) AS n_test,
       n_train + n_validation AS n_fit
FROM sizes
"""

SPLIT_WITH_CONTEXT = f"""
WITH cut AS {_SPLIT_BOUNDS_BY_LAST_IDX}
SELECT obs_id, 'train' AS split, station, idx, false AS is_context FROM cut WHERE idx <= a
UNION ALL
SELECT obs_id, 'validation', station, idx, idx <= a FROM cut WHERE idx > a - 48 AND idx <= b
UNION ALL
SELECT obs_id, 'test', station, idx, idx <= b FROM cut WHERE idx > b - 48
"""

HOLDOUT_TAIL = f"""
SELECT obs_id, station, time_idx,
       hour(datetime)::INTEGER AS hour, month(datetime)::INTEGER AS month,
       temp - dew_point AS dew_diff,
       time_idx <= max(time_idx) OVER (PARTITION BY station) - 12 AS is_train
FROM {INDEXED_OBSERVATIONS}
"""

ROBUST_SCALE_FIT = expand_template(
    f"""SELECT station, '{{0}}' AS feature, count({{0}}) FILTER (idx < a) AS n_values,
               {_MEDIAN} AS center, {_SPREAD} AS spread
        FROM {_SPLIT_BOUNDS_BY_COUNT} GROUP BY station""",
    _TREE_INPUTS,
    " UNION ALL ",
)

ROBUST_SCALE = f"""
WITH cut AS {_SPLIT_BOUNDS_BY_COUNT}
SELECT obs_id, station, {expand_template(_SCALED + " AS {0}_scaled", _TREE_INPUTS)},
       CASE WHEN temp_scaled IS NOT NULL THEN temp END AS temp_restored
FROM cut
JOIN (SELECT station, {expand_template(_ROBUST_FIT, _TREE_INPUTS)} FROM cut GROUP BY 1) USING (station)
"""

GROUP_NORMALIZE = f"""
WITH fitted AS (
    SELECT station, avg(visibility) AS center,
           CASE count(DISTINCT visibility) WHEN 1 THEN 1 ELSE stddev_samp(visibility) END AS spread
    FROM {INDEXED_OBSERVATIONS} JOIN ({HOLDOUT_TAIL}) USING (obs_id, station) WHERE is_train GROUP BY station)
SELECT obs_id, station, center, spread, (visibility - center) / spread AS visibility_scaled
FROM {INDEXED_OBSERVATIONS} LEFT JOIN fitted USING (station)
"""

_STANDARDISED = """({0} - avg({0}) FILTER (idx <= a) OVER ()) /
    CASE WHEN min({0}) FILTER (idx <= a) OVER () = max({0}) FILTER (idx <= a) OVER () THEN 1
         ELSE stddev_pop({0}) FILTER (idx <= a) OVER () END AS {0}_scaled"""

STANDARDIZE_COVARIATES = f"""
SELECT obs_id, station, idx <= a AS is_train, {expand_template(_STANDARDISED, _COVARIATES)} FROM {_SPLIT_BOUNDS_BY_LAST_IDX}
"""

ENCODE_STATIC = """
SELECT obs_id, station, (dense_rank() OVER (ORDER BY station) - 1)::INTEGER AS station_index
FROM observations
"""

SLIDING_SAMPLES = f"""
SELECT station, idx AS target_idx, datetime AS target_time, {_TARGET_SPLIT} AS split,
       list([{expand_template("{0}", _TREE_INPUTS)}]::FLOAT[]) OVER ({_SAMPLE_FRAME}) AS x, temp AS label
FROM {_SPLIT_BOUNDS_BY_COUNT} WINDOW w AS ({SERIES_WINDOW}) QUALIFY idx >= 83
"""

TREE_TRAINING_SET = f"""
WITH cut AS (
    SELECT *, {cuts("count(*) OVER (PARTITION BY station)")} FROM ({series_sql.TREE_FEATURES}))
SELECT station, idx AS target_idx, obs_id, {_TARGET_SPLIT} AS split,
       flatten(list([{expand_template(_SCALED, TREE_FEATURES)}]::FLOAT[]) OVER ({_SAMPLE_FRAME})) AS x,
       {_SCALED.format("temp")} AS label
FROM cut
JOIN (SELECT station, {expand_template(_ROBUST_FIT, TREE_FEATURES)} FROM cut GROUP BY 1) USING (station)
WINDOW w AS ({SERIES_WINDOW}) QUALIFY idx >= 83
"""

HORIZON_WINDOWS = f"""
SELECT station, time_idx AS origin_idx,
       CASE WHEN time_idx + 6 <= a THEN 'train'
            WHEN time_idx >= a AND time_idx + 6 <= b THEN 'validation'
            WHEN time_idx >= b THEN 'test' END AS split,
       list([{expand_template("{0}", HORIZON_FEATURES)}]) OVER (w ROWS 47 PRECEDING) AS past,
       list([{expand_template("{0}", CALENDAR)}]) OVER ahead AS future_known,
       list([{expand_template("{0}", TARGETS)}]) OVER ahead AS future_targets,
       range(-48, 6)::INTEGER[] AS positions, 48 AS encoder_length
FROM (SELECT *, max(time_idx) OVER (PARTITION BY station) AS m, {cuts("m")}
      FROM ({series_sql.HORIZON_FEATURES}))
WINDOW w AS (PARTITION BY station ORDER BY time_idx),
       ahead AS (w ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING)
QUALIFY split IS NOT NULL AND time_idx BETWEEN 47 AND m - 6
"""

VISIBILITY_WINDOWS = f"""
WITH kept AS (
    SELECT *, {TIME_INDEX} AS time_idx, row_number() OVER ({SERIES_WINDOW}) - 1 AS idx
    FROM observations WHERE {expand_template("isfinite({0})", _VISIBILITY_INPUTS, " AND ")})
SELECT station, time_idx AS origin_idx,
       CASE WHEN time_idx <= max(time_idx) OVER whole - 24 THEN 'train'
            WHEN time_idx = max(time_idx) OVER whole - 12 THEN 'holdout' END AS split,
       list([{expand_template("{0}", _VISIBILITY_INPUTS)}, temp - dew_point])
           OVER (w ROWS 23 PRECEDING) AS past,
       list([time_idx, hour(datetime), month(datetime)]::DOUBLE[])
           OVER (w ROWS BETWEEN 23 PRECEDING AND 12 FOLLOWING) AS known,
       list(visibility) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS y_true
FROM kept WINDOW w AS ({SERIES_WINDOW}), whole AS (PARTITION BY station)
QUALIFY bool_and(time_idx = idx) OVER whole AND time_idx >= 23 AND split IS NOT NULL
"""

LAST_WINDOW = f"""
SELECT station,
       CASE WHEN idx = b - 6 AND idx >= a THEN 'validation'
            WHEN idx = n - 7 AND idx >= b THEN 'test' END AS split,
       idx AS origin_idx, datetime AS origin_time,
       list(temp) OVER (w ROWS 47 PRECEDING) AS past_temp,
       list(temp) OVER (w ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING) AS future_temp
FROM {_SPLIT_BOUNDS_BY_LAST_IDX} WINDOW w AS ({SERIES_WINDOW}) QUALIFY split IS NOT NULL AND idx >= 47
"""
