"""DuckDB SQL equivalents of the ``series`` queries, using one window partition per station."""

from stationcast.plans.common_sql import (
    TIME_INDEX,
    FOLLOWING_FRAME,
    SERIES_WINDOW,
    INDEXED_OBSERVATIONS,
    PRECEDING_FRAME,
    expand_template,
    interpolate_column,
)
from stationcast.plans.loading_sql import COERCE_OBSERVATIONS

_FILL_COLUMNS = ("temp", "pressure", "wind_speed", "visibility", "humidity")
_GRID_COLUMNS = (
    "visibility",
    "wind_speed",
    "temp",
    "dew_point",
    "humidity",
    "pressure",
)

_HOUR_ANGLE = "2 * pi() * hour(datetime) / 24"
_WEEK_ANGLE = "2 * pi() * (isodow(datetime) - 1) / 7"
_YEAR_ANGLE = "2 * pi() * dayofyear(datetime) / 365.25"
_YEAR_ANGLE_365 = "2 * pi() * dayofyear(datetime) / 365"
_SOLAR_ZENITH = f"acos(cos({_HOUR_ANGLE}) * cos(0.409 * sin({_YEAR_ANGLE} - 1.39))) / pi() AS solar_zenith_proxy"
_IS_WEEKEND = "(isodow(datetime) > 5)::DOUBLE AS is_weekend"

_MAGNUS = "humidity / 100 * 6.105 * exp(17.27 * temp / nullif(237.7 + temp, 0))"
_VAPOR_PRESSURE = f"CASE WHEN isfinite({_MAGNUS}) THEN {_MAGNUS} END"
_APPARENT_TEMP = f"temp + 0.33 * {_VAPOR_PRESSURE} - 4 AS apparent_temp"
_WIND_COMPONENTS = """-wind_speed * sin(radians(wind_dir)) AS wind_u,
           -wind_speed * cos(radians(wind_dir)) AS wind_v"""
_DEW_POINT = "temp - (100 - humidity) / 5 AS dewpoint_approx"

_DIFFERENCES = """
coalesce(temp - lag(temp) OVER w, 0) AS temp_diff_1,
coalesce(pressure - lag(pressure) OVER w, 0) AS pressure_diff_1,
coalesce(wind_speed - lag(wind_speed) OVER w, 0) AS wind_diff_1,
coalesce(lead(temp) OVER w - 2 * temp + lag(temp) OVER w, 0) AS temp_laplacian"""

_ROLLING = {
    f"temp_{stat}_{k}": f"""CASE WHEN count(temp) OVER (w ROWS {k - 1} PRECEDING) = {k}
                             THEN {agg_func}(temp) OVER (w ROWS {k - 1} PRECEDING) END"""
    for stat, agg_func in {
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
    }.items()
    for k in (6, 12, 24, 48)
}
_LAGS = {f"temp_lag_{k}": f"lag(temp, {k}) OVER w" for k in (1, 2, 6, 12)}


def _cyclical_encoding(name: str, angle: str) -> str:
    return f"sin({angle}) AS {name}_sin, cos({angle}) AS {name}_cos"


def _build_backfill_sql(
    select_list: str, column_exprs: dict[str, str], source: str
) -> str:
    derived_sql = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    backfill_sql = expand_template(
        f"first_value({{0}} IGNORE NULLS) OVER (w {FOLLOWING_FRAME}) AS {{0}}",
        column_exprs,
    )
    return f"""
    WITH derived AS (SELECT *, {derived_sql} FROM {source} WINDOW w AS ({SERIES_WINDOW}))
    SELECT {select_list}, {backfill_sql} FROM derived WINDOW w AS ({SERIES_WINDOW})"""


SERIES_INDEX = (
    f"SELECT obs_id, station, datetime, idx, time_idx FROM {INDEXED_OBSERVATIONS}"
)

FIND_GAPS = f"""
SELECT station, lag(time_idx) OVER w AS before_idx, time_idx AS after_idx,
       after_idx - before_idx - 1 AS n_missing,
       lag(max(datetime)) OVER w AS before_time, min(datetime) AS after_time
FROM {INDEXED_OBSERVATIONS} GROUP BY station, time_idx
WINDOW w AS (PARTITION BY station ORDER BY time_idx) QUALIFY n_missing > 0
"""

STATION_CONTINUITY = f"""
SELECT station, min(datetime) AS series_start, count(*) AS series_rows,
       bool_and(time_idx = idx) AS is_regular
FROM (SELECT *, {TIME_INDEX} AS time_idx, row_number() OVER ({SERIES_WINDOW}) - 1 AS idx
      FROM observations WHERE {expand_template("isfinite({0})", _GRID_COLUMNS, " AND ")})
GROUP BY station
"""

HALF_HOUR_GRID = f"""
WITH grid AS (
    SELECT station, min(datetime) AS start, unnest(range(max(time_idx) + 1)) AS time_idx
    FROM {INDEXED_OBSERVATIONS} GROUP BY station),
suppliers AS (
    SELECT * FROM {INDEXED_OBSERVATIONS} QUALIFY obs_id = max(obs_id) OVER (PARTITION BY station, time_idx))
SELECT station, time_idx, start + to_minutes(30 * time_idx) AS slot_time, obs_id,
       {expand_template(interpolate_column("{0}", "time_idx"), _GRID_COLUMNS)}
FROM grid LEFT JOIN suppliers USING (station, time_idx)
WINDOW w AS (PARTITION BY station ORDER BY time_idx)
"""

CALENDAR_FEATURES = f"""
SELECT obs_id, hour(datetime)::INTEGER AS hour, (isodow(datetime) - 1)::INTEGER AS weekday,
       dayofyear(datetime)::INTEGER AS day_of_year, month(datetime)::INTEGER AS month,
       {_cyclical_encoding("hour", _HOUR_ANGLE)}, {_cyclical_encoding("dow", _WEEK_ANGLE)}, {_cyclical_encoding("doy", _YEAR_ANGLE)},
       {_cyclical_encoding("doy365", _YEAR_ANGLE_365)}, {_IS_WEEKEND}, {_SOLAR_ZENITH}
FROM observations
"""

PHYSICAL_FEATURES = f"""
SELECT obs_id, {_VAPOR_PRESSURE} AS vapor_pressure, {_APPARENT_TEMP}, {_WIND_COMPONENTS}, {_DEW_POINT},
       temp - dew_point AS dew_diff
FROM {INDEXED_OBSERVATIONS}
"""

DIFFERENCE_FEATURES = f"""
SELECT obs_id, station, {_DIFFERENCES} FROM {INDEXED_OBSERVATIONS} WINDOW w AS ({SERIES_WINDOW})
"""

ROLLING_STATISTICS = _build_backfill_sql(
    "obs_id, station", _ROLLING, INDEXED_OBSERVATIONS
)

LAG_FEATURES = _build_backfill_sql("obs_id, station", _LAGS, INDEXED_OBSERVATIONS)

TEMPERATURE_TREND = f"""
SELECT obs_id, station, avg(temp) OVER (w ROWS 5 PRECEDING) AS short_mean,
       avg(temp) OVER (w ROWS 23 PRECEDING) AS long_mean, short_mean - long_mean AS temp_trend
FROM {INDEXED_OBSERVATIONS} WINDOW w AS ({SERIES_WINDOW})
"""

_FORWARD_BACKWARD_FILL = f"""last_value({{0}} IGNORE NULLS) OVER (w {PRECEDING_FRAME}) AS {{0}}_forward,
                  first_value({{0}} IGNORE NULLS) OVER (w {FOLLOWING_FRAME}) AS {{0}}_backward"""

FILL_MISSING = f"""
SELECT obs_id, station, {expand_template(_FORWARD_BACKWARD_FILL, _FILL_COLUMNS)} FROM {INDEXED_OBSERVATIONS} WINDOW w AS ({SERIES_WINDOW})
"""

INTERPOLATE_MISSING = f"""
SELECT obs_id, station, {expand_template(interpolate_column("{0}", "idx"), _FILL_COLUMNS)}
FROM {INDEXED_OBSERVATIONS} WINDOW w AS ({SERIES_WINDOW})
"""

TREE_FEATURES = _build_backfill_sql(
    f"""obs_id, station, datetime, row_number() OVER w - 1 AS idx,
        temp, {_APPARENT_TEMP}, pressure, wind_speed, humidity,
        {_cyclical_encoding("hr", _HOUR_ANGLE)}, {_cyclical_encoding("dow", _WEEK_ANGLE)}, {_cyclical_encoding("doy", _YEAR_ANGLE)}, {_SOLAR_ZENITH},
        {_DIFFERENCES}""",
    _ROLLING | _LAGS,
    "(FROM observations WHERE isfinite(COLUMNS('^(temp|pressure|wind_speed|humidity)$')))",
)

REFRESH_TREE_FEATURES = TREE_FEATURES

_INTERPOLATE_BY_ROW = interpolate_column("{0}", "time_idx")

HORIZON_FEATURES = f"""
WITH derived AS (
    SELECT *, row_number() OVER w - 1 AS time_idx, {_WIND_COMPONENTS}, {_DEW_POINT},
           avg(temp) OVER (w ROWS 5 PRECEDING) - avg(temp) OVER (w ROWS 23 PRECEDING) AS temp_trend
    FROM ({COERCE_OBSERVATIONS}) WINDOW w AS (PARTITION BY station ORDER BY datetime, row_id)),
filled AS (
    SELECT row_id, station, datetime, time_idx,
           {expand_template(_INTERPOLATE_BY_ROW, ("temp", "pressure", "wind_speed", "visibility"))},
           {_cyclical_encoding("hour", _HOUR_ANGLE)}, {_cyclical_encoding("dow", _WEEK_ANGLE)}, {_cyclical_encoding("doy", _YEAR_ANGLE_365)},
           {_IS_WEEKEND},
           {expand_template(_INTERPOLATE_BY_ROW, ("humidity", "wind_u", "wind_v", "temp_trend", "dewpoint_approx"))}
    FROM derived WINDOW w AS (PARTITION BY station ORDER BY time_idx))
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
"""
