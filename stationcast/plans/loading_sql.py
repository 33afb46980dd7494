"""DuckDB reference SQL for the ``loading`` queries that do not require a CSV reader."""

from stationcast.plans.common_sql import (
    SERIES_WINDOW,
    expand_template,
    parse_exact_time,
    number,
)

_MEASUREMENT_COLUMNS = (
    "temp",
    "pressure",
    "wind_speed",
    "visibility",
    "humidity",
    "wind_dir",
)
_PREVIEW_COLUMNS = ("wind_dir", "wind_speed", "visibility", "temp", "pressure")

_TYPED_READINGS = f"""(
SELECT row_id, station, {parse_exact_time("datetime")} AS datetime,
       {expand_template(number("{0}") + " AS {0}", _MEASUREMENT_COLUMNS)}
FROM text_observations)"""

COERCE_OBSERVATIONS = f"SELECT * FROM {_TYPED_READINGS} WHERE datetime IS NOT NULL"

DATASET_SUMMARY = f"""
SELECT station, count(datetime) AS n_rows, count(*) - count(datetime) AS n_undated,
       min(datetime) AS first_time, max(datetime) AS last_time
FROM {_TYPED_READINGS} GROUP BY station
"""

PREVIEW_OBSERVATIONS = f"""
SELECT station, row_number() OVER ({SERIES_WINDOW}) - 1 AS idx, obs_id, datetime,
       {expand_template("{0}", _PREVIEW_COLUMNS)}
FROM observations WHERE {expand_template("isfinite({0})", _PREVIEW_COLUMNS, " AND ")} QUALIFY idx < 5
"""
