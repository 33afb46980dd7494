"""DuckDB reference SQL for the ``reports`` queries."""

from stationcast.plans.collection_sql import LATEST_PAGES, LATEST_REPORTS
from stationcast.plans.common_sql import expand_template, parse_exact_time

_MEASUREMENTS = "wind_dir, wind_speed, visibility, temp, pressure"

_FIELDS = r"""
regexp_extract(raw_metar, '\d{12}') AS digits,
TRY_CAST(regexp_extract(raw_metar, '(\d{3})(\d{2})KT', 1) AS INTEGER) AS wind_dir,
TRY_CAST(regexp_extract(raw_metar, '(\d{3})(\d{2})KT', 2) AS INTEGER) AS wind_speed,
TRY_CAST(regexp_extract(raw_metar, '[[:space:]](\d{4})[[:space:]]', 1) AS INTEGER) AS visibility,
TRY_CAST(regexp_extract(raw_metar, '(\d{2})/(\d{2})', 1) AS INTEGER) AS temp,
TRY_CAST(regexp_extract(raw_metar, '(\d{2})/(\d{2})', 2) AS INTEGER) AS dew_point,
TRY_CAST(regexp_extract(raw_metar, 'Q(\d{4})', 1) AS INTEGER) AS pressure,
coalesce(contains(raw_metar, 'NIL'), false) AS is_nil"""


def _build_decode_sql(source: str) -> str:
    return f"""(
    SELECT *, CASE WHEN year(time) BETWEEN 1678 AND 2261 THEN time END AS datetime,
           CASE WHEN coalesce(raw_metar, '') = '' THEN 'empty' WHEN is_nil THEN 'nil'
                WHEN digits = '' THEN 'no_time' WHEN datetime IS NULL THEN 'bad_time'
                WHEN wind_dir IS NULL THEN 'no_wind' WHEN visibility IS NULL THEN 'no_visibility'
                WHEN temp IS NULL THEN 'no_temp' WHEN pressure IS NULL THEN 'no_pressure'
           END AS reason
    FROM (SELECT *, {_FIELDS}, {parse_exact_time("digits", "%Y%m%d%H%M")} AS time FROM {source}))"""


_DECODED = _build_decode_sql("raw_reports")

DECODE_REPORTS = f"""
SELECT report_id, station, datetime, {_MEASUREMENTS} FROM {_DECODED} WHERE reason IS NULL
"""

DECODE_REPORT_FIELDS = f"""
SELECT report_id, station, is_nil, datetime, wind_dir, wind_speed, visibility, temp, dew_point,
       pressure
FROM {_DECODED}
"""

_SATURATION_PRESSURE = "6.105 * exp(17.27 * {0}::DOUBLE / (237.7 + {0}))".format

REPORTS_TO_OBSERVATIONS = f"""
SELECT report_id AS obs_id, station, datetime,
       {expand_template("{0}::DOUBLE AS {0}", ("wind_dir", "wind_speed", "visibility", "temp", "dew_point"))},
       CASE WHEN dew_point <= temp
            THEN 100 * {_SATURATION_PRESSURE("dew_point")} / ({_SATURATION_PRESSURE("temp")}) END AS humidity,
       pressure::DOUBLE AS pressure
FROM {_DECODED} WHERE NOT is_nil AND datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, datetime ORDER BY report_id DESC) = 1
"""

QUARANTINE_REPORTS = f"""
SELECT report_id, station, date_range, raw_metar, reason FROM {_DECODED} WHERE reason IS NOT NULL
"""

DECODE_YIELD = f"""
SELECT station, date_range, count(*) AS n_lines, count(*) FILTER (is_nil) AS n_nil,
       count(*) FILTER (NOT is_nil AND datetime IS NULL) AS n_undated,
       count(*) FILTER (NOT is_nil AND datetime IS NOT NULL AND reason IS NOT NULL) AS n_incomplete,
       count(*) FILTER (reason IS NULL) AS n_clean,
       count(DISTINCT datetime) FILTER (reason IS NULL) AS n_times
FROM {_DECODED} GROUP BY ALL
"""

PAGES_TO_OBSERVATIONS = f"""
SELECT page_id, line_no, station, datetime, {_MEASUREMENTS}
FROM {_build_decode_sql(LATEST_REPORTS)} WHERE reason IS NULL
"""

INGEST_REPORT = f"""
SELECT n_pages, n_failed, n_pages - n_failed - n_used AS n_superseded, n_used, n_lines, lines.*
FROM (SELECT count(*) AS n_pages, count(*) - count(body) AS n_failed FROM report_pages),
     (SELECT count(*) AS n_used,
             coalesce(sum(len(string_split(body, chr(10)))), 0)::BIGINT AS n_lines
      FROM {LATEST_PAGES}),
     (SELECT count(*) AS n_collected, count(*) FILTER (is_nil) AS n_nil,
             count(*) FILTER (NOT is_nil AND datetime IS NULL) AS n_undated,
             count(reason) FILTER (NOT is_nil AND datetime IS NOT NULL) AS n_incomplete,
             count(*) FILTER (reason IS NULL) AS n_clean,
             min(datetime) FILTER (reason IS NULL) AS first_time,
             max(datetime) FILTER (reason IS NULL) AS last_time
      FROM {_build_decode_sql(LATEST_REPORTS)}) lines
"""

MERGE_OBSERVATIONS = f"""
SELECT station, datetime, report_id, {_MEASUREMENTS} FROM ({DECODE_REPORTS})
QUALIFY row_number() OVER (PARTITION BY station, datetime ORDER BY report_id DESC) = 1
"""

NO_CHANGE_HOURLY_MAE = f"""
WITH targets AS (
    SELECT station, hour(datetime) AS hour,
           abs(temp - lag(temp, 12) OVER (PARTITION BY station ORDER BY datetime, report_id))
               AS miss
    FROM ({DECODE_REPORTS}) QUALIFY miss IS NOT NULL)
SELECT station, hour::INTEGER AS hour, count(miss) AS n, avg(miss) AS mae
FROM (SELECT station, unnest(range(24)) AS hour FROM (SELECT DISTINCT station FROM targets))
LEFT JOIN targets USING (station, hour) GROUP BY ALL
"""
