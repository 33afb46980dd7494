"""DuckDB SQL batch queries that compute the final results of the ``streams`` queries."""

from stationcast.plans.collection_sql import STATION_REPORTS
from stationcast.plans.evaluation_sql import RANKING
from stationcast.plans.reports_sql import DECODE_REPORTS

STREAM_COLLECT_REPORTS = f"""
SELECT page_id, line_no, station, date_range, raw_metar FROM {STATION_REPORTS}
"""

STREAM_DECODE_REPORTS = f"SELECT DISTINCT * FROM ({DECODE_REPORTS})"

STREAM_CHUNK_COUNTS = """
SELECT station, date_range, count(*) AS n_lines, count(*) FILTER (raw_metar LIKE '%NIL%') AS n_nil,
       count(*) FILTER (coalesce(raw_metar, '') = '') AS n_empty, max(report_id) AS last_report_id
FROM raw_reports GROUP BY ALL
"""

STREAM_MERGE_OBSERVATIONS = """
SELECT station, datetime, obs_id, count(*) OVER same AS n_versions,
       wind_dir, wind_speed, visibility, temp, dew_point, humidity, pressure
FROM observations WINDOW same AS (PARTITION BY station, datetime)
QUALIFY obs_id = max(obs_id) OVER same
"""

STREAM_LAST_WINDOW = """
WITH latest AS (
    FROM observations WHERE isfinite(COLUMNS('^(temp|pressure|wind_speed|humidity)$'))
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY datetime DESC, obs_id DESC) <= 72)
SELECT station, count(*)::INTEGER AS n_rows,
       min(datetime) AS first_time, max(datetime) AS last_time,
       count(*) = 72 AS is_ready,
       list([temp, pressure, wind_speed, humidity] ORDER BY datetime, obs_id) AS x
FROM latest GROUP BY station
"""

STREAM_FIND_GAPS = """
SELECT station, lag(datetime) OVER (PARTITION BY station ORDER BY datetime) AS before_time,
       datetime AS after_time, date_sub('minute', before_time, after_time) AS gap_minutes
FROM observations QUALIFY after_time > before_time + INTERVAL 30 MINUTE
"""

STREAM_LEADERBOARD = RANKING

STREAM_HOURLY_MAE = """
SELECT model, hour(datetime)::INTEGER AS hour, count(*) AS n, avg(abs(y_pred - temp)) AS mae
FROM forecasts JOIN observations USING (obs_id) WHERE isfinite(y_pred) AND isfinite(temp)
GROUP BY ALL
"""
