"""DuckDB reference SQL for the ``collection`` queries."""

from stationcast.plans.common_sql import parse_exact_time

_IS_REPORT = "contains(raw_metar, 'METAR') AND contains(raw_metar, station)"

_LINES = """(
SELECT * EXCLUDE (body), unnest(string_split(body, chr(10))) AS raw_metar,
       (generate_subscripts(string_split(body, chr(10)), 1) - 1)::INTEGER AS line_no,
       chunk_start::VARCHAR AS date_range
FROM report_pages)"""

_IS_LATEST_PAGE = """page_id IN (
SELECT page_id FROM report_pages WHERE body IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY request_id, chunk_start ORDER BY fetched_at DESC, page_id DESC) = 1)"""

STATION_REPORTS = f"(SELECT * FROM {_LINES} WHERE {_IS_REPORT})"
LATEST_PAGES = f"(SELECT * FROM report_pages WHERE {_IS_LATEST_PAGE})"
LATEST_REPORTS = f"(SELECT * FROM {STATION_REPORTS} WHERE {_IS_LATEST_PAGE})"

DATE_CHUNKS = """
SELECT request_id, station, (days // 30)::INTEGER AS chunk_no,
       start_date + days::INTEGER AS chunk_start, least(end_date, chunk_start + 30) AS chunk_end,
       chunk_start::TIMESTAMP AS from_time, chunk_end + INTERVAL 23 HOUR AS to_time
FROM (SELECT *, unnest(range(0, end_date - start_date, 30)) AS days FROM backfill_requests)
"""

PENDING_CHUNKS = f"""
SELECT request_id, c.station, chunk_start, chunk_end,
       count(page_id) AS n_attempts, max(fetched_at) AS last_attempt
FROM ({DATE_CHUNKS}) c LEFT JOIN report_pages USING (request_id, chunk_start)
GROUP BY ALL HAVING count(body) = 0
"""

COLLECT_REPORTS = f"""
SELECT request_id, station, date_range, line_no, raw_metar
FROM ({DATE_CHUNKS}) JOIN (SELECT * EXCLUDE (station) FROM {_LINES}) USING (request_id, chunk_start)
WHERE {_IS_REPORT} AND {_IS_LATEST_PAGE}
"""

CHUNK_COUNTS = f"""
WITH counted AS (
    SELECT request_id, c.station, date_range, count(line_no) AS n_reports
    FROM (SELECT *, chunk_start::VARCHAR AS date_range FROM ({DATE_CHUNKS})) c
    LEFT JOIN ({COLLECT_REPORTS}) USING (request_id, date_range) GROUP BY ALL)
SELECT * FROM counted
UNION ALL
SELECT request_id, r.station, 'total', coalesce(sum(n_reports), 0)::BIGINT
FROM backfill_requests r LEFT JOIN counted USING (request_id) GROUP BY 1, 2
"""

SAVE_PROGRESS = f"""
SELECT request_id, date_range, station, page_id, count(*) AS n_reports
FROM {LATEST_REPORTS} GROUP BY ALL
"""

ARCHIVE_LOOKUP = rf"""
WITH dated AS (
    SELECT station, chunk_start, regexp_extract(raw_metar, '\d{{12}}') AS digits,
           {parse_exact_time("digits", "%Y%m%d%H%M")} AS time, time::DATE AS day
    FROM {LATEST_REPORTS}),
answering AS (
    FROM dated WHERE year(time) BETWEEN 1678 AND 2261 AND day - chunk_start BETWEEN 0 AND 30)
SELECT request_id, r.station, count(time) AS n_lines, count(DISTINCT time) AS n_times,
       count(DISTINCT day) AS n_days, min(time) AS first_time, max(time) AS last_time
FROM backfill_requests r LEFT JOIN answering a
  ON a.station = r.station AND start_date < end_date AND day BETWEEN start_date AND end_date
GROUP BY ALL
"""

READ_PAGE_FILES = SCAN_PAGE_FILES = f"""
SELECT page_id, line_no, request_id, station, chunk_start, raw_metar AS line,
       {_IS_REPORT} AS is_kept
FROM {_LINES}
"""

REPORT_LINES = f"""
SELECT page_id, line_no, station, date_range, raw_metar, {_IS_REPORT} AS is_kept FROM {_LINES}
"""

FILTER_STATION_REPORTS = f"""
SELECT page_id, line_no, code AS station, raw_metar, code = l.station AS own_page
FROM {_LINES} l
JOIN (SELECT DISTINCT station AS code FROM backfill_requests WHERE station <> '')
  ON contains(raw_metar, code)
WHERE contains(raw_metar, 'METAR')
"""
