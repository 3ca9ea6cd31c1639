"""Reference SQL (DuckDB dialect) for jobs over the landing log and over raw
rows by file month; tests compare the jobs in ``landing`` with it."""

LANDING_STATUS = """
SELECT archive, member, max(month) AS month,
  bool_or(status = 'done') AS landed,
  count(*) FILTER (WHERE status = 'started') AS attempts,
  count(*) FILTER (WHERE status = 'failed') AS failures,
  arg_max(status, (logged_at, CASE status WHEN 'done' THEN 3 WHEN 'failed' THEN 2 WHEN 'started' THEN 1 ELSE 0 END)) AS last_status,
  max(logged_at) AS last_at
FROM landing_log GROUP BY archive, member
"""

RESTART_PENDING_MONTHS = """
SELECT archive, member, max(month) AS month,
  max(logged_at) FILTER (WHERE status = 'started') AS last_started,
  bool_or(status = 'failed') AS failed
FROM landing_log GROUP BY archive, member
HAVING count(*) FILTER (WHERE status = 'started') > 0 AND count(*) FILTER (WHERE status = 'done') = 0
"""

MONTH_RANGE_FILTER = """
SELECT year, month, printf('%04d%02d', year, month) AS month_code, count(*) AS row_count
FROM obs_raw GROUP BY year, month
"""
