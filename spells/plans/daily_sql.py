"""Reference SQL (DuckDB dialect) stating what the jobs in ``daily`` return,
over tables registered as views under their own names. Tests compare each
job with its statement. Runs are labelled here with ``lag`` and a running
sum, a different method from the jobs' ordinal arithmetic.
"""

# Typed readings: trimmed station, time from one of three styles, numbers
# that match a plain decimal form and are finite.
CLEAN_READINGS = r"""
WITH src AS (
  SELECT *, nullif(trim(location, ' '), '') AS station_code,
    CASE
      WHEN regexp_full_match(dtg, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN replace(replace(replace(dtg, '-', ''), ':', ''), ' ', '')
      WHEN regexp_full_match(dtg, '\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN '20' || replace(replace(replace(dtg, '-', ''), ':', ''), ' ', '')
      WHEN regexp_full_match(dtg, '\d{14}') THEN dtg
    END AS compact,
    regexp_replace(tx_dryb_10, '^[\s\v]+|[\s\v]+$', '', 'g') AS tx_text,
    regexp_replace(tn_dryb_10, '^[\s\v]+|[\s\v]+$', '', 'g') AS tn_text
  FROM obs_raw
), typed AS (
  SELECT *,
    CASE WHEN compact IS NOT NULL
          AND CAST(substr(compact, 9, 2) AS INT) < 24
          AND CAST(substr(compact, 11, 2) AS INT) < 60
          AND CAST(substr(compact, 13, 2) AS INT) < 60
         THEN try_strptime(compact, '%Y%m%d%H%M%S') END AS ts,
    CASE WHEN regexp_full_match(tx_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(tx_text AS DOUBLE) END AS tx_value,
    CASE WHEN regexp_full_match(tn_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(tn_text AS DOUBLE) END AS tn_value
  FROM src
)
SELECT station_code AS station, ts, CAST(ts AS DATE) AS date,
  CASE WHEN isfinite(tx_value) THEN tx_value END AS tx,
  CASE WHEN isfinite(tn_value) THEN tn_value END AS tn
FROM typed
WHERE station_code IS NOT NULL AND ts IS NOT NULL
"""

DAILY_EXTREMES = f"""
SELECT station, date, max(tx) AS daily_max, min(tn) AS daily_min
FROM ({CLEAN_READINGS}) r
GROUP BY station, date
"""


def _runs(qualifies: str, special: str, extreme: str, days: str = DAILY_EXTREMES) -> str:
    return f"""
    WITH q AS (
      SELECT * FROM ({days}) d WHERE {qualifies}
    ), flagged AS (
      SELECT *, CASE WHEN lag(date) OVER (PARTITION BY station ORDER BY date) = date - INTERVAL 1 DAY
                     THEN 0 ELSE 1 END AS starts
      FROM q
    ), labelled AS (
      SELECT *, sum(starts) OVER (PARTITION BY station ORDER BY date ROWS UNBOUNDED PRECEDING) AS run_no
      FROM flagged
    )
    SELECT station, min(date) AS from_date, max(date) AS to_date, count(*) AS duration,
      CAST(count(*) FILTER (WHERE {special}) AS BIGINT) AS special_days,
      {extreme} AS extreme_temp
    FROM labelled GROUP BY station, run_no
    """


HOT_RUN_SUMMARY = _runs("daily_max >= 25.0", "daily_max >= 30.0", "max(daily_max)")
COLD_RUN_SUMMARY = _runs("daily_max < 0.0", "daily_min < -10.0", "min(daily_min)")

HEATWAVES = f"SELECT * FROM ({HOT_RUN_SUMMARY}) WHERE duration >= 5 AND special_days >= 3"
COLDWAVES = f"SELECT * FROM ({COLD_RUN_SUMMARY}) WHERE duration >= 5 AND special_days >= 3"



def _episodes(days: str) -> str:
    """Heatwaves and coldwaves of all stations in a table of days."""
    hot = _runs("daily_max >= 25.0", "daily_max >= 30.0", "max(daily_max)", days)
    cold = _runs("daily_max < 0.0", "daily_min < -10.0", "min(daily_min)", days)
    return f"""
    SELECT * FROM (
      SELECT station, 'heatwave' AS rule, from_date, to_date, duration, special_days, extreme_temp FROM ({hot})
      UNION ALL
      SELECT station, 'coldwave' AS rule, from_date, to_date, duration, special_days, extreme_temp FROM ({cold})
    ) WHERE duration >= 5 AND special_days >= 3
    """


EPISODES_ALL_STATIONS = _episodes(DAILY_EXTREMES)

EPISODES_MULTI_RULE = f"""
SELECT rule, station, from_date, to_date, duration, special_days, extreme_temp FROM ({EPISODES_ALL_STATIONS})
"""

EPISODE_CRITERIA = f"""
SELECT 'heatwave' AS rule, * FROM ({HOT_RUN_SUMMARY}) WHERE duration >= 5 AND special_days >= 3
UNION ALL
SELECT 'coldwave' AS rule, * FROM ({COLD_RUN_SUMMARY}) WHERE duration >= 5 AND special_days >= 3
"""

HOT_DAYS = f"SELECT * FROM ({DAILY_EXTREMES}) WHERE daily_max >= 25.0"
FREEZING_DAYS = f"SELECT * FROM ({DAILY_EXTREMES}) WHERE daily_max < 0.0"
TROPICAL_FLAG = f"SELECT station, date, daily_max, daily_max >= 30.0 AS is_tropical FROM ({DAILY_EXTREMES})"
HIGH_FROST_FLAG = f"SELECT station, date, daily_min, daily_min < -10.0 AS is_high_frost FROM ({DAILY_EXTREMES})"

QUALIFYING_DAY_ORDINAL = f"""
SELECT 'heatwave' AS rule, station, date,
  row_number() OVER (PARTITION BY station ORDER BY date) AS ordinal
FROM ({HOT_DAYS})
"""

DAILY_SERIES_SORTED = f"""
SELECT station, date, daily_max, daily_min,
  row_number() OVER (PARTITION BY station ORDER BY date) AS day_index
FROM ({DAILY_EXTREMES})
"""

_REPORT_DATE = "strftime({c}, '%-d %b %Y')"


def _report(episodes_sql: str, special: str, extreme: str, station: str = "04170_T_a") -> str:
    return f"""
    SELECT {_REPORT_DATE.format(c='from_date')} AS from_date,
      {_REPORT_DATE.format(c='to_date')} AS to_date_inc,
      duration AS duration_in_days,
      CAST(special_days AS INT) AS {special},
      round(extreme_temp, 1) AS {extreme}
    FROM ({episodes_sql}) WHERE station = '{station}'
    """


HEATWAVE_REPORT = _report(HEATWAVES, "number_of_tropical_days", "max_temperature")
COLDWAVE_REPORT = _report(COLDWAVES, "number_of_high_frost_days", "min_temperature")

EPISODE_COUNT = f"""
SELECT 'heatwave' AS rule, '04170_T_a' AS station, count(*) AS episodes
FROM ({HEATWAVES}) WHERE station = '04170_T_a'
"""

EPISODES_FIRST_N = f"""
SELECT CAST(row_number() OVER (ORDER BY from_date) AS INT) AS position, from_date, to_date, duration, special_days, extreme_temp
FROM ({HEATWAVES}) WHERE station = '04170_T_a'
ORDER BY from_date LIMIT 20
"""

EPISODES_SORTED = f"""
SELECT row_number() OVER (ORDER BY from_date, station, rule) AS position, *
FROM ({EPISODES_ALL_STATIONS})
"""

EPISODES_PER_YEAR = f"""
SELECT station, rule, CAST(year(from_date) AS INT) AS year, count(*) AS episodes, CAST(sum(duration) AS BIGINT) AS episode_days
FROM ({EPISODES_ALL_STATIONS}) GROUP BY ALL
"""

TOP_EXTREME_EPISODES = f"""
SELECT * FROM (
  SELECT rule, rank() OVER (PARTITION BY rule ORDER BY CASE WHEN rule = 'heatwave' THEN -extreme_temp ELSE extreme_temp END) AS rank,
    station, from_date, to_date, duration, special_days, extreme_temp
  FROM ({EPISODES_ALL_STATIONS}) WHERE extreme_temp IS NOT NULL
) WHERE rank <= 10
"""

EPISODES_WITH_STATION_INFO = f"""
SELECT e.*, s.name, s.lat, s.lon, s.elevation_m
FROM ({EPISODES_ALL_STATIONS}) e LEFT JOIN stations s ON s.station = e.station
"""

EPISODE_DAYS = f"""
SELECT e.station, e.rule, e.from_date, CAST(g.d AS DATE) AS date, d.daily_max, d.daily_min,
  coalesce(CASE WHEN e.rule = 'heatwave' THEN d.daily_max >= 30.0 ELSE d.daily_min < -10.0 END, false) AS is_special
FROM ({EPISODES_ALL_STATIONS}) e,
  generate_series(e.from_date, e.to_date, INTERVAL 1 DAY) AS g(d)
LEFT JOIN ({DAILY_EXTREMES}) d ON d.station = e.station AND d.date = CAST(g.d AS DATE)
"""

CONCURRENT_EPISODES = f"""
SELECT rule, CAST(g.d AS DATE) AS date, count(DISTINCT station) AS stations
FROM ({EPISODES_ALL_STATIONS}) e, generate_series(e.from_date, e.to_date, INTERVAL 1 DAY) AS g(d)
GROUP BY ALL
"""

STATION_EPISODE_SUMMARY = f"""
WITH st AS (SELECT DISTINCT station FROM ({DAILY_EXTREMES})),
grid AS (SELECT station, rule FROM st, (VALUES ('heatwave'), ('coldwave')) r(rule)),
e AS (SELECT * FROM ({EPISODES_ALL_STATIONS}))
SELECT g.station, g.rule, count(e.station) AS episodes, CAST(coalesce(sum(e.duration), 0) AS BIGINT) AS episode_days,
  max(e.duration) AS longest,
  CASE WHEN g.rule = 'heatwave' THEN max(e.extreme_temp) ELSE min(e.extreme_temp) END AS extreme,
  min(e.from_date) AS first_from
FROM grid g LEFT JOIN e ON e.station = g.station AND e.rule = g.rule
GROUP BY g.station, g.rule
"""

LONGEST_RUN_PER_STATION = f"""
WITH r AS (
  SELECT station, 'heatwave' AS rule, * EXCLUDE (station) FROM ({HOT_RUN_SUMMARY})
  UNION ALL
  SELECT station, 'coldwave' AS rule, * EXCLUDE (station) FROM ({COLD_RUN_SUMMARY})
)
SELECT * FROM r QUALIFY duration = max(duration) OVER (PARTITION BY station, rule)
"""

ANNUAL_EXTREMES = f"""
SELECT station, CAST(year(date) AS INT) AS year, count(*) AS days,
  max(daily_max) AS max_temp, arg_min(date, (-daily_max, date)) FILTER (WHERE daily_max IS NOT NULL) AS max_date,
  min(daily_min) AS min_temp, arg_min(date, (daily_min, date)) FILTER (WHERE daily_min IS NOT NULL) AS min_date
FROM ({DAILY_EXTREMES}) GROUP BY ALL
"""

SPECIAL_DAY_COUNTS = f"""
SELECT station, CAST(year(date) AS INT) AS year, count(*) AS days,
  count(*) FILTER (WHERE daily_max >= 25.0) AS hot_days,
  count(*) FILTER (WHERE daily_max >= 30.0) AS tropical_days,
  count(*) FILTER (WHERE daily_max < 0.0) AS freezing_days,
  count(*) FILTER (WHERE daily_min < -10.0) AS high_frost_days
FROM ({DAILY_EXTREMES}) GROUP BY ALL
"""

MONTHLY_CLIMATOLOGY = f"""
SELECT station, CAST(month(date) AS INT) AS month, avg(daily_max) AS mean_max, avg(daily_min) AS mean_min,
  count(daily_max) AS max_days, count(daily_min) AS min_days, count(DISTINCT year(date)) AS years
FROM ({DAILY_EXTREMES}) GROUP BY ALL
"""

MISSING_DAYS = f"""
SELECT station, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
  CAST(date - prev - 1 AS BIGINT) AS days
FROM (SELECT station, date, lag(date) OVER (PARTITION BY station ORDER BY date) AS prev FROM ({DAILY_EXTREMES}))
WHERE date - prev > 1
"""

DAILY_COVERAGE = f"""
SELECT station, date, count(DISTINCT ts) AS readings,
  count(DISTINCT ts) FILTER (WHERE tx IS NOT NULL) AS with_tx,
  count(DISTINCT ts) FILTER (WHERE tn IS NOT NULL) AS with_tn
FROM ({CLEAN_READINGS}) GROUP BY ALL
"""

DUPLICATE_READINGS = f"""
SELECT station, ts, count(*) AS copies,
  count(DISTINCT (coalesce(CAST(tx AS VARCHAR), 'null'), coalesce(CAST(tn AS VARCHAR), 'null'))) AS versions,
  count(DISTINCT (coalesce(CAST(tx AS VARCHAR), 'null'), coalesce(CAST(tn AS VARCHAR), 'null'))) > 1 AS conflicting,
  min(tx) AS tx_low, max(tx) AS tx_high
FROM ({CLEAN_READINGS}) GROUP BY ALL HAVING count(*) >= 2
"""

DAILY_DEDUP = """
SELECT station, date,
  max(daily_max) FILTER (WHERE NOT isnan(daily_max)) AS daily_max,
  min(daily_min) FILTER (WHERE NOT isnan(daily_min)) AS daily_min,
  count(*) AS copies,
  count(DISTINCT (coalesce(CAST(daily_max AS VARCHAR), 'null'), coalesce(CAST(daily_min AS VARCHAR), 'null'))) > 1 AS conflicting
FROM day_values GROUP BY ALL
"""

STATION_FILTER = "SELECT * FROM obs_raw WHERE trim(location, ' ') = '04170_T_a'"


def _ts(c: str) -> str:
    """SQL for a reading time: one of three styles, exact digits, valid ranges."""
    compact = f"""CASE
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN replace(replace(replace({c}, '-', ''), ':', ''), ' ', '')
      WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN '20' || replace(replace(replace({c}, '-', ''), ':', ''), ' ', '')
      WHEN regexp_full_match({c}, '\\d{{14}}') THEN {c} END"""
    return f"""CASE WHEN ({compact}) IS NOT NULL
      AND CAST(substr({compact}, 9, 2) AS INT) < 24 AND CAST(substr({compact}, 11, 2) AS INT) < 60
      AND CAST(substr({compact}, 13, 2) AS INT) < 60
      THEN try_strptime({compact}, '%Y%m%d%H%M%S') END"""


def _num(c: str) -> str:
    """SQL for a temperature: plain decimal text after trimming, finite."""
    t = f"regexp_replace({c}, '^[\\s\\v]+|[\\s\\v]+$', '', 'g')"
    v = f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


PARSE_MULTI_FORMAT_DATE = f"""
SELECT dtg, {_ts('dtg')} AS ts, CAST({_ts('dtg')} AS DATE) AS date
FROM (SELECT DISTINCT dtg FROM obs_raw WHERE dtg IS NOT NULL)
"""

SAFE_NUMERIC_CAST = f"""
SELECT raw_text, {_num('raw_text')} AS value FROM (
  SELECT tx_dryb_10 AS raw_text FROM obs_raw WHERE tx_dryb_10 IS NOT NULL
  UNION
  SELECT tn_dryb_10 FROM obs_raw WHERE tn_dryb_10 IS NOT NULL
)
"""

DROP_UNDATED = f"SELECT * FROM obs_raw WHERE ({_ts('dtg')}) IS NOT NULL"

# Every limit is tried by itself on a copy of the days.
EPISODE_LIMITS = f"""
WITH limits AS (
  SELECT 'heatwave' AS rule, unnest(range(200, 401)) AS t UNION ALL SELECT 'coldwave', unnest(range(-200, 51))
), q AS (
  SELECT station, rule, t, date, coalesce(CASE rule WHEN 'heatwave' THEN daily_max >= CAST(t + 50 AS DOUBLE) / 10
                                          ELSE daily_min < CAST(t - 100 AS DOUBLE) / 10 END, false) AS special
  FROM ({DAILY_DEDUP}) d JOIN limits
    ON CASE rule WHEN 'heatwave' THEN daily_max >= CAST(t AS DOUBLE) / 10 ELSE daily_max < CAST(t AS DOUBLE) / 10 END
), flagged AS (
  SELECT *, CASE WHEN lag(date) OVER key = date - INTERVAL 1 DAY THEN 0 ELSE 1 END AS starts
  FROM q WINDOW key AS (PARTITION BY station, rule, t ORDER BY date)
), labelled AS (
  SELECT *, sum(starts) OVER (PARTITION BY station, rule, t ORDER BY date ROWS UNBOUNDED PRECEDING) AS run_no FROM flagged
), runs AS (
  SELECT station, rule, t, count(*) AS days FROM labelled GROUP BY station, rule, t, run_no
  HAVING count(*) >= 5 AND count(*) FILTER (WHERE special) >= 3
)
SELECT station, rule, t AS limit_tenths, count(*) AS episodes, sum(days) AS episode_days, max(days) AS longest
FROM runs GROUP BY station, rule, t
"""

_TYPICAL = f"""
SELECT date, kind, quantile_disc(value, 0.5) AS typical FROM (
  SELECT DISTINCT station, ts, date, 'tx' AS kind, tx AS value FROM ({CLEAN_READINGS}) r WHERE tx IS NOT NULL
  UNION ALL
  SELECT DISTINCT station, ts, date, 'tn', tn FROM ({CLEAN_READINGS}) r WHERE tn IS NOT NULL
) GROUP BY date, kind
"""
_CHECKED = f"""
SELECT r.*, coalesce(abs(tx - x.typical) > 30, false) AS odd_tx, coalesce(abs(tn - n.typical) > 30, false) AS odd_tn
FROM ({CLEAN_READINGS}) r
LEFT JOIN ({_TYPICAL}) x ON x.date = r.date AND x.kind = 'tx' LEFT JOIN ({_TYPICAL}) n ON n.date = r.date AND n.kind = 'tn'
"""
_CHECKED_DAYS = f"""
SELECT station, date, max(tx) FILTER (WHERE NOT odd_tx) AS daily_max, min(tn) FILTER (WHERE NOT odd_tn) AS daily_min
FROM ({_CHECKED}) c GROUP BY station, date
"""
CHECKED_EPISODES = f"""
SELECT e.*, (SELECT count(DISTINCT ts) FROM ({_CHECKED}) c
             WHERE (odd_tx OR odd_tn) AND c.station = e.station AND c.date BETWEEN e.from_date AND e.to_date) AS set_aside
FROM ({_episodes(_CHECKED_DAYS)}) e
"""
