"""Reference SQL (DuckDB dialect) for operators on days and for jobs outside
``daily``; tests compare them with it."""

from spells.plans.daily_sql import DAILY_DEDUP, _episodes, _num, _ts

EPISODES_FROM_DAILY_ARCHIVE = _episodes(DAILY_DEDUP)

# Over a view ``days``: station, date, daily_max.
WARM_SPELLS = """
WITH known AS (
  SELECT station, date, daily_max,
    dayofyear(make_date(2001, month(date), CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END)) - 1 AS c
  FROM days WHERE daily_max IS NOT NULL
), near AS (
  SELECT station, daily_max, (c + s + 365) % 365 AS c FROM known, (SELECT unnest(range(-7, 8)) AS s)
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY station, c ORDER BY daily_max) AS up_to, count(*) OVER (PARTITION BY station, c) AS n FROM near
), limits AS (
  SELECT station, c, min(daily_max) AS most FROM ranked WHERE 10 * up_to >= 9 * n GROUP BY station, c
), flagged AS (
  SELECT station, date, daily_max, most, CASE WHEN lag(date) OVER (PARTITION BY station ORDER BY date) = date - INTERVAL 1 DAY THEN 0 ELSE 1 END AS starts
  FROM known JOIN limits USING (station, c) WHERE daily_max > most
), labelled AS (
  SELECT *, sum(starts) OVER (PARTITION BY station ORDER BY date ROWS UNBOUNDED PRECEDING) AS run_no FROM flagged
)
SELECT station, min(date) AS from_date, max(date) AS to_date, count(*) AS duration, max(daily_max) AS extreme_temp,
  avg(daily_max - most) AS mean_excess
FROM labelled GROUP BY station, run_no HAVING count(*) >= 5
"""

# Readings in the file of their own month.
_OWN_MONTH_DAYS = f"""
SELECT station, date, max(tx) AS daily_max, min(tn) AS daily_min FROM (
  SELECT nullif(trim(location, ' '), '') AS station, CAST({_ts('dtg')} AS DATE) AS date, {_num('tx_dryb_10')} AS tx, {_num('tn_dryb_10')} AS tn,
    year, month
  FROM obs_raw
) r WHERE station IS NOT NULL AND year(date) = year AND month(date) = month GROUP BY station, date
"""


def _notices(rule: str, qualifies: str, special: str, extreme: str) -> str:
    """The first day of each run on which it has lasted and is severe enough."""
    return f"""
    SELECT station, '{rule}' AS rule, from_date, min(date) AS notice_date, min(duration) AS duration,
      arg_min(special_days, date) AS special_days, arg_min(extreme_temp, date) AS extreme_temp
    FROM (
      SELECT station, date, min(date) OVER run AS from_date, count(*) OVER run AS duration,
        count(*) FILTER (WHERE {special}) OVER run AS special_days, {extreme} OVER run AS extreme_temp
      FROM (
        SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INT) AS anchor
        FROM ({_OWN_MONTH_DAYS}) d WHERE {qualifies}
      ) WINDOW run AS (PARTITION BY station, anchor ORDER BY date)
    ) WHERE duration >= 5 AND special_days >= 3 GROUP BY station, from_date
    """


STREAMING_EPISODE_NOTICES = f"""
SELECT * FROM ({_notices('heatwave', 'daily_max >= 25.0', 'daily_max >= 30.0', 'max(daily_max)')})
UNION ALL
SELECT * FROM ({_notices('coldwave', 'daily_max < 0.0', 'daily_min < -10.0', 'min(daily_min)')})
"""
