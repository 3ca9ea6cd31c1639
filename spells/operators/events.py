"""What episodes tell beyond a single station's list: records, region-wide
events, and how the episode table changes as files arrive."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spells.functions.rules import PRESETS, Rule
from spells.operators import runs

EPISODE_VALUES = ("to_date", "duration", "special_days", "extreme_temp")


def record_episodes(episodes: DataFrame, rules: Sequence[Rule] = PRESETS) -> DataFrame:
    """Episodes more extreme than all earlier ones of their station and rule,
    with ``previous_record``, null for the first. Equalling a record isn't one."""
    earlier = Window.partitionBy("station", "rule").orderBy("from_date").rowsBetween(Window.unboundedPreceding, -1)
    hot = F.col("rule").isin([r.name for r in rules if r.hottest_first])
    best = F.when(hot, F.max("extreme_temp").over(earlier)).otherwise(F.min("extreme_temp").over(earlier))
    beaten = F.when(hot, F.col("extreme_temp") > F.col("previous_record")).otherwise(F.col("extreme_temp") < F.col("previous_record"))
    return episodes.withColumn("previous_record", best).filter(F.col("previous_record").isNull() | beaten)


def regional_events(days: DataFrame, rules: Sequence[Rule] = PRESETS, share: float = 0.1) -> DataFrame:
    """Stretches of dates on which at least ``share`` of the reporting stations
    are in an episode: their dates, reach and most extreme temperature.

    ``days`` is read three times, so pass a stored table. Only one row a rule
    and date goes through the window that joins dates to events.
    """
    affected = runs.episode_days(runs.all_station_episodes(days, rules), days, rules)
    reporting = days.groupBy("date").agg(F.count("*").alias("reporting"))
    dates = affected.groupBy("rule", "date").agg(
        F.count("*").alias("affected"), F.max("daily_max").alias("hottest"), F.min("daily_min").alias("coldest")
    )
    wide = dates.join(reporting, "date").filter(F.col("affected") / F.col("reporting") >= share)
    number = F.row_number().over(Window.partitionBy("rule").orderBy("date"))
    wide = wide.withColumn("event", F.unix_date("date") - number)
    events = wide.groupBy("rule", "event").agg(
        F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count("*").alias("duration"),
        F.max("affected").alias("peak_stations"), F.max("hottest").alias("hottest"), F.min("coldest").alias("coldest"),
    )
    reach = affected.join(wide.select("rule", "date", "event"), ["rule", "date"]).groupBy("rule", "event").agg(
        F.count_distinct("station").alias("stations")
    )
    hot = F.col("rule").isin([r.name for r in rules if r.hottest_first])
    return events.join(reach, ["rule", "event"]).select(
        "rule", "from_date", "to_date", "duration", "stations", "peak_stations",
        F.when(hot, F.col("hottest")).otherwise(F.col("coldest")).alias("extreme_temp"),
    )


def day_versions(readings: DataFrame) -> DataFrame:
    """Each station day as known after each file month that changed it:
    ``station, date, daily_max, daily_min``, ``since`` (that month) and
    ``is_first``, whether the day was unknown before. ``readings`` carry the
    ``file_month`` that brought them."""
    monthly = readings.groupBy("station", "date", "file_month").agg(F.max("tx").alias("tx"), F.min("tn").alias("tn"))
    order = Window.partitionBy("station", "date").orderBy("file_month")
    known = monthly.select(
        "station", "date", F.col("file_month").alias("since"),
        F.max("tx").over(order).alias("daily_max"), F.min("tn").over(order).alias("daily_min"),
        F.row_number().over(order).alias("version"),
    )
    order = Window.partitionBy("station", "date").orderBy("since")
    value = F.struct("daily_max", "daily_min")
    changed = known.withColumn("same", value.eqNullSafe(F.lag(value).over(order))).filter("not same")
    return changed.select("station", "date", "daily_max", "daily_min", "since", (F.col("version") == 1).alias("is_first"))


CHANGE_SCHEMA = ("station string, rule string, file_month string, change string, from_day int, to_day int, duration long, "
                 "special_days long, extreme_temp double")


def _changes_of_series(rules: Sequence[Rule]) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Follows one station and rule through the file months.

    Only the surroundings of changed days are searched, up to the nearest days
    that end a run both before and after the change: no run crosses those."""
    by_name = {rule.name: rule for rule in rules}

    def follow(key: tuple, versions: pd.DataFrame) -> pd.DataFrame:
        station, rule = key[0], by_name[key[1]]
        extreme = np.fmax.reduce if rule.hottest_first else np.fmin.reduce
        before_first = int(versions["day"].min()) - 1
        days = bytearray(int(versions["day"].max()) - before_first + 2)  # 1 where a day qualifies
        qualifies, special, values = np.frombuffer(days, dtype=np.uint8), np.zeros(len(days), bool), np.full(len(days), np.nan)
        starts, episodes, found = [], {}, []
        for month, new in versions.sort_values("day").groupby("since", sort=True):
            at = new["day"].to_numpy() - before_first
            qualifies[at] |= new["qualifies"].to_numpy()
            surroundings, end = [], 0
            for day in at.tolist():
                if day >= end and days[day]:
                    begin, end = days.rfind(0, 0, day) + 1, days.find(0, day)
                    surroundings.append((begin, end))
            qualifies[at], special[at], values[at] = new["qualifies"], new["special"], new["extreme_value"]
            for begin, end in surroundings:
                now = {}
                edges = np.flatnonzero(np.diff(qualifies[begin:end], prepend=0, append=0)) + begin
                for first, after in edges.reshape(-1, 2).tolist():
                    severe = int(special[first:after].sum())
                    if after - first >= rule.min_days and severe >= rule.min_special:
                        now[first] = (after - 1 + before_first, after - first, severe, float(extreme(values[first:after])))
                low, high = bisect_left(starts, begin), bisect_left(starts, end)
                old = {first: episodes.pop(first) for first in starts[low:high]}
                starts[low:high] = now
                episodes |= now
                for first in old.keys() | now.keys():
                    change = "added" if first not in old else "removed" if first not in now else "changed"
                    if old.get(first) != now.get(first):
                        found.append((station, rule.name, month, change, first + before_first, *now.get(first, old.get(first))))
        return pd.DataFrame(found, columns=[field.split()[0] for field in CHANGE_SCHEMA.split(", ")])

    return follow


def episode_changes(versions: DataFrame, rules: Sequence[Rule] = PRESETS) -> DataFrame:
    """How the episode table differs after each file month from the one before:
    one row per month and episode that was added, removed or changed, from
    :func:`day_versions`. A group holds the day versions of one station and rule
    that matter: those that qualify, and later ones that no longer do."""
    tagged = runs.tagged_days(versions, rules, ("station", "since", "is_first")).filter("qualifies or not is_first")
    changes = tagged.withColumn("day", F.unix_date("date")).groupBy("station", "rule").applyInPandas(
        _changes_of_series(rules), CHANGE_SCHEMA
    )
    dates = {name: F.date_from_unix_date(day) for name, day in (("from_date", "from_day"), ("to_date", "to_day"))}
    return changes.withColumns(dates).select("file_month", "station", "rule", "from_date", "change", *EPISODE_VALUES)
