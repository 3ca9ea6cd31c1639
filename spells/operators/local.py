"""Temperatures measured against their surroundings: against what other
stations report on the same date, and against a station's own climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def typical_temperatures(readings: DataFrame) -> DataFrame:
    """Per date, the lower median of ``tx`` and of ``tn`` over all stations.
    A reading that was delivered several times counts once."""
    values = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("tx", "tn")))
    distinct = readings.select("station", "ts", "date", F.inline(values)).filter("value is not null").distinct()
    # Temperatures have few distinct values, so their counts stay small whatever the number of stations.
    median = F.expr("percentile_disc(0.5) within group (order by value)")
    found = distinct.groupBy("date", "kind").agg(median.alias("typical"))
    typical = {f"typical_{kind}": F.max(F.when(F.col("kind") == kind, F.col("typical"))) for kind in ("tx", "tn")}
    return found.groupBy("date").agg(*(column.alias(name) for name, column in typical.items()))


def with_contradicted(readings: DataFrame, most: float = 30.0) -> DataFrame:
    """Readings with ``contradicted_tx`` and ``contradicted_tn``: values more
    than ``most`` degrees from the typical one of their date, which are null in
    ``tx`` and ``tn``. The typical temperatures are found at once and kept, so
    that using the result several times doesn't find them again."""
    typical = typical_temperatures(readings).checkpoint()
    # One row a calendar date, so its size is bounded.
    rows = readings.join(F.broadcast(typical), "date", "left")
    odd = {f"contradicted_{kind}": F.when(F.abs(F.col(kind) - F.col(f"typical_{kind}")) > most, F.col(kind)) for kind in ("tx", "tn")}
    rows = rows.withColumns(odd)
    return rows.withColumns({kind: F.when(F.col(f"contradicted_{kind}").isNull(), F.col(kind)) for kind in ("tx", "tn")})


def with_set_aside(episodes: DataFrame, contradicted: DataFrame) -> DataFrame:
    """Episodes with ``set_aside``: at how many times between their first and
    last day the station had a value set aside."""
    times = contradicted.groupBy("station", "date").agg(F.count_distinct("ts").alias("times"))
    keys = ["station", "rule", "from_date"]
    dates = episodes.select(*keys, F.explode(F.sequence("from_date", "to_date")).alias("date"))
    found = dates.join(times, ["station", "date"]).groupBy(*keys).agg(F.sum("times").alias("set_aside"))
    return episodes.join(found, keys, "left").fillna(0, ["set_aside"])


#: Days of the calendar ring: 29 February counts as 28 February, and 1 January follows 31 December.
RING = 365


def warm_spells(days: DataFrame, share: float = 0.9, around: int = 7, min_days: int = 5) -> DataFrame:
    """Spells that are unusually warm for their station and season.

    A day is warm when it beats the station's own limit for its calendar day:
    the smallest of the maxima from ``around`` days before to as many after, in
    all years, that at least ``share`` of them don't exceed. Days without a
    maximum count as missing. ``days`` are read twice."""
    first = F.make_date(F.lit(2001), F.month("date"), F.least(F.dayofmonth("date"), F.when(F.month("date") == 2, 28).otherwise(31)))
    known = days.filter("daily_max is not null").select("station", "date", "daily_max", (F.dayofyear(first) - 1).alias("calendar_day"))
    near = F.explode(F.sequence(F.lit(-around), F.lit(around)))
    values = known.select("station", "daily_max", "calendar_day", near.alias("shift")).select(
        "station", "daily_max", F.pmod(F.col("calendar_day") + F.col("shift"), F.lit(RING)).alias("calendar_day")
    )
    limits = values.groupBy("station", "calendar_day").agg(
        F.expr(f"percentile_disc({share}D) within group (order by daily_max)").alias("limit")
    )
    warm = known.join(limits, ["station", "calendar_day"]).filter("daily_max > limit")
    run = F.unix_date("date") - F.row_number().over(Window.partitionBy("station").orderBy("date"))
    spells = warm.withColumn("run", run).groupBy("station", "run").agg(
        F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count("*").alias("duration"),
        F.max("daily_max").alias("extreme_temp"), F.avg(F.col("daily_max") - F.col("limit")).alias("mean_excess"),
    )
    return spells.filter(F.col("duration") >= min_days).drop("run")
