"""Summaries of daily series and episodes: yearly and monthly statistics,
gaps, counts of special days, and episode statistics per station.

Each is a grouped aggregate over daily rows (one per station day, already
144 times smaller than the readings) or over episodes; none needs a join
with a large table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spells.functions.rules import COLDWAVE, HEATWAVE, Rule
from spells.operators.runs import RUN_COLUMNS


def annual_extremes(days: DataFrame) -> DataFrame:
    """Per station and calendar year: number of days, the highest daily
    maximum and the lowest daily minimum, each with the earliest date holding
    it (null when the year has no value)."""
    neg_day = -F.unix_date("date")
    hot = F.max(F.when(F.col("daily_max").isNotNull(), F.struct(F.col("daily_max").alias("v"), neg_day.alias("d"))))
    cold = F.min(F.when(F.col("daily_min").isNotNull(), F.struct(F.col("daily_min").alias("v"), F.unix_date("date").alias("d"))))
    agg = days.groupBy("station", F.year("date").alias("year")).agg(
        F.count("*").alias("days"), hot.alias("_hot"), cold.alias("_cold")
    )
    return agg.select(
        "station", "year", "days",
        F.col("_hot.v").alias("max_temp"),
        F.date_from_unix_date(-F.col("_hot.d")).alias("max_date"),
        F.col("_cold.v").alias("min_temp"),
        F.date_from_unix_date(F.col("_cold.d")).alias("min_date"),
    )


def special_day_counts(days: DataFrame, heat: Rule = HEATWAVE, cold: Rule = COLDWAVE) -> DataFrame:
    """Per station and year: days, hot, tropical, freezing and high-frost days
    under the preset thresholds."""
    return days.groupBy("station", F.year("date").alias("year")).agg(
        F.count("*").alias("days"),
        F.count_if(heat.qualifies.holds()).alias("hot_days"),
        F.count_if(heat.special.holds()).alias("tropical_days"),
        F.count_if(cold.qualifies.holds()).alias("freezing_days"),
        F.count_if(cold.special.holds()).alias("high_frost_days"),
    )


def monthly_climatology(days: DataFrame) -> DataFrame:
    """Per station and calendar month over all years: mean daily maximum and
    minimum, the number of values behind each mean, and the number of years.

    Two-level aggregate (station, month, year) then (station, month), so the
    distinct year count needs no separate distinct pass."""
    per_year = days.groupBy("station", F.month("date").alias("month"), F.year("date").alias("year")).agg(
        F.sum("daily_max").alias("s_max"), F.count("daily_max").alias("n_max"),
        F.sum("daily_min").alias("s_min"), F.count("daily_min").alias("n_min"),
    )
    agg = per_year.groupBy("station", "month").agg(
        F.sum("s_max").alias("s_max"), F.sum("n_max").alias("max_days"),
        F.sum("s_min").alias("s_min"), F.sum("n_min").alias("min_days"),
        F.count("*").alias("years"),
    )
    return agg.select(
        "station", "month",
        F.when(F.col("max_days") > 0, F.col("s_max") / F.col("max_days")).alias("mean_max"),
        F.when(F.col("min_days") > 0, F.col("s_min") / F.col("min_days")).alias("mean_min"),
        F.col("max_days").cast("bigint").alias("max_days"),
        F.col("min_days").cast("bigint").alias("min_days"),
        "years",
    )


def daily_max_percentiles(days: DataFrame, percentage: float = 0.9, accuracy: int = 10000) -> DataFrame:
    """Per station and calendar month: the number of non-null daily maxima and
    an approximate percentile of them (rank error about n / accuracy).
    ``percentile_approx`` keeps a bounded sketch per group, so a long history
    never has to be sorted in one task."""
    return (
        days.filter(F.col("daily_max").isNotNull())
        .groupBy("station", F.month("date").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("daily_max", percentage, accuracy).alias("p90"),
        )
    )


def missing_days(days: DataFrame) -> DataFrame:
    """Gaps in each station's daily series: maximal stretches of dates with
    no day row between the station's first and last date."""
    w = Window.partitionBy("station").orderBy("date")
    prev = F.lag("date").over(w)
    return (
        days.select("station", "date", prev.alias("prev"))
        .filter(F.datediff("date", "prev") > 1)
        .select(
            "station",
            F.date_add("prev", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "prev") - 1).cast("bigint").alias("days"),
        )
    )


def episodes_per_year(episodes_df: DataFrame) -> DataFrame:
    """Per station, rule and year of the start date: episodes and days."""
    return episodes_df.groupBy("station", "rule", F.year("from_date").alias("year")).agg(
        F.count("*").alias("episodes"), F.sum("duration").cast("bigint").alias("episode_days")
    )


def concurrent_episodes(episodes_df: DataFrame) -> DataFrame:
    """Per rule and date, the number of stations inside an episode. Episodes
    of one station and rule never overlap, so each station counts once."""
    return (
        episodes_df.select("rule", "station", F.explode(F.sequence("from_date", "to_date")).alias("date"))
        .groupBy("rule", "date")
        .agg(F.count("*").alias("stations"))
    )


def station_episode_summary(
    days: DataFrame, episodes_df: DataFrame, rules: Sequence[Rule] = (HEATWAVE, COLDWAVE)
) -> DataFrame:
    """Per station with days and per rule: episodes, episode days, longest,
    most extreme and first start; zero counts and nulls when there are none."""
    names = [r.name for r in rules]
    stations = days.select("station").distinct()
    grid = stations.select("station", F.explode(F.array(*[F.lit(n) for n in names])).alias("rule"))
    agg = episodes_df.groupBy("station", "rule").agg(
        F.count("*").alias("episodes"),
        F.sum("duration").cast("bigint").alias("episode_days"),
        F.max("duration").alias("longest"),
        F.max("extreme_temp").alias("_hi"),
        F.min("extreme_temp").alias("_lo"),
        F.min("from_date").alias("first_from"),
    )
    pick = None
    for r in rules:
        side = F.col("_hi") if r.hottest_first else F.col("_lo")
        pick = F.when(F.col("rule") == r.name, side) if pick is None else pick.when(F.col("rule") == r.name, side)
    return grid.join(agg, ["station", "rule"], "left").select(
        "station", "rule",
        F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
        F.coalesce("episode_days", F.lit(0)).cast("bigint").alias("episode_days"),
        "longest", pick.alias("extreme"), "first_from",
    )


def longest_runs(runs: DataFrame) -> DataFrame:
    """Per station and rule, the runs of greatest duration (all ties)."""
    w = Window.partitionBy("station", "rule")
    return (
        runs.withColumn("_longest", F.max("duration").over(w))
        .filter(F.col("duration") == F.col("_longest"))
        .select("station", "rule", *RUN_COLUMNS)
    )
