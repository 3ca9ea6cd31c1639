"""Notice of episodes while they are still running."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spells.functions.rules import PRESETS, Rule
from spells.operators import runs

#: A run as known so far, and the notice given of it.
OPEN_RUN_SCHEMA = ("rule string, station string, from_date date, to_date date, duration long, special_days long, extreme_temp double, "
                   "notice struct<notice_date: date, duration: long, special_days: long, extreme_temp: double>, is_new boolean")


def episode_notices(days: DataFrame, open_runs: DataFrame, rules: Sequence[Rule] = PRESETS) -> DataFrame:
    """Every run of new ``days`` together with what earlier days began.

    ``open_runs`` are rows of an earlier result whose run may go on. One row a
    run: its columns from its start to its last day so far, and ``notice``: the
    first day on which it met its rule's criteria, with the duration, special days and
    extreme up to then. ``is_new`` tells notices that these days bring."""
    by_run = Window.partitionBy("rule", "station", "run")
    tagged = runs.tagged_days(days, rules, ("station",)).filter("qualifies")
    ordinal = F.row_number().over(Window.partitionBy("rule", "station").orderBy("date"))
    tagged = tagged.withColumn("run", F.unix_date("date") - ordinal).withColumn("follows", F.date_sub(F.min("date").over(by_run), 1))
    before = open_runs.select("rule", "station", F.col("to_date").alias("follows"), F.struct(
        "from_date", "duration", "special_days", "extreme_temp", "notice").alias("earlier"))
    joined = tagged.join(before, ["rule", "station", "follows"], "left")
    so_far = by_run.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hot = F.col("rule").isin([r.name for r in rules if r.hottest_first])
    earlier = F.col("earlier.extreme_temp")
    grown = joined.select(
        "rule", "station", "run", "date", "earlier.notice", F.coalesce("earlier.from_date", F.date_add("follows", 1)).alias("from_date"),
        (F.count("*").over(so_far) + F.coalesce("earlier.duration", F.lit(0))).alias("duration"),
        (F.count_if("special").over(so_far) + F.coalesce("earlier.special_days", F.lit(0))).alias("special_days"),
        F.when(hot, F.greatest(F.max("extreme_value").over(so_far), earlier))
        .otherwise(F.least(F.min("extreme_value").over(so_far), earlier)).alias("extreme_temp"),
    )
    state = F.struct(F.col("date").alias("notice_date"), "duration", "special_days", "extreme_temp")
    found = grown.groupBy("rule", "station", "from_date").agg(
        F.max("date").alias("to_date"), F.max("duration").alias("duration"), F.max("special_days").alias("special_days"),
        F.max_by("extreme_temp", "date").alias("extreme_temp"), F.first("notice").alias("given"),
        F.min(F.when(runs.meets_criteria(rules), state)).alias("met"),
    )
    return found.select(
        "rule", "station", "from_date", "to_date", "duration", "special_days", "extreme_temp",
        F.coalesce("given", "met").alias("notice"), (F.col("given").isNull() & F.col("met").isNotNull()).alias("is_new"),
    )
