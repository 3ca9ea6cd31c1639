"""Runs of consecutive qualifying days and the episodes among them.

A run is a maximal stretch of one key's qualifying days on consecutive
calendar dates; a missing date, a null tested value or a non-qualifying day
ends it. Runs are found with the gaps-and-islands method: after dropping
non-qualifying days, the day number minus the ordinal of the day is constant
within a run.

The only window is partitioned by the key (station, or rule and station),
so days are spread over all tasks by key and no task sees more than one
key's history, at most 366 rows a year. The run summary groups by
(key, run label), which the window's hash partitioning already satisfies,
so it adds no exchange.

Input days must hold at most one row per key and date, as ``daily_extremes``
and ``dedup_days`` guarantee.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.functions.rules import COLDWAVE, HEATWAVE, Rule

RUN_COLUMNS = ("from_date", "to_date", "duration", "special_days", "extreme_temp")


def qualifying_days(days: DataFrame, rule: Rule) -> DataFrame:
    """Days on which the rule's qualifying test holds (null never does)."""
    return days.filter(rule.qualifies.holds())


def with_special_flag(days: DataFrame, rule: Rule, name: str = "is_special") -> DataFrame:
    """Add the rule's special-day test as a boolean, null when the tested
    value is null."""
    return days.withColumn(name, rule.special.column_expr())


def with_ordinal(days: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Add ``ordinal``: the 1-based rank of the date among the key's rows."""
    w = Window.partitionBy(*keys).orderBy("date")
    return days.withColumn("ordinal", F.row_number().over(w).cast("bigint"))


def _with_run_key(qualifying: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date")
    return qualifying.withColumn(
        "run_key", F.unix_date("date") - F.row_number().over(w)
    )


def run_labels(days: DataFrame, rule: Rule, keys: Sequence[str] = ("station",)) -> DataFrame:
    """One row per qualifying day with ``run_start`` (first date of its run)
    and ``run_day`` (1-based position within the run)."""
    keyed = _with_run_key(qualifying_days(days, rule), keys)
    w = Window.partitionBy(*keys, "run_key")
    return (
        keyed.withColumn("run_start", F.min("date").over(w))
        .withColumn("run_day", (F.datediff("date", "run_start") + 1).cast("int"))
        .drop("run_key")
    )


def _summarise(keyed: DataFrame, keys: Sequence[str], rule: Rule) -> DataFrame:
    return keyed.groupBy(*keys, "run_key").agg(
        F.min("date").alias("from_date"),
        F.max("date").alias("to_date"),
        F.count("*").alias("duration"),
        F.count_if(rule.special.holds()).alias("special_days"),
        rule.extreme_agg().alias("extreme_temp"),
    ).drop("run_key")


def run_summary(days: DataFrame, rule: Rule, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Every run of the rule's qualifying days, before any criteria:
    key columns, ``from_date, to_date, duration, special_days, extreme_temp``."""
    keys = list(keys)
    keyed = _with_run_key(qualifying_days(days, rule), keys)
    return _summarise(keyed, keys, rule)


def episode_criteria(runs: DataFrame, min_days: int, min_special: int) -> DataFrame:
    """Runs at least ``min_days`` long with at least ``min_special`` special
    days; both tests must hold."""
    return runs.filter((F.col("duration") >= min_days) & (F.col("special_days") >= min_special))


def episodes(days: DataFrame, rule: Rule, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Episodes of one rule per key."""
    return episode_criteria(run_summary(days, rule, keys), rule.min_days, rule.min_special)


def heatwaves(days: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    return episodes(days, HEATWAVE, keys)


def coldwaves(days: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    return episodes(days, COLDWAVE, keys)


def tagged_days(days: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """Every day once for each rule: ``rule``, the keys, ``date``, whether it
    ``qualifies`` and is ``special``, and its ``extreme_value``. Each rule's
    tests are literals in one projection, so a list of rules costs one scan."""
    if not rules:
        raise ValueError("at least one rule is needed")
    names = [r.name for r in rules]
    if len(set(names)) != len(names):
        raise ValueError(f"rule names must be unique: {names}")
    tagged = F.array(*[
        F.struct(
            F.lit(r.name).alias("rule"),
            r.qualifies.holds().alias("qualifies"),
            r.special.holds().alias("special"),
            F.col(r.extreme_column).alias("extreme_value"),
        )
        for r in rules
    ])
    return days.select(*keys, "date", F.explode(tagged).alias("t")).select(
        F.col("t.rule").alias("rule"), *keys, "date", *(F.col(f"t.{c}").alias(c) for c in ("qualifies", "special", "extreme_value"))
    )


def multi_rule_runs(days: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ("station",)) -> DataFrame:
    """Runs of every rule in one job: ``rule``, key columns and the run
    columns. Each rule and key is a separate window partition, so rules never
    interfere."""
    keys = list(keys)
    tagged = tagged_days(days, rules, keys).filter("qualifies")
    w = Window.partitionBy("rule", *keys).orderBy("date")
    keyed = tagged.withColumn("run_key", F.unix_date("date") - F.row_number().over(w))
    # The extreme is a max for some rules and a min for others: keep both and
    # pick per rule after the aggregate.
    runs = keyed.groupBy("rule", *keys, "run_key").agg(
        F.min("date").alias("from_date"),
        F.max("date").alias("to_date"),
        F.count("*").alias("duration"),
        F.count_if("special").alias("special_days"),
        F.max("extreme_value").alias("_hi"),
        F.min("extreme_value").alias("_lo"),
    )
    return runs.select("rule", *keys, *RUN_COLUMNS[:-1], _extreme_by_rule(rules).alias("extreme_temp"))


def _extreme_by_rule(rules: Sequence[Rule]) -> Column:
    """The highest value ``_hi`` for rules about heat, the lowest ``_lo`` for the others."""
    hot = F.col("rule").isin([r.name for r in rules if r.hottest_first])
    return F.when(hot, F.col("_hi")).otherwise(F.col("_lo"))


def meets_criteria(rules: Sequence[Rule]) -> Column:
    """Whether a run is long and severe enough for its own rule."""
    return reduce(or_, (
        (F.col("rule") == r.name) & (F.col("duration") >= r.min_days) & (F.col("special_days") >= r.min_special) for r in rules
    ))


def multi_rule_episodes(
    days: DataFrame, rules: Sequence[Rule] = (HEATWAVE, COLDWAVE), keys: Sequence[str] = ("station",)
) -> DataFrame:
    """Episodes of every rule in one job, each rule with its own criteria."""
    return multi_rule_runs(days, rules, keys).filter(meets_criteria(rules))


def month_runs(days: DataFrame, rules: Sequence[Rule] = (HEATWAVE, COLDWAVE)) -> DataFrame:
    """Runs cut at month ends: ``rule, station, year, month`` and the run
    columns. A month's rows depend on its own days alone, and
    :func:`joined_runs` puts the parts together again."""
    months = days.withColumns({"year": F.year("date"), "month": F.month("date")})
    return multi_rule_runs(months, rules, ("station", "year", "month"))


def joined_runs(parts: DataFrame, rules: Sequence[Rule] = (HEATWAVE, COLDWAVE)) -> DataFrame:
    """Whole runs from those of :func:`month_runs`. Only parts that touch a
    month's first or last day can go on in another month, so only they are
    sorted; lengths and special days add up, and the extreme is that of all parts."""
    columns = ["rule", "station", *RUN_COLUMNS]
    at_edge = (F.dayofmonth("from_date") == 1) | (F.col("to_date") == F.last_day("to_date"))
    order = Window.partitionBy("rule", "station").orderBy("from_date")
    goes_on = F.coalesce(F.date_add(F.lag("to_date").over(order), 1) == F.col("from_date"), F.lit(False))
    open_parts = parts.filter(at_edge).select("*", (~goes_on).cast("int").alias("begins"))
    joined = open_parts.withColumn("run", F.sum("begins").over(order)).groupBy("rule", "station", "run").agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"), F.sum("duration").alias("duration"),
        F.sum("special_days").alias("special_days"), F.max("extreme_temp").alias("_hi"), F.min("extreme_temp").alias("_lo"),
    )
    joined = joined.withColumn("extreme_temp", _extreme_by_rule(rules))
    return parts.filter(~at_edge).select(*columns).unionByName(joined.select(*columns))


def all_station_episodes(days: DataFrame, rules: Iterable[Rule] = (HEATWAVE, COLDWAVE)) -> DataFrame:
    """``station, rule, from_date, to_date, duration, special_days,
    extreme_temp`` for every station and rule."""
    return multi_rule_episodes(days, list(rules)).select("station", "rule", *RUN_COLUMNS)


def episode_count(episodes_df: DataFrame, rule: str, station: str) -> DataFrame:
    """Exactly one row ``rule, station, episodes``; zero when there are none.
    A global aggregate always yields one row."""
    return episodes_df.agg(F.count("*").alias("episodes")).select(
        F.lit(rule).alias("rule"), F.lit(station).alias("station"), "episodes"
    )


def episode_days(episodes_df: DataFrame, days: DataFrame, rules: Sequence[Rule] = (HEATWAVE, COLDWAVE)) -> DataFrame:
    """Every date of every episode with that day's extremes and special flag.

    Each episode is expanded with ``sequence`` (at most its duration rows) and
    joined back to the days on (station, date), an equi-join on a unique key.
    """
    expanded = episodes_df.select(
        "station", "rule", "from_date",
        F.explode(F.sequence("from_date", "to_date")).alias("date"),
    )
    joined = expanded.join(days, ["station", "date"], "left")
    flag = None
    for r in rules:
        c = F.when(F.col("rule") == r.name, r.special.holds())
        flag = c if flag is None else F.coalesce(flag, c)
    return joined.select(
        "station", "rule", "from_date", "date", "daily_max", "daily_min", flag.alias("is_special")
    )
