"""Jobs over landed raw readings (``obs_raw``): each takes the Spark session
and the folder holding the tables, and returns a lazy DataFrame.

They all start from the same two steps, cleaning and the daily reduction,
so their plans share the scan (column-pruned to the five fields cleaning
needs) and the partial aggregate before the first exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.functions.rules import COLDWAVE, HEATWAVE, PRESETS, Rule, rule_by_name, rule_from_spec
from spells.operators import climate, limits, local, quality, readings, report, runs
from spells.sources.storage import fresh_dir, read_table

DEFAULT_STATION = "04170_T_a"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_raw")


def station_days(spark: SparkSession, data_dir: str, stations: Iterable[str] | None = None) -> DataFrame:
    """Daily extremes of every (or the given) station from landed raw rows."""
    return readings.daily_extremes(readings.clean_readings(raw(spark, data_dir), stations))


def clean_readings(spark: SparkSession, data_dir: str, stations: Iterable[str] | None = None) -> DataFrame:
    return readings.clean_readings(raw(spark, data_dir), stations)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_days(spark, data_dir)


def daily_series_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_series_sorted(station_days(spark, data_dir)).select(
        "station", "date", "daily_max", "daily_min", "day_index"
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.daily_coverage(clean_readings(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.duplicate_readings(clean_readings(spark, data_dir))


def station_filter(spark: SparkSession, data_dir: str, stations: Iterable[str] | str = (DEFAULT_STATION,)) -> DataFrame:
    return readings.station_filter(raw(spark, data_dir), stations)


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.drop_undated(raw(spark, data_dir))


def parse_multi_format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_times(raw(spark, data_dir))


def safe_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.temperature_values(raw(spark, data_dir))


def nonfinite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_finite_values(raw(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_readings(raw(spark, data_dir))


def station_month_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_month_quality(raw(spark, data_dir))


def distinct_stations_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_stations_per_month(raw(spark, data_dir))


def station_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.register_check(
        raw(spark, data_dir), read_table(spark, data_dir, "day_values"), read_table(spark, data_dir, "stations")
    )


# ---- day tests -------------------------------------------------------------

def hot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.qualifying_days(station_days(spark, data_dir), HEATWAVE)


def freezing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.qualifying_days(station_days(spark, data_dir), COLDWAVE)


def tropical_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    days = station_days(spark, data_dir)
    return days.select("station", "date", "daily_max", HEATWAVE.special.column_expr().alias("is_tropical"))


def high_frost_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    days = station_days(spark, data_dir)
    return days.select("station", "date", "daily_min", COLDWAVE.special.column_expr().alias("is_high_frost"))


def qualifying_day_ordinal(spark: SparkSession, data_dir: str, rule: str = "heatwave") -> DataFrame:
    r = rule_by_name(rule)
    q = runs.with_ordinal(runs.qualifying_days(station_days(spark, data_dir), r))
    return q.select(F.lit(r.name).alias("rule"), "station", "date", "ordinal")


def run_labels(spark: SparkSession, data_dir: str, rule: str = "heatwave") -> DataFrame:
    r = rule_by_name(rule)
    labelled = runs.run_labels(station_days(spark, data_dir), r)
    return labelled.select(F.lit(r.name).alias("rule"), "station", "date", "run_start", "run_day")


# ---- runs and episodes -------------------------------------------------------

def hot_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_summary(station_days(spark, data_dir), HEATWAVE)


def cold_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_summary(station_days(spark, data_dir), COLDWAVE)


def all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of both presets for every station, in one window pass."""
    return runs.multi_rule_runs(station_days(spark, data_dir), PRESETS)


def episode_criteria(spark: SparkSession, data_dir: str, min_days: int = 5, min_special: int = 3) -> DataFrame:
    kept = runs.episode_criteria(all_runs(spark, data_dir), min_days, min_special)
    return kept.select("rule", "station", *runs.RUN_COLUMNS)


def heatwaves(spark: SparkSession, data_dir: str, stations: Iterable[str] | None = None) -> DataFrame:
    return runs.episodes(station_days(spark, data_dir, stations), HEATWAVE)


def coldwaves(spark: SparkSession, data_dir: str, stations: Iterable[str] | None = None) -> DataFrame:
    return runs.episodes(station_days(spark, data_dir, stations), COLDWAVE)


def episodes_all_stations(spark: SparkSession, data_dir: str, stations: Iterable[str] | None = None) -> DataFrame:
    return runs.all_station_episodes(station_days(spark, data_dir, stations))


def episodes_multi_rule(spark: SparkSession, data_dir: str, rules: Iterable[Rule | dict] = PRESETS) -> DataFrame:
    rule_list = [r if isinstance(r, Rule) else rule_from_spec(r) for r in rules]
    out = runs.multi_rule_episodes(station_days(spark, data_dir), rule_list)
    return out.select("rule", "station", *runs.RUN_COLUMNS)


def _one_station_episodes(spark: SparkSession, data_dir: str, rule: Rule, station: str) -> DataFrame:
    return runs.episodes(station_days(spark, data_dir, [station]), rule)


def heatwave_report(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    return report.episode_report(_one_station_episodes(spark, data_dir, HEATWAVE, station), HEATWAVE)


def coldwave_report(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    return report.episode_report(_one_station_episodes(spark, data_dir, COLDWAVE, station), COLDWAVE)


def episode_count(spark: SparkSession, data_dir: str, rule: str = "heatwave", station: str = DEFAULT_STATION) -> DataFrame:
    r = rule_by_name(rule)
    return runs.episode_count(_one_station_episodes(spark, data_dir, r, station), r.name, station)


def episodes_first_n(
    spark: SparkSession, data_dir: str, rule: str = "heatwave", station: str = DEFAULT_STATION, n: int = 20
) -> DataFrame:
    r = rule_by_name(rule)
    return report.first_n(_one_station_episodes(spark, data_dir, r, station), n)


def episodes_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.episodes_sorted(episodes_all_stations(spark, data_dir))


def top_extreme_episodes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return report.top_extremes(episodes_all_stations(spark, data_dir), PRESETS, n)


def episode_days(spark: SparkSession, data_dir: str) -> DataFrame:
    days = station_days(spark, data_dir).checkpoint()  # read twice below
    return runs.episode_days(runs.all_station_episodes(days), days)


def episodes_with_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes joined to the station register on the exact code. The
    register has one row per station, so the join never multiplies rows."""
    register = read_table(spark, data_dir, "stations").select("station", "name", "lat", "lon", "elevation_m")
    return episodes_all_stations(spark, data_dir).join(register, "station", "left").select(
        "station", "rule", *runs.RUN_COLUMNS, "name", "lat", "lon", "elevation_m"
    )


def station_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    days = station_days(spark, data_dir).checkpoint()  # read twice below
    return climate.station_episode_summary(days, runs.all_station_episodes(days))


def episodes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.episodes_per_year(episodes_all_stations(spark, data_dir))


def longest_run_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.longest_runs(all_runs(spark, data_dir))


def concurrent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.concurrent_episodes(episodes_all_stations(spark, data_dir))


# ---- climate statistics ------------------------------------------------------

def annual_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.annual_extremes(station_days(spark, data_dir))


def special_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.special_day_counts(station_days(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_climatology(station_days(spark, data_dir))


def daily_max_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.daily_max_percentiles(station_days(spark, data_dir))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.missing_days(station_days(spark, data_dir))


# ---- daily archive -------------------------------------------------------------

def daily_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.dedup_days(read_table(spark, data_dir, "day_values"))


def episode_limits(
    spark: SparkSession, data_dir: str, hot: tuple[int, int] = limits.LIMITS[HEATWAVE], cold: tuple[int, int] = limits.LIMITS[COLDWAVE]
) -> DataFrame:
    """Number and length of episodes at every limit from the lowest to the
    highest, given in tenths of a degree."""
    return limits.episode_limits(daily_dedup(spark, data_dir), {HEATWAVE: hot, COLDWAVE: cold})


# ---- measured against the surroundings -------------------------------------------

def checked_episodes(spark: SparkSession, data_dir: str, most: float = 30.0, work_dir: str | None = None) -> DataFrame:
    """Episodes of all stations without temperatures that the other stations
    contradict. These go to the table ``set_aside`` in ``work_dir`` (default: a new folder)."""
    work = work_dir or fresh_dir(spark, "checked_episodes")
    checked = local.with_contradicted(clean_readings(spark, data_dir), most)
    odd = F.col("contradicted_tx").isNotNull() | F.col("contradicted_tn").isNotNull()
    columns = ["station", "ts", "date", "contradicted_tx", "contradicted_tn", "typical_tx", "typical_tn"]
    checked.filter(odd).select(*columns).write.mode("errorifexists").parquet(f"{work}/set_aside")
    episodes = runs.all_station_episodes(readings.daily_extremes(checked))
    return local.with_set_aside(episodes, spark.read.parquet(f"{work}/set_aside"))
