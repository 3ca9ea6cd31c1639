"""Landing jobs: raw strings to partitioned Parquet and CSV, archive members
to a landed table, incremental loads driven by the landing log, episode
tables kept current after a load, exports, and the quarantine table.

Library functions take explicit paths. The ``(spark, data_dir)`` jobs at
the end write into a new folder under the shared ``spark.checkpoint.dir``
and return what they landed, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.functions.months import MonthRange
from spells.functions.rules import COLDWAVE, HEATWAVE, Rule
from spells.operators import landing_log, quality, readings, report, runs
from spells.plans.archive import lines_table
from spells.sources import fixed_width as fw
from spells.sources.landing import RAW_SCHEMA, land_by_station, land_csv, land_parquet, read_landed, read_months
from spells.sources.storage import fresh_dir, path_exists, read_table

LANDED_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in fw.FIELDS],
])

READINGS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("tx", T.DoubleType()),
    T.StructField("tn", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

# Landed members are partitioned by file month and archive, so re-landing a
# member replaces exactly that archive's month.
LANDED_PARTITIONS = ("year", "month", "archive")


# ---- archive members -------------------------------------------------------------

def sliced_members(lines: DataFrame) -> DataFrame:
    """Rows to land for every exact ``kis_tot_YYYYMM`` member of ``lines``."""
    monthly = lines.filter(fw.is_exact_month_file("member"))
    sliced = fw.scan(monthly)
    return sliced.select(
        "archive", F.col("member").alias("src_file"), "line_no",
        F.substring("member", 9, 4).cast("int").alias("year"),
        F.substring("member", 13, 2).cast("int").alias("month"),
        *fw.FIELDS,
    )


def land_members(lines: DataFrame, path: str) -> None:
    """Land archive lines as string columns partitioned by year, month and
    archive; a member landed again replaces all its earlier rows.

    Each member also gets a row without a line number. It replaces the
    member's folder even when none of its lines can be read any more."""
    rows = sliced_members(lines)
    members = lines.filter(fw.is_exact_month_file("member")).select("archive", "member").distinct()
    marks = members.select(
        "archive", F.col("member").alias("src_file"),
        F.substring("member", 9, 4).cast("int").alias("year"), F.substring("member", 13, 2).cast("int").alias("month"),
    )
    land_parquet(rows.unionByName(marks, allowMissingColumns=True), path, LANDED_PARTITIONS)


def read_landed_members(spark: SparkSession, path: str) -> DataFrame:
    return read_landed(spark, path, LANDED_SCHEMA).filter("line_no is not null")


def _append_events(pending: DataFrame, status: str, log: DataFrame, log_path: str) -> None:
    """Append one event per pending member to the log folder. Ids continue
    after the largest id of the log so far and stay unique across tasks."""
    base = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    events = pending.select(
        (base + 1 + F.monotonically_increasing_id()).alias("log_id"),
        "archive", "member",
        F.substring("member", 9, 6).alias("month"),
        F.lit(status).alias("status"),
        F.localtimestamp().alias("logged_at"),
    )
    events.write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str, given: DataFrame | None = None) -> DataFrame:
    """The landing log: events appended under ``log_path`` plus an optional
    earlier log table."""
    parts = [given.select(*LOG_SCHEMA.fieldNames())] if given is not None else []
    if path_exists(spark, log_path):
        parts.append(spark.read.schema(LOG_SCHEMA).parquet(log_path))
    if not parts:
        return spark.createDataFrame([], LOG_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_members(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Exact month members without a ``done`` event, whatever else the log
    holds for them (a start without done, or failures)."""
    members = lines.filter(fw.is_exact_month_file("member")).select("archive", "member").distinct()
    return members.join(landing_log.landed_members(log), ["archive", "member"], "left_anti")


def land_pending(
    spark: SparkSession, lines: DataFrame, log: DataFrame, landed_path: str, log_path: str
) -> DataFrame:
    """Land the members the log does not show as done, logging ``started``
    before and ``done`` after; return the rows landed, read back.

    A stopped run leaves started events without done, so a restart lands
    those members again, replacing any partial rows. A rerun after success
    finds nothing pending and lands nothing."""
    pending = pending_members(lines, log).checkpoint(eager=True)
    _append_events(pending, "started", log, log_path)
    todo = lines.join(pending, ["archive", "member"], "left_semi")
    land_members(todo, landed_path)
    _append_events(pending, "done", read_log(spark, log_path, log), log_path)
    landed = read_landed_members(spark, landed_path)
    chosen = pending.select("archive", F.col("member").alias("src_file"))
    return landed.join(chosen, ["archive", "src_file"], "left_semi")


def refresh_episodes(
    spark: SparkSession,
    raw: DataFrame,
    stored_episodes: DataFrame,
    members: DataFrame,
    new_rows: DataFrame,
    out_path: str,
) -> DataFrame:
    """Bring stored episodes up to date after ``members`` (archive, src_file)
    were (re)landed as ``new_rows``.

    Readings are the raw rows with all rows of these members replaced by the
    new ones. Only stations with new or replaced readings are recomputed, from their whole history, so runs that cross from old months
    into new ones are joined; other stations keep their stored episodes.
    The updated table is written to ``out_path`` and returned, read back."""
    kept = raw.join(members, ["archive", "src_file"], "left_anti")
    replaced = raw.join(members, ["archive", "src_file"], "left_semi")
    new_raw = new_rows.select(*[
        F.col(c) if c in new_rows.columns else F.lit(None).cast(RAW_SCHEMA[c].dataType).alias(c)
        for c in RAW_SCHEMA.fieldNames()
    ])
    all_raw = kept.select(*RAW_SCHEMA.fieldNames()).unionByName(new_raw)
    changed = new_raw.unionByName(replaced.select(*RAW_SCHEMA.fieldNames()))
    affected = readings.clean_readings(changed).select("station").distinct().checkpoint(eager=True)
    days = readings.daily_extremes(readings.clean_readings(all_raw))
    days = days.join(affected, "station", "left_semi")
    fresh = runs.all_station_episodes(days)
    unchanged = stored_episodes.join(affected, "station", "left_anti")
    updated = unchanged.select(*report.EPISODE_SCHEMA.fieldNames()).unionByName(
        fresh.select(*report.EPISODE_SCHEMA.fieldNames())
    )
    updated.write.mode("overwrite").partitionBy("rule").parquet(out_path)
    return read_landed(spark, out_path, report.EPISODE_SCHEMA)


def land_clean_readings(raw: DataFrame, path: str) -> None:
    """Typed readings of all stations, partitioned by the reading's own year
    and month (late rows land with their day)."""
    r = readings.clean_readings(raw).withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    land_parquet(r, path, ("year", "month"))


def land_station_readings(raw: DataFrame, path: str) -> None:
    """The store that reports on single stations read: typed readings of all
    stations, partitioned by the month of their file and sorted by station.
    Landing the rows of new or changed file months replaces only these."""
    land_by_station(readings.clean_readings(raw, keep=("year", "month")), path, ("year", "month"), ("ts",))


def station_report(store: DataFrame, rule: Rule, station: str, months: MonthRange = MonthRange()) -> DataFrame:
    """One station's report from the store of :func:`land_station_readings`.
    Only the folders of the chosen months and the station's part of their files are read."""
    chosen = store.filter(months.predicate() & (F.col("station") == station))
    return report.episode_report(runs.episodes(readings.daily_extremes(chosen), rule), rule)


def land_quarantine(raw: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Split raw rows: rows with reasons go to the quarantine table; rows
    with a station and a time go on to the clean readings."""
    tagged = quality.with_quarantine_reasons(raw)
    tagged.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    land_clean_readings(raw, clean_path)


# ---- jobs ------------------------------------------------------------------------

def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_raw")


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "archive_landing")
    land_members(lines_table(spark, data_dir), path)
    return read_landed_members(spark, path)


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "incremental_month_load")
    log = read_table(spark, data_dir, "landing_log")
    return land_pending(spark, lines_table(spark, data_dir), log, f"{work}/landed", f"{work}/log")


def episode_refresh_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "episode_refresh_after_load")
    raw_df = raw(spark, data_dir)
    stored_path = f"{work}/episodes_v0"
    days = readings.daily_extremes(readings.clean_readings(raw_df))
    runs.all_station_episodes(days).write.partitionBy("rule").parquet(stored_path)
    stored = read_landed(spark, stored_path, report.EPISODE_SCHEMA)
    log = read_table(spark, data_dir, "landing_log")
    lines = lines_table(spark, data_dir)
    members = pending_members(lines, log).select("archive", F.col("member").alias("src_file"))
    new_rows = land_pending(spark, lines, log, f"{work}/landed", f"{work}/log")
    return refresh_episodes(spark, raw_df, stored, members, new_rows, f"{work}/episodes_v1")


def parquet_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "parquet_landing")
    land_parquet(raw(spark, data_dir), path, ("year", "month"))
    return read_landed(spark, path, RAW_SCHEMA)


def parquet_pruned_scan(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    path = fresh_dir(spark, "parquet_pruned_scan")
    land_parquet(raw(spark, data_dir), path, ("year", "month"))
    return read_months(spark, path, MonthRange.of(first, last))


def csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "csv_landing")
    land_csv(raw(spark, data_dir), path, ("year", "month"))
    data_schema = T.StructType([f for f in RAW_SCHEMA.fields if f.name not in ("year", "month")])
    back = (
        spark.read.schema(T.StructType(data_schema.fields + [
            T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())
        ]))
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return back.select(*RAW_SCHEMA.fieldNames())


def clean_readings_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "clean_readings_landing")
    land_clean_readings(raw(spark, data_dir), path)
    return read_landed(spark, path, READINGS_SCHEMA)


def raw_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "raw_reading_quarantine")
    land_quarantine(raw(spark, data_dir), f"{work}/quarantine", f"{work}/readings")
    return spark.read.parquet(f"{work}/quarantine")


def heatwave_report_from_landed(
    spark: SparkSession, data_dir: str, station: str = "04170_T_a", first: str | None = None, last: str | None = None,
    store: str | None = None,
) -> DataFrame:
    return _report_from_landed(spark, data_dir, HEATWAVE, station, MonthRange.of(first, last), store)


def coldwave_report_from_landed(
    spark: SparkSession, data_dir: str, station: str = "04170_T_a", first: str | None = None, last: str | None = None,
    store: str | None = None,
) -> DataFrame:
    return _report_from_landed(spark, data_dir, COLDWAVE, station, MonthRange.of(first, last), store)


def _report_from_landed(
    spark: SparkSession, data_dir: str, rule: Rule, station: str, months: MonthRange, store: str | None
) -> DataFrame:
    """The whole job on landed raw rows, by way of the readings sorted by
    station in ``store``. Without a store, one is made of the chosen months first."""
    if store is None:
        store = fresh_dir(spark, "station_readings")
        land_station_readings(raw(spark, data_dir).filter(months.predicate()), store)
    return station_report(read_landed(spark, store, READINGS_SCHEMA), rule, station, months)


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    days = readings.daily_extremes(readings.clean_readings(raw(spark, data_dir)))
    return runs.all_station_episodes(days)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "export_csv")
    report.export_csv(_episodes(spark, data_dir), path)
    return report.read_csv_export(spark, path)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "export_json")
    report.export_json(_episodes(spark, data_dir), path)
    return report.read_json_export(spark, path)


def episodes_from_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both presets over the deduplicated daily archive; the episode table
    is written partitioned by rule and returned, read back."""
    path = fresh_dir(spark, "episodes_from_daily_archive")
    days = readings.dedup_days(read_table(spark, data_dir, "day_values")).select(*readings.DAY_COLUMNS)
    runs.all_station_episodes(days).write.mode("overwrite").partitionBy("rule").parquet(path)
    return read_landed(spark, path, report.EPISODE_SCHEMA)


def month_range_filter(
    spark: SparkSession, data_dir: str,
    start_year: int | None = None, start_month: int = 1, end_year: int | None = None, end_month: int = 12,
) -> DataFrame:
    months = MonthRange.of_years(start_year, end_year, start_month, end_month)
    return quality.month_row_counts(raw(spark, data_dir), months)


def landing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_log.landing_status(read_table(spark, data_dir, "landing_log"))


def restart_pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_log.restart_pending(read_table(spark, data_dir, "landing_log"))
