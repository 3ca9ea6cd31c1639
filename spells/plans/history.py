"""Jobs over historic archives (``history_lines``), which networks deliver
several times, and jobs that follow episodes across sources and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.functions.months import MonthRange
from spells.functions.parsing import month_code
from spells.operators import events, local, readings, runs
from spells.plans.daily import raw, station_days
from spells.sources import fixed_width as fw
from spells.sources.landing import land_parquet
from spells.sources.storage import fresh_dir, path_exists, read_table

#: First year that two digits stand for in historic archives: 51 is 1951 and 50 is 2050.
HISTORY_BASE_YEAR = 1951

MEMBER_KEYS = ["network", "delivery", "member"]
# A month of one network is one member, so a partition is replaced whole.
STORE_PARTITIONS = ("year", "month", "network")

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("delivery", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("stored_before", T.LongType()),
    T.StructField("digest", T.StringType()),
])


def monthly_members(lines: DataFrame, months: MonthRange = MonthRange()) -> DataFrame:
    """Lines of members named exactly ``kis_tot_YYYYMM`` with a month in the
    range. The range of names lets Parquet skip the lines of other members."""
    return lines.filter(fw.is_exact_month_file("member") & months.name_predicate("member", fw.MONTH_FILE_PREFIX))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the highest delivery of each network's member."""
    latest = lines.groupBy("network", "member").agg(F.max("delivery").alias("delivery"))
    return lines.join(latest, MEMBER_KEYS, "left_semi")


def _as_files(lines: DataFrame) -> DataFrame:
    """Each network's delivery as an archive of its own."""
    return lines.select(F.concat_ws("/", "network", "delivery").alias("archive"), "member", "line_no", "line")


def history_days(lines: DataFrame, months: MonthRange = MonthRange(), base_year: int = HISTORY_BASE_YEAR) -> DataFrame:
    """Daily extremes from the latest delivery of every member in the range."""
    sliced = fw.scan(_as_files(latest_deliveries(monthly_members(lines, months))))
    return readings.daily_extremes(readings.clean_readings(sliced, base_year=base_year))


# ---- deliveries into one store -----------------------------------------------------

def read_load_log(spark: SparkSession, log_path: str) -> DataFrame:
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path)


def load_delivery(spark: SparkSession, lines: DataFrame, store_path: str, log_path: str) -> None:
    """Load one delivery's lines into the store and log each member as added,
    replaced or unchanged.

    The log holds a digest of each member's lines, so stored lines are never
    read again. Rows are stored before they are logged: a load that stopped is
    repeated with the same result, and members that the log already shows for
    this delivery are skipped. Deliveries must be loaded in ascending order.
    """
    log = read_load_log(spark, log_path)
    lines = monthly_members(lines).join(log, MEMBER_KEYS, "left_anti")
    # Sums don't depend on the order of lines; two of them make a chance match unlikely.
    sums = [F.sum(F.xxhash64(*columns).cast("decimal(38,0)")) for columns in (("line_no", "line"), ("line", "line_no"))]
    digests = lines.groupBy(*MEMBER_KEYS).agg(F.concat_ws(":", F.count("*"), *sums).alias("digest"))
    data = fw.data_lines(_as_files(lines)).groupBy("archive", "member").agg(F.count("*").alias("data_lines"))
    before = log.groupBy("network", "member").agg(
        F.max_by(F.struct("digest", "data_lines"), "delivery").alias("stored")
    )
    archive = F.concat_ws("/", "network", "delivery")
    action = F.when(F.col("stored").isNull(), "added").when(F.col("stored.digest") == F.col("digest"), "unchanged").otherwise("replaced")
    loaded = (
        digests.withColumn("archive", archive).join(data, ["archive", "member"], "left").join(before, ["network", "member"], "left")
        .select(
            *MEMBER_KEYS, action.alias("action"), F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            F.coalesce("stored.data_lines", F.lit(0)).alias("stored_before"), "digest",
        ).checkpoint()
    )
    changed = loaded.filter("action <> 'unchanged'").select(*MEMBER_KEYS)
    sliced = fw.scan(_as_files(lines.join(changed, MEMBER_KEYS, "left_semi")))
    named = changed.withColumn("archive", archive)
    # Every member also gets a row without a line number, so that one without data replaces its old rows.
    rows = sliced.join(named, ["archive", "member"]).unionByName(named, allowMissingColumns=True)
    land_parquet(
        rows.select(
            "network", "delivery", F.col("member").alias("src_file"), "line_no",
            F.substring("member", 9, 4).cast("int").alias("year"), F.substring("member", 13, 2).cast("int").alias("month"), *fw.FIELDS,
        ), store_path, STORE_PARTITIONS,
    )
    loaded.write.mode("append").parquet(log_path)


def load_deliveries(spark: SparkSession, lines: DataFrame, store_path: str, log_path: str) -> DataFrame:
    """Load all deliveries of ``lines`` in ascending order and return the log.
    Only the delivery numbers reach the driver."""
    numbers = [row[0] for row in lines.select("delivery").distinct().orderBy("delivery").collect()]
    for number in numbers:
        load_delivery(spark, lines.filter(F.col("delivery") == number), store_path, log_path)
    return read_load_log(spark, log_path).drop("digest")


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Data lines of the stored version of every member."""
    return spark.read.parquet(store_path).filter("line_no is not null")


# ---- jobs ------------------------------------------------------------------------

def historic_archive_episodes(
    spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None, base_year: int = HISTORY_BASE_YEAR
) -> DataFrame:
    """Heatwaves and coldwaves of every station in the historic archives."""
    lines = read_table(spark, data_dir, "history_lines")
    return runs.all_station_episodes(history_days(lines, MonthRange.of(first, last), base_year))


def historic_delivery_landing(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load all deliveries into the store in ``work_dir`` (default: a new
    folder) and return the log of what each load did."""
    work = work_dir or fresh_dir(spark, "historic_deliveries")
    return load_deliveries(spark, read_table(spark, data_dir, "history_lines"), f"{work}/store", f"{work}/log")


def joint_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per station from the historic archives, the landed readings and the daily archive."""
    sources = (
        history_days(read_table(spark, data_dir, "history_lines")), station_days(spark, data_dir),
        readings.dedup_days(read_table(spark, data_dir, "day_values")).select(*readings.DAY_COLUMNS),
    )
    return sources[0].unionByName(sources[1]).unionByName(sources[2]).groupBy("station", "date").agg(
        F.max("daily_max").alias("daily_max"), F.min("daily_min").alias("daily_min")
    )


def record_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwaves and coldwaves that set a new record in their station's joint series."""
    return events.record_episodes(runs.all_station_episodes(joint_days(spark, data_dir)))


def local_warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells that are warm for their station and season, over the joint series."""
    return local.warm_spells(joint_days(spark, data_dir).checkpoint())


def regional_events(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Region-wide heat and cold: dates on which at least ``share`` of the
    reporting stations are in an episode."""
    return events.regional_events(station_days(spark, data_dir).checkpoint(), share=share)


def episode_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the episodes of all stations change as each file month arrives."""
    rows = raw(spark, data_dir).withColumn("file_month", month_code("year", "month"))
    return events.episode_changes(events.day_versions(readings.clean_readings(rows, keep=["file_month"])))
