"""Structured Streaming jobs over folders where landed files keep arriving.

Every job reads a file stream with a fixed schema, saves its progress in a
checkpoint folder (so a restart resumes after the last finished batch and
never reads a file twice) and writes through ``foreachBatch`` into tables
whose updates are idempotent, so a batch replayed after a failure changes
nothing.

``trigger(availableNow=True)`` processes what is there and stops, which is
how a scheduled run uses these jobs; with a processing-time trigger the same
query runs continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.functions.rules import PRESETS, Rule
from spells.operators import notices, readings
from spells.plans.landing import land_members
from spells.sources.archive import LINE_SCHEMA
from spells.sources.landing import RAW_SCHEMA, land_parquet
from spells.sources.storage import path_exists
from spells.streaming import state


def _raw_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", source)
        .parquet(source)
    )


def _run(writer, available_now: bool) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def maintain_episodes(
    spark: SparkSession, source: str, state_path: str, checkpoint: str, rules: Sequence[Rule] = PRESETS,
    files_per_batch: int = 8, available_now: bool = True,
) -> None:
    """Keep daily extremes and episodes of all stations current from a stream of
    landed raw files. Late rows update the day of their own time, however late
    they arrive. Read the results with ``state.read_days`` and
    ``state.read_episodes``; without ``rules``, only days are kept."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        state.apply_raw_batch(batch.sparkSession, batch, state_path, rules)

    writer = _raw_stream(spark, source, files_per_batch).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    _run(writer, available_now)


def notify_episodes(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, rules: Sequence[Rule] = PRESETS, available_now: bool = True
) -> None:
    """Give notice of each episode on the day it first meets its criteria.

    File months must land in order, and each one's files together. Only readings
    of a file's own month count, so a notice never changes. ``out_path`` holds
    the runs of each batch, and those that may go on are what the next batch
    starts from. A repeated batch replaces its own rows, so no notice is lost or
    given twice. Read the notices with :func:`read_notices`."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = readings.clean_readings(batch, keep=("year", "month"))
        days = readings.daily_extremes(found.filter((F.year("date") == F.col("year")) & (F.month("date") == F.col("month"))))
        before = _read_runs(session, out_path).filter(F.col("batch") == batch_id - 1)
        land_parquet(notices.episode_notices(days, before, rules).withColumn("batch", F.lit(batch_id)), out_path, ("batch",))

    # A month's files must not be cut into several batches.
    writer = _raw_stream(spark, source, 1_000_000).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


def _read_runs(spark: SparkSession, path: str) -> DataFrame:
    schema = notices.OPEN_RUN_SCHEMA + ", batch long"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """``station, rule, from_date, notice_date, duration, special_days, extreme_temp`` of all notices given."""
    return _read_runs(spark, path).filter("is_new").select("station", "rule", "from_date", "notice.*")


def land_member_stream(
    spark: SparkSession, source: str, landed_path: str, checkpoint: str,
    files_per_batch: int = 16, available_now: bool = True,
) -> None:
    """Land archive members as their line files appear (one file per
    member). Each file is read once per the checkpoint; landing replaces a
    member's partition, so a replayed batch lands nothing twice."""
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", source)
        .parquet(source)
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_members(batch, landed_path)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


FINAL_DAY_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_max", T.DoubleType()),
    T.StructField("daily_min", T.DoubleType()),
])


def final_daily_extremes(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    allowed_delay: str = "2 days", files_per_batch: int = 8, available_now: bool = True,
) -> None:
    """Append each station day once it is complete: the watermark trails the
    latest reading time by ``allowed_delay``; a day is emitted when the
    watermark passes its end, and readings later than that are dropped.
    State is bounded by the delay, not by the history.

    Files must arrive in order of time: within one batch their order doesn't
    matter, but a batch moves the watermark to its latest reading, and a later
    batch loses what lies before it."""
    cleaned = readings.clean_readings(_raw_stream(spark, source, files_per_batch))
    # Event time built from the written wall-clock time, independent of the
    # session time zone (watermarks need a zoned timestamp).
    seconds = F.unix_date("date").cast("long") * 86400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    events = cleaned.withColumn("event_time", F.timestamp_seconds(seconds))
    days = (
        events.withWatermark("event_time", allowed_delay)
        .groupBy("station", F.window("event_time", "1 day").alias("day"))
        .agg(F.max("tx").alias("daily_max"), F.min("tn").alias("daily_min"))
        .select(
            "station",
            F.date_from_unix_date((F.unix_seconds(F.col("day.start")) / 86400).cast("int")).alias("date"),
            "daily_max", "daily_min",
        )
    )
    writer = (
        days.writeStream.outputMode("append").format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    _run(writer, available_now)
