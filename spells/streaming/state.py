"""Lasting state for detection: daily extremes and runs, kept current as
batches of raw rows arrive (stream micro-batches or file months).

Both tables lie in storage, in one part for each calendar month. A batch merges
its partial daily extremes into the months that it touches, late corrections
included, and summarises the runs of those months again. Other months are
neither read nor written, whatever the length of the history. Runs that go on
over a month's end are joined when episodes are read.

A batch writes new versions of its months beside the old ones and then switches
to them with one record in ``commits``. A run that stops before that record
leaves the state as it was, and its batch is simply applied again; merging with
max and min makes a repeated batch harmless. Replaced versions stay in storage
until someone removes them. One writer at a time may change a state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.functions.rules import PRESETS, Rule
from spells.operators import readings, report, runs
from spells.sources.landing import land_parquet
from spells.sources.storage import path_exists

MONTH_PARTS = [T.StructField("version", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]

DAY_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_max", T.DoubleType()),
    T.StructField("daily_min", T.DoubleType()),
    *MONTH_PARTS,
])

RUN_SCHEMA = T.StructType([*report.EPISODE_SCHEMA.fields, *MONTH_PARTS])

COMMIT_SCHEMA = T.StructType([*MONTH_PARTS, T.StructField("label", T.StringType())])


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """One row for each month that a batch has replaced, with the new version
    and the batch's label; a batch without any day has one row without a month."""
    if not path_exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits")


def _commit(spark: SparkSession, path: str, version: str, months: Sequence[tuple[int, int]], label: str | None) -> None:
    """Switch to a version. The record is a single file, which appears whole or not at all."""
    rows = [(version, year, month, label) for year, month in months or [(None, None)]]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def _read(
    spark: SparkSession, path: str, table: str, schema: T.StructType, months: Sequence[tuple[int, int]] | None = None
) -> DataFrame:
    """Current rows of a table, of all or the given months. The driver gets one
    row a month, and only the folders of current versions are opened."""
    current = read_commits(spark, path).filter("month is not null").groupBy("year", "month").agg(F.max("version").alias("version"))
    folders = [
        f"{path}/{table}/version={r['version']}/year={r['year']}/month={r['month']}" for r in current.collect()
        if months is None or (r["year"], r["month"]) in months
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/{table}").parquet(*folders).filter("station is not null")


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, "days", DAY_SCHEMA).select(*readings.DAY_COLUMNS)


def read_episodes(spark: SparkSession, path: str, rules: Sequence[Rule] = PRESETS) -> DataFrame:
    """Episodes of all stations, joined from the runs of single months."""
    found = runs.joined_runs(_read(spark, path, "runs", RUN_SCHEMA), rules).filter(runs.meets_criteria(rules))
    return found.select(*report.EPISODE_SCHEMA.fieldNames())


def apply_raw_batch(
    spark: SparkSession, raw_batch: DataFrame, path: str, rules: Sequence[Rule] = PRESETS, label: str | None = None
) -> None:
    """One step: clean the raw rows, merge their daily extremes into the months
    they touch, find these months' runs, and switch to the new versions.
    Without ``rules``, only days are kept."""
    number = read_commits(spark, path).agg(F.max(F.split_part("version", F.lit("-"), F.lit(1)).cast("int"))).first()[0] or 0
    version = f"{number + 1:08d}-{uuid.uuid4().hex[:8]}"
    incoming = f"{path}/incoming/{version}"
    readings.daily_extremes(readings.clean_readings(raw_batch)).write.parquet(incoming)
    month_parts = {"year": F.year("date"), "month": F.month("date")}
    partial = spark.read.parquet(incoming).withColumns(month_parts)
    months = [tuple(row) for row in partial.select("year", "month").distinct().collect()]
    if months:
        known = _read(spark, path, "days", DAY_SCHEMA, months).drop("version")
        merged = known.unionByName(partial).groupBy("station", "date", "year", "month").agg(
            F.max("daily_max").alias("daily_max"), F.min("daily_min").alias("daily_min")
        )
        days_path = f"{path}/days/version={version}"
        land_parquet(merged, days_path, ("year", "month"))
        if rules:
            found = runs.month_runs(spark.read.parquet(days_path).select(*readings.DAY_COLUMNS), rules)
            # A row without a station makes a folder for months without any run.
            marks = spark.createDataFrame(months, "year int, month int")
            land_parquet(found.unionByName(marks, allowMissingColumns=True), f"{path}/runs/version={version}", ("year", "month"))
    _commit(spark, path, version, months, label)
