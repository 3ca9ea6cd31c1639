"""Month-by-month detection with saved state and progress.

File months are processed in ascending order. Each step sees only the rows of
its month's files and the calendar months that they touch in the saved state.
The record that switches to a step's results also marks its month as finished,
so a run that stops resumes after the last finished month and loses no day. The
episodes after the last month equal detection over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.functions.parsing import month_code
from spells.sources.landing import RAW_SCHEMA, land_parquet, read_landed
from spells.sources.storage import fresh_dir, read_table
from spells.streaming import state

#: What a step reads of the raw rows.
STEP_SCHEMA = T.StructType([RAW_SCHEMA[c] for c in ("year", "month", "dtg", "location", "tx_dryb_10", "tn_dryb_10")])


def finished_months(spark: SparkSession, work_dir: str) -> DataFrame:
    """File months (``label``, YYYYMM) whose results the state holds."""
    return state.read_commits(spark, work_dir).filter("label is not null").select("label").distinct()


def run_months(
    spark: SparkSession, raw: DataFrame, work_dir: str, stop_after: int | None = None
) -> DataFrame:
    """Process the file months of ``raw`` not yet finished, in order, and
    return the current episode table. ``stop_after`` ends the run after that
    many months (a deliberate stop, as a lost driver would cause). Each step
    filters ``raw`` by file month, so it should be partitioned by year and month.

    Only the list of file months (a few hundred values) reaches the driver."""
    done = finished_months(spark, work_dir).agg(F.max("label")).first()[0] or ""
    months = raw.select(month_code("year", "month").alias("label"), "year", "month").distinct().orderBy("label").collect()
    for label, year, month in [row for row in months if row["label"] > done][:stop_after]:
        batch = raw.filter((F.col("year") == year) & (F.col("month") == month))
        state.apply_raw_batch(spark, batch, work_dir, label=label)
    return state.read_episodes(spark, work_dir)


def monthly_incremental_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of every station after processing all file months of the
    landed raw table in order, with state under a new work folder. The raw
    rows are first landed by month, so that each step reads only its own."""
    work = fresh_dir(spark, "monthly_incremental")
    raw = read_table(spark, data_dir, "obs_raw").select(*STEP_SCHEMA.fieldNames())
    land_parquet(raw, f"{work}/raw", ("year", "month"))
    return run_months(spark, read_landed(spark, f"{work}/raw", STEP_SCHEMA), f"{work}/state")
