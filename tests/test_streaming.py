"""Streaming and month-by-month detection end equal to the batch results,
also across a stop and restart."""

import datetime as dt
from functools import reduce

import oracle
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spells.functions.rules import PRESETS
from spells.operators import readings, runs
from spells.plans import daily
from spells.sources.storage import read_table
from spells.streaming import incremental, jobs, state


def rows(df):
    return oracle.normalised(oracle.spark_rows(df))


def _waves(raw):
    idx = F.col("year") * 12 + F.col("month")
    lo, hi = raw.agg(F.min(idx), F.max(idx)).first()
    mid = (lo + hi) // 2
    return raw.filter(idx <= mid), raw.filter(idx > mid)


def test_streaming_episodes_equal_batch(spark, sf001, scratch):
    raw = read_table(spark, sf001, "obs_raw")
    for wave in _waves(raw):
        wave.write.mode("append").partitionBy("year", "month").parquet(f"{scratch}/source")
        jobs.maintain_episodes(spark, f"{scratch}/source", f"{scratch}/state", f"{scratch}/ckpt")
    assert rows(state.read_episodes(spark, f"{scratch}/state")) == rows(daily.episodes_all_stations(spark, sf001))
    assert rows(state.read_days(spark, f"{scratch}/state")) == rows(daily.daily_extremes(spark, sf001))


def test_monthly_incremental_resumes(spark, sf001, scratch):
    raw = read_table(spark, sf001, "obs_raw")
    incremental.run_months(spark, raw, scratch, stop_after=3)
    assert incremental.finished_months(spark, scratch).count() == 3
    got = incremental.run_months(spark, raw, scratch)
    n_months = raw.select("year", "month").distinct().count()
    assert incremental.finished_months(spark, scratch).count() == n_months
    assert rows(got) == rows(daily.episodes_all_stations(spark, sf001))


def raw_rows(spark, year, month, temperatures):
    """Made-up raw rows of one file month: date and maximum."""
    return spark.createDataFrame(
        [(year, month, f"{date} 12:00:00", "a", str(tx), "5.0") for date, tx in temperatures],
        "year int, month int, dtg string, location string, tx_dryb_10 string, tn_dryb_10 string")


def july_to_september(spark):
    """A hot spell over two month ends, with a late correction that splits it."""
    july = [(f"2003-07-{d}", 31) for d in range(27, 32)] + [("2003-07-02", 20)]
    august = [(f"2003-08-{d:02d}", 27) for d in range(1, 32) if d != 15]
    september = [(f"2003-09-0{d}", 33) for d in (1, 2, 3)] + [("2003-08-15", 26), ("2003-07-02", 21)]
    return reduce(DataFrame.unionByName, (raw_rows(spark, 2003, m, t) for m, t in ((7, july), (8, august), (9, september))))


def test_a_stop_before_the_switch_loses_no_day(spark, scratch, monkeypatch):
    raw = july_to_september(spark)
    incremental.run_months(spark, raw, scratch, stop_after=1)
    before = rows(state.read_days(spark, scratch)), rows(state.read_episodes(spark, scratch))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(state, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.run_months(spark, raw, scratch)
    assert (rows(state.read_days(spark, scratch)), rows(state.read_episodes(spark, scratch))) == before
    days = readings.daily_extremes(readings.clean_readings(raw))
    assert rows(incremental.run_months(spark, raw, scratch)) == rows(runs.all_station_episodes(days))
    assert rows(state.read_days(spark, scratch)) == rows(days)


def test_a_step_writes_only_the_months_it_touches(spark, scratch):
    raw = july_to_september(spark)
    incremental.run_months(spark, raw, scratch)
    touched = state.read_commits(spark, scratch).groupBy("label").agg(F.sort_array(F.collect_set("month")).alias("months")).collect()
    assert {r["label"]: r["months"] for r in touched} == {"200307": [7], "200308": [8], "200309": [7, 8, 9]}
    found = [tuple(r)[2:] for r in state.read_episodes(spark, scratch).collect()]
    assert found == [(dt.date(2003, 7, 27), dt.date(2003, 9, 3), 39, 8, 33.0)]


def test_a_month_step_opens_only_its_own_files(spark, sf001, monkeypatch):
    plans = []

    def plan(session, batch, *_, **__):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(state, "apply_raw_batch", plan)
    incremental.monthly_incremental_episodes(spark, sf001)
    assert plans and all("PartitionFilters: [isnotnull(year" in found for found in plans)


def test_joined_month_runs_equal_runs_of_all_days(spark, sf01):
    days = daily.daily_extremes(spark, sf01)
    columns = ["rule", "station", *runs.RUN_COLUMNS]
    joined = runs.joined_runs(runs.month_runs(days)).select(*columns)
    assert rows(joined) == rows(runs.multi_rule_runs(days, PRESETS).select(*columns))


def test_watermarked_days_are_final(spark, sf001, scratch):
    raw = read_table(spark, sf001, "obs_raw")
    raw.write.partitionBy("year", "month").parquet(f"{scratch}/source")
    jobs.final_daily_extremes(spark, f"{scratch}/source", f"{scratch}/days", f"{scratch}/ckpt", allowed_delay="2 days")
    got = spark.read.schema(jobs.FINAL_DAY_SCHEMA).parquet(f"{scratch}/days")
    batch = daily.daily_extremes(spark, sf001)
    # Every emitted day is a real station day; late readings may be dropped.
    assert got.join(batch, ["station", "date"], "left_anti").count() == 0
    assert got.count() > 0
