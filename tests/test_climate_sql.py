"""Jobs and operators on days equal their reference SQL, on the generated
tables and on the copy with odd rows."""

import datetime as dt
import os

import oracle
import pytest
from pyspark.sql import functions as F

from spells.functions import rules
from spells.functions.rules import COLDWAVE, HEATWAVE
from spells.operators import limits, local, runs
from spells.plans import climate_sql, daily, history, landing
from spells.sources.storage import read_table
from spells.streaming import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def test_episodes_from_daily_archive(spark, path):
    oracle.assert_same_rows(landing.episodes_from_daily_archive(spark, path), oracle.duck(path), climate_sql.EPISODES_FROM_DAILY_ARCHIVE)


def test_warm_spells(spark, path):
    days = history.joint_days(spark, path).checkpoint()
    con = oracle.duck(path)
    con.register("frame", days.toPandas())
    con.execute("CREATE TABLE days AS SELECT station, CAST(date AS DATE) AS date, daily_max FROM frame")
    assert oracle.assert_same_rows(local.warm_spells(days), con, climate_sql.WARM_SPELLS) > 20


def test_notices_given_in_several_runs(spark, path, scratch):
    """File months arrive in three waves, and each run goes on from the last."""
    raw = read_table(spark, path, "obs_raw")
    months = [tuple(r) for r in raw.select("year", "month").distinct().orderBy("year", "month").collect()]
    given = 0
    for part in (months[:5], months[5:6], months[6:]):
        chosen = F.struct("year", "month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in part])
        raw.filter(chosen).write.mode("append").partitionBy("year", "month").parquet(f"{scratch}/source")
        for _ in range(2):  # the second run finds nothing new
            jobs.notify_episodes(spark, f"{scratch}/source", f"{scratch}/runs", f"{scratch}/progress")
        found = jobs.read_notices(spark, f"{scratch}/runs")
        assert found.count() > given
        given = found.count()
    oracle.assert_same_rows(found, oracle.duck(path), climate_sql.STREAMING_EPISODE_NOTICES)


def test_limits_equal_single_rules(spark, sf01):
    """Each limit as a rule of its own, also for other minimum counts."""
    days = daily.daily_dedup(spark, sf01)
    chosen = {HEATWAVE.with_criteria(3, 1): (231, 252), COLDWAVE.with_criteria(2, 0): (-31, 4)}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in limits.episode_limits(days, chosen).collect()}
    single, expected = [], {}
    for rule, (low, high) in chosen.items():
        for t in range(low, high + 1):
            offset = 50 if rule.hottest_first else -100
            single.append(rules.Rule(f"{rule.name} {t}", rules.Test("daily_max", rule.qualifies.op, t / 10),
                                      rules.Test(rule.special.column, rule.special.op, (t + offset) / 10), rule.min_days, rule.min_special, rule.extreme))
    for r in runs.multi_rule_episodes(days, single).collect():
        name, t = r["rule"].split()
        expected.setdefault((r["station"], name, int(t)), []).append(r["duration"])
    assert found == {key: (len(spans), sum(spans), max(spans)) for key, spans in expected.items()}


def test_values_set_aside_are_written(spark, sf01, scratch):
    daily.checked_episodes(spark, sf01, work_dir=scratch)
    kept = spark.read.parquet(f"{scratch}/set_aside")
    assert kept.count() > 0
    beyond = [F.abs(F.col(f"contradicted_{kind}") - F.col(f"typical_{kind}")) > 30 for kind in ("tx", "tn")]
    assert kept.filter(~F.coalesce(beyond[0], F.lit(False)) & ~F.coalesce(beyond[1], F.lit(False))).isEmpty()


def test_percentiles_are_close(spark, path):
    days = [tuple(r) for r in daily.daily_extremes(spark, path).select("station", F.month("date"), "daily_max").dropna().collect()]
    for r in daily.daily_max_percentiles(spark, path).collect():
        values = sorted(value for station, month, value in days if (station, month) == (r["station"], r["month"]))
        exact, slack = -(-9 * len(values) // 10), 0.01 * len(values) + 1
        ranks = [i for i, value in enumerate(values, 1) if value == r["p90"]]
        assert r["n"] == len(values) and any(abs(rank - exact) <= slack for rank in ranks)


def test_typical_temperatures_are_found_once(spark):
    rows = [("a", dt.datetime(2003, 7, 1, 12), dt.date(2003, 7, 1), 20.0, 10.0)]
    found = spark.createDataFrame(rows, "station string, ts timestamp_ntz, date date, tx double, tn double")
    checked = local.with_contradicted(found)
    # Each use of the result would repeat what its plan still holds.
    assert "percentile" not in checked._jdf.queryExecution().optimizedPlan().toString()
    assert checked.select("tx", "typical_tx").first() == (20.0, 20.0)
