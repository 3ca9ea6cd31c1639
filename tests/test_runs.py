"""Run detection on hand-made daily rows: the reference's cases and edges."""

import pytest
from helpers import days, episode_tuples

from spells.functions.rules import COLDWAVE, HEATWAVE, rule_from_spec
from spells.operators import runs


def heat(spark, start, maxima, minima=None):
    return episode_tuples(runs.episodes(days(spark, start, maxima, minima), HEATWAVE))


def cold(spark, start, maxima, minima):
    return episode_tuples(runs.episodes(days(spark, start, maxima, minima), COLDWAVE))


def test_minimal_heatwave(spark):
    assert heat(spark, "2003-08-01", [31, 31, 31, 26, 26]) == [("2003-08-01", "2003-08-05", 5, 3, 31.0)]


def test_gap_splits_runs(spark):
    got = heat(spark, "2003-08-01", [31, 31, 31, 26, 26, "-", 31, 31, 31, 26, 26])
    assert got == [("2003-08-01", "2003-08-05", 5, 3, 31.0), ("2003-08-07", "2003-08-11", 5, 3, 31.0)]


def test_minimal_coldwave(spark):
    got = cold(spark, "2012-02-01", [-0.5] * 5, [-12, -12, -12, -5, -5])
    assert got == [("2012-02-01", "2012-02-05", 5, 3, -12.0)]


@pytest.mark.parametrize("maxima, expected", [
    ([30, 25, 30, 25, 30], [("2003-08-01", "2003-08-05", 5, 3, 30.0)]),   # inclusive bounds
    ([31, 31, 31, 31], []),                                              # too short
    ([31, 31, 29.9, 26, 26, 26], []),                                    # too mild
    ([31, 31, 31, 24.9, 31, 31], []),                                    # cool day splits
    ([31, 31, 31, None, 31, 31], []),                                    # null day splits
])
def test_heat_edges(spark, maxima, expected):
    assert heat(spark, "2003-08-01", maxima) == expected


def test_heat_across_months(spark):
    assert heat(spark, "2003-07-30", [31, 31, 31, 26, 26]) == [("2003-07-30", "2003-08-03", 5, 3, 31.0)]


@pytest.mark.parametrize("start, maxima, minima, expected", [
    ("2012-02-01", [-1, -1, 0, -1, -1], [-12] * 5, []),
    ("2012-02-01", [-1] * 5, [-12, -12, -10, -5, -5], []),
    ("2012-02-01", [-1] * 5, [-11, None, -13, None, -12], [("2012-02-01", "2012-02-05", 5, 3, -13.0)]),
    ("2012-02-01", [-1] * 5, [None] * 5, []),
    ("2011-12-30", [-1] * 5, [-12] * 5, [("2011-12-30", "2012-01-03", 5, 5, -12.0)]),
    ("2012-02-27", [-1] * 5, [-12] * 5, [("2012-02-27", "2012-03-02", 5, 5, -12.0)]),
])
def test_cold_edges(spark, start, maxima, minima, expected):
    assert cold(spark, start, maxima, minima) == expected


def test_stations_are_independent(spark):
    a = days(spark, "2003-08-01", [31, 31, 31, 26, 26], station="A")
    b = days(spark, "2003-08-03", [31, 31, 31, 31, 31, 31], station="B")
    got = runs.episodes(a.unionByName(b), HEATWAVE).orderBy("station").collect()
    assert [(r["station"], r["duration"]) for r in got] == [("A", 5), ("B", 6)]


def test_multi_rule_matches_single_rules(spark):
    df = days(spark, "2012-01-01", [-1] * 6 + [31] * 6, [-12] * 6 + [20] * 6)
    multi = runs.multi_rule_episodes(df, [HEATWAVE, COLDWAVE])
    got = sorted((r["rule"], r["from_date"].isoformat(), r["duration"], r["extreme_temp"]) for r in multi.collect())
    assert got == [("coldwave", "2012-01-01", 6, -12.0), ("heatwave", "2012-01-07", 6, 31.0)]


def test_custom_rule_and_errors(spark):
    warm = rule_from_spec({"name": "warm", "qualifies": ("daily_max", ">", 20), "special": ("daily_min", ">=", 15),
                           "min_days": 2, "min_special": 1, "extreme": "max_daily_max"})
    df = days(spark, "2010-06-01", [21, 22, 20, 25, 26], [10, 15, 0, 16, 1])
    assert episode_tuples(runs.episodes(df, warm)) == [
        ("2010-06-01", "2010-06-02", 2, 1, 22.0), ("2010-06-04", "2010-06-05", 2, 1, 26.0)]
    with pytest.raises(ValueError):
        rule_from_spec({"name": "x", "qualifies": ("daily_max", "==", 1), "special": ("daily_max", ">", 1)})
    with pytest.raises(ValueError):
        rule_from_spec({"name": "x", "qualifies": ("daily_max", ">", 1), "special": ("daily_max", ">", 1),
                        "extreme": "median"})


def test_run_labels_and_ordinal(spark):
    df = days(spark, "2012-02-27", [26, 26, 26, 20, 26], [0] * 5)
    labelled = runs.run_labels(df, HEATWAVE).orderBy("date").collect()
    assert [(r["run_start"].isoformat(), r["run_day"]) for r in labelled] == [
        ("2012-02-27", 1), ("2012-02-27", 2), ("2012-02-27", 3), ("2012-03-02", 1)]
    ordinals = runs.with_ordinal(runs.qualifying_days(df, HEATWAVE)).orderBy("date").collect()
    assert [r["ordinal"] for r in ordinals] == [1, 2, 3, 4]


def test_window_is_keyed_by_station(spark):
    plan = runs.episodes(days(spark, "2003-08-01", [31] * 5), HEATWAVE)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
