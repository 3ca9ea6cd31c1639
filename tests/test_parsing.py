"""Parsing of reading times, temperatures and station codes."""

import datetime as dt

import pytest

from spells.functions.months import MonthRange, parse_month
from spells.functions.parsing import is_non_finite_text, parse_reading_time, parse_temperature, station_code
from spells.operators import readings


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize("text", ["2003-08-01 00:10:00", "03-08-01 00:10:00", "20030801001000"])
def test_three_styles(spark, text):
    assert one(spark, parse_reading_time, text) == dt.datetime(2003, 8, 1, 0, 10)


def test_two_digit_year_is_this_century(spark):
    assert one(spark, parse_reading_time, "99-08-01 00:10:00") == dt.datetime(2099, 8, 1, 0, 10)


@pytest.mark.parametrize("text", [
    "2003-08-01", "2003-08-01 24:00:00", "2003-02-30 00:00:00", "2003-8-1 00:10:00", "030801001000",
    " 2003-08-01 00:10:00", "2003-08-01 00:10:00 ", "2003-08-01 00:60:00", "2003-08-01 00:10:60",
    "2003-08-01 00:10:00.5", "2003-13-01 00:10:00", None,
])
def test_unparseable_times(spark, text):
    assert one(spark, parse_reading_time, text) is None


@pytest.mark.parametrize("text, value", [
    (" 1.5 ", 1.5), ("-.5", -0.5), ("1e2", 100.0), ("1e1", 10.0), ("+3.0", 3.0), ("180", 180.0), ("\t21.5\t", 21.5),
    ("", None), (" ", None), ("abc", None), ("1,5", None), ("-", None), ("NaN", None), ("Infinity", None),
    ("1e400", None), ("1d", None), (None, None),
])
def test_temperatures(spark, text, value):
    assert one(spark, parse_temperature, text) == value


@pytest.mark.parametrize("text, expected", [
    ("NaN", True), (" inf ", True), ("-Infinity", True), ("+INF", True), ("1e400", True),
    ("1.5", False), ("abc", False), ("", False), (None, False),
])
def test_non_finite(spark, text, expected):
    assert one(spark, is_non_finite_text, text) is expected


@pytest.mark.parametrize("text, code", [(" 260_T_a ", "260_T_a"), ("260_t_a", "260_t_a"), ("   ", None), (None, None)])
def test_station_code(spark, text, code):
    assert one(spark, station_code, text) == code


def test_clean_readings_reference_rows(spark):
    # Raw rows shaped like the observation files; the foreign station is made up for the test.
    raw = spark.createDataFrame([
        ("2003-08-01 12:00:00", "260_T_a", "", "180"),
        ("2003-08-01 12:00:00", "999_X_x", "35.0", "22.0"),
        ("2003-08-01 24:00:00", "260_T_a", "30.0", "20.0"),
        ("2003-08-02 00:00:00", " 260_T_a ", "31.0", "abc"),
    ], "dtg string, location string, tx_dryb_10 string, tn_dryb_10 string")
    got = readings.clean_readings(raw, ["260_T_a"]).orderBy("ts").collect()
    assert [(r["date"].isoformat(), r["tx"], r["tn"]) for r in got] == [
        ("2003-08-01", None, 180.0), ("2003-08-02", 31.0, None)]


def test_daily_extremes_ignore_repeats_and_nulls(spark):
    raw = spark.createDataFrame([
        ("2003-08-01 12:00:00", "A", "20.0", "10.0"),
        ("2003-08-01 12:00:00", "A", "20.0", "10.0"),
        ("2003-08-01 13:00:00", "A", "", "9.0"),
        ("2003-08-02 00:00:00", "A", "", ""),
    ], "dtg string, location string, tx_dryb_10 string, tn_dryb_10 string")
    got = readings.daily_extremes(readings.clean_readings(raw)).orderBy("date").collect()
    assert [(r["date"].isoformat(), r["daily_max"], r["daily_min"]) for r in got] == [
        ("2003-08-01", 20.0, 9.0), ("2003-08-02", None, None)]


def test_month_ranges():
    assert parse_month("200308") == (2003, 8)
    with pytest.raises(ValueError):
        MonthRange.of("200402", "200311")
    with pytest.raises(ValueError):
        parse_month("200313")
    r = MonthRange.of_years(2003, 2004, 11, 2)
    assert r.first == (2003, 11) and r.last == (2004, 2)


def test_month_range_predicate(spark):
    df = spark.createDataFrame([(y, m) for y in (2003, 2004) for m in range(1, 13)], "year int, month int")
    got = df.filter(MonthRange.of("200311", "200402").predicate()).count()
    assert got == 4


def test_cleaning_parses_each_time_once(spark):
    raw = spark.createDataFrame([], "dtg string, location string, tx_dryb_10 string, tn_dryb_10 string, month int")
    found = readings.clean_readings(raw.repartition(1), keep=("month",)).filter("month(date) = month and year(date) > 2000")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
