"""Quality views over a few made-up raw rows, against expected rows written by hand."""

import datetime as dt

import pytest

from spells.operators import quality
from spells.sources.landing import RAW_SCHEMA


@pytest.fixture(scope="module")
def raw(spark):
    rows = [  # file month, time, location, highest and lowest temperature
        (7, "2003-07-01 00:10:00", " a ", "21.5", "20.0"),
        (7, "2003-07-01 00:20:00", "a", "NaN", ""),
        (7, "2003-07-02 00:10:00", "a", "1,5", None),
        (7, "2003-07-02 24:00:00", "a", "", "-Infinity"),
        (8, "2003-07-31 23:50:00", "b", "30.1", "1e999"),
        (8, "2003-08-01 00:00:00", None, "18.0", "17.0"),
    ]
    return spark.createDataFrame([
        ("n.tgz", f"kis_tot_2003{month:02d}", 2003, month, dtg, location, None, tx, tn, None, None, None)
        for month, dtg, location, tx, tn in rows
    ], RAW_SCHEMA)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_late_readings(raw):
    assert rows_of(quality.late_readings(raw)) == {
        ("n.tgz", "kis_tot_200308", "b", dt.datetime(2003, 7, 31, 23, 50), 30.1, None, "200308", "200307", 1)
    }


def test_non_finite_values(raw):
    found = quality.non_finite_values(raw).select("location", "field", "raw_text")
    assert rows_of(found) == {
        ("a", "tx_dryb_10", "NaN"), ("a", "tn_dryb_10", "-Infinity"), ("b", "tn_dryb_10", "1e999")
    }


def test_station_month_quality(raw):
    assert rows_of(quality.station_month_quality(raw)) == {
        ("a", 2003, 7, 4, 1, 1, 2, 2, 1, 2), ("b", 2003, 8, 1, 0, 0, 0, 0, 1, 1)
    }


def test_quarantined_rows(raw):
    found = quality.quarantine(raw).select("dtg", "reasons").collect()
    assert {r["dtg"]: r["reasons"] for r in found} == {
        "2003-07-01 00:20:00": ["bad_tx"], "2003-07-02 00:10:00": ["bad_tx"],
        "2003-07-02 24:00:00": ["bad_time", "bad_tn"], "2003-07-31 23:50:00": ["bad_tn"],
        "2003-08-01 00:00:00": ["no_station"],
    }


def test_register_check_and_stations_per_month(spark, raw):
    days = spark.createDataFrame([("c",), ("c",), ("d",)], "station string")
    register = spark.createDataFrame([("a",), ("d",), ("e",)], "station string")
    assert rows_of(quality.register_check(raw, days, register)) == {
        ("b", "data_only", 1), ("c", "data_only", 2), ("e", "register_only", 0)
    }
    assert rows_of(quality.distinct_stations_per_month(raw)) == {(2003, 7, 1), (2003, 8, 1)}
