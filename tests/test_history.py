"""Historic deliveries, records, region-wide events and the log of episode changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import DAY_SCHEMA, d, days
from spells.functions.months import MonthRange
from spells.functions.parsing import parse_reading_time
from spells.operators import events, runs
from spells.plans import archive, history
from spells.sources import fixed_width as fw

HEADER = "# DTG              LOCATION  TX_DRYB_10 TN_DRYB_10"
LINE_SCHEMA = "network string, delivery int, member string, line_no long, line string"


def reading(date, tx, station="1_H_a"):
    """A made-up data line under HEADER."""
    return f"{date} 12:00:00".ljust(19) + station.ljust(10) + str(tx).ljust(11) + "1.0"


def delivery(number, member, *lines, network="n1"):
    return [(network, number, member, i, line) for i, line in enumerate(lines, 1)]


@pytest.mark.parametrize("base_year, text, year", [
    (2000, "51-01-01 00:00:00", 2051), (1951, "51-01-01 00:00:00", 1951), (1951, "50-01-01 00:00:00", 2050),
    (1951, "00-01-01 00:00:00", 2000), (1951, "1950-01-01 00:00:00", 1950),
])
def test_two_digit_years_lie_in_the_century_from_the_base_year(spark, base_year, text, year):
    row = spark.createDataFrame([(text,)], "t string").select(F.year(parse_reading_time("t", base_year))).first()
    assert row[0] == year


def test_latest_delivery_counts_whole(spark):
    lines = spark.createDataFrame(
        delivery(1, "kis_tot_196007", HEADER, reading("60-07-01", 30), reading("60-07-02", 31))
        + delivery(2, "kis_tot_196007", HEADER, reading("60-07-01", 20))
        + delivery(1, "kis_tot_196008", HEADER, reading("60-08-01", 25))
        + delivery(3, "kis_tot_196008", "# withdrawn")
        + delivery(1, "kis_tot_196007", HEADER, reading("60-07-03", 28), network="n2"), LINE_SCHEMA)
    found = {(r["date"], r["daily_max"]) for r in history.history_days(lines).collect()}
    assert found == {(d("1960-07-01"), 20.0), (d("1960-07-03"), 28.0)}


def test_members_outside_the_months_are_skipped_by_name(spark, sf01, capsys):
    """Both ends of the range reach the Parquet scan, for each table of lines."""
    for job in (history.historic_archive_episodes, archive.month_file_select, archive.heatwave_report_from_archive):
        job(spark, sf01, first="201203", last="201206").explain("formatted")
        scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
        assert scans and all("GreaterThanOrEqual(member,kis_tot_201203)" in scan and "LessThanOrEqual(member,kis_tot_201206~)" in scan for scan in scans)


def test_member_names_in_a_range(spark):
    names = ["kis_tot_200302", "kis_tot_200303", "kis_tot_200305 ", "kis_tot_ 200304", "a/kis_tot_200304", "kis_tot_200306",
             "kis_tot_200304.txt", "a/kis_tot_200307", "notes", None]
    lines = spark.createDataFrame([("a", name) for name in names], "archive string, member string")
    found = fw.select_month_members(lines, MonthRange.of("200303", "200305"))
    assert {r["member"]: r["month"] for r in found.collect()} == {
        "kis_tot_200303": "200303", "kis_tot_200305 ": "200305", "kis_tot_ 200304": "200304", "a/kis_tot_200304": "200304"}
    assert fw.select_month_members(lines).count() == 7


def test_deliveries_replace_changed_members_and_repeat_without_effect(spark, tmp_path):
    first = [HEADER, reading("60-07-01", 30), reading("60-07-02", 31)]
    lines = spark.createDataFrame(
        delivery(1, "kis_tot_196007", *first) + delivery(1, "kis_tot_196008", *first)
        + delivery(1, "kis_tot_196007", *first, network="n2") + delivery(1, "kis_tot_196007.txt", *first)
        + delivery(2, "kis_tot_196007", *first) + delivery(2, "kis_tot_196008", "# withdrawn")
        + delivery(3, "kis_tot_196008", HEADER, reading("60-08-05", 22)), LINE_SCHEMA)
    store, log = f"{tmp_path}/store", f"{tmp_path}/log"
    expected = {
        ("n1", 1, "kis_tot_196007", "added", 2, 0), ("n1", 1, "kis_tot_196008", "added", 2, 0),
        ("n2", 1, "kis_tot_196007", "added", 2, 0), ("n1", 2, "kis_tot_196007", "unchanged", 2, 2),
        ("n1", 2, "kis_tot_196008", "replaced", 0, 2), ("n1", 3, "kis_tot_196008", "replaced", 1, 0),
    }
    for _ in range(2):
        found = [tuple(r) for r in history.load_deliveries(spark, lines, store, log).collect()]
        assert len(found) == len(expected) and set(found) == expected
        rows = history.read_store(spark, store).groupBy("network", "month", "delivery").count().collect()
        assert {tuple(r) for r in rows} == {("n1", 7, 1, 2), ("n2", 7, 1, 2), ("n1", 8, 3, 1)}


def test_only_more_extreme_episodes_are_records(spark):
    rows = [("a", rule, dt.date(year, 7, 1), float(t)) for rule, temps in
            (("heatwave", (31, 33, 33, 32, 35)), ("coldwave", (-12, -11, -15))) for year, t in enumerate(temps, 2001)]
    found = events.record_episodes(spark.createDataFrame(rows, "station string, rule string, from_date date, extreme_temp double"))
    assert {(r["rule"], r["from_date"].year, r["previous_record"]) for r in found.collect()} == {
        ("heatwave", 2001, None), ("heatwave", 2002, 31.0), ("heatwave", 2005, 33.0), ("coldwave", 2001, None), ("coldwave", 2003, -12.0),
    }


def test_region_wide_events(spark):
    hot, mild = [31.0] * 6, [20.0] * 12
    table = days(spark, "2003-07-01", hot + [20.0] * 6, station="a").union(
        days(spark, "2003-07-01", [20.0] * 4 + [33.0] * 6 + [20.0] * 2, station="b"))
    for name in "cdef":
        table = table.union(days(spark, "2003-07-01", mild, station=name))
    one = events.regional_events(table, share=1 / 6).collect()
    assert [tuple(r) for r in one] == [("heatwave", d("2003-07-01"), d("2003-07-10"), 10, 2, 2, 33.0)]
    two = events.regional_events(table, share=2 / 6).collect()
    assert [tuple(r) for r in two] == [("heatwave", d("2003-07-05"), d("2003-07-06"), 2, 2, 2, 33.0)]


def test_changes_lead_from_each_months_episodes_to_the_next(spark):
    """Made-up readings, some corrected by later files, against detection on
    all rows up to each month."""
    arrivals = {
        "200307": [(i, 31.0) for i in range(1, 7)] + [(i, 31.0) for i in range(10, 15)] + [(i, -1.0) for i in range(20, 27)],
        "200308": [(7, 32.0), (22, 3.0), (40, 30.0)],
        "200309": [(8, 26.0), (9, 25.0), (12, 36.0)],
        "200310": [(0, 27.0)],
    }
    start = dt.date(2003, 6, 30)
    rows = [("a", start + dt.timedelta(days=day), month, tx, -12.0) for month, found in arrivals.items() for day, tx in found]
    readings = spark.createDataFrame(rows, "station string, date date, file_month string, tx double, tn double")
    log = events.episode_changes(events.day_versions(readings)).collect()
    assert {r["change"] for r in log} == {"added", "removed", "changed"}
    table = {}
    for month in arrivals:
        for r in (r for r in log if r["file_month"] == month):
            key, value = (r["station"], r["rule"], r["from_date"]), tuple(r)[5:]
            assert (key in table) == (r["change"] != "added") and (r["change"] != "changed" or table[key] != value)
            if r["change"] == "removed":
                assert table.pop(key) == value
            else:
                table[key] = value
        best = {}
        for station, date, arrived, tx, tn in rows:
            if arrived <= month:
                best[station, date] = max(tx, best.get((station, date), tx))
        known = spark.createDataFrame([(*key, tx, -12.0) for key, tx in best.items()], DAY_SCHEMA)
        expected = {tuple(r)[:3]: tuple(r)[3:] for r in runs.all_station_episodes(known).collect()}
        assert table == expected
