"""Fixed-width members: layouts, governing headers and slicing by name,
checked on invented members and against a plain-Python slicer."""

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from spells.functions.rules import COLDWAVE, HEATWAVE
from spells.operators import readings, report, runs
from spells.plans import archive as archive_jobs
from spells.sources import fixed_width as fw

# Two invented members: columns in different orders, data from offset 0,
# a missing field, a blank line, a comment between data lines.
JULY = [
    "# synthetic sample",
    "# DTG                LOCATION  NAME     TN_DRYB_10  TX_DRYB_10",
    "2003-07-31 23:50:00  260_T_a   De Bilt  17.5        18.1",
    "2003-07-31 23:40:00  260_T_a   De Bilt              18.4",
    "",
    "2003-07-31 23:30:00  260_T_a   De Bilt  17.9",
]
AUGUST = [
    "# DTG                LOCATION  TX_DRYB_10  TN_DRYB_10",
    "2003-08-01 00:00:00  260_T_a   18.0        17.4",
    "# trailing comment",
    "2003-08-01 12:00:00  999_X_x   35.0        22.0",
]


def lines_df(spark, members):
    rows = [("a.tgz", m, i + 1, line) for m, content in members.items() for i, line in enumerate(content)]
    return spark.createDataFrame(rows, "archive string, member string, line_no long, line string")


def test_scan_binds_by_name(spark):
    df = lines_df(spark, {"kis_tot_200307": JULY, "kis_tot_200308": AUGUST})
    got = fw.scan(df).orderBy("dtg").collect()
    assert [(r["dtg"], r["location"], r["name"], r["tx_dryb_10"], r["tn_dryb_10"], r["t_dryb_10"]) for r in got] == [
        ("2003-07-31 23:30:00", "260_T_a", "De Bilt", None, "17.9", None),
        ("2003-07-31 23:40:00", "260_T_a", "De Bilt", "18.4", None, None),
        ("2003-07-31 23:50:00", "260_T_a", "De Bilt", "18.1", "17.5", None),
        ("2003-08-01 00:00:00", "260_T_a", None, "18.0", "17.4", None),
        ("2003-08-01 12:00:00", "999_X_x", None, "35.0", "22.0", None),
    ]


def test_layout_offsets(spark):
    df = lines_df(spark, {"kis_tot_200308": AUGUST})
    cols = fw.layout_columns(fw.header_layouts(df)).orderBy("position").collect()
    assert [(c["column_name"], c["start"], c["width"]) for c in cols] == [
        ("DTG", 0, 21), ("LOCATION", 21, 10), ("TX_DRYB_10", 31, 12), ("TN_DRYB_10", 43, None)]


def test_lines_before_header_and_second_header(spark):
    member = [
        "2003-08-01 00:00:00  early line before any header",
        "# DTG                LOCATION  TX_DRYB_10",
        "2003-08-01 00:10:00  A         1.0",
        "# DTG                TX_DRYB_10  LOCATION",
        "2003-08-01 00:20:00  2.0         B",
        "   ",
    ]
    df = lines_df(spark, {"kis_tot_200308": member, "kis_tot_200309": ["no header here", "# note"]})
    got = fw.data_lines(df).select("line_no", "header.line_no").orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(3, 2), (5, 4)]
    sliced = fw.scan(df).orderBy("line_no").collect()
    assert [(r["location"], r["tx_dryb_10"]) for r in sliced] == [("A", "1.0"), ("B", "2.0")]
    orphans = fw.headerless_members(df).orderBy("member").collect()
    assert [(r["member"], r["orphaned"], r["has_header"], r["first_orphan"]) for r in orphans] == [
        ("kis_tot_200308", 1, True, 1), ("kis_tot_200309", 1, False, 1)]


def test_member_selection(spark):
    names = ["kis_tot_200307", "kis_tot_200308", "kis_tot_200309", "kis_tot_200307.txt", "notes.txt", "x/kis_tot_200308 "]
    df = lines_df(spark, {n: ["# x"] for n in names})
    from spells.functions.months import MonthRange

    got = fw.select_month_members(df, MonthRange.of("200307", "200308")).orderBy("member").collect()
    assert [(r["member"], r["month"]) for r in got] == [
        ("kis_tot_200307", "200307"), ("kis_tot_200308", "200308"), ("x/kis_tot_200308 ", "200308")]


def _python_slice(lines: pd.DataFrame) -> set:
    """Plain-Python slicer over the whole table, member by member."""
    out = set()
    for (a, m), g in lines.sort_values("line_no").groupby(["archive", "member"]):
        layout = None
        for line_no, line in zip(g["line_no"], g["line"]):
            if line.startswith("# DTG"):
                names, starts, pos = [], [], 2
                for part in line[2:].split(" "):
                    if part:
                        names.append(part.lower())
                        starts.append(pos)
                    pos += len(part) + 1
                starts[0] = 0
                layout = (names, starts)
                continue
            if line.startswith("#") or not line.strip() or layout is None:
                continue
            names, starts = layout
            rec = {}
            for i, n in enumerate(names):
                end = starts[i + 1] if i + 1 < len(names) else None
                text = line[starts[i]:end].strip(" \t")
                rec.setdefault(n, text or None)
            out.add((a, m, int(line_no), *[rec.get(f) for f in fw.FIELDS]))
    return out


def test_scan_equals_python_slicer(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "month_lines.parquet"))
    want = _python_slice(pdf)
    got = {tuple(r) for r in archive_jobs.fixed_width_scan(spark, sf01).collect()}
    assert got == want


def test_union_binds_reordered_columns_by_name(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "month_lines.parquet"))
    want = {(a, m, m[8:], *rest) for a, m, *rest in _python_slice(pdf) if re.fullmatch(r"kis_tot_\d{4}(0[1-9]|1[0-2])", m)}
    rows = [tuple(r) for r in archive_jobs.union_monthly_layouts(spark, sf01).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_reports_from_archives_equal_detection_on_sliced_rows(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "month_lines.parquet"))
    rows = [(r[3], r[4], r[6], r[7]) for r in _python_slice(pdf) if re.fullmatch(r"kis_tot_\d{6}", r[1])]
    raw = spark.createDataFrame(rows, "dtg string, location string, tx_dryb_10 string, tn_dryb_10 string")
    days = readings.daily_extremes(readings.clean_readings(raw))
    for rule, job in ((HEATWAVE, archive_jobs.heatwave_report_from_archive), (COLDWAVE, archive_jobs.coldwave_report_from_archive)):
        found = runs.episodes(days.filter("station = '04170_T_a'"), rule)
        assert job(spark, sf01).collect() == report.episode_report(found, rule).collect()


def test_layout_catalog_counts_headers_members_and_lines(spark):
    reordered = [JULY[1], JULY[2], AUGUST[0], AUGUST[1], AUGUST[3], AUGUST[0]]
    df = lines_df(spark, {"kis_tot_200307": JULY, "kis_tot_200308": AUGUST, "kis_tot_200309": reordered})
    found = {r["layout"]: (r["column_names"], r["headers"], r["members"], r["data_lines"]) for r in fw.layout_catalog(df).collect()}
    assert found == {
        "DTG:0 LOCATION:21 NAME:31 TN_DRYB_10:40 TX_DRYB_10:52": (["DTG", "LOCATION", "NAME", "TN_DRYB_10", "TX_DRYB_10"], 2, 2, 4),
        "DTG:0 LOCATION:21 TX_DRYB_10:31 TN_DRYB_10:43": (["DTG", "LOCATION", "TX_DRYB_10", "TN_DRYB_10"], 3, 2, 4),
    }


def test_members_without_their_header_are_recovered(spark, sf01):
    """Headers of a quarter of the members are taken away for this test."""
    lines = spark.read.parquet(f"{sf01}/month_lines.parquet").filter(fw.is_exact_month_file("member"))
    headers = lines.filter(fw.is_header("line")).groupBy("archive", "member").agg(F.count("*").alias("n"), F.min("line_no").alias("at"))
    chosen = headers.filter(F.pmod(F.xxhash64("archive", "member"), F.lit(4)) == 0).filter("n = 1").drop("n").checkpoint()
    cut = lines.join(chosen.select("archive", "member", F.col("at").alias("line_no")), ["archive", "member", "line_no"], "left_anti")
    found = fw.recovered_lines(cut).join(chosen.select("archive", "member"), ["archive", "member"], "left_semi")
    expected = fw.scan(lines).join(chosen, ["archive", "member"]).filter("line_no > at").drop("at")
    assert chosen.count() > 1 and found.filter("recovered").count() >= 0.9 * found.count()
    recovered = found.filter("recovered").drop("recovered")
    missing = expected.join(found.filter("not recovered"), ["archive", "member", "line_no"], "left_anti").exceptAll(recovered.select(*expected.columns))
    assert missing.isEmpty()


def test_doubtful_members_stay_flagged(spark):
    """Made-up members: one fits no layout, one fits two that swap the temperatures."""
    swapped = ["# DTG                LOCATION  TN_DRYB_10  TX_DRYB_10"]
    unclear, foreign = AUGUST[1:2] * 3, ["completely different text"] * 2
    df = lines_df(spark, {"kis_tot_200308": AUGUST, "kis_tot_200309": swapped, "kis_tot_200310": unclear, "kis_tot_200311": foreign})
    found = fw.recovered_lines(df)
    assert found.count() == 5 and found.filter("recovered or dtg is not null").isEmpty()
    known = fw.recovered_lines(df.filter("member <> 'kis_tot_200309'")).filter("recovered").collect()
    assert [(r["member"], r["tx_dryb_10"], r["tn_dryb_10"]) for r in known] == [("kis_tot_200310", "18.0", "17.4")] * 3
    without = fw.recovered_lines(df.filter("member > 'kis_tot_200309'"))
    assert without.count() == 5 and without.filter("recovered").isEmpty()
