"""Landing round trips, partition replacement and pruning, incremental loads
and episode refresh."""

import oracle
import pytest
from pyspark.sql import functions as F

from spells.functions.months import MonthRange
from spells.functions.rules import COLDWAVE, HEATWAVE
from spells.operators import readings, report, runs
from spells.plans import landing
from spells.sources.landing import RAW_SCHEMA, land_by_station, land_parquet, read_csv_by_header, read_landed, read_months
from spells.sources.storage import read_table


def rows(df):
    return oracle.normalised(oracle.spark_rows(df))


def test_parquet_landing_round_trip_and_partial_overwrite(spark, sf001, scratch):
    raw = read_table(spark, sf001, "obs_raw")
    land_parquet(raw, scratch, ("year", "month"))
    assert rows(read_landed(spark, scratch, RAW_SCHEMA)) == rows(raw.select(*RAW_SCHEMA.fieldNames()))
    # Landing one month again, with fewer rows, replaces only that month.
    first = raw.agg(F.min(F.col("year") * 100 + F.col("month"))).first()[0]
    y, m = divmod(first, 100)
    subset = raw.filter((F.col("year") == y) & (F.col("month") == m)).limit(3)
    land_parquet(subset, scratch, ("year", "month"))
    back = read_landed(spark, scratch, RAW_SCHEMA)
    assert back.filter((F.col("year") == y) & (F.col("month") == m)).count() == 3
    others = raw.filter(~((F.col("year") == y) & (F.col("month") == m)))
    assert rows(back.filter(~((F.col("year") == y) & (F.col("month") == m)))) == rows(others.select(*RAW_SCHEMA.fieldNames()))


def test_pruned_scan_reads_only_range(spark, sf001, scratch):
    raw = read_table(spark, sf001, "obs_raw")
    land_parquet(raw, scratch, ("year", "month"))
    months = MonthRange.of("201203", "201204")
    df = read_months(spark, scratch, months)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert rows(df) == rows(raw.filter(months.predicate()).select(*RAW_SCHEMA.fieldNames()))


def test_csv_landing_round_trip(spark, sf001):
    back = landing.csv_landing(spark, sf001)
    raw = read_table(spark, sf001, "obs_raw").select(*[
        F.nullif(F.col(c), F.lit("")).alias(c) if t.dataType.simpleString() == "string" else F.col(c)
        for c, t in zip(RAW_SCHEMA.fieldNames(), RAW_SCHEMA.fields)
    ])
    assert rows(back) == rows(raw)


def test_incremental_load_lands_pending_once(spark, sf01, scratch):
    lines = read_table(spark, sf01, "month_lines")
    log = read_table(spark, sf01, "landing_log")
    landed, log_path = f"{scratch}/landed", f"{scratch}/log"
    first = landing.land_pending(spark, lines, log, landed, log_path)
    pending = landing.pending_members(lines, log).select("archive", F.col("member").alias("src_file"))
    assert pending.count() > 0
    want = landing.sliced_members(lines).join(pending, ["archive", "src_file"], "left_semi")
    assert rows(first) == rows(want.select(*first.columns))
    full = landing.read_log(spark, log_path, log)
    again = landing.land_pending(spark, lines, full, landed, log_path)
    assert again.count() == 0
    statuses = full.groupBy("status").count().collect()
    assert {r["status"] for r in statuses} >= {"started", "done"}


def test_refresh_equals_full_recomputation(spark, sf01):
    got = landing.episode_refresh_after_load(spark, sf01)
    raw = read_table(spark, sf01, "obs_raw")
    lines = read_table(spark, sf01, "month_lines")
    log = read_table(spark, sf01, "landing_log")
    pending = landing.pending_members(lines, log).select("archive", F.col("member").alias("src_file"))
    new_rows = landing.sliced_members(lines).join(pending, ["archive", "src_file"], "left_semi")
    kept = raw.join(pending, ["archive", "src_file"], "left_anti")
    combined = kept.select("dtg", "location", "tx_dryb_10", "tn_dryb_10").unionByName(
        new_rows.select("dtg", "location", "tx_dryb_10", "tn_dryb_10"))
    want = runs.all_station_episodes(readings.daily_extremes(readings.clean_readings(combined)))
    assert rows(got) == rows(want)


def test_quarantine_keeps_bad_rows_out(spark, sf01):
    q = landing.raw_reading_quarantine(spark, sf01)
    reasons = {r for row in q.select("reasons").collect() for r in row["reasons"]}
    assert reasons <= {"no_station", "bad_time", "bad_tx", "bad_tn"}
    assert q.count() > 0


def test_exports_round_trip(spark, sf001):
    from spells.plans import daily

    want = rows(daily.episodes_all_stations(spark, sf001))
    assert rows(landing.export_csv(spark, sf001)) == want
    assert rows(landing.export_json(spark, sf001)) == want


def test_reversed_range_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        landing.heatwave_report_from_landed(spark, sf001, first="201205", last="201201")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_rows_are_bound_to_headers_without_sorting_them(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n3,\n")
    (tmp_path / "b.csv").write_text("y,x\n5,4\n")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        df = read_csv_by_header(spark, str(tmp_path))
        assert sorted(map(tuple, df.select("x", "y").collect())) == [("1", "2"), ("3", None), ("4", "5")]
        assert "Sort" not in plan_of(df) and "hashpartitioning" not in plan_of(df)
    finally:
        spark.conf.set(name, before)


def test_report_reads_one_stations_part_of_the_chosen_months(spark, sf01, scratch):
    landing.land_station_readings(read_table(spark, sf01, "obs_raw"), scratch)
    df = landing.heatwave_report_from_landed(spark, sf01, first="201201", last="201212", store=scratch)
    plan = plan_of(df)
    assert "EqualTo(station,04170_T_a)" in plan.split("PushedFilters")[1]
    assert "year" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert df.columns == ["from_date", "to_date_inc", "duration_in_days", "number_of_tropical_days", "max_temperature"]


@pytest.mark.parametrize("station, first, last", [("04170_T_a", None, None), ("04170_T_a", "201203", "201207"), ("none", None, None)])
def test_reports_from_the_store_equal_reports_from_raw_rows(spark, sf01, station, first, last):
    raw = read_table(spark, sf01, "obs_raw").filter(MonthRange.of(first, last).predicate())
    days = readings.daily_extremes(readings.clean_readings(raw, [station]))
    for rule, job in ((HEATWAVE, landing.heatwave_report_from_landed), (COLDWAVE, landing.coldwave_report_from_landed)):
        found = job(spark, sf01, station, first, last).collect()
        assert found == report.episode_report(runs.episodes(days, rule), rule).collect()


def test_station_store_can_be_skipped_through(spark, scratch, tmp_path):
    """Made-up rows: each row group holds few stations, and has a Bloom filter on them."""
    rows = spark.range(40_000).selectExpr("2012 as year", "7 as month", "concat('S', id % 400) as station", "id as ts")
    land_by_station(rows, str(tmp_path), ("year", "month"), ("ts",), rows_skipped=1000)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    groups = []
    for file in tmp_path.glob("year=2012/month=7/*.parquet"):
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(str(file)), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        for block in reader.getFooter().getBlocks():
            column = next(c for c in block.getColumns() if c.getPath().toDotString() == "station")
            assert column.getBloomFilterOffset() > 0
            groups.append((column.getStatistics().minAsString(), column.getStatistics().maxAsString()))
        reader.close()
    assert len(groups) >= 40 and sum(low <= "S17" <= high for low, high in groups) <= 2


LINES = "archive string, member string, line_no long, line string"
HEADER = "# DTG               LOCATION  TX_DRYB_10"


def member(lines, month="200107"):
    return [("net.tgz", f"kis_tot_{month}", i, line) for i, line in enumerate(lines, 1)]


def test_a_member_that_gives_no_rows_replaces_its_earlier_ones(spark, scratch):
    line = "2001-07-01 00:10:00 260_T_a   25.0"
    both = member([HEADER, line]) + member([HEADER, line], "200108")
    landing.land_members(spark.createDataFrame(both, LINES), scratch)
    assert landing.read_landed_members(spark, scratch).count() == 2
    landing.land_members(spark.createDataFrame(member([line]), LINES), scratch)
    assert [row["month"] for row in landing.read_landed_members(spark, scratch).collect()] == [8]


def test_refresh_covers_stations_that_left_a_member(spark, scratch):
    old = [("net.tgz", "kis_tot_200107", 2001, 7, f"2001-07-{day:02d} 12:00:00", "260_T_a", None, "31.0", "20.0", None, None, None)
           for day in range(1, 8)]
    raw = spark.createDataFrame(old, RAW_SCHEMA)
    stored = runs.all_station_episodes(readings.daily_extremes(readings.clean_readings(raw)))
    assert stored.count() == 1
    members = raw.select("archive", "src_file").distinct()
    new = raw.limit(1).withColumn("location", F.lit("270_T_a"))
    assert landing.refresh_episodes(spark, raw, stored, members, new, scratch).count() == 0


def test_a_large_month_is_written_by_several_tasks(spark, scratch):
    noise = F.sha2(F.col("id").cast("string"), 512)
    rows = spark.range(60_000).select(F.lit(2001).alias("year"), F.lit(7).alias("month"), noise.alias("text"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        land_parquet(rows.repartition(4), scratch, ("year", "month"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(spark.read.parquet(scratch).inputFiles()) > 1
