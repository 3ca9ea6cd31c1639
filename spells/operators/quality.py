"""Data-quality views of raw rows: what cleaning drops and why, readings
that come late or twice, non-finite values, and coverage per station month.

They read the same raw rows as cleaning and make problems visible instead
of silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spells.functions.months import MonthRange
from spells.functions.parsing import (
    is_missing_text,
    is_non_finite_text,
    is_unreadable_text,
    month_code,
    parse_reading_time,
    parse_temperature,
    station_code,
)
from spells.operators.readings import clean_readings

QUARANTINE_REASONS = ("no_station", "bad_time", "bad_tx", "bad_tn")


def reading_times(raw: DataFrame, dtg: str = "dtg") -> DataFrame:
    """Each distinct non-null time text with its parsed ``ts`` and ``date``."""
    ts = parse_reading_time(dtg)
    return (
        raw.select(dtg).filter(F.col(dtg).isNotNull()).distinct()
        .select(F.col(dtg).alias("dtg"), ts.alias("ts"), F.to_date(ts).alias("date"))
    )


def temperature_values(raw: DataFrame, columns=("tx_dryb_10", "tn_dryb_10")) -> DataFrame:
    """Each distinct non-null temperature text with its numeric value."""
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("raw_text"))
    return (
        texts.filter(F.col("raw_text").isNotNull()).distinct()
        .select("raw_text", parse_temperature("raw_text").alias("value"))
    )


def non_finite_values(raw: DataFrame, columns=("tx_dryb_10", "tn_dryb_10")) -> DataFrame:
    """One row per raw row and temperature column holding a non-finite number."""
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_text")) for c in columns])
    return (
        raw.select("archive", "src_file", "dtg", "location", F.explode(fields).alias("f"))
        .select("archive", "src_file", "dtg", "location", "f.field", "f.raw_text")
        .filter(is_non_finite_text("raw_text"))
    )


def with_quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the ordered list of why a raw row is unusable or has
    unreadable temperatures (empty for a good row)."""
    checks = [
        ("no_station", station_code("location").isNull()),
        ("bad_time", parse_reading_time("dtg").isNull()),
        ("bad_tx", is_unreadable_text("tx_dryb_10")),
        ("bad_tn", is_unreadable_text("tn_dryb_10")),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return raw.withColumn("reasons", reasons)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one reason, all columns unchanged plus ``reasons``."""
    return with_quarantine_reasons(raw).filter(F.size("reasons") > 0)


def late_readings(raw: DataFrame) -> DataFrame:
    """Readings whose own month differs from their file's month, with how many
    months late they arrived (negative when the file is earlier)."""
    r = clean_readings(raw, keep=("archive", "src_file", "year", "month"))
    file_idx = F.col("year") * 12 + F.col("month")
    own_idx = F.year("date") * 12 + F.month("date")
    return r.filter(file_idx != own_idx).select(
        "archive", "src_file", "station", "ts", "tx", "tn",
        month_code("year", "month").alias("file_month"),
        F.date_format("date", "yyyyMM").alias("reading_month"),
        (file_idx - own_idx).cast("int").alias("months_late"),
    )


def station_month_quality(raw: DataFrame) -> DataFrame:
    """Per station and file month: rows, undated rows, missing and unreadable
    temperatures, and distinct dates among dated rows."""
    ts = parse_reading_time("dtg")
    rows = raw.select(
        station_code("location").alias("station"), "year", "month",
        ts.alias("ts"),
        is_missing_text("tx_dryb_10").alias("tx_missing"),
        is_unreadable_text("tx_dryb_10").alias("tx_bad"),
        is_missing_text("tn_dryb_10").alias("tn_missing"),
        is_unreadable_text("tn_dryb_10").alias("tn_bad"),
    ).filter(F.col("station").isNotNull())
    return rows.groupBy("station", "year", "month").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("ts").isNull()).alias("undated"),
        F.count_if("tx_missing").alias("tx_missing"),
        F.count_if("tx_bad").alias("tx_bad"),
        F.count_if("tn_missing").alias("tn_missing"),
        F.count_if("tn_bad").alias("tn_bad"),
        F.count_distinct(F.to_date("ts")).alias("days"),
    )


def month_row_counts(raw: DataFrame, months: MonthRange) -> DataFrame:
    """File months in the range that hold rows, with their row counts."""
    return (
        raw.filter(months.predicate()).groupBy("year", "month")
        .agg(F.count("*").alias("row_count"))
        .select("year", "month", month_code("year", "month").alias("month_code"), "row_count")
    )


def distinct_stations_per_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stations per file month (HyperLogLog++,
    a fixed-size sketch per month, so the whole archive costs one pass)."""
    return raw.groupBy("year", "month").agg(
        F.approx_count_distinct(station_code("location"), rsd).alias("stations")
    )


def register_check(raw: DataFrame, day_rows: DataFrame, register: DataFrame) -> DataFrame:
    """Codes found only in the data or only in the register, with the number
    of data rows carrying each. One union and one aggregate, no join."""
    data = raw.select(station_code("location").alias("station")).filter(F.col("station").isNotNull())
    daily = day_rows.select("station").filter(F.col("station").isNotNull())
    tagged = (
        data.unionByName(daily).select("station", F.lit(1).alias("rows"), F.lit(False).alias("listed"))
        .unionByName(register.select("station", F.lit(0).alias("rows"), F.lit(True).alias("listed")))
    )
    agg = tagged.groupBy("station").agg(
        F.sum("rows").cast("bigint").alias("row_count"), F.max("listed").alias("listed")
    )
    return agg.filter(~F.col("listed") | (F.col("row_count") == 0)).select(
        "station",
        F.when(F.col("listed"), F.lit("register_only")).otherwise(F.lit("data_only")).alias("side"),
        "row_count",
    )
