"""Jobs over raw archive lines (``month_lines``): member selection, layout
discovery, slicing, and the whole run from archive lines to episodes.

Member selection is a row filter on the member name, so lines of skipped
members are dropped in the scan's first stage without any join.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.functions.months import MonthRange
from spells.functions.rules import COLDWAVE, HEATWAVE, Rule
from spells.operators import readings, report, runs
from spells.sources import fixed_width as fw
from spells.sources.storage import read_table

DEFAULT_STATION = "04170_T_a"


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "month_lines")


def chosen_lines(lines: DataFrame, months: MonthRange = MonthRange()) -> DataFrame:
    """Lines of monthly members whose month is in the range, with ``month``."""
    return lines.filter(fw.is_month_in(months)).withColumn("month", fw.member_month("member"))


def month_sliced(lines: DataFrame, months: MonthRange = MonthRange(), stations=None) -> DataFrame:
    """Chosen members sliced by name: ``archive, src_file, month, line_no`` and
    the six fields, one row per data line. With ``stations``, lines that hold
    none of their codes are dropped before they are cut."""
    chosen = chosen_lines(lines, months)
    if stations is not None:
        named = reduce(or_, (F.col("line").contains(code) for code in stations), F.lit(False))
        chosen = chosen.filter(fw.is_header("line") | named)
    governed = fw.data_lines(chosen.drop("month"))
    sliced = fw.slice_fields(governed, keep=("archive", "member", "line_no"))
    return sliced.select(
        "archive", F.col("member").alias("src_file"), fw.member_month("member").alias("month"),
        "line_no", *fw.FIELDS,
    )


def archive_days(lines: DataFrame, months: MonthRange = MonthRange(), stations=None) -> DataFrame:
    """Daily extremes from archive lines: select, slice, clean, reduce."""
    sliced = month_sliced(lines, months, stations)
    return readings.daily_extremes(readings.clean_readings(sliced, stations))


def report_from_archive(lines: DataFrame, rule: Rule, station: str, months: MonthRange) -> DataFrame:
    days = archive_days(lines, months, [station])
    return report.episode_report(runs.episodes(days, rule), rule)


# ---- jobs ------------------------------------------------------------------------

def month_file_select(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    return fw.select_month_members(lines_table(spark, data_dir), MonthRange.of(first, last))


def fixed_width_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return fw.layout_columns(fw.header_layouts(lines_table(spark, data_dir)))


def fixed_width_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    governed = fw.data_lines(lines_table(spark, data_dir))
    return governed.select("archive", "member", "line_no", "line", F.col("header.line_no").alias("header_line_no"))


def fixed_width_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fw.scan(lines_table(spark, data_dir))


def union_monthly_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_sliced(lines_table(spark, data_dir))


def headerless_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return fw.headerless_members(lines_table(spark, data_dir))


def headerless_member_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of members that came without a header, by their likeness to known layouts."""
    return fw.recovered_lines(lines_table(spark, data_dir))


def layout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return fw.layout_catalog(lines_table(spark, data_dir))


def heatwave_report_from_archive(
    spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION, first: str | None = None, last: str | None = None
) -> DataFrame:
    return report_from_archive(lines_table(spark, data_dir), HEATWAVE, station, MonthRange.of(first, last))


def coldwave_report_from_archive(
    spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION, first: str | None = None, last: str | None = None
) -> DataFrame:
    return report_from_archive(lines_table(spark, data_dir), COLDWAVE, station, MonthRange.of(first, last))


def episodes_from_archive_all_stations(
    spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    days = archive_days(lines_table(spark, data_dir), MonthRange.of(first, last))
    return runs.all_station_episodes(days)
