"""Episodes for people and for other tools: ordered, labelled, limited,
ranked and exported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.functions.rules import Rule
from spells.operators.runs import RUN_COLUMNS

# Report dates read like "1 Aug 2003": day without leading zero, English
# three-letter month, four-digit year.
REPORT_DATE_FORMAT = "d MMM yyyy"

EPISODE_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
    T.StructField("duration", T.LongType()),
    T.StructField("special_days", T.LongType()),
    T.StructField("extreme_temp", T.DoubleType()),
])


def _snake(label: str) -> str:
    out = "".join(ch.lower() if ch.isalnum() else "_" for ch in label)
    while "__" in out:
        out = out.replace("__", "_")
    return out.strip("_")


def report_columns(rule: Rule) -> list[tuple[str, str]]:
    """(column name, display label) pairs of a rule's report."""
    labels = ["From date", "To date (inc.)", "Duration (in days)", rule.special_label, rule.extreme_label]
    return [(_snake(label), label) for label in labels]


def episode_report(episodes_df: DataFrame, rule: Rule) -> DataFrame:
    """One station's episodes as a report, ordered by start date.

    Column names are snake_case; each carries its display label in the
    column metadata under ``label`` (see ``with_display_labels``). The sort
    happens on dates, before they become text.
    """
    (c_from, l_from), (c_to, l_to), (c_dur, l_dur), (c_sp, l_sp), (c_ex, l_ex) = report_columns(rule)
    return episodes_df.orderBy("from_date").select(
        F.date_format("from_date", REPORT_DATE_FORMAT).alias(c_from, metadata={"label": l_from}),
        F.date_format("to_date", REPORT_DATE_FORMAT).alias(c_to, metadata={"label": l_to}),
        F.col("duration").alias(c_dur, metadata={"label": l_dur}),
        F.col("special_days").cast("int").alias(c_sp, metadata={"label": l_sp}),
        F.round("extreme_temp", 1).alias(c_ex, metadata={"label": l_ex}),
    )


def with_display_labels(report: DataFrame) -> DataFrame:
    """Rename report columns to their display labels, e.g. ``From date``."""
    return report.select([
        F.col(f.name).alias(f.metadata.get("label", f.name)) for f in report.schema.fields
    ])


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Sort ``df`` and add a 1-based ``position`` in that order, without a
    single-partition window.

    Spark's sort range-partitions the rows; ``monotonically_increasing_id``
    then numbers them inside each partition in sorted order (partition index
    in the upper bits). The sorted rows are checkpointed so that both passes
    below see the same partitioning, then each partition is shifted by the
    row counts of the partitions before it, a table of one row per partition.
    """
    order = list(order)
    numbered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), 33)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + local + 1).cast("bigint").alias(name), *df.columns)
        .orderBy(name)
    )


def episodes_sorted(episodes_df: DataFrame, order: Sequence[str] = ("from_date", "station", "rule")) -> DataFrame:
    """Episodes in date order with an explicit 1-based ``position``."""
    return with_position(episodes_df, order)


def first_n(episodes_df: DataFrame, n: int = 20) -> DataFrame:
    """The earliest ``n`` episodes (all if fewer) with a 1-based ``position``.
    Planned as a top-k (``TakeOrderedAndProject``): each task keeps n rows."""
    top = episodes_df.orderBy("from_date").limit(n)
    w = Window.orderBy("from_date")
    return top.select(F.row_number().over(w).cast("int").alias("position"), *RUN_COLUMNS)


def top_extremes(episodes_df: DataFrame, rules: Sequence[Rule], n: int = 10) -> DataFrame:
    """Per rule, episodes ranked by extremeness (1 + number more extreme);
    ties share a rank and every row with rank <= n is kept, so a rule may
    return more than n rows. Null extremes are never ranked.

    One rank over all rules lets Spark keep only each task's best rows before
    they are shuffled.
    """
    coldest = [r.name for r in rules if not r.hottest_first]
    key = F.when(F.col("rule").isin(coldest), F.col("extreme_temp")).otherwise(-F.col("extreme_temp"))
    ranked = episodes_df.filter(F.col("rule").isin([r.name for r in rules]) & F.col("extreme_temp").isNotNull())
    rank = F.rank().over(Window.partitionBy("rule").orderBy(key))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "rule", F.col("rank").cast("bigint").alias("rank"), "station", *RUN_COLUMNS
    )


def export_csv(episodes_df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header line; dates as yyyy-MM-dd."""
    (
        episodes_df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_export(spark, path: str, schema: T.StructType = EPISODE_SCHEMA) -> DataFrame:
    return (
        spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd")
        .schema(schema).csv(path)
    )


def export_json(episodes_df: DataFrame, path: str) -> None:
    """Write JSON lines, one object per episode; dates as yyyy-MM-dd text."""
    (
        episodes_df.write.mode("overwrite")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreNullFields", False)
        .json(path)
    )


def read_json_export(spark, path: str, schema: T.StructType = EPISODE_SCHEMA) -> DataFrame:
    return spark.read.option("dateFormat", "yyyy-MM-dd").schema(schema).json(path)
