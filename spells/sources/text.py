"""Lenient line scans of text files, with exact line numbers.

Spark's text reader splits large files into byte ranges read by different
tasks and yields no line number. The number is rebuilt without gathering a
file in one task: each row gets ``monotonically_increasing_id`` right at the
scan (rows of one split are consecutive ids in one partition) and the split's
start offset from ``_metadata``. A table of one row per split gives how many
lines precede each split of a file; a line's number is that offset plus its
place inside its split.

Invalid UTF-8 bytes become U+FFFD (``make_valid_utf8``); lines end at line
feeds only, so form feeds and other control characters stay in the line,
and one carriage return before the line feed is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spells.sources.storage import fresh_dir


def read_lines(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """``file, line_no, line`` for every line of the text files under ``path``.

    The scan is written once to the shared folder, so the lines and the
    table of splits always come from the same division of the files.
    """
    reader = spark.read.option("lineSep", "\n").option("wholetext", False)
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value"),
    )
    scanned = fresh_dir(spark, "text-lines")
    raw.write.parquet(scanned)
    raw = spark.read.schema(raw.schema).parquet(scanned)
    splits = raw.groupBy("file", "block").agg(F.min("_id").alias("first_id"), F.count("*").alias("n"))
    before = F.sum("n").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("file", "block", "first_id", F.coalesce(before, F.lit(0)).alias("lines_before"))
    line = F.regexp_replace(F.make_valid_utf8(F.col("value")), "\r\\z", "")
    return raw.join(offsets, ["file", "block"]).select(
        "file",
        (F.col("lines_before") + F.col("_id") - F.col("first_id") + 1).cast("bigint").alias("line_no"),
        line.alias("line"),
    )


def member_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a folder laid out as ``root/<archive>/<member>``:
    ``archive, member, line_no, line``."""
    lines = read_lines(spark, f"{root.rstrip('/')}/*/*")
    parts = F.split(F.col("file"), "/")

    def path_part(i: int):
        # File paths are URIs: '+' is literal there, so keep it through decoding.
        return F.url_decode(F.replace(F.element_at(parts, i), F.lit("+"), F.lit("%2B")))

    return lines.select(
        path_part(-2).alias("archive"),
        path_part(-1).alias("member"),
        "line_no", "line",
    )
