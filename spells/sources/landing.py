"""Landing tables in partitioned Parquet and CSV, and reading them back.

Writes use dynamic partition overwrite: only the partitions present in the
written DataFrame are replaced, so re-landing a month (or one archive's
month) never touches the others. Reads of a month range filter on the
partition columns, which Spark turns into partition pruning: folders
outside the range are never listed or opened.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.functions.months import MonthRange
from spells.sources.archive import open_path

RAW_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in
      ("dtg", "location", "name", "tx_dryb_10", "tn_dryb_10", "t_dryb_10", "td_10", "u_10")],
])
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)


def land_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing
    only the partitions it holds rows for. Rows are clustered by the
    partition columns first, so each task writes few files; Spark splits
    partitions that are much larger than others among several tasks."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def land_by_station(df: DataFrame, path: str, partition_by: Sequence[str], order: Sequence[str], rows_skipped: int = 100_000) -> None:
    """Write ``df`` like :func:`land_parquet`, for readers that want single
    stations. Inside a partition, rows are sorted by station and ``order`` over
    all files, so a station's rows lie together and the others are skipped by
    the files' statistics and a Bloom filter. Spark skips about ``rows_skipped``
    rows at once. A station with very many rows spreads over several files."""
    keys = [*partition_by, "station", *order]
    (
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.block.row.count.limit", rows_skipped)
        # Parquet leaves the Bloom filter out where a dictionary holds all values.
        .option("parquet.enable.dictionary#station", False)
        .option("parquet.bloom.filter.enabled#station", True)
        .option("parquet.bloom.filter.expected.ndv#station", rows_skipped // 100)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a landed folder with a fixed schema (partition columns included),
    so types never depend on folder-name inference."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


def read_months(spark: SparkSession, path: str, months: MonthRange, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows of the landed months in the range; other partitions are pruned."""
    return read_landed(spark, path, schema).filter(months.predicate())


# ---- CSV -------------------------------------------------------------------

_CSV_WRITE = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def land_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ("year", "month")) -> None:
    """UTF-8 CSV with a header line, one folder per partition value. Null and
    empty text are both written as an empty field; spaces, commas and quotes
    are kept exactly (quoted where needed)."""
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for k, v in _CSV_WRITE.items():
        writer = writer.option(k, v)
    writer.partitionBy(*partition_by).csv(path)


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True).option("inferSchema", False)
        .option("quote", '"').option("escape", '"')
        .option("mode", "PERMISSIVE").option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Every column of headed CSV files as text, an empty field as null.
    Files with the same header are read together."""
    return _csv_reader(spark).csv(path)


def _header_batches(batches):
    for batch in batches:
        names = []
        for path in batch.column("path").to_pylist():
            with open_path(path) as f:
                names.append(next(csv.reader(io.StringIO(f.readline().decode("utf-8", errors="replace"))), []))
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(names, pa.list_(pa.string()))], ["file", "names"])


def csv_headers(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """``file, names`` for every CSV file under ``path``; each executor reads
    only the first line of its files."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True).load(path).select("path", F.col("_metadata.file_path").alias("file"))
    )
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        _header_batches, "file string, names array<string>"
    )


def read_csv_by_header(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Headed CSV files whose column order differs by file, bound by header
    name; a column that a file lacks is null. All files are read at once by
    position, and each row takes its file's names from a table of headers.
    That table is sent to every task, so the rows are neither shuffled nor
    sorted by file. It holds one row a file, as the list of files does."""
    headers = csv_headers(spark, path, glob).checkpoint()
    found = headers.select(F.posexplode("names").alias("position", "name"))
    columns = found.groupBy("name").agg(F.min("position").alias("first")).orderBy("first", "name").collect()
    if not columns:
        return spark.createDataFrame([], T.StructType([]))
    width = headers.agg(F.max(F.size("names"))).first()[0]
    cells = [f"cell_{i}" for i in range(width)]
    rows = (
        _csv_reader(spark).schema(", ".join(f"{cell} string" for cell in cells)).option("enforceSchema", True)
        .option("pathGlobFilter", glob).option("recursiveFileLookup", True).csv(path)
        .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"))
    )
    # array_position is 0 for a name that the file lacks, and place -1 is null.
    return rows.join(F.broadcast(headers), "file").select(*[
        F.get("cells", F.array_position("names", F.lit(c["name"])).cast("int") - 1).alias(c["name"]) for c in columns
    ])
