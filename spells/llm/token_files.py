"""Token files: ids of many documents in one array, with Elias-Fano borders.

A file set is a folder of Parquet tables. Each row of ``blocks`` holds the ids
of consecutive documents as one array of little-endian unsigned 32-bit numbers,
and where documents start in it as an Elias-Fano code, which needs about two
bits a document besides the bits of the mean length. ``parts`` holds how many
ids lie before each part, so that places in the whole corpus are known without
reading the blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.batches import by_size
from spells.llm.word_tokens import WordTokenizer, with_end

ID_BYTES = 4
#: High bits between two samples of the select structure.
SAMPLE_BITS = 512


@dataclass
class EliasFano:
    """Ascending numbers: their low bits in full, and their high bits as the
    gaps between ones. ``samples`` counts the ones before each stretch of high
    bits, which is all that finding the n-th number needs."""

    size: int
    low_bits: int
    low: bytes
    high: bytes

    def __post_init__(self) -> None:
        stretches = np.frombuffer(self.high + bytes(-len(self.high) % (SAMPLE_BITS // 8)), dtype=np.uint8)
        ones = np.bitwise_count(stretches.reshape(-1, SAMPLE_BITS // 8)).sum(axis=1, dtype=np.int64)
        self.samples = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        size, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(1, size)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        high = np.zeros(size + (largest >> low_bits) + 1, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(size)] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(size, low_bits, pack(low), pack(high))

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low parts of the numbers from ``first`` to before ``last``."""
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        start, end = first * self.low_bits, last * self.low_bits
        data = np.frombuffer(self.low, dtype=np.uint8)[start // 8 : -(-end // 8)]
        bits = np.unpackbits(data, bitorder="little")[start % 8 :][: end - start]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))

    def select(self, n: int) -> int:
        """The n-th number, from 0, reading one stretch of high bits."""
        if not 0 <= n < self.size:
            raise IndexError(n)
        stretch = int(np.searchsorted(self.samples, n, side="right")) - 1
        at = stretch * SAMPLE_BITS // 8
        bits = np.unpackbits(np.frombuffer(self.high[at : at + SAMPLE_BITS // 8], dtype=np.uint8), bitorder="little")
        place = stretch * SAMPLE_BITS + int(np.flatnonzero(bits)[n - int(self.samples[stretch])])
        return (place - n) << self.low_bits | int(self._low(n, n + 1)[0])

    def decode(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))
        return (places - np.arange(self.size)) << self.low_bits | self._low(0, self.size)


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
          id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``path`` in ascending order of id.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Null ids come first. Rows with the same id stay, in no promised order.
    Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first, part = WordTokenizer(config), 0, TaskContext.get().partitionId()
        for batch in by_size(batches):
            ids, ends = with_end(*tokenizer.encode(batch.column(1)), end_id)
            borders = EliasFano.encode(ends)
            doc_ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first]), pa.array([len(ids)]), doc_ids,
                 pa.array([borders.low_bits], pa.int32()), pa.array([borders.low]), pa.array([borders.high]),
                 pa.array([ids.tobytes()])],
                ["part", "first", "n_tokens", "doc_ids", "low_bits", "low", "high", "ids"],
            )
            first += len(ids)

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)), T.StructField("low_bits", T.IntegerType()),
        T.StructField("low", T.BinaryType()), T.StructField("high", T.BinaryType()), T.StructField("ids", T.BinaryType()),
    ])
    # Rows with one id can still be dealt out to several parts by their number.
    rows = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange(id_col, "row").sortWithinPartitions(id_col, "row").select(id_col, text_col)
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("total"))
    totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids of all documents before),
    n_tokens, ids_crc32 and ids."""
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    blocks = blocks.select(
        (F.col("before") + F.col("first")).alias("start"), "doc_ids", "low_bits", "low", "high", "ids"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, doc_ids, low_bits, low, high, ids = (column[i] for column in batch.columns)
                borders = EliasFano(len(doc_ids) + 1, low_bits.as_py(), low.as_py(), high.as_py()).decode()
                data = ids.as_buffer()
                texts = [data[a:b] for a, b in zip(borders[:-1] * ID_BYTES, borders[1:] * ID_BYTES)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(borders[:-1] + start.as_py()), pa.array(np.diff(borders)),
                     pa.array([zlib.crc32(text) for text in texts], pa.int64()),
                     pa.array([text.to_pybytes() for text in texts], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    schema = T.StructType([
        T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    return blocks.mapInArrow(decode, schema)
