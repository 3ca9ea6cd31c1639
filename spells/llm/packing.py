"""Packing of documents into fixed-length training sequences.

The documents' ids are thought of as one long line, which is cut every
``length`` ids. Two passes find each document's place in it: the first encodes
the documents and counts ids inside each partition, the second adds up the
partitions before it. Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.batches import by_size
from spells.llm.stored import stored
from spells.llm.word_tokens import WordTokenizer, with_end

ID_BYTES = 4


def encoded(docs: DataFrame, config: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Ids of each document with its place among those of its partition:
    doc_id, part, first, n_tokens, ids (little-endian unsigned 32-bit)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first, part = WordTokenizer(config), 0, TaskContext.get().partitionId()
        for batch in by_size(batches):
            ids, ends = with_end(*tokenizer.encode(batch.column(1)), end_id)
            data = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(ends * ID_BYTES), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(batch), pa.int32()), pa.array(ends[:-1] + first),
                 pa.array(ends[1:] - ends[:-1]), data.cast(pa.binary())],
                ["doc_id", "part", "first", "n_tokens", "ids"],
            )
            first += int(ends[-1])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("part", T.IntegerType()),
        T.StructField("first", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def with_global_start(tokens: DataFrame) -> DataFrame:
    """Add ``document_start``, the ids of all documents before this one, from
    ``part`` and ``first``. The running total has one row a partition, so it is
    small enough to send to every task and the ids need no shuffle."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return tokens.join(F.broadcast(bases), "part").withColumn("document_start", F.col("base") + F.col("first"))


def cut(tokens: DataFrame, length: int) -> DataFrame:
    """Cut documents with a ``document_start`` at the borders of the sequences."""
    start, end = F.col("document_start"), F.col("document_start") + F.col("n_tokens")
    border: Column = F.col("sequence_id") * length
    pieces = tokens.withColumn(
        "sequence_id",
        F.explode(F.sequence(F.floor(start / length), F.floor((end - 1) / length))),
    )
    first, last = F.greatest(start, border), F.least(end, border + length)
    return pieces.select(
        "doc_id",
        (first - start).alias("start"),
        (last - first).alias("length"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (first - border).alias("offset"),
        F.substring("ids", ((first - start) * ID_BYTES + 1).cast("int"), ((last - first) * ID_BYTES).cast("int")).alias("ids"),
    )


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` ids.

    One row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens, sequence_id, offset (its place in the sequence) and ids.
    Each document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are packed as often as they come, null ids stay null, other
    columns are ignored, and an empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()
    tokens = stored(encoded(docs, config, end_id, id_col, text_col), "packed-tokens")
    return cut(with_global_start(tokens), length)


def sequences(pieces: DataFrame, length: int = 4096, pad_id: int = 0) -> DataFrame:
    """Whole sequences from their pieces: sequence_id, n_tokens, doc_ids, ids.
    A short sequence is filled up with ``pad_id``, unless it is a power of two
    long. A sequence has at most ``length`` pieces."""
    rows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    power = F.bit_count("n_tokens") == 1
    missing = F.when(power, 0).otherwise(length - F.col("n_tokens")).cast("int")
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), missing))
    ids = F.aggregate("pieces", F.unhex(F.lit("")), lambda done, piece: F.concat(done, piece["ids"]))
    return rows.select(
        "sequence_id", "n_tokens", F.col("pieces.doc_id").alias("doc_ids"), F.concat(ids, pad).alias("ids")
    )
