"""SimHash near-duplicates through an inverted index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most two bits share at least six of
their eight bytes, counted position by position. The index lists fingerprints
by the bytes at several positions, chosen so that each such pair meets in a
list. The shared bytes of the pairs in a list are tallied; pairs that reach the
minimum are verified bit by bit.

Long lists are divided by further bytes, up to the minimum that a pair must
share. Such a list holds at most the 65,536 values of the two open bytes,
however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.components import components
from spells.llm.stored import stored

BYTES = 8
SEED = 42
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16
#: Fingerprints in a list of the index before it is divided.
LIST_ROWS = 256


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a whole text; 0 for one without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, keep: str, text_col: str) -> DataFrame:
    """``keep`` of each row with its ``fingerprint`` as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            signed = np.array(values, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], [keep, "fingerprint"])

    schema = T.StructType([docs.schema[keep], T.StructField("fingerprint", T.LongType())])
    return docs.select(keep, text_col).mapInArrow(hashed, schema)


def _byte_mask(positions: tuple[int, ...]) -> int:
    mask = reduce(lambda done, i: done | 0xFF << (8 * i), positions, 0)
    return mask - (1 << 64) if mask >> 63 else mask


def _bytes_at(positions: tuple[int, ...]) -> Column:
    """The fingerprint's bytes at ``positions`` as a key of the index."""
    mask = _byte_mask(positions)
    return F.struct(F.lit(mask).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes"))


def shared_bytes(a: str, b: str) -> Column:
    """Number of positions at which two fingerprints have the same byte."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    return reduce(add, ((differing.bitwiseAND(F.lit(_byte_mask((i,)))) == 0).cast("int") for i in range(BYTES)))


def near_pairs(values: DataFrame, max_bits: int = 2, list_rows: int = LIST_ROWS) -> DataFrame:
    """Pairs (a < b) of distinct ``fingerprint`` values at most ``max_bits``
    apart; a pair can come more than once. Works for up to six bits.

    The positions form ``max_bits + 2`` groups, of which a pair shares at least
    two whole ones. Each two groups give a list; one with over ``list_rows``
    fingerprints is divided.
    """
    least = BYTES - max_bits
    groups = [[i for i in range(BYTES) if i * (max_bits + 2) // BYTES == g] for g in range(max_bits + 2)]
    short = [tuple(a + b) for a, b in combinations(groups, 2)]
    index = values.select("fingerprint", F.explode(F.array(*map(_bytes_at, short))).alias("list"))
    long = index.groupBy("list").count().filter(F.col("count") > list_rows).select("list", F.lit(True).alias("long"))
    divided = reduce(
        lambda others, positions: F.when(
            F.col("list.positions") == _byte_mask(positions),
            F.array(*(_bytes_at(s) for s in combinations(range(BYTES), least) if set(positions) <= set(s))),
        ).otherwise(others),
        (positions for positions in short if len(positions) < least), F.array("list"),
    )
    lists = F.when(F.col("long"), divided).otherwise(F.array("list"))
    index = index.join(long, "list", "left").select("fingerprint", F.explode(lists).alias("list"))
    index = stored(index.select("fingerprint", "list.*"), "fingerprint-index")
    pairs = index.withColumnRenamed("fingerprint", "a").join(
        index.withColumnRenamed("fingerprint", "b"), ["positions", "bytes"]
    ).filter("a < b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.filter(shared_bytes("a", "b") >= least).filter(near).select("a", "b")


def _labels(rows: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """Component of each distinct fingerprint: fingerprint, component_id (the
    smallest id in it). Copies count once: they share a fingerprint."""
    values = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprints")
    roots = components(near_pairs(values, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = values.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return stored(rooted.join(first, "root").select("fingerprint", "component_id"), "components")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of ``max_bits`` or
    fewer differing bits.

    One row per row of ``docs``: the id, fingerprint (16 hex digits) and
    component_id, the smallest id of the group. Null and empty texts have the
    fingerprint zero and form a group like any other. Null ids stay and never
    name a group that has another id. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "hashed-documents")
    return rows.join(_labels(rows, id_col, max_bits), "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the row with the smallest id of each group of near-duplicates, with
    all columns of ``docs``. Of rows that repeat this id one stays."""
    rank = F.struct(F.col(id_col).isNull().alias("no_id"), id_col, F.monotonically_increasing_id().alias("row"))
    whole = docs.select(F.struct(F.struct("*").alias("document"), rank.alias("rank")).alias("kept"), text_col)
    rows = fingerprints(whole, shingle_words, "kept", text_col).select("kept.*", "fingerprint")
    rows = stored(rows, "hashed-documents")
    first = _labels(rows, "rank", max_bits).select(F.col("component_id").alias("rank")).distinct()
    return rows.join(first, "rank", "left_semi").select("document.*")
