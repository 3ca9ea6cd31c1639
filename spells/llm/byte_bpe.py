"""Byte-level BPE encoding and decoding with a bitmap of merge ranks.

The pairs that can merge wait in one bucket per rank, and a bitmap of three
levels finds the lowest rank that has any by its first set bits. The parts of a
piece form a linked list, so a merge touches only its neighbours. Pairs that a
merge has broken stay in their bucket and are skipped when their turn comes.
Time grows with the length of the text, also for pieces of many megabytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spells.llm.batches import by_size

#: File of the default ranks inside the folder TOKENIZER_DIR, and the pattern that splits texts for it.
MULTI_RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker process keeps; beyond it the store starts anew.
KNOWN_PIECES = 400_000
#: Bytes of text that are split at once; pieces take many times the room of their text.
TEXT_BYTES = 2 << 20
LEVEL_BITS = 6


def default_ranks() -> str:
    """Path of the rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTI_RANKS)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankQueue:
    """Positions by rank. Three levels of bitmaps lead to the lowest rank that has any."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.low: dict[int, int] = {}  # a word of 64 ranks each
        self.middle: dict[int, int] = {}  # a word of 64 low words each
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
        else:
            self.fill(rank, [position])

    def fill(self, rank: int, positions: list[int]) -> None:
        """Put ascending positions in the empty bucket of a rank."""
        self.buckets[rank] = positions
        word, group = rank >> LEVEL_BITS, rank >> 2 * LEVEL_BITS
        self.low[word] = self.low.get(word, 0) | 1 << (rank & 63)
        self.middle[group] = self.middle.get(group, 0) | 1 << (word & 63)
        self.top |= 1 << group

    def lowest(self) -> int:
        group = (self.top & -self.top).bit_length() - 1
        bits = self.middle[group]
        word = group << LEVEL_BITS | (bits & -bits).bit_length() - 1
        bits = self.low[word]
        return word << LEVEL_BITS | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> None:
        """Take an emptied bucket out of the bitmaps."""
        word, group = rank >> LEVEL_BITS, rank >> 2 * LEVEL_BITS
        self.low[word] ^= 1 << (rank & 63)
        if not self.low[word]:
            self.middle[group] ^= 1 << (word & 63)
            if not self.middle[group]:
                self.top ^= 1 << group

    def __bool__(self) -> bool:
        return self.top != 0


def merge(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Ids of each piece. All pieces go through one queue; no pair crosses
    their borders, so each of them merges in its own order."""
    if not pieces:
        return []
    data = b"".join(pieces)
    size = len(data)
    borders = np.cumsum([0, *map(len, pieces)])
    last = bytearray(size + 1)
    np.frombuffer(last, dtype=np.uint8)[borders] = 1
    ends = list(range(1, size + 1))  # where the part that starts here ends; 0: no part starts here
    before = list(range(-1, size - 1))
    queue, get = RankQueue(), ranks.get
    letters = np.frombuffer(data, dtype=np.uint8).astype(np.int32)
    pairs, place = np.unique(letters[:-1] << 8 | letters[1:], return_inverse=True)
    found = np.array([get(bytes((pair >> 8, pair & 255)), -1) for pair in pairs.tolist()], dtype=np.int32)[place]
    found[borders[1:-1] - 1] = -1
    at = np.flatnonzero(found >= 0)
    at = at[np.argsort(found[at], kind="stable")]
    for positions in np.split(at, np.flatnonzero(np.diff(found[at])) + 1) if len(at) else ():
        queue.fill(int(found[positions[0]]), positions.tolist())
    push = queue.push
    while queue:
        rank = queue.lowest()
        bucket, lowest = queue.buckets[rank], rank
        while bucket and lowest >= rank:  # a merge can make a pair of a lower rank
            i = heappop(bucket)
            middle = ends[i]
            if not middle or last[middle]:
                continue
            end = ends[middle]
            if get(data[i:end]) != rank:
                continue  # one of the two parts has grown since
            ends[i], ends[middle] = end, 0
            if not last[end]:
                before[end] = i
                after = get(data[i : ends[end]])
                if after is not None:
                    push(after, i)
                    lowest = min(lowest, after)
            if not last[i]:
                start = before[i]
                after = get(data[start:end])
                if after is not None:
                    push(after, start)
                    lowest = min(lowest, after)
        if not queue.buckets[rank]:
            queue.close(rank)
    ids, at = [], 0
    for stop in borders[1:].tolist():
        piece = []
        while at < stop:
            piece.append(ranks[data[at : ends[at]]])
            at = ends[at]
        ids.append(piece)
    return ids


class ByteBpe:
    """Encodes texts piece by piece, as the pattern splits them, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, known: dict[str, bytes] | None = None):
        import regex

        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.known = {} if known is None else known
        tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text."""
        rows = [self.split(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = list(set().union(*rows) - self.known.keys())
        coded = [piece.encode() for piece in new]
        whole = [self.ranks.get(piece) for piece in coded]
        merged = iter(merge([piece for piece, rank in zip(coded, whole) if rank is None], self.ranks))
        for piece, rank in zip(new, whole):
            ids = next(merged) if rank is None else [rank]
            self.known[piece] = np.array(ids, dtype="<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), dtype="<u4") for row in rows]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens in order."""
        if not len(ids):
            return b""
        _, offsets, data = self.tokens.take(pa.array(ids)).buffers()
        return data[: int(np.frombuffer(offsets, dtype=np.int64)[len(ids)])].to_pybytes()


def shared_ranks(spark: SparkSession, path: str):
    """The rank table for all executors, sent once; its size is the vocabulary's.
    With it comes an empty store of known pieces. A worker process keeps its copy
    from task to task, so that common pieces are merged once a process."""
    return spark.sparkContext.broadcast((load_ranks(path), {}))


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text.
    Null and empty texts have no ids. Repeated rows and null ids stay; other
    columns are ignored. Strings of special tokens are ordinary text."""
    ranks = shared_ranks(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = ranks.value
        bpe = ByteBpe(table, pattern, known)
        for batch in by_size(batches, limit=TEXT_BYTES):
            ids = bpe.encode_batch([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "ids"]
            )

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of :func:`encode` stand for."""
    ranks = shared_ranks(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value[0])
        for batch in batches:
            decoded = [bpe.decode(np.frombuffer(ids.as_py() or b"", dtype="<u4")) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    schema = T.StructType([*encoded.select("doc_id", "ids").schema, T.StructField("decoded", T.BinaryType())])
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)
