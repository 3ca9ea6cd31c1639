"""Fill-in-the-middle examples: a text's middle part moves to its end.

The cuts are counted in characters, while texts come as UTF-8. So a text is cut
into chunks whose borders depend on the bytes around them alone, and a chunk's
summary, its number of characters and what it has at its borders, is kept for
other texts with the same passage. Adding up the summaries finds the chunk that
a cut falls in, and only that chunk is looked at character by character.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.batches import by_size

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes that decide about a border, and zero bits of their hash that make one: chunks have 2 KiB on average.
WINDOW, BORDER_BITS = 16, 11
#: Bytes that are hashed at once.
SEGMENT = 1 << 15
#: Longer chunks aren't kept, and the store starts anew beyond its limit.
KEPT_CHUNK, KEPT_BYTES = 1 << 16, 64 << 20
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(SEGMENT, BASE, dtype=np.uint64))
INVERSES = np.cumprod(np.full(SEGMENT, pow(BASE, -1, 1 << 64), dtype=np.uint64))


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where chunks end: after each window of bytes whose rolling hash begins
    with zeros, and at the end of the text."""
    ends = []
    for at in range(0, len(data) - WINDOW + 1, SEGMENT - WINDOW):
        part = data[at : at + SEGMENT]
        sums = np.cumsum(part * POWERS[: len(part)])
        sums[WINDOW:] -= sums[:-WINDOW].copy()
        sums *= INVERSES[: len(part)]  # the same bytes now have the same hash wherever they stand
        found = np.flatnonzero(sums[WINDOW - 1 :] >> np.uint64(64 - BORDER_BITS) == 0) + at + WINDOW
        ends.extend(found[found > (ends[-1] if ends else 0)].tolist())
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


class Summary(NamedTuple):
    """Characters that begin in a chunk, whether it holds a mark, and its first and last bytes."""

    characters: int
    marked: bool
    head: bytes
    tail: bytes


def character_starts(chunk: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(chunk, dtype=np.uint8) & 0xC0 != 0x80)


class Measured(NamedTuple):
    """A text with the ends of its chunks and the characters up to each."""

    data: bytes
    ends: list[int]
    counts: list[int]
    marked: bool

    def place(self, character: int) -> int:
        """The byte at which a character begins, or the text's end."""
        if character >= self.counts[-1]:
            return len(self.data)
        chunk = bisect_right(self.counts, character)
        start, before = (self.ends[chunk - 1], self.counts[chunk - 1]) if chunk else (0, 0)
        return start + int(character_starts(self.data[start : self.ends[chunk]])[character - before])


class Chunks:
    """Measures texts chunk by chunk and remembers the chunks it has seen."""

    def __init__(self, marks: tuple[str, ...]):
        self.find_mark = re.compile(b"|".join(re.escape(mark.encode()) for mark in marks)).search
        self.overlap = max(len(mark.encode()) for mark in marks) - 1
        self.known: dict[bytes, Summary] = {}
        self.known_bytes = 0

    def summary(self, chunk: bytes) -> Summary:
        # A dictionary compares the whole chunk, so a chance match of hashes does no harm.
        found = self.known.get(chunk)
        if found is None:
            found = Summary(len(character_starts(chunk)), self.find_mark(chunk) is not None, chunk[: self.overlap], chunk[-self.overlap :])
            if len(chunk) <= KEPT_CHUNK:
                if self.known_bytes > KEPT_BYTES:
                    self.known.clear()
                    self.known_bytes = 0
                self.known[chunk] = found
                self.known_bytes += len(chunk)
        return found

    def measure(self, data: bytes) -> Measured:
        ends, counts = chunk_ends(np.frombuffer(data, dtype=np.uint8)), []
        start = characters = 0
        marked, tail = False, b""
        for end in ends:
            found = self.summary(data[start:end])
            characters += found.characters
            marked = marked or found.marked or self.find_mark(tail + found.head) is not None
            tail = (tail + found.tail)[-self.overlap :]
            counts.append(characters)
            start = end
        return Measured(data, ends, counts, marked)


def rearrange(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1, marks: tuple[str, str, str] = MARKS,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n (characters), form, prefix_chars, middle_chars and ``output``.

    Both cuts and the form depend on the seed and the id alone. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, for ``plain_percent`` of the documents and for
    every text that is null, empty or already holds a mark. Rows with the same
    id are cut by the same numbers; a null id counts as an empty one. Other
    columns are ignored.
    """
    before_prefix, before_suffix, before_middle = (mark.encode() for mark in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks(marks)
        for batch in by_size(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                measured = chunks.measure(data)
                n = measured.counts[-1]
                digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                one, other, plain, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
                if not n or measured.marked or plain % 100 >= 100 - plain_percent:
                    rows.append((n, "plain", None, None, data))
                    continue
                first, last = sorted((one % (n + 1), other % (n + 1)))
                a, b = measured.place(first), measured.place(last)
                prefix, suffix = before_prefix + data[:a], before_suffix + data[b:]
                form, parts = ("spm", (suffix, prefix)) if order % 100 < suffix_first_percent else ("psm", (prefix, suffix))
                rows.append((n, form, first, last - first, b"".join((*parts, before_middle, data[a:b]))))
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                pa.array(output, pa.binary()).view(pa.string()),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType()),
    ])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS):
    """The text that :func:`rearrange` was given, from its output and form."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.col(output)
    for name, places in order.items():
        text = F.when(F.col(form) == name, F.concat(*(F.get(parts, F.lit(i)) for i in places))).otherwise(text)
    return text
