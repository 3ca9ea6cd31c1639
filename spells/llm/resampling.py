"""Draw documents that resemble a target collection.

Words, pairs and triples of words are hashed into buckets by the CRC-32 of their
bytes. A bucket that is more common in the target than in the corpus raises a
document's weight, and one that is rarer lowers it. The weights plus noise that
depends on the seed and the document's id alone are ranked; taking the highest
draws documents by importance, without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.batches import by_size
from spells.llm.span_crc import span_crcs
from spells.llm.stored import stored
from spells.operators.report import with_position

BUCKETS = 10_000
#: Longest run of words that is a feature.
MOST_WORDS = 3
#: Bytes of text that are hashed at once; a longer text comes alone.
TEXT_BYTES = 1 << 20
SPACE = 32
#: Bytes of words as they count, A to Z in lower case; 0 for all that separates words.
WORD_BYTES = np.array([
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)
], dtype=np.uint8)


def word_runs(texts: pa.Array, buckets: int = BUCKETS, most: int = MOST_WORDS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and for runs of 1 to ``most`` words
    their buckets, text by text, and how many each text has. A null text is empty."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    joined = pc.binary_join(whole, "\n")[0].as_buffer()
    data = np.append(WORD_BYTES[np.frombuffer(joined, dtype=np.uint8)], np.uint8(0))
    inside = data != 0
    borders = np.flatnonzero(np.diff(inside, prepend=False))  # starts and ends by turns
    lengths = borders[1::2] - borders[::2]
    first = np.searchsorted(borders[::2], np.cumsum(sizes + 1) - sizes - 1)
    words = np.diff(first, append=len(lengths))
    # One space follows each word, whatever stood there.
    inside[borders[1::2]] = True
    data[borders[1::2]] = SPACE
    data = data[inside]
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    left = np.repeat(first + words, words) - np.arange(len(lengths))  # words from this one to the text's end
    runs = []
    for length in range(1, most + 1):
        at = np.flatnonzero(left >= length)
        crcs = span_crcs(data, starts[at], ends[at + length - 1])
        runs.append(((crcs % np.uint32(buckets)).astype(np.int32), np.maximum(words - length + 1, 0)))
    return words, runs


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket. Tasks count by
    themselves, and the driver gets one number a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, dtype=np.int64)
        for batch in by_size(batches, column=0, limit=TEXT_BYTES):
            for run, _ in word_runs(batch.column(0), buckets)[1]:
                found += np.bincount(run, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "found"])

    counts = docs.select(text_col).mapInArrow(count, "bucket long, found long").groupBy("bucket").agg(F.sum("found"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, found in counts.collect():
        total[bucket] = found
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths: the
    logarithm of how much more common it is in the target, one count added everywhere."""
    size = len(corpus)
    in_corpus, in_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([
        math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())
    ], dtype=np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, limit=TEXT_BYTES):
            words, runs = word_runs(batch.column(1), len(gain))
            features, weight = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for buckets, counts in runs:
                last = np.cumsum(counts)
                sums = np.concatenate([[0], np.cumsum(gain[buckets])])
                features += counts
                weight += sums[last] - sums[last - counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), *(T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight"))
    ])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def noise(seed: int, id_col: str = "doc_id") -> Column:
    """Gumbel noise in thousandths, hashed from the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    hashed = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((hashed + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS,
             id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document. ``percent``
    of those with at least ``least_words`` words are drawn, and have a rank.

    Null and empty texts have no features and weight 0. Repeated rows count
    and are ranked each by itself, in no promised order; a null id counts as an
    empty one. Other columns are ignored. An empty table gives an empty result.
    """
    gain = gains(bucket_counts(docs, buckets, text_col), bucket_counts(target, buckets, target_col))
    weighed = weigh(docs, gain, id_col, text_col)
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(seed)), "importance")
    enough = F.col("n_words") >= least_words
    drawn = scored.filter(enough).count() * percent // 100
    ranked = with_position(scored, [(~enough).asc(), F.desc("score"), F.asc("doc_id")])
    rank = F.when(enough & (F.col("position") <= drawn), F.col("position"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
