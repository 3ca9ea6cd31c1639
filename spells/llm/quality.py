"""Text quality from weak labels.

Heuristic labellers vote good, junk or abstain on every document. Expectation
maximisation over their vote patterns estimates how often each one is right,
without any hand-made label, and gives every pattern its probability of being
good. These probabilities train a linear scorer over hashed word shapes, which
judges all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.sampling import draw

GOOD, JUNK, ABSTAIN = 1, 0, 2
BUCKETS = 1 << 14
#: Words of no particular shape that are added to each text, so that a few odd words don't condemn a short one.
PLAIN_WORDS = 10
#: Bytes by kind: a small letter or any other than ASCII, A capital, 0 digit; punctuation and space stay.
SHAPES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)
PROSE_MARKS = b".,;:!?'\"()-"


class Words:
    """Words of a text, their shapes, and which ones repeat the word before."""

    def __init__(self, text: bytes):
        self.words = text.split()
        self.shapes = text.translate(SHAPES).split()
        self.repeats = [False, *(a == b for a, b in pairwise(self.words))][: len(self.words)]
        self.letters = b"".join(self.shapes)

    def share(self, count: int) -> float:
        return count / max(1, len(self.words))


def _vote(value: float, good_below: float, junk_from: float) -> int:
    return JUNK if value >= junk_from else GOOD if value < good_below else ABSTAIN


def symbols(text: Words) -> int:
    """Signs that prose does not use, a share of all characters."""
    plain = text.letters.translate(None, b"Aa0" + PROSE_MARKS)
    return _vote(len(plain) / max(1, len(text.letters)), 0.01, 0.05)


def capitals(text: Words) -> int:
    """Capitals as a share of the letters; too few letters tell nothing."""
    large, small = text.letters.count(b"A"), text.letters.count(b"a")
    return ABSTAIN if large + small < 20 else _vote(large / (large + small), 0.15, 0.4)


def repetition(text: Words) -> int:
    """Words that repeat the one before."""
    return _vote(text.share(sum(text.repeats)), 0.03, 0.15)


def variety(text: Words) -> int:
    """Different words among each 50 in a row, the least such number; shorter
    texts tell nothing."""
    runs = [len(set(text.words[i : i + 50])) for i in range(0, len(text.words) - 49, 50)]
    return _vote(-min(runs), -25, -15) if runs else ABSTAIN


def bare_signs(text: Words) -> int:
    """Words without a letter or digit."""
    return _vote(text.share(sum(not s.strip(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") for s in text.shapes)), 0.02, 0.15)


def marked_words(text: Words) -> int:
    """Words that end in two or more signs."""
    return _vote(text.share(sum(len(s) > 2 and s[-1] == s[-2] and s[-1] not in b"Aa0" for s in text.shapes)), 0.03, 0.2)


def sentences(text: Words) -> int:
    """Sentences of a usual length; short texts tell nothing."""
    if len(text.words) < 30:
        return ABSTAIN
    length = len(text.words) / (1 + sum(s[-1] in b".!?" for s in text.shapes))
    return GOOD if 3 <= length <= 40 else JUNK if length > 80 else ABSTAIN


LABELLERS: tuple[Callable[[Words], int], ...] = (
    symbols, capitals, repetition, variety, bare_signs, marked_words, sentences,
)


def votes(text: bytes) -> tuple[int, ...]:
    words = Words(text)
    return tuple(labeller(words) for labeller in LABELLERS)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over vote patterns and their numbers of texts.

    Returns the probability of being good for each pattern, and for each
    labeller how often it votes junk or good on junk and on good texts (an
    abstention is no evidence). Labellers are taken to err independently. The start distrusts texts with any junk vote,
    as each labeller looks for one kind of junk and says good to the others.
    """
    belief = np.where((patterns == JUNK).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        sides = np.stack([1 - belief, belief]) * counts
        rates = np.stack([(sides @ (patterns == vote)) + 0.1 for vote in (JUNK, GOOD)], axis=2)
        rates /= rates.sum(axis=2, keepdims=True)
        chances = np.concatenate([rates, np.ones((*rates.shape[:2], 1))], axis=2)
        prior = (sides.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None] + sum(np.log(chances[:, j, patterns[:, j]]) for j in range(patterns.shape[1]))
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return belief, rates


def shape_buckets(text: bytes) -> np.ndarray:
    """Hash bucket of each word's shape: its first and last characters by kind,
    or one mark for a word that repeats the word before."""
    words = Words(text)
    keys = (b"=" if same else s[:1] + s[-3:] for s, same in zip(words.shapes, words.repeats))
    return np.fromiter(map(zlib.crc32, keys), dtype=np.uint32, count=len(words.words)) % BUCKETS


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Probability that the text is good; one without words has 0."""
        buckets = shape_buckets(text)
        if not len(buckets):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.weights[buckets].sum() / (len(buckets) + PLAIN_WORDS) + self.bias, -50, 50))))


def train(shares: list[tuple[np.ndarray, np.ndarray]], beliefs: np.ndarray, passes: int = 10, rate: float = 5.0, seed: int = 7) -> QualityModel:
    """Logistic regression on shares of word shapes, given as the shapes'
    buckets and their counts, by stochastic gradient descent towards the
    beliefs. Good and junk count the same in total."""
    model = QualityModel(np.zeros(BUCKETS), 0.0)
    used = [i for i, (buckets, _) in enumerate(shares) if len(buckets)]
    good = max(1e-9, float(beliefs[used].mean())) if used else 0.5
    rng = np.random.default_rng(seed)
    for turn in range(passes):
        for i in rng.permutation(used):
            buckets, counts = shares[i]
            x = counts / (counts.sum() + PLAIN_WORDS)
            guess = 1 / (1 + np.exp(-np.clip(model.weights[buckets] @ x + model.bias, -50, 50)))
            weight = beliefs[i] / good + (1 - beliefs[i]) / max(1e-9, 1 - good)
            step = rate / (1 + turn) * (beliefs[i] - guess) * min(weight, 10) / 2
            model.weights[buckets] += step * x
            model.bias += 0.05 * step
    return model


def fit(docs: DataFrame, sample_rows: int = 5000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Estimate the labellers over all documents and train the scorer on about
    ``sample_rows`` of them, drawn by hash, and never on twice as many. The vote
    patterns that reach the driver are at most three to the power of the
    labellers. Of each drawn text it gets the votes and the counts of its word
    shapes, which have a bounded size however long the text is."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bytes(votes(text.as_buffer().to_pybytes())) for text in batch.column(0) if text.is_valid]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["votes"])

    counted = docs.select(text_col).mapInArrow(vote, "votes binary").groupBy("votes").count().collect()
    if not counted:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    patterns = np.array([list(row["votes"]) for row in counted])
    beliefs, _ = estimate(patterns, np.array([row["count"] for row in counted]))
    known = {bytes(row["votes"]): belief for row, belief in zip(counted, beliefs)}
    share = sample_rows / sum(row["count"] for row in counted)
    drawn = docs.filter(F.col(text_col).isNotNull() & (draw(id_col, text_col) < share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_buffer().to_pybytes() for text in batch.column(0)]
            found = [np.unique(shape_buckets(text), return_counts=True) for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.binary()) for column in (
                [bytes(votes(text)) for text in texts], *([part[i].astype("<i8").tobytes() for part in found] for i in (0, 1)),
            )], ["votes", "buckets", "counts"])

    rows = drawn.select(text_col).mapInArrow(count, "votes binary, buckets binary, counts binary").limit(2 * sample_rows).collect()
    shares = [(np.frombuffer(row["buckets"], "<i8"), np.frombuffer(row["counts"], "<i8")) for row in rows]
    return train(shares, np.array([known[bytes(row["votes"])] for row in rows]))


def assess(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` as the struct ``document``, with ``quality``
    (0 to 1) and ``accepted``. Null, empty and blank texts have quality 0 and
    are not accepted. Repeated rows are judged alike."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_buffer().to_pybytes()) if t.is_valid else 0.0 for t in batch.column(1)]
            scores = np.array(scores, dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(scores >= least)], ["document", "quality", "accepted"]
            )

    rows = docs.select(F.struct("*").alias("document"), text_col)
    schema = T.StructType([
        rows.schema["document"], T.StructField("quality", T.DoubleType()), T.StructField("accepted", T.BooleanType())
    ])
    return rows.mapInArrow(judge, schema)
