"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed letter n-grams, and a
linear softmax layer on top names the language. Both are trained together by
stochastic gradient descent. A temperature, fitted on texts that the training
did not see, turns the scores into probabilities. To learn what an unknown
language looks like, each language in turn is left out of a small training; the
rejection limit lies between the scores that its texts then get and those of
known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.sampling import draw

UNKNOWN = "und"
BUCKETS = 1 << 15
#: ASCII letters in lower case, bytes of other letters as they are, and a space for the rest.
LETTERS = np.array([ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)],
                   dtype=np.uint8)
HAS_LETTER = r"\p{L}"


def subwords(data: np.ndarray) -> np.ndarray:
    """Bucket of the subword that starts at each byte: two to four letters of
    one word, or a word's border and the letters beside it."""
    letters = LETTERS[data].astype(np.uint32)
    padded = np.concatenate([letters, np.full(3, 32, np.uint32)])
    second, third, fourth = padded[1:-2], padded[2:-1], padded[3:]
    inside = (second != 32) & (third != 32)
    code = letters | second << 8 | np.where(second != 32, third, 32) << 16 | np.where(inside, fourth, 32) << 24
    return (code * np.uint32(2654435769)) >> np.uint32(17)


@dataclass
class LanguageModel:
    """``table`` holds, for each subword bucket, its embedding times the
    softmax layer, so that a text's scores are an average of its rows."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """One row of scores a text; texts must not be empty."""
        codes = [subwords(np.frombuffer(text, dtype=np.uint8)) for text in texts]
        return np.array([self.table[c].mean(axis=0) for c in codes]).reshape(-1, len(self.bias)) + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return softmax(self.scores(texts) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


#: Subwords of a text and the share of each.
Counted = tuple[np.ndarray, np.ndarray]


def average(examples: list[Counted], table: np.ndarray) -> np.ndarray:
    return np.array([shares @ table[codes] for codes, shares in examples]).reshape(len(examples), table.shape[1])


def descend(examples: list[Counted], wanted: np.ndarray, languages: int, width: int, passes: int, rate: float,
            rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Table and bias of a model trained on the examples."""
    embeddings = rng.normal(0, 1, (BUCKETS, width)).astype(np.float32) / width
    layer, bias = np.zeros((width, languages), np.float32), np.zeros(languages, np.float32)
    for turn in range(passes):
        for i in rng.permutation(len(examples)):
            codes, shares = examples[i]
            middle = shares @ embeddings[codes]
            wrong = softmax((middle @ layer + bias)[None])[0]
            wrong[wanted[i]] -= 1
            step = rate / (1 + turn)
            # A text touches thousands of subwords by small shares: scale their step up.
            embeddings[codes] -= step * len(codes) ** 0.5 * np.outer(shares, layer @ wrong)
            layer -= step * np.outer(middle, wrong)
            bias -= step * 0.1 * wrong
    return embeddings @ layer, bias


def train(examples: list[Counted], labels: list[str], width: int = 16, passes: int = 4, rate: float = 0.5,
          accepted: float = 0.995, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the examples, and
    temperature and rejection limit on the rest. At least ``accepted`` of the
    right answers stay accepted."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    rng = np.random.default_rng(seed)
    wanted = np.array([languages.index(label) for label in labels])
    order = rng.permutation(len(examples))
    held, seen = np.split(order, [len(order) // 5])

    def learn(rows: np.ndarray) -> LanguageModel:
        table, bias = descend([examples[i] for i in rows], wanted[rows], len(languages), width, passes, rate, rng)
        return LanguageModel(languages, table, bias)

    def scores(model: LanguageModel, rows: np.ndarray) -> np.ndarray:
        return average([examples[i] for i in rows], model.table) + model.bias

    model = learn(seen)
    if not len(held):
        return model
    unknown = []
    if len(languages) > 2:  # fewer leave nothing to choose from
        for left_out in range(len(languages)):
            others = seen[: len(seen) // 4]
            partial = learn(others[wanted[others] != left_out])
            unknown.append(scores(partial, held[wanted[held] == left_out]))
    calibrate(model, scores(model, held), wanted[held], np.concatenate(unknown) if unknown else None, accepted)
    return model


def calibrate(model: LanguageModel, scores: np.ndarray, wanted: np.ndarray, unknown: np.ndarray | None, accepted: float) -> None:
    """Choose the temperature, 1 at least, with the highest likelihood of the
    true languages. The limit is what 99 % of texts in unknown languages stay
    below, or lower where known ones would suffer."""

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(scores)), wanted] + 1e-12).mean()

    model.temperature = min((2.0**k for k in np.arange(0, 5.25, 0.25)), key=loss)
    found = softmax(scores / model.temperature)
    right = found.max(axis=1)[found.argmax(axis=1) == wanted]
    if len(right):
        model.least = float(np.quantile(right, 1 - accepted, method="lower"))
        if unknown is not None and len(unknown):
            model.least = min(model.least, float(np.quantile(softmax(unknown / model.temperature).max(axis=1), 0.99)))


def fit(docs: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Train on about ``sample_rows`` labelled texts, as many of each language
    where it has enough, and never on twice as many. Texts without a letter and
    null languages teach nothing. The driver gets one count a language, and for
    each text its subwords' counts, which have a bounded size however long it is."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(HAS_LETTER))
    counts = known.groupBy(lang_col).count().collect()
    if not counts:
        return train([], [])
    shares = {row[0]: sample_rows / len(counts) / row["count"] for row in counts}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(lang_col)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(subwords(np.frombuffer(text.as_buffer(), dtype=np.uint8)), return_counts=True) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.array([codes.astype("<u2").tobytes() for codes, _ in found], pa.binary()),
                pa.array([(times / times.sum()).astype("<f4").tobytes() for _, times in found], pa.binary()),
            ], ["lang", "codes", "shares"])

    drawn = known.filter(draw(id_col, text_col) < share).select(text_col, lang_col)
    rows = drawn.mapInArrow(count, "lang string, codes binary, shares binary").limit(2 * sample_rows).collect()
    examples = [(np.frombuffer(row["codes"], "<u2").astype(np.int64), np.frombuffer(row["shares"], "<f4")) for row in rows]
    return train(examples, [row["lang"] for row in rows])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` as the struct ``document``, with ``lang_pred``,
    ``score`` (0 to 1) and ``accepted``. A null text or one without letters is
    ``und`` with score 0 and not accepted, as is every text if the model has
    learned no language."""
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, HAS_LETTER), False).to_numpy(zero_copy_only=False)
            named = np.full(len(batch), len(model.languages))
            score = np.zeros(len(batch))
            at = np.flatnonzero(lettered)
            if model.languages and len(at):
                found = model.probabilities([texts[int(i)].as_buffer().to_pybytes() for i in at])
                named[at], score[at] = found.argmax(axis=1), found.max(axis=1)
            accepted = (named < len(model.languages)) & (score >= model.least)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages[named], pa.string()), pa.array(score), pa.array(accepted)],
                ["document", "lang_pred", "score", "accepted"],
            )

    rows = docs.select(F.struct("*").alias("document"), text_col)
    schema = T.StructType([
        rows.schema["document"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ])
    return rows.mapInArrow(predict, schema)
