"""Token ids of whole texts from a ``tokenizers`` file, looked up by word."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: File of the default tokenizer inside the folder TOKENIZER_DIR.
WORD_BPE = "word_bpe_49k.json"
#: Words whose ids a task keeps; beyond it the store starts anew.
KNOWN_WORDS = 1_000_000
#: New words that are encoded in one call.
WORDS_A_CALL = 2_000
#: Small Latin letters with at most one sign behind them, the most common words.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(f"([{LETTERS}]+)([.,]?)").fullmatch


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


class WordTokenizer:
    """Encodes Arrow columns of text to unsigned 32-bit ids, as
    ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    A tokenizer that drops white space never joins two words, so each distinct
    word is encoded once and its ids are reused. Other tokenizers get whole
    texts. Strings of special tokens inside a text count as ordinary text.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.by_word = self._ids("a b c") == self._ids("a") + self._ids("b\nc")
        self.lower_cases = self._ids("The CAT") == self._ids("the cat")
        self.spelled = self._spelling() if self.by_word else {}
        self.coded = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.signs = {sign: np.array(self._ids(sign), dtype="<u4").tobytes() for sign in ".,"}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spelling(self) -> dict[int, str]:
        """How the tokenizer writes each of ``LETTERS`` before it merges them;
        empty if it doesn't treat a plain word as the sum of its letters."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normal is None or split is None:
            return {}
        spelled = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(normal.normalize_str(c))) for c in LETTERS}
        words = ["summer", "größe", "élève", "señor", "þýðing", LETTERS]
        plain = all(self._merged(word, spelled) == self._ids(word) for word in words)
        return spelled if plain and self._ids("so, yes.") == [i for x in ("so", ",", "yes", ".") for i in self._ids(x)] else {}

    def _merged(self, word: str, spelled: dict[int, str]) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(spelled))]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, plain ones without the search for word borders."""
        known, rest = self.known, []
        for word in words:
            found = PLAIN(word) if self.spelled else None
            if not found:
                rest.append(word)
                continue
            core, sign = found.groups()
            ids = known.get(core)
            if ids is None:
                ids = known[core] = b"".join([self.coded[i] for i in self._merged(core, self.spelled)])
            if sign:
                known[word] = ids + self.signs[sign]
        for i in range(0, len(rest), WORDS_A_CALL):
            self._learn_any(rest[i : i + WORDS_A_CALL])

    def _learn_any(self, words: list[str]) -> None:
        """Encode words joined by spaces and cut the ids where words start."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, dtype="<u4")
        at = np.fromiter((start for start, _ in encoding.offsets), dtype=np.int64, count=len(ids))
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        cuts = (4 * np.searchsorted(at, starts)).tolist()
        data = ids.tobytes()
        for word, first, last in zip(words, cuts, cuts[1:]):
            self.known[word] = data[first:last]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, and where each text's ids start (with the
        end of the last one). A null text has no ids."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            rows = [self._ids(text) for text in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, rows)])
            return np.array([i for row in rows for i in row], dtype="<u4"), ends
        if self.lower_cases:  # fewer distinct words, the same ids
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn([word for word in distinct if word not in self.known])
        by_word = pa.array([self.known[word] for word in distinct], pa.large_binary())
        taken = by_word.take(coded.indices)
        _, offsets, data = taken.buffers()
        if len(taken) == 0:
            return np.zeros(0, dtype="<u4"), np.zeros(len(texts) + 1, dtype=np.int64)
        ends = np.frombuffer(offsets, dtype=np.int64, count=len(taken) + 1)
        starts = np.asarray(words.offsets) - words.offsets[0].as_py()
        ids = np.frombuffer(data, dtype="<u4", count=int(ends[-1]) // 4) if ends[-1] else np.zeros(0, dtype="<u4")
        return ids, ends[starts] // 4


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each followed by ``end_id``."""
    return np.insert(ids, ends[1:], end_id).astype("<u4"), ends + np.arange(len(ends))
