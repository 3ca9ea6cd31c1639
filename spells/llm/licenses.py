"""License texts and notices found by matching templates with markup.

A template is the wording of a whole license, or of a notice that names one. ``[...]`` marks a part that may be left
out, and ``<n>`` stands for up to ``n`` words of any kind, such as a name or a
year. Each template is compiled to an automaton over words; a text holds the
notice where its words lead the automaton to the end, so that all mandatory
wording must match exactly. Letter case (A-Z), punctuation and spacing don't
count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spells.llm.batches import by_size
from spells.llm.license_texts import LICENSES

#: A-Z in lower case; ASCII signs and spaces part words; other bytes belong to words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

#: Short names of licenses, by label. They count wherever they stand.
PHRASES = {"apache": "apache license", "gpl": "general public license", "mit": "mit license"}

#: Notices that name a license, by label.
NOTICES = {
    "apache-2.0": "licensed under the apache license [version] 2 0 [the license]",
    "gpl-2.0": "licensed under the [terms of the] [gnu] general public license [as published by the free software"
    " foundation] [either] version 2",
    "gpl-3.0": "licensed under the [terms of the] [gnu] general public license [as published by the free software"
    " foundation] [either] version 3",
    "lgpl": "gnu lesser general public license",
    "agpl": "gnu affero general public license",
    "mit-notice": "released under the [terms of the] mit license",
    "mpl-2.0": "subject to the terms of the mozilla public license [v] [version] 2 0",
    "cc-by-4.0": "licensed under [a] [the] cc by 4 0",
    "cc-by-nc-4.0": "licensed under [a] [the] cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under [a] [the] cc by sa 4 0",
    "copyright-reserved": "copyright <8> all rights reserved",
}


@dataclass
class Automaton:
    """Words that lead from each state to the next; ``skips`` are steps without
    a word, and ``any_word`` are states that any word may lead on from."""

    steps: list[tuple[bytes, int] | None] = field(default_factory=lambda: [None])
    skips: dict[int, list[int]] = field(default_factory=dict)
    any_word: set[int] = field(default_factory=set)

    def _new(self) -> int:
        self.steps.append(None)
        return len(self.steps) - 1

    def close(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.skips.get(waiting.pop(), ()):
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the longest match from ``start`` ends, or None."""
        states, last = self.close({0}), None
        accepting = len(self.steps) - 1
        for at in range(start, len(words) + 1):
            if accepting in states:
                last = at
            if at == len(words) or not states:
                break
            word = words[at]
            reached = {s[1] for state in states if (s := self.steps[state]) and s[0] == word}
            states = self.close(reached | {state + 1 for state in states & self.any_word})
        return last

    def first_words(self) -> set[bytes]:
        return {s[0] for state in self.close({0}) if (s := self.steps[state])}


def compile_template(template: str) -> Automaton:
    """Automaton of a template. Raises ValueError for brackets that don't pair,
    and for a template that can begin or end with any word or match nothing."""
    automaton, opened, state = Automaton(), [], 0
    for mark in re.findall(r"[\[\]]|<\d+>|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", template.lower()):
        if mark == "[":
            opened.append(state)
        elif mark == "]":
            if not opened:
                raise ValueError(f"a part is closed that was not opened: {template}")
            automaton.skips.setdefault(opened.pop(), []).append(state)
        elif mark[0] == "<":
            after = state + int(mark[1:-1])
            for _ in range(state, after):
                automaton.any_word.add(state)
                automaton.skips.setdefault(state, []).append(after)
                state = automaton._new()
        else:
            after = automaton._new()
            automaton.steps[state] = (mark.encode(), after)
            state = after
    if opened:
        raise ValueError(f"a part is not closed: {template}")
    start = automaton.close({0})
    if start & automaton.any_word or state in start:
        raise ValueError(f"a template needs a first word: {template}")
    return automaton


class Scanner:
    """Finds all templates in a text."""

    def __init__(self, templates: dict[str, str]):
        self.automata = {label: compile_template(text) for label, text in templates.items()}
        self.by_first: dict[bytes, list[str]] = {}
        for label, automaton in self.automata.items():
            for word in automaton.first_words():
                self.by_first.setdefault(word, []).append(label)

    def find(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """Label, first word and end of each match, by place and label."""
        found = []
        for start, word in enumerate(words):
            for label in self.by_first.get(word, ()):
                end = self.automata[label].end(words, start)
                if end is not None:
                    found.append((label, start, end))
        return sorted(found, key=lambda match: (match[1], match[0]))


def text_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def scan(docs: DataFrame, templates: dict[str, str] | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Notices of every text: the id, n_words, and matches, an array of label,
    first_word and end_word (from 0, the end not included) in order of place.

    Null and empty texts have no words and no matches. Repeated rows and null
    ids stay; other columns are ignored.
    """
    templates = {**PHRASES, **NOTICES, **LICENSES} if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())]))
        for batch in by_size(batches):
            words = [text_words(t.as_buffer().to_pybytes()) if t.is_valid else [] for t in batch.column(1)]
            found = [[dict(zip(("label", "first_word", "end_word"), m)) for m in scanner.find(row)] for row in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(found, kind)], [id_col, "n_words", "matches"]
            )

    match = T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType())
    ])
    schema = T.StructType([
        docs.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(match))
    ])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def summary(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per scanned text: the places of short names (n_base, first_word,
    last_word, base_labels), all labels, and a score: 1 when a whole license
    or notice stands in the text, 0.5 when only a short name does, else 0."""
    named = F.filter("matches", lambda m: m["label"].isin(*PHRASES))
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    places = F.transform("named", lambda m: m["first_word"])
    return scanned.withColumn("named", named).select(
        id_col, "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(F.col("named")).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.when(F.size("matches") > F.size("named"), 1.0).when(F.size("named") > 0, 0.5).otherwise(0.0).alias("score"),
    )
