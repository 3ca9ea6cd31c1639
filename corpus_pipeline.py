"""From raw documents to training sequences: each stage works on what the one
before has kept, and is stored before the next one starts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spells.llm import language, packing, quality, simhash
from spells.llm.stored import stored
from spells.llm.word_tokens import default_tokenizer
from spells.sources.storage import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.assess(docs, quality.fit(docs)).filter("accepted").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus' labels teach."""
    return language.identify(docs, language.fit(docs)).filter("accepted").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, with their ids, in training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
