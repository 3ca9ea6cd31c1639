"""Whole jobs over the corpus tables in a folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm import (
    batches, byte_bpe, embedding_groups, fingerprints, infilling, language, licenses, packing, quality, resampling, sharding, simhash,
    span_crc, token_files, warc, word_tokens,
)
from spells.sources.storage import fresh_dir, read_table

SHARD_BYTES = 64 << 20


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess(docs, quality.fit(docs)).select("document.doc_id", "quality", "accepted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), word_tokens.default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents in them."""
    path = fresh_dir(spark, "token-files")
    token_files.write(read_table(spark, data_dir, "documents"), path, word_tokens.default_tokenizer())
    return token_files.read(spark, path).drop("ids")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text after an edit, with their
    likeness and that of the next document."""
    return fingerprints.compare_edits(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("sums")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sums")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors that nearly agree, and which vector of each is kept."""
    return embedding_groups.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of 64 MiB at most, and list them."""
    path = fresh_dir(spark, "shards")
    sharding.write_shards(read_table(spark, data_dir, "documents"), path, SHARD_BYTES)
    return spark.read.parquet(path).select("document.doc_id", "shard", "n_bytes")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit(docs.filter(~held_out))
    found = language.identify(docs, model).withColumn("doc_id", F.col("document.doc_id"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = byte_bpe.default_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.summary(licenses.scan(read_table(spark, data_dir, "documents")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, and list the records that are read back."""
    path = fresh_dir(spark, "warc")
    records = warc.read(warc.write(read_table(spark, data_dir, "pages"), path), path)
    return records.select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents by likeness to the benchmark's texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move a part of every document to its end, and put it back."""
    rows = infilling.rearrange(read_table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(), 256).alias("restored_sha256"),
    )
