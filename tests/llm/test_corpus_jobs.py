"""Whole jobs on the generated corpus, compared with plain Python."""

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from spells.llm import byte_bpe, jobs, simhash, word_tokens


@pytest.fixture(scope="module")
def documents(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def reference_ids(text, end_id):
    from tokenizers import Tokenizer

    tokenizer = reference_ids.__dict__.setdefault("tokenizer", Tokenizer.from_file(word_tokens.default_tokenizer()))
    return np.array([*tokenizer.encode(text, add_special_tokens=False).ids, end_id], dtype="<u4")


def test_packing_puts_each_id_in_one_place(spark, small, documents):
    ids = {doc_id: reference_ids(text, 2) for doc_id, text in documents.items()}
    rows = jobs.packed_sequences(spark, small).collect()
    for row in rows:
        piece = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(piece.tobytes()) and row["doc_tokens"] == len(ids[row["doc_id"]])
    taken = sorted((row["doc_id"], row["start"], row["length"]) for row in rows)
    for doc_id, own in ids.items():
        pieces = [(start, length) for d, start, length in taken if d == doc_id]
        assert [start for start, _ in pieces] == list(np.cumsum([0, *(n for _, n in pieces[:-1])]))
        assert sum(n for _, n in pieces) == len(own)
    places = sorted((row["sequence_id"] * 4096 + row["offset"], row["length"]) for row in rows)
    assert [at for at, _ in places] == list(np.cumsum([0, *(n for _, n in places[:-1])]))


def test_token_files_keep_ids_and_order(spark, small, documents):
    start, expected = 0, []
    for doc_id, text in documents.items():
        ids = reference_ids(text, 1)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_file_index(spark, small).collect())) == expected


def test_fingerprints_follow_edits(spark, small, documents):
    rows = {row["doc_id"]: row for row in jobs.document_fingerprints(spark, small).collect()}
    ids, closer = list(documents), 0
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        text, row = documents[doc_id], rows[doc_id]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + documents[following][:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        closer += row["near_edited"] > row["near_next"]
    assert closer >= 0.97 * len(ids)
    assert len({rows[i]["fingerprint"] for i in ids}) == len(set(documents.values()))


def test_near_vectors_equal_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = np.array([row["embedding"] for row in rows], dtype=float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    found = {row["vec_id"]: row for row in jobs.embedding_duplicates(spark, folder).collect()}
    assert [found[row["vec_id"]]["n_links"] for row in rows] == links.tolist()


def test_text_duplicates_equal_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    hashes = np.array([simhash.text_fingerprint(row["text"]) for row in rows], dtype=np.uint64)
    group = np.arange(len(rows))
    near = [np.flatnonzero(np.bitwise_count(hashes ^ h) <= 2) for h in hashes]
    while True:
        lower = np.array([group[others].min() for others in near])
        if (lower == group).all():
            break
        group = lower
    expected = [(row["doc_id"], f"{h:016x}", rows[g]["doc_id"]) for row, h, g in zip(rows, hashes, group)]
    assert sorted(map(tuple, jobs.text_duplicates(spark, folder).collect())) == expected


def test_language_is_right_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in jobs.document_languages(spark, folder).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert len(held) > 200
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.95


def test_quality_agrees_with_labels_it_has_not_seen(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = {r["doc_id"]: r["accepted"] for r in jobs.document_quality(spark, folder).collect()}
    good = [found[d] for d, quality in truth.items() if quality == 1]
    junk = [found[d] for d, quality in truth.items() if quality == 0]
    assert np.mean(good) > 0.99 and np.mean(junk) < 0.05


def test_byte_bpe_equals_tiktoken_and_decodes(spark, small, documents):
    import tiktoken

    ranks = byte_bpe.load_ranks(byte_bpe.default_ranks())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in jobs.byte_bpe_round_trip(spark, small).collect():
        text = documents[row["doc_id"]]
        ids = np.array(own.encode_ordinary(text), dtype="<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha256(ids.tobytes()).hexdigest())
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()


def test_license_names_equal_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.01"
    names = {"apache": ["apache", "license"], "gpl": ["general", "public", "license"], "mit": ["mit", "license"]}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.license_notices(spark, folder).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for label, name in names.items() for i in range(len(words)) if words[i : i + len(name)] == name]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert row["first_word"] == min((i for i, _ in places), default=None)


def test_shards_fit_their_limit(spark, data_root):
    from pyspark.sql import functions as F

    from spells.llm import sharding

    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = sharding.assign(docs, 100_000)
    shards = found.groupBy("shard").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")).collect()
    assert sum(row["rows"] for row in shards) == docs.count() and len(shards) > 20
    assert all(row["bytes"] <= 100_000 for row in shards)
    names = sorted(row["shard"] for row in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
