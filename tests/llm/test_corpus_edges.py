"""Odd rows: nulls in every column, empty, blank and long texts, repeated rows,
clashing column names, and empty tables. All texts are made up for these tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spells.llm import (
    byte_bpe, components, embedding_groups, fingerprints, language, license_texts, licenses, packing, quality, sharding,
    simhash, token_files, word_tokens,
)
from spells.sources.storage import fresh_dir

#: Columns that operators use for their own results, here as columns of the input.
SCHEMA = "doc_id long, text string, lang string, fingerprint int, shard string, document string, score double, part int"


@pytest.fixture(scope="module")
def odd(spark):
    words = "The river runs past the old mill and under the bridge."
    texts = [(1, words), (1, words), (2, None), (None, words), (None, None), (3, ""), (4, "   \n\t "), (5, words * 20_000),
             (6, "é" * 50_000), (7, "1234 !? 🙂"), (8, "The River runs past the old mill and under the bridge!")]
    return spark.createDataFrame([(i, t, "en" if i else None, 1, "x", "y", None, 3) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def test_packing(odd, none):
    path = word_tokens.default_tokenizer()
    pieces = packing.pack(odd, path, length=64)
    assert pieces.select(F.sum("length")).first()[0] == pieces.filter("start = 0").select(F.sum("doc_tokens")).first()[0]
    assert pieces.filter("start = 0").count() == 11 and pieces.filter("length > 64").isEmpty()
    whole = packing.sequences(pieces, 64, pad_id=9).select("n_tokens", F.octet_length("ids").alias("size")).collect()
    assert all(row["size"] == (256 if row["n_tokens"] & (row["n_tokens"] - 1) else 4 * row["n_tokens"]) for row in whole)
    assert packing.pack(none, path).isEmpty()


def test_token_files(spark, odd, none):
    for docs, rows in ((odd, 11), (none, 0)):
        path = fresh_dir(spark, "files")
        token_files.write(docs, path, word_tokens.default_tokenizer())
        found = token_files.read(spark, path).orderBy("start").collect()
        assert len(found) == rows
        assert [row["start"] for row in found] == np.cumsum([0, *(row["n_tokens"] for row in found)])[:-1].tolist()


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0, 5], list(range(0, 90_000, 7)), [3, 10**9, 10**12]])
def test_elias_fano_returns_each_number(values):
    code = token_files.EliasFano.encode(np.array(values, dtype=np.int64))
    assert code.decode().tolist() == values
    assert [code.select(i) for i in range(0, len(values), 97)] == values[::97]


def plain_fingerprint(text):
    """The sums of a text, one passage and one bit at a time."""
    def hashed(*words):
        found = 42
        for word in words:
            found = xxhash.xxh64_intdigest(word.encode(), seed=found)
        return found

    paragraphs = (text or "").split("\n")
    passages = [hashed(*words[i : i + 3]) for words in (p.split(" ") for p in paragraphs) for i in range(max(1, len(words) - 2))]
    whole = [sum(hashed(p) >> i & 2**31 - 1 for p in paragraphs) % 2**31 for i in (0, 32)]
    bits = [sum(h >> bit & 1 for h in passages) for bit in range(64)]
    return [len(passages), *whole, *(bits[i + j] + (bits[i + j + 32] << 31) for i in range(6) for j in (0, 8, 16, 24))]


def test_fingerprints_equal_plain_python(odd):
    found = odd.select("text", fingerprints.fingerprint("text").alias("sums")).collect()
    assert len(found) == 11 and all(row["sums"] == plain_fingerprint(row["text"]) for row in found)


def test_fingerprints_follow_paragraphs(spark):
    """Order doesn't matter, and paragraphs can be added and taken away."""
    texts = {"whole": "a b c d\nsecond one here", "turned": "second one here\na b c d", "first": "a b c d", "second": "second one here",
             "other": "a b c e\nsecond one here"}
    row = spark.createDataFrame([tuple(texts.values())], list(texts)).select(*(fingerprints.fingerprint(name).alias(name) for name in texts))
    found = row.withColumns({
        "joined": fingerprints.with_paragraphs(F.col("first"), F.col("second")),
        "left": fingerprints.without_paragraphs(F.col("whole"), F.col("first")),
    }).first()
    assert found["whole"] == found["turned"] == found["joined"] != found["other"]
    assert found["left"] == found["second"] != found["first"]


def test_edits_of_odd_rows(spark, odd, none):
    """Repeated rows stay, have equal fingerprints, and are followed by the same document."""
    found = fingerprints.compare_edits(odd).collect()
    texts = Counter((row["doc_id"], row["text"] or "") for row in odd.collect())
    assert Counter((row["id"], row["n_chars"]) for row in found) == Counter({(i, len(t)): n for (i, t), n in texts.items()})
    known, expected = sorted(key for key in texts if key[0]), Counter()
    for (doc_id, text), copies in texts.items():
        cut = len(text) // 4
        after = next((t for i, t in known if i > doc_id), known[0][1]) if doc_id else ""
        edited = text[: len(text) - cut] + after[:cut]
        expected[doc_id, hashlib.sha256(edited.encode()).hexdigest(), tuple(plain_fingerprint(text)), tuple(plain_fingerprint(edited))] += copies
    assert Counter((r["id"], r["edited_sha256"], tuple(r["sums"]), tuple(r["edited_sums"])) for r in found) == expected
    assert fingerprints.compare_edits(none).isEmpty()


def test_simhash(odd, none):
    found = simhash.near_duplicates(odd).collect()
    assert len(found) == 11
    assert {row["component_id"] for row in found if row["doc_id"] in (2, 3, 4)} == {2}
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.filter("doc_id = 1").count() == 1
    assert simhash.drop_near_duplicates(none).isEmpty()


@pytest.mark.parametrize("max_bits, list_rows", [(0, 1), (1, 1), (2, 1), (2, 8), (2, 10_000), (3, 4), (6, 4)])
def test_fingerprint_index_finds_every_near_pair(spark, max_bits, list_rows):
    rng = np.random.default_rng(max_bits)
    values = set(rng.integers(-(1 << 63), 1 << 63, 30).tolist()) | {0, -1}
    for value in sorted(values):
        for bits in range(1, 8):
            flipped = sum(1 << int(i) for i in rng.choice(64, bits, replace=False))
            values.add(int(np.uint64((value ^ flipped) & (1 << 64) - 1).view(np.int64)))
    near = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    rows = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    assert {tuple(pair) for pair in simhash.near_pairs(rows, max_bits, list_rows).collect()} == near


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (7, 7), (None, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}
    assert dict(map(tuple, found)) == expected and len(found) == len(expected)


def test_language(odd, none):
    found = {row[0]: row[1] for row in language.identify(odd, language.fit(odd)).select("document.doc_id", "lang_pred").collect()}
    assert found[2] == found[3] == found[4] == found[7] == "und" and found[5] == "en"
    assert language.identify(odd, language.fit(none)).filter("accepted").isEmpty()


def test_quality(odd, none):
    found = quality.assess(odd, quality.fit(odd))
    assert found.count() == 11
    assert found.filter("document.text is null or trim(document.text) = ''").agg(F.max("quality")).first()[0] == 0
    assert found.select("document.*").schema == odd.schema
    assert quality.assess(none, quality.fit(none)).isEmpty()


def test_estimate_trusts_labellers_that_agree():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.8
    rates = [0.95, 0.9, 0.85, 0.6]
    patterns = np.stack([np.where(rng.random(4000) < rate, truth, ~truth) for rate in rates], axis=1).astype(int)
    belief, found = quality.estimate(patterns, np.ones(4000))
    assert ((belief > 0.5) == truth).mean() > 0.93
    assert found[1, 0, 1] > found[1, 3, 1]


def test_byte_bpe(odd, none):
    path = byte_bpe.default_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(odd, path), path)
    assert decoded.count() == 11
    texts = sorted((row["text"] or "").encode() for row in odd.collect())
    assert sorted(bytes(row["decoded"]) for row in decoded.collect()) == texts
    assert byte_bpe.encode(none, path).isEmpty()


@pytest.mark.parametrize("copies, size, limit", [(400, 100, 8_000), (60, 400, 1_000), (7, 500, 300)])
def test_sharding_cuts_equal_rows(spark, none, copies, size, limit):
    same = spark.range(copies).select(F.lit(1).alias("doc_id"), F.lit("x" * size).alias("text"))
    shards = sharding.assign(same, limit).groupBy("shard").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("rows")).collect()
    assert sum(row["rows"] for row in shards) == copies and len(shards) <= 4 * copies * size / limit + 1
    assert all(row["size"] <= limit or row["rows"] == 1 for row in shards)
    assert sharding.assign(none, 100).isEmpty()


def test_shards_of_odd_rows(spark, odd):
    """Each shard is the shortest prefix that fits, found here by splitting one row set at a time."""
    path, limit = fresh_dir(spark, "shards"), 2_000
    sharding.write_shards(odd, path, limit)
    found = spark.read.parquet(path)
    assert found.select("document.*").schema == odd.schema
    assert Counter((r["document"]["doc_id"], r["document"]["text"]) for r in found.collect()) == Counter((r["doc_id"], r["text"]) for r in odd.collect())
    hashed = odd.select(F.xxhash64("doc_id", "text").alias("h"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect()
    expected, todo = Counter(), [("s", [(f"{row['h'] & 2**64 - 1:064b}"[:63], row["n"]) for row in hashed])]
    while todo:
        name, rows = todo.pop()
        if len(rows) == 1 or sum(n for _, n in rows) <= limit:
            expected[name] = len(rows)
        else:
            todo += [(name + bit, part) for bit in "01" if (part := [(h, n) for h, n in rows if h[len(name) - 1] == bit])]
    assert Counter(r["shard"] for r in found.select(F.col("shard").cast("string")).collect()) == expected


def test_unknown_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("lang is not null and length(text) > 200")
    for left_out in ("de", "fr"):
        model = language.fit(docs.filter(F.col("lang") != left_out))
        found = language.identify(docs, model).groupBy(F.col("document.lang") == left_out).agg(F.avg(F.col("accepted").cast("int"))).collect()
        kept = dict(map(tuple, found))
        assert kept[True] < 0.2 and kept[False] > 0.98


def test_license_templates(odd, none):
    scanner = licenses.Scanner({"x": "used under the [very [very]] open license of <3> people", "y": "the open"})
    find = lambda text: [label for label, _, _ in scanner.find(licenses.text_words(text.encode()))]
    assert find("Used under the open license of people") == ["x", "y"]
    assert find("used under the very very open license of many kind young people.") == ["x"]
    assert find("used under the quite open license of people") == []
    for bad in ("[a", "a]", "<2> a", "[a]"):
        with pytest.raises(ValueError):
            licenses.compile_template(bad)
    assert licenses.summary(licenses.scan(odd)).count() == 11 and licenses.scan(none).isEmpty()


def _filled(template, name):
    """A license as people write it: optional parts stay, ``name`` fills the free ones."""
    return re.sub(r"<\d+>", name, template.replace("[", "").replace("]", ""))


@pytest.mark.parametrize("label", license_texts.LICENSES)
def test_licenses_need_all_their_wording(label):
    scanner = licenses.Scanner(license_texts.LICENSES)
    find = lambda words: [found for found, _, _ in scanner.find(words)]
    template = license_texts.LICENSES[label]
    words = licenses.text_words(_filled(template, "THE ACME PROJECT").upper().encode())
    assert find([b"copyright", *words, b"end"]) == [label]
    shortest = _filled(re.sub(r"\[[^]]*\]", "", template), "us")
    assert find(licenses.text_words(shortest.encode())) == [label]
    free = {i for i, word in enumerate(words) if word in (b"the", b"acme", b"project")}
    optional = {i for i, word in enumerate(words) if word in (b"1", b"2", b"3", b"or", b"software", b"including", b"next", b"paragraph")}
    for i in set(range(len(words))) - free - optional:
        assert find([*words[:i], b"never", *words[i + 1 :]]) == [], words[i]
    assert find(words[:-1]) == []


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (9, []), (10, [1.0, 0.0, 0.0]), (11, [1.0, 0.3]), (12, [0.0, -1.0]), (None, [0.0, -1.0])]
    found = embedding_groups.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    linked = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found if row["n_links"]}
    assert len(found) == 13
    assert linked == {1: (3, 1), 2: (3, 1), 3: (3, 1), 11: (3, 1), 12: (1, 12), None: (1, 12)}


@pytest.mark.parametrize("dims", [2, 32, 300])
def test_rounded_vectors_keep_every_link(dims):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(300, dims)) ** 3  # a few large numbers, many small ones
    vectors = np.concatenate([centres, centres + rng.normal(size=centres.shape) * np.abs(centres).mean() * 0.9])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    block = np.arange(600) // 300
    for left, right in ((0, 1), (0, 0)):
        a, b = np.nonzero(units[block == left] @ units[block == right].T >= 0.9)
        pairs = [(i, j + 300 * right) for i, j in zip(a.tolist(), b.tolist()) if i != j + 300 * right]
        found = embedding_groups.may_link(embedding_groups.in_bytes(units), block, left, right, 0.9).tolist()
        assert {i for pair in pairs for i in pair} <= set(found)
        assert dims == 2 or len(found) < 600


def test_hot_vectors_are_compared_in_blocks(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    near = [(i, (centre + 0.05 * rng.normal(size=16)).tolist()) for i in range(1500)]
    found = embedding_groups.near_vectors(spark.createDataFrame(near, "vec_id long, embedding array<double>"))
    assert found.agg(F.min("n_links"), F.max("n_links"), F.max("component_id")).first() == (1499, 1499, 0)
