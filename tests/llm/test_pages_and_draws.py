"""Web archives, draws by likeness and fill-in-the-middle examples, against
plain Python. Odd rows and their texts are made up for these tests."""

import gzip
import math
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spells.llm import infilling, jobs, resampling, span_crc, warc
from spells.sources.storage import fresh_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeated rows, a long word and columns named like results."""
    texts = [(1, "The Mill, the river"), (1, "The Mill, the river"), (2, None), (None, "a river by the mill " * 9), (None, None), (3, ""),
             (4, " \n\t"), (5, "é" * 70_000 + " mill"), (6, "x<P>y"), (7, "🙂 mill " * 3000), (8, "river\0mill")]
    return spark.createDataFrame([(*row, 1, "s", 2) for row in texts], "doc_id long, text string, rank int, form string, n int")


# ---- archives ----------------------------------------------------------------------

def expected_records(rows):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows}
    last = {payload: page_id for page_id, payload in sorted(payloads.items()) if len(payload) >= 1000}
    return sorted(
        (page_id, len(payload), sha1(payload).hexdigest(), *(("response", None) if last.get(payload, page_id) == page_id else ("revisit", last[payload])))
        for page_id, payload in payloads.items()
    )


def test_archived_pages_come_back(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert sorted(map(tuple, jobs.page_archive(spark, folder).collect()), key=lambda row: row[0]) == expected_records(pages)


def test_odd_pages(spark):
    body, url = "<p>ü</p>" * 200, "http://a.example/x y\r\nWARC-Type: z"
    rows = [(1, url, body), (2, None, body), (2, None, body), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", body)]
    pages = spark.createDataFrame([(*row, b"p", 0) for row in rows], "page_id long, url string, html string, payload binary, offset int")
    path = fresh_dir(spark, "warc")
    index = warc.write(pages, path)
    found = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]): r for r in warc.read(index, path).collect()}
    size = len(body.encode())
    assert set(found) == {("1", "revisit", "2", size), ("2", "response", None, size), (None, "revisit", "2", size), ("3", "response", None, 0),
                          ("4", "response", None, 0), ("5", "response", None, 5), ("6", "response", None, 5)}
    assert found["1", "revisit", "2", size]["url"] == "http://a.example/x%20y%0D%0AWARC-Type:%20z"
    assert warc.read(index, path).count() == len(rows)
    chosen = warc.read(index.filter("url = 'u' and page_id > '3'"), path)
    assert {(r["page_id"], bytes(r["payload"])) for r in chosen.collect()} == {("4", b""), ("5", b"short"), ("6", b"short")}
    assert warc.read(warc.write(pages.limit(0), path), path).isEmpty()


def test_archives_are_plain_warc_files(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a.example/", f"page {i}") for i in range(5)], "page_id long, url string, html string")
    warc.write(pages.coalesce(1), str(tmp_path))
    data = b"".join(gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz"))
    records = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert rest[size : size + 4] == b"\r\n\r\n"
        data, records = rest[size + 4 :], records + 1
    assert records == 5


def test_neighbouring_records_are_read_together():
    rows = [{"file": f, "offset": at, "length": n} for f, at, n in [("a", 0, 10), ("a", 12, 10), ("a", 40, 10), ("a", 50, 90), ("b", 140, 5)]]
    assert [len(group) for group in warc.ranges(iter(rows), gap=5, most=50)] == [2, 1, 1, 1]
    assert [len(group) for group in warc.ranges(iter(rows), gap=20, most=200)] == [4, 1]


def test_damaged_records_raise():
    record = warc.record("1", "u", b"payload", sha1(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert warc.parse(record)["payload"] == b"payload"
    with pytest.raises(ValueError):
        warc.parse(record.replace(b"payload", b"paxload"))


# ---- draws ---------------------------------------------------------------------------

def test_span_crcs_equal_zlib():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 400_000, dtype=np.uint8)
    sizes = np.concatenate([rng.integers(1, 200, 3000), [1, 63, 64, 65, 127, 128, 129, 1023, 1024, 200_000]])
    starts = rng.integers(0, 200_000, len(sizes))
    expected = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert span_crc.span_crcs(data, starts, starts + sizes).tolist() == expected


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), Counter(zlib.crc32(" ".join(run).encode()) % 10_000 for run in runs)


def expected_draw(docs, target):
    """Rows of the result for (doc_id, text) pairs and the target's texts."""
    counted = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus, wanted = sum((c for *_, c in counted), Counter()), sum((features(text)[1] for text in target), Counter())
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((s + 1) * all_wanted))) for b, s in corpus.items()}
    rows = []
    for doc_id, words, found in counted:
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in found.items())
        rows.append([doc_id, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    able = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], row[0] or 0))
    ranks = {id(row): i for i, row in enumerate(able[: 5 * len(able) // 100], 1)}
    return Counter((*row[:4], ranks.get(id(row))) for row in rows)


def test_draw_equals_plain_python(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = Counter(map(tuple, jobs.benchmark_like_documents(spark, folder).collect()))
    assert found == expected_draw(docs, target) and sum(row[4] is not None for row in found) > 20


def test_draw_from_odd_rows(spark, odd):
    target = spark.createDataFrame([("the mill",), (None,)], "text string")
    found = Counter(map(tuple, resampling.resample(odd, target).collect()))
    assert found == expected_draw([(r["doc_id"], r["text"]) for r in odd.collect()], ["the mill", None])
    assert resampling.resample(odd.limit(0), target).isEmpty()
    everything = resampling.resample(odd, target.limit(0), percent=100, least_words=0).agg(F.min("rank"), F.max("rank"), F.count("rank")).first()
    assert tuple(everything) == (1, 11, 11)


# ---- fill in the middle ----------------------------------------------------------------

def expected_example(doc_id, text):
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not n or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_examples_equal_plain_python(spark, folder):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    forms = Counter()
    for doc_id, *values, output, restored in jobs.infilling_examples(spark, folder).collect():
        *expected, text = expected_example(doc_id, docs[doc_id])
        assert values == expected
        assert output == sha256(text.encode()).hexdigest() and restored == sha256(docs[doc_id].encode()).hexdigest()
        forms[values[1]] += 1
    assert min(forms[form] for form in ("plain", "psm", "spm")) > 50


def test_odd_infilling_examples(odd):
    rows = infilling.rearrange(odd).withColumn("restored", infilling.restored())
    texts = [(r["doc_id"], r["text"] or "") for r in odd.collect()]
    found = Counter(map(tuple, rows.collect()))
    assert found == Counter((doc_id, *expected_example(doc_id, text), text) for doc_id, text in texts)
    assert infilling.rearrange(odd.limit(0)).isEmpty()


def test_marks_and_characters_across_chunks():
    rng = np.random.default_rng(2)
    text = "".join(rng.choice(list("abcé漢🙂 ")) for _ in range(60_000))
    data = text.encode()
    ends = infilling.chunk_ends(np.frombuffer(data, dtype=np.uint8))
    assert len(ends) > 20 and ends[-1] == len(data) and ends == sorted(set(ends))
    chunks = infilling.Chunks(infilling.MARKS)
    measured = chunks.measure(data)
    for character in [0, 1, 59_999, 60_000, *rng.integers(0, 60_000, 50).tolist()]:
        assert measured.place(character) == len(text[:character].encode())
    assert not measured.marked
    # A text that begins elsewhere shares nearly all chunks.
    known = len(chunks.known)
    chunks.measure("new start".encode() + data)
    assert len(chunks.known) <= known + 2
    for end in ends[:-1]:
        for shift in range(4):
            assert chunks.measure(data[: end - shift] + b"<S>" + data[end - shift :]).marked
