"""WARC archives with an index that comes first.

Every record is a gzip member of its own, and writing returns a row for each:
file, place, length, address and digest. To read records back, pick rows of
that index; neighbours in a file are then fetched with one read of a byte range.

A page whose payload another page has too is written once. The others are
``revisit`` records, which name the page that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spells.llm.batches import by_size
from spells.llm.stored import stored

#: Shorter payloads are written again rather than referred to.
LEAST_SHARED = 1000
#: A new file begins where the last one has reached this many bytes.
FILE_BYTES = 1 << 30
#: Bytes between two wanted records that are read along rather than skipped, and most bytes of one read.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20
#: Compressed bytes that one task reads.
TASK_BYTES = 32 << 20
GZIP = 16 + zlib.MAX_WBITS
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"

INDEX = "file string, offset long, length long, page_id string, url string, digest string"
RECORDS = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parsed.path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def with_originals(pages: DataFrame, id_col: str, url_col: str, html_col: str, least_shared: int) -> DataFrame:
    """page_id, url, payload, digest, and ``original`` (page_id, url), the page
    with the largest id among those with the same payload, if it is another one."""
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = rows.filter(F.octet_length("payload") >= least_shared).groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies")
    )
    # One narrow row for each repeated payload, so it is the side to hash; Spark cuts up a payload that most pages share.
    shared = shared.filter("copies > 1").drop("copies").hint("shuffle_hash")
    other = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return rows.join(shared, "digest", "left").withColumn("original", F.when(other, F.col("original")))


def _field(text: str) -> str:
    """Text for a header line: white space and control characters in percent form."""
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", text)


def record(page_id: str, url: str | None, payload: bytes, digest: str, original: dict | None, date: str) -> bytes:
    """One WARC record: a page with its payload, or a revisit without it."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": RECORD_ID.format(_field(page_id)),
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = _field(url)
    if original is None:
        block += payload
    else:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": RECORD_ID.format(_field(original["page_id"]))}
        if original["url"] is not None:
            fields["WARC-Refers-To-Target-URI"] = _field(original["url"])
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The row of ``RECORDS`` that a record stands for. Raises if the payload
    doesn't have the digest that the record names."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = fields["WARC-Type"] == "response"
    if whole and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page = lambda name: fields[name][len(RECORD_ID) - 3 : -1] if name in fields else None
    return {
        "page_id": page("WARC-Record-ID") or None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest.hex(), "payload": payload if whole else None,
    }


def write(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          least_shared: int = LEAST_SHARED) -> DataFrame:
    """Write every page to WARC files in ``path`` and return their index.

    A null page counts as an empty one. Repeated rows of the page that holds a
    payload are whole records too. A null address is left out, a null id is
    empty. Other columns are ignored. Each attempt of a task writes files of its
    own, and only those of finished tasks are in the index, so a lost executor
    leaves unused files at worst.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        system.create_dir(folder, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in by_size(batches, column=2):
                index = []
                for row in batch.to_pylist():
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(posixpath.join(folder, name), compression=None)
                    packer = zlib.compressobj(wbits=GZIP)
                    data = packer.compress(record(**row, date=date)) + packer.flush()
                    out.write(data)
                    index.append({"file": name, "offset": at, "length": len(data), **{k: row[k] for k in ("page_id", "url", "digest")}})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(index)
        finally:
            if out is not None:
                out.close()

    rows = with_originals(pages, id_col, url_col, html_col, least_shared)
    page = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    original = F.struct(page("original.page_id").alias("page_id"), F.col("original.url").alias("url"))
    rows = rows.select(
        page("page_id").alias("page_id"), "url", "payload", "digest", F.when(F.col("original").isNotNull(), original).alias("original")
    )
    return stored(rows.mapInArrow(save, INDEX), "warc-index")


def ranges(rows: Iterator[dict], gap: int = GAP_BYTES, most: int = RANGE_BYTES) -> Iterator[list[dict]]:
    """Groups of index rows, sorted by file and offset, that one read fetches:
    at most ``gap`` bytes lie between two of them, and ``most`` in all unless a
    single record is longer."""
    group: list[dict] = []
    for row in rows:
        end = group[-1]["offset"] + group[-1]["length"] if group else 0
        if group and (row["file"] != group[0]["file"] or row["offset"] > end + gap
                      or row["offset"] + row["length"] > group[0]["offset"] + most):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def read(index: DataFrame, path: str) -> DataFrame:
    """The records of the chosen ``index`` rows from the files in ``path``: page_id,
    url, record_type, refers_to, payload_bytes, payload_digest, payload (null for revisits)."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        schema, opened, source = pa.schema([
            (name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
            for name, kind in (field.split() for field in RECORDS.split(", "))
        ]), None, None
        for group in ranges(row for batch in batches for row in batch.to_pylist()):
            if opened != group[0]["file"]:
                opened = group[0]["file"]
                source = system.open_input_file(posixpath.join(folder, opened))
            start = group[0]["offset"]
            data = source.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
            found = (parse(zlib.decompress(data[at : at + row["length"]], GZIP)) for row in group for at in (row["offset"] - start,))
            yield pa.RecordBatch.from_pylist(list(found), schema)

    places = index.select("file", "offset", "length")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ordered = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetch, RECORDS)
