"""Gzip tar archives of monthly members, read on executors.

The driver only lists archive paths (``binaryFile`` with the content column
pruned, so no bytes are read there). Archives are shared out by size, and each
task streams its archives with the standard library: members are read in
order, lines are cut at line feeds in fixed-size chunks and emitted as Arrow
batches of bounded size, so neither an archive nor a member has to fit in
memory. A gzip stream cannot be split, so one archive is read by one task;
parallelism grows with the number of archives.
"""

from __future__ import annotations

import posixpath
import re
import tarfile
from collections.abc import Iterator
from heapq import heappop, heappush
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spells.functions.months import MonthRange

LINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

_ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.string()),
])
_BATCH_ROWS = 8192
_CHUNK_BYTES = 1 << 20


def open_path(path: str):
    """Open a file by URI on an executor: local paths directly, other
    schemes through ``pyarrow.fs``."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(unquote(parsed.path), "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def iter_member_lines(stream, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[str]:
    """Lines of a binary stream: cut at line feeds only, one carriage return
    before the feed dropped, invalid UTF-8 replaced by U+FFFD. A final line
    feed adds no empty line."""
    pending = b""
    while True:
        chunk = stream.read(chunk_bytes)
        if not chunk:
            break
        pending += chunk
        *complete, pending = pending.split(b"\n")
        for raw in complete:
            yield _decode(raw)
    if pending:
        yield _decode(pending)


def _decode(raw: bytes) -> str:
    if raw.endswith(b"\r"):
        raw = raw[:-1]
    return raw.decode("utf-8", errors="replace")


def is_member_between(member: str, first: str, last: str) -> bool:
    """Whether a member is a monthly file from ``first`` to ``last`` (YYYYMM)."""
    _, mark, code = member.rpartition("kis_tot_")
    return bool(mark and re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", code.strip())) and first <= code.strip() <= last


def iter_archive_batches(
    path: str, batch_rows: int = _BATCH_ROWS, between: tuple[str, str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``archive, member, line_no, line`` for one archive.
    Members outside the months ``between`` are passed over undecoded."""
    archive = posixpath.basename(unquote(urlparse(path).path))
    cols: dict[str, list] = {"archive": [], "member": [], "line_no": [], "line": []}

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for v in cols.values():
            v.clear()
        return batch

    with open_path(path) as raw, tarfile.open(fileobj=raw, mode="r|gz") as tar:
        for info in tar:
            if not info.isfile() or (between and not is_member_between(info.name, *between)):
                continue
            member = tar.extractfile(info)
            for n, line in enumerate(iter_member_lines(member), start=1):
                cols["archive"].append(archive)
                cols["member"].append(info.name)
                cols["line_no"].append(n)
                cols["line"].append(line)
                if len(cols["line"]) >= batch_rows:
                    yield flush()
    if cols["line"]:
        yield flush()


def list_archives(spark: SparkSession, path: str, glob: str = "*.tgz") -> DataFrame:
    """Paths and sizes of archives under ``path`` (content is never read here)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length")
    )


def share_out(sizes: dict[str, int], tasks: int) -> dict[str, int]:
    """A task for each path, so that tasks have about the same number of bytes:
    the largest file comes first, and each goes to the task that has least."""
    load = [(0, task) for task in range(tasks)]
    chosen = {}
    for path in sorted(sizes, key=lambda path: (-sizes[path], path)):
        used, chosen[path] = heappop(load)
        heappush(load, (used + sizes[path], chosen[path]))
    return chosen


def archive_lines(
    spark: SparkSession, path: str, glob: str = "*.tgz", tasks: int | None = None, months: MonthRange | None = None
) -> DataFrame:
    """One row per line of the archives under ``path``: ``archive, member,
    line_no, line``. With ``months``, only monthly files in the range are
    decoded; without it, every member is. Archives are shared out by size over
    ``tasks`` tasks (default: the default parallelism), from the list of files
    that the driver makes for any scan."""
    between = None
    if months is not None:
        between = tuple("%04d%02d" % end for end in (months.first or (0, 1), months.last or (9999, 12)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("path").to_pylist():
                yield from iter_archive_batches(archive, between=between)

    n = tasks or spark.sparkContext.defaultParallelism
    chosen = share_out(dict(map(tuple, list_archives(spark, path, glob).collect())), n)
    files = spark.createDataFrame(list(chosen.items()), "path string, task int")
    return files.repartitionById(n, "task").select("path").mapInArrow(read, LINE_SCHEMA)
