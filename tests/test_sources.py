"""Archive and lenient text scans over small files the tests write."""

import io
import os
import tarfile

from spells.functions.months import MonthRange
from spells.sources import archive, text
from spells.sources.storage import fresh_dir


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_archive_lines(spark):
    root = _local(fresh_dir(spark, "archives"))
    os.makedirs(root)
    # Invented members: CRLF endings, a bad byte, no final line feed, a notes file.
    members = {
        "kis_tot_200307": b"# DTG  LOCATION\r\nline one\r\n\xffbad\n",
        "notes.txt": b"free text\fwith a form feed",
        "kis_tot_200308": b"",
    }
    with tarfile.open(os.path.join(root, "net_2003.tgz"), "w:gz") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    got = sorted(tuple(r) for r in archive.archive_lines(spark, root).collect())
    assert got == [
        ("net_2003.tgz", "kis_tot_200307", 1, "# DTG  LOCATION"),
        ("net_2003.tgz", "kis_tot_200307", 2, "line one"),
        ("net_2003.tgz", "kis_tot_200307", 3, "�bad"),
        ("net_2003.tgz", "notes.txt", 1, "free text\fwith a form feed"),
    ]
    chosen = archive.archive_lines(spark, root, months=MonthRange.of("200307", "200307")).collect()
    assert sorted(tuple(r) for r in chosen) == got[:3]
    assert archive.archive_lines(spark, root, months=MonthRange.of("200308")).count() == 0


def test_member_lines_number_across_splits(spark):
    root = _local(fresh_dir(spark, "text"))
    os.makedirs(os.path.join(root, "net_2003.tgz"))
    lines = [f"line {i:06d} é" for i in range(20000)]
    lines[5] = "bad \xff byte"
    payload = "\n".join(lines).encode("utf-8").replace("\xff".encode("utf-8"), b"\xff")
    with open(os.path.join(root, "net_2003.tgz", "kis_tot_200307"), "wb") as f:
        f.write(payload)
    # Small splits force one file to be read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = text.member_lines(spark, root).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000
    assert [r["line_no"] for r in got] == list(range(1, 20001))
    assert got[5]["line"] == "bad � byte"
    assert got[19999]["line"] == lines[19999]
    assert {r["archive"] for r in got} == {"net_2003.tgz"}


def test_archives_are_shared_out_by_size():
    sizes = {"large": 900, **{f"small {i:02d}": 30 for i in range(60)}}
    tasks = archive.share_out(sizes, 4)
    load = [sum(sizes[path] for path, task in tasks.items() if task == t) for t in range(4)]
    assert set(tasks) == set(sizes) and max(load) == 900 and max(load[t] for t in range(4) if t != tasks["large"]) <= 630
