import os

import pytest

from wordcell.operators import files as FS
from wordcell.sinks.text import read_key_value_text, write_key_value_text, write_lines_if_absent
from wordcell.sources.files import list_data_files
from wordcell.sources.text import read_lines
from table_rows import rows

LISTING = [
    ("/", True, 0), ("/t", True, 0), ("/t/a.txt", False, 12), ("/t/sub", True, 0), ("/t/sub/b.txt", False, 2),
    ("/t/sub/deep", True, 0), ("/t/sub/deep/c.txt", False, 2), ("/t/zero.txt", False, 0),
    ("/t/_SUCCESS", False, 1), ("/t/.hid", False, 1), ("/t/emptydir", True, 0), ("/t/_temporary", True, 0),
    ("/t/_temporary/x.parquet", False, 5), ("/t/naïve dir", True, 0), ("/t/naïve dir/f 1.txt", False, 3),
    ("/tx", True, 0), ("/tx/other.txt", False, 4),
]


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame(LISTING, "path string, is_dir boolean, length long")


def test_inventory_lists_every_file_below_root(listing):
    got = {r[0] for r in rows(FS.file_inventory(listing, "/t"))}
    assert got == {"/t/a.txt", "/t/sub/b.txt", "/t/sub/deep/c.txt", "/t/zero.txt", "/t/_SUCCESS", "/t/.hid",
                   "/t/_temporary/x.parquet", "/t/naïve dir/f 1.txt"}
    assert len(rows(FS.file_inventory(listing, "/"))) == 9
    assert rows(FS.file_inventory(listing, "")) == []
    with pytest.raises(FileNotFoundError):
        FS.file_inventory(listing, "/missing")
    with pytest.raises(FileNotFoundError):
        FS.file_inventory(listing, "/t/a.txt")


def test_data_files(listing):
    got = {r[0] for r in rows(FS.data_files(listing, "/t"))}
    assert got == {"/t/a.txt", "/t/sub/b.txt", "/t/sub/deep/c.txt", "/t/naïve dir/f 1.txt"}


def test_directory_usage(listing):
    got = {r[0]: (r[1], r[2]) for r in rows(FS.directory_usage(listing, "/t"))}
    assert got["/t"] == (8, 26)
    assert got["/t/sub"] == (2, 4)
    assert got["/t/emptydir"] == (0, 0)
    assert "/tx" not in got
    inv = rows(FS.file_inventory(listing, "/t"))
    assert got["/t"] == (len(inv), sum(r[1] for r in inv))
    assert rows(FS.directory_usage(listing, "/"))[0] == ("/", 9, 30)


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_text_scan_and_live_listing(spark, scratch):
    _write(f"{scratch}/a.txt", "﻿a\r\nb\rc\n\nd".encode())
    _write(f"{scratch}/sub/b.txt", b"x\n")
    _write(f"{scratch}/sub/deep/c.txt", b"y\n")
    _write(f"{scratch}/zero.txt", b"")
    _write(f"{scratch}/_SUCCESS", b"1")
    _write(f"{scratch}/.hid", b"1")
    os.makedirs(f"{scratch}/emptydir")
    assert sorted(r[0] for r in rows(read_lines(spark, scratch))) == ["", "a", "b", "c", "d"]
    listed = {os.path.relpath(r[0].replace("file:", ""), scratch): r[1] for r in rows(list_data_files(spark, scratch))}
    assert listed == {"a.txt": 12, "sub/b.txt": 2, "sub/deep/c.txt": 2}


def test_key_value_sink_sorted_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 10), ("é", 1), ("Z", 3)], "word string, cnt long")
    out = f"{scratch}/counts"
    write_key_value_text(df.repartition(3), out, "word", "cnt")
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            lines += open(f"{out}/{name}", encoding="utf-8").read().splitlines()
    assert lines == ["Z\t3", "a\t10", "b\t2", "é\t1"]
    assert rows(read_key_value_text(spark, out, "word", "cnt")) == sorted([("b", 2), ("a", 10), ("é", 1), ("Z", 3)], key=repr)
    with pytest.raises(Exception):
        write_key_value_text(df, out, "word", "cnt")


def test_line_sink(spark, scratch):
    # Made-up lines with a BOM, a CR and an empty line.
    lines = spark.createDataFrame([(2, "b\r"), (1, "﻿a"), (3, "")], "line_no long, line string")
    target = f"{scratch}/out"
    (written,) = write_lines_if_absent(spark, lines, "line", "line_no", target).collect()
    assert (written["written"], written["n_lines"], written["n_bytes"]) == (True, 3, 9)
    content = b"".join(open(f"{target}/{n}", "rb").read() for n in sorted(os.listdir(target)) if n.startswith("part-"))
    assert content == "﻿a\nb\r\n\n".encode()
    before = sorted(os.listdir(target))
    (again,) = write_lines_if_absent(spark, lines, "line", "line_no", target).collect()
    assert (again["written"], again["n_lines"], again["n_bytes"]) == (False, 0, 0)
    assert sorted(os.listdir(target)) == before
    (empty_path,) = write_lines_if_absent(spark, lines, "line", "line_no", "").collect()
    assert empty_path["written"] is False
