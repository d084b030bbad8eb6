"""Scanning tab-separated drops, plain and gzip."""

import gzip
import os

import pytest

from reelrank.sources.tsv import read_tsv, write_tsv

from tests.conftest import as_bag, make_df


def _write(path, lines, compress=False):
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    if compress:
        data = gzip.compress(data)
    with open(path, "wb") as handle:
        handle.write(data)


# Lines of a made-up drop with the header k, a, b; each probes one reader rule.
EDGE_LINES = [
    "k\ta\tb",
    "1\t\\N\tz",
    '2\t"Quoted"\tz',
    '3\t"Open only\tz',
    "4\t\tz",
    '5\t"Half" way\tz',
    "6\tshort",
    "7\tx\ty\textra",
    "8\t  spaced  \tz",
]


def test_reader_defaults_keep_quotes_and_marker(spark, scratch):
    path = os.path.join(scratch, "edge.tsv.gz")
    _write(path, EDGE_LINES, compress=True)
    rows = read_tsv(spark, path, ["k", "a", "b"]).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "\\N", "z"),
        ("2", '"Quoted"', "z"),
        ("3", '"Open only', "z"),
        ("4", None, "z"),
        ("5", '"Half" way', "z"),
        ("6", "short", None),
        ("7", "x", "y"),
        ("8", "  spaced  ", "z"),
    ]


def test_null_value_option(spark, scratch):
    path = os.path.join(scratch, "edge.tsv")
    _write(path, EDGE_LINES)
    rows = read_tsv(spark, path, ["k", "a"], null_value="\\N").collect()
    assert rows[0].a is None


def test_binds_by_header_name_across_files(spark, scratch):
    folder = os.path.join(scratch, "drop")
    os.makedirs(folder)
    _write(os.path.join(folder, "part-1.tsv.gz"), ["b\ta", "1\tx", "2\ty"], compress=True)
    _write(os.path.join(folder, "part-2.tsv.gz"), ["b\ta", "3\tz"], compress=True)
    rows = read_tsv(spark, folder, ["a", "b"]).collect()
    assert sorted(tuple(r) for r in rows) == [("x", "1"), ("y", "2"), ("z", "3")]


def test_missing_column_fails_early(spark, scratch):
    path = os.path.join(scratch, "t.tsv")
    _write(path, ["a\tb", "1\t2"])
    with pytest.raises(ValueError, match="lacks required column"):
        read_tsv(spark, path, ["a", "c"])


def test_write_then_read_round_trip(spark, scratch):
    # Made-up titles with quotes, brackets, padding and decomposed accents.
    rows = [
        ("t1", '"Quoted" start', '["A","B"]'),
        ("t2", " padded ", "\\N"),
        ("t3", "Café", None),
        ("t4", "", "x"),
    ]
    df = make_df(spark, rows, ["id", "title", "roles"])
    write_tsv(df.repartition(2), os.path.join(scratch, "out"))
    back = read_tsv(spark, os.path.join(scratch, "out"), ["id", "title", "roles"]).collect()
    want = [("t1", '"Quoted" start', '["A","B"]'), ("t2", " padded ", "\\N"), ("t3", "Café", None), ("t4", None, "x")]
    assert as_bag(back) == as_bag(want)


def test_files_with_another_column_order_fail(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    _write(os.path.join(folder, "part-1.tsv"), ["a\tb", "1\tx"])
    _write(os.path.join(folder, "part-2.tsv"), ["b\ta", "y\t2"])
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_tsv(spark, folder, ["a", "b"]).collect()


def test_windows_line_endings(spark, scratch):
    path = os.path.join(scratch, "crlf.tsv.gz")
    with open(path, "wb") as handle:
        handle.write(gzip.compress("a\tb\r\n1\tx\r\n2\t\r\n".encode("utf-8")))
    rows = read_tsv(spark, path, ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("1", "x"), ("2", None)]
