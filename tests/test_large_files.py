"""Files read in byte ranges: the cuts never change a result."""

import csv
import io
import random

import pytest
from lakeward.sources import large_csv

# Made-up bodies: characters of every length, and each way to break them.
BODIES = [
    b"", b"customerid\n1\n", "CustomerID,näme\n1,漢\U0001f642\n".encode(), b"\xef\xbb\xbfcustomerid\n", b"a,b\n1,\xc3", b"a\n\xff\n", b"customerid\n\xed\xa0\x80",
    b"x\n\xc0\x80", b'"custo\nmer",customerid\n', b"a\rb\n", b"\xe6\xbc", "漢".encode() * 40 + b"\x80" + b"tail" * 9, b"\x80\x80\x80\x80\x80", b"a" * 30 + b"\xf0\x9f\x99",
]


def valid_prefix(body):
    try:
        body.decode("utf-8")
        return len(body)
    except UnicodeDecodeError as error:
        return error.start


@pytest.fixture(scope="module")
def large_file(tmp_path_factory):
    """A made-up CSV with line breaks, quotes and separators inside fields, blank lines and mixed record ends."""
    rng = random.Random(1)
    out, rows, at = io.BytesIO(), [], 0
    out.write("﻿id,Text ,more\r\n".encode())
    for k in range(60):
        text = "".join(rng.choices(["a", '"', "\n", "\r\n", ",", "漢", " "], k=rng.randrange(12)))
        line = io.StringIO()
        csv.writer(line, lineterminator=rng.choice(["\n", "\r\n", "\n\n", "\n\r\n"])).writerow([k, text, rng.choice(["", "x"])])
        at = out.tell()
        rows.append((k + 1, at, out.getvalue().count(b"\n") + 1, 3, str(k), text or None, None))
        fields = next(csv.reader(io.StringIO(line.getvalue(), newline="")))
        rows[-1] = (*rows[-1][:6], fields[2] or None)
        out.write(line.getvalue().encode())
    out.write(b'60,"end\nwithout break",')
    rows.append((61, len(out.getvalue()) - 23, out.getvalue().count(b"\n"), 3, "60", "end\nwithout break", None))
    path = tmp_path_factory.mktemp("large") / "one file.csv"
    path.write_bytes(out.getvalue())
    return str(path), rows


def test_records_are_cut_the_same_at_every_border(large_file):
    path, rows = large_file
    data = open(path, "rb").read()
    for size in (1, 2, 3, 7, 50, len(data)):
        got, quotes, lines, records = [], 0, 0, 0
        for start in range(0, len(data), size):
            end = min(start + size, len(data))
            for k, (offset, before, _) in enumerate(large_csv.range_records(path, start, end, bool(quotes % 2))):
                got.append((records + k, offset, lines + before + 1))
            q, n, outside, inside = large_csv.count_range(path, start, end)
            records += (inside if quotes % 2 else outside) + (start == 0)
            quotes, lines = quotes + q, lines + n
        assert got[1:] == [r[:3] for r in rows], size


@pytest.mark.parametrize("size", [100, 1 << 20])
def test_large_csv_equals_the_written_rows(spark, large_file, size):
    path, rows = large_file
    got = large_csv.read_large_csv(spark, path, range_bytes=size)
    assert got.columns == ["record_no", "byte_offset", "line_no", "field_count", "id", "text", "more"]
    assert sorted(tuple(r) for r in got.collect()) == rows


def test_a_file_without_header_is_refused(spark, tmp_path):
    (tmp_path / "none.csv").write_bytes(b"")
    with pytest.raises(ValueError):
        large_csv.read_large_csv(spark, str(tmp_path / "none.csv"))
