"""Delivery CSV parsing: quoting edge cases, header mapping and agreement with Python's csv module."""

from __future__ import annotations

import csv

import pytest

from cadence.sources import csv_lines, tables
from tests.conftest import sf_dir

HEADER = "track_id,track_name,popularity,tempo"
OTHER_HEADER = "track_name,track_id,tempo,popularity"

# Made-up delivery lines for the test, covering quoting and malformed cases.
LINES = [
    ("a.csv", 1, HEADER + "\r"),
    ("a.csv", 2, 't1,"Song (From ""Film"")",71,120.5\r'),
    ("a.csv", 3, 't2,"Suite ""A"", Part 2",71,99'),
    ("a.csv", 4, 't3,"Plain, comma", 37 ,NaN'),
    ("a.csv", 5, ""),
    ("a.csv", 6, "\r"),
    ("a.csv", 7, 't4,"cut short'),
    ("a.csv", 8, "t5,x,1,2,extra"),
    ("a.csv", 9, 't6,"",,abc'),
    ("a.csv", 10, ",,,"),
    ("b.csv", 1, OTHER_HEADER),
    ("b.csv", 2, 'Title,t7,88.8,"  5"'),
    ("b.csv", 3, "only one field"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, tables.TRACK_CSV_LINES_SCHEMA)


def test_parsed_rows_follow_each_header(lines):
    rows = {(r.source_file, r.line_no): r for r in csv_lines.parsed_rows(lines).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 9), ("a.csv", 10), ("b.csv", 2)}
    assert rows[("a.csv", 2)].track_name == 'Song (From "Film")' and rows[("a.csv", 2)].tempo == 120.5
    assert rows[("a.csv", 3)].track_name == 'Suite "A", Part 2'
    assert rows[("a.csv", 4)].track_name == "Plain, comma" and rows[("a.csv", 4)].popularity == " 37 "
    assert rows[("a.csv", 4)].tempo != rows[("a.csv", 4)].tempo  # NaN
    assert rows[("a.csv", 9)].track_name == "" and rows[("a.csv", 9)].popularity is None
    assert rows[("a.csv", 9)].tempo is None
    assert rows[("a.csv", 10)].track_id is None
    b = rows[("b.csv", 2)]
    assert (b.track_id, b.track_name, b.popularity, b.tempo) == ("t7", "Title", "  5", 88.8)
    assert b.artists is None and b.duration_ms is None


def test_quarantine_reasons(lines):
    q = {(r.source_file, r.line_no): (r.reason, r.fields, r.expected) for r in csv_lines.quarantined(lines).collect()}
    assert q == {
        ("a.csv", 7): ("unterminated_quote", None, 4),
        ("a.csv", 8): ("field_count", 5, 4),
        ("b.csv", 3): ("field_count", 1, 4),
    }


def test_file_report(lines):
    rep = {r.source_file: r for r in csv_lines.file_report(lines).collect()}
    a = rep["a.csv"]
    assert (a.header, a.columns, a.lines, a.blank, a.malformed, a.parsed, a.crlf) == (HEADER, 4, 10, 2, 2, 5, True)
    b = rep["b.csv"]
    assert (b.lines, b.blank, b.malformed, b.parsed, b.crlf) == (3, 0, 1, 1, False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_agrees_with_python_csv(spark, folder):
    lines = tables.track_csv_lines(spark, sf_dir(folder))
    raw = lines.collect()
    heads = {r.source_file: r.line.rstrip("\r").split(",") for r in raw if r.line_no == 1}
    want_bad, want_rows = {}, {}
    for r in raw:
        if r.line_no == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        try:
            fields = next(csv.reader([text], strict=True))
        except csv.Error:
            want_bad[(r.source_file, r.line_no)] = "unterminated_quote"
            continue
        if len(fields) != len(heads[r.source_file]):
            want_bad[(r.source_file, r.line_no)] = "field_count"
            continue
        want_rows[(r.source_file, r.line_no)] = dict(zip(heads[r.source_file], fields))
    got_bad = {(r.source_file, r.line_no): r.reason for r in csv_lines.quarantined(lines).collect()}
    assert got_bad == want_bad
    got = {(r.source_file, r.line_no): r for r in csv_lines.parsed_rows(lines).collect()}
    assert set(got) == set(want_rows)
    for k, fields in want_rows.items():
        for c in ("track_id", "track_name", "artists", "popularity", "track_genre"):
            want = fields.get(c) or None
            assert (got[k][c] or None) == want


def test_very_long_fields_parse(spark):
    # Made-up lines with titles thousands of characters long, quoted and not.
    long_plain = "x" * 50_000
    long_quoted = '"' + ('ab""c, ' * 8_000) + '"'
    rows = [("c.csv", 1, HEADER), ("c.csv", 2, f"t1,{long_quoted},5,1"), ("c.csv", 3, f"t2,{long_plain},5,1"),
            ("c.csv", 4, "t3," + '"' + "y" * 40_000)]
    lines = spark.createDataFrame(rows, tables.TRACK_CSV_LINES_SCHEMA)
    got = {r.track_id: r.track_name for r in csv_lines.parsed_rows(lines).collect()}
    assert got["t1"] == 'ab"c, ' * 8_000 and got["t2"] == long_plain
    assert {r.line_no: r.reason for r in csv_lines.quarantined(lines).collect()} == {4: "unterminated_quote"}


def test_random_rows_round_trip_through_the_parser(spark):
    import io
    import random

    # Made-up field values mixing the characters that need quoting.
    rng = random.Random(7)
    pieces = ["a", "Z", " ", ",", '"', "ü", "星", "🌙", "x y", "''", "0.5"]
    header = ["track_id", "artists", "track_name", "popularity", "track_genre"]
    rows, expected = [("r.csv", 1, ",".join(header))], {}
    for i in range(2, 302):
        values = [f"id{i}"] + ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(4)]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(values)
        rows.append(("r.csv", i, buf.getvalue()))
        expected[i] = [v or None for v in values]
    lines = spark.createDataFrame(rows, tables.TRACK_CSV_LINES_SCHEMA)
    got = {r.line_no: [r[c] for c in header] for r in csv_lines.parsed_rows(lines).collect()}
    assert csv_lines.quarantined(lines).count() == 0
    assert got == expected
