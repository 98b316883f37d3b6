"""Loading real CSV files: line numbers over file splits, against splitting the files in plain Python."""

from __future__ import annotations

import json
import random

import pytest

from cadence import config
from cadence.sources import csv_lines

HEADER = ["track_id", "track_name", "popularity", *config.AUDIO_FEATURES]


def track(track_id, name="Song", popularity="50", tempo="120"):
    return ",".join([track_id, name, popularity, *["0.5"] * 2, "-5", *["0.5"] * 5, tempo])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up deliveries: a long file, one with other line ends, an empty one and one that ends in mid-line."""
    folder = tmp_path_factory.mktemp("deliveries")
    rng = random.Random(1)
    body = [track(f"t{i}", '"A, ""b"""' if i % 7 else "", "50" if i == 1 else rng.choice(("50", "61", "n/a"))) for i in range(2000)]
    for i in range(0, 2000, 50):
        body[i] = rng.choice(("", 'x,"open', "a,b", "é" * 900 + ",1"))
    text = {
        "long.csv": "\n".join([",".join(HEADER), *body, ""]),
        "returns.csv": "\r\n".join([",".join(HEADER), track("r1"), "", track("r2") + "\r", track("t1")]),
        "empty.csv": "",
        "header.csv": ",".join(HEADER),
        "digits.csv": "\n".join([",".join(HEADER), track("d1", popularity="99999999999"), track("d1"), track("d2", popularity="-0")]),
    }
    for name, content in text.items():
        (folder / name).write_text(content, newline="")
    return folder


def expected_lines(folder):
    found = set()
    for path in folder.iterdir():
        pieces = path.read_bytes().decode().split("\n")
        found |= {(path.name, i, line) for i, line in enumerate(pieces[:-1] if pieces[-1] == "" else pieces, 1)}
    return found


@pytest.mark.parametrize("split_bytes", [700, 10_000, 128 << 20])
def test_line_numbers_do_not_depend_on_splits(spark, folder, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        lines = csv_lines.read_csv_files(spark, str(folder))
        found = {(r.source_file.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == expected_lines(folder)


def test_partition_folders_name_the_files(spark, tmp_path):
    folder = tmp_path / "source_file=landing%2Fa.csv"
    folder.mkdir()
    (folder / "part-0").write_text("a,b\n1,2\n")
    lines = csv_lines.read_csv_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, lines)) == [("landing/a.csv", 1, "a,b"), ("landing/a.csv", 2, "1,2")]


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("a", 1, "tempo,track_name\r"), ("a", 2, "1,T\r\r")], "source_file string, line_no int, line string")
    assert csv_lines.parsed_rows(lines).first()["track_name"] == "T\r"
