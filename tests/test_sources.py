"""Raw CSV files as lines, and the synthetic catalogue generator."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cadence.sources import csv_lines
from cadence.sources.synthetic import GENRES, synthetic_tracks


def test_csv_files_round_trip_through_lines(spark, scratch_dir):
    # A made-up delivery file with CRLF endings and a quoted title.
    path = os.path.join(scratch_dir, "delivery.csv")
    with open(path, "w", newline="") as fh:
        fh.write('track_id,track_name,popularity\r\nt1,"Song, ""A""",61\r\nt2,B,7\r\n')
    lines = csv_lines.read_csv_files(spark, path)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, "track_id,track_name,popularity\r"), (2, 't1,"Song, ""A""",61\r'), (3, "t2,B,7\r")]
    parsed = {r.track_id: r for r in csv_lines.parsed_rows(lines).collect()}
    assert parsed["t1"].track_name == 'Song, "A"' and parsed["t2"].popularity == "7"


def test_synthetic_tracks_are_reproducible_and_plausible(spark):
    a = synthetic_tracks(spark, rows=20_000, seed=42)
    b = synthetic_tracks(spark, rows=20_000, seed=42, partitions=7)
    assert a.exceptAll(b).count() == 0
    m = a.agg(
        F.avg(F.col("popularity").cast("int")).alias("pop"),
        F.avg("danceability").alias("dance"),
        F.avg("tempo").alias("tempo"),
        F.avg("speechiness").alias("speech"),
        F.countDistinct("track_genre").alias("genres"),
        F.avg((F.col("popularity").cast("int") > 60).cast("double")).alias("liked"),
    ).first()
    assert m.pop == pytest.approx(40.5, abs=1.0)
    assert m.dance == pytest.approx(0.625, abs=0.02)
    assert m.tempo == pytest.approx(120.0, abs=1.5)
    assert m.speech == pytest.approx(0.1, abs=0.01)
    assert m.genres == len(GENRES)
    assert 0.15 < m.liked < 0.20
