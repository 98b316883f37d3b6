"""Cleaning operators against DuckDB and against hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.operators import cleaning
from cadence.plans import catalogue_jobs as jobs
from cadence.sources.tables import TRACK_ROWS_SCHEMA
from tests.conftest import assert_same_rows, duck, sf_dir


def _raw(spark, rows):
    """Raw rows from (track_id, name, genre, popularity, energy, loudness, tempo, file, line, day)."""
    base = dt.datetime(2026, 1, 5)
    data = []
    for tid, name, genre, pop, energy, loud, tempo, file, line, day in rows:
        data.append(
            (
                tid, "Band", "Album", name, pop, 1000, False,
                0.5, energy, loud, 0.5, 0.5, 0.5, 0.5, 0.5, tempo,
                genre, file, line, base + dt.timedelta(days=day),
            )
        )
    return spark.createDataFrame(data, TRACK_ROWS_SCHEMA)


EDGE_ROWS = [
    ("t01", "A", "pop", "61", 0.8, -8.0, 89.9, "f1", 2, 0),
    ("t01", "A", "rock", "61", 0.8, -8.0, 89.9, "f2", 2, 1),
    ("t02", "B", "pop", "60", 0.5, -60.0, 90.0, "f1", 3, 0),
    ("t03", "C", "pop", "100", 1.0, 0.0, 130.0, "f1", 4, 0),
    ("t04", "D", "pop", "0", 0.0, -8.0, 129.9, "f1", 5, 0),
    ("t05", None, "pop", "50", 0.5, -8.0, 120.0, "f1", 6, 0),
    ("t06", "F", "pop", "50", None, -8.0, 120.0, "f1", 7, 0),
    ("t07", "G", "pop", "50", float("nan"), -8.0, 120.0, "f1", 8, 0),
    ("t08", "H", "pop", "abc", 0.5, -8.0, 120.0, "f1", 9, 0),
    ("t09", "I", "pop", "60.7", 0.5, -8.0, 120.0, "f1", 10, 0),
    ("t10", "J", "pop", "101", 0.5, -8.0, 120.0, "f1", 11, 0),
    ("t11", "K", "pop", "-1", 0.5, -8.0, 120.0, "f1", 12, 0),
    ("t12", "L", "pop", "50", 0.5, -8.0, 0.0, "f1", 13, 0),
    ("t13", "M", "pop", "50", 0.5, 0.1, 120.0, "f1", 14, 0),
    ("t14", "N", "pop", "50", 0.5, -60.1, 120.0, "f1", 15, 0),
    ("t15", "O", "folk", "50", 0.5, -8.0, 0.0, "f1", 16, 0),
    ("t15", "O", "pop", "50", 0.5, -8.0, 120.0, "f2", 16, 1),
    (None, "P", "pop", " 50 ", 0.5, -8.0, 120.0, "f1", 17, 0),
    (None, "Q", "pop", "50", 0.5, -8.0, 120.0, "f2", 17, 1),
    # An exact copy of a kept line, as when a file is loaded twice.
    ("t02", "B", "pop", "60", 0.5, -60.0, 90.0, "f1", 3, 0),
]


def test_clean_edge_cases(spark):
    clean = cleaning.clean_tracks(_raw(spark, EDGE_ROWS))
    got = {(r.track_id, r.track_name, r.track_genre, r.popularity) for r in clean.collect()}
    assert got == {
        ("t01", "A", "pop", 61), ("t02", "B", "pop", 60), ("t03", "C", "pop", 100), ("t04", "D", "pop", 0), (None, "P", "pop", 50)
    }


def test_quarantine_law_and_reasons(spark):
    raw = _raw(spark, EDGE_ROWS)
    rejected = cleaning.quarantine_reasons(raw)
    reasons = {(r.track_id, r.track_genre, r.reason) for r in rejected.collect()}
    assert ("t05", "pop", "missing") in reasons
    assert ("t08", "pop", "bad_popularity") in reasons
    assert ("t09", "pop", "bad_popularity") in reasons
    assert ("t01", "rock", "duplicate") in reasons
    assert ("t15", "folk", "out_of_range") in reasons
    assert ("t15", "pop", "duplicate") in reasons
    assert (None, "pop", "duplicate") in reasons
    assert rejected.count() + cleaning.clean_tracks(raw).count() == raw.count()
    assert rejected.filter((F.col("track_id") == "t02")).count() == 1


def test_row_funnel_edge_cases(spark):
    rows = {r.stage: (r.rows, r.dropped) for r in cleaning.row_funnel(_raw(spark, EDGE_ROWS)).collect()}
    assert rows["raw"] == (20, 0)
    assert rows["complete"] == (17, 3)
    assert rows["typed"] == (15, 2)
    assert rows["deduplicated"] == (11, 4)
    assert rows["clean"] == (5, 6)


def test_range_filter_nan_fails(spark):
    raw = _raw(spark, [("x", "X", "pop", "50", 0.5, -8.0, float("nan"), "f", 2, 0)])
    assert cleaning.range_filter(raw).count() == 0


def test_empty_table(spark):
    raw = spark.createDataFrame([], TRACK_ROWS_SCHEMA)
    assert cleaning.clean_tracks(raw).count() == 0
    funnel = {r.stage: r.rows for r in cleaning.row_funnel(raw).collect()}
    assert funnel == {"raw": 0, "complete": 0, "typed": 0, "deduplicated": 0, "clean": 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_tracks_matches_sql(spark, folder):
    got = jobs.clean_tracks(spark, sf_dir(folder))
    want = duck(sf_dir(folder)).execute(cleaning.CLEAN_TRACKS_SQL).fetchall()
    assert_same_rows(got.select(*TRACK_ROWS_SCHEMA.fieldNames()), want)


def test_cleaning_is_idempotent(spark):
    raw = _raw(spark, EDGE_ROWS)
    once = cleaning.clean_tracks(raw)
    again = cleaning.clean_tracks(once.withColumn("popularity", F.col("popularity").cast("string")))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up rows: one track id carries a third of the table, delivered over many days.
    rows = [("hot", "H", "pop", "50", 0.5, -8.0, 120.0, f"f{i % 7}", 2 + i, 1 + i % 300) for i in range(600)]
    rows += [(f"t{i}", "T", "pop", "70", 0.5, -8.0, 120.0, "g", 2 + i, 5) for i in range(1200)]
    raw = _raw(spark, rows).repartition(9)
    clean = cleaning.clean_tracks(raw)
    hot = clean.filter(F.col("track_id") == "hot").collect()
    assert clean.count() == 1201 and len(hot) == 1
    assert (hot[0].delivered_at.day, hot[0].source_file, hot[0].line_no) == (6, "f0", 2)
    rejected = cleaning.quarantine_reasons(raw)
    assert rejected.filter(F.col("reason") == "duplicate").count() == 599
    assert rejected.count() + clean.count() == raw.count()
