"""Streaming upserts and per-file funnels: late files, invalid rows, resume and replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cadence.streaming import catalogue
from cadence.streaming import merge
from cadence.streaming.merge import merge_into, read_table
from cadence.sources.tables import CLEAN_TRACK_ROWS_SCHEMA, TRACK_ROWS_SCHEMA


def _row(tid, pop, file, line, day, tempo=120.0):
    return (
        tid, "Band", "Album", f"Title {tid}", pop, 1000, False,
        0.5, 0.5, -8.0, 0.1, 0.1, 0.1, 0.1, 0.5, tempo,
        "pop", file, line, dt.datetime(2026, 1, 5) + dt.timedelta(days=day),
    )


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, TRACK_ROWS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_upsert_keeps_latest_valid_listing_and_resumes(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    _write(spark, source, "f1", [_row("A", "50", "f1", 2, 2), _row("B", "40", "f1", 3, 2)])
    # Delivered earlier but arriving later: it must not replace A.
    _write(spark, source, "f2", [_row("A", "70", "f2", 2, 1), _row("D", "10", "f2", 3, 1)])
    catalogue.upsert_latest_listings(spark, source, table, checkpoint, buckets=4, files_per_trigger=1)
    first = {r.track_id: r.popularity for r in read_table(CLEAN_TRACK_ROWS_SCHEMA, table, spark).collect()}
    assert first == {"A": 50, "B": 40, "D": 10}

    # A later file: an invalid B (ignored), a newer valid D and a new C; the stream resumes.
    _write(spark, source, "f3", [_row("B", "n/a", "f3", 2, 3), _row("C", "61", "f3", 3, 3), _row("D", "11", "f3", 4, 3)])
    catalogue.upsert_latest_listings(spark, source, table, checkpoint, buckets=4)
    final = {r.track_id: (r.popularity, r.source_file) for r in read_table(CLEAN_TRACK_ROWS_SCHEMA, table, spark).collect()}
    assert final == {"A": (50, "f1"), "B": (40, "f1"), "C": (61, "f3"), "D": (11, "f3")}


def test_merge_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    batch = spark.createDataFrame([_row("A", "50", "f1", 2, 2), _row("B", "40", "f1", 3, 2)], TRACK_ROWS_SCHEMA)
    batch = batch.withColumn("popularity", F.col("popularity").cast("int"))
    merge_into(batch, table, "track_id", 4, order=("delivered_at", "source_file", "line_no"))
    once = sorted(tuple(r) for r in read_table(batch.schema, table, spark).collect())
    merge_into(batch, table, "track_id", 4, order=("delivered_at", "source_file", "line_no"))
    twice = sorted(tuple(r) for r in read_table(batch.schema, table, spark).collect())
    assert once == twice and len(once) == 2


def test_file_funnel_counts_each_row_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    _write(spark, source, "f1", [_row("A", "50", "f1", 2, 2), _row("A", "50", "f1", 2, 2), _row("B", "x", "f1", 3, 2)])
    catalogue.file_funnel_stream(spark, source, table, checkpoint, buckets=4)
    _write(spark, source, "f2", [_row("C", "20", "f2", 2, 3, tempo=0.0)])
    catalogue.file_funnel_stream(spark, source, table, checkpoint, buckets=4)
    catalogue.file_funnel_stream(spark, source, table, checkpoint, buckets=4)
    out = {r.source_file: (r.received, r.invalid) for r in read_table(catalogue.FUNNEL_SCHEMA, table, spark).collect()}
    assert out == {"f1": (3, 1), "f2": (1, 1)}


def test_merge_stopped_before_publishing_changes_nothing(spark, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "table")
    batches = [spark.range(a, b).selectExpr("cast(id AS string) AS k", f"{a} AS v") for a, b in ((0, 50), (25, 75))]
    read = lambda: {r.k: r.v for r in read_table(batches[0].schema, table, spark).collect()}
    merge_into(batches[0], table, "k", 4)
    before = read()
    publish = merge.publish

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "publish", stop)
    with pytest.raises(RuntimeError):
        merge_into(batches[1], table, "k", 4)
    assert read() == before and len(before) == 50
    monkeypatch.setattr(merge, "publish", publish)
    for buckets in (8, 2):  # a replay, and another number of buckets than the table has
        merge_into(batches[1], table, "k", buckets)
        assert read() == {str(i): 0 if i < 25 else 25 for i in range(75)}
        assert read_table(batches[0].schema, table, spark).count() == 75


def test_stream_of_a_single_file_ignores_subfolders(spark, scratch_dir):
    for folder in ("in", "in/old"):
        os.makedirs(os.path.join(scratch_dir, folder), exist_ok=True)
        rows = spark.createDataFrame([_row("A", "50", folder, 2, 2)], TRACK_ROWS_SCHEMA).toPandas()
        rows.to_parquet(os.path.join(scratch_dir, folder, "rows.parquet"), coerce_timestamps="us")
    out, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    catalogue.file_funnel_stream(spark, os.path.join(scratch_dir, "in", "rows.parquet"), out, checkpoint, buckets=2)
    assert [r.source_file for r in read_table(catalogue.FUNNEL_SCHEMA, out, spark).collect()] == ["in"]
