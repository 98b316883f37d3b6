"""Shuffled features and the saved model, with few small trees."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cadence import config
from cadence.plans import scoring


def test_tracks_with_one_rated_listing_are_rated(spark):
    """Made-up listings: popularity and whether the row can be used."""
    cases = {"a": [("n/a", True), ("50", False)], "b": [(None, True), ("101", True)], "c": [("7", True), ("x", True)], "d": [("-1", False)]}
    audio = [*config.AUDIO_FEATURES]
    rows = [(k, "t", p, "f", i, *[-1.0 if f == "loudness" else 0.5 if ok else None for f in audio]) for k, v in cases.items() for i, (p, ok) in enumerate(v)]
    table = spark.createDataFrame(rows, "track_id string, track_name string, popularity string, source_file string, line_no int, " + ", ".join(f"{f} double" for f in audio))
    rated, unrated = scoring.split_by_rating(table.withColumn("delivered_at", F.current_timestamp()))
    assert [r.track_id for r in rated.collect()] == ["c"] and [r.track_id for r in unrated.collect()] == ["b"]
