"""Odd spellings of numbers, repeated artists and wrong feature counts, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from cadence.functions.columns import parse_whole_number
from cadence.operators import audit
from cadence.plans import feature_jobs
from cadence.sources.csv_lines import _typed
from cadence.sources.tables import TRACK_FEATURES_SCHEMA


def test_whole_numbers(spark):
    texts = {"45": 45, " -7 ": -7, "45\n": None, "4.0": None, "": None, None: None, "9" * 20: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_whole_number("t").alias("n"))
    assert {r.t: r.n for r in rows.collect()} == texts


def test_type_suffixes_are_no_numbers(spark):
    texts = {"1.5": 1.5, "-2e3": -2000.0, "1.5f": None, "12d": None, "x": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in rows.select("t", _typed(rows.t, T.DoubleType()).alias("n")).collect()} == texts


def test_artist_named_twice_counts_once(spark):
    clean = spark.createDataFrame([("A; B;A", 70, 0.5, 1), ("A", 10, 0.5, 0)], "artists string, popularity int, engagement_score double, liked int")
    assert {r.artist: r.tracks for r in audit.artist_summary(clean).collect()} == {"A": 2, "B": 1}


@pytest.mark.parametrize("count", [10, 12])
def test_wrong_number_of_features_fails(spark, tmp_path, count):
    names = [f for f in TRACK_FEATURES_SCHEMA.fieldNames() if f.startswith("feat_")]
    columns = ["id AS track_id", "0 AS liked", "1 AS popularity", *(f"0D AS {c}" for c in [*names, "feat_more"][:count])]
    spark.range(5).selectExpr(*columns).write.parquet(str(tmp_path / "track_features.parquet"))
    with pytest.raises(audit.FeatureTableInvalid, match=f"{count} feature columns"):
        feature_jobs.validate_feature_table(spark, str(tmp_path))
