"""Stratified splits and folds: sizes, class shares, coverage and independence from partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from cadence.operators.ordering import rank_within_groups, running_sums


def test_rank_within_groups_is_exact(spark):
    df = spark.createDataFrame([(g, float(v)) for g in ("a", "b") for v in range(200)], "g string, v double")
    ranked = rank_within_groups(df, ["g"], F.floor(F.col("v") / 17), [F.col("v")])
    assert all(r["rank"] == int(r.v) + 1 for r in ranked.collect())


def test_running_sums_match_prefix_sums(spark):
    data = [("m", float(i % 37) / 37, i % 2) for i in range(300)]
    df = spark.createDataFrame(data, "model string, s double, y int").groupBy("model", "s").agg(
        F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n")
    )
    out, totals = running_sums(df, ["model"], F.floor(F.col("s") * 4), [F.col("s")], ["pos", "n"])
    rows = sorted(out.collect(), key=lambda r: r.s)
    acc_pos = acc_n = 0
    for r in rows:
        assert r.pos_before == acc_pos and r.n_before == acc_n
        acc_pos += r.pos
        acc_n += r.n
    t = totals.first()
    assert t.pos == acc_pos and t.n == acc_n
