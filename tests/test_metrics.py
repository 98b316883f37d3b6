"""Metrics on a small scored table with known answers, and AUC against brute force."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from cadence.operators import metrics
from cadence.sources import tables
from tests.conftest import sf_dir

FIXTURE = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.6), (1, 0.5), (0, 0.4), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(
        [(f"t{i}", "m", "test", None, y, p) for i, (y, p) in enumerate(FIXTURE)], tables.TRACK_SCORES_SCHEMA
    )


def test_confusion_and_f1(scored):
    r = metrics.binary_f1(metrics.confusion_counts(scored)).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 2, 1, 3)
    assert r.f1 == pytest.approx(0.571429, abs=1e-6)
    cells = {(c.actual, c.predicted): c.rows for c in metrics.confusion_matrix(metrics.confusion_counts(scored)).collect()}
    assert cells == {(0, 0): 3, (0, 1): 2, (1, 0): 1, (1, 1): 2}


def test_classification_report(scored):
    rep = {r.label: r for r in metrics.classification_report(metrics.confusion_counts(scored)).collect()}
    assert rep["1"].precision == pytest.approx(0.5) and rep["1"].recall == pytest.approx(2 / 3)
    assert rep["0"].precision == pytest.approx(0.75) and rep["0"].f1 == pytest.approx(0.666667, abs=1e-6)
    assert rep["accuracy"].f1 == pytest.approx(0.625) and rep["accuracy"].precision is None
    assert rep["macro avg"].f1 == pytest.approx(0.619048, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(0.630952, abs=1e-6)
    assert rep["weighted avg"].support == 8


def test_auc_and_roc_points(scored):
    auc = metrics.roc_auc(scored).first()
    assert auc.auc == pytest.approx(0.833333, abs=1e-6)
    assert (auc.positives, auc.negatives) == (3, 5)
    pts = sorted((r.point, r.fpr, r.tpr) for r in metrics.roc_curve(scored).collect())
    want = [(0, 0), (0, 1 / 3), (0.2, 2 / 3), (0.4, 2 / 3), (0.4, 1), (0.6, 1), (0.8, 1), (1, 1)]
    assert [p[0] for p in pts] == list(range(8))
    for (_, f, t), (wf, wt) in zip(pts, want):
        assert f == pytest.approx(wf) and t == pytest.approx(wt)


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([("a", "m", "test", None, 1, 0.3), ("b", "m", "test", None, 1, 0.7)], tables.TRACK_SCORES_SCHEMA)
    assert metrics.roc_auc(df).first().auc is None
    pts = metrics.roc_curve(df).collect()
    assert all(r.fpr is None for r in pts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_auc_matches_brute_force_and_approximation(spark, folder):
    test = metrics.held_out(tables.track_scores(spark, sf_dir(folder)))
    rows = test.collect()
    exact = {r.model: r.auc for r in metrics.roc_auc(test).collect()}
    approx = {r.model: r.auc for r in metrics.approx_roc_auc(test).collect()}
    for model in exact:
        pos = [r.like_probability for r in rows if r.model == model and r.liked == 1]
        neg = [r.like_probability for r in rows if r.model == model and r.liked == 0]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert exact[model] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert abs(approx[model] - exact[model]) <= 0.002


def test_auc_of_scores_crowded_into_a_narrow_range(spark):
    # Half the rows share one score; the others lie within a millionth of it.
    rng = random.Random(5)
    rows = [(i % 2, 0.5 if rng.random() < 0.5 else 0.5 + rng.random() * 1e-6 + (i % 2) * 2e-7) for i in range(20_000)]
    df = spark.createDataFrame(rows, "liked int, like_probability double").withColumn("model", F.lit("m"))
    negatives = sorted(p for y, p in rows if y == 0)
    wins = sum(bisect_left(negatives, p) + bisect_right(negatives, p) for y, p in rows if y == 1)
    want = wins / 2 / 10_000**2
    assert metrics.roc_auc(df).first().auc == pytest.approx(want, abs=1e-12)
    assert metrics.approx_roc_auc(df).first().auc == pytest.approx(want, abs=0.002)
    sizes = [r["count"] for r in metrics.with_score_bins(df, ["model"]).groupBy("_bin").count().collect()]
    assert sorted(sizes)[-2] <= 20_000 * 0.002


def test_best_threshold_takes_the_highest_f1(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.2)]
    df = spark.createDataFrame(rows, "liked int, like_probability double").withColumn("model", F.lit("m"))
    best = metrics.best_thresholds(df)
    assert tuple(best.first()) == ("m", 0.7, pytest.approx(0.8))


def test_fold_f1_and_best_model(spark):
    rows = [(f"a{i}", "random_forest", "cv", i % 2, 1, 0.9) for i in range(4)] + [
        (f"a{i}", "boosted_trees", "cv", i % 2, 1, 0.4 if i == 0 else 0.9) for i in range(4)
    ]
    df = metrics.held_out(spark.createDataFrame(rows, tables.TRACK_SCORES_SCHEMA), "cv")
    out = {(r.model, r.fold): r for r in metrics.fold_f1(metrics.confusion_counts(df, groups=("model", "fold"))).collect()}
    assert out[("random_forest", 0)].f1 == 1.0 and out[("random_forest", 0)].std_f1 == 0.0
    assert out[("boosted_trees", 0)].f1 == pytest.approx(2 / 3)
    assert out[("boosted_trees", 1)].mean_f1 == pytest.approx((2 / 3 + 1) / 2)
    f1 = spark.createDataFrame([("random_forest", 0.5), ("boosted_trees", 0.5)], "model string, f1 double")
    assert metrics.best_model(f1).first().best_model == "boosted_trees"
    f1 = spark.createDataFrame([("random_forest", 0.6)], "model string, f1 double")
    best = metrics.best_model(f1).first()
    assert best.best_model == "random_forest" and best.boosted_trees_f1 == 0.0


def test_held_out_counts_repeats_once(spark, scored):
    doubled = scored.unionByName(scored)
    assert metrics.held_out(doubled).count() == len(FIXTURE)
    assert metrics.held_out(doubled.withColumn("split", F.lit("cv")), "test").count() == 0


def test_confusion_cells_sum_to_rows(spark):
    test = metrics.held_out(tables.track_scores(spark, sf_dir("sf0.01")))
    cells = metrics.confusion_matrix(metrics.confusion_counts(test)).groupBy("model").agg(F.sum("rows").alias("n"))
    sizes = test.groupBy("model").count()
    assert {r.model: r.n for r in cells.collect()} == {r.model: r["count"] for r in sizes.collect()}


def test_pairs_of_billions_of_rows_do_not_overflow(spark):
    counts = spark.createDataFrame([(4_000_000_000, 8_000_000_000)], "pos long, neg long")
    assert counts.select(F.sum(metrics._pairs("pos", F.col("neg")))).first()[0] == 32 * 10**18
