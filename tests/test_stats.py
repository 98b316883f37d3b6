"""Welch's t-test, the Student's t p-value expression, correlations and class weights."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cadence.operators import audit, stats
from cadence.sources import tables
from tests.conftest import sf_dir


def _reference_p(t: float, dof: float) -> float:
    """Two-sided tail of Student's t by fine trapezoid integration of the density."""
    a = abs(t)
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    # Integrate the density on [0, a] in the variable u = atan(x / sqrt(dof)).
    top = math.atan(a / math.sqrt(dof))
    n = 200_000
    h = top / n
    total = 0.0
    for i in range(n + 1):
        u = i * h
        w = 0.5 if i in (0, n) else 1.0
        total += w * math.cos(u) ** (dof - 1)
    inner = total * h * math.exp(log_c) * math.sqrt(dof)
    return max(0.0, 1.0 - 2.0 * inner)


def test_fixture_example(spark):
    rows = [(1, float(v)) for v in (1, 2, 3, 4, 5)] + [(0, float(v)) for v in (2, 4, 6, 8)]
    df = spark.createDataFrame(rows, "liked int, feat_x double")
    r = stats.welch_ttest(df).first()
    assert r.feature == "x"
    assert r.t_statistic == pytest.approx(-1.3587)
    assert r.p_value == pytest.approx(0.235194)
    assert r.significant is False
    assert r.liked_mean == 3.0 and r.not_liked_mean == 5.0


def test_undefined_cases(spark):
    # One liked row only, and a constant feature in both classes.
    rows = [(1, 1.0, 5.0), (0, 2.0, 5.0), (0, 3.0, 5.0), (1, 4.0, 5.0), (1, 2.0, 5.0)]
    df = spark.createDataFrame(rows, "liked int, feat_a double, feat_const double")
    out = {r.feature: r for r in stats.welch_ttest(df).collect()}
    assert out["const"].t_statistic is None and out["const"].p_value is None and out["const"].significant is False
    single = spark.createDataFrame([(1, 1.0), (0, 2.0), (0, 3.0)], "liked int, feat_a double")
    r = stats.welch_ttest(single).first()
    assert r.t_statistic is None and r.significant is False


def test_welch_on_feature_table_matches_numpy(spark):
    feats = tables.track_features(spark, sf_dir("sf0.01"))
    got = {r.feature: r for r in stats.welch_ttest(feats).collect()}
    pdf = feats.toPandas()
    for col in [c for c in pdf.columns if c.startswith("feat_")]:
        a = pdf.loc[pdf.liked == 1, col].to_numpy()
        b = pdf.loc[pdf.liked == 0, col].to_numpy()
        v1, v0 = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        t = (a.mean() - b.mean()) / math.sqrt(v1 + v0)
        dof = (v1 + v0) ** 2 / (v1**2 / (len(a) - 1) + v0**2 / (len(b) - 1))
        r = got[col[len("feat_"):]]
        assert r.t_statistic == pytest.approx(round(t, 4), abs=1e-4)
        assert r.p_value == pytest.approx(_reference_p(t, dof), abs=2e-6)


def test_significant_and_top_features_are_consistent(spark):
    feats = tables.track_features(spark, sf_dir("sf0.01"))
    tests = stats.welch_ttest(feats).persist()
    sig = stats.significant_features(tests).collect()
    top = stats.top_significant_features(tests).collect()
    assert [r.rank for r in sig] == list(range(1, len(sig) + 1))
    assert all(r.significant_count == len(sig) for r in sig)
    assert [r.feature for r in top] == [r.feature for r in sig][:5]
    assert [r.p_value for r in sig] == sorted(r.p_value for r in sig)


def test_welch_by_group_matches_ungrouped_for_one_group(spark):
    feats = tables.track_features(spark, sf_dir("sf0.001")).withColumn("track_genre", F.lit("all"))
    grouped = {r.feature: r for r in stats.welch_ttest_by_group(feats).collect()}
    plain = {r.feature: r for r in stats.welch_ttest(feats).collect()}
    for f, r in plain.items():
        assert grouped[f].t_statistic == r.t_statistic
        assert grouped[f].p_value == r.p_value


def test_correlation_laws(spark):
    feats = tables.track_features(spark, sf_dir("sf0.001"))
    rows = stats.correlation_matrix(feats).collect()
    assert len(rows) == 121
    by_pair = {(r.feature_a, r.feature_b): r for r in rows}
    pdf = feats.toPandas()
    cols = [c for c in pdf.columns if c.startswith("feat_")]
    corr = np.corrcoef(pdf[cols].to_numpy().T)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = by_pair[(a[5:], b[5:])]
            assert r.correlation == pytest.approx(corr[i, j], abs=1e-9)
            assert r.covariance == pytest.approx(by_pair[(b[5:], a[5:])].covariance)
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "feat_c double, feat_d double")
    c = {(r.feature_a, r.feature_b): r.correlation for r in stats.correlation_matrix(constant).collect()}
    assert c[("c", "c")] is None and c[("c", "d")] is None and c[("d", "d")] == 1.0


def test_class_weights(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "liked int")
    out = {r.liked: r for r in stats.class_weights(df).collect()}
    assert out[1].forest_weight == pytest.approx(2.0) and out[0].forest_weight == pytest.approx(4 / 6)
    assert out[1].boosted_weight == pytest.approx(3.0) and out[0].boosted_weight == 1.0


def test_class_balance_and_validation(spark):
    df = spark.createDataFrame([(None, 1, 70, 0.1), ("a", 0, 61, float("nan")), ("b", 0, 10, 0.0), ("b", 0, 10, 0.0)],
                               "track_id string, liked int, popularity int, feat_x double")
    report = audit.validate_feature_table(df).first()
    assert report.rows == 4 and report.feature_columns == 1
    assert report.label_mismatch == 1 and report.missing_features == 1
    assert report.null_track_ids == 1 and report.repeated_track_ids == 1
    with pytest.raises(audit.FeatureTableInvalid):
        audit.check_feature_table(audit.validate_feature_table(df))


def test_class_weights_with_one_class(spark):
    only_liked = spark.createDataFrame([(1,), (1,)], "liked int")
    r = stats.class_weights(only_liked).first()
    assert r.forest_weight == pytest.approx(0.5) and r.boosted_weight == 0.0
