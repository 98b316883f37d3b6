"""Physical plans: no Python in the hot path, pruned scans, pushed filters, bounded windows."""

from __future__ import annotations

from cadence.operators import metrics, stats
from cadence.plans import catalogue_jobs, evaluation_jobs
from cadence.sources import tables
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    liked = catalogue_jobs.top_liked_by_engagement(spark, sf_dir("sf0.001"))
    assert "TakeOrderedAndProject" in _plan(liked)
    tf = tables.track_features(spark, sf_dir("sf0.001")).select("liked", "feat_energy")
    means = stats.class_means(tf, ["feat_energy"])
    plan = _plan(means)
    assert "ReadSchema: struct<liked:int,feat_energy:double>" in plan


def test_score_filter_is_pushed_to_the_scan(spark):
    test = metrics.held_out(tables.track_scores(spark, sf_dir("sf0.001")))
    plan = _plan(test)
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)]" in plan


def test_metric_windows_are_partitioned(spark):
    auc = evaluation_jobs.roc_auc(spark, sf_dir("sf0.001"))
    plan = _plan(auc)
    assert "Window" in plan
    assert "SinglePartition" not in plan.split("Window", 1)[1].split("\n")[0]
