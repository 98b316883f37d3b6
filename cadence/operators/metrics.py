"""Evaluation of scored rows: confusion counts, F1, reports, ROC and AUC.

Metrics take any table of (model, label, probability) rows, so they can
be checked without training anything. Counts are conditional aggregates
grouped by model (map-side partial aggregation; a model holding most rows
is still reduced per task before the shuffle).

The exact ROC curve and AUC need, for every distinct score, the class
counts of all lower scores. Rows are first reduced to one row per
(model, distinct score); running sums then use score bins with per-bin
offsets (cadence.operators.ordering), so no window holds a whole model.
The approximate AUC only counts rows per bin. Bin edges are quantiles of the
scores, so bins stay evenly filled however crowded the scores are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence import config
from cadence.operators.ordering import BROADCAST_ROW_LIMIT, running_sums

SCORE = "like_probability"
LABEL = "liked"
MODEL = "model"

SCORE_BINS = 1000

# An approximate quantile's rank is off by at most this part of the rows.
QUANTILE_ACCURACY = 10_000


def held_out(scores: DataFrame, split: str = "test", key: Sequence[str] = (MODEL, "track_id")) -> DataFrame:
    """Rows of one split, exact repeats once (rows equal in the key are copies)."""
    return scores.filter(F.col("split") == F.lit(split)).dropDuplicates(list(key))


def predicted(score: str = SCORE, threshold: float = config.DECISION_THRESHOLD) -> Column:
    """1 when the score is strictly above the threshold, else 0."""
    return F.when(F.col(score) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def confusion_counts(
    df: DataFrame,
    groups: Sequence[str] = (MODEL,),
    label: str = LABEL,
    score: str = SCORE,
    threshold: float = config.DECISION_THRESHOLD,
) -> DataFrame:
    """tp, fp, fn, tn per group, one aggregation."""
    p = predicted(score, threshold)
    y = F.col(label)
    return df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((y != 1) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y != 1) & (p == 0)).cast("long").alias("tn"),
    )


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    """2tp / (2tp + fp + fn); 0 when the denominator is 0."""
    denom = F.lit(2) * tp + fp + fn
    return F.when(denom == 0, F.lit(0.0)).otherwise((F.lit(2.0) * tp) / denom)


def binary_f1(counts: DataFrame) -> DataFrame:
    """Adds the liked-class F1 to confusion counts."""
    return counts.withColumn("f1", f1_expr(F.col("tp"), F.col("fp"), F.col("fn")))


def confusion_matrix(counts: DataFrame, groups: Sequence[str] = (MODEL,)) -> DataFrame:
    """Four rows per group: (actual, predicted, rows), empty cells as 0."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )
    return counts.select(*groups, F.inline(cells))


def _div0(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def _prf(correct: Column, predicted_n: Column, actual_n: Column) -> tuple[Column, Column, Column]:
    p = _div0(correct.cast("double"), predicted_n)
    r = _div0(correct.cast("double"), actual_n)
    return p, r, _div0(F.lit(2.0) * p * r, p + r)


def classification_report(counts: DataFrame, groups: Sequence[str] = (MODEL,)) -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and weighted means."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    s1, s0 = tp + fn, tn + fp
    p1, r1, f1 = _prf(tp, tp + fp, s1)
    p0, r0, f0 = _prf(tn, tn + fn, s0)
    acc = _div0((tp + tn).cast("double"), n)

    def row(label, p, r, f, support):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def wmean(a, b):
        return _div0(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wmean(p0, p1), wmean(r0, r1), wmean(f0, f1), n),
    )
    return counts.select(*groups, F.inline(rows))


def evaluation_summary(counts: DataFrame, auc: DataFrame, groups: Sequence[str] = (MODEL,)) -> DataFrame:
    """rows, liked, accuracy, liked-class F1, support-weighted F1 and AUC per group."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    s1, s0 = tp + fn, tn + fp
    f1 = f1_expr(tp, fp, fn)
    f0 = f1_expr(tn, fn, fp)
    summary = counts.select(
        *groups,
        n.cast("long").alias("rows"),
        s1.cast("long").alias("liked"),
        _div0((tp + tn).cast("double"), n).alias("accuracy"),
        f1.alias("f1"),
        _div0(f1 * s1 + f0 * s0, n).alias("weighted_f1"),
    )
    return summary.join(auc.select(*groups, "auc"), list(groups), "left")


def with_score_bins(df: DataFrame, groups: Sequence[str], score: str = SCORE, bins: int = SCORE_BINS) -> DataFrame:
    """Adds `_bin`, which never falls as the score rises, with edges taken from the scores themselves.

    Edges are approximate quantiles of every group's scores: bins + 1 numbers
    per group, and a group is a model, so they pass through the driver. Each
    edge is a bin of its own, so a frequent score shares it with no other.
    Every other bin holds at most about 1 / bins of a group's rows.
    """
    shares = [i / bins for i in range(bins + 1)]
    quantiles = df.groupBy(*groups).agg(F.percentile_approx(score, shares, QUANTILE_ACCURACY).alias("edges")).collect()
    edges = {e for row in quantiles for e in row["edges"] or () if not math.isnan(e)}
    splits = sorted({-math.inf, 0.0, math.inf} | edges | {math.nextafter(e, math.inf) for e in edges})
    return Bucketizer(splits=splits, inputCol=score, outputCol="_bin", handleInvalid="keep").transform(df)


def score_counts(df: DataFrame, groups: Sequence[str] = (MODEL,), label: str = LABEL, score: str = SCORE) -> DataFrame:
    """One row per (group, distinct score): positives, negatives and a 1 for counting scores."""
    return df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
        F.lit(1).cast("long").alias("one"),
    )


def _ranked_scores(df: DataFrame, groups: Sequence[str], label: str, score: str, bins: int):
    # Used by both the bucket offsets and the in-bucket windows: group the
    # rows once.
    per_score = score_counts(df, groups, label, score).persist()
    binned = with_score_bins(per_score, groups, score, bins)
    return running_sums(binned, groups, F.col("_bin"), [F.col(score).asc()], ["pos", "neg", "one"])


def _side(totals: DataFrame) -> DataFrame:
    """Per-group totals, broadcast only below a checked row count."""
    return F.broadcast(totals) if totals.count() <= BROADCAST_ROW_LIMIT else totals


def _pairs(positives: str, negatives: Column) -> Column:
    """Number of pairs as an exact decimal: billions of rows per class make more pairs than a long holds."""
    return F.col(positives).cast("decimal(18,0)") * negatives.cast("decimal(19,0)")


def roc_auc(
    df: DataFrame,
    groups: Sequence[str] = (MODEL,),
    label: str = LABEL,
    score: str = SCORE,
    bins: int = SCORE_BINS,
) -> DataFrame:
    """Exact AUC per group: P(positive outscores negative), ties half; NULL if a class is empty."""
    ranked, totals = _ranked_scores(df, groups, label, score, bins)
    # Twice the count of (positive, negative) pairs won by the positive, ties counted once.
    wins2 = ranked.groupBy(*groups).agg(F.sum(_pairs("pos", F.lit(2) * F.col("neg_before") + F.col("neg"))).alias("w2"))
    t = totals.select(*groups, F.col("pos").alias("positives"), F.col("neg").alias("negatives"))
    out = _side(t).join(wins2, list(groups), "left")
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return out.select(
        *groups,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when(pairs > 0, F.col("w2").cast("double") / (F.lit(2.0) * pairs)).alias("auc"),
    )


def roc_curve(
    df: DataFrame,
    groups: Sequence[str] = (MODEL,),
    label: str = LABEL,
    score: str = SCORE,
    bins: int = SCORE_BINS,
) -> DataFrame:
    """ROC points per group: point 0 at (0, 0), then one per distinct score from the highest."""
    ranked, totals = _ranked_scores(df, groups, label, score, bins)
    t = totals.select(*groups, F.col("pos").alias("_P"), F.col("neg").alias("_N"), F.col("one").alias("_D"))
    joined = ranked.join(_side(t), list(groups), "inner")
    points = joined.select(
        *groups,
        (F.col("_D") - F.col("one_before")).cast("int").alias("point"),
        F.col(score).alias("threshold"),
        F.try_divide((F.col("_N") - F.col("neg_before")).cast("double"), F.col("_N")).alias("fpr"),
        F.try_divide((F.col("_P") - F.col("pos_before")).cast("double"), F.col("_P")).alias("tpr"),
    )
    origin = t.select(
        *groups,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def approx_roc_auc(
    df: DataFrame,
    groups: Sequence[str] = (MODEL,),
    label: str = LABEL,
    score: str = SCORE,
    bins: int = SCORE_BINS,
) -> DataFrame:
    """AUC per group from counts per score bin, within 0.002 of the exact value.

    Pairs in different bins are ordered exactly, and pairs inside one bin
    count as ties, which is true of a bin with a single score. The error is
    at most half the share of pairs inside the other bins. As the larger
    class has at least half the rows, that is at most the share of rows in
    the fullest of these bins: about 1 / bins + 2 / QUANTILE_ACCURACY.
    """
    per_bin = with_score_bins(df, groups, score, bins).groupBy(*groups, "_bin").agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )
    # The window spans one group's bins, whose number does not grow with the rows.
    earlier = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_before = per_bin.withColumn("_neg_before", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    summed = with_before.groupBy(*groups).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(_pairs("pos", F.lit(2) * F.col("_neg_before") + F.col("neg"))).alias("_w2"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return summed.select(
        *groups,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when(pairs > 0, F.col("_w2").cast("double") / (F.lit(2.0) * pairs)).alias("auc"),
    )


def best_thresholds(
    df: DataFrame, groups: Sequence[str] = (MODEL,), label: str = LABEL, score: str = SCORE, bins: int = SCORE_BINS
) -> DataFrame:
    """Per group the cut-off (liked when score >= threshold) of the highest F1, the highest cut-off on a tie."""
    ranked, totals = _ranked_scores(df, groups, label, score, bins)
    sums = totals.select(*groups, F.col("pos").alias("_P"), F.col("neg").alias("_N"))
    f1 = f1_expr(F.col("_P") - F.col("pos_before"), F.col("_N") - F.col("neg_before"), F.col("pos_before"))
    best = F.max(F.struct(f1.alias("f1"), F.col(score).alias("threshold"))).alias("_best")
    return ranked.join(_side(sums), list(groups)).groupBy(*groups).agg(best).select(*groups, "_best.threshold", "_best.f1")


def f1_at_thresholds(df: DataFrame, thresholds: DataFrame, group: str = MODEL, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Per group the F1 at its own threshold and at the default one."""

    def f1(chosen: Column) -> Column:
        liked = F.col(label) == 1
        return f1_expr(F.count_if(chosen & liked), F.count_if(chosen & ~liked), F.count_if(~chosen & liked))

    return df.join(thresholds.select(group, "threshold"), group).groupBy(group).agg(
        f1(F.col(score) >= F.col("threshold")).alias("tuned_f1"),
        f1(F.col(score) > F.lit(config.DECISION_THRESHOLD)).alias("default_f1"),
    )


def fold_f1(counts: DataFrame, group: str = MODEL, fold: str = "fold") -> DataFrame:
    """Per group and fold: rows and F1, with the group's mean and population deviation of F1.

    `counts` has one row per (group, fold); the window spans one group's folds.
    """
    with_f1 = counts.select(
        group,
        fold,
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("long").alias("rows"),
        f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )
    w = Window.partitionBy(group)
    return with_f1.withColumn("mean_f1", F.avg("f1").over(w)).withColumn("std_f1", F.stddev_pop("f1").over(w))


def best_model(
    f1_by_model: DataFrame,
    models: Sequence[str] = config.MODEL_PREFERENCE,
    group: str = MODEL,
) -> DataFrame:
    """One row: each named model's F1 (0 if absent) and the best, earlier names winning ties."""
    lookup = {m: F.coalesce(F.max(F.when(F.col(group) == m, F.col("f1"))), F.lit(0.0)) for m in models}
    wide = f1_by_model.agg(*[v.alias(f"{m}_f1") for m, v in lookup.items()])
    best = F.lit(models[-1])
    for i in range(len(models) - 2, -1, -1):
        others = [F.col(f"{models[i]}_f1") >= F.col(f"{o}_f1") for o in models[i + 1:]]
        cond = others[0]
        for c in others[1:]:
            cond = cond & c
        best = F.when(cond, F.lit(models[i])).otherwise(best)
    ordered = sorted(models, key=lambda m: m != config.RANDOM_FOREST)
    return wide.select(*[f"{m}_f1" for m in ordered], best.alias("best_model"))


# DuckDB reference SQL over a `track_scores` view.
_TEST_ROWS = "(SELECT DISTINCT * FROM track_scores WHERE split = 'test')"

CONFUSION_COUNTS_SQL = f"""
SELECT model,
       count(*) FILTER (WHERE liked = 1 AND like_probability > 0.5) AS tp,
       count(*) FILTER (WHERE liked <> 1 AND like_probability > 0.5) AS fp,
       count(*) FILTER (WHERE liked = 1 AND NOT like_probability > 0.5) AS fn,
       count(*) FILTER (WHERE liked <> 1 AND NOT like_probability > 0.5) AS tn
FROM {_TEST_ROWS} GROUP BY model
"""

BINARY_F1_SQL = f"""
SELECT model, tp, fp, fn, tn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM ({CONFUSION_COUNTS_SQL})
"""

CONFUSION_MATRIX_SQL = f"""
SELECT m.model, CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted,
       CAST(count(s.liked) AS BIGINT) AS rows
FROM (SELECT DISTINCT model FROM {_TEST_ROWS}) m
CROSS JOIN (VALUES (0), (1)) av(a) CROSS JOIN (VALUES (0), (1)) pv(p)
LEFT JOIN {_TEST_ROWS} s
  ON s.model = m.model AND (s.liked = 1) = (a = 1) AND (s.like_probability > 0.5) = (p = 1)
GROUP BY m.model, a, p
"""

ROC_AUC_SQL = f"""
WITH s AS {_TEST_ROWS},
pairs AS (
  SELECT p.model, sum(CASE WHEN p.like_probability > n.like_probability THEN 1.0
                           WHEN p.like_probability = n.like_probability THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s n ON p.model = n.model AND p.liked = 1 AND n.liked = 0
  GROUP BY p.model
), c AS (
  SELECT model, count(*) FILTER (WHERE liked = 1) AS positives, count(*) FILTER (WHERE liked = 0) AS negatives
  FROM s GROUP BY model
)
SELECT c.model, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM c LEFT JOIN pairs USING (model)
"""

ROC_CURVE_SQL = f"""
WITH s AS {_TEST_ROWS},
d AS (
  SELECT model, like_probability AS t, count(*) FILTER (WHERE liked = 1) AS pos,
         count(*) FILTER (WHERE liked = 0) AS neg
  FROM s GROUP BY model, like_probability
), c AS (
  SELECT model, sum(pos) AS P, sum(neg) AS N FROM d GROUP BY model
), r AS (
  SELECT model, t,
         CAST(row_number() OVER (PARTITION BY model ORDER BY t DESC) AS INTEGER) AS point,
         sum(pos) OVER (PARTITION BY model ORDER BY t DESC) AS tp,
         sum(neg) OVER (PARTITION BY model ORDER BY t DESC) AS fp
  FROM d
)
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM c
UNION ALL
SELECT r.model, r.point, r.t, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
FROM r JOIN c USING (model)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
k AS (
  SELECT model, tp, fp, fn, tn, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM k
)
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""

EVALUATE_MODELS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}), a AS ({ROC_AUC_SQL})
SELECT c.model, tp + fp + fn + tn AS rows, tp + fn AS liked,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE
         ((CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END) * (tp + fn)
          + (CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END) * (tn + fp))
         / (tp + fp + fn + tn) END AS weighted_f1,
       a.auc
FROM c LEFT JOIN a USING (model)
"""

BEST_MODEL_SQL = f"""
WITH f AS ({BINARY_F1_SQL})
SELECT coalesce(max(f1) FILTER (WHERE model = 'random_forest'), 0.0) AS random_forest_f1,
       coalesce(max(f1) FILTER (WHERE model = 'boosted_trees'), 0.0) AS boosted_trees_f1,
       CASE WHEN coalesce(max(f1) FILTER (WHERE model = 'boosted_trees'), 0.0)
              >= coalesce(max(f1) FILTER (WHERE model = 'random_forest'), 0.0)
            THEN 'boosted_trees' ELSE 'random_forest' END AS best_model
FROM f
"""

FOLD_F1_SCORES_SQL = """
WITH s AS (SELECT DISTINCT * FROM track_scores WHERE split = 'cv'),
c AS (
  SELECT model, fold, count(*) AS rows,
         count(*) FILTER (WHERE liked = 1 AND like_probability > 0.5) AS tp,
         count(*) FILTER (WHERE liked <> 1 AND like_probability > 0.5) AS fp,
         count(*) FILTER (WHERE liked = 1 AND NOT like_probability > 0.5) AS fn
  FROM s GROUP BY model, fold
), f AS (
  SELECT model, fold, rows, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c
)
SELECT model, fold, rows, f1, avg(f1) OVER (PARTITION BY model) AS mean_f1,
       stddev_pop(f1) OVER (PARTITION BY model) AS std_f1
FROM f
"""

TUNE_THRESHOLD_SQL = """
WITH s AS (SELECT DISTINCT model, track_id, split, liked, like_probability AS p FROM track_scores),
cuts AS (
  SELECT c.model, c.p AS t,
         count(*) FILTER (s.liked = 1 AND s.p >= c.p) AS tp,
         count(*) FILTER (s.liked = 0 AND s.p >= c.p) AS fp,
         count(*) FILTER (s.liked = 1 AND s.p < c.p) AS fn
  FROM (SELECT DISTINCT model, p FROM s WHERE split = 'cv') c JOIN s ON s.model = c.model AND s.split = 'cv'
  GROUP BY ALL
), best AS (
  SELECT model, t AS threshold, CASE WHEN tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS cv_f1
  FROM cuts QUALIFY row_number() OVER (PARTITION BY model ORDER BY cv_f1 DESC, t DESC) = 1
), tested AS (
  SELECT model, count(*) AS n, count(*) FILTER (liked = 1) AS positives,
         count(*) FILTER (p >= threshold) AS chosen, count(*) FILTER (p >= threshold AND liked = 1) AS hits,
         count(*) FILTER (p > 0.5) AS chosen5, count(*) FILTER (p > 0.5 AND liked = 1) AS hits5
  FROM s JOIN best USING (model) WHERE split = 'test' GROUP BY model
)
SELECT model, threshold, cv_f1,
       CASE WHEN n > 0 THEN coalesce(2.0 * hits / nullif(positives + chosen, 0), 0) END AS test_f1,
       CASE WHEN n > 0 THEN coalesce(2.0 * hits5 / nullif(positives + chosen5, 0), 0) END AS default_f1
FROM best LEFT JOIN tested USING (model)
"""
