"""Per-feature statistics of the feature table: class means, Welch's t-test,
class weights and the correlation matrix.

Every statistic is one aggregation pass. Class-conditional moments are
conditional aggregates (`avg(CASE WHEN liked = 1 THEN x END)`), so all 11
features and both classes come out of a single scan with map-side partial
aggregation; the per-feature results are then unpacked into rows of a
small table. Grouped variants (per genre) add a `groupBy`, never a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence import config
from cadence.functions.columns import feature_columns, strip_prefix
from cadence.functions.tdist import t_two_sided_pvalue, welch_statistics


def _class_moment_aggs(features: Sequence[str], label: str) -> list[Column]:
    aggs = []
    for i, f in enumerate(features):
        for c in (1, 0):
            x = F.when(F.col(label) == c, F.col(f))
            aggs += [
                F.count(x).alias(f"n{c}_{i}"),
                F.avg(x).alias(f"m{c}_{i}"),
                F.var_samp(x).alias(f"v{c}_{i}"),
            ]
    return aggs


def _unpack(wide: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(strip_prefix(f)).alias("feature"),
                *[F.col(f"{k}{c}_{i}").alias(f"{k}{c}") for c in (1, 0) for k in ("n", "m", "v")],
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(*keep, F.inline(entries))


def class_moments(
    df: DataFrame,
    features: Sequence[str] | None = None,
    label: str = "liked",
    group: str | None = None,
) -> DataFrame:
    """Counts, means and sample variances of each feature per class (1 and 0).

    One row per feature (and group): position, feature, n1, m1, v1, n0, m0, v0.
    NULL feature values are skipped, as per-feature missing values are.
    """
    features = list(features or feature_columns(df.columns))
    aggs = _class_moment_aggs(features, label)
    if group is None:
        return _unpack(df.agg(*aggs), features)
    return _unpack(df.groupBy(group).agg(*aggs), features, keep=[group])


def class_means(df: DataFrame, features: Sequence[str] | None = None, label: str = "liked", places: int = 4) -> DataFrame:
    """Mean of each feature among liked and not-liked rows, rounded half-even."""
    m = class_moments(df, features, label)
    return m.select(
        "feature",
        F.bround("m1", places).alias("liked_mean"),
        F.bround("m0", places).alias("not_liked_mean"),
    )


def with_welch(moments: DataFrame, alpha: float = config.SIGNIFICANCE_LEVEL) -> DataFrame:
    """Adds unrounded t, df, p and `significant` (p < alpha; false when undefined)."""
    t, dof = welch_statistics(
        F.col("n1").cast("double"), F.col("m1"), F.col("v1"),
        F.col("n0").cast("double"), F.col("m0"), F.col("v0"),
    )
    tested = moments.withColumn("_t", t).withColumn("_df", dof)
    tested = tested.withColumn("_p", t_two_sided_pvalue(F.col("_t"), F.col("_df")))
    return tested.withColumn("_significant", F.coalesce(F.col("_p") < F.lit(alpha), F.lit(False)))


def welch_ttest(
    df: DataFrame,
    features: Sequence[str] | None = None,
    label: str = "liked",
    alpha: float = config.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Welch's two-sided t-test per feature, liked minus not liked.

    t to 4 places, p to 6 places (half-even), significant on the unrounded
    p, class means to 4 places. Also carries `position` (feature order) so
    callers can break ties in p by column order.
    """
    tested = with_welch(class_moments(df, features, label), alpha)
    return tested.select(
        "position",
        "feature",
        F.bround("_t", 4).alias("t_statistic"),
        F.bround("_p", 6).alias("p_value"),
        F.col("_significant").alias("significant"),
        F.bround("m1", 4).alias("liked_mean"),
        F.bround("m0", 4).alias("not_liked_mean"),
    )


def welch_ttest_by_group(
    df: DataFrame,
    group: str = "track_genre",
    features: Sequence[str] | None = None,
    label: str = "liked",
    alpha: float = config.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Welch's test per group value (NULLs form one group) and feature."""
    tested = with_welch(class_moments(df, features, label, group=group), alpha)
    return tested.select(
        group,
        "feature",
        F.col("n1").cast("long").alias("n_liked"),
        F.col("n0").cast("long").alias("n_not_liked"),
        F.bround("_t", 4).alias("t_statistic"),
        F.bround("_p", 6).alias("p_value"),
        F.col("_significant").alias("significant"),
    )


def p_value_order() -> list[Column]:
    """Rounded p ascending (NULLs last), then feature position."""
    return [F.col("p_value").asc_nulls_last(), F.col("position").asc()]


def significant_features(tests: DataFrame) -> DataFrame:
    """Significant features ranked by rounded p, ties by column order, with their count.

    `tests` is the output of welch_ttest: one row per feature, so the
    numbering window runs over at most one row per feature.
    """
    sig = tests.filter(F.col("significant"))
    w = Window.orderBy(*p_value_order())
    return sig.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        "p_value",
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).cast("long").alias("significant_count"),
    )


def top_significant_features(tests: DataFrame, k: int = 5) -> DataFrame:
    """The k most significant features, with t, p and class means."""
    sig = tests.filter(F.col("significant"))
    top = sig.orderBy(*p_value_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*p_value_order())).cast("int").alias("rank"),
        "feature",
        "t_statistic",
        "p_value",
        "liked_mean",
        "not_liked_mean",
    )


def class_weights(df: DataFrame, label: str = "liked") -> DataFrame:
    """Per class: rows, forest weight n / (2 * rows) and boosted weight (n0 / n1 for class 1, else 1)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("tracks"))
    # The windows run over the aggregated table: one row per class.
    everything = Window.partitionBy(F.lit(1))
    n = F.sum("tracks").over(everything)
    n1 = F.sum(F.when(F.col(label) == 1, F.col("tracks"))).over(everything)
    n0 = F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("tracks"))).over(everything), F.lit(0))
    return counts.select(
        label,
        F.col("tracks").cast("long"),
        (n / (F.lit(2.0) * F.col("tracks"))).alias("forest_weight"),
        F.when(F.col(label) == 1, F.try_divide(n0.cast("double"), n1)).otherwise(F.lit(1.0)).alias("boosted_weight"),
    )


def covariance_stats(df: DataFrame, features: Sequence[str]) -> dict:
    """Row count, means and the sample covariance matrix, in two light passes.

    The first pass takes the means; the second sums products of centred
    values (plain sums, which aggregate with small fixed buffers and
    generated code). Centring first keeps the sums free of the
    cancellation that raw sums of products suffer when means are large.
    The result holds O(features^2) numbers, independent of the row count.
    """
    features = list(features)
    k = len(features)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)]).first()
    n = int(first["n"])
    means = [first[f"m_{i}"] for i in range(k)]
    if n == 0 or any(m is None for m in means):
        return {"n": n, "means": means, "cov": [[None] * k for _ in range(k)]}
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(features, means)]
    aggs = [F.sum(centred[i]).alias(f"s_{i}") for i in range(k)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(centred[i] * centred[j]).alias(f"p_{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = [[None] * k for _ in range(k)]
    for i in range(k):
        for j in range(i, k):
            value = None
            if n > 1:
                value = (row[f"p_{i}_{j}"] - row[f"s_{i}"] * row[f"s_{j}"] / n) / (n - 1)
            cov[i][j] = cov[j][i] = value
    return {"n": n, "means": means, "cov": cov}


def correlation_matrix(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation and sample covariance for every ordered pair of features.

    The covariance matrix comes from covariance_stats (two aggregation
    passes); the features^2 result rows are built from it. The diagonal
    correlation is exactly 1 unless the column is constant (then NULL, as
    for every pair involving it).
    """
    features = list(features or feature_columns(df.columns))
    cov = covariance_stats(df, features)["cov"]
    rows = []
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            c = cov[i][j]
            vi, vj = cov[i][i], cov[j][j]
            if vi is None or vj is None or vi <= 0 or vj <= 0:
                corr = None
            elif i == j:
                corr = 1.0
            else:
                corr = max(-1.0, min(1.0, c / math.sqrt(vi * vj)))
            rows.append((strip_prefix(a), strip_prefix(b), c, corr))
    schema = "feature_a string, feature_b string, covariance double, correlation double"
    return df.sparkSession.createDataFrame(rows, schema)


# DuckDB reference for class_weights over a `track_features` view.
CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT liked, count(*) AS tracks FROM track_features GROUP BY liked),
t AS (SELECT sum(tracks) AS n,
             sum(CASE WHEN liked = 1 THEN tracks END) AS n1,
             sum(CASE WHEN liked = 0 THEN tracks END) AS n0 FROM c)
SELECT liked, tracks, n / (2.0 * tracks) AS forest_weight,
       CASE WHEN liked = 1 THEN n0 / n1 ELSE 1.0 END AS boosted_weight
FROM c, t
"""

# DuckDB reference for class_means over a `track_features` view.
CLASS_MEANS_SQL = """
SELECT replace(feature, 'feat_', '') AS feature,
       round_even(avg(CASE WHEN liked = 1 THEN v END), 4) AS liked_mean,
       round_even(avg(CASE WHEN liked = 0 THEN v END), 4) AS not_liked_mean
FROM (UNPIVOT (SELECT liked, COLUMNS('^feat_') FROM track_features)
      ON COLUMNS('^feat_') INTO NAME feature VALUE v)
GROUP BY feature
"""

_FEATS = ("danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness",
          "liveness", "valence", "tempo", "energy_dance_interaction", "tempo_bucket")

# DuckDB reference for feature_correlation_matrix over a `track_features` view.
FEATURE_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, covar_samp(feat_{a}, feat_{b}) AS covariance, "
    + (
        f"CASE WHEN coalesce(stddev_samp(feat_{a}), 0) = 0 THEN NULL ELSE 1.0 END"
        if a == b
        else f"CASE WHEN coalesce(stddev_samp(feat_{a}), 0) = 0 OR coalesce(stddev_samp(feat_{b}), 0) = 0 "
        f"THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(feat_{a}, feat_{b}) "
        f"/ (stddev_samp(feat_{a}) * stddev_samp(feat_{b})))) END"
    )
    + " AS correlation FROM track_features"
    for a in _FEATS
    for b in _FEATS
)
