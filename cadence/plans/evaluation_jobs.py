"""Jobs over stored model scores (and the feature table, for recommendations).

Scores are read with a declared schema; held-out rows are deduplicated on
(model, track_id) once and reused by every metric of a job.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import config
from cadence.operators import metrics, ranking
from cadence.session import job_dir
from cadence.sources import sinks, tables


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.held_out(tables.track_scores(spark, data_dir), "test")


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked-class F1 and confusion counts per model on the test tracks."""
    counts = metrics.confusion_counts(_test_scores(spark, data_dir))
    return metrics.binary_f1(counts).select("model", "tp", "fp", "fn", "tn", "f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts per model on the test tracks."""
    return metrics.confusion_matrix(metrics.confusion_counts(_test_scores(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages, per model."""
    return metrics.classification_report(metrics.confusion_counts(_test_scores(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model on the test tracks."""
    return metrics.roc_auc(_test_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct probability, per model on the test tracks."""
    return metrics.roc_curve(_test_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model from bounded score bins, within 0.002 of the exact value."""
    return metrics.approx_roc_auc(_test_scores(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, accuracy, liked-class F1, weighted F1 and exact AUC per model."""
    test = _test_scores(spark, data_dir).persist()
    counts = metrics.confusion_counts(test)
    out = metrics.evaluation_summary(counts, metrics.roc_auc(test))
    return out.select("model", "rows", "liked", "accuracy", "f1", "weighted_f1", "auc")


def fold_f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold F1 per model and fold, with mean and population deviation."""
    cv = metrics.held_out(tables.track_scores(spark, data_dir), "cv")
    counts = metrics.confusion_counts(cv, groups=("model", "fold"))
    return metrics.fold_f1(counts).select("model", "fold", "rows", "f1", "mean_f1", "std_f1")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model the cut-off with the best F1 on out-of-fold scores, with its F1 and the default's on the test tracks."""
    best = metrics.best_thresholds(metrics.held_out(tables.track_scores(spark, data_dir), "cv")).persist()
    tested = metrics.f1_at_thresholds(_test_scores(spark, data_dir), best)
    return best.join(tested, "model", "left").select(
        "model", "threshold", F.col("f1").alias("cv_f1"), F.col("tuned_f1").alias("test_f1"), "default_f1"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the higher liked-class test F1; boosted trees win a tie."""
    f1 = metrics.binary_f1(metrics.confusion_counts(_test_scores(spark, data_dir)))
    return metrics.best_model(f1)


def _predicted_liked_with_features(spark: SparkSession, data_dir: str, test: DataFrame) -> DataFrame:
    feats = tables.track_features(spark, data_dir).select(
        "track_id", "track_name", "artists", "track_genre", "engagement_score", "popularity", F.col("liked").alias("_true_liked")
    )
    liked = test.filter(metrics.predicted() == 1).select("model", "track_id", "like_probability")
    # An equi-join on track_id: a NULL id matches nothing.
    return liked.join(feats, "track_id", "inner")


def rank_predicted_liked(spark: SparkSession, data_dir: str, model: str = config.BOOSTED_TREES) -> DataFrame:
    """Every test track the model predicts liked, ranked by engagement; reports the count."""
    test = _test_scores(spark, data_dir).filter(F.col("model") == model)
    joined = _predicted_liked_with_features(spark, data_dir, test)
    ranked = ranking.rank_all(joined, ranking.engagement_order())
    print(f"{model} predicts {ranked.count()} test tracks liked")
    out = ranked.select(
        F.col("rank").cast("long"), "track_id", "track_name", "artists", "track_genre",
        "engagement_score", "like_probability", "popularity",
    )
    return out


def top_recommendations(
    spark: SparkSession,
    data_dir: str,
    model: str = config.BOOSTED_TREES,
    k: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """The k best-engagement test tracks the model predicts liked, saved as one CSV file."""
    test = _test_scores(spark, data_dir).filter(F.col("model") == model)
    joined = _predicted_liked_with_features(spark, data_dir, test)
    top = ranking.top_k(joined, k, ranking.engagement_order())
    out = output_dir or job_dir(spark, "top_recommendations", data_dir, model, str(k))
    listing = top.select("rank", *config.RECOMMENDATION_COLUMNS)
    sinks.write_csv_report(listing, out, order_by=["rank"], drop=["rank"])
    saved = spark.read.schema(listing.drop("rank").schema).option("header", True).option("escape", '"').csv(out)
    show_first(saved)
    return top.select(*config.RECOMMENDATION_COLUMNS)


def show_first(recommendations: DataFrame, n: int = 10, title_width: int = 43) -> None:
    """Prints the first n recommendations with titles cut to title_width characters."""
    head = recommendations.limit(n).withColumn("track_name", F.substring("track_name", 1, title_width))
    print(f"first {n} recommendations:", *(tuple(r) for r in head.collect()), sep="\n")


def recommendation_precision(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (10, 100)) -> DataFrame:
    """Share of truly liked tracks among each model's first k recommendations."""
    test = _test_scores(spark, data_dir)
    joined = _predicted_liked_with_features(spark, data_dir, test)
    ranked = ranking.top_k_per_group(joined, "model", max(ks), ranking.engagement_order())
    out = ranking.precision_at_k(ranked.withColumnRenamed("_true_liked", "liked"), test, ks)
    return out.select("model", "k", "recommended", "hits", "precision")


def best_model_recommendations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The top k predicted-liked test tracks of whichever model has the higher test F1."""
    test = _test_scores(spark, data_dir).persist()
    f1 = metrics.binary_f1(metrics.confusion_counts(test))
    chosen = metrics.best_model(f1).first()["best_model"]
    joined = _predicted_liked_with_features(spark, data_dir, test.filter(F.col("model") == chosen))
    top = ranking.top_k(joined, k, ranking.engagement_order())
    return top.select(
        F.col("rank").cast("int"), "model", "track_id", "track_name", "engagement_score", "like_probability", "popularity"
    )
