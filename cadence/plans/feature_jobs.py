"""Jobs over the standardised feature table: balance, validation, statistics, sampling.

Each reads the feature table with its declared schema and returns a
DataFrame; statistics are single aggregation passes that produce one row
per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import feature_columns
from cadence.operators import audit, neighbours, ranking, sampling, stats
from cadence.session import job_dir
from cadence.sources import sinks, tables


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of liked and not-liked tracks."""
    return audit.class_balance(tables.track_features(spark, data_dir))


def class_balance_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and liked share per genre."""
    return audit.class_balance_by_group(tables.track_features(spark, data_dir), "track_genre")


def liked_tracks(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Tracks of one class with their engagement scores."""
    feats = tables.track_features(spark, data_dir)
    return ranking.select_class(feats, "liked", label).select(
        "track_id", "track_name", "artists", "track_genre", "popularity", "engagement_score"
    )


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-off checks; raises when the table breaks a rule training relies on."""
    report = audit.validate_feature_table(spark.read.parquet(tables.table_path(data_dir, "track_features")))
    return audit.check_feature_table(report)


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each standardised feature per class."""
    return stats.class_means(tables.track_features(spark, data_dir))


def welch_ttest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Welch's t-test per feature, also written as a CSV file ordered by p."""
    tests = stats.welch_ttest(tables.track_features(spark, data_dir)).persist()
    out = output_dir or job_dir(spark, "welch_ttest", data_dir)
    sinks.write_csv_report(tests, out, order_by=stats.p_value_order(), drop=["position"])
    return tests.drop("position")


def welch_ttest_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test per genre and feature."""
    return stats.welch_ttest_by_group(tables.track_features(spark, data_dir), "track_genre")


def significant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features significant at 5%, ranked by p, with their count."""
    return stats.significant_features(stats.welch_ttest(tables.track_features(spark, data_dir)))


def top_significant_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most significant features with their class means."""
    return stats.top_significant_features(stats.welch_ttest(tables.track_features(spark, data_dir)), k)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weights per class for the forest and for boosted trees."""
    return stats.class_weights(tables.track_features(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance and Pearson correlation for every ordered pair of features."""
    return stats.correlation_matrix(tables.track_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping class shares."""
    feats = tables.track_features(spark, data_dir).select("track_id", "liked")
    return sampling.stratified_split(feats).select("track_id", "liked", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded five-fold assignment keeping class shares."""
    feats = tables.track_features(spark, data_dir).select("track_id", "liked")
    return sampling.stratified_folds(feats).select("track_id", "liked", F.col("fold").cast("int"))


def similar_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k tracks that sound most like each track, by their standardised audio features."""
    feats = tables.track_features(spark, data_dir)
    found = neighbours.nearest_neighbours(feats, "track_id", feature_columns(feats.columns), k)
    return found.select("track_id", "rank", F.col("neighbour").alias("similar_track_id"), "distance")
