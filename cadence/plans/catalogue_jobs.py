"""Catalogue cleaning and audit jobs bound to a data folder.

Each job takes a Spark session and the folder holding the catalogue
tables, reads what it needs with declared schemas and returns a DataFrame.
Jobs that must leave files behind write them under the session's shared
folder (or an explicit output folder) and return the written table, read
back, so callers do not recompute the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import config
from cadence.operators import audit, cleaning, features, history, ranking
from cadence.session import job_dir
from cadence.sources import sinks, tables


def drop_missing_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a title, a popularity and all nine audio features."""
    return cleaning.drop_missing(tables.track_rows(spark, data_dir))


def parse_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose popularity text is a whole number, typed as int."""
    return cleaning.parse_popularity(tables.track_rows(spark, data_dir))


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per track id, the first delivered."""
    return cleaning.first_per_key(tables.track_rows(spark, data_dir))


def range_filter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with tempo, loudness and popularity inside their valid ranges."""
    return cleaning.range_filter(tables.track_rows(spark, data_dir))


def dedup_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per delivered file line."""
    return cleaning.dedup_exact_copies(tables.track_rows(spark, data_dir))


def clean_tracks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated, typed, deduplicated catalogue, written as Parquet and read back."""
    out = output_dir or job_dir(spark, "clean_tracks", data_dir)
    clean = cleaning.clean_tracks(tables.track_rows(spark, data_dir))
    sinks.write_parquet(clean, out)
    return spark.read.parquet(out)


def quarantine_invalid_tracks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rejected raw rows with their first broken rule; all raw columns go to a quarantine folder."""
    out = output_dir or job_dir(spark, "quarantine_invalid_tracks", data_dir)
    rejected = cleaning.quarantine_reasons(tables.track_rows(spark, data_dir))
    sinks.write_parquet(rejected, out)
    return spark.read.parquet(out).select("source_file", "line_no", "track_id", "reason")


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each cleaning stage."""
    return cleaning.row_funnel(tables.track_rows(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts for every raw column."""
    return audit.null_audit(tables.track_rows(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and label-input NULLs of the clean rows."""
    return audit.ingest_audit(cleaning.clean_tracks(tables.track_rows(spark, data_dir)))


def repeated_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids with several listings and how the listings differ."""
    return audit.repeated_keys(tables.track_rows(spark, data_dir))


def genre_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels that differ only in case or surrounding white space."""
    return audit.text_variants(tables.track_rows(spark, data_dir), "track_genre")


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, engagement score and derived features of every clean track."""
    clean = cleaning.clean_tracks(tables.track_rows(spark, data_dir))
    return features.derive_features(clean).select(
        "track_id", "popularity", "liked", "popularity_norm", "engagement_score",
        "energy_dance_interaction", "tempo_bucket",
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the 11 model features over clean tracks."""
    clean = features.derive_features(cleaning.clean_tracks(tables.track_rows(spark, data_dir)))
    return features.scaling_stats_frame(clean)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 model features of every clean track, standardised."""
    clean = features.derive_features(cleaning.clean_tracks(tables.track_rows(spark, data_dir)))
    clean = clean.select("track_id", *config.MODEL_FEATURES).persist()
    try:
        stats = features.fit_scaler(clean)
        scaled = features.apply_scaler(clean, stats)
        out = job_dir(spark, "standardize_features", data_dir)
        sinks.write_parquet(scaled.select("track_id", *[config.FEATURE_PREFIX + f for f in config.MODEL_FEATURES]), out)
    finally:
        clean.unpersist()
    return spark.read.parquet(out)


def top_liked_by_engagement(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k clean tracks with popularity above 60 and the highest engagement."""
    clean = features.derive_features(cleaning.clean_tracks(tables.track_rows(spark, data_dir)))
    liked = clean.filter(F.col("popularity") > config.LIKED_THRESHOLD)
    top = ranking.top_k(liked, k, ranking.engagement_order())
    return top.select(
        F.col("rank").cast("int"), "track_id", "track_name", "artists", "track_genre", "popularity", "engagement_score"
    )



def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited artist of the clean catalogue: tracks, liked share, mean popularity and engagement."""
    clean = features.derive_features(cleaning.clean_tracks(tables.track_rows(spark, data_dir)))
    return audit.artist_summary(clean)


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows, first and last delivery, and whether it landed out of order."""
    return audit.delivery_timeliness(tables.track_rows(spark, data_dir))


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's popularity over time as dated periods; a newer delivery can turn a track liked or not."""
    return history.popularity_periods(tables.track_rows(spark, data_dir))
