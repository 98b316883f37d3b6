"""Scoring tracks that nobody has rated yet with a model saved as one piece.

The popularity of a track decides whether it counts as liked, so a track
without a usable popularity has no label, but its sound can still be compared
with that of rated tracks. Scaling, principal components and boosted trees are
fitted and kept as one Spark ML pipeline. It is saved, loaded again and only then used,
so that what scores today's tracks can score tomorrow's deliveries as well.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import config
from cadence.functions.columns import any_missing, in_valid_range, parse_whole_number
from cadence.operators import cleaning, features, metrics, models, sampling, trees
from cadence.operators.audit import class_counts
from cadence.session import job_dir, materialize
from cadence.sources import sinks, tables


def _is_usable() -> Column:
    """Whether a row names its track and has every audio feature, in range."""
    missing = any_missing(("track_id", "track_name", *config.AUDIO_FEATURES), config.AUDIO_FEATURES)
    return ~missing & in_valid_range(popularity=F.lit(config.POPULARITY_RANGE[0]))


def split_by_rating(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One usable row per rated and per unrated track, the first delivered, with the derived features.

    A track is unrated if none of its rows, usable or not, has a popularity
    from 0 to 100. A rated track's row is one that has it.
    """
    typed = raw.withColumn("popularity", parse_whole_number("popularity"))
    is_rated = F.coalesce(F.col("popularity").between(*config.POPULARITY_RANGE), F.lit(False))
    usable = features.derive_features(typed.where(_is_usable()))
    rated_ids = typed.where(is_rated).select("track_id").distinct()
    rated = cleaning.first_per_key(usable.where(is_rated))
    unrated = cleaning.first_per_key(usable.where(~is_rated)).join(rated_ids, "track_id", "left_anti")
    return rated, unrated


def fit_track_model(
    tracks: DataFrame,
    components: int = config.PCA_COMPONENTS,
    settings: models.BoostedSettings = models.BoostedSettings(),
) -> PipelineModel:
    """Scaling, components and class-weighted trees, fitted to tracks with the 11 model features and `liked`."""
    counts = class_counts(tracks, "liked")
    weights = models.boosted_weights(counts)
    stages = [
        VectorAssembler(inputCols=list(config.MODEL_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        PCA(k=components, inputCol="_scaled", outputCol="_components"),
    ]
    inputs = Pipeline(stages=stages).fit(tracks)
    boosted = trees.grow_boosted(inputs.transform(tracks), "_components", "liked", components, counts, weights, settings)
    return PipelineModel([*inputs.stages, boosted])


def like_probabilities(model: PipelineModel, tracks: DataFrame) -> DataFrame:
    """Adds like_probability to tracks with the 11 model features."""
    return model.transform(tracks).select(*tracks.columns, "like_probability")


def score_unrated_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: models.BoostedSettings = models.BoostedSettings(),
) -> DataFrame:
    """The chance of each unrated track to be liked.

    Fits the model to four fifths of the rated tracks and saves it under
    `model`; its AUC on the others goes to `report`.
    """
    out = output_dir or job_dir(spark, "score_unrated_tracks", data_dir)
    rated, unrated = split_by_rating(tables.track_rows(spark, data_dir))
    rated = rated.select("track_id", "liked", *config.MODEL_FEATURES)
    rated = materialize(sampling.stratified_split(rated, "liked", "track_id", config.TEST_SHARE, config.SEED), "rated")
    fit_track_model(rated.where("split = 'train'"), settings=settings).write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")

    tested = like_probabilities(model, rated.where("split = 'test'")).withColumn("model", F.lit(config.BOOSTED_TREES))
    result = metrics.roc_auc(tested).first()
    figures = dict(rated_tracks=rated.count(), tested=result["positives"] + result["negatives"], auc=result["auc"])
    sinks.write_report(spark, figures, f"{out}/report")
    likely = F.col("like_probability") > config.DECISION_THRESHOLD
    return like_probabilities(model, unrated).select(
        "track_id", "track_name", "artists", "track_genre", "like_probability", likely.cast("int").alias("predicted_liked")
    )
