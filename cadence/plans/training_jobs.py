"""Model, PCA and end-to-end training jobs bound to a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import config
from cadence.functions.columns import feature_columns, strip_prefix
from cadence.operators import metrics, models, ranking, sampling, stats
from cadence.operators.pca import fit_pca
from cadence.plans import ingest, training
from cadence.session import job_dir
from cadence.sources import sinks, tables


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.track_features(spark, data_dir)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of the 8 leading components over all feature rows."""
    feats = _features(spark, data_dir)
    return fit_pca(feats, feature_columns(feats.columns)).explained_variance(spark)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of each feature in the 8 leading components."""
    feats = _features(spark, data_dir)
    return fit_pca(feats, feature_columns(feats.columns)).loadings(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row projected onto the 8 leading components."""
    feats = _features(spark, data_dir)
    pcs = fit_pca(feats, feature_columns(feats.columns))
    return pcs.project(feats).select("track_id", "liked", *pcs.component_names())


def pca_training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance explained by 8 components fitted on the training rows (those scored out of fold)."""
    feats = _features(spark, data_dir)
    cv_ids = tables.track_scores(spark, data_dir).filter(F.col("split") == "cv").select("track_id")
    # A left-semi join keeps each training row once; a NULL id matches nothing.
    train = feats.join(cv_ids, "track_id", "left_semi")
    pcs = fit_pca(train, feature_columns(feats.columns))
    return pcs.explained_variance(spark).withColumn("training_rows", F.lit(pcs.rows).cast("long"))


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = training.train_models(_features(spark, data_dir), model_names=(name,), with_cv=False)
    return run.scores.select("track_id", "liked", "like_probability", F.col("predicted_liked").cast("int"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced forest on 8 components; scores of the held-out test rows."""
    return _single_model(spark, data_dir, config.RANDOM_FOREST)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees on 8 components; scores of the held-out test rows."""
    return _single_model(spark, data_dir, config.BOOSTED_TREES)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold F1 of both models over 5 stratified folds of the training rows."""
    prepared = training.prepare(_features(spark, data_dir))
    return training.cross_validate(prepared)


def feature_importance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most important inputs (principal components) of the boosted model."""
    run = training.train_models(_features(spark, data_dir), model_names=(config.BOOSTED_TREES,), with_cv=False)
    rows = models.feature_importances(run.trained[config.BOOSTED_TREES], k)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def permutation_importance(
    spark: SparkSession, data_dir: str, repeats: int = 5, settings: models.BoostedSettings | None = None
) -> DataFrame:
    """How much the boosted model's test AUC falls when one audio feature's values are shuffled.

    Components hide which feature a model relies on; shuffled features pass
    through the same fitted components and trees, so the fall belongs to the
    feature itself. All shuffled copies are scored and ranked in one pass.
    """
    feats = _features(spark, data_dir)
    names = feature_columns(feats.columns)
    prepared = training.prepare(feats, keep=("track_id", "liked", *names))
    trained = training.fit(
        config.BOOSTED_TREES, prepared.train.drop(*names), prepared.inputs, settings=settings, counts=prepared.train_counts
    )
    test = prepared.test.drop(*prepared.inputs)
    shuffled = sampling.shuffled_values(test, "track_id", names, repeats).withColumn("feature", F.explode(F.array(*map(F.lit, names))))
    replaced = {n: F.when(F.col("feature") == n, F.col(f"shuffled.{n}")).otherwise(F.col(n)) for n in names}
    copies = shuffled.withColumns(replaced).drop("shuffled")
    every = copies.unionByName(test.withColumns({"feature": F.lit(""), "repeat": F.lit(0)}))
    scored = models.score(trained, prepared.pca.project(every))
    aucs = metrics.roc_auc(scored.select("feature", "repeat", "liked", "like_probability"), ("feature", "repeat"))
    mean = {r["feature"]: r["auc"] for r in aucs.groupBy("feature").agg(F.avg("auc").alias("auc")).collect()}
    baseline = mean.pop("")
    ranked = sorted(names, key=lambda n: (mean[n] - baseline, names.index(n)))
    rows = [(i, strip_prefix(n), baseline, baseline - mean[n]) for i, n in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "rank int, feature string, baseline_auc double, auc_drop double")


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("random_forest", T.StructType([T.StructField("f1", T.DoubleType()), T.StructField("auc_roc", T.DoubleType())])),
        T.StructField("boosted_trees", T.StructType([T.StructField("f1", T.DoubleType()), T.StructField("auc_roc", T.DoubleType())])),
        T.StructField("best_model", T.StringType()),
        T.StructField("significant_features", T.ArrayType(T.StringType())),
        T.StructField("pca_components", T.IntegerType()),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("cv_folds", T.IntegerType()),
    ]
)


def manifest(test_scores: DataFrame, tests: DataFrame) -> DataFrame:
    """One record: test F1 and AUC per model (4 places), the better model, significant features."""
    f1 = metrics.binary_f1(metrics.confusion_counts(test_scores))
    auc = metrics.roc_auc(test_scores)
    per_model = f1.join(auc.select("model", "auc"), "model", "left")

    def model_struct(name):
        return F.struct(
            F.bround(F.coalesce(F.max(F.when(F.col("model") == name, F.col("f1"))), F.lit(0.0)), 4).alias("f1"),
            F.bround(F.max(F.when(F.col("model") == name, F.col("auc"))), 4).alias("auc_roc"),
        )

    rf_f1 = F.coalesce(F.max(F.when(F.col("model") == config.RANDOM_FOREST, F.col("f1"))), F.lit(0.0))
    gb_f1 = F.coalesce(F.max(F.when(F.col("model") == config.BOOSTED_TREES, F.col("f1"))), F.lit(0.0))
    models_row = per_model.agg(
        model_struct(config.RANDOM_FOREST).alias("random_forest"),
        model_struct(config.BOOSTED_TREES).alias("boosted_trees"),
        F.when(gb_f1 >= rf_f1, F.lit(config.BOOSTED_TREES)).otherwise(F.lit(config.RANDOM_FOREST)).alias("best_model"),
    ).first()
    sig = [
        r["feature"]
        for r in tests.filter(F.col("significant")).orderBy(*stats.p_value_order()).select("feature").collect()
    ]
    spark = test_scores.sparkSession
    record = (
        models_row["random_forest"],
        models_row["boosted_trees"],
        models_row["best_model"],
        sig,
        config.PCA_COMPONENTS,
        float(config.TEST_SHARE),
        config.CV_FOLDS,
    )
    return spark.createDataFrame([record], MANIFEST_SCHEMA)


def run_manifest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Summary record of a training run from stored scores and the feature table, saved as JSON."""
    test = metrics.held_out(tables.track_scores(spark, data_dir), "test").persist()
    record = manifest(test, stats.welch_ttest(_features(spark, data_dir)))
    out = output_dir or job_dir(spark, "run_manifest", data_dir)
    sinks.write_json_record(record, out)
    return record


def recommend(feats: DataFrame, out: str, k: int = 100, settings: dict | None = None) -> DataFrame:
    """Tests features, trains and cross-validates both models, evaluates them and ranks recommendations.

    Writes the Welch t-tests and the top-k recommendations as CSV and the
    run manifest as JSON under `out`; prints cross-validated F1, the better
    model's per-class report and the variance explained, and writes them to `report`. `settings` may hold
    other model settings by model name. Returns the recommendations of the
    boosted model with their rank and track id.
    """
    spark = feats.sparkSession
    tests = stats.welch_ttest(feats).persist()
    sinks.write_csv_report(tests, f"{out}/hypothesis_tests", order_by=stats.p_value_order(), drop=["position"])

    keep = ("track_id", "liked", "track_name", "artists", "track_genre", "engagement_score", "popularity")
    run = training.train_models(feats, keep=keep, settings=settings)
    variance = run.prepared.pca.explained_variance(spark)
    folds = run.cv.select("model", "mean_f1", "std_f1").distinct().collect()

    scores = run.scores
    record = manifest(scores, tests)
    tests.unpersist()
    sinks.write_json_record(record, f"{out}/run_manifest")
    best = record.first()["best_model"]
    report = metrics.classification_report(metrics.confusion_counts(scores.filter(F.col("model") == best)))

    liked = ranking.select_class(scores.filter(F.col("model") == config.BOOSTED_TREES), "predicted_liked", 1)
    figures = {
        "variance_explained": [r.cumulative_ratio for r in variance.collect()],
        "cross_validated_f1": {r.model: {"mean": r.mean_f1, "deviation": r.std_f1} for r in folds},
        "best_model": best,
        "classification_report": [r.asDict() for r in report.collect()],
        "boosted_trees_predict_liked": liked.count(),
    }
    sinks.write_report(spark, figures, f"{out}/report")
    top = ranking.top_k(liked, k, ranking.engagement_order())
    listing = top.select(F.col("rank").cast("int"), "track_id", *config.RECOMMENDATION_COLUMNS)
    table = _save_parquet(listing, f"{out}/top_recommendations_table")
    saved = spark.read.parquet(table).orderBy("rank")
    sinks.write_csv_report(saved, f"{out}/top_recommendations", order_by=["rank"], drop=["rank", "track_id"])
    return saved


def train_and_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 100, settings: dict | None = None
) -> DataFrame:
    """The whole training run on the stored feature table; returns the top k recommendations."""
    out = output_dir or job_dir(spark, "train_and_recommend", data_dir)
    return recommend(_features(spark, data_dir), out, k, settings).select(*config.RECOMMENDATION_COLUMNS)


def deliveries_to_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 100, settings: dict | None = None
) -> DataFrame:
    """Raw deliveries to ranked recommendations: writes the feature table, then trains on what was written."""
    out = output_dir or job_dir(spark, "deliveries_to_recommendations", data_dir)
    report = ingest.ingest_rows(spark, tables.track_rows(spark, data_dir), f"{out}/features")
    feats = spark.read.schema(tables.TRACK_FEATURES_SCHEMA).parquet(report.path)
    return recommend(feats, out, k, settings)


def _save_parquet(df: DataFrame, path: str) -> str:
    sinks.write_parquet(df, path)
    return path
