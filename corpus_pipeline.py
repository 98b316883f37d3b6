"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode a corpus.

Each stage takes (spark, docs, data_dir), where docs are the documents that
the stage before kept, and returns a DataFrame; all but the last return the
columns of documents. `run` writes each stage's result as a Parquet table to
the shared folder and reads it again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import byte_bpe, decontamination, quality_classifier, secrets, simhash
from cadence.llm.common import read_table
from cadence.session import job_dir, materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality_classifier.learn_quality(docs, read_table(spark, data_dir, "labels", "doc_id", "quality"))
    scored = quality_classifier.score_texts(docs, model)
    return scored.where(F.col("score") >= quality_classifier.ACCEPTED_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates.

    Every row gets a key of its own, so different texts under one id stay, and
    copies without an id are found. The keys are written with the rows, as a
    repeated task could give others.
    """
    keyed = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    copies = simhash.near_duplicates(keyed, "_row").where("id != component_id")
    return keyed.join(copies, keyed["_row"] == copies["id"], "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = decontamination.find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("overlaps") == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts a mask in the place of every secret, and counts the characters anew."""
    masked = secrets.redact(secrets.find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the byte at which each token begins."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), byte_bpe.read_rank_lines())
    return encoded.drop("text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", mask_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    folder = f"{job_dir(spark, 'corpus_pipeline', data_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
