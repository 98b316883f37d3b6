"""Keyed merges of micro-batches into a Parquet table.

A table is split into buckets by a hash of its key. A merge reads only the
buckets that its batch touches, keeps one row per key, and writes those
buckets into a new folder. A manifest says which folder holds each bucket.
Adding one file to it publishes the merge in a single step, so a merge that
stops half-way changes nothing, and a replayed batch finds the table as it
was. Replaced folders stay for readers that still use them and for the
storage's retention policy.

Two policies exist: keep the row that is latest in a given order (so a
stored row is replaced only by a later one), or let the batch replace
stored rows (for running totals kept by Spark's state store). Both are
idempotent: applying the same batch twice leaves the table unchanged.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
MANIFEST_SCHEMA = "version bigint, buckets int, bucket int, folder string"


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, path: str) -> tuple[int, int | None, dict[int, str]]:
    """The latest published version, its number of buckets, and the folder of each bucket."""
    try:
        published = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(path, "manifest"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None, {}
    latest = published.agg(F.max("version")).first()[0]
    rows = published.where(F.col("version") == latest).collect()
    return latest or 0, rows[0]["buckets"] if rows else None, {r["bucket"]: r["folder"] for r in rows}


def _read_buckets(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(os.path.join(path, f) for f in folders))


def read_table(schema: T.StructType, path: str, spark: SparkSession) -> DataFrame:
    """The published rows of the table, or none before the first merge."""
    return _read_buckets(spark, path, schema, sorted(_manifest(spark, path)[2].values()))


def merge_into(
    updates: DataFrame,
    path: str,
    key: str,
    buckets: int,
    order: Sequence[str] | None = None,
) -> int:
    """Merges `updates` into the table at `path`; returns the number of buckets rewritten.

    With `order`, each key keeps its row latest in that order (ties keep
    the stored row); without it, update rows replace stored rows. The first
    merge fixes the table's number of buckets; later ones keep to it.
    """
    spark = updates.sparkSession
    version, stored_buckets, folders = _manifest(spark, path)
    buckets = stored_buckets or buckets
    tagged = updates.withColumn(BUCKET, bucket_of(key, buckets)).withColumn("_src", F.lit(1)).persist()
    touched = sorted(r[BUCKET] for r in tagged.select(BUCKET).distinct().collect())
    if not touched:
        tagged.unpersist()
        return 0
    current = _read_buckets(spark, path, updates.schema, [folders[b] for b in touched if b in folders])
    current = current.withColumn(BUCKET, bucket_of(key, buckets)).withColumn("_src", F.lit(0))
    # Hash-partitioning on the bucket also clusters by (bucket, key), so the
    # window below needs no further shuffle and each bucket is written by
    # one task.
    both = current.unionByName(tagged).repartition(len(touched), BUCKET)
    if order:
        rank = [F.col(c).desc_nulls_last() for c in order] + [F.col("_src").asc()]
    else:
        rank = [F.col("_src").desc()]
    pick = F.row_number().over(Window.partitionBy(BUCKET, key).orderBy(*rank))
    merged = both.withColumn("_pick", pick).filter(F.col("_pick") == 1).drop("_pick", "_src")
    folder = f"data/{uuid.uuid4().hex}"
    merged.write.partitionBy(BUCKET).parquet(os.path.join(path, folder))
    tagged.unpersist()
    publish(spark, path, version + 1, buckets, folders | {b: f"{folder}/{BUCKET}={b}" for b in touched})
    return len(touched)


def publish(spark: SparkSession, path: str, version: int, buckets: int, folders: dict[int, str]) -> None:
    """Makes a version the table's current one by adding one file to the manifest."""
    rows = [(version, buckets, bucket, folder) for bucket, folder in sorted(folders.items())]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
    manifest.write.mode("append").parquet(os.path.join(path, "manifest"))
