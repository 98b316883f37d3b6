"""Streaming jobs over delivered catalogue rows.

Both jobs read delivery rows as a file stream with a declared schema and
keep their progress in a checkpoint under the shared folder, so a stopped
job resumes from the last committed micro-batch. Results are tables that
the jobs keep current batch by batch:

* stream_upsert_tracks keeps, per track id, the valid listing latest by
  (delivered_at, source_file, line_no). Each micro-batch is reduced to its
  latest valid row per track and merged into the table with the
  keep-the-later-row policy, so late or out-of-order files are handled and
  a replayed batch changes nothing.
* stream_file_funnel counts, per delivery file, rows received, failing and
  passing validation. The counts are a stateful streaming aggregation
  (Spark's state store, checkpointed with the stream); each batch's updated
  totals replace the stored rows, so no row is counted twice on resume.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import config
from cadence.functions.columns import any_missing, in_valid_range, parse_whole_number
from cadence.operators.cleaning import last_per_key
from cadence.session import job_dir
from cadence.sources import tables
from cadence.streaming.merge import merge_into, read_table

DEFAULT_BUCKETS = 64

# Files per micro-batch: enough to amortise a batch's fixed cost over many
# small delivery files, few enough to keep each merge small.
FILES_PER_TRIGGER = 32

FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received", T.LongType()),
        T.StructField("invalid", T.LongType()),
        T.StructField("first_delivered_at", T.TimestampType()),
        T.StructField("last_delivered_at", T.TimestampType()),
    ]
)


def stream_rows(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Delivery rows as a stream, up to `files_per_trigger` files per micro-batch.

    `path` is a folder of Parquet files, searched recursively (landing
    folders are usually nested by date); a single local file is streamed
    through its parent folder with a file-name filter.
    """
    reader = (
        spark.readStream.schema(tables.TRACK_ROWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
    )
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        return reader.parquet(os.path.dirname(path))
    return reader.option("recursiveFileLookup", True).parquet(path)


def invalid_flag(required: Sequence[str] = config.REQUIRED_COLUMNS):
    """True when a row is incomplete, mistyped or out of range."""
    pop = parse_whole_number("popularity")
    missing = any_missing(required, config.AUDIO_FEATURES)
    return missing | pop.isNull() | ~in_valid_range(popularity=pop)


def valid_rows(df: DataFrame, key: str = "track_id") -> DataFrame:
    """Rows with a key that pass every cleaning rule; popularity typed as int."""
    ok = df.filter(F.col(key).isNotNull() & ~invalid_flag())
    return ok.withColumn("popularity", parse_whole_number("popularity"))


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def upsert_latest_listings(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    buckets: int = DEFAULT_BUCKETS,
    files_per_trigger: int = FILES_PER_TRIGGER,
    order: Sequence[str] = config.DELIVERY_ORDER,
) -> None:
    """Runs the upsert stream over all files available now, then stops."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = last_per_key(valid_rows(batch), "track_id", order)
        merge_into(latest, table_path, "track_id", buckets, order=order)

    builder = stream_rows(spark, source_path, files_per_trigger).writeStream.foreachBatch(merge)
    _run(builder, checkpoint_path)


def file_funnel_stream(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    buckets: int = DEFAULT_BUCKETS,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Runs the per-file funnel stream over all files available now, then stops."""
    counts = stream_rows(spark, source_path, files_per_trigger).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(invalid_flag()).alias("invalid"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, table_path, "source_file", buckets, order=None)

    builder = counts.writeStream.outputMode("update").foreachBatch(replace)
    _run(builder, checkpoint_path)


def stream_upsert_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """The clean catalogue kept current from streamed delivery rows; returns the table.

    `buckets` fixes the table's hash layout on its first run; size it so a
    bucket is about one file (table size / 128 MB).
    """
    source = tables.table_path(data_dir, "track_rows")
    out = output_dir or job_dir(spark, "stream_upsert_tracks", source)
    table, checkpoint = os.path.join(out, "table"), os.path.join(out, "checkpoint")
    upsert_latest_listings(spark, source, table, checkpoint, buckets=buckets)
    return read_table(tables.CLEAN_TRACK_ROWS_SCHEMA, table, spark)


def stream_file_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Per delivery file: rows received, invalid and valid, from a stream; returns the table."""
    source = tables.table_path(data_dir, "track_rows")
    out = output_dir or job_dir(spark, "stream_file_funnel", source)
    table, checkpoint = os.path.join(out, "table"), os.path.join(out, "checkpoint")
    file_funnel_stream(spark, source, table, checkpoint, buckets=buckets)
    stored = read_table(FUNNEL_SCHEMA, table, spark)
    return stored.select(
        "source_file",
        F.col("received").cast("long"),
        F.col("invalid").cast("long"),
        (F.col("received") - F.col("invalid")).cast("long").alias("valid"),
        "first_delivered_at",
        "last_delivered_at",
    )


# DuckDB reference SQL over a `track_rows` view.
_VALID_SQL = """
SELECT * REPLACE (TRY_CAST(trim(popularity) AS INTEGER) AS popularity)
FROM track_rows
WHERE track_name IS NOT NULL AND popularity IS NOT NULL
  AND danceability IS NOT NULL AND NOT isnan(danceability) AND energy IS NOT NULL AND NOT isnan(energy)
  AND loudness IS NOT NULL AND NOT isnan(loudness) AND speechiness IS NOT NULL AND NOT isnan(speechiness)
  AND acousticness IS NOT NULL AND NOT isnan(acousticness)
  AND instrumentalness IS NOT NULL AND NOT isnan(instrumentalness)
  AND liveness IS NOT NULL AND NOT isnan(liveness) AND valence IS NOT NULL AND NOT isnan(valence)
  AND tempo IS NOT NULL AND NOT isnan(tempo)
  AND regexp_full_match(trim(popularity), '-?[0-9]+') AND TRY_CAST(trim(popularity) AS INTEGER) IS NOT NULL
  AND tempo > 0 AND loudness BETWEEN -60 AND 0
  AND TRY_CAST(trim(popularity) AS INTEGER) BETWEEN 0 AND 100
"""

STREAM_UPSERT_TRACKS_SQL = f"""
SELECT * FROM ({_VALID_SQL}) WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1
"""

STREAM_FILE_FUNNEL_SQL = f"""
WITH v AS (SELECT source_file, count(*) AS valid FROM ({_VALID_SQL}) GROUP BY source_file)
SELECT r.source_file, count(*) AS received, count(*) - coalesce(any_value(v.valid), 0) AS invalid,
       coalesce(any_value(v.valid), 0) AS valid,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM track_rows r LEFT JOIN v USING (source_file)
GROUP BY r.source_file
"""
