"""Declared schemas and readers for the catalogue tables.

Readers never infer a schema: they declare it, so a delivery with a
surprising column type fails loudly instead of silently changing types, and
Spark does not scan data to guess. Parquet readers select the declared
columns, which prunes the scan to what the caller needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence import config


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


_D = T.DoubleType()
_S = T.StringType()

# Raw catalogue rows as delivered: popularity is still text.
TRACK_ROWS_SCHEMA = _fields(
    ("track_id", _S),
    ("artists", _S),
    ("album_name", _S),
    ("track_name", _S),
    ("popularity", _S),
    ("duration_ms", T.LongType()),
    ("explicit", T.BooleanType()),
    *[(f, _D) for f in config.AUDIO_FEATURES],
    ("track_genre", _S),
    ("source_file", _S),
    ("line_no", T.IntegerType()),
    ("delivered_at", T.TimestampType()),
)

# Clean catalogue rows: the raw columns with popularity typed as int.
CLEAN_TRACK_ROWS_SCHEMA = T.StructType(
    [T.StructField(f.name, T.IntegerType() if f.name == "popularity" else f.dataType, True) for f in TRACK_ROWS_SCHEMA.fields]
)

# Raw text of delivery CSV files, one row per line.
TRACK_CSV_LINES_SCHEMA = _fields(
    ("source_file", _S),
    ("line_no", T.IntegerType()),
    ("line", _S),
)

# The standardised feature table handed to training.
TRACK_FEATURES_SCHEMA = _fields(
    ("track_id", _S),
    ("liked", T.IntegerType()),
    ("engagement_score", _D),
    ("popularity", T.IntegerType()),
    ("track_name", _S),
    *[(config.FEATURE_PREFIX + f, _D) for f in config.MODEL_FEATURES],
    ("artists", _S),
    ("track_genre", _S),
)

# Model predictions for held-out tracks.
TRACK_SCORES_SCHEMA = _fields(
    ("track_id", _S),
    ("model", _S),
    ("split", _S),
    ("fold", T.IntegerType()),
    ("liked", T.IntegerType()),
    ("like_probability", _D),
)

SCHEMAS = {
    "track_rows": TRACK_ROWS_SCHEMA,
    "track_csv_lines": TRACK_CSV_LINES_SCHEMA,
    "track_features": TRACK_FEATURES_SCHEMA,
    "track_scores": TRACK_SCORES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet with a declared schema, keeping the declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one of the catalogue tables from a data folder by name."""
    return read_parquet_table(spark, table_path(data_dir, name), SCHEMAS[name])


def track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_rows")


def track_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_csv_lines")


def track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_features")


def track_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_scores")
