"""Cleaning of raw catalogue rows: completeness, typing, deduplication, ranges.

The clean table is built in the order the catalogue job defines: rows with
a missing title, popularity or audio feature go first, then rows whose
popularity is not a whole number; one listing per track id survives (the
earliest delivered); only then are ranges checked, so an invalid survivor
is dropped rather than replaced by another listing of its track.

Deduplication keeps the first row per key by delivery order with
`row_number() = 1`, which Spark executes with a map-side group limit
before the shuffle, so a track id holding a large share of rows is reduced
to one row per map task before it moves and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import config
from cadence.functions.columns import any_missing, clamp_whole_number, in_valid_range, parse_whole_number


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def missing_flag(df: DataFrame, required: Sequence[str] = config.REQUIRED_COLUMNS) -> Column:
    """True when any required column is NULL, or NaN for float columns."""
    return any_missing(required, _double_columns(df))


def drop_missing(df: DataFrame, required: Sequence[str] = config.REQUIRED_COLUMNS) -> DataFrame:
    """Keeps rows whose required columns are all present (not NULL, not NaN)."""
    return df.filter(~missing_flag(df, required))


def parse_popularity(df: DataFrame, column: str = "popularity") -> DataFrame:
    """Types popularity text as int, dropping rows that are not whole numbers.

    Ranges are not checked here; -1 and 101 survive.
    """
    parsed = df.withColumn(column, parse_whole_number(column))
    return parsed.filter(F.col(column).isNotNull())


def _popularity_as_int(df: DataFrame, column: str) -> DataFrame:
    if isinstance(df.schema[column].dataType, T.StringType):
        return df.withColumn(column, parse_whole_number(column))
    return df


def range_filter(df: DataFrame, popularity: str = "popularity") -> DataFrame:
    """Keeps rows with tempo > 0, loudness in [-60, 0], popularity in [0, 100].

    Text popularity is parsed first; NULL, NaN or unparsable values fail.
    """
    typed = _popularity_as_int(df, popularity)
    return typed.filter(in_valid_range(popularity=popularity))


def _pick_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def first_per_key(
    df: DataFrame,
    key: str = "track_id",
    order: Sequence[str] = config.DELIVERY_ORDER,
) -> DataFrame:
    """One row per key value (NULL keys form one group): the row first in `order`.

    Written as `row_number() = 1`, which Spark plans with a partial
    WindowGroupLimit before the shuffle: each map task keeps only its first
    row per key, so a key holding a large share of rows is reduced before
    it moves, and the sort runs on the key and order columns only.
    """
    return _pick_per_key(df, key, [F.col(c).asc_nulls_first() for c in order])


def last_per_key(
    df: DataFrame,
    key: str = "track_id",
    order: Sequence[str] = config.DELIVERY_ORDER,
) -> DataFrame:
    """One row per key value: the row last in `order` (same plan as first_per_key)."""
    return _pick_per_key(df, key, [F.col(c).desc_nulls_last() for c in order])


def typed_rows(df: DataFrame, required: Sequence[str] = config.REQUIRED_COLUMNS) -> DataFrame:
    """Complete rows with a whole-number popularity, popularity typed as int."""
    typed = drop_missing(df, required).withColumn("popularity", clamp_whole_number("popularity"))
    return typed.filter(F.col("popularity").isNotNull())


def clean_tracks(
    df: DataFrame,
    key: str = "track_id",
    order: Sequence[str] = config.DELIVERY_ORDER,
    required: Sequence[str] = config.REQUIRED_COLUMNS,
) -> DataFrame:
    """Raw catalogue rows to one clean row per track id.

    Complete and typed rows are deduplicated to the first delivered listing
    per track id; the survivor must then lie in the valid ranges. Without
    a key column the deduplication is skipped.
    """
    typed = typed_rows(df, required)
    deduped = first_per_key(typed, key, order) if key in df.columns else typed
    return range_filter(deduped)


def dedup_exact_copies(df: DataFrame, line_key: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per delivered file line; rows equal in the line key are copies."""
    return df.dropDuplicates(list(line_key))


def quarantine_reasons(
    df: DataFrame,
    key: str = "track_id",
    order: Sequence[str] = config.DELIVERY_ORDER,
    required: Sequence[str] = config.REQUIRED_COLUMNS,
    line_key: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """Every raw row that cleaning rejects, with the first rule it breaks.

    Reasons, in order: 'missing', 'bad_popularity', 'duplicate' (a typed row
    that is not the kept listing of its track, including extra copies of
    the kept line) and 'out_of_range' (the kept listing fails the ranges).
    Rejected rows plus clean rows give back all raw rows. All raw columns
    are kept, plus `reason`.

    One pass: each row is joined (NULL-safe, left) to its track's kept
    listing, found with the map-side-limited first_per_key, and copies of
    a line are numbered by a window over the near-unique line key, so no
    window ever holds all listings of a hot track id.
    """
    columns = df.columns
    missing = missing_flag(df, required)
    pop = clamp_whole_number("popularity")
    flagged = df.withColumn("_missing", missing).withColumn("_pop", pop)
    typed = flagged.filter(~F.col("_missing") & F.col("_pop").isNotNull())
    winners = first_per_key(typed.select(key, *order), key, order).select(
        F.col(key).alias("_wkey"), *[F.col(c).alias(f"_w_{c}") for c in order]
    )
    copy_no = F.row_number().over(Window.partitionBy(*line_key).orderBy(F.lit(1)))
    numbered = flagged.withColumn("_copy", copy_no)
    joined = numbered.join(winners, numbered[key].eqNullSafe(winners["_wkey"]), "left")
    is_kept_line = F.lit(True)
    for c in order:
        is_kept_line = is_kept_line & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    reason = (
        F.when(F.col("_missing"), F.lit("missing"))
        .when(F.col("_pop").isNull(), F.lit("bad_popularity"))
        .when(~is_kept_line | (F.col("_copy") > 1), F.lit("duplicate"))
        .when(~in_valid_range(popularity=F.col("_pop")), F.lit("out_of_range"))
    )
    return joined.select(*columns, reason.alias("reason")).filter(F.col("reason").isNotNull())


def row_funnel(
    df: DataFrame,
    key: str = "track_id",
    order: Sequence[str] = config.DELIVERY_ORDER,
    required: Sequence[str] = config.REQUIRED_COLUMNS,
) -> DataFrame:
    """Row counts per cleaning stage: raw, complete, typed, deduplicated, clean.

    One shuffle: rows are first reduced per track id (raw, complete and typed
    counts, and whether the kept typed listing is in range), then summed.
    """
    missing = missing_flag(df, required)
    pop = clamp_whole_number("popularity")
    typed = ~missing & pop.isNotNull()
    order_struct = F.struct(*[F.col(c) for c in order])
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~missing).alias("complete"),
        F.count_if(typed).alias("typed"),
        F.min_by(
            F.when(typed, in_valid_range(popularity=pop)),
            F.when(typed, order_struct),
        ).alias("kept_in_range"),
    )
    totals = per_key.agg(
        F.sum("raw").alias("raw"),
        F.sum("complete").alias("complete"),
        F.sum("typed").alias("typed"),
        F.count_if(F.col("typed") > 0).alias("deduplicated"),
        F.count_if(F.col("kept_in_range")).alias("clean"),
    )
    stages = ["raw", "complete", "typed", "deduplicated", "clean"]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("stage"),
                F.lit(i + 1).alias("stage_order"),
                F.coalesce(F.col(name), F.lit(0)).cast("long").alias("rows"),
                (
                    F.lit(0).cast("long")
                    if i == 0
                    else (F.coalesce(F.col(stages[i - 1]), F.lit(0)) - F.coalesce(F.col(name), F.lit(0))).cast("long")
                ).alias("dropped"),
            )
            for i, name in enumerate(stages)
        ]
    )
    return totals.select(F.inline(rows))


# DuckDB reference SQL over a `track_rows` view, one constant per query.
_AUDIO = ("danceability", "energy", "loudness", "speechiness", "acousticness",
          "instrumentalness", "liveness", "valence", "tempo")
COMPLETE_PREDICATE_SQL = " AND ".join(
    ["track_name IS NOT NULL", "popularity IS NOT NULL"]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in _AUDIO]
)
DIGITS_SQL = "regexp_full_match(trim(popularity), '-?[0-9]+')"
WHOLE_NUMBER_SQL = f"{DIGITS_SQL} AND TRY_CAST(trim(popularity) AS INTEGER) IS NOT NULL"
RANGE_PREDICATE_SQL = (
    "tempo > 0 AND NOT isnan(tempo) AND loudness BETWEEN -60 AND 0 AND NOT isnan(loudness) "
    "AND popularity BETWEEN 0 AND 100"
)

DROP_MISSING_TRACKS_SQL = f"SELECT * FROM track_rows WHERE {COMPLETE_PREDICATE_SQL}"

PARSE_POPULARITY_SQL = f"""
SELECT * REPLACE (TRY_CAST(trim(popularity) AS INTEGER) AS popularity)
FROM track_rows WHERE {WHOLE_NUMBER_SQL}
"""

DEDUP_TRACKS_SQL = """
SELECT * FROM track_rows
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY delivered_at, source_file, line_no) = 1
"""

RANGE_FILTER_TRACKS_SQL = f"""
SELECT * FROM (
  SELECT * REPLACE (CASE WHEN {WHOLE_NUMBER_SQL} THEN TRY_CAST(trim(popularity) AS INTEGER) END AS popularity)
  FROM track_rows
) WHERE {RANGE_PREDICATE_SQL}
"""

DEDUP_EXACT_COPIES_SQL = """
SELECT * FROM track_rows QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1
"""

TYPED_ROWS_SQL = f"""
SELECT * REPLACE (TRY_CAST(trim(popularity) AS INTEGER) AS popularity)
FROM track_rows WHERE {COMPLETE_PREDICATE_SQL} AND {DIGITS_SQL}
"""

CLEAN_TRACKS_SQL = f"""
SELECT * FROM ({TYPED_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY delivered_at, source_file, line_no) = 1
  AND {RANGE_PREDICATE_SQL}
"""

ROW_FUNNEL_SQL = f"""
WITH typed AS ({TYPED_ROWS_SQL}),
kept AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY delivered_at, source_file, line_no) = 1
),
c AS (
  SELECT (SELECT count(*) FROM track_rows) AS raw,
         (SELECT count(*) FROM track_rows WHERE {COMPLETE_PREDICATE_SQL}) AS complete,
         (SELECT count(*) FROM typed) AS typed,
         (SELECT count(*) FROM kept) AS deduplicated,
         (SELECT count(*) FROM kept WHERE {RANGE_PREDICATE_SQL}) AS clean
)
SELECT * FROM (
  SELECT 'raw' AS stage, 1 AS stage_order, raw AS rows, 0 AS dropped FROM c
  UNION ALL SELECT 'complete', 2, complete, raw - complete FROM c
  UNION ALL SELECT 'typed', 3, typed, complete - typed FROM c
  UNION ALL SELECT 'deduplicated', 4, deduplicated, typed - deduplicated FROM c
  UNION ALL SELECT 'clean', 5, clean, deduplicated - clean FROM c
)
"""

QUARANTINE_INVALID_TRACKS_SQL = f"""
WITH flagged AS (
  SELECT *, NOT ({COMPLETE_PREDICATE_SQL}) AS missing,
         ({COMPLETE_PREDICATE_SQL}) AND NOT ({DIGITS_SQL}) AS bad_pop
  FROM track_rows
), typed AS (
  SELECT * REPLACE (TRY_CAST(trim(popularity) AS INTEGER) AS popularity),
         row_number() OVER (PARTITION BY track_id ORDER BY delivered_at, source_file, line_no) AS rn
  FROM flagged WHERE NOT missing AND NOT bad_pop
)
SELECT source_file, line_no, track_id, CASE WHEN missing THEN 'missing' ELSE 'bad_popularity' END AS reason
FROM flagged WHERE missing OR bad_pop
UNION ALL
SELECT source_file, line_no, track_id, 'duplicate' FROM typed WHERE rn > 1
UNION ALL
SELECT source_file, line_no, track_id, 'out_of_range' FROM typed WHERE rn = 1 AND NOT (coalesce({RANGE_PREDICATE_SQL}, false))
"""
