"""Audits of raw rows and of the feature table.

Each audit is a single aggregation (or two, where a per-key reduction must
come first) that returns a small table; none of them collects rows to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import config
from cadence.functions.columns import feature_columns, liked_label


def null_audit(df: DataFrame) -> DataFrame:
    """One row per column: NULL count, NaN count (float columns), total and missing share."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    kinds = []
    for i, f in enumerate(df.schema.fields):
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        aggs.append((F.count_if(F.isnan(f.name)) if is_float else F.lit(0).cast("long")).alias(f"_x{i}"))
        kinds.append(f.name)
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_n{i}").cast("long").alias("null_count"),
                F.col(f"_x{i}").cast("long").alias("nan_count"),
                F.col("_total").cast("long").alias("total"),
                F.try_divide(F.col(f"_n{i}") + F.col(f"_x{i}"), F.col("_total").cast("double")).alias("missing_share"),
            )
            for i, name in enumerate(kinds)
        ]
    )
    return wide.select(F.inline(entries))


def ingest_audit(clean: DataFrame, threshold: int = config.LIKED_THRESHOLD) -> DataFrame:
    """Counts and shares of liked and not-liked clean rows, and NULLs in label inputs."""
    liked = liked_label("popularity", threshold) if "liked" not in clean.columns else F.col("liked")
    audited = clean.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(liked == 1).alias("liked"),
        F.count_if(liked.isNull()).alias("null_liked"),
        F.count_if(F.col("energy").isNull()).alias("null_energy"),
        F.count_if(F.col("danceability").isNull()).alias("null_danceability"),
    )
    total = F.col("total").cast("double")
    return audited.select(
        F.col("total").cast("long").alias("total"),
        F.col("liked").cast("long").alias("liked"),
        (F.col("total") - F.col("liked")).cast("long").alias("not_liked"),
        F.try_divide(F.lit(100.0) * F.col("liked"), total).alias("liked_pct"),
        F.try_divide(F.lit(100.0) * (F.col("total") - F.col("liked")), total).alias("not_liked_pct"),
        F.col("null_liked").cast("long").alias("null_liked"),
        F.col("null_energy").cast("long").alias("null_energy"),
        F.col("null_danceability").cast("long").alias("null_danceability"),
    )


def repeated_keys(
    df: DataFrame,
    key: str = "track_id",
    genre: str = "track_genre",
    popularity: str = "popularity",
    delivered_at: str = "delivered_at",
) -> DataFrame:
    """Keys listed on two or more rows, with how their listings differ."""
    columns = df.columns
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.struct(*[F.col(c) for c in columns])).alias("distinct_rows"),
        F.count_distinct(genre).alias("distinct_genres"),
        F.count_distinct(popularity).alias("distinct_popularity"),
        F.min(delivered_at).alias("first_delivered_at"),
        F.max(delivered_at).alias("last_delivered_at"),
    )
    return grouped.filter(F.col("listings") >= 2).select(
        key,
        F.col("listings").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("distinct_genres").cast("long"),
        F.col("distinct_popularity").cast("long"),
        "first_delivered_at",
        "last_delivered_at",
    )


def normalise_label(c: str) -> F.Column:
    """Trims Unicode white space at both ends, then lower-cases."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def text_variants(df: DataFrame, column: str = "track_genre") -> DataFrame:
    """Normal forms shared by two or more distinct stored values of a text column.

    Rows are first counted per stored value (a small table after partial
    aggregation), then grouped by normal form.
    """
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    grouped = per_value.groupBy(normalise_label(column).alias("genre")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        F.sort_array(F.collect_list(column)).alias("variant_values"),
    )
    return grouped.filter(F.col("variants") >= 2).select(
        "genre", F.col("variants").cast("long"), F.col("rows").cast("long"), "variant_values"
    )


def class_balance(df: DataFrame, label: str = "liked") -> DataFrame:
    """Rows and share per label value present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("tracks"))
    # The window runs over the aggregated table: one row per label value.
    total = F.sum("tracks").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        label,
        F.col("tracks").cast("long"),
        total.cast("long").alias("total"),
        (F.col("tracks") / total).alias("share"),
    )


def class_balance_by_group(df: DataFrame, group: str = "track_genre", label: str = "liked") -> DataFrame:
    """Rows, liked rows and liked share per group value (NULLs form one group)."""
    return (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias("tracks"), F.count_if(F.col(label) == 1).alias("liked"))
        .select(
            group,
            F.col("tracks").cast("long"),
            F.col("liked").cast("long"),
            (F.col("liked") / F.col("tracks")).alias("liked_share"),
        )
    )


def artist_summary(clean: DataFrame, artists: str = "artists", separator: str = ";") -> DataFrame:
    """Per credited artist: clean tracks, liked tracks, liked share, mean popularity and engagement.

    The artists text is split on the separator and each name trimmed;
    empty names are skipped, and an artist named twice on a track counts once. The engagement mean is accumulated exactly, as
    a decimal, so it does not depend on summation order. Grouping by artist
    is a hash aggregation with
    map-side partial aggregation, so an artist credited on a large share
    of tracks is summed within each task before the shuffle.
    """
    names = F.transform(F.split(F.col(artists), F.lit(separator), -1), lambda name: F.trim(name))
    credited = clean.select(
        F.explode(F.array_distinct(names)).alias("artist"), "popularity", "engagement_score", "liked"
    ).filter(F.col("artist") != "")
    return credited.groupBy("artist").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.count_if(F.col("liked") == 1).cast("long").alias("liked"),
        (F.count_if(F.col("liked") == 1) / F.count(F.lit(1))).alias("liked_share"),
        F.avg("popularity").alias("mean_popularity"),
        # Summed as an exact decimal: scores lie on a fine grid, so float
        # summation order would otherwise show in the last digits.
        F.avg(F.col("engagement_score").cast("decimal(24,12)")).cast("double").alias("mean_engagement"),
    )


PATH_DATE_PATTERN = r"(\d{4}/\d{2}/\d{2})"
# The running number at the end of a delivery file's name, before its extension.
SEQUENCE_PATTERN = r"(\d+)[^/\d]*$"


def delivery_timeliness(df: DataFrame, file_col: str = "source_file", time_col: str = "delivered_at") -> DataFrame:
    """Per delivery file: rows, first and last delivery, and whether it landed out of order.

    Files are ordered by the running number at the end of their name (files
    without one come first), then by path. A file landed out of order when
    its first delivery is earlier than the latest first delivery of any file
    before it in that order. Deduplication keeps a track's earliest
    delivery, so rows of such files can win over listings that were
    delivered in sequence. Rows are reduced to one per file first; the
    running maximum uses buckets of 1,024 sequence numbers.
    """
    from cadence.operators.ordering import running_max_before

    files = df.groupBy(file_col).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min(time_col).alias("first_delivered_at"),
        F.max(time_col).alias("last_delivered_at"),
    )
    digits = F.regexp_extract(F.col(file_col), SEQUENCE_PATTERN, 1)
    path_date = F.to_date(F.try_to_timestamp(F.regexp_extract(F.col(file_col), PATH_DATE_PATTERN, 1), F.lit("yyyy/MM/dd")))
    files = files.withColumn("sequence", F.when(digits != "", digits.try_cast("long"))).withColumn("path_date", path_date)
    bucket = F.coalesce(F.floor(F.col("sequence") / 1024), F.lit(-1)).cast("long")
    order = [F.col("sequence").asc_nulls_first(), F.col(file_col).asc()]
    ranked = running_max_before(files, bucket, order, "first_delivered_at", "latest_earlier_delivery")
    return ranked.select(
        file_col,
        "sequence",
        "path_date",
        "rows",
        "first_delivered_at",
        "last_delivered_at",
        "latest_earlier_delivery",
        F.coalesce(F.col("first_delivered_at") < F.col("latest_earlier_delivery"), F.lit(False)).alias("out_of_order"),
    )


class FeatureTableInvalid(ValueError):
    """The feature table breaks a rule that training relies on."""


def validate_feature_table(
    df: DataFrame,
    key: str = "track_id",
    label: str = "liked",
    threshold: int = config.LIKED_THRESHOLD,
) -> DataFrame:
    """One row of hand-off checks: size, balance, label consistency, missing features, ids.

    Rows are reduced per key first, so repeated ids are counted in the same
    shuffle as everything else.
    """
    feats = feature_columns(df.columns)
    if feats:
        missing = F.lit(False)
        for c in feats:
            missing = missing | F.col(c).isNull() | F.isnan(c)
    else:
        missing = F.lit(False)
    expected = liked_label("popularity", threshold)
    mismatch = F.col(label).isNull() | (F.col(label) != expected)
    out_of_range = F.col("popularity").isNull() | (F.col("popularity") < 0) | (F.col("popularity") > 100)
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("liked_n"),
        F.count_if(mismatch).alias("mismatch_n"),
        F.count_if(missing).alias("missing_n"),
        F.count_if(out_of_range).alias("range_n"),
    )
    totals = per_key.agg(
        F.sum("n").alias("rows"),
        F.sum("liked_n").alias("liked_rows"),
        F.sum("mismatch_n").alias("label_mismatch"),
        F.sum("missing_n").alias("missing_features"),
        F.sum("range_n").alias("popularity_out_of_range"),
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_track_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") >= 2)).alias("repeated_track_ids"),
    )
    z = F.lit(0).cast("long")
    return totals.select(
        F.coalesce(F.col("rows"), z).cast("long").alias("rows"),
        F.lit(len(feats)).cast("int").alias("feature_columns"),
        F.coalesce(F.col("liked_rows"), z).cast("long").alias("liked_rows"),
        F.try_divide(F.col("liked_rows"), F.col("rows").cast("double")).alias("liked_share"),
        F.coalesce(F.col("label_mismatch"), z).cast("long").alias("label_mismatch"),
        F.coalesce(F.col("missing_features"), z).cast("long").alias("missing_features"),
        F.coalesce(F.col("popularity_out_of_range"), z).cast("long").alias("popularity_out_of_range"),
        F.coalesce(F.col("null_track_ids"), z).cast("long").alias("null_track_ids"),
        F.col("repeated_track_ids").cast("long").alias("repeated_track_ids"),
    )


def check_feature_table(report: DataFrame, expected_features: int = len(config.MODEL_FEATURES)) -> DataFrame:
    """Raises FeatureTableInvalid when the report breaks a training rule.

    The report is one row; it is materialised once and returned as a small
    local DataFrame so callers do not recompute the audit.
    """
    row = report.first()
    problems = []
    if row["feature_columns"] != expected_features:
        problems.append(f"{row['feature_columns']} feature columns, expected {expected_features}")
    if row["label_mismatch"] > 0:
        problems.append(f"{row['label_mismatch']} rows whose label disagrees with popularity")
    if row["missing_features"] > 0:
        problems.append(f"{row['missing_features']} rows with missing features")
    if problems:
        raise FeatureTableInvalid("; ".join(problems))
    return report.sparkSession.createDataFrame([row], report.schema)


def class_counts(df: DataFrame, label: str = "liked") -> dict[int, int]:
    """Rows per label value; the result has one entry per class."""
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r[label]: int(r["n"]) for r in rows}


def select_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Selects the wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in wanted if c in df.columns])


# DuckDB reference SQL, one constant per query.
_RAW_COLUMNS = (
    ("track_id", False), ("artists", False), ("album_name", False), ("track_name", False),
    ("popularity", False), ("duration_ms", False), ("explicit", False),
    ("danceability", True), ("energy", True), ("loudness", True), ("speechiness", True),
    ("acousticness", True), ("instrumentalness", True), ("liveness", True), ("valence", True),
    ("tempo", True), ("track_genre", False), ("source_file", False), ("line_no", False),
    ("delivered_at", False),
)

NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if is_double else "CAST(0 AS BIGINT)")
    + " AS nan_count, count(*) AS total, "
    + f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {c} IS NULL) + "
    + (f"count(*) FILTER (WHERE isnan({c}))" if is_double else "0")
    + ") / count(*) END AS missing_share FROM track_rows"
    for c, is_double in _RAW_COLUMNS
)

REPEATED_TRACK_IDS_SQL = """
SELECT track_id, count(*) AS listings,
       count(DISTINCT (artists, album_name, track_name, popularity, duration_ms, explicit, danceability,
                       energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence,
                       tempo, track_genre, source_file, line_no, delivered_at)) AS distinct_rows,
       count(DISTINCT track_genre) AS distinct_genres, count(DISTINCT popularity) AS distinct_popularity,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM track_rows WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) >= 2
"""

GENRE_TEXT_VARIANTS_SQL = r"""
WITH v AS (SELECT track_genre, count(*) AS n FROM track_rows WHERE track_genre IS NOT NULL GROUP BY track_genre)
SELECT lower(regexp_replace(track_genre, '^\s+|\s+$', '', 'g')) AS genre, count(*) AS variants,
       sum(n) AS rows, list_sort(list(track_genre)) AS variant_values
FROM v GROUP BY 1 HAVING count(*) >= 2
"""

CLASS_BALANCE_SQL = """
SELECT liked, count(*) AS tracks, sum(count(*)) OVER () AS total, count(*) / sum(count(*)) OVER () AS share
FROM track_features GROUP BY liked
"""

CLASS_BALANCE_BY_GENRE_SQL = """
SELECT track_genre, count(*) AS tracks, count(*) FILTER (WHERE liked = 1) AS liked,
       count(*) FILTER (WHERE liked = 1) / count(*) AS liked_share
FROM track_features GROUP BY track_genre
"""

LIKED_TRACKS_SQL = """
SELECT track_id, track_name, artists, track_genre, popularity, engagement_score
FROM track_features WHERE liked = 1
"""

VALIDATE_FEATURE_TABLE_SQL = """
WITH f AS (
  SELECT *, (feat_danceability IS NULL OR isnan(feat_danceability) OR feat_energy IS NULL OR isnan(feat_energy)
     OR feat_loudness IS NULL OR isnan(feat_loudness) OR feat_speechiness IS NULL OR isnan(feat_speechiness)
     OR feat_acousticness IS NULL OR isnan(feat_acousticness)
     OR feat_instrumentalness IS NULL OR isnan(feat_instrumentalness)
     OR feat_liveness IS NULL OR isnan(feat_liveness) OR feat_valence IS NULL OR isnan(feat_valence)
     OR feat_tempo IS NULL OR isnan(feat_tempo)
     OR feat_energy_dance_interaction IS NULL OR isnan(feat_energy_dance_interaction)
     OR feat_tempo_bucket IS NULL OR isnan(feat_tempo_bucket)) AS missing
  FROM track_features
)
SELECT count(*) AS rows, 11 AS feature_columns, count(*) FILTER (WHERE liked = 1) AS liked_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE liked = 1) / count(*) END AS liked_share,
       count(*) FILTER (WHERE liked IS NULL OR liked <> CASE WHEN popularity > 60 THEN 1 ELSE 0 END) AS label_mismatch,
       count(*) FILTER (WHERE missing) AS missing_features,
       count(*) FILTER (WHERE popularity IS NULL OR popularity < 0 OR popularity > 100) AS popularity_out_of_range,
       count(*) FILTER (WHERE track_id IS NULL) AS null_track_ids,
       (SELECT count(*) FROM (SELECT track_id FROM track_features WHERE track_id IS NOT NULL
                              GROUP BY track_id HAVING count(*) >= 2)) AS repeated_track_ids
FROM f
"""

DELIVERY_TIMELINESS_SQL = r"""
WITH f AS (
  SELECT source_file, count(*) AS rows, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
  FROM track_rows GROUP BY source_file
), g AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(source_file, '(\d+)[^/\d]*$', 1), '') AS BIGINT) AS sequence,
         CAST(try_strptime(regexp_extract(source_file, '(\d{4}/\d{2}/\d{2})', 1), '%Y/%m/%d') AS DATE) AS path_date
  FROM f
), r AS (
  SELECT *, max(first_delivered_at) OVER (ORDER BY sequence NULLS FIRST, source_file
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_delivery
  FROM g
)
SELECT source_file, sequence, path_date, rows, first_delivered_at, last_delivered_at, latest_earlier_delivery,
       coalesce(first_delivered_at < latest_earlier_delivery, false) AS out_of_order
FROM r
"""
