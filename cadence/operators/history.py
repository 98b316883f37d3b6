"""Popularity of tracks over time, as dated periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence import config
from cadence.functions.columns import liked_label, parse_whole_number


def popularity_periods(df: DataFrame, key: str = "track_id") -> DataFrame:
    """One row per period in which a track's delivered popularity stayed the same.

    Rows without a key or a popularity in its valid range play no part. Of
    rows delivered at the same time the last file and line counts; they are
    reduced before the shuffle, so the windows hold at most one row per
    track and delivery time, however often a track is listed.
    """
    rated = df.withColumn("popularity", parse_whole_number("popularity")).filter(
        F.col(key).isNotNull() & F.col("popularity").between(*config.POPULARITY_RANGE)
    )
    latest = F.max(F.struct("source_file", "line_no", "popularity"))["popularity"].alias("popularity")
    by_time = Window.partitionBy(key).orderBy("delivered_at")
    changes = (
        rated.groupBy(key, "delivered_at").agg(latest)
        .withColumn("_before", F.lag("popularity").over(by_time))
        .filter(~F.col("popularity").eqNullSafe(F.col("_before")))
    )
    return changes.select(
        key,
        "popularity",
        liked_label().alias("liked"),
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(by_time).alias("valid_to"),
    )


POPULARITY_HISTORY_SQL = """
WITH rated AS (
  SELECT track_id, delivered_at, TRY_CAST(trim(popularity) AS INTEGER) AS popularity FROM track_rows
  WHERE track_id IS NOT NULL AND regexp_full_match(trim(popularity), '-?[0-9]+')
    AND TRY_CAST(trim(popularity) AS INTEGER) BETWEEN 0 AND 100
  QUALIFY row_number() OVER (PARTITION BY track_id, delivered_at ORDER BY source_file DESC, line_no DESC) = 1
), changes AS (
  SELECT * FROM rated
  QUALIFY popularity IS DISTINCT FROM lag(popularity) OVER (PARTITION BY track_id ORDER BY delivered_at)
)
SELECT track_id, popularity, CAST(popularity > 60 AS INTEGER) AS liked, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY track_id ORDER BY delivered_at) AS valid_to
FROM changes
"""
