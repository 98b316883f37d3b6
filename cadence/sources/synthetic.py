"""A seeded generator of synthetic catalogue rows, built from `spark.range`.

Every random draw is a uniform taken from a 64-bit hash of (row id, seed,
column, draw number), so a row's values depend only on its id and the
seed: never on partitioning, executor count or task retries. Normals use
Box-Muller, exponentials -mean * ln(u), and Beta(a, b) with whole
parameters is the a-th smallest of a + b - 1 uniforms. The distributions
follow the catalogue's demo data: liked tracks (popularity above 60) get a
small boost in danceability and energy, so models have a signal to learn.

The output has the raw delivery columns (popularity as text), so it feeds
the cleaning and ingest jobs directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import config

# Genre labels of the synthetic catalogue, drawn uniformly.
GENRES = ("pop", "rock", "hip-hop", "electronic", "jazz", "classical", "country", "r&b", "indie", "metal")

_MASK53 = (1 << 53) - 1


def _uniform(seed: int, column: str, draw: int = 0) -> Column:
    """A uniform in (0, 1) from a hash of the row id."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(column), F.lit(draw))
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def _normal(seed: int, column: str, mean: float, sd: float) -> Column:
    u1, u2 = _uniform(seed, column, 0), _uniform(seed, column, 1)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def _beta(seed: int, column: str, a: int, b: int) -> Column:
    draws = F.array(*[_uniform(seed, column, i) for i in range(a + b - 1)])
    return F.element_at(F.array_sort(draws), a)


def _exponential(seed: int, column: str, mean: float) -> Column:
    return F.lit(-mean) * F.log(_uniform(seed, column))


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def synthetic_tracks(spark: SparkSession, rows: int = 50_000, seed: int = config.SEED, partitions: int | None = None) -> DataFrame:
    """`rows` synthetic raw catalogue rows, reproducible from `seed`."""
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    pop = F.floor(_clip(_normal(seed, "popularity", 40.0, 22.0), 0.0, 100.0)).cast("int")
    df = base.withColumn("_pop", pop)
    liked = F.col("_pop") > F.lit(config.LIKED_THRESHOLD)
    dance = _beta(seed, "danceability", 5, 3) + F.when(liked, _normal(seed, "danceability_boost", 0.08, 0.02)).otherwise(0.0)
    energy = _beta(seed, "energy", 4, 3) + F.when(liked, _normal(seed, "energy_boost", 0.06, 0.02)).otherwise(0.0)
    genres = F.array(*[F.lit(g) for g in GENRES])
    genre_idx = (F.floor(_uniform(seed, "track_genre") * len(GENRES)) + 1).cast("int")
    artist = (F.floor(_uniform(seed, "artists") * 1999) + 1).cast("long")
    return df.select(
        F.format_string("track_%06d", F.col("id")).alias("track_id"),
        F.concat(F.lit("Artist "), artist.cast("string")).alias("artists"),
        F.lit(None).cast("string").alias("album_name"),
        F.concat(F.lit("Track "), F.col("id").cast("string")).alias("track_name"),
        F.col("_pop").cast("string").alias("popularity"),
        F.lit(None).cast("long").alias("duration_ms"),
        F.lit(None).cast("boolean").alias("explicit"),
        _clip(dance, 0.0, 1.0).alias("danceability"),
        _clip(energy, 0.0, 1.0).alias("energy"),
        _clip(_normal(seed, "loudness", -8.0, 5.0), -60.0, 0.0).alias("loudness"),
        _clip(_exponential(seed, "speechiness", 0.1), 0.0, 1.0).alias("speechiness"),
        _beta(seed, "acousticness", 2, 4).alias("acousticness"),
        _clip(_exponential(seed, "instrumentalness", 0.15), 0.0, 1.0).alias("instrumentalness"),
        _beta(seed, "liveness", 2, 8).alias("liveness"),
        _beta(seed, "valence", 4, 4).alias("valence"),
        _clip(_normal(seed, "tempo", 120.0, 30.0), 40.0, 220.0).alias("tempo"),
        F.element_at(genres, genre_idx).alias("track_genre"),
        F.lit("synthetic").alias("source_file"),
        (F.col("id") + 2).cast("int").alias("line_no"),
        F.lit("2026-01-05 00:00:00").cast("timestamp").alias("delivered_at"),
    )
