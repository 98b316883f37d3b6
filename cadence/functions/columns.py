"""Column expressions used across the catalogue operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and push down where Catalyst allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence import config

# An optional minus sign followed by ASCII digits, the only accepted
# spelling of a whole-number popularity.
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, is_double: bool) -> Column:
    """True when the value is NULL, or NaN for a double column."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def any_missing(columns: Iterable[str], double_columns: Iterable[str]) -> Column:
    """True when any listed column is NULL, or NaN for double columns."""
    doubles = set(double_columns)
    preds = [is_missing(c, c in doubles) for c in columns]
    out = F.lit(False)
    for p in preds:
        out = out | p
    return out


def parse_whole_number(c: str | Column) -> Column:
    """Text to int: trimmed of spaces, an optional minus and digits only.

    Anything else (decimals, words, empty text, NULL, overflow) is NULL.
    """
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast("int"))


def clamp_whole_number(c: str | Column) -> Column:
    """Text to int like parse_whole_number, but a number too large for an int becomes the largest or smallest one.

    Such a number is whole and lies outside every valid range, which a NULL
    would not say.
    """
    trimmed = F.trim(col(c))
    end = F.when(F.startswith(trimmed, F.lit("-")), F.lit(-(2**31))).otherwise(F.lit(2**31 - 1))
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), F.coalesce(trimmed.try_cast("int"), end))


def is_whole_number(c: str | Column) -> Column:
    """True when parse_whole_number yields a value."""
    return parse_whole_number(c).isNotNull()


def not_nan(c: Column) -> Column:
    return ~F.isnan(c)


def in_valid_range(
    tempo: str | Column = "tempo",
    loudness: str | Column = "loudness",
    popularity: str | Column = "popularity",
    tempo_min_exclusive: float = config.TEMPO_MIN_EXCLUSIVE,
    loudness_range: tuple[float, float] = config.LOUDNESS_RANGE,
    popularity_range: tuple[int, int] = config.POPULARITY_RANGE,
) -> Column:
    """tempo > min, loudness and popularity inside inclusive bounds.

    Spark orders NaN above every number, so NaN is excluded explicitly;
    NULL yields NULL, which a filter treats as false. The result is made
    NULL-free so it can be negated safely.
    """
    t, lo, p = col(tempo), col(loudness), col(popularity)
    pred = (
        not_nan(t)
        & (t > F.lit(float(tempo_min_exclusive)))
        & not_nan(lo)
        & lo.between(F.lit(float(loudness_range[0])), F.lit(float(loudness_range[1])))
        & p.between(F.lit(popularity_range[0]), F.lit(popularity_range[1]))
    )
    return F.coalesce(pred, F.lit(False))


def liked_label(popularity: str | Column = "popularity", threshold: int = config.LIKED_THRESHOLD) -> Column:
    """1 when popularity is strictly above the threshold, else 0."""
    return F.when(col(popularity) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def engagement_score(
    popularity: str | Column = "popularity",
    energy: str | Column = "energy",
    danceability: str | Column = "danceability",
    weights: tuple[float, float, float] = config.ENGAGEMENT_WEIGHTS,
) -> Column:
    """w0 * popularity / 100 + w1 * energy + w2 * danceability, added left to right."""
    w0, w1, w2 = weights
    pop_norm = col(popularity) / F.lit(100.0)
    return F.lit(w0) * pop_norm + F.lit(w1) * col(energy) + F.lit(w2) * col(danceability)


def tempo_bucket(tempo: str | Column = "tempo", edges: tuple[float, ...] = config.TEMPO_EDGES) -> Column:
    """Index of the first edge the tempo is below, as a double; len(edges) above all."""
    out = F.lit(float(len(edges)))
    for i in reversed(range(len(edges))):
        out = F.when(col(tempo) < F.lit(float(edges[i])), F.lit(float(i))).otherwise(out)
    return out


def seeded_hash(key: str | Column, seed: int, salt: str = "") -> Column:
    """A 60-bit non-negative hash of (seed, salt, key); NULL keys hash as ''.

    Built from md5 so that any SQL engine can reproduce it, and so that it
    does not depend on partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}|{salt}|"), F.coalesce(col(key).cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def strip_prefix(name: str, prefix: str = config.FEATURE_PREFIX) -> str:
    return name[len(prefix):] if name.startswith(prefix) else name


def feature_columns(columns: Iterable[str], prefix: str = config.FEATURE_PREFIX) -> list[str]:
    """Model input columns: those starting with the prefix, in table order."""
    return [c for c in columns if c.startswith(prefix)]
