"""Exact ranks within groups without a single-partition window.

A window partitioned only by a class label would put half the table in one
task. Instead every row gets a bucket that is monotone in the sort order
(for example the top bits of a hash it is sorted by). Rows are numbered
inside (group, bucket) partitions, which are small and evenly filled, and
shifted by the row count of the earlier buckets of their group. The
offsets come from a table with one row per (group, bucket): its size is
bounded by the bucket count times the number of groups, and it is
broadcast only after that size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offset tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    rank_col: str = "rank",
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Adds a 1-based rank within each group, in (bucket, order) order.

    `bucket` must never decrease along `order`; the rank is then the exact
    global position within the group. `order` should be total (end with a
    unique key) for the rank to be reproducible.
    """
    groups = list(groups)
    bucketed = df.withColumn("_bucket", bucket)
    counts = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket")
    offsets = counts.select(*groups, "_bucket", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    offsets = offsets.persist()
    size = offsets.count()
    side = F.broadcast(offsets) if size <= broadcast_row_limit else offsets
    local = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    numbered = bucketed.withColumn("_local", local)
    joined = numbered.join(side, [*groups, "_bucket"], "inner")
    return joined.withColumn(rank_col, F.col("_offset") + F.col("_local")).drop("_bucket", "_local", "_offset")


def hash_bucket(hash_col: Column, hash_bits: int = 60, bucket_bits: int = 12) -> Column:
    """Top `bucket_bits` bits of a non-negative `hash_bits`-bit hash: monotone in the hash."""
    return F.shiftright(hash_col, hash_bits - bucket_bits)


def running_sums(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    values: Sequence[str],
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Sums of `values` over the rows strictly before each row within its group.

    Adds `<value>_before` for each value. Also returns the per-group totals
    (one row per group), taken from the bucket table rather than the rows.
    `bucket` must never decrease along `order`.
    """
    groups = list(groups)
    bucketed = df.withColumn("_bucket", bucket)
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(v) for v in values]).persist()
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups, "_bucket", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    size = per_bucket.count()
    side = F.broadcast(offsets) if size <= broadcast_row_limit else offsets
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_l_{v}") for v in values])
    joined = local.join(side, [*groups, "_bucket"], "inner")
    out = joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"{v}_before") for v in values]
    )
    totals = per_bucket.groupBy(*groups).agg(*[F.sum(v).alias(v) for v in values])
    return out, totals


def running_max_before(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    value: str,
    out: str,
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Adds `out`: the largest `value` over all rows strictly before each row.

    Rows are ordered by (bucket, order); `bucket` must never decrease along
    that order. The maximum of earlier buckets comes from a table with one
    row per bucket, broadcast only after its size is checked.
    """
    bucketed = df.withColumn("_bucket", bucket)
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(F.lit(1)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # The window spans the bucket table: one row per bucket.
    offsets = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_omax"))
    size = per_bucket.count()
    side = F.broadcast(offsets) if size <= broadcast_row_limit else offsets
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_lmax", F.max(value).over(inside))
    joined = local.join(side, "_bucket", "inner")
    return joined.select(*df.columns, F.greatest(F.col("_omax"), F.col("_lmax")).alias(out))
