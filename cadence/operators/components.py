"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    # The minimum is combined before the shuffle and joined back, so a node with
    # very many links is neither gathered in one group nor bound to one task.
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(lowest, "u").withColumn("low", F.least("u", "low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest id that each linked id can reach: columns (id, root).

    Each pass links every node's larger neighbours, then its smaller ones, to
    the smallest id around it. That keeps reachability, and ends when every
    node points straight at its root. Ids without a link to another id, and
    null ids, have no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        larger = (
            _with_lowest_neighbour(both)
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct()
        )
        around = _with_lowest_neighbour(larger)
        edges = (
            around.select("u", F.col("low").alias("v"))
            .union(around.where("v != low").select("v", "low"))
            .distinct()
            .checkpoint()
        )
