"""Nearest neighbours of every row without comparing all pairs.

Centres divide the space into cells of about the same number of vectors,
however many there are in all. Every vector is first compared with those in
its own cell. Then it asks the cells next to it for vectors that are nearer
than the ones found, so the work grows with the rows and little is sent back.
Cells that hold far more vectors than the others are searched in several parts.

Spark deals out the cells; within one, NumPy compares blocks of vectors, which
is many times faster than a join that makes a row for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence import config
from cadence.functions.columns import seeded_hash
from cadence.session import materialize

# Cells in which a vector is compared. They hold about 99 % of the ten nearest of 3 million tracks.
CELLS_SEARCHED = 6

# Vectors in an average cell of a large table. A smaller table has up to MANY_CELLS of at least FEW_ROWS.
CELL_ROWS = 10_000
FEW_ROWS = 1_000
MANY_CELLS = 64

# Vectors per centre that the centres are fitted to.
SAMPLED_PER_CENTRE = 50

# A cell with more than this many times the average is searched in parts.
FULL_CELL = 4

# Vectors compared with a cell at once, few enough for the processor's cache, and those whose results are sorted at once.
BLOCK = 128
CHUNK = 4096


def _vectors(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _kth_at_most(squares: np.ndarray, k: int) -> np.ndarray:
    """For each row, a number that at least k values do not exceed, and few others: the k-th smallest of minima."""
    taken = max(1, min(16, squares.shape[1] // (8 * k)))
    width = squares.shape[1] // taken
    if width < k:
        return np.full(len(squares), np.inf)
    least = squares[:, : taken * width].reshape(len(squares), taken, width).min(1)
    return np.partition(least, k - 1, 1)[:, k - 1]


def _true_places(flags: np.ndarray) -> np.ndarray:
    """`flatnonzero` for flags that are rarely true, eight at a time."""
    places = (np.flatnonzero(flags.view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return places[flags[places]]


def _nearest(here: np.ndarray, there: np.ndarray, limits: np.ndarray, k: int, is_same: bool) -> tuple[np.ndarray, ...]:
    """Row of `here`, row of `there` and distance of the k nearest within each row's limit, nearest first, ties included.

    With `is_same`, both are the same rows, and none is its own neighbour.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    middle = there.mean(0)
    sizes = ((there - middle) ** 2).sum(1)
    width = -(-len(there) // 8) * 8  # filled up with vectors that are infinitely far
    turned = np.zeros((there.shape[1] + 1, width), np.float32)
    turned[:-1, : len(there)], turned[-1] = (there - middle).T, np.inf
    turned[-1, : len(there)] = sizes
    # Used again for every block, as new memory costs more time than the sums.
    room, is_near = np.empty((BLOCK, width), np.float32), np.empty((BLOCK, width), bool)
    for start in range(0, len(here), CHUNK):
        block, limit = here[start : start + CHUNK], limits[start : start + CHUNK]
        own = ((block - middle) ** 2).sum(1)
        centred = np.c_[-2 * (block - middle), np.ones(len(block))].astype(np.float32)
        slack = 2e-6 * (own + sizes.max())  # more than single precision rounds off; exact distances follow
        near = []
        for i in range(0, len(block), BLOCK):
            part = slice(i, i + BLOCK)
            squares = np.matmul(centred[part], turned, out=room[: len(block) - i])  # squared distances less `own`
            last = limit[part] ** 2 - own[part]
            if np.isinf(last).any():
                last = np.minimum(last, _kth_at_most(squares, k + is_same))
            last = np.minimum(last + slack[part], 1e38).astype(np.float32)[:, None]
            near.append(_true_places(np.less_equal(squares, last, out=is_near[: len(squares)]).ravel()) + i * width)
        row, column = np.divmod(np.concatenate(near), width)
        distance = np.sqrt(((block[row] - there[column]) ** 2).sum(1))
        kept = distance <= limit[row]
        if is_same:
            kept &= row + start != column
        row, column, distance = row[kept], column[kept], distance[kept]
        order = np.lexsort((distance, row))
        row, column, distance = row[order], column[order], distance[order]
        kth = np.searchsorted(row, row) + k - 1
        beyond = np.append(distance, np.inf)[np.minimum(kth, len(row))]
        kept = (np.append(row, -1)[np.minimum(kth, len(row))] != row) | (distance <= beyond)
        found.append((row[kept] + start, column[kept], distance[kept]))
    return tuple(map(np.concatenate, zip(*found)))


def _lists(rows: int, row: np.ndarray, others: pa.Array, distance: np.ndarray) -> pa.Array:
    """For each of `rows` the list of what was found, as (distance, other)."""
    ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(distance), others], ["distance", "other"]))


def _fit_centres(vectors: DataFrame, rows: int, seed: int) -> np.ndarray:
    count = max(2, min(MANY_CELLS, rows // FEW_ROWS), rows // CELL_ROWS)
    share = min(1.0, SAMPLED_PER_CENTRE * count / rows)
    sample = vectors.where(seeded_hash("key", seed, "centres") < F.lit(int(share * 2**60)))
    model = KMeans(k=count, seed=seed, initMode="random", maxIter=10, featuresCol="features").fit(
        sample.select(array_to_vector("vector").alias("features"))
    )
    return np.array(model.clusterCenters())


def _search(vectors: DataFrame, k: int, cells: int, seed: int) -> DataFrame:
    """Columns key, found: lists of (distance, other) that together hold the k nearest in the cells searched."""
    spark, kind = vectors.sparkSession, vectors.schema["key"].dataType.simpleString()
    lists = f"found array<struct<distance: double, other: {kind}>>"
    rows = vectors.count()
    if rows < 2:
        return spark.createDataFrame([], f"key {kind}, {lists}")
    width = len(vectors.first()["vector"])
    centres = spark.sparkContext.broadcast(_fit_centres(vectors, rows, seed))

    def to_centres(found: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Squared distances to centres, less what is the same for all of them."""
        return (among**2).sum(1) - 2 * found @ among.T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _vectors(batch.column(1), width)
            nearest = [to_centres(found[i : i + BLOCK], centres.value).argmin(1) for i in range(0, len(found), BLOCK)]
            cell = np.concatenate(nearest) if nearest else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["key", "vector", "cell"])

    placed = materialize(vectors.mapInArrow(place, f"key {kind}, vector array<double>, cell int"), "cells")
    sizes = np.zeros(len(centres.value), np.int64)
    for row in placed.groupBy("cell").count().collect():  # one row per centre
        sizes[row["cell"]] = row["count"]
    used = np.flatnonzero(sizes)
    parts = np.ceil(sizes / (FULL_CELL * rows / len(used))).astype(int)
    layout = spark.sparkContext.broadcast((used, sizes[used], parts))

    def search_own(group: pa.Table) -> pa.Table:
        here = _vectors(group["vector"], width)
        row, column, distance = _nearest(here, here, np.full(len(here), np.inf), k, True)
        found = _lists(len(here), row, group["key"].combine_chunks().take(pa.array(column)), distance)
        kth = np.searchsorted(row, np.arange(len(here))) + k - 1
        is_full = np.bincount(row, minlength=len(here)) >= k
        farthest = np.where(is_full, np.append(distance, np.inf)[np.minimum(kth, len(row))], np.inf)
        return group.append_column("farthest", pa.array(farthest)).append_column("found", found)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for the vector in its own cell, with no limit, and one for each other cell part that it asks."""
        used, held, parts = layout.value
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                key, vector, own, own_part, farthest = block.columns
                away = to_centres(_vectors(vector, width), centres.value[used])
                near = np.argpartition(away, cells - 1, 1)[:, :cells] if cells < len(used) else np.tile(np.arange(len(used)), (len(away), 1))
                visits = np.zeros(away.shape, bool)
                np.put_along_axis(visits, near, True, 1)
                for i in np.flatnonzero(held[near].sum(1) <= k):  # more cells where the nearest hold too few others
                    order = away[i].argsort()
                    visits[i, order[: (held[order].cumsum() <= k).sum() + 1]] = True
                row, cell = np.nonzero(visits)
                cell = used[cell]
                copies = parts[cell]
                part = np.arange(copies.sum()) - np.repeat(copies.cumsum() - copies, copies)
                row, cell = np.repeat(row, copies), np.repeat(cell, copies)
                own, own_part = own.to_numpy(), own_part.to_numpy()
                is_other = (cell != own[row]) | (part != own_part[row])
                row, cell, part = row[is_other], cell[is_other], part[is_other]
                rows = pa.array(np.r_[row, np.arange(len(own))])
                limit = pa.array(np.r_[farthest.to_numpy()[row], np.full(len(own), np.nan)], from_pandas=True)
                places = [pa.array(np.r_[x, y].astype(np.int32)) for x, y in ((cell, own), (part, own_part))]
                yield pa.RecordBatch.from_arrays([key.take(rows), vector.take(rows), *places, limit], ["key", "vector", "cell", "part", "farthest"])

    def search_others(group: pa.Table) -> pa.Table:
        is_member = pc.is_null(group["farthest"])
        members, asking = group.filter(is_member), group.filter(pc.invert(is_member))
        row, column, distance = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(members) and len(asking):
            here, there = _vectors(asking["vector"], width), _vectors(members["vector"], width)
            row, column, distance = _nearest(here, there, asking["farthest"].to_numpy(), k, False)
        found = _lists(len(asking), row, members["key"].combine_chunks().take(pa.array(column)), distance)
        result = pa.table({"key": asking["key"], "found": found})
        return result.filter(pc.greater(pc.list_value_length(found), 0))

    place_columns = f"key {kind}, vector array<double>, cell int, part int"
    numbered = placed.withColumn("part", F.pmod(F.xxhash64("key"), F.element_at(F.lit(parts.tolist()), F.col("cell") + 1)).cast("int"))
    own = materialize(numbered.groupBy("cell", "part").applyInArrow(search_own, f"{place_columns}, farthest double, {lists}"), "nearest")
    dealt = own.drop("found").mapInArrow(deal, f"{place_columns}, farthest double")
    others = dealt.groupBy("cell", "part").applyInArrow(search_others, f"key {kind}, {lists}")
    return own.select("key", "found").union(others)


def nearest_neighbours(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 10,
    cells: int = CELLS_SEARCHED,
    seed: int = config.SEED,
) -> DataFrame:
    """The k nearest other rows of every row by Euclidean distance: key, rank, neighbour, distance.

    Ties go to the smaller key. A neighbour may be missed if it lies in none
    of the `cells` nearest cells; distances are always exact, and every row
    has k neighbours if there are that many others. Keys must be unique; rows
    with a NULL key are left out.

    Of rows with equal vectors only the first k + 1 by key are searched for,
    as they are the nearest of all the others, however many those are.
    """
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.array(*columns).alias("vector"))
    same = Window.partitionBy("vector").orderBy("key")
    first = materialize(rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n"), "vectors")
    repeated = rows.join(first.select("key"), "key", "left_anti")
    equal = first.groupBy("vector").agg(F.collect_list(F.struct(F.lit(0.0).alias("distance"), F.col("key").alias("other"))).alias("found"))
    copies = repeated.join(equal.where(F.size("found") > k), "vector").select("key", "found")
    merged = _search(first, k, cells, seed).groupBy("key").agg(F.flatten(F.collect_list("found")).alias("found"))
    nearest = merged.union(copies).select("key", F.slice(F.array_sort("found"), 1, k).alias("found"))
    ranked = nearest.select("key", F.posexplode("found").alias("place", "near"))
    return ranked.select(F.col("key").alias(key), (F.col("place") + 1).alias("rank"), F.col("near.other").alias("neighbour"), "near.distance")
