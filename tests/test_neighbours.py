"""Nearest neighbours against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.operators import neighbours
from cadence.operators.neighbours import nearest_neighbours
from cadence.plans import feature_jobs
from cadence.sources import tables
from tests.conftest import sf_dir


def all_pairs(keys, vectors, k):
    """The true neighbours of every key, by distance and key."""
    distances = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(2))
    result = {}
    for i, key in enumerate(keys):
        others = sorted((d, other) for d, other in zip(distances[i], keys) if other != key)
        result[key] = others[:k]
    return result


def found_neighbours(df, key="id"):
    result = {}
    for r in df.orderBy(key, "rank").collect():
        result.setdefault(r[key], []).append((r["distance"], r[2]))
        assert r["rank"] == len(result[r[key]])
    return result


def check(found, true, share=0.95):
    assert found.keys() == true.keys()
    close = total = 0
    for key, rows in found.items():
        assert len(rows) == len(true[key]) == len({other for _, other in rows}) and key not in {other for _, other in rows}
        assert rows == sorted(rows)
        close += sum(d <= true[key][-1][0] * (1 + 1e-9) for d, _ in rows)
        total += len(rows)
    assert close >= share * total


@pytest.mark.parametrize("rows", [1, 2, 7, 60])
def test_few_rows_are_compared_with_all(spark, rows):
    vectors = np.random.default_rng(rows).integers(0, 4, (rows, 2)).astype(float)
    table = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(vectors)] + [(None, 0.0, 0.0)], "id long, x double, y double")
    found, true = found_neighbours(nearest_neighbours(table, "id", ["x", "y"], 5)), all_pairs(range(rows), vectors, 5)
    assert found.keys() == {key for key, others in true.items() if others}
    for key, rows in found.items():
        assert [other for _, other in rows] == [other for _, other in true[key]]


def test_crowded_cell_and_copies(spark):
    """A third of the rows is one vector, another third lies close together."""
    rng = np.random.default_rng(0)
    vectors = np.concatenate((np.zeros((700, 3)), 5 + rng.normal(size=(700, 3)) / 1000, 20 * rng.normal(size=(700, 3))))
    table = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(vectors)], "id long, x double, y double, z double")
    found = found_neighbours(nearest_neighbours(table, "id", ["x", "y", "z"]))
    check(found, all_pairs(range(len(vectors)), vectors, 10))
    assert found[500] == [(0.0, i) for i in range(10)]


def test_similar_tracks(spark):
    rows = tables.track_features(spark, sf_dir("sf0.01")).where("track_id IS NOT NULL").collect()
    vectors = np.array([[r[c] for c in r.asDict() if c.startswith("feat_")] for r in rows])
    found = found_neighbours(feature_jobs.similar_tracks(spark, sf_dir("sf0.01")), "track_id")
    check(found, all_pairs([r.track_id for r in rows], vectors, 10), 0.98)


def test_cells_do_not_grow_with_the_table(spark, monkeypatch):
    """A row is compared with as many others in a large table as in a small one, and still finds the nearest."""
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    vectors = np.random.default_rng(1).normal(size=(6000, 3))
    table = spark.createDataFrame([(i, [*map(float, v)]) for i, v in enumerate(vectors)], "key long, vector array<double>")
    for rows in (1500, 6000):
        assert len(neighbours._fit_centres(table.where(f"key < {rows}"), rows, 1)) == rows // 50
    columns = [table.vector[i].alias(n) for i, n in enumerate("xyz")]
    found = found_neighbours(nearest_neighbours(table.where("key < 3000").select("key", *columns), "key", ["x", "y", "z"]), "key")
    check(found, all_pairs(range(3000), vectors[:3000], 10))
