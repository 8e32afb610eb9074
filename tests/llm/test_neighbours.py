"""Nearest neighbours against all inner products, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import neighbours

COLUMNS = "vec_id long, embedding array<float>, score double, query_id long"


def plain(rows, count):
    good = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and v is not None and len(v) == 8 and None not in v]
    good = [(i, v) for i, v in good if np.isfinite(v).all() and v.any()]
    out = []
    for q, v in good:
        if q % 5 == 0:
            best = sorted((-(v * w).sum(), i) for i, w in good if i != q)[:count]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def made_up_vectors(count):
    draw = np.random.default_rng(count)
    values = np.float32(draw.normal(size=(count, 8)) * draw.choice([0.01, 1, 30], (count, 1))).tolist()
    rows = list(enumerate(values))
    crowd = [(count + i, values[3]) for i in range(count // 2)]  # half as many equal vectors
    odd = [None, [], [0.0] * 8, [1.0] * 7, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] + [1.0] * 7, np.float32([1e-30] * 8).tolist()]
    return rows + crowd + [(10_000 + 5 * i, v) for i, v in enumerate(odd)] + [(None, values[0]), (-5, values[1])]


@pytest.mark.parametrize("size,block,tile", [(15, 8192, 4096), (600, 50, 64), (600, 8192, 4096)])
def test_equals_all_products(spark, monkeypatch, size, block, tile):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", block)
    rows = made_up_vectors(size)
    vectors = spark.createDataFrame([(i, v, 0.5, 1) for i, v in rows], COLUMNS)
    found = neighbours.nearest(vectors, F.col("vec_id") % 5 == 0, 20).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 20)


def test_heaps_hold_the_best_of_many_tiles():
    draw = np.random.default_rng(1)
    values = draw.normal(size=(3000, 2100))  # long enough for several exact sums
    best = neighbours.Best(np.arange(40), values[:40], 7)
    for at in range(0, 3000, 170):
        best.look_at(np.arange(at, min(at + 170, 3000)), values[at : at + 170])
    products = values[:40] @ values.T
    products[np.arange(40), np.arange(40)] = -np.inf
    expected = np.argsort(-products, axis=1)[:, :7]
    assert [{-i for _, i in heap} for heap in best.heaps] == [set(row) for row in expected.tolist()]


def test_empty_table(spark):
    assert neighbours.nearest(spark.createDataFrame([], COLUMNS), F.col("vec_id") % 5 == 0).count() == 0
