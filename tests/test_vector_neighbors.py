"""The blocked neighbour search against all pairs, and what it skips."""

from __future__ import annotations

import numpy as np
import pytest

from txnscope.operators import vector_neighbors as vn


def _rows(spark, points):
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(points)],
                                 "_id long, _f array<double>")


def _clustered(rng, clusters, each, width):
    centres = rng.normal(scale=1000, size=(clusters, width))
    return np.concatenate([c + rng.normal(size=(each, width)) for c in centres])


def _inputs():
    rng = np.random.default_rng(9)
    repeated = _clustered(rng, 5, 80, 20)
    repeated[:150] = repeated[0]  # a third of all rows are equal
    return {"grid": rng.integers(0, 5, size=(300, 2)), "clustered": _clustered(rng, 8, 50, 22),
            "repeated": repeated, "one point": np.ones((20, 3)), "few": rng.normal(size=(4, 3))}


@pytest.mark.parametrize("name", _inputs())
def test_neighbours_equal_all_pairs(spark, name):
    points = np.asarray(_inputs()[name], dtype=float)
    got = {r._id: list(r.nbrs) for r in vn.nearest_rows(_rows(spark, points), 5, block_rows=64).collect()}
    assert len(got) == len(points)
    apart = vn.distances(points, points)
    for i, row in enumerate(apart):
        others = sorted((row[j], j) for j in range(len(points)) if j != i)[:5]
        assert got[i] == [j for _, j in others]


def test_far_blocks_are_skipped(spark):
    points = _clustered(np.random.default_rng(2), 16, 64, 20)
    rows = _rows(spark, points).selectExpr("array(_id) AS ids", "_f AS vector")
    blocks = vn.packed_blocks(rows, 64)
    visits = vn.block_visits(blocks, 6).count()
    assert blocks.count() >= 12 and visits < blocks.count() ** 2 / 4
