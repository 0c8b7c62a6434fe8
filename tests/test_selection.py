"""Exact quantiles against NumPy, on values that are hard to tell apart."""

from __future__ import annotations

import numpy as np
import pytest

from txnscope.operators.selection import exact_quantiles


def test_quantiles_equal_a_full_sort(spark):
    rng = np.random.default_rng(4)
    values = {0: np.concatenate([rng.lognormal(3, 2, 900).round(2), np.full(500, 7.25), [1e300, -1e300]]),
              1: np.concatenate([1 + rng.integers(0, 3, 60) * 1e-15, [5.0]]), 2: np.array([3.0])}
    rows = [(g, float(v)) for g, each in values.items() for v in each] + [(0, None), (3, None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    shares = [0.0, 0.05, 0.5, 0.95, 1.0]
    found = exact_quantiles(df, "g", "v", shares)
    assert set(found) == {0, 1, 2}
    for g, each in values.items():
        assert found[g] == pytest.approx(np.quantile(each, shares), rel=1e-15)
    assert exact_quantiles(df.limit(0), "g", "v", shares) == {}
