"""The unlimited tree: exact splits, pure leaves, and the same answers from its saved form."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from txnscope.operators import trees


def _table(spark, x, y):
    return spark.createDataFrame(
        [(i, [float(v) for v in row], int(label)) for i, (row, label) in enumerate(zip(x, y))],
        "id long, features array<double>, is_fraud int")


def _classes(tree, rows):
    return {r.id: r.prediction for r in tree.predictions(rows, "features").collect()}


def _majorities(x, y):
    seen = defaultdict(list)
    for row, label in zip(map(tuple, x), y):
        seen[row].append(label)
    return [int(2 * sum(seen[row]) > len(seen[row])) for row in map(tuple, x)]


def test_best_split_equals_every_split_tried():
    rng = np.random.default_rng(5)
    for _ in range(30):
        x, y = rng.integers(0, 4, (12, 3)).astype(float), rng.integers(0, 2, 12)

        def impurity(feature, threshold):
            sides = [y[x[:, feature] <= threshold], y[x[:, feature] > threshold]]
            return sum(2 * s.sum() * (len(s) - s.sum()) / len(s) for s in sides)

        tried = [impurity(f, v) for f in range(3) for v in np.unique(x[:, f])[:-1]]
        assert impurity(*trees.best_split(x, y)) == pytest.approx(min(tried))


def test_tree_grows_past_any_depth_limit(spark, tmp_path):
    # The classes alternate, so no split gains more than one that cuts off a single row.
    count = 150
    x = np.arange(count)[:, None].astype(float)
    y = np.arange(count) % 2
    rows = _table(spark, x, y)
    tree = trees.fit_tree(rows, "features", "is_fraud", f"{tmp_path}/tree")
    nodes, depth = tree.size()
    assert nodes == 2 * count - 1 and depth > 30
    assert _classes(tree, rows) == dict(enumerate(y))


@pytest.mark.parametrize("leaf_rows", [300, 50_000])
def test_no_leaf_that_can_be_split_stays_mixed(spark, tmp_path, leaf_rows):
    """A third of all rows are equal with both labels; the rest need two features at once."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, (1500, 4)).astype(float)
    y = ((x[:, 0] + x[:, 1]) % 2 > 0).astype(int)
    y[rng.random(1500) < 0.05] ^= 1
    x[:500] = x[0]
    rows = _table(spark, x, y)
    tree = trees.fit_tree(rows, "features", "is_fraud", f"{tmp_path}/tree", leaf_rows=leaf_rows)
    loaded = trees.FraudTree.load(spark, f"{tmp_path}/tree")
    expected = dict(enumerate(_majorities(x, y)))
    assert _classes(tree, rows) == expected == _classes(loaded, rows)
    shares = tree.importances()
    assert shares.sum() == pytest.approx(1) and shares[0] > 0 and shares[1] > 0


def test_tree_of_one_class_and_of_no_rows(spark, tmp_path):
    x = np.arange(10)[:, None].astype(float)
    for label in (0, 1):
        rows = _table(spark, x, np.full(10, label))
        tree = trees.fit_tree(rows, "features", "is_fraud", f"{tmp_path}/{label}")
        assert set(_classes(tree, rows).values()) == {label}
        assert tree.size() == (1, 0) and not tree.importances().any()
        assert tree.predictions(rows.limit(0), "features").count() == 0
    with pytest.raises(ValueError):
        trees.fit_tree(rows.limit(0), "features", "is_fraud", f"{tmp_path}/none")


def test_rows_of_one_leaf_are_not_gathered_to_find_its_subtree(spark, tmp_path):
    x = np.arange(60)[:, None].astype(float)
    rows = _table(spark, x, np.arange(60) % 2)
    tree = trees.fit_tree(rows, "features", "is_fraud", f"{tmp_path}/tree")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for tables too large to send around unasked
    try:
        plan = tree.predictions(rows, "features")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    # Only the few sizes of the leaves may meet the subtrees by a shuffle.
    assert not [line for line in plan.splitlines() if "SortMergeJoin [_leaf" in line]
