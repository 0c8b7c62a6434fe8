"""Components, scaling, SMOTE, the balanced set and both classifiers, by their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.operators import features as fx
from txnscope.operators import models, rebalance
from txnscope.plans import modelling as m
from txnscope.plans import preparation as prep


def _matrix(df, col):
    return np.array([r[0] for r in df.select(col).collect()], dtype=float)


def test_pca_matches_numpy(spark, small_dir):
    vecs = prep.feature_vectors(spark, small_dir)
    x = _matrix(vecs, "features")
    model = fx.fit_pca(vecs, "features", 5)
    got = _matrix(vecs.select(fx.project(F.col("features"), model).alias("p")), "p")
    xc = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    for j in range(5):
        v = vt[j] if vt[j][np.argmax(np.abs(vt[j]))] > 0 else -vt[j]
        want = xc @ v
        assert np.max(np.abs(got[:, j] - want)) <= 1e-6 * want.std() + 1e-9
    assert np.allclose(got.mean(axis=0), 0, atol=1e-6 * got.std(axis=0).max())


def test_pca_edge_is_centred(spark):
    df = spark.createDataFrame([([1.0, 10.0],), ([2.0, 10.0],), ([3.0, 10.0],)], "f array<double>")
    model = fx.fit_pca(df, "f", 1)
    got = [r[0][0] for r in df.select(fx.project(F.col("f"), model)).collect()]
    assert np.allclose(got, [-1.0, 0.0, 1.0])


def test_scaler_edges(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "f array<double>")
    model = fx.fit_scaler(df, "f")
    got = [r[0] for r in df.select(fx.standardise(F.col("f"), model)).collect()]
    assert np.allclose([g[0] for g in got], [-1.224745, 0, 1.224745], atol=1e-6)
    assert [g[1] for g in got] == [0.0, 0.0, 0.0]


def test_standard_scale_law(spark, small_dir):
    df = m.standard_scale(spark, small_dir).where("source = 'train'")
    x = _matrix(df, "scaled")
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    sd = x.std(axis=0)
    assert np.all(np.isclose(sd, 1) | np.isclose(sd, 0))


def _smote_input(spark, minority, majority):
    rnd = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rnd.normal(size=3)], 1) for i in range(minority)]
    rows += [(100 + i, [float(v) for v in rnd.normal(size=3)], 0) for i in range(majority)]
    return spark.createDataFrame(rows, "_row_id long, features array<double>, is_fraud int")


def test_smote_sizes_and_segments(spark):
    df = _smote_input(spark, 6, 20)
    out = rebalance.smote(df, "features", "is_fraud", seed=1)
    counts = {r.is_fraud: r["count"] for r in out.groupBy("is_fraud").count().collect()}
    assert counts == {0: 20, 1: 20}
    synth = out.where("synthetic")
    assert synth.count() == 14
    base = np.array([r.features for r in df.where("is_fraud = 1").collect()])
    for r in synth.collect():
        p = np.array(r.features)
        # Each synthetic row lies on a segment between two minority rows.
        ok = False
        for a in base:
            for b in base:
                d = b - a
                if np.allclose(a, b):
                    continue
                u = np.dot(p - a, d) / np.dot(d, d)
                if -1e-9 <= u < 1 and np.allclose(a + u * d, p, atol=1e-9):
                    ok = True
        assert ok
    again = rebalance.smote(df.repartition(3), "features", "is_fraud", seed=1)
    assert sorted(map(str, synth.select("features").collect())) == \
        sorted(map(str, again.where("synthetic").select("features").collect()))


def test_smote_too_few(spark):
    with pytest.raises(ValueError):
        rebalance.smote(_smote_input(spark, 5, 20), "features", "is_fraud", seed=1)


def test_smote_too_few_even_if_equal_or_absent(spark):
    for minority in (0, 5):
        with pytest.raises(ValueError):
            rebalance.smote(_smote_input(spark, minority, 5), "features", "is_fraud", seed=1)


def test_balanced_set_laws(spark, small_dir):
    bal = m.build_balanced_set(spark, small_dir)
    train = bal.rows.where("role = 'train'")
    counts = {r.is_fraud: r["count"] for r in train.groupBy("is_fraud").count().collect()}
    assert counts[0] == counts[1]
    x = _matrix(train, "features")
    assert x.shape[1] == 20
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    n = prep.feature_vectors(spark, small_dir).count()
    rest = int(np.ceil(0.3 * n - 1e-9))
    assert bal.rows.where("role = 'test'").count() == int(np.ceil(rest / 2))


def test_network_gradient_by_finite_differences():
    rnd = np.random.default_rng(0)
    net = models.Network.init(4, 1)
    x = rnd.normal(size=(8, 4))
    y = (rnd.random(8) > 0.5).astype(float)

    def loss(ws):
        p = np.clip(models.probabilities(ws, x), 1e-7, 1 - 1e-7)
        return float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))

    grads, _, _ = models._gradients(net.weights, x, y)
    for layer in (0, 4, 10):
        w = net.weights[layer]
        idx = (0,) * w.ndim
        eps = 1e-6
        plus = [v.copy() for v in net.weights]
        plus[layer][idx] += eps
        minus = [v.copy() for v in net.weights]
        minus[layer][idx] -= eps
        numeric = (loss(plus) - loss(minus)) / (2 * eps)
        assert abs(numeric - grads[layer][idx]) < 1e-5


def test_network_does_not_depend_on_partitions(spark):
    rnd = np.random.default_rng(3)
    rows = [([float(v) for v in x], int(x[0] > 0)) for x in rnd.normal(size=(600, 4))]
    df = spark.createDataFrame(rows, "features array<double>, is_fraud int")
    runs = [models.fit_network(df.repartition(n), "features", "is_fraud", epochs=2, shard_rows=200)[1]
            .orderBy("epoch").collect() for n in (2, 9)]
    for one, other in zip(*runs):
        assert one.loss == pytest.approx(other.loss, abs=1e-9) and one.accuracy == other.accuracy


@pytest.mark.parametrize("job", [m.pca_features, m.pca_features_train_fit])
def test_every_component_of_the_jobs_equals_an_svd(spark, small_dir, job):
    scores = job(spark, small_dir)
    name = next(c for c, kind in scores.dtypes if kind == "array<double>")
    vecs = prep.feature_vectors(spark, small_dir).select("source", "line_no", "features")
    joined = scores.join(vecs.withColumnRenamed("features", "_raw"), ["source", "line_no"])
    got, x = _matrix(joined, name), _matrix(joined, "_raw")
    fit = x
    if job is m.pca_features_train_fit:
        fit = _matrix(joined.where("split = 'train'"), "_raw")
    _, _, vt = np.linalg.svd(fit - fit.mean(axis=0), full_matrices=False)
    assert got.shape[1] == 20
    for j in range(20):
        v = vt[j] if vt[j][np.argmax(np.abs(vt[j]))] > 0 else -vt[j]
        want = (x - fit.mean(axis=0)) @ v
        assert np.max(np.abs(got[:, j] - want)) <= 1e-6 * want.std()


def test_network_learns(spark, small_dir):
    bal = m.build_balanced_set(spark, small_dir)
    net, history = models.fit_network(bal.rows.where("role = 'train'"), "features", "is_fraud",
                                      epochs=3, seed=0)
    h = history.orderBy("epoch").collect()
    assert h[-1].loss < h[0].loss and all(0 <= r.accuracy <= 1 for r in h)
    scored = models.network_scores(net, bal.rows.where("role = 'test'"), "features").collect()
    assert all(0.0 <= r.probability <= 1.0 for r in scored)
    assert all(r.prediction == int(r.probability >= 0.5) for r in scored)


def test_tree_jobs(spark, small_dir):
    importance = m.tree_feature_importance(spark, small_dir).collect()
    values = np.array([r.importance for r in importance])
    assert [r.component for r in importance] == list(range(1, 21))
    assert abs(values.sum() - 1) < 1e-9 and (values >= 0).all()
    preds = m.tree_predict(spark, small_dir).collect()
    assert set(r.prediction for r in preds) <= {0, 1}
    size = m.tree_fit(spark, small_dir).first()
    assert size.num_nodes % 2 == 1 and size.depth >= 1 and size.num_features == 20


def test_confusion_cells_sum_to_test_rows(spark, small_dir):
    confusion = m.tree_fraud_model(spark, small_dir).collect()
    assert len(confusion) == 4
    bal = m.build_balanced_set(spark, small_dir)
    assert sum(r.n for r in confusion) == bal.rows.where("role = 'test'").count()


def test_projection_keeps_null_arrays_null(spark):
    df = spark.createDataFrame([([1.0, 2.0],), (None,), ([3.0, 5.0],)], "f array<double>")
    model = fx.fit_pca(df.where(F.col("f").isNotNull()), "f", 1)
    got = df.select(fx.project(F.col("f"), model).alias("p")).collect()
    assert got[1].p is None
    assert abs(got[0].p[0] + got[2].p[0]) < 1e-9 and got[0].p[0] != 0
