"""A dense network that scores fraud, trained in Spark.

It has the published layout: 20 inputs, dense layers of 256 relu,
256 sigmoid, 128 sigmoid, 128 relu and 64 relu units, and one sigmoid output,
trained on binary cross-entropy with RMSprop in mini-batches of 32. MLlib's
perceptron offers neither mixed activations nor RMSprop, so training is
data-parallel model averaging (McMahan et al., 2017): each epoch broadcasts
the weights, every shard of rows runs its mini-batches with NumPy, and the new
weights are the row-weighted mean of the shards' weights, added up on the
executors. Shards follow from the data, not from the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.numeric import in_equal_blocks
from txnscope.session import new_work_dir

LAYERS = [(256, "relu"), (256, "sigmoid"), (128, "sigmoid"), (128, "relu"), (64, "relu"),
          (1, "sigmoid")]
LEARNING_RATE, RHO, EPSILON = 0.001, 0.9, 1e-7
BATCH = 32
# Rows of one shard: enough steps per epoch to learn, few enough for one task.
SHARD_ROWS = 5000


@dataclass
class Network:
    weights: list[np.ndarray] = field(default_factory=list)  # W0, b0, W1, b1, ...

    @staticmethod
    def init(n_in: int, seed: int) -> "Network":
        """Glorot-uniform weights and zero biases."""
        rnd = np.random.default_rng(seed)
        ws, fan_in = [], n_in
        for units, _ in LAYERS:
            limit = np.sqrt(6.0 / (fan_in + units))
            ws.append(rnd.uniform(-limit, limit, size=(fan_in, units)))
            ws.append(np.zeros(units))
            fan_in = units
        return Network(ws)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def with_flat(self, flat: np.ndarray) -> "Network":
        out, pos = [], 0
        for w in self.weights:
            out.append(flat[pos:pos + w.size].reshape(w.shape))
            pos += w.size
        return Network(out)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            [(i, w.ravel().tolist(), list(w.shape)) for i, w in enumerate(self.weights)],
            "part int, values array<double>, shape array<int>").write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Network:
        parts = spark.read.parquet(path).orderBy("part").collect()
        return Network([np.array(p["values"]).reshape(p["shape"]) for p in parts])


def _act(z: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return np.maximum(z, 0.0)
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))


def forward(ws: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    outs = [x]
    for i, (_, kind) in enumerate(LAYERS):
        outs.append(_act(outs[-1] @ ws[2 * i] + ws[2 * i + 1], kind))
    return outs


def probabilities(ws: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return forward(ws, x)[-1][:, 0]


def _gradients(ws: list[np.ndarray], x: np.ndarray, y: np.ndarray):
    outs = forward(ws, x)
    p = np.clip(outs[-1][:, 0], 1e-7, 1 - 1e-7)
    loss = -(y * np.log(p) + (1 - y) * np.log(1 - p))
    # Sigmoid output with cross-entropy: d loss / d z = p - y.
    delta = ((outs[-1][:, 0] - y) / len(y))[:, None]
    grads = [None] * len(ws)
    for i in range(len(LAYERS) - 1, -1, -1):
        grads[2 * i] = outs[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            back = delta @ ws[2 * i].T
            a = outs[i]
            kind = LAYERS[i - 1][1]
            delta = back * ((a > 0).astype(float) if kind == "relu" else a * (1 - a))
    return grads, loss, (outs[-1][:, 0] >= 0.5).astype(float) == y


def train_partition(ws: list[np.ndarray], x: np.ndarray, y: np.ndarray, seed: int):
    """One epoch of RMSprop mini-batches over one partition's rows."""
    ws = [w.copy() for w in ws]
    acc = [np.zeros_like(w) for w in ws]
    order = np.random.default_rng(seed).permutation(len(y))
    loss_sum, right = 0.0, 0
    for s in range(0, len(y), BATCH):
        idx = order[s:s + BATCH]
        grads, loss, ok = _gradients(ws, x[idx], y[idx])
        loss_sum += float(loss.sum())
        right += int(ok.sum())
        for j, g in enumerate(grads):
            acc[j] = RHO * acc[j] + (1 - RHO) * g * g
            ws[j] -= LEARNING_RATE * g / (np.sqrt(acc[j]) + EPSILON)
    return ws, loss_sum, right


def _train_shard(bc, features: str, label: str, seed: int):
    """Trains one shard from the shared weights; returns its weights times its rows."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(pdf[features].to_numpy()).astype(float)
        y = pdf[label].to_numpy().astype(float)
        order = np.lexsort((y, *x.T))  # the same order however the rows arrive
        new, loss, right = train_partition(list(bc.value), x[order], y[order],
                                           seed + int(pdf["shard"].iloc[0]))
        parts = [w.ravel() * len(y) for w in new] + [np.array([len(y), loss, right], dtype=float)]
        return pd.DataFrame({"sums": [np.concatenate(parts).tobytes()]})
    return run


def fit_network(train: DataFrame, features: str, label: str, epochs: int = 4,
                seed: int = 0, shard_rows: int = SHARD_ROWS):
    """Trains the network; returns it and per-epoch (epoch, loss, accuracy) rows.

    Rows fall into shards of about ``shard_rows`` by a seeded hash. In each epoch every
    shard starts from the shared weights, and the new weights are their average by rows.
    Shards depend on the data alone, so any number of cores or partitions gives the same
    network but for rounding. Executors add the weights up in a tree.
    """
    spark = train.sparkSession
    n_in = len(train.select(features).first()[0])
    net = Network.init(n_in, seed)
    shards = max(1, round(train.count() / shard_rows))
    shard = F.pmod(F.xxhash64(F.lit(f"network:{seed}"), features), F.lit(shards))
    folder = new_work_dir(spark, "network-rows")
    train.select(features, label, shard.alias("shard")).write.mode("overwrite").parquet(folder)
    data = spark.read.parquet(folder)
    size = len(net.flat())
    history = []
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast(net.weights)
        trained = data.groupBy("shard").applyInPandas(
            _train_shard(bc, features, label, seed * 1_000_000 + epoch * 1000), "sums binary")
        total = (trained.rdd.map(lambda row: np.frombuffer(row.sums))
                 .treeReduce(lambda a, b: a + b))
        n, loss, right = total[size:]
        net = net.with_flat(total[:size] / n)
        bc.unpersist()
        history.append((epoch, float(loss / n), float(right / n)))
    return net, spark.createDataFrame(history, "epoch int, loss double, accuracy double")


def fraud_probability(net: Network, features: str) -> Column:
    """The network's fraud probability for an array column; null where that is null.

    It does not depend on which other rows are scored along with a row.
    """
    shared = SparkSession.active().sparkContext.broadcast(net.weights)

    @F.pandas_udf("double")
    def probability(vectors: pd.Series) -> pd.Series:
        out = np.full(len(vectors), None, dtype=object)
        present = np.flatnonzero(vectors.notna().to_numpy())
        if len(present):
            x = np.stack(vectors.iloc[present].to_numpy()).astype(float)
            out[present] = in_equal_blocks(x, lambda block: probabilities(shared.value, block))
        return pd.Series(out, dtype=object)

    return probability(features)


def network_scores(net: Network, df: DataFrame, features: str) -> DataFrame:
    """Adds the fraud ``probability`` and ``prediction`` (probability >= 0.5; NaN gives 0)."""
    scored = df.withColumn("probability", fraud_probability(net, features))
    flagged = ~F.isnan("probability") & (F.col("probability") >= 0.5)
    return scored.withColumn("prediction", F.when(F.col("probability").isNotNull(), flagged.cast("int")))
