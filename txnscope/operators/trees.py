"""A Gini decision tree without a depth limit, on any number of rows.

MLlib grows the top of the tree over all rows, deep enough that most of its leaves hold at
most ``LEAF_ROWS`` rows; a leaf that holds more is grown on by MLlib over its rows alone.
Then every leaf that is still mixed goes to one task, which splits its rows with exact
thresholds until each part has one class or consists of equal rows.

The top is small and goes to every task. The subtrees below it may be as many as the rows
deserve; they stay in a table, and rows meet the subtree of their leaf in a grouped join.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.operators.splits import Splits, between
from txnscope.session import new_work_dir

LEAF_ROWS = 50_000  # rows that one task splits; about 50 MB of working arrays
MOST_DEPTH = 30     # MLlib's deepest tree
BINS = 256

NODES = ("feature array<int>, threshold array<double>, left array<int>, right array<int>, "
         "rows array<long>, frauds array<long>")


@dataclass
class ClassTree(Splits):
    """Splits with the number of training rows and of frauds among them at each node."""

    rows: np.ndarray
    frauds: np.ndarray

    @staticmethod
    def of(row) -> ClassTree:
        """The tree in a row of ``NODES``."""
        return ClassTree(*(np.array(row[name]) for name in (
            "feature", "threshold", "left", "right", "rows", "frauds")))

    def columns(self) -> dict[str, list]:
        return {name: values.tolist() for name, values in vars(self).items()}

    def classes(self) -> np.ndarray:
        """The larger class at each node; 0 where both are equal."""
        return (2 * self.frauds > self.rows).astype(np.int64)

    def decreases(self, width: int) -> np.ndarray:
        """Per feature, the rows' impurity that its splits remove."""
        impurity = 2 * self.frauds * (self.rows - self.frauds) / self.rows
        at = np.flatnonzero(self.feature >= 0)
        removed = impurity[at] - impurity[self.left[at]] - impurity[self.right[at]]
        return np.bincount(self.feature[at], np.maximum(removed, 0), width)

    def grafted(self, leaf: int, other: ClassTree) -> ClassTree:
        """This tree with ``other`` in the place of a leaf."""
        size = len(self.feature)
        # The root of ``other`` takes the leaf's number, its other nodes follow at the end.
        moved = {side: np.where(other.feature >= 0, getattr(other, side) + size - 1, -1)
                 for side in ("left", "right")}
        joined = {}
        for name, values in vars(self).items():
            new = moved.get(name, getattr(other, name))
            joined[name] = np.concatenate([values, new[1:]])
            joined[name][leaf] = new[0]
        return ClassTree(**joined)


def best_split(x: np.ndarray, y: np.ndarray) -> tuple[int, float] | None:
    """The feature and threshold that leave the least Gini impurity; None for equal rows.

    Ties go to the first feature, then to the lowest threshold.
    """
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    frauds, total = y[order].cumsum(axis=0)[:-1], y.sum()
    left = np.arange(1, len(y))[:, None]
    right = len(y) - left
    cost = frauds * (left - frauds) / left + (total - frauds) * (right - total + frauds) / right
    cost[~(values[1:] > values[:-1])] = np.inf
    if not np.isfinite(cost).any():
        return None
    feature, at = divmod(int(cost.T.argmin()), len(cost))
    return feature, between(values[at, feature], values[at + 1, feature])


def grown(x: np.ndarray, y: np.ndarray) -> ClassTree:
    """The tree of some rows, split until no impure leaf can be split."""
    nodes, waiting = [], [(np.arange(len(y)), None, None)]
    while waiting:
        rows, parent, side = waiting.pop()
        if parent is not None:
            nodes[parent][side] = len(nodes)
        frauds = int(y[rows].sum())
        split = best_split(x[rows], y[rows]) if 0 < frauds < len(rows) else None
        if split:
            goes_left = x[rows, split[0]] <= split[1]
            waiting += [(rows[~goes_left], len(nodes), "right"), (rows[goes_left], len(nodes), "left")]
        feature, threshold = split or (-1, 0.0)
        nodes.append({"feature": feature, "threshold": threshold, "left": -1, "right": -1,
                      "rows": len(rows), "frauds": frauds})
    return ClassTree(**{name: np.array([node[name] for node in nodes]) for name in nodes[0]})


def binned_tree(rows: DataFrame, count: int, leaf_rows: int, seed: int) -> ClassTree:
    """MLlib's tree over ``rows`` (features, label), up to leaves of about ``leaf_rows``."""
    spark = rows.sparkSession
    depth = min(MOST_DEPTH, max(2, ceil(log2(count / leaf_rows)) + 3))
    model = DecisionTreeClassifier(
        impurity="gini", maxDepth=depth, maxBins=BINS, minInstancesPerNode=1, minInfoGain=0.0,
        seed=seed, cacheNodeIds=True, checkpointInterval=10).fit(
            rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double")))
    folder = f"{new_work_dir(spark, 'binned-tree')}/model"
    model.save(folder)
    table = spark.read.parquet(f"{folder}/data").select(
        "id", F.col("split.featureIndex").alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"),
        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        (F.col("impurityStats")[0] + F.coalesce(F.get("impurityStats", F.lit(1)), F.lit(0.0)))
        .cast("long").alias("rows"),
        F.coalesce(F.get("impurityStats", F.lit(1)), F.lit(0.0)).cast("long").alias("frauds"))
    # The number of nodes follows from the depth above.
    nodes = table.toPandas().sort_values("id").drop(columns="id")
    return ClassTree(**{name: nodes[name].to_numpy() for name in nodes})


def halved(rows: DataFrame) -> ClassTree:
    """A single split in the middle of the first feature that varies."""
    width = len(rows.first().features)
    ends = rows.agg(*[F.min(F.col("features")[i]) for i in range(width)],
                    *[F.max(F.col("features")[i]) for i in range(width)]).first()
    feature = next(i for i in range(width) if ends[i] < ends[width + i])
    threshold = between(ends[feature], ends[width + feature])
    goes_left = F.col("features")[feature] <= threshold
    n, frauds, left, left_frauds = rows.agg(
        F.count("*"), F.sum("label"), F.count_if(goes_left), F.sum(F.when(goes_left, F.col("label")))).first()
    return ClassTree(*map(np.array, ([feature, -1, -1], [threshold, 0.0, 0.0], [1, -1, -1], [2, -1, -1],
                                     [n, left, n - left], [frauds, left_frauds, frauds - left_frauds])))


def feature_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column, all lists of one length, as a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def placed_rows(rows: DataFrame, features: str, top: ClassTree, leaf: str, kind: str) -> DataFrame:
    """``rows`` with the leaf of the top that each ends in, and the larger class there."""
    shared = rows.sparkSession.sparkContext.broadcast((top, top.classes()))

    @F.pandas_udf("leaf int, kind int")
    def place(vectors: pd.Series) -> pd.DataFrame:
        tree, classes = shared.value
        at = tree.leaf_of(np.stack(vectors.to_numpy())) if len(vectors) else np.zeros(0, np.int64)
        return pd.DataFrame({"leaf": at, "kind": classes[at]})

    return rows.withColumn("_place", place(features)).select(
        *rows.columns, F.col("_place.leaf").alias(leaf), F.col("_place.kind").alias(kind))


@dataclass
class FraudTree:
    """The top of the tree, and a table (leaf, decreases, ``NODES``) of what is below it."""

    top: ClassTree
    below: DataFrame
    width: int

    @staticmethod
    def load(spark: SparkSession, folder: str) -> FraudTree:
        top = spark.read.parquet(f"{folder}/top").first()
        return FraudTree(ClassTree.of(top), spark.read.parquet(f"{folder}/below"), top.width)

    def size(self) -> tuple[int, int]:
        """(nodes, depth) of the whole tree."""
        depth = self.top.depths()

        def sizes(batches):
            for frame in batches:
                trees = [ClassTree.of(row) for row in frame.to_dict("records")]
                yield pd.DataFrame({"nodes": [len(tree.feature) - 1 for tree in trees],
                                    "depth": [int(depth[leaf] + tree.depths().max())
                                              for leaf, tree in zip(frame.leaf, trees)]})

        nodes, deepest = self.below.mapInPandas(sizes, "nodes long, depth long").agg(
            F.sum("nodes"), F.max("depth")).first()
        return len(depth) + (nodes or 0), max(int(depth.max()), deepest or 0)

    def importances(self) -> np.ndarray:
        """Per feature, its share of the impurity removed by all splits of the tree."""
        total = self.top.decreases(self.width)
        for row in (self.below.select(F.posexplode("decreases").alias("feature", "value"))
                    .groupBy("feature").agg(F.sum("value").alias("value")).collect()):
            total[row.feature] += row.value
        return total / (total.sum() or 1.0)

    def predictions(self, rows: DataFrame, features: str, name: str = "prediction") -> DataFrame:
        """``rows`` with the class of each, 0 or 1; no row may lack its features.

        Rows whose leaf has a subtree meet it in groups of at most about ``LEAF_ROWS``,
        however many share the leaf.
        """
        spark = rows.sparkSession
        folder = new_work_dir(spark, "tree-rows")
        placed_rows(rows, features, self.top, "_leaf", "_class").write.mode("overwrite").parquet(folder)
        placed = spark.read.parquet(folder)
        # There are no more of them than leaves of the top, which every task has anyway. Sent to
        # the rows, they leave a leaf with very many rows spread over all tasks.
        leaves = F.broadcast(self.below.select(F.col("leaf").alias("_leaf")))
        sizes = F.broadcast(placed.groupBy("_leaf").agg(
            F.ceil(F.count("*") / LEAF_ROWS).cast("int").alias("_pieces")).join(leaves, "_leaf"))
        piece = F.pmod(F.xxhash64(*rows.columns), "_pieces").cast("int")
        mixed = placed.join(sizes, "_leaf").withColumn("_piece", piece)
        subtrees = self.below.join(sizes.toDF("leaf", "pieces"), "leaf").withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        kind = T.StructType([*rows.schema.fields, T.StructField(name, T.IntegerType())])

        def judged(part: pa.Table, subtree: pa.Table) -> pa.Table:
            chosen = part.select(rows_columns)
            if not part.num_rows:
                return chosen.append_column(name, pa.array([], pa.int32()))
            tree = ClassTree.of(subtree.to_pylist()[0])
            found = tree.classes()[tree.leaf_of(feature_rows(part[features]))]
            return chosen.append_column(name, pa.array(found, pa.int32()))

        rows_columns = rows.columns
        deep = (mixed.groupBy("_leaf", "_piece")
                .cogroup(subtrees.groupBy("leaf", "piece")).applyInArrow(judged, kind))
        flat = (placed.join(leaves, "_leaf", "left_anti")
                .select(*rows.columns, F.col("_class").alias(name)))
        return flat.union(deep)


def fit_tree(train: DataFrame, features: str, label: str, folder: str, seed: int = 42,
             leaf_rows: int = LEAF_ROWS) -> FraudTree:
    """Fits the tree to rows with a 0/1 label, and saves it in a new ``folder``."""
    spark = train.sparkSession
    rows_folder = new_work_dir(spark, "tree-training")
    # Adding zero turns a negative zero into a positive one.
    train.select(F.transform(features, lambda value: value + 0.0).alias("features"),
                 F.col(label).cast("int").alias("label")).write.mode("overwrite").parquet(rows_folder)
    rows = spark.read.parquet(rows_folder)
    count = rows.count()
    if not count:
        raise ValueError("a tree needs at least one training row")
    top = binned_tree(rows, count, leaf_rows, seed)
    while True:
        placed = placed_rows(rows, "features", top, "leaf", "class")
        # Equal rows cannot be split, however many there are; nor need rows of one class.
        mixed = placed.groupBy("leaf").agg(
            F.count("*").alias("n"), F.sum("label").alias("frauds"),
            F.min(F.xxhash64("features")).alias("one"), F.max(F.xxhash64("features")).alias("other")).where(
                "frauds > 0 AND frauds < n AND one != other").select("leaf", "n")
        mixed_folder = new_work_dir(spark, "tree-leaves")
        mixed.write.mode("overwrite").parquet(mixed_folder)
        mixed = spark.read.parquet(mixed_folder)
        large = mixed.where(F.col("n") > leaf_rows).collect()
        if not large:
            break
        for leaf, n in large:
            inside = placed.where(F.col("leaf") == leaf)
            more = binned_tree(inside, n, leaf_rows, seed)
            top = top.grafted(leaf, more if len(more.feature) > 1 else halved(inside))

    width = len(rows.first().features)

    def finished(part: pa.Table) -> pa.Table:
        tree = grown(feature_rows(part["features"]), part["label"].to_numpy().astype(np.int64))
        row = {"leaf": part["leaf"][0].as_py(), "decreases": tree.decreases(width).tolist()}
        return pa.Table.from_pylist([row | tree.columns()], schema)

    schema = pa.schema([("leaf", pa.int32()), ("decreases", pa.list_(pa.float64())),
                        *((name, pa.list_(kind)) for name, kind in (
                            ("feature", pa.int32()), ("threshold", pa.float64()), ("left", pa.int32()),
                            ("right", pa.int32()), ("rows", pa.int64()), ("frauds", pa.int64())))])
    (placed.join(mixed.select("leaf"), "leaf").groupBy("leaf")
     .applyInArrow(finished, f"leaf int, decreases array<double>, {NODES}")
     .write.parquet(f"{folder}/below"))
    spark.createDataFrame([top.columns() | {"width": width}], f"width int, {NODES}") \
        .write.parquet(f"{folder}/top")
    return FraudTree.load(spark, folder)
