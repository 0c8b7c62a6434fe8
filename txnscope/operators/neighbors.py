"""Exact k-nearest-neighbour joins in two dimensions, over blocks with bounding boxes.

For every query point, the k reference points with the smallest Euclidean distance (ties
to the smaller reference id):

1. Of the reference points sharing one coordinate, only the k smallest ids can ever be
   chosen, so a coordinate held by a third of the table costs k rows from here on.
2. A search tree, fitted on a sample, puts references that lie close together into the same
   block, of similar size wherever they are. Each query first looks into the block that its
   own place belongs to.
3. The k-th distance found there is how far a query has to look. Most queries reach no
   other block and are done. The others look into all blocks whose bounding box comes that
   near, and the k best of these are the answer.

So a query travels once, and once more for each block in its reach, however unevenly the
references are spread (points on a few lines, dense clusters, far outliers). The queries of
a crowded block are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.operators.splits import Splits
from txnscope.operators.vector_neighbors import distances, middle_splits
from txnscope.session import stored

BLOCK_ROWS = 1024      # references in a block, until there are MOST_BLOCKS of them
MOST_BLOCKS = 1 << 15  # the boxes of all blocks go to every task
SAMPLE_PER_BLOCK = 16
PIECE_ROWS = 1 << 16   # queries of one block that a task takes at a time
CELLS = 1 << 20        # distances that a task computes at a time
DONE = -1              # in place of a block, for a query that needs no further one


def thin_duplicates(refs: DataFrame, k: int) -> DataFrame:
    """Keeps, per exact coordinate, the k smallest reference ids."""
    w = Window.partitionBy("rx", "ry").orderBy("rid")
    return refs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


@dataclass
class Blocks:
    """The search tree of the references; its leaves are the blocks.

    ``low`` and ``high`` are the corners of the box around the references of each node, and
    ``full`` is the smallest node around it that holds k of them.
    """

    splits: Splits
    low: np.ndarray
    high: np.ndarray
    full: np.ndarray

    @staticmethod
    def around(splits: Splits, boxes: pd.DataFrame, k: int) -> Blocks:
        nodes = len(splits.feature)
        low, high = np.full((nodes, 2), np.inf), np.full((nodes, 2), -np.inf)
        count, full = np.zeros(nodes, dtype=np.int64), np.arange(nodes)
        low[boxes.block], high[boxes.block] = boxes[["minx", "miny"]], boxes[["maxx", "maxy"]]
        count[boxes.block] = boxes["n"]
        inner = np.flatnonzero(splits.feature >= 0)
        for node in inner[::-1]:  # a node comes after its parent
            sides = [splits.left[node], splits.right[node]]
            low[node], high[node] = low[sides].min(axis=0), high[sides].max(axis=0)
            count[node] = count[sides].sum()
        for node in inner:
            for side in (splits.left[node], splits.right[node]):
                full[side] = side if count[side] >= k else full[node]
        return Blocks(splits, low, high, full)

    def farthest(self, block: int, points: np.ndarray) -> np.ndarray:
        """A distance within which each point has k references, if there are so many."""
        node = self.full[block]
        corner = np.maximum(np.abs(points - self.low[node]), np.abs(points - self.high[node]))
        return np.sqrt((corner ** 2).sum(axis=1))

    def reached(self, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(block, rows) of the points that have the block's box within their reach."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            gap = np.maximum(self.low[node] - points[rows], points[rows] - self.high[node]).clip(0)
            rows = rows[np.sqrt((gap ** 2).sum(axis=1)) <= reach[rows]]
            if len(rows) and self.splits.feature[node] < 0:
                yield int(node), rows
            elif len(rows):
                waiting += [(self.splits.left[node], rows), (self.splits.right[node], rows)]


def nearest(points: np.ndarray, members: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(row, member, distance, rank) of the k members nearest each point, ties to the earlier one."""
    parts = []
    step = max(1, CELLS // len(members))
    for at in range(0, len(points), step):
        apart = distances(points[at:at + step], members)
        last = np.partition(apart, k - 1, axis=1)[:, k - 1:k] if len(members) > k else np.inf
        row, member = np.nonzero(apart <= last)
        far = apart[row, member]
        order = np.lexsort((member, far, row))
        row, member, far = row[order], member[order], far[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
        best = rank <= k
        parts.append((row[best] + at, member[best], far[best], rank[best]))
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _block_of(tree, x: str, y: str) -> Column:
    @F.pandas_udf("int")
    def block(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(tree.value.leaf_of(np.column_stack([xs, ys])).astype("int32"))

    return block(x, y)


def _side_by_side(queries: DataFrame, refs: DataFrame, look: Callable, schema: T.StructType) -> DataFrame:
    """``look(queries, references)`` for every block, in pieces where it has many queries."""
    pieces = F.broadcast(queries.groupBy("block").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(PIECE_ROWS)).cast("int").alias("pieces")))
    dealt = queries.join(pieces, "block").withColumn(
        "piece", F.pmod(F.xxhash64("qid"), F.col("pieces")).cast("int")).drop("pieces")
    copied = refs.join(pieces, "block").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")
    return (dealt.groupBy("block", "piece").cogroup(copied.groupBy("block", "piece"))
            .applyInPandas(look, schema))


def knn_join(queries: DataFrame, refs: DataFrame, k: int = 10, payload: tuple[str, ...] = (),
             exact: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest references of each query.

    With ``exact=False`` a query looks into its own block only: an approximate answer from
    one comparison per query, whose neighbours are real references at distances no smaller
    than the true ones.

    ``queries`` has ``qid`` (unique), ``qx``, ``qy``; ``refs`` has ``rid`` (unique,
    orderable), ``rx``, ``ry`` and the ``payload`` columns. Rows with a null
    coordinate take no part. Returns ``qid, rank, rid, distance, *payload`` with
    rank 1..min(k, references).
    """
    q = (queries.select("qid", F.col("qx").cast("double"), F.col("qy").cast("double"))
         .where(F.col("qx").isNotNull() & F.col("qy").isNotNull()))
    r = (refs.select("rid", F.col("rx").cast("double"), F.col("ry").cast("double"), *payload)
         .where(F.col("rx").isNotNull() & F.col("ry").isNotNull()))
    r = stored(thin_duplicates(r, k), "references")
    count, context = r.count(), r.sparkSession.sparkContext
    blocks = min(ceil(count / block_rows), MOST_BLOCKS)
    share = min(1.0, SAMPLE_PER_BLOCK * blocks / max(count, 1))
    drawn = F.pmod(F.xxhash64("rx", "ry"), F.lit(1 << 30)) <= share * (1 << 30)
    sample = r.where(drawn).select("rx", "ry").toPandas().to_numpy(float)
    splits = middle_splits(sample if len(sample) else np.zeros((1, 2)), blocks)
    tree = context.broadcast(splits)
    r = r.withColumn("block", _block_of(tree, "rx", "ry"))
    q = stored(q.withColumn("block", _block_of(tree, "qx", "qy")), "queries")
    boxes = r.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"), F.min("rx").alias("minx"), F.max("rx").alias("maxx"),
        F.min("ry").alias("miny"), F.max("ry").alias("maxy")).toPandas()
    shared = context.broadcast(Blocks.around(splits, boxes, k))
    taken = ["rid", *payload]

    def found(near: pd.DataFrame, members: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame, tuple]:
        members = members.sort_values("rid")
        points = near[["qx", "qy"]].to_numpy(float)
        return points, members, nearest(points, members[["rx", "ry"]].to_numpy(float), k)

    def own_block(near: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if near.empty or members.empty:
            return pd.DataFrame({name: [] for name in first_schema.names})
        points, members, (row, member, far, rank) = found(near, members)
        own = int(near.block.iloc[0])
        reach = shared.value.farthest(own, points)
        reach[row[rank == k]] = far[rank == k]
        # A hair more, so that rounding never drops an equal distance.
        visits = list(shared.value.reached(points, reach * (1 + 1e-12))) if exact or len(members) < k else []
        goes_on = np.zeros(len(points), dtype=bool)
        for block, rows in visits:
            goes_on[rows] |= block != own
        visits = [(block, rows[goes_on[rows]]) for block, rows in visits]
        done = ~goes_on[row]
        again = np.concatenate([rows for _, rows in visits] or [row[:0]])
        target = np.repeat([block for block, _ in visits], [len(rows) for _, rows in visits]).astype(int)
        # Where a query goes on, the columns of the references mean nothing.
        fill = np.zeros(len(again), dtype=int)
        result = members[taken].take(np.concatenate([member[done], fill])).reset_index(drop=True)
        at = np.concatenate([row[done], again])
        return result.assign(
            qid=near.qid.to_numpy()[at], qx=points[at, 0], qy=points[at, 1],
            rank=np.concatenate([rank[done], fill]), distance=np.concatenate([far[done], fill]),
            block=np.concatenate([np.full(done.sum(), DONE), target]))[first_schema.names]

    def any_block(near: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if near.empty or members.empty:
            return pd.DataFrame({name: [] for name in next_schema.names})
        _, members, (row, member, far, _) = found(near, members)
        return members[taken].take(member).reset_index(drop=True).assign(
            qid=near.qid.to_numpy()[row], distance=far)[next_schema.names]

    next_schema = T.StructType([q.schema["qid"], T.StructField("distance", T.DoubleType()),
                                *[r.schema[name] for name in taken]])
    first_schema = T.StructType([*next_schema, q.schema["qx"], q.schema["qy"],
                                 T.StructField("rank", T.IntegerType()), q.schema["block"]])
    columns = ["qid", "rank", "rid", "distance", *payload]
    first = stored(_side_by_side(q, r, own_block, first_schema), "neighbours")
    going_on = first.where(F.col("block") != DONE).select("qid", "qx", "qy", "block")
    best = Window.partitionBy("qid").orderBy("distance", "rid")
    others = (_side_by_side(going_on, r, any_block, next_schema)
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return first.where(F.col("block") == DONE).select(*columns).union(others.select(*columns))


def majority_vote(neighbours: DataFrame, label: str = "is_fraud", k: int = 10) -> DataFrame:
    """Per query: positives among its neighbours and the class by strict majority of k.

    A tie (k/2 each) gives class 0, as a uniform vote with the smaller class
    label winning ties does.
    """
    return (neighbours.groupBy("qid")
            .agg(F.sum(label).cast("int").alias("fraud_neighbours"))
            .withColumn("prediction",
                        (F.col("fraud_neighbours") * 2 > F.lit(k)).cast("int")))
