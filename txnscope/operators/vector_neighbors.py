"""Exact nearest neighbours in many dimensions, over blocks with bounding boxes.

A search tree, fitted on a sample, puts vectors that lie close together
into the same block. A block first finds its vectors' neighbours among its own members; the
distance of the last of them is how far a vector has to look. It then visits only the blocks
whose bounding box comes that near. All other blocks are skipped, and nothing is missed.

Equal vectors count as one with several ids, of which no more than are needed go along.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.splits import Splits, between

BLOCK_ROWS = 2048      # vectors in a block, until there are MOST_BLOCKS of them
MOST_BLOCKS = 4096     # the boxes of all blocks go to every task
SAMPLE_PER_BLOCK = 32
CELLS = 1 << 21        # distances that a task computes at a time
NO_ID = np.iinfo(np.int64).max


def middle_splits(sample: np.ndarray, blocks: int) -> Splits:
    """A tree that cuts the sample into up to ``blocks`` parts of similar size."""
    nodes, waiting = [], [(sample, blocks, None, None)]
    while waiting:
        rows, parts, parent, side = waiting.pop()
        if parent is not None:
            nodes[parent][side] = len(nodes)
        feature, threshold = -1, 0.0
        spread = np.ptp(rows, axis=0) if parts > 1 and len(rows) > 1 else np.zeros(1)
        if spread.max() > 0:
            feature = int(spread.argmax())
            values = np.sort(rows[:, feature])
            # The widest gap in the middle half, so that what lies together stays together.
            quarter = len(values) // 4
            gaps = np.diff(values)
            middle = gaps[quarter:len(gaps) - quarter]
            at = quarter + int(middle.argmax()) if middle.any() else int(gaps.argmax())
            threshold = between(values[at], values[at + 1])
            low = rows[:, feature] <= threshold
            parts_low = min(max(round(parts * low.mean()), 1), parts - 1)
            waiting += [(rows[~low], parts - parts_low, len(nodes), "right"),
                        (rows[low], parts_low, len(nodes), "left")]
        nodes.append({"feature": feature, "threshold": threshold, "left": -1, "right": -1})
    return Splits(**{name: np.array([node[name] for node in nodes]) for name in nodes[0]})


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, each summed feature by feature, so that equal pairs tie exactly."""
    total = np.zeros((len(a), len(b)))
    for one, other in zip(a.T, b.T):
        total += (one[:, None] - other) ** 2
    return np.sqrt(total)


def nearest(queries: np.ndarray, members: np.ndarray, ids: np.ndarray,
            keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` smallest (distance, id) of each query, filled up with (inf, NO_ID).

    Row i of ``ids`` has the ids of member i in ascending order, filled up likewise; members
    come in the order of their first ids.
    """
    far, found = [], []
    step = max(1, CELLS // len(members))
    for at in range(0, len(queries), step):
        apart = distances(queries[at:at + step], members)
        near = np.argsort(apart, axis=1, kind="stable")[:, :keep] if len(members) <= keep else (
            np.argpartition(apart, keep - 1, axis=1)[:, :keep])
        last = np.take_along_axis(apart, near, axis=1).max(axis=1)
        # Where more members are as far as the last one, the smallest ids win.
        for row in np.flatnonzero((apart <= last[:, None]).sum(axis=1) > near.shape[1]):
            near[row] = np.argsort(apart[row], kind="stable")[:keep]
        names = ids[near].reshape(len(near), -1)
        length = np.repeat(np.take_along_axis(apart, near, axis=1), ids.shape[1], axis=1)
        length[names == NO_ID] = np.inf
        order = np.lexsort((names, length), axis=1)[:, :keep]
        far.append(np.take_along_axis(length, order, axis=1))
        found.append(np.take_along_axis(names, order, axis=1))
    return np.concatenate(far), np.concatenate(found)


def unpacked(members) -> tuple[np.ndarray, np.ndarray]:
    """The vectors and ids of a block, in the order of the first ids."""
    ids = np.array([member["ids"] for member in members])
    order = np.argsort(ids[:, 0])
    return np.array([member["vector"] for member in members], dtype=float)[order], ids[order]


def packed_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """(block, low, high, members) of vectors (ids, vector) that lie close together."""
    count = vectors.count()
    size = max(block_rows, ceil(count / MOST_BLOCKS))
    blocks = ceil(count / size)
    share = min(1.0, SAMPLE_PER_BLOCK * blocks / max(count, 1))
    drawn = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) <= share * (1 << 30)
    sample = vectors.where(drawn).select("vector").toPandas().vector
    tree = vectors.sparkSession.sparkContext.broadcast(
        middle_splits(np.stack(sample) if len(sample) else np.zeros((1, 1)), blocks))

    @F.pandas_udf("int")
    def part(batch: pd.Series) -> pd.Series:
        leaves = tree.value.leaf_of(np.stack(batch)) if len(batch) else np.zeros(0)
        return pd.Series(leaves.astype("int32"))

    placed = vectors.withColumn("part", part("vector")).checkpoint(eager=True)
    pieces = placed.groupBy("part").agg(F.ceil(F.count("*") / size).alias("pieces"))
    width = len(sample.iloc[0]) if len(sample) else 0
    entries = [F.col("vector")[i] for i in range(width)]
    piece = F.pmod(F.xxhash64("vector"), "pieces")
    return (placed.join(F.broadcast(pieces), "part").groupBy("part", piece.alias("piece"))
            .agg(F.array(*map(F.min, entries)).alias("low"), F.array(*map(F.max, entries)).alias("high"),
                 F.collect_list(F.struct("ids", "vector")).alias("members"))
            .select((F.col("part") * F.lit(1 << 20) + F.col("piece")).alias("block"), "low", "high", "members")
            .checkpoint(eager=True))


def block_visits(blocks: DataFrame, keep: int) -> DataFrame:
    """(target, vectors, ids): per block, which of its vectors have to look into which block."""
    boxes = blocks.select("block", "low", "high", F.size("members").alias("count")).toPandas()
    shared = blocks.sparkSession.sparkContext.broadcast((
        boxes.block.to_numpy(), np.array(boxes.low.tolist()), np.array(boxes.high.tolist()),
        boxes["count"].to_numpy() >= keep))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, low, high, enough = shared.value
        for _, members in (row for frame in batches for row in frame.itertuples(index=False)):
            vectors, ids = unpacked(members)
            reach = nearest(vectors, vectors, ids, keep)[0][:, -1] * (1 + 1e-9)
            # Boxes too far from the whole block need no look at its single vectors.
            gaps = np.maximum(low - vectors.max(axis=0), vectors.min(axis=0) - high).clip(0)
            within = np.flatnonzero(np.sqrt((gaps ** 2).sum(axis=1)) <= reach.max())
            # A box with enough members bounds the search by its farthest corner.
            for at in within[enough[within]]:
                corner = np.maximum(vectors - low[at], high[at] - vectors)
                reach = np.minimum(reach, np.sqrt((corner ** 2).sum(axis=1)) * (1 + 1e-9))
            for at in within:
                gap = np.maximum(low[at] - vectors, vectors - high[at]).clip(0)
                goes = np.sqrt((gap ** 2).sum(axis=1)) <= reach
                if goes.any():
                    yield pd.DataFrame({"target": [names[at]], "vectors": [vectors[goes].tobytes()],
                                        "ids": [ids[goes, 0].tobytes()]})

    return blocks.select("block", "members").mapInPandas(
        visits, "target long, vectors binary, ids binary")


def nearest_rows(rows: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(_id, nbrs): the ids of each row's ``k`` nearest other rows, nearest first.

    ``rows`` has ``_id`` (a unique long) and ``_f`` (arrays of one length, without nulls).
    Ties go to the smaller id. With fewer than k other rows all of them are returned.
    """
    keep = k + 1  # a row finds itself too
    first = Window.partitionBy("_f").orderBy("_id")
    ids = F.array_sort(F.collect_list("_id"))
    fill = F.array_repeat(F.lit(int(NO_ID)), F.lit(keep) - F.size("ids"))
    vectors = (rows.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= keep)
               .groupBy(F.col("_f").alias("vector")).agg(ids.alias("ids"))
               .withColumn("ids", F.concat("ids", fill)).checkpoint(eager=True))
    blocks = packed_blocks(vectors, block_rows)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in batches for row in frame.itertuples(index=False)):
            members, ids = unpacked(row.members)
            names = np.frombuffer(row.ids, np.int64)
            far, found = nearest(np.frombuffer(row.vectors).reshape(len(names), -1), members, ids, keep)
            yield pd.DataFrame({"first": names, "far": list(far), "found": list(found)})

    near = F.flatten(F.collect_list(F.arrays_zip("far", "found")))
    found = (block_visits(blocks, keep).join(blocks.select(F.col("block").alias("target"), "members"), "target")
             .mapInPandas(compared, "first long, far array<double>, found array<long>")
             .groupBy("first").agg(F.slice(F.array_sort(near), 1, keep)["found"].alias("found")))
    by_vector = vectors.select(F.col("vector").alias("_f"), F.col("ids")[0].alias("first")).join(found, "first")
    others = F.filter("found", lambda other: (other != F.col("_id")) & (other != int(NO_ID)))
    return rows.join(by_vector, "_f").select("_id", F.slice(others, 1, k).alias("nbrs"))
