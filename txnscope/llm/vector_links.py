"""Links between near-equal vectors, by product quantisation and an exact check.

Inverted lists hold every vector under its nearest coarse centre. A vector also visits the
lists around its own, at first as a small code per subspace of its residual: table look-ups
estimate its distance to the members of the list. Where one comes close enough, the whole
vector follows, and the exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.components import connected_components
from txnscope.llm.storage import written

SAMPLE = 20_000     # vectors that the centres and codes are fitted on, at least
PER_CENTRE = 10     # vectors of the sample for each centre, at least
MOST_LISTS = 20_000  # one per root of the number of vectors, up to 400 million of them
PARTS = 8           # subspaces
CODES = 256         # per subspace
BLOCK = 1024        # vectors of a list that one row of the joins holds
CELLS = 1 << 22     # numbers in a working array
SPREADS = 3.0       # standard deviations of a neighbour's offset that the search covers


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half, step = (centres ** 2).sum(axis=1) / 2, max(1, CELLS // len(centres))
    return np.concatenate([np.zeros(0, np.int64), *(
        (rows[at:at + step] @ centres.T - half).argmax(axis=1) for at in range(0, len(rows), step))])


def clustered(rows: np.ndarray, count: int, seed: int) -> np.ndarray:
    """``count`` centres of the rows by k-means; an empty cluster keeps its old centre."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.permutation(len(rows))[:count]].copy()
    for _ in range(10):
        label = nearest(rows, centres)
        order = np.argsort(label, kind="stable")
        at = np.flatnonzero(np.diff(label[order], prepend=-1))
        centres[label[order][at]] = (np.add.reduceat(rows[order], at)
                                     / np.diff(at, append=len(rows))[:, None])
    return centres


@dataclass
class VectorIndex:
    """Coarse centres, the codewords of each subspace, and the covariance of the residuals."""

    centres: np.ndarray
    words: list[np.ndarray]
    spread: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int) -> VectorIndex:
        centres = clustered(sample, min(lists, len(sample)), 1)
        rest = sample - centres[nearest(sample, centres)]
        return VectorIndex(centres, [clustered(part, min(CODES, len(part)), 2)
                                     for part in np.array_split(rest, PARTS, axis=1)],
                           rest.T @ rest / len(rest))

    def codes(self, rows: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(code of each subspace, distance between each vector and what its codes say)."""
        rest = np.array_split(rows - self.centres[label], PARTS, axis=1)
        codes = np.column_stack([nearest(p, w) for p, w in zip(rest, self.words)])
        error = sum(((p - w[c]) ** 2).sum(axis=1) for p, w, c in zip(rest, self.words, codes.T))
        return codes.astype(np.uint8), np.sqrt(error)

    def estimates(self, members: np.ndarray, label: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances between unit vectors and coded ones of any list, by table look-up."""
        inner, squares = members @ self.centres[label].T, (self.centres[label] ** 2).sum(axis=1)
        centres = np.array_split(self.centres[label], PARTS, axis=1)
        parts = np.array_split(members, PARTS, axis=1)
        for part, centre, words, code in zip(parts, centres, self.words, codes.T):
            inner += (part @ words.T)[:, code]
            squares += ((2 * centre + words[code]) * words[code]).sum(axis=1)
        return 1 + squares - 2 * inner

    def visited(self, rows: np.ndarray, own: np.ndarray, reach: float,
                spreads: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, other list) wherever a neighbour within ``reach`` may lie.

        A neighbour is in another list only if it lies across the plane between the two
        centres. How far a neighbour is off in that direction follows from how the
        residuals spread; lists whose plane is more than ``spreads`` standard deviations away
        are left out, and with infinitely many only those that ``reach`` rules out. Of two
        lists, only the vectors of one visit the other, so each pair meets once.
        """
        squares, turned = (self.centres ** 2).sum(axis=1), self.centres @ self.spread
        forms, total = (turned * self.centres).sum(axis=1), max(np.trace(self.spread), 1e-30)
        number = np.arange(len(self.centres))
        found = []
        step = max(1, CELLS // len(number))
        for at in range(0, len(rows), step):
            mine, label = np.unique(own[at:at + step], return_inverse=True)
            gaps = squares[mine, None] + squares - 2 * self.centres[mine] @ self.centres.T
            along = forms[mine, None] + forms - 2 * turned[mine] @ self.centres.T
            most = np.sqrt(np.maximum(gaps, 0))
            if np.isfinite(spreads):
                most = np.minimum(most, spreads * np.sqrt(np.maximum(along, 0) / total))
            goes = (mine[:, None] != number) & (((mine[:, None] + number) % 2 == 0)
                                                == (mine[:, None] < number))
            limit = np.where(goes, reach * most + 1e-9, -1.0)
            scores = squares / 2 - rows[at:at + step] @ self.centres.T
            ahead = scores - scores[np.arange(len(label)), own[at:at + step]][:, None]
            row, other = np.nonzero(ahead <= limit[label])
            found.append((row + at, other))
        return tuple(np.concatenate(part) for part in zip(*found))


def unit_rows(vectors: pd.Series, size: int) -> np.ndarray:
    """Packed vectors as rows of length one in double precision, padded with zeros."""
    rows = np.zeros((len(vectors), size))
    for i, packed in enumerate(vectors):
        values = np.frombuffer(packed, dtype=np.float64)
        rows[i, :len(values)] = values
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """vec_id and the vector as bytes; null where a vector cannot link with anything."""
    @F.pandas_udf("binary")
    def packed(batch: pd.Series) -> pd.Series:
        def one(values) -> bytes | None:
            if values is None or any(v is None for v in values):
                return None
            row = np.asarray(values, dtype=np.float64) + 0.0
            return row.tobytes() if len(row) and np.isfinite(row).all() and row.any() else None
        return batch.map(one)

    return vectors.select("vec_id", packed(F.col(column).cast("array<double>")).alias("vector"))


def local_links(hits: np.ndarray, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """The links of two blocks as a forest: (a, b, n), n being the copies that a links with.

    It connects what the links connect, with a row per vector instead of one per link. The
    blocks have no vector in common, or are the same.
    """
    i, j = np.nonzero(hits)
    # Within one block a vector is on both sides, under the same number.
    of_left = np.arange(len(left))
    of_right = of_left.copy() if left is right else np.full(len(right), len(left))
    while True:
        before = of_left.copy()
        np.minimum.at(of_right, j, of_left[i])
        np.minimum.at(of_left, i, of_right[j])
        if (before == of_left).all():
            break
    keys, a, b = left.key.to_numpy(), np.unique(i), np.unique(j)
    parts = [pd.DataFrame({"a": keys[a], "b": keys[of_left[a]],
                           "n": (hits @ right.copies.to_numpy())[a]})]
    if left is not right:
        parts.append(pd.DataFrame({"a": right.key.to_numpy()[b], "b": keys[of_right[b]],
                                   "n": (left.copies.to_numpy() @ hits)[b]}))
    return pd.concat(parts)


def blocks_of(members: DataFrame, name: str) -> DataFrame:
    """(list, block, members): the vectors of each list in blocks of about ``BLOCK``."""
    members = written(members, f"{name}-rows")
    sizes = members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return written(
        members.join(sizes, "list")
        .groupBy("list", F.pmod(F.xxhash64("key"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("key", "vector", "copies")).alias("members")), name)


def link_distinct(distinct: DataFrame, least: float, spreads: float) -> DataFrame:
    """Rows (a, b, n) that connect the keys of linked vectors; a's n add up to its links.

    ``distinct`` has a key, the vector and the number of its copies.
    """
    rows, size = distinct.agg(F.count("*"), F.max(F.length("vector") / 8)).first()
    if not rows:
        return distinct.select(F.col("key").alias("a"), F.col("key").alias("b"), "copies").limit(0)
    size = int(size)
    lists = min(isqrt(rows), MOST_LISTS)
    share = min(1.0, max(SAMPLE, PER_CENTRE * lists) / rows)
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)
    sample = distinct.where(drawn).select("vector").toPandas()
    sample = sample if len(sample) else distinct.select("vector").limit(1).toPandas()
    index = distinct.sparkSession.sparkContext.broadcast(
        VectorIndex.fit(unit_rows(sample.vector, size), lists))
    reach = np.sqrt(max(0.0, 2 - 2 * least))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield frame.assign(list=nearest(unit_rows(frame.vector, size), index.value.centres))

    kind = "key binary, vector binary, copies long, list int"
    blocks = blocks_of(distinct.select("key", "vector", "copies").mapInPandas(listed, kind), "lists")

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Codes of the vectors that visit a list, a row per list and batch."""
        for frame in batches:
            units = unit_rows(frame.vector, size)
            own = nearest(units, index.value.centres)
            codes, error = index.value.codes(units, own)
            row, other = index.value.visited(units, own, reach, spreads)
            order = np.argsort(other, kind="stable")
            ends = np.flatnonzero(np.diff(other[order], append=-1)) + 1
            keys = np.array(frame.key.tolist(), dtype="V16")
            groups = np.split(row[order], ends)[:-1]
            yield pd.DataFrame({
                "list": other[order][ends - 1], "keys": [keys[g].tobytes() for g in groups],
                "owns": [own[g].astype(np.int32).tobytes() for g in groups],
                "codes": [codes[g].tobytes() for g in groups],
                "errors": [error[g].tobytes() for g in groups]})

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The visitors that come close to a member by the table look-ups."""
        for frame in batches:
            for label, members, keys, owns, codes, errors in frame.itertuples(index=False):
                units = unit_rows(pd.Series([m["vector"] for m in members]), size)
                limit = (reach + np.frombuffer(errors) + 1e-6) ** 2
                near = index.value.estimates(units, np.frombuffer(owns, np.int32), np.frombuffer(
                    codes, np.uint8).reshape(-1, PARTS)) <= limit
                chosen = np.frombuffer(keys, "V16")[near.any(axis=0)]
                yield pd.DataFrame({"key": [key.tobytes() for key in chosen], "list": label})

    coded = distinct.select("key", "vector").mapInPandas(
        visits, "list int, keys binary, owns binary, codes binary, errors binary")
    visitors = (blocks.select("list", "members").join(coded, "list")
                .mapInPandas(expected, "key binary, list int").distinct())
    guests = blocks_of(visitors.join(distinct.select("key", "vector", "copies"), "key"), "visitors")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for members, others, same in frame.itertuples(index=False):
                left = pd.DataFrame(list(members))
                right = left if same else pd.DataFrame(list(others))
                a, b = (unit_rows(side.vector, size) for side in (left, right))
                # Vectors of different length never link, even if only zeros make the difference.
                lengths = [side.vector.str.len().to_numpy() for side in (left, right)]
                hits = (a @ b.T >= least) & (lengths[0][:, None] == lengths[1])
                if same:
                    np.fill_diagonal(hits, False)
                if hits.any():
                    yield local_links(hits, left, right)

    here = blocks.select("list", "block", "members")
    own = here.join(here.toDF("list", "other", "others"), "list").where("block <= other").select(
        "members", F.when(F.col("block") < F.col("other"), F.col("others")).alias("others"),
        (F.col("block") == F.col("other")).alias("same"))
    met = here.join(guests.select("list", F.col("members").alias("others")), "list").select(
        "members", "others", F.lit(False).alias("same"))
    return own.union(met).mapInPandas(compared, "a binary, b binary, n long")


def link_vectors(vectors: DataFrame, least: float = 0.9, column: str = "embedding",
                 spreads: float = SPREADS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Two vectors link if their cosine in double precision is at least ``least``. ``n_links``
    counts the other rows linked directly, equal ones included. ``component_id`` is the
    smallest vec_id reachable over links, ``kept`` marks the row with that id. Vectors that
    are null, empty or zero, or hold null or non-finite numbers, link with nothing, nor do
    vectors of different length. Equal vectors are compared once.

    ``spreads`` sets how far around its own list a vector is looked up; with infinity no
    link is missed, at many times the work. Lists that hold a large share of all vectors are
    split over tasks by Spark's handling of skewed joins.
    """
    rows = packed_vectors(vectors, column).withColumn("key", F.unhex(F.md5("vector")))
    rows = written(rows, "packed-vectors")
    distinct = written(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id")), "distinct-vectors")
    links = written(link_distinct(distinct, least, spreads).toDF("a", "b", "n"), "vector-links")
    roots = written(connected_components(links.select("a", "b")), "vector-roots")
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    named = (distinct.select("key", "copies", "first_id")
             .join(roots.withColumnRenamed("node", "key"), "key", "left")
             .join(counts, "key", "left").withColumn("root", F.coalesce("root", "key")))
    named = written(named, "vector-names")
    firsts = written(named.groupBy("root").agg(F.min("first_id").alias("component")), "vector-firsts")
    result = written(named.join(firsts, "root").select(
        "key", "component", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("links")), "vector-result")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "key").join(result, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings nearly equal others, and which one of each group to keep."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
