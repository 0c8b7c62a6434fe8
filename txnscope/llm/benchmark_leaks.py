"""Benchmark passages inside training documents, paraphrases included.

Passages become TF-IDF vectors over hashed words, weighted by all documents. A randomised
SVD of the whole benchmark, whose products tasks add up, gives a small latent space in which
overlapping windows of every document are compared with every benchmark item. Close windows are candidates; the longest common
subsequence of words decides, with a check for the answer's words where an answer is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.codepoints import hashed_words, row_groups
from txnscope.llm.storage import array_sum, written

BUCKETS = 1 << 15       # of hashed words
RANK = 64
PASSES = 3              # of the randomised SVD over the benchmark
PASSAGE = 32            # words in a passage of the statistics
STEP = 8                # words between the starts of neighbouring windows
ITEMS_AT_ONCE = 20_000  # benchmark items that one pass over the documents looks for
CLOSE = 0.4             # least cosine of a candidate; less in windows of under six steps,
                        # where the words around a short item weigh more
OVERLAP = 0.75          # least share of an item's words found in order
SHORT = 2 * STEP        # words up to which a changed item must also be close in meaning
SHORT_CLOSE = 0.7       # least cosine of such an item and a stretch of its length
LEAST_WORDS = 5         # items with fewer words cannot be told from ordinary text


def buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(49)).astype(np.int64)


def passage_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(passage number, bucket) of each distinct word of each passage."""
    words, counts = hashed_words(texts)
    firsts = np.repeat(np.cumsum(counts) - counts, counts)
    place = np.arange(len(words)) - firsts
    passage = np.cumsum(place % PASSAGE == 0) - 1
    found = np.sort(passage * BUCKETS + buckets(words))
    found = found[np.diff(found, prepend=-1) != 0]
    return found // BUCKETS, found % BUCKETS


@dataclass
class LatentSpace:
    """Maps buckets to latent coordinates, scaled so that every dimension counts alike.

    ``weights`` are larger for the buckets of rarer words.
    """

    basis: np.ndarray
    weights: np.ndarray

    def sums(self, found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The summed coordinates of the words of each stretch of at most ``STEP``."""
        total = np.zeros((len(starts), self.basis.shape[1]), dtype=np.float32)
        for i in range(STEP):
            inside = np.flatnonzero(starts + i < ends)
            total[inside] += self.basis[found[starts[inside] + i]]
        return total


def orthonormal(columns: np.ndarray) -> np.ndarray:
    """Columns of length one at right angles that span the same space; spare ones are zero.

    Works on the small matrix of their products, so nothing of full size is copied twice.
    """
    values, turns = np.linalg.eigh((columns.T @ columns).astype(np.float64))
    used = values > 1e-7 * max(values[-1], 1e-30)
    turns = np.where(used, turns / np.sqrt(np.where(used, values, 1)), 0)
    return columns @ turns.astype(np.float32)


def fit_latent_space(docs: DataFrame, benchmark: DataFrame) -> LatentSpace:
    """Word frequencies over all documents, and the SVD of all passages of the benchmark.

    Words that no item holds have no coordinates, so they neither bring a text closer to an
    item nor move it away. What reaches the driver has a fixed size.
    """
    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS + 1)
        for texts in (part for frame in batches for part in row_groups(frame.text.tolist())):
            passage, bucket = passage_words(texts)
            total[:-1] += np.bincount(bucket, minlength=BUCKETS)
            total[-1] += passage[-1] + 1 if len(passage) else 0
        yield pd.DataFrame({"part": [total.tobytes()]})

    texts = docs.select("text").where("text IS NOT NULL")
    seen = array_sum(texts, frequencies, BUCKETS + 1)
    weights = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32)
    items = written(benchmark.select("text").where("text IS NOT NULL").distinct(), "benchmark-texts")

    def products(basis: np.ndarray, inner: bool):
        """Adds up A'(A basis), or (A basis)'(A basis), A being the TF-IDF rows of the items."""
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((RANK if inner else BUCKETS, RANK), dtype=np.float32)
            for texts in (part for frame in batches
                          for part in row_groups(frame.text.tolist(), 1 << 19)):
                passage, bucket = passage_words(texts)
                if len(passage):
                    starts = np.flatnonzero(np.diff(passage, prepend=-1))
                    norms = np.sqrt(np.add.reduceat(weights[bucket] ** 2, starts)) + 1e-12
                    rows = np.add.reduceat(basis[bucket] * weights[bucket, None], starts) / norms[:, None]
                    if inner:
                        total += rows.T @ rows
                    else:
                        share = weights[bucket] / norms[passage]
                        order = np.argsort(bucket, kind="stable")
                        at = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                        total[bucket[order][at]] += np.add.reduceat(
                            (rows[passage] * share[:, None])[order], at)
            yield pd.DataFrame({"part": [total.tobytes()]})
        return partial

    basis = np.random.default_rng(5).standard_normal((BUCKETS, RANK), dtype=np.float32)
    for _ in range(PASSES):
        basis = orthonormal(array_sum(items, products(basis, False), BUCKETS * RANK, np.float32)
                            .reshape(BUCKETS, RANK))
    inner = array_sum(items, products(basis, True), RANK * RANK, np.float32).reshape(RANK, RANK)
    values, turns = np.linalg.eigh(inner)
    turns /= np.sqrt(np.maximum(values, 1e-6 * max(values[-1], 1e-12)))
    return LatentSpace((basis @ turns * weights[:, None]).astype(np.float32), weights)


def common_in_order(item: list[int], words: list[int]) -> int:
    """The length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | (1 << i)
    full = (1 << len(item)) - 1
    free = full
    for word in words:
        if hit := free & places.get(word, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


class ItemIndex:
    """The benchmark items of one pass, by the length of the windows they are compared with."""

    def __init__(self, items: pd.DataFrame, space: LatentSpace):
        texts = items.text.fillna("").tolist()
        words, counts = hashed_words(texts)
        self.words = [w.tolist() for w in np.split(words, np.cumsum(counts)[:-1])]
        self.distinct = [set(w) for w in self.words]
        answers, sizes = hashed_words(items.answer.fillna("").tolist())
        self.answers = [w.tolist() for w in np.split(answers, np.cumsum(sizes)[:-1])]
        self.ids, self.space = items.item_id.tolist(), space
        self.by_window: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.used = np.zeros(BUCKETS, dtype=bool)
        self.telling: dict[int, np.ndarray] = {}
        used = np.flatnonzero(counts >= LEAST_WORDS)
        steps = (counts + 2 * STEP - 2) // STEP
        for n in np.unique(steps[used]):
            rows = used[steps[used] == n]
            vectors = np.zeros((len(rows), RANK))
            held = np.zeros((len(rows), BUCKETS // 8), dtype=np.uint8)  # one bit per bucket
            self.telling[int(n)] = np.zeros(BUCKETS, dtype=bool)
            for i, row in enumerate(rows):
                found = buckets(np.array(self.words[row], dtype=np.uint64))
                vectors[i], self.used[found] = space.basis[found].sum(axis=0), True
                np.bitwise_or.at(held[i], found >> 3, (1 << (found & 7)).astype(np.uint8))
                self.telling[int(n)][self.rarest(found)] = True
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
            self.by_window[int(n)] = rows, vectors.T.astype(np.float32), held

    def rarest(self, found: np.ndarray) -> np.ndarray:
        """The rarest buckets of an item, so many that no text without all of them holds it."""
        distinct, times = np.unique(found, return_counts=True)
        order = np.argsort(-self.space.weights[distinct], kind="stable")
        left = len(found) - np.cumsum(times[order])
        return distinct[order[:np.argmax(left < OVERLAP * len(found)) + 1]]

    def closeness(self, item: int, words: list[int]) -> float:
        """The best latent cosine of the item and a stretch of its length."""
        wanted, found = [self.space.basis[buckets(np.array(w, dtype=np.uint64))]
                         for w in (self.words[item], words)]
        size, whole = min(len(wanted), len(found)), wanted.sum(axis=0)
        sums = np.cumsum(np.vstack([np.zeros_like(found[:1]), found]), axis=0)
        stretches = sums[size:] - sums[:-size]
        norms = np.linalg.norm(stretches, axis=1) * np.linalg.norm(whole) + 1e-12
        return float((stretches @ whole / norms).max())

    def matches(self, item: int, words: list[int]) -> float:
        """The share of the item's words found in order, or 0 if that is no leak.

        A few common words in order are no sign of a short item, so one that is not whole
        must be close in the latent space too, where rare words weigh most.
        """
        wanted, answer, distinct = self.words[item], self.answers[item], self.distinct[item]
        # Words of the item that the window lacks cannot be found in order.
        if len(wanted) - len(distinct.difference(words)) < OVERLAP * len(wanted):
            return 0.0
        share = common_in_order(wanted, words) / len(wanted)
        if share < OVERLAP or common_in_order(answer, words) < 0.6 * len(answer):
            return 0.0
        if share < 1 and len(wanted) <= SHORT and self.closeness(item, words) < SHORT_CLOSE:
            return 0.0
        return share

    def leaks(self, texts: list[str]) -> Iterator[tuple[int, int, float]]:
        """(row, item, share) of every text that holds an item."""
        first = 0
        for part in row_groups(texts):
            words, counts = hashed_words(part)
            if len(words):
                found = self._leaks(words, counts)
                yield from ((first + row, item, share) for (row, item), share in found.items())
            first += len(part)

    def _leaks(self, words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], float]:
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = np.flatnonzero((np.arange(len(words)) - (ends - counts)[owner]) % STEP == 0)
        limit = ends[owner[starts]]
        last = np.searchsorted(starts, limit)  # the first start behind the same text
        bucket = buckets(words)
        # A window needs as many words of the benchmark as its shortest item must keep, and one
        # of the rarest words of some item.
        of_items = np.concatenate([[0], np.cumsum(self.used[bucket])])
        open_windows, needed = {}, np.zeros(len(starts), dtype=bool)
        for n, (rows, _, _) in self.by_window.items():
            stop = np.minimum(starts + n * STEP, limit)
            least = OVERLAP * min(len(self.words[r]) for r in rows)
            telling = np.concatenate([[0], np.cumsum(self.telling[n][bucket])])
            open_windows[n] = np.flatnonzero((of_items[stop] - of_items[starts] >= least)
                                             & (telling[stop] > telling[starts]))
            for i in range(n):
                needed[np.minimum(open_windows[n] + i, last[open_windows[n]] - 1)] = True
        parts = self.space.sums(bucket, starts[needed], np.append(starts[1:], len(words))[needed])
        place_of = np.cumsum(needed) - 1
        found: dict[tuple[int, int], float] = {}
        for n, (rows, items, held) in self.by_window.items():
            use = open_windows[n]
            windows = parts[place_of[use]]
            for i in range(1, n):
                inside = np.flatnonzero(use + i < last[use])
                windows[inside] += parts[place_of[use[inside] + i]]
            norms = np.sqrt(np.einsum("ij,ij->i", windows, windows)) + 1e-9
            at, column = np.nonzero(windows @ items >= CLOSE * min(1.0, n / 6) ** 2 * norms[:, None])
            at = use[at]
            # No more words can be common in order than are common at all.
            common = np.zeros(len(at), dtype=np.int32)
            for i in range(n * STEP):
                place = np.minimum(starts[at] + i, len(words) - 1)
                word = bucket[place]
                common += (held[column, word >> 3] >> (word & 7) & 1) * (starts[at] + i < limit[at])
            enough = common >= OVERLAP * np.array([len(self.words[r]) for r in rows])[column]
            for start, item in zip(at[enough], rows[column[enough]]):
                key = int(owner[starts[start]]), int(item)
                if found.get(key, 0) < 1:
                    near = words[starts[start]:min(starts[start] + n * STEP, limit[start])]
                    if (share := self.matches(key[1], near.tolist())) > found.get(key, 0):
                        found[key] = share
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The items in blocks of ``ITEMS_AT_ONCE``, so that a block always fits in memory."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select("item_id", "text", answer.cast("string").alias("answer"))
    rows = items.where("text IS NOT NULL").distinct()
    blocks = max(1, -(-rows.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()


def leak_column(spark: SparkSession, items: ItemIndex) -> Column:
    index = spark.sparkContext.broadcast(items)

    @F.pandas_udf("array<struct<item_id: long, share: double>>")
    def leaked(batch: pd.Series) -> pd.Series:
        rows = [[] for _ in range(len(batch))]
        for row, item, share in index.value.leaks(batch.tolist()):
            rows[row].append({"item_id": index.value.ids[item], "share": share})
        return pd.Series(rows)

    return leaked(F.coalesce("text", F.lit("")))


def found_leaks(docs: DataFrame, benchmark: DataFrame) -> Column:
    """For each row of ``docs`` an array of (item_id, share) of the items its text holds.

    Every window of every whole text meets every item. Null and empty texts hold none, and
    null, empty or very short items are never found. ``benchmark`` may have a text column
    ``answer``. It goes to the tasks in blocks of bounded size, one after the other.
    """
    space = fit_latent_space(docs, benchmark)
    return F.concat(*[leak_column(docs.sparkSession, ItemIndex(items, space))
                      for items in item_blocks(benchmark)])


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.where(F.size(found_leaks(docs, benchmark)) == 0)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share of its words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = found_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.inline(found))
