"""Document quality from text statistics: a kernel ridge model with calibrated scores.

Random Fourier features stand for a Gaussian kernel over a dozen statistics of a text.
Tasks add up the normal equations of their rows, so the fit is one small linear system
however many labelled rows there are. Isotonic regression over binned scores of a part
that the fit did not see turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.codepoints import TABLE_SIZE, hashed_words, row_groups, text_groups, to_codes
from txnscope.llm.held_out import is_held_out
from txnscope.llm.storage import array_sum, written

LOWER, UPPER, DIGIT, SPACE, LINE, COMMON, SYMBOL = range(7)
N_STATISTICS = 13
N_FOURIER = 384
RIDGE = 1e-3
SCORE_BINS = np.linspace(-0.5, 1.5, 401)


def class_table() -> np.ndarray:
    """The kind of each code point: cased letter, digit, white space, punctuation, symbol."""
    table = np.full(TABLE_SIZE, SYMBOL, dtype=np.uint8)
    for code in range(TABLE_SIZE):
        char = chr(code)
        if char.isalpha():
            table[code] = UPPER if char.isupper() else LOWER
        elif char.isdigit():
            table[code] = DIGIT
        elif char.isspace():
            table[code] = LINE if char == "\n" else SPACE
    for char in ".,;:'\"()?-":
        table[ord(char)] = COMMON
    return table


_TABLES: list[np.ndarray] = []


def statistics(texts: list[str]) -> np.ndarray:
    """One row of ``N_STATISTICS`` numbers per text, over the whole text."""
    if not _TABLES:
        _TABLES.append(class_table())
    kinds = np.zeros((len(texts), 7))
    for first, rows, joined in text_groups(texts):
        codes = to_codes(joined)
        kind = _TABLES[0][np.where(codes < TABLE_SIZE, codes, 0)]
        lengths = [len(t) + 1 for t in texts[first:first + rows]] if rows > 1 else [len(kind)]
        owner = np.repeat(np.arange(rows), lengths)[:len(kind)]
        found = np.bincount(owner * 7 + kind, minlength=rows * 7).reshape(rows, 7)
        kinds[first:first + rows] += found
        kinds[first:first + rows - 1, LINE] -= 1  # the feeds that join the rows
    words, counts = hashed_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    repeated = np.zeros(len(words), dtype=bool)
    repeated[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    # 24 bits of row and 40 of hash: sorted, each row's equal words stand together.
    marked = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    new = marked[np.diff(marked, prepend=~marked[:1]) != 0] >> np.uint64(40)
    distinct = np.bincount(new.astype(np.int64), minlength=len(texts))
    size = np.maximum(kinds.sum(axis=1), 1)
    letters = np.maximum(kinds[:, LOWER] + kinds[:, UPPER], 1)
    n_words = np.maximum(counts, 1)
    runs = np.bincount(owner[repeated], minlength=len(texts))
    return np.column_stack([
        np.log1p(kinds.sum(axis=1)), np.log1p(counts), kinds[:, LOWER] / size,
        kinds[:, UPPER] / letters, kinds[:, DIGIT] / size, kinds[:, SPACE] / size,
        np.log1p(100 * kinds[:, LINE] / size), kinds[:, COMMON] / n_words,
        np.sqrt(kinds[:, SYMBOL] / size), letters / n_words, distinct / n_words,
        distinct / np.sqrt(n_words), np.sqrt(runs / n_words)])


@dataclass
class QualityModel:
    """A fitted scorer; a few thousand numbers, sent to every task."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.mean, self.scale) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        middles = (SCORE_BINS[1:] + SCORE_BINS[:-1]) / 2
        return np.interp(self.raw(stats), middles, self.calibrated)


def fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random cosine features of the standardised statistics, and a constant."""
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(N_STATISTICS, N_FOURIER)) / np.sqrt(N_STATISTICS)
    phases = rng.uniform(0, 2 * np.pi, N_FOURIER)
    scaled = np.clip((stats - mean) / scale, -6, 6)
    waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / N_FOURIER)
    return np.column_stack([waves, np.ones(len(stats))])


def isotonic(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to the bins' own; empty bins take a neighbour's."""
    blocks: list[list[float]] = []
    for i in np.flatnonzero(weights):
        blocks.append([sums[i], weights[i], i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, weight, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + weight, last]
    if not blocks:
        return np.full(len(sums), 0.5)
    ends = [b[2] for b in blocks]
    values = np.array([b[0] / b[1] for b in blocks])
    return values[np.minimum(np.searchsorted(ends, np.arange(len(sums))), len(blocks) - 1)]


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``stats`` (array), ``target`` (0 to 1) and ``calibrates`` (boolean) columns.

    All rows count: three passes over them each add up arrays of fixed size. With no
    rows at all, every score is 0.5.
    """
    def arrays(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return np.array(frame.stats.tolist()).reshape(-1, N_STATISTICS), frame.target.to_numpy()

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + 2 * N_STATISTICS)
        for frame in batches:
            stats, _ = arrays(frame)
            total += np.concatenate([[len(stats)], stats.sum(axis=0), (stats ** 2).sum(axis=0)])
        yield pd.DataFrame({"part": [total.tobytes()]})

    total = array_sum(labelled, moments, 1 + 2 * N_STATISTICS)
    rows = max(total[0], 1)
    mean = total[1:1 + N_STATISTICS] / rows
    scale = np.sqrt(np.maximum(total[1 + N_STATISTICS:] / rows - mean ** 2, 1e-9))
    width = N_FOURIER + 1

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for frame in batches:
            stats, target = arrays(frame[~frame.calibrates])
            waves = fourier(stats, mean, scale)
            total += waves.T @ np.column_stack([waves, target])
        yield pd.DataFrame({"part": [total.tobytes()]})

    system = array_sum(labelled, equations, width * (width + 1)).reshape(width, width + 1)
    ridge = RIDGE * max(system[-1, -2], 1) * np.eye(width) / N_FOURIER
    model = QualityModel(mean, scale, np.linalg.solve(system[:, :-1] + ridge, system[:, -1]),
                         np.zeros(0))

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, len(SCORE_BINS) - 1))
        for frame in batches:
            stats, target = arrays(frame[frame.calibrates])
            raw = np.clip(model.raw(stats), -0.499, 1.499)
            total += [np.histogram(raw, SCORE_BINS, weights=w)[0] for w in (target, None)]
        yield pd.DataFrame({"part": [total.tobytes()]})

    sums, weights = array_sum(labelled, binned, 2 * (len(SCORE_BINS) - 1)).reshape(2, -1)
    model.calibrated = isotonic(sums, weights)
    return model


def text_statistics(text: str) -> Column:
    """The statistics of a text column as an array; null counts as the empty text."""
    @F.pandas_udf("array<double>")
    def computed(batch: pd.Series) -> pd.Series:
        return pd.Series([row for part in row_groups(batch.tolist()) for row in statistics(part)])

    return computed(F.coalesce(F.col(text), F.lit("")))


def quality_score(stats: Column, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def scored(batch: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(batch.tolist()).reshape(-1, N_STATISTICS)))

    return scored(stats)


def labelled_statistics(stats: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """The rows of ``stats`` (doc_id, stats) that may be learned from, with their target.

    Repeated labels of one document count as their mean; null labels and ids do not count.
    """
    targets = written(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
                      .groupBy("doc_id").agg(F.avg(label).alias("target")), "quality-labels")
    joined = stats.where(~is_held_out("doc_id")).join(targets, "doc_id")
    return written(joined.select("stats", "target",
                                 (F.xxhash64("doc_id") % 4 == 0).alias("calibrates")),
                   "quality-training")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1, higher is better), predicted.

    Texts alone decide the score; a null text counts as empty. Labels of documents whose
    ``held_out`` is true are never used.
    """
    stats = written(docs.select("doc_id", text_statistics("text").alias("stats")), "text-statistics")
    model = fit_quality(labelled_statistics(stats, labels))
    return (stats.select("doc_id", is_held_out("doc_id").alias("held_out"),
                         quality_score(F.col("stats"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    stats = text_statistics("text")
    seen = written(docs.select("doc_id", stats.alias("stats")), "text-statistics")
    model = fit_quality(labelled_statistics(seen, labels))
    return docs.where(quality_score(stats, model) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those that people marked as good."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
