"""Language identification by interpolated Kneser-Ney character models.

One model of four-letter sequences per language. All of them share sorted arrays of
hashed sequences, each with its log probability under every language, so a single
search per character scores all languages at once. The language with the lowest
cross-entropy per character wins; a limit learned from texts that the counts did not
see tells when even that one does not fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.codepoints import fold, letter_table, text_groups, to_codes
from txnscope.llm.held_out import is_held_out
from txnscope.llm.storage import written

ORDER = 4
UNDETERMINED = "und"
# Letters beyond the 16 bits that a sequence holds for each share this private range.
FOLDED_START, FOLDED_SIZE = 0xE000, 0x1900
HASH = np.uint64(0x9E3779B97F4A7C15)
INDEX_BITS = 16
# The score is the posterior that this many characters would give.
EVIDENCE = 40


def suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << (16 * order)) - 1)


def sequences(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row of each sequence, sequence): one per letter or word end, over whole texts.

    A sequence holds a character and the three before it in the same text, 16 bits each.
    """
    for first, rows, joined in text_groups(texts):
        codes = fold(to_codes(joined + "\n"), letter_table())
        lengths = [len(t) + 1 for t in texts[first:first + rows]] if rows > 1 else [len(codes)]
        owner = np.repeat(np.arange(first, first + rows), lengths)
        keep = (codes != 0) | (np.concatenate([[0], codes[:-1]]) != 0)
        codes, owner = codes[keep].astype(np.uint64), owner[keep]
        high = codes > 0xFFFF
        codes[high] = FOLDED_START + codes[high] % FOLDED_SIZE
        grams = codes.copy()
        for back in range(1, ORDER):
            grams[back:] |= codes[:-back] << np.uint64(16 * back)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for offset in range(ORDER - 1):
            at = starts[starts + offset < len(grams)] + offset
            grams[at] = suffix(grams[at], offset + 1)
        yield owner, grams


class HashArray:
    """Rows of numbers under 64-bit keys, sorted by hash, with an index of the first bits."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = keys * HASH
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order].astype(np.float32)
        firsts = np.arange((1 << INDEX_BITS) + 1, dtype=np.float64) * 2.0 ** (64 - INDEX_BITS)
        self.index = np.searchsorted(self.hashes.astype(np.float64), firsts).astype(np.int32)
        self.longest = int(np.diff(self.index).max(initial=0)) + 1
        self.hashes = np.append(self.hashes, np.full(1, ~np.uint64(0)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each key is held, the place of its row)."""
        hashes = keys * HASH
        at = self.index[(hashes >> np.uint64(64 - INDEX_BITS)).astype(np.int64)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        held = (self.hashes[at] == hashes) & (at < len(self.values))
        return held, at


@dataclass
class LanguageModels:
    """The models of all languages; their size is bounded by that of the training sample."""

    languages: list[str]
    chances: list[HashArray]
    backoffs: list[HashArray]
    unseen: float
    limits: np.ndarray

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """ln P(last character | the ones before) for each sequence and language."""
        result = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        open_rows = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            part = suffix(grams[open_rows], order)
            held, at = self.chances[order - 1].find(part)
            result[open_rows[held]] += self.chances[order - 1].values[at[held]]
            open_rows, part = open_rows[~held], part[~held] >> np.uint64(16)
            known, at = self.backoffs[order - 1].find(part)
            result[open_rows[known]] += self.backoffs[order - 1].values[at[known]]
        result[open_rows] += self.unseen
        return result

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(cross-entropy per character of each text and language, characters)."""
        totals = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts), dtype=np.int64)
        for owner, grams in sequences(texts):
            if len(grams):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                found = np.add.reduceat(self.log_chances(grams), starts, dtype=np.float64)
                totals[owner[starts]] -= found
                sizes[owner[starts]] += np.diff(starts, append=len(owner))
        return totals / np.maximum(sizes, 1)[:, None], sizes

    def predict(self, texts: list[str]) -> pd.DataFrame:
        entropy, sizes = self.entropies(texts)
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "entropy": 0.0,
                                 "fits": False}, index=range(len(texts)))
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        evidence = np.minimum(sizes, EVIDENCE)[:, None]
        score = 1 / np.exp(-(entropy - least[:, None]) * evidence).sum(axis=1)
        # Marks without a letter, as in emoji, are no language.
        some = (sizes > 0) & np.array([any(map(str.isalpha, text)) for text in texts], dtype=bool)
        return pd.DataFrame({
            "lang_pred": np.where(some, np.array(self.languages, dtype=object)[best], UNDETERMINED),
            "score": np.where(some, score, 0.0), "entropy": least,
            "fits": some & (least <= self.limits[best])})


def build_models(counts: pd.DataFrame) -> LanguageModels:
    """Kneser-Ney models from the counts (lang, gram, n) of full-length sequences."""
    languages = sorted(counts.lang.unique())
    alphabet = max(len(np.unique(suffix(counts.gram.to_numpy().view(np.uint64), 1))), 1)
    levels = []
    for language in languages:
        mine = counts[counts.lang == language]
        order = np.argsort(mine.gram.to_numpy().view(np.uint64))
        grams = mine.gram.to_numpy().view(np.uint64)[order]
        levels.append([(grams, mine.n.to_numpy()[order].astype(float))])
        for order in range(ORDER - 1, 0, -1):
            # A shorter sequence counts once for each different character before it.
            grams, seen = np.unique(suffix(grams, order), return_counts=True)
            levels[-1].append((grams, seen.astype(float)))
    chances, backoffs = [], []
    shorter, lower = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / alphabet)
    for order in range(1, ORDER + 1):
        level = [each[ORDER - order] for each in levels]
        grams = np.unique(np.concatenate([g for g, _ in level] or [np.zeros(0, np.uint64)]))
        contexts = np.unique(grams >> np.uint64(16))
        below = lower[np.searchsorted(shorter, suffix(grams, order - 1))]
        chance, backoff = np.zeros_like(below), np.zeros((len(contexts), len(languages)))
        for i, (mine, seen) in enumerate(level):
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            context = np.searchsorted(contexts, mine >> np.uint64(16))
            total = np.bincount(context, seen, len(contexts))
            types = np.bincount(context, minlength=len(contexts))
            weight = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
            held = np.zeros(len(grams))
            held[np.searchsorted(grams, mine)] = np.maximum(seen - discount, 0)
            at = np.searchsorted(contexts, grams >> np.uint64(16))
            chance[:, i] = held / np.maximum(total[at], 1) + weight[at] * below[:, i]
            backoff[:, i] = np.log(weight)
        chances.append(HashArray(grams, np.log(chance)))
        backoffs.append(HashArray(contexts, backoff))
        shorter, lower = grams, chance
    return LanguageModels(languages, chances, backoffs, -float(np.log(alphabet)),
                          np.full(len(languages), np.inf))


def predict_languages(df: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``df`` with a struct column ``language``: lang_pred, score, entropy, fits.

    Texts without any letter, null and empty ones included, are ``und`` with score 0. An
    existing column ``language`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, entropy double, fits boolean")
    def predicted(batch: pd.Series) -> pd.DataFrame:
        return shared.value.predict(batch.tolist())

    return df.withColumn("language", predicted(F.coalesce(F.col(text), F.lit(""))))


def fit_languages(labelled: DataFrame, rows_per_language: int = 2000) -> LanguageModels:
    """Models for every value of ``lang``, from ``text`` and ``lang`` columns.

    Learns from about ``rows_per_language`` whole texts of each, drawn by their hash;
    copies of a text count once. A quarter of them only sets the limits of ``fits``.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), rows_per_language / F.col("count"))
    rates = {row.lang: row.share for row in sizes.select("lang", share.alias("share")).collect()}
    rate = F.coalesce(*[F.when(F.col("lang") == k, F.lit(v)) for k, v in rates.items()], F.lit(0.0))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate * (1 << 20)
    sample = written(labelled.where(drawn).select("lang", "text").distinct()
                     .withColumn("calibrates", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0),
                     "language-sample")

    def count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for language, rows in frame.groupby("lang"):
                for _, grams in sequences(rows.text.tolist()):
                    seen, n = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"lang": language, "gram": seen.view(np.int64), "n": n})

    learning = sample.where(~F.col("calibrates")).select("lang", "text")
    counts = (learning.mapInPandas(count_sequences, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = build_models(counts)
    own = predict_languages(sample.where("calibrates"), models).where("lang = language.lang_pred")
    spread = own.groupBy("lang").agg(F.avg("language.entropy").alias("mean"),
                                     F.stddev_pop("language.entropy").alias("spread"))
    limits = {row.lang: row.mean + 4 * row.spread + 0.1 for row in spread.collect()}
    models.limits = np.array([limits.get(name, np.inf) for name in models.languages])
    return models


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the ids.

    Returns doc_id, held_out, lang_pred (``und`` if the text has no letter), score (0 to 1)
    and fits (false if the text resembles no learned language).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = fit_languages(docs.where(~is_held_out("doc_id")))
    return (predict_languages(docs.select("doc_id", "text"), models)
            .select("doc_id", is_held_out("doc_id").alias("held_out"), "language.lang_pred",
                    "language.score", "language.fits"))
