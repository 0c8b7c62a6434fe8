"""Exact token counts under a byte-level BPE vocabulary, by merging arrays of symbols.

A text splits into pre-tokens; each distinct pre-token of a batch becomes one stretch
of a ragged array of symbol ids. Every step finds each stretch's lowest-ranked pair and
merges all its occurrences at once, in all stretches together, until no pair is left.
The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level vocabularies cut text into pre-tokens.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
             r"|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int32).max
# A place where every split is certain: a single space between two other characters.
CUT = regex.compile(r"\S(?= \S)")
# A space beside other white space, where it is not.
UNSURE = regex.compile(r" (?:\s|(?<=\s ))")
# Characters split at once, pre-tokens merged together, and counts remembered between
# batches; all three bound memory.
PIECE_CHARS = 1_000_000
MERGE_BATCH = 200_000
REMEMBERED = 500_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PairTable:
    """The merges of a vocabulary as sorted arrays: pair of symbol ids, rank, merged id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary, merges = data["model"]["vocab"], data["model"]["merges"]
        self.specials = [t["content"] for t in data["added_tokens"]]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int32)
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for char, byte in byte_characters().items():
            self.byte_ids[byte] = vocabulary[char]

    def pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each place, NO_PAIR where none can merge."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = (symbols[at].astype(np.int64) << 32) | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        pair = (self.keys[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(pair, self.ranks[found], NO_PAIR).astype(np.int32)


def count_merged(table: PairTable, words: list[bytes]) -> np.ndarray:
    """How many symbols survive in each of the non-empty byte strings."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    counts = lengths.copy()
    symbols = table.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    ranks = table.pair_ranks(symbols, owner, np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
        keep = lowest != NO_PAIR
        at = np.flatnonzero((ranks == lowest) & keep)
        # In a run like "aaa" two pairs overlap: of neighbouring places every second one counts.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        at = at[place % 2 == 0]
        symbols[at] = table.merged[ranks[at]]
        counts -= np.bincount(owner[at], minlength=len(words))
        keep[at + 1] = False
        moved = np.cumsum(keep)[at] - 1
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        changed = np.concatenate([moved, moved[moved > 0] - 1])
        ranks[changed] = table.pair_ranks(symbols, owner, changed)
    return counts


class TokenCounter:
    """Counts tokens of whole texts; remembers the counts of pre-tokens it has merged."""

    def __init__(self, table: PairTable):
        self.table = table
        self.split = regex.compile(PRE_TOKEN)
        self.special = regex.compile("|".join(map(regex.escape, table.specials)) or r"(?!)")
        self.known: dict[str, int] = {}

    def units(self, text: str) -> list[str]:
        """The text in parts that can be counted apart, most of them a space and a word.

        A single space between two other characters always starts a pre-token. Where
        white space meets a space, only the full pattern knows, so it splits that piece.
        """
        found, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + PIECE_CHARS)
            piece = text[at:cut.end() if cut else len(text)]
            at += len(piece)
            if UNSURE.search(piece, 1):
                found += self.split.findall(piece)
            else:
                first, *words = piece.split(" ")
                found.append(first)
                found += [" " + word for word in words]
        return found

    def learn(self, new: list[str]) -> None:
        split = [self.split.findall(u) for u in new]
        parts = list(set(chain.from_iterable(split)))
        sizes = count_merged(self.table, [p.encode("utf-8", "replace") for p in parts])
        size_of = dict(zip(parts, sizes.tolist()))
        self.known.update((u, sum(map(size_of.__getitem__, ps))) for u, ps in zip(new, split))

    def counts(self, texts: list[str]) -> np.ndarray:
        totals = np.zeros(len(texts), dtype=np.int64)
        units, rows, sizes = [], [], []

        def settle() -> None:
            each = list(map(self.known.get, units))
            if None in each:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                self.learn([u for u in set(units) if u not in self.known])
                each = list(map(self.known.get, units))
            np.add.at(totals, np.repeat(rows, sizes), np.array(each, dtype=np.int64))
            units.clear(), rows.clear(), sizes.clear()

        for row, text in enumerate(texts):
            parts = self.special.split(text)
            totals[row] = len(parts) - 1
            for part in parts:
                found = self.units(part)
                units += found
                rows.append(row)
                sizes.append(len(found))
                if len(units) >= MERGE_BATCH:
                    settle()
        if units:
            settle()
        return totals


def token_counts(df: DataFrame, vocabulary: str, text: str = "text",
                 limit: int = 512) -> DataFrame:
    """``df`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level BPE file on Spark's driver, which sends its
    merge table (fixed size, about 1 MB) to the tasks. Strings of special tokens inside a
    text count as one token each; no others are added. A null or empty text has 0 bytes
    and 0 tokens. Existing columns of the three names are replaced. Rows stay where they
    are: no shuffle.
    """
    table = df.sparkSession.sparkContext.broadcast(PairTable(vocabulary))
    counter: list[TokenCounter] = []

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not counter:
            counter.append(TokenCounter(table.value))
        for batch in batches:
            yield pd.Series(counter[0].counts(batch.tolist()))

    whole = F.coalesce(F.col(text), F.lit(""))
    return (df.withColumns({"n_bytes": F.octet_length(whole).cast("long"),
                            "n_tokens": counted(whole)})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents exceed a 512-token window, by the 50k byte-level vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return token_counts(docs, vocabulary).select("doc_id", "n_bytes", "n_tokens", "over_limit")
