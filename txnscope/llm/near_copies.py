"""Near copies of documents, found by Order MinHash and confirmed by alignment.

An Order MinHash sketch takes the few word sequences of a text with the lowest hashes and
keeps them in text order, so it reacts to edits and moves alike. Repeated sequences carry
their number, which makes them differ. Texts that share a band of sketches are candidates;
a banded alignment of their words decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.llm.codepoints import hashed_words, row_groups
from txnscope.llm.components import connected_components
from txnscope.llm.storage import text_key, written

WORDS = 5          # in a sequence
KEPT = 2           # sequences in a sketch
PER_BAND = 1       # sketches in a band
BANDS = 64         # nine of ten texts with a fifth of their words changed still meet
SIMILAR = 0.8      # least share of words that an alignment keeps
BLOCK = 4096       # sequences hashed at once
PIECE_ROWS = 512   # texts of one bucket that meet as many others in one block

_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 1 << 31, BANDS * PER_BAND, dtype=np.uint32) * 2 + 1
SHIFTS = _rng.integers(0, 1 << 32, BANDS * PER_BAND, dtype=np.uint32)
ODD = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def numbered(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each value stood before in the same text."""
    order = np.lexsort((values, owner))
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[order][1:] != values[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    starts = np.flatnonzero(first)
    result = np.empty(len(values), dtype=np.uint64)
    result[order] = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    return result


def sequence_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the hashes of its numbered word sequences, in text order.

    A text of fewer than five words is one sequence; one without words has none.
    """
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    owner = np.repeat(np.arange(len(texts)), counts)
    left = ends[owner] - np.arange(len(words))
    values = np.zeros(len(words), dtype=np.uint64)
    for i in range(WORDS):
        values += np.where(left > i, padded[i:i + len(words)], 0) * ODD[i]
    values ^= values >> np.uint64(31)
    values = (values + numbered(values, owner) * ODD[WORDS]) * ODD[WORDS + 1]
    for end, count in zip(ends, counts):
        yield values[end - count:end - count + (max(1, count - WORDS + 1) if count else 0)]


def bands(values: np.ndarray) -> np.ndarray:
    """The hashes of the bands of one text's sketches; none for a text without words."""
    if not len(values):
        return np.zeros(0, np.int64)
    short = (values >> np.uint64(32)).astype(np.uint32)
    lowest, places = [], []
    for at in range(0, len(short), BLOCK):
        hashes = short[None, at:at + BLOCK] * FACTORS[:, None] + SHIFTS[:, None]
        for _ in range(min(KEPT, hashes.shape[1])):
            place = hashes.argmin(axis=1)[:, None]
            lowest.append(np.take_along_axis(hashes, place, 1))
            places.append(place + at)
            np.put_along_axis(hashes, place, 0xFFFFFFFF, 1)
    lowest, places = np.hstack(lowest), np.hstack(places)
    if lowest.shape[1] > KEPT:
        kept = np.argsort(lowest, axis=1, kind="stable")[:, :KEPT]
        places = np.take_along_axis(places, kept, 1)
    places.sort(axis=1)
    chosen = values[places].reshape(BANDS, -1)
    mixed = (chosen * ODD[8:8 + chosen.shape[1]]).sum(axis=1, dtype=np.uint64)
    mixed += np.arange(BANDS, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(32))) * ODD[7]).view(np.int64)


def distance_within(a: list[int], b: list[int], most: int) -> int | None:
    """The number of word edits between ``a`` and ``b``, or None if above ``most``.

    Follows only the band of the alignment table that ``most`` edits can reach. A column of
    the band is two integers, the bits of which say where the distance rises or falls by one.
    """
    if len(a) < len(b):
        a, b = b, a
    longer = len(a) - len(b)
    if longer > most:
        return None
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | (1 << i)
    full = (1 << (2 * most + 1)) - 1
    rises, falls = full >> most << most, 0
    diagonal, distance = 1 << (most + longer), longer
    for column, word in enumerate(b):
        equal, offset = places.get(word, 0), column - most
        equal = (equal >> offset if offset >= 0 else equal << -offset) & full
        level = ((((equal & rises) + rises) ^ rises) | equal | falls) & full
        right_up, right_down = (falls | ~(level | rises)) & full, level & rises
        distance += not level & diagonal
        level >>= 1
        rises, falls = (right_down | ~(level | right_up)) & full, level & right_up
    return distance if distance <= most else None


def are_similar(a: np.ndarray, b: np.ndarray, similar: float) -> bool:
    """Whether an alignment keeps ``similar`` of the longer text's words."""
    size = max(len(a), len(b))
    most = int((1 - similar) * size + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    least = min(len(a), len(b))
    differ = np.flatnonzero(a[:least] != b[:least])
    head = differ[0] if len(differ) else least
    a, b = a[head:], b[head:]
    least = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - least:][::-1] != b[len(b) - least:][::-1])
    tail = differ[0] if len(differ) else least
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if max(len(a), len(b)) <= most:
        return True
    words, counts = np.unique(np.concatenate([a, b]), return_inverse=True)
    both = np.minimum(np.bincount(counts[:len(a)], minlength=len(words)),
                      np.bincount(counts[len(a):], minlength=len(words))).sum()
    if max(len(a), len(b)) - both > most:
        return False  # words without a partner cost an edit each
    a, b, band = a.tolist(), b.tolist(), 16
    while band < most:
        if distance_within(a, b, band) is not None:
            return True
        band *= 4
    return distance_within(a, b, most) is not None


def sketched(docs: DataFrame) -> DataFrame:
    """key (digest of the text) and the bands of every distinct text, one row per band."""
    @F.pandas_udf("array<long>")
    def found(batch: pd.Series) -> pd.Series:
        return pd.Series([bands(values) for part in row_groups(batch.tolist())
                          for values in sequence_hashes(part)])

    texts = docs.select(text_key("text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("key", F.explode(found("text")).alias("band")).distinct()


def word_prints(docs: DataFrame) -> DataFrame:
    """key and the words of every distinct text, two bytes each.

    That is a third of the text, and all that an alignment needs: two different words agree
    with a chance of 1 in 65,536, far below what decides about a pair.
    """
    @F.pandas_udf("binary")
    def printed(batch: pd.Series) -> pd.Series:
        found = []
        for part in row_groups(batch.tolist()):
            words, counts = hashed_words(part)
            short = (words >> np.uint64(48)).astype(np.uint16)
            found += [words.tobytes() for words in np.split(short, np.cumsum(counts)[:-1])]
        return pd.Series(found)

    return (docs.select(text_key("text").alias("key"),
                        printed(F.coalesce("text", F.lit(""))).alias("words"))
            .dropDuplicates(["key"]))


def confirmed(pairs: DataFrame, prints: DataFrame, similar: float) -> DataFrame:
    """The pairs (a, b) of text keys whose words align."""
    @F.pandas_udf("boolean")
    def aligned(left: pd.Series, right: pd.Series) -> pd.Series:
        words = lambda packed: np.frombuffer(packed, dtype=np.uint16)
        return pd.Series([are_similar(words(a), words(b), similar) for a, b in zip(left, right)])

    left, right = [prints.select(F.col("key").alias(k), F.col("words").alias(f"words_{k}")) for k in "ab"]
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .where(aligned("words_a", "words_b")).select("a", "b"))


def block_links(words: list[np.ndarray], roots: np.ndarray, piece: np.ndarray, bands: list[set[int]],
                band: int, similar: float) -> Iterator[tuple[int, int]]:
    """Links (row, row) that join all texts of a block that are similar but in different groups.

    Only texts of two different pieces are compared, or all if there is a single piece. A
    pair that meets in several ``bands`` is aligned in the lowest one only. Groups that a
    link has joined need no further comparison. Words that two texts do not
    share cost an edit each, so most pairs are ruled out by their counts of hashed words,
    first in a few bins, then in many.
    """
    order = np.argsort([len(w) for w in words], kind="stable")
    sizes = np.array([len(words[i]) for i in order])
    counts = [np.stack([np.bincount(words[i] >> 16 - bits, minlength=1 << bits).clip(max=1 << 14).astype(np.int16)
                        for i in order]) for bits in (8, 12)]
    group, piece, single = roots[order].copy(), piece[order], piece.min() == piece.max()
    most = ((1 - similar) * sizes + 1e-9).astype(np.int64)
    for at in range(len(order) - 1):
        end = np.searchsorted(sizes - most, sizes[at], side="right")
        others = np.arange(at + 1, max(end, at + 1))
        others = others[(group[others] != group[at]) & (single | (piece[others] != piece[at]))]
        for bins in counts:
            apart = np.abs(bins[others] - bins[at]).sum(axis=1) + sizes[others] - sizes[at]
            others = others[apart <= 2 * most[others]]
        for other in others:
            a, b = int(order[at]), int(order[other])
            if (group[other] != group[at] and band == min(bands[a] & bands[b])
                    and are_similar(words[a], words[b], similar)):
                group[group == group[other]] = group[at]
                yield a, b


def crowd_links(crowds: DataFrame, groups: DataFrame, prints: DataFrame, similar: float) -> DataFrame:
    """Links (a, b) between texts of different groups that meet in a bucket.

    ``crowds`` has the key and band of texts. Those of a bucket are dealt into pieces, and
    every two pieces meet in a block of bounded size, so that a crowded bucket is spread
    over many tasks. No pair of texts becomes a row unless it is a link.
    """
    placed = written(crowds.join(groups.select(F.col("node").alias("key"), "root"), "key", "left")
                     .select("key", "band", F.coalesce("root", "key").alias("root")), "crowd-groups")
    pieces = F.ceil(F.count("*") / PIECE_ROWS).cast("int")
    mixed = written(placed.groupBy("band").agg(
        F.min("root").alias("one"), F.max("root").alias("other"), pieces.alias("pieces"),
        F.count("*").alias("n")).where("one != other").select("band", "pieces", "n"), "mixed-buckets")
    tasks = (mixed.agg(F.sum(F.col("n") * F.col("pieces"))).first()[0] or 0) // (4 * PIECE_ROWS) + 1
    piece = F.pmod(F.xxhash64("key"), "pieces").cast("int")
    every = F.collect_list("band").over(Window.partitionBy("key"))
    blocks = (placed.join(mixed, "band").withColumn("piece", piece).withColumn("bands", every)
              .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .select("key", "root", "piece", "band", "bands", F.xxhash64(
                  "band", F.least("piece", "met"), F.greatest("piece", "met")).alias("block"))
              .join(prints, "key"))

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in frame.groupby("block"):
            words = [np.frombuffer(packed, dtype=np.uint16) for packed in block.words]
            keys = block.key.tolist()
            found += [(keys[a], keys[b]) for a, b in block_links(
                words, pd.factorize(block.root)[0], block.piece.to_numpy(),
                [set(bands.tolist()) for bands in block.bands], block.band.iloc[0], similar)]
        return pd.DataFrame(found, columns=["a", "b"])

    return blocks.groupBy(F.pmod("block", F.lit(tasks))).applyInPandas(linked, "a binary, b binary")


def near_copy_roots(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(key, root) of the texts that have near copies; equal roots mean one group.

    Within a band's bucket every text is first compared with two representatives, so a group
    of any size comes together in a few comparisons per text. First comes the pair that
    shares the most bands. Then the texts of a bucket that are still in different groups are
    compared with each other. Pairs that end up in one group need no comparison; all others
    get one.
    """
    members = written(sketched(docs), "sketch-bands")
    leaders = written(members.groupBy("band").agg(
        F.min("key").alias("first"), F.max("key").alias("last")).where("first != last"), "leaders")
    met = written(members.join(leaders, "band"), "met-leaders")
    pairs = written(
        met.select("key", F.explode(F.array("first", "last")).alias("leader")).where("key != leader")
        .groupBy(F.greatest("key", "leader").alias("a"), F.least("key", "leader").alias("b"))
        .agg(F.count("*").alias("shared")), "candidate-pairs")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    prints = written(word_prints(docs).join(keys, "key", "left_semi"), "candidate-words")
    best = pairs.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best"))
    sure = written(confirmed(best.select("a", "best.b"), prints, similar), "near-links")
    groups = written(connected_components(sure), "near-groups")
    a, b = [groups.select(F.col("node").alias(k), F.col("root").alias(f"root_{k}")) for k in "ab"]
    apart = F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
    tried = best.select("a", "best.b")
    open_pairs = written(pairs.select("a", "b").join(a, "a", "left").join(b, "b", "left").where(apart)
                         .select("a", "b").join(tried, ["a", "b"], "left_anti"), "open-pairs")
    groups = written(connected_components(confirmed(open_pairs, prints, similar).union(groups)), "near-groups")
    others = met.where("key != first AND key != last").select("key", "band")
    links = written(crowd_links(others, groups, prints, similar), "crowd-links")
    if not links.isEmpty():
        groups = connected_components(links.union(groups))
    return groups.select(F.col("node").alias("key"), "root")


def near_copy_groups(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """doc_id, group_id and kept for every row of ``docs``.

    ``group_id`` is the smallest doc_id among the copies and near copies of a document,
    itself included; ``kept`` marks the document with that id. Texts are near copies if an
    alignment keeps at least ``similar`` of the words of the longer one; case and
    punctuation do not count. Null and empty texts are copies of each other. A group
    without any id has a null group_id and nothing kept.
    """
    roots = written(near_copy_roots(docs, similar), "near-roots")
    rows = written(docs.select("doc_id", text_key("text").alias("key")).join(roots, "key", "left")
                   .select("doc_id", F.coalesce("root", "key").alias("root")), "near-rows")
    firsts = written(rows.groupBy("root").agg(F.min("doc_id").alias("group_id")), "near-firsts")
    return (rows.join(firsts, "root")
            .select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with one row of each group of copies and near copies, all columns kept.

    The row with the smallest doc_id stays, nulls last; of rows that agree in id and text,
    any one.
    """
    roots = written(near_copy_roots(docs, similar), "near-roots")
    rows = docs.select("doc_id", text_key("text").alias("key")).join(roots, "key", "left")
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    # Id and text digest together name a row; copies of one text so go to many tasks.
    name = lambda key: F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(key))
    kept = written(rows.groupBy(F.coalesce("root", "key")).agg(lowest.alias("kept"))
                   .select("kept.*").select(name("key").alias("name")), "near-kept")
    named = docs.select(name(text_key("text")).alias("name"), F.struct(*docs.columns).alias("row"))
    return named.join(kept, "name").dropDuplicates(["name"]).select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one to keep."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
