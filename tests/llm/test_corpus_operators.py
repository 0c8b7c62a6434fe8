"""Operators that compare or mix documents, against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnscope.llm import benchmark_leaks, mixing, near_copies, vector_links
from txnscope.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key int, name int"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def edits(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_banded_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(2000):
        a, b = [[rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2)]
        most, true = rng.randint(0, 9), edits(a, b)
        assert near_copies.distance_within(a, b, most) == (true if true <= most else None)


@pytest.fixture(scope="module")
def corpus(spark):
    """30 texts with up to four near copies each, exact copies, empty, null and long texts."""
    rng, rows = random.Random(4), []
    for base in range(30):
        words = made_up_text(rng, 120).split()
        for copy in range(1 + base % 5):
            changed = list(words)
            for place in rng.sample(range(120), copy and 2):
                changed[place] = "changed"
            rows.append((base * 10 + copy, " ".join(changed)))
    rows += [(900, rows[0][1].upper() + "!"), (901, None), (902, ""), (903, "Hi"), (903, "Hi"),
             (None, rows[0][1]), (904, made_up_text(rng, 30_000))]
    return spark.createDataFrame([(i, t, "en", None, 1, 7, 8) for i, t in rows], DOCS)


def test_near_copies_with_spread_out_edits_are_found(spark):
    """Pairs of 200 words with up to 19 % of them changed at random places."""
    rng, rows = random.Random(6), []
    shares = (0.05, 0.1, 0.15, 0.19)
    for pair in range(240):
        words = made_up_text(rng, 200).split()
        rows.append((2 * pair, " ".join(words)))
        for place in rng.sample(range(200), round(200 * shares[pair % 4])):
            words[place] = made_up_text(rng, 1)
        rows.append((2 * pair + 1, " ".join(words)))
    found = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for at in range(4):
        pairs = range(at, 240, 4)
        assert sum(found[2 * p] == found[2 * p + 1] for p in pairs) >= 0.9 * len(pairs)
    assert len(set(found.values())) >= 240


def test_near_copies_among_unrelated_texts_with_a_common_passage(spark, monkeypatch):
    """Copies that share no word sequence but those of a passage which many texts hold."""
    monkeypatch.setattr(near_copies, "PIECE_ROWS", 16)
    rng = np.random.default_rng(3)
    passage = [f"common{i}" for i in range(120)]
    texts = []
    for i in range(40):
        own = [f"w{n}" for n in rng.integers(0, 1 << 40, 80)]
        texts.append(own)
        if i < 8:  # every fourth word differs: a tenth of the whole text
            texts.append([word if n % 4 else f"{word}x" for n, word in enumerate(own)])
    docs = spark.createDataFrame([(i, " ".join(passage + own)) for i, own in enumerate(texts)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: i - 1 if i < 16 and i % 2 else i for i in range(len(texts))}


def test_near_copies_form_their_groups(corpus):
    rows = near_copies.near_copy_groups(corpus).collect()
    groups = {r.doc_id: r.group_id for r in rows}
    assert len(rows) == corpus.count()
    assert all(groups[i] == i // 10 * 10 for i in groups if i is not None and i < 300)
    assert groups[900] == groups[None] == 0 and groups[901] == groups[902] == 901
    assert groups[904] == 904


def test_one_document_of_each_group_stays(corpus):
    kept = near_copies.drop_near_copies(corpus)
    assert kept.columns == corpus.columns
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect())
    assert ids == [*range(0, 300, 10), 901, 903, 904]
    assert near_copies.drop_near_copies(corpus.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    roots = {r.node: r.root for r in found.collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_leaks_are_found_and_clean_texts_are_not(spark, corpus):
    rng = random.Random(9)
    items = [made_up_text(rng, n) for n in (15, 30, 55)]
    lines = [f"{made_up_text(rng, 70)} {item} {made_up_text(rng, 40)}" for item in items]
    words = items[1].split()
    words[10] = "other"
    lines.append(made_up_text(rng, 9) + " " + " ".join(words))
    leaky = spark.createDataFrame([(1000 + i, t, None, None, 0, 0, 0) for i, t in enumerate(lines)], DOCS)
    rows = [(i, t) for i, t in enumerate(items)] + [(7, None), (8, ""), (9, "Hi")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    docs = corpus.union(leaky)
    leaks = docs.select("doc_id", F.inline(benchmark_leaks.found_leaks(docs, benchmark))).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1000, 0), (1001, 1), (1002, 2), (1003, 1)}
    assert benchmark_leaks.drop_leaks(docs, benchmark).count() == corpus.count()
    assert benchmark_leaks.drop_leaks(docs.limit(0), benchmark.limit(0)).count() == 0


def test_short_items_with_a_changed_word_and_items_without_their_end(spark, corpus):
    rng = random.Random(12)
    items = [made_up_text(rng, n) for n in (6, 9, 12, 16, 40)]
    lines = []
    for item in items[:4]:
        words = item.split()
        words[len(words) // 2] = "other"
        lines.append(f"{made_up_text(rng, 50)} {' '.join(words)} {made_up_text(rng, 30)}")
    lines.append(f"{made_up_text(rng, 50)} {' '.join(items[4].split()[:34])} {made_up_text(rng, 30)}")
    leaky = spark.createDataFrame([(1000 + i, t, None, None, 0, 0, 0) for i, t in enumerate(lines)], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = corpus.union(leaky)
    leaks = docs.select("doc_id", F.inline(benchmark_leaks.found_leaks(docs, benchmark))).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1000 + i, i) for i in range(5)}


@pytest.mark.parametrize("spreads, recall", [(vector_links.SPREADS, 0.99), (float("inf"), 1)])
def test_vector_links_equal_brute_force(spark, monkeypatch, spreads, recall):
    monkeypatch.setattr(vector_links, "BLOCK", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    points = [centres[i % 60] + rng.normal(size=32) * (0.1, 0.33, 1)[i % 3] for i in range(1500)]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(2000, rows[0][1]), (2001, None), (2002, [0.0] * 32), (2003, [float("nan")] * 32),
             (2004, []), (2005, [1.0, None]), (2006, rows[0][1][:31])]
    found = vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), spreads=spreads)
    found = {r.vec_id: r for r in found.collect()}
    units = np.array([v for i, v in rows if i <= 2000], dtype=np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    true = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i, _ in rows if i <= 2000])
    assert (got <= true).all() and got.sum() >= recall * true.sum()
    assert found[2000].component_id == 0 and not found[2000].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in range(2001, 2007))
    if recall == 1:
        reached = np.arange(len(linked))
        for _ in range(60):
            reached = np.where(linked, reached, len(linked)).min(axis=1)
        ids = np.array([i for i, _ in rows if i <= 2000])
        assert [found[i].component_id for i in ids] == ids[reached].tolist()


def test_no_links_in_an_empty_table(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_links.link_vectors(nothing).count() == 0


@pytest.mark.parametrize("strong", [64, 6])
def test_neighbours_lie_in_the_lists_that_vectors_visit(strong):
    """Neighbours at a cosine of exactly 0.9, of vectors that differ in all or few directions."""
    rng = np.random.default_rng(8)
    scale = np.where(np.arange(64) < strong, 1, 0.2)
    rows = rng.normal(size=(20_000, 64)) * scale
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rng.normal(size=rows.shape) * scale
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    others = 0.9 * rows + np.sqrt(0.19) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    index = vector_links.VectorIndex.fit(rows, 141)
    lists = [vector_links.nearest(side, index.centres) for side in (rows, others)]

    def share_met(spreads: float) -> tuple[float, float]:
        met, visits = lists[0] == lists[1], 0
        for side, own, other in ((rows, *lists), (others, *lists[::-1])):
            visited = np.zeros((len(rows), 141), dtype=bool)
            visited[index.visited(side, own, np.sqrt(0.2), spreads)] = True
            met, visits = met | visited[np.arange(len(rows)), other], visits + visited.sum()
        return met.mean(), visits / 2 / len(rows)

    recall, visits = share_met(vector_links.SPREADS)
    assert recall >= 0.98 and visits < 30
    assert share_met(float("inf"))[0] == 1


def targets_by_steps(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Share the budget by weight, cap, and share the excess again until nothing is above."""
    names = sorted((k for k in sizes if k is not None)) + [None] * (None in sizes)
    weight = {k: weights[i % 3] for i, k in enumerate(names)}
    target, free, budget = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        left = budget - sum(target.values())
        shares = {k: left * weight[k] / sum(weight[j] for j in free) for k in free}
        above = {k for k in free if shares[k] > 2 * sizes[k]}
        target |= {k: 2 * sizes[k] for k in above} if above else shares
        free = free - above if above else set()
    return target


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(i % 350, made_up_text(rng, rng.randint(0, 40)), None, rng.choice(["a", "a", "a", "b", "é", None]),
             0, 0, 0) for i in range(400)] + [(999, None, None, "empty", 0, 0, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    first, again = [mixing.mix_sources(docs).toPandas() for _ in range(2)]
    sizes = first.groupby("source", dropna=False)["size"].sum()
    wanted = targets_by_steps({None if k != k else k: int(v) for k, v in sizes.items()})
    for source, group in first.groupby("source", dropna=False):
        target = wanted[None if source != source else source]
        assert group.target.iloc[0] == pytest.approx(target)
        assert abs(group.taken.sum() - target) <= 1
    assert len(first) == 401 and (first.taken <= 2 * first["size"]).all()
    order = ["doc_id", "source", "size", "taken"]
    assert first[order].sort_values(order).values.tolist().__repr__() == (
        again[order].sort_values(order).values.tolist().__repr__())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_keeps_the_columns_and_mixes_what_is_left(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, odd_dir)
    assert 0.5 * docs.count() < result.count() < docs.count()
    assert result.agg(F.sum("taken")).first()[0] > 0


def test_leaks_in_words_outside_the_sample_are_found(spark):
    """Twenty items in words of their own, each in one document of 1,500."""
    rng = random.Random(12)
    common = [made_up_text(rng, 1) for _ in range(2000)]
    texts = [" ".join(rng.choices(common, k=160)) for _ in range(1500)]
    items = [" ".join("".join(rng.choices("pqrstuvwxyz", k=7)) for _ in range(30)) for _ in range(20)]
    for at, item in enumerate(items):
        texts[at * 50] += f" {item} {texts[at]}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = docs.select("doc_id", F.inline(benchmark_leaks.found_leaks(docs, benchmark))).collect()
    assert {(at * 50, at) for at in range(20)} <= {(r.doc_id, r.item_id) for r in found}


def test_telling_words_are_missing_only_where_the_item_is():
    """Without all of an item's rarest words too few are left; without all but one, enough are."""
    rng = np.random.default_rng(3)
    weights = rng.random(benchmark_leaks.BUCKETS).astype(np.float32)
    space = benchmark_leaks.LatentSpace(np.ones((benchmark_leaks.BUCKETS, benchmark_leaks.RANK), np.float32), weights)
    index = benchmark_leaks.ItemIndex(pd.DataFrame({"item_id": [0], "text": ["a b c d e f"], "answer": [None]}), space)
    for size in range(5, 80):
        words = rng.integers(0, 40, size)
        rarest = index.rarest(words)
        left = [(~np.isin(words, some)).sum() for some in (rarest, rarest[:-1])]
        assert left[0] < benchmark_leaks.OVERLAP * size <= left[1]
        others = np.setdiff1d(words, rarest)
        assert not len(others) or weights[rarest].min() >= weights[others].max()


def test_latent_space_does_not_depend_on_a_choice_of_documents(spark):
    """Both tables have the same words in the same passages, in another order."""
    words = [F.concat(F.lit(f"w{i}x"), (F.col("id") * (2 * i + 1) % (50 + 7 * i)).cast("string")) for i in range(8)]
    docs, turned = [spark.range(30_000).select(F.concat_ws(" ", *order).alias("text"))
                    for order in (words, words[::-1])]
    items = [(at, " ".join(f"w{i}x{at + i}" for i in range(8))) for at in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    one, other = [benchmark_leaks.fit_latent_space(rows, benchmark).basis for rows in (docs, turned)]
    held = np.flatnonzero(np.abs(one).sum(axis=1))
    assert len(held) and not np.delete(other, held, axis=0).any()
    # Directions may turn, closeness may not.
    assert np.allclose(one[held] @ one[held].T, other[held] @ other[held].T, atol=1e-3 * np.abs(one).max() ** 2)
