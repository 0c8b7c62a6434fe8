"""Page archives, filter audits and whitening, against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnscope.llm import filter_audit, page_archives, warc, whitening
from txnscope.session import new_work_dir

PAGES = "page_id long, url string, html string, payload string, key int, original int"


def base32_digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    """Copies, nulls, empty, long and multi-byte pages, line feeds in a URL; all made up."""
    html = ["<p>one</p>", "<p>one</p>", "<p>zwölf ✓</p>", None, "", "\r\n\r\nWARC/1.1\r\n\r\n",
            "x" * 300_000, "<p>one</p>"]
    rows = [(i * 3, f"https://example.org/{i}\n\r" if i % 3 else None, text, "x", 1, 2)
            for i, text in enumerate(html)]
    rows += [(None, "https://example.org/no-id", "<p>one</p>", None, None, None)]
    return spark.createDataFrame(rows, PAGES).repartition(3)


@pytest.mark.parametrize("share", [page_archives.FREQUENT_SHARE, 0.5])
def test_archived_pages_come_back(spark, pages, monkeypatch, share):
    monkeypatch.setattr(page_archives, "FREQUENT_SHARE", share)
    path = new_work_dir(spark, "archive-test")
    warc.write_warc(page_archives.page_records(pages), path)
    got = {r.page_id: r for r in page_archives.archived_pages(warc.read_warc(spark, path)).collect()}
    texts = {r.page_id: r.html or "" for r in pages.collect()}
    assert set(got) == set(texts)
    for page_id, text in texts.items():
        last = max(i for i, other in texts.items() if other == text and i is not None)
        row = got[page_id]
        assert row.payload_bytes == len(text.encode()) and row.payload_digest == base32_digest(text)
        assert (row.record_type, row.refers_to) == (
            ("response", None) if page_id == last else ("revisit", last))


def test_small_payloads_are_not_shared(spark, pages):
    rows = page_archives.page_records(pages, least_bytes=1).collect()
    assert {r.record_type for r in rows if not r.payload_bytes} == {"response"}
    assert sum(r.record_type == "revisit" for r in rows) == 3


def test_empty_table_makes_no_archive_rows(spark, pages):
    path = new_work_dir(spark, "archive-test")
    warc.write_warc(page_archives.page_records(pages.limit(0)), path)
    assert page_archives.archived_pages(warc.read_warc(spark, path)).count() == 0


def plain_archive(folder: str, packed: bool) -> None:
    """A hand-written archive with a folded header line and records of several types."""
    rows = [("warcinfo", "text/plain", b"software: none"),
            ("response", "application/http", b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n<p>body</p>"),
            ("conversion", "text/plain", b"plain text\r\n\r\nwith an empty line")]
    records = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{at}>\r\n"
               f"Content-Type: {content}\r\nX-Note: two\r\n  lines\r\n"
               f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
               for at, (kind, content, block) in enumerate(rows)]
    with pa.OSFile(f"{folder}/made-up.warc", "wb") as file:
        file.write(b"".join(gzip.compress(r) if packed else r for r in records))


@pytest.mark.parametrize("packed", [False, True])
def test_foreign_archives_and_pushed_conditions(spark, packed):
    path = new_work_dir(spark, "archive-test")
    plain_archive(path.removeprefix("file:"), packed)
    rows = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert [rows[f"urn:x:{i}"].payload for i in range(3)] == [
        b"software: none", b"<p>body</p>", b"plain text\r\n\r\nwith an empty line"]
    assert rows["urn:x:1"].headers["x-note"] == "two lines" and rows["urn:x:1"].payload_bytes == 11
    chosen = warc.read_warc(spark, path, ["record_type", "payload"]).where(
        "record_type IN ('conversion', 'response') AND record_type LIKE 'conv%'")
    assert [r.payload for r in chosen.collect()] == [b"plain text\r\n\r\nwith an empty line"]


def test_turned_down_records_are_not_inflated():
    """Of a packed record that fails a condition, only the start is read from the file."""
    noise = random.Random(1).randbytes(3_000_000)
    parts = [warc.packed_record(warc.record({"record_id": f"urn:x:{i}", "record_type": kind,
                                             "payload": noise}))
             for i, kind in enumerate(["resource", "response", "resource"])]
    reads = []

    class Counted(pa.BufferReader):
        def read(self, count=None):
            reads.append(count)
            return super().read(count)

    source = warc.PackedRecords(Counted(b"".join(parts)))
    found = list(warc.records(source, [warc.EqualTo(("record_type",), "response")], True, True))
    assert [(r["record_id"], r["payload"]) for r in found] == [("urn:x:1", noise)]
    assert sum(reads) < len(parts[1]) + 6 * warc.CHUNK


# Filters


def plain_audit(docs: list[tuple], good: set, toxic: set) -> dict:
    """(part, order, step) -> counts, filter by filter and document by document."""
    def fails(doc_id, text) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any(other == text and i is not None and doc_id is not None and i < doc_id
                      for i, _, other in texts)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": smaller}
        return {name for name, failed in tests.items() if failed}

    texts = [(i, part or "", text or "") for i, part, text in docs]
    rows = [(part, i, fails(i, text)) for i, part, text in texts]
    result, shapley = {}, {}
    for part in {row[0] for row in rows}:
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[2]]
                left = [row for row in left if name not in row[2]]
                own = [row for row in rows if row[0] == part and name in row[2]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                result[part, "".join(order), step] = (
                    len(left), len(gone), len(own) - len(gone), sum(r[2] == {name} for r in own),
                    sum(r[1] in good for r in gone), sum(r[1] in toxic for r in gone))
    return {key: counts + (shapley[key[0], key[1][key[2] - 1]],) for key, counts in result.items()}


def test_filter_interactions_equal_plain_counts(spark):
    rng = random.Random(5)
    bases = ["", None, " \t\n", "word " * 300, "Ümlaut 𝒳 \x85 \xa0", "A" * 9, "a|b"]
    bases += [" ".join(rng.choices(["alpha", "beta", "C", "#x", *map(str, range(400))],
                                   k=rng.choice([5, 199, 200, 320]))) for _ in range(25)]
    docs = [(i, rng.choice(["en", "de", None, ""]), rng.choice(bases)) for i in range(120)]
    docs += [(None, "en", bases[9]), (7, "en", docs[7][2]), (119, "xx", "long " * 100_000)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90)] + [
        (3, 1, 1), (None, 1, 1)]
    rows = filter_audit.filter_interactions(
        spark.createDataFrame([(*d, 1, "m") for d in docs],
                              "doc_id long, lang string, text string, mask int, key string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = ({r[0] for r in labels if r[0] is not None and r[at] == 1} for at in (1, 2))
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == plain_audit(docs, good, toxic)
    assert len(rows) == 600 * 4


def test_filter_interactions_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs, labels).count() == 0


def test_packed_sums_do_not_overflow():
    removed, documents = filter_audit.unpacked(filter_audit.packed_outcomes(31) * (2 ** 63 - 1))
    assert documents == 2 ** 63 - 1 and (removed[:, 0] == documents).all() and not removed[:, 1:].any()


# Whitening


def test_whitened_vectors_equal_a_local_fit(spark, monkeypatch):
    """Many small blocks, repeated vectors and vectors that do not count."""
    monkeypatch.setattr(whitening, "BLOCK_NUMBERS", 40)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", 5)
    monkeypatch.setattr(whitening, "BLOCKS_ADDED", 2)
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(60, 8)) * np.arange(1, 9)).tolist()
    rows += [rows[0]] * 30 + [rows[1][:5]]
    odd = [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    vectors = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = whitening.whitened_vectors(
        whitening.grid_vectors(vectors.withColumn("row", F.lit("x"))), 3).toPandas()
    x = np.floor(np.array([row + [0.0] * (8 - len(row)) for row in rows]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, ddof=0))
    want = (x - total / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = got.sort_values(["vec_id", "component"])
    along = got.whitened.to_numpy().reshape(len(rows), 3)
    assert np.allclose(along * np.sign((along * want).sum(axis=0)), want, atol=1e-8)
    assert (got.n == n).all() and (got.identity_error < 1e-9).all()
    assert [int(d) for d in got.deviation[::3]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.explained[:3], values[::-1][:3] / values.sum())


@pytest.mark.parametrize("rows", [[], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_vectors_without_spread_have_no_components(spark, rows):
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    assert whitening.whitened_vectors(whitening.grid_vectors(vectors)).count() == 0


def test_vectors_along_one_line_have_one_component(spark):
    rows = list(enumerate([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]]))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whitening.whitened_vectors(whitening.grid_vectors(vectors)).collect()
    assert [(r.vec_id, r.component) for r in sorted(got)] == [(0, 1), (1, 1), (2, 1)]
