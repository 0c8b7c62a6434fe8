"""Licence texts and notices, recognised by the digest of their canonical form.

Letter case, punctuation, copyright lines and equivalent spellings vary between copies of
one licence. The canonical form has none of that, so equal texts have equal digests and
an equality join finds them. Where the first words of a known text stand in a document, the
stretch of that text's length is digested, however long it is and wherever it starts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import md5
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.storage import text_key, written

# Whole notices by licence, as they appear on a line or paragraph of their own.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "This work is licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "This work is licensed under the MIT License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "Licensed under the GNU General Public License, version 3",
                "Released under the GNU General Public License, version 3"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "Licensed under the GNU General Public License, version 2"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0"],
}

FREE = "you can redistribute it and/or modify it under the terms of the GNU "
PUBLISHED = "as published by the Free Software Foundation"
# Standard headers of files and works. They may stand anywhere, in a comment or a sentence.
HEADERS = {
    "Apache-2.0": ['under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
} | {
    f"{short}-{version}": [f"{FREE}{name} {PUBLISHED}, {either}version {number} of the License"
                           for either in ("either ", "")]
                          + [f"{FREE}{name} version {number} {PUBLISHED}"]
    for short, name, version, number in [
        ("GPL", "General Public License", "2.0", "2"), ("GPL", "General Public License", "3.0", "3"),
        ("LGPL", "Library General Public License", "2.0", "2"),
        ("LGPL", "Lesser General Public License", "2.1", "2.1"),
        ("LGPL", "Lesser General Public License", "3.0", "3"),
        ("AGPL", "Affero General Public License", "3.0", "3")]
} | {
    f"CC-{short}-4.0": [f"licensed under {article} Creative Commons {name} 4.0 International License"
                        for article in ("a", "the")]
    for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
}

AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
         "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
         "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
         "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
         "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
         "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

# Whole short licences, without their copyright lines; ``licence_texts`` has the terms of others.
LICENCES = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

""" + AS_IS,
    "0BSD": """Zero-Clause BSD

Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.

""" + AS_IS,
}

# Spellings that mean the same, applied to lower-case words between single spaces.
SPELLINGS = [
    (r"\blicence", "license"), (r"\bversion (?=\d)", "v"), (r"\bv (?=\d)", "v"),
    (r"\bsub license", "sublicense"), (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"), (r"\bshare ?alike\b", "sa"), (r"\bnon infringement\b", "noninfringement"),
    (r"\bmerchantibility\b", "merchantability"), (r"\bcopyright (owner|holder)s?\b", "copyright holder"),
    (r"\b(gnu gpl|gnu general public license|gpl)\b", "gpl"), (r"\bhttps\b", "http"),
    (r"\bno ?derivatives\b", "nd"), (r"\b\d (?=redistributions (of|in) |neither the name)", ""),
    (r"\bneither the names? of .{1,200}? nor the names of (its|their|the|other) contributors\b",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"\bthis software is provided by .{1,200}? as is and any express\b",
     "this software is provided by the copyright holder as is and any express"),
    (r"\bin no event shall .{1,200}? be liable for any direct\b",
     "in no event shall the copyright holder be liable for any direct"),
    (r"^(the )?(mit|isc|zero clause bsd) license (?=permission)", ""),
    (r"^zero clause bsd (?=permission)", ""),
]
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(copyright|\(c\)|©)[^\n]*(\d{4}|©|\(c\))[^\n]*$|^\W*all rights reserved\W*$"
OPENING = 40  # characters of a known text that are looked up before its digest is taken
# Every known text has one of these, so other lines need no digest.
SIGNS = r"(?i)licen[sc]e|permission|warrant|creative commons"


def canonical(text: Column) -> Column:
    """Lower-case words without punctuation, copyright lines and variant spellings."""
    words = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    words = F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " "))
    for variant, usual in SPELLINGS:
        words = F.regexp_replace(words, variant, usual.replace("\\", "\\\\"))
    return F.trim(words)


def known_licences(spark: SparkSession) -> DataFrame:
    """licence, text and alone for every known text: a fixed table of a few dozen rows.

    ``alone`` marks notices that count only on a line or paragraph of their own.
    """
    rows = [(name, text, True) for name, texts in NOTICES.items() for text in texts]
    rows += [(name, text, False) for name, texts in HEADERS.items() for text in texts]
    rows += [(name, text, False) for name, text in LICENCES.items()]
    rows += [(file.name.removesuffix(".txt"), file.read_text("utf-8"), False)
             for file in files("txnscope.llm").joinpath("licence_texts").iterdir()]
    return spark.createDataFrame(rows, "licence string, text string, alone boolean")


def own_parts(text: Column) -> Column:
    """The lines and paragraphs of a text that have any of the ``SIGNS``."""
    return F.filter(F.concat(F.split(text, r"\n"), F.split(text, r"\n[\t\r ]*\n")),
                    lambda part: part.rlike(SIGNS))


def lengths_by_opening(known: Iterable[str]) -> dict[str, list[int]]:
    """The lengths of the canonical texts that start with the same characters."""
    lengths = defaultdict(set)
    for text in filter(None, known):
        lengths[text[:OPENING]].add(len(text))
    return {opening: sorted(sizes) for opening, sizes in lengths.items()}


def inner_digests(text: str, lengths: dict[str, list[int]]) -> Iterator[str]:
    """Digests of the stretches of a canonical text that could be a known one."""
    for opening, sizes in lengths.items():
        at = text.find(opening)
        while at >= 0:
            if at == 0 or text[at - 1] == " ":
                for end in (at + size for size in sizes):
                    if end == len(text) or text[end:end + 1] == " ":
                        yield md5(text[at:end].encode()).hexdigest()
            at = text.find(opening, at + 1)


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """doc_id and ``licences`` for every row: the sorted names of the licences in its text.

    ``known`` has one row (licence, text, alone) per text to recognise, by default
    ``known_licences``; each has to hold one of the ``SIGNS``. Null, empty and licence-free
    texts get an empty array. The texts stay in place: digests of the few parts that could
    match are joined with the known ones, and the hits go back to the documents by the
    digest of the document.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    known = known.select("licence", "alone", canonical(F.col("text")).alias("words"))
    lengths = lengths_by_opening(row.words for row in known.where("NOT alone").collect())

    @F.pandas_udf("array<string>")
    def inside(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: list(set(inner_digests(text, lengths))))

    own = F.transform(own_parts(F.col("text")), lambda part: F.md5(canonical(part)))
    parts = (docs.where(F.col("text").rlike(SIGNS))
             .select(text_key("text").alias("key"), own.alias("own"),
                     inside(canonical(F.col("text"))).alias("inside"))
             .select("key", F.explode(F.concat("own", "inside")).alias("digest")))
    wanted = F.broadcast(known.select("licence", F.md5("words").alias("digest")).distinct())
    hits = written(parts.join(wanted, "digest").groupBy("key")
                   .agg(F.sort_array(F.collect_set("licence")).alias("licences")), "licence-hits")
    return (docs.select("doc_id", text_key("text").alias("key")).join(hits, "key", "left")
            .select("doc_id", F.coalesce("licences", F.array().cast("array<string>"))
                    .alias("licences")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose text or notice each document holds, comma-joined."""
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.array_join("licences", ",").alias("licences"),
                        F.size("licences").cast("long").alias("n_licences"))
