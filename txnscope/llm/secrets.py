"""Secrets in text: certain ones by their form, weak ones only where their parts meet.

Assigned passwords, access identifiers and long hexadecimal strings are secrets by
themselves. A login name, a short password, a random-looking word or an endpoint is not.
It becomes one where the complementary parts stand close together in one scope, which an
interval join of the parts by position decides. A scope is a stretch of text without
blank lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Certain secrets, in the order that breaks ties, with the least length of the given group.
CERTAIN = [
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
# Parts that only count together. The value is the last group that matched, up to its end: the
# closing quote of a quoted secret, or else the first character that cannot belong to it. Names
# may follow a prefix, as in DB_USER.
NAMED = r"(?<![^\W_])(?:{})[\"']?\x20?[:=]\x20?"
WEAK = [
    ("identifier", re.compile(NAMED.format("user(?:name)?|login|account|client_id|access_key_id")
                              + r"[\"']?([\w.@+-]{3,})", re.IGNORECASE | re.ASCII)),
    ("secret", re.compile(NAMED.format("pass|pwd|pw|credential|private_key|client_key|access_key"
                                       "|password|passwd|secret|token|api_?key")
                          + r"""(?:"([^"\n]{4,})"|'([^'\n]{4,})'|["']?([^\s"',;]{4,}))""",
                          re.IGNORECASE | re.ASCII)),
    ("secret", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]{0,40}[0-9])(?=[a-z0-9+/]{0,40}[A-Z])"
                          r"(?=[A-Z0-9+/]{0,40}[a-z])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/_-])")),
    # The login in front of a host, as in postgres://name:word@host.
    ("identifier", re.compile(r"(?<=://)([^\s:/?#@\"'<>]+):[^\s/?#@\"'<>]+@")),
    ("secret", re.compile(r"(?<=://)[^\s:/?#@\"'<>]+:([^\s/?#@\"'<>]+)@")),
    ("endpoint", re.compile(r"\b((?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)"
                            r"://[^\s\"'<>]{4,})", re.ASCII)),
    ("endpoint", re.compile(NAMED.format("host|hostname|endpoint|server")
                            + r"[\"']?([A-Za-z0-9.-]{4,}(?::\d{2,5})?)", re.IGNORECASE | re.ASCII)),
]
# What follows a certain secret up to the closing quote, or to where a value surely ends.
QUOTED_REST = {quote: re.compile(f"[^{quote}\n]*(?={quote})") for quote in "\"'"}
BARE_REST = re.compile(r"""[^\s"',;<>()\[\]{}]*""")
SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
# What a part stands for when parts are joined.
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"}
REACH = 300

Span = tuple[int, int, str]


def certain_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind that are long enough."""
    return [(m.start(), m.end(), kind) for kind, pattern, group, least in CERTAIN
            for m in pattern.finditer(text) if len(m[group]) >= least]


def whole_values(text: str) -> list[Span]:
    """The values of assigned secrets that go on behind the part that is certain.

    The certain pattern stops at characters such as ``!``, which passwords may hold.
    """
    spans = []
    for match in CERTAIN[0][1].finditer(text):
        start, end = match.span(2)
        rest = QUOTED_REST.get(text[start - 1], BARE_REST)
        more = rest.match(text, end) or BARE_REST.match(text, end)
        if len(match[2]) >= CERTAIN[0][3] and more.end() > end:
            spans.append((start, more.end(), "secret"))
    return spans


def weak_spans(text: str) -> list[Span]:
    return [(*m.span(m.lastindex), kind) for kind, pattern in WEAK for m in pattern.finditer(text)]


def linked_spans(text: str, certain: list[Span], weak: list[Span], reach: int) -> list[Span]:
    """The weak parts that an identifier and a secret complete within reach and scope.

    Parts join where they lie in one scope and at most ``reach`` characters apart. An
    identifier needs a secret, a secret needs an identifier, an endpoint needs both, which
    may lie within it. Each part looks up its nearest complements in sorted positions, so
    many parts in one text cost no pairs.
    """
    starts, ends = {"identifier": [], "secret": []}, {"identifier": [], "secret": []}
    for start, end, kind in certain + weak:
        if (role := ROLE.get(kind, kind)) in starts:
            starts[role].append(start)
            ends[role].append(end)
    if not starts["identifier"] or not starts["secret"]:
        return []
    for places in (*starts.values(), *ends.values()):
        places.sort()
    cuts = [m.start() for m in SCOPE_END.finditer(text)]

    def near(role: str, start: int, end: int, kind: str) -> bool:
        scope = bisect_right(cuts, start)
        low = max(start - reach - 1, cuts[scope - 1] if scope else 0)
        high = min(end + reach + 1, cuts[scope] if scope < len(cuts) else len(text))
        before, behind = bisect_right(ends[role], low), bisect_left(starts[role], end)
        inside = bisect_left(starts[role], start)
        return (before < len(ends[role]) and ends[role][before] <= start
                or behind < len(starts[role]) and starts[role][behind] < high
                or kind == "endpoint" and inside < behind)

    needs = {"identifier": ["secret"], "secret": ["identifier"],
             "endpoint": ["identifier", "secret"]}
    # A part that lies within a certain secret adds nothing.
    certain = sorted(certain)
    first, reached = [start for start, _, _ in certain], [0, *accumulate((end for _, end, _ in certain), max)]
    return [(start, end, kind) for start, end, kind in dict.fromkeys(weak)
            if reached[bisect_right(first, start)] < end
            and all(near(role, start, end, kind) for role in needs[kind])]


def find_secrets(text: str, reach: int = REACH) -> tuple[list[Span], list[Span]]:
    """(certain spans, spans that these or their neighbours complete), each by position."""
    by_place = lambda span: (span[0], KINDS.index(span[2]))
    certain = sorted(certain_spans(text), key=by_place)
    linked = linked_spans(text, certain, weak_spans(text), reach) + whole_values(text)
    return certain, sorted(set(linked), key=by_place)


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span, overlapping ones joined, replaced by ``[SECRET]``."""
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = end
    return "".join(parts + [text[at:]])


def scan_secrets(df: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """``df`` with ``certain`` and ``linked``: arrays of (start, end, kind) in code points.

    Ends are exclusive. Null and empty texts have none. A row needs only its own text, so
    nothing is shuffled, and repeated rows each get their own result. Existing columns of
    the two names are replaced.
    """
    kind = "array<struct<start: long, end: long, kind: string>>"

    @F.pandas_udf(f"certain {kind}, linked {kind}")
    def found(batch: pd.Series) -> pd.DataFrame:
        rows = [find_secrets(t, reach) for t in batch]
        named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        return pd.DataFrame({"certain": [named(c) for c, _ in rows],
                             "linked": [named(w) for _, w in rows]})

    secrets = df.withColumn("_secrets", found(F.coalesce(F.col(text), F.lit(""))))
    return (secrets.withColumns({"certain": F.col("_secrets.certain"),
                                 "linked": F.col("_secrets.linked")}).drop("_secrets"))


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with all secrets of the text replaced; texts without any stay as they are."""
    @F.pandas_udf("string")
    def masked(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: None if t is None else mask(t, sum(find_secrets(t), [])))

    return df.withColumn(text, masked(text))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the certain ones.

    Spans read ``kind:start:end``, by start and then kind, joined by commas.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = scan_secrets(docs)
    listed = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    order = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.transform(
        F.concat("certain", "linked"), lambda s: F.struct(
            s.start.alias("start"), F.array_position(order, s.kind).alias("place"),
            s.end.alias("end"), s.kind.alias("kind"))))
    count = lambda kind: F.size(F.filter("certain", lambda s: s.kind == kind)).cast("long")
    return spans.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed("certain"), 256).alias("base_sha256"),
                        listed(every).alias("spans"),
                        F.size("linked").cast("long").alias("n_linked"))
