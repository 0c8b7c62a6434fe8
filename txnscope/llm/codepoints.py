"""Batches of text as arrays of folded code points, and their words as 64-bit hashes.

Letters, digits and combining marks fold to the code point of their lower-case form;
everything else folds to 0 and separates words. All work is on whole arrays, so a
task's cost per character does not depend on how the text splits into rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Every letter lies below; code points above count as separators.
TABLE_SIZE = 0x34000
# Characters turned into arrays at once; bounds a task's memory.
CHUNK_CHARS = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def fold_table() -> np.ndarray:
    """For each code point its lower-case form, or 0 if it is no part of a word."""
    table = np.zeros(TABLE_SIZE, dtype=np.uint32)
    for code in range(TABLE_SIZE):
        char = chr(code)
        if char.isalnum() or unicodedata.category(char)[0] == "M":
            table[code] = ord(char.lower()[0])
    return table


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """As ``fold_table``, for letters and their marks only."""
    table = fold_table().copy()
    for code in np.flatnonzero(table):
        if not chr(code).isalpha() and unicodedata.category(chr(code))[0] != "M":
            table[code] = 0
    return table


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for one chunk."""
    inverse = pow(int(_BASE), -1, 1 << 64)
    up = np.full(CHUNK_CHARS + 1, _BASE)
    down = np.full(CHUNK_CHARS + 1, np.uint64(inverse))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def to_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def fold(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.where(codes < TABLE_SIZE, codes, 0)]


def pieces(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """The whole text in parts of at most ``size`` characters, cut after white space if there is any."""
    at = 0
    while len(text) - at > size:
        cut = max(text.rfind(" ", at, at + size), text.rfind("\n", at, at + size)) + 1
        cut = cut if cut > at else at + size
        yield text[at:cut]
        at = cut
    yield text[at:]


def text_groups(texts: list[str]) -> Iterator[tuple[int, int, str]]:
    """(first row, rows, joined text): neighbouring rows up to a chunk, or a part of one long row.

    Joined rows are separated by a line feed. A long row comes as several parts, each
    under the same row number.
    """
    start, held, size = 0, [], 0
    for row, text in enumerate(texts):
        if held and size + len(text) + 1 > CHUNK_CHARS:
            yield start, len(held), "\n".join(held)
            held, size = [], 0
        if len(text) >= CHUNK_CHARS:
            for part in pieces(text, CHUNK_CHARS - 1):
                yield row, 1, part
            continue
        if not held:
            start = row
        held.append(text)
        size += len(text) + 1
    if held:
        yield start, len(held), "\n".join(held)


def row_groups(texts: list[str], chars: int = 1 << 22) -> Iterator[list[str]]:
    """Neighbouring texts of about ``chars`` characters together, or one longer text.

    Work on word arrays goes through the groups one by one, which bounds its memory.
    """
    first, size = 0, 0
    for row, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield texts[first:row]
            first, size = row, 0
        size += len(text)
    if first < len(texts):
        yield texts[first:]


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes of all texts in order, number of words of each text)."""
    up, down = _powers()
    counts = np.zeros(len(texts), dtype=np.int64)
    found = []
    for first, rows, joined in text_groups(texts):
        folded = fold(to_codes(joined), fold_table())
        edges = np.flatnonzero(np.diff(folded != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(folded) + 1, dtype=np.uint64)
        np.cumsum(folded * up[:len(folded)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * down[starts]
        found.append((hashes ^ (hashes >> np.uint64(29))) * _MIX)
        if rows == 1:
            counts[first] += len(starts)
        else:
            bounds = np.cumsum([len(t) + 1 for t in texts[first:first + rows]])
            counts[first:first + rows] = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), counts
