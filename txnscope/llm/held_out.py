"""The split of labelled rows into those a model may learn from and those that test it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(doc_id: str) -> Column:
    """True for the third of the ids that no model learns from; false for a null id."""
    remainder = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3
    return F.coalesce(remainder == 1, F.lit(False))
