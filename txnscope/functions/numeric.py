"""Bucketing, safe ratios and the seeded hash behind every random choice."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def floor_bucket(c: Column, width: float) -> Column:
    """Lower edge of the width-wide bucket holding the value: width * floor(x / width)."""
    return (F.floor(c / F.lit(float(width))) * F.lit(float(width))).cast("double")


def whole_text(c: Column) -> Column:
    """A whole number written without decimals ('-500', '0', '35')."""
    return c.cast("bigint").cast("string")


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null (not an error) when whole is 0."""
    return (F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))


def seeded_hash(salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of the salt and the key columns.

    It depends only on the values, never on partitioning or row order, so every
    draw made from it repeats exactly for the same seed and input. Callers put
    the seed and their own name in the salt so that one step's draw does not
    bias the next.
    """
    return F.xxhash64(F.lit(salt), *cols)


def seeded_uniform(salt: str, *cols: Column | str) -> Column:
    """A uniform number in [0, 1) drawn from the seeded hash."""
    return ((seeded_hash(salt, *cols).bitwiseAND(F.lit(_MANTISSA))).cast("double")
            / F.lit(float(1 << 53)))


def in_equal_blocks(x: np.ndarray, run: Callable[[np.ndarray], np.ndarray],
                    height: int = 512) -> np.ndarray:
    """``run`` over blocks of exactly ``height`` rows, the last one filled up with zeros.

    Matrix products round differently for different heights. With a fixed one, the result of
    a row is the same to the last bit whatever rows come with it.
    """
    whole = np.zeros((-(-len(x) // height) * height, x.shape[1]))
    whole[:len(x)] = x
    return np.concatenate([run(whole[at:at + height]) for at in range(0, len(whole), height)])[:len(x)]
