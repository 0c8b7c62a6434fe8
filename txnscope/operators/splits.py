"""Binary trees of threshold splits over feature vectors, as arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Splits:
    """Node 0 is the root; a leaf has feature -1. Values up to the threshold go left."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` ends in."""
        at = np.zeros(len(x), dtype=np.int64)
        moving = np.flatnonzero(self.feature[at] >= 0)
        while len(moving):
            node = at[moving]
            goes_left = x[moving, self.feature[node]] <= self.threshold[node]
            at[moving] = np.where(goes_left, self.left[node], self.right[node])
            moving = moving[self.feature[at[moving]] >= 0]
        return at

    def depths(self) -> np.ndarray:
        """Number of splits above each node; a node comes after its parent."""
        depth = np.zeros(len(self.feature), dtype=np.int64)
        for node in np.flatnonzero(self.feature >= 0):
            depth[self.left[node]] = depth[self.right[node]] = depth[node] + 1
        return depth


def between(low: float, high: float) -> float:
    """A threshold that parts two values, ``low`` < ``high``: their middle where it is one."""
    middle = low / 2 + high / 2
    return middle if low <= middle < high else low
