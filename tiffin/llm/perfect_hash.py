"""A minimal perfect hash: it gives each of n known keys a number of its own below n.

Keys are thrown into a table twice their number. Those alone in their slot are done; the others
go on to the next, smaller table. A key's number is its slot's rank among all taken slots.
"""

from __future__ import annotations

import numpy as np

from tiffin.llm.shingles import mix


class PerfectHash:
    """Numbers for the distinct keys given (64-bit integers); the keys are kept to recognise others."""

    def __init__(self, keys: np.ndarray) -> None:
        rest, first = np.unique(keys), 0
        self.keys = np.zeros_like(rest)
        self._levels: list[np.ndarray] = []
        while len(rest):
            slots = self._slots(rest, len(self._levels), 2 * len(rest))
            alone = np.bincount(slots, minlength=2 * len(rest)) == 1
            numbers = np.where(alone, np.cumsum(alone) - 1 + first, -1)
            done = alone[slots]
            self.keys[numbers[slots[done]]] = rest[done]
            self._levels.append(numbers)
            rest, first = rest[~done], first + int(alone.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + mix(np.array([level + 1], dtype=np.uint64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that weren't given."""
        found = np.full(len(keys), -1, dtype=np.int64)
        for level, numbers in enumerate(self._levels):
            open_keys = np.flatnonzero(found < 0)
            found[open_keys] = numbers[self._slots(keys[open_keys], level, len(numbers))]
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found
