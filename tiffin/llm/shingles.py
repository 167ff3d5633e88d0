"""Word-shingle sets of texts as 64-bit hashes, computed with numpy a whole batch at a time.

A word is a run of bytes other than blank, tab and the line-break characters
(0x09-0x0D, 0x20), with A-Z lower-cased; other characters are kept as they are.
A text's set holds every run of five consecutive words. A text of one to four words
has its whole word sequence as the only member; a text without words has an empty set.

Words are hashed with a polynomial over the whole batch (one running sum, then two
look-ups per word), so no Python object is made per word or per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_GROUP_BYTES = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking 64-bit value per byte; upper-case ASCII letters share their lower-case value."""
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    return mix(byte + np.uint64(1))


_BYTE_VALUES = _byte_values()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown to the longest batch seen."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up), _GROUP_BYTES + 2)
            up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, _INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of every word in a byte array."""
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(word))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about two million bytes together, a longer text alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _GROUP_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; an empty array without words."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    for first, last in _groups(raw):
        data = np.frombuffer(b" ".join(raw[first:last]) + b" ", dtype=np.uint8)
        lengths = np.array([len(t) + 1 for t in raw[first:last]])
        starts, words = word_hashes(data)
        bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        runs = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            runs += words[k:k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= SHINGLE_WORDS:
                members = np.sort(runs[low:high - SHINGLE_WORDS + 1])
                new = np.ones(len(members), dtype=bool)
                np.not_equal(members[1:], members[:-1], out=new[1:])
                yield members[new]
            elif high > low:
                short = words[low:high]
                yield mix(np.sum(short * _PLACE[:len(short)], dtype=np.uint64, keepdims=True) + np.uint64(len(short)))
            else:
                yield np.empty(0, dtype=np.uint64)
