"""Words and word shingles of UTF-8 texts, hashed in bulk with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
SLICE = 1 << 19
_SPACE = re.compile(rb"[ \t-\r]")
_IS_WORD = np.array([b not in SPACES for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.where(_IS_WORD, np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64), 0).astype(np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, 2 * SLICE)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * SLICE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_slice(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word; a word's hash does not depend on where it starts."""
    edges = np.flatnonzero(np.diff(_IS_WORD[codes].astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    up, down = (_UP, _DOWN) if len(codes) <= len(_UP) else (
        _powers(_BASE, len(codes)), _powers(pow(_BASE, -1, 2**64), len(codes)))
    sums = np.add.reduceat(_BYTE[codes] * up[: len(codes)], starts)
    return mix(sums * down[starts]), starts, ends


class Words(NamedTuple):
    """The words of several texts: text i has those from bounds[i] to bounds[i + 1].

    ``starts`` and ``ends`` count bytes from the first text's start, with one
    byte between texts.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def hash_words(texts: Sequence[bytes]) -> Words:
    """Find and hash all words, in slices of bounded size."""
    joined = (b" ".join(texts) + b" ").lower()
    found, at = [_hash_slice(np.empty(0, np.uint8))], 0
    while at < len(joined):
        cut = _SPACE.search(joined, at + SLICE) if at + SLICE < len(joined) else None
        to = cut.end() if cut else len(joined)
        hashes, starts, ends = _hash_slice(np.frombuffer(joined, np.uint8, to - at, at))
        found.append((hashes, starts + at, ends + at))
        at = to
    hashes, starts, ends = map(np.concatenate, zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])))


def shingles(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, repeats included, and each text's bounds in them.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words, _, _, at = hash_words(texts)
    counts = np.diff(at)
    runs = np.where(counts >= size, counts - size + 1, counts > 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(at[:-1] - bounds[:-1], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * np.uint64(_BASE) + padded[first + k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = int(counts[i])
        for word in words[at[i]:at[i + 1]].tolist():
            value = (value * _BASE + word) % 2**64
        total[bounds[i]] = value
    return mix(total), bounds
