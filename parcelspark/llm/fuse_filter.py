"""Binary fuse filters: static sets of 64-bit keys that take about nine bits a key.

A key that is in the set always passes; another passes once in 256 times. The
filter is built from all keys at once and never changes afterwards.
"""

from __future__ import annotations

import struct
from math import floor, log

import numpy as np

from parcelspark.llm.words import mix

_HEADER = struct.Struct("<QQQ")


def _places(hashes: np.ndarray, length: int, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three slots of each hash, in neighbouring segments."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((hashes >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * length)) ^ (hashes & mask)
    return tuple(x.astype(np.int64) for x in (first, second, third))


def _marks(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of some keys (uint64); repeated keys count once."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    length = 1 << min(18, floor(log(n) / log(3.33) + 2.25))
    slots = max(1.125, 0.875 + 0.25 * log(1e6) / log(n)) * n
    segments = max(1, -(-int(slots) // length) - 2)
    seed = 0
    while True:
        seed += 1
        if seed % 16 == 0:
            segments += 1
        hashes = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
        places = _places(hashes, length, segments)
        size = (segments + 2) * length
        count, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for p in places:
            np.add.at(count, p, 1)
            np.add.at(total, p, np.arange(len(keys)))
        # Take away, round by round, all keys that are alone in a slot; that slot will settle them.
        rounds, left = [], len(keys)
        while left:
            alone = np.flatnonzero(count == 1)
            owners, at = np.unique(total[alone], return_index=True)
            if not len(owners):
                break
            rounds.append((owners, alone[at]))
            for p in places:
                np.subtract.at(count, p[owners], 1)
                np.subtract.at(total, p[owners], owners)
            left -= len(owners)
        if not left:
            break
    table, marks = np.zeros(size, np.uint8), _marks(hashes)
    for owners, slot in reversed(rounds):
        # The slot itself is still zero, so it may take part in the sum.
        table[slot] = marks[owners] ^ table[places[0][owners]] ^ table[places[1][owners]] ^ table[places[2][owners]]
    return _HEADER.pack(seed, length, segments) + table.tobytes()


def contains(built: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set."""
    seed, length, segments = _HEADER.unpack_from(built)
    table = np.frombuffer(built, np.uint8, offset=_HEADER.size)
    hashes = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    a, b, c = _places(hashes, length, segments)
    return table[a] ^ table[b] ^ table[c] == _marks(hashes)
