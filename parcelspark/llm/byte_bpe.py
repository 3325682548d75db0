"""Byte-level BPE encoding and decoding by a given rank file.

Texts are cut into pieces without a regular expression. Every code point gets a
class, which also tells a little of what follows it. A class is a function from
the kind of the piece that is open before the code point to the kind after it.
Such functions can be composed in any grouping. So a text is dealt into blocks,
whose functions are composed side by side; chained from block to block they give
every block's first state, and from there all places where a piece opens.

A piece that is a token needs no more work; others are merged, and looked up when
they come again. Each token's end in the text is kept for decoding.
"""

from __future__ import annotations

import heapq
import unicodedata
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parcelspark.llm.tables import pieces

LETTER, NUMBER, OTHER, SPACE = range(4)
# Unicode's White_Space code points.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers that Unicode 16 added, as ranges; Python's tables may be of an earlier version.
LETTERS_16 = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NUMBERS_16 = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
              (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
# Endings that an apostrophe splits off.
ENDINGS = ["s", "t", "m", "d", "re", "ve", "ll"]

# More classes: white space at the end of its run (a blank joins what follows, others stand alone), an
# apostrophe before an ending of one or two letters, the seam between two texts, and filling.
BLANK, LAST_SPACE, SHORT, LONG, SEAM, FILLING = range(4, 10)
# States: nothing open; a run of letters, numbers, others or white space; a blank that waits for what it
# joins; and an ending that lacks one or two letters.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, JOINING, ONE_LEFT, TWO_LEFT = STATES = range(8)
# For each class, the state after it where it opens a piece, and the states that it continues instead.
OPENS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, BLANK: JOINING, LAST_SPACE: CLOSED,
         SHORT: ONE_LEFT, LONG: TWO_LEFT, SEAM: CLOSED}
CONTINUES = {LETTER: {LETTERS: LETTERS, JOINING: LETTERS, TWO_LEFT: ONE_LEFT, ONE_LEFT: CLOSED},
             NUMBER: {NUMBERS: NUMBERS, JOINING: NUMBERS}, SPACE: {SPACES: SPACES}, FILLING: {s: s for s in STATES},
             **{kind: {OTHERS: OTHERS, JOINING: OTHERS} for kind in (OTHER, SHORT, LONG)}}
NEXT = np.array([[CONTINUES.get(c, {}).get(s, OPENS.get(c, s)) for s in STATES] for c in range(10)], np.uint8)
IS_OPENING = np.array([[s not in CONTINUES.get(c, {}) for s in STATES] for c in range(10)])

BLOCK, WINDOW = 256, 1 << 18
SHORT_PIECE = 200
CACHED = 24 << 20  # bytes, about, of merged pieces that a task remembers


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a local file of lines 'base64 rank'. Only the caller reads it; tasks get a broadcast."""
    with open(path, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


@cache
def _kinds() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, LETTERS_16), (NUMBER, NUMBERS_16)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def _classes(text: str, seams: np.ndarray) -> np.ndarray:
    """The class of every code point but the last two, which are only looked at."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _kinds()[codes]
    kind[seams] = SEAM
    out, after = kind[:-2].copy(), kind[1:-1]
    last = (out == SPACE) & (after != SPACE) & (after != SEAM)
    out[last] = np.where(codes[:-2][last] == 0x20, BLANK, LAST_SPACE)
    for at in np.flatnonzero((codes[:-2] == 0x27) & (after == LETTER)).tolist():
        for ending in ENDINGS:
            if text.startswith(ending, at + 1):
                out[at] = SHORT if len(ending) == 1 else LONG
    return out


def scan(classes: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The state before every code point, and the one after the last, from the first state."""
    blocks = -(-len(classes) // BLOCK)
    steps = np.full(blocks * BLOCK, FILLING, np.intp)
    steps[:len(classes)] = classes
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK).T) * len(STATES)
    table = NEXT.ravel()
    whole = np.tile(np.arange(len(STATES), dtype=np.uint8), (blocks, 1))
    for step in steps:
        whole = table[step[:, None] + whole]
    firsts = []
    for function in whole.tolist():
        firsts.append(state)
        state = function[state]
    states, now = np.empty((BLOCK, blocks), np.uint8), np.array(firsts, np.uint8)
    for i, step in enumerate(steps):
        states[i] = now
        now = table[step + now]
    return states.T.ravel()[:len(classes)], state


def split_pieces(texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """All pieces in order, a window of the texts at a time, and which of them stand for a text's end."""
    joined = "\0".join([*texts, "", "", "", ""])
    seams = np.cumsum([*(len(t) + 1 for t in texts), 1]) - 1
    state, opened = CLOSED, np.empty(0, np.int64)
    for at in range(0, len(joined) - 2, WINDOW):
        to = min(at + WINDOW, len(joined) - 2)
        first, last = np.searchsorted(seams, [at, to + 2])
        classes = _classes(joined[at:to + 2], seams[first:last] - at)
        before, state = scan(classes, state)
        cuts = np.concatenate([opened, np.flatnonzero(IS_OPENING[classes, before]) + at])
        places = cuts.tolist()
        yield ([joined[a:b] for a, b in zip(places, places[1:], strict=False)],
               np.flatnonzero(np.isin(cuts[:-1], seams[max(first - 1, 0):last], assume_unique=True)))
        opened = cuts[-1:]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of the lowest rank merges first, the leftmost of equals.

    Pairs wait in a heap, so a piece of n bytes takes n log n steps.
    """
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(pairs)
    alive = [True] * n + [False]
    while pairs:
        _, i, to = heapq.heappop(pairs)
        middle = end[i]
        if not alive[i] or middle == n or not alive[middle] or end[middle] != to:
            continue
        alive[middle], end[i] = False, to
        if to < n:
            before[to] = i
            if (rank := ranks.get(piece[i:end[to]])) is not None:
                heapq.heappush(pairs, (rank, i, end[to]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:to])) is not None:
            heapq.heappush(pairs, (rank, left, to))
    return [ranks[piece[i:end[i]]] for i in range(n) if alive[i]]


class Vocabulary:
    """A rank file's tokens, and which pairs of tokens make up another."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.size = max(ranks.values(), default=-1) + 1
        self.lengths = np.zeros(self.size, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self.letters = np.array([ranks.get(bytes([b]), 0) for b in range(256)])
        pairs = {ranks[t[:i]] * self.size + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.made = np.array([*map(pairs.get, self.pairs.tolist()), self.size])
        self.digest = sha256(repr(sorted(ranks.items())).encode()).digest()

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of tokens make up, or ``size`` for none."""
        keys = left * self.size + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs.take(at, mode="clip") == keys, self.made[at], self.size) if len(self.pairs) else at + self.size

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """``merge`` for many short pieces at once, one pair of each in every round; ids as the bytes of an array."""
        done: list[bytes] = [b""] * len(pieces)
        ids = self.letters[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        made = np.full(len(ids), self.size)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        made[inner] = self._joined(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(ids))
            least = np.minimum.reduceat(made, starts)
            ended = least == self.size
            if ended.any():
                over = np.repeat(ended, lengths)
                found, at = ids[over].astype(np.int32).tobytes(), 0
                for piece, n in zip(owner[starts[ended]].tolist(), (4 * lengths[ended]).tolist(), strict=True):
                    done[piece] = found[at:at + n]
                    at += n
                ids, owner, made = ids[~over], owner[~over], made[~over]
                least, lengths = least[~ended], lengths[~ended]
            at = np.flatnonzero(made == np.repeat(least, lengths))
            at = at[np.diff(owner[at], prepend=-1) > 0]
            ids[at] = made[at]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            ids, owner, made = ids[stay], owner[stay], made[stay]
            made[at] = self.size
            for left in (at[at + 1 < len(ids)], at[at > 0] - 1):
                left = left[owner[left] == owner[left + 1]]
                made[left] = self._joined(ids[left], ids[left + 1])
        return done


class _Encoder:
    """The vocabulary as a Python worker uses it, with the pieces merged last."""

    last: _Encoder | None = None  # a worker that takes another task with this vocabulary goes on with it

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _Encoder:
        """The worker's encoder for a vocabulary."""
        if cls.last is None or cls.last.vocabulary.digest != vocabulary.digest:
            cls.last = cls(vocabulary)
        return cls.last

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.whole = {token.decode(): rank for token, rank in vocabulary.ranks.items() if _is_text(token)}
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that are no tokens. Of the cache, the half that was used last stays."""
        new = set(pieces).difference(self.recent)
        found = {p: self.earlier[p] for p in new if p in self.earlier}
        new = [(p, p.encode()) for p in new.difference(found)]
        short = [x for x in new if len(x[1]) <= SHORT_PIECE]
        found.update(zip((p for p, _ in short), self.vocabulary.merge_all([x for _, x in short]), strict=True))
        found.update((p, np.array(merge(x, self.vocabulary.ranks), np.int32).tobytes()) for p, x in new if len(x) > SHORT_PIECE)
        self.recent.update(found)
        self.held += 200 * len(found) + sum(map(len, found)) + sum(map(len, found.values()))
        out = list(map(self.recent.__getitem__, pieces))
        if self.held > CACHED // 2:
            self.earlier, self.recent, self.held = self.recent, {}, 0
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, each token's end in bytes from its text's start, and the texts' bounds among them."""
        ids, bounds, total = [np.empty(0, np.int32)], [0], 0
        for found, ends in split_pieces(texts):
            known = np.fromiter(map(self.whole.get, found, repeat(-1)), np.int32, len(found))
            counts = np.ones(len(found), np.int64)
            counts[ends] = 0
            parts = np.flatnonzero((known < 0) & (counts > 0))
            merged = self._merge([found[i] for i in parts.tolist()])
            counts[parts] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
            out = np.repeat(known, counts)
            out[out < 0] = np.frombuffer(b"".join(merged), np.int32)
            ids.append(out)
            bounds += (total + np.cumsum(counts)[ends]).tolist()
            total += len(out)
        joined = np.concatenate(ids)
        reached = np.concatenate([[0], np.cumsum(self.vocabulary.lengths[joined])])
        return joined, reached[1:] - np.repeat(reached[bounds[:-1]], np.diff(bounds)), np.array(bounds, np.int32)


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


def _widened(rows: DataFrame, new: list[T.StructField]) -> tuple[list[str], T.StructType]:
    """The columns that stay, and the schema with the new ones behind them."""
    keep = [c for c in rows.columns if c not in {f.name for f in new}]
    return keep, T.StructType([*(rows.schema[c] for c in keep), *new])


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out_col: str = "ids",
           ends_col: str = "ends") -> DataFrame:
    """Add each text's token ids and where each token ends in its UTF-8 bytes (both array<int>).

    Every piece is encoded for itself, without special tokens. Null and empty texts
    have no tokens; repeated rows come out alike. Texts of any length are encoded
    whole, a window at a time. Columns that already have the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    keep, schema = _widened(docs, [T.StructField(c, T.ArrayType(T.IntegerType())) for c in (out_col, ends_col)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder.of(shared.value)
        for piece in pieces(batches, text_col):
            ids, ends, bounds = encoder.encode([x or "" for x in piece.column(text_col).to_pylist()])
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.astype(np.int32))) for x in (ids, ends)]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), *lists], [*keep, out_col, ends_col])

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", ends_col: str = "ends",
           out_col: str = "decoded") -> DataFrame:
    """Add the bytes (binary) that token ids stand for, each put where it ends by ``ends_col``; null gives none.

    Long texts are put together a window at a time.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    places = np.cumsum([0, *map(len, tokens)])
    shared = encoded.sparkSession.sparkContext.broadcast((b"".join(tokens), places))
    keep, schema = _widened(encoded, [T.StructField(out_col, T.BinaryType())])

    def text(ids: np.ndarray, ends: np.ndarray) -> bytes:
        letters, places = np.frombuffer(shared.value[0], np.uint8), shared.value[1]
        out, at = np.empty(ends[-1] if len(ends) else 0, np.uint8), 0
        for i in range(0, len(ids), WINDOW):
            to = ends[i:i + WINDOW].astype(np.int64)
            start = np.concatenate([[at], to[:-1]])
            out[at:to[-1]] = letters[np.repeat(places[ids[i:i + WINDOW]] - start, to - start) + np.arange(at, to[-1])]
            at = int(to[-1])
        return out.tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, ids_col):
            ids, ends = (piece.column(c) for c in (ids_col, ends_col))
            found = [text(i.values.to_numpy(), e.values.to_numpy()) if i.is_valid else b""
                     for i, e in zip(ids, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), pa.array(found, pa.binary())], [*keep, out_col])

    return encoded.mapInArrow(run, schema)
