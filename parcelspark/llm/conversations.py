"""Repairing the structure of conversations with as few edits as possible.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn. Turns can be kept, deleted, given another role, or inserted
with an empty text. Blank and repeated turns must go.

Rows are partitioned by conversation and sorted by turn, and each task streams
through them. For every role that the repaired text could end with so far, it
knows the cheapest edits; one byte for each turn and role says where they came
from. That is all the state there is between batches. Turns wait until their
conversation ends, since later ones can change what happens to them; where they
take up much memory, they wait in a file that only their task uses.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
BATCH, HELD = 4 << 20, 32 << 20  # characters in an output batch, and of turns that wait in memory

# What the repaired turns end with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
INITIALS = ["", "s", "u", "a"]
# From each of these to the next role, and whether a turn must be inserted between them.
STEPS = {NOTHING: [(SYSTEM, 0), (USER, 0), (ASSISTANT, 1)], SYSTEM: [(USER, 0), (ASSISTANT, 1)],
         USER: [(ASSISTANT, 0), (USER, 1)], ASSISTANT: [(USER, 0), (ASSISTANT, 1)]}
MISSING_AT_END = {NOTHING: [], SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}
EDITS = ["delete", "keep", "rerole"]
INSERT_COST, DELETE_COST, COSTS, TRUNCATED_COST = 2, 3, [3, 0, 2], 1
WORST = 5  # whatever may follow, edits that cost this much more than others can't win: one insertion and one deletion make up for it

REPAIRED = "conv_id long, turn string, role string, text string, edit string, fault string, old_role string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


@cache
def step(costs: tuple, order: tuple, initial: str, must_go: bool, extra: int) -> tuple[tuple, tuple, bytes]:
    """One turn's effect on the cheapest edits for each ending.

    ``costs`` are relative to the cheapest, or None, and ``order`` is that of the
    edits as text: the least wins among equal costs. The bytes hold, for each new
    ending, the edit, whether a turn is inserted before it, and the old ending.
    """
    found: list[list[tuple]] = [[] for _ in ROLES]
    for old, cost in enumerate(costs):
        if cost is None:
            continue
        found[old].append((cost + DELETE_COST, order[old], "D", old))
        for new, inserted in [] if must_go else STEPS[old]:
            for edit in [1] * (initial == INITIALS[new]) + [2] * (new != SYSTEM):
                found[new].append((cost + INSERT_COST * inserted + COSTS[edit] + extra, order[old],
                                   "I" * inserted + " KR"[edit], edit << 3 | inserted << 2 | old))
    best = [min(options, default=None) for options in found]
    least = min(b[0] for b in best if b)
    best = [b if b and b[0] <= least + WORST else None for b in best]
    ranks = sorted(b[1:3] for b in best if b)
    return (tuple(b and b[0] - least for b in best), tuple(ranks.index(b[1:3]) if b else 0 for b in best),
            bytes(b[3] if b else 0 for b in best))


def _trace(moves: bytes, last: int) -> tuple[bytes, int]:
    """What happens to each turn, given the ending after the last one; and the ending before the first."""
    out = bytearray(len(moves) // 4)
    for i in range(len(out) - 1, -1, -1):
        move = moves[4 * i + last]
        out[i] = move & ~3 | last
        last = move & 3
    return bytes(out), last


class _Conversation:
    """The turns so far, and the cheapest edits for each ending."""

    def __init__(self) -> None:
        self.costs, self.order = (0, None, None, None), (0, 0, 0, 0)
        self.turns: list[tuple] = []
        self.moves = bytearray()
        self.size = 0
        self.blocks: list[int] = []  # numbers of turns that were put away in files

    def add(self, turn: str | None, role: str, text: str, repeated: bool) -> None:
        rest = text.rstrip(SPACES)
        fault = "blank" if not rest else "duplicate" if repeated else "truncated" if rest[-1] not in ENDINGS else None
        initial = role[:1] if role[:1] in INITIALS[1:] else "-"
        self.costs, self.order, moves = step(
            self.costs, self.order, initial, fault in ("blank", "duplicate"), TRUNCATED_COST * (fault == "truncated"))
        self.moves += moves
        self.turns.append((turn, role, text, fault))
        self.size += len(text) + 100
        if self.size > HELD:
            if not self.blocks:
                self.turn_file, self.move_file = TemporaryFile(), TemporaryFile()
            pickle.dump(self.turns, self.turn_file)
            self.move_file.write(self.moves)
            self.blocks.append(len(self.turns))
            self.turns, self.moves, self.size = [], bytearray(), 0

    def repaired(self) -> Iterator[tuple]:
        """(turn, role, text, edit, fault, old role) in order."""
        ends = [(cost + INSERT_COST * len(MISSING_AT_END[e]), self.order[e], "I" * len(MISSING_AT_END[e]), e)
                for e, cost in enumerate(self.costs) if cost is not None]
        last = final = min(ends)[3]
        decided, last = _trace(self.moves, last)
        at = 4 * sum(self.blocks)
        for n in reversed(self.blocks):
            at -= 4 * n
            self.move_file.seek(at)
            found, last = _trace(self.move_file.read(4 * n), last)
            self.move_file.seek(at)
            self.move_file.write(found)
        if self.blocks:
            self.turn_file.seek(0)
        for n in [*self.blocks, 0]:
            if n:
                self.move_file.seek(at)
                turns, found = pickle.load(self.turn_file), self.move_file.read(n)
                at += 4 * n
            else:
                turns, found = self.turns, decided
            for (turn, role, text, fault), move in zip(turns, found, strict=True):
                new, edit = move & 3, EDITS[move >> 3]
                if move & 4:
                    yield None, ROLES[USER if new == ASSISTANT else ASSISTANT], "", "insert", None, None
                yield turn, ROLES[new] if edit == "rerole" else role, text, edit, fault, role
        if self.blocks:
            self.turn_file.close()
            self.move_file.close()
        for role in MISSING_AT_END[final]:
            yield None, ROLES[role], "", "insert", None, None


def repair_sorted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair the conversations in frames (conv_id, turn, role, text, repeated), sorted by conversation and turn."""
    columns = [c.split()[0] for c in REPAIRED.split(", ")]
    out, size = [], 0
    now, talk = None, None
    ended = [(None, None, None, None, None)]  # marks the end of all rows
    rows = chain.from_iterable(zip(*(f[c] for c in ("conv_id", "turn", "role", "text", "repeated")), strict=True) for f in frames)
    for conv_id, turn, role, text, repeated in chain(rows, ended):
        if talk is None or conv_id != now or repeated is None:
            for row in talk.repaired() if talk else ():
                out.append((now, *row))
                size += len(row[2]) + 100
                if size > BATCH:
                    yield pd.DataFrame(out, columns=columns)
                    out, size = [], 0
            now, talk = conv_id, _Conversation()
        if repeated is not None:
            talk.add(turn, role, text, repeated)
    if out:
        yield pd.DataFrame(out, columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of (conv_id, turn, role, text): conv_id, turn, role, text, edit, fault, old_role.

    Roles count by their first letter: a sound conversation reads ``(s?(ua)+)?``.
    Keeping a turn costs 0, another role (user or assistant) or an inserted turn 2,
    a deletion 3, and a truncated turn that stays 1. The cheapest edits are taken,
    of equal ones those whose initials come first in the alphabet.

    ``edit`` is keep, rerole, insert or delete; deleted turns come back too, with
    their text. ``fault`` is a turn's first fault, or null: blank (nothing but white
    space), duplicate (an earlier turn has its role and text), or truncated (no
    full stop, exclamation or question mark at the end).

    Turns without a number come first; of equal numbers, roles and then texts
    decide. A null role or text counts as empty. Repeated rows are duplicates.
    Rows of one conversation come out together and in order, as long as they aren't
    shuffled. A conversation of any size needs bounded memory, but one task.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = (rows.repartition("conv_id").withColumn("repeated", F.row_number().over(earlier) > 1)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
            .withColumn("conv_id", F.col("conv_id").cast("string")).withColumn("turn", F.col("turn").cast("string")))
    return rows.mapInPandas(repair_sorted, REPAIRED.replace("conv_id long", "conv_id string")).withColumns(
        {"conv_id": F.col("conv_id").cast("long"), "turn": F.col("turn").cast("long")})


class _Summary:
    """Counts, edits and digest of one conversation's repaired turns."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns: list[int] = []
        self.distinct = self.illegal = self.cost = 0
        self.before: str | None = None
        self.audit, self.digest, self.any = bytearray(), sha256(), False

    def add(self, turn: str | None, role: str, text: str, edit: str, fault: str | None, old_role: str | None) -> None:
        self.audit += edit[:1].upper().encode()
        self.cost += {"keep": 0, "delete": DELETE_COST}.get(edit, INSERT_COST)
        if edit != "insert":
            pair, self.before = (self.before, old_role[:1]), old_role[:1]
            self.illegal += pair[0] is not None and "".join(pair) not in ("su", "ua", "au")
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST * (fault == "truncated" and edit != "delete")
            if turn is not None and (not self.turns or self.turns[1] != int(turn)):
                self.turns = [self.turns[0] if self.turns else int(turn), int(turn)]
                self.distinct += 1
        if edit != "delete":
            self.digest.update(("\n" * self.any + f"{role}:{text}").encode())
            self.any = True

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose output must come here directly.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours of a wrong
    order before the repair, ``cost`` what the edits cost, ``audit`` has their
    initials, and ``repaired_sha256`` digests the repaired lines ``role:text``.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SUMMARY.split(", ")]
        now, found = None, None
        for frame in frames:
            out = []
            for conv_id, *row in zip(*(frame[c.split()[0]] for c in REPAIRED.split(", ")), strict=True):
                if found is None or conv_id != now:
                    if found:
                        out.append((now, *found.row()))
                    now, found = conv_id, _Summary()
                found.add(*row)
            if out:
                yield pd.DataFrame(out, columns=names)
        if found:
            yield pd.DataFrame([(now, *found.row())], columns=names)

    rows = repaired.withColumns({"conv_id": F.col("conv_id").cast("string"), "turn": F.col("turn").cast("string")})
    return rows.mapInPandas(run, SUMMARY.replace("conv_id long", "conv_id string")).withColumn(
        "conv_id", F.col("conv_id").cast("long"))
