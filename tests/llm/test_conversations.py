"""Repaired conversations against a search through all edits. The turns are made up for the tests."""

import re
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelspark.llm import conversations
from parcelspark.llm.conversations import repair_conversations, repair_sorted, summarize_repairs

ORDER = re.compile("(s?(ua)+)?")
TURN = st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]), st.sampled_from(["Yes.", "No", " ", "Why?"]))


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        rest = text.strip()
        out.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, edits) by trying everything."""
    options = []
    for (role, _), fault in zip(turns, faults(turns), strict=True):
        extra = fault == "truncated"
        options.append([(3, "D", "")] if fault in ("blank", "duplicate") else
                       [(3, "D", ""), (extra, "K", role[:1] or "-"), (2 + extra, "R", "u"), (2 + extra, "R", "a")])
    between = [(2 * len(x), "I" * len(x), x) for x in ("", "u", "a", "ua", "au")]
    steps = [x for o in options for x in (between, o)] + [between]
    best = None
    for chosen in product(*steps):
        cost, edits = sum(c for c, _, _ in chosen), "".join(e for _, e, _ in chosen)
        if (best is None or (cost, edits) < best) and ORDER.fullmatch("".join(r for _, _, r in chosen)):
            best = cost, edits
    return best


def frames(turns, size):
    seen = set()
    rows = [("7", str(i), role, text, (role, text) in seen or seen.add((role, text)) is not None) for i, (role, text) in enumerate(turns)]
    table = pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text", "repeated"])
    return [table[i:i + size] for i in range(0, len(table), size)]


def repaired(turns, size=2):
    return [tuple(r) for f in repair_sorted(frames(turns, size)) for r in f.itertuples(index=False)]


@given(st.lists(TURN, min_size=1, max_size=3))
@settings(deadline=None, max_examples=120)
def test_edits_are_the_cheapest(turns):
    rows = repaired(turns)
    edits = "".join(r[4][0].upper() for r in rows)
    cost = sum({"K": 0, "D": 3}.get(r[4][0].upper(), 2) + (r[5] == "truncated" and r[4] != "delete") for r in rows)
    assert (cost, edits) == cheapest(turns)
    assert ORDER.fullmatch("".join(r[2][:1] for r in rows if r[4] != "delete"))
    assert [r[5] for r in rows if r[4] != "insert"] == faults(turns)


@given(st.lists(TURN, min_size=1, max_size=40))
@settings(deadline=None, max_examples=60)
def test_large_conversations_wait_in_files(turns):
    want, held = repaired(turns, 100), conversations.HELD
    try:
        conversations.HELD = 250
        assert repaired(turns, 3) == want
    finally:
        conversations.HELD = held


def test_repaired_turns(spark):
    turns = spark.createDataFrame(
        [(1, 2, "assistant", "Hello."), (1, 1, "user", "Hi!"), (1, 5, "user", "And"), (1, None, "system", "Be kind."),
         (2, 0, None, None), (None, 0, "user", "Who?"), (1, 2, "assistant", "Hello.")],
        "conv_id long, turn long, role string, text string")
    found = repair_conversations(turns)
    rows = [tuple(r) for r in found.where("conv_id = 1").collect()]
    assert rows == [
        (1, None, "system", "Be kind.", "keep", None, "system"), (1, 1, "user", "Hi!", "keep", None, "user"),
        (1, 2, "assistant", "Hello.", "keep", None, "assistant"), (1, 2, "assistant", "Hello.", "delete", "duplicate", "assistant"),
        (1, 5, "user", "And", "delete", "truncated", "user")]
    one, two, none = (summarize_repairs(found).where(x).first() for x in ("conv_id = 1", "conv_id = 2", "conv_id is null"))
    assert one[1:8] == (2, 0, 1, 1, 1, 6, "KKKDD")
    assert two[1:8] == (0, 1, 0, 0, 0, 3, "D") and none[1:8] == (0, 0, 0, 0, 0, 2, "KI")


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_nothing_to_repair(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [r.edit for r in repair_conversations(turns).collect()] == ["delete"] * len(rows)
