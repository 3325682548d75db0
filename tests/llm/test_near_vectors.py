"""Near-duplicate vectors against all pairs' cosines."""

import numpy as np
import pytest

from parcelspark.llm.near_vectors import least_reached, near_vectors, table_sizes

SCHEMA = "vec_id long, embedding array<float>"


def linked(rows, cosine=0.9):
    """Each row's number of links and smallest reachable id, from the whole table of cosines."""
    width = max(len(v) for _, v in rows)
    units = np.array([[*v, *[0.0] * (width - len(v))] for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    ids = np.array([i for i, _ in rows])
    least = ids.copy()
    while (now := np.where(near, least, least.max()).min(axis=1)).tolist() != least.tolist():
        least = now
    return sorted(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist(), least.tolist(), strict=True))


def clouds(sizes, spread, width=24, seed=3):
    """Vectors made up for the test: groups around random directions."""
    random = np.random.default_rng(seed)
    found = [c + spread * random.normal(size=width) / width ** 0.5
             for c, n in ((random.normal(size=width), n) for n in sizes) for _ in range(n)]
    return [(i, (np.array(v, np.float32) * 3).tolist()) for i, v in zip(random.permutation(len(found)).tolist(), found, strict=True)]


@pytest.mark.parametrize("how", [{}, {"usual": 40, "recall": 0.9999, "block": 50}, {"usual": 10_000, "block": 60}])
def test_all_pairs(spark, how):
    rows = clouds([300, 40, 2, 2, *[1] * 200], 0.9)
    rows += [(1000 + i, rows[0][1]) for i in range(30)]
    got = [tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA), **how).collect()]
    want = linked(rows)
    assert 10 < len({c for _, _, c in want}) < len(rows) and sum(n for _, n, _ in want) > 10_000
    if how.get("usual") == 40:  # a pair just at the threshold may be missed, but hardly ever
        found, there = (sum(n for _, n, _ in x) for x in (got, want))
        assert 0.999 * there <= found <= there
        assert all(a[1] <= b[1] for a, b in zip(sorted(got), want, strict=True))
    else:
        assert sorted(got) == want


def test_tables_give_the_recall_asked():
    for n in (10, 10**5, 10**9):
        planes, tables = table_sizes(n, 0.9, 0.99)
        miss = (1 - (1 - np.arccos(0.9) / np.pi) ** planes) ** tables
        assert miss <= 0.01 and n / 2**planes <= 1024


def test_odd_rows(spark):
    nan, big = float("nan"), 3e38
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (None, [1.0, 0.0]), (6, [1.0]),
            (7, [2.0, 0.0]), (7, [2.0, 0.0]), (8, [big, big]), (9, [1e-40, 1e-40]), (10, [-1.0, -1.0])]
    got = [tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()]
    alone = [(i, 0, i) for i in (1, 2, 3, 4, 5, None, 10)]
    assert sorted(got, key=str) == sorted([*alone, (6, 2, 6), (7, 2, 6), (7, 2, 6), (8, 1, 8), (9, 1, 8)], key=str)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_least_reached():
    near = np.zeros((6, 6), bool)
    for a, b in ((0, 4), (4, 2), (1, 5)):
        near[a, b] = near[b, a] = True
    assert least_reached(near).tolist() == [0, 1, 0, 3, 0, 1]
