"""Nearest vectors over several blocks of queries and candidates."""

import numpy as np
from pyspark.sql import functions as F

from parcelspark.llm import top_k


def test_copied_query_blocks_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES", 8)
    monkeypatch.setattr(top_k, "CANDIDATES", 16)
    vectors = np.random.default_rng(1).integers(-9, 9, (400, 20))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_k.top_k(table, F.col("vec_id") % 10 == 0, k=3, scale=1)
    want = []
    for q in range(0, 400, 10):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:3]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
