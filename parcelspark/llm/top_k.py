"""Exact search for the vectors with the largest inner products, by branch and bound over dimensions.

Vectors lie in blocks, stored by dimension. A query adds up its products over a
few dimensions for a whole block, then drops every candidate that can't reach
the k-th best any more: what the remaining dimensions can add is bounded by the
lengths of the remaining parts of both vectors. The survivors are compacted and
go on with the next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

QUERIES, CANDIDATES, STEP = 512, 8192, 16
GROUP = 16  # most candidate blocks that one task holds at a time
EXACT = 2.0**53  # up to here, sums of whole numbers are exact in a double
_FOUND = "query_id long, vec_id long, score long"


def _blocks(vectors: DataFrame, count: int, name: str) -> DataFrame:
    """Put rows (vec_id, vector) into ``count`` blocks, as one row each with ids and vectors."""
    return (vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
            .groupBy(name).agg(F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows")))


def _matrix(rows: pa.ListScalar, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and whole-number vectors by dimension (width x rows), filled up with zeros."""
    rows = rows.values
    ids, vectors = rows.field("vec_id").to_numpy(), rows.field("vector")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(ids), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    order = np.argsort(ids, kind="stable")
    return ids[order], np.ascontiguousarray(out[order].T)


def _rest(matrix: np.ndarray, cuts: list[int]) -> np.ndarray:
    """For each cut, the length of every vector's part from there on."""
    return np.stack([np.sqrt(np.square(matrix[c:]).sum(axis=0)) for c in cuts])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """(query, candidate, score) of each query's k best within a block, and perhaps some more that tie.

    Both matrices hold whole numbers, by dimension. A query is no candidate of its own.
    """
    width, found = len(vectors), []
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    if most >= EXACT:  # too large for doubles: Python's whole numbers, held to the range of a long
        whole = [[int(x) for x in column] for column in vectors.T]
        for q, query in zip(query_ids.tolist(), queries.T, strict=True):
            query = [int(x) for x in query]
            scores = [(-sum(a * b for a, b in zip(query, v, strict=True)), i)
                      for v, i in zip(whole, ids.tolist(), strict=True) if i != q]
            found += [(q, i, max(-2**63, min(2**63 - 1, -s))) for s, i in sorted(scores)[:k]]
        return found
    cuts = [*range(0, width, STEP), width]
    rest_q, rest_v = _rest(queries, cuts), _rest(vectors, cuts)
    first = queries[:STEP].T @ vectors[:STEP]
    for at, q in enumerate(query_ids.tolist()):
        left = np.flatnonzero(ids != q)
        sums = first[at, left]
        for step, (start, end) in enumerate(zip(cuts[1:], [*cuts[2:], width], strict=True), 1):
            if len(left) > k:
                slack = rest_q[step, at] * rest_v[step, left] * (1 + 1e-9)
                least = np.partition(sums - slack, len(left) - k)[len(left) - k]
                alive = sums + slack >= least
                left, sums = left[alive], sums[alive]
            if end > start:
                part = vectors[start:end, left] if len(left) < vectors.shape[1] else vectors[start:end]
                sums = sums + queries[start:end, at] @ part
        best = np.lexsort((ids[left], -sums))[:k]
        found += [(q, i, int(s)) for i, s in zip(ids[left[best]].tolist(), sums[best].tolist(), strict=True)]
    return found


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest integer inner products, ties to the smaller id.

    Components x become floor(scale * x). ``is_query`` is a condition on
    ``vec_id``; every other vector than the query's own is a candidate. Null
    vectors and those with null or non-finite components take no part. Shorter
    vectors count as filled up with zeros. Of rows with one id, the one with the
    smallest vector counts. Scores beyond a long's range are held to it.

    Every block of queries meets every block of candidates, once. Queries are the
    smaller side, so their blocks are copied, once for each group of candidate
    blocks. They meet in a merge join: the planner doesn't foresee the copies, and
    would take them for small enough to broadcast through the driver.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(usable)
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    width, n, n_asked = rows.agg(F.max(F.size("vector")), F.count(F.lit(1)), F.count_if(is_query)).first()
    width, blocks = width or 0, max(1, -(-n // CANDIDATES))
    groups = min(blocks, max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-blocks // GROUP)))
    asked = _blocks(rows.where(is_query), max(1, -(-n_asked // QUERIES)), "q").withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    given = _blocks(rows, blocks, "c").withColumn("group", F.col("c") % groups)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for asked, given in zip(batch.column("q_rows"), batch.column("c_rows"), strict=True):
                found = search_block(*_matrix(asked, width, scale), *_matrix(given, width, scale), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3,
                    ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.hint("merge").join(given, "group").select("q_rows", "c_rows").mapInArrow(run, _FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
