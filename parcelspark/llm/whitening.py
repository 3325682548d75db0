"""Whitening of embeddings: uncorrelated components of variance one, from an eigendecomposition of their covariance.

1. Every task keeps the eigenvectors of the rows that it has read up to date,
   row by row (``spectrum``), in memory that doesn't grow.
2. The tasks' spectra are merged in groups, in rounds, until one is left.
3. In that basis the covariance is all but diagonal. One more pass over all rows
   sums up what it really is there, and the small matrix that comes out turns the
   basis to the eigenvectors in double precision (Rayleigh-Ritz).

Components are taken as whole numbers, so their sums and the rows' deviations
from the mean are exact and don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.spectrum import Spectrum
from parcelspark.llm.tables import store
from parcelspark.llm.vectors import matrix, usable_vectors, vector_width

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**40  # whole numbers are held to this size, so that sums over 8 million rows fit into a long
AT_ONCE = 32  # states that one task merges
_STATE = "part int, n long, sums array<long>, numbers array<double>"


class Whitening(NamedTuple):
    """Number and sums of the fitted vectors, and the covariance's eigenvalues, falling, with their eigenvectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Components c as floor(1024 * c) + 100000."""
    return np.clip(np.floor(SCALE * matrix(column, width)), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean. The mean's whole part is taken off exactly, before any rounding."""
    return (rows - sums // n) - (sums % n) / n


def _state(part: int, n: int, sums: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([n], pa.int64()), pa.array([sums], pa.list_(pa.int64())),
         pa.array([numbers.ravel()], pa.list_(pa.float64()))], ["part", "n", "sums", "numbers"])


def _fold(states: DataFrame, merge: Callable[[list[tuple]], tuple]) -> tuple | None:
    """Merge the tasks' states, some in each task, until one is left; none without rows."""
    states = store(states.withColumn("part", F.spark_partition_id()), "states")
    parts = 1 + (states.agg(F.max("part")).first()[0] or 0)

    def run(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        found = merge([(r["n"], np.array(r["sums"], np.int64), np.array(r["numbers"])) for r in rows])
        return pa.Table.from_batches([_state(rows[0]["part"] // AT_ONCE, *found)])

    while parts > 1:
        states = store(states.groupBy(F.floor(F.col("part") / AT_ONCE)).applyInArrow(run, _STATE), "states")
        parts = -(-parts // AT_ONCE)
    last = states.first()
    return last and (last["n"], np.array(last["sums"], np.int64), np.array(last["numbers"]))


def _spectrum(rows: DataFrame, width: int) -> Spectrum | None:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(width)
        for batch in batches:
            for row in whole_numbers(batch.column("vector"), width):
                found.add(row)
        if found.n:
            yield _state(0, found.n, found.sums, np.vstack([found.values, found.basis]))

    def merge(states: list[tuple]) -> tuple:
        first, *others = (Spectrum(n, sums, x.reshape(-1, width)[0], x.reshape(-1, width)[1:]) for n, sums, x in states)
        for other in others:
            first.merge(other)
        return first.n, first.sums, np.vstack([first.values, first.basis])

    last = _fold(rows.select("vector").mapInArrow(run, _STATE), merge)
    return last and Spectrum(last[0], last[1], last[2].reshape(-1, width)[0], last[2].reshape(-1, width)[1:])


def covariance(rows: DataFrame, project: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The mean outer product of the rows that ``project`` makes of each batch, summed up task by task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((width, width))
        for batch in batches:
            found = project(batch)
            n, total = n + len(found), total + found.T @ found
        if n:
            yield _state(0, n, np.zeros(0, np.int64), total)

    def merge(states: list[tuple]) -> tuple:
        return sum(s[0] for s in states), states[0][1], np.sum([s[2] for s in states], axis=0)

    last = _fold(rows.mapInArrow(run, _STATE), merge)
    return last[2].reshape(width, width) / last[0] if last else np.zeros((width, width))


def fit_whitening(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening | None:
    """Fit on all vectors; None if there are none.

    Vectors that are null or hold null or non-finite components take no part;
    shorter ones count as filled up with zeros. Repeated rows count as often as
    they come. A row costs time with the square of its length.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    width = vector_width(rows)
    if not width or not (found := _spectrum(rows, width)):
        return None
    n, sums, basis = found.n, found.sums, found.basis
    small = covariance(rows.select("vector"),
                       lambda batch: _centred(whole_numbers(batch.column("vector"), width), n, sums) @ basis, width)
    values, turn = np.linalg.eigh(small)
    return Whitening(n, sums, values[::-1], (basis @ turn)[:, ::-1], float(np.trace(small)))


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n * x - sum)^2 over each row, exactly; null beyond a long's range."""
    most = float(np.abs(rows - sums // n).max(initial=0) + 1) * n
    if most * most * rows.shape[1] < 2.0**63:
        return pa.array(np.square(n * (rows - sums // n) - sums % n).sum(axis=1), pa.int64())
    fits = np.square(n * (rows - sums / n)).sum(axis=1) < 2.0**63 * (1 + 1e-6)
    whole = iter(((n * rows[fits].astype(object) - sums.astype(object)) ** 2).sum(axis=1))
    return pa.array([x if fit and (x := next(whole)) < 2**63 else None for fit in fits], pa.int64())


def whiten(vectors: DataFrame, model: Whitening, components: int = 8, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(vec_id, deviation, whitened) for every usable vector, whether or not the model was fitted on it.

    ``whitened`` (array<double>) has the first components, each of variance one
    over the fitted vectors. Components along which those don't vary are left out,
    so the array may be shorter. ``deviation`` is the sum of (n * x - sum)^2 over
    the vector's whole numbers x, or null if that is beyond a long.
    """
    width = len(model.sums)
    varied = model.values[:components] > width * np.finfo(float).eps * max(model.trace, 1e-300)
    axes = (model.axes[:, :components] / np.sqrt(np.where(varied, model.values[:components], 1)))[:, varied]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch.column("vector"), width)
            found = _centred(rows, model.n, model.sums) @ axes
            ends = np.arange(len(rows) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), _deviations(rows, model.n, model.sums),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], ["vec_id", "deviation", "whitened"])

    return usable_vectors(vectors, id_col, vector_col).mapInArrow(
        run, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, from all of them."""
    width = whitened.agg(F.max(F.size("whitened"))).first()[0] or 0
    found = covariance(whitened.select("whitened"), lambda batch: matrix(batch.column("whitened"), width), width)
    return float(np.abs(found - np.eye(width)).max(initial=0))
