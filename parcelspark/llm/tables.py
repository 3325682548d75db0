"""Helpers that the operators share: stored intermediates, bounded Arrow pieces, added columns."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.session import shared_dir

PIECE_BYTES = 1 << 20
# Keys up to this number are broadcast (8 MB); more are joined by shuffle.
BROADCAST_KEYS = 1_000_000


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a read and not a recomputation.
    The table stays there: results that are evaluated later still read it.
    """
    path = shared_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """``DataFrame.checkpoint`` in the cluster's folder, for small tables that loops rewrite."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def restrict(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the rows whose key is among ``keys``, a table of the key's columns, or with "left_anti" the others.

    Few keys are broadcast, so that wide rows such as texts stay where they are.
    """
    keys = checkpoint(keys.distinct())
    few = keys.count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if few else keys, keys.columns, how)


def _give_back_memory() -> None:
    """Return freed memory to the system: Python workers wait for their next task with all they ever took."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a text or list column holds about ``most`` bytes or entries in each piece, and one row at least."""
    for batch in batches:
        found = batch.column(column)
        lengths = found.value_lengths() if pa.types.is_list(found.type) else pc.binary_length(found)
        sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            to = int(np.searchsorted(ends, ends[at] - sizes[at] + most, side="right"))
            to = max(at + 1, to)
            yield batch.slice(at, to - at)
            at = to
    _give_back_memory()


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column's values in UTF-8; null counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def with_column(df: DataFrame, name: str, kind: T.DataType, source: str,
                compute: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Add a column that Python computes from bounded pieces of record batches.

    A column that already has this name is replaced.
    """
    keep = [c for c in df.columns if c != name]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(name, kind)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, source):
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), compute(piece)], [*keep, name])

    return df.mapInArrow(run, schema)
