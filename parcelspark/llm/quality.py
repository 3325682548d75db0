"""Judging the quality of texts by how well they compress with good and with bad examples.

Two zstandard dictionaries are built from labelled texts. A text is compressed
with either, in short parts, so that the dictionary matters in all of a long
text. What the good dictionary saves over the bad one, for each byte of the text,
becomes a score from 0 to 1 by a logistic curve fitted to other labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.llm.tables import texts, with_column

# The labels used of each kind: half of their texts build the dictionary, half fit the curve.
EXAMPLES = 3000
DICTIONARY = 1 << 20
PART = 700
LEVEL = 9


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and the logistic curve's slope and height."""

    good: bytes
    bad: bytes
    slope: float
    height: float

    def packers(self) -> list[zstandard.ZstdCompressor]:
        """Compressors with the good and with the bad dictionary."""
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PART, dict_size=DICTIONARY, write_content_size=False, write_dict_id=False)
        out = []
        for content in (self.good, self.bad):
            data = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=params)
            out.append(zstandard.ZstdCompressor(dict_data=data, compression_params=params))
        return out


def saving(text: bytes, packers: list[zstandard.ZstdCompressor]) -> float:
    """What the good dictionary saves over the bad one for each byte; short texts count as a little longer."""
    good, bad = (sum(len(p.compress(text[i:i + PART])) for i in range(0, len(text), PART)) for p in packers)
    return (bad - good) / (len(text) + 20)


def _with_saving(docs: DataFrame, model: QualityModel, text_col: str, out_col: str,
                 finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    held: list = []  # each Python worker prepares its compressors once for a task

    def run(batch: pa.RecordBatch) -> pa.Array:
        if not held:
            held.append(shared.value.packers())
        return pa.array(finish(np.array([saving(t, held[0]) for t in texts(batch, text_col)])))

    return with_column(docs, out_col, T.DoubleType(), text_col, run)


def _curve(savings: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and height of the logistic curve through the labels, by Newton's method with a weak prior."""
    scale = savings.std() or 1.0
    inputs, weights, prior = np.stack([savings / scale, np.ones(len(savings))], axis=1), np.zeros(2), np.eye(2) * 1e-3
    for _ in range(50):
        chance = _logistic(inputs @ weights)
        change = inputs.T @ (labels - chance) - prior @ weights
        weights = weights + np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + prior, change)
    return float(weights[0] / scale), float(weights[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on texts (id, text) with labels (id, label): 1 for good and 0 for bad texts.

    Takes at most EXAMPLES labels of each kind, by a hash of the id. Every text
    that builds a dictionary gives it an equal share, from a place in the whole
    text that a hash picks; the curve is fitted to whole texts. Without texts of
    both kinds, every text gets one score: above a half with good texts only, below
    with bad ones only, else 0.5.
    """
    spark, chosen = docs.sparkSession, []
    for label in (1, 0):
        ids = [r.id for r in labels.where((F.col("label") == label) & F.col("id").isNotNull()).select("id").distinct()
               .orderBy(F.xxhash64("id"), "id").limit(EXAMPLES).collect()]
        share = DICTIONARY // max(1, -(-len(ids) // 2))
        chosen += [(i, label, n % 2 == 0, n % 2 == 1 or len(ids) == 1, share) for n, i in enumerate(ids)]
    chosen = spark.createDataFrame(chosen, "id long, label int, builds boolean, fits boolean, share int")
    rows = docs.join(F.broadcast(chosen), "id").where(F.octet_length("text") > 0)
    spare = F.greatest(F.octet_length("text") - F.col("share") + 1, F.lit(1))
    parts = rows.where("builds").select("id", "label", F.substring(
        F.col("text").cast("binary"), (1 + F.pmod(F.xxhash64("text"), spare)).cast("int"), F.col("share")).alias("part"))
    parts = sorted((r.id, r.label, bytes(r.part)) for r in parts.collect())
    good, bad = (b"\n".join(part for _, kind, part in parts if kind == label) for label in (1, 0))
    model = QualityModel(good, bad, 0.0, 3.0 * (bool(good) - bool(bad)))
    if not good or not bad:
        return model
    known = _with_saving(rows.where("fits").select("label", "text"), model, "text", "saving", np.asarray)
    savings, kinds = np.array(sorted((r.saving, r.label) for r in known.select("saving", "label").collect())).reshape(-1, 2).T
    slope, height = _curve(savings, kinds)
    return model._replace(slope=slope, height=height)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add each whole text's score from 0 to 1.

    Null and empty texts get the curve's value for texts that neither dictionary
    suits better. Texts of any length are read whole, part by part. Repeated rows
    get equal scores. A column that already has the new name is replaced.
    """
    return _with_saving(docs, model, text_col, out_col, lambda savings: _logistic(model.slope * savings + model.height))
