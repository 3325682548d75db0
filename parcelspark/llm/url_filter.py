"""Allowing or blocking URLs by host and path rules, and by a language model of characters for the rest.

URLs that the rules allow and those that they block each train a Markov model of
characters. A URL without a rule is judged by the difference of its
log-likelihoods under the two, per character, against a calibrated threshold.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.llm.tables import pieces, texts, with_column

# Symbols: one for each letter, for all digits, for some marks and for everything else.
MARKS = "/.-_?=&#%:"
SYMBOLS = 1 + 26 + 1 + len(MARKS)
ORDER = 3  # characters of context at most
BINS = 2000  # of the score, for the calibration
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(string.ascii_lowercase.encode())] = _SYMBOL[list(string.ascii_uppercase.encode())] = range(1, 27)
_SYMBOL[list(string.digits.encode())] = 27
_SYMBOL[list(MARKS.encode())] = range(28, SYMBOLS)


class Rule(NamedTuple):
    """Holds for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host, with A-Z in lower case, and path; both empty for null and without '://'."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    host, path = (F.coalesce(x, F.lit("")) for x in rest)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: F.Column, path: F.Column, rules: Sequence[Rule]) -> F.Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or null. Meant for up to some hundred rules."""
    found = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        text = rule.host + rule.path
        found = F.when(fits, F.struct(F.lit(len(text)).alias("length"), F.lit(text).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _contexts(urls: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each number of characters from 1 to ORDER + 1, the code of those up to each character; and each URL's bounds."""
    gap = b"\0" * ORDER
    codes = _SYMBOL[np.frombuffer(gap + gap.join(urls), np.uint8)]
    sizes = np.fromiter(map(len, urls), np.int64, len(urls))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(ORDER * np.arange(1, len(urls) + 1), sizes)
    grams = [codes[at]]
    for k in range(1, ORDER + 1):
        grams.append(grams[-1] + codes[at - k] * SYMBOLS**k)
    return grams, bounds


def count_grams(urls: DataFrame) -> DataFrame:
    """(label, gram, n) from rows (label, url): how often each run of ORDER + 1 symbols occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "url"):
            labels = piece.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            grams, bounds = _contexts(texts(piece, "url"))
            found, n = np.unique(grams[-1] + np.repeat(labels, np.diff(bounds)) * SYMBOLS ** (ORDER + 1), return_counts=True)
            label, gram = np.divmod(found, SYMBOLS ** (ORDER + 1))
            yield pa.RecordBatch.from_arrays([pa.array(label.astype(np.int32)), pa.array(gram), pa.array(n)], ["label", "gram", "n"])

    return urls.mapInArrow(run, "label int, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))


def fit_ratio(counts: DataFrame) -> np.ndarray:
    """For every gram, the log of its last symbol's chance in allowed URLs over that in blocked ones.

    Each context's chances are mixed with those of the context shorter by one,
    by the number of different symbols seen after it (Witten-Bell smoothing). The
    table has one entry for each possible gram, 2 million, whatever the input.
    """
    table = counts.toArrow()
    label, gram, n = (table.column(c).to_numpy() for c in ("label", "gram", "n"))
    logs = []
    for side in (1, 0):
        full = np.bincount(gram[label == side], n[label == side], SYMBOLS ** (ORDER + 1))
        chance = np.full(SYMBOLS, 1 / SYMBOLS)
        for k in range(ORDER + 1):
            seen = full.reshape(-1, SYMBOLS ** (k + 1)).sum(axis=0).reshape(-1, SYMBOLS)
            kinds = np.maximum((seen > 0).sum(axis=1, keepdims=True), 1)
            shorter = np.tile(chance.reshape(-1, SYMBOLS), (SYMBOLS if k else 1, 1))
            chance = (seen + kinds * shorter) / (seen.sum(axis=1, keepdims=True) + kinds)
        logs.append(np.log(chance).ravel())
    return (logs[0] - logs[1]).astype(np.float32)


def score_urls(urls: DataFrame, ratio: np.ndarray, out_col: str = "score") -> DataFrame:
    """Add the mean log ratio over a URL's characters (double); null and empty URLs have 0."""
    shared = urls.sparkSession.sparkContext.broadcast(ratio)

    def run(batch: pa.RecordBatch) -> pa.Array:
        grams, bounds = _contexts(texts(batch, "url"))
        sums = np.concatenate([[0], np.cumsum(shared.value[grams[-1]], dtype=np.float64)])
        return pa.array((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))

    return with_column(urls, out_col, T.DoubleType(), "url", run)


def calibrate(scored: DataFrame) -> float:
    """The score from which a URL counts as allowed: the cut with the best mean accuracy of both labels.

    Rows (label, score) are counted in BINS steps from -10 to 10. With one label only, everything gets it.
    """
    step = F.least(F.greatest(F.floor((F.col("score") + 10) * (BINS / 20)), F.lit(0)), F.lit(BINS - 1))
    counts = np.zeros((2, BINS))
    for label, at, n in scored.groupBy("label", step.alias("bin")).count().collect():
        counts[label, at] = n
    if not counts.any(axis=1).all():
        return -np.inf if counts[1].any() or not counts.any() else np.inf
    below = np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 + 1) * 20 / BINS - 10


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for every URL; ``rule`` is null where the model decides.

    The models count the characters of all URLs that a rule fits. Without any
    such URL, everything is allowed. Null and empty URLs have a score of 0.
    """
    host, path = url_parts(F.col(url_col))
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
            .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))
    judged = rows.where("match is not null").select(F.expr("int(match.verdict = 'allow')").alias("label"), "url")
    ratio = fit_ratio(count_grams(judged))
    least = calibrate(score_urls(judged, ratio))
    model = F.when(F.col("score") >= least, "allow").otherwise("block")
    return score_urls(rows, ratio).select("id", "host", "path", F.col("match.rule").alias("rule"),
                                          F.coalesce("match.verdict", model).alias("verdict"), "score")
