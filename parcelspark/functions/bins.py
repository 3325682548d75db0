"""Equal-width histogram bins with round edges.

The step is the smallest value of the form 1, 2 or 5 times a power of ten
whose bin count over the range stays within ``max_bins``; the first edge is
the largest multiple of the step at or below the minimum. Edge arithmetic is
done in exact decimals, so a value that lies on an edge lands in the bin that
starts there. Only the minimum and maximum of a column are needed, so the
bounds are a small aggregate and every row is then binned in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEC = "decimal(24,10)"


def _dec(c: Column) -> Column:
    return c.cast(DEC)


def nice_step(lo: Column, hi: Column, max_bins: int = 15) -> Column:
    """Smallest 1/2/5 x 10^k step with (hi - lo) / step <= max_bins, as a decimal; 1 when hi = lo."""
    span = _dec(hi) - _dec(lo)
    k = F.floor(F.log10(span.cast("double") / F.lit(float(max_bins))))
    # Steps as decimal text such as '2E-3', so they are exact.
    cands = [
        F.concat(F.lit(m), F.lit("E"), (k + F.lit(e)).cast("string")).cast("double").cast(DEC)
        for e in (-1, 0, 1, 2) for m in ("1", "2", "5")
    ]
    ok = F.filter(F.array(*cands), lambda s: (s > 0) & (span <= s * F.lit(max_bins)))
    return F.when(span <= 0, F.lit(1).cast(DEC)).otherwise(F.array_min(ok))


def bin_bounds(df: DataFrame, value: str, max_bins: int = 15, by: list[str] | None = None) -> DataFrame:
    """One row (per group in ``by``) with lo, hi, step, start and bins for the column ``value``.

    ``step`` and ``start`` are decimals; ``bins`` is an int.
    """
    by = by or []
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")).where(F.col("lo").isNotNull())
    agg = agg.withColumn("step", nice_step(F.col("lo"), F.col("hi"), max_bins))
    agg = agg.withColumn("start", (F.floor(_dec(F.col("lo")) / F.col("step")) * F.col("step")).cast(DEC))
    agg = agg.withColumn(
        "bins", F.greatest(F.lit(1), F.ceil((_dec(F.col("hi")) - F.col("start")) / F.col("step")).cast("int")))
    return agg


def bin_index(value: Column, start: Column, step: Column, bins: Column) -> Column:
    """floor((value - start) / step), with values beyond the last bin put in the last bin."""
    idx = F.floor((_dec(value) - start) / step).cast("int")
    return F.least(F.greatest(idx, F.lit(0)), bins - 1)


def edge(start: Column, step: Column, i: Column) -> Column:
    """The i-th bin edge, start + i x step, as a double."""
    return (start + i.cast(DEC) * step).cast("double")
