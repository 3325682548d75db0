"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.settings import EARTH_RADIUS_KM

ON_TIME = "On-Time"
LATE = "Late"

# Money is summed as an exact decimal so that rounded means do not depend on
# the order in which partitions are combined.
MONEY = "decimal(18,8)"
COUNT_DEC = "decimal(20,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: str | Column) -> Column:
    """Round a double to 2 decimals as NumPy does: rint(x * 100) / 100 (halves to even)."""
    return F.rint(col(c) * 100.0) / 100.0


def r2_dec(dec: Column) -> Column:
    """r2 of an exact decimal, taken on the double nearest to it."""
    return r2(dec.cast("double"))


def money_mean_r2(c: str | Column) -> Column:
    """Aggregate: r2 of the mean of the non-null values of a money column, summed exactly."""
    return r2_dec(F.avg(col(c).cast(MONEY)))


def money_sum_r2(c: str | Column) -> Column:
    """Aggregate: r2 of the exact sum of the non-null values of a money column."""
    return r2_dec(F.sum(col(c).cast(MONEY)))


def pct_r2(numerator: Column, denominator: Column) -> Column:
    """r2 of 100 x numerator / denominator; null for a zero denominator."""
    return r2(pct(numerator, denominator))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; null for a zero denominator."""
    return F.try_divide(numerator * 100.0, denominator.cast("double"))


def is_on_time(status: str | Column = "delivery_status") -> Column:
    """True only for the exact text 'On-Time'; nulls and other statuses are false."""
    return F.coalesce(col(status) == F.lit(ON_TIME), F.lit(False))


def is_late(status: str | Column = "delivery_status") -> Column:
    return F.coalesce(col(status) == F.lit(LATE), F.lit(False))


def count_on_time(status: str | Column = "delivery_status") -> Column:
    return F.count_if(is_on_time(status))


def rows() -> Column:
    return F.count(F.lit(1))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and new lines included."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def zero_pad5(c: str | Column) -> Column:
    """Left-pad with '0' to 5 characters; longer values stay as they are and null stays null."""
    c = col(c)
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def safe_double(c: str | Column) -> Column:
    """Text or number to double; unparseable, NaN and infinite values become null."""
    v = col(c).try_cast("double")
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(v)


def safe_double0(c: str | Column) -> Column:
    """As safe_double, with 0 in place of null."""
    return F.coalesce(safe_double(c), F.lit(0.0))


def truncated_int(c: str | Column) -> Column:
    """Text to an integer truncated toward zero ('2.7' -> 2); unparseable gives null."""
    v = safe_double(c)
    return F.when(F.abs(v) < F.lit(2.0 ** 31), v.cast("int"))


def valid_iso_date(c: str | Column) -> Column:
    """A YYYY-MM-DD text as a date when it names a real calendar day, else null."""
    c = col(c)
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def lookup(c: str | Column, mapping: Mapping[str, int], default: int) -> Column:
    """Exact-text lookup in a small literal map, with a default for anything else or null."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col(c)), F.lit(default)).cast("int")


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """Case-insensitive substring match of any word; false for null text."""
    pattern = "(?i)(" + "|".join(re.escape(w) for w in words) + ")"
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere, atan2 form; null when any input is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def delivery_days(actual: str | Column = "actual_delivery_date",
                  ordered: str | Column = "order_date") -> Column:
    """Actual delivery date minus order date in days; null when either is null."""
    return F.datediff(col(actual), col(ordered)).cast("int")
