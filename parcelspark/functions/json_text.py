"""The members of a JSON object with their text exactly as written."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"[ \t\n\r]*")
_DECODE = json.JSONDecoder().raw_decode


def _members(text: str) -> Iterator[tuple[str, str]]:
    def after(at: int, sign: str) -> int:
        at = _SPACE.match(text, at).end()
        if not text.startswith(sign, at):
            raise ValueError(f"no {sign} at {at}")
        return _SPACE.match(text, at + len(sign)).end()

    at, more = after(0, "{"), True
    if text.startswith("}", at):
        more = False
    while more:
        after(at, '"')
        key, at = _DECODE(text, at)
        start = after(at, ":")
        _, at = _DECODE(text, start)
        yield key, text[start:at]
        more = text.startswith(",", _SPACE.match(text, at).end())
        at = after(at, ",") if more else at
    if after(at, "}") != len(text):
        raise ValueError("text after the object")


def split_object(text: str | None) -> list[tuple[str, str]] | None:
    """(key, value's text) for each member, or None unless the text is one JSON object; NaN and Infinity are allowed."""
    try:
        return None if text is None else list(_members(text))
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def value_texts(bodies: pd.Series) -> pd.Series:
    """The values' texts of JSON objects, in order; null for anything else."""
    return bodies.map(lambda body: (found := split_object(body)) and [value for _, value in found], na_action="ignore")
