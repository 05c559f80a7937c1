"""Name similarity: the Ratcliff/Obershelp ratio 2M/T.

Spark has no built-in for this score (``levenshtein`` is a different measure), so the
ratio is computed by a vectorized pandas UDF with the standard library's
``difflib.SequenceMatcher`` (junk heuristic off). It is only ever applied to candidate
pairs that already passed two lossless bounds: on their lengths and on the letters they share.
"""

from __future__ import annotations

import difflib
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from vellum.session import ship_by_value

ship_by_value(__name__)


def ratio_py(a: str, b: str) -> float:
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@pandas_udf(DoubleType())
def similarity_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio_py(x, y) if x is not None and y is not None else None for x, y in zip(a, b)], dtype="float64")


def length_bound_ok(a: Column, b: Column, threshold: float) -> Column:
    """Necessary condition for ratio >= threshold: 2*min(len)/(sum of len) >= threshold."""
    la, lb = F.length(a), F.length(b)
    return (2 * F.least(la, lb)) >= F.lit(threshold) * (la + lb)


def letters(text: Column) -> Column:
    """The characters of a text, each with its number among its equals, so that all differ."""
    found = F.array_sort(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.transform(found, lambda c, i: F.concat(c, i - F.array_position(found, c)))


def shared_letters_ok(a: Column, b: Column, threshold: float) -> Column:
    """Necessary condition for ratio >= threshold, from ``letters`` of both texts: what matches is shared."""
    return (2 * F.size(F.array_intersect(a, b))) >= F.lit(threshold) * (F.size(a) + F.size(b))


def length_band(length: Column, threshold: float) -> Column:
    """Band number such that strings able to reach ``threshold`` lie in the same or next band.

    The ratio of lengths of two such strings is at most ``r = (2 - t) / t``; bands are
    geometric with factor ``r``, so matching lengths are never more than one band apart.
    """
    r = (2.0 - threshold) / threshold
    return F.floor(F.log(F.greatest(length, F.lit(1)).cast("double")) / F.lit(math.log(r))).cast("int")
