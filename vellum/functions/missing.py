"""The different meanings of "missing" used across the catalog.

They are kept apart on purpose: the same text can be missing for one job and a real value
for another (``"Unknown"`` is null-like for cleaning but a value for profiling).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null-like by annotation cleaning, compared trimmed and lower-cased.
NULL_LIKE_TOKENS = ["n/a", "na", "n/d", "pen", "unknown", "none", "null", "nan"]

# Cell texts treated as missing by study-table profiling, compared exactly (case-sensitive).
PROFILE_MISSING_TOKENS = ["", "NA", "N/A", "NULL", "None", "nan", "-", "NaN"]

# Cell texts that do not count as participant ids, compared exactly.
ID_MISSING_TOKENS = ["", "NA", "N/A", "NULL", "nan", "None"]


def trim_space_tab(col: Column) -> Column:
    """Trim spaces and tabs (only those) from both ends, without a regular expression."""
    return F.trim(col, F.lit(" \t"))


def is_null_like(text: Column) -> Column:
    """True when a string, trimmed and lower-cased, is a null-like token. Null stays null."""
    return F.lower(F.trim(text)).isin(NULL_LIKE_TOKENS)


def is_profile_missing(cell: Column) -> Column:
    """True when a study-table cell is missing for profiling: the trimmed text is a token."""
    return F.coalesce(trim_space_tab(cell).isin(PROFILE_MISSING_TOKENS), F.lit(True))


def is_blank_value(is_list: Column, vals: Column) -> Column:
    """Blank annotation value: null, "", [] or [""]. false, 0, " " and ["", ""] are filled.

    A value is represented as (is_list, vals, ...): scalars hold one element, JSON null is
    a null element.
    """
    first = F.get(vals, 0)
    scalar_blank = first.isNull() | (first == F.lit(""))
    list_blank = (F.size(vals) == 0) | ((F.size(vals) == 1) & F.coalesce(first == F.lit(""), F.lit(False)))
    return F.when(vals.isNull(), F.lit(True)).when(is_list, list_blank).otherwise(scalar_blank)
