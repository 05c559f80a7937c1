"""Whole annotation documents as entry arrays: cleaning, comparing and patching, row by row.

These do to one document what ``operators.annotations.clean_values`` and
``operators.validation.diff_values`` do to long tables of values, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.checks import is_blank_entry
from vellum.functions.jsonvalue import ENTRY_TYPE
from vellum.functions.missing import is_null_like

SCHEMA_KEY = "$schema"


def entry(key: Column, is_list: Column, vals: Column, types: Column) -> Column:
    return F.struct(
        key.alias("key"), F.lit(0).alias("key_ord"), is_list.alias("is_list"), vals.alias("vals"), types.alias("types")
    )


def cleaned(entries: Column) -> Column:
    """Entries without control keys, null-like values and list items, and blanks."""

    def is_null(item: Column) -> Column:
        text = (item["t"] == "string") & F.coalesce(is_null_like(item["v"]), F.lit(False))
        return item["v"].isNull() | text

    def clean(e: Column) -> Column:
        kept = F.filter(F.arrays_zip(e["vals"].alias("v"), e["types"].alias("t")), lambda item: ~is_null(item))
        return entry(e["key"], e["is_list"], kept["v"], kept["t"])

    named = F.filter(entries, lambda e: ~e["key"].startswith("_") & (e["key"] != SCHEMA_KEY))
    return F.filter(F.transform(named, clean), lambda e: ~is_blank_entry(e))


def comparable(entries: Column) -> Column:
    """Equal for documents that hold the same values: blank is absent, neither keys nor list items have an order."""

    def value(e: Column) -> Column:
        items = F.arrays_zip(e["vals"].alias("v"), e["types"].alias("t"))
        return F.struct(e["key"].alias("key"), e["is_list"].alias("is_list"), F.array_sort(items).alias("items"))

    filled = F.filter(F.coalesce(entries, no_entries()), lambda e: ~is_blank_entry(e) & (e["key"] != SCHEMA_KEY))
    return F.array_sort(F.transform(filled, value))


def no_entries() -> Column:
    return F.array().cast(f"array<{ENTRY_TYPE}>")


def patched(entries: Column, changes: Column) -> Column:
    """Entries with the changed keys replaced in place and new ones at the end."""
    current = F.coalesce(entries, no_entries())
    replaced = F.transform(current, lambda e: F.coalesce(F.get(F.filter(changes, lambda c: c["key"] == e["key"]), 0), e))
    return F.concat(replaced, F.filter(changes, lambda c: ~F.exists(current, lambda e: e["key"] == c["key"])))
