"""Splitting one line of delimited text into fields, JVM-side.

The tokenizer follows conventional CSV reading: a field that starts with a double quote
runs to the closing quote (delimiters inside are data, ``""`` is one quote) and any text
after the closing quote up to the delimiter is appended; an unclosed quote runs to the
end of the line; a quote inside an unquoted field is an ordinary character.

The line is prefixed with one delimiter so that every field is matched together with the
delimiter before it; matches are never empty and consecutive empty fields survive.
Possessive quantifiers keep the regex linear and free of deep backtracking on long cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.missing import trim_space_tab


def _field_pattern(delim: str) -> str:
    d = "\\t" if delim == "\t" else delim
    return d + '("(?:[^"]++|"")*+(?:"|$)[^' + d + "]*+|[^" + d + "]*+)"


def raw_fields(line: Column, delim: Column) -> Column:
    """Array of raw (still quoted) fields; ``delim`` is a column holding "," or a tab.

    Lines without a quote, which are most, are cut at every delimiter.
    """
    plain = F.when(delim == "\t", F.split(line, "\t")).otherwise(F.split(line, ","))
    comma = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_field_pattern(",")), 1)
    tab = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_field_pattern("\t")), 1)
    return F.when(~F.contains(line, F.lit('"')), plain).when(delim == "\t", tab).otherwise(comma)


def unquote(field: Column) -> Column:
    """Remove CSV quoting from one raw field; unquoted fields are returned unchanged."""
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)"?(.*)$', 1)
    tail = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)"?(.*)$', 2)
    return F.when(field.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), tail)).otherwise(field)


def split_fields(line: Column, delim: Column) -> Column:
    """Array of unquoted fields trimmed of spaces and tabs."""
    return F.transform(raw_fields(line, delim), lambda f: trim_space_tab(unquote(f)))


def split_fields_untrimmed(line: Column, delim: Column) -> Column:
    """Array of unquoted fields, untrimmed."""
    return F.transform(raw_fields(line, delim), unquote)
