"""Name handling: match keys, stems, extensions and path segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compression suffixes looked past when a file name has more than two dot-separated parts.
COMPRESSION_SUFFIXES = ["gz", "bz2", "zip", "bgz"]


def match_key(name: Column) -> Column:
    """Lower-case, turn - and _ into spaces, collapse runs of spaces, trim. Extensions stay."""
    spaced = F.translate(F.lower(name), "-_", "  ")
    return F.trim(F.regexp_replace(spaced, " +", " "))


def strip_last_suffix(name: Column) -> Column:
    """The name without its last .suffix (unchanged when it has no dot)."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def stem_key(name: Column) -> Column:
    """Match key of the name without its last .suffix."""
    return match_key(strip_last_suffix(name))


def extension(name: Column) -> Column:
    """File extension, looking past a compression suffix when the name has over two parts.

    ``a.vcf.gz`` gives ``vcf``, ``a.gz`` gives ``gz``, ``a.bam.bai`` gives ``bai`` and a
    name without a dot gives ``""``.
    """
    parts = F.split(F.lower(name), r"\.", -1)
    n = F.size(parts)
    last = F.element_at(parts, -1)
    return (
        F.when(name.isNull(), F.lit(None).cast("string"))
        .when(n <= 1, F.lit(""))
        .when(last.isin(COMPRESSION_SUFFIXES) & (n > 2), F.element_at(parts, -2))
        .otherwise(last)
    )


def file_format(ext: Column) -> Column:
    """Upper-cased extension, null for an empty extension."""
    return F.when(ext == "", F.lit(None).cast("string")).otherwise(F.upper(ext))


def path_segments(path: Column) -> Column:
    return F.split(path, "/", -1)


def last_folder(path: Column) -> Column:
    """The folder segment just above the file name; null for a null or one-segment path."""
    segs = path_segments(path)
    return F.when(F.size(segs) >= 2, F.element_at(segs, -2))
