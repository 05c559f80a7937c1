"""VCF text lines: records with reference and alternate alleles.

Meta and header lines start with ``#``. A record needs at least five tab-separated fields;
shorter lines are malformed and counted per file. Plain text is read in parallel across
lines; compressed inputs are decompressed by the reader that produced the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _records(variant_lines: DataFrame) -> DataFrame:
    body = variant_lines.where(~F.col("line").startswith("#"))
    return body.withColumn("__f", F.split(F.col("line"), "\t", -1))


def ingest_variants(variant_lines: DataFrame) -> DataFrame:
    """One row per accepted record: file_id, line_no, ref, alts (empty parts removed)."""
    r = _records(variant_lines).where(F.size("__f") >= 5)
    alts = F.filter(F.split(F.get("__f", 4), ",", -1), lambda a: a != "")
    return r.select("file_id", "line_no", F.get("__f", 3).alias("ref"), alts.alias("alts"))


def malformed_counts(variant_lines: DataFrame) -> DataFrame:
    """Per file, lines that are neither meta/header lines nor records."""
    r = _records(variant_lines)
    return r.groupBy("file_id").agg(F.count_if(F.size("__f") < 5).cast("long").alias("n_malformed"))
