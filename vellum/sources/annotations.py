"""Annotation documents: parsing the catalog's JSON text into ordered entries.

Each entity's annotations parse, JVM-side and without a shuffle, into an ordered array of
entries (see ``vellum.functions.jsonvalue``). The long form, one row per (entity, key), is
the input of every rule join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.jsonvalue import parse_entries

SKIPPED_KEYS = ["$schema"]


def with_entries(entities: DataFrame, text_col: str = "annotations") -> DataFrame:
    """Adds ``entries`` (ordered array, null when the text is null or not an object)."""
    return entities.withColumn("entries", parse_entries(F.col(text_col)))


def long_annotations(entities_with_entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (entity, key): entity_id, key, key_ord, is_list, vals, types (+ kept columns)."""
    keep = keep or []
    return (
        entities_with_entries.select("entity_id", *keep, F.explode("entries").alias("e"))
        .where(~F.col("e.key").isin(SKIPPED_KEYS))
        .select("entity_id", *keep, "e.key", "e.key_ord", "e.is_list", "e.vals", "e.types")
    )


def ingest_annotations(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long annotation table and the quarantine of entities whose text is not a JSON object."""
    parsed = with_entries(entities.select("entity_id", "annotations"))
    long = long_annotations(parsed)
    quarantine = parsed.where(F.col("annotations").isNotNull() & F.col("entries").isNull()).select(
        "entity_id", F.col("annotations").alias("text"), F.lit("not a JSON object").alias("reason")
    )
    return long, quarantine
