"""Rule tables (class fields, vocabularies, mappings) as small join sides.

Rule tables are curated by people and stay small while catalogs grow. They are broadcast
only after their size is checked; above the limit the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def class_fields(schema_fields: DataFrame) -> DataFrame:
    """One row per (class, field); repeated rows are copies."""
    return schema_fields.dropDuplicates(["class_name", "field_name"])


def class_terms(schema_terms: DataFrame) -> DataFrame:
    return schema_terms.select("class_name", "field_name", "term").dropDuplicates()
