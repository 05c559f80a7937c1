"""Intermediate tables in the shared work folder.

Writing a table cuts the lineage: later steps reread files that every executor sees, so a
lost executor costs only its running tasks, and an expensive step runs once however often
its result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vellum.session import new_output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` beneath the shared work folder and return the table read back."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
