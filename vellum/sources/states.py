"""States of a catalog: several tables that become current together."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.session import new_output_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once beneath the work folder and return it read back."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class CatalogStates:
    """Committed states of a set of tables under one folder.

    A state is written to a fresh folder that nobody reads yet. ``commit`` then adds one row to the
    table of commits, which is a single new file: readers see either all tables of the state or
    none. A run that stops earlier leaves only a folder that nothing refers to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.commits = os.path.join(folder, "commits")

    def _latest(self) -> tuple[int, str | None]:
        try:
            found = self.spark.read.parquet(self.commits).agg(F.max(F.struct("number", "state")).alias("c")).first()["c"]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            found = None
        return (found["number"], found["state"]) if found else (0, None)

    def current(self, name: str) -> DataFrame | None:
        """A table of the last committed state; None before the first commit."""
        state = self._latest()[1]
        return self.spark.read.parquet(os.path.join(state, name)) if state else None

    def write(self, tables: dict[str, DataFrame]) -> str:
        """Write the tables of a new state, not yet visible, and return its folder."""
        state = os.path.join(self.folder, f"state-{uuid.uuid4().hex[:12]}")
        for name, table in tables.items():
            table.write.parquet(os.path.join(state, name))
        return state

    def commit(self, state: str) -> None:
        """Make a written state the current one."""
        row = self.spark.range(1).select(F.lit(self._latest()[0] + 1).alias("number"), F.lit(state).alias("state"))
        row.write.mode("append").parquet(self.commits)
