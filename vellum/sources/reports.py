"""Reports for people: a table as JSON lines and as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report(report: DataFrame, path: str) -> None:
    """Write ``path``/json and ``path``/csv (with a header). In CSV, lists are joined with ``;`` and other nested values are JSON."""

    def flat(field: T.StructField):
        kind, column = field.dataType, F.col(field.name)
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.AtomicType):
            return F.array_join(column, ";").alias(field.name)
        return (F.to_json(column) if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)) else column).alias(field.name)

    report.write.option("ignoreNullFields", False).json(os.path.join(path, "json"))
    report.select(*map(flat, report.schema)).write.option("header", True).csv(os.path.join(path, "csv"))
