"""Global positions and running sums over tables too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.stored import partitions, stored


def with_running(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``position`` (from 0) and ``before`` (sum of ``size`` over all earlier rows).

    The rows are range-partitioned by ``order`` (nulls first, except where the caller made a
    column that says otherwise) and stored with their partition's number. One total per
    partition gives each partition its offsets; running sums then stay inside a partition.
    The only global step is over one row per partition. ``rows`` should be narrow: it is
    written twice. It must have no column named block, position or before.
    """
    narrow = stored(rows, "running-rows")
    ranged = narrow.repartitionByRange(partitions(rows), *order).withColumn("block", F.spark_partition_id())
    blocks = stored(ranged, "running-blocks")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        blocks.groupBy("block")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("s"))
        .select(
            "block",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("size_before"),
        )
    )
    inside = Window.partitionBy("block").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        blocks.withColumn("position", (F.row_number().over(inside) - 1).cast("long"))
        .withColumn("before", F.sum(size).over(so_far) - F.col(size))
        .join(F.broadcast(totals), "block")  # one row per shuffle partition
        .withColumn("position", F.col("position") + F.col("rows_before"))
        .withColumn("before", F.col("before") + F.col("size_before"))
        .drop("block", "rows_before", "size_before")
    )
