"""Ordinal numbering inside groups that may be very large.

``row_number()`` over ``partitionBy(group)`` sends a whole group to one task, which fails
when one study table holds a large share of all lines. ``number_within`` instead cuts each
group into fixed-width blocks of the ordering key, counts rows per block (a partial
aggregate), turns the counts into offsets with a window over the small count table, and
numbers rows inside each block. No task sees more than one block of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.sources.states import written

DEFAULT_BLOCK = 1 << 18


def number_within(df: DataFrame, group: list[str], order_col: str, out: str, block: int = DEFAULT_BLOCK, blocks: str | None = None) -> DataFrame:
    """Adds ``out``: 1-based position of each row in its group, ordered by ``order_col``.

    ``order_col`` must be a non-negative integer column, unique within the group. ``blocks`` names a
    column that already holds the block of each row; rows dealt out by it aren't shuffled again.
    """
    blk = blocks or "__blk"
    with_blk = df if blocks else df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    counts = with_blk.groupBy(*group, blk).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, blk, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(*group, blk).orderBy(order_col)
    return (
        with_blk.join(offsets, [*group, blk], "inner")
        .withColumn(out, (F.col("__off") + F.row_number().over(inner)).cast("long"))
        .drop(blk, "__off")
    )


def ranked_within(df: DataFrame, group: list[str], order: list[str], out: str) -> DataFrame:
    """Adds ``out``: 1-based rank of each row in its group by any columns, whatever the group's size.

    Rows are dealt out by ranges of group and order, so a large group lies in many blocks. The
    counts per block give each block its offset. ``group`` and ``order`` together must be unique.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(df.repartitionByRange(n, *group, *order).withColumn("__blk", F.spark_partition_id()), "ranked")
    earlier = Window.partitionBy(*group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*group, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(*group, "__blk", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(*group, "__blk").orderBy(*order)
    ranks = ranged.withColumn("__rank", F.row_number().over(inner)).join(offsets, [*group, "__blk"])
    return ranks.withColumn(out, (F.col("__off") + F.col("__rank")).cast("long")).drop("__blk", "__off", "__rank")
