"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.stored import stored

LINKS = 100_000  # links that a task should have at least


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that some link touches; a component is named by its smallest node.

    ``links`` has two columns of nodes, in any direction, repeats and loops included. Each step
    first links a node's larger neighbours to its smallest neighbour, then its smaller ones. A
    node's links are sorted and passed through one by one, never held together. No step makes
    more links than it gets, and they become stars after a few steps.
    """
    a, b = map(F.col, links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct(), "links")
    so_far = Window.partitionBy("node").orderBy("to").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.first("to").over(so_far)
    state = None
    while state != (state := edges.agg(F.count(F.lit(1)), F.sum(F.col("to") % 1_000_003), F.bit_xor(F.xxhash64("node", "to"))).first()):
        few = max(8, state[0] // LINKS)  # a small graph isn't worth a task for every shuffle partition
        both = edges.union(edges.select("to", "node"))
        large = both.withColumn("least", F.least(least, "node")).where("to > node").coalesce(few)
        large = large.select(F.col("to").alias("node"), F.col("least").alias("to"))
        small = large.withColumn("least", least).select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to")
        )
        edges = stored(small.coalesce(few), "links")
    nodes = edges.union(edges.select("to", "to")).distinct()
    return nodes.withColumnRenamed("to", "component")
