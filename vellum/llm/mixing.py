"""Mixing sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.running import with_running
from vellum.llm.stored import stored

BLANKS = " \t\n\x0b\f\r"


def word_count(text: F.Column) -> F.Column:
    """Number of runs of characters other than ASCII white space; null counts as none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add each source's ``target`` to a table with one row per source and its ``source_size``.

    Sources in code point order (null last) take ``weights`` in turn and share the sum of all
    sizes by weight. A source gets at most ``most`` times its size; what it can't take is
    shared among the others by weight. The level ``l`` for which the sum of
    ``min(l * weight, most * size)`` equals the total is the largest of the levels that hold
    if the sources with the smallest size per weight are full, for any number of those.
    """
    everyone = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn("cap", most * F.col("source_size"))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return (
        weighed.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everyone))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("cap").cast("double")))
        .drop("weight", "cap", "level")
    )


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: ``copies``, from 0 to ``most``.

    Every document of a source is expected ``target / source_size`` times. Within a source the
    expected copies are summed up in order of document size, one offset drawn from the seed is
    added, and a document is taken once for each whole number that its step crosses. Ordering
    by size spreads what is taken over short and long documents alike, so the words taken
    differ from the target by little more than the longest document. Reruns agree.

    Returns key, source, size (words), source_size, target and copies. Null source is a source
    of its own, null text has no words. Repeated rows count as separate documents. Sources
    without any word have target 0 and are not taken. Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), "source", word_count(F.col("text")).alias("size"))
    placed = stored(with_running(rows, ["source", "size", "key"], "size"), "mix-positions")
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("first_position"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    targets = source_targets(stored(totals, "mix-sources"), weights, most).withColumn("offset", offset)
    targets = targets.withColumnRenamed("source", "of_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    step = F.col("position") - F.col("first_position")
    crossed = F.floor(expected * (step + 1) + F.col("offset")) - F.floor(expected * step + F.col("offset"))
    return placed.join(targets, placed["source"].eqNullSafe(targets["of_source"])).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", F.least(crossed, F.ceil(expected)).cast("int").alias("copies")
    )


def take_copies(documents: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents themselves, each as often as ``mixed`` (from ``mix_sources``) takes it.

    Rows that share a key also share the sum of its copies: they are numbered, and each takes
    the copies that stand at its number.
    """
    taken = mixed.groupBy(F.col(key).alias("mixed_key")).agg(F.sort_array(F.collect_list("copies")).alias("mixed_copies"))
    numbered = documents.withColumn("mixed_row", F.row_number().over(Window.partitionBy(key).orderBy("source")))
    times = F.get("mixed_copies", F.col("mixed_row") - 1)
    return (
        numbered.join(taken, numbered[key].eqNullSafe(taken["mixed_key"]))
        .withColumn("mixed_copy", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
        .select(*[documents[c] for c in documents.columns])
    )
