"""Cutting a corpus into contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.running import with_running
from vellum.llm.stored import stored


def assign_shards(documents: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes.

    Documents stand in key order. A document's size is its UTF-8 bytes plus one (for the
    separator that a text file needs); the global prefix sum of sizes is cut at equal targets,
    and a document belongs to the shard in which its middle byte falls. Shards are therefore
    contiguous in key order, and each differs from the target by less than one document.

    Returns key, size, text_crc32 (unsigned, of the UTF-8 bytes), shard (from 0) and slot
    (gapless from 0 within the shard, in key order). Null text counts as empty. Rows with a
    null key come first; repeated keys are kept as separate rows, ordered by size and
    checksum. An empty table gives no rows. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = documents.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
    )
    placed = stored(with_running(sized, ["key", "size", "text_crc32"], "size"), "shard-positions")
    total = placed.agg(F.sum("size").alias("total"))
    middle = F.expr(f"((2 * before + size) * {shards}) div (2 * total)")
    cut = placed.join(F.broadcast(total)).withColumn("shard", middle.cast("int"))  # a single row
    first = cut.groupBy("shard").agg(F.min("position").alias("first_position"))
    return cut.join(F.broadcast(first), "shard").select(  # one row per shard
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("position") - F.col("first_position")).alias("slot")
    )


def write_shards(documents: DataFrame, path: str, shards: int = 16, key: str = "doc_id", text: str = "text") -> None:
    """Write the documents under ``path`` as one folder ``shard=<n>`` per shard, in slot order within files.

    Keys must be unique. An existing ``path`` is an error.
    """
    places = assign_shards(documents, shards, key, text).select(key, "shard", "slot")
    kept = documents.drop("shard", "slot").join(places, key)
    kept.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
