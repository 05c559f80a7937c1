"""From raw documents to token ids: the stages of a training corpus.

``run`` applies the stages to the documents of a folder. Each stage takes the whole table that
the one before wrote. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import bpe, language, mixing, near_duplicates, secret_scan
from vellum.llm.queries import tokenizer_definition
from vellum.llm.stored import stored
from vellum.operators.rules import checked_broadcast
from vellum.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``doc``, the whole row, so that no other column can clash with those of a stage."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    return rows.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language (no text, or no letter in it); name the language where it is missing."""
    model = language.learn_languages(docs)
    found = packed(docs).withColumn("found", language.predict(F.col("text"), model)["lang"])
    some = F.col("text").rlike("\\p{L}") if model is None else F.col("found") != language.UNKNOWN
    return unpacked(found.where(some), docs, lang=F.coalesce("doc.lang", F.nullif("found", F.lit(language.UNKNOWN))))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (similarity 0.8 or more): the one with the smallest id.

    If ids repeat or are null, rows are told apart by their place in the table, and the first one
    stays. Documents without words are no duplicates and stay.
    """
    rows = packed(docs).withColumn("row", F.col("doc_id"))
    if not docs.agg(F.count_distinct("doc_id") == F.count(F.lit(1))).first()[0]:
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    copies = stored(near_duplicates.near_duplicates(rows, 80, key="row").where("not kept").select("row"), "copied-documents")
    return unpacked(rows.join(checked_broadcast(copies), "row", "left_anti"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by the name of their kind; every document stays. Null texts become empty."""
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(packed(docs)))
    return unpacked(masked, docs, text=F.col("text"), n_chars=F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources' words meet their targets: some aren't taken, some up to three times.

    Null and empty texts have no words; they may be taken or not.
    """
    return mixing.take_copies(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers) and their number; none for null and empty texts."""
    encoded = docs.select("doc_id", "source", "lang", bpe.encode(F.col("text"), tokenizer_definition()).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
