"""The jobs of this package applied to the tables of a folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import (
    bpe,
    contamination,
    language,
    mixing,
    near_duplicates,
    neighbours,
    secret_scan,
    sharding,
    token_files,
    vector_duplicates,
    whitening,
)
from vellum.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles have a similarity of at least 0.85."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), 85)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    definition = tokenizer_definition(tokenizer_dir)
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), definition).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), definition))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.report_secrets(read_table(spark, tables_dir, "documents"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of at least 0.93."""
    return vector_duplicates.vector_duplicates(read_table(spark, tables_dir, "embeddings"), 0.93)


def store_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents to files and read every document back by its key."""
    documents = read_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(documents, tokenizer_definition(tokenizer_dir), end_id)
    found = token_files.read_documents(files, token_files.find_documents(files, documents))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that learns from two thirds of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources, weighing 1, 2 and 3 in turn, takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in sixteen shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold ten words in a row, or all words, of some benchmark item."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return contamination.find_contamination(documents, benchmark, 10)


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every vector on the four leading components, at unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), 4)
