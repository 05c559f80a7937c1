"""Allele and site classes of VCF records and variant vocabulary terms per file and dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Symbolic allele classes that denote structural variants.
STRUCTURAL_CLASSES = ["DEL", "DUP", "INS", "INV", "CNV", "BND"]


def allele_class(ref: Column, alt: Column) -> Column:
    """First rule that holds: missing, star, symbolic <X> as X, BND, SNP, MNV, INS, DEL."""
    lr, la = F.length(ref), F.length(alt)
    return (
        F.when(alt == ".", "missing")
        .when(alt == "*", "star")
        .when(alt.rlike(r"^<.*>$"), F.regexp_extract(alt, r"^<(.*)>$", 1))
        .when(alt.contains("[") | alt.contains("]"), "BND")
        .when((lr == 1) & (la == 1), "SNP")
        .when((lr == la) & (lr > 1), "MNV")
        .when(la > lr, "INS")
        .otherwise("DEL")
    )


def record_classes(records: DataFrame) -> DataFrame:
    """Adds ``classes``: the allele class of each ALT in order."""
    return records.withColumn("classes", F.transform("alts", lambda a: allele_class(F.col("ref"), a)))


def allele_class_counts(records: DataFrame) -> DataFrame:
    c = record_classes(records).select(F.explode("classes").alias("allele_class"))
    return c.groupBy("allele_class").agg(F.count(F.lit(1)).cast("long").alias("n_alleles"))


def site_class_counts(records: DataFrame) -> DataFrame:
    """Records by their single class, or MIXED; empty ALT lists count as missing; plus TOTAL."""
    c = record_classes(records).withColumn("__d", F.array_distinct("classes"))
    site = F.when(F.size("__d") == 0, "missing").when(F.size("__d") == 1, F.get("__d", 0)).otherwise("MIXED")
    per = c.groupBy(site.alias("site_class")).agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    total = records.agg(F.count(F.lit(1)).cast("long").alias("n_records")).select(
        F.lit("TOTAL").alias("site_class"), "n_records"
    )
    return per.unionByName(total)


def variant_term(cls: Column, alt: Column) -> Column:
    symbolic_or_bnd = alt.rlike(r"^<.*>$") | alt.contains("[") | alt.contains("]")
    return (
        F.when(symbolic_or_bnd & cls.isin(STRUCTURAL_CLASSES), "SVs")
        .when(~symbolic_or_bnd & (cls == "SNP"), "SNVs")
        .when(~symbolic_or_bnd & cls.isin("MNV", "INS", "DEL"), "Indels")
        .otherwise("Other")
    )


def variant_types(records: DataFrame, entities: DataFrame, members: DataFrame) -> DataFrame:
    """Sorted distinct variant terms per VCF file with records, and per dataset over member files."""
    pairs = records.select("file_id", "ref", F.explode("alts").alias("alt")).withColumn(
        "cls", allele_class(F.col("ref"), F.col("alt"))
    )
    terms = pairs.where(~F.col("cls").isin("missing", "star")).select(
        "file_id", variant_term(F.col("cls"), F.col("alt")).alias("term")
    ).distinct()
    files_with_records = records.select("file_id").distinct()
    per_file = files_with_records.join(terms.groupBy("file_id").agg(F.array_sort(F.collect_list("term")).alias("terms")), "file_id", "left").select(
        F.lit("file").alias("level"),
        F.col("file_id").alias("entity_id"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
    )
    datasets = entities.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("dataset_id"))
    edges = members.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("file_id")).distinct()
    ds_files = edges.join(datasets, "dataset_id", "left_semi").join(files_with_records, "file_id", "left_semi")
    ds_terms = ds_files.join(terms, "file_id", "left").select("dataset_id", "term").distinct()
    per_ds = ds_terms.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list("term")).alias("terms")
    ).select(F.lit("dataset").alias("level"), F.col("dataset_id").alias("entity_id"), "terms")
    return per_file.unionByName(per_ds)
