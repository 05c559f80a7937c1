"""Assigning schema classes to files and datasets.

Token lists are parameters; the defaults below are the portal's curated lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.sources.annotations import with_entries

# Name substrings (lower-cased) that mark omic and clinical files and datasets.
FILE_OMIC_TOKENS = ["rna", "dna", "protein", "metabol", "proteom", "genom", "transcriptom", "seq", "soma", "olink", "assay"]
FILE_CLINICAL_TOKENS = ["clinical", "demog", "demographics", "patient", "subject", "medical", "history", "assessment", "visit"]
DATASET_OMIC_TOKENS = ["omic", "rna", "dna", "protein", "metabol", "proteom"]
DATASET_CLINICAL_TOKENS = ["clinical", "demog", "patient", "subject", "medical", "assessment"]

# Classes of files and datasets that nothing in their name or annotations tells apart.
BASE_CLASSES = {"file": "BaseFile", "dataset": "BaseDataset"}


def contains_any(text: Column, tokens: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(t) for t in tokens], F.lit(False))


def class_from_name(kind: Column, name: Column) -> Column:
    lname = F.lower(name)
    file_cls = (
        F.when(contains_any(lname, FILE_OMIC_TOKENS), "OmicFile")
        .when(contains_any(lname, FILE_CLINICAL_TOKENS), "ClinicalFile")
        .otherwise(BASE_CLASSES["file"])
    )
    ds_cls = (
        F.when(contains_any(lname, DATASET_OMIC_TOKENS), "OmicDataset")
        .when(contains_any(lname, DATASET_CLINICAL_TOKENS), "ClinicalDataset")
        .otherwise(BASE_CLASSES["dataset"])
    )
    return F.when(kind == "file", file_cls).when(kind == "dataset", ds_cls)


def classify_by_name(entities: DataFrame) -> DataFrame:
    """Configured class wins; else omic, then clinical name substrings, else the base class."""
    e = entities.where(F.col("kind").isin("file", "dataset"))
    return e.select(
        "entity_id", "kind", F.coalesce(F.col("class_hint"), class_from_name(F.col("kind"), F.col("name"))).alias("class_name")
    )


def telling_fields(schema_fields: DataFrame) -> DataFrame:
    """kind, classes: per kind, each class of the schema with the fields that its base class lacks."""
    kind = F.when(F.col("class_name").endswith("File"), "file").when(F.col("class_name").endswith("Dataset"), "dataset")
    fields = schema_fields.select(kind.alias("kind"), "class_name", F.col("field_name").alias("field")).distinct()
    common = fields.where(F.col("class_name").isin(*BASE_CLASSES.values())).select("kind", "field")
    told = fields.join(common.withColumn("common", F.lit(True)), ["kind", "field"], "left")
    told = told.groupBy("kind", "class_name").agg(F.collect_set(F.when(F.col("common").isNull(), F.col("field"))).alias("fields"))
    return told.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("class_name", "fields"))).alias("classes"))


def classify_by_keys(entities: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """The class whose own fields an entity is annotated with most, else the class its name tells.

    Only fields that the base class lacks count, also when their value is blank. Among classes
    with equally many, the one that the name tells wins, then the last by name. A configured
    class that the schema has is kept.
    Columns: entity_id, kind, class_name, source (configured, keys, name).
    """
    e = with_entries(entities.where(F.col("kind").isin("file", "dataset"))).join(telling_fields(schema_fields), "kind", "left")
    keys = F.transform(F.coalesce("entries", F.array()), lambda x: x["key"])
    named = F.coalesce(class_from_name(F.col("kind"), F.col("name")), F.lit(""))
    e = e.select("entity_id", "kind", "class_hint", "classes", keys.alias("keys"), named.alias("named"))
    scored = F.transform(
        "classes",
        lambda c: F.struct(
            F.size(F.array_intersect(c["fields"], F.col("keys"))).alias("n"), (c["class_name"] == F.col("named")).alias("named"), c["class_name"].alias("class_name")
        ),
    )
    best = F.array_max(scored)
    configured = F.exists("classes", lambda c: c["class_name"] == F.col("class_hint"))
    source = F.when(configured, "configured").when(best["n"] > 0, "keys").otherwise("name")
    chosen = F.when(configured, F.col("class_hint")).when(best["n"] > 0, best["class_name"]).otherwise(F.col("named"))
    return e.select("entity_id", "kind", chosen.alias("class_name"), source.alias("source"))
