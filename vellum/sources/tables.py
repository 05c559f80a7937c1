"""Loading the portal tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vellum.session import prepare_session

PORTAL_TABLES = (
    "portal_entities",
    "study_lines",
    "variant_lines",
    "file_versions",
    "container_members",
    "annotation_deltas",
    "annotation_backups",
    "release_manifest",
    "partner_catalogue",
    "local_listing",
    "label_decisions",
    "schema_fields",
    "schema_terms",
    "mapping_rules",
    "value_translations",
    "dictionary_rows",
)

# Columns of the catalog entity table, in order.
ENTITY_COLUMNS = (
    "entity_id",
    "kind",
    "name",
    "parent_id",
    "path",
    "class_hint",
    "created_on",
    "modified_on",
    "version_number",
    "content_size",
    "content_md5",
    "annotations",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessors for the portal tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        prepare_session(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in PORTAL_TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
