"""Registering a directory tree as catalog entities.

The listing is a ``binaryFile`` scan with recursive lookup that selects only path, size
and modification time, so file contents are never read. Folders are derived from the
file paths: every path prefix below the root is a folder, found with ``explode`` and
``distinct``, and ids are stable hashes of the relative path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.sources.tables import ENTITY_COLUMNS


def _rel_id(rel: F.Column) -> F.Column:
    """Stable positive id for a path relative to the root ("" is the root project)."""
    return F.abs(F.xxhash64(rel))


def inventory_files(spark: SparkSession, root: str, project_name: str | None = None) -> DataFrame:
    """One entity per file and per folder under ``root`` (the root itself is the project).

    Files carry size and modification time; all entities get empty annotations ``{}``.
    Names starting with ``_`` or ``.`` are skipped by the file source, as usual for data
    folders.
    """
    base = root.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    qualified = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString().rstrip("/")
    rel = F.substring(F.col("path"), len(qualified) + 2, 1 << 20)
    files = listing.select(rel.alias("rel"), "length", "modificationTime")
    parts = F.split(F.col("rel"), "/")
    folders = (
        files.select(
            F.explode(
                F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
            ).alias("n"),
            parts.alias("p"),
        )
        .select(F.array_join(F.slice("p", 1, F.col("n")), "/").alias("rel"))
        .distinct()
    )

    def parent(rel: F.Column) -> F.Column:
        return F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)

    project = project_name or base.rsplit("/", 1)[-1]
    proj = spark.range(1).select(
        _rel_id(F.lit("")).alias("entity_id"),
        F.lit("project").alias("kind"),
        F.lit(project).alias("name"),
        F.lit(None).cast("bigint").alias("parent_id"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("bigint").alias("content_size"),
        F.current_timestamp().alias("modified_on"),
    )
    fold = folders.select(
        _rel_id(F.col("rel")).alias("entity_id"),
        F.lit("folder").alias("kind"),
        F.element_at(F.split("rel", "/"), -1).alias("name"),
        _rel_id(parent(F.col("rel"))).alias("parent_id"),
        F.concat(F.lit(project + "/"), "rel").alias("path"),
        F.lit(None).cast("bigint").alias("content_size"),
        F.lit(None).cast("timestamp").alias("modified_on"),
    )
    fl = files.select(
        _rel_id(F.col("rel")).alias("entity_id"),
        F.lit("file").alias("kind"),
        F.element_at(F.split("rel", "/"), -1).alias("name"),
        _rel_id(parent(F.col("rel"))).alias("parent_id"),
        F.concat(F.lit(project + "/"), "rel").alias("path"),
        F.col("length").alias("content_size"),
        F.col("modificationTime").alias("modified_on"),
    )
    out = proj.unionByName(fold).unionByName(fl)
    return out.select(
        "entity_id",
        "kind",
        "name",
        "parent_id",
        "path",
        F.lit(None).cast("string").alias("class_hint"),
        F.col("modified_on").alias("created_on"),
        "modified_on",
        F.lit(None).cast("int").alias("version_number"),
        "content_size",
        F.lit(None).cast("string").alias("content_md5"),
        F.lit("{}").alias("annotations"),
    ).select(*ENTITY_COLUMNS)
