"""Jobs over the catalog structure: variants, version histories, hierarchy and membership."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.operators import hierarchy as H
from vellum.operators import variants as VR
from vellum.operators import versions as VS
from vellum.session import new_output_path
from vellum.sources.tables import Tables
from vellum.sources.variants import ingest_variants as parse_records
from vellum.sources.variants import malformed_counts

DEFAULT_STAMP = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)



# DuckDB SQL over the portal tables (registered as views) stating what the version-history
# jobs return; the tests compare the jobs with it.
LATEST_VERSIONS_SQL = """
SELECT entity_id, version_number, version_label, modified_on, n_versions
FROM (
    SELECT v.*, COUNT(*) OVER (PARTITION BY entity_id) AS n_versions,
           ROW_NUMBER() OVER (PARTITION BY entity_id ORDER BY version_number DESC) AS rn
    FROM (SELECT DISTINCT entity_id, version_number, version_label, modified_on FROM file_versions) v
) WHERE rn = 1
"""

OUT_OF_ORDER_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT entity_id, version_number, modified_on FROM file_versions)
SELECT a.entity_id, a.version_number,
       CAST((epoch_us(b.modified_on) - epoch_us(a.modified_on)) // 1000000 AS BIGINT) AS gap_seconds
FROM v a JOIN v b ON a.entity_id = b.entity_id AND b.version_number = a.version_number - 1
WHERE a.modified_on < b.modified_on
"""

_ALLELE_CLASSES_SQL = """
WITH rec AS (
    SELECT file_id, line_no, string_split(line, chr(9)) AS f FROM variant_lines WHERE NOT starts_with(line, '#')
), ok AS (
    SELECT file_id, line_no, f[4] AS ref, list_filter(string_split(f[5], ','), lambda a: a <> '') AS alts
    FROM rec WHERE len(f) >= 5
), alle AS (
    SELECT file_id, line_no, ref, unnest(alts) AS alt FROM ok
), cls AS (
    SELECT file_id, line_no,
           CASE WHEN alt = '.' THEN 'missing'
                WHEN alt = '*' THEN 'star'
                WHEN regexp_matches(alt, '^<.*>$') THEN regexp_extract(alt, '^<(.*)>$', 1)
                WHEN contains(alt, '[') OR contains(alt, ']') THEN 'BND'
                WHEN length(ref) = 1 AND length(alt) = 1 THEN 'SNP'
                WHEN length(ref) = length(alt) AND length(ref) > 1 THEN 'MNV'
                WHEN length(alt) > length(ref) THEN 'INS'
                ELSE 'DEL' END AS c
    FROM alle
)
"""

ALLELE_CLASS_COUNTS_SQL = _ALLELE_CLASSES_SQL + """
SELECT c AS allele_class, CAST(COUNT(*) AS BIGINT) AS n_alleles FROM cls GROUP BY c
"""

SITE_CLASS_COUNTS_SQL = _ALLELE_CLASSES_SQL + """
, per AS (SELECT file_id, line_no, COUNT(DISTINCT c) AS n, MIN(c) AS c FROM cls GROUP BY file_id, line_no)
SELECT site_class, CAST(COUNT(*) AS BIGINT) AS n_records FROM (
    SELECT CASE WHEN per.n IS NULL THEN 'missing' WHEN per.n = 1 THEN per.c ELSE 'MIXED' END AS site_class
    FROM ok LEFT JOIN per USING (file_id, line_no)
) GROUP BY site_class
UNION ALL
SELECT 'TOTAL', CAST(COUNT(*) AS BIGINT) FROM ok
"""

DATASET_FILE_COUNTS_SQL = """
SELECT d.entity_id AS dataset_id, CAST(COUNT(DISTINCT f.entity_id) AS BIGINT) AS n_files
FROM portal_entities d
LEFT JOIN container_members m ON m.container_id = d.entity_id
LEFT JOIN portal_entities f ON f.entity_id = m.member_id AND f.kind = 'file'
WHERE d.kind = 'dataset'
GROUP BY d.entity_id
"""


def ingest_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VCF records with alleles; malformed lines per file are written beside them."""
    t = Tables(spark, tables_dir)
    malformed_counts(t.variant_lines).write.parquet(new_output_path(spark, "variant-malformed"))
    return parse_records(t.variant_lines)


def allele_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VR.allele_class_counts(parse_records(Tables(spark, tables_dir).variant_lines))


def site_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VR.site_class_counts(parse_records(Tables(spark, tables_dir).variant_lines))


def variant_types_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return VR.variant_types(parse_records(t.variant_lines), t.portal_entities, t.container_members)


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VS.latest_versions(Tables(spark, tables_dir).file_versions)


def out_of_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VS.out_of_order_versions(Tables(spark, tables_dir).file_versions)


def flag_repeated_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VS.flag_repeated_labels(Tables(spark, tables_dir).file_versions)


def append_versions(spark: SparkSession, tables_dir: str, label: str = "release-next", stamp=DEFAULT_STAMP) -> DataFrame:
    return VS.append_versions(Tables(spark, tables_dir).file_versions, label, stamp)


def _first_dataset_with_members(t: Tables) -> int | None:
    ds = t.portal_entities.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("container_id"))
    row = t.container_members.join(ds, "container_id", "left_semi").agg(F.min("container_id")).first()
    return row[0] if row else None


def prune_versions(spark: SparkSession, tables_dir: str, dataset_id: int | None = None, labels: list[str] | None = None) -> DataFrame:
    """Prune labelled versions of a dataset's files; the remaining history is written as a table.

    Defaults: the dataset with the lowest id that has members, and the labels ``""`` and
    ``draft``.
    """
    t = Tables(spark, tables_dir)
    if dataset_id is None:
        dataset_id = _first_dataset_with_members(t)
    labels = labels if labels is not None else ["", "draft"]
    report, remaining = VS.prune_versions(t.file_versions, t.container_members, dataset_id, labels)
    remaining.write.parquet(new_output_path(spark, "versions-pruned"))
    return report


def merge_version_histories(spark: SparkSession, tables_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Interleave sibling histories. Default pairs: the first and second file with versions in each folder, the third and fourth, and so on."""
    t = Tables(spark, tables_dir)
    if pairs is None:
        files = t.portal_entities.where(F.col("kind") == "file").select("entity_id", "parent_id")
        with_versions = files.join(t.file_versions.select("entity_id").distinct(), "entity_id", "left_semi")
        in_folder = Window.partitionBy("parent_id").orderBy("entity_id")
        numbered = with_versions.select(
            F.col("entity_id").alias("first_id"), F.lead("entity_id").over(in_folder).alias("second_id"), F.row_number().over(in_folder).alias("n")
        )
        pairs = numbered.where("n % 2 = 1 and second_id is not null").drop("n")
    return VS.merge_version_histories(t.file_versions, pairs)


def snapshot_memberships(spark: SparkSession, tables_dir: str, label: str = "snapshot") -> DataFrame:
    t = Tables(spark, tables_dir)
    return VS.snapshot_memberships(t.container_members, t.file_versions, t.portal_entities, label)


def walk_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.walk_hierarchy(Tables(spark, tables_dir).portal_entities)


def select_collection_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return H.select_collection_scope(t.container_members, t.portal_entities)


def dataset_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return H.dataset_file_counts(t.portal_entities, t.container_members)


def plan_moves(spark: SparkSession, tables_dir: str, sources: list[int] | None = None, target: int | None = None) -> DataFrame:
    """Re-parent files under source folders. Default: each project's staging folder into its tables folder
    (the project with the lowest id)."""
    t = Tables(spark, tables_dir)
    e = t.portal_entities
    if sources is None or target is None:
        folders = e.where(F.col("kind") == "folder").select("entity_id", "name", "parent_id")
        proj = (
            folders.where(F.col("name") == "staging")
            .join(folders.where(F.col("name") == "tables").select(F.col("entity_id").alias("tid"), "parent_id"), "parent_id")
            .orderBy("parent_id")
            .first()
        )
        if proj is None:
            return spark.createDataFrame([], "entity_id bigint, old_parent_id bigint, new_parent_id bigint")
        sources, target = [proj["entity_id"]], proj["tid"]
    return H.plan_moves(e, sources, target)


def plan_folder_renames(
    spark: SparkSession, tables_dir: str, collection_id: int | None = None, glob: str = "*", template: str = "{folder}_{project}"
) -> DataFrame:
    t = Tables(spark, tables_dir)
    if collection_id is None:
        row = t.portal_entities.where(F.col("kind") == "collection").agg(F.min("entity_id")).first()
        collection_id = row[0] if row else -1
    return H.plan_folder_renames(t.portal_entities, t.container_members, collection_id, glob, template)
