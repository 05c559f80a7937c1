"""Jobs that map study data and annotations onto the vocabulary, and match releases to staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import mapping as M
from vellum.operators import matching as MT
from vellum.operators import profiling as P
from vellum.sources.states import written
from vellum.sources.study_tables import StudyTables
from vellum.sources.tables import Tables

SEED_FIELDS = ["originalRepository", "license", "visitType"]



# DuckDB SQL stating the daily activity counts; the tests compare the job with it.
DAILY_CURATION_ACTIVITY_SQL = """
SELECT CAST(proposed_on AS DATE) AS day,
       COALESCE(LOWER(TRIM(review_status)), 'none') AS status,
       CAST(COUNT(*) AS BIGINT) AS n_deltas,
       CAST(COUNT(DISTINCT entity_id) AS BIGINT) AS n_entities
FROM annotation_deltas
GROUP BY 1, 2
"""


def _subjects(t: Tables) -> DataFrame:
    return P.consolidate_subjects(P.subject_tables(t.study_lines, t.portal_entities))


def attach_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.attach_subjects(t.portal_entities, _subjects(t))


def map_subject_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.map_subject_metadata(t.portal_entities, _subjects(t), t.mapping_rules, t.value_translations)


def derive_template_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.derive_template_fields(t.portal_entities, t.mapping_rules)


def recode_stored_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.recode_stored_values(t.portal_entities, t.mapping_rules, t.value_translations)


def rollup_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    st = StudyTables(t.study_lines, t.portal_entities)
    multi = written(P.subject_cardinality(st).where(F.col("cardinality") == "multi").select("file_id"), "multi-subject-files")
    return M.rollup_file_contents(st.line_cells, multi, t.mapping_rules, t.value_translations)


def parse_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_dictionary(Tables(spark, tables_dir).dictionary_rows)


def scaffold_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.scaffold_mapping(M.parse_dictionary(Tables(spark, tables_dir).dictionary_rows))


def merge_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.merge_mapping(M.parse_dictionary(t.dictionary_rows), t.mapping_rules, t.value_translations)


def attach_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = P.count_records(StudyTables(t.study_lines, t.portal_entities))
    return MT.attach_record_counts(counts, t.portal_entities)


def seed_common_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return MT.seed_common_fields(t.portal_entities, t.container_members, SEED_FIELDS)


def merge_annotation_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return MT.merge_annotation_layers(t.portal_entities, t.schema_fields)


def fuzzy_name_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.fuzzy_name_join(Tables(spark, tables_dir).portal_entities, 0.82)


def near_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.near_duplicate_names(Tables(spark, tables_dir).portal_entities, 0.9)


def daily_curation_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MT.daily_curation_activity(Tables(spark, tables_dir).annotation_deltas)
