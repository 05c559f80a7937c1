"""Jobs over study tables: ingest, quality, counts, profiles, domains and examples."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import participants as PT
from vellum.operators import profiling as P
from vellum.operators import study_records as SR
from vellum.operators.descriptors import describe_study_tables as describe
from vellum.operators.dictionary_check import check_against_dictionary as check_tables
from vellum.session import new_output_path
from vellum.sources.study_tables import StudyTables, cells_from, study_table_quality as quality_of
from vellum.sources.tables import Tables



# DuckDB SQL stating the record counts: distinct lines, header (lowest line) and blank lines
# left out, one row per file plus the total; the tests compare the job with it.
COUNT_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT file_id, line_no, line FROM study_lines),
h AS (SELECT file_id, MIN(line_no) AS header_line_no FROM d GROUP BY file_id),
per AS (
    SELECT h.file_id, CAST(COUNT(d.line_no) AS BIGINT) AS n_rows
    FROM h LEFT JOIN d ON d.file_id = h.file_id AND d.line_no <> h.header_line_no
        AND regexp_replace(d.line, '^[ \t]+|[ \t]+$', '', 'g') <> ''
    GROUP BY h.file_id
)
SELECT file_id, n_rows FROM per
UNION ALL
SELECT NULL AS file_id, CAST(SUM(n_rows) AS BIGINT) AS n_rows FROM per
"""


def study_tables(spark: SparkSession, tables_dir: str) -> StudyTables:
    t = Tables(spark, tables_dir)
    return StudyTables(t.study_lines, t.portal_entities)


def ingest_study_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every study table into long cells and store them partitioned by file.

    The lines are parsed once: the parsed rows are kept (memory, spilling to disk) while
    the cells are written and the per-file counts of short and long lines are taken from
    them. A task holds whole blocks of neighbouring lines, so it writes to few file folders
    and a very large file is spread over many tasks. Tasks move their own files into place,
    as nobody reads the new folder before the write ends.
    """
    t = Tables(spark, tables_dir)
    st = StudyTables(t.study_lines, t.portal_entities)
    rows = st.rows.select("file_id", "row_no", "fields", "header").persist(StorageLevel.MEMORY_AND_DISK)
    path = new_output_path(spark, "cells")
    cells = cells_from(rows)
    (
        cells.sortWithinPartitions("file_id", "row_no", "col_no")
        .write.mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("file_id")
        .parquet(path)
    )
    n_fields, n_header = F.size("fields"), F.size("header")
    ragged = rows.groupBy("file_id").agg(
        F.count_if(n_fields < n_header).cast("long").alias("n_short"),
        F.count_if(n_fields > n_header).cast("long").alias("n_long"),
    )
    st.headers.select("file_id").join(ragged, "file_id", "left").select(
        "file_id", F.coalesce("n_short", F.lit(0)).alias("n_short"), F.coalesce("n_long", F.lit(0)).alias("n_long")
    ).write.parquet(path + "-ragged")
    rows.unpersist()
    return spark.read.schema(cells.schema).parquet(path).select(
        F.col("file_id").cast("long"), "row_no", "col_no", "column_name", "value"
    )


def study_table_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality_of(t.study_lines, t.portal_entities)


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.count_records(study_tables(spark, tables_dir))


def count_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.count_participants(study_tables(spark, tables_dir))


def approx_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_participants(study_tables(spark, tables_dir))


def consolidate_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.consolidate_subjects(P.subject_tables(t.study_lines, t.portal_entities))


def value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_domains(study_tables(spark, tables_dir), 50)


def generate_mapping_scaffold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.mapping_scaffold_from_tables(study_tables(spark, tables_dir), 50)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_columns(study_tables(spark, tables_dir))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.infer_column_types(study_tables(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_values(study_tables(spark, tables_dir), 50)


def example_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.example_values(study_tables(spark, tables_dir), 5)


def subject_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.subject_cardinality(study_tables(spark, tables_dir))


def form_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.form_names(study_tables(spark, tables_dir))


def dominant_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.dominant_view(StudyTables(t.study_lines, t.portal_entities), t.mapping_rules)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_value_quantiles(study_tables(spark, tables_dir))


def describe_study_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metadata descriptor per study table, also written as JSON documents with example values."""
    tables, documents = describe(study_tables(spark, tables_dir))
    documents.select("document").write.text(new_output_path(spark, "table-documents"))
    return tables


def harmonize_study_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of all study tables on common fields, through the mapping rules and value translations."""
    t = Tables(spark, tables_dir)
    return SR.harmonize_study_records(study_tables(spark, tables_dir), t.mapping_rules, t.value_translations)


def participant_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the portal holds for every participant of its studies."""
    return SR.participant_inventory(study_tables(spark, tables_dir), Tables(spark, tables_dir).container_members)


def summarize_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the files of each dataset really hold."""
    return SR.summarize_datasets(study_tables(spark, tables_dir), Tables(spark, tables_dir).container_members)


def build_visit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's visits over all study tables, counted in days from the first."""
    return PT.visit_timeline(study_tables(spark, tables_dir))


def measure_functional_decline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per year by which each participant's functional rating changes."""
    return PT.functional_decline(study_tables(spark, tables_dir))


def find_subject_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants whose study tables contradict each other on facts that shouldn't change."""
    return PT.subject_conflicts(study_tables(spark, tables_dir), Tables(spark, tables_dir).value_translations)


def check_against_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and undocumented columns of study tables, and values outside the coded lists."""
    return check_tables(study_tables(spark, tables_dir), Tables(spark, tables_dir).dictionary_rows)
