"""Jobs over catalog annotations: ingest, cleaning, templates, validation, review and change sets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.jsonvalue import value_json
from vellum.functions.missing import is_blank_value
from vellum.operators import annotations as A
from vellum.operators import changes as C
from vellum.operators import classify as K
from vellum.operators import files as FL
from vellum.operators import validation as V
from vellum.operators.view_defaults import apply_view_defaults as merge_defaults
from vellum.session import new_output_path
from vellum.sources.annotations import ingest_annotations as parse_all
from vellum.sources.tables import Tables


class ReleaseGateError(RuntimeError):
    """Raised when a release gate is set and validation found errors."""


def ingest_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long annotation table, written once; non-object documents go to a quarantine table."""
    t = Tables(spark, tables_dir)
    long, quarantine = parse_all(t.portal_entities)
    path = new_output_path(spark, "annotations-long")
    long.write.parquet(path)
    quarantine.write.parquet(path + "-quarantine")
    return spark.read.parquet(path)


def clean_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ann = A.entity_annotations(t.portal_entities)
    return A.clean_values(ann).select("entity_id", "key", "is_list", "vals")


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ann = A.entity_annotations(t.portal_entities)
    conf = A.conform_values(ann, t.schema_fields, class_col="class_hint")
    return A.with_value_json(conf).select("entity_id", "key", "value_json")


def apply_class_template(spark: SparkSession, tables_dir: str, missing_only: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.apply_class_template(t.portal_entities, t.schema_fields, missing_only).select(
        "entity_id", "class_name", "field", "is_list", "vals", "is_default"
    )


def missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.missing_fields(t.portal_entities, t.schema_fields)


def populated_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.populated_fields(Tables(spark, tables_dir).portal_entities)


def classify_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.classify_by_name(Tables(spark, tables_dir).portal_entities)


def classify_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.classify_by_keys(t.portal_entities, t.schema_fields)


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.normalize_names(Tables(spark, tables_dir).portal_entities)


def enrich_file_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.enrich_file_formats(Tables(spark, tables_dir).portal_entities)


def tag_variant_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.tag_variant_folders(Tables(spark, tables_dir).portal_entities)


def categorize_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.categorize_reports(Tables(spark, tables_dir).portal_entities)


def facet_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed browsing view of files, also registered as the temporary view ``file_facets``."""
    df = FL.facet_view(Tables(spark, tables_dir).portal_entities)
    df.createOrReplaceTempView("file_facets")
    return df


def class_view(spark: SparkSession, tables_dir: str, class_name: str = "ClinicalFile") -> DataFrame:
    """Typed wide table of one class, also registered as the temporary view ``<class name>_view``."""
    t = Tables(spark, tables_dir)
    df = FL.class_view(t.portal_entities, t.schema_fields, class_name)
    df.createOrReplaceTempView(f"{class_name}_view")
    return df


def export_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation documents per file and dataset, written as JSON lines and as a table."""
    docs = FL.export_documents(Tables(spark, tables_dir).portal_entities)
    path = new_output_path(spark, "annotation-documents")
    docs.write.parquet(path)
    stored = spark.read.parquet(path)
    lines = stored.select(
        F.concat(
            F.expr("regexp_replace(to_json(named_struct('entity_id', entity_id, 'name', name)), '}$', '')"),
            F.lit(',"annotations":'),
            F.col("doc"),
            F.lit("}"),
        ).alias("value")
    )
    lines.write.text(path + "-jsonl")
    return stored


def validate_annotations(spark: SparkSession, tables_dir: str, release_gate: bool = False) -> DataFrame:
    """Violations of every classed entity, written as a table; with a gate, errors fail the run."""
    t = Tables(spark, tables_dir)
    v = V.validate(t.portal_entities, t.schema_fields, t.schema_terms)
    path = new_output_path(spark, "violations")
    v.write.parquet(path)
    stored = spark.read.parquet(path)
    if release_gate and stored.where(F.col("severity") == "error").limit(1).count() > 0:
        raise ReleaseGateError(f"validation errors found; see {path}")
    return stored


def validate_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is missing or has the wrong shape in annotations that are still being written."""
    t = Tables(spark, tables_dir)
    return V.validate_drafts(t.portal_entities, t.schema_fields)


def entity_validation_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.entity_validation_status(t.portal_entities, t.container_members, t.schema_fields, t.schema_terms)


def review_deltas(spark: SparkSession, tables_dir: str, require_approved: bool = True) -> DataFrame:
    """Per-entity verdicts; the deltas of rejected entities are written with their errors."""
    t = Tables(spark, tables_dir)
    kept, errors, verdicts = V.reviewed_deltas(
        t.annotation_deltas, t.portal_entities, t.schema_fields, t.schema_terms, require_approved
    )
    rejected = verdicts.where(F.col("status") == "rejected").select("entity_id")
    quarantine = (
        kept.join(rejected, "entity_id", "left_semi")
        .select("entity_id", F.col("key").alias("field"), "delta_id")
        .join(
            errors.groupBy("entity_id", "field").agg(F.collect_set("rule").alias("errors")),
            ["entity_id", "field"],
            "left",
        )
    )
    quarantine.write.parquet(new_output_path(spark, "rejected-deltas"))
    return verdicts


def diff_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    accepted = V.accepted_deltas(t.annotation_deltas, t.portal_entities, t.schema_fields, t.schema_terms)
    current = A.entity_annotations(t.portal_entities).select("entity_id", "key", "is_list", "vals", "types")
    return V.diff_values(current, accepted.select("entity_id", "key", "is_list", "vals", "types"))


def propose_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending proposals for unfilled dataset fields from accepted deltas and extracted citations."""
    t = Tables(spark, tables_dir)
    ents = t.portal_entities
    datasets = ents.where(F.col("kind") == "dataset").select("entity_id")
    accepted = V.accepted_deltas(t.annotation_deltas, ents, t.schema_fields, t.schema_terms).join(
        datasets, "entity_id", "left_semi"
    )
    from_deltas = A.with_value_json(accepted).select("entity_id", F.col("key").alias("field"), "value_json", F.lit(0).alias("pri"))
    cites = C.extract_citations(ents).where(F.size("dois") > 0).select(
        "entity_id",
        F.lit("citation").alias("field"),
        F.to_json(F.array(F.array_join("dois", ";"))).alias("__j"),
    ).select("entity_id", "field", F.expr("substring(__j, 2, length(__j) - 2)").alias("value_json"), F.lit(1).alias("pri"))
    cands = from_deltas.unionByName(cites)
    best = cands.groupBy("entity_id", "field").agg(F.min_by("value_json", "pri").alias("value_json"))
    filled = (
        A.entity_annotations(ents, ["dataset"])
        .where(~is_blank_value(F.col("is_list"), F.col("vals")))
        .select("entity_id", F.col("key").alias("field"))
    )
    return best.join(filled, ["entity_id", "field"], "left_anti").select(
        "entity_id", "field", "value_json", F.lit("pending").alias("status")
    )


def upsert_catalog_annotations(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Patch accepted deltas into the catalog and write the next catalog state.

    With ``state_dir`` the job is restartable: each run reads the last committed snapshot
    (if any) as its base, skips the deltas that committed snapshots applied, writes a new
    snapshot to a fresh folder, then records the snapshot's path. A run
    stopped before its commit leaves only an unreferenced folder behind, so running it
    again gives the same result. Without ``state_dir`` a fresh state folder is used.
    """
    t = Tables(spark, tables_dir)
    state = state_dir or new_output_path(spark, "catalog-state")
    commits_path = os.path.join(state, "commits")
    ents = t.portal_entities
    base = ents
    applied = None
    try:
        commits = spark.read.parquet(commits_path)
        runs = commits.orderBy("committed_on").collect()  # one row per run
        if runs:
            base = spark.read.parquet(runs[-1]["snapshot"]).drop("changed", "applied_delta_ids")
            done = spark.read.parquet(*[r["snapshot"] for r in runs])
            applied = done.select(F.explode("applied_delta_ids").alias("delta_id")).distinct()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    accepted = V.accepted_deltas(t.annotation_deltas, ents, t.schema_fields, t.schema_terms)
    if applied is not None:
        accepted = accepted.join(applied.select("delta_id"), "delta_id", "left_anti")
    patched = C.patch_entities(base.select("entity_id", "annotations"), accepted)
    run = new_output_path(spark, "run").rsplit("-", 1)[-1]
    snapshot = os.path.join(state, f"snapshot-{run}")
    full = base.drop("annotations").join(patched, "entity_id")
    full.write.parquet(snapshot)
    written = spark.read.parquet(snapshot)
    written.groupBy(F.when(F.col("changed"), "changed").otherwise("unchanged").alias("status")).count().write.parquet(
        os.path.join(state, f"outcomes-{run}")
    )
    commit = spark.createDataFrame([(run, snapshot)], "run string, snapshot string").withColumn("committed_on", F.current_timestamp())
    commit.write.mode("append").parquet(commits_path)
    return written.select("entity_id", "annotations", "changed")


def rename_annotation_key(
    spark: SparkSession, tables_dir: str, old: str = "Data Type", new: str = "dataType", on_conflict: str = "skip"
) -> DataFrame:
    return C.rename_key(Tables(spark, tables_dir).portal_entities, old, new, on_conflict)


def migrate_annotation_values(
    spark: SparkSession, tables_dir: str, source: str = "disease", target: str = "diseaseSubtype", values: list[str] | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    if values is None:
        vals = t.schema_terms.where(F.col("field_name") == target).select(F.col("term").alias("value"))
    else:
        vals = spark.createDataFrame([(v,) for v in values], "value string")
    return C.migrate_values(t.portal_entities, source, target, vals)


def split_disease_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.split_disease_terms(Tables(spark, tables_dir).portal_entities)


def extract_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.extract_citations(Tables(spark, tables_dir).portal_entities)


def apply_view_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations of files after merging in the default values of their form view."""
    t = Tables(spark, tables_dir)
    return merge_defaults(t.portal_entities, t.annotation_backups)
