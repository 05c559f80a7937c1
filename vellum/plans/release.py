"""Release and audit workflows: matching, planning, verifying, restoring and reporting.

The workflows chain operators into one lazy plan per job; states and plans that a curator
reviews or that later steps read (new catalog states, memberships, snapshots) are written
once to fresh folders under the session's work folder and read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.jsonvalue import json_string, value_json
from vellum.functions.missing import is_blank_value
from vellum.functions.names import extension, file_format
from vellum.operators import annotations as A
from vellum.operators import changes as C
from vellum.operators import classify as K
from vellum.operators import hierarchy as H
from vellum.operators import mapping as M
from vellum.operators import profiling as P
from vellum.operators import release as R
from vellum.operators import validation as V
from vellum.operators import variants as VT
from vellum.operators.rules import checked_broadcast, class_fields, class_terms
from vellum.session import new_output_path
from vellum.sources.annotations import with_entries
from vellum.sources.states import written
from vellum.sources.study_tables import StudyTables
from vellum.sources.tables import Tables
from vellum.sources.variants import ingest_variants

DEFAULT_LABEL = "release-next"
DEFAULT_STAMP = "2027-01-01 00:00:00"


def _classed(entities: DataFrame) -> DataFrame:
    """Entities with class_hint set for every file and dataset (configured class, else by name)."""
    cls = F.when(
        F.col("kind").isin("file", "dataset"),
        F.coalesce(F.col("class_hint"), K.class_from_name(F.col("kind"), F.col("name"))),
    )
    return entities.withColumn("class_hint", cls)


def _write_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def match_release_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.match_release_files(Tables(spark, tables_dir).portal_entities)


def _local_files(t: Tables) -> DataFrame:
    """Locally delivered files; the path names their project (null if the portal doesn't have it)."""
    projects = t.portal_entities.where(F.col("kind") == "project").groupBy(F.col("name").alias("project")).agg(F.min("entity_id").alias("project_id"))
    project = F.regexp_extract("path", "^deliveries/(.*)/batch-[^/]*/[^/]*$", 1).alias("project")
    return t.local_listing.select(F.col("listing_id").alias("entity_id"), "name", "path", project).join(projects, "project", "left")


def reconcile_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged, released and local files by form.

    Local files of a project that the portal doesn't have are listed without a project.
    """
    t = Tables(spark, tables_dir)
    return R.reconcile_three_way(t.portal_entities, _local_files(t))


def plan_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every staged study table: new version (from a local file if there is one), annotation-only update, or new file."""
    t = Tables(spark, tables_dir)
    matches = R.match_release_files(t.portal_entities)
    return R.plan_release(t.portal_entities, t.container_members, matches, _local_files(t))


def verify_release(spark: SparkSession, tables_dir: str, label: str | None = None) -> DataFrame:
    """Check every file of the release manifest: it exists, with the label, folder and dataset that the manifest states.

    ``label`` replaces the labels of the manifest. Items without a label or folder skip that check.
    Columns: item_id, dataset_id, file_id, issues, n_issues; plus one total row per dataset
    (item_id and file_id null) with the number of files that have issues.
    """
    t = Tables(spark, tables_dir)
    expected = t.release_manifest.select(
        "item_id",
        "dataset_id",
        "file_id",
        (F.nullif("version_label", F.lit("")) if label is None else F.lit(label)).alias("label"),
        F.col("folder_id").alias("parent_id"),
    )
    checked = R.verify_release(expected, t.portal_entities, t.file_versions, t.container_members)
    failed = F.count_distinct(F.when(F.col("n_issues") > 0, F.col("file_id")))
    totals = checked.groupBy("dataset_id").agg(F.lit("").alias("issues"), failed.cast("int").alias("n_issues"))
    items = checked.select("item_id", "dataset_id", "file_id", F.array_join("issues", ";").alias("issues"), "n_issues")
    return items.unionByName(totals, allowMissingColumns=True)


def restore_from_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the metadata of datasets and files from saved documents by ranked name matches.

    Entity ids have changed since the documents were saved, so a document belongs to the
    entities of its kind with its name (case ignored); alternate name, view name and record
    count decide between several. Documents that are empty or can't be read restore nothing.
    Restored documents collapse one-element title and alternate-name lists to scalars.
    Columns: entity_id, rank, match, annotations (null when nothing matched).
    """
    t = Tables(spark, tables_dir)
    kinds = ["dataset", "file"]
    details = ["alternateName", "viewName", "recordCount"]
    title = F.lower(F.trim("name")).alias("title")

    ents = t.portal_entities.where(F.col("kind").isin(kinds))
    current = ents.select("entity_id", "kind", title).join(R.first_value(ents, details), "entity_id", "left")
    saved = t.annotation_backups.where(F.col("kind").isin(kinds)).withColumnRenamed("backup_id", "entity_id")
    saved = with_entries(saved.withColumn("class_hint", F.lit(None).cast("string"))).where(F.size("entries") > 0).drop("entries")
    documents = _collapse_scalars(saved.select("entity_id", "annotations"), ["title", "alternateName"])
    backup = saved.select("entity_id", "kind", title).join(documents, "entity_id").join(R.first_value(saved, details), "entity_id", "left")
    return R.restore_from_backup(current, backup.withColumnRenamed("entity_id", "snapshot_ord"), ["kind"])


def _collapse_scalars(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Documents with one-element lists under ``keys`` turned into scalars."""
    e = with_entries(docs)
    fixed = F.transform(
        "entries",
        lambda x: F.when(
            x["key"].isin(keys) & x["is_list"] & (F.size(x["vals"]) == 1),
            F.struct(x["key"].alias("key"), x["key_ord"].alias("key_ord"), F.lit(False).alias("is_list"), x["vals"].alias("vals"), x["types"].alias("types")),
        ).otherwise(x),
    )
    return e.select("entity_id", F.when(F.col("entries").isNull(), F.col("annotations")).otherwise(C.document_json(fixed)).alias("annotations"))


def schema_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every dataset and member file: class, status, errors, missing fields, delta review.

    Classes are the configured ones, else assigned by name. Rows: level ``dataset`` or
    ``file`` per entity (a file once per dataset holding it), then ``container`` totals of
    valid and invalid entities per dataset (its own row and its files).
    """
    t = Tables(spark, tables_dir)
    ents = _classed(t.portal_entities)
    ds = ents.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("container_id"))
    edges = (
        t.container_members.select(F.col("container_id"), F.col("member_id").alias("entity_id"))
        .distinct()
        .join(ds, "container_id", "left_semi")
        .join(ents.where(F.col("kind") == "file").select("entity_id"), "entity_id", "left_semi")
    )
    scope = ds.select(F.col("container_id").alias("entity_id"), "container_id", F.lit("dataset").alias("level")).unionByName(
        edges.select("entity_id", "container_id", F.lit("file").alias("level"))
    )
    # The scope feeds three sub-jobs; writing it (and its entities) once keeps each of them
    # from re-deriving the membership joins.
    scope = _write_read(spark, scope, "audit-scope")
    in_scope = _write_read(spark, ents.join(scope.select("entity_id").distinct(), "entity_id", "left_semi"), "audit-entities")
    status = V.entity_validation_status(in_scope, t.container_members, t.schema_fields, t.schema_terms).where(
        F.col("level") == "entity"
    ).select("entity_id", "status", "n_errors", "n_warnings")
    missing = A.missing_fields(in_scope, t.schema_fields).select("entity_id", "class_name", "missing", "n_missing")
    review = V.review_deltas(t.annotation_deltas, t.portal_entities, t.schema_fields, t.schema_terms).select(
        "entity_id", F.col("status").alias("delta_status")
    )
    rows = (
        scope.join(status, "entity_id", "left")
        .join(missing, "entity_id", "left")
        .join(review, "entity_id", "left")
        .select(
            "level",
            "entity_id",
            "container_id",
            "class_name",
            F.coalesce("status", F.lit("invalid")).alias("status"),
            F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
            F.coalesce("n_missing", F.lit(0)).cast("int").alias("n_missing"),
            F.array_join(F.coalesce("missing", F.array().cast("array<string>")), ";").alias("missing_fields"),
            F.coalesce("delta_status", F.lit("none")).alias("delta_status"),
        )
    )
    totals = rows.groupBy("container_id").agg(
        F.count_if(F.col("status") == "valid").cast("long").alias("n_valid"),
        F.count_if(F.col("status") != "valid").cast("long").alias("n_invalid"),
    )
    out = rows.withColumn("n_valid", F.lit(None).cast("long")).withColumn("n_invalid", F.lit(None).cast("long"))
    tot = totals.select(
        F.lit("container").alias("level"),
        F.col("container_id").alias("entity_id"),
        "container_id",
        F.lit(None).cast("string").alias("class_name"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("long").alias("n_errors"),
        F.lit(None).cast("int").alias("n_missing"),
        F.lit(None).cast("string").alias("missing_fields"),
        F.lit(None).cast("string").alias("delta_status"),
        "n_valid",
        "n_invalid",
    )
    return out.unionByName(tot)


def _text_value(text: Column) -> Column:
    return F.struct(F.lit(False).alias("is_list"), F.array(text).alias("vals"), F.array(F.lit("string")).alias("types"))


def _number_value(number: int) -> Column:
    return F.struct(F.lit(False).alias("is_list"), F.array(F.lit(str(number))).alias("vals"), F.array(F.lit("integer")).alias("types"))


def assemble_documents(layers: DataFrame) -> DataFrame:
    """One JSON document per entity from layered values.

    ``layers``: entity_id, key, layer (lower wins), ord (key order), is_list, vals, types.
    Per key the lowest layer with a filled value wins, else the lowest layer. Keys follow
    ``ord``. Columns: entity_id, document, n_keys.
    """
    filled = ~is_blank_value(F.col("is_list"), F.col("vals"))
    best = layers.groupBy("entity_id", "key").agg(
        F.min(F.struct((~filled).alias("blank"), "layer", "ord", "is_list", "vals", "types")).alias("b"),
        F.min("ord").alias("ord"),
    )
    parts = best.groupBy("entity_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "ord",
                    "key",
                    F.concat(json_string(F.col("key")), F.lit(":"), value_json(F.col("b.is_list"), F.col("b.vals"), F.col("b.types"))).alias("kv"),
                )
            )
        ).alias("p")
    )
    return parts.select(
        "entity_id",
        F.concat(F.lit("{"), F.array_join(F.transform("p", lambda x: x["kv"]), ","), F.lit("}")).alias("document"),
        F.size("p").cast("int").alias("n_keys"),
    )


def generate_file_templates(spark: SparkSession, tables_dir: str, project_ids: list[int] | None = None) -> DataFrame:
    """One annotation proposal per file under the given projects (all projects by default).

    Layers, first filled wins per key: the stored annotations; values derived from the
    name (file format), the variant folder and the VCF records (variant types), the
    subject metadata mapped by the ordered rules, and the templated fields (which read all
    of these); then the class
    template's typed defaults, so every class field is present.
    Columns: entity_id, project_id, class_name, document, n_keys.
    """
    t = Tables(spark, tables_dir)
    ents = _classed(t.portal_entities)
    walked = H.walk_hierarchy(t.portal_entities).where(F.col("project_id").isNotNull())
    if project_ids is not None:
        walked = walked.where(F.col("project_id").isin(project_ids))
    files = ents.where(F.col("kind") == "file").join(walked.select("entity_id", "project_id"), "entity_id")
    scope = files.select("entity_id")
    stored = A.entity_annotations(files).where(~F.col("key").startswith("_")).select(
        "entity_id", "key", F.lit(1).alias("layer"), F.col("key_ord").cast("long").alias("ord"), "is_list", "vals", "types"
    )
    fmt = files.select(
        "entity_id", F.lit("fileFormat").alias("key"), _text_value(file_format(extension(F.col("name")))).alias("v")
    ).where(F.col("v.vals")[0].isNotNull())
    subjects = P.consolidate_subjects(P.subject_tables(t.study_lines, t.portal_entities))
    by_subject = M.map_subject_metadata(ents, subjects, t.mapping_rules, t.value_translations).join(scope, "entity_id", "left_semi")
    by_subject = written(by_subject, "mapped-fields")
    mapped = by_subject.select("entity_id", F.col("field").alias("key"), _text_value(F.col("value")).alias("v"))
    derived = M.derive_template_fields(ents, t.mapping_rules, by_subject).join(scope, "entity_id", "left_semi").select(
        "entity_id", F.col("field").alias("key"), _text_value(F.col("value")).alias("v")
    )
    records = ingest_variants(t.variant_lines)
    vt = VT.variant_types(records, t.portal_entities, t.container_members).where(F.col("level") == "file").select(
        "entity_id",
        F.lit("variantType").alias("key"),
        F.struct(F.lit(True).alias("is_list"), F.col("terms").alias("vals"), F.transform("terms", lambda _: F.lit("string")).alias("types")).alias("v"),
    ).join(scope, "entity_id", "left_semi")
    derived_all = fmt.unionByName(mapped).unionByName(derived).unionByName(vt).select(
        "entity_id", "key", F.lit(2).alias("layer"), F.lit(1 << 30).cast("long").alias("ord"), "v.is_list", "v.vals", "v.types"
    )
    fields = checked_broadcast(class_fields(t.schema_fields).select("class_name", F.col("field_name").alias("key"), "ordinal"))
    template = A.apply_class_template(files, t.schema_fields).where(F.col("is_default")).join(
        fields.withColumnRenamed("key", "field"), ["class_name", "field"], "left"
    ).select(
        "entity_id", F.col("field").alias("key"), F.lit(3).alias("layer"), (F.lit(1 << 20) + F.coalesce("ordinal", F.lit(0))).cast("long").alias("ord"), "is_list", "vals", "types"
    )
    docs = assemble_documents(stored.unionByName(derived_all).unionByName(template))
    return files.select("entity_id", "project_id", F.col("class_hint").alias("class_name")).join(docs, "entity_id", "left")


def apply_file_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply reviewed annotation proposals and write the changed entities as a new catalog state.

    Proposals are the curators' deltas; an entity whose proposals fail validation is left
    out whole. Accepted values are cleaned, compared with the catalog (unchanged entities
    are skipped) and patched in; the full next catalog state is written to a fresh folder.
    Columns: entity_id, n_changed, annotations (the new document).
    """
    t = Tables(spark, tables_dir)
    ents = t.portal_entities
    accepted = V.accepted_deltas(t.annotation_deltas, ents, t.schema_fields, t.schema_terms)
    current = A.entity_annotations(ents).select("entity_id", "key", "is_list", "vals", "types")
    changes = V.diff_values(current, accepted.select("entity_id", "key", "is_list", "vals", "types"))
    changed_keys = changes.where(F.col("action") != "remove").select("entity_id", "key").distinct()
    patch = accepted.join(changed_keys, ["entity_id", "key"], "left_semi")
    patched = C.patch_entities(ents.select("entity_id", "annotations"), patch)
    state = ents.drop("annotations").join(patched.select("entity_id", "annotations"), "entity_id")
    next_state = _write_read(spark, state, "catalog-state")
    n = changed_keys.groupBy("entity_id").agg(F.count(F.lit(1)).cast("int").alias("n_changed"))
    return next_state.join(n, "entity_id").select("entity_id", "n_changed", "annotations")


def dataset_documents(datasets: DataFrame, members: DataFrame, entities: DataFrame, schema_fields: DataFrame, schema_terms: DataFrame) -> DataFrame:
    """Annotation documents of new datasets: their class template, filled from their member files.

    A list field gets the members' distinct items, any other field the first member's value. In
    fields with a vocabulary only its terms count, in their own spelling.
    ``cohort_count`` is the largest participant count of a member; a dataset covers one study.
    ``datasets``: classed entities. ``members``: container_id, member_id.
    Columns: entity_id, document, n_keys.
    """
    fields = checked_broadcast(class_fields(schema_fields).select("class_name", F.col("field_name").alias("key"), "value_type", "ordinal"))
    values = A.clean_values(A.entity_annotations(entities, ["file"])).withColumn("key", F.when(F.col("key") == "participantCount", "cohort_count").otherwise(F.col("key")))
    classes = datasets.select(F.col("entity_id").alias("container_id"), F.col("class_hint").alias("class_name"))
    held = members.join(classes, "container_id").join(values.withColumnRenamed("entity_id", "member_id"), "member_id").join(fields, ["class_name", "key"])
    items = held.select("container_id", "class_name", "key", "value_type", "member_id", F.explode(F.arrays_zip(F.col("vals").alias("v"), F.col("types").alias("t"))).alias("i"))
    terms = class_terms(schema_terms).withColumnRenamed("field_name", "key")
    spelled = terms.groupBy("class_name", "key", F.lower("term").alias("said")).agg(F.min("term").alias("term"))
    listed = terms.select("class_name", "key", F.lit(True).alias("listed")).distinct()
    items = items.withColumn("said", F.lower(F.trim("i.v"))).join(spelled, ["class_name", "key", "said"], "left").join(listed, ["class_name", "key"], "left")
    items = items.where("listed is null or term is not null").withColumn("i", F.struct(F.coalesce("term", "i.v").alias("v"), F.col("i.t").alias("t")))
    filled = items.groupBy(F.col("container_id").alias("entity_id"), "key", "value_type").agg(
        F.array_sort(F.collect_set("i")).alias("all"), F.min_by("i", F.struct("member_id", "i")).alias("first"), F.max(F.col("i.v").try_cast("bigint")).alias("most")
    )
    is_list = F.col("value_type") == "array"
    chosen = F.when(is_list, F.col("all")).when(F.col("key") == "cohort_count", F.array(F.struct(F.col("most").cast("string").alias("v"), F.lit("integer").alias("t"))))
    chosen = F.coalesce(chosen, F.array("first"))
    from_members = filled.select("entity_id", "key", F.lit(2).alias("layer"), is_list.alias("is_list"), chosen["v"].alias("vals"), chosen["t"].alias("types"))
    facts = datasets.select("entity_id", F.col("class_hint").alias("class_name"), F.explode(F.create_map(F.lit("title"), _text_value(F.col("name")), F.lit("study_count"), _number_value(1))).alias("key", "v"))
    facts = facts.join(fields, ["class_name", "key"], "left_semi").select("entity_id", "key", F.lit(1).alias("layer"), "v.*")
    template = A.apply_class_template(datasets, schema_fields).select("entity_id", F.col("class_name"), F.col("field").alias("key"), F.lit(3).alias("layer"), "is_list", "vals", "types")
    layers = template.drop("class_name").unionByName(from_members).unionByName(facts)
    order = datasets.select("entity_id", F.col("class_hint").alias("class_name")).join(fields, "class_name").select("entity_id", "key", F.col("ordinal").cast("long").alias("ord"))
    return assemble_documents(layers.join(order, ["entity_id", "key"]))


def create_dataset_release(
    spark: SparkSession, tables_dir: str, folder_name: str = "tables", label: str = DEFAULT_LABEL, stamp: str = DEFAULT_STAMP
) -> DataFrame:
    """Build one dataset per project folder of the given name and plan its release.

    Each folder's files become the members of a new dataset named after the project and
    folder. The dataset is classed by name, its class template is filled from the members and
    validated; membership and a version snapshot (each member pinned to its latest version)
    are written, and so are the moves of the files that the project's staging folder holds.
    Columns: dataset_id, project_id, name, class_name, n_members, n_template_fields, status,
    n_errors, snapshot_label, n_moves, annotations.
    """
    t = Tables(spark, tables_dir)
    ents = t.portal_entities
    folders = ents.where((F.col("kind") == "folder") & (F.col("name") == folder_name)).select(
        F.col("entity_id").alias("folder_id"), F.col("parent_id").alias("project_id")
    )
    projects = ents.where(F.col("kind") == "project").select(F.col("entity_id").alias("project_id"), F.col("name").alias("project_name"))
    new_ds = folders.join(projects, "project_id").select(
        F.abs(F.xxhash64(F.lit("dataset"), "folder_id")).alias("entity_id"),
        "folder_id",
        "project_id",
        F.concat_ws(" ", "project_name", F.lit(folder_name)).alias("name"),
    )
    ds_entities = new_ds.select(
        "entity_id",
        F.lit("dataset").alias("kind"),
        "name",
        F.col("project_id").alias("parent_id"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("class_hint"),
        F.lit("{}").alias("annotations"),
    )
    classed = _classed(ds_entities)
    files = ents.where(F.col("kind") == "file").select(F.col("entity_id").alias("member_id"), F.col("parent_id").alias("folder_id"))
    members = new_ds.select(F.col("entity_id").alias("container_id"), "folder_id").join(files, "folder_id").select(
        "container_id", "member_id", F.to_timestamp(F.lit(stamp)).alias("added_on")
    )
    members = _write_read(spark, members, "release-members")
    documents = written(dataset_documents(classed, members, ents, t.schema_fields, t.schema_terms), "dataset-documents")
    documents = documents.select("entity_id", F.col("document").alias("annotations"), F.col("n_keys").alias("n_template_fields"))
    described = classed.drop("annotations").join(documents.select("entity_id", "annotations"), "entity_id")
    status = V.entity_validation_status(described, t.container_members, t.schema_fields, t.schema_terms).where(
        F.col("level") == "entity"
    ).select("entity_id", "status", "n_errors")
    latest = t.file_versions.groupBy("entity_id").agg(F.max("version_number").alias("pinned_version"))
    snapshot = members.join(latest.withColumnRenamed("entity_id", "member_id"), "member_id", "left").select(
        F.col("container_id").alias("dataset_id"), "member_id", F.lit(label).alias("label"), "pinned_version"
    )
    _write_read(spark, snapshot, "release-snapshot")
    staging = ents.where((F.col("kind") == "folder") & (F.col("name") == "staging")).select(
        F.col("entity_id").alias("staging_id"), F.col("parent_id").alias("project_id")
    )
    moves = (
        ents.where(F.col("kind") == "file")
        .select("entity_id", F.col("parent_id").alias("staging_id"))
        .join(staging, "staging_id")
        .join(folders, "project_id")
        .select("entity_id", "project_id", F.col("staging_id").alias("from_id"), F.col("folder_id").alias("to_id"))
    )
    moves = written(moves, "release-moves").groupBy("project_id").agg(F.count_distinct("entity_id").alias("n_moves"))
    n_members = members.groupBy(F.col("container_id").alias("entity_id")).agg(F.count(F.lit(1)).alias("n_members"))
    return (
        new_ds.join(classed.select("entity_id", F.col("class_hint").alias("class_name")), "entity_id")
        .join(n_members, "entity_id", "left")
        .join(documents, "entity_id", "left")
        .join(status, "entity_id", "left")
        .join(moves, "project_id", "left")
        .select(
            F.col("entity_id").alias("dataset_id"),
            "project_id",
            "name",
            "class_name",
            F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
            F.coalesce("n_template_fields", F.lit(0)).cast("long").alias("n_template_fields"),
            "status",
            "n_errors",
            F.lit(label).alias("snapshot_label"),
            F.coalesce("n_moves", F.lit(0)).cast("long").alias("n_moves"),
            "annotations",
        )
    )


def update_release_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan a release update from the staging folders.

    Staged study tables are matched to released ones. Each gets one annotation document; per
    key the first filled layer wins: the released file, the staged file, the distinct
    translated values of a multi-subject table's mapped columns, the class template. Matched
    pairs whose content differs get a new version; unmatched staged tables become new files.
    Columns: release_id, staged_id, strategy, action, next_version, n_fields, n_rollup_fields,
    annotations.
    """
    t = Tables(spark, tables_dir)
    ents = _classed(t.portal_entities)
    matches = R.match_release_files(t.portal_entities)
    pairs = matches.where(F.col("staged_id").isNotNull())
    ann = A.entity_annotations(ents, ["file"]).where(~F.col("key").startswith("_")).select(
        "entity_id", "key", F.col("key_ord").cast("long").alias("ord"), "is_list", "vals", "types"
    )
    # Layers by staged file: what is released, what was delivered, what the table's rows say, the template.
    target = F.coalesce("release_id", "staged_id").alias("target_id")
    of_release = ann.withColumnRenamed("entity_id", "release_id").join(pairs.select("release_id", "staged_id"), "release_id").drop("release_id")
    of_staged = ann.withColumnRenamed("entity_id", "staged_id").join(pairs.select("staged_id"), "staged_id")
    st = StudyTables(t.study_lines, t.portal_entities)
    multi = P.subject_cardinality(st).where(F.col("cardinality") == "multi").select("file_id").join(pairs.select(F.col("staged_id").alias("file_id")), "file_id", "left_semi")
    rolled = written(M.rollup_file_contents(st.line_cells, multi, t.mapping_rules, t.value_translations), "rolled-up-values")
    of_rows = rolled.select(
        F.col("file_id").alias("staged_id"), F.col("field").alias("key"), F.lit(1 << 19).cast("long").alias("ord"), F.lit(True).alias("is_list"), "vals", F.transform("vals", lambda _: F.lit("string")).alias("types")
    )
    targets = pairs.select("staged_id", target)
    template = A.apply_class_template(ents.join(targets.select(F.col("target_id").alias("entity_id")), "entity_id", "left_semi"), t.schema_fields)
    of_class = template.where(F.col("is_default")).withColumnRenamed("entity_id", "target_id").join(targets, "target_id").select(
        "staged_id", F.col("field").alias("key"), F.lit(1 << 20).cast("long").alias("ord"), "is_list", "vals", "types"
    )
    layers = [layer.withColumn("layer", F.lit(i)) for i, layer in enumerate((of_release, of_staged, of_rows, of_class))]
    merged = assemble_documents(reduce(DataFrame.unionByName, layers).withColumnRenamed("staged_id", "entity_id")).select(
        F.col("entity_id").alias("staged_id"), F.col("n_keys").alias("n_fields"), F.col("document").alias("annotations")
    )
    rolled = rolled.groupBy(F.col("file_id").alias("staged_id")).agg(F.count(F.lit(1)).cast("int").alias("n_rollup_fields"))
    md5 = t.portal_entities.select("entity_id", "content_md5")
    latest = t.file_versions.groupBy("entity_id").agg(F.max("version_number").alias("v"))
    j = (
        pairs.join(md5.select(F.col("entity_id").alias("staged_id"), F.col("content_md5").alias("smd5")), "staged_id", "left")
        .join(md5.select(F.col("entity_id").alias("release_id"), F.col("content_md5").alias("rmd5")), "release_id", "left")
        .join(latest.select(F.col("entity_id").alias("release_id"), "v"), "release_id", "left")
        .join(merged, "staged_id", "left")
        .join(rolled, "staged_id", "left")
    )
    differs = ~F.coalesce(F.col("smd5") == F.col("rmd5"), F.lit(False))
    action = F.when(F.col("release_id").isNull(), "new_file").when(differs, "new_version").otherwise("annotation_only")
    return j.select(
        "release_id",
        "staged_id",
        "strategy",
        action.alias("action"),
        F.when(F.col("release_id").isNotNull() & differs, F.coalesce(F.col("v"), F.lit(0)) + 1).cast("int").alias("next_version"),
        F.coalesce("n_fields", F.lit(0)).cast("int").alias("n_fields"),
        F.coalesce("n_rollup_fields", F.lit(0)).cast("int").alias("n_rollup_fields"),
        "annotations",
    )
