"""Properties of the release and audit workflows over the small table sets.

These jobs leave their exact output open, so the tests check what must hold whatever the
data: one row per thing, totals that add up, documents that carry every class field,
patches that leave nothing more to change.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vellum.operators.annotations import entity_annotations
from vellum.operators.rules import class_fields
from vellum.plans import release as PR
from vellum.sources.tables import Tables


def _dirs():
    root = os.environ.get("TEST_DATA_DIR")
    names = ["sf0.001"] + (["odd"] if root and os.path.isdir(os.path.join(root, "odd")) else [])
    return names


@pytest.fixture(params=_dirs())
def tables_dir(request):
    return data_dir(request.param)


def test_audit_totals_add_up(spark, tables_dir):
    rep = PR.schema_audit_report(spark, tables_dir)
    rows = rep.where(F.col("level") != "container")
    tot = rep.where(F.col("level") == "container").select("container_id", "n_valid", "n_invalid")
    counted = rows.groupBy("container_id").agg(
        F.count_if(F.col("status") == "valid").alias("v"), F.count_if(F.col("status") != "valid").alias("i")
    )
    bad = tot.join(counted, "container_id", "full_outer").where(
        ~F.coalesce((F.col("n_valid") == F.col("v")) & (F.col("n_invalid") == F.col("i")), F.lit(False))
    )
    assert bad.count() == 0
    ds_rows = rows.where(F.col("level") == "dataset")
    assert ds_rows.count() == ds_rows.select("entity_id").distinct().count()
    lens = rows.select("n_missing", F.when(F.col("missing_fields") == "", 0).otherwise(F.size(F.split("missing_fields", ";"))).alias("k"))
    assert lens.where(F.col("n_missing") != F.col("k")).count() == 0


def test_templates_carry_every_class_field_and_keep_stored_values(spark, tables_dir):
    t = Tables(spark, tables_dir)
    docs = PR.generate_file_templates(spark, tables_dir)
    files = t.portal_entities.where(F.col("kind") == "file")
    assert docs.count() == docs.select("entity_id").distinct().count()
    assert docs.count() <= files.count()
    fields = {}
    for r in class_fields(t.schema_fields).collect():
        fields.setdefault(r.class_name, set()).add(r.field_name)
    stored = {
        (r.entity_id, r.key)
        for r in entity_annotations(files).where(~F.col("key").startswith("_")).select("entity_id", "key").collect()
    }
    for r in docs.collect():
        doc = json.loads(r.document)
        assert fields.get(r.class_name, set()) <= set(doc)
        assert {k for (e, k) in stored if e == r.entity_id} <= set(doc)


def test_release_plans_route_each_staged_file_once(spark, tables_dir):
    plan = PR.plan_release(spark, tables_dir)
    assert plan.count() == plan.select("staged_id").distinct().count()
    assert {r.action for r in plan.select("action").distinct().collect()} <= {"new_version", "annotation_only", "new_file"}
    upd = PR.update_release_from_staging(spark, tables_dir)
    assert upd.count() == upd.select("staged_id").distinct().count()
    matched = PR.match_release_files(spark, tables_dir).where(F.col("staged_id").isNotNull() & F.col("release_id").isNotNull())
    assert matched.count() == matched.select("release_id").distinct().count()


def test_created_datasets_hold_their_folder_files(spark, tables_dir):
    t = Tables(spark, tables_dir)
    created = PR.create_dataset_release(spark, tables_dir)
    ents = t.portal_entities
    folders = ents.where((F.col("kind") == "folder") & (F.col("name") == "tables")).select(
        F.col("entity_id").alias("parent_id"), F.col("parent_id").alias("project_id")
    )
    want = {
        r.project_id: r.n
        for r in ents.where(F.col("kind") == "file").join(folders, "parent_id").groupBy("project_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.project_id: r.n_members for r in created.collect()}
    assert {k: v for k, v in got.items() if v} == want
    documents = {r.dataset_id: json.loads(r.annotations) for r in created.collect()}
    assert all(d["title"] for d in documents.values())
    assert sum(r.n_errors for r in created.collect()) < 3 * len(documents)


def test_templates_derive_from_mapped_fields(spark):
    docs = [json.loads(r.document) for r in PR.generate_file_templates(spark, data_dir("sf0.001")).collect()]
    mapped = [d for d in docs if "nr-" in str(d.get("originalSubjectId")).lower()]
    assert mapped and all(d.get("globalSubjectId") for d in mapped)


def test_release_updates_carry_their_annotations(spark, tables_dir):
    for r in PR.update_release_from_staging(spark, tables_dir).collect():
        assert len(json.loads(r.annotations)) == r.n_fields > 0
