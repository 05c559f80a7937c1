"""Rows and values that jobs must keep: long numbers, unreadable documents, files without a form, repeated runs."""

from tests.conftest import data_dir
from vellum.operators import dictionary, release
from vellum.plans import annotations, catalog


def test_nearest_class_is_always_named(spark):
    views = spark.createDataFrame([("form",)], "view_name string")
    classes = spark.createDataFrame([("OmicFile",)], "class_name string")
    assert dictionary.match_form_classes(views, classes).first().nearest_class == "OmicFile"


def test_files_without_a_form_stand_for_themselves(entities):
    rows = [(1, "project", "p", None, None, None, None), (2, "folder", "tables", 1, "p/tables", None, None), (3, "folder", "staging", 1, "p/staging", None, None)]
    rows += [(4, "file", "BMI.csv", 2, "p/tables/BMI.csv", None, None)]
    rows += [(10 + i, "file", n, 3, f"p/staging/{n}", None, None) for i, n in enumerate(["visit bmi export.csv", "first.csv", "second.csv", "third.csv"])]
    found = {r.staged_id: r.status for r in release.reconcile_three_way(entities(rows)).collect()}
    assert found == {10: "matched", 11: "new_only", 12: "new_only", 13: "new_only"}


def test_every_second_file_of_a_folder_joins_its_neighbour(spark):
    tables = data_dir("sf0.001")
    folders = spark.read.parquet(f"{tables}/portal_entities.parquet").where("kind = 'file'")
    versioned = folders.join(spark.read.parquet(f"{tables}/file_versions.parquet").select("entity_id").distinct(), "entity_id", "left_semi")
    pairs = sum(r["count"] // 2 for r in versioned.groupBy("parent_id").count().collect())
    assert catalog.merge_version_histories(spark, tables).select("first_id").distinct().count() == pairs


def test_second_upsert_changes_nothing(spark, tmp_path):
    state, tables = str(tmp_path / "state"), data_dir("sf0.001")
    first = annotations.upsert_catalog_annotations(spark, tables, state)
    assert first.where("changed").count() > 0
    second = annotations.upsert_catalog_annotations(spark, tables, state)
    assert second.where("changed").count() == 0
    assert second.select("entity_id", "annotations").exceptAll(first.select("entity_id", "annotations")).count() == 0
