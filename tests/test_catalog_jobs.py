"""Files, folders, members and versions of a catalog. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vellum.operators import files as FL
from vellum.operators import hierarchy as H
from vellum.operators import versions as VS


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture
def catalog(entities):
    return entities(
        [
            (1, "project", "My Study", None, None, None, None), (2, "folder", "raw data", 1, None, None, None), (3, "folder", "deep", 2, None, None, None),
            (4, "file", "a.txt", 3, None, None, None), (5, "file", "b.txt", 2, None, None, None), (6, "folder", "target", 1, None, None, None),
            (7, "file", "c.txt", 6, None, None, None), (8, "dataset", "D", 1, None, None, None), (9, "dataset", "empty", 1, None, None, None),
            (10, "collection", "C", None, None, None, None), (11, "folder", "raw_My_Study", 1, None, None, None),
        ]
    )


@pytest.fixture
def members(spark):
    edges = [(10, 8), (10, 8), (10, 9), (10, 4), (8, 4), (8, 4), (8, 5), (8, 2), (8, 404)]
    return spark.createDataFrame(edges, "container_id bigint, member_id bigint")


def test_small_cycles_stay_small_in_a_large_catalog(spark, entities):
    plain = spark.range(100, 5100).selectExpr("id as entity_id", "'file' as kind", "'f' as name", "1L as parent_id")
    odd = entities([(1, "project", "P", None, None, None, None), (2, "folder", "x", 3, None, None, None), (3, "folder", "y", 2, None, None, None), (4, "folder", "self", 4, None, None, None)])
    found = H.resolve_ancestors(odd.select("entity_id", "kind", "name", "parent_id").unionByName(plain))
    assert rows(found.groupBy("status").agg(F.count("*"), F.max(F.size("ancestors")) < 10), "status") == [("cycle", 3, True), ("root", 5000, True)]


def test_long_chains_reach_their_project(entities):
    chain = [(i, "folder" if i < 40 else "file", f"n{i}", i - 1, None, None, None) for i in range(1, 41)]
    found = H.walk_hierarchy(entities([(0, "project", "P", None, None, None, None), *chain]))
    assert {r.entity_id: (r.project_id, r.depth, r.rel_path) for r in found.collect()} == {
        i: (0, i, "/".join(f"n{k}" for k in range(1, i + 1))) for i in range(1, 41)
    }


def test_files_below_a_folder_move(catalog):
    assert rows(H.plan_moves(catalog, [2, 6], 6), "entity_id") == [(4, 3, 6), (5, 2, 6)]
    assert H.plan_moves(catalog, [2], 4).count() == 0  # a file is no target


def test_folders_are_named_after_their_project(catalog, members):
    found = H.plan_folder_renames(catalog, members, 10, "raw*", "{folder}_{project}")
    assert rows(found, "entity_id") == [
        (2, 1, "raw_data_My_Study", "renamed"), (6, 1, None, "skipped"), (11, 1, "raw_My_Study_My_Study", "renamed"),
    ]
    assert H.plan_folder_renames(catalog, members, 10, "raw_*", "raw_{project}").where("status = 'already_renamed'").count() == 1


def test_scope_lists_datasets_without_files(catalog, members):
    assert rows(H.select_collection_scope(members, catalog), "dataset_id", "file_id") == [(10, 8, 4), (10, 8, 5), (10, 9, None)]
    assert rows(H.dataset_file_counts(catalog, members), "dataset_id") == [(8, 2), (9, 0)]


@pytest.fixture
def versions(spark):
    day = dt.datetime(2024, 1, 1)
    found = [(4, 1, "draft"), (4, 2, "draft"), (4, 2, "draft"), (4, 3, "final"), (5, 1, None), (7, 1, "draft")]
    return spark.createDataFrame([(e, v, label, None, day, 1, "m") for e, v, label in found], "entity_id bigint, version_number int, version_label string, version_comment string, modified_on timestamp, content_size bigint, content_md5 string")


def test_pruning_touches_only_members(versions, members):
    report, remaining = VS.prune_versions(versions, members, 8, ["draft"])
    assert rows(report.where("entity_id < 10"), "entity_id") == [(2, 0, "skipped"), (4, 2, "pruned"), (5, 0, "skipped")]
    assert rows(remaining.select("entity_id", "version_number"), "entity_id") == [(4, 3), (5, 1), (7, 1)]


def test_snapshots_pin_the_latest_version(versions, members, catalog):
    catalog = catalog.withColumn("version_number", F.lit(9))
    found = VS.snapshot_memberships(members, versions.where("entity_id = 4"), catalog, "v1")
    assert rows(found, "member_id") == [(8, 4, "v1", 3), (8, 5, "v1", 9)]


def test_variant_folders_match_whole_segments(entities):
    paths = [("a.vcf", "x/small/structural/a.vcf"), ("b.vcf.gz", "x/smaller/b.vcf.gz"), ("c.vcf", None), ("d.txt", "x/small/d.txt"), ("e.vcf.bgz", "genomic/e.vcf.bgz")]
    found = FL.tag_variant_folders(entities([(i, "file", name, None, path, None, None) for i, (name, path) in enumerate(paths)]))
    assert rows(found, "entity_id") == [(0, "structural"), (1, None), (2, None), (4, "genomic")]


def test_facets_are_typed(entities):
    notes = [{"title": ["a", "b"], "participantCount": ["12"], "dataType": "x"}, {"participantCount": "about 3"}, None]
    found = FL.facet_view(entities([(i, "file", "f", None, None, None, a and json.dumps(a)) for i, a in enumerate(notes)]))
    assert rows(found, "entity_id") == [
        (0, "f", "a;b", "x", None, None, 12), (1, "f", None, None, None, None, None), (2, "f", None, None, None, None, None),
    ]


def test_documents_keep_the_shape_of_values(entities):
    texts = ['{"b":[1,"1",null],"a":"say \\"hi\\"\\n","n":1.50,"t":true,"e":[]}', "[1]", None]
    found = FL.export_documents(entities([(i, "file", "f", None, None, None, text) for i, text in enumerate(texts)]))
    docs = [r.doc for r in found.orderBy("entity_id").collect()]
    assert list(json.loads(docs[0]).items()) == list(json.loads(texts[0]).items()) and docs[1:] == ["{}", "{}"]
