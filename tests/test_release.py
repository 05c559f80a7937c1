"""Release matching, reconciliation, verification, restore, dictionaries and curation helpers.

All catalog rows, names and annotations below are made up for the tests.
"""

import difflib
import json
import os
import tempfile

from pyspark.sql import functions as F

from vellum.operators import curation as CU
from vellum.operators import dictionary as D
from vellum.operators import release as R
from vellum.plans import release as PR
from vellum.sources.file_tree import inventory_files

VERSIONS = (
    "entity_id bigint, version_number int, version_label string, version_comment string, modified_on timestamp, "
    "modified_by string, content_size bigint, content_md5 string, annotations string"
)
MEMBERS = "container_id bigint, member_id bigint, added_on timestamp, pinned_version int"


def _project(entities, files):
    """A project (1) with tables (2) and staging (3) folders plus the given files."""
    base = [
        (1, "project", "Proj", None, None, None, None),
        (2, "folder", "tables", 1, "Proj/tables", None, "{}"),
        (3, "folder", "staging", 1, "Proj/staging", None, "{}"),
    ]
    return entities(base + files)


def test_match_release_cascade_is_one_to_one(entities):
    ents = _project(
        entities,
        [
            (10, "file", "Vital_Signs_1.csv", 2, None, None, '{"viewName": ["Vital Signs"]}'),
            (11, "file", "Medications_2.csv", 2, None, None, '{"viewName": ["Meds"]}'),
            (12, "file", "Adverse Events_3.csv", 2, None, None, '{"_staging_id": "23"}'),
            (13, "file", "Unrelated_4.csv", 2, None, None, "{}"),
            (20, "file", "vital signs 1.tsv", 3, None, None, "{}"),
            (21, "file", "Medication_2.csv", 3, None, None, "{}"),
            (22, "file", "Medications_2 copy.csv", 3, None, None, "{}"),
            (23, "file", "ae_export.csv", 3, None, None, "{}"),
            (24, "file", "brand_new.csv", 3, None, None, "{}"),
        ],
    )
    got = {(r.release_id, r.staged_id): r.strategy for r in R.match_release_files(ents).collect()}
    assert got[(10, 20)] == "exact"
    assert got[(11, 21)] == "fuzzy"
    assert got[(12, 23)] == "same_id"
    assert got[(13, None)] == "unmatched"
    assert got[(None, 22)] == "new" and got[(None, 24)] == "new"
    staged = [s for (_, s) in got if s is not None]
    assert len(staged) == len(set(staged))


def test_fuzzy_scores_equal_python_ratio(entities):
    ents = _project(
        entities,
        [(10, "file", "Family_History_7.csv", 2, None, None, "{}"), (20, "file", "family-history-7 (1).csv", 3, None, None, "{}")],
    )
    row = R.match_release_files(ents).where(F.col("release_id") == 10).first()
    want = difflib.SequenceMatcher(None, "family history 7.csv", "family history 7 (1).csv").ratio()
    assert row.strategy == "fuzzy" and abs(row.score - round(want, 4)) < 1e-9


def test_reconcile_three_way(entities):
    ents = _project(
        entities,
        [
            (10, "file", "Vital_Signs_1.csv", 2, None, None, '{"viewName": ["Vital Signs"]}'),
            (11, "file", "Labs_2.csv", 2, None, None, "{}"),
            (20, "file", "new vital signs export.csv", 3, None, None, "{}"),
            (21, "file", "questionnaire.csv", 3, None, None, "{}"),
        ],
    )
    got = {(r.form_name, r.status) for r in R.reconcile_three_way(ents).collect()}
    assert ("Vital Signs", "matched") in got
    assert ("Labs_2", "no_staging") in got
    assert ("questionnaire", "new_only") in got


def test_verify_release_lists_each_issue(spark, entities):
    ents = entities([(5, "dataset", "ds", None, None, None, "{}"), (10, "file", "a", 2, None, None, "{}"), (11, "file", "b", 3, None, None, "{}")])
    versions = spark.createDataFrame(
        [(10, 1, "v1", None, None, "c", 1, "m", None), (10, 2, "v2", None, None, "c", 1, "m", None), (11, 1, "v1", None, None, "c", 1, "m", None)],
        VERSIONS,
    )
    members = spark.createDataFrame([(5, 10, None, None)], MEMBERS)
    expected = spark.createDataFrame(
        [(10, "v2", 2, 5), (11, "v2", 2, 5), (12, None, None, None)], "file_id bigint, label string, parent_id bigint, dataset_id bigint"
    )
    got = {r.file_id: r.issues for r in R.verify_release(expected, ents, versions, members).collect()}
    assert got == {10: [], 11: ["label", "parent", "membership"], 12: ["missing"]}


def test_restore_prefers_ranked_matches_without_fan_out(spark):
    current = spark.createDataFrame(
        [(1, "T", "alt", None, None), (2, "T", None, "view", None), (3, "T", None, None, "7"), (4, "T", None, None, None), (5, "U", None, None, None)],
        "entity_id bigint, title string, alternateName string, viewName string, recordCount string",
    )
    backup = spark.createDataFrame(
        [
            (1, "old-alt", "T", "alt", None, None),
            (2, "new-alt", "T", "alt", None, None),
            (3, "view", "T", None, "view", None),
            (4, "count", "T", None, None, "7"),
            (0, "first-title", "T", None, None, None),
        ],
        "snapshot_ord bigint, annotations string, title string, alternateName string, viewName string, recordCount string",
    )
    got = {r.entity_id: (r.match, r.annotations) for r in R.restore_from_backup(current, backup).collect()}
    assert got == {
        1: ("title_alternate_name", "new-alt"),
        2: ("title_view", "view"),
        3: ("title_record_count", "count"),
        4: ("title", "first-title"),
        5: ("none", None),
    }


def test_form_classes_and_enums(spark):
    views = spark.createDataFrame([("ClinicalFile",), ("clinicalfile",), ("Clinical File Form",), ("Omic Fil",), ("Zzz",)], "view_name string")
    classes = spark.createDataFrame([("ClinicalFile",), ("OmicFile",)], "class_name string")
    got = {r.view_name: (r.class_name, r.strategy) for r in D.match_form_classes(views, classes).collect()}
    assert got["ClinicalFile"] == ("ClinicalFile", "exact")
    assert got["clinicalfile"] == ("ClinicalFile", "case_free")
    assert got["Clinical File Form"] == ("ClinicalFile", "stem")
    assert got["Omic Fil"] == ("OmicFile", "similar")
    assert got["Zzz"] == (None, "none")
    parsed = spark.createDataFrame(
        [
            (1, "V", "smoker", "d", "1", "Yes"), (1, "V", "smoker", "d", "0", "No"),
            (1, "V", "site", "d", "1", "Boston"), (1, "V", "site", "d", "2", "Paris"),
            (1, "W", "site", "d", "1", "paris "), (1, "W", "site", "d", "2", "boston"),
            (1, "W", "visit", "d", "1", "Screening"),
            (1, "X", "site", "d", "1", "Rome"),
        ],
        "dictionary_id bigint, view_name string, field string, description string, code string, label string",
    )
    terms = spark.createDataFrame([("C", "visitType", "screening", "d")], "class_name string, field_name string, term string, description string")
    got = {(r.view_name, r.field): (r.range_kind, r.range_name) for r in D.match_value_enums(parsed, terms).collect()}
    assert got[("V", "smoker")] == ("boolean", "boolean")
    assert got[("V", "site")] == got[("W", "site")] == ("new_enum", "SiteEnum")
    assert got[("X", "site")] == ("new_enum", "SiteEnum2")
    assert got[("W", "visit")] == ("existing_enum", "C.visitType")


def test_backfill_fills_in_order(spark, entities):
    ents = entities(
        [
            (1, "file", "f.csv", None, None, None, '{"viewName": ["Vitals"], "dataType": ["Tabular"], "disease": "ALS", "keywords": [""]}'),
            (2, "file", "g.csv", None, None, None, '{"title": "G", "keywords": ["k"], "fileFormat": "CSV"}'),
            (3, "file", "h", None, None, None, None),
        ]
    )
    terms = spark.createDataFrame([("C", "dataType", "Tabular", "Rows and columns")], "class_name string, field_name string, term string, description string")
    got = {(r.entity_id, r.field): r.value_json for r in CU.backfill_fields(ents, terms).collect()}
    assert got.pop((1, "fileFormat"))
    assert got == {
        (1, "title"): '"f.csv"',
        (1, "alternateName"): '["Vitals"]',
        (1, "description"): '"Rows and columns"',
        (1, "keywords"): '["ALS","Tabular"]',
        (2, "alternateName"): '"G"',
        (3, "title"): '"h"',
        (3, "alternateName"): '"h"',
    }


def test_partner_records_become_dataset_rows(spark):
    # Partner records made up for the test: an array, text with commas, and no JSON at all.
    records = spark.createDataFrame(
        [('{"id": 7, "about": {"topics": ["a, b", " c "]}}',), ('{"id": "8", "about": {"topics": "a, b ,"}, "name": "N"}',), ("{",)], "record string"
    )
    fields = [
        CU.PartnerField("sameAs", "$.id", prefix="p:"),
        CU.PartnerField("title", "$.name", "Untitled"),
        CU.PartnerField("keywords", "$.about.topics", many=True),
        CU.PartnerField("disease", "$.disease", "Unknown", many=True),
    ]
    rows = [tuple(r) for r in CU.harmonize_catalogue(records, fields).collect()]
    assert rows == [
        ("p:7", "Untitled", ["a, b", "c"], ["Unknown"]),
        ("p:8", "N", ["a", "b"], ["Unknown"]),
        (None, "Untitled", [], ["Unknown"]),
    ]


def test_inventory_lists_files_and_folders(spark):
    root = tempfile.mkdtemp(prefix="vellum-tree-")
    os.makedirs(os.path.join(root, "raw", "S1"))
    for rel in ["raw/S1/a.vcf", "raw/b.txt", "top.csv"]:
        with open(os.path.join(root, rel), "w") as fh:
            fh.write("x")
    got = {(r.kind, r.path) for r in inventory_files(spark, root, "P").collect()}
    assert got == {
        ("project", None),
        ("folder", "P/raw"),
        ("folder", "P/raw/S1"),
        ("file", "P/raw/S1/a.vcf"),
        ("file", "P/raw/b.txt"),
        ("file", "P/top.csv"),
    }


def test_restore_reads_saved_documents_of_datasets_and_files(spark, entities, tmp_path):
    tables = {
        "portal_entities": entities(
            [
                (1, "dataset", "Motor Study", None, None, None, None),
                (2, "file", "Motor Study", None, None, None, "{}"),
                (3, "file", "vitals.csv", None, None, None, '{"viewName": ["B"]}'),
                (4, "file", "new.csv", None, None, None, "{}"),
            ]
        ),
        "annotation_backups": spark.createDataFrame(
            [
                (1, "dataset", "MOTOR STUDY", '{"title": ["Motor"], "license": "Open"}'),
                (2, "dataset", "Motor Study", '{"title": "cut o'),
                (3, "file", "Vitals.csv", '{"viewName": "A"}'),
                (4, "file", "vitals.csv", '{"viewName": "B"}'),
                (5, "view", "new.csv", '{"license": "Open"}'),
            ],
            "backup_id bigint, kind string, name string, annotations string",
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.entity_id: (r.match, r.annotations and json.loads(r.annotations)) for r in PR.restore_from_backup(spark, str(tmp_path)).collect()}
    assert got == {
        1: ("title", {"title": "Motor", "license": "Open"}),
        2: ("none", None),
        3: ("title_view", {"viewName": "B"}),
        4: ("none", None),
    }


def test_release_is_checked_against_its_manifest(spark, entities, tmp_path):
    tables = {
        "portal_entities": entities([(5, "dataset", "d", None, None, None, None), (6, "dataset", "e", None, None, None, None), (10, "file", "a", 2, None, None, None)]),
        "file_versions": spark.createDataFrame([(10, 1, "v1", None, None, "c", 1, "m", None)], VERSIONS),
        "container_members": spark.createDataFrame([(5, 10, None, None), (5, 10, None, None)], MEMBERS),
        "release_manifest": spark.createDataFrame(
            [(1, 5, 10, "v1", 2), (2, 5, 10, "", 3), (3, 6, 10, "v2", None), (4, 6, 11, None, None)],
            "item_id bigint, dataset_id bigint, file_id bigint, version_label string, folder_id bigint",
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = PR.verify_release(spark, str(tmp_path)).collect()
    assert {r.item_id: r.issues for r in rows if r.item_id} == {1: "", 2: "parent", 3: "label;membership", 4: "missing;membership"}
    assert {r.dataset_id: r.n_issues for r in rows if not r.item_id} == {5: 1, 6: 2}


def test_local_files_stand_in_for_staged_ones(spark, entities, tmp_path):
    rows = [(1, "project", "Proj", None, None, None, None), (2, "folder", "tables", 1, "Proj/tables", None, None), (10, "file", "Labs_2.csv", 2, None, None, None)]
    entities(rows).write.parquet(f"{tmp_path}/portal_entities.parquet")
    local = [(7, "labs-2.csv", "deliveries/Proj/batch-1/labs-2.csv"), (8, "diet.csv", "deliveries/Proj/batch-1/diet.csv"), (9, "x.csv", "deliveries/New/batch-1/x.csv")]
    spark.createDataFrame(local, "listing_id long, name string, path string").write.parquet(f"{tmp_path}/local_listing.parquet")
    got = {(r.project_id, r.status, r.release_id, r.staged_id, r.local_id) for r in PR.reconcile_three_way(spark, str(tmp_path)).collect()}
    assert got == {(1, "matched", 10, None, 7), (1, "new_only", None, None, 8), (None, "new_only", None, None, 9)}
