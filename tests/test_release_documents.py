"""Documents of new datasets, release plans with local files, dictionary drift. All rows are made up for the tests."""

import json

from vellum.operators import dictionary as D
from vellum.operators import release as R
from vellum.plans.release import dataset_documents

FIELDS = "class_name string, field_name string, ordinal int, value_type string, item_type string, required boolean, pattern string, minimum double, maximum double, description string"
TERMS = "class_name string, field_name string, term string, description string"


def test_new_datasets_are_described_by_their_members(spark, entities):
    names = [("title", "string"), ("keywords", "array"), ("license", "string"), ("disease", "array"), ("cohort_count", "integer"), ("url", "string")]
    fields = spark.createDataFrame([("Set", n, i, t, None, True, None, None, None, "") for i, (n, t) in enumerate(names)], FIELDS)
    terms = spark.createDataFrame([("Set", "disease", "ALS", ""), ("Set", "disease", "FTD", "")], TERMS)
    files = [
        {"keywords": ["b", "a"], "license": "n/a", "participantCount": "12", "disease": "als ", "title": "no"},
        {"keywords": "c", "license": ["Open"], "participantCount": 7, "disease": ["ftd", "other"]},
    ]
    held = entities([(i, "file", "f", 1, None, None, json.dumps(f)) for i, f in enumerate(files)])
    datasets = entities([(10, "dataset", "New", 1, None, "Set", "{}"), (11, "dataset", "Empty", 1, None, "Set", "{}")])
    members = spark.createDataFrame([(10, 0), (10, 1)], "container_id long, member_id long")
    found = {r.entity_id: json.loads(r.document) for r in dataset_documents(datasets, members, held, fields, terms).collect()}
    assert found[10] == {"title": "New", "keywords": ["a", "b", "c"], "license": "Open", "disease": ["ALS", "FTD"], "cohort_count": 12, "url": ""}
    assert found[11] == {"title": "Empty", "keywords": [""], "license": "", "disease": [""], "cohort_count": None, "url": ""}


def test_plans_take_local_files_of_the_project(spark, entities):
    tree = [(i, "folder", name, p, None, None, None) for p in (1, 2) for i, name in ((10 * p, "tables"), (10 * p + 1, "staging"))]
    files = [(100 * p + i, "file", name, 10 * p + i, None, None, None) for p in (1, 2) for i, name in ((0, "Vital Signs.csv"), (1, "vital_signs.csv"))]
    ents = entities([*tree, *files, (5, "dataset", "D", 1, None, None, None)])
    members = spark.createDataFrame([(5, 100), (5, 200)], "container_id long, member_id long")
    local = [(1, 1, "VITAL-SIGNS.csv", "old"), (1, 2, "vital signs.csv", "new"), (1, 3, "other.csv", "x"), (None, 4, "vital signs.csv", "y")]
    local = spark.createDataFrame(local, "project_id long, entity_id long, name string, path string")
    plan = R.plan_release(ents, members, R.match_release_files(ents), local).collect()
    assert {r.staged_id: (r.action, r.source) for r in plan} == {101: ("new_version", "local:new"), 201: ("new_version", "staging")}
