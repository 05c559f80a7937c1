"""Validation status, drafts, fields in use, proposals and cards. All rows are made up for the tests."""

import json

import pytest
from vellum.operators.annotations import populated_fields
from vellum.operators.curation import dataset_cards
from vellum.operators.files import class_view
from vellum.operators.variants import variant_types


@pytest.fixture
def schema(spark):
    fields = [("C", "title", "string", None, True), ("C", "kinds", "array", "string", False), ("C", "n", "integer", None, False)]
    fields = [(c, f, v, i, r, None, None, None, o, "") for o, (c, f, v, i, r) in enumerate(fields)]
    names = "class_name string, field_name string, value_type string, item_type string, required boolean, pattern string, minimum double, maximum double, ordinal int, description string"
    terms = spark.createDataFrame([("C", "kinds", "a", "")], "class_name string, field_name string, term string, description string")
    return spark.createDataFrame(fields, names), terms


@pytest.fixture
def catalog(entities):
    notes = {
        1: {"title": "t", "kinds": ["a"]},
        2: {"title": "", "kinds": "a", "n": [1, 2]},
        3: {"title": "t", "other": 1, "_x": 2},
        4: {},
        5: {"_type": "D"},
        6: {"title": "t"},
    }
    kinds = {1: "file", 2: "file", 3: "dataset", 4: "file", 5: "file", 6: "dataset"}
    classes = {5: None, 6: None}
    return entities([(i, kinds[i], f"n{i}", None, None, classes.get(i, "C"), json.dumps(x)) for i, x in notes.items()])


def test_populated_fields(catalog):
    found = {r.key: tuple(r)[1:] for r in populated_fields(catalog).collect()}
    assert found["title"] == (4, 3, False)
    assert found["kinds"] == (2, 2, True)
    assert found["n"] == (1, 1, True)


def test_dataset_cards(spark, entities):
    notes = {"title": "Gait", "description": "See 10.1234/abc.5", "dataType": ["x", " ", "y"]}
    rows = [(1, "dataset", "d1", None, None, None, json.dumps(notes)), (2, "dataset", "d2", None, None, None, json.dumps({"cardMarkdown": "mine"}))]
    rows += [(3, "dataset", "d3", None, None, None, None), (9, "file", "f", None, None, None, None)]
    members = spark.createDataFrame([(1, 9), (1, 9), (1, 2)], "container_id bigint, member_id bigint")
    found = {r.dataset_id: (r.n_files, r.markdown) for r in dataset_cards(entities(rows), members).collect()}
    assert found[2] == (0, "mine")
    assert found[3][1].startswith("# d3\n")
    assert found[1][0] == 1
    for part in ("# Gait\n", "- Files: 1\n", "- Data types: x, y\n", "- Diseases: Not specified\n", "10.1234/abc.5"):
        assert part in found[1][1]


def test_variant_types(spark, entities):
    records = [(1, "A", ["C"]), (1, "A", ["<DEL>", "*"]), (2, "AT", ["A"]), (3, "A", ["."])]
    records = spark.createDataFrame(records, "file_id bigint, ref string, alts array<string>")
    members = spark.createDataFrame([(7, 1), (7, 1), (7, 2), (8, 5)], "container_id bigint, member_id bigint")
    catalog = entities([(i, "dataset", "d", None, None, None, None) for i in (7, 8)])
    found = {(r.level, r.entity_id): r.terms for r in variant_types(records, catalog, members).collect()}
    assert found == {("file", 1): ["SNVs", "SVs"], ("file", 2): ["Indels"], ("file", 3): [], ("dataset", 7): ["Indels", "SNVs", "SVs"]}


def test_class_view_is_typed_and_keeps_names_apart(spark, entities):
    fields = [("title", "string"), ("n", "integer"), ("x", "number"), ("flag", "boolean"), ("day", "date"), ("dataType", "array"), ("Path", "string")]
    names = "class_name string, field_name string, value_type string, item_type string, required boolean, pattern string, minimum double, maximum double, ordinal int, description string"
    schema = spark.createDataFrame([("ClinicalFile", f, v, None, False, None, None, None, i, "") for i, (f, v) in enumerate(fields)], names)
    notes = [
        {"title": ["a", "b"], "n": "12", "x": [1.5], "flag": True, "day": "2024-02-29", "dataType": "t", "Path": "p", "more": 3},
        {"title": "", "n": 1.5, "x": "much", "flag": "", "day": "2023-02-29", "dataType": [], "Path": None},
    ]
    rows = [(i, "file", "visit.csv", None, "/q", "ClinicalFile" if i else None, json.dumps(x)) for i, x in enumerate(notes)]
    found = class_view(entities([*rows, (5, "file", "rna.csv", None, None, None, None)]), schema, "ClinicalFile", ("more",))
    assert found.columns[:9] == ["entity_id", "name", "title", "dataType", "n", "x", "flag", "day", "annotated_Path"]
    first, second = (tuple(r)[2:11] for r in found.orderBy("entity_id").collect())
    assert (*first[:5], str(first[5]), *first[6:]) == ("a;b", ["t"], 12, 1.5, True, "2024-02-29", "p", "3", "/q")
    assert second == (None,) * 8 + ("/q",)
