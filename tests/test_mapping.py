"""Mapping study data onto the vocabulary. All rows are made up for the tests."""

import json

import pytest
from vellum.operators import matching as MT
from vellum.operators.curation import PartnerField, harmonize_catalogue

RULES = "rule_id bigint, source_column string, constant string, template string, targets array<string>"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture
def consolidated(spark):
    cells = [
        ("S1", "sample_id", "A-1"), ("S1", "clinical_group", "ctrl"), ("S1", "sex", "1"), ("S1", "site", " N/A "),
        ("S2", "sample_id", "A-2"), ("S2", "sex", "9"),
    ]
    return spark.createDataFrame(cells, "subject_id string, column_name string, value string")


@pytest.fixture
def files(entities):
    paths = ["raw/S1/a.bam", "raw/S2/b.bam", "raw/s1/c.bam", None]
    return entities([(i, "file", f"f{i}", None, path, None, "{}") for i, path in enumerate(paths, 1)] + [(9, "folder", "S1", None, "raw/S1/x", None, None)])


@pytest.fixture
def translations(spark):
    pairs = [("sex", "1", "male"), ("sex", "9", ""), ("sex_text", "male", "M"), ("group", "x", "")]
    return spark.createDataFrame(pairs, "source_column string, raw_value string, mapped_value string")


def test_record_counts_say_what_changed(spark, entities):
    stored = [{"recordCount": ["3"]}, {"recordCount": "3"}, {}]
    catalog = entities([(i, "file", "t", None, None, None, json.dumps(a)) for i, a in enumerate(stored, 1)])
    counts = spark.createDataFrame([(1, 3), (2, 3), (3, 0), (None, 8)], "file_id bigint, n_rows bigint")
    assert rows(MT.attach_record_counts(counts, catalog), "entity_id") == [
        (1, ["3"], '["3"]', False), (2, ["3"], '"3"', True), (3, ["0"], None, True),
    ]


def test_blank_slots_get_the_first_filled_value(spark, entities):
    notes = [{"license": ""}, {"license": ["CC0"]}, {"license": "MIT"}, {}]
    catalog = entities([(i, "file", "t", None, None, None, json.dumps(a)) for i, a in enumerate(notes, 1)] + [(10, "dataset", "d", None, None, None, None)])
    members = spark.createDataFrame([(10, i) for i in (1, 2, 3, 4, 4, 77)], "container_id bigint, member_id bigint")
    assert rows(MT.seed_common_fields(catalog, members, ["license", "visitType"]), "entity_id") == [
        (10, 1, "license", '["CC0"]'), (10, 4, "license", '["CC0"]'),
    ]


def test_highest_filled_layer_wins(spark, entities):
    fields = spark.createDataFrame([("C", "flag", 1, "boolean"), ("C", "text", 2, "string")], "class_name string, field_name string, ordinal int, value_type string")
    catalog = entities(
        [
            (1, "project", "p", None, None, None, None), (2, "folder", "tables", 1, None, None, None), (3, "folder", "staging", 1, None, None, None),
            (4, "file", "Visits_v1.csv", 2, None, "C", json.dumps({"a": "own", "b": "", "c": [""]})),
            (5, "file", "Visits_v1.csv", 3, None, "C", json.dumps({"a": "staged", "b": ["staged"]})),
            (6, "file", "Visits_v1.csv", 3, None, "C", json.dumps({"b": "later"})),
        ]
    )
    assert rows(MT.merge_annotation_layers(catalog, fields), "key") == [
        (4, "a", "release", '"own"'), (4, "b", "staging", '["staged"]'), (4, "c", "none", None), (4, "flag", "template", "false"), (4, "text", "none", None),
    ]


def test_similar_names_of_one_folder_meet_once(entities):
    names = [(1, "visit_results_a.csv", 9), (2, "visit_results_b.csv", 9), (3, "visit_results_a.csv", 8), (4, "other.csv", 9)]
    found = MT.near_duplicate_names(entities([(i, "file", name, parent, None, None, None) for i, name, parent in names])).collect()
    assert [(r.first_id, r.second_id) for r in found] == [(1, 2)] and 0.9 <= found[0].score < 1


def test_released_files_claim_in_order(entities):
    catalog = entities(
        [
            (1, "folder", "tables", 100, None, None, None), (2, "folder", "staging", 100, None, None, None), (3, "folder", "staging", 200, None, None, None),
            (10, "file", "blood_pressure.csv", 1, None, None, None), (11, "file", "blood_pressures.csv", 1, None, None, None),
            (20, "file", "blood_pressure.csv", 2, None, None, None), (21, "file", "blood_pressure.csv", 2, None, None, None),
            (30, "file", "blood_pressures.csv", 3, None, None, None),
        ]
    )
    assert [(r.release_id, r.staged_id) for r in MT.fuzzy_name_join(catalog).orderBy("release_id").collect()] == [(10, 20), (11, 21)]


def test_blank_partner_values_take_the_default(spark):
    records = spark.createDataFrame([('{"n":" ","t":" , "}',), ('{"n":"a","t":"x, y"}',), ("no JSON",)], "record string")
    fields = [PartnerField("title", "$.n", "Untitled"), PartnerField("topics", "$.t", "none", many=True)]
    assert sorted(map(tuple, harmonize_catalogue(records, fields).collect())) == [("Untitled", ["none"]), ("Untitled", ["none"]), ("a", ["x", "y"])]
