"""Descriptors, harmonised records, inventories and view defaults. All rows are made up for the tests."""

import json

from tests.test_study import study
from vellum.operators import descriptors as D
from vellum.operators import study_records as R
from vellum.operators.ordering import ranked_within
from vellum.operators.view_defaults import apply_view_defaults


def test_descriptors(spark, entities):
    rows = [f"{i % 3}.5,{'xyz'[i % 3]},{i},{i % 2},é{i % 2}" for i in range(30)]
    st = study(
        spark, entities,
        {1: ("My.Table.csv", ["x,kind,id,x,Ünit", *rows, "NA,,7,N/A", " "]), 2: ("empty.csv", ["a,b"]), 3: ("t.tsv", ["a\tb", "2024-01-01\t-"])},
    )
    repeated = type(st)(st.lines.union(st.lines.limit(9)), st.entities)
    tables, documents = D.describe_study_tables(repeated)
    found = {r.file_id: r.asDict(recursive=True) for r in tables.collect()}
    assert set(found) == {1, 3}
    first = found[1]
    assert (first["table_name"], first["n_rows"]) == ("My.Table", 31)
    assert [tuple(a.values()) for a in first["attributes"]] == [
        ("kind", "enum", True, None, None, [{"value": "x", "n": 10}, {"value": "y", "n": 10}, {"value": "z", "n": 10}]),
        ("id", "integer", True, 0, 29, None),
        ("x", "boolean", True, None, None, None),  # the second column of that name
        ("Ünit", "enum", True, None, None, [{"value": "é0", "n": 15}, {"value": "é1", "n": 15}]),
    ]
    assert [a["data_type"] for a in found[3]["attributes"]] == ["date", "string"] and not found[3]["attributes"][1]["required"]
    document = {r.file_id: json.loads(r.document) for r in documents.collect()}[1]
    examples = {a["name"]: a["examples"] for a in document["attributes"]}
    assert examples == {"kind": ["x", "y", "z"], "id": ["0", "6", "12", "18", "24"], "x": ["0", "1"], "Ünit": ["é0", "é1"]}


def test_ranks_within_one_large_group(spark):
    df = spark.range(5000).selectExpr("id % 7 = 0 as g", "cast(5000 - id as string) as v")
    found = ranked_within(df, ["g"], ["v"], "rank").collect()
    for g in (True, False):
        values = [r.v for r in sorted((r for r in found if r.g == g), key=lambda r: r["rank"])]
        assert values == sorted(values) and [r["rank"] for r in found if r.g == g].count(1) == 1


RULES = "rule_id bigint, source_column string, targets array<string>, constant string, template string, view_name string, description string"


def test_harmonised_records(spark, entities):
    st = study(
        spark, entities,
        {
            1: ("a.csv", ["Subject ID,sex,fluid,sex", "s1,M,csf,F", "", "NA,x,unknown,odd", 's2,,"a, b",n/a']),
            2: ("b.csv", ["tissue,source", "skin,blood", "None,blood", "gone,gone"]),
        },
    )
    rules = [(1, "sex", ["sex", "gender"]), (5, "fluid", ["specimen"]), (3, "tissue", ["specimen"]), (4, "Sex", ["other"]), (6, "fluid", []), (7, None, ["x"]), (8, "source", ["specimen"])]
    codes = [("sex", "F", "Female"), ("sex", "odd", ""), ("fluid", "F", "no"), ("source", "gone", "n/a"), ("tissue", "gone", "None")]
    rules = spark.createDataFrame([(*r, None, None, "view", "") for r in rules], RULES)
    codes = spark.createDataFrame(codes, "source_column string, raw_value string, mapped_value string")
    repeated = type(st)(st.lines.union(st.lines), st.entities)
    found = {tuple(r) for r in R.harmonize_study_records(repeated, rules, codes).collect()}
    assert found == {
        (1, 1, "sex", "s1", "Female", 1), (1, 1, "gender", "s1", "Female", 1), (1, 1, "specimen", "s1", "csf", 5),
        (1, 2, "sex", None, "odd", 1), (1, 2, "gender", None, "odd", 1),
        (1, 3, "specimen", "s2", "a, b", 5),
        (2, 1, "specimen", None, "skin", 3), (2, 2, "specimen", None, "blood", 8),
    }


def test_inventory_counts_nothing_twice(spark, entities):
    st = study(spark, entities, {1: ("a.csv", ["uid,x", "s1,a", "s1,b", "S1,c"]), 2: ("b.csv", ["subj", "s1", "NA"]), 3: ("c.csv", ["x", "s1"])})
    files = [(10, "file", "r.bam", 1, "P/raw/s1/r.bam", None, None), (11, "file", "README", 1, "P/raw/s1/README", None, None), (12, "file", "q.vcf.gz", 1, "P/s1/q.vcf.gz", None, None)]
    files += [(13, "file", "r.bam", 1, "P/raw/other/r.bam", None, None), (14, "folder", "s1", 1, "P/s1/s1", None, None)]
    more = entities([*files, (20, "dataset", "D", 1, None, None, None), (21, "dataset", "E", 1, None, None, None), (22, "collection", "C", 1, None, None, None)])
    st = type(st)(st.lines.union(st.lines), st.entities.unionByName(more))
    edges = [(20, 1), (20, 1), (20, 10), (21, 11), (22, 10), (21, 13)]
    members = spark.createDataFrame([(*e, None, None) for e in edges], "container_id bigint, member_id bigint, added_on timestamp, pinned_version int")
    found = {r[0]: tuple(r)[1:] for r in R.participant_inventory(st, members).collect()}
    assert found == {"s1": (2, 3, 3, ["BAM", "VCF"], 2), "S1": (1, 1, 0, [], 1)}


def test_view_defaults(spark, entities):
    defaults = {"list": ["a", "b", ""], "one": "x", "flag": True, "n": 5, "off": False, "zero": 0, "none": [None, ""], "void": []}
    backups = [(1, "file", "Vital Signs", '{"list": "no"}'), (3, "view", "VITAL-SIGNS", '{"list": "no"}'), (2, "view", "vital_signs", json.dumps(defaults))]
    backups = spark.createDataFrame(backups, "backup_id bigint, kind string, name string, annotations string")
    stored = [
        {"viewName": ["Vital  Signs", "x"], "list": ["b", None, "c"], "one": ["x"], "flag": False, "n": 0},
        {"viewName": "", "list": "", "one": None, "flag": "", "n": " "},
        {"viewName": "other"},
        None,
    ]
    files = [(i, "file", "Vital_Signs.csv", None, None, None, json.dumps(s)) for i, s in enumerate(stored)]
    found = {(r.entity_id, r.field): (json.loads(r.value_json), r.changed) for r in apply_view_defaults(entities(files), backups).collect()}
    assert found == {
        (0, "list"): (["b", "c", "a"], True), (0, "one"): (["x"], False), (0, "flag"): (False, False), (0, "n"): (0, False),
        (1, "list"): (["a", "b", ""], True), (1, "one"): ("x", True), (1, "flag"): (True, True), (1, "n"): (" ", False),
        (3, "list"): (["a", "b", ""], True), (3, "one"): ("x", True), (3, "flag"): (True, True), (3, "n"): (5, True),
    }
