import json

from pyspark.sql import functions as F

from vellum.operators import annotations as A


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_clean_removes_control_null_like_and_blank(entities):
    ann = json.dumps({"_x": 1, "a": " N/A ", "b": ["na", "k"], "c": [""], "d": False, "e": 0, "f": " ", "g": ["", ""]})
    e = entities([(1, "file", "f.csv", None, None, None, ann)])
    got = rows_by(A.clean_values(A.entity_annotations(e)), "key")
    assert sorted(got) == [("b",), ("d",), ("e",), ("f",), ("g",)]
    assert got[("b",)]["vals"] == ["k"]
    assert got[("d",)]["vals"] == ["false"]


def test_clean_is_idempotent(entities):
    ann = json.dumps({"a": ["x", None, "unknown", "y", "y"], "b": "None"})
    e = entities([(1, "file", "f", None, None, None, ann)])
    once = A.clean_values(A.entity_annotations(e))
    twice = A.clean_values(once)
    assert once.collect() == twice.collect()
    assert once.collect()[0]["vals"] == ["x", "y", "y"]


def test_conform_unwraps_and_coerces(spark, entities):
    fields = spark.createDataFrame(
        [("C", "n", 1, "integer", None, False, None, None, None, "d"), ("C", "arr", 2, "array", "string", False, None, None, None, "d")],
        "class_name string, field_name string, ordinal int, value_type string, item_type string, required boolean, "
        "pattern string, minimum double, maximum double, description string",
    )
    e = entities(
        [
            (1, "file", "f", None, None, "C", json.dumps({"n": ["12"], "arr": ["x"], "other": ["007"]})),
            (2, "file", "g", None, None, "C", json.dumps({"n": "-3", "arr": "", "other": "1.50"})),
            (3, "file", "h", None, None, "C", json.dumps({"n": "007"})),
        ]
    )
    out = A.with_value_json(A.conform_values(A.entity_annotations(e), fields))
    got = {(r.entity_id, r.key): r.value_json for r in out.collect()}
    assert got[(1, "n")] == "12"
    assert got[(1, "arr")] == '["x"]'
    assert got[(1, "other")] == '"007"'
    assert got[(2, "n")] == '"-3"'
    assert (2, "arr") not in got
    assert got[(3, "n")] == "7"


def test_template_defaults(spark, entities):
    fields = spark.createDataFrame(
        [
            ("C", "s", 1, "string"), ("C", "l", 2, "array"), ("C", "b", 3, "boolean"), ("C", "n", 4, "number"),
        ],
        "class_name string, field_name string, ordinal int, value_type string",
    )
    e = entities([(1, "file", "f", None, None, "C", json.dumps({"s": "x", "extra": "y", "_c": "z", "blank": ""})), (2, "file", "g", None, None, None, "{}")])
    got = {r.field: (r.is_list, r.vals, r.is_default) for r in A.apply_class_template(e, fields).collect()}
    assert got == {
        "s": (False, ["x"], False),
        "l": (True, [""], True),
        "b": (False, ["false"], True),
        "n": (False, [None], True),
        "extra": (False, ["y"], False),
    }
    missing = A.missing_fields(e, fields).collect()[0]
    assert missing.missing == ["l", "b", "n"] and missing.n_missing == 3
