"""Profiles of study tables, with expected values worked out by hand. All rows are made up for the tests."""

import pytest

from pyspark.sql import functions as F

from tests.test_study import study
from vellum.operators import profiling as P
from vellum.sources import study_tables
from vellum.sources.study_tables import StudyTables, study_table_quality


@pytest.fixture
def tables(spark, entities):
    return study(
        spark,
        entities,
        {
            1: ("Vital Signs.v2.csv", ["subject_id,Form Name,arm", "a,vitals,left", "a,other,right,more", "b,,right", " ,", "b,x,NA"]),
            2: ("plain.tsv", ["﻿GUID\tarm\t ", "g\tleft\t", "g\tNaN"]),
            3: ("rows.csv", ["arm,form_name", "1,", "2.5,z", "-4,z"]),
            4: ("empty.csv", ["uid,arm"]),
        },
    )


def test_form_names(tables):
    found = {r.file_id: (r.form_name, r.source) for r in P.form_names(tables).collect()}
    assert found == {1: ("vitals", "column"), 2: ("plain", "file_name"), 3: ("rows", "file_name"), 4: ("empty", "file_name")}


def test_subject_cardinality(tables):
    assert {r.file_id: r.cardinality for r in P.subject_cardinality(tables).collect()} == {1: "multi", 2: "single", 3: "multi", 4: "single"}


def test_table_quality_counts_lines_and_copies(tables):
    lines = tables.lines.union(tables.lines.where("file_id = 1 and line_no <= 3")).union(tables.lines.where("file_id = 1 and line_no = 3"))
    found = {r.file_id: tuple(r)[1:] for r in study_table_quality(lines, tables.entities).collect()}
    assert found == {1: (1, 1, 3, False, 0), 2: (1, 0, 0, True, 1), 3: (0, 0, 0, False, 0), 4: (0, 0, 0, False, 0)}


def test_value_domains_list_only_few_values(tables):
    found = {r.column_name: (r.n_distinct, r["values"]) for r in P.value_domains(tables, 2).collect()}
    assert found["arm"] == (7, None)
    assert found["form_name"] == (1, ["z"])
    assert found["subject_id"] == (2, ["a", "b"])
    assert found[""] == (0, [])


def test_top_values_by_count_then_first_row(tables):
    found = [tuple(r) for r in P.top_values(tables, 2).where("column_name = 'arm'").orderBy("file_id", "rank").collect()]
    assert found == [(1, "arm", 1, "right", 2), (1, "arm", 2, "left", 1), (2, "arm", 1, "left", 1), (3, "arm", 1, "1", 1), (3, "arm", 2, "2.5", 1)]


def test_tasks_and_parts_follow_the_size_of_the_tables(spark, entities, monkeypatch):
    monkeypatch.setattr(study_tables, "LINES_PER_BLOCK", 4)
    monkeypatch.setattr(study_tables, "LINES_PER_TASK", 4)
    values = [f"v{i * i % 23}" for i in range(60)]
    tables = study(spark, entities, {1: ("long.csv", ["arm", *values]), 2: ("short.csv", ["arm", "x", "y", "y"])})
    assert tables.distinct.rdd.getNumPartitions() == 65 // 4 + 1
    assert {r.part for r in P.value_counts(tables).where("file_id = 1").collect()} > {0}
    wanted = sorted(set(values), key=lambda v: (-values.count(v), values.index(v)))[:5]
    found = {(r.file_id, r["rank"]): (r.value, r.n) for r in P.top_values(tables, 5).collect()}
    assert found == {(1, i + 1): (v, values.count(v)) for i, v in enumerate(wanted)} | {(2, 1): ("y", 2), (2, 2): ("x", 1)}


def test_dominant_view_breaks_ties_by_name(spark, tables):
    rules = [("arm", "b"), ("arm", "b"), ("arm", "a"), ("subject_id", "b"), ("GUID", None), (None, "a")]
    rules = spark.createDataFrame(rules, "source_column string, view_name string")
    assert {tuple(r) for r in P.dominant_view(tables, rules).collect()} == {(1, "b", 2), (2, "a", 1), (3, "a", 1), (4, "a", 1)}


def test_sketches_agree_with_exact_counts(spark, entities):
    st = study(spark, entities, {1: ("a.csv", ["subject_id,x", *[f"s{i % 40},{i}" for i in range(400)], "NA,x"]), 2: ("b.csv", ["x", "1"])})
    assert {tuple(r) for r in P.approx_participants(st).collect()} == {tuple(r) for r in P.count_participants(st).collect()}
    found = {r.column_name: r for r in P.approx_value_quantiles(StudyTables(st.lines, st.entities)).collect()}["x"]
    assert found.n == 401 and abs(found.p50 - 199) <= 2 and abs(found.p90 - 359) <= 2


@pytest.fixture
def long_table(spark, entities):
    """One file whose lines are far apart, in a session that neither broadcasts nor merges small tasks."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, ["-1", "false"]):
        spark.conf.set(name, value)
    line = F.when(F.col("id") == 0, "subject_id,arm").otherwise(F.concat(F.lit("s"), F.col("id"), F.lit(",left")))
    lines = spark.range(40).select(F.lit(1).cast("long").alias("file_id"), (F.col("id") * 100000 + 1).alias("line_no"), line.alias("line"))
    yield StudyTables(lines, entities([(1, "file", "long.csv", None, None, None, None)]))
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("rows", [lambda st: st.rows, lambda st: st.line_cells, P.present_cells, P.participant_ids])
def test_a_long_table_lies_in_many_tasks(long_table, rows):
    tasks = rows(long_table).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3


def test_a_long_table_is_numbered_across_blocks(long_table):
    found = sorted((r.row_no, r.fields[0]) for r in long_table.rows.collect())
    assert found == [(i, f"s{i}") for i in range(1, 40)]


def scans(found):
    """How often a plan reads the lines or entities of a test."""
    return found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")


def test_examples_parse_the_lines_once(tables):
    assert scans(P.example_values(tables, 5)) == 0


def test_estimates_parse_the_lines_once(tables):
    assert scans(P.approx_participants(tables)) <= scans(tables.headers)
