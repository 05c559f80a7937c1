"""Visits, ratings, conflicting facts, dictionary checks and dataset summaries. All rows are made up for the tests."""

import json
from datetime import date

import numpy as np
import pytest

from tests.test_study import study
from vellum.operators import participants as P
from vellum.operators.dictionary_check import check_against_dictionary
from vellum.operators.study_records import participant_inventory, summarize_datasets
from vellum.sources.study_tables import StudyTables

VISITS = {
    1: (
        "a.csv",
        [
            "subject_id,visit_date,visit,total,visit_date",
            "p1,2000-01-01,Baseline,40,2020-01-10",
            "p1,,Month 1,39.5,02/09/2020",
            "p1,,NA,49,2020-02-09",
            "P1,,x,3e1,2020-02-30",
            "NA,,x,12,2020-01-10",
            "p2,,x,12,2021-01-01",
            "p2,,y,14,01/01/2021",
            "p3,,,-1,1/1/2021",
        ],
    ),
    2: ("b.tsv", ["uid\tvisit_date", "p1\t2020-01-10", "p1\t2020-03-01", "p1"]),
    3: ("c.csv", ["visit_date,total", "2020-01-10,4"]),
    4: ("d.csv", ["subj,visit_date,total", "p1,2022-01-10,0", "p1,2022-01-10,48."]),
}


def twice(st: StudyTables) -> StudyTables:
    return StudyTables(st.lines.union(st.lines), st.entities)


def test_visit_timeline(spark, entities):
    found = P.visit_timeline(twice(study(spark, entities, VISITS))).orderBy("participant_id", "visit_date").collect()
    assert [tuple(r) for r in found] == [
        ("p1", date(2020, 1, 10), 0, None, 2, ["Baseline"]),
        ("p1", date(2020, 2, 9), 30, 30, 1, ["Month 1"]),
        ("p1", date(2020, 3, 1), 51, 21, 1, []),
        ("p1", date(2022, 1, 10), 731, 680, 1, []),
        ("p2", date(2021, 1, 1), 0, None, 1, ["x", "y"]),
    ]


def test_functional_decline(spark, entities):
    found = {r.participant_id: tuple(r)[1:] for r in P.functional_decline(twice(study(spark, entities, VISITS))).collect()}
    slope = np.polyfit([0, 30, 731, 731], [40, 39.5, 0, 48], 1)[0] * 365.25
    assert found == {
        "p1": (4, date(2020, 1, 10), date(2022, 1, 10), pytest.approx(slope, abs=1e-6)),
        "p2": (2, date(2021, 1, 1), date(2021, 1, 1), None),
    }


def test_subject_conflicts(spark, entities):
    files = {
        1: ("a.csv", ["subject_id,sex,handedness,sex", "p1,x,left,1", "p1,x,LEFT,Male", "p1,x,,2", "p2,x,left,1", "p3,x,9,2", "N/A,x,left,2"]),
        2: ("b.csv", ["uid,sex,Ethnicity", "p1,male,a", "p2,MALE,b", "p2,unknown,c", "p3,2,d"]),
        3: ("c.csv", ["uid,handedness", "p3,right", "p3,7"]),
    }
    codes = [("sex", "1", "Male"), ("sex", "2", "Female"), ("handedness", "9", "unknown"), ("handedness", "7", "")]
    codes = spark.createDataFrame(codes, "source_column string, raw_value string, mapped_value string")
    found = sorted(tuple(r) for r in P.subject_conflicts(twice(study(spark, entities, files)), codes.union(codes)).collect())
    assert found == [("p1", "sex", ["female", "male"], [1, 3], 2), ("p3", "handedness", ["7", "right"], [1, 1], 1)]


def test_tables_are_checked_against_their_view(spark, entities):
    st = study(
        spark,
        entities,
        {
            1: ("one.csv", ["subject_id,arm,note,arm,extra,none", "s,0,n,1,e,", "s,0,n,LEFT,e,NA", "s,0,n,left arm,e,", "s,0,n,3,e,"]),
            2: ("vital-signs.csv", ["uid,arm", "s,1"]),
            3: ("other.csv", ["uid,arm", "s,7"]),
        },
    )
    noted = [(1, "file", "one.csv", None, None, None, json.dumps({"viewName": ["Vital Signs", "x"]}))]
    noted += [(2, "file", "vital-signs.csv", None, None, None, json.dumps({"viewName": "nowhere"})), (3, "file", "other.csv", None, None, None, None)]
    rows = [(1, 1, "VITAL_SIGNS", "arm", None, "1 = left"), (1, 2, None, None, None, "2=right"), (1, 3, None, "note", None, None)]
    rows += [(1, 4, None, "none", None, "0=no"), (2, 1, "vitalsigns", "height", None, None), (2, 2, None, "arm", None, "both")]
    dictionary = spark.createDataFrame(rows, "dictionary_id long, row_no int, view_name string, field string, description string, value_labels string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in check_against_dictionary(twice(StudyTables(st.lines, entities(noted))), dictionary).collect()}
    assert found == {
        (1, "arm"): ("invalid", 4, 2, ["3", "left arm"]),
        (1, "note"): ("valid", 4, 0, []),
        (1, "extra"): ("undocumented", 4, 0, []),
        (1, "none"): ("valid", 0, 0, []),
        (1, "height"): ("missing", 0, 0, []),
        (2, "arm"): ("valid", 1, 0, []),
        (2, "note"): ("missing", 0, 0, []),
        (2, "none"): ("missing", 0, 0, []),
        (2, "height"): ("missing", 0, 0, []),
    }


def test_dataset_summaries(spark, entities):
    st = study(spark, entities, {1: ("a.csv", ["subject_id", "s1", "s2", "s1"]), 2: ("b.csv", ["x", "1"])})
    kinds = [json.dumps(x) for x in ({"dataType": ["b", "unknown", ""]}, {"dataType": "a"}, {"dataType": ["b", "B"]})]
    more = [(10, "file", "x.vcf.gz", None, "/p/s3/x.vcf.gz", None, kinds[0]), (11, "file", "noext", None, "/p/s1/noext", None, kinds[1])]
    more += [(12, "file", "y.bam", None, "/p/s2/y.bam", None, kinds[2])]
    more += [(i, "dataset", f"d{i}", None, None, None, None) for i in (20, 21, 22)] + [(30, "collection", "c", None, None, None, None)]
    st = twice(StudyTables(st.lines, st.entities.unionByName(entities(more))))
    edges = [(20, 1), (20, 1), (20, 2), (20, 10), (21, 10), (21, 11), (21, 12), (30, 1)]
    members = spark.createDataFrame(edges, "container_id bigint, member_id bigint")
    found = {r[0]: tuple(r)[1:] for r in summarize_datasets(st, members).collect()}
    assert found == {
        20: (3, 0, 4, 2, ["CSV", "VCF"], ["b"]),
        21: (3, 0, 0, 2, ["BAM", "VCF"], ["B", "a", "b"]),
        22: (0, 0, 0, 0, [], []),
    }
    assert sum(r.n_datasets for r in participant_inventory(st, members).collect()) == sum(v[3] for v in found.values())
