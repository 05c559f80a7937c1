import csv

import pandas as pd
import pytest

from tests.conftest import data_dir
from vellum.operators import profiling as P
from vellum.sources.study_tables import StudyTables


def study(spark, entities, files):
    """files: {file_id: (name, [lines])}; lines are numbered from 1 with a gap."""
    ents = entities([(fid, "file", name, None, None, None, None) for fid, (name, _) in files.items()])
    rows = []
    for fid, (_, lines) in files.items():
        for i, ln in enumerate(lines):
            rows.append((fid, i * 2 + 1, ln))
    lines_df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    return StudyTables(lines_df, ents)


def test_participants_total_is_not_a_sum(spark, entities):
    st = study(spark, entities, {1: ("a.csv", ["subject_id,x", "1,a", "2,b"]), 2: ("b.csv", ["Subj,x", "2,a", "3,b", "NA,c"]), 3: ("c.csv", ["x", "1"])})
    got = {r.file_id: r.n_participants for r in P.count_participants(st).collect()}
    assert got == {1: 2, 2: 2, 3: None, None: 3}


def test_consolidate_last_row_with_column_wins(spark, entities):
    st = study(
        spark,
        entities,
        {
            1: ("subjects_a.csv", ["subject_id,x,y", "s1,a,p", "s2,b,q"]),
            2: ("subjects_b.csv", ["subject_id,x", "s1,", ",zz"]),
        },
    )
    got = {(r.subject_id, r.column_name): r.value for r in P.consolidate_subjects(st).collect()}
    assert got[("s1", "x")] == ""
    assert got[("s1", "y")] == "p"
    assert ("", "x") not in got


def test_infer_types_and_examples(spark, entities):
    st = study(
        spark,
        entities,
        {1: ("t.csv", ["b,f,d,e,i", "0,007,2024-13-45,NA,1"] + [f"1,8,2024-01-01,,{k}" for k in range(2, 13)])},
    )
    types = {r.column_name: r.inferred_type for r in P.infer_column_types(st).collect()}
    assert types == {"b": "boolean", "f": "float", "d": "date", "e": "string", "i": "integer"}
    ex = {r.column_name: r.examples for r in P.example_values(st).collect()}
    assert ex["i"] == ["1", "3", "5", "7", "9"]


def test_required_is_strictly_below_ten_percent(spark, entities):
    st = study(spark, entities, {1: ("t.csv", ["a"] + ["NA"] + [str(i) for i in range(9)])})
    r = P.profile_columns(st).collect()[0]
    assert (r.n_total, r.n_missing, r.required) == (10, 1, False)


def test_ingest_matches_csv_reader(spark):
    from vellum.sources.tables import Tables

    for scale in ["sf0.001", "odd"]:
        d = data_dir(scale)
        t = Tables(spark, d)
        got = StudyTables(t.study_lines, t.portal_entities).cells.toPandas()
        lines = pd.read_parquet(f"{d}/study_lines.parquet").drop_duplicates(["file_id", "line_no"]).sort_values(["file_id", "line_no"])
        names = pd.read_parquet(f"{d}/portal_entities.parquet").set_index("entity_id")["name"]
        exp = []
        for fid, g in lines.groupby("file_id"):
            delim = "\t" if str(names.get(fid, "")).lower().endswith(".tsv") else ","
            ls = list(g["line"])
            hdr = [h.strip(" \t") for h in next(csv.reader([ls[0].removeprefix("﻿")], delimiter=delim))]
            r = 0
            for ln in ls[1:]:
                if ln.strip(" \t") == "":
                    continue
                r += 1
                fs = next(csv.reader([ln], delimiter=delim))
                for i, h in enumerate(hdr):
                    exp.append((fid, r, i + 1, h, fs[i].strip(" \t") if i < len(fs) else ""))
        exp = pd.DataFrame(exp, columns=got.columns)
        m = got.merge(exp, how="outer", indicator=True)
        assert (m["_merge"] == "both").all(), scale


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_counts_partition_independent(spark, scale):
    from vellum.sources.tables import Tables

    t = Tables(spark, data_dir(scale))
    a = sorted(P.count_records(StudyTables(t.study_lines, t.portal_entities)).collect(), key=str)
    b = sorted(P.count_records(StudyTables(t.study_lines.repartition(7), t.portal_entities)).collect(), key=str)
    assert a == b
