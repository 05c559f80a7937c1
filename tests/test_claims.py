"""Name matching over large projects: bounds that lose nothing, and claims settled in blocks. All names are made up."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from vellum.functions.similarity import letters, ratio_py, shared_letters_ok
from vellum.operators import matching as M
from vellum.operators import release as R


@pytest.fixture
def crowded(entities):
    """One project with many similar names, and a small one."""
    draw = random.Random(6)
    rows = [(p * 10 + i, "folder", name, p, None, None, None) for p in (1, 2) for i, name in ((1, "tables"), (2, "staging"))]
    for i in range(90):
        p = 1 if i < 80 else 2
        name = draw.choice(["Vital Signs", "vital_signs", "Medications", "Medication log"]) + f" {draw.randrange(12)}.csv"
        rows.append((1000 + i, "file", name, p * 10 + 1 + i % 2, None, None, None))
    return entities(rows)


def test_blocks_claim_what_one_pass_claims(crowded, monkeypatch):
    wanted = [sorted(map(str, f(crowded).collect())) for f in (M.fuzzy_name_join, R.match_release_files)]
    monkeypatch.setattr(M, "PAIRS_PER_TASK", 150)
    most = []
    monkeypatch.setattr(M, "written", lambda df, name, kept=M.written: (t := kept(df, name), most.append((name, t.count())))[0])
    assert [sorted(map(str, f(crowded).collect())) for f in (M.fuzzy_name_join, R.match_release_files)] == wanted
    assert [name for name, _ in most].count("claims") > 4 and len(wanted[0]) > 20


def test_shared_letters_never_rule_out_a_similar_pair(spark):
    draw = random.Random(1)
    names = ["".join(draw.choices("aab bc1é😀", k=draw.randrange(1, 12))) for _ in range(60)]
    pairs = spark.createDataFrame([(a, b, ratio_py(a, b)) for a, b in itertools.combinations(names, 2)], "a string, b string, score double")
    passed = pairs.where(shared_letters_ok(letters(F.col("a")), letters(F.col("b")), 0.6))
    assert passed.where("score >= 0.6").count() == pairs.where("score >= 0.6").count() > 50
    assert passed.count() < pairs.count() * 0.8
