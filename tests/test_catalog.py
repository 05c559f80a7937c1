import datetime as dt

from pyspark.sql import functions as F

from vellum.functions.similarity import ratio_py
from vellum.operators import hierarchy as H
from vellum.operators import variants as VR
from vellum.operators import versions as VS
from vellum.sources.variants import ingest_variants


def test_allele_and_site_classes(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, "##meta"),
            (1, 2, "#CHROM\tPOS\tID\tREF\tALT"),
            (1, 3, "1\t5\t.\tA\tC,AT"),
            (1, 4, "1\t6\t.\tAT\t<DUP:TANDEM>,*,."),
            (1, 5, "1\t7"),
            (1, 6, "1\t8\t.\tG\t<DUP>"),
            (1, 7, "1\t9\t.\tG\t,"),
        ],
        "file_id bigint, line_no bigint, line string",
    )
    rec = ingest_variants(lines)
    assert rec.count() == 4
    alleles = {r.allele_class: r.n_alleles for r in VR.allele_class_counts(rec).collect()}
    assert alleles == {"SNP": 1, "INS": 1, "DUP:TANDEM": 1, "star": 1, "missing": 1, "DUP": 1}
    sites = {r.site_class: r.n_records for r in VR.site_class_counts(rec).collect()}
    assert sites == {"MIXED": 2, "DUP": 1, "missing": 1, "TOTAL": 4}


def test_ratio_is_asymmetric():
    assert round(ratio_py("tide", "diet"), 4) == 0.25
    assert round(ratio_py("diet", "tide"), 4) == 0.5


def test_walk_handles_cycles_and_missing_parents(entities):
    e = entities(
        [
            (1, "project", "P", None, None, None, None),
            (2, "folder", "raw", 1, None, None, None),
            (3, "file", "a.csv", 2, None, None, None),
            (4, "folder", "loop1", 5, None, None, None),
            (5, "folder", "loop2", 4, None, None, None),
            (6, "file", "orphan.txt", 99, None, None, None),
            (7, "file", "in loop", 4, None, None, None),
        ]
    )
    got = {r.entity_id: (r.project_id, r.depth, r.rel_path) for r in H.walk_hierarchy(e).collect()}
    assert got[3] == (1, 2, "raw/a.csv")
    assert got[2] == (1, 1, "raw")
    assert got[6] == (None, None, None)
    assert got[7] == (None, None, None) and got[4] == (None, None, None)


def test_versions(spark):
    def t(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    v = spark.createDataFrame(
        [
            (1, 1, "a", None, t(5), 10, "m1"),
            (1, 2, "a", "c", t(3), 11, "m2"),
            (1, 3, "b", None, t(4), 12, "m3"),
            (1, 3, "b", None, t(4), 12, "m3"),
            (2, 1, "", None, t(1), 5, "n1"),
        ],
        "entity_id bigint, version_number int, version_label string, version_comment string, modified_on timestamp, "
        "content_size bigint, content_md5 string",
    )
    ooo = VS.out_of_order_versions(v).collect()
    assert [(r.entity_id, r.version_number, r.gap_seconds) for r in ooo] == [(1, 2, 2 * 86400)]
    rep = {(r.entity_id, r.version_label): r.versions for r in VS.flag_repeated_labels(v).collect()}
    assert rep == {(1, "a"): [1, 2]}
    app = {r.entity_id: (r.version_number, r.content_md5) for r in VS.append_versions(v, "b", t(9)).collect()}
    assert app == {2: (2, "n1")}
    pairs = spark.createDataFrame([(1, 2)], "first_id bigint, second_id bigint")
    merged = VS.merge_version_histories(v, pairs).orderBy("new_version").collect()
    assert [(r.source_id, r.version_number) for r in merged] == [(2, 1), (1, 2), (1, 3), (1, 1)]
    assert merged[1].comment == "[2024-01-03] c"


def test_plan_checks_have_no_cartesian_product(spark, entities):
    e = entities([(1, "project", "P", None, None, None, None), (2, "folder", "f", 1, None, None, None)])
    plan = H.select_collection_scope(
        spark.createDataFrame([(1, 2)], "container_id bigint, member_id bigint"), e
    )._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert F is not None
