import csv

from pyspark.sql import functions as F

from vellum.functions.delimited import split_fields_untrimmed
from vellum.functions.jsonvalue import parse_entries, value_json
from vellum.functions.names import extension, match_key, stem_key
from vellum.session import prepare_session

LINES = [
    'a,b,"Patient tired',
    'a,"x,y" ,c',
    'a, "x,y",c',
    'a,"q""w"z,c',
    ",",
    "a,b\"c,d",
    'x,"a long ""quoted"" cell, with commas",',
    "ümlaut,日本,",
]


def test_split_matches_csv_reader(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r[0] for r in df.select(split_fields_untrimmed(F.col("line"), F.lit(","))).collect()]
    assert got == [next(csv.reader([s])) for s in LINES]


def test_split_tabs(spark):
    lines = ['a\t"b\tc"\t', "\t\t"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(split_fields_untrimmed(F.col("line"), F.lit("\t"))).collect()]
    assert got == [next(csv.reader([s], delimiter="\t")) for s in lines]


def test_extensions_and_keys(spark):
    names = ["a.vcf.gz", "a.bam.bai", "a.gz", "notes", "x.vcf.bgz", "Study-Visits_all  sites.CSV"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select(extension(F.col("name")), match_key(F.col("name")), stem_key(F.col("name"))).collect()
    assert [r[0] for r in rows] == ["vcf", "bai", "gz", "", "vcf", "csv"]
    assert rows[5][1] == "study visits all sites.csv"
    assert rows[5][2] == "study visits all sites"


def test_parse_entries_shapes_and_order(spark):
    prepare_session(spark)
    docs = [
        (1, '{"b": 1, "a": "x", "c": [1, "2", null, true, 2.5], "d": null, "a": "y"}'),
        (2, "[1, 2]"),
        (3, "not json"),
        (4, "{}"),
        (5, None),
    ]
    df = spark.createDataFrame(docs, "id long, t string").select("id", parse_entries(F.col("t")).alias("e"))
    got = {r["id"]: r["e"] for r in df.collect()}
    assert got[2] is None and got[3] is None and got[5] is None
    assert got[4] == []
    e = got[1]
    assert [x["key"] for x in e] == ["b", "a", "c", "d"]
    assert e[1]["vals"] == ["y"]
    assert e[2]["is_list"] and e[2]["types"] == ["integer", "string", "null", "boolean", "number"]
    assert e[2]["vals"] == ["1", "2", None, "true", "2.5"]
    out = df.select(F.explode("e").alias("x")).select(value_json(F.col("x.is_list"), F.col("x.vals"), F.col("x.types"))).collect()
    assert [r[0] for r in out] == ["1", '"y"', '[1,"2",null,true,2.5]', "null"]
