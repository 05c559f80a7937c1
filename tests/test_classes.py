"""Classes and report categories of files and datasets. All rows are made up for the tests."""

from vellum.operators import classify, files

FIELDS = [
    ("BaseFile", "title"), ("OmicFile", "title"), ("OmicFile", "assay"), ("OmicFile", "participantCount"),
    ("ClinicalFile", "title"), ("ClinicalFile", "visitType"), ("ClinicalFile", "participantCount"),
    ("BaseDataset", "title"), ("OmicDataset", "assay"),
]


def test_class_from_name(entities):
    rows = [(1, "file", "External.bin", None, None, None, None), (2, "file", "Visit.csv", None, None, None, None), (3, "file", "x", None, None, None, None)]
    rows += [(4, "dataset", "Proteomics", None, None, None, None), (5, "dataset", "x", None, None, None, None), (6, "file", "rna", None, None, "Kept", None)]
    found = {r.entity_id: r.class_name for r in classify.classify_by_name(entities(rows + [(7, "folder", "rna", None, None, None, None)])).collect()}
    assert found == {1: "OmicFile", 2: "ClinicalFile", 3: "BaseFile", 4: "OmicDataset", 5: "BaseDataset", 6: "Kept"}


def test_class_from_keys(spark, entities):
    schema = spark.createDataFrame(FIELDS, "class_name string, field_name string")
    rows = [
        (1, "file", "x", None, None, None, '{"assay": "", "title": "t"}'),
        (2, "file", "rna", None, None, None, '{"visitType": "v", "participantCount": 1}'),
        (3, "file", "rna", None, None, None, '{"participantCount": 1}'),
        (4, "file", "x", None, None, None, '{"title": "t"}'),
        (5, "file", "x", None, None, "ClinicalFile", '{"assay": "a"}'),
        (6, "file", "x", None, None, "Unheard", '{"assay": "a"}'),
        (7, "dataset", "x", None, None, None, None),
    ]
    found = {r.entity_id: (r.class_name, r.source) for r in classify.classify_by_keys(entities(rows), schema).collect()}
    assert found == {
        1: ("OmicFile", "keys"), 2: ("ClinicalFile", "keys"), 3: ("OmicFile", "keys"), 4: ("BaseFile", "name"),
        5: ("ClinicalFile", "configured"), 6: ("OmicFile", "keys"), 7: ("BaseDataset", "name"),
    }


def test_every_report_has_a_category(entities):
    names = ["S1.gc_bias.pdf", "S1.qc_metrics.txt", "S1.report.pdf", "notes.TXT", "S1.vcf"]
    table = entities([(i, "file", n, None, None, None, None) for i, n in enumerate(names)])
    found = {r.entity_id: (r.category, r.description) for r in files.categorize_reports(table).collect()}
    assert found == {
        0: ("sequencing plot", "Plot of sequencing bias: S1"), 1: ("quality metrics", "Table of quality metrics: S1"),
        2: ("sample report", "Report on a sample: S1"), 3: ("document", "Document: notes"),
    }
