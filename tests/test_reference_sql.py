"""Jobs equal their DuckDB reference SQL over the sf0.01 tables."""

import datetime
import math
import os

import duckdb
import pytest

from vellum.plans import catalog, mapping, study
from tests.conftest import data_dir

CASES = [
    ("latest_versions", catalog.latest_versions, catalog.LATEST_VERSIONS_SQL),
    ("out_of_order_versions", catalog.out_of_order_versions, catalog.OUT_OF_ORDER_VERSIONS_SQL),
    ("dataset_file_counts", catalog.dataset_file_counts, catalog.DATASET_FILE_COUNTS_SQL),
    ("allele_class_counts", catalog.allele_class_counts, catalog.ALLELE_CLASS_COUNTS_SQL),
    ("site_class_counts", catalog.site_class_counts, catalog.SITE_CLASS_COUNTS_SQL),
    ("daily_curation_activity", mapping.daily_curation_activity, mapping.DAILY_CURATION_ACTIVITY_SQL),
    ("count_records", study.count_records, study.COUNT_RECORDS_SQL),
]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, name, job, sql):
    d = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(d):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(d, f)}')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, d).collect())
    assert got == want
