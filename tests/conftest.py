import os
import tempfile

import pytest
from pyspark.sql import SparkSession

ENTITY_SCHEMA = (
    "entity_id bigint, kind string, name string, parent_id bigint, path string, class_hint string, "
    "created_on timestamp, modified_on timestamp, version_number int, content_size bigint, content_md5 string, "
    "annotations string"
)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="vellum-test-ckpt-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("vellum-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture
def entities(spark):
    """Build a portal_entities frame from (entity_id, kind, name, parent_id, path, class_hint, annotations)."""

    def make(rows):
        full = [(r[0], r[1], r[2], r[3], r[4], r[5], None, None, None, None, None, r[6]) for r in rows]
        return spark.createDataFrame(full, ENTITY_SCHEMA)

    return make
