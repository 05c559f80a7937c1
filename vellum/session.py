"""Session settings and shared folders used by the jobs.

Jobs never pick a machine-local folder on a cluster: lineage cuts and written tables go
under the folder named by ``spark.checkpoint.dir``. Only when that setting is unset and the
session runs in local mode (tests, laptops) is a fresh temporary folder taken instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.vellum.workDir"


def prepare_session(spark: SparkSession) -> None:
    """SQL settings every job relies on.

    - repeated keys in one JSON document keep the last value (as JSON object readers do);
    - timestamps are read and bucketed in UTC.
    """
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="vellum-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write (snapshots, quarantines, reports)."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    path = os.path.join(base, "vellum-work")
    spark.conf.set(WORK_DIR_CONF, path)
    return path


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused path under the work folder for one written table."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of a module by value when they are sent to Python workers.

    The Python-side helpers (similarity scoring, greedy claiming, stream state) are small
    and self-contained; shipping them by value means executors need only pandas and the
    standard library, not an installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
