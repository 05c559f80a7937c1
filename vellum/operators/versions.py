"""Version histories: latest versions, ordering problems, labels, appends, pruning and merges.

Histories are short per entity, so windows partitioned by entity are bounded by the
number of versions of one file.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.session import ship_by_value

ship_by_value(__name__)


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Rows equal in (entity_id, version_number) are copies; keep one."""
    return versions.dropDuplicates(["entity_id", "version_number"])


def latest_versions(versions: DataFrame) -> DataFrame:
    v = distinct_versions(versions)
    return v.groupBy("entity_id").agg(
        F.max_by(F.struct("version_number", "version_label", "modified_on"), "version_number").alias("l"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
    ).select("entity_id", "l.version_number", "l.version_label", "l.modified_on", "n_versions")


def out_of_order_versions(versions: DataFrame) -> DataFrame:
    """Versions modified strictly earlier than version_number - 1, with the gap in whole seconds."""
    v = distinct_versions(versions).select("entity_id", "version_number", "modified_on")
    prev = v.select(
        "entity_id", (F.col("version_number") + 1).alias("version_number"), F.col("modified_on").alias("prev_on")
    )
    j = v.join(prev, ["entity_id", "version_number"])
    gap = F.floor(
        (F.unix_micros(F.col("prev_on")) - F.unix_micros(F.col("modified_on"))) / F.lit(1_000_000)
    ).cast("long")
    return j.where(F.col("modified_on") < F.col("prev_on")).select("entity_id", "version_number", gap.alias("gap_seconds"))


def flag_repeated_labels(versions: DataFrame) -> DataFrame:
    v = distinct_versions(versions).where(F.col("version_label").isNotNull() & (F.col("version_label") != ""))
    return (
        v.groupBy("entity_id", "version_label")
        .agg(F.array_sort(F.collect_list("version_number")).alias("versions"))
        .where(F.size("versions") >= 2)
    )


def append_versions(versions: DataFrame, label: str, stamp) -> DataFrame:
    """Next version per entity without a version labelled exactly ``label``."""
    v = distinct_versions(versions)
    has = v.where(F.col("version_label") == label).select("entity_id").distinct()
    top = v.join(has, "entity_id", "left_anti").groupBy("entity_id").agg(
        F.max_by(F.struct("version_number", "content_size", "content_md5"), "version_number").alias("t")
    )
    return top.select(
        "entity_id",
        (F.col("t.version_number") + 1).cast("int").alias("version_number"),
        F.lit(label).alias("version_label"),
        F.lit(stamp).cast("timestamp").alias("modified_on"),
        F.col("t.content_size").alias("content_size"),
        F.col("t.content_md5").alias("content_md5"),
    )


def prune_versions(versions: DataFrame, members: DataFrame, dataset_id: int, labels: list[str]) -> tuple[DataFrame, DataFrame]:
    """(report per member file, remaining history) after removing versions with listed labels."""
    files = members.where(F.col("container_id") == dataset_id).select(F.col("member_id").alias("entity_id")).distinct()
    v = distinct_versions(versions)
    hit = F.col("version_label").isin(labels) if labels else F.lit(False)
    in_scope = v.join(files, "entity_id", "left_semi")
    removed = in_scope.where(hit).groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    report = files.join(removed, "entity_id", "left").select(
        "entity_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.coalesce("n", F.lit(0)) > 0, "pruned").otherwise("skipped").alias("status"),
    )
    scoped = v.join(files.withColumn("__in", F.lit(True)), "entity_id", "left")
    remaining = scoped.where(~(F.coalesce(F.col("__in"), F.lit(False)) & F.coalesce(hit, F.lit(False)))).drop("__in")
    return report, remaining


def merge_version_histories(versions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Interleave each (first_id, second_id) pair's histories by time and renumber from 1."""
    v = distinct_versions(versions)
    a = pairs.select("first_id", F.col("first_id").alias("source_id"), F.lit(0).alias("side"))
    b = pairs.select("first_id", F.col("second_id").alias("source_id"), F.lit(1).alias("side"))
    sides = a.unionByName(b)
    j = sides.join(v.withColumnRenamed("entity_id", "source_id"), "source_id")
    w = Window.partitionBy("first_id").orderBy("modified_on", "side", "version_number")
    comment = F.concat(
        F.lit("["), F.date_format(F.col("modified_on"), "yyyy-MM-dd"), F.lit("] "), F.coalesce("version_comment", F.lit(""))
    )
    return j.select(
        "first_id",
        "source_id",
        "version_number",
        F.row_number().over(w).cast("int").alias("new_version"),
        comment.alias("comment"),
    )


def snapshot_memberships(members: DataFrame, versions: DataFrame, entities: DataFrame, label: str) -> DataFrame:
    """Every dataset's distinct member files pinned to their latest version, under ``label``."""
    datasets = entities.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("dataset_id"))
    files = entities.where(F.col("kind") == "file").select(F.col("entity_id").alias("member_id"), F.col("version_number").alias("ent_v"))
    edges = members.select(F.col("container_id").alias("dataset_id"), "member_id").distinct()
    edges = edges.join(datasets, "dataset_id", "left_semi").join(files, "member_id")
    top = versions.groupBy(F.col("entity_id").alias("member_id")).agg(F.max("version_number").alias("v"))
    return edges.join(top, "member_id", "left").select(
        "dataset_id", "member_id", F.lit(label).alias("label"), F.coalesce("v", "ent_v").cast("int").alias("pinned_version")
    )


@F.arrow_udf(T.ArrayType(T.StringType()))
def _settle(decisions: pa.Array, labels: pa.Array) -> pa.Array:
    """Outcomes of each file's decisions, taken in order; every one sees the labels that the earlier ones left."""
    found = []
    for wanted, counted in zip(decisions.to_pylist(), labels.to_pylist(), strict=True):
        held = Counter({x["version_label"]: x["n"] for x in counted or []})
        outcomes = []
        for d in wanted:
            label, new = d["version_label"], d["new_label"]
            outcome = "kept"
            if label and held[label] > 1:
                if d["action"] == "drop":
                    outcome = "dropped"
                    held[label] -= 1
                elif d["action"] == "rename":
                    outcome = "renamed" if new and new.strip() and not held[new] else "refused"
                    if outcome == "renamed":
                        held.update({label: -1, new: 1})
            outcomes.append(outcome)
        found.append(outcomes)
    return pa.array(found, pa.list_(pa.string()))


def resolve_repeated_labels(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Settle labels that a file uses more than once by decisions to drop or rename versions.

    ``decisions``: entity_id, version_number, action, new_label. They apply in order of
    version_number, each to what the earlier ones left. Only the decisions of a file and the
    counts of the labels that they name meet in one task, not its history.
    Columns: entity_id, version_number, version_label, outcome, conflict.
    """
    v = distinct_versions(versions).select("entity_id", "version_number", "version_label")
    d = decisions.dropDuplicates(["entity_id", "version_number"]).join(v, ["entity_id", "version_number"])
    named = d.select("entity_id", F.explode(F.array("version_label", "new_label")).alias("version_label")).distinct()
    counts = v.join(named, ["entity_id", "version_label"], "left_semi").groupBy("entity_id", "version_label").agg(F.count(F.lit(1)).alias("n"))
    labels = counts.groupBy("entity_id").agg(F.collect_list(F.struct("version_label", "n")).alias("labels"))
    ordered = F.array_sort(F.collect_list(F.struct("version_number", "version_label", "action", "new_label")))
    per_file = d.groupBy("entity_id").agg(ordered.alias("d")).join(labels, "entity_id", "left")
    settled = per_file.select("entity_id", F.explode(F.arrays_zip("d", _settle("d", "labels").alias("outcome"))).alias("s"))
    settled = settled.select("entity_id", "s.d.version_number", "s.d.new_label", "s.outcome")
    label = F.when(F.col("outcome") == "renamed", F.col("new_label")).otherwise(F.col("version_label"))
    result = v.join(settled, ["entity_id", "version_number"], "left").select(
        "entity_id", "version_number", label.alias("version_label"), F.coalesce("outcome", F.lit("kept")).alias("outcome")
    )
    left = result.where((F.col("outcome") != "dropped") & (F.col("version_label") != ""))
    twice = left.groupBy("entity_id", "version_label").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    conflict = F.col("n").isNotNull() & (F.col("outcome") != "dropped")
    return result.join(twice, ["entity_id", "version_label"], "left").select(
        "entity_id", "version_number", "version_label", "outcome", conflict.alias("conflict")
    )
