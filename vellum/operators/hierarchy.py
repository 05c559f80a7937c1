"""The folder tree and membership graph: ancestors, scopes, moves and folder renames.

Ancestors are resolved by pointer doubling: every entity keeps a pointer to an ancestor,
and each round replaces it with that ancestor's own pointer, so a chain of depth d is
resolved in about log2(d) joins. Each round's state is checkpointed to the session's
checkpoint folder, which keeps the lineage short and lets a lost executor recompute only
the current round. Chains that reach a missing parent stop there; a chain that meets an
ancestor twice is a cycle. Resolved entities are set aside and only looked up from then on.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import checkpoint_dir

MAX_ROUNDS = 64  # doubling rounds, enough for any depth


def resolve_ancestors(entities: DataFrame) -> DataFrame:
    """Per non-root entity: root_id (null for a missing parent or a cycle), depth, rel_path, ancestors.

    ``rel_path`` is the names below the root down to the entity joined with ``/``;
    ``ancestors`` lists ancestor ids from the parent upwards (root included).
    """
    spark = entities.sparkSession
    checkpoint_dir(spark)
    nodes = entities.select("entity_id", "parent_id", "name")
    ids = nodes.select(F.col("entity_id").alias("anc"), F.col("parent_id").alias("anc_parent"))
    state = nodes.where(F.col("parent_id").isNotNull()).select(
        "entity_id",
        F.col("parent_id").alias("anc"),
        F.lit(1).alias("depth"),
        F.col("name").alias("rel_path"),
        F.array(F.col("parent_id")).alias("ancestors"),
    )
    known = ids.withColumn("__k", F.lit(True))
    out = None
    for _ in range(MAX_ROUNDS):
        tagged = (
            state.join(known, "anc", "left")
            .withColumn(
                "status",
                F.when(F.col("__k").isNull(), "missing")
                .when(F.col("anc_parent").isNull(), "root")
                .when(F.size(F.array_distinct("ancestors")) < F.size("ancestors"), "cycle")
                .otherwise("open"),
            )
            .drop("__k", "anc_parent")
            .checkpoint()
        )
        open_rows = tagged.where(F.col("status") == "open").drop("status")
        closed = tagged.where(F.col("status") != "open")
        out = closed if out is None else out.unionByName(closed)
        if open_rows.isEmpty():
            break
        jump = out.drop("status").unionByName(open_rows).select(
            F.col("entity_id").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("depth").alias("d2"),
            F.col("rel_path").alias("r2"),
            F.col("ancestors").alias("a2"),
        )
        state = open_rows.join(jump, "anc").select(
            "entity_id",
            F.col("anc2").alias("anc"),
            (F.col("depth") + F.col("d2")).alias("depth"),
            F.concat_ws("/", "r2", "rel_path").alias("rel_path"),
            F.concat("ancestors", "a2").alias("ancestors"),
        )
    return out.select(
        "entity_id",
        F.when(F.col("status") == "root", F.col("anc")).alias("root_id"),
        "status",
        F.when(F.col("status") == "root", F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("status") == "root", F.col("rel_path")).alias("rel_path"),
        "ancestors",
    )


def walk_hierarchy(entities: DataFrame) -> DataFrame:
    """Files and folders with their owning project, depth and path below it."""
    anc = resolve_ancestors(entities)
    kinds = entities.select("entity_id", "kind")
    projects = entities.where(F.col("kind") == "project").select(F.col("entity_id").alias("root_id")).withColumn(
        "__p", F.lit(True)
    )
    j = anc.join(kinds, "entity_id").where(F.col("kind").isin("file", "folder")).join(projects, "root_id", "left")
    j = j.where(F.col("__p").isNotNull() | F.col("status").isin("missing", "cycle"))
    return j.select(
        "entity_id",
        F.when(F.col("__p"), F.col("root_id")).alias("project_id"),
        F.when(F.col("__p"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("__p"), F.col("rel_path")).alias("rel_path"),
    )


def select_collection_scope(members: DataFrame, entities: DataFrame) -> DataFrame:
    kinds = entities.select("entity_id", "kind")
    edges = members.select("container_id", "member_id").distinct()
    coll = kinds.where(F.col("kind") == "collection").select(F.col("entity_id").alias("collection_id"))
    ds = kinds.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("dataset_id"))
    fl = kinds.where(F.col("kind") == "file").select(F.col("entity_id").alias("file_id"))
    c2d = edges.select(F.col("container_id").alias("collection_id"), F.col("member_id").alias("dataset_id")).join(
        coll, "collection_id", "left_semi"
    ).join(ds, "dataset_id", "left_semi")
    d2f = edges.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("file_id")).join(
        ds, "dataset_id", "left_semi"
    ).join(fl, "file_id", "left_semi")
    return c2d.join(d2f, "dataset_id", "left").select("collection_id", "dataset_id", "file_id").distinct()


def dataset_file_counts(entities: DataFrame, members: DataFrame) -> DataFrame:
    ds = entities.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("dataset_id"))
    fl = entities.where(F.col("kind") == "file").select(F.col("entity_id").alias("member_id"))
    counts = (
        members.select(F.col("container_id").alias("dataset_id"), "member_id")
        .distinct()
        .join(fl, "member_id", "left_semi")
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ds.join(counts, "dataset_id", "left").select("dataset_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_files"))


def plan_moves(entities: DataFrame, sources: list[int], target: int) -> DataFrame:
    """Files anywhere below the source folders re-parented to ``target`` (a folder or project)."""
    spark = entities.sparkSession
    target_ok = entities.where((F.col("entity_id") == target) & F.col("kind").isin("folder", "project")).limit(1).count()
    if not target_ok or not sources:
        return spark.createDataFrame([], "entity_id bigint, old_parent_id bigint, new_parent_id bigint")
    anc = resolve_ancestors(entities)
    src = F.array(*[F.lit(int(s)).cast("bigint") for s in sources])
    files = entities.where(F.col("kind") == "file").select("entity_id", "parent_id")
    below = anc.where(F.arrays_overlap("ancestors", src)).select("entity_id")
    return (
        files.join(below, "entity_id", "left_semi")
        .where(F.col("parent_id").isNull() | (F.col("parent_id") != F.lit(target)))
        .select("entity_id", F.col("parent_id").alias("old_parent_id"), F.lit(int(target)).cast("bigint").alias("new_parent_id"))
    )


def glob_to_regex(glob: str) -> str:
    """Case-sensitive full-match regex for a glob with * (any run) and ? (one character)."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def plan_folder_renames(
    entities: DataFrame, members: DataFrame, collection_id: int, glob: str = "*", template: str = "{folder}_{project}"
) -> DataFrame:
    kinds = entities.select("entity_id", "kind", "name", "parent_id")
    datasets = members.where(F.col("container_id") == collection_id).select(F.col("member_id").alias("entity_id"))
    projects = (
        kinds.where(F.col("kind") == "dataset")
        .join(datasets, "entity_id", "left_semi")
        .select(F.col("parent_id").alias("project_id"))
        .where(F.col("project_id").isNotNull())
        .distinct()
        .join(kinds.where(F.col("kind") == "project").select(F.col("entity_id").alias("project_id"), F.col("name").alias("project")), "project_id")
    )
    folders = kinds.where(F.col("kind") == "folder").select("entity_id", F.col("parent_id").alias("project_id"), "name")
    j = folders.join(projects, "project_id")
    new_name = F.lit(template)
    new_name = F.replace(new_name, F.lit("{folder}"), F.col("name"))
    new_name = F.replace(new_name, F.lit("{project}"), F.col("project"))
    new_name = F.regexp_replace(new_name, " ", "_")
    match = F.col("name").rlike(glob_to_regex(glob))
    return j.select(
        "entity_id",
        "project_id",
        F.when(match, new_name).alias("new_name"),
        F.when(~match, "skipped").when(F.col("name") == new_name, "already_renamed").otherwise("renamed").alias("status"),
    )
