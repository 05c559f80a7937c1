"""Publishing reviewed releases, and comparing the versions of two releases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.documents import cleaned, comparable, no_entries, patched
from vellum.functions.jsonvalue import parse_entries
from vellum.operators.changes import document_json
from vellum.operators.versions import distinct_versions
from vellum.sources.states import written


@dataclass(frozen=True)
class Publication:
    """What a release does. ``items``: each manifest item's outcome. ``updates``: one row per
    published file, with its new parent, path, annotations and version."""

    items: DataFrame
    updates: DataFrame


def _ids(entities: DataFrame, kind: str, *more: Column) -> DataFrame:
    return entities.where(F.col("kind") == kind).select(F.col("entity_id").alias(f"{kind}_id"), *more)


def _judged_items(manifest: DataFrame, entities: DataFrame, members: DataFrame) -> DataFrame:
    """Manifest items with their cleaned document, whether they are valid and whether they add a member."""
    files = _ids(entities, "file", F.lit(True).alias("is_file"))
    datasets = _ids(entities, "dataset", F.lit(True).alias("is_dataset"))
    edges = members.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("file_id"), F.lit(True).alias("is_member"))
    found = manifest.join(files, "file_id", "left").join(datasets, "dataset_id", "left").join(edges.distinct(), ["dataset_id", "file_id"], "left")
    valid = F.col("is_file").isNotNull() & F.col("is_dataset").isNotNull() & F.col("document").isNotNull()
    return found.withColumn("document", parse_entries(F.col("annotations"))).select(
        "item_id",
        "file_id",
        "dataset_id",
        "folder_id",
        F.nullif("version_label", F.lit("")).alias("label"),
        F.when(valid, cleaned(F.col("document"))).alias("document"),
        valid.alias("valid"),
        (valid & F.col("is_member").isNull()).alias("added"),
    )


def plan_publication(manifest: DataFrame, entities: DataFrame, versions: DataFrame, members: DataFrame) -> Publication:
    """Decide what every item of a reviewed manifest does to its file and dataset.

    An item without a file, a dataset or a readable document is rejected. Of a file's other items
    the one with the highest id updates the file, unless the file has a version with the item's
    label already, or nothing would change. With a label, the item's document becomes a new
    version; without one, its keys are patched into the stored document.
    """
    items = written(_judged_items(manifest, entities, members), "manifest-items")
    last = items.where("valid").groupBy("file_id").agg(F.max("item_id").alias("item_id"))
    top = versions.groupBy(F.col("entity_id").alias("file_id")).agg(F.max("version_number").alias("top"))
    labelled = versions.select(F.col("entity_id").alias("file_id"), F.col("version_label").alias("label"), F.lit(True).alias("has_label")).distinct()
    stored = _ids(entities, "file", "name", "parent_id", "path", F.col("annotations").alias("stored"), parse_entries(F.col("annotations")).alias("entries"))
    folders = _ids(entities, "folder", F.col("path").alias("folder_path"), F.lit(True).alias("is_folder"))
    chosen = (
        items.join(last, ["file_id", "item_id"], "left_semi")
        .join(stored, "file_id")
        .join(top, "file_id", "left")
        .join(labelled, ["file_id", "label"], "left")
        .join(folders, "folder_id", "left")
    )
    new = F.when(F.col("label").isNotNull(), F.col("document")).otherwise(patched(F.col("entries"), F.col("document")))
    chosen = written(chosen.withColumn("new", new), "manifest-updates")
    same = comparable(F.col("new")) == comparable(F.coalesce("entries", no_entries()))
    chosen = chosen.withColumn("updated", ~(F.col("has_label").isNotNull() | (~F.col("added") & same)))
    moved = F.col("added") & F.col("is_folder").isNotNull()
    updates = chosen.select(
        "file_id",
        "item_id",
        "label",
        "updated",
        F.when(F.col("updated") & F.col("label").isNotNull(), F.coalesce("top", F.lit(0)) + 1).cast("int").alias("version_number"),
        F.when(moved, F.col("folder_id")).otherwise(F.col("parent_id")).alias("parent_id"),
        F.when(moved, F.concat_ws("/", "folder_path", "name")).otherwise(F.col("path")).alias("path"),
        F.when(F.col("updated"), document_json(F.col("new"))).otherwise(F.col("stored")).alias("annotations"),
    )
    updates = written(updates, "file-updates")
    of_file = updates.select("file_id", F.col("item_id").alias("by"), "updated", "version_number", "parent_id", "annotations")
    outcome = F.when(F.col("item_id") != F.col("by"), "superseded").when(F.col("updated"), "updated").otherwise("skipped")
    settled = items.where("valid").join(of_file, "file_id").select(
        "item_id",
        "file_id",
        "dataset_id",
        "label",
        outcome.alias("status"),
        "added",
        F.when(outcome == "updated", F.col("version_number")).alias("version_number"),
        "parent_id",
        "annotations",
    )
    rejected = items.where("not valid").select("item_id", "file_id", "dataset_id", "label", F.lit("rejected").alias("status"))
    return Publication(written(settled.unionByName(rejected, allowMissingColumns=True), "published-items"), updates)


def published_tables(plan: Publication, entities: DataFrame, versions: DataFrame, members: DataFrame, stamp: Column) -> dict[str, DataFrame]:
    """The catalog, version and membership tables after a publication."""
    changes = plan.updates.select(F.col("file_id").alias("entity_id"), F.struct("updated", "version_number", "parent_id", "path", "annotations").alias("u"))
    joined = entities.join(changes, "entity_id", "left")
    changed = F.coalesce("u.updated", F.lit(False)) | ~F.col("parent_id").eqNullSafe(F.col("u.parent_id"))
    new = {
        "parent_id": F.col("u.parent_id"),
        "path": F.col("u.path"),
        "annotations": F.col("u.annotations"),
        "version_number": F.coalesce("u.version_number", "version_number"),
        "modified_on": F.when(changed, stamp).otherwise(F.col("modified_on")),
    }
    catalog = joined.select(*[F.when(F.col("u").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in entities.columns])
    content = entities.select("entity_id", "content_size", "content_md5")
    created = plan.updates.where("version_number is not null").select(
        F.col("file_id").alias("entity_id"), "version_number", F.col("label").alias("version_label"), "annotations", stamp.alias("modified_on")
    )
    history = versions.unionByName(created.join(content, "entity_id"), allowMissingColumns=True)
    joining = plan.items.where("added").select(F.col("dataset_id").alias("container_id"), F.col("file_id").alias("member_id")).distinct()
    edges = members.unionByName(joining.withColumn("added_on", stamp), allowMissingColumns=True)
    return {"portal_entities": catalog, "file_versions": history, "container_members": edges}


def unpublished_items(items: DataFrame, entities: DataFrame, versions: DataFrame, members: DataFrame) -> DataFrame:
    """Items whose outcome the given tables don't show: file in its dataset and folder, its version there."""
    found = items.where("status != 'rejected'")
    edges = members.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("file_id"))
    kept = entities.select(F.col("entity_id").alias("file_id"), F.col("parent_id").alias("kept_parent"), F.col("annotations").alias("kept_annotations"))
    made = versions.select(F.col("entity_id").alias("file_id"), "version_number", F.col("version_label").alias("label"))
    placed = found.join(kept, "file_id", "left").where(
        ~(F.col("parent_id").eqNullSafe(F.col("kept_parent")) & F.col("annotations").eqNullSafe(F.col("kept_annotations")))
    )
    missing = [
        found.join(edges, ["dataset_id", "file_id"], "left_anti").select("item_id", F.lit("membership").alias("issue")),
        found.where("version_number is not null").join(made, ["file_id", "version_number", "label"], "left_anti").select("item_id", F.lit("version").alias("issue")),
        placed.select("item_id", F.lit("catalog").alias("issue")),
    ]
    return missing[0].unionByName(missing[1]).unionByName(missing[2])


def compare_releases(versions: DataFrame, members: DataFrame, entities: DataFrame, from_label: str, to_label: str) -> DataFrame:
    """How each dataset's files changed between the versions that carry two labels.

    A change is ``added``, ``removed``, ``content``, ``annotations`` or ``same``; ``changed_keys``
    names the annotation keys whose values differ.
    """
    version = F.struct("version_number", "content_md5", parse_entries(F.col("annotations")).alias("entries"))

    def labelled(label: str, name: str) -> DataFrame:
        found = distinct_versions(versions).where(F.col("version_label") == label)
        return found.groupBy(F.col("entity_id").alias("file_id")).agg(F.max_by(version, "version_number").alias(name))

    files = labelled(from_label, "old").join(labelled(to_label, "new"), "file_id", "full")
    old, new = (F.coalesce(f"{side}.entries", no_entries()) for side in ("old", "new"))
    files = files.select("file_id", "old", "new", comparable(old).alias("a"), comparable(new).alias("b"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array_union(F.array_except("a", "b")["key"], F.array_except("b", "a")["key"])
    files = files.select(
        "file_id",
        F.col("old.version_number").alias("from_version"),
        F.col("new.version_number").alias("to_version"),
        (F.col("old.content_md5") != F.col("new.content_md5")).alias("other_content"),
        F.when(both, F.array_sort(differing)).otherwise(F.array().cast("array<string>")).alias("changed_keys"),
    )
    change = (
        F.when(F.col("from_version").isNull(), "added")
        .when(F.col("to_version").isNull(), "removed")
        .when(F.col("other_content"), "content")
        .when(F.size("changed_keys") > 0, "annotations")
        .otherwise("same")
    )
    edges = members.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("file_id")).distinct()
    edges = edges.join(_ids(entities, "dataset"), "dataset_id", "left_semi").join(_ids(entities, "file"), "file_id", "left_semi")
    return edges.join(files, "file_id").select("dataset_id", "file_id", change.alias("change"), "from_version", "to_version", "changed_keys")
