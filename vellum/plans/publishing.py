"""Jobs that publish releases and settle version labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import publishing as P
from vellum.operators import versions as V
from vellum.session import new_output_path
from vellum.sources.reports import write_report
from vellum.sources.states import CatalogStates, written
from vellum.sources.tables import Tables

ITEM_COLUMNS = ["item_id", "status", "added", "version_number", "parent_id", "annotations"]


class PublicationError(RuntimeError):
    """Raised before anything becomes current, if the written tables don't show what the release says."""


def publish_release(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Publish the reviewed manifest: new versions, dataset members and moved files.

    The next catalog, version and membership tables are written and checked against the manifest
    before one commit makes them current together. With ``state_dir`` each run starts from the
    last committed state: a run that was stopped changes nothing, and a repeated one finds its
    labels and members in place. Rejected items go to a table of their own.
    """
    t = Tables(spark, tables_dir)
    states = CatalogStates(spark, state_dir or new_output_path(spark, "released-state"))
    entities, versions, members = (
        states.current(name) or getattr(t, name) for name in ("portal_entities", "file_versions", "container_members")
    )
    plan = P.plan_publication(t.release_manifest, entities, versions, members)
    next_tables = P.published_tables(plan, entities, versions, members, F.current_timestamp())
    state = states.write(next_tables)
    stored = [spark.read.parquet(f"{state}/{name}") for name in next_tables]
    issues = P.unpublished_items(plan.items, *stored)
    if found := issues.limit(5).collect():
        raise PublicationError(f"the new state in {state} lacks parts of the release: {found}")
    rejected = plan.items.where("status = 'rejected'").select("item_id")
    t.release_manifest.join(rejected, "item_id", "left_semi").write.parquet(new_output_path(spark, "rejected-items"))
    states.commit(state)
    return plan.items.select(ITEM_COLUMNS)


def compare_releases(spark: SparkSession, tables_dir: str, from_label: str = "release-2023-06", to_label: str = "release-2024-01") -> DataFrame:
    """Release notes between two version labels, also written as JSON and CSV."""
    t = Tables(spark, tables_dir)
    notes = written(P.compare_releases(t.file_versions, t.container_members, t.portal_entities, from_label, to_label), "release-notes")
    write_report(notes, new_output_path(spark, "release-notes-report"))
    return notes.select("dataset_id", "file_id", "change", "from_version", "to_version", "changed_keys")


def resolve_repeated_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle repeated version labels by the curators' decisions and write the remaining history."""
    t = Tables(spark, tables_dir)
    settled = written(V.resolve_repeated_labels(t.file_versions, t.label_decisions), "settled-labels")
    labels = settled.where("outcome != 'dropped'").select("entity_id", "version_number", "version_label")
    history = V.distinct_versions(t.file_versions).drop("version_label").join(labels, ["entity_id", "version_number"])
    history.select(t.file_versions.columns).write.parquet(new_output_path(spark, "settled-history"))
    return settled
