"""Releases: matching staged deliveries to released files, planning and verifying updates.

Released study tables sit in each project's ``tables`` folder and newly delivered copies in
its ``staging`` folder, under perturbed names. Candidate pairs come from equi-joins on
normalised keys and from the length-banded similarity join; only the surviving pairs are
claimed greedily, a bounded number of them per task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.missing import is_blank_value
from vellum.functions.names import match_key, stem_key
from vellum.operators.annotations import entity_annotations
from vellum.operators.matching import candidate_pairs, claim_in_blocks, files_in_folder
from vellum.session import ship_by_value

ship_by_value(__name__)

STRATEGIES = ["exact", "fuzzy", "view_name", "same_id"]


def first_value(entities: DataFrame, keys: list[str], kinds: list[str] | None = None) -> DataFrame:
    """entity_id plus one column per key: the first item (or the scalar) of a filled value."""
    ann = entity_annotations(entities, kinds).where(F.col("key").isin(keys))
    ann = ann.where(~is_blank_value(F.col("is_list"), F.col("vals")))
    wide = ann.groupBy("entity_id").pivot("key", keys).agg(F.first(F.get("vals", 0)))
    return wide


def _claim_cascade(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per release file in id order, its best candidate (strategy, score, staged id) not yet taken."""
    pdf = pdf.sort_values(["release_id", "rank", "score", "staged_id"], ascending=[True, True, False, True])
    claimed, taken, out = set(), set(), []
    for r in pdf.itertuples(index=False):
        if r.release_id in claimed or r.staged_id in taken:
            continue
        claimed.add(r.release_id)
        taken.add(r.staged_id)
        out.append((r.project_id, r.release_id, r.staged_id, STRATEGIES[int(r.rank) - 1], float(r.score)))
    return pd.DataFrame(out, columns=["project_id", "release_id", "staged_id", "strategy", "score"])


def match_release_files(entities: DataFrame, threshold: float = 0.82) -> DataFrame:
    """One-to-one cascade from released study tables to staged ones, per project.

    Each released file, in id order, takes the first untaken staged file by: equal match
    key of the name without extension (a staged file with the same view name first), then
    the best name similarity at or above ``threshold``, then the last staged file with the
    same view name, then the staged file its ``_staging_id`` names. Staged files left over
    are new; released files left over are unmatched.
    Columns: project_id, release_id, staged_id, strategy, score.
    """
    rel = files_in_folder(entities, "tables")
    stg = files_in_folder(entities, "staging")
    meta = first_value(entities, ["viewName", "_staging_id"], ["file"])
    rel = rel.join(meta, "entity_id", "left").select(
        "project_id", F.col("entity_id").alias("release_id"), "name", F.col("viewName").alias("view"), F.col("_staging_id").alias("sid")
    )
    stg = stg.join(meta.select("entity_id", "viewName"), "entity_id", "left").select(
        "project_id", F.col("entity_id").alias("staged_id"), F.col("name").alias("sname"), F.col("viewName").alias("sview")
    )
    exact = (
        rel.withColumn("k", stem_key(F.col("name")))
        .join(stg.withColumn("k", stem_key(F.col("sname"))), ["project_id", "k"])
        .select(
            "project_id",
            "release_id",
            "staged_id",
            F.lit(1).alias("rank"),
            F.when(F.col("view") == F.col("sview"), 1.0).otherwise(0.999).alias("score"),
        )
    )
    fuzzy = candidate_pairs(
        rel.select(F.col("release_id").alias("id"), match_key(F.col("name")).alias("key"), "project_id"),
        stg.select(F.col("staged_id").alias("id"), match_key(F.col("sname")).alias("key"), "project_id"),
        "project_id",
        threshold,
    ).select("project_id", F.col("left_id").alias("release_id"), F.col("right_id").alias("staged_id"), F.lit(2).alias("rank"), "score")
    by_view = (
        rel.where(F.col("view").isNotNull())
        .join(
            stg.where(F.col("sview").isNotNull())
            .groupBy("project_id", F.col("sview").alias("view"))
            .agg(F.max("staged_id").alias("staged_id")),
            ["project_id", "view"],
        )
        .select("project_id", "release_id", "staged_id", F.lit(3).alias("rank"), F.lit(0.0).alias("score"))
    )
    same_id = (
        rel.where(F.col("sid").isNotNull())
        .join(stg.select("project_id", "staged_id", F.col("staged_id").cast("string").alias("sid")), ["project_id", "sid"])
        .select("project_id", "release_id", "staged_id", F.lit(4).alias("rank"), F.lit(0.0).alias("score"))
    )
    edges = exact.unionByName(fuzzy).unionByName(by_view).unionByName(same_id)
    claimed = claim_in_blocks(
        edges, "release_id", "staged_id", _claim_cascade, "project_id bigint, release_id bigint, staged_id bigint, strategy string, score double"
    )
    unmatched = rel.select("project_id", "release_id").join(claimed.select("release_id"), "release_id", "left_anti").select(
        "project_id", "release_id", F.lit(None).cast("bigint").alias("staged_id"), F.lit("unmatched").alias("strategy"), F.lit(None).cast("double").alias("score")
    )
    new = stg.select("project_id", "staged_id").join(claimed.select("staged_id"), "staged_id", "left_anti").select(
        "project_id", F.lit(None).cast("bigint").alias("release_id"), "staged_id", F.lit("new").alias("strategy"), F.lit(None).cast("double").alias("score")
    )
    return claimed.unionByName(unmatched).unionByName(new).withColumn("score", F.round("score", 4))


def form_key(name: Column) -> Column:
    """Letters and digits of a lower-cased name without extension and trailing counter."""
    stem = F.regexp_replace(F.lower(F.regexp_replace(name, r"\.[^.]*$", "")), r"[_\- ]*\d+$", "")
    return F.regexp_replace(stem, r"[^a-z0-9]", "")


def _resolve_forms(files: DataFrame, forms: DataFrame) -> DataFrame:
    """Each file's form: the first form (by name) with an equal key, else one whose key its key contains.

    ``files``: entity_id, project_id, name. ``forms``: form_name, fkey. Containment is
    found without pairing every file with every form: both sides are blocked on their
    keys' first four characters (or the whole key, if shorter) occurring in the file key. A file
    without a form stands for itself, under its own key.
    """
    fk = files.withColumn("key", form_key(F.col("name")))
    equal = fk.join(forms, fk.key == forms.fkey).select("entity_id", "form_name", F.lit(1).alias("how"))
    grams = fk.select("entity_id", "key", F.explode(F.sequence(F.lit(1), F.greatest(F.length("key"), F.lit(1)))).alias("i")).select(
        "entity_id", "key", F.explode(F.array(*[F.substring("key", F.col("i"), F.lit(n)) for n in range(1, 5)])).alias("g")
    ).distinct()
    fg = forms.where(F.length("fkey") > 0).select("form_name", "fkey", F.substring("fkey", 1, 4).alias("g"))
    contains = grams.join(fg, "g").where(F.col("key").contains(F.col("fkey"))).select("entity_id", "form_name", F.lit(2).alias("how"))
    best = equal.unionByName(contains).groupBy("entity_id").agg(F.min(F.struct("how", "form_name")).alias("b"))
    return files.join(best, "entity_id", "left").select(
        "entity_id", "project_id", "name", F.coalesce(F.col("b.form_name"), F.nullif(form_key(F.col("name")), F.lit("")), F.col("name")).alias("form_name")
    )


def reconcile_three_way(entities: DataFrame, local: DataFrame | None = None) -> DataFrame:
    """Resolve staged, released and (optionally) local file listings to form names.

    Forms are the view names of released tables (else their name keys). Per project and
    form: ``matched`` when both a staged (or, with no staged files in the project, a local)
    and a released file resolve to it, ``new_only`` without a released one, ``no_staging``
    with only a released one. The last file (highest id) per form and side wins.
    ``local``: entity_id, project_id, name.
    Columns: project_id, form_name, status, release_id, staged_id, local_id.
    """
    rel = files_in_folder(entities, "tables").select("entity_id", "project_id", "name")
    stg = files_in_folder(entities, "staging").select("entity_id", "project_id", "name")
    views = first_value(entities, ["viewName"], ["file"])
    forms = (
        rel.join(views, "entity_id", "left")
        .select(F.coalesce(F.col("viewName"), F.regexp_replace(F.col("name"), r"\.[^.]*$", "")).alias("form_name"))
        .withColumn("fkey", form_key(F.col("form_name")))
        .groupBy("fkey")
        .agg(F.min("form_name").alias("form_name"))
    )

    def last(files: DataFrame, name: str) -> DataFrame:
        return _resolve_forms(files, forms).groupBy("project_id", "form_name").agg(F.max("entity_id").alias(name))

    delivered = last(stg, "staged_id").withColumn("local_id", F.lit(None).cast("bigint"))
    if local is not None:
        alone = local.select("entity_id", "project_id", "name").join(stg.select("project_id").distinct(), "project_id", "left_anti")
        delivered = delivered.unionByName(last(alone, "local_id"), allowMissingColumns=True)
    j = last(rel, "release_id").join(delivered, ["project_id", "form_name"], "full_outer")
    found = F.coalesce("staged_id", "local_id").isNotNull()
    status = F.when(F.col("release_id").isNotNull() & found, "matched").when(found, "new_only").otherwise("no_staging")
    return j.select("project_id", "form_name", status.alias("status"), "release_id", "staged_id", "local_id")


def plan_release(entities: DataFrame, members: DataFrame, matches: DataFrame, local: DataFrame | None = None) -> DataFrame:
    """Route every staged file: a new version of its released file, an annotation-only update, or a new file.

    A matched staged file whose released file is a dataset member updates it: from the
    staged content when the MD5 differs (or from the latest local file of the project with the
    same match key, when one is listed), else annotations only. Unmatched staged files are new:
    moved into the project's ``tables`` folder under their name and added to the dataset
    that holds most of that folder's files.
    ``local``: project_id, entity_id (later files have higher ones), name, path.
    Columns: staged_id, release_id, action, source, target_parent_id, target_name, dataset_id.
    """
    files = entities.where(F.col("kind") == "file").select("entity_id", "name", "parent_id", "content_md5")
    edges = members.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("release_id")).distinct()
    ds = entities.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("dataset_id"))
    edges = edges.join(ds, "dataset_id", "left_semi")
    m = matches.where(F.col("staged_id").isNotNull()).select("project_id", "release_id", "staged_id")
    no_local = F.lit(None).cast("string").alias("local_path")
    st = files.select(F.col("entity_id").alias("staged_id"), F.col("name").alias("sname"), F.col("content_md5").alias("smd5"))
    rl = files.select(F.col("entity_id").alias("release_id"), F.col("parent_id").alias("rparent"), F.col("content_md5").alias("rmd5"))
    home = edges.groupBy("release_id").agg(F.min("dataset_id").alias("dataset_id"))
    j = m.join(st, "staged_id").join(rl, "release_id", "left").join(home, "release_id", "left")
    if local is not None:
        found = local.groupBy("project_id", match_key(F.col("name")).alias("key")).agg(F.max_by("path", "entity_id").alias("local_path"))
        j = j.withColumn("key", match_key(F.col("sname"))).join(found, ["project_id", "key"], "left")
    else:
        j = j.select("*", no_local)
    existing = j.where(F.col("release_id").isNotNull() & F.col("dataset_id").isNotNull())
    differs = ~F.coalesce(F.col("smd5") == F.col("rmd5"), F.lit(False))
    upd = existing.select(
        "staged_id",
        "release_id",
        F.when(F.col("local_path").isNotNull(), "new_version").when(differs, "new_version").otherwise("annotation_only").alias("action"),
        F.when(F.col("local_path").isNotNull(), F.concat(F.lit("local:"), "local_path"))
        .when(differs, F.lit("staging"))
        .otherwise(F.lit("annotations"))
        .alias("source"),
        F.col("rparent").alias("target_parent_id"),
        F.col("sname").alias("target_name"),
        "dataset_id",
    )
    tables = entities.where((F.col("kind") == "folder") & (F.col("name") == "tables")).select(
        F.col("entity_id").alias("tables_id"), F.col("parent_id").alias("project_id")
    )
    in_tables = files.select(F.col("entity_id").alias("release_id"), F.col("parent_id").alias("tables_id")).join(tables, "tables_id")
    main_ds = (
        in_tables.join(edges, "release_id")
        .groupBy("project_id", "dataset_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("project_id")
        .agg(F.max_by("dataset_id", F.struct("n", -F.col("dataset_id"))).alias("dataset_id"))
    )
    staged_all = matches.where(F.col("staged_id").isNotNull()).select("project_id", "staged_id")
    matched_existing = existing.select("staged_id")
    new = (
        staged_all.join(matched_existing, "staged_id", "left_anti")
        .join(st, "staged_id")
        .join(tables, "project_id", "left")
        .join(main_ds, "project_id", "left")
        .select(
            "staged_id",
            F.lit(None).cast("bigint").alias("release_id"),
            F.lit("new_file").alias("action"),
            F.lit("staging").alias("source"),
            F.col("tables_id").alias("target_parent_id"),
            F.col("sname").alias("target_name"),
            "dataset_id",
        )
    )
    return upd.unionByName(new)


def verify_release(expected: DataFrame, entities: DataFrame, versions: DataFrame, members: DataFrame) -> DataFrame:
    """Check expected files: they exist, their latest version carries the label, parent and membership hold.

    ``expected``: file_id, label, parent_id, dataset_id (all but the first may be null to skip a check).
    Columns: those of ``expected``, issues (array of issue codes, empty when all checks pass), n_issues;
    one row per expected row.
    """
    latest = versions.groupBy("entity_id").agg(F.max_by("version_label", "version_number").alias("latest_label"))
    ents = entities.select(F.col("entity_id").alias("file_id"), F.col("parent_id").alias("actual_parent"), F.lit(True).alias("exists"))
    edges = members.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("file_id")).distinct().withColumn(
        "member", F.lit(True)
    )
    j = (
        expected.join(ents, "file_id", "left")
        .join(latest.withColumnRenamed("entity_id", "file_id"), "file_id", "left")
        .join(edges, ["dataset_id", "file_id"], "left")
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("exists").isNull(), F.lit("missing")),
            F.when(F.col("label").isNotNull() & ~F.coalesce(F.col("latest_label") == F.col("label"), F.lit(False)), F.lit("label")),
            F.when(
                F.col("parent_id").isNotNull() & ~F.coalesce(F.col("actual_parent") == F.col("parent_id"), F.lit(False)),
                F.lit("parent"),
            ),
            F.when(F.col("dataset_id").isNotNull() & F.col("member").isNull(), F.lit("membership")),
        )
    )
    return j.select(*expected.columns, issues.alias("issues"), F.size(issues).cast("int").alias("n_issues"))


TITLE_KEYS = ["title", "alternateName", "viewName", "recordCount"]


def restore_from_backup(current: DataFrame, backup: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Take lost metadata from an older annotation snapshot by ranked title matches.

    ``current``: entity_id, title, alternateName, viewName, recordCount.
    ``backup``: snapshot_ord (later is newer), annotations, title, alternateName, viewName,
    recordCount. Lookups, best first: (title, alternate name) and (title, view), both
    taking the newest snapshot row of the key; then title with an equal record count; then
    the oldest snapshot row with the same title. Every lookup side is reduced to one row
    per key before the join, so a common title never pairs many rows with many. Columns named
    in ``within`` must be equal in every lookup.
    Columns: entity_id, rank, match, annotations (null when nothing matched).
    """
    b = backup.where(F.col("title").isNotNull())

    def lookup(keys: list[str], rank: int, label: str, newest: bool) -> DataFrame:
        keys = [*(within or []), *keys]
        src = b.where(F.array_compact(F.array(*[F.col(k) for k in keys])) == F.array(*[F.col(k) for k in keys]))
        pick = F.max_by if newest else F.min_by
        one = src.groupBy(*keys).agg(pick("annotations", "snapshot_ord").alias("annotations"))
        return current.join(one, keys).select("entity_id", F.lit(rank).alias("rank"), F.lit(label).alias("match"), "annotations")

    hits = (
        lookup(["title", "alternateName"], 1, "title_alternate_name", True)
        .unionByName(lookup(["title", "viewName"], 2, "title_view", True))
        .unionByName(lookup(["title", "recordCount"], 3, "title_record_count", True))
        .unionByName(lookup(["title"], 4, "title", False))
    )
    best = hits.groupBy("entity_id").agg(F.min(F.struct("rank", "match", "annotations")).alias("h"))
    return current.select("entity_id").join(best, "entity_id", "left").select(
        "entity_id", F.col("h.rank").alias("rank"), F.coalesce(F.col("h.match"), F.lit("none")).alias("match"), F.col("h.annotations").alias("annotations")
    )
