"""Matching released files to staged deliveries and merging their annotation layers.

Candidates are joined on the project and a geometric length band, and must share enough
letters (lossless bounds for the similarity threshold) before the similarity UDF scores them.
The surviving pairs are claimed greedily, in blocks of a bounded number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.jsonvalue import value_json
from vellum.functions.missing import is_blank_value
from vellum.functions.names import match_key, stem_key
from vellum.functions.similarity import length_band, length_bound_ok, letters, shared_letters_ok, similarity_ratio
from vellum.operators.annotations import apply_class_template, entity_annotations
from vellum.session import ship_by_value
from vellum.sources.states import written

ship_by_value(__name__)

PAIRS_PER_TASK = 1_000_000


def files_in_folder(entities: DataFrame, folder_name: str) -> DataFrame:
    """Files whose parent folder has the given name: entity_id, name, project_id (the folder's parent)."""
    folders = entities.where((F.col("kind") == "folder") & (F.col("name") == folder_name)).select(
        F.col("entity_id").alias("parent_id"), F.col("parent_id").alias("project_id")
    )
    return entities.where(F.col("kind") == "file").select("entity_id", "name", "parent_id").join(folders, "parent_id")


def attach_record_counts(counts: DataFrame, entities: DataFrame) -> DataFrame:
    """recordCount as a one-element list of the count's text, with the stored value and a change flag."""
    files = counts.where(F.col("file_id").isNotNull()).select(F.col("file_id").alias("entity_id"), "n_rows")
    stored = entity_annotations(entities, ["file"]).where(F.col("key") == "recordCount").select(
        "entity_id", value_json(F.col("is_list"), F.col("vals"), F.col("types")).alias("previous_json")
    )
    j = files.join(stored, "entity_id", "left")
    new = F.array(F.col("n_rows").cast("string"))
    new_json = F.concat(F.lit('["'), F.col("n_rows").cast("string"), F.lit('"]'))
    return j.select(
        "entity_id",
        new.alias("recordCount"),
        "previous_json",
        F.coalesce(F.col("previous_json") != new_json, F.lit(True)).alias("changed"),
    )


def seed_common_fields(entities: DataFrame, members: DataFrame, fields: list[str]) -> DataFrame:
    """Copy the first filled value of shared fields in a dataset (member files by id) into blank slots."""
    ds = entities.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("dataset_id"))
    fl = entities.where(F.col("kind") == "file").select("entity_id")
    edges = (
        members.select(F.col("container_id").alias("dataset_id"), F.col("member_id").alias("entity_id"))
        .distinct()
        .join(ds, "dataset_id", "left_semi")
        .join(fl, "entity_id", "left_semi")
    )
    ann = entity_annotations(entities, ["file"]).where(F.col("key").isin(fields))
    filled = ann.where(~is_blank_value(F.col("is_list"), F.col("vals"))).select(
        "entity_id", F.col("key").alias("field"), value_json(F.col("is_list"), F.col("vals"), F.col("types")).alias("vj")
    )
    donors = edges.join(filled, "entity_id").groupBy("dataset_id", "field").agg(
        F.min_by("vj", "entity_id").alias("value_json")
    )
    slots = edges.withColumn("field", F.explode(F.array(*[F.lit(x) for x in fields])))
    blank = slots.join(filled.select("entity_id", "field"), ["entity_id", "field"], "left_anti")
    return blank.join(donors, ["dataset_id", "field"]).select("dataset_id", "entity_id", "field", "value_json")


def merge_annotation_layers(entities: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Per released table file and key: the first filled layer of release, staging, template."""
    release = files_in_folder(entities, "tables").withColumn("stem", stem_key(F.col("name")))
    staged = files_in_folder(entities, "staging").withColumn("stem", stem_key(F.col("name")))
    pick = staged.groupBy("project_id", "stem").agg(F.min("entity_id").alias("staged_id"))
    pairs = release.join(pick, ["project_id", "stem"], "left").select("entity_id", "staged_id")
    ann = entity_annotations(entities, ["file"]).select("entity_id", "key", "is_list", "vals", "types")
    rel = ann.join(pairs.select("entity_id"), "entity_id", "left_semi").withColumn("layer_no", F.lit(1))
    stg = (
        pairs.where(F.col("staged_id").isNotNull())
        .join(ann.withColumnRenamed("entity_id", "staged_id"), "staged_id")
        .drop("staged_id")
        .withColumn("layer_no", F.lit(2))
    )
    tpl = (
        apply_class_template(entities.join(pairs.select("entity_id"), "entity_id", "left_semi"), schema_fields)
        .where(F.col("is_default"))
        .select("entity_id", F.col("field").alias("key"), "is_list", "vals", "types")
        .withColumn("layer_no", F.lit(3))
    )
    layers = rel.unionByName(stg).unionByName(tpl)
    layers = layers.withColumn("filled", ~is_blank_value(F.col("is_list"), F.col("vals")))
    best = layers.groupBy("entity_id", "key").agg(
        F.min(F.when(F.col("filled"), F.struct("layer_no", "is_list", "vals", "types"))).alias("w")
    )
    names = F.element_at(F.array(F.lit("release"), F.lit("staging"), F.lit("template")), F.col("w.layer_no"))
    return best.select(
        "entity_id",
        "key",
        F.when(F.col("w").isNotNull(), names).otherwise("none").alias("layer"),
        value_json(F.col("w.is_list"), F.col("w.vals"), F.col("w.types")).alias("value_json"),
    )


def candidate_pairs(left: DataFrame, right: DataFrame, by: str, threshold: float, ascending: bool = False) -> DataFrame:
    """Scored pairs (left_id, right_id, score >= threshold) sharing ``by``, via length bands.

    With ``ascending``, only pairs whose left id is the smaller one are scored.

    Inputs: (id, key, by). Each right row is copied into its own band and both neighbours;
    a left row meets each right row within the length bound in exactly one band.
    """
    lb = left.withColumn("letters", letters(F.col("key"))).withColumn("band", length_band(F.length("key"), threshold))
    rb = right.withColumn("letters", letters(F.col("key"))).withColumn("band0", length_band(F.length("key"), threshold)).withColumn(
        "band", F.explode(F.array(F.col("band0") - 1, F.col("band0"), F.col("band0") + 1))
    ).drop("band0")
    l2 = lb.select(F.col("id").alias("left_id"), F.col("key").alias("lkey"), F.col("letters").alias("l_letters"), by, "band")
    r2 = rb.select(F.col("id").alias("right_id"), F.col("key").alias("rkey"), F.col("letters").alias("r_letters"), by, "band")
    j = l2.join(r2, [by, "band"]).where(length_bound_ok(F.col("lkey"), F.col("rkey"), threshold))
    j = j.where(shared_letters_ok(F.col("l_letters"), F.col("r_letters"), threshold)).drop("l_letters", "r_letters")
    j = j.where(F.col("left_id") < F.col("right_id")) if ascending else j
    keys = j.select("lkey", "rkey").distinct().withColumn("score", similarity_ratio("lkey", "rkey"))
    return (
        j.join(keys, ["lkey", "rkey"])
        .where(F.col("score") >= threshold)
        .select(by, "left_id", "right_id", "score")
        .dropDuplicates([by, "left_id", "right_id"])
    )


def claim_in_blocks(pairs: DataFrame, left: str, right: str, claim: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Let the ``left`` files of each project claim ``right`` files one after the other, in id order.

    ``claim`` settles some of a project's pairs in one task. A project with more than
    ``PAIRS_PER_TASK`` pairs is settled in blocks of its left files; each block only gets what the
    earlier ones left, so the result is that of a single pass.
    """
    pairs = written(pairs, "claimable-pairs")
    per_file = pairs.groupBy("project_id", left).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("project_id").orderBy(left).rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_file.withColumn("block", F.floor(F.coalesce(F.sum("n").over(so_far), F.lit(0)) / PAIRS_PER_TASK)).drop("n")
    last = blocks.agg(F.max("block")).first()[0] or 0
    if last == 0:
        return pairs.groupBy("project_id").applyInPandas(claim, schema)
    pairs = written(pairs.join(blocks, ["project_id", left]), "claimable-blocks")
    claimed = pairs.sparkSession.createDataFrame([], schema)
    for block in range(last + 1):
        free = pairs.where(F.col("block") == block).drop("block").join(claimed.select(F.col("staged_id").alias(right)), right, "left_anti")
        claimed = claimed.unionByName(written(free.groupBy("project_id").applyInPandas(claim, schema), "claims"))
    return claimed


def _claim(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["left_id", "score", "right_id"], ascending=[True, False, True])
    claimed, taken, out = set(), set(), []
    for row in pdf.itertuples(index=False):
        if row.left_id in claimed or row.right_id in taken:
            continue
        claimed.add(row.left_id)
        taken.add(row.right_id)
        out.append((row.left_id, row.right_id, row.score))
    return pd.DataFrame(out, columns=["release_id", "staged_id", "score"])


def fuzzy_name_join(entities: DataFrame, threshold: float = 0.82) -> DataFrame:
    """Each released table file, in id order, claims the best unclaimed staged file of its project."""
    rel = files_in_folder(entities, "tables").select(
        F.col("entity_id").alias("id"), match_key(F.col("name")).alias("key"), "project_id"
    )
    stg = files_in_folder(entities, "staging").select(
        F.col("entity_id").alias("id"), match_key(F.col("name")).alias("key"), "project_id"
    )
    edges = candidate_pairs(rel, stg, "project_id", threshold)
    return claim_in_blocks(edges, "left_id", "right_id", _claim, "release_id bigint, staged_id bigint, score double")


def near_duplicate_names(entities: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of distinct files in one folder whose match keys reach the threshold."""
    files = entities.where((F.col("kind") == "file") & F.col("parent_id").isNotNull()).select(
        F.col("entity_id").alias("id"), match_key(F.col("name")).alias("key"), "parent_id"
    )
    pairs = candidate_pairs(files, files, "parent_id", threshold, ascending=True)
    return pairs.select(F.col("left_id").alias("first_id"), F.col("right_id").alias("second_id"), "score")


def daily_curation_activity(deltas: DataFrame) -> DataFrame:
    """Deltas and distinct entities per UTC day and normalised review status."""
    status = F.coalesce(F.lower(F.trim("review_status")), F.lit("none"))
    day = F.to_date("proposed_on")  # the session time zone is UTC (see vellum.session)
    return deltas.groupBy(day.alias("day"), status.alias("status")).agg(
        F.count(F.lit(1)).cast("long").alias("n_deltas"), F.count_distinct("entity_id").cast("long").alias("n_entities")
    )
