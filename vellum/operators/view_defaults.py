"""Default annotation values of form views, merged into the files that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.jsonvalue import parse_entries, value_json
from vellum.functions.names import strip_last_suffix


def view_key(name: Column) -> Column:
    """A view's name without white space, _ and -, in lower case."""
    return F.regexp_replace(F.lower(name), r"[\s_\-]", "")


def _filled(vals: Column, types: Column) -> Column:
    """Items that are neither null nor "", as (text, type)."""
    return F.filter(F.arrays_zip(vals.alias("v"), types.alias("t")), lambda i: i["v"].isNotNull() & (i["v"] != ""))


def view_defaults(backups: DataFrame) -> DataFrame:
    """(view, view_name, default) for every default that says something; of a view's backups the oldest counts."""
    views = backups.where(F.col("kind") == "view").groupBy(view_key(F.col("name")).alias("view"))
    first = views.agg(F.min_by(F.struct("name", "annotations"), "backup_id").alias("b"))
    each = first.select("view", F.col("b.name").alias("view_name"), F.explode(parse_entries(F.col("b.annotations"))).alias("default"))
    value, kind = F.get("default.vals", 0), F.get("default.types", 0)
    off = ~F.col("default.is_list") & (((kind == "boolean") & (value == "false")) | (kind.isin("integer", "number") & (value.try_cast("double") == 0)))
    return each.where(~F.coalesce(off, F.lit(False)) & (F.size(_filled(F.col("default.vals"), F.col("default.types"))) > 0))


def apply_view_defaults(entities: DataFrame, backups: DataFrame) -> DataFrame:
    """Fill the annotations of files from the defaults of their view.

    The view is named by the file's ``viewName``, else by its file name. Lists grow by the default's
    items that they lack; scalars are only filled if they are empty, so a stored false or 0 stays.
    Columns: entity_id, view_name, field, value_json, changed.
    """
    files = entities.where(F.col("kind") == "file").select("entity_id", "name", parse_entries(F.col("annotations")).alias("entries"))
    named = F.get(F.filter("entries", lambda e: e["key"] == "viewName"), 0)
    view = F.coalesce(F.nullif(F.get(named["vals"], 0), F.lit("")), strip_last_suffix(F.col("name")))
    found = files.withColumn("view", view_key(view)).join(view_defaults(backups), "view")
    found = found.select("entity_id", "view_name", "default", F.get(F.filter("entries", lambda e: e["key"] == F.col("default.key")), 0).alias("stored"))
    kept = _filled(F.col("stored.vals"), F.col("stored.types"))
    items = F.concat(kept, F.array_except(_filled(F.col("default.vals"), F.col("default.types")), kept))

    def value(is_list: Column, vals: Column, types: Column) -> Column:
        return F.struct(is_list.alias("is_list"), vals.alias("vals"), types.alias("types"))

    stored = value(*(F.col(f"stored.{c}") for c in ("is_list", "vals", "types")))
    default = value(*(F.col(f"default.{c}") for c in ("is_list", "vals", "types")))
    empty = F.col("stored").isNull() | (~F.col("stored.is_list") & (F.size(kept) == 0))
    merged = F.when(empty, default).when(F.col("stored.is_list"), value(F.lit(True), items["v"], items["t"])).otherwise(stored)
    found = found.select("entity_id", "view_name", F.col("default.key").alias("field"), merged.alias("m"), F.when(F.col("stored").isNotNull(), stored).alias("stored"))
    return found.select(
        "entity_id", "view_name", "field", value_json(F.col("m.is_list"), F.col("m.vals"), F.col("m.types")).alias("value_json"), (~F.col("m").eqNullSafe(F.col("stored"))).alias("changed")
    )
