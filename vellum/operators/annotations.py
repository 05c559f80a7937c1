"""Annotation operators: cleaning, type conforming, class templates and field coverage.

Annotations are handled in long form, one row per (entity, key) with the value as
(is_list, vals, types) -- see ``vellum.functions.jsonvalue``. Joins with rule tables are
broadcast joins on (class, field); nothing here shuffles the catalog by class, so a class
holding most entities does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.checks import integer_text
from vellum.functions.jsonvalue import value_json
from vellum.functions.missing import is_blank_value, is_null_like
from vellum.operators.rules import checked_broadcast, class_fields
from vellum.sources.annotations import long_annotations, with_entries

DIGITS = r"^\d+$"
# A string with digits and at most one dot counts as a decimal number when conforming.
DOTTED_DIGITS = r"^(\d+\.\d*|\.\d+)$"


def entity_annotations(entities: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Long annotations of entities (optionally of some kinds) with kind, name, class_hint."""
    e = entities if kinds is None else entities.where(F.col("kind").isin(kinds))
    return long_annotations(
        with_entries(e.select("entity_id", "kind", "name", "class_hint", "annotations")),
        keep=["kind", "name", "class_hint"],
    )


def clean_values(ann: DataFrame) -> DataFrame:
    """Remove control keys, null-like values and list items, then blank values."""
    zipped = F.arrays_zip(F.col("vals").alias("v"), F.col("types").alias("t"))

    def keep_item(z: Column) -> Column:
        null_like = (z["t"] == "string") & F.coalesce(is_null_like(z["v"]), F.lit(False))
        return ~((z["t"] == "null") | z["v"].isNull() | null_like)

    kept = F.filter(zipped, keep_item)
    scalar_null_like = (
        (~F.col("is_list"))
        & (F.get("types", 0) == "string")
        & F.coalesce(is_null_like(F.get("vals", 0)), F.lit(False))
    )
    out = (
        ann.where(~F.col("key").startswith("_"))
        .where(~scalar_null_like)
        .withColumn("__kept", kept)
        .withColumn("vals", F.when(F.col("is_list"), F.transform("__kept", lambda z: z["v"])).otherwise(F.col("vals")))
        .withColumn("types", F.when(F.col("is_list"), F.transform("__kept", lambda z: z["t"])).otherwise(F.col("types")))
        .drop("__kept")
    )
    return out.where(~is_blank_value(F.col("is_list"), F.col("vals")))


def _number_text(s: Column) -> Column:
    return s.try_cast("double").cast("string")


def conform_values(ann: DataFrame, fields: DataFrame | None, class_col: str = "class_hint") -> DataFrame:
    """Coerce values towards their field types without inventing values.

    Blank values are dropped; a one-element list is unwrapped unless the field is an array;
    for integer and number fields a digits-only string becomes an integer and a dotted
    digit string a number. A scalar is never wrapped. Adds ``value_type`` (null when the
    field is unknown).
    """
    a = ann.where(~is_blank_value(F.col("is_list"), F.col("vals")))
    if fields is not None:
        f = checked_broadcast(
            class_fields(fields).select(
                F.col("class_name").alias("__cls"), F.col("field_name").alias("key"), "value_type"
            )
        )
        a = a.join(f, (a[class_col] == f["__cls"]) & (a["key"] == f["key"]), "left").drop(f["key"]).drop("__cls")
    else:
        a = a.withColumn("value_type", F.lit(None).cast("string"))
    unwrap = F.col("is_list") & (F.size("vals") == 1) & ~F.coalesce(F.col("value_type") == "array", F.lit(False))
    a = a.withColumn("is_list", F.when(unwrap, F.lit(False)).otherwise(F.col("is_list")))
    v0, t0 = F.get("vals", 0), F.get("types", 0)
    numeric_field = F.col("value_type").isin("integer", "number")
    to_int = numeric_field & ~F.col("is_list") & (t0 == "string") & v0.rlike(DIGITS)
    to_num = numeric_field & ~F.col("is_list") & (t0 == "string") & v0.rlike(DOTTED_DIGITS)
    return a.withColumn(
        "vals",
        F.when(to_int, F.array(integer_text(v0)))
        .when(to_num, F.array(_number_text(v0)))
        .otherwise(F.col("vals")),
    ).withColumn(
        "types",
        F.when(to_int, F.array(F.lit("integer"))).when(to_num, F.array(F.lit("number"))).otherwise(F.col("types")),
    )


def with_value_json(df: DataFrame, out: str = "value_json") -> DataFrame:
    return df.withColumn(out, value_json(F.col("is_list"), F.col("vals"), F.col("types")))


def default_value(value_type: Column) -> Column:
    """Typed template default: [""] for arrays, false, null for numbers, else ""."""
    return (
        F.when(value_type == "array", F.struct(F.lit(True).alias("is_list"), F.array(F.lit("")).alias("vals"), F.array(F.lit("string")).alias("types")))
        .when(value_type == "boolean", F.struct(F.lit(False).alias("is_list"), F.array(F.lit("false")).alias("vals"), F.array(F.lit("boolean")).alias("types")))
        .when(
            value_type.isin("integer", "number"),
            F.struct(F.lit(False).alias("is_list"), F.array(F.lit(None).cast("string")).alias("vals"), F.array(F.lit("null")).alias("types")),
        )
        .otherwise(F.struct(F.lit(False).alias("is_list"), F.array(F.lit("")).alias("vals"), F.array(F.lit("string")).alias("types")))
    )


def apply_class_template(entities: DataFrame, schema_fields: DataFrame, missing_only: bool = False) -> DataFrame:
    """Every field of the entity's class with a typed default where the stored value is blank.

    Filled stored keys outside the class are kept unless they are control keys.
    Columns: entity_id, class_name, field, is_list, vals, types, is_default.
    """
    classed = entities.where(F.col("class_hint").isNotNull())
    ann = entity_annotations(classed).select(
        "entity_id", F.col("class_hint").alias("class_name"), F.col("key").alias("field"), "is_list", "vals", "types"
    )
    fields = checked_broadcast(
        class_fields(schema_fields).select("class_name", F.col("field_name").alias("field"), "value_type")
    )
    slots = classed.select("entity_id", F.col("class_hint").alias("class_name")).join(fields, "class_name")
    filled = ann.where(~is_blank_value(F.col("is_list"), F.col("vals")))
    in_class = slots.join(filled, ["entity_id", "class_name", "field"], "left").select(
        "entity_id",
        "class_name",
        "field",
        F.when(F.col("vals").isNull(), default_value(F.col("value_type"))).otherwise(
            F.struct("is_list", "vals", "types")
        ).alias("v"),
        F.col("vals").isNull().alias("is_default"),
    ).select("entity_id", "class_name", "field", "v.is_list", "v.vals", "v.types", "is_default")
    extra = (
        filled.where(~F.col("field").startswith("_"))
        .join(fields.select("class_name", "field"), ["class_name", "field"], "left_anti")
        .select("entity_id", "class_name", "field", "is_list", "vals", "types", F.lit(False).alias("is_default"))
    )
    out = in_class.unionByName(extra)
    return out.where(F.col("is_default")) if missing_only else out


def missing_fields(entities: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Per classed entity the class fields that are absent or blank, in schema order."""
    classed = entities.where(F.col("class_hint").isNotNull())
    fields = checked_broadcast(
        class_fields(schema_fields).select(F.col("class_name"), F.col("field_name").alias("key"), "ordinal")
    )
    filled = (
        entity_annotations(classed)
        .where(~is_blank_value(F.col("is_list"), F.col("vals")))
        .select("entity_id", "key")
    )
    slots = classed.select("entity_id", F.col("class_hint").alias("class_name")).join(fields, "class_name")
    blank = slots.join(filled, ["entity_id", "key"], "left_anti")
    per = blank.groupBy("entity_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "key"))), lambda s: s["key"]).alias("missing")
    )
    return (
        classed.select("entity_id", F.col("class_hint").alias("class_name"))
        .join(per, "entity_id", "left")
        .select(
            "entity_id",
            "class_name",
            F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
            F.size(F.coalesce("missing", F.array().cast("array<string>"))).cast("int").alias("n_missing"),
        )
    )


def populated_fields(entities: DataFrame) -> DataFrame:
    """Per key over files and datasets: entities having it, filling it, and whether any value is a list."""
    ann = entity_annotations(entities, ["file", "dataset"])
    return ann.groupBy("key").agg(
        F.count_distinct("entity_id").cast("long").alias("n_entities"),
        F.count_distinct(F.when(~is_blank_value(F.col("is_list"), F.col("vals")), F.col("entity_id"))).cast("long").alias(
            "n_filled"
        ),
        F.bool_or("is_list").alias("any_list"),
    )
