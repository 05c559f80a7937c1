"""Data dictionaries against the schema: linking views to classes, value lists to enums, drift.

Inputs are the parsed dictionary (one row per view, field and code label, see
``vellum.operators.mapping.parse_dictionary``) and the schema rule tables. Matching never
pairs every view with every class: exact, case-free and stem matches are equi-joins on
normalised keys, and similarity candidates meet only inside a length band that cannot
hold a pair below the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.operators.matching import candidate_pairs

# Trailing words dropped to form a name stem before matching ("Vital Signs Form" -> "vitalsigns").
STEM_SUFFIXES = ["form", "file", "dataset", "data", "log", "table", "assessment"]
# Units that end the name of a measured field ("weight_kg").
UNITS = ["kg", "g", "mg", "cm", "mm", "ml", "l", "percent"]
# Lower-cased label sets read as a boolean: strict ones always, lenient ones when asked for.
STRICT_BOOLEAN_SETS = [["no", "yes"], ["false", "true"]]
LENIENT_BOOLEAN_SETS = [["n", "y"], ["0", "1"], ["f", "t"], ["absent", "present"]]


def alnum_key(name: Column) -> Column:
    """Lower-cased letters and digits only."""
    return F.regexp_replace(F.lower(name), r"[^a-z0-9]", "")


def stem_of(name: Column) -> Column:
    """Lower-cased words with trailing suffix words removed, then letters and digits only."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.regexp_replace(name, r"([a-z])([A-Z])", "$1 $2")), r"[^a-z0-9]+", " ")), " ")
    suffix = "|".join(STEM_SUFFIXES)
    joined = F.array_join(words, " ")
    return F.regexp_replace(F.regexp_replace(joined, rf"( ({suffix}))+$", ""), " ", "")


def pascal_case(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(text, r"[^A-Za-z0-9]+", " ")), " ")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, F.lit(2), F.length(w)))), "")


def match_form_classes(views: DataFrame, classes: DataFrame, threshold: float = 0.92, nearest_floor: float = 0.001) -> DataFrame:
    """Link each view to a class: exact, then case-free, then stem, then similarity >= threshold.

    ``views``: view_name. ``classes``: class_name. Unmatched views report the nearest class
    scored at least ``nearest_floor`` (the better of the name and the stem ratio).
    Columns: view_name, class_name, strategy, score, nearest_class, nearest_score.
    """
    v = views.select("view_name").where(F.col("view_name").isNotNull()).distinct()
    c = classes.select("class_name").where(F.col("class_name").isNotNull()).distinct()
    exact = v.join(c, v.view_name == c.class_name).select("view_name", "class_name", F.lit(1).alias("rank"), F.lit(1.0).alias("score"))
    case = v.withColumn("k", F.lower("view_name")).join(c.withColumn("k", F.lower("class_name")), "k").select(
        "view_name", "class_name", F.lit(2).alias("rank"), F.lit(1.0).alias("score")
    )
    alnum = v.withColumn("k", alnum_key(F.col("view_name"))).join(c.withColumn("k", alnum_key(F.col("class_name"))), "k")
    stem = v.withColumn("k", stem_of(F.col("view_name"))).join(c.withColumn("k", stem_of(F.col("class_name"))), "k")
    stems = alnum.select("view_name", "class_name").unionByName(stem.select("view_name", "class_name")).select(
        "view_name", "class_name", F.lit(3).alias("rank"), F.lit(1.0).alias("score")
    )
    vid = v.select(F.col("view_name").alias("id"), F.lit(0).alias("g"))
    cid = c.select(F.col("class_name").alias("id"), F.lit(0).alias("g"))
    by_name = candidate_pairs(
        vid.withColumn("key", alnum_key(F.col("id"))), cid.withColumn("key", alnum_key(F.col("id"))), "g", nearest_floor
    )
    by_stem = candidate_pairs(
        vid.withColumn("key", stem_of(F.col("id"))), cid.withColumn("key", stem_of(F.col("id"))), "g", nearest_floor
    )
    scored = (
        by_name.unionByName(by_stem)
        .groupBy("left_id", "right_id")
        .agg(F.max("score").alias("score"))
        .select(F.col("left_id").alias("view_name"), F.col("right_id").alias("class_name"), "score")
    )
    similar = scored.where(F.col("score") >= threshold).select("view_name", "class_name", F.lit(4).alias("rank"), "score")
    cands = exact.unionByName(case).unionByName(stems).unionByName(similar)
    best = cands.groupBy("view_name").agg(
        F.min(F.struct("rank", (-F.col("score")).alias("neg"), "class_name")).alias("b")
    )
    nearest = scored.groupBy("view_name").agg(F.max(F.struct("score", (-F.hash("class_name")).alias("h"), "class_name")).alias("n"))
    names = F.array(F.lit("exact"), F.lit("case_free"), F.lit("stem"), F.lit("similar"))
    return (
        v.join(best, "view_name", "left")
        .join(nearest, "view_name", "left")
        .select(
            "view_name",
            F.col("b.class_name").alias("class_name"),
            F.when(F.col("b.rank").isNull(), F.lit("none")).otherwise(F.element_at(names, F.col("b.rank"))).alias("strategy"),
            F.round(-F.col("b.neg"), 4).alias("score"),
            F.when(F.col("b.rank").isNull(), F.col("n.class_name")).alias("nearest_class"),
            F.when(F.col("b.rank").isNull(), F.round(F.col("n.score"), 4)).alias("nearest_score"),
        )
    )


def field_value_sets(parsed: DataFrame) -> DataFrame:
    """Per (view, field): its ordered labels and the sorted distinct lower-cased label set."""
    coded = parsed.where(F.col("code").isNotNull() & F.col("label").isNotNull())
    return coded.groupBy("dictionary_id", "view_name", "field").agg(
        F.array_sort(F.collect_set(F.lower(F.trim("label")))).alias("value_set"),
        F.transform(F.array_sort(F.collect_list(F.struct("code", "label"))), lambda s: s["label"]).alias("labels"),
    )


def _is_boolean_set(s: Column, lenient: bool) -> Column:
    sets = STRICT_BOOLEAN_SETS + (LENIENT_BOOLEAN_SETS if lenient else [])
    cond = F.lit(False)
    for b in sets:
        cond = cond | (s == F.array(*[F.lit(x) for x in b]))
    return cond


def match_value_enums(parsed: DataFrame, schema_terms: DataFrame, boolean_rule: str = "strict") -> DataFrame:
    """Give each coded dictionary field a range: boolean, an existing enum with an equal set, or a new enum.

    Existing enums are the (class, field) vocabularies of ``schema_terms``; sets compare
    lower-cased, trimmed and without order or repeats. Fields with equal new sets share one
    new enum, named after the first such field in dictionary order; distinct sets that
    would get the same name are numbered.
    Columns: dictionary_id, view_name, field, range_kind, range_name, values.
    """
    fields = field_value_sets(parsed)
    existing = (
        schema_terms.groupBy("class_name", "field_name")
        .agg(F.array_sort(F.collect_set(F.lower(F.trim("term")))).alias("value_set"))
        .groupBy("value_set")
        .agg(F.min(F.concat_ws(".", "class_name", "field_name")).alias("enum_name"))
    )
    j = fields.join(existing, "value_set", "left")
    boolean = _is_boolean_set(F.col("value_set"), boolean_rule == "lenient")
    new = j.where(~boolean & F.col("enum_name").isNull())
    first = new.groupBy("value_set").agg(
        F.min(F.struct("dictionary_id", "view_name", "field")).alias("f")
    ).withColumn("base", F.concat(pascal_case(F.col("f.field")), F.lit("Enum")))
    w = Window.partitionBy("base").orderBy("f")
    named = first.select(
        "value_set",
        F.when(F.row_number().over(w) == 1, F.col("base"))
        .otherwise(F.concat(F.col("base"), F.row_number().over(w).cast("string")))
        .alias("new_name"),
    )
    out = j.join(named, "value_set", "left")
    kind = F.when(boolean, "boolean").when(F.col("enum_name").isNotNull(), "existing_enum").otherwise("new_enum")
    name = F.when(boolean, F.lit("boolean")).otherwise(F.coalesce("enum_name", "new_name"))
    return out.select(
        "dictionary_id",
        "view_name",
        "field",
        kind.alias("range_kind"),
        name.alias("range_name"),
        F.array_join("labels", ";").alias("values"),
    )


def type_from_name(field: Column) -> Column:
    """The schema type that the last word of a field's name stands for, null if it says nothing."""
    last = F.element_at(F.split(F.lower(field), r"[^a-z0-9]+"), -1)
    return F.when(last == "date", "date").when(last.isin(UNITS), "number").when(last.isin("count", "age", "year", "score"), "integer")


def dictionary_drift(parsed: DataFrame, view_classes: DataFrame, schema_fields: DataFrame, ranges: DataFrame) -> DataFrame:
    """Dictionary fields the schema lacks, as proposals.

    ``parsed``: dictionary_id, view_name, field, for fields with and without codes. The range of a
    field without codes is that of a field with the same name and codes in another view, else the
    type that its name stands for, else string.

    A field of a view linked to a class, whose letters-and-digits name no field of that
    class has, becomes ``add_attribute``; the fields of a view linked to no class become
    ``create_class`` under the view's PascalCase name. A (class, field) is proposed once.
    Columns: action, class_name, field, range_kind, range_name, view_name.
    """
    dict_fields = parsed.where(F.col("view_name").isNotNull() & F.col("field").isNotNull()).groupBy("view_name", "field").agg(
        F.min("dictionary_id").alias("dictionary_id")
    )
    linked = dict_fields.join(view_classes.select("view_name", "class_name"), "view_name", "left")
    known = schema_fields.select("class_name", alnum_key(F.col("field_name")).alias("k")).distinct()
    add = (
        linked.where(F.col("class_name").isNotNull())
        .withColumn("k", alnum_key(F.col("field")))
        .join(known, ["class_name", "k"], "left_anti")
        .select(F.lit("add_attribute").alias("action"), "class_name", "field", "view_name")
    )
    create = linked.where(F.col("class_name").isNull()).select(
        F.lit("create_class").alias("action"), pascal_case(F.col("view_name")).alias("class_name"), "field", "view_name"
    )
    props = add.unionByName(create)
    first = props.groupBy("action", "class_name", "field").agg(F.min("view_name").alias("view_name"))
    r = ranges.groupBy("view_name", "field").agg(F.min(F.struct("range_kind", "range_name")).alias("own"))
    elsewhere = ranges.groupBy("field").agg(F.min(F.struct("range_kind", "range_name")).alias("elsewhere"))
    named = F.coalesce(type_from_name(F.col("field")), F.lit("string"))
    found = F.coalesce("own", "elsewhere", F.struct(named.alias("range_kind"), named.alias("range_name")))
    return (
        first.join(r, ["view_name", "field"], "left")
        .join(elsewhere, "field", "left")
        .withColumn("range", found)
        .select("action", "class_name", "field", "range.range_kind", "range.range_name", "view_name")
    )
