"""Annotation values as Spark columns.

An annotation document is a JSON object mapping keys to scalars or lists. It is parsed
JVM-side into an ordered array of entries::

    struct<key string, key_ord int, is_list boolean, vals array<string>, types array<string>>

``vals`` holds one element for a scalar and every element for a list. Strings are kept
as their plain text; numbers and booleans as their JSON text; a JSON null element is a
null entry. ``types`` names the JSON type of each element (string, integer, number,
boolean, null, array, object). This keeps what curation rules branch on: a scalar
versus a one-element list, ``"1"`` versus ``1``, and absent versus blank.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ENTRY_TYPE = "struct<key:string,key_ord:int,is_list:boolean,vals:array<string>,types:array<string>>"


def prepare_session(spark: SparkSession) -> None:
    """Let repeated keys in one document keep the last value, as JSON object readers do."""
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _element(x: Column, raw: Column) -> Column:
    """(text, type) of one element from its variant (for the JSON type) and its raw text.

    Numbers keep the reader's text: a token with ``.``, ``e`` or ``E`` is a ``number``,
    others are ``integer`` (the variant alone would turn ``327.0`` into ``327``).
    """
    t = F.schema_of_variant(x)
    numeric = t.rlike(NUMERIC_VARIANT)
    typ = (
        F.when(x.isNull() | (t == "VOID"), "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(numeric & raw.rlike("[.eE]"), "number")
        .when(numeric, "integer")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise(F.lower(t))
    )
    text = (
        F.when(x.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(x, "$", "string"))
        .when(numeric, raw)
        .otherwise(F.to_json(x))
    )
    return F.struct(text.alias("v"), typ.alias("t"))


def parse_entries(text: Column) -> Column:
    """Parse annotation JSON text into the ordered entry array.

    Returns null for null text and for text that is not a JSON object; ``{}`` gives an
    empty array. Repeated keys keep their first position and their last value.
    """
    as_variant = F.map_entries(F.map_from_entries(F.map_entries(F.from_json(text, "map<string,variant>"))))
    as_text = F.map_entries(F.map_from_entries(F.map_entries(F.from_json(text, "map<string,string>"))))
    pairs = F.arrays_zip(as_variant.alias("v"), as_text.alias("s"))

    def entry(p: Column, i: Column) -> Column:
        v, raw = p["v"]["value"], p["s"]["value"]
        is_list = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
        elements = F.when(is_list, F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v))
        raws = F.when(is_list, F.from_json(raw, "array<string>")).otherwise(F.array(raw))
        items = F.transform(F.arrays_zip(elements.alias("x"), raws.alias("r")), lambda z: _element(z["x"], z["r"]))
        return F.struct(
            p["v"]["key"].alias("key"),
            (i + 1).cast("int").alias("key_ord"),
            is_list.alias("is_list"),
            F.transform(items, lambda z: z["v"]).alias("vals"),
            F.transform(items, lambda z: z["t"]).alias("types"),
        )

    return F.when(as_variant.isNull(), F.lit(None)).otherwise(F.transform(pairs, entry))


def json_string(text: Column) -> Column:
    """JSON-quote a string (escaping quotes, backslashes and control characters)."""
    quoted = F.to_json(F.array(text))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def element_json(val: Column, typ: Column) -> Column:
    """JSON text of one element given its plain text and JSON type."""
    return (
        F.when(val.isNull() | (typ == "null"), F.lit("null"))
        .when(typ == "string", json_string(val))
        .otherwise(val)
    )


def value_json(is_list: Column, vals: Column, types: Column) -> Column:
    """Compact JSON text of a value; null when the value itself is null."""
    parts = F.transform(F.arrays_zip(vals.alias("v"), types.alias("t")), lambda z: element_json(z["v"], z["t"]))
    return (
        F.when(vals.isNull(), F.lit(None).cast("string"))
        .when(is_list, F.concat(F.lit("["), F.array_join(parts, ","), F.lit("]")))
        .otherwise(F.coalesce(F.get(parts, 0), F.lit("null")))
    )


def string_value(text: Column) -> Column:
    """Entry fields (is_list, vals, types) for a scalar string value."""
    return F.struct(F.lit(False).alias("is_list"), F.array(text).alias("vals"), F.array(F.lit("string")).alias("types"))


def parse_value(text: Column) -> Column:
    """Parse the JSON text of one value (scalar, list or null) into (is_list, vals, types)."""
    wrapped = F.concat(F.lit('{"v":'), text, F.lit("}"))
    entries = parse_entries(wrapped)
    e = F.get(entries, 0)
    return F.when(e.isNull(), F.lit(None)).otherwise(
        F.struct(e["is_list"].alias("is_list"), e["vals"].alias("vals"), e["types"].alias("types"))
    )
