"""Curation helpers over whole catalogs: backfilling file fields, dataset cards, partner catalogues.

All three are row-local projections over each entity's parsed annotations or record; none of
them groups the catalog by a value that a third of the rows might share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.jsonvalue import value_json
from vellum.functions.missing import is_blank_value
from vellum.functions.names import extension, file_format
from vellum.operators.changes import citations_of
from vellum.sources.annotations import with_entries


@dataclass(frozen=True)
class Fill:
    """An empty ``field`` takes the first filled source, or the items of all sources ``together``."""

    field: str
    sources: tuple[str, ...]
    together: bool = False


# Sources are annotation keys, or facts about the file: its name, its format and what the
# vocabulary says of its data type. Later rules see what earlier ones filled.
BACKFILL = [
    Fill("title", ("alternateName", "file name")),
    Fill("alternateName", ("viewName", "title")),
    Fill("fileFormat", ("file format",)),
    Fill("description", ("meaning of data type",)),
    Fill("keywords", ("dataType", "disease", "assay", "variantType", "task"), together=True),
]


@dataclass(frozen=True)
class PartnerField:
    """A column of a harmonised dataset: where a partner's record has it, and what stands in for it.

    If the items of a list are objects, ``item`` names the paths in them, best first. ``commas``
    says that a list may be written as text with commas.
    """

    name: str
    path: str
    default: str | None = None
    many: bool = False
    prefix: str = ""
    item: tuple[str, ...] = ("$",)
    commas: bool = True


def _at(m: Column, key: str) -> Column:
    """Value of ``key`` in an entry map; null when the key is absent."""
    return F.try_element_at(m, F.lit(key))


def _filled(v: Column) -> Column:
    return v.isNotNull() & ~F.coalesce(is_blank_value(v["is_list"], v["vals"]), F.lit(True))


def _empty(v: Column) -> Column:
    """Blank, or a list holding only an empty string."""
    return ~_filled(v) | (v["is_list"] & (v["vals"] == F.array(F.lit(""))))


def _items(v: Column) -> Column:
    """Values as a list of strings (a scalar becomes one item); null becomes empty."""
    return F.when(v.isNull(), F.array().cast("array<string>")).otherwise(F.filter(v["vals"], lambda x: x.isNotNull()))


def _first(v: Column) -> Column:
    return F.get(_items(v), 0)


def backfill_fields(entities: DataFrame, schema_terms: DataFrame, rules: list[Fill] = BACKFILL) -> DataFrame:
    """Fill empty file fields from sibling fields, by ``rules`` in their order.

    Fields without any filled source stay empty.
    Columns: entity_id, field, value_json (one row per filled field).
    """
    files = with_entries(entities.where(F.col("kind") == "file").select("entity_id", "name", "annotations"))
    m = F.map_from_entries(
        F.transform(F.coalesce(F.col("entries"), F.array()), lambda e: F.struct(e["key"], F.struct(e["is_list"], e["vals"], e["types"])))
    )
    meanings = schema_terms.where(F.col("field_name") == "dataType").groupBy("term").agg(F.min("description").alias("meaning"))
    files = files.select("entity_id", "name", m.alias("m"))
    files = files.join(meanings, _first(_at(F.col("m"), "dataType")) == F.col("term"), "left")

    def value(items: Column, is_list: bool) -> Column:
        types = F.transform(items, lambda _: F.lit("string"))
        return F.when(F.size(items) > 0, F.struct(F.lit(is_list).alias("is_list"), items.alias("vals"), types.alias("types")))

    facts = {"file name": F.col("name"), "file format": file_format(extension(F.col("name"))), "meaning of data type": F.col("meaning")}
    known = {k: value(F.array_compact(F.array(v)), False) for k, v in facts.items()}
    filled = []
    for rule in rules:
        own, *sources = (known.get(k, _at(F.col("m"), k)) for k in (rule.field, *rule.sources))
        if rule.together:
            items = F.array_distinct(F.concat(*map(_items, sources)))
            found = value(F.array_sort(F.filter(items, lambda x: F.trim(x) != "")), True)
        else:
            found = F.coalesce(*[F.when(~_empty(v), v) for v in sources])
        found = F.when(_empty(own), found)
        known[rule.field] = F.coalesce(found, own)
        filled.append(F.struct(F.lit(rule.field).alias("field"), found.alias("v")))
    rows = files.select("entity_id", F.explode(F.array(*filled)).alias("r")).where("r.v is not null")
    return rows.select("entity_id", "r.field", value_json(F.col("r.v.is_list"), F.col("r.v.vals"), F.col("r.v.types")).alias("value_json"))


def dataset_cards(entities: DataFrame, members: DataFrame) -> DataFrame:
    """One Markdown summary per dataset: title, description, file count, lists and citation.

    Custom text stored under ``cardMarkdown`` wins over the generated card.
    Columns: dataset_id, n_files, markdown.
    """
    ds = with_entries(entities.where(F.col("kind") == "dataset").select("entity_id", "name", "annotations"))
    m = F.map_from_entries(
        F.transform(F.coalesce(F.col("entries"), F.array()), lambda e: F.struct(e["key"], F.struct(e["is_list"], e["vals"], e["types"])))
    )
    files = entities.where(F.col("kind") == "file").select(F.col("entity_id").alias("member_id"))
    counts = (
        members.select(F.col("container_id").alias("entity_id"), "member_id")
        .distinct()
        .join(files, "member_id", "left_semi")
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    d = ds.select("entity_id", "name", m.alias("m")).join(counts, "entity_id", "left")
    a = F.col("m")

    def joined(key: str) -> Column:
        items = F.filter(_items(_at(a, key)), lambda x: F.trim(x) != "")
        return F.when(F.size(items) > 0, F.array_join(items, ", ")).otherwise(F.lit("Not specified"))

    title = F.coalesce(F.when(_filled(_at(a, "title")), _first(_at(a, "title"))), F.col("name"))
    description = F.coalesce(F.when(_filled(_at(a, "description")), _first(_at(a, "description"))), F.lit("_No description yet._"))
    dois, _ = citations_of(F.coalesce(F.array_join(_items(_at(a, "description")), " "), F.lit("")))
    n = F.coalesce(F.col("n_files"), F.lit(0))
    card = F.concat(
        F.lit("# "), title, F.lit("\n\n"), description, F.lit("\n\n"),
        F.lit("- Files: "), n.cast("string"), F.lit("\n"),
        F.lit("- Data types: "), joined("dataType"), F.lit("\n"),
        F.lit("- Diseases: "), joined("disease"), F.lit("\n"),
        F.lit("- Keywords: "), joined("keywords"), F.lit("\n"),
        F.when(F.size(dois) > 0, F.concat(F.lit("\n**Citation:** "), F.get(dois, 0), F.lit("\n"))).otherwise(F.lit("")),
    )
    custom = F.when(_filled(_at(a, "cardMarkdown")), _first(_at(a, "cardMarkdown")))
    return d.select(F.col("entity_id").alias("dataset_id"), n.cast("long").alias("n_files"), F.coalesce(custom, card).alias("markdown"))


def harmonize_catalogue(records: DataFrame, fields: list[PartnerField]) -> DataFrame:
    """Turn a partner's nested records (column ``record``, JSON text) into dataset rows.

    Each of ``fields`` gives a column: text, or a list if ``many``; other columns stay. Partners may
    write a list as an array, as its only item or as text with commas. Missing and blank values take the field's default; so do all values
    of a record that isn't JSON.
    """
    record = F.try_parse_json("record")

    def column(field: PartnerField) -> Column:
        text = F.try_variant_get(record, field.path, "string")
        default = F.lit(field.default).cast("string")
        if not field.many:
            return F.coalesce(F.when(F.trim(text) != "", F.concat(F.lit(field.prefix), text)), default)
        listed = F.try_variant_get(record, field.path, "array<variant>")
        single = F.array(F.try_variant_get(record, field.path, "variant"))

        def item(x: Column) -> Column:
            found = [F.try_variant_get(x, path, "string") for path in field.item]
            return F.coalesce(*[F.when(F.trim(v) != "", v) for v in found])

        items = F.transform(F.coalesce(listed, single), item)
        if field.commas:
            items = F.when(listed.isNull(), F.split(F.get(items, 0), ",")).otherwise(items)
        items = F.filter(F.transform(items, lambda x: F.trim(x)), lambda x: x != "")
        items = F.when(F.size(items) > 0, items).otherwise(F.array_compact(F.array(default)))
        return F.transform(items, lambda x: F.concat(F.lit(field.prefix), x))

    return records.select(*[c for c in records.columns if c != "record"], *[column(f).alias(f.name) for f in fields])
