"""File-level facts derived from names and paths: keys, formats, variant folders, report categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.jsonvalue import json_string, value_json
from vellum.functions.names import extension, file_format, match_key, path_segments, stem_key
from vellum.operators.classify import class_from_name
from vellum.operators.rules import class_fields
from vellum.sources.annotations import with_entries

# Folder names that tag VCF files with a variant type, highest priority first.
VARIANT_FOLDERS = ["repeat_expansion", "structural", "small", "genomic"]

# What PDF and TXT files are, by the ending that their names carry before the extension
# ("NR-000001.gc_bias.pdf"). The first pattern found wins: category, pattern, description, keywords.
REPORT_CATEGORIES = [
    ("sequencing plot", "bias", "Plot of sequencing bias", ["sequencing", "plot"]),
    ("quality metrics", "metrics", "Table of quality metrics", ["sequencing", "metrics"]),
    ("transcript", "transcript", "Transcript of a speech recording", ["speech", "text"]),
    ("sample report", "report", "Report on a sample", ["report"]),
    ("document", "", "Document", ["document"]),
]

# Facets of the browsing view, in column order.
FACETS = ["title", "dataType", "fileFormat", "originalSubjectId", "participantCount"]


def normalize_names(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id", match_key(F.col("name")).alias("match_key"), stem_key(F.col("name")).alias("stem_key"))


def enrich_file_formats(entities: DataFrame) -> DataFrame:
    files = entities.where(F.col("kind") == "file")
    ext = extension(F.col("name"))
    return files.select("entity_id", ext.alias("extension"), file_format(ext).alias("format"))


def tag_variant_folders(entities: DataFrame) -> DataFrame:
    """VCF files with the highest-priority variant folder among their whole path segments."""
    vcf = entities.where((F.col("kind") == "file") & (extension(F.col("name")) == "vcf"))
    segs = F.coalesce(path_segments(F.col("path")), F.array().cast("array<string>"))
    tag = F.coalesce(*[F.when(F.array_contains(segs, f), F.lit(f)) for f in VARIANT_FOLDERS])
    return vcf.select("entity_id", tag.alias("variant_folder"))


def categorize_reports(entities: DataFrame) -> DataFrame:
    """Every PDF and TXT file with a category, a description and keywords.

    The description ends with the sample that the file name starts with.
    """
    files = entities.where((F.col("kind") == "file") & extension(F.col("name")).isin("pdf", "txt"))
    found = [
        F.when(
            F.lower("name").contains(pattern),
            F.struct(F.lit(category).alias("category"), F.lit(text).alias("text"), F.array(*map(F.lit, keywords)).alias("keywords")),
        )
        for category, pattern, text, keywords in REPORT_CATEGORIES
    ]
    return files.select("entity_id", "name", F.coalesce(*found).alias("found")).select(
        "entity_id",
        "found.category",
        F.concat("found.text", F.lit(": "), F.substring_index("name", ".", 1)).alias("description"),
        "found.keywords",
    )


def facet_view(entities: DataFrame) -> DataFrame:
    """Typed wide table of files: id, name and the browsing facets."""
    files = with_entries(entities.where(F.col("kind") == "file").select("entity_id", "name", "annotations"))

    def facet(key: str):
        hit = F.get(F.filter(F.coalesce(F.col("entries"), F.array()), lambda x: x["key"] == key), 0)
        return F.when(hit["is_list"], F.array_join(hit["vals"], ";")).otherwise(F.get(hit["vals"], 0))

    pc = F.get(F.filter(F.coalesce(F.col("entries"), F.array()), lambda x: x["key"] == "participantCount"), 0)
    pc_text = F.when(F.size(pc["vals"]) == 1, F.get(pc["vals"], 0))
    pc_val = F.when(pc_text.rlike(r"^\d+$"), pc_text.try_cast("bigint"))
    cols = [facet(k).alias(k) for k in FACETS if k != "participantCount"]
    return files.select("entity_id", "name", *cols, pc_val.alias("participantCount"))


# Columns of the catalog itself that end a class view; datasets have no content of their own.
SYSTEM_COLUMNS = ["path", "version_number", "created_on", "modified_on"]
CONTENT_COLUMNS = ["content_size", "content_md5"]


def typed(entry: Column, value_type: str) -> Column:
    """An annotation as a value of its field's type; null if it is blank or doesn't fit.

    Fields that hold one value take a list's items joined by ``;`` as text, and a list of one item
    as other types.
    """
    items = F.filter(entry["vals"], lambda v: v.isNotNull() & (v != ""))
    if value_type == "array":
        return F.when(F.size(items) > 0, items)
    single = F.when(F.size(items) == 1, F.trim(F.get(items, 0)))
    if value_type == "integer":
        return F.when(single.rlike(r"^[+-]?\d+$"), single).try_cast("bigint")
    if value_type in ("number", "boolean", "date"):
        return single.try_cast("double" if value_type == "number" else value_type)
    return F.when(F.size(items) > 0, F.array_join(items, ";"))


def class_view(entities: DataFrame, schema_fields: DataFrame, class_name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed wide table of the files or datasets of one class, for browsing and SQL.

    An entity without a configured class has the one that its name tells. Columns: entity_id,
    name, the facets that the class shares with all files, its other fields in schema order,
    ``extra`` keys as text, and the catalog's own columns. A field named like one of those, or
    like an earlier field but for case, gets the prefix ``annotated_``.
    """
    fields = class_fields(schema_fields).where(F.col("class_name") == class_name).select("field_name", "value_type", "ordinal")
    types = {r.field_name: r.value_type for r in fields.orderBy("ordinal", "field_name").collect()}  # the fields of one class
    ordered = [f for f in FACETS if f in types] + [f for f in types if f not in FACETS] + [f for f in extra if f not in types]
    system = SYSTEM_COLUMNS + ([] if class_name.endswith("Dataset") else CONTENT_COLUMNS)
    taken, columns = {"entity_id", "name", *system}, []
    found = F.coalesce("class_hint", class_from_name(F.col("kind"), F.col("name")))
    rows = with_entries(entities.where(found == class_name))

    def entry(key: str) -> Column:
        return F.get(F.filter(F.coalesce("entries", F.array()), lambda x: x["key"] == key), 0)

    for field in ordered:
        name = field if field.lower() not in taken else f"annotated_{field}"
        taken.add(name.lower())
        columns.append(typed(entry(field), types.get(field, "string")).alias(name))
    return rows.select("entity_id", "name", *columns, *system)


def export_documents(entities: DataFrame) -> DataFrame:
    """Files and datasets with their annotations as a JSON document in key order.

    Values keep their shape; null or non-object annotations give ``{}``.
    """
    e = with_entries(entities.where(F.col("kind").isin("file", "dataset")).select("entity_id", "name", "annotations"))
    parts = F.transform(
        F.coalesce(F.col("entries"), F.array()),
        lambda x: F.concat(json_string(x["key"]), F.lit(":"), value_json(x["is_list"], x["vals"], x["types"])),
    )
    return e.select("entity_id", "name", F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")).alias("doc"))
