"""Study tables checked against the data dictionary of their view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.missing import is_profile_missing
from vellum.operators.annotations import entity_annotations
from vellum.operators.mapping import filled_dictionary, parse_dictionary
from vellum.operators.profiling import form_names, id_columns
from vellum.sources.states import written
from vellum.sources.study_tables import StudyTables


def view_key(name: Column) -> Column:
    """Names of views and forms are compared without white space, _, - and case."""
    return F.lower(F.regexp_replace(name, r"[\s_-]+", ""))


def view_fields(dictionary: DataFrame) -> DataFrame:
    """Fields of every view over all dictionaries: view, column_name, allowed.

    ``allowed`` holds the field's codes and labels in lower case, and is null without codes.
    """
    fields = filled_dictionary(dictionary).where("view_name is not null and field is not null")
    fields = fields.select(view_key(F.col("view_name")).alias("view"), F.col("field").alias("column_name")).distinct()
    codes = parse_dictionary(dictionary).select(
        view_key(F.col("view_name")).alias("view"), F.col("field").alias("column_name"), F.explode(F.array("code", "label")).alias("text")
    )
    allowed = codes.groupBy("view", "column_name").agg(F.collect_set(F.lower("text")).alias("allowed"))
    return fields.join(allowed, ["view", "column_name"], "left")


def table_views(st: StudyTables, views: DataFrame) -> DataFrame:
    """(file_id, view) for study tables whose viewName annotation, or else form name, is a known view."""
    noted = entity_annotations(st.entities, ["file"]).where("key = 'viewName'")
    noted = noted.select(F.col("entity_id").alias("file_id"), view_key(F.get("vals", 0)).alias("view"), F.lit(1).alias("source"))
    noted = noted.join(st.headers.select("file_id"), "file_id", "left_semi")
    formed = form_names(st).select("file_id", view_key(F.col("form_name")).alias("view"), F.lit(2).alias("source"))
    known = noted.union(formed).join(views.select("view").distinct(), "view", "left_semi")
    return known.groupBy("file_id").agg(F.min_by("view", "source").alias("view"))


def check_against_dictionary(st: StudyTables, dictionary: DataFrame) -> DataFrame:
    """One row per study table and column: how it fits the dictionary fields of the table's view.

    ``status`` is missing (a field that the header lacks), undocumented (a column that the view
    lacks), invalid (some value is neither a code nor a label of its field) or valid. The id column
    is left out, and of columns with the same name the last counts. Tables without a view in the
    dictionary give no rows. Cells are counted per value before they meet the codes.
    Columns: file_id, column_name, status, n_values, n_invalid, invalid_values.
    """
    key = ["file_id", "column_name"]
    # These tables are small and read several times; written once, they don't repeat the parsing of lines.
    fields = written(view_fields(dictionary), "dictionary-fields")
    tables = written(table_views(st, fields), "table-views")
    header = st.header_columns().join(tables, "file_id").groupBy(*key, "view").agg(F.max("col_no").alias("col_no"))
    wanted = tables.join(fields, "view")
    missing = wanted.join(header, key, "left_anti").select(*key, F.lit("missing").alias("status"))
    ids = id_columns(st).select("file_id", (F.col("id_pos") + 1).alias("col_no"))
    columns = header.join(ids, ["file_id", "col_no"], "left_anti")
    columns = columns.join(wanted.select(*key, "allowed", F.lit(True).alias("documented")), key, "left")
    columns = written(columns, "checked-columns")

    cells = st.line_cells.join(columns.select("file_id", "col_no"), ["file_id", "col_no"], "left_semi")
    values = cells.where(~is_profile_missing(F.col("value"))).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    wrong = F.coalesce(~F.array_contains("allowed", F.lower("value")), F.lit(False))
    judged = values.join(columns.select(*key, "allowed"), key).withColumn("wrong", wrong)
    counts = judged.groupBy(*key).agg(
        F.sum("n").alias("n_values"), F.sum(F.when(F.col("wrong"), F.col("n"))).alias("n_invalid"), F.array_sort(F.collect_set(F.when(F.col("wrong"), F.col("value")))).alias("invalid_values")
    )
    status = F.when(F.col("documented").isNull(), "undocumented").when(F.col("n_invalid") > 0, "invalid").otherwise("valid")
    present = columns.join(counts, key, "left").select(*key, status.alias("status"), "n_values", "n_invalid", "invalid_values")
    return present.unionByName(missing, allowMissingColumns=True).select(
        *key, "status", F.coalesce("n_values", F.lit(0)).alias("n_values"), F.coalesce("n_invalid", F.lit(0)).alias("n_invalid"),
        F.coalesce("invalid_values", F.array().cast("array<string>")).alias("invalid_values"),
    )
