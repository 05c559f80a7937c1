"""Metadata descriptors of study tables, all from one count of the values in each column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.missing import is_profile_missing
from vellum.functions.names import strip_last_suffix
from vellum.operators.ordering import ranked_within
from vellum.operators.profiling import as_number, inferred_type, type_evidence
from vellum.sources.states import written
from vellum.sources.study_tables import StudyTables

COLUMN = ["file_id", "col_no"]


def count_values(st: StudyTables) -> DataFrame:
    """Rows and first line of every value per column: file_id, col_no, value, missing, n, first_row.

    Of columns with the same name only the last one counts.
    """
    counts = st.line_cells.groupBy(*COLUMN, "value").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_row"))
    last = st.header_columns().groupBy("file_id", "column_name").agg(F.max("col_no").alias("col_no")).select(*COLUMN)
    return counts.join(last, COLUMN, "left_semi").withColumn("missing", is_profile_missing(F.col("value")))


def describe_columns(counts: DataFrame, enum_threshold: int = 20) -> DataFrame:
    """Per column: data_type, required, range, and for enum columns the valid values."""
    there = ~F.col("missing")
    value = F.when(there, F.col("value"))
    stats = counts.groupBy(*COLUMN).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("n_missing"),
        F.count_if(there).alias("nd"),
        F.min(as_number(value)).alias("least"),
        F.max(as_number(value)).alias("most"),
        *type_evidence(value),
    )
    numeric = F.col("data_type").isin("integer", "float")
    described = stats.withColumn("data_type", inferred_type(F.col("nd") > 0, F.col("nd"), enum_threshold)).select(
        *COLUMN,
        "n_rows",
        "data_type",
        (F.col("n_missing") / F.col("n_rows") < 0.1).alias("required"),
        F.when(numeric, F.col("least")).alias("min_value"),
        F.when(numeric, F.col("most")).alias("max_value"),
    )
    enums = counts.where(there).join(described.where("data_type = 'enum'"), COLUMN, "left_semi")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rank"), "first_row", "value", "n")))
    valid = enums.groupBy(*COLUMN).agg(F.transform(ranked, lambda v: F.struct(v["value"].alias("value"), v["n"].alias("n"))).alias("valid_values"))
    return described.join(valid, COLUMN, "left")


def pick_examples(counts: DataFrame, columns: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` example values per column: the most frequent of an enum, evenly spaced numbers, else the first ones."""
    typed = counts.where("not missing").join(columns.select(*COLUMN, "data_type"), COLUMN)
    numbers = ranked_within(typed.where("data_type in ('integer', 'float')").withColumn("x", as_number(F.col("value"))), COLUMN, ["x", "value"], "rank")
    step = F.greatest(F.lit(1), F.floor(F.col("distinct") / n))
    numbers = numbers.join(numbers.groupBy(*COLUMN).agg(F.max("rank").alias("distinct")), COLUMN).withColumn("step", step)
    spaced = numbers.where("(rank - 1) % step = 0").withColumn("place", (F.col("rank") - 1) / F.col("step") + 1)
    often = F.when(F.col("data_type") == "enum", -F.col("n"))
    first = Window.partitionBy(*COLUMN).orderBy(often, "first_row", "value")
    others = typed.where("data_type not in ('integer', 'float')").withColumn("place", F.row_number().over(first))
    picked = spaced.select(*COLUMN, "place", "value").unionByName(others.select(*COLUMN, "place", "value")).where(F.col("place") <= n)
    return picked.groupBy(*COLUMN).agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("examples"))


def describe_study_tables(st: StudyTables) -> tuple[DataFrame, DataFrame]:
    """(descriptors, documents): one row per study table with data, and the same as JSON with example values.

    Descriptors: file_id, table_name, n_rows, attributes (in header order: name, data_type,
    required, min_value, max_value, valid_values). Documents: file_id, document.
    """
    counts = written(count_values(st), "value-counts")
    columns = written(describe_columns(counts), "described-columns")
    named = columns.join(st.header_columns(), COLUMN).join(pick_examples(counts, columns), COLUMN, "left")
    fields = [F.col("column_name").alias("name"), "data_type", "required", "min_value", "max_value", "valid_values"]
    each = F.struct("col_no", F.struct(*fields).alias("a"), F.struct(*fields, "examples").alias("d"))
    tables = named.groupBy("file_id").agg(F.max("n_rows").alias("n_rows"), F.array_sort(F.collect_list(each)).alias("c"))
    names = st.entities.select(F.col("entity_id").alias("file_id"), strip_last_suffix(F.col("name")).alias("table_name"))
    tables = written(tables.join(names, "file_id", "left"), "table-descriptors")
    head = ["file_id", "table_name", "n_rows"]
    document = F.to_json(F.struct(*head, F.col("c.d").alias("attributes")), {"ignoreNullFields": "false"})
    return tables.select(*head, F.col("c.a").alias("attributes")), tables.select("file_id", document.alias("document"))
