"""The rows of study tables as harmonised records, and what the portal holds for each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.missing import ID_MISSING_TOKENS, is_null_like
from vellum.functions.names import extension, file_format, last_folder
from vellum.operators.annotations import clean_values, entity_annotations
from vellum.operators.ordering import number_within
from vellum.operators.profiling import count_records, id_columns, participant_ids
from vellum.sources.states import written
from vellum.sources.study_tables import StudyTables, parsed_lines


def mapped_columns(st: StudyTables, rules: DataFrame, translations: DataFrame) -> DataFrame:
    """Per file, the mapping steps for its columns: field, rule_id, position and codes, in order.

    Of columns with the same name the last one counts.
    """
    columns = st.header_columns().groupBy("file_id", F.col("column_name").alias("source_column")).agg((F.max("col_no") - 1).alias("pos"))
    codes = translations.dropDuplicates(["source_column", "raw_value"]).groupBy("source_column")
    codes = codes.agg(F.array_sort(F.collect_list(F.struct("raw_value", "mapped_value"))).alias("codes"))
    used = rules.where(F.col("source_column").isNotNull()).select("source_column", F.col("rule_id").cast("long"), F.explode("targets").alias("field"))
    steps = columns.join(used, "source_column").join(codes, "source_column", "left")
    return steps.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("field", "rule_id", "pos", "codes"))).alias("steps"))


def _says_something(value: Column) -> Column:
    return (value != "") & ~is_null_like(value)


def harmonize_study_records(st: StudyTables, rules: DataFrame, translations: DataFrame) -> DataFrame:
    """Every data row's values for the mapped fields, with the participant they are about.

    All rules are applied to a line as it is parsed. Where several rules fill a field, the one with
    the lowest id that gives a value wins. Lines are parsed once; row numbers are then given to the
    much narrower results.
    Columns: file_id, row_no, field, participant_id, value, rule_id.
    """
    headers = st.headers.join(mapped_columns(st, rules, translations), "file_id", "left").join(id_columns(st), "file_id", "left")
    lines = parsed_lines(st.distinct, headers)

    def cell(pos: Column) -> Column:
        return F.coalesce(F.get("fields", pos), F.lit(""))

    def mapped(step: Column) -> Column:
        raw = cell(step["pos"])
        code = F.nullif(F.get(F.filter(step["codes"], lambda c: c["raw_value"] == raw), 0)["mapped_value"], F.lit(""))
        value = F.when(_says_something(raw), F.coalesce(code, raw))
        return F.struct(step["field"].alias("field"), step["rule_id"].alias("rule_id"), value.alias("value"))

    found = F.filter(F.transform("steps", mapped), lambda v: _says_something(v["value"]))
    participant = F.when(F.col("id_pos").isNotNull() & ~cell(F.col("id_pos")).isin(ID_MISSING_TOKENS), cell(F.col("id_pos")))
    narrow = written(lines.select("file_id", "line_no", participant.alias("participant_id"), found.alias("found")), "mapped-lines")
    first = F.filter("found", lambda v, i: (i == 0) | (F.get("found", i - 1)["field"] != v["field"]))
    rows = number_within(narrow.withColumn("found", first), ["file_id"], "line_no", "row_no")
    return rows.select("file_id", "row_no", "participant_id", F.explode("found").alias("v")).select(
        "file_id", "row_no", "v.field", "participant_id", "v.value", "v.rule_id"
    )


def participant_holdings(st: StudyTables) -> DataFrame:
    """What belongs to each participant: tables with their id, and files in a folder named like it.

    Columns: participant_id, item, records (of tables), is_file and format (of files).
    """
    ids = participant_ids(st).withColumnRenamed("pid", "participant_id")
    tables = ids.groupBy("participant_id", F.col("file_id").alias("item")).agg(F.count(F.lit(1)).alias("records"))
    own = st.entities.where(F.col("kind") == "file").select(
        last_folder(F.col("path")).alias("participant_id"),
        F.col("entity_id").alias("item"),
        F.lit(True).alias("is_file"),
        file_format(extension(F.col("name"))).alias("format"),
    )
    return written(tables.unionByName(own, allowMissingColumns=True), "participant-holdings")


def dataset_members(entities: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (container_id, item) of datasets and their members."""
    datasets = entities.where(F.col("kind") == "dataset").select(F.col("entity_id").alias("container_id"))
    return members.join(datasets, "container_id", "left_semi").select("container_id", F.col("member_id").alias("item")).distinct()


def participant_inventory(st: StudyTables, members: DataFrame) -> DataFrame:
    """Per participant: tables, data rows, files, their formats, and datasets that hold any of these.

    Columns: participant_id, n_tables, n_records, n_files, formats, n_datasets.
    """
    held = participant_holdings(st)
    within = held.join(dataset_members(st.entities, members), "item").select("participant_id", "container_id").distinct()
    n_datasets = within.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_datasets"))
    counts = held.groupBy("participant_id").agg(
        F.count("records").alias("n_tables"),
        F.sum("records").alias("n_records"),
        F.count("is_file").alias("n_files"),
        F.array_sort(F.collect_set("format")).alias("formats"),
    )
    found = counts.where("n_tables > 0").join(n_datasets, "participant_id", "left")
    return found.select("participant_id", "n_tables", "n_records", "n_files", "formats", F.coalesce("n_datasets", F.lit(0)).alias("n_datasets"))


def summarize_datasets(st: StudyTables, members: DataFrame) -> DataFrame:
    """What the files of each dataset hold: size, records, participants, formats and data types.

    Participants count if their id is in one of the dataset's study tables, or if one of its files
    is their own. A dataset without files has zeros and empty lists.
    Columns: dataset_id, n_files, total_bytes, n_records, n_participants, formats, data_types.
    """
    edges = written(dataset_members(st.entities, members), "dataset-members")
    records = count_records(st).where("file_id is not null").withColumnRenamed("file_id", "item")
    types = clean_values(entity_annotations(st.entities, ["file"]).where("key = 'dataType'"))
    types = types.select(F.col("entity_id").alias("item"), F.filter("vals", lambda v: v != "").alias("types"))
    files = st.entities.where("kind = 'file'").select(F.col("entity_id").alias("item"), "content_size", file_format(extension(F.col("name"))).alias("format"))
    files = files.join(records, "item", "left").join(types, "item", "left")
    facts = edges.join(files, "item").groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("content_size").alias("total_bytes"),
        F.sum("n_rows").alias("n_records"),
        F.array_sort(F.collect_set("format")).alias("formats"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("data_types"),
    )
    held = participant_holdings(st)
    studied = held.where("records is not null").select("participant_id").distinct()
    people = held.join(edges, "item").select("container_id", "participant_id").distinct().join(studied, "participant_id", "left_semi")
    people = people.groupBy("container_id").agg(F.count(F.lit(1)).alias("n_participants"))
    datasets = st.entities.where("kind = 'dataset'").select(F.col("entity_id").alias("container_id"))
    found = datasets.join(facts, "container_id", "left").join(people, "container_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_files", "total_bytes", "n_records", "n_participants")]
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("formats", "data_types")]
    return found.select(F.col("container_id").alias("dataset_id"), *numbers, *lists)
