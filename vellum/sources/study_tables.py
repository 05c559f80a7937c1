"""Study tables delivered as raw text lines: parsing them into long cells.

``study_lines`` holds one row per physical line (file_id, line_no, line). A file's header
is its lowest line_no; headers differ from file to file, so fields are matched to header
names per file rather than by a shared schema. The output ``cells`` table has one row per
data line and header column and is the shared input of profiling and mapping jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.delimited import split_fields
from vellum.functions.missing import trim_space_tab
from vellum.operators.ordering import number_within

BOM = "\ufeff"
BLOCK = "__block"  # part of a file: so many neighbouring line numbers, which one task holds
LINES_PER_BLOCK = 1 << 16
LINES_PER_TASK = 1 << 18  # so that a task's memory doesn't grow with the tables


def delimiter_for(name) -> F.Column:
    """Tab for names ending in .tsv (case ignored), else comma."""
    return F.when(F.lower(name).endswith(".tsv"), F.lit("\t")).otherwise(F.lit(","))


def dealt_out(rows: DataFrame, n_lines: int, *by: str) -> DataFrame:
    """``rows`` that come from ``n_lines`` lines, shuffled by columns into tasks of bounded size."""
    tasks = n_lines // LINES_PER_TASK + 1
    few = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(*by) if few else rows.repartition(tasks, *by)


def in_blocks(lines: DataFrame) -> DataFrame:
    """The lines dealt out by file and block of line numbers.

    This is the only shuffle of the lines: repeats, headers and row numbers are settled within
    blocks, and a very large file lies in many tasks.
    """
    block = F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK)).cast("long")
    return dealt_out(lines.select("file_id", "line_no", "line", block.alias(BLOCK)), lines.count(), "file_id", BLOCK)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no), in blocks; repeated deliveries of a line count once."""
    return in_blocks(lines).dropDuplicates(["file_id", BLOCK, "line_no"])


def file_headers(lines: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per file present in the lines (in blocks).

    file_id, name, delim, header_line_no, header_raw (BOM kept), has_bom, header (array of
    trimmed names), blocks (array of the file's blocks).
    """
    of_blocks = lines.groupBy("file_id", BLOCK).agg(F.min(F.struct("line_no", "line")).alias("first"))
    header_rows = of_blocks.groupBy("file_id").agg(F.min("first").alias("first"), F.collect_list(BLOCK).alias("blocks")).select(
        "file_id", F.col("first.line_no").alias("header_line_no"), F.col("first.line").alias("header_raw"), "blocks"
    )
    names = entities.select(F.col("entity_id").alias("file_id"), "name")
    return (
        header_rows.join(names, "file_id", "left")
        .withColumn("delim", delimiter_for(F.col("name")))
        .withColumn("has_bom", F.col("header_raw").startswith(BOM))
        .withColumn(
            "header",
            split_fields(F.regexp_replace("header_raw", "^" + BOM, ""), F.col("delim")),
        )
    )


def parsed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-blank data lines with their split fields, keyed by line_no (not yet numbered).

    Further columns of ``headers`` are kept. Each block meets its own copy of the header.
    """
    of_blocks = headers.drop("name", "has_bom", "header_raw").withColumn(BLOCK, F.explode("blocks")).drop("blocks")
    joined = lines.join(of_blocks, ["file_id", BLOCK]).where(
        (F.col("line_no") != F.col("header_line_no")) & (trim_space_tab(F.col("line")) != "")
    )
    return joined.withColumn("fields", split_fields(F.col("line"), F.col("delim")))


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-blank data lines with row_no (1, 2, ... in line_no order) and their split fields."""
    return number_within(parsed_lines(lines, headers), ["file_id"], "line_no", "row_no", blocks=BLOCK)


def cells_from(data: DataFrame, order_col: str = "row_no", *kept: str) -> DataFrame:
    return data.select(
        "file_id", order_col, *kept, "fields", F.posexplode("header").alias("pos", "column_name")
    ).select(
        "file_id",
        order_col,
        *kept,
        (F.col("pos") + 1).cast("int").alias("col_no"),
        "column_name",
        F.coalesce(F.get(F.col("fields"), F.col("pos")), F.lit("")).alias("value"),
    )


def ingest_study_tables(lines: DataFrame, entities: DataFrame) -> DataFrame:
    """Long cells: file_id, row_no, col_no, column_name, value."""
    distinct = distinct_lines(lines)
    headers = file_headers(distinct, entities)
    return cells_from(data_lines(distinct, headers))


def study_table_quality(lines: DataFrame, entities: DataFrame) -> DataFrame:
    """Per file: ragged lines, repeated deliveries, byte-order mark and blank header names."""
    distinct = distinct_lines(lines)
    headers = file_headers(distinct, entities)
    repeated = lines.groupBy("file_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("n_repeated")
    )
    data = parsed_lines(distinct, headers)
    nfields = F.size("fields")
    ragged = data.groupBy("file_id").agg(
        F.count_if(nfields < F.size("header")).alias("n_short"),
        F.count_if(nfields > F.size("header")).alias("n_long"),
    )
    return (
        headers.select(
            "file_id",
            "has_bom",
            F.size(F.filter("header", lambda h: h == "")).cast("int").alias("n_blank_headers"),
        )
        .join(ragged, "file_id", "left")
        .join(repeated, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("n_short", F.lit(0)).cast("long").alias("n_short"),
            F.coalesce("n_long", F.lit(0)).cast("long").alias("n_long"),
            F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
            "has_bom",
            "n_blank_headers",
        )
    )


class StudyTables:
    """The parsed forms of the study-table lines, built once per job.

    ``headers``: one row per file; ``rows``: one row per data line with its fields and
    row_no; ``cells``: one row per data line and header column, with row_no.

    Numbering rows takes another pass over the lines, so jobs that only count rows or need
    their order use ``data`` and ``line_cells`` instead: the same rows and cells keyed by
    line_no, which orders a file's rows exactly as row_no does.
    """

    def __init__(self, lines: DataFrame, entities: DataFrame):
        self.lines = lines
        self.entities = entities
        self.distinct = distinct_lines(lines)
        self.headers = file_headers(self.distinct, entities)
        self.data = parsed_lines(self.distinct, self.headers)
        self.line_cells = cells_from(self.data, "line_no")
        self.rows = data_lines(self.distinct, self.headers)
        self.cells = cells_from(self.rows)

    def header_columns(self) -> DataFrame:
        """One row per (file, header column): file_id, col_no, column_name."""
        return self.headers.select("file_id", F.posexplode("header").alias("pos", "column_name")).select(
            "file_id", (F.col("pos") + 1).cast("int").alias("col_no"), "column_name"
        )
