"""Profiling study tables: counts, participants, domains, types and examples.

All aggregates are exact hash aggregates with partial (map-side) and final phases unless
the function name says ``approx``. Per-file results never gather a whole file into one
task: counts and distinct counts are partial aggregates and ranked outputs use window
limits that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.missing import ID_MISSING_TOKENS, is_profile_missing
from vellum.functions.names import strip_last_suffix
from vellum.operators.ordering import ranked_within
from vellum.operators.rules import checked_broadcast
from vellum.sources.states import written
from vellum.sources.study_tables import BLOCK, StudyTables, cells_from, dealt_out, parsed_lines

DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
CANONICAL_INTEGER = r"^-?(0|[1-9]\d*)$"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
# Tokens accepted as boolean by type inference, compared lower-cased.
BOOLEAN_TOKENS = ["true", "false", "yes", "no", "0", "1"]
ENUM_THRESHOLD = 20  # text columns with at most so many distinct values are enums


def as_number(value) -> F.Column:
    """Double value of text that parses as a decimal number, else null."""
    return F.when(value.rlike(DECIMAL_NUMBER), value.try_cast("double"))


def _match_position(pattern: str) -> Column:
    """0-based position of the first name in ``header`` (lower-cased) matching ``pattern``."""
    pos = F.array_position(
        F.transform("header", lambda h: F.lower(h).rlike(pattern)), F.lit(True)
    )
    return F.when(pos > 0, pos - 1).cast("int")


def _first_header_match(headers: DataFrame, pattern: str, alias: str) -> DataFrame:
    """Per file, the 0-based position of the first header name (lower-cased) matching ``pattern``."""
    return headers.select("file_id", _match_position(pattern).alias(alias))


def count_records(st: StudyTables) -> DataFrame:
    """Data rows per file (header, blank lines and repeated deliveries excluded) plus a total row."""
    per_file = st.data.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    files = st.headers.select("file_id").join(per_file, "file_id", "left").select(
        "file_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows")
    )
    total = files.agg(F.sum("n_rows").cast("long").alias("n_rows")).select(
        F.lit(None).cast("long").alias("file_id"), "n_rows"
    )
    return files.unionByName(total)


def id_columns(st: StudyTables) -> DataFrame:
    """Per file, the 0-based position ``id_pos`` of its participant column (null if it has none)."""
    return _first_header_match(st.headers, "subj|uid", "id_pos")


def participant_ids(st: StudyTables, pattern: str = "subj|uid") -> DataFrame:
    """(file_id, participant) pairs from each file's id column, missing tokens removed."""
    headers = st.headers.withColumn("id_pos", _match_position(pattern)).where(F.col("id_pos").isNotNull())
    return (
        parsed_lines(st.distinct, headers)
        .select("file_id", F.coalesce(F.get("fields", F.col("id_pos")), F.lit("")).alias("pid"))
        .where(~F.col("pid").isin(ID_MISSING_TOKENS))
    )


def count_participants(st: StudyTables) -> DataFrame:
    """Distinct participant ids per file and over all files (the total is not a sum)."""
    ids = participant_ids(st).distinct()
    per_file = ids.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    id_pos = _first_header_match(st.headers, "subj|uid", "id_pos")
    files = id_pos.join(per_file, "file_id", "left").select(
        "file_id",
        F.when(F.col("id_pos").isNull(), F.lit(None)).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias(
            "n_participants"
        ),
    )
    total = ids.select("pid").distinct().agg(F.count(F.lit(1)).cast("long").alias("n_participants")).select(
        F.lit(None).cast("long").alias("file_id"), "n_participants"
    )
    return files.unionByName(total)


def approx_participants(st: StudyTables, lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct participants per file and overall, from mergeable HLL sketches.

    Files (and the total) whose estimate is under twice ``exact_below`` are recounted
    exactly; their distinct sets are small, so the recount stays cheap. The lines are parsed
    once: sketches and recounts read the stored ids.
    """
    ids = written(participant_ids(st), "participant-ids")
    sketches = ids.groupBy("file_id").agg(F.hll_sketch_agg("pid", lg_k).alias("sk"))
    est = sketches.select("file_id", F.hll_sketch_estimate("sk").alias("est"))
    small = est.where(F.col("est") < 2 * exact_below).select("file_id")
    exact = ids.join(small, "file_id", "left_semi").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("exact")
    )
    id_pos = _first_header_match(st.headers, "subj|uid", "id_pos")
    files = (
        id_pos.join(est, "file_id", "left")
        .join(exact, "file_id", "left")
        .select(
            "file_id",
            F.when(F.col("id_pos").isNull(), F.lit(None))
            .otherwise(F.coalesce("exact", "est", F.lit(0)))
            .cast("long")
            .alias("n_participants"),
        )
    )
    total_est = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("est")).first()["est"] or 0
    if total_est < 2 * exact_below:
        total = ids.select("pid").distinct().agg(F.count(F.lit(1)).cast("long").alias("n_participants"))
    else:
        total = ids.sparkSession.range(1).select(F.lit(int(total_est)).cast("long").alias("n_participants"))
    total = total.select(F.lit(None).cast("long").alias("file_id"), "n_participants")
    return files.unionByName(total)


SUBJECT_FILES_LIKE = "subjects\\_%.csv"


def subject_tables(lines: DataFrame, entities: DataFrame, file_glob_like: str = SUBJECT_FILES_LIKE) -> StudyTables:
    """Study tables restricted to subject metadata files before any parsing.

    The lines are semi-joined with the (checked, broadcast) ids of files whose name matches,
    so the dedup and numbering shuffles only see the subject files' lines.
    """
    ids = checked_broadcast(entities.where(F.col("name").like(file_glob_like)).select(F.col("entity_id").alias("file_id")))
    return StudyTables(lines.join(ids, "file_id", "left_semi"), entities)


def consolidate_subjects(st: StudyTables, file_glob_like: str = SUBJECT_FILES_LIKE) -> DataFrame:
    """One record per subject; per column the last row (by file name, then row) having it wins."""
    rows = st.data.join(
        st.headers.where(F.col("name").like(file_glob_like)).select("file_id", "name"), "file_id", "left_semi"
    ).join(st.headers.select("file_id", "name"), "file_id")
    sid_pos = F.array_position("header", F.lit("subject_id"))
    with_sid = rows.where(sid_pos > 0).withColumn(
        "subject_id", F.coalesce(F.get("fields", (sid_pos - 1).cast("int")), F.lit(""))
    ).where(F.col("subject_id") != "")
    cells = with_sid.select(
        "subject_id",
        "name",
        "file_id",
        "line_no",
        F.posexplode("header").alias("pos", "column_name"),
        "fields",
    ).select(
        "subject_id",
        "column_name",
        F.struct("name", "file_id", "line_no").alias("ord"),
        F.coalesce(F.get("fields", F.col("pos")), F.lit("")).alias("value"),
    )
    return cells.groupBy("subject_id", "column_name").agg(F.max_by("value", "ord").alias("value"))


def _column_domains(st: StudyTables, max_values: int | None) -> DataFrame:
    """Per column name: number of distinct non-empty values and their sorted list (capped)."""
    pairs = st.line_cells.where(F.col("value") != "").select("column_name", "value").distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    if max_values is None:
        small = counts
    else:
        small = counts.where(F.col("n_distinct") <= max_values)
    listed = pairs.join(small.select("column_name"), "column_name", "left_semi").groupBy("column_name").agg(
        F.array_sort(F.collect_list("value")).alias("values")
    )
    names = st.header_columns().select("column_name").distinct()
    return (
        names.join(counts, "column_name", "left")
        .join(listed, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            F.when(F.coalesce("n_distinct", F.lit(0)) == 0, F.array().cast("array<string>"))
            .otherwise(F.col("values"))
            .alias("values"),
        )
    )


def value_domains(st: StudyTables, max_values: int = 50) -> DataFrame:
    return _column_domains(st, max_values)


def mapping_scaffold_from_tables(st: StudyTables, max_values: int = 50) -> DataFrame:
    """Blank mapping rows for every study-table column, with its values when few."""
    n_files = st.header_columns().select("file_id", "column_name").distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_files")
    )
    return (
        _column_domains(st, max_values)
        .join(n_files, "column_name")
        .select(
            F.col("column_name").alias("source_column"),
            "n_files",
            "values",
            F.lit(None).cast("string").alias("target"),
        )
    )


def profile_columns(st: StudyTables) -> DataFrame:
    """Per (file, column): totals, missing, distinct, numeric range and required flag."""
    c = st.line_cells.withColumn("missing", is_profile_missing(F.col("value")))
    present = F.when(~F.col("missing"), F.col("value"))
    num = F.when(~F.col("missing"), as_number(F.col("value")))
    return c.groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_total"),
        F.count_if("missing").cast("long").alias("n_missing"),
        F.count_distinct(present).cast("long").alias("n_distinct"),
        F.min(num).alias("min_value"),
        F.max(num).alias("max_value"),
    ).withColumn("required", (F.col("n_missing") / F.col("n_total")) < 0.1)


def present_cells(st: StudyTables) -> DataFrame:
    """Cells that are not missing in the profiling sense."""
    return st.line_cells.where(~is_profile_missing(F.col("value")))


def type_evidence(v: Column) -> list[Column]:
    """Aggregates telling which types hold for all values of a column; null values don't count."""
    return [
        F.bool_and(F.lower(v).isin(BOOLEAN_TOKENS)).alias("all_bool"),
        F.bool_and(v.rlike(ISO_DATE_SHAPE)).alias("all_date"),
        F.bool_and(v.rlike(CANONICAL_INTEGER)).alias("all_int"),
        F.bool_and(F.when(v.isNotNull(), as_number(v).isNotNull())).alias("all_num"),
    ]


def inferred_type(has_values: Column, n_distinct: Column, enum_threshold: int) -> Column:
    """The first type that the evidence allows."""
    return (
        F.when(~has_values, "string")
        .when(F.col("all_bool"), "boolean")
        .when(F.col("all_date"), "date")
        .when(F.col("all_int"), "integer")
        .when(F.col("all_num"), "float")
        .when(n_distinct <= enum_threshold, "enum")
        .otherwise("string")
    )


def infer_column_types(st: StudyTables, enum_threshold: int = ENUM_THRESHOLD) -> DataFrame:
    """Per (file, column) the first type that holds for all non-missing values."""
    v = F.col("value")
    stats = present_cells(st).groupBy("file_id", "column_name").agg(*type_evidence(v), F.count_distinct(v).alias("nd"))
    cols = st.line_cells.select("file_id", "column_name").distinct()
    t = inferred_type(F.col("nd").isNotNull(), F.col("nd"), enum_threshold)
    return cols.join(stats, ["file_id", "column_name"], "left").select("file_id", "column_name", t.alias("inferred_type"))


def value_counts(st: StudyTables) -> DataFrame:
    """Each non-missing value per (file, column): how often it occurs and its first line.

    Values are counted where their lines are, then dealt out by column. Columns of files with
    several blocks of lines are cut into as many parts (``part``) by value.
    """
    lines = parsed_lines(st.distinct, st.headers.withColumn("parts", F.size("blocks")))
    cells = cells_from(lines, "line_no", BLOCK, "parts").where(~is_profile_missing(F.col("value")))
    of_blocks = cells.groupBy("file_id", BLOCK, "parts", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_row")
    )
    part = F.pmod(F.xxhash64("value"), F.col("parts"))
    dealt = dealt_out(of_blocks.withColumn("part", part), st.lines.count(), "file_id", "column_name", "part")
    return dealt.groupBy("file_id", "column_name", "part", "value").agg(
        F.sum("n").cast("long").alias("n"), F.min("first_row").alias("first_row")
    )


def top_values(st: StudyTables, k: int = 50) -> DataFrame:
    """Most frequent non-missing values per (file, column), ties by first appearance."""
    return most_frequent(value_counts(st), k)


def most_frequent(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` values of each column, chosen among the first ``k`` of each of its parts."""
    order = [F.col("n").desc(), F.col("first_row"), F.col("value")]
    of_parts = Window.partitionBy("file_id", "column_name", "part").orderBy(*order)
    of_columns = Window.partitionBy("file_id", "column_name").orderBy(*order)
    return (
        counts.withColumn("rank", F.row_number().over(of_parts))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(of_columns).cast("int"))
        .where(F.col("rank") <= k)
        .select("file_id", "column_name", "rank", "value", "n")
    )


def example_values(st: StudyTables, n: int = 5) -> DataFrame:
    """Up to ``n`` example values per (file, column), chosen by inferred type.

    The lines are parsed once; types and examples both come from the stored counts of values.
    """
    distinct = written(value_counts(st), "value-counts")
    evidence = distinct.groupBy("file_id", "column_name").agg(*type_evidence(F.col("value")), F.count("value").alias("nd"))
    inferred = inferred_type(F.lit(True), F.col("nd"), ENUM_THRESHOLD).alias("inferred_type")
    types = written(evidence.select("file_id", "column_name", inferred), "column-types")
    enum_ex = (
        most_frequent(distinct, n)
        .join(types.where(F.col("inferred_type") == "enum"), ["file_id", "column_name"], "left_semi")
        .select("file_id", "column_name", F.col("rank").alias("pos"), "value")
    )
    numeric = distinct.join(
        types.where(F.col("inferred_type").isin("integer", "float")), ["file_id", "column_name"], "left_semi"
    ).withColumn("x", F.col("value").try_cast("double"))
    g = ["file_id", "column_name"]
    numeric = ranked_within(numeric, g, ["x", "value"], "rank").withColumn("i", F.col("rank") - 1)
    numeric = (
        numeric.join(numeric.groupBy(*g).agg(F.count(F.lit(1)).alias("d")), g)
        .withColumn("s", F.greatest(F.lit(1), F.floor(F.col("d") / n)))
        .where((F.col("i") % F.col("s") == 0) & (F.col("i") < F.col("s") * n))
        .select(*g, (F.col("i") / F.col("s") + 1).cast("int").alias("pos"), "value")
    )
    other = distinct.join(
        types.where(~F.col("inferred_type").isin("enum", "integer", "float")), g, "left_semi"
    )
    wo = Window.partitionBy(*g).orderBy("first_row", "value")
    other = other.withColumn("pos", F.row_number().over(wo).cast("int")).where(F.col("pos") <= n).select(
        *g, "pos", "value"
    )
    picked = enum_ex.unionByName(numeric).unionByName(other)
    return picked.groupBy(*g).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda s: s["value"]).alias("examples")
    )


def subject_cardinality(st: StudyTables) -> DataFrame:
    """``single`` or ``multi`` per file, from its id column or else its row count."""
    id_pos = _first_header_match(st.headers, "subj|uid|guid", "id_pos")
    rows = parsed_lines(st.distinct, st.headers.withColumn("id_pos", _match_position("subj|uid|guid"))).select(
        "file_id", F.when(F.col("id_pos").isNotNull(), F.get("fields", F.col("id_pos"))).alias("sid")
    )
    stats = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("sid") != "", F.col("sid"))).alias("n_ids"),
    )
    j = id_pos.join(stats, "file_id", "left")
    card = (
        F.when(F.coalesce("n_rows", F.lit(0)) == 0, "single")
        .when(F.col("id_pos").isNotNull() & (F.col("n_ids") > 1), "multi")
        .when(F.col("id_pos").isNull() & (F.col("n_rows") > 1), "multi")
        .otherwise("single")
    )
    return j.select("file_id", card.alias("cardinality"))


def form_names(st: StudyTables) -> DataFrame:
    """Form name per file from a form-name column on the first data row, else the file name."""
    fpos = F.array_position(
        F.transform("header", lambda h: F.regexp_replace(F.lower(h), "[ _]", "") == "formname"), F.lit(True)
    )
    h = st.headers.select("file_id", "name", F.when(fpos > 0, fpos - 1).cast("int").alias("fpos"))
    first = st.data.groupBy("file_id").agg(F.min_by("fields", "line_no").alias("fields"))
    j = h.join(first, "file_id", "left")
    val = F.when(F.col("fpos").isNotNull(), F.get("fields", F.col("fpos")))
    use_col = F.coalesce(val != "", F.lit(False))
    return j.select(
        "file_id",
        F.when(use_col, val).otherwise(strip_last_suffix(F.col("name"))).alias("form_name"),
        F.when(use_col, "column").otherwise("file_name").alias("source"),
    )


def dominant_view(st: StudyTables, rules: DataFrame) -> DataFrame:
    """The mapping view owning most of a file's header columns (ties: smallest name)."""
    views = rules.where(F.col("source_column").isNotNull() & F.col("view_name").isNotNull()).select(
        F.col("source_column").alias("column_name"), "view_name"
    ).distinct()
    owned = st.header_columns().select("file_id", "column_name").distinct().join(views, "column_name")
    counts = owned.groupBy("file_id", "view_name").agg(F.count(F.lit(1)).cast("long").alias("n_columns"))
    return counts.groupBy("file_id").agg(
        F.min_by(F.struct("view_name", "n_columns"), F.struct(-F.col("n_columns"), F.col("view_name"))).alias("b")
    ).select("file_id", "b.view_name", "b.n_columns")


def approx_value_quantiles(st: StudyTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each numeric column over all files."""
    nums = present_cells(st).select("column_name", as_number(F.col("value")).alias("x")).where(
        F.col("x").isNotNull()
    )
    return nums.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("x", [0.5, 0.9], accuracy).alias("q"),
    ).select("column_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
