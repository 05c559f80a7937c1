"""Participants across study tables: their visits, how their ratings change, and facts that conflict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.missing import ID_MISSING_TOKENS, is_null_like, is_profile_missing
from vellum.operators.profiling import id_columns
from vellum.operators.rules import checked_broadcast
from vellum.sources.study_tables import StudyTables, parsed_lines

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
DAYS_PER_YEAR = 365.25

# Facts about a participant that no later visit should change.
FIXED_FACTS = ("sex", "year_of_birth", "ethnicity", "handedness")


def written_date(text: Column) -> Column:
    """Date of a text like 2024-01-31 or 01/31/2024; null for other texts and days that don't exist."""
    turned = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.when(text.rlike(ISO_DATE), text).when(text.rlike(MONTH_FIRST_DATE), turned).try_cast("date")


def participant_rows(st: StudyTables, columns: dict[str, str]) -> DataFrame:
    """Data rows with a participant id: file_id, participant_id and the named cells.

    ``columns`` maps output names to exact header names. Of header columns with the same name
    the last one counts; a cell is null in tables without the column, and "" where a line is short.
    """

    def last(name: str) -> Column:
        place = F.array_position(F.reverse("header"), F.lit(name))
        return F.when(place > 0, F.size("header") - place).cast("int")

    places = st.headers.select("file_id", *[last(name).alias(f"{out}_pos") for out, name in columns.items()])
    places = places.join(id_columns(st).where("id_pos is not null"), "file_id")

    def cell(place: str) -> Column:
        return F.when(F.col(place).isNotNull(), F.coalesce(F.get("fields", F.col(place)), F.lit("")))

    rows = parsed_lines(st.distinct, st.headers.join(places, "file_id"))
    rows = rows.select("file_id", cell("id_pos").alias("participant_id"), *[cell(f"{out}_pos").alias(out) for out in columns])
    return rows.where(~F.col("participant_id").isin(ID_MISSING_TOKENS))


def visit_timeline(st: StudyTables) -> DataFrame:
    """One row per participant and date of a visit, over all study tables.

    A visit is a row with a participant id and an existing date in the column visit_date.
    Columns: participant_id, visit_date, study_day (0 for the first), days_since_previous (null
    for the first), n_tables, visits (the distinct names that the column visit gives, sorted).
    """
    rows = participant_rows(st, {"date": "visit_date", "visit": "visit"}).withColumn("visit_date", written_date(F.col("date")))
    named = F.when(~is_profile_missing(F.col("visit")), F.col("visit"))
    dated = rows.where("visit_date is not null").groupBy("participant_id", "visit_date", "file_id").agg(F.collect_set(named).alias("names"))
    days = dated.groupBy("participant_id", "visit_date").agg(
        F.count(F.lit(1)).alias("n_tables"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("visits")
    )
    in_order = Window.partitionBy("participant_id").orderBy("visit_date")
    return days.select(
        "participant_id",
        "visit_date",
        F.date_diff("visit_date", F.first("visit_date").over(in_order)).alias("study_day"),
        F.date_diff("visit_date", F.lag("visit_date").over(in_order)).alias("days_since_previous"),
        "n_tables",
        "visits",
    )


def functional_decline(st: StudyTables, score: str = "total", lowest: float = 0, highest: float = 48) -> DataFrame:
    """How fast each participant's rating changes: the slope of the line that fits best, per year.

    A rating is a visit with a plain number between ``lowest`` and ``highest`` in the column
    ``score``; every row counts, also several on one date. The slope is null if all ratings have
    the same date. Columns: participant_id, n_ratings, first_date, last_date, slope_per_year.
    """
    rows = participant_rows(st, {"date": "visit_date", "score": score}).withColumn("visit_date", written_date(F.col("date")))
    value = F.when(F.col("score").rlike(PLAIN_NUMBER), F.col("score").try_cast("double"))
    rated = rows.withColumn("value", value).where(F.col("visit_date").isNotNull() & F.col("value").between(lowest, highest))
    fitted = rated.groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
        F.regr_slope("value", F.unix_date("visit_date").cast("double")).alias("slope"),
    )
    per_year = F.round(F.col("slope") * DAYS_PER_YEAR, 6) + F.lit(0.0)  # never -0.0
    return fitted.select(
        "participant_id", "n_ratings", "first_date", "last_date", F.when(F.col("first_date") < F.col("last_date"), per_year).alias("slope_per_year")
    )


def subject_conflicts(st: StudyTables, translations: DataFrame, facts: tuple[str, ...] = FIXED_FACTS) -> DataFrame:
    """Participants whose rows state different values for a fact that shouldn't change.

    Values are compared after translation and without regard to case; missing and null-like ones
    say nothing. Rows are counted per value and table before they meet the translations, so a
    frequent value costs no more than a rare one.
    Columns: participant_id, column_name, values (sorted), n_rows (for each value), n_tables.
    """
    rows = participant_rows(st, {f"fact_{i}": name for i, name in enumerate(facts)})
    stated = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"fact_{i}").alias("raw")) for i, name in enumerate(facts)]))
    raw = rows.select("file_id", "participant_id", stated.alias("s")).select("file_id", "participant_id", "s.*")
    raw = raw.where(~is_profile_missing(F.col("raw")) & ~is_null_like(F.col("raw")))
    counted = raw.groupBy("participant_id", "column_name", "file_id", "raw").agg(F.count(F.lit(1)).alias("n"))
    codes = translations.where(F.col("source_column").isin(*facts) & (F.col("mapped_value") != "")).dropDuplicates(["source_column", "raw_value"])
    codes = checked_broadcast(codes.select(F.col("source_column").alias("column_name"), F.col("raw_value").alias("raw"), "mapped_value"))
    said = counted.join(codes, ["column_name", "raw"], "left").withColumn("value", F.coalesce("mapped_value", "raw")).where(~is_null_like(F.col("value")))
    key = ["participant_id", "column_name"]
    per_value = said.groupBy(*key, F.lower("value").alias("value")).agg(F.sum("n").alias("n"), F.collect_set("file_id").alias("tables"))
    found = per_value.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("value", "n"))).alias("found"), F.size(F.array_distinct(F.flatten(F.collect_list("tables")))).alias("n_tables")
    )
    return found.where(F.size("found") > 1).select(
        *key, F.col("found.value").alias("values"), F.col("found.n").alias("n_rows"), F.col("n_tables").cast("long").alias("n_tables")
    )
