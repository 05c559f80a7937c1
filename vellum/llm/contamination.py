"""Benchmark passages in a training corpus, through a positional inverted index.

The index has one posting for every place in the corpus where a word of the benchmark stands. A
passage is looked up by its two rarest words: where both stand at the right distance, the postings
of the other words decide. Common words are therefore only looked at next to rare ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.stored import stored
from vellum.operators.rules import checked_broadcast

# Words are runs of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = 0  # the term that stands after a document's last word


def words_of(text: Column) -> Column:
    """The words of a text, with A to Z in lower case. Null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), F.lit(WORD), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """Postings of a corpus for the words of some items, as stored tables.

    ``postings``: row (of the corpus), doc_id (only at the end mark), term, pos (from 0).
    ``items``: item (a number), item_id, words (array of term and n, its count in the corpus).
    """

    postings: DataFrame
    items: DataFrame

    def documents(self) -> DataFrame:
        return self.postings.where(F.col("term") == END).select("row", "doc_id", F.col("pos").alias("n_words"))


def build_index(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> PhraseIndex:
    """Store the postings of all documents for the words of the benchmark's items."""
    said = benchmark.select(F.col(item).cast("string").alias("item_id"), words_of(F.col(text)).alias("words")).distinct()
    said = stored(said.where("size(words) > 0").withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    terms = said.select(F.explode("words").alias("word")).distinct().withColumn("term", F.monotonically_increasing_id() + END + 1)
    end = documents.sparkSession.range(END, END + 1).select(F.lit("").alias("word"), F.col("id").alias("term"))
    terms = stored(terms.union(end), "benchmark-terms")
    corpus = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc_id"), words_of(F.col(text)).alias("words"))
    places = corpus.select("row", "doc_id", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("pos", "word"))
    ended = F.when(F.col("term") == END, F.col("doc_id")).alias("doc_id")
    postings = stored(places.join(terms, "word").select("row", ended, "term", "pos"), "postings")
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    each = said.select("item", "item_id", F.posexplode("words").alias("at", "word")).join(terms, "word").join(counts, "term", "left")
    word = F.struct("at", "term", F.coalesce("n", F.lit(0)).alias("n"))
    items = each.groupBy("item", "item_id").agg(F.array_sort(F.collect_list(word)).alias("words"))
    return PhraseIndex(postings, stored(items, "indexed-items"))


def windows_of(items: DataFrame, length: int) -> DataFrame:
    """Every ``length`` consecutive words of an item (all words of a shorter one), with the two rarest first."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    found = items.select("item", "item_id", "words", F.explode(starts).alias("from"))
    part = F.slice("words", F.col("from") + 1, F.lit(length))
    ranked = F.array_sort(F.transform(part, lambda w: F.struct(w["n"].alias("n"), w["at"].alias("at"), w["term"].alias("term"))))
    return found.withColumn("ranked", ranked).select(
        "item", "item_id", "from", "ranked", F.get("ranked", 0).alias("first"), F.coalesce(F.get("ranked", 1), F.get("ranked", 0)).alias("second")
    )


def only(postings: DataFrame, few: DataFrame, column: str) -> DataFrame:
    """Postings whose ``column`` stands in a table, which is broadcast if it is small."""
    return postings.join(checked_broadcast(stored(few.select(column).distinct(), f"wanted-{column}s")), column, "left_semi")


def exact_matches(index: PhraseIndex, length: int = 10) -> DataFrame:
    """Every place (row, pos) that lies in an occurrence of an item's window, with the item's id."""
    pairs = stored(windows_of(index.items, length).select("item", "first", "second").distinct(), "rarest-words")
    places = index.postings.select("row", "term", "pos")
    rarest = places.join(pairs, F.col("term") == F.col("first.term")).select(
        "row", "item", (F.col("pos") - F.col("first.at")).alias("start"), F.col("first.at").alias("at"), "second"
    )
    second = only(places, pairs.select("second.term"), "term")
    sought = rarest.select("row", "item", "start", "at", F.col("second.term").alias("term"), (F.col("start") + F.col("second.at")).alias("pos"))
    both = stored(sought.join(second, ["row", "pos", "term"], "left_semi").select("row", "item", "start", "at").distinct(), "likely-passages")
    words = index.items.select("item", F.explode("words").alias("w"), F.least(F.size("words"), F.lit(length)).alias("least"))
    near = (F.col("w.at") > F.col("at") - length) & (F.col("w.at") < F.col("at") + length)
    expected = both.join(words, "item").where(near).select("row", "item", "start", "least", "w.at", "w.term", (F.col("start") + F.col("w.at")).alias("pos"))
    found = expected.distinct().join(only(places, both, "row"), ["row", "pos", "term"])
    # Places in a row have the same difference between their number in the item and their rank.
    passage = ["row", "item", "start"]
    run = F.col("at") - F.row_number().over(Window.partitionBy(passage).orderBy("at"))
    found = found.withColumn("run", run).withColumn("together", F.count(F.lit(1)).over(Window.partitionBy(*passage, "run")))
    return found.where("together >= least").join(index.items.select("item", "item_id"), "item").select("row", "pos", "item_id")


def near_matches(index: PhraseIndex, length: int = 10, within: int = 20) -> DataFrame:
    """Documents (row) with all words of an item's window, in any order, among ``within`` consecutive words."""
    windows = windows_of(index.items, length).select("item_id", "item", "from", "first", "second", F.array_distinct("ranked.term").alias("terms"))
    # The second word sought is the rarest one besides the first.
    other = F.get(F.filter("terms", lambda t: t != F.col("first.term")), 0)
    windows = stored(windows.withColumn("other", F.coalesce(other, F.col("first.term"))).drop("second"), "windows")
    places = index.postings.select("row", "term", "pos", F.floor(F.col("pos") / within).alias("block"))

    def around(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.explode(F.array(*[F.floor(F.col("at") / within) + i for i in (-1, 0, 1)])))

    close = F.abs(F.col("pos") - F.col("at")) < within
    rarest = places.join(windows, F.col("term") == F.col("first.term")).select("row", F.col("pos").alias("at"), "item", "from", "other")
    second = only(places, windows.select(F.col("other").alias("term")), "term").withColumnRenamed("term", "other")
    both = stored(around(rarest).join(second, ["row", "block", "other"]).where(close).select("row", "at", "item", "from").distinct(), "likely-neighbourhoods")
    beside = around(both).join(only(places, both, "row"), ["row", "block"]).where(close)
    beside = beside.join(windows.select("item", "from", "item_id", "terms"), ["item", "from"]).where(F.array_contains("terms", F.col("term")))
    seen = beside.groupBy("row", "at", "item", "from", "item_id", "terms").agg(F.collect_set(F.struct("pos", "term")).alias("seen"))

    def complete(first: Column) -> Column:
        inside = F.filter("seen", lambda s: (s["pos"] >= first["pos"]) & (s["pos"] < first["pos"] + within))
        return F.size(F.array_distinct(inside["term"])) == F.size("terms")

    return seen.where(F.exists("seen", complete)).select("row", "item_id").distinct()


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10, key: str = "doc_id") -> DataFrame:
    """How much of each document stands in the benchmark, word for word.

    An item (columns item_id, text) is found where ``length`` of its words follow each other, or all
    words of a shorter one. Returns the key, n_words, n_hit (words inside such passages), n_items,
    items_sha256 (of the items' ids, sorted as text and joined by commas) and contaminated.

    Null and empty texts have no words and no passages. Items without words are never found. A null
    item_id reads as empty text. Repeated ids of items count once. Each row of the documents gives
    one row, repeated or not, null keys included; other columns are ignored. An empty table gives
    no rows.
    """
    index = build_index(documents, benchmark, key)
    ids = F.array_sort(F.collect_set(F.coalesce("item_id", F.lit(""))))
    hits = exact_matches(index, length).groupBy("row").agg(F.count_distinct("pos").alias("n_hit"), ids.alias("ids"))
    found = index.documents().join(hits, "row", "left")
    none = F.array().cast("array<string>")
    return found.select(
        F.col("doc_id").alias(key),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(F.coalesce("ids", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("ids", none), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
