"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or it has an optional system turn and then user and assistant turns
in alternation, ending with the assistant. Each turn can be kept, given another role or deleted,
and empty turns can be inserted; the cheapest edits follow from a Viterbi search over four states.

Conversations may be very long, so the search runs over chunks of rows at the same time. Each chunk
first guesses the costs that hold after its end. Passes then repeat the chunks whose guess differs
from what their successor found by more than a constant; a few turns usually settle the differences,
so that few passes are needed. The differences are enough to trace the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.stored import partitions, stored

ROWS_PER_CHUNK_BITS = 12
WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CLOSE = 3, 4, 3, 3  # costs; CLOSE is for keeping a truncated text in any way

# A row in one letter: its role (s, u, a or o for others), a capital if the text is truncated, a digit if it must go.
ROLES, TRUNCATED, DELETED = "suao", "SUAO", "1230"
# States: nothing said yet, system said, user said, assistant said. What a user or assistant turn leads to:
ADDED = (2, 2, 3, 2)
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None,) * 4}
AT_END = [0, 2 * INSERT, INSERT, 0]

EDITS = T.StructType().add("edits", T.ArrayType(T.StringType())).add("cost", T.LongType()).add("illegal", T.LongType())


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row that are open in a state: letter, cost and next state, in the letters' order."""
    found = [("D", DELETE, state)]
    if not symbol.isdigit():
        close = CLOSE if symbol.isupper() else 0
        kept = KEPT[symbol.lower()][state]
        found += [("K", close, kept)] if kept is not None else []
        found += [("R", REROLE + close, ADDED[state])]
    return found


CHOICES = {s: [choices(s, state) for state in range(4)] for s in ROLES + TRUNCATED + DELETED}


def costs_at(symbols: str, end: list[int]) -> list[list[int]]:
    """Least cost of all that follows, for each state, before every row and (last) after all rows."""
    costs = [end]
    for symbol in reversed(symbols):
        after = costs[-1]
        now = [min(cost + after[to] for _, cost, to in options) for options in CHOICES[symbol]]
        user, assistant = min(now[2], now[3] + INSERT), min(now[3], now[2] + INSERT)
        costs.append([min(now[0], user + INSERT), min(now[1], user + INSERT), user, assistant])
    return costs[::-1]


def trace(symbols: str, costs: list[list[int]], state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits of each row, the first in letter order among equals, and the state after them.

    Capitals D, K, U and A delete a row, keep it, or make it a user's or an assistant's; u and a
    insert such a turn. What is inserted after the last row belongs to that row.
    """
    edits = []
    for i, symbol in enumerate(symbols):
        row = ""
        while True:
            options = CHOICES[symbol][state]
            best = [(letter, to) for letter, cost, to in options if cost + costs[i + 1][to] == costs[i][state]]
            insert = INSERT + costs[i][ADDED[state]] == costs[i][state]
            if best and (best[0][0] == "D" or not insert):
                break
            state = ADDED[state]
            row += "ua"[state - 2]
        letter, state = best[0]
        edits.append(row + ("UA"[state - 2] if letter == "R" else letter))
    while last and AT_END[state]:
        state = ADDED[state]
        edits[-1] += "ua"[state - 2]
    return edits, state


def relative(costs: list[int]) -> list[int]:
    return [c - min(costs) for c in costs]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def start_costs(symbols: pa.Array, end: pa.Array, guessed: pa.Array, start: pa.Array) -> pa.Array:
    """Costs before a chunk, less a constant; as they were if its guess was right."""
    rows = zip(*(c.to_pylist() for c in (symbols, end, guessed, start)), strict=True)
    return pa.array([s if e == g else relative(costs_at(x, e)[0]) for x, e, g, s in rows], pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def exits(symbols: pa.Array, end: pa.Array) -> pa.Array:
    """The state after a chunk for each state before it."""
    found = []
    for x, e in zip(symbols.to_pylist(), end.to_pylist(), strict=True):
        costs = costs_at(x, e)
        found.append([trace(x, costs, state, False)[1] for state in range(4)])
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def entries(chunks: pa.Array) -> pa.Array:
    """The state before each chunk of a conversation, from the exits of all chunks in order."""
    found = []
    for conversation in chunks.to_pylist():
        states = [0]
        for after in conversation[:-1]:
            states.append(after[states[-1]])
        found.append(states)
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(EDITS)
def chunk_edits(symbols: pa.Array, end: pa.Array, state: pa.Array, last: pa.Array, before: pa.Array) -> pa.Array:
    """Edits of a chunk's rows, their cost, and how many adjacent roles (from the row before the chunk) don't fit."""
    plain = str.maketrans(DELETED + TRUNCATED, ROLES * 2)
    found = []
    for x, e, s, final, previous in zip(*(c.to_pylist() for c in (symbols, end, state, last, before)), strict=True):
        edits, _ = trace(x, costs_at(x, e), s, final)
        counts = {letter: sum(row.count(letter) for row in edits) for letter in "DUAua"}
        cost = DELETE * counts["D"] + REROLE * (counts["U"] + counts["A"]) + INSERT * (counts["u"] + counts["a"])
        cost += CLOSE * sum(symbol.isupper() and "D" not in row for symbol, row in zip(x, edits, strict=True))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(((previous or "")[-1:] + x).translate(plain)))
        found.append({"edits": edits, "cost": cost, "illegal": illegal})
    return pa.array(found, pa.struct([("edits", pa.list_(pa.string())), ("cost", pa.int64()), ("illegal", pa.int64())]))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The rows in order, stored with their ``place``, which rises over the whole table.

    They are dealt out by ranges of conversation, turn, role and text, so a very long conversation
    lies in many partitions.
    """
    order = ["conv_id", "turn", "role", "text"]
    said = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    ranged = said.repartitionByRange(partitions(turns), "conv_id", "turn", "role", F.left("text", F.lit(32)))
    return stored(ranged.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def marked_turns(rows: DataFrame) -> DataFrame:
    """Each row's first fault (blank, duplicate, truncated or null) and its symbol."""
    firsts = rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.left("role", F.lit(1))
    seen = rows.select(
        "place",
        "conv_id",
        "turn",
        (said == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"),
    ).join(firsts, "place", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    seen = seen.select("place", "conv_id", "turn", "role", fault.alias("fault"))
    symbol = F.when(F.col("fault") == "truncated", F.upper("role")).when(F.col("fault").isNull(), F.col("role"))
    return seen.withColumn("symbol", F.coalesce(symbol, F.translate("role", ROLES, DELETED)))


def settled_chunks(marked: DataFrame) -> DataFrame:
    """Chunks of rows with ``end``, the costs (less a constant) that hold after their last row.

    Passes go on until no chunk's ``end`` differs from the costs that its successor starts with.
    Chunks of nothing but deleted rows hand costs through, so they are looked past.
    """
    chunk = F.shiftright("place", ROWS_PER_CHUNK_BITS)
    letters = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    chunks = marked.groupBy("conv_id", chunk).agg(F.min("place").alias("place"), F.array_join(letters["symbol"], "").alias("symbols"))
    at_end = F.array(*map(F.lit, AT_END))
    unknown = F.lit(None).cast("array<int>")
    chunks = chunks.withColumn("end", at_end).withColumn("start", start_costs("symbols", "end", unknown, unknown))
    later = Window.partitionBy("conv_id").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    found = F.when(F.col("symbols").rlike("[a-zA-Z]"), F.col("start"))
    while True:
        chunks = stored(chunks.withColumn("true_end", F.coalesce(F.last(found, ignorenulls=True).over(later), at_end)), "turn-chunks")
        if chunks.where("end != true_end").isEmpty():
            return chunks.drop("true_end", "start")
        start = start_costs("symbols", "true_end", "end", "start")
        chunks = chunks.select("conv_id", "place", "symbols", F.col("true_end").alias("end"), start.alias("start"))


def planned_edits(marked: DataFrame) -> DataFrame:
    """Per chunk: conv_id, place (of its first row), edits (one text per row, see ``trace``), cost and illegal."""
    chunks = settled_chunks(marked).withColumn("exits", exits("symbols", "end"))
    passed = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "exits"))).alias("c"))
    states = passed.select(F.explode(F.arrays_zip(F.col("c.place").alias("place"), entries("c.exits").alias("state"))).alias("c")).select("c.*")
    order = Window.partitionBy("conv_id").orderBy("place")
    beside = chunks.select(
        "conv_id", "place", "symbols", "end", F.lead("place").over(order).isNull().alias("last"), F.right(F.lag("symbols").over(order), F.lit(1)).alias("before")
    )
    planned = beside.join(states, "place").select("conv_id", "place", chunk_edits("symbols", "end", "state", "last", "before").alias("e"))
    return stored(planned.select("conv_id", "place", "e.*"), "turn-edits")


def edited_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """conv_id, place and ``said``: what a row has become, an array of (role, text). Deleted rows are left out."""
    each = edits.select("place", F.posexplode("edits")).select((F.col("place") + F.col("pos")).alias("place"), F.col("col").alias("edit"))

    def turn(letter: Column) -> Column:
        role = F.when(letter == "K", F.col("role")).when(F.lower(letter) == "u", "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.when(letter.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))

    left = F.regexp_extract_all("edit", F.lit("[^D]"), 0)
    return rows.join(each, "place").where("edit != 'D'").select("conv_id", "place", F.transform(left, turn).alias("said"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 1), role and text.

    Takes columns conv_id, turn, role and text; others are ignored. Rows stand in order of turn
    (null first), role and text. Null role and text count as empty. Rows without text and repeats
    of an earlier role and text are deleted; a text that ends without . ! or ? may stay at a cost.
    Conversations of which nothing is left give no rows. A null conv_id is a conversation of its own.
    """
    rows = ordered_turns(turns)
    said = edited_turns(rows, planned_edits(marked_turns(rows))).select("conv_id", "place", F.posexplode("said"))
    order = Window.partitionBy("conv_id").orderBy("place", "pos")
    return said.select("conv_id", F.row_number().over(order).alias("turn"), "col.role", "col.text")


def conversation_hashes(edited: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text`` lines; a long one passes through row by row."""
    lines = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    each = edited.select("conv_id", "place", lines.alias("lines")).repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if digest and conversation == current:
                    digest.update(b"\n")
                else:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conversation, hashlib.sha256()
                digest.update(text.encode())
            yield table(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if digest:
            yield table([(current, digest.hexdigest())], kind)

    def table(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())], names=["conv_id", "repaired_sha256"])

    kind = edited.schema["conv_id"].dataType.simpleString()
    return each.mapInArrow(hashes, f"conv_id {kind}, repaired_sha256 string")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and what its cheapest repair is.

    Returns conv_id; gaps (turn numbers missing between the least and the greatest); blank,
    duplicate and truncated (rows, each with its first fault only); illegal (adjacent roles out of
    order); cost; audit (the edits in order: D delete, I insert, K keep, R give another role); and
    repaired_sha256 (of the repaired turns as ``role:text`` lines). Among equally cheap repairs
    the one with the alphabetically least audit is taken. Odd rows count as in
    ``repair_conversations``. ``conversations`` may list more ids (conv_id) to report on; those
    without rows have zeros, an empty audit and the hash of no text.
    """
    rows = ordered_turns(turns)
    marked = stored(marked_turns(rows), "marked-turns")
    edits = planned_edits(marked)
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    audit = F.translate(F.array_join("edits", ""), "uaUA", "IIRR")
    audits = F.array_sort(F.collect_list(F.struct("place", audit.alias("audit"))))
    costs = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"), F.array_join(audits["audit"], "").alias("audit"))
    parts = marked.groupBy("conv_id").agg(gaps, *faults).unionByName(costs, allowMissingColumns=True)
    parts = parts.unionByName(conversation_hashes(edited_turns(rows, edits)), allowMissingColumns=True)
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return parts.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
