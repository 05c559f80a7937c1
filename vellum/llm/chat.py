"""Writing conversations as training text with a loss mask, and reading them back.

A run of turns with the same role becomes one block::

    ### role: first message</part>second message</turn>

Inside roles and messages the control strings are escaped, so a message may hold anything,
marks included, and the text can be read back without loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, ROLE_END, PART_END, TURN_END = "### ", ": ", "</part>", "</turn>"

# Control strings and what stands for them inside a message. The backslash comes first.
ESCAPES = (("\\", "\\b"), (TURN_END, "\\t"), (PART_END, "\\p"), ("###", "\\h"))
# A role also ends at the first ROLE_END.
ROLE_ESCAPES = (*ESCAPES, (ROLE_END, "\\r"))


def escape(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for raw, safe in escapes:
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for raw, safe in reversed(ROLE_ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text. Turns stand in order of turn (rows without a
    number last), then role and text; repeated rows are kept. Null role and null text count as
    empty. Adjacent turns of one role share a block. ``loss_spans`` holds start and length, in
    characters of ``formatted``, of each message by ``learn_from``, marks excluded. A null
    conv_id is a conversation of its own. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role.alias("role"), text.alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def starts_run(i: Column) -> Column:
        return (i == 0) | (F.get("turns.role", i) != F.get("turns.role", i - 1))

    places = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = ordered.withColumn("starts", F.filter(places, starts_run))

    def run(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        parts = F.slice("turns", start + 1, end - start)
        return F.struct(F.get("turns.role", start).alias("role"), F.transform(parts, lambda t: escape(t["text"])).alias("parts"))

    runs = starts.select("conv_id", F.transform("starts", run).alias("runs"))

    def pieces(r: Column) -> Column:
        """Alternating marks and messages of a block; a piece tells whether the loss counts it."""
        head = F.concat(F.lit(HEAD), escape(r["role"], ROLE_ESCAPES), F.lit(ROLE_END))

        def piece(part: Column, i: Column) -> Column:
            mark = F.when(i == 0, head).otherwise(PART_END)
            return F.array(
                F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                F.struct(part.alias("text"), (r["role"] == learn_from).alias("loss")),
            )

        end = F.array(F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))
        return F.concat(F.flatten(F.transform(r["parts"], piece)), end)

    flat = runs.select("conv_id", F.flatten(F.transform("runs", pieces)).alias("pieces"))
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(so_far: Column, piece: Column) -> Column:
        length = F.char_length(piece["text"])
        span = F.array(F.struct(so_far["at"].alias("start"), length.alias("length")))
        spans = F.when(piece["loss"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct((so_far["at"] + length).alias("at"), spans.alias("spans"))

    return flat.select(
        "conv_id",
        F.array_join("pieces.text", "").alias("formatted"),
        F.aggregate("pieces", nothing, add, lambda x: x["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, in order, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, TURN_END), lambda b: b != "")

    def turns(block: Column) -> Column:
        at = F.instr(block, ROLE_END)
        role = unescape(F.substring(block, F.lit(len(HEAD) + 1), at - len(HEAD) - 1))
        parts = F.split(F.substring(block, at + len(ROLE_END), F.char_length(block)), PART_END)
        return F.transform(parts, lambda p: F.struct(role.alias("role"), unescape(p).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss counts, unescaped, with nothing between messages."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and state what the formatted text gives when read back.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(turns)
        .withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss_text", read_loss_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.char_length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
