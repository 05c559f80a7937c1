"""Finding secrets in texts with a trigram index, and masking them.

A pattern can only match where the letters that it demands occur. Each rule's pattern gives a
Boolean trigram query: alternatives of trigrams that must all be present. The index lists, for
every trigram that some query asks for, the documents that hold it. Intersecting the lists
leaves each rule its candidates, and only those are searched with the pattern. Rules whose
pattern demands no trigram search every document.
"""

from dataclasses import dataclass
from re import _constants as parts
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.stored import stored


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern``; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    # The length stands in the pattern: runs of hex digits are in every word, and a run is matched whole either way.
    Rule("hex", "[0-9a-f]{32,}", 32),
)

# Credentials with a fixed mark of their own.
MARKED_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 27),
    Rule("github", "(?:gho|ghp|ghr|ghs|ghu)_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
)

RULES = BASE_RULES + MARKED_RULES

LETTERS = 8  # a set of so few letters stands for as many alternatives


def demanded(pattern: str) -> list[list[str]]:
    """The trigram query of a pattern: alternatives, each the sorted trigrams that a match must hold.

    Trigrams are in lower case, as the index is. An alternative without trigrams means that the
    pattern can match anywhere.
    """

    def runs(nodes) -> list[tuple[str, ...]]:
        """Alternatives of literal runs; an empty string marks a gap between runs."""
        found = [("",)]
        for kind, value in nodes:
            if kind is parts.LITERAL:
                nexts = [(chr(value),)]
            elif kind is parts.SUBPATTERN:
                nexts = runs(value[3])
            elif kind is parts.BRANCH:
                nexts = [x for branch in value[1] for x in runs(branch)]
            elif kind is parts.IN and len(value) <= LETTERS and all(k is parts.LITERAL for k, _ in value):
                nexts = [(chr(letter),) for _, letter in value]
            elif kind in (parts.MAX_REPEAT, parts.MIN_REPEAT) and value[0] > 0:
                nexts = [(*x, "", "") for x in runs(value[2])]
            else:
                nexts = [("", "")]
            found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in found for b in nexts]
        return found

    def trigrams(alternative: tuple[str, ...]) -> list[str]:
        return sorted({run[i : i + 3].lower() for run in alternative for i in range(len(run) - 2)})

    found = [trigrams(alternative) for alternative in runs(parser.parse(pattern))]
    return [x for i, x in enumerate(found) if x not in found[:i]]


def candidates(documents: DataFrame, rules: tuple[Rule, ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that may hold a match of the indexed rules: ``key`` and ``kinds``.

    The index keeps only trigrams that a query asks for, as rows (trigram, document), so no
    posting list has to fit into one task.
    """
    queries = {r.kind: demanded(r.pattern) for r in rules}
    queries = {kind: q for kind, q in queries.items() if all(q)}
    wanted = sorted({t for q in queries.values() for alternative in q for t in alternative})
    present = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in wanted]))
    lower = documents.select(F.col(key).alias("key"), F.lower(text).alias("lower"))
    postings = lower.select("key", F.explode(present).alias("trigram")).distinct()
    terms = [(kind, n, t, len(a)) for kind, q in queries.items() for n, a in enumerate(q) for t in a]
    asked = documents.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int")
    met = postings.join(F.broadcast(asked), "trigram")  # a few rows per rule
    whole = met.groupBy("key", "kind", "alternative", "needed").count().where("count = needed")
    return whole.groupBy("key").agg(F.collect_set("kind").alias("kinds")).withColumnRenamed("key", key)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches as (start, order, end), in code points, end exclusive.

    The built-in functions give matches and the pieces between them but no positions, so the
    positions are the lengths summed up.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(
        F.transform(between, lambda x: F.char_length(x)).alias("gap"),
        F.transform(found, lambda x: F.char_length(x)).alias("match"),
        F.transform(kept, lambda x: F.char_length(x)).alias("kept"),
    )
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int>>)")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["match"]
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end")))
        spans = F.when(step["kept"] >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets`` to the documents: spans (start, end, kind) in code points, end exclusive.

    Spans stand by start, then in the order of the rules; spans of different kinds may overlap.
    Null text gives no spans. Repeated keys are fine: each row is searched on its own. Columns
    named secrets or kinds are replaced.
    """
    names = F.array(*[F.lit(r.kind) for r in rules])
    indexed = stored(candidates(documents, rules, key, text), "secret-candidates").withColumnRenamed(key, "candidate_key")
    plain = documents.drop("secrets", "kinds")
    marked = plain.join(indexed, plain[key].eqNullSafe(indexed["candidate_key"]), "left")
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int>>)")
    spans = []
    for order, rule in enumerate(rules):
        if all(demanded(rule.pattern)):
            may = F.array_contains("kinds", rule.kind)
        else:
            may = F.col(text).rlike(rule.pattern)
        spans.append(F.when(may, matches(F.col(text), rule, order)).otherwise(none))
    ordered = F.array_sort(F.concat(*spans))
    named = F.transform(
        ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind"))
    )
    return marked.withColumn("secrets", named).drop("candidate_key", "kinds")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace each found secret by ``[kind]``; overlapping spans become one mask, named for the first.

    ``documents`` comes from ``find_secrets``; the column secrets is dropped. Texts without
    secrets stay as they are.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    body = F.col(text)

    def mask(done: Column, s: Column) -> Column:
        between = F.substring(body, done["at"] + 1, s["start"] - done["at"])
        fresh = F.concat(done["text"], between, F.lit("["), s["kind"], F.lit("]"))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text")
        )

    rest = F.aggregate("secrets", start, mask, lambda x: F.concat(x["text"], F.substring(body, x["at"] + 1, F.char_length(body))))
    return documents.withColumn(text, F.when(F.size("secrets") > 0, rest).otherwise(body)).drop("secrets")


def report_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(documents.select("doc_id", "text"), rules)
    base = [r.kind for r in BASE_RULES]
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
