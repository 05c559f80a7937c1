"""Near-duplicate documents: word shingles, MinHash signatures and a Hamming join.

A document is the set of its distinct 5-word shingles. The signature of a set has 48 bytes, each
from the minimum of another hash function; two sets differ in a byte with a probability of about
one minus their Jaccard similarity. The join cuts signatures into 8 chunks of 6 bytes. If two
signatures differ in at most 15 bytes, some chunk has at most one error, so entering every chunk
six times, each time without one of its bytes, makes the two meet. What meets is compared by
signature, then by the full sets.

Large groups of copies never turn into all their pairs. Equal sets are one class from the start.
Classes that meet under a key are first compared with one of them, drawn at random; where the
links found so far already connect all that meet, nothing is left to do. Classes that meet and
aren't connected yet form neighbourhoods: chains of near signatures. Each is compared on full sets,
block by block; a task gives only the links that connect something new.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.components import components
from vellum.llm.stored import partitions, stored
from vellum.llm.workers import release_memory

WORDS = 5
CHUNKS, CHUNK = 8, 6
BYTES = CHUNKS * CHUNK
# Beyond this distance two sets of similarity 0.8 are three in a million; such pairs aren't compared further.
FARTHEST = 23
# Classes per task that compares what meets under one key.
BLOCK = 2048
# Classes and shingles per block of a neighbourhood; a task holds two blocks.
CLASSES_PER_BLOCK, SHINGLES_PER_BLOCK = 256, 1 << 21
# Signatures per class that may be compared at the end; beyond that, more links are sought first.
# So many take under a millisecond; seeking links takes several shuffles.
COMPARED = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2, BYTES, 1), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a whole UTF-8 text, with A-Z in lower case.

    Words are parted by ASCII white space. A text with fewer words than a shingle has is one
    shingle; a text without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - WORDS + 1, min(len(words), 1))
    rolled = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        rolled = rolled * MIX + hashes[i : i + n]
    rolled ^= rolled >> np.uint64(32)
    return np.unique(rolled * MIX)


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(BYTES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[start : start + (1 << 14)]
        least = np.minimum(least, ((part ^ SEEDS[0]) * SEEDS[1]).min(1))
    return ((least * MIX) >> np.uint64(56)).astype(np.uint8).tobytes()


@F.arrow_udf(T.StructType().add("size", "long").add("set", "long").add("signature", "binary"))
def describe(texts: pa.Array) -> pa.Array:
    """Size, identity and signature of each text's shingle set; identity and signature are null for an empty one."""
    release_memory()
    sizes, sets, signatures = [], [], []
    for text in texts:
        shingles = shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"")
        some = len(shingles) > 0
        sizes.append(len(shingles))
        sets.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if some else None)
        signatures.append(signature(shingles) if some else None)
    fields = [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(signatures, pa.binary())]
    return pa.StructArray.from_arrays(fields, names=["size", "set", "signature"])


@F.arrow_udf(T.StructType().add("set", "long").add("shingles", "binary"))
def full_sets(texts: pa.Array) -> pa.Array:
    release_memory()
    found = [shingle_set(t.as_buffer().to_pybytes()).tobytes() if t.is_valid else b"" for t in texts]
    sets = [xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in found]
    return pa.StructArray.from_arrays([pa.array(sets, pa.int64()), pa.array(found, pa.binary())], names=["set", "shingles"])


@F.arrow_udf(T.IntegerType())
def distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of bytes in which two signatures differ."""
    rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BYTES) for x in (a, b)]
    return pa.array((rows[0] != rows[1]).sum(1), pa.int32())


@F.arrow_udf(T.LongType())
def shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of two full sets."""
    release_memory()
    pairs = ((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(a, b, strict=True))
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs], pa.int64())


def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Enter every signature under each of its chunks without one byte: rows (key, set)."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, CHUNKS, CHUNK).astype(np.int64)
        keys = np.empty((len(rows), CHUNKS, CHUNK), np.int64)
        for left_out in range(CHUNK):
            value = np.arange(CHUNKS) * CHUNK + left_out
            for i in range(CHUNK):
                if i != left_out:
                    value = value * 256 + rows[:, :, i]
            keys[:, :, left_out] = value
        sets = np.repeat(batch.column(0).to_numpy(), BYTES)
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), pa.array(sets)], names=["key", "set"])


def connecting(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[int]:
    """Which of the pairs connect what wasn't connected before. ``labels`` names each row's group and follows."""

    def root(i: int) -> int:
        while labels[i] != i:
            i = labels[i]
        return i

    kept = []
    for n in np.flatnonzero(labels[a] != labels[b]):
        x, y = root(a[n]), root(b[n])
        if x != y:
            labels[max(x, y)] = min(x, y)
            kept.append(n)
    while kept and (labels[labels] != labels).any():
        labels[:] = labels[labels]
    return kept


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that meet under a key and have near signatures, as many as connect all such pairs.

    Rows come sorted by key and share; ``own`` marks those that this share compares with all others.
    """

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, share, sets, component = (rows[c].to_numpy() for c in ("key", "share", "set", "component"))
        own, minor = (rows[c].to_numpy(zero_copy_only=False) for c in ("own", "minor"))
        marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, BYTES)
        labels = np.arange(len(key))
        edges = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (share[1:] != share[:-1]), True])
        for start in range(0, len(edges) - 1, 4096):
            # All groups of this stretch at once: the row k places further, while it is in the same group.
            begin, end = edges[start : start + 4096], edges[start + 1 : start + 4097]
            begin = begin[: len(end)]
            for k in range(1, int((end - begin).max())):
                fits = end - begin > k
                spans = (end - begin)[fits] - k
                i = np.repeat(begin[fits] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
                j = i + k
                open_ = (component[i] != component[j]) & (labels[i] != labels[j])
                once = np.where(minor[i] & minor[j], np.where(sets[i] < sets[j], own[i], own[j]), minor[i] | minor[j])
                i, j = i[open_ & once], j[open_ & once]
                near = (marks[i] != marks[j]).sum(1) <= FARTHEST
                i, j = i[near], j[near]
                if kept := connecting(labels, i, j):
                    yield pa.RecordBatch.from_arrays([pa.array(sets[i[kept]]), pa.array(sets[j[kept]])], names=["a", "b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        key, share = rows["key"].to_numpy(), rows["share"].to_numpy()
        last = np.flatnonzero((key != key[-1]) | (share != share[-1])) if len(key) else key
        cut = int(last[-1]) + 1 if len(last) else 0
        yield from compare(rows.slice(0, cut)) if cut else ()
        held = rows.slice(cut)
    if held is not None and held.num_rows:
        yield from compare(held)


def links_between_blocks(percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that compares the full sets of block ``x`` with those of block ``y``.

    It gives links that connect all similar sets, but no more than that takes.
    """

    def compare(rows: pa.Table) -> pa.Table:
        sets, block = rows["set"].to_numpy(), rows["block"].to_numpy()
        _, first, group = np.unique(rows["component"].to_numpy(), return_index=True, return_inverse=True)
        labels = first[group]
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
        sizes = np.array([len(x) for x in shingles])
        left, right = (np.flatnonzero(block == rows[c][0].as_py()) for c in ("x", "y"))
        found = [np.zeros((2, 0), np.int64)]
        if len(left) and len(right):
            values = np.concatenate([shingles[i] for i in right])
            order = np.argsort(values)
            values, owner = values[order], np.repeat(right, sizes[right])[order]
            for i in left:
                begin, end = (np.searchsorted(values, shingles[i], side) for side in ("left", "right"))
                spans = end - begin
                at = np.repeat(begin - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
                both = np.bincount(owner[at], minlength=len(sets))
                similar = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both))
                kept = connecting(labels, np.full(len(similar), i), similar)
                found.append(np.stack([np.full(len(kept), sets[i]), sets[similar[kept]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return compare


class NearDuplicates:
    """Links and components of near-duplicate texts among ``documents`` (columns ``key`` and ``text``)."""

    def __init__(self, documents: DataFrame, percent: int, key: str, text: str):
        self.percent = percent
        self.texts = documents.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
        self.documents = stored(self.texts.select("id", describe("text").alias("d")).select("id", "d.*"), "shingled")
        some = self.documents.where("set is not null").groupBy("set")
        self.classes = stored(some.agg(F.min("id").alias("first"), F.first("signature").alias("signature"), F.first("size").alias("size")), "shingle-classes")

    def sets_of(self, classes: DataFrame) -> DataFrame:
        """(set, shingles): the full sets of classes, taken from the first text of each."""
        needed = stored(classes.select("set").distinct().join(self.classes, "set").select("set", "first"), "near-sets")
        # Without this, Spark would fill in the sets of all texts before it picks the few that are needed.
        found = full_sets.asNondeterministic()("text")
        # Sets that only rows without a key have are found among those rows.
        texts = self.texts.join(needed.select(F.col("first").alias("wanted")).distinct(), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
        sets = texts.select(found.alias("s")).select("s.*").groupBy("set").agg(F.first("shingles").alias("shingles"))
        return stored(sets.join(needed.select("set"), "set", "left_semi"), "full-sets")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) of classes whose full sets are similar enough."""
        marks = self.classes.select("set", "signature")
        near = (
            pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .join(marks.toDF("a", "mark_a"), "a")
            .join(marks.toDF("b", "mark_b"), "b")
            .where(distance("mark_a", "mark_b") <= FARTHEST)
        )
        near = stored(near.select("a", "b"), "near-pairs")
        sets = self.sets_of(near.select(F.col("a").alias("set")).union(near.select("b")))
        both = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        met = both.select("a", "b", ((F.octet_length("set_a") + F.octet_length("set_b")) / 8).cast("long").alias("sum"), shared("set_a", "set_b").alias("both"))
        return stored(met.where(100 * F.col("both") >= self.percent * (F.col("sum") - F.col("both"))).select("a", "b"), "duplicate-links")

    def settled(self, pairs: DataFrame, found: DataFrame) -> DataFrame:
        """Links that connect the similar sets among classes that chains of ``pairs`` join; ``found`` are components so far."""
        near = components(pairs).select(F.col("node").alias("set"), F.col("component").alias("near"))
        near = near.join(self.classes.select("set", "size"), "set").join(found.withColumnRenamed("node", "set"), "set", "left")
        near = stored(near.withColumn("component", F.coalesce("component", "set")), "neighbourhoods")
        blocks = F.greatest(F.ceil(F.count(F.lit(1)) / CLASSES_PER_BLOCK), F.ceil(F.sum("size") / SHINGLES_PER_BLOCK))
        near = near.join(near.groupBy("near").agg(blocks.alias("blocks")), "near").withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
        dealt = near.join(self.sets_of(near), "set").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        dealt = dealt.select("near", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "set", "component", "shingles")
        links = dealt.groupBy("near", "x", "y").applyInArrow(links_between_blocks(self.percent), "a long, b long")
        return stored(links, "neighbour-links")

    def components(self) -> DataFrame:
        """(set, component) for classes that have links."""
        keys = self.classes.select("set", "signature").mapInArrow(keys_of, "key long, set long")
        drawn = F.min(F.struct(F.xxhash64("set", "key").alias("draw"), "set"))
        met = keys.groupBy("key").agg(drawn.alias("drawn"), F.count(F.lit(1)).alias("n")).where("n > 1")
        members = stored(keys.join(met, "key").select("key", "set", F.col("drawn.set").alias("centre")), "meeting-classes")
        links = self.confirmed(members.where("set != centre").select(F.col("set").alias("a"), F.col("centre").alias("b")))
        most, more = COMPARED * self.classes.count(), links
        for seed in range(1, 6):
            found = components(links)
            placed = members.select("key", "set").join(found.withColumnRenamed("node", "set"), "set", "left")
            placed = placed.withColumn("component", F.coalesce("component", "set"))
            drawn = F.min(F.struct(F.xxhash64("set", "key", F.lit(seed)).alias("draw"), "set")).alias("drawn")
            groups = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), drawn)
            main = F.max(F.struct("n", "component", "drawn")).alias("main")
            open_ = groups.groupBy("key").agg(main, F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
            open_ = stored(open_.selectExpr("key", "n", "main.component as main", "main.drawn.set as centre", "n - main.n as minors"), "open-keys")
            placed = placed.join(open_, "key")
            left = open_.agg(F.coalesce(F.sum(F.col("n") * F.col("minors")), F.lit(0))).first()[0]
            if left <= most or 100 * more.count() < links.count():
                break  # little to compare, or the last links hardly connected more
            again = placed.where("component != main").select(F.col("set").alias("a"), F.col("centre").alias("b"))
            more = self.confirmed(again)
            links = links.union(more)
        shares = F.ceil(F.col("n") / BLOCK)
        own = F.pmod(F.xxhash64("set"), shares)
        minor = F.col("component") != F.col("main")
        dealt = placed.select("key", "set", "component", minor.alias("minor"), own.alias("home"), F.explode(F.when(minor, F.sequence(F.lit(0), shares - 1)).otherwise(F.array(own))).alias("share"))
        marked = dealt.withColumn("own", F.col("home") == F.col("share")).drop("home").join(self.classes.select("set", "signature"), "set")
        ordered = marked.repartition(partitions(marked), "key", "share").sortWithinPartitions("key", "share")
        rest = self.settled(stored(ordered.mapInArrow(meetings, "a long, b long"), "near-signatures"), found)
        return components(links.union(rest)).withColumnRenamed("node", "set")

    def result(self) -> DataFrame:
        """One row per document: id, size of its set and the smallest id of its component."""
        linked = self.components().join(self.classes.select("set", "first"), "set")
        firsts = linked.groupBy("component").agg(F.min("first").alias("least"))
        named = self.classes.select("set", "first").join(linked.join(firsts, "component").select("set", "least"), "set", "left")
        named = stored(named.select("set", F.coalesce("least", "first").alias("least")), "duplicate-classes")
        return self.documents.join(named, "set", "left").select("id", "size", F.coalesce("least", "id").alias("component"))


def near_duplicates(documents: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate groups: key, n_shingles, component_id and kept, one row per document.

    Documents are linked if ``100 * intersection >= percent * union`` holds for their shingle
    sets; ``component_id`` is the smallest key that links reach, and the document with that key
    is kept. Null and blank texts have no shingles and link with nothing. Repeated keys are
    separate documents; a null key is compared like any other, and its component is null unless
    a document with a key is reached. An empty table gives no rows. Other columns are ignored.
    ``percent`` should be 80 or more: signatures farther apart aren't compared.
    """
    found = NearDuplicates(documents, percent, key, text).result()
    return found.select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )
