"""Token ids of a corpus in binary files, with a minimal perfect hash index from document keys.

A corpus is cut into shards by ranges of the key. A shard has two files in the shared folder:

- ``*.ids``: the ids of its documents one after another, each document closed by an end id, as
  little-endian unsigned integers of 2 bytes (4 if the vocabulary needs them);
- ``*.ends``: where each document ends, counted in ids, as little-endian signed 64-bit integers.

The index has one row per bucket of keys. A bucket's minimal perfect hash gives each of its keys
a slot of its own in 0..n-1; the slot holds a fingerprint of the key and the document's place.
"""

import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vellum.llm.bpe import encode_each, remembered
from vellum.llm.stored import partitions, stored
from vellum.session import new_output_path

KEYS_PER_BUCKET = 4096
TOGETHER_ENCODED = 100  # pieces in one text for the library, which is slower on longer texts
TOGETHER_READ = 256  # documents that one read of a file spans at most
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenFiles:
    """``path`` holds the files; ``width`` is bytes per id; ``shards`` has shard, file and start; ``index`` the buckets."""

    path: str
    width: int
    buckets: int
    shards: DataFrame
    index: DataFrame


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def _key_hash(rows: DataFrame, key: str) -> F.Column:
    """Hash of a key; whole numbers of any width hash alike."""
    whole = dict(rows.dtypes)[key] in ("tinyint", "smallint", "int")
    return F.xxhash64(F.col(key).cast("long") if whole else F.col(key))


def _level(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64((level + 1) * int(MIX) & 0xFFFFFFFFFFFFFFFF)) * MIX
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * MIX) >> np.uint64(32)) % np.uint64(size)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes and bits of a minimal perfect hash over distinct unsigned 64-bit keys.

    On each level, keys that meet no other key set their bit; the rest go to the next level.
    A key's slot is the number of set bits before its own. Equal keys could never be told apart.
    """
    if len(np.unique(keys)) < len(keys):
        raise ValueError("two document keys have the same 64-bit hash; use whole numbers as keys")
    sizes, bits = [], []
    while len(keys):
        size = 2 * len(keys)
        at = _level(keys, len(sizes), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Slot of each key; -1 for keys that no level knows. Foreign keys may get a slot: compare fingerprints."""
    rank = np.cumsum(bits) - 1
    found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = start + _level(keys[open_], level, int(size)).astype(np.int64)
        hit = bits[at]
        found[open_[hit]] = rank[at[hit]]
        open_, start = open_[~hit], start + int(size)
    return found


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(32)).astype(np.uint32)


def piece_encoder(definition: str, width: int) -> Callable[[list[bytes]], list[bytes]]:
    """A function that encodes pieces without white space with the tokenizers library.

    Many pieces go into one call. Pieces of letters alone are told apart by their last tokens, if
    the tokenizer marks word ends. Other pieces have a symbol between them that has an id of its
    own; pieces that hold the symbol go alone.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core; more threads only take memory
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, f"<u{width}") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    symbol = next((x for x in "\u2605\u2665\u2728\u00b6\u00a7" if len(ids([x])[0]) == 1), None)
    mark = ids([symbol])[0][0] if symbol else None
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if any(token.content.isalpha() for token in tokenizer.get_added_tokens_decoder().values()):
        suffix = None  # such a token may stand within a word and has no end
    vocabulary = tokenizer.get_vocab()
    closes = np.zeros(max(vocabulary.values()) + 1, bool)
    closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def together(texts: list[str], which: list[int], between: str) -> Iterator[tuple[list[int], np.ndarray]]:
        groups = [which[i : i + TOGETHER_ENCODED] for i in range(0, len(which), TOGETHER_ENCODED)]
        return zip(groups, ids([between.join([texts[i] for i in group]) for group in groups]), strict=True)

    def encode(pieces: list[bytes]) -> list[bytes]:
        texts = [p.decode() for p in pieces]
        out = [b""] * len(texts)
        rest = [i for i, t in enumerate(texts) if not (suffix and t.isalpha())]
        for group, found in together(texts, [i for i, t in enumerate(texts) if suffix and t.isalpha()], " "):
            ends = ((np.flatnonzero(closes[found]) + 1) * width).tolist()
            if len(ends) != len(group):  # some letter became several words
                rest += group
                continue
            raw = found.tobytes()
            for i, start, end in zip(group, [0, *ends[:-1]], ends, strict=True):
                out[i] = raw[start:end]
        alone = [i for i in rest if symbol is None or symbol in texts[i]]
        for i, found in zip(alone, ids([texts[i] for i in alone]), strict=True):
            out[i] = found.tobytes()
        for group, found in together(texts, [i for i in rest if symbol is not None and symbol not in texts[i]], f" {symbol} "):
            marks = np.flatnonzero(found == mark)
            raw, ends = found.tobytes(), [*(marks * width).tolist(), len(found) * width]
            for i, start, end in zip(group, [0, *(e + width for e in ends[:-1])], ends, strict=True):
                out[i] = raw[start:end]
        return out

    return encode


def write_token_files(documents: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> TokenFiles:
    """Encode every whole text with the tokenizers library and write files and index.

    Documents stand in ascending key order (a null key first). Null text gives only the end id.
    Rows with the same key stand together, ordered by text, and share one index entry. The
    tokenizer must drop white space and never join characters across it, so that texts can be
    encoded in pieces, each distinct piece once per task. A task that is run again writes files
    under new names; only those that its committed result names are used.
    """
    width = 2 if tokenizers.Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    path = new_output_path(documents.sparkSession, "token-files")
    end = np.array([end_id], f"<u{width}").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered(f"ids of {width} bytes {hash(definition)}")
        encode_pieces = piece_encoder(definition, width)

        store, folder = _open(path)
        store.create_dir(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
        keys, ends, total = [], [], 0
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0).to_numpy())
                for ids in encode_each(batch.column(1), known, encode_pieces):
                    out.write(ids + end)
                    total += len(ids) // width + 1
                    ends.append(total)
        with store.open_output_stream(f"{folder}/{name}.ends") as out:
            out.write(np.array(ends, "<i8").tobytes())
        if keys:
            keys, first, count = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            tokens = np.zeros(len(keys), np.int64)
            tokens[0] = total  # summed over the shard's rows
            shard = np.full(len(keys), TaskContext.get().partitionId(), np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (keys, shard, [name] * len(keys), first, count, tokens))], names=columns)

    columns = ["key", "shard", "file", "first", "documents", "tokens"]
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = documents.select(F.col(key).alias("order"), body.alias("body"))
    ordered = rows.repartitionByRange(partitions(documents), "order").sortWithinPartitions("order", "body")
    entries = ordered.select(_key_hash(rows, "order"), "body").mapInArrow(write, "key long, shard long, file string, first long, documents long, tokens long")
    entries = stored(entries, "token-entries")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = entries.groupBy("shard", "file").agg(F.sum("tokens").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    buckets = entries.count() // KEYS_PER_BUCKET + 1

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        sizes, bits = build_hash(keys)
        place = np.argsort(slots(keys, sizes, bits))
        columns = [fingerprint(keys)[place], *(table[c].to_numpy()[place] for c in ("shard", "first", "documents"))]
        packed = [sizes.tobytes(), np.packbits(bits).tobytes(), *(c.tobytes() for c in columns)]
        return pa.table([table["bucket"][:1], *(pa.array([x], pa.binary()) for x in packed)], names=names)

    names = ["bucket", "sizes", "bits", "prints", "shard", "first", "documents"]
    schema = "bucket long, sizes binary, bits binary, prints binary, shard binary, first binary, documents binary"
    bucketed = entries.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    index = stored(bucketed.groupBy("bucket").applyInArrow(build, schema), "token-index")
    return TokenFiles(path, width, buckets, stored(shards.select("shard", "file", "start"), "token-shards"), index)


def find_documents(files: TokenFiles, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Places of documents by key: key, shard, first (number of the document in its shard) and documents.

    Keys that the corpus lacks are left out (but for one in four thousand million, whose
    fingerprint happens to agree). Repeated keys are looked up once.
    """
    wanted = keys.select(F.col(key).alias("id")).distinct()
    wanted = wanted.withColumn("key", _key_hash(wanted, "id"))
    wanted = wanted.withColumn("bucket", F.pmod("key", F.lit(files.buckets)))

    def look_up(index: pa.Table, asked: pa.Table) -> pa.Table:
        if not index.num_rows or not asked.num_rows:
            return empty
        row = index.to_pylist()[0]
        sizes = np.frombuffer(row["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        hashes = asked["key"].to_numpy().view(np.uint64)
        at = slots(hashes, sizes, bits)
        known = at >= 0
        known[known] = np.frombuffer(row["prints"], np.uint32)[at[known]] == fingerprint(hashes[known])
        places = [np.frombuffer(row[c], np.int64)[at[known]] for c in ("shard", "first", "documents")]
        return pa.table([asked["id"].filter(pa.array(known)), *map(pa.array, places)], schema=empty.schema)

    kind = to_arrow_type(wanted.schema["id"].dataType)
    longs = [(c, pa.int64()) for c in ("shard", "first", "documents")]
    empty = pa.schema([("id", kind), *longs]).empty_table()
    schema = f"id {dict(wanted.dtypes)['id']}, shard long, first long, documents long"
    found = files.index.groupBy("bucket").cogroup(wanted.groupBy("bucket")).applyInArrow(look_up, schema)
    return found.withColumnRenamed("id", key)


def adjacent(numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of ascending numbers in runs without a gap, of at most ``TOGETHER_READ``."""
    for run in np.split(np.arange(len(numbers)), np.flatnonzero(np.diff(numbers) != 1) + 1):
        yield from (run[i : i + TOGETHER_READ] for i in range(0, len(run), TOGETHER_READ))


def read_documents(files: TokenFiles, places: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read documents at ``places`` (from ``find_documents``): key, start, ids.

    ``start`` counts the ids of all documents before; ``ids`` are the document's ids with the
    end id, as little-endian unsigned 32-bit integers. One row per document. A shard is read by
    one task, which reads only the ranges that its documents take, a few documents at a time.
    """
    path, width = files.path, files.width

    def read(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        name = f"{folder}/{rows['file'][0].as_py()}"
        rows = rows.sort_by("first")
        ids, before = rows["id"].combine_chunks(), rows["start"][0].as_py()
        first, documents = rows["first"].to_numpy(), rows["documents"].to_numpy()
        owner = np.repeat(np.arange(len(first)), documents)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(documents) - documents, documents) + np.repeat(first, documents)
        with store.open_input_file(f"{name}.ends") as ends, store.open_input_file(f"{name}.ids") as payload:
            for run in adjacent(number):
                low, high = int(number[run[0]]), int(number[run[-1]])
                skipped = max(low - 1, 0)
                places = np.frombuffer(ends.read_at(8 * (high + 1 - skipped), 8 * skipped), "<i8")
                places = places if low else np.concatenate(([0], places))
                start = int(places[0])
                found = np.frombuffer(payload.read_at(width * (int(places[-1]) - start), width * start), f"<u{width}").astype("<u4")
                part = [found[a - start : b - start].tobytes() for a, b in itertools.pairwise(places.tolist())]
                columns = [ids.take(pa.array(owner[run])), pa.array(places[:-1] + before), pa.array(part, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "ids"])

    located = places.withColumnRenamed(key, "id").join(F.broadcast(files.shards), "shard")  # one row per shard
    schema = f"id {dict(located.dtypes)['id']}, start long, ids binary"

    def read_all(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from read(pa.Table.from_batches(rows))

    return located.groupBy("shard").applyInArrow(read_all, schema).withColumnRenamed("id", key)
