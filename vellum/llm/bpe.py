"""Byte-pair encoding of whole texts, and decoding, with a tokenizer's vocabulary and merges.

The tokenizer must drop white space and never join characters across it (a BPE with word
ends). Texts can then be cut at ASCII white space, and each distinct piece of a task's texts
is encoded only once. The tokenizer's own normaliser and pre-tokeniser prepare a piece; the
merges are applied here, to all new pieces of a batch together.
"""

import heapq
import itertools
import json
import re
import sys
import types
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.llm.workers import release_memory

# Distinct pieces that a worker remembers before it forgets those out of use.
REMEMBERED = 200_000
# Texts that are looked at together.
TEXTS = 1000
# Pieces that are prepared in one call.
TOGETHER = 1000


def remembered(name: str) -> dict[bytes, bytes]:
    """A dictionary that a Python worker keeps for its later tasks.

    Functions reach the workers by value, so the variables of this module start afresh with every
    task. What should outlast a task has to hang on the worker's own modules.
    """
    memory = sys.modules.setdefault("vellum_worker_memory", types.ModuleType("vellum_worker_memory"))
    return memory.__dict__.setdefault(name, {})


class Merges:
    """Vocabulary and merge ranks of a byte-level BPE tokenizer with word ends."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        keys = np.array([a << 32 | b for a, b, _ in self.merged], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        # Ids of single letters by code point, within a word and at its end.
        letters = [t for t in vocab if len(t) == 1]
        self.inside, self.last = (np.zeros(max(map(ord, letters)) + 1, np.int64) for _ in range(2))
        for t in letters:
            self.inside[ord(t)], self.last[ord(t)] = vocab[t], vocab[t + end]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest)) + ")") if longest else None
        library = Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of symbols, -1 for those without a merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-tokenised words, one word after another, and the number of each word's ids.

        All words lie one after another in a linked list of symbols. An index maps the rank of
        every pair that has a merge to all its positions. The active ranks are applied in
        ascending order, each at all its positions, and only pairs with a merged symbol enter
        the index anew.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.inside[letters]
        symbols[ends - 1] = self.last[letters[ends - 1]]
        after, before = np.arange(1, len(letters) + 1), np.arange(-1, len(letters) - 1)
        after[ends - 1], before[ends - lengths] = -1, -1
        positions = defaultdict(list)

        def enter(at: np.ndarray) -> list[int]:
            """Index the pairs that begin at some positions; returns ranks that weren't active."""
            at = at[at >= 0]
            at = at[after[at] >= 0]
            ranks = self.rank(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return []
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            fresh = [rank for rank in ranks[starts].tolist() if rank not in positions]
            for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)], strict=True):
                positions[rank].append(at[start:end])
            return fresh

        active = enter(np.arange(len(letters)))
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, joined = self.merged[rank]
            at = np.unique(np.concatenate(positions.pop(rank)))
            at = at[(symbols[at] == left) & (after[at] >= 0)]  # earlier merges took some
            at = at[symbols[after[at]] == right]
            if left == right:  # in a run of one symbol, pairs overlap: from the left, every second one counts
                taken = set()
                at = np.array([p for p, q in zip(at.tolist(), after[at].tolist(), strict=True) if p not in taken and not taken.add(q)], np.int64)
            gone = after[at]
            symbols[at], symbols[gone], after[at] = joined, -1, after[gone]
            following = after[at]
            before[following[following >= 0]] = at[following >= 0]
            for new in enter(np.concatenate([before[at], at])):
                heapq.heappush(active, new)
        alive = symbols >= 0
        return symbols[alive], np.bincount(np.repeat(np.arange(len(words)), lengths)[alive], minlength=len(words))

    def encode_plain(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without white space and special tokens."""
        known, word, owner = {}, [], []
        # Rare kinds of white space within a piece would be taken for the space between two.
        alone = {i for i, piece in enumerate(pieces) if piece.split() != [piece]}
        plain = [i for i in range(len(pieces)) if i not in alone]
        for group in [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)] + [[i] for i in alone]:
            text = self.normalize(" ".join([pieces[i] for i in group]))
            found = self.pre_tokenize(text)
            word.append(np.array([known.setdefault(w, len(known)) for w, _ in found], np.int64))
            spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32) if len(group) > 1 else []
            owner.append(np.array(group)[np.searchsorted(spaces, np.array([place[0] for _, place in found], np.int64))])
        if not known:
            return [b""] * len(pieces)
        ids, counts = self.encode_words(list(known))
        word, owner = np.concatenate(word), np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        word, owner = word[order], owner[order]
        each = counts[word]
        source = np.repeat((np.cumsum(counts) - counts)[word] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        out = ids[source].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner, each, len(pieces))).astype(np.int64) * 4
        return [out[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of pieces without ASCII white space."""
        texts = [p.decode() for p in pieces]
        if not self.special or not self.special.search(" ".join(texts)):
            return self.encode_plain(texts)
        parts = [[x for x in self.special.split(t) if x] for t in texts]
        ids = iter(self.encode_plain([x for part in parts for x in part if x not in self.specials]))
        return [b"".join(self.specials[x].to_bytes(4, "little") if x in self.specials else next(ids) for x in part) for part in parts]


def encode_each(texts: pa.Array, known: dict[bytes, bytes], encode_pieces: Callable[[list[bytes]], list[bytes]]) -> Iterator[bytes]:
    """Ids of each text (null: empty) from its pieces; ``known`` gets what wasn't met before.

    Arrow cuts the texts and puts the ids together, so Python handles only distinct pieces.
    """
    for start in range(0, len(texts), TEXTS):
        part = texts.slice(start, TEXTS).fill_null(b"")
        words = pc.ascii_split_whitespace(part.view(pa.string()))
        coded = words.flatten().dictionary_encode()
        pieces = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(known) > REMEMBERED:  # go on with what these texts use again
            kept = {piece: known[piece] for piece in pieces if piece in known}
            known.clear()
            known.update(kept)
        known[b""] = b""  # white space at either end of a text leaves an empty piece
        new = [piece for piece in pieces if piece not in known]
        known.update(zip(new, encode_pieces(new), strict=True))
        ids = pa.array([known[piece] for piece in pieces], pa.large_binary()).take(coded.indices)
        lengths = np.concatenate(([0], pc.binary_length(ids).to_numpy()))
        last = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
        joined = memoryview(ids.buffers()[2] or b"")
        yield from (bytes(joined[a:b]) for a, b in itertools.pairwise(np.cumsum(lengths)[last].tolist()))


def in_parts(values: Iterator, kind: pa.DataType) -> pa.Array:
    """An array from an iterator, holding few values as Python objects at a time."""
    parts = [pa.array([], kind)]
    while part := list(itertools.islice(values, TEXTS)):
        parts.append(pa.array(part, kind))
    return pa.concat_arrays(parts)


def encode(text: Column, definition: str) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit integers.

    ``definition`` is the content of the tokenizer's JSON file, which the job carries to its
    tasks. No special tokens are added; their strings within a text get their ids, as in the
    tokenizers library. Null and blank texts give an empty value.
    """

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges, known = Merges(definition), remembered(f"ids {hash(definition)}")
        for texts in batches:
            yield in_parts(encode_each(texts, known, merges.encode_pieces), pa.binary())
            del texts
            release_memory()

    return ids(text.cast("binary"))


def decode(ids: Column, definition: str) -> Column:
    """Text of a binary column of token ids: the tokens with one space between, special ones included.

    This is what the tokenizers library gives for a tokenizer without a decoder. Ids outside
    the vocabulary are left out; null gives an empty text.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spec = json.loads(definition)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        for batch in batches:
            rows = (np.frombuffer(x.as_buffer() if x.is_valid else b"", "<u4").tolist() for x in batch)
            yield in_parts((" ".join([tokens[i] for i in row if i in tokens]) for row in rows), pa.string())

    return text(ids)
