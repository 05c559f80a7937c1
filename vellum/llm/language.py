"""Language identification with a string kernel.

The kernel of two texts counts the character n-grams (one to three characters) that both hold,
however often, divided by the geometric mean of how many each holds. Ridge regression, one
against the rest, is fitted in the space that a few hundred landmark texts span (Nystroem).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.workers import release_memory
from vellum.operators.rules import checked_broadcast

LONGEST = 3
BITS = 15  # n-grams are hashed to 2 ** BITS places
WINDOW = 1 << 20  # characters looked at together
UNKNOWN = "und"


def ngrams_present(text: str, present: np.ndarray) -> None:
    """Set the places of all n-grams of the whole text in a row of flags."""
    text = text.lower()
    for start in range(0, len(text), WINDOW):
        part = text[start : start + WINDOW + LONGEST - 1]
        letters = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        grams = np.zeros(len(letters), np.uint64)
        for n in range(LONGEST):
            if n >= len(letters):
                break
            grams = grams[: len(letters) - n] * np.uint64(0x100000001B3) + letters[n:] + np.uint64(1)
            present[(grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)] = True


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weight of each n-gram place for each language, and an offset per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Scores of a batch of texts, given as rows of flags, for all languages."""
        held = np.maximum(present.sum(1), 1)[:, None]
        return (present.astype(np.float32) @ self.weights) / np.sqrt(held) + self.offsets


def fit(languages: list[str], present: np.ndarray, landmarks: int, ridge: float) -> LanguageModel:
    """Fit on rows of flags. Landmarks are taken from the languages in turn.

    Scores are linear in the kernel to the landmarks, and that is linear in the flags, so the
    landmarks' coefficients fold into one weight per n-gram and language.
    """
    names = sorted(set(languages))
    of = np.array([names.index(x) for x in languages])
    turn = np.empty(len(of), np.int64)
    for k in range(len(names)):
        turn[of == k] = np.arange((of == k).sum())
    chosen = np.lexsort((of, turn))[:landmarks]
    marks = present[chosen].astype(np.float32)
    marks /= np.sqrt(np.maximum(marks.sum(1), 1))[:, None]
    kernel = np.concatenate([(p := present[i : i + 256].astype(np.float32)) @ marks.T / np.sqrt(np.maximum(p.sum(1), 1))[:, None] for i in range(0, len(of), 256)])
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = np.hstack([kernel @ project, np.ones((len(of), 1))])
    wanted = np.where(of[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = 1 / np.bincount(of)[of][:, None]  # each language counts alike
    penalty = ridge * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ (weight * features) + penalty, features.T @ (weight * wanted))
    return LanguageModel(tuple(names), (marks.T @ (project @ solved[:-1])).astype(np.float32), solved[-1])


def learn_languages(
    documents: DataFrame, per_language: int = 400, most: int = 4000, landmarks: int = 256, ridge: float = 1e-4
) -> LanguageModel | None:
    """Fit a model on a bounded sample of labelled documents (columns doc_id, text, lang).

    About ``per_language`` documents of each language are drawn by a hash of their id, ``most``
    in all; only their n-gram flags come to the driver. Rows without text or lang don't count.
    None if there is no labelled row.
    """
    labelled = documents.where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = labelled.join(checked_broadcast(counts), "lang").where(place * F.col("n") < per_language)
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").select("lang", "text").limit(most)

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                present = np.zeros(1 << BITS, bool)
                ngrams_present(text.as_py(), present)
                rows.append(np.packbits(present).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "flags"])

    sample = sorted(map(tuple, drawn.mapInArrow(flags, "lang string, flags binary").collect()))
    if not sample:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(f for _, f in sample), np.uint8).reshape(len(sample), -1), axis=1).astype(bool)
    return fit([lang for lang, _ in sample], present, landmarks, ridge)


def predict(text: Column, model: LanguageModel | None) -> Column:
    """Language and score (0 to 1) of a text column, as a struct (lang, score).

    The score is the best language's regression value, moved from -1..1 to 0..1. Null texts and
    texts without a letter are ``und`` with score 0, as is everything without a model. Whole
    texts count.
    """

    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array) -> pa.Array:
        release_memory()
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if model and t.is_valid and any(map(str.isalpha, t.as_py()))]
        for start in range(0, len(lettered), 256):
            rows = lettered[start : start + 256]
            present = np.zeros((len(rows), 1 << BITS), bool)
            for k, i in enumerate(rows):
                ngrams_present(texts[i].as_py(), present[k])
            found = model.scores(present)
            scores[rows] = np.clip((1 + found.max(1)) / 2, 0, 1)
            for i, k in zip(rows, found.argmax(1), strict=True):
                langs[i] = model.languages[k]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    # Else Spark would run the model again for a filter on the result.
    return best.asNondeterministic()(text)
