"""Approximate nearest neighbours with learned partitions.

A bounded sample gives a graph of neighbours, which is cut into parts of equal size that break
few of its edges. A small classifier learns to tell the part from the vector. It then places all
vectors, and sends each query to its most probable parts, as many as the target recall needs on
the sample. What lies there is ranked exactly.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.stored import stored
from vellum.llm.vectors import matrix, usable

SAMPLE = 4096  # vectors that the partitions are learned from; 64 for each part if there are more than 64 parts
DEPTH = 4, 8  # the graph is halved at least and at most so often: 16 to 256 parts
PART = 4096  # vectors that a part should hold; very large tables have larger parts, which are ranked in blocks
BLOCK = 2048  # vectors of a part that are ranked at once
ASKERS = 4096  # queries that are answered at once
SCORES = 1 << 21  # scores between vectors of the sample that are held at once


def nearest(rows: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the largest inner product for each row, itself left out."""
    found = []
    step = max(min(512, SCORES // max(len(rows), 1)), 1)
    for start in range(0, len(rows), step):
        scores = rows[start : start + step] @ rows.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())  # a view would keep the places of all rows
    return np.concatenate(found)


def halves(graph: np.ndarray, members: np.ndarray, depth: int) -> np.ndarray:
    """Balanced parts of a neighbour graph, by cutting it in two ``depth`` times.

    Values that neighbours pull together settle along the graph's weakest link; the median cuts
    there and keeps both sides equal.
    """
    part = np.zeros(len(members), np.int64)
    if depth == 0 or len(members) < 2:
        return part
    inside = np.full(len(graph), -1)
    inside[members] = np.arange(len(members))
    to = inside[graph[members]]
    source, target = np.repeat(np.arange(len(members)), graph.shape[1]), to.reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    edges = np.concatenate([source, target]), np.concatenate([target, source])
    degree = np.maximum(np.bincount(edges[0], minlength=len(members)), 1)
    value = np.random.default_rng(depth).normal(size=len(members))
    for _ in range(100):
        value = value + np.bincount(edges[0], value[edges[1]], minlength=len(members)) / degree
        value -= (value * degree).sum() / degree.sum()
        value /= max(np.abs(value).max(), 1e-300)
    upper = np.zeros(len(members), bool)
    upper[np.argsort(value, kind="stable")[len(members) // 2 :]] = True
    for side in (False, True):
        at = np.flatnonzero(upper == side)
        part[at] = 2 ** (depth - 1) * side + halves(graph, members[at], depth - 1)
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier of parts, and how many of the most probable parts a query visits."""

    weights: np.ndarray
    offsets: np.ndarray
    visits: int

    def order(self, rows: np.ndarray) -> np.ndarray:
        """All parts of each row, the most probable first."""
        size = np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
        return np.argsort(-(rows / size @ self.weights + self.offsets), axis=1, kind="stable")


def learn(rows: np.ndarray, k: int, recall: float, depth: int = DEPTH[0]) -> Router:
    """Cut the sample's neighbour graph, fit the classifier, and count the visits that reach ``recall``.

    The visits are counted with the sample's own neighbours, in the parts where the classifier
    places them.
    """
    graph = nearest(rows, min(10, len(rows) - 1))
    part = halves(graph, np.arange(len(rows)), depth)
    inputs = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    weights, offsets = np.zeros((rows.shape[1], 2**depth)), np.zeros(2**depth)
    blocks = [slice(start, start + SAMPLE) for start in range(0, len(rows), SAMPLE)]
    for _ in range(300):
        turn, shift = np.zeros_like(weights), np.zeros_like(offsets)
        for block in blocks:
            logits = inputs[block] @ weights + offsets
            slope = np.exp(logits - logits.max(1, keepdims=True))
            slope /= slope.sum(1, keepdims=True)
            slope[np.arange(len(slope)), part[block]] -= 1
            slope /= len(rows)
            turn += inputs[block].T @ slope
            shift += slope.sum(0)
        weights -= 20 * (turn + 1e-5 * weights)
        offsets -= 20 * shift
    router = Router(weights, offsets, 2**depth)
    order = np.concatenate([router.order(rows[block]).astype(np.int16) for block in blocks])
    place = np.concatenate([np.argsort(order[block], axis=1).astype(np.int16) for block in blocks])  # of each part in a row's order
    neighbours = nearest(rows, min(k, len(rows) - 1))
    needed = np.take_along_axis(place, order[neighbours, 0], axis=1)
    reached = [(needed < v).mean() for v in range(1, 2**depth + 1)]
    return Router(weights, offsets, int(np.argmax(np.array(reached) >= min(recall, reached[-1]))) + 1)


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, row id and score of each query's k best rows, ties to the smaller id, itself left out."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None]] = -np.inf
    if len(ids) > k:
        least = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
        slack = 1e-9 * np.maximum(np.abs(least), 1)
        near = rough >= np.where(np.isfinite(least), least - slack, -np.inf)[:, None]
    else:
        near = np.ones_like(rough, bool)
    i, j = np.nonzero(near & (rough > -np.inf))
    score = (queries[i] * rows[j]).sum(1)  # summed in one order everywhere, so equal vectors tie
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    return query_ids[i[rank < k]], ids[j[rank < k]], score[rank < k]


def drawn_vectors(rows: DataFrame, total: int, size: int) -> np.ndarray:
    """The vectors of the ``size`` rows whose ids have the smallest hashes.

    Every task answers with its own smallest ones, so larger hashes are left out before: however
    many tasks there are, little more than the sample reaches the driver.
    """
    place, share = F.xxhash64("id"), 2 * size / max(total, 1)
    while True:
        low = rows.where(place < int(share * 2**64) - 2**63) if share < 1 else rows
        found = low.orderBy(place, "id").select("vector").limit(size).toPandas()["vector"]
        if len(found) == size or share >= 1:
            return np.array([list(v) for v in found], np.float64)
        share *= 4  # repeated ids share one hash


def nearest_of_length(rows: DataFrame, asked: DataFrame, length: int, k: int, recall: float) -> DataFrame:
    """The search among vectors (id, vector) of one length: query_id, rank, id and score."""
    total = rows.count()
    depth = min(max(math.ceil(math.log2(max(total, 1) / PART)), DEPTH[0]), DEPTH[1])
    drawn = drawn_vectors(rows, total, max(SAMPLE, 64 * 2**depth))
    router = learn(drawn, k, recall, depth) if len(drawn) > 1 else Router(np.zeros((length, 1)), np.zeros(1), 1)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def parts(batch: pa.Array) -> pa.Array:
        return pa.array(list(router.order(matrix(batch))[:, : router.visits].astype(np.int32)), pa.list_(pa.int32()))

    placed = stored(rows.withColumn("part", F.get(parts("vector"), F.lit(0))), "placed-vectors")
    asking = asked.withColumn("part", F.explode(parts("vector")))
    groups = asking.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / ASKERS).alias("groups"))
    sizes = stored(placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).join(groups, "part"), "part-sizes")
    place = F.xxhash64("id")
    held = placed.join(F.broadcast(sizes), "part").withColumn("block", F.pmod(place, "blocks"))  # one row per part
    held = held.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    asking = asking.join(F.broadcast(sizes), "part").withColumn("group", F.pmod(place, "groups"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def rank(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return schema.empty_table()
        found = best(matrix(a["vector"]), a["id"].to_numpy(), matrix(b["vector"]), b["id"].to_numpy(), k)
        return pa.table([*map(pa.array, found)], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    keys = ["part", "block", "group"]
    columns = [*keys, "id", "vector"]
    pairs = asking.select(columns).groupBy(*keys).cogroup(held.select(columns).groupBy(*keys))
    found = pairs.applyInArrow(rank, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k nearest rows by inner product in double precision: query_id, rank, key and score.

    ``vectors`` and ``queries`` have a key and a vector; rows with the query's own key are left
    out. Ties go to the smaller key. Vectors that are null, zero or hold null or non-finite
    components take no part. A query is compared with vectors of its own length. Null keys are
    ignored; repeated rows count once, and of a repeated key each different vector counts.
    Queries with no candidate give no row.
    """

    def clean(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()

    rows, asked = clean(vectors), clean(queries)
    lengths = [n for (n,) in asked.select(F.size("vector")).distinct().collect()] or [0]  # one search for each length
    found = [nearest_of_length(*(t.where(F.size("vector") == n) for t in (rows, asked)), n, k, recall) for n in lengths]
    return reduce(DataFrame.union, found).withColumnRenamed("id", key)
