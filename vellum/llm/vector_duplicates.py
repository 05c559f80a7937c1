"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has a codebook of its own, and a vector lies in the cell of its two
nearest codes. From every vector a multi-sequence traversal merges the two lists of codes, nearest
first, and so visits the cells in order of how far the vector would have to move to reach them. It
stops where the target recall is met; the vectors there are then compared exactly. Only vectors
with the same label meet.
"""

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.components import components
from vellum.llm.stored import stored
from vellum.llm.vectors import centres, matrix, unit, usable

SAMPLE = 4096  # vectors that the codebooks are fitted on
CELL = 2048  # vectors a cell should hold on average
BLOCK = 1024  # vectors of a cell that one task compares at once
ASKERS = 8192  # vectors that are compared with a block at once


def moves(half: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How far each row must move at least to have each code as its nearest one."""
    distance = (codes**2).sum(1) - 2 * half @ codes.T
    nearest = distance.argmin(1)
    apart = np.linalg.norm(codes[nearest][:, None] - codes[None], axis=2)
    gap = distance - distance[np.arange(len(half)), nearest][:, None]
    return np.divide(gap, 2 * apart, out=np.zeros_like(gap), where=apart > 0)


def traverse(first: np.ndarray, second: np.ndarray, farthest: float) -> list[int]:
    """Cells of the grid by ascending sum of the costs of their two codes, up to ``farthest``.

    A cell is numbered ``code in first * len(second) + code in second``. Only the cells visited
    and their next neighbours are ever looked at.
    """
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    down, across = first[rows].tolist(), second[columns].tolist()
    ahead, visited = [(down[0] + across[0], 0, 0)], []
    while ahead and ahead[0][0] <= farthest:
        _, i, j = heappop(ahead)
        visited.append(rows[i] * len(columns) + columns[j])
        if j + 1 < len(columns):
            heappush(ahead, (down[i] + across[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(ahead, (down[i + 1] + across[0], i + 1, 0))
    return visited


def costs(rows: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """Squared moves of each row's halves to the codes of each half."""
    half = rows.shape[1] // 2
    return [moves(x, codes) ** 2 for x, codes in zip((rows[:, :half], rows[:, half:]), books, strict=True)]


def farthest_cost(sample: np.ndarray, books: list[np.ndarray], cosine: float, recall: float) -> float:
    """Cost at which a traversal has met the cells of a share ``recall`` of the vectors at ``cosine``.

    It is measured: each vector of the sample is turned by that angle in any direction, towards
    another vector of the sample, and from one code towards another, which crosses borders
    soonest. No such vector can cost more than its squared distance, which a recall of 1 takes.
    """
    apart = 2 - 2 * cosine
    if recall >= 1 or sample.shape[1] < 2:
        return apart
    draw = np.random.default_rng(1)
    n = len(sample)
    between = [x[draw.integers(len(x), size=n)] - x[draw.integers(len(x), size=n)] for x in books]
    between = np.hstack([between[0] * (draw.random(n) < 0.5)[:, None], between[1]])
    found = []
    for way in (draw.normal(size=sample.shape), sample[draw.permutation(n)] - sample, between):
        way = way - (way * sample).sum(1, keepdims=True) * sample
        length = np.linalg.norm(way, axis=1, keepdims=True)
        turned = cosine * sample + math.sqrt(1 - cosine**2) * np.divide(way, length, out=np.zeros_like(way), where=length > 1e-9)
        here, there = costs(sample, books), costs(turned, books)
        found.append(sum(np.take_along_axis(h, t.argmin(1)[:, None], 1)[:, 0] for h, t in zip(here, there, strict=True)))
    return min(apart, float(np.quantile(np.concatenate(found), recall, method="higher")))


def compare(asking: pa.Table, block: pa.Table, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the vectors that ask: node, copies linked in the block, and a linked node that stands for all connected here."""
    a, b = unit(matrix(asking["vector"])), unit(matrix(block["vector"]))
    ids, others, copies = (x.to_numpy() for x in (asking["node"], block["node"], block["copies"]))
    near = (a @ b.T >= cosine) & (ids[:, None] != others[None])
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    if not len(rows):
        return
    near = near[np.ix_(rows, columns)]
    of_rows, of_columns = ids[rows], others[columns]
    most = np.iinfo(np.int64).max
    while True:
        spread = np.minimum(of_columns, np.where(near, of_rows[:, None], most).min(0))
        again = np.minimum(of_rows, np.where(near, spread[None], most).min(1))
        if (again == of_rows).all() and (spread == of_columns).all():
            break
        of_rows, of_columns = again, spread
    yield ids[rows], near @ copies[columns], of_rows
    yield others[columns], np.zeros(len(columns), np.int64), of_columns


def vector_duplicates(
    vectors: DataFrame, cosine: float = 0.93, recall: float = 0.9995, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Links between vectors of one label: key, n_links, component_id and kept, one row per row given.

    Vectors link if their cosine, in double precision, is at least ``cosine``. ``n_links`` counts
    the rows linked directly, ``component_id`` is the smallest key that links reach, and the row
    with that key is kept. Rows with a null label, or a vector that is null, zero or holds null or
    non-finite components, link with nothing, as do vectors of different lengths. Equal vectors
    are compared once and counted as often as they stand. Repeated keys are separate rows. A
    recall of 1 visits every cell that a link could reach. An empty table gives no rows.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"), (usable(F.col(vector)) & F.col(label).isNotNull()).alias("usable"))
    fields = ["label", "vector"]
    node = F.xxhash64(F.col("label"), F.size("vector"), "vector").alias("node")
    some = rows.where("usable").groupBy(*fields).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(some.select(node, F.size("vector").alias("length"), "*"), "vector-classes")
    linked = _link(classes, cosine, recall)
    result = classes.select("node", "first", "copies").join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    groups = components(linked.select("node", "to")).join(classes.select("node", "first"), "node")
    least = groups.groupBy("component").agg(F.min("first").alias("least"))
    result = result.join(groups.join(least, "component").select("node", "least"), "node", "left")
    result = stored(
        result.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("least", "first").alias("least")), "vector-links"
    )
    named = rows.select("id", F.when(F.col("usable"), node).alias("node")).join(result, "node", "left")
    component = F.coalesce("least", "id")
    return named.select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _link(classes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Rows (node, links, to): parts of a node's number of links, and nodes that it is connected with."""
    total = classes.count()
    drawn = classes.orderBy(F.xxhash64("node"), "node").select("length", "vector").limit(SAMPLE).toPandas()
    books, farthest = {}, {}
    for length, part in drawn.groupby("length"):
        sample, half = unit(np.array([list(v) for v in part["vector"]], np.float64)), length // 2
        k = max(4, min(256, math.ceil(math.sqrt(total / CELL))))
        books[length] = [centres(x, k) if x.shape[1] else np.zeros((1, 0)) for x in (sample[:, :half], sample[:, half:])]
        farthest[length] = farthest_cost(sample, books[length], cosine, recall)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def cells(batch: pa.Array) -> pa.Array:
        """Cells that each vector visits, its own first."""
        visited = [[0]] * len(batch)
        lengths = np.array([len(v) for v in batch])
        for length in set(lengths.tolist()) & books.keys():
            at = np.flatnonzero(lengths == length)
            first, second = costs(unit(matrix(batch.take(pa.array(at)))), books[length])
            for i, a, b in zip(at, first, second, strict=True):
                visited[i] = traverse(a, b, farthest[length])
        return pa.array(visited, pa.list_(pa.int32()))

    placed = stored(classes.select("node", "length", "label", "vector", "copies", cells("vector").alias("near")), "vector-cells")
    where = ["length", "label", "cell"]
    held = placed.withColumn("cell", F.get("near", F.lit(0)))
    asking = placed.withColumn("cell", F.explode("near"))
    groups = asking.groupBy(*where).agg(F.ceil(F.count(F.lit(1)) / ASKERS).alias("groups"))
    sizes = stored(held.groupBy(*where).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).join(groups, where), "cell-sizes")
    place = F.xxhash64("node", F.lit(1))
    held = held.join(sizes, where).withColumn("block", F.pmod(place, "blocks")).withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    asking = asking.join(sizes, where).withColumn("group", F.pmod(place, "groups")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["length", "label", "cell", "block", "group"]

    def link(a: pa.Table, b: pa.Table) -> pa.Table:
        parts = [pa.table([*map(pa.array, x)], names=schema.names) for x in compare(a, b, cosine)] if a.num_rows and b.num_rows else []
        return pa.concat_tables(parts) if parts else schema.empty_table()

    schema = pa.schema([(c, pa.int64()) for c in ("node", "links", "to")])
    columns = [F.col(c).alias(c) for c in (*keys, "node", "vector", "copies")]
    pairs = asking.select(columns).groupBy(*keys).cogroup(held.select(columns).groupBy(*keys))
    return stored(pairs.applyInArrow(link, "node long, links long, to long"), "vector-neighbours")
