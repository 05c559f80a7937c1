"""Jobs on vectors, compared with all pairs over made-up rows."""

import tracemalloc

import numpy as np
import pytest

from vellum.llm.neighbours import drawn_vectors, nearest, nearest_neighbours
from vellum.llm.vector_duplicates import costs, farthest_cost, traverse, vector_duplicates
from vellum.llm.vectors import centres, unit


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(0)
    base = draw.normal(size=(300, 16))
    near = base[:60] + draw.normal(size=(60, 16)) * 0.1
    rows = [(i, v.tolist(), int(i % 60) % 3) for i, v in enumerate(np.vstack([base, near, base[:5]]))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def plain(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 1000 or r.vec_id == 2000]
    return rows, np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])


def test_links_equal_all_pairs(vectors):
    rows, ids, x = plain(vectors)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([-1 - i if r.label is None else r.label for i, r in enumerate(rows)])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    component = ids.copy()
    for _ in ids:
        component = np.minimum(component, np.where(links, component, 1 << 40).min(1))
    found = {r.vec_id: r for r in vector_duplicates(vectors).collect()}
    assert len(found) == vectors.count()
    for i, key in enumerate(ids.tolist()):
        assert (found[key].n_links, found[key].component_id) == (links[i].sum(), component[i])
    assert all(found[k].n_links == 0 and found[k].kept for k in range(1000, 1005))


def test_search_finds_nearly_all_neighbours(vectors):
    _, ids, x = plain(vectors)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    recall = []
    for q in np.flatnonzero(ids % 20 == 0):
        score = np.where(ids == ids[q], -np.inf, x @ x[q])
        wanted = ids[np.lexsort((ids, -score))[:10]]
        got = sorted(found[ids[q]])
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert all(score[np.flatnonzero(ids == v)[0]] == pytest.approx(s) for _, v, s in got)
        recall.append(len({v for _, v, _ in got} & set(wanted.tolist())) / 10)
    assert np.mean(recall) >= 0.9


def test_empty_tables(vectors):
    assert vector_duplicates(vectors.limit(0)).count() == 0
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)] + [(i, [float(i), 1.0, 2.0]) for i in range(10, 14)] + [(20, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(table, table.where("vec_id in (1, 10, 20)"), 2).collect()}
    assert found == {(1, 1): 8, (1, 2): 7, (10, 1): 13, (10, 2): 12}


def test_sample_reaches_the_driver_once_however_many_tasks_there_are(spark):
    rows = spark.range(20000).selectExpr("id", "array(double(id)) AS vector").repartition(40)
    answered = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            answered.add(batch.num_rows)
            yield batch

    class Counted:
        """The rows, counting those that are left when they are put in order."""

        def where(self, condition):
            return rows.where(condition).mapInArrow(counted, rows.schema)

    found = drawn_vectors(Counted(), 20000, 500)
    smallest = rows.selectExpr("id", "xxhash64(id) AS place").orderBy("place").limit(500).collect()
    assert found[:, 0].tolist() == [r.id for r in smallest]
    assert answered.value < 1500


def test_neighbours_of_a_sample_take_little_memory():
    found = np.random.default_rng(0).normal(size=(3000, 8))
    tracemalloc.start()
    nearest(found, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3000 * 3000 * 8


def test_sample_is_whole_when_ids_repeat(spark):
    rows = spark.range(5000).selectExpr("id % 2 AS id", "array(double(id)) AS vector")
    assert len(drawn_vectors(rows, 5000, 100)) == 100


def test_traversal_visits_cells_in_ascending_order():
    draw = np.random.default_rng(2)
    first, second = draw.integers(0, 9, 7).astype(float), draw.integers(0, 9, 5).astype(float)
    cost = (first[:, None] + second).reshape(-1)
    visited = traverse(first, second, 8.0)
    assert sorted(visited) == np.flatnonzero(cost <= 8).tolist()
    assert (np.diff(cost[visited]) >= 0).all()


def test_traversal_meets_links_that_differ_in_few_directions():
    draw = np.random.default_rng(3)
    rows = unit(draw.normal(size=(4000, 32)))
    books = [centres(rows[:1000, :16], 24), centres(rows[:1000, 16:], 24)]
    farthest = farthest_cost(rows[:1000], books, 0.93, 0.9995)
    towards = np.zeros_like(rows)  # from one code of the first half to another
    towards[:, :16] = books[0][draw.integers(24, size=4000)] - books[0][draw.integers(24, size=4000)]
    towards -= (towards * rows).sum(1, keepdims=True) * rows
    size = np.linalg.norm(towards, axis=1, keepdims=True)
    linked = np.where(size > 0, 0.93 * rows + np.sqrt(1 - 0.93**2) * towards / np.maximum(size, 1e-9), rows)
    here, there = costs(rows, books), costs(linked, books)
    cells = there[0].argmin(1) * 24 + there[1].argmin(1)
    visited = [traverse(a, b, farthest) for a, b in zip(*here, strict=True)]
    assert np.mean([cell in found for cell, found in zip(cells, visited, strict=True)]) > 0.995
    assert np.mean([len(found) for found in visited]) < 24 * 24
