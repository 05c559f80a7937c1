"""Benchmark passages in documents, compared with a search of all windows over made-up texts."""

import hashlib
import random
import re

import pytest

from vellum.llm import contamination


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, length):
    said, hit, found = words(text), set(), set()
    for key, item in items:
        item = words(item)
        n = min(length, len(item))
        for s in range(len(item) - n + 1 if n else 0):
            for at in range(len(said) - n + 1):
                if said[at : at + n] == item[s : s + n]:
                    hit |= set(range(at, at + n))
                    found.add("" if key is None else str(key))
    return len(said), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def made_up(spark):
    draw = random.Random(2)
    vocabulary = ["the"] * 12 + [f"w{i}" for i in range(25)] + ["é", "Ünder", "7"]
    items = [(i, " ".join(draw.choices(vocabulary, k=n))) for i, n in enumerate([30, 25, 14, 10, 9, 3, 1, 60])]
    items += [(8, "the " * 12), (3, "other words under a known id " * 3), (None, "no id but words"), (9, None), (10, " .,!"), items[0]]
    texts = [" ".join(draw.choices(vocabulary, k=n)) for n in (5, 50, 400, 90)]
    for _, item in items[:8] * 3:
        said = words(item)
        cut = draw.randrange(len(said))
        texts.append(" ".join([*draw.choices(vocabulary, k=20), *said[: cut + 8], "-", *draw.choices(vocabulary, k=9), *said[cut:]]).upper())
    texts += [None, "", " ;\n", "the", "the " * 40, "No id, but... words!", "x" * 10000, items[7][1] * 3]
    documents = [(i, t, "extra", 1) for i, t in enumerate(texts)] + [(None, items[0][1], "", 2), (3, texts[3], "", 3)]
    return (
        spark.createDataFrame(documents, "doc_id long, text string, words string, pos int"),
        spark.createDataFrame(items, "item_id long, text string"),
        items,
    )


@pytest.mark.parametrize("length", [10, 4])
def test_passages_equal_a_search_of_all_windows(made_up, length):
    documents, benchmark, items = made_up
    wanted = [(r.doc_id, *plain(r.text, items, length)) for r in documents.collect()]
    found = contamination.find_contamination(documents, benchmark, length).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    assert 5 < sum(r.contaminated for r in found) < len(found)


def test_words_near_each_other_equal_a_search_of_all_spans(made_up):
    documents, benchmark, items = made_up
    wanted = set()
    for row in documents.where("doc_id is not null").distinct().collect():
        said = words(row.text)
        spans = [set(said[i : i + 15]) for i in range(len(said))]
        for key, item in items:
            item = words(item)
            parts = [set(item[s : s + 6]) for s in range(max(len(item) - 5, min(len(item), 1)))]
            if any(p <= s for p in parts for s in spans):
                wanted.add((row.doc_id, None if key is None else str(key)))
    index = contamination.build_index(documents, benchmark)
    found = contamination.near_matches(index, 6, 15).join(index.documents(), "row").where("doc_id is not null")
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted


def test_empty_tables(made_up):
    documents, benchmark, _ = made_up
    assert contamination.find_contamination(documents.limit(0), benchmark).count() == 0
    assert contamination.find_contamination(documents, benchmark.limit(0)).where("contaminated or n_items > 0").count() == 0
