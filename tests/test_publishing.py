"""Publishing releases, comparing them, and settling version labels. All rows are made up for the tests."""

import csv
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from vellum.operators import publishing as P
from vellum.operators.versions import resolve_repeated_labels
from vellum.plans import publishing as jobs
from vellum.sources.reports import write_report
from vellum.sources.states import CatalogStates

VERSIONS = (
    "entity_id bigint, version_number int, version_label string, version_comment string, modified_on timestamp, "
    "modified_by string, content_size bigint, content_md5 string, annotations string"
)
MEMBERS = "container_id bigint, member_id bigint, added_on timestamp, pinned_version int"
MANIFEST = "item_id bigint, dataset_id bigint, file_id bigint, version_label string, folder_id bigint, annotations string"


def version(entity, number, label, md5="m", annotations=None):
    return (entity, number, label, None, None, None, 1, md5, annotations)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def portal(spark, entities, tmp_path):
    stored = '{"title": "Old", "tags": ["a", "b"], "_type": "x"}'
    entities(
        [(1, "project", "P", None, None, None, None), (2, "folder", "new", 1, "P/new", None, None), (3, "folder", "old", 1, "P/old", None, None)]
        + [(5, "dataset", "D", 1, None, None, None), (6, "dataset", "E", 1, None, None, None)]
        + [(i, "file", f"f{i}", 3, f"P/old/f{i}", None, stored if i != 13 else "broken") for i in range(10, 16)]
    ).write.parquet(f"{tmp_path}/portal_entities.parquet")
    history = [version(10, 1, "r1"), version(10, 4, ""), version(11, 2, "r2")]
    save(spark, tmp_path, "file_versions", history, VERSIONS)
    save(spark, tmp_path, "container_members", [(5, 10, None, None), (5, 12, None, None), (5, 12, None, None), (5, 14, None, None)], MEMBERS)
    items = [
        (1, 5, 10, "r2", 2, '{"title": "New", "note": "n/a", "_x": 1}'),  # a member already: a new version that stays where it is
        (2, 5, 11, "r2", 2, '{"title": "New"}'),  # has the label, but joins and moves
        (3, 5, 12, None, 2, '{"tags": ["b", "a"], "empty": ""}'),  # nothing would change
        (4, 6, 12, "", 99, '{"title": "New"}'),  # joins another dataset; 99 is no folder
        (5, 5, 13, None, None, '{"title": "New"}'),
        (6, 5, 13, "r9", None, "[1]"),
        (7, 3, 14, "r9", None, "{}"),
        (8, 5, 2, "r9", None, "{}"),
        (9, 5, 14, "r9", None, None),
        (10, 5, 14, None, 2, '{"title": "Old"}'),
        (11, 6, 15, "first", 2, '{"n": 1}'),
    ]
    save(spark, tmp_path, "release_manifest", items, MANIFEST)
    return str(tmp_path)


def outcome(rows):
    return {r.item_id: (r.status, r.added, r.version_number, r.parent_id, r.annotations and (json.loads(r.annotations) if r.annotations[0] == "{" else r.annotations)) for r in rows.collect()}


STORED = {"title": "Old", "tags": ["a", "b"], "_type": "x"}


def test_publish_release(spark, portal, tmp_path):
    state = str(tmp_path / "state")
    found = outcome(jobs.publish_release(spark, portal, state))
    patched_12 = STORED | {"title": "New"}
    assert found == {
        1: ("updated", False, 5, 3, {"title": "New"}),
        2: ("skipped", True, None, 2, STORED),
        3: ("superseded", False, None, 3, patched_12),
        4: ("updated", True, None, 3, patched_12),
        5: ("updated", True, None, 3, {"title": "New"}),
        **{i: ("rejected", None, None, None, None) for i in (6, 7, 8, 9)},
        10: ("skipped", False, None, 3, STORED),
        11: ("updated", True, 1, 2, {"n": 1}),
    }
    states = CatalogStates(spark, state)
    catalog = {r.entity_id: r for r in states.current("portal_entities").collect()}
    assert len(catalog) == 11 and catalog[11].path == "P/new/f11" and catalog[10].version_number == 5
    history = {(r.entity_id, r.version_number): r for r in states.current("file_versions").collect()}
    assert len(history) == 5 and history[10, 5].version_label == "r2" and json.loads(history[15, 1].annotations) == {"n": 1}
    assert states.current("container_members").count() == 4 + 4
    # A second run finds everything in place.
    again = jobs.publish_release(spark, portal, state)
    assert again.where("added or status = 'updated' or version_number is not null").count() == 0
    assert states.current("file_versions").count() == 5 and states.current("container_members").count() == 8


def test_a_stopped_run_changes_nothing(spark, portal, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    monkeypatch.setattr(CatalogStates, "commit", lambda self, state: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.publish_release(spark, portal, state)
    assert CatalogStates(spark, state).current("portal_entities") is None
    monkeypatch.undo()
    assert outcome(jobs.publish_release(spark, portal, state))[1][:3] == ("updated", False, 5)


def test_a_state_that_lacks_part_of_the_release_is_refused(spark, portal, tmp_path, monkeypatch):
    kept = P.published_tables
    monkeypatch.setattr(P, "published_tables", lambda *a: (t := kept(*a)) | {"file_versions": t["file_versions"].where("version_label != 'first'")})
    with pytest.raises(jobs.PublicationError, match="version"):
        jobs.publish_release(spark, portal, str(tmp_path / "state"))
    assert CatalogStates(spark, str(tmp_path / "state")).current("file_versions") is None


def test_compare_releases(spark, entities, tmp_path):
    ents = entities([(1, "dataset", "D", None, None, None, None), (2, "collection", "C", None, None, None, None)] + [(i, "file", "f", None, None, None, None) for i in range(10, 16)])
    versions = [
        version(10, 1, "a"), version(11, 1, "b"),
        version(12, 1, "a", "m", '{"x": 1}'), version(12, 2, "a", "m", '{"x": [1, 2], "y": "", "z": 1}'), version(12, 3, "b", "m", '{"x": [2, 1], "Z": 1}'),
        version(13, 1, "a", "m"), version(13, 2, "b", "n", '{"k": 1}'),
        version(14, 1, "a", "m", "[]"), version(14, 2, "b", "m", '{"k": []}'), version(15, 1, "A"), version(99, 1, "a"),
    ]
    versions = spark.createDataFrame(versions + versions[:3], VERSIONS)
    members = spark.createDataFrame([(1, i, None, None) for i in (10, 10, *range(11, 16), 99)] + [(2, 10, None, None)], MEMBERS)
    notes = P.compare_releases(versions, members, ents, "a", "b")
    found = {r.file_id: tuple(r)[2:] for r in notes.collect()}
    assert found == {
        10: ("removed", 1, None, []), 11: ("added", None, 1, []), 12: ("annotations", 2, 3, ["Z", "z"]),
        13: ("content", 1, 2, ["k"]), 14: ("same", 1, 2, []),
    }
    swapped = {r.file_id: r.change for r in P.compare_releases(versions, members, ents, "b", "a").collect()}
    assert swapped == {k: {"added": "removed", "removed": "added"}.get(v[0], v[0]) for k, v in found.items()}
    write_report(notes.coalesce(1), str(tmp_path / "notes"))
    with next((tmp_path / "notes/csv").glob("*.csv")).open() as file:
        assert {int(r["file_id"]): r["changed_keys"] for r in csv.DictReader(file)}[12] == "Z;z"
    lines = [json.loads(line) for path in Path(tmp_path / "notes/json").glob("*.json") for line in path.read_text().splitlines()]
    assert {r["file_id"]: r["to_version"] for r in lines}[10] is None


def settled(history, decisions):
    """The same decisions in a plain loop over the whole history."""
    left, outcome = dict(history), {}
    for number, action, new in decisions:
        label = left.get(number)
        if number in left and label and list(left.values()).count(label) > 1 and action in ("drop", "rename"):
            outcome[number] = "dropped" if action == "drop" else "refused" if not new or not new.strip() or new in left.values() else "renamed"
            if outcome[number] == "dropped":
                del left[number]
            elif outcome[number] == "renamed":
                left[number] = new
    count = Counter(v for v in left.values() if v)
    return {n: (left.get(n, label), outcome.get(n, "kept"), n in left and count[left[n]] > 1) for n, label in history}


def test_labels_settle_in_order(spark):
    draw = random.Random(4)
    cases = {1: ([(1, "a"), (2, "a"), (3, "b"), (4, "b")], [(1, "rename", "c"), (3, "rename", "c"), (4, "drop", None)])}
    for key in range(2, 80):
        history = [(n, draw.choice(["a", "a", "b", "c", "", None])) for n in range(1, draw.randrange(2, 9))]
        picked = sorted(draw.sample(range(1, 10), draw.randrange(6)))
        cases[key] = (history, [(n, draw.choice(["drop", "rename", "rename", "keep"]), draw.choice(["a", "b", "d", "e", " ", None])) for n in picked])
    versions = [version(k, *v) for k, (history, _) in cases.items() for v in history]
    decisions = [(k, *d) for k, (_, made) in cases.items() for d in made]
    table = spark.createDataFrame(decisions + decisions[:5], "entity_id bigint, version_number int, action string, new_label string")
    found = {}
    for r in resolve_repeated_labels(spark.createDataFrame(versions + versions[:5], VERSIONS), table).collect():
        found.setdefault(r.entity_id, {})[r.version_number] = (r.version_label, r.outcome, r.conflict)
    assert found == {k: settled(*v) for k, v in cases.items()}
    assert found[1][3] == ("b", "refused", False)  # because the first decision took the label
