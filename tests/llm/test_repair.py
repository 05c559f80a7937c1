"""Repair of conversations, compared with a search over all edits of made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from vellum.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
SPACE = " \t\n\x0b\x0c\r"


def plain_audit(rows):
    """(faults, cost, audit, repaired lines) by a best-first search that tries every edit."""
    seen, faults = set(), []
    for role, text in rows:
        said = text.rstrip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, said, lines = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            return faults, cost, audit, lines
        state = (i, said[-1:])
        if state in done:
            continue
        done.add(state)
        steps = [(3, "I", i, "user", ""), (3, "I", i, "assistant", "")]
        if i < len(rows):
            role, text = rows[i]
            steps.append((4, "D", i + 1, None, None))
            if faults[i] not in ("blank", "duplicate"):
                close = 3 * (faults[i] == "truncated")
                steps.append((close, "K", i + 1, role, text))
                steps += [(3 + close, "R", i + 1, r, text) for r in ("user", "assistant")]
        for more, letter, at, role, text in steps:
            if role is None:
                heapq.heappush(queue, (cost + more, audit + letter, at, said, lines))
            elif role and re.fullmatch("s?(ua)*u?", said + role[0]):
                heapq.heappush(queue, (cost + more, audit + letter, at, said + role[0], (*lines, (role, text))))
    raise AssertionError


def conversation(draw, n):
    roles = ["user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "and then", "so", "", " \n", "Fine.  ", "é"] + [f"Part {i}." for i in range(n)]
    return [(draw.choices(roles, [8, 8, 2, 1, 1])[0], draw.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("bits", [12, 1, 0])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "ROWS_PER_CHUNK_BITS", bits)
    draw = random.Random(bits)
    wanted, rows = {}, []
    for key in range(60):
        said = conversation(draw, draw.randrange(1, 14))
        wanted[key] = said
        rows += [(key, 2 * t, *turn, "extra") for t, turn in enumerate(said)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(k,) for k in [*range(62), None]], "conv_id long")
    found = {r.conv_id: r for r in repair.audit_conversations(table, ids).collect()}
    assert len(found) == 63
    for key, said in wanted.items():
        faults, cost, audit, lines = plain_audit(said)
        r = found[key]
        initials = [role[:1] for role, _ in said]
        illegal = sum(f"{a}{b}" not in ("su", "ua", "au") or not a for a, b in zip(initials, initials[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in lines)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert (r.gaps, r.illegal, r.cost, r.audit) == (len(said) - 1, illegal, cost, audit), said
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for key in (60, 61, None):
        assert tuple(found[key])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    if bits == 1:
        again = {}
        for r in repair.repair_conversations(table).orderBy("conv_id", "turn").collect():
            again.setdefault(r.conv_id, []).append((r.role, r.text))
        assert again == {k: [*v[3]] for k, said in wanted.items() if (v := plain_audit(said))[3]}


def test_nulls_ties_and_an_empty_table(spark):
    odd = [(None, None, None, None, ""), (None, None, "user", "Hi.", ""), (None, 5, "assistant", "Ho.", ""), (1, None, "user", "A.", ""), (1, None, "user", "A.", "")]
    found = {r.conv_id: r for r in repair.audit_conversations(spark.createDataFrame(odd, SCHEMA)).collect()}
    assert (found[None].audit, found[None].blank, found[None].gaps) == ("DKK", 1, 0)
    assert (found[1].audit, found[1].duplicate, found[1].gaps) == ("KDI", 1, 0)
    assert repair.audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_long_conversation_settles_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(repair, "ROWS_PER_CHUNK_BITS", 5)
    rows = [(1, i, "user" if i % 2 or i % 97 == 0 else "assistant", f"Turn {i}.", "") for i in range(1, 3001)]
    rows += [(1, i, "user", "Again.", "") for i in range(3001, 5000)]
    passes = []
    kept = repair.stored
    monkeypatch.setattr(repair, "stored", lambda df, name: (passes.append(name), kept(df, name))[1])
    found = repair.audit_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    _, cost, audit, _ = plain_audit([r[2:4] for r in rows])
    assert (found.cost, found.audit) == (cost, audit)
    assert passes.count("turn-chunks") <= 5
