"""Repairs of conversations against every possible edit, and over several blocks of turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from arrears.llm import repair
from arrears.llm.text import text_session

FORM = re.compile("(s?(ua)+)?")


def every_repair(roles, faults):
    """Smallest (cost, audit) over all edits with up to two inserted turns, by trying each."""
    n = len(roles)
    best = 2 * n, "D" * n
    for inserts in range(3):
        for edits in product("DIKR", repeat=n + inserts):
            if edits.count("I") != inserts:
                continue
            for new in product("ua", repeat=sum(e in "IR" for e in edits)):
                given, made, cost, form = iter(zip(roles, faults)), iter(new), 0, ""
                for e in edits:
                    role, fault = ("", None) if e == "I" else next(given)
                    if e != "D" and fault in ("blank", "duplicate"):
                        break
                    cost += {"D": 2, "I": 5, "K": 0, "R": 1}[e] + 5 * (e in "KR" and fault == "truncated")
                    form += "" if e == "D" else role[:1] or "?" if e == "K" else next(made)
                else:
                    if FORM.fullmatch(form):
                        best = min(best, (cost, "".join(edits)))
    return best


def test_lightest_repair_equals_trying_every_edit():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randrange(4)
        roles = [rng.choice(["user", "assistant", "system", "tool", ""]) for _ in range(n)]
        faults = [rng.choice([None, None, "blank", "truncated"]) for _ in range(n)]
        found, _ = repair.lightest([repair.turn_step(*x) for x in zip(roles, faults)], repair.START)
        assert min(found[g] for g in repair.GOALS if g in found) == every_repair(roles, faults), (roles, faults)


SCHEMA = "conv_id long, turn long, role string, text string, block string, key double"


def rows(spark, turns):
    """Invented chat turns; ``block`` and ``key`` clash with names used inside."""
    text_session(spark)
    return spark.createDataFrame([(*t, "x", 0.5) for t in turns], SCHEMA).repartition(3)


def report(spark, turns):
    return {r.conv_id: r for r in repair.repair_report(rows(spark, turns)).collect()}


def test_odd_rows(spark):
    got = report(
        spark,
        [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "and")]
        + [(2, None, None, None), (None, 0, "user", "Is it?"), (None, None, "system", "Be kind."), (None, 2, "assistant", "It is.")],
    )
    hashed = [hashlib.sha256(x.encode()).hexdigest() for x in ("user:Hi.\nassistant:Yes?", "", "system:Be kind.\nuser:Is it?\nassistant:It is.")]
    assert [tuple(got[k]) for k in (1, 2, None)] == [
        (1, 2, 0, 1, 1, 1, 4, "KKDD", hashed[0]),
        (2, 0, 1, 0, 0, 0, 2, "D", hashed[1]),
        (None, 1, 0, 0, 0, 0, 0, "KKK", hashed[2]),
    ]
    assert report(spark, []) == {}


@pytest.mark.parametrize("damage", [0, 7])
def test_a_long_conversation_is_repaired_over_its_blocks(spark, damage):
    rng = random.Random(damage)
    turns = [(k, "user" if k % 2 == 0 else "assistant", f"Sentence {k}{'.' if rng.randrange(99) >= damage else ''}") for k in range(3000)]
    turns = [t for t in turns if rng.randrange(99) >= damage]
    # The opening words return two blocks later.
    turns.append((3000, "user", "Sentence 0." if turns[0][2] == "Sentence 0." else turns[0][2]))
    got = report(spark, [(9, *t) for t in turns])[9]
    texts = [t[2] for t in turns]
    faults = repair.faults_of(texts, [f"{t[1]}\0{t[2]}" for t in turns], ())
    found, _ = repair.lightest([repair.turn_step(t[1], f) for t, f in zip(turns, faults)], repair.START)
    cost, audit = min(found[g] for g in repair.GOALS if g in found)
    kept = repair.apply_edits([t[1:] for t in turns], repair.START, audit)
    lines = "\n".join(f"{t['role']}:{t['text']}" for t in kept)
    assert (got.cost, got.audit, got.duplicate) == (cost, audit, 1)
    assert got.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert got.gaps == 3001 - len(turns) and got.illegal == sum(a[1][0] + b[1][0] not in ("ua", "au") for a, b in zip(turns, turns[1:]))
