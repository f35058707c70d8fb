"""Conversation repair against every possible sequence of edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from gaugeflow.llm import dialogue
from gaugeflow.llm.storage import package_on_workers

AFTER = {"": "u", "s": "u", "a": "u", "u": "a"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string, fault int"


def plain_repair(turns: list[tuple[str, str]]) -> tuple:
    """Counts of faults, cost, edits and digest, by trying all edits of every turn."""
    counts, seen, faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for turn in turns:
        said = turn[1].strip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add(turn)
        faults.append(fault)
        if fault:
            counts[fault] += 1
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))

    def inserted(paths: list[tuple]) -> list[tuple]:
        one = [(AFTER[at], cost + 3, audit + "I", [*text, NAMES[AFTER[at]] + ":"]) for at, cost, audit, text in paths]
        return paths + one

    paths = [("", 0, "", [])]
    for (role, said), fault in zip(turns, faults):
        longer = []
        for at, cost, audit, text in inserted(paths):
            longer.append((at, cost + 4, audit + "D", text))
            if fault in ("", "truncated"):
                cut = 3 if fault else 0
                longer.append((AFTER[at], cost + cut + 3, audit + "R", [*text, f"{NAMES[AFTER[at]]}:{said}"]))
                if at + role[:1] in ("s", "u", "su", "au", "ua"):
                    longer.append((role[:1], cost + cut, audit + "K", [*text, f"{role}:{said}"]))
        paths = longer
    ends = [path for path in inserted(inserted(paths)) if path[0] in ("", "a")]
    _, cost, audit, text = min(ends, key=lambda path: path[1:3])
    return (*counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(text).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", " "], ["Yes.", "No", " \n", "", "Why?", "So!", "a b.", "é."]
    return {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for i in range(150)}


def test_repairs_equal_all_possible_edits(spark, conversations):
    package_on_workers(spark)
    rows = [(i, turn, *said, "clash", "clash", 1) for i, said_all in conversations.items() for turn, said in enumerate(said_all)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 999]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[2:] for r in dialogue.repair_report(turns, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for i, said in conversations.items():
        assert got[i] == plain_repair(said), said


def test_long_conversations_are_repaired_in_segments(spark, conversations):
    package_on_workers(spark)
    said = [turn for turns in conversations.values() for turn in turns]
    rows = [(1, i, role, text if i % 3 else f"{i}.") for i, (role, text) in enumerate(said)]
    rows += [(2, None, None, None), (None, 4, "user", "Hello?"), (1, 10**6, "user", "Last.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, cut = (dialogue.repair(turns, segment) for segment in (10**6, 7))
    for one, other in zip(whole, cut):
        assert sorted(map(repr, one.collect())) == sorted(map(repr, other.collect()))
    totals = {r["conv_id"]: r.asDict() for r in cut[1].collect()}
    assert totals[2]["blank"] == 1 and totals[2]["gaps"] == 0
    assert totals[None]["cost"] == 3 and totals[1]["gaps"] == 10**6 - len(said)


def test_colliding_hashes_do_not_change_the_edits(conversations):
    for said in conversations.values():
        turns = [(role[:1], dialogue.SOUND if text.strip()[-1:] in (".", "!", "?") else dialogue.TRUNCATED, 1) for role, text in said * 3]
        found = []
        for modulus in (2, 2**61 - 1):
            edits = dialogue.Edits(modulus)
            ends, _ = dialogue.cheapest(turns, dialogue.START, edits)
            found.append({end: (cost, edits.chain(node)) for end, (cost, node) in ends.items()})
        assert found[0] == found[1]


def test_no_turns_at_all(spark):
    package_on_workers(spark)
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue.repair_report(none, none).count() == 0
