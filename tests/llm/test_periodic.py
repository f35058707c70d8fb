"""Periodic runs of words against a search by every period; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from gaugeflow.llm import periodic
from gaugeflow.llm.storage import package_on_workers


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    made = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "é ü " * 4, "a b " * 8, "x y\x0bz " * 300, "ab " * 20_000]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[: rng.choice((1, 2, 3, 8))]) for _ in range(rng.randint(1, 70))]
        if rng.random() < 0.5:
            at = rng.randrange(len(words))
            period = 1 + (len(words) - at) // rng.randint(3, 10)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        made.append(rng.choice((" ", "\n", "  ")).join(words))
    return made


def test_runs_equal_a_search_by_every_period(spark, texts):
    package_on_workers(spark)
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "b " * 9, "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")
    got = {r["doc_id"]: r for r in docs.select("doc_id", periodic.periodic_runs(docs["text"], block=500).alias("found")).collect()}
    reports = {r["doc_id"]: r for r in periodic.run_report(docs).collect()}
    assert reports[None]["n_runs"] == 1 and reports[None]["exponent_milli"] == 9000
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(run) for run in got[i]["found"]["runs"]] == expected
        gone = {at for start, length, period in expected for at in range(start + period, start + length)}
        collapsed = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert got[i]["found"]["collapsed"] == collapsed
        longest = min(expected, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in expected)
        assert tuple(reports[i])[1:] == (
            len(expected), *longest, 1000 * longest[1] // longest[2] if expected else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest(),
        )
