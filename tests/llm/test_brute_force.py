"""Packing, shared lines and personal data against the plainest code for the same rules."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm import lines, packing, personal
from gaugeflow.llm.storage import package_on_workers

BLANKS = " \t\n\x0b\f\r"


def test_pieces_hold_every_token_once(spark):
    package_on_workers(spark)
    rng = random.Random(11)
    texts = [None, "", " \n", "word", "Ünïcode and 漢字, <|endoftext|>", "x" * 3000]
    texts += [" ".join(rng.choices(["plain", "Words,", "it's", "naïve", "42", "\n"], k=rng.randint(1, 400))) for _ in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id"), (3, "word")], "doc_id long, text string")
    pieces = collections.defaultdict(list)
    for r in packing.pack_documents(table, capacity=50).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected = [(at // 50, at, len(ids[at:at + 50]), zlib.crc32(ids[at:at + 50].tobytes())) for at in range(0, len(ids), 50)]
        assert sorted(pieces[doc_id]) == sorted(expected * (2 if doc_id == 3 else 1))


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_lines_of_many_small_documents(spark, seed):
    rng = random.Random(seed)
    stock = ["", "abcd", " ABCD\t", "abcd\r", "ab", "Éabc", "éabc", "a b c", "a  b c", *(f"line {i}" for i in range(30))]
    texts = {i * 3: "\n".join(rng.choices(stock, k=rng.randint(0, 6))) for i in range(60)} | {500: None}

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))

    holders = collections.defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in lines.drop_shared_lines(table, min_docs=4, min_chars=4).collect()}
    for doc_id, text in texts.items():
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if len(key(line)) < 4 or len(holders[key(line)]) < 4 or doc_id == max(holders[key(line)])]
        assert got[doc_id] == (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))


def test_patterns_of_personal_data_on_random_texts():
    """The texts are random characters that often come close to a mention."""

    def digits(text: str) -> str:
        return "".join(c for c in text if c in "0123456789")

    def luhn(number: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(number))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    rng = random.Random(5)
    found = collections.Counter()
    for _ in range(30_000):
        text = "".join(rng.choices(rng.choice(["a1@.-", "0012..", "0123456789 -", "+12 ().-", "+12345 ", "a1@. +-(é٣\n"]), k=rng.randint(0, 45)))
        expected = sorted((m.start(), kind, m.end()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m[0]))
        assert personal.certain(text) == expected, text
        found.update(kind for _, kind, _ in expected)
    assert min(found[kind] for kind in range(4)) > 100
