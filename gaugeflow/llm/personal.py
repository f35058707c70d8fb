"""Personal data in texts: patterns, made consistent by a skip-chain random field.

Patterns find the certain cases.  A conditional random field then labels the tokens
that hold digits or an at sign: neighbouring tokens share a potential, and so do equal
tokens anywhere in the document, and the parts of a phone number that is written once with
and once without its country code.  Message passing over this loopy graph carries a label
from a certain mention to others that no pattern catches, such as a phone number
without its country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# A run that starts no email or address is matched without the group, so that a long one is read once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
LEAST_DIGITS = {"card": 12, "phone": 7}
SURE = 0.95  # needed of a token that repeats a certain mention
LIKELY = 0.5  # enough for its neighbours
SAME_NUMBER = 10.0  # log potential of equal labels where 7 or more digits agree, which hardly happens by chance
ROUNDS = 12

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def certain(text: str) -> list[Span]:
    """The spans that the patterns find, by start and then kind."""
    if not HINT.search(text):
        return []
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    for m in IP.finditer(text):
        if m[1] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Tokens(NamedTuple):
    """The tokens of a document that may be personal data, and the pairs that share a potential."""

    spans: np.ndarray  # start, end
    shapes: np.ndarray  # features
    labels: np.ndarray  # 0 for none, else kind + 1, by the patterns
    chain: np.ndarray  # pairs of neighbours
    skip: np.ndarray  # pairs of equal tokens: each with the one before
    parts: np.ndarray  # pairs of tokens with the same digits of one phone number
    echoes: np.ndarray  # label of the certain mentions that an uncertain token repeats, else 0


def _shortened(text: str, spans: list[Span], at: np.ndarray, digits: list[str], labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of a token of a certain phone number and an uncertain one that repeats its digits.

    The repeat is a run of neighbouring tokens.  It may lack digits at the start, down to
    the last 7, and may start with zeros of its own, as national numbers do.
    """
    phone, least = KINDS.index("phone"), LEAST_DIGITS["phone"]
    known: dict[str, np.ndarray] = {}  # the token that holds each digit
    for start, kind, end in spans:
        if kind == phone:
            holders = np.searchsorted(at[:, 0], [m.start() + start for m in re.finditer("[0-9]", text[start:end])], "right") - 1
            number = _digits(text[start:end])
            known.update((number[-n:], holders[-n:]) for n in range(least, len(number) + 1))
    for last in range(len(at) if known else 0):
        first, number, found = last, "", None
        while first >= 0 and not labels[first] and 0 < len(digits[first]) <= 18 - len(number):
            if first < last and at[first + 1][0] - at[first][1] != 1:
                break
            number = digits[first] + number
            if number.lstrip("0") in known:
                found = first, known[number.lstrip("0")]
            first -= 1
        if found:
            behind = 0  # digits between the token and the end of the number
            for i in range(last, found[0] - 1, -1):
                yield int(found[1][max(-1 - behind, -len(found[1]))]), i
                behind += len(digits[i])


def tokens(text: str, spans: list[Span]) -> Tokens:
    bounds, shapes, keys, numbers = [], [], [], []
    for m in TOKEN.finditer(text):
        word = m[0]
        digits = _digits(word)
        bounds.append(m.span())
        numbers.append(digits)
        keys.append(digits if len(digits) >= 6 else word.lower() if len(word) >= 6 else None)
        n = len(digits)
        shapes.append((1, "@" in word, word.count(".") == 3, "-" in word, "(" in word, "+" in word, n < 3, 3 <= n < 7, 7 <= n < 12, n >= 12, n == len(word)))
    at = np.array(bounds, int).reshape(-1, 2)
    labels = np.zeros(len(at), int)
    for start, kind, end in sorted(spans, key=lambda span: span[1]):  # a phone number may also pass as a card's
        labels[np.searchsorted(at[:, 1], start, "right"):np.searchsorted(at[:, 0], end)] = kind + 1
    near = np.flatnonzero(at[1:, 0] - at[:-1, 1] == 1)
    last: dict[str, int] = {}
    skip = []
    for i, key in enumerate(keys):
        if key:
            if key in last:
                skip.append((last[key], i))
            last[key] = i
    known = {key: label for key, label in zip(keys, labels) if key and label}
    echoes = np.array([0 if label else known.get(key, 0) for key, label in zip(keys, labels)], int)
    parts = np.array([*_shortened(text, spans, at, numbers, labels)], int).reshape(-1, 2)
    echoes[parts[:, 1]] = labels[parts[:, 0]]
    chain, skips = np.stack([near, near + 1], 1), np.array(skip, int).reshape(-1, 2)
    return Tokens(at, np.array(shapes, float).reshape(-1, 11), labels, chain, skips, parts, echoes)


class Field(NamedTuple):
    """Weights of the random field, all as logarithms."""

    shape: np.ndarray  # features x labels
    chain: np.ndarray  # labels x labels
    skip: np.ndarray


def fit(texts: list[str]) -> Field:
    """Learn from texts whose certain spans are the labels: shapes by softmax regression, pairs by counts.

    An uncertain token that repeats a certain one has no known label and teaches nothing.
    """
    found = [tokens(text, certain(text)) for text in texts]
    n = len(KINDS) + 1
    x = np.vstack([np.zeros((0, 11)), *(t.shapes[t.echoes == 0] for t in found)])
    y = np.eye(n)[np.concatenate([np.zeros(0, int), *(t.labels[t.echoes == 0] for t in found)])]
    shape = np.zeros((11, n))
    for _ in range(300 if len(x) else 0):
        p = np.exp(x @ shape - (x @ shape).max(axis=1, keepdims=True))
        shape -= x.T @ (p / p.sum(axis=1, keepdims=True) - y) / len(x) + 1e-3 * shape

    def affinity(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        seen = np.full((n, n), 0.1) + 2 * np.eye(n)
        for labels, ends in pairs:
            ends = ends[(labels[ends] >= 0).all(axis=1)]
            np.add.at(seen, (labels[ends[:, 0]], labels[ends[:, 1]]), 1)
        seen = (seen + seen.T) / seen.sum() / 2
        return np.log(seen / np.outer(seen.sum(axis=1), seen.sum(axis=1)))

    labels = [np.where(t.echoes > 0, -1, t.labels) for t in found]
    return Field(shape, *(affinity([(y, getattr(t, pairs)) for y, t in zip(labels, found)]) for pairs in ("chain", "skip")))


def beliefs(t: Tokens, field: Field) -> np.ndarray:
    """Label probabilities of each token by loopy message passing; certain labels are fixed."""
    own = t.shapes @ field.shape
    own -= np.logaddexp.reduce(own, axis=1, keepdims=True)
    own[t.labels > 0] = np.where(np.eye(own.shape[1], dtype=bool)[t.labels[t.labels > 0]], 0.0, -1e9)
    ends = np.vstack([t.chain, t.skip, t.parts])
    source, target = np.r_[ends[:, 0], ends[:, 1]], np.r_[ends[:, 1], ends[:, 0]]
    potentials = (field.chain, t.chain), (field.skip, t.skip), (SAME_NUMBER * np.eye(own.shape[1]), t.parts)
    pair = np.concatenate([np.repeat(potential[None], len(pairs), 0) for potential, pairs in potentials])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.r_[np.arange(len(ends)) + len(ends), np.arange(len(ends))]
    sent = np.zeros((len(source), own.shape[1]))
    total = own.copy()
    for _ in range(ROUNDS):
        new = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + pair, axis=1)
        sent = (sent + new - np.logaddexp.reduce(new, axis=1, keepdims=True)) / 2
        total = own.copy()
        np.add.at(total, target, sent)
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def implied(text: str, spans: list[Span], field: Field) -> list[Span]:
    """Spans that the field adds: runs of tokens of one kind that repeat part of a certain mention."""
    t = tokens(text, spans)
    if not t.echoes.any():
        return []
    p = beliefs(t, field)
    label = np.where((p.max(axis=1) >= LIKELY) & (t.labels == 0), p.argmax(axis=1), 0)
    repeated = (t.echoes == label) & (p.max(axis=1) >= SURE)
    added, i = [], 0
    while i < len(label):
        j = i + 1
        while j < len(label) and label[j] == label[i] and t.spans[j][0] - t.spans[j - 1][1] == 1:
            j += 1
        if label[i] and repeated[i:j].any():
            start, end = map(int, (t.spans[i][0], t.spans[j - 1][1]))
            inner = re.search(r"[(+]*\w.*\w", text[start:end], re.S)
            if inner and len(_digits(inner[0])) >= LEAST_DIGITS.get(KINDS[label[i] - 1], 0):
                added.append((start + inner.start(), int(label[i]) - 1, start + inner.end()))
        i = j
    return added


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def learn(docs: DataFrame, sample: int = 2000) -> Field:
    """A field fitted on up to ``sample`` texts with digits or an at sign, picked by a hash of ``doc_id``."""
    hinted = docs.filter(F.col("text").rlike("[0-9@]"))
    ids = [r["doc_id"] for r in hinted.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]
    chosen = docs.filter(F.col("doc_id").isin([i for i in ids if i is not None])).select("doc_id", "text").collect()
    return fit([r["text"] for r in sorted(chosen, key=lambda r: (r["doc_id"], r["text"] or "")) if r["text"]])


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row of ``docs``.

    Both are texts of ``kind:start:end``, comma-joined, in code points with the end
    excluded: ``base`` has what the patterns find, ``spans`` also what the field adds.  A
    null or empty text has none.
    """
    field = learn(docs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, both = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = certain(text)
                base.append(as_text(spans))
                both.append(as_text(sorted(spans + implied(text, spans, field))) if spans else "")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base), pa.array(both)], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, base string, spans string")
