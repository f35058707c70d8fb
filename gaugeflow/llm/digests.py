"""Similarity digests of documents from their most improbable byte windows.

Windows of 32 bytes are ranked by how rare their entropy is in the whole corpus.  A
window that is the rarest of its neighbourhood often enough becomes a feature, and
features fill a chain of Bloom filters.  Texts are alike as far as their filters share
more bits than chance would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

WINDOW = 32
NEAR = 64  # windows that compete with each other
WINS = 16  # how often a window must be the rarest to become a feature
BITS = 2048
HASHES = 5
FEATURES = 160  # in one filter
UNIT = 16  # fractions of a bit kept in sums of c * log2(c)
BATCH = 1 << 16  # bytes handled at once, so that they stay in the processor's cache
_GAIN = np.array([0] + [round(UNIT * c * np.log2(c)) for c in range(1, WINDOW + 1)], np.int64)
GAIN = np.diff(_GAIN).astype(np.int32)
LEVELS = int(_GAIN[-1]) + 1  # 0: all bytes differ; the last: all are the same
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(WINDOW, 0xD6E8FEB86659FD93, np.uint64))


def levels(data: np.ndarray) -> np.ndarray:
    """For every window of ``data``, the sum of c * log2(c) over its byte counts c, in units.

    The entropy of a window is 5 bits less this sum over 32.  Counts change by one as
    the window moves, so the sums follow from how often each byte occurs just before
    and after itself.
    """
    if len(data) > 2 * BATCH:
        return np.concatenate([levels(data[at:at + BATCH + WINDOW - 1]) for at in range(0, len(data) - WINDOW + 1, BATCH)])
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    change = GAIN[before]
    change[WINDOW:] -= GAIN[after[:-WINDOW]]
    return np.cumsum(change)[WINDOW - 1:].astype(np.int16)


def levels_each(texts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text with its levels; short texts are handled together."""

    def flush() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        found, at = levels(np.concatenate(run)), 0
        for data in run:
            yield data, found[at:at + len(data) - WINDOW + 1]
            at += len(data)

    run: list[np.ndarray] = []
    size = 0
    for data in texts:
        run.append(data)
        size += len(data)
        if size >= BATCH:
            yield from flush()
            run, size = [], 0
    if run:
        yield from flush()


def padded(text: str | None) -> np.ndarray:
    """The text's bytes after zeros, so that its beginning has windows of its own, however short it is."""
    return np.frombuffer(bytes(WINDOW) + (text or "").encode(), np.uint8)


def features(ranks: np.ndarray) -> np.ndarray:
    """Positions of the windows that are the leftmost rarest of at least ``WINS`` neighbourhoods."""
    near = min(NEAR, len(ranks) // 8 + 1)
    best = ranks.astype(np.int64) << 40 | np.arange(len(ranks))
    span = 1
    while span < near:
        step = min(span, near - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    at, wins = np.unique(best & ((1 << 40) - 1), return_counts=True)
    return at[wins >= min(near * WINS // NEAR, wins.max())]


def filters(data: np.ndarray, level: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of a text, a row of 64-bit words each."""
    parts = range(0, max(len(level) - NEAR, 1), BATCH)
    at = np.unique(np.concatenate([features(rank[level[i:i + BATCH + NEAR]]) + i for i in parts]))
    hashed = np.concatenate(
        [(data[part[:, None] + np.arange(WINDOW)] * POWERS).sum(axis=1) for part in np.split(at, range(BATCH, len(at), BATCH))]
    )
    hashed ^= hashed >> np.uint64(29)
    chain = np.zeros((-(-len(at) // FEATURES), BITS), bool)
    rows = np.arange(len(at)) // FEATURES
    for _ in range(HASHES):
        hashed = hashed * MULTIPLIER + np.uint64(1)
        chain[rows, (hashed >> np.uint64(53)).astype(int)] = True
    return np.packbits(chain, axis=1).view(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bits shared beyond chance, from 0 to 1: each filter of the shorter chain against its best match."""
    if len(a) > len(b) or len(a) == len(b) and a.tobytes() > b.tobytes():
        a, b = b, a
    ones_a, ones_b = np.bitwise_count(a).sum(axis=1, dtype=int), np.bitwise_count(b).sum(axis=1, dtype=int)
    total = 0.0
    for row, ones in zip(a, ones_a):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=int)
        chance = ones * ones_b / BITS
        total += ones * float(np.clip((shared - chance) / (np.minimum(ones, ones_b) - chance), 0, 1).max())
    return total / int(ones_a.sum())


def as_text(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level over all windows of all texts: the rarest first.

    Windows that repeat one or two bytes say little, however rare; they come last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, level in levels_each(padded(text.as_py()) for text in batch.column(0)):
                total += np.bincount(level, minlength=LEVELS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["level", "n"])

    counted = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    n = np.zeros(LEVELS, np.int64)
    for row in counted.collect():  # at most LEVELS rows
        n[row["level"]] = row["n"]
    flat = np.arange(LEVELS) > UNIT * 4 * WINDOW
    order = np.lexsort((np.arange(LEVELS), n, flat))
    rank = np.empty(LEVELS, np.int64)
    rank[order] = np.arange(LEVELS)
    return rank


COLUMNS = {
    "doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
    "edited_fingerprint": "string", "near_edited": "double", "near_next": "double",
}
PAIRED = COLUMNS | {"edge": "int", "range": "int", "text": "string"}
ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def records(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, ARROW[k]) for v, k in zip(values, columns.values())], list(columns))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and their likeness.

    Documents follow each other by descending ``doc_id``, the first after the last; the
    edited form borrows from the next one.  Texts travel once, into ranges of
    ``doc_id``; only the first and last of each range meet their neighbours afterwards.
    ``edited_sha256`` is a digest of the edited text.  A null text counts as empty; a
    null ``doc_id`` comes last, and rows that repeat one follow each other by text.
    """
    rank = rarity(docs)

    def row(doc_id, text, level, chain, following, next_chain):
        new = edited(text, following)
        data = padded(new)
        # The levels of the part that stays are known already.
        same = len(text[:len(text) - len(text) // 3].encode()) + 1
        new_chain = filters(data, np.concatenate([level[:same], levels(data[same:])]), rank)
        digest = hashlib.sha256(new.encode()).hexdigest()
        return (doc_id, len(text), digest, as_text(chain), as_text(new_chain), likeness(chain, new_chain), likeness(chain, next_chain))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results of all documents but the last; the first and the last with their texts."""
        last, place = None, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc_id, text, (data, level) in zip(batch.column(0).to_pylist(), texts, levels_each(map(padded, texts))):
                this = doc_id, text, level, filters(data, level, rank)
                rows.append((*row(*last, text, this[3]), None, None, None) if last else (doc_id, *[None] * 6, 0, place, text))
                last = this
            yield records(rows, PAIRED)
        if last:
            yield records([(last[0], *[None] * 6, 1, place, last[1])], PAIRED)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                (data, level), (other, other_level) = levels_each([padded(r["text"]), padded(r["following"])])
                chain, next_chain = filters(data, level, rank), filters(other, other_level, rank)
                rows.append(row(r["doc_id"], r["text"], level, chain, r["following"], next_chain))
            yield records(rows, COLUMNS)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.desc_nulls_last("doc_id"))
        .sortWithinPartitions(F.desc_nulls_last("doc_id"), "text")
    )
    paired = stored(ordered.mapInArrow(pair, ddl(PAIRED)), "digests")
    first = paired.filter("edge = 0").select(F.col("range").alias("next_range"), F.col("text").alias("following"))
    last = paired.filter("edge = 1").select("range", "doc_id", "text")
    # Only the numbers of the ranges are put in order; the first range follows the last.
    line = Window.orderBy("range")
    follows = paired.filter("edge = 1").select(
        "range", F.coalesce(F.lead("range").over(line), F.first("range").over(line)).alias("next_range")
    )
    met = last.join(follows, "range").join(first, "next_range").select("doc_id", "text", "following")
    return paired.filter(F.col("edge").isNull()).select(*COLUMNS).unionByName(met.mapInArrow(finish, ddl(COLUMNS)))
