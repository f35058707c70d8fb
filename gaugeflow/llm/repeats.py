"""Removal of byte strings that occur more than once in a corpus, by content-defined phrases.

A rolling hash triggers phrase borders: every string of the wanted length belongs to the
lowest trigger inside it, so equal strings have it at the same place, wherever they
stand.  The starts that share a trigger form a phrase.  Phrases are compared first by
what all their strings have in common, then as a whole, and only where phrases agree in
part are single strings compared.  Text that repeats whole costs one row a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

TRIGGER = 16  # bytes hashed at each position
SEGMENT = 1 << 16  # starts handled at once
MASK = (1 << 64) - 1
BASE = 0x9E6C63D0876A9A35
CODES = np.random.default_rng(7).integers(0, MASK, 256, np.uint64, endpoint=True)
DOC = ["doc_id", "text_hash"]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


class Hashes:
    """64-bit hashes of any part of a byte string, equal for equal parts."""

    def __init__(self, longest: int):
        self.up, self.down = _powers(BASE, longest + 1), _powers(pow(BASE, -1, 1 << 64), longest + 1)

    def load(self, data: np.ndarray) -> None:
        self.sums = np.r_[np.uint64(0), np.cumsum(CODES[data] * self.up[:len(data)])]

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(BASE)


class Phrases:
    """Runs of starts of one document whose strings share a part, collected for many documents."""

    COLUMNS = ["first", "n", "back", "common", "whole"]

    def __init__(self) -> None:
        self.rows: list[int] = []
        self.found: list[list[np.ndarray]] = [[] for _ in self.COLUMNS]

    def add(self, row: int, hashes: Hashes, offset: int, first: np.ndarray, n: np.ndarray, latest: np.ndarray, reach: int, length: int, salt: int = 0) -> None:
        """Phrases of ``n`` starts from ``first``; ``latest`` is the last start that each could have."""
        common = hashes.of(latest, latest - reach + 1 + length) + np.uint64(salt & MASK)
        whole = hashes.of(first, first + n - 1 + length)
        self.rows.append(row)
        for column, values in zip(self.found, (first + offset, n, latest - first, common.view(np.int64), whole.view(np.int64))):
            column.append(values)

    def batch(self, ids: list[pa.Array], names: list[str]) -> pa.RecordBatch:
        """All phrases, each with the ids of its document."""
        counts = [len(f) for f in self.found[0]]
        at = pa.array(np.repeat(np.array(self.rows, np.int64), counts))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in self.found]
        return pa.RecordBatch.from_arrays([*(i.take(at) for i in ids), *map(pa.array, columns)], [*names, *self.COLUMNS])


def parse(data: np.ndarray, length: int, hashes: Hashes, row: int, out: Phrases) -> None:
    """Part the starts of all strings of ``length`` bytes into phrases by their lowest trigger."""
    reach = length // 2 - 8  # starts in one phrase at most, so that their strings share over half their bytes
    span = length - TRIGGER + 1
    for at in range(0, len(data) - length + 1, SEGMENT):
        part = data[at:at + SEGMENT + length - 1]
        hashes.load(part)
        n = len(part) - length + 1
        last = len(part) - TRIGGER + 1
        lowest = hashes.of(slice(0, last), slice(TRIGGER, None)) & np.uint64(MASK ^ 0xFFFFF) | np.arange(last, dtype=np.uint64)
        width = 1
        while width < span:
            step = min(width, span - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        trigger = (lowest & np.uint64(0xFFFFF)).astype(np.int64)
        nth = (trigger - np.arange(n)) // reach
        first = np.flatnonzero(np.r_[True, (np.diff(trigger) != 0) | (np.diff(nth) != 0)])
        out.add(row, hashes, at, first, np.diff(np.r_[first, n]), trigger[first] - nth[first] * reach, reach, length)


def reparse(data: np.ndarray, length: int, hashes: Hashes, row: int, out: Phrases, first: int, back: int, reach: int, salt: int) -> None:
    """Part the starts of one phrase, whose bytes are ``data``, into phrases of at most ``reach`` starts."""
    hashes.load(data)
    starts = np.arange(len(data) - length + 1)
    nth = (back - starts) // reach
    opens = np.flatnonzero(np.r_[True, np.diff(nth) != 0])
    out.add(row, hashes, first, opens, np.diff(np.r_[opens, len(starts)]), back - nth[opens] * reach, reach, length, salt)


def _identified(docs: DataFrame) -> DataFrame:
    """The text with what tells its row from others, even where a ``doc_id`` repeats or is null."""
    return docs.select("doc_id", F.hash("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))


def _of_row(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with what is known of them, held under the same ids with an underscore."""
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    if "_at" in rows.columns:
        same = same & (F.col("at") == F.col("_at"))
    return docs.join(rows, same, how).drop("_doc_id", "_text_hash")


def _compare(phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur again whole, and one use of each that another resembles in part.

    What a phrase's strings have in common must occur again if any of them does, so
    phrases for which it does not are left out first.  Counts are stored before they are
    joined, so that Spark can split the join where a passage is very frequent.
    """
    twice = stored(phrases.groupBy("common").count().filter("count > 1").select("common"), "repeated-parts")
    again = stored(phrases.join(twice, "common"), "repeated-phrases")
    fields = [c for c in phrases.columns if c not in ("common", "whole")]
    dictionary = stored(
        again.groupBy("common", "whole").agg(F.count("*").alias("uses"), F.min(F.struct(*fields)).alias("use")),
        "phrase-dictionary",
    )
    whole = again.join(dictionary.filter("uses > 1").select("common", "whole"), ["common", "whole"])
    variants = stored(dictionary.groupBy("common").count().filter("count > 1").select("common"), "phrase-variants")
    return whole.select(*DOC, "first", "n"), dictionary.join(variants, "common").select("common", "use.*")


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """``first`` and ``n``: runs of starts in each document of strings that also start elsewhere."""
    kind = dict(docs.dtypes)["doc_id"]
    phrase = "first long, n long, back long, common long, whole long"

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(SEGMENT + length)
        for batch in batches:
            out = Phrases()
            for row, data in enumerate(batch.column(2)):
                parse(np.frombuffer(data.as_py(), np.uint8), length, hashes, row, out)
            yield out.batch(batch.columns[:2], DOC)

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the phrases that must be looked at again."""
        for batch in batches:
            rows, parts, known = [], [], []
            for row, (data, phrases) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
                data = data.as_py()
                for p in phrases:
                    rows.append(row)
                    known.append(p)
                    parts.append(data[p["first"]:p["first"] + p["n"] - 1 + length])
            at = pa.array(rows, pa.int64())
            values = [pa.array([p[c] for p in known], pa.int64()) for c in ("first", "back", "common")]
            yield pa.RecordBatch.from_arrays(
                [*(c.take(at) for c in batch.columns[:2]), *values, pa.array(parts, pa.binary())], [*DOC, "at", "back", "common", "bytes"]
            )

    def again(reach: int):
        def of_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = Hashes(2 * length)
            for batch in batches:
                out = Phrases()
                for row, (at, back, common, data) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("at", "back", "common", "bytes")))):
                    reparse(np.frombuffer(data, np.uint8), length, hashes, row, out, at, back, reach, common)
                yield out.batch(batch.columns[:3], [*DOC, "at"])

        return of_excerpts

    def excerpts_of(texts: DataFrame, unsure: DataFrame) -> DataFrame:
        listed = unsure.groupBy(*[F.col(c).alias(f"_{c}") for c in DOC]).agg(
            F.collect_list(F.struct("first", "n", "back", "common")).alias("phrases")
        )
        cuts = _of_row(texts.filter(F.length("bytes") >= length), listed, "inner").select(*DOC, "bytes", "phrases")
        return cuts.mapInArrow(excerpts, f"doc_id {kind}, text_hash int, at long, back long, common long, bytes binary")

    texts = _identified(docs)
    whole, unsure = _compare(texts.mapInArrow(of_texts, f"doc_id {kind}, text_hash int, {phrase}"))
    parts = stored(excerpts_of(texts, unsure), "phrase-bytes")
    whole_again, unsure = _compare(parts.mapInArrow(again(16), f"doc_id {kind}, text_hash int, at long, {phrase}"))
    inner = unsure.select(*[F.col(c).alias(f"_{c}") for c in (*DOC, "at")], "first", "n", F.col("back").alias("_back"), F.col("common").alias("_common"))
    singles = (
        _of_row(parts, inner, "inner")
        .select(
            *DOC,
            F.col("first").alias("at"),
            F.col("_back").alias("back"),
            F.col("_common").alias("common"),
            F.substring("bytes", F.col("first") - F.col("at") + 1, F.col("n") - 1 + length).alias("bytes"),
        )
    )
    single, _ = _compare(singles.mapInArrow(again(1), f"doc_id {kind}, text_hash int, at long, {phrase}"))
    return whole.unionByName(whole_again).unionByName(single)


def cut(data: bytes, first: np.ndarray, n: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and the rest, for runs of ``n`` repeated starts from ``first``."""
    order = np.argsort(first, kind="stable")
    start, end = first[order], np.maximum.accumulate((first + n - 1 + length)[order])
    opens = np.r_[True, start[1:] > end[:-1]]  # runs that touch are one
    start, end = start[opens], end[np.r_[opens[1:], True]]
    kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
    return len(data) - len(kept), len(start), kept


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    A string counts as repeated if it also starts anywhere else in the texts as given, in
    the same document or another; all its occurrences go.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the remaining
    bytes.  A null text counts as empty, and repeated rows are copies of each other.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, runs in zip(batch.column(1), batch.column(2)):
                data = data.as_py()
                if runs.is_valid:
                    first, n = (runs.values.field(c).to_numpy() for c in ("first", "n"))
                    rows.append((len(data), *cut(data, first, n, length)))
                else:
                    rows.append((len(data), 0, 0, data))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    runs = (
        repeated_starts(docs, length)
        .groupBy(*[F.col(c).alias(f"_{c}") for c in DOC])
        .agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    )
    kind = dict(docs.dtypes)["doc_id"]
    return (
        _of_row(_identified(docs), runs, "left")
        .select("doc_id", "bytes", "runs")
        .mapInArrow(clean, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
