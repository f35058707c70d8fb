"""Stretches of words that repeat periodically, found with a suffix array.

Words that follow each other at least four times with the same period make a run.  The
suffixes of a text are sorted, and neighbours that share their first words form nested
intervals.  In an interval whose suffixes share ``p`` words, a suffix whose partner ``p``
words on or back lies in the same interval, but continues otherwise, marks the last square
of a run with period ``p``.  Turning the square to the left, word by word, gives the run.
Only the smaller parts of each interval need that test.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_TURNS = 6, 4
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def suffix_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and their ranks by their first 1, 2, 4, ... codes."""
    levels = [np.unique(codes, return_inverse=True)[1]]
    order, width = np.argsort(levels[0]), 1
    while levels[-1].max() < len(codes) - 1:
        key = levels[-1] * (len(codes) + 1)
        key[:-width] += levels[-1][width:] + 1
        order = np.argsort(key)
        rank = np.empty(len(codes), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        levels.append(rank)
        width *= 2
    return order, levels


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many codes agree from ``a`` and ``b`` on, or before them if ``back``."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = (a - length - (1 << k), b - length - (1 << k)) if back else (a + length, b + length)
        inside = np.minimum(x, y) >= 0
        length += (inside & (levels[k][x * inside] == levels[k][y * inside])) * (1 << k)
    return length


def _intervals(common: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each border between suffixes: where its interval starts and ends, its left part, its first border."""
    heights = common.tolist()
    n = len(heights)
    low, end, left, first = [0] * n, [n] * n, [0] * n, list(range(n))
    open_borders = [0]
    for k in range(1, n):
        height = heights[k]
        while heights[open_borders[-1]] > height:
            end[open_borders.pop()] = k
        before = open_borders[-1]
        left[k] = before
        if heights[before] == height:
            low[k], first[k] = low[before], first[before]
        else:
            low[k] = before
        open_borders.append(k)
    return tuple(map(np.array, (low, end, left, first)))


def runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in ``codes``.

    The first and last code, and any that part texts from each other, must occur only once.
    """
    order, levels = suffix_ranks(codes)
    place = levels[-1]
    common = np.concatenate([[-1], _shared(levels, order[:-1], order[1:])])
    low, end, left, first = _intervals(common)
    # A run has four turns or more, so four suffixes at least begin with its period.
    border = np.flatnonzero((common > 0) & (end - low >= LEAST_TURNS))
    # The parts of an interval: one on the left of each border, and one after its last.
    last = np.ones(len(common), bool)
    last[left[border][common[left[border]] == common[border]]] = False
    tail = border[last[border]]
    owner = np.concatenate([border, tail])
    start, stop = np.concatenate([left[border], tail]), np.concatenate([border, end[tail]])
    by_size = np.lexsort((start - stop, first[owner]))
    largest = np.concatenate([[True], np.diff(first[owner][by_size]) != 0])[: len(by_size)]
    small = by_size[~largest]
    size = (stop - start)[small]
    row = np.repeat(small, size)
    at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    suffix, owner = order[at], owner[row]
    period = common[owner]
    squares = []
    for square, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
        inside = (partner >= 0) & (partner < len(codes))
        there = place[np.where(inside, partner, 0)]
        inside &= (there >= low[owner]) & (there < end[owner])
        square, p = square[inside], period[inside]
        branching = codes[square + p] != codes[square + 2 * p]
        squares.append(np.stack([square[branching], p[branching]]))
    square, period = np.unique(np.concatenate(squares, axis=1), axis=1)
    begin = square - _shared(levels, square, square + period, back=True)
    stop = square + 2 * period
    # Multiples of a period give the same stretch; the smallest one is its period.
    by_stretch = np.lexsort((period, stop, begin))
    begin, stop, period = begin[by_stretch], stop[by_stretch], period[by_stretch]
    new = np.ones(len(begin), bool)
    new[1:] = (np.diff(begin) != 0) | (np.diff(stop) != 0)
    long = new & (stop - begin >= np.maximum(LEAST_WORDS, LEAST_TURNS * period))
    return begin[long], (stop - begin)[long], period[long]


def _candidates(words: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Stretches that can hold a run: each of its words occurs four times or more in the text."""
    often = {word for word, n in Counter(words).items() if n >= LEAST_TURNS}
    start = 0
    for i, word in enumerate([*words, b""]):
        if word not in often:
            if i - start >= LEAST_WORDS:
                yield start, words[start:i]
            start = i + 1


def _find(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), in order; one suffix array serves all texts."""
    codes, parts = [0], []
    known: dict[tuple[int, bytes], int] = {}
    for text, words in enumerate(texts):
        for start, stretch in _candidates(words):
            parts.append((len(codes), text, start))
            codes += [known.setdefault((text, word), -1 - len(known)) for word in stretch]
            codes.append(len(codes))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if parts:
        begins, owners, starts = map(np.array, zip(*parts))
        begin, length, period = runs(np.array(codes))
        part = np.searchsorted(begins, begin, "right") - 1
        for text, *run in zip(*(a.tolist() for a in (owners[part], starts[part] + begin - begins[part], length, period))):
            found[text].append(tuple(run))
    return [sorted(f, key=lambda run: (run[0], run[2])) for f in found]


def _collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats after its first period."""
    if found:
        repeated = np.zeros(len(words), bool)
        for start, length, period in found:
            repeated[start + period:start + length] = True
        words = [word for word, gone in zip(words, repeated.tolist()) if not gone]
    return b" ".join(words).decode()


def periodic_runs(text: Column, block: int = 200_000) -> Column:
    """``runs`` of a text and the text ``collapsed`` to one turn of each.

    Words are parted by ASCII white space and numbered from 0.  A run is a longest stretch
    of words that repeat with ``period``, the smallest one, at least four times and over at
    least six words.  ``collapsed`` drops each word that lies in a run after its first
    period, and joins the rest by single spaces.  A null or blank text has no runs and
    collapses to an empty text.  Texts are searched together up to about ``block`` words.
    """

    @F.arrow_udf(FOUND)
    def find(column: pa.Array) -> pa.Array:
        result, texts, size = [], [], 0
        for i, value in enumerate(column):
            texts.append((value.as_py() or "").encode().split())
            size += len(texts[-1])
            if size >= block or i == len(column) - 1:
                for words, found in zip(texts, _find(texts)):
                    rows = [{"start": s, "length": n, "period": p} for s, n, p in found]
                    result.append({"runs": rows, "collapsed": _collapse(words, found)})
                texts, size = [], 0
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.array(result, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    return find(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (``doc_id, text``), its runs, the longest one, and digests of both results.

    Of equally long runs the one that starts first is the longest, then the one with the
    smaller period.  Rows with equal or null ``doc_id`` are reported one by one.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"), F.col("longest.length").alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
