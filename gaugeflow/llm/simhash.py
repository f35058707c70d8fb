"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

Fingerprints that differ in few bits agree in most of the others, so the table is first cut
into shards by some of its bits, several times over, and every close pair meets in a shard.
In a shard, a vantage-point tree splits fingerprints by their Hamming distance to a vantage
point.  By the triangle inequality, two fingerprints within the radius can only end up on
different sides if the nearer one lies within the radius of the border, so only those
fingerprints are also sent to the far side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeflow.llm.components import components
from gaugeflow.llm.storage import stored

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash over shingles of ``words`` words; 0 for a text without words."""
    found = (text or "").encode().lower().split()  # bytes split at ASCII white space and lower-case A-Z only
    if not found:
        return 0
    n = max(len(found) - words + 1, 1)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``simhash``, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, simhash long")


def _split(prints: np.ndarray, radius: int) -> tuple[int, int] | None:
    """A vantage point and distance that part ``prints``; None where no tried one helps."""
    best, least = None, 0.95 * len(prints)
    for at in np.linspace(0, len(prints) - 1, 5).astype(int):
        distance = np.bitwise_count(prints ^ prints[at])
        border = int(np.median(distance))
        for t in (border, border - 1):
            larger = max((distance <= t).sum(), (distance > t - radius).sum())
            if larger < least:
                best, least = (int(prints[at]), t), larger
    return best


def _sides(prints: np.ndarray, vantage: int, border: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints belong inside the border, and which to the far side or close to it."""
    distance = np.bitwise_count(prints ^ np.uint64(vantage)).astype(int)
    return distance <= border, distance > border - radius


def equal_bits(rows: int, radius: int, shard_size: int) -> list[int]:
    """Bit masks; fingerprints that differ in at most ``radius`` bits are equal under one of them.

    The 64 bits are dealt into ``radius`` + k blocks, of which k stay equal, whichever bits
    differ.  Each choice of k blocks gives a mask, cut to as many bits as make shards of about
    ``shard_size`` of ``rows`` fingerprints.
    """
    bits = max(0, math.ceil(math.log2(max(rows, 1) / shard_size)))
    k = next(k for k in range(1, 64) if k * (64 // (radius + k)) >= bits or radius + k == 64)
    blocks = [range(i, 64, radius + k) for i in range(radius + k)]
    return sorted({sum(1 << bit for bit in list(chain(*chosen))[:bits]) for chosen in combinations(blocks, k)})


def link_close(prints: np.ndarray, radius: int, block: int = 1024) -> np.ndarray:
    """For each fingerprint, the position of one that it is linked to, directly or through others.

    The same split is applied again until ``block`` fingerprints are left, or no vantage
    point parts them; these are compared with each other, a few rows at a time.
    """
    root = np.arange(len(prints))

    def find(at: np.ndarray) -> np.ndarray:
        while (root[at] != at).any():
            at = root[at]
        return at

    stack = [root.copy()]
    while stack:
        rows = stack.pop()
        own = prints[rows]
        if len(rows) > block and (split := _split(own, radius)):
            stack += [rows[side] for side in _sides(own, *split, radius)]
            continue
        step = max(1, (1 << 20) // max(len(rows), 1))
        for at in range(0, len(rows), step):
            close = np.bitwise_count(own[at:at + step, None] ^ own[None, at:]) <= radius
            for i in np.flatnonzero(close.sum(axis=1) > 1):
                tops = np.unique(find(rows[at:][close[i]]))
                root[tops] = tops[0]
    return find(root)


def close_links(prints: DataFrame, radius: int, shard_size: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs within ``radius`` bits.

    ``prints`` holds distinct fingerprints ``simhash`` with an id ``node`` each.  A shard yields at
    most one link per fingerprint.  Where many fingerprints lie close together, a shard with more
    than twice ``shard_size`` of them is cut into parts that meet pairwise in tasks of their own.
    """
    masks = np.array(equal_bits(prints.count(), radius, shard_size), np.uint64).view(np.int64).tolist()
    shards = prints.select("simhash", "node", F.posexplode(F.array(*(F.col("simhash").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "bits"))
    full = shards.groupBy("mask", "bits").count().filter(F.col("count") > 2 * shard_size)
    parts = stored(full.select("mask", "bits", F.ceil(F.col("count") / shard_size).cast("int").alias("parts")), "full-shards")
    n = F.coalesce("parts", F.lit(1))
    dealt = shards.join(parts, ["mask", "bits"], "left").withColumn("part", F.pmod(F.xxhash64("node"), n).cast("int"))
    others = F.when(n == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), n - 1), lambda other: other != F.col("part")))
    met = dealt.withColumn("other", F.explode(others)).select(
        "mask", "bits", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "simhash", "node"
    )

    def compare(shard: pa.Table) -> pa.Table:
        ids = shard.column("node").to_numpy()
        top = link_close(shard.column("simhash").to_numpy().view(np.uint64), radius)
        linked = top != np.arange(len(top))
        return pa.table({"a": ids[linked], "b": ids[top[linked]]})

    # A shard is little data but much work, so shards keep partitions of their own as far as that makes sense.
    key = ["mask", "bits", "i", "j"]
    spread = min(len(masks) << (masks[-1] % 2**64).bit_count(), 4096)
    return met.repartition(spread, *key).groupBy(*key).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every row of ``docs``.

    Documents are linked where their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the lowest ``doc_id`` reachable, the document's own included.
    Equal fingerprints count once in the search, so exact copies cost nothing there.  A
    null, empty or blank text has fingerprint 0.  A row with a null ``doc_id`` takes its
    fingerprint's component but never names one.
    """
    prints = stored(with_fingerprint(docs, words), "fingerprints")
    distinct = stored(
        prints.filter(F.col("doc_id").isNotNull()).groupBy("simhash").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    groups = components(close_links(distinct, radius), "a", "b")
    named = distinct.join(groups, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the lowest ``doc_id``.

    Rows that repeat a ``doc_id`` are told apart by their texts.  Rows with a null
    ``doc_id`` stay.
    """
    keyed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), words, radius)
    firsts = (
        groups.select(F.col("doc_id").alias("_key"), "component_id")
        .join(keyed.select("_key", "doc_id"), "_key")
        .groupBy("component_id")
        .agg(F.min(F.struct("doc_id", "_key")).alias("_first"))
        .select(F.col("_first._key").alias("_key"), F.lit(True).alias("_kept"))
    )
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return (
        keyed.join(firsts, "_key", "left")
        .withColumn("_nth", nth)
        .filter(F.col("_key").isNull() | F.col("_kept") & (F.col("_nth") == 1))
        .select(*docs.columns)
    )
