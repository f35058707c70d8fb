"""Near-duplicate vectors by lattice hashing.

Random projections take a vector to eight dimensions, where the nearest point of the E8
lattice names its cell.  Vectors that share a cell, or whose neighbouring cells do, are
compared by cosine; several tables with projections of their own make up for pairs that
a cell border parts.  The more vectors there are, the narrower the cells and the more tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.components import components
from gaugeflow.llm.storage import stored

DIMENSIONS = 8
#: The 240 shortest lattice vectors lead to the neighbouring cells.
ROOTS = np.array(
    [[a if k == i else b if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    + [signs for signs in product((0.5, -0.5), repeat=8) if signs.count(-0.5) % 2 == 0]
)


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates of an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    at = np.abs(off).argmax(axis=1)
    near[odd, at] += np.where(off[np.arange(len(odd)), at] < 0, -1, 1)
    return near


def nearest(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: integers or halves, with an even sum."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray, table: int, width: float, probes: int) -> np.ndarray:
    """Cell numbers in one table, a row for each vector: its own first, then ``probes`` neighbours.

    Projections are sums of whole numbers, so a vector has the same cells in whatever company
    it is placed.
    """
    projection = np.random.default_rng(table).standard_normal((unit.shape[1], DIMENSIONS)) / width
    x = (np.rint(unit * 2**20).astype(np.int64) @ np.rint(projection * 2**12).astype(np.int64)) / 2**32
    home = nearest(x)
    toward = np.argpartition(-(x - home) @ ROOTS.T, probes, axis=1)[:, :probes]
    points = np.concatenate([home[:, None], home[:, None] + ROOTS[toward]], axis=1)
    codes = (2 * points).astype(np.int64)
    return (codes * np.array([3 ** (3 * k) for k in range(8)]) * 1_000_003).sum(axis=2) + table


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of cells ``a`` and ``b`` are compared: one has its own cell among those of the other."""
    return (a[:, :1] == b).any(axis=1) | (b[:, :1] == a).any(axis=1)


def plan_tables(rows: int, threshold: float, probes: int, recall: float = 0.98) -> tuple[float, int]:
    """The cell width and number of tables that find pairs at ``threshold`` with the least work.

    Chances are tried on random vectors.  A comparison costs about 10 ns, and bringing a vector
    to a cell about 3 microseconds.
    """
    rng = np.random.default_rng(0)
    one, step, other = (_unit(rng.standard_normal((2000, 64))) for _ in range(3))
    step = _unit(step - (step * one).sum(axis=1, keepdims=True) * one)
    close = threshold * one + math.sqrt(1 - threshold**2) * step
    best = None
    for width in (2.4, 2.0, 1.7, 1.4, 1.2, 1.0, 0.85):
        own = cells(one, 0, width, probes)
        found = min(max(_meet(own, cells(close, 0, width, probes)).mean(), 1e-3), 0.999)
        shared = (cells(other, 0, width, 0) == own.reshape(1, -1)).sum() / len(own) / len(other)
        tables = math.ceil(math.log(1 - recall) / math.log(1 - found))
        work = tables * (rows * shared * 10 + (probes + 1) * 3000)
        if best is None or work < best[0]:
            best = work, width, tables
    return best[1:]


def _rows(column: pa.Array) -> np.ndarray:
    """Equally long vectors as a matrix in double precision."""
    return np.stack([np.asarray(v, float) for v in column.to_numpy(zero_copy_only=False)])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _joined(pairs: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows, the lowest row that ``pairs`` lead to."""
    low = np.arange(count)
    while True:
        before = low.copy()
        least = np.minimum(low[pairs[0]], low[pairs[1]])
        np.minimum.at(low, low[pairs[0]], least)
        np.minimum.at(low, low[pairs[1]], least)
        low = low[low]
        if (low == before).all():
            return low


def similar_vectors(vectors: DataFrame, threshold: float, probes: int = 8, block: int = 2048) -> DataFrame:
    """What each cell finds: ``node``, the ``others`` it is linked to there, and a ``low`` node it is joined with.

    ``vectors`` holds distinct vectors ``embedding`` with an id ``node`` and a number of ``copies``
    each, which ``others`` sums up.  Two vectors are linked if their cosine is at least ``threshold``.
    Every vector is indexed in its own cell and looked up in the neighbouring ones; a pair counts
    only in the first cell where it meets.  About two pairs in a hundred at the threshold are
    missed, and far fewer closer ones.  A cell with more than ``block`` vectors is compared in parts
    that meet pairwise, each in a task of its own.  No cell gives more rows than it has vectors.
    """
    width, tables = plan_tables(vectors.count(), threshold, probes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _unit(_rows(part.column("embedding")))
                for table in range(tables):
                    found = cells(unit, table, width, probes)
                    row = np.repeat(np.arange(len(unit)), probes + 1)
                    own = np.tile(np.arange(probes + 1) == 0, len(unit))
                    fixed = [pa.array(np.full(len(row), n, np.int32)) for n in (size, table)]
                    taken = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*fixed, pa.array(found.ravel()), pa.array(own), *taken.columns],
                        ["size", "table", "cell", "own", *taken.schema.names],
                    )

    def compare(cell: pa.Table) -> pa.Table:
        own, nodes, copies = (cell.column(c).to_numpy() for c in ("own", "node", "copies"))
        unit = _unit(_rows(cell.column("embedding").combine_chunks()))
        table = cell.column("table")[0].as_py()
        left = np.flatnonzero(own & cell.column("left").to_numpy())
        right = np.flatnonzero(cell.column("right").to_numpy())
        others, joined = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        known: list[np.ndarray] = []
        for at in range(0, len(left), 128):
            i, j = np.nonzero(unit[left[at:at + 128]] @ unit[right].T >= threshold)
            i, j = left[at + i], right[j]
            i, j = i[nodes[i] != nodes[j]], j[nodes[i] != nodes[j]]
            if not len(i):
                continue
            known = known or [cells(unit, t, width, probes) for t in range(table + 1)]
            new = ~np.logical_or.reduce([_meet(c[i], c[j]) for c in known[:-1]] + [np.zeros(len(i), bool)])
            # Two vectors may each be looked up in the cell of the other: the one with the lower node counts.
            new &= own[j] | (nodes[i] < nodes[j]) | ~(known[-1][j, :1] == known[-1][i]).any(axis=1)
            i, j = i[new], j[new]
            np.add.at(others, i, copies[j])
            np.add.at(others, j[~own[j]], copies[i[~own[j]]])
            joined = _joined(np.stack([np.concatenate([i, np.arange(len(nodes))]), np.concatenate([j, joined])]), len(nodes))
        found = np.flatnonzero((others > 0) | (joined != np.arange(len(nodes))))
        return pa.table({"node": nodes[found], "others": others[found], "low": nodes[joined[found]]})

    kind = dict(vectors.dtypes)["embedding"]
    placed = vectors.select("node", "copies", "embedding").mapInArrow(
        index, f"size int, table int, cell long, own boolean, node long, copies long, embedding {kind}"
    )
    key = ["size", "table", "cell"]
    full = placed.groupBy(*key).count().filter(F.col("count") > block)
    parts = full.select(*key, F.ceil(F.col("count") / block).cast("int").alias("parts"))
    n = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("node"), n).cast("int")
    # Part i meets part j in the group (i, j): its own vectors on the left, all of the other's on the right.
    meets = F.explode(F.sequence(F.lit(0), n - 1))
    dealt = placed.join(parts, key, "left").withColumn("part", part).withColumn("other", meets)
    left = dealt.filter("own").select("*", F.col("part").alias("i"), F.col("other").alias("j"), F.lit(True).alias("left"), (F.col("part") == F.col("other")).alias("right"))
    right = dealt.filter(~F.col("own") | (F.col("part") != F.col("other"))).select("*", F.col("other").alias("i"), F.col("part").alias("j"), F.lit(False).alias("left"), F.lit(True).alias("right"))
    groups = left.unionByName(right).select(*key, "i", "j", "own", "left", "right", "node", "copies", "embedding")
    # The parts of a full cell must not stay together where the join left them.
    return groups.repartition(*key, "i", "j").groupBy(*key, "i", "j").applyInArrow(compare, "node long, others long, low long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    ``n_links`` counts the other rows whose ``embedding`` has a cosine of at least
    ``threshold``, exact copies included; ``component_id`` is the lowest ``vec_id``
    reachable over such links.  A vector that is null, empty or zero, or holds a null or a
    value that is not finite, links with nothing.  Equal vectors are searched once.  Rows
    with a null ``vec_id`` count for none and have no component.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda most, v: F.greatest(most, F.abs(v.cast("double"))))
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & (size > 0)
    )
    known = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = stored(
        known.filter(F.col("embedding").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    links = stored(similar_vectors(distinct, threshold), "vector-links")
    others = links.groupBy("node").agg(F.sum("others").alias("others"))
    found = (
        distinct.join(others, "node", "left")
        .join(components(links, "node", "low"), "node", "left")
        .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return known.join(found, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
