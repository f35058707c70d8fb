"""Exact search for the vectors with the greatest inner products, by pairs of cover trees.

A cover tree puts vectors into balls within balls.  The inner product of two vectors from
two balls cannot exceed that of the centres by more than the radii allow, so a ball of
queries and a ball of candidates are compared only if that bound reaches the worst score
that a query of the group still counts among its best.

The top of the tree, fitted on a bounded sample, cuts the table into cells and its queries
into fewer, wider ones around the same centres.  A group of queries first searches the cell
at its own centre, which gives it scores to beat, and then the cells whose bound reaches them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

#: Balls of fewer vectors are not cut further.
LEAF = 256
#: A ball is left whole if so many parts cover less than half of it.
PARTS = 64
#: A bound in double precision may fall short of the true one by a few units in the last place.
SLACK = 1e-9


@dataclass
class Ball:
    """A node of a cover tree: its vectors, their centre, how far they lie from it, and its parts."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: list[Ball]


def _distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - centre) ** 2).sum(axis=1))


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """The cover tree of the vectors ``x``; each part of a ball reaches at most half as far.

    A part is centred on one of its own vectors, and the centres in a ball are further apart
    than its parts reach.  Where vectors lie too far apart for that to help, as random ones in
    many dimensions do, a ball has no parts.
    """
    rows = np.arange(len(x)) if rows is None else rows
    away = _distances(x[rows], x[rows[0]])
    ball = Ball(rows, x[rows[0]], float(away.max()), [])
    if len(rows) <= LEAF or ball.radius == 0:
        return ball
    left, covers = rows, []
    while len(left):
        near = away <= ball.radius / 2
        covers.append(left[near])
        left = left[~near]
        if len(covers) == PARTS and 2 * len(left) > len(rows):
            return ball
        if len(left):
            away = _distances(x[left], x[left[0]])
    ball.parts = [cover_tree(x, cover) for cover in covers]
    return ball


def bound(a: np.ndarray, a_radius: np.ndarray, b: np.ndarray, b_radius: np.ndarray) -> np.ndarray:
    """The greatest inner products of vectors from balls around ``a`` with those from balls around ``b``."""
    a_size, b_size = np.sqrt((a * a).sum(axis=1))[:, None], np.sqrt((b * b).sum(axis=1))
    reach = b_radius * a_size + a_radius[:, None] * (b_size + b_radius)
    return a @ b.T + reach + SLACK * (a_size * b_size + reach + 1)


class Best:
    """The best candidates of each query so far, by score and then the smaller id."""

    def __init__(self, k: int, worst: np.ndarray) -> None:
        self.k, self.worst = k, worst.copy()
        self.scores = [np.zeros(0, np.int64)] * len(worst)
        self.ids = [np.zeros(0, np.int64)] * len(worst)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.worst[query] = max(self.worst[query], scores[best[-1]])


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: by floating point while all sums stay below 2**53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search(queries: np.ndarray, others: np.ndarray, ids: np.ndarray, best: Best) -> int:
    """Add to ``best`` what ``others`` hold for ``queries``; gives the number of pairs compared."""
    pairs, compared = [(cover_tree(queries), cover_tree(others))], 0
    while pairs:
        q, o = pairs.pop()
        if bound(q.centre[None], np.array([q.radius]), o.centre[None], np.array([o.radius]))[0, 0] < best.worst[q.rows].min():
            continue
        if o.parts and (o.radius >= q.radius or not q.parts):
            # The most promising part comes last and is searched first: it raises the scores to beat.
            pairs += [(q, part) for part in sorted(o.parts, key=lambda part: q.centre @ part.centre)]
        elif q.parts:
            pairs += [(part, o) for part in q.parts]
        else:
            compared += len(q.rows) * len(o.rows)
            for at in range(0, len(q.rows), LEAF):
                rows = q.rows[at:at + LEAF]
                for query, found in zip(rows.tolist(), _scores(queries[rows], others[o.rows])):
                    good = np.flatnonzero(found >= best.worst[query])
                    if len(good) > best.k:  # all that can be among the best, ties included
                        good = good[found[good] >= np.partition(found[good], -best.k)[-best.k]]
                    if len(good):
                        best.add(query, found[good], ids[o.rows[good]])
    return compared


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` and rounded down.

    Vectors that are null or empty, or hold a null or a value that is not finite, are left
    out, and so are rows without ``vec_id``.  Where lengths differ, shorter vectors end in zeros.
    """
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.filter(usable & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
    length = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("embedding"))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.concat(whole, zeros).alias("vector"))


def _top(found: DataFrame, k: int, query: str, other: str) -> DataFrame:
    order = Window.partitionBy(query).orderBy(F.desc("score"), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def most_similar(vectors: DataFrame, queries: DataFrame, k: int, block: int = 8192, sample: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product for each row of ``queries``.

    Both hold ``vec_id`` and ``vector``, equally long arrays of whole numbers; every query is one
    of ``vectors``.  Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller ``vec_id``; a query never finds itself.  Scores are exact as long as they fit in 64
    bits.  A ``vec_id`` that several rows share stands for each of them.

    Equal vectors are searched once, for which each keeps its ``k`` + 1 smallest ids: others
    cannot be among the best.  The centres of the cells, one for about ``block`` vectors and at
    most 1024, come from ``sample`` vectors; larger cells are searched in parts of about ``block``.
    """
    spark = vectors.sparkSession
    so_far = Window.partitionBy("vector").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = vectors.select("vec_id", "vector", F.row_number().over(so_far).alias("n"), F.min("vec_id").over(so_far).alias("node"))
    ids = stored(numbered.filter(F.col("n") <= k + 1), "vector-ids")
    distinct = ids.filter("n = 1").select("node", "vector")
    asked = stored(queries.select(F.col("vec_id").alias("query_id"), "vector").join(distinct, "vector").select("query_id", "node"), "asked")
    asking = distinct.join(asked.select("node").distinct(), "node", "left_semi")

    picked = distinct.orderBy(F.xxhash64("node")).limit(sample).collect()
    x = np.array([row["vector"] for row in picked], float)
    chosen, away = [0], _distances(x, x[0]) if len(x) else np.zeros(1)
    while len(chosen) < min(1024, distinct.count() / block) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(x, x[chosen[-1]]))
    centres = x[chosen] if len(x) else np.zeros((1, 0))

    def placed(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the nearest centre, the distance from it, and a part of that cell."""
        size = rows.count()
        # The first centres, each the furthest from those before it, cover the table more coarsely.
        around = centres[: max(1, -(-size // block))]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch.column("vector"))
                cell = ((around * around).sum(axis=1) - 2 * x @ around.T).argmin(axis=1)
                columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(_distances(x, around[cell]))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "vector", "cell", "away"])

        near = stored(rows.mapInArrow(place, "node long, vector array<long>, cell int, away double"), name)
        parts = near.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
        return near.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))

    others = placed(distinct, "candidate-cells")
    cells = others.groupBy("cell").agg(F.max("parts").alias("parts"), F.max("away").alias("radius"))
    reached = {row["cell"]: row for row in cells.collect()}  # at most one row a centre
    groups = placed(asking, "query-cells").select(
        F.col("cell").alias("query_cell"), F.col("part").alias("query_part"), F.col("node").alias("query"), F.col("vector").alias("wanted"), "away"
    )

    def compare(key: tuple, asks: pa.Table, held: pa.Table) -> pa.Table:
        best = Best(k + 1, asks.column("worst").to_numpy())
        if len(asks) and len(held):
            search(_matrix(asks.column("wanted")), _matrix(held.column("vector")), held.column("node").to_numpy(), best)
        n, none = [len(found) for found in best.ids], [np.zeros(0, np.int64)]
        columns = [np.repeat(asks.column("query").to_numpy(), n), np.concatenate(best.ids + none), np.concatenate(best.scores + none)]
        return pa.table(columns, ["query", "node", "score"])

    def met(asks: DataFrame, pairs: DataFrame) -> DataFrame:
        """What the groups of queries find in the parts of cells that ``pairs`` names for them."""
        key = ["query_cell", "query_part", "cell", "part"]
        left = asks.join(pairs, key[:2]).select(*(F.col(c).alias(c) for c in key), "query", "wanted", "worst")
        right = others.join(pairs, key[2:]).select(*(F.col(c).alias(c) for c in key), "node", "vector")
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query long, node long, score long")

    least = F.lit(-(2**63)).cast("long")
    own = groups.select("query_cell", "query_part").distinct().select(
        "*", F.col("query_cell").alias("cell"), F.lit(0).alias("part")
    )
    first = stored(met(groups.withColumn("worst", least), own), "first-found")
    beat = first.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("worst"))
    known = stored(groups.join(beat, "query", "left").withColumn("worst", F.coalesce("worst", least)), "queries")

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of cells whose bound reaches the worst score of a group, without the one searched."""
        order = sorted(reached)
        radii = np.array([reached[cell]["radius"] for cell in order])
        for batch in batches:
            rows = batch.to_pylist()
            most = bound(centres[[r["query_cell"] for r in rows]], np.array([r["reach"] for r in rows]), centres[order], radii)
            pairs = [
                (row["query_cell"], row["query_part"], cell, part)
                for row, limits in zip(rows, most) for cell, limit in zip(order, limits) if limit >= row["worst"]
                for part in range(reached[cell]["parts"]) if (cell, part) != (row["query_cell"], 0)
            ]
            columns = np.array(pairs, np.int32).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_cell", "query_part", "cell", "part"])

    summary = known.groupBy("query_cell", "query_part").agg(F.min("worst").alias("worst"), F.max("away").alias("reach"))
    pairs = stored(summary.mapInArrow(reaching, "query_cell int, query_part int, cell int, part int"), "cell-pairs")
    found = _top(first.unionByName(met(known, pairs)), k + 1, "query", "node").select("query", "node", "score")
    rows = _top(found.join(ids.select("node", "vec_id"), "node").select("query", "vec_id", "score"), k + 1, "query", "vec_id").drop("rank")
    answers = asked.join(rows, asked["node"] == rows["query"]).filter("vec_id != query_id").select("query_id", "vec_id", "score")
    return _top(answers, k, "query_id", "vec_id").select("query_id", "rank", "vec_id", "score")
