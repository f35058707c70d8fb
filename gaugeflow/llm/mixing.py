"""Mixing sources to target weights along a curriculum of changing weights.

Each source has a schedule of weights over training.  The schedule's integral sets how
many words the source gives, and its inverse tells at which time each of them is due.
What all sources together give by a time is the position in training, from 0 to 1.  So
sources below their limit of repeats share the words by their weights at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.order import running_total, spread_for
from gaugeflow.llm.storage import stored

#: Weight at the start and at the end of training, by place in the order of sources,
#: repeating.  The means are 3, 1 and 2: the first fades, the third grows.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, no share above ``most`` times its size; the excess is shared again."""
    shares = [0.0] * len(sizes)
    left, free = total, list(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] >= most * sizes[i]]
        if not full:
            for i in free:
                shares[i] = unit * weights[i]
            break
        for i in full:
            shares[i] = float(most * sizes[i])
            left -= shares[i]
        free = [i for i in free if i not in full]
    return shares


def _due(share: Column) -> Column:
    """The time by which ``share`` of a source's words is due, for weights linear in time."""
    first, change = F.col("_first"), F.col("_last") - F.col("_first")
    area = share * (F.col("_first") + F.col("_last"))  # twice the weight used so far
    root = F.sqrt(F.greatest(first * first + change * area, F.lit(0.0)))
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(area, first + root), F.lit(0.0)))


def _growth(targets: Sequence[float], schedules: Sequence[tuple[float, float]]) -> float:
    """How far the pace of all sources together rises from its mean to the end of the schedules."""
    rises = [target * (last - first) / (first + last) for target, (first, last) in zip(targets, schedules) if target]
    return sum(rises) / (sum(targets) or 1.0)


def _sized(docs: DataFrame, *others: Column) -> DataFrame:
    """What the mix needs of each row; ``_tie`` orders rows that repeat a ``doc_id``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("_tie"), *others)


def mix(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    total_share: float = 1.5,
    most_repeats: int = 2,
) -> DataFrame:
    """How much of each row of ``docs`` the mix takes, and where in training.

    Sources, by code point with null last, take their schedules in turn; their mean
    weights share ``total_share`` of all words, but no source gives more than
    ``most_repeats`` times its words.  A source's documents follow each other in an order
    set by a hash of ``doc_id`` and start again where more is due, so its taken words add
    up to its target, rounded.  Returns ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``taken`` and ``takes``: an array of ``words`` and
    ``position`` for each time that the document is used: the share of the whole mix
    that comes before the middle of these words.  A null or blank text has size 0 and is
    never taken.
    """
    return _mix(stored(_sized(docs), "sizes"), schedules, total_share, most_repeats).drop("_tie")


def _mix(
    sized: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    total_share: float = 1.5,
    most_repeats: int = 2,
) -> DataFrame:
    """:func:`mix` of rows with a size; further columns pass through."""
    spark: SparkSession = sized.sparkSession
    sources = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    courses = [tuple(map(float, schedules[i % len(schedules)])) for i in range(len(sources))]
    words = [r["words"] for r in sources]
    targets = share_out(words, [sum(course) / 2 for course in courses], total_share * sum(words), most_repeats)
    growth = _growth(targets, courses)
    plan = spark.createDataFrame(
        [
            (i, r["source"], r["words"], target, round(target), *course)
            for i, (r, target, course) in enumerate(zip(sources, targets, courses))
        ],
        "_nth int, _source string, source_size long, target double, _due long, _first double, _last double",
    )
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    spread = spread_for(sum(r["rows"] for r in sources))
    begun = running_total(placed, ["_nth"], F.xxhash64("doc_id"), ["doc_id", "size", "_tie"], F.col("size"), spread, "_start")

    def take(nth: Column) -> Column:
        start = F.col("_start") + nth * F.col("source_size")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_due") - start))
        time = _due((start + taken / 2) / F.greatest("_due", F.lit(1)))
        return F.struct(taken.alias("words"), (time * (1 - growth + growth * time)).alias("position"))

    takes = F.filter(F.array(*(take(F.lit(i)) for i in range(most_repeats))), lambda t: t["words"] > 0)
    return (
        begun.withColumn("takes", takes)
        .withColumn("taken", F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["words"]))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "takes", *sized.columns[3:])
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix uses them, sorted by position in training.

    A document comes once for each take that covers at least half of it, always with
    its whole text, so a source's words differ from its target by half a document at most.
    Rows stay whole through the mix, so those without a ``doc_id`` or with a repeated one
    are used like any other.
    """
    used = (
        _mix(_sized(docs, F.struct(*docs.columns).alias("_document")), **options)
        .select("doc_id", "size", "_document", F.explode("takes").alias("take"))
        .filter(2 * F.col("take.words") >= F.col("size"))
    )
    return used.orderBy("take.position", "doc_id").select("_document.*")
