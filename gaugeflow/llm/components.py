"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Connect each node's higher (or, if ``small``, lower) neighbours to the lowest one near it.

    The lowest neighbours are stored before they are joined, so that Spark can split the
    join where one node has very many links.
    """
    if not small:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = stored(links.groupBy("high").agg(F.least("high", F.min("low")).alias("least")), "lowest")
    joined = links.join(lowest, "high")
    if small:
        moved = joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.filter(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.filter(F.col("high") > F.col("low")).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the lowest node reachable, for every node that has a link.

    Columns ``a`` and ``b`` hold integer ids; links with a null or equal ends are
    ignored.  Large-star and small-star steps alternate until nothing changes, which
    takes a number of steps that grows with the logarithm of the longest path.  Each
    step works on at most as many links as there are, and none gathers a component.
    """
    links = stored(
        links.select(F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low"))
        .filter((F.col("high") > F.col("low")) & F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct(),
        "links",
    )
    state = None
    while True:
        links = stored(_star(_star(links, small=False), small=True), "links")
        # The links are final once they no longer change; equal sums of their hashes tell.
        hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
        now = links.agg(F.count("*"), F.sum(hashed)).first()
        if now == state:
            break
        state = now
    lows = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(lows)
