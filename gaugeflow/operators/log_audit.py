"""Audits of the message log and of consumer groups.

The log can be large and skewed (keys map to few partitions, one partition
may hold a third of the records), so every audit here aggregates first and
orders only aggregates: counts use partial aggregation, and the ordered
checks (offsets, payload time steps, log end at a commit) work on bounded
buckets whose edges are stitched in a second, small window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import json as J
from gaugeflow.functions.text import utf8_text
from gaugeflow.sources.log import MAIN_TOPIC

PARTITION = ["topic", "partition"]


def commits_in_force(commits: DataFrame, keys=("group", "topic", "partition")) -> DataFrame:
    """The commit in force per key: latest ``commit_ts``, ties to the larger offset."""
    best = F.max_by("committed", F.struct("commit_ts", "committed"))
    return commits.groupBy(*keys).agg(best.alias("committed"))


def log_end(log: DataFrame) -> DataFrame:
    """Per topic partition: the greatest offset + 1 (copies do not matter)."""
    return log.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, committed topic and partition: commit in force, log end and lag.

    The partitions of a topic are those holding records or committed by the
    group.  All inputs are aggregates (groups x partitions), never records.
    """
    ends = log_end(log)
    current = commits_in_force(commits)
    group_topics = current.select("group", "topic").distinct()
    log_parts = group_topics.join(ends.select(*PARTITION), "topic")
    parts = log_parts.select("group", *PARTITION).unionByName(current.select("group", *PARTITION)).distinct()
    out = parts.join(current, ["group", *PARTITION], "left").join(ends, PARTITION, "left")
    out = out.withColumn("log_end", F.coalesce(F.col("log_end"), F.lit(0).cast("bigint")))
    return out.select("group", *PARTITION, "committed", "log_end",
                      (F.col("log_end") - F.col("committed")).alias("lag"))


def unconsumed(log: DataFrame, commits: DataFrame, group: str, topic: str = MAIN_TOPIC,
               reset: str = "earliest") -> DataFrame:
    """Records of ``topic`` at or after the group's commit in force, one per record.

    A partition without a commit gives all its records under ``earliest`` and
    none under ``latest``.  The commits of one group are at most one row per
    partition.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError(f"reset must be earliest or latest, got {reset!r}")
    mine = commits_in_force(commits.filter((F.col("group") == group) & (F.col("topic") == topic)))
    mine = mine.select(F.col("partition").alias("_p"), F.col("committed"))
    recs = log.filter(F.col("topic") == topic).join(mine, F.col("partition") == F.col("_p"), "left")
    keep = F.col("offset") >= F.col("committed")
    keep = F.coalesce(keep, F.lit(reset == "earliest")) if reset == "earliest" else F.coalesce(keep, F.lit(False))
    return recs.filter(keep).drop("_p", "committed")


def lag_history(log: DataFrame, commits: DataFrame, grain: str = "hour") -> DataFrame:
    """Lag of every distinct commit row at the moment it was written.

    ``log_end_at`` is 1 + the greatest offset appended at or before the
    commit time.  Records, reduced to the greatest offset per time, and
    commits are put in one order of time within each ``grain`` bucket of a
    log partition, so that one running maximum serves all commits.  What
    earlier buckets reached comes from a table with one row per bucket.
    """
    bucket = [*PARTITION, "_b"]
    appended = log.groupBy(*PARTITION, "timestamp").agg(F.max("offset").alias("_offset"))
    written = commits.distinct().select(*PARTITION, F.col("commit_ts").alias("timestamp"), F.struct("group", "committed").alias("_commit"))
    events = appended.unionByName(written, allowMissingColumns=True).withColumn("_b", F.date_trunc(grain, "timestamp"))
    # Records of the same instant come first: their commit is null.
    so_far = Window.partitionBy(*bucket).orderBy("timestamp", F.col("_commit").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*PARTITION).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    reached = events.groupBy(*bucket).agg(F.max("_offset").alias("_end")).select(*bucket, F.max("_end").over(earlier).alias("_before"))
    marked = events.withColumn("_within", F.max("_offset").over(so_far)).filter(F.col("_commit").isNotNull()).join(reached, bucket)
    end_at = F.coalesce(F.greatest("_within", "_before") + 1, F.lit(0).cast("bigint"))
    return marked.select("_commit.group", *PARTITION, F.col("timestamp").alias("commit_ts"), "_commit.committed", end_at.alias("log_end_at"),
                         (end_at - F.col("_commit.committed")).alias("lag"))


def key_spread(log: DataFrame) -> DataFrame:
    """Records per (topic, partition, key) with their shares and the key's partition count."""
    per_key = log.select(*PARTITION, "offset", "key").distinct().groupBy(*PARTITION, "key").agg(
        F.count(F.lit(1)).alias("records")
    )
    per_part = per_key.groupBy(*PARTITION).agg(F.sum("records").alias("_in_part"))
    per_topic = per_part.groupBy("topic").agg(F.sum("_in_part").alias("_in_topic"))
    uses = per_key.groupBy("topic", F.col("key").alias("_key")).agg(F.count("*").cast("int").alias("_uses"))
    same_key = (per_key["topic"] == uses["topic"]) & F.col("key").eqNullSafe(F.col("_key"))
    joined = per_key.join(uses, same_key).drop(uses["topic"]).join(per_part, PARTITION).join(per_topic, "topic")
    return joined.select(
        *PARTITION,
        utf8_text(F.col("key")).alias("key_text"),
        "records",
        (F.col("records") / F.col("_in_part")).alias("share_of_partition"),
        (F.col("records") / F.col("_in_topic")).alias("share_of_topic"),
        F.col("_uses").alias("partitions_for_key"),
    )


def copies_and_repeats(log: DataFrame) -> DataFrame:
    """Per topic partition: records, archive copy rows and repeated payloads.

    A record repeats a payload when its non-null value bytes equal those of
    a record at a smaller offset in the same partition, so every group of
    equal payloads contributes its size less one.  Payloads are told apart
    by their SHA-256, so the payloads themselves are not shuffled; partial
    aggregation absorbs one that is repeated many times.
    """
    digest = F.unhex(F.sha2("value", 256)).alias("_digest")
    per_record = log.groupBy(*PARTITION, "offset", digest).agg(F.count(F.lit(1)).alias("_rows"))
    per_payload = per_record.groupBy(*PARTITION, "_digest").agg(
        F.count(F.lit(1)).alias("_records"), F.sum("_rows").alias("_rows")
    )
    repeats = F.when(F.col("_digest").isNotNull(), F.col("_records") - 1).otherwise(0)
    return per_payload.groupBy(*PARTITION).agg(
        F.sum("_records").alias("records"),
        (F.sum("_rows") - F.sum("_records")).alias("copy_rows"),
        F.sum(repeats).cast("bigint").alias("repeated_payloads"),
    )


def order_audit(log: DataFrame, bucket_offsets: int = 1 << 20) -> DataFrame:
    """Per topic partition: records, copy rows, offset gaps and backward time steps.

    A backward
    step is a record whose time is less than that of the previous timed
    record with the same key in the same partition, in offset order.  The
    ordered comparison runs inside offset buckets of ``bucket_offsets``;
    the first record of each bucket is then compared with the last record
    of the key's previous non-empty bucket.
    """
    counts = log.groupBy(*PARTITION, "offset").agg(F.count(F.lit(1)).alias("_rows")).groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_rows").alias("_rows"),
        F.min("offset").alias("_lo"),
        F.max("offset").alias("_hi"),
    )
    counts = counts.select(
        *PARTITION, "records", (F.col("_rows") - F.col("records")).alias("copy_rows"),
        ((F.col("_hi") - F.col("_lo") + 1) - F.col("records")).alias("offset_gaps"),
    )
    payloads = log.select(*PARTITION, "offset", "key", utf8_text(F.col("value")).alias("_payload"))
    parsed = J.explode_object(payloads, "_payload", ["timestamp"])
    timed = parsed.select(*PARTITION, "offset", "key", J.long_field(F.col("timestamp")).alias("_ts")).filter("_ts IS NOT NULL")
    timed = timed.distinct().withColumn("_b", F.floor(F.col("offset") / bucket_offsets))
    w = Window.partitionBy(*PARTITION, "key", "_b").orderBy("offset")
    prev = F.lag("_ts").over(w)
    inside = timed.withColumn("_back", F.coalesce(F.col("_ts") < prev, F.lit(False)).cast("long"))
    buckets = inside.groupBy(*PARTITION, "key", "_b").agg(
        F.sum("_back").alias("_inside"),
        F.min_by("_ts", "offset").alias("_first_ts"),
        F.max_by("_ts", "offset").alias("_last_ts"),
    )
    wb = Window.partitionBy(*PARTITION, "key").orderBy("_b")
    edge = F.coalesce(F.col("_first_ts") < F.lag("_last_ts").over(wb), F.lit(False)).cast("long")
    steps = buckets.withColumn("_edge", edge).groupBy(*PARTITION).agg(
        (F.sum("_inside") + F.sum("_edge")).alias("backward_steps")
    )
    out = counts.join(steps, PARTITION, "left")
    return out.withColumn("backward_steps", F.coalesce(F.col("backward_steps"), F.lit(0).cast("bigint")))
