"""An alerting consumer that survives a crash between its work and its commit.

A run starts at the offset that the group committed last, writes its alerts and only then
commits.  Alerts lie in a folder named by log partition and first offset of the run, so a
run that repeats the work of a crashed one replaces its alerts instead of adding to them.

Under the consumer's folder lie ``attempts`` (what each run set out to read), ``alerts`` and
``commits`` (with the columns of the commit log).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import fresh_dir
from gaugeflow.functions.text import shortest_double_text
from gaugeflow.operators.log_audit import commits_in_force
from gaugeflow.plans import curate as C
from gaugeflow.sinks.zones import write_parquet
from gaugeflow.sources.log import MAIN_TOPIC, of_topic
from gaugeflow.streaming.stream import has_entries
from gaugeflow.tables import load

COMMITS = "group string, topic string, partition int, committed long, commit_ts timestamp"
ALERTS = "offset long, source string, value double, event_time timestamp, message string, partition int, start long"
SPAN = ["partition", "start"]


def hot_readings(records: DataFrame, topic: str, threshold: float) -> DataFrame:
    """An alert for each temperature reading above ``threshold``; copies of a record give one."""
    rows = C.log_readings(records, topic, carry=("start",))
    hot = rows.filter((F.col("sensor") == "temperature") & (F.col("value") > threshold))
    alerts = C.drop_copies(hot.select(*SPAN, "offset", "source", "value", "event_time"))
    return alerts.withColumn("message", F.concat(F.lit("ALERT: high temperature "), shortest_double_text(F.col("value")), F.lit(" C!")))


def consume(log: DataFrame, folder: str, group: str, topic: str = MAIN_TOPIC, threshold: float = 35.0,
            commits: DataFrame | None = None, until: DataFrame | None = None, commit: bool = True) -> DataFrame:
    """One run of consumer ``group``; gives its alerts.

    It goes on from the commits in ``folder`` and in ``commits``, an earlier commit log, or from
    the earliest record.  It reads up to the end of the log, or up to the offsets ``until``
    (``partition, end``); records that arrive meanwhile are left to the next run.  Without
    ``commit`` it stops before committing, as a crash would.
    """
    spark = log.sparkSession
    known = spark.createDataFrame([], COMMITS) if commits is None else commits
    if has_entries(spark, f"{folder}/commits"):
        known = known.unionByName(spark.read.schema(COMMITS).parquet(f"{folder}/commits"))
    known = commits_in_force(known.filter((F.col("group") == group) & (F.col("topic") == topic)), ("partition",))
    records = of_topic(log, topic)
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("end")) if until is None else until
    first = F.coalesce("committed", F.lit(0).cast("long"))
    spans = ends.join(known, "partition", "left").select("partition", first.alias("start"), F.col("end").cast("long"))
    attempt = f"{folder}/attempts/run={uuid.uuid4().hex}"
    spans.filter("end > start").coalesce(1).write.parquet(attempt)
    spans = spark.read.parquet(attempt)
    new = records.join(spans, "partition").filter((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
    write_parquet(hot_readings(new, topic, threshold), f"{folder}/alerts", SPAN, mode="overwrite", dynamic_overwrite=True)
    if commit:
        spans.select(F.lit(group).alias("group"), F.lit(topic).alias("topic"), "partition", F.col("end").alias("committed"),
                     F.current_timestamp().alias("commit_ts")).write.mode("append").parquet(f"{folder}/commits")
    return written_alerts(spark, folder).join(spans.select(*SPAN), SPAN, "left_semi")


def written_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts written so far; ``deliveries`` counts the runs that processed the record."""
    attempts = spark.read.schema("partition int, start long, end long").parquet(f"{folder}/attempts")
    ends = attempts.groupBy(*SPAN).agg(F.collect_list("end").alias("ends"))
    alerts = spark.read.schema(ALERTS).parquet(f"{folder}/alerts").join(ends, SPAN)
    runs = F.size(F.filter("ends", lambda end: end > F.col("offset")))
    return alerts.select(*SPAN, "offset", "source", "value", "event_time", "message", runs.alias("deliveries"))


def alerting_crash_replay(spark: SparkSession, root: str, group: str = "alerting-drill") -> DataFrame:
    """A drill: consume half the log, crash before the next commit, and run again.

    No alert is lost or repeated; ``deliveries`` shows which records were processed twice.
    """
    log = of_topic(load(spark, root, "envelopes"), MAIN_TOPIC)
    folder = fresh_dir(spark, "alerting")
    half = log.groupBy("partition").agg(F.expr("(min(offset) + max(offset) + 1) div 2").alias("end"))
    consume(log, folder, group, until=half)
    consume(log, folder, group, commit=False)
    consume(log, folder, group)
    return written_alerts(spark, folder).drop("start")
