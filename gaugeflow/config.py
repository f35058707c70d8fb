"""Session settings and shared scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting: into how many partitions log archives are dealt after the scan.  Unset, the
# file splits are used as they are; set it where an archive has fewer splits than cores.
SCAN_PARTITIONS = "gaugeflow.scan.partitions"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every calendar part in the lake is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on.

    * UTC session time zone, so calendar parts and day boundaries are UTC;
    * Parquet timestamps as ``TIMESTAMP_MICROS`` (row-group statistics work on
      them, unlike the legacy INT96 encoding);
    * counts of whole Parquet files from their footers, where a reader supports it
      (:func:`gaugeflow.sources.zones.read_footers`);
    * adaptive execution with skew-join handling and partition coalescing.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir`` (a path every executor can
    reach).  Only a local-mode session without that setting gets a fresh
    folder of its own, which is then recorded in the session.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
        )
    root = tempfile.mkdtemp(prefix="gaugeflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run of one job.

    The path itself does not exist yet, so writers that refuse an existing
    target can use it directly.
    """
    root = checkpoint_root(spark)
    parent = f"{root}/gaugeflow/{name}"
    if "://" not in parent or parent.startswith("file:"):
        os.makedirs(parent.removeprefix("file:"), exist_ok=True)
    return f"{parent}/{uuid.uuid4().hex}"
