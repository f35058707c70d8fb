"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import gaugeflow
from gaugeflow.config import fresh_dir


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    This cuts the lineage: later steps reread files that outlive any executor
    instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"llm-{name}")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def package_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver program found it.

    It matters where the package is neither installed nor shipped with ``--py-files``
    but lies in a folder that all machines see; otherwise it changes nothing.
    """
    context = spark.sparkContext
    paths = [p for p in context.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    home = str(Path(gaugeflow.__file__).resolve().parent.parent)
    if home not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
