"""A table of current states that a stream keeps up to date.

Each micro-batch writes a new version of the table from the version before it.  A batch
that is processed again after a failure writes the same version again, so it changes
nothing.  Readers take the newest version that was written whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.streaming.stream import entries


def _version(folder: str, batch: int) -> str:
    return f"{folder.rstrip('/')}/version={batch}"


def upsert_latest(batch: DataFrame, batch_id: int, folder: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Write version ``batch_id``: per ``keys`` the row with the greatest ``order``, old or new.

    Null keys are a group of their own.  ``updates`` counts the batches that changed the row;
    ``order`` must tell rows apart.
    """
    columns = [c for c in batch.columns if c not in keys]
    newest = F.struct(*order, *(c for c in columns if c not in order))
    rows = batch.select(*keys, newest.alias("new"), F.lit(None).cast(batch.select(newest.alias("n")).schema["n"].dataType).alias("old"),
                        F.lit(0).cast("long").alias("updates"))
    if batch_id:
        before = batch.sparkSession.read.parquet(_version(folder, batch_id - 1))
        rows = rows.unionByName(before.select(*keys, newest.alias("new"), newest.alias("old"), "updates"))
    merged = rows.groupBy(*keys).agg(F.max("new").alias("new"), F.max("old").alias("old"), F.max("updates").alias("updates"))
    same = F.lit(True)
    for c in order:
        same = same & F.col("new")[c].eqNullSafe(F.col("old")[c])
    changed = F.col("old").isNull() | ~same
    merged.select(*keys, "new.*", (F.col("updates") + changed.cast("long")).alias("updates")).write.mode("overwrite").parquet(
        _version(folder, batch_id))


def keep_latest(rows: DataFrame, folder: str, checkpoint: str, keys: Sequence[str], order: Sequence[str],
                trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that keeps the latest of ``rows`` for each of ``keys`` in ``folder``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, batch_id, folder, keys, order)

    writer = rows.writeStream.foreachBatch(merge).outputMode("update").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The newest whole version of the table in ``folder``."""
    for batch in sorted((int(name.rpartition("=")[2]) for name in entries(spark, folder)), reverse=True):
        if "_SUCCESS" in entries(spark, _version(folder, batch)):
            return spark.read.parquet(_version(folder, batch))
    raise FileNotFoundError(f"no state has been written to {folder}")
