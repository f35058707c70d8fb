"""As-of join: each row beside the last observation that was made by its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, observations: DataFrame, by: Sequence[str], at: str, observed_at: str,
               order: Sequence[str] = (), bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` with the columns of the latest observation at or before their time ``at``.

    Rows and observations meet on the columns ``by``, which both must have; of observations
    with equal ``observed_at`` the greatest by ``order`` counts.  Rows without an earlier
    observation, or with a null key or time, get nulls.

    Both tables are laid over each other and cut into time buckets for each key, and the last
    observation is carried forward within a bucket.  Rows before the first observation of their
    bucket take the one that earlier buckets end with, which comes from a table with one row
    for each bucket.  So no task orders more than a bucket, however busy a key is.
    """
    columns = [c for c in observations.columns if c not in by]
    keys = [F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]
    bucket = [f"_by{i}" for i in range(len(by))] + ["_bucket"]
    seen = F.struct(F.col(observed_at).alias("at"), *(F.col(c).alias(f"o{i}") for i, c in enumerate(order)),
                    F.struct(*columns).alias("found"))
    left = rows.select(*keys, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"), F.lit(None).cast(
        observations.select(seen.alias("s")).schema["s"].dataType).alias("_seen"))
    right = observations.dropna(subset=[*by, observed_at]).select(
        *keys, F.col(observed_at).alias("_at"), F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), seen.alias("_seen"))
    both = left.unionByName(right).withColumn("_bucket", F.floor(F.unix_seconds("_at") / bucket_seconds))
    # Observations come before the rows of the same instant; _seen orders those among themselves.
    inside = Window.partitionBy(*bucket).orderBy("_at", F.col("_row").isNotNull(), "_seen").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn("_last", F.last("_seen", ignorenulls=True).over(inside)).filter(F.col("_row").isNotNull())
    earlier = Window.partitionBy(*bucket[:-1]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*bucket).agg(F.max("_seen").alias("_end")).select(
        *bucket, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = F.coalesce("_last", "_before")["found"]
    return carried.join(ends.filter(F.col("_before").isNotNull()), bucket, "left").select(
        "_row.*", *(found[c].alias(c) for c in columns))
