"""The latest earlier event for each row, without sorting all rows of a key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, tie: str, out: str, bucket_seconds: int = 86_400) -> DataFrame:
    """``rows`` with ``out``: the event of the same ``keys`` whose time ``at`` is the latest not after the row's.

    ``out`` is a struct of all columns of ``events`` but the keys, or NULL.  Of events at the
    same time the one with the larger ``tie`` counts.  Keys are compared exactly; rows with a
    missing key or time find nothing.

    Time is cut into buckets.  The last event before a bucket comes from a small table with a
    row per key and bucket, so even a key with very many rows is spread over its buckets.
    """
    rest = [c for c in events.columns if c not in keys]
    bucket = F.floor(F.unix_micros(F.col(at)) / (bucket_seconds * 1_000_000)).alias("_bucket")
    found = events.select(*keys, bucket, F.col(at).alias("_at"), F.col(tie).alias("_tie"), F.struct(*rest).alias("_event"))
    asked = rows.select(*keys, bucket, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    # An event at the very time of a row comes first and counts.
    both = asked.unionByName(found, allowMissingColumns=True).withColumn("_asks", F.col("_row").isNotNull())
    within = Window.partitionBy(*keys, "_bucket").orderBy("_at", "_asks", "_tie")
    recent = both.withColumn("_recent", F.last("_event", ignorenulls=True).over(within)).where("_asks")

    ends = both.groupBy(*keys, "_bucket").agg(F.max_by("_event", F.when(~F.col("_asks"), F.struct("_at", "_tie"))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    joined = recent.join(carried, [*keys, "_bucket"], "left")
    return joined.select("_row.*", F.coalesce("_recent", "_carried").alias(out))
