"""Resampling of irregular recordings to an even time grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideline.config import DEFAULT_SIGNAL, SignalParams
from strideline.operators.ordered import AXES, GROUP, attach_halo, join_group_table


def _in_time_order(df: DataFrame, keys: Sequence[str], seq: str, params: SignalParams) -> DataFrame:
    """Samples later than every earlier one of their recording, in block groups."""
    groups = attach_halo(df.where(F.col("time").isNotNull()), keys, seq, params.block_samples, 0)
    earlier = Window.partitionBy(*keys).orderBy(GROUP).rowsBetween(Window.unboundedPreceding, -1)
    tops = groups.groupBy(*keys, GROUP).agg(F.max("time").alias("_top"))
    tops = tops.select(*keys, GROUP, F.max("_top").over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys, GROUP).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    seen = join_group_table(groups, tops, keys).withColumn("_seen", F.greatest("_before", F.max("time").over(inside)))
    return seen.where("_seen IS NULL OR time > _seen").select(*keys, GROUP, seq, "time", *AXES)


def resample(df: DataFrame, keys: Sequence[str], seq: str = "seq", max_gap: float = 1.0, params: SignalParams = DEFAULT_SIGNAL) -> DataFrame:
    """Values at whole multiples ``k`` of the sample interval, on straight lines between samples.

    Samples without a time, or not later than all before them, are left out.  Gaps
    above ``max_gap`` seconds are not bridged.  An axis without values stays NULL.
    Every grid time belongs to the sample that ends its line; the first grid time of
    a stretch belongs to the sample that starts it.
    """
    rate = float(params.sample_rate_hz)
    samples = _in_time_order(df, keys, seq, params)
    point = F.struct("time", *AXES)
    ends = samples.groupBy(*keys, GROUP).agg(F.min("time").alias("_first"), F.max(point).alias("_last"))
    blocks = Window.partitionBy(*keys).orderBy(GROUP)
    ends = ends.select(
        *keys,
        GROUP,
        F.max("_last").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("_last_before"),
        F.min("_first").over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("_first_after"),
    )
    inside = Window.partitionBy(*keys, GROUP).orderBy(seq)
    near = join_group_table(samples, ends, keys).select(
        *keys,
        "time",
        *AXES,
        F.coalesce(F.lag(point).over(inside), F.col("_last_before")).alias("_from"),
        F.coalesce(F.lead("time").over(inside), F.col("_first_after")).alias("_next"),
    )
    # Decimal times such as 0.07 and 1.07 may lie a rounding error more than the gap apart.
    gap = max_gap + 1e-9
    joined = F.coalesce(F.col("time") - F.col("_from.time") <= gap, F.lit(False))
    starts = ~joined & F.coalesce(F.col("_next") - F.col("time") <= gap, F.lit(False))
    near = near.withColumn("_joined", joined).where(joined | starts)
    low = F.floor(F.when(F.col("_joined"), F.col("_from.time")).otherwise(F.col("time")) * rate)
    grid = near.withColumn("k", F.explode(F.sequence(low, F.ceil(F.col("time") * rate)))).withColumn("_at", F.col("k") / rate)
    grid = grid.where((F.col("_at") == F.col("time")) | (F.col("_joined") & (F.col("_at") > F.col("_from.time")) & (F.col("_at") < F.col("time"))))
    share = (F.col("_at") - F.col("_from.time")) / (F.col("time") - F.col("_from.time"))
    values = [
        F.when(F.col("_at") == F.col("time"), F.col(c)).otherwise(F.col(f"_from.{c}") + (F.col(c) - F.col(f"_from.{c}")) * share).alias(c)
        for c in AXES
    ]
    return grid.select(*keys, "k", F.col("_at").alias("time"), *values)
