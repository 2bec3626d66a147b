"""Fixed-length windows that count rows, not seconds, and their time bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.config import DEFAULT_SIGNAL, SignalParams


def window_index(seq: str, size: int) -> Column:
    return F.expr(f"`{seq}` div {int(size)}")


def segment_windows(df: DataFrame, keys: Sequence[str], seq: str = "seq", params: SignalParams = DEFAULT_SIGNAL) -> DataFrame:
    """Samples that lie in a full window, with ``window_index = seq div size``.

    The partial tail of each recording is dropped: 499, 500 and 1,499 samples
    give 0, 1 and 2 windows.  Window groups are bounded by the window size, so
    the count runs in bounded partitions even for the longest recording.
    """
    size = params.window_samples
    with_idx = df.withColumn("window_index", window_index(seq, size))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys, "window_index"))
    cols = [*keys, "window_index", seq, *[c for c in df.columns if c not in (*keys, seq)]]
    return with_idx.withColumn("_n", n).where(F.col("_n") == size).select(*cols)


def round_half_even(c: Column, places: int = 4) -> Column:
    return F.bround(c, places)


def bounds_aggregates(seq: str = "seq") -> list[Column]:
    """Time of a window's first and last sample by ``seq``, rounded half to even at 4 places."""
    return [
        round_half_even(F.min_by("time", seq)).alias("start_time_s"),
        round_half_even(F.max_by("time", seq)).alias("end_time_s"),
    ]


def window_bounds(df: DataFrame, keys: Sequence[str], seq: str = "seq", params: SignalParams = DEFAULT_SIGNAL) -> DataFrame:
    """One row per full window with its start and end time."""
    size = params.window_samples
    grouped = df.groupBy(*keys, window_index(seq, size).alias("window_index"))
    out = grouped.agg(F.count(F.lit(1)).alias("_n"), *bounds_aggregates(seq))
    return out.where(F.col("_n") == size).drop("_n")
