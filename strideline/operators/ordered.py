"""Ordered-series operators over long sample tables, safe for very long recordings.

Samples are ordered by ``seq`` within a recording (identified by ``keys``).  A
window partitioned by recording alone would put a whole recording into one task,
and one recording may hold a large share of all samples.  These operators
therefore cut every recording into blocks of ``block_samples`` consecutive
``seq`` values:

* values that must cross blocks (the last value seen before a block, the first
  value of the recording, totals and means) come from a small per-block summary
  table, combined with window functions over blocks and joined back on
  ``(keys, block)``;
* operators that look at neighbours (moving average, high-pass filter) copy the
  ``halo`` samples next to each block boundary into the neighbouring block, so
  that each block group holds everything its own rows need.

All heavy work runs in one exchange on ``(keys, group)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.config import DEFAULT_SIGNAL, SignalParams

BLOCK = "_block"
GROUP = "_group"
HOME = "_home"
SIGNAL_COLUMNS = ("time", "ax", "ay", "az")
AXES = ("ax", "ay", "az")


def _block(seq: str, block_samples: int) -> Column:
    return F.expr(f"`{seq}` div {int(block_samples)}")


def attach_halo(
    df: DataFrame, keys: Sequence[str], seq: str, block_samples: int, halo: int, place: Sequence[str] | None = None
) -> DataFrame:
    """Assign each row to its block group and copy boundary rows to the neighbours.

    Adds ``_group`` (the block whose work the row takes part in) and ``_home``
    (true for the row's own block, false for a copy lent to a neighbour), and
    hash-partitions the rows on ``(keys, _group)``, or on ``(place, _group)`` if some of
    the keys are named as ``place`` to keep their rows together.  The explicit partitioning
    matters: a layout clustered on ``keys`` alone would also satisfy the later
    windows and grouped functions, and would put every block of a long
    recording into one task.
    """
    if halo >= block_samples:
        raise ValueError("the halo must be shorter than a block")
    place = keys if place is None else place
    blk = _block(seq, block_samples)
    if halo <= 0:
        return df.withColumn(GROUP, blk).withColumn(HOME, F.lit(True)).repartition(*place, GROUP)
    pos = F.col(seq) - blk * F.lit(block_samples)
    first, last = (pos < halo) & (blk > 0), pos >= block_samples - halo
    home, before, after = F.lit(0), F.lit(-1), F.lit(1)
    moves = (
        F.when(first & last, F.array(home, before, after))
        .when(first, F.array(home, before))
        .when(last, F.array(home, after))
        .otherwise(F.array(home))
    )
    return (
        df.withColumn("_move", F.explode(moves))
        .withColumn(GROUP, blk + F.col("_move"))
        .withColumn(HOME, F.col("_move") == 0)
        .drop("_move")
        .repartition(*place, GROUP)
    )


def join_group_table(gdf: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-block table to block groups without moving the block groups.

    The per-block table has one row for thousands of samples and is broadcast, so the
    samples keep their partitioning whatever the planner estimates for either side.
    """
    return gdf.join(F.broadcast(table), [*keys, GROUP], how)


def block_summary(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    fill_cols: Sequence[str] = SIGNAL_COLUMNS,
    count_cols: Sequence[str] = AXES,
    params: SignalParams = DEFAULT_SIGNAL,
    halo: int = 0,
) -> DataFrame:
    """Per ``(keys, _group)``: the fill carry and head values and recording totals.

    ``_carry_<c>`` is the last non-NULL value of ``c`` before the first row of the
    group (its halo included), ``_head_<c>`` the recording's first non-NULL value,
    ``_n`` the recording's row count, ``_blocks`` its number of blocks and ``_nn_<c>``
    its non-NULL count of ``c``.
    The table has one row per block, so it stays small next to the samples.
    """
    bsz = params.block_samples
    blk = _block(seq, bsz)
    pos = F.col(seq) - blk * F.lit(bsz)
    aggs = [F.count(F.lit(1)).alias("_bn")]
    for c in fill_cols:
        present = F.col(c).isNotNull()
        aggs.append(F.max_by(F.col(c), F.when(present, F.col(seq))).alias(f"_last_{c}"))
        aggs.append(F.max_by(F.col(c), F.when(present & (pos < bsz - halo), F.col(seq))).alias(f"_lastpre_{c}"))
        aggs.append(F.min_by(F.col(c), F.when(present, F.col(seq))).alias(f"_first_{c}"))
    for c in count_cols:
        aggs.append(F.count(F.col(c)).alias(f"_bnn_{c}"))
    per_block = df.groupBy(*keys, blk.alias(BLOCK)).agg(*aggs)

    by_key = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(BLOCK)
    before = ordered.rangeBetween(Window.unboundedPreceding, -1)
    before2 = ordered.rangeBetween(Window.unboundedPreceding, -2)
    just_before = ordered.rangeBetween(-1, -1)
    cols = [*(F.col(k) for k in keys), F.col(BLOCK).alias(GROUP), F.sum("_bn").over(by_key).alias("_n")]
    cols.append(F.count(F.lit(1)).over(by_key).alias("_blocks"))
    for c in fill_cols:
        if halo <= 0:
            carry = F.last(f"_last_{c}", True).over(before)
        else:
            carry = F.coalesce(
                F.last(f"_lastpre_{c}", True).over(just_before),
                F.last(f"_last_{c}", True).over(before2),
            )
        head = F.min_by(F.col(f"_first_{c}"), F.when(F.col(f"_first_{c}").isNotNull(), F.col(BLOCK))).over(by_key)
        cols += [carry.alias(f"_carry_{c}"), head.alias(f"_head_{c}")]
    for c in count_cols:
        cols.append(F.sum(f"_bnn_{c}").over(by_key).alias(f"_nn_{c}"))
    return per_block.select(*cols)


def fill_in_groups(gdf: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str]) -> DataFrame:
    """Forward fill, then backward fill of leading gaps, inside block groups.

    ``gdf`` must carry the ``_carry_<c>`` and ``_head_<c>`` columns of
    :func:`block_summary`.
    """
    running = Window.partitionBy(*keys, GROUP).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    return gdf.select(
        *[
            F.coalesce(F.col(c), F.last(c, True).over(running), F.col(f"_carry_{c}"), F.col(f"_head_{c}")).alias(c)
            if c in cols
            else F.col(c)
            for c in gdf.columns
        ]
    )


def smooth_in_groups(gdf: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str], width: int) -> DataFrame:
    """Centred moving average whose edge rows copy the nearest full-window value.

    For width k the window of row i spans rows i - k//2 .. i + (k-1)//2; it is
    full when all k rows exist.  Rows without a full window take the nearest
    earlier full value, or at the start of the recording the nearest later one.
    """
    before, after = width // 2, (width - 1) // 2
    w = Window.partitionBy(*keys, GROUP).orderBy(seq)
    frame = w.rowsBetween(-before, after)
    rows_in_frame = F.count(F.lit(1)).over(frame)
    full = gdf.select(
        *[
            F.when(rows_in_frame == width, F.avg(c).over(frame)).alias(c) if c in cols else F.col(c)
            for c in gdf.columns
        ]
    )
    back = w.rowsBetween(-after, 0)
    ahead = w.rowsBetween(0, before)
    return full.select(
        *[
            F.coalesce(F.col(c), F.last(c, True).over(back), F.first(c, True).over(ahead)).alias(c)
            if c in cols
            else F.col(c)
            for c in full.columns
        ]
    )


def group_means(gdf: DataFrame, keys: Sequence[str], cols: Sequence[str], seq: str = "seq") -> DataFrame:
    """Recording means of ``cols`` over home rows and its first and last ``seq``, one row per ``(keys, _group)``."""
    part = gdf.where(F.col(HOME)).groupBy(*keys, GROUP).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in cols], *[F.count(c).alias(f"_c_{c}") for c in cols],
        F.min(seq).alias("_lo"), F.max(seq).alias("_hi"),
    )
    by_key = Window.partitionBy(*keys)
    return part.select(
        *keys,
        GROUP,
        F.min("_lo").over(by_key).alias("_first_seq"),
        F.max("_hi").over(by_key).alias("_last_seq"),
        *[(F.sum(f"_s_{c}").over(by_key) / F.sum(f"_c_{c}").over(by_key)).alias(f"_mean_{c}") for c in cols],
    )


def home_rows(gdf: DataFrame) -> DataFrame:
    return gdf.where(F.col(HOME)).drop(GROUP, HOME)


def fill_missing(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    cols: Sequence[str] = SIGNAL_COLUMNS,
    params: SignalParams = DEFAULT_SIGNAL,
) -> DataFrame:
    """Fill gaps per recording: previous non-NULL value, else the first later one.

    A column with no value in a recording stays NULL; values never cross recordings.
    """
    carry = block_summary(df, keys, seq, cols, (), params, halo=0)
    carry = carry.select(*keys, GROUP, *[f"_carry_{c}" for c in cols], *[f"_head_{c}" for c in cols])
    gdf = join_group_table(attach_halo(df, keys, seq, params.block_samples, 0), carry, keys)
    filled = fill_in_groups(gdf, keys, seq, cols)
    return filled.select(*df.columns)


def moving_average(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    cols: Sequence[str] = AXES,
    params: SignalParams = DEFAULT_SIGNAL,
) -> DataFrame:
    """Centred moving average of ``cols`` with edge copying (see :func:`smooth_in_groups`)."""
    width = params.smoothing_width
    # The last row takes the value of the nearest full window, which may lie wholly in the block before.
    halo = width - 1
    gdf = attach_halo(df, keys, seq, params.block_samples, halo)
    return home_rows(smooth_in_groups(gdf, keys, seq, cols, width)).select(*df.columns)
