"""Positions and top-k within groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33


def dense_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """0-based position of each row within ``group_cols`` in ``order_cols`` order.

    For few, possibly huge groups (classes, splits).  Rows are range-partitioned
    and sorted on ``(group_cols, order_cols)``, numbered inside each partition,
    and offset by the row counts of the earlier partitions.  The offset table has
    at most one row per partition and group.  ``order_cols`` must order the rows
    of a group totally, so positions do not depend on the input layout.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*(F.col(c) for c in group_cols), *(F.col(c) if isinstance(c, str) else c for c in order_cols)]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    mid = F.monotonically_increasing_id()
    ranged = ranged.withColumn("_mid", mid).withColumn("_pid", F.shiftright("_mid", ROW_BITS))
    # Stored, because a second run of the range partitioning may cut the rows elsewhere.
    ranged = ranged.withColumn("_rip", F.col("_mid") - F.shiftleft("_pid", ROW_BITS)).checkpoint()
    counts = ranged.groupBy("_pid", *group_cols).agg(F.min("_rip").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"),
        "_first",
    )
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group_cols]
    joined = ranged.join(F.broadcast(offsets), cond)
    position = (F.col("_off") + F.col("_rip") - F.col("_first")).alias(out)
    return joined.select(*df.columns, position)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    k: int,
    out: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The ``k`` first rows of each group with their 1-based rank.

    A first pass keeps the top ``k`` of each (group, salt) bucket, so a group with
    very many rows is spread over ``salt_buckets`` tasks; the second pass ranks at
    most ``k * salt_buckets`` candidates per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(salt_buckets))
    ordering = [F.col(c).asc() for c in order_cols]
    first = df.withColumn("_salt", salt)
    first = first.withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*ordering)))
    cand = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = cand.withColumn(out, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*ordering)))
    return ranked.where(F.col(out) <= k)


def rank_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    out: str,
    block: int = 1 << 20,
) -> DataFrame:
    """0-based rank of each row by ``order_col`` within ``keys``, for many groups.

    Rows are cut into blocks of ``block`` consecutive ``order_col`` values; a small
    table of per-block row counts gives each block its offset, and rows are
    numbered inside their block.  No task sees more than one block of one group.
    ``order_col`` values must be unique within a group.
    """
    blk = F.expr(f"`{order_col}` div {int(block)}")
    with_blk = df.withColumn("_blk", blk)
    counts = with_blk.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    joined = with_blk.repartition(*keys, "_blk").join(offsets.hint("shuffle_hash"), [*keys, "_blk"])
    inner = F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col)) - 1
    return joined.withColumn(out, (F.col("_off") + inner).cast("long")).drop("_blk", "_off")
