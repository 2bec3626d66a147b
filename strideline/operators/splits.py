"""Reproducible shuffles and the stratified train/validation/test split by recording."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideline.config import DEFAULT_SPLIT, SplitParams
from strideline.operators.ranking import dense_positions


def shuffle_key(seed: int, cols: Sequence[str]):
    """A pseudo-random sort key from a seed and the row's identifying columns.

    It depends only on the values, so the order is the same on any cluster layout.
    """
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def seeded_shuffle(
    df: DataFrame,
    id_cols: Sequence[str] = ("member", "recording"),
    seed: int = 42,
    scope: str = "per_label",
    label_col: str = "label",
    out: str = "position",
) -> DataFrame:
    """Position 0..n-1 of each row within its scope group in a seeded pseudo-random order.

    ``scope`` is 'per_label' (one order per class) or 'all'.
    """
    if scope not in ("per_label", "all"):
        raise ValueError("scope must be 'per_label' or 'all'")
    groups = [label_col] if scope == "per_label" else []
    keyed = df.withColumn("_shuffle", shuffle_key(seed, id_cols))
    ranked = dense_positions(keyed, groups, ["_shuffle", *id_cols], out=out)
    return ranked.drop("_shuffle")


def stratified_split(
    labelled: DataFrame,
    id_cols: Sequence[str] = ("member", "recording"),
    params: SplitParams = DEFAULT_SPLIT,
    label_col: str = "label",
) -> DataFrame:
    """Split labelled recordings 80/10/10 within each class by their shuffled rank.

    Rank r of a class of n goes to train when r < floor(0.8 n), to val when
    r < floor(0.9 n), else to test.  Returns the input columns plus ``position``
    and ``split``.
    """
    ranked = seeded_shuffle(labelled, id_cols, params.seed, "per_label", label_col)
    sizes = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    joined = ranked.join(F.broadcast(sizes), label_col)
    train_end = F.floor(F.lit(params.train_end) * F.col("_n"))
    val_end = F.floor(F.lit(params.val_end) * F.col("_n"))
    split = (
        F.when(F.col("position") < train_end, F.lit("train"))
        .when(F.col("position") < val_end, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return joined.withColumn("split", split).drop("_n")


def combine_splits(split_df: DataFrame, label_col: str = "label") -> DataFrame:
    """One list per split: walking recordings first in shuffled order, then jumping ones."""
    # A class's positions in a split are consecutive, so its place follows from the counts of the classes before it.
    parts = split_df.groupBy("split", label_col).agg(F.min("position").alias("_low"), F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy("split").orderBy(label_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("split", label_col, (F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_low")).alias("_shift"))
    placed = split_df.join(F.broadcast(starts), ["split", label_col])
    return placed.select(*split_df.columns, (F.col("position") + F.col("_shift")).alias("list_position"))
