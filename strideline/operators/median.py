"""Exact medians per group for groups of any size.

A sketch of each group gives two values that surely enclose the median.  The values
between them are few; only they are sorted, and the rest below is counted.  Sketches
and counts combine before the shuffle, and the enclosing values, one row per group, are
broadcast, so no step moves or collects a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], cols: Sequence[str], accuracy: int = 2000) -> DataFrame:
    """One row per group with ``<c>_median`` for each column (NULL when all values are NULL).

    About 4 / ``accuracy`` of a group's values are sorted.
    """
    # A sketched rank is off by at most 1 / accuracy of the group, so twice that encloses the middle.
    around = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    bounds = df.groupBy(*keys).agg(
        *[F.struct(F.percentile_approx(F.col(c).cast("double"), around, accuracy).alias("range"), F.count(c).alias("total")).alias(f"_{c}") for c in cols]
    )
    channels = [F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("v"), F.col(f"_{c}.range").alias("range"), F.col(f"_{c}.total").alias("total")) for c in cols]
    values = df.select(*keys, *cols).join(F.broadcast(bounds), list(keys)).select(*keys, F.inline(F.array(*channels)))
    # All values below the range count as one that comes first.
    middle = F.when(F.col("v") >= F.col("range")[0], F.col("v")).alias("v")
    group = [*keys, "channel"]
    counted = values.where(F.col("v") <= F.col("range")[1]).groupBy(*group, "total", middle).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("upto", upto)
    holds = lambda rank: F.max(F.when((F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto")), F.col("v")))
    median = (holds(F.expr("(total - 1) div 2")) + holds(F.expr("total div 2"))) / 2
    medians = ranked.groupBy(*group).agg(median.alias("median")).groupBy(*keys).pivot("channel", list(cols)).agg(F.first("median"))
    return bounds.select(*keys).join(medians, list(keys), "left").select(*keys, *[F.col(c).alias(f"{c}_median") for c in cols])
