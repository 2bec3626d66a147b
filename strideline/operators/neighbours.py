"""The nearest rows of other groups by Euclidean distance, found in cells around sampled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "_id long, _other long, distance double"


def _assign(centres: np.ndarray, probes: int):
    """The ``probes`` nearest cells of each row, nearest first."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["_vector"].to_list())
                apart = (centres**2).sum(axis=1) - 2 * x @ centres.T
                yield batch.assign(_cells=list(np.argsort(apart, axis=1, kind="stable")[:, :probes].astype(np.int32)))

    return assign


def _nearest(k: int):
    """For each asking row of a cell, its ``k`` nearest members of another group."""

    def nearest(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(members):
            return pd.DataFrame({"_id": [], "_other": [], "distance": []})
        m, groups, ids = np.stack(members["_vector"].to_list()), members["_group"].to_numpy(), members["_id"].to_numpy()
        out = []
        for part in np.array_split(np.arange(len(asking)), -(-len(asking) // 1024)):
            rows = asking.iloc[part]
            q = np.stack(rows["_vector"].to_list())
            apart = (m**2).sum(axis=1) - 2 * q @ m.T
            apart[rows["_group"].to_numpy()[:, None] == groups[None, :]] = np.inf
            best = np.argpartition(apart, min(k, len(m)) - 1, axis=1)[:, :k]
            asked, place = np.nonzero(np.isfinite(np.take_along_axis(apart, best, axis=1)))
            other = best[asked, place]
            # The product form loses digits of small distances, so those found are measured again.
            distance = np.sqrt(((q[asked] - m[other]) ** 2).sum(axis=1))
            out.append(pd.DataFrame({"_id": rows["_id"].to_numpy()[asked], "_other": ids[other], "distance": distance}))
        return pd.concat(out)

    return nearest


def nearest_in_other_groups(vectors: DataFrame, k: int = 5, probes: int = 16, lot: int = 8192) -> DataFrame:
    """The ``k`` nearest rows of other groups for every row: ``_id``, ``_other``, ``distance`` and ``rank`` from 1.

    ``vectors`` has a unique ``_id`` and a ``_group`` (both long) and ``_vector`` (equally long
    arrays of doubles), and must be stored, as it is read several times.

    As many rows as the square root of their number are centres of cells.  A row is compared
    with the members of its ``probes`` nearest cells, so a near neighbour in a cell further
    away can be missed.  Rows that find fewer than ``k`` neighbours there are compared with
    all cells.  Large cells are cut into lots of about ``lot`` rows on both sides.
    """
    n_cells = max(1, int(np.ceil(np.sqrt(vectors.count()))))
    centres = vectors.orderBy(F.xxhash64("_id")).limit(n_cells).select("_vector").toPandas()["_vector"]
    if not len(centres):
        return vectors.sparkSession.createDataFrame([], FOUND + ", rank int")
    placed = vectors.mapInPandas(_assign(np.stack(centres.to_list()), probes), "_id long, _group long, _vector array<double>, _cells array<int>").checkpoint()
    members = placed.withColumn("_cell", F.col("_cells")[0]).drop("_cells")
    sizes = members.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / lot).alias("_lots"))
    own = F.pmod(F.xxhash64("_id"), F.col("_lots")).alias("_part")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_lots") - 1))

    def search(asking: DataFrame) -> DataFrame:
        left = asking.join(sizes, "_cell").withColumn("_asked", own).withColumn("_part", every)
        right = members.join(sizes, "_cell").withColumn("_part", own).withColumn("_asked", every)
        # New names for the same columns, as both sides come from one table.
        right = right.select(*[F.col(c).alias(c) for c in right.columns])
        keys = ["_cell", "_part", "_asked"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_nearest(k), FOUND)
        rank = F.row_number().over(Window.partitionBy("_id").orderBy("distance", "_other"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = search(placed.select("_id", "_group", "_vector", F.explode("_cells").alias("_cell"))).checkpoint()
    enough = near.where(F.col("rank") == k).select("_id")
    rest = placed.join(enough, "_id", "left_anti").select("_id", "_group", "_vector", F.explode(F.sequence(F.lit(0), F.lit(len(centres) - 1))).alias("_cell"))
    return near.join(enough, "_id", "left_semi").union(search(rest))
