"""Mixing sources to target weights with a low-discrepancy schedule, with built-in functions only.

The words of each source, its documents in shuffled order, are cut into blocks of
equal size, smaller ones for a small source, which gets more slots in return.  The mix is a sequence of slots of one block each.  Slot ``i`` has the
point ``frac(i / golden ratio)``; the source whose share of the unit interval
holds the point fills the slot.  Such points are spread evenly at every length,
so each stretch of the mix has nearly the target shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline.llm.common import count_words, join_hot
from strideline.sources.tables import read_table

# Slot points are multiples of 1 / 2**31; the step is 2**31 over the golden ratio, made odd.
GRID = 1 << 31
GOLDEN_STEP = 1327217885
CELLS = 1024
# A source has at least about this many blocks, as far as its words go.
LEAST_BLOCKS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Target size per source from a table of ``_source``, ``source`` and ``source_size``.

    Sources ordered by name, a missing one last, take the weights in turn and
    share the total.  A target stops at ``max_repeats`` times its source's size and
    the rest is shared again by weight: each target is the smaller of that cap and
    ``level * weight``.  With sources ordered by cap over weight, the level is the
    largest share per weight left after capping any number of the first ones.
    The windows here see one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    named = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
    named = named.withColumn("_cap", F.col("source_size") * float(max_repeats))
    before = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = F.max("_level").over(everything)
    levels = named.withColumn("_level", left / weight_left).withColumn("_level", level)
    return levels.select("_source", "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))


def _running_start(rows: DataFrame, bucket: Column, order: list[str], value: str, out: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of a row's source.

    ``bucket`` cuts a source into ranges of the order.  Sums per bucket give each
    range its start, so that no task has to see a whole source.
    """
    cut = rows.withColumn("_range", bucket)
    sums = cut.groupBy("_source", "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.join(starts, ["_source", "_range"])
    return placed.withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_range", "_start")


def source_schedule(targets: DataFrame, max_repeats: int) -> DataFrame:
    """``_source``, ``_block`` and how many slots of the mix take that block (``_times``)."""
    wanted = F.col("target") / F.col("_width")
    upto = F.sum(wanted).over(Window.orderBy("_source"))
    whole = F.sum(wanted).over(Window.partitionBy(F.lit(1)))
    total = targets.where("target > 0").agg(F.coalesce(F.sum(wanted), F.lit(0.0))).first()[0]
    shares = targets.where("target > 0").select(
        "_source",
        F.ceil(F.col("source_size") / F.col("_width")).alias("_blocks"),
        F.round((upto - wanted) / whole * GRID).cast("long").alias("_from"),
        F.round(upto / whole * GRID).cast("long").alias("_to"),
    )
    width = GRID // CELLS
    cells = shares.where("_to > _from").withColumn("_cell", F.explode(F.sequence(F.expr(f"_from div {width}"), F.expr(f"(_to - 1) div {width}"))))
    slots = targets.sparkSession.range(round(total)).withColumn("_point", F.col("id") % GRID * GOLDEN_STEP % GRID)
    filled = slots.withColumn("_cell", F.expr(f"_point div {width}")).join(cells, "_cell").where("_point >= _from AND _point < _to")
    ranked = _running_start(filled.select("_source", "_blocks", "id", F.lit(1).alias("_one")), F.expr("id div 65536"), ["id"], "_one", "_rank")
    taken = ranked.where(F.col("_rank") < F.col("_blocks") * max_repeats)
    return taken.groupBy("_source", (F.col("_rank") % F.col("_blocks")).alias("_block")).agg(F.count(F.lit(1)).alias("_times"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 128,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """How many words of each document a mix of the given size and weights takes.

    Returns one row per input row: ``id_col``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words its source should give, see
    :func:`source_targets`) and ``taken`` (words taken, repeats counted, at most
    ``max_repeats`` times the size).  A source misses its target by a few blocks
    at most.  The same rows give the same mix, however they are stored.

    * A missing text has size 0; such documents are never taken.
    * Documents without a source form one of their own.
    * Repeated rows are documents of their own.  ``row_col`` may name a stored key that
      tells them apart, a long per row, which is returned too.  Other columns are ignored.
    """
    rows = docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("_row"),
        F.col(id_col).alias("_id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
        count_words(F.col(text_col).cast("string")).alias("size"),
    ).checkpoint()
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    width = F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    targets = source_targets(sizes, weights, max_repeats).withColumn("_width", width)
    times = source_schedule(targets, max_repeats)
    shuffled = join_hot(rows, targets.select("_source", "_width"), ["_source"]).withColumn("_order", F.xxhash64(F.lit(seed), "_id"))
    placed = _running_start(shuffled, F.expr("shiftright(_order, 52)"), ["_order", "_id", "size"], "size", "_begin")
    end = F.col("_begin") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.expr("_begin div _width"), F.expr("(_begin + size - 1) div _width")))
    pieces = placed.withColumn("_end", end).select("*", F.explode_outer(blocks).alias("_block"))
    overlap = F.least("_end", (F.col("_block") + 1) * F.col("_width")) - F.greatest("_begin", F.col("_block") * F.col("_width"))
    used = pieces.join(times, ["_source", "_block"], "left").groupBy("_row", "_id", "source", "_source", "size").agg(
        F.coalesce(F.sum(overlap * F.col("_times")), F.lit(0)).alias("taken")
    )
    key = [F.col("_row").alias(row_col)] if row_col else []
    return join_hot(used, targets, ["_source"]).select(*key, F.col("_id").alias(id_col), "source", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source")
