"""A Merkle manifest of a dataset: one digest for everything, and a proof for every row.

Rows are hashed, and runs of sixteen digests are hashed again until one digest is left for
each group of rows, and then one for all groups.  Each run is a stored node that names its
parent.  To check a copy, a recursive query climbs from the rows to the root: it collects
the digests beside the path and folds them into the digest of the row as received.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import join_hot
from strideline.operators.ranking import dense_positions

FAN = 16
# The tree over the groups; those of the groups have an empty name (no group) or one that begins with "=".
TOP = "*"

# The rows of a run climb together, as they share everything above it: ``folded`` has a digest for
# each of them, and ``beside`` gathers the siblings of the path.  Both travel as bytes.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT r.start, X'' AS beside, n.parent, n.slot,
         transform(r.members, m -> unhex(if(n.node IS NULL, m.received,
           sha2(concat(left(n.run, 64 * m.slot), m.received, substr(n.run, 64 * m.slot + 65)), 256)))) AS folded
  FROM {runs} r LEFT JOIN {nodes} n ON n.node = r.start
  UNION ALL
  SELECT c.start, concat(c.beside, unhex(left(n.run, 64 * c.slot)), unhex(substr(n.run, 64 * c.slot + 65))), n.parent, n.slot,
         transform(c.folded, f -> unhex(sha2(concat(left(n.run, 64 * c.slot), lower(hex(f)), substr(n.run, 64 * c.slot + 65)), 256)))
  FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT start, folded, beside FROM climb WHERE parent IS NULL
"""


@dataclass
class Manifest:
    """The stored levels of a dataset.

    ``leaves``: ``row`` (the columns asked for), ``tree``, ``leaf``, ``received``, ``parent``, ``slot``.
    ``nodes``: ``node``, ``parent``, ``slot``, ``run`` (its children's digests, end to end), ``digest``.
    ``subroots``: ``tree`` and ``digest`` of each group.  ``root``: the digest of everything, or none.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes, or ``-`` where it is missing."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _node_name(level: Column, place: Column) -> Column:
    return F.concat_ws("/", level.cast("string"), place.cast("string"), "tree")


def _linked(items: DataFrame) -> DataFrame:
    """Items with their parent in their own tree (none for the last one) and their slot in its run."""
    parent = _node_name(F.col("level") + 1, F.expr(f"place div {FAN}"))
    return items.select("*", F.when(F.col("remain") > 1, parent).alias("parent"), (F.col("place") % FAN).cast("int").alias("slot"))


def _grow_trees(items: DataFrame) -> DataFrame:
    """All nodes above some items (``tree``, ``place``, ``remain`` items on their level, ``digest``)."""
    tallest = items.agg(F.coalesce(F.max("remain"), F.lit(0))).first()[0]
    level, levels = items.select("tree", "place", "remain", "digest"), []
    while tallest > 1:
        tallest = -(-tallest // FAN)
        children = F.sort_array(F.collect_list(F.struct("place", "digest")))
        runs = level.where("remain > 1").groupBy("tree", "remain", F.expr(f"place div {FAN}").alias("_up")).agg(F.array_join(F.transform(children, lambda c: c["digest"]), "").alias("run"))
        named = runs.select("tree", F.col("_up").alias("place"), F.expr(f"(remain + {FAN - 1}) div {FAN}").alias("remain"), F.lit(len(levels) + 1).alias("level"), "run", F.sha2("run", 256).alias("digest"))
        level = named.checkpoint()
        levels.append(level)
    if not levels:
        return level.select("*", F.lit(0).alias("level"), F.lit("").alias("run")).limit(0)
    return reduce(DataFrame.union, levels)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "source",
    received: dict[str, Column] | None = None,
) -> Manifest:
    """Hash all rows and build a tree per group in the order of ids, and one over the groups.

    ``received`` holds columns as they stand in a copy to be checked; by default they are
    as in ``docs``.

    * Rows without a group form one that comes first.  Missing ids come first; rows that
      repeat an id follow each other by their digests.
    * A group of one row has that row's digest as its root, and so has a dataset of one group.
      An empty dataset has no root.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaf, copy = row_digest([F.col(c) for c in columns]), row_digest([received.get(c, F.col(c)) for c in columns])
    hashed = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), copy.alias("received")).checkpoint()
    sizes = hashed.groupBy("tree").agg(F.count(F.lit(1)).alias("remain"))
    leaves = join_hot(dense_positions(hashed, ["tree"], ["id", "digest", "received"], "place"), sizes, ["tree"]).withColumn("level", F.lit(0)).checkpoint()
    nodes = _grow_trees(leaves)

    # What remains of each group is an item of the tree over the groups.
    last = leaves.select("tree", "remain", "digest").union(nodes.select("tree", "remain", "digest")).where("remain = 1").select("tree", "digest")
    subroots = dense_positions(last, [], ["tree"], "place").checkpoint()
    groups = subroots.select(F.col("tree").alias("_group"), F.lit(TOP).alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("remain"), "digest", F.lit(0).alias("level"))
    above = _grow_trees(groups)
    upward = _linked(groups).select(F.col("_group").alias("tree"), "parent", "slot")

    def placed(items: DataFrame) -> DataFrame:
        inner = _linked(items)
        return inner.where("remain > 1").unionByName(inner.where("remain = 1").drop("parent", "slot").join(upward, "tree"))

    name = _node_name(F.col("level"), F.col("place")).alias("node")
    stored = placed(nodes).select(name, "parent", "slot", "run", "digest").union(_linked(above).select(name, "parent", "slot", "run", "digest")).checkpoint()
    top = groups.select("remain", "digest").union(above.select("remain", "digest")).where("remain = 1").first()
    return Manifest(placed(leaves).select("id", "tree", F.col("digest").alias("leaf"), "received", "parent", "slot"), stored, subroots.select("tree", "digest"), top and top["digest"])


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Lift Spark's default limit on the rows of a recursive query, and put it back."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def verify_rows(manifest: Manifest, id_col: str = "doc_id") -> DataFrame:
    """Check every row as received against the root.

    Returns per row ``id_col``, ``leaf``, ``subroot`` (of its group), ``root``, ``siblings`` (the
    digests of its proof, end to end, from the lowest run up), ``folded_root`` and ``verified``.
    A lone row has no siblings.
    """
    spark = manifest.nodes.sparkSession
    member = F.struct("slot", "received", "id", "tree", "leaf")
    # A lone row has no parent and starts at the root.
    runs = manifest.leaves.groupBy(F.coalesce("parent", F.lit("")).alias("start")).agg(F.sort_array(F.collect_list(member)).alias("members")).checkpoint()
    with _unlimited_recursion(spark):
        climbed = spark.sql(CLIMB_SQL, runs=runs, nodes=manifest.nodes).checkpoint()
    first = manifest.nodes.select(F.col("node").alias("start"), "run")
    joined = runs.join(climbed, "start").join(first, "start", "left")
    rows = joined.select("run", F.lower(F.hex("beside")).alias("beside"), F.inline(F.arrays_zip("members", "folded")))
    siblings = F.concat(F.coalesce(F.expr("concat(left(run, 64 * members.slot), substr(run, 64 * members.slot + 65))"), F.lit("")), F.col("beside"))
    named = rows.select("members.id", "members.tree", "members.leaf", siblings.alias("siblings"), F.lower(F.hex("folded")).alias("folded_root"))
    named = join_hot(named, manifest.subroots.withColumnRenamed("digest", "subroot"), ["tree"])
    root = F.lit(manifest.root).cast("string")
    return named.select(F.col("id").alias(id_col), "leaf", "subroot", root.alias("root"), "siblings", "folded_root", (F.col("folded_root") == root).alias("verified"))


def verify_documents(docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Proofs of all documents and whether each row of a copy belongs to them, with the proof as a digest."""
    checked = verify_rows(build_manifest(docs, received=received))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified")
