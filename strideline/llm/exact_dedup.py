"""Exact duplicates by content-defined chunk recipes, with built-in functions only.

A text is cut into chunks where its own content says so, and each chunk travels
as a digest.  Equal chunks get one identifier, and a document becomes its recipe:
the ordered list of identifiers.  Documents are equal when their recipes are, so
long texts are never shuffled, however often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import join_hot, lower_ascii
from strideline.sources.tables import read_table

# A chunk ends after two letters at the start of a word that few words begin with, once it
# has 1,024 characters; text without such a place is cut at 8,192.
CHUNK_PATTERN = r"(?s).{1022,8190}?[ \n][aeiou][dlrst]|.{1,8192}"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None) -> DataFrame:
    """Group texts that are identical once A-Z are lower-cased; the largest id of a group stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (the id that stays),
    ``group_size`` (rows in the group), ``kept`` and the ``carry`` columns, which
    are expressions over ``_text``, the normalised text.  They are computed where
    the text is read.  Other input columns are ignored.

    * A missing text counts as empty, and all empty texts form one group.
    * Rows that repeat an id and a text are separate rows of one group, of which
      exactly one is kept.  A missing id is smaller than any other.
    """
    carry = carry or {}
    texts = docs.select(F.col(id_col).alias("_id"), lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("_text"))
    chunks = F.transform(F.regexp_extract_all("_text", F.lit(CHUNK_PATTERN), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256)))
    recipes = texts.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct("_id", *[c.alias(n) for n, c in carry.items()]).alias("_doc"),
        chunks.alias("_chunks"),
    )
    # The first piece of a document carries its id and columns; an empty text has one piece without a digest.
    pieces = recipes.select("_row", "_doc", F.posexplode_outer("_chunks").alias("_pos", "_digest"))
    pieces = pieces.select("_row", F.coalesce("_pos", F.lit(0)).alias("_pos"), F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("_doc")).alias("_doc"), F.coalesce("_digest", F.lit(b"")).alias("_digest"))
    pieces = pieces.checkpoint()
    # A chunk's identifier is the place where it was first seen.
    identifiers = pieces.groupBy("_digest").agg(F.min(F.struct("_row", "_pos")).alias("_chunk"))
    named = join_hot(pieces, identifiers, ["_digest"])
    recipe = F.sort_array(F.collect_list(F.struct("_pos", "_chunk")))
    lists = named.groupBy("_row").agg(F.max("_doc").alias("_doc"), F.transform(recipe, lambda x: x["_chunk"]).alias("_recipe"))
    groups = lists.groupBy("_recipe").agg(F.max(F.struct("_doc._id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size"))
    return join_hot(lists, groups, ["_recipe"]).select(
        F.col("_doc._id").alias(id_col),
        F.col("_keep._id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_keep._row")).alias("kept"),
        *[F.col(f"_doc.{n}") for n in carry],
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate groups over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), carry={"text_sha256": F.sha2("_text", 256)})
