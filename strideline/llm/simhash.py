"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A document's fingerprint has 64 bits; each is the majority vote of that bit over
the hashes of its word shingles, so texts that share most shingles differ in few
bits.  Fingerprints are cut into blocks such that any two close ones agree on
several blocks.  Joining on those finds the close pairs, whose Hamming distance
is then checked, and linked documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import WordRuns, id_key, join_hot, key_to_id, runs_by_key, word_bytes
from strideline.llm.components import connected_components
from strideline.sources.tables import read_table

HASH_SEED = 42
SLICE = 1 << 16


def _hash(shingle: bytes) -> bytes:
    return xxhash.xxh64_digest(shingle, HASH_SEED)


def signature(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = [w.lower() for w in word_bytes(text)]
    if not words:
        return 0
    runs, width = WordRuns(words), min(shingle_words, len(words))
    n = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, n, SLICE):
        hashes = runs.digests(np.arange(start, min(n, start + SLICE)), width, _hash)
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_id`` and ``_fp`` (both long) of every row; ``_id`` is the non-null form of the id."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["_fp"] = np.array([signature(t, shingle_words) for t in batch.pop("_text")], np.int64)
            yield batch

    rows = docs.select(id_key(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInPandas(sign, "_id long, _fp long")


def _block_masks(blocks: int, shared: int) -> list[int]:
    """Signed masks that keep ``shared`` of ``blocks`` nearly equal parts of 64 bits."""
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:])]
    return [m - (1 << 64) if (m := sum(chosen)) >> 63 else m for chosen in combinations(parts, shared)]


def _stars(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Group distinct fingerprints by links within ``max_distance`` bits: (its smallest, member)."""
    # Counting bits needs unsigned numbers: of signed ones NumPy takes the absolute value.
    found, rest = [], np.sort(values).view(np.uint64)
    while len(rest) > 1:
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            close = np.bitwise_count(rest ^ reached.pop()) <= max_distance
            if close.any():
                found += [(root, x) for x in rest[close]]
                reached.extend(rest[close])
                rest = rest[~close]
    return np.array(found, np.uint64).reshape(-1, 2).view(np.int64)


def fingerprint_links(distinct: DataFrame, max_distance: int = 3, shared_blocks: int = 2, cell: int = 8192) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one row per fingerprint in ``_fp``.  With ``max_distance +
    shared_blocks`` blocks, any close pair agrees on ``shared_blocks`` of them.
    Inside a bucket of fingerprints that agree, the edges are a spanning star per
    group instead of all pairs.  A bucket above ``cell`` rows is cut into parts
    and every two parts meet in a task of their own, so no task holds more than
    two parts and no pair is missed.
    """
    masks = _block_masks(max_distance + shared_blocks, shared_blocks)
    keys = [F.struct(F.lit(i).alias("_mask"), F.col("_fp").bitwiseAND(F.lit(m)).alias("_key")) for i, m in enumerate(masks)]
    keyed = distinct.select("_fp", F.inline(F.array(*keys)))
    shared = keyed.groupBy("_mask", "_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / cell).cast("int")
    members = join_hot(keyed, shared, ["_mask", "_key"]).withColumn("_parts", parts)
    members = members.withColumn("_part", F.pmod(F.xxhash64("_fp"), F.col("_parts")).cast("int"))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    cells = members.select("_mask", "_key", F.least("_part", "_other").alias("_lo"), F.greatest("_part", "_other").alias("_hi"), "_fp")
    bucket = ["_mask", "_key", "_lo", "_hi"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for run in runs_by_key(batches, bucket):
            found.append(_stars(run["_fp"].to_numpy(), max_distance))
            size += len(found[-1])
            if size > SLICE:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])
                found, size = [], 0
        if size:
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return cells.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(link, "a long, b long")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest id reachable over links of at most ``max_distance`` differing bits,
    the document's own included.  Other input columns are ignored.

    * A missing text counts as empty.  Texts without words have fingerprint 0 and
      link like any other.  Texts with fewer words than a shingle hash as a whole.
    * Rows that repeat an id each get a row; a missing id stays missing and sorts
      before all others.
    * Exact copies share a fingerprint and take part in the search once.
    """
    signed = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = signed.groupBy("_fp").agg(F.min("_id").alias("_first"))
    roots = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "_fp")
    linked = distinct.join(roots, "_fp", "left").withColumn("_root", F.coalesce("root", "_fp")).drop("root")
    smallest = linked.groupBy("_root").agg(F.min("_first").alias("_component"))
    groups = join_hot(linked, smallest, ["_root"]).select("_fp", "_component")
    return join_hot(signed, groups, ["_fp"]).select(
        key_to_id("_id", id_col),
        F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"),
        key_to_id("_component", "component_id"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
