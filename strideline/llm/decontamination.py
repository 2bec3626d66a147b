"""Benchmark items inside training documents, found by rare word runs and scored by alignment.

Runs of four words that few items hold mark passages in documents.  Each passage is aligned
with the items it shares such a run with (Smith-Waterman over words), so copies with changed,
missing or added words still score high.  Passages that many documents repeat are aligned once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline.llm.common import id_key, join_hot, key_to_id
from strideline.sources.tables import read_table

WORD = re.compile(r"\w+")
# The filter that documents are searched with has at least this many bits per seed.  Each seed
# sets two, by the low and the high half of its hash, so that about one run in 1,000 passes by chance.
FILTER_DENSITY = 64
HALVES = (0, 32)
MATCH, MISMATCH, GAP = 2, -1, -1
MIXER = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words, computed once per word."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def _seeds(words: list[str], n: int, hashes: _WordHashes) -> np.ndarray:
    """A hash for each run of ``n`` words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = (total ^ each[k : k + len(total)]) * MIXER
        total ^= total >> np.uint64(29)
    return total


def _local_alignment(passage: tuple[str, ...], item: tuple[str, ...]) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in the passage."""
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    target = np.array([codes[w] for w in item])
    slope = -GAP * np.arange(len(item) + 1)
    row, best, end = np.zeros(len(item) + 1, np.int64), 0, 0
    for i, word in enumerate(passage):
        step = np.where(target == codes.get(word, -1), MATCH, MISMATCH)
        here = np.maximum(row + GAP, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + step)
        # A gap in the passage carries the best cell to the left on, less the gap's cost.
        row = np.maximum.accumulate(here + slope) - slope
        if (top := int(row.max())) > best:
            best, end = top, i + 1
    return best, end


@lru_cache(maxsize=4096)
def align(passage: tuple[str, ...], item: tuple[str, ...]) -> tuple[float, int, int]:
    """Alignment score as a share of the item's own, and the aligned range [start, end) of the passage."""
    best, end = _local_alignment(passage, item)
    start = end - _local_alignment(passage[:end][::-1], item[::-1])[1]
    return best / (MATCH * len(item)), start, end


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """The bits of all seeds; the filter's size is a power of two and follows their number."""
    bits = 1 << max(16, (FILTER_DENSITY * seeds.count()).bit_length())
    bit = F.explode(F.array(*[F.shiftrightunsigned("_hash", half).bitwiseAND(F.lit(bits - 1)) for half in HALVES])).alias("_bit")
    word = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit").bitwiseAND(F.lit(63)).cast("int"))
    found = seeds.select(bit).groupBy(F.shiftright("_bit", 6).alias("_place")).agg(F.bit_or(word).alias("_word")).toPandas()
    words = np.zeros(bits // 64, np.int64)
    words[found["_place"].to_numpy(np.int64)] = found["_word"].to_numpy(np.int64)
    return words.view(np.uint64)


def _possible(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of the seeds that pass the filter."""
    hits = np.arange(len(seeds))
    for half in HALVES:
        place = seeds[hits] >> np.uint64(half) & np.uint64(64 * len(bits) - 1)
        hits = hits[bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) > 0]
    return hits


def _rare_seeds(placed: DataFrame, seed_words: int, min_score: float, max_items: int) -> DataFrame:
    """The seeds to search for: ``_item`` and ``_hash``, from all runs of all items with their ``_place``.

    A run that more than ``max_items`` items hold does not tell them apart and is left out,
    unless such runs make up so much of an item that a copy of them alone would be a leak.
    """
    held = placed.groupBy("_hash").agg(F.count_distinct("_item").alias("_items")).where(F.col("_items") > max_items).select("_hash", F.lit(True).alias("_common"))
    marked = join_hot(placed, held, ["_hash"], "left").withColumn("_common", F.coalesce("_common", F.lit(False)))
    gap = F.col("_place") - F.lag("_place").over(Window.partitionBy("_item").orderBy("_place"))
    covered = marked.where("_common").select("_item", "_size", F.least(F.coalesce(gap, F.lit(seed_words)), F.lit(seed_words)).alias("_words"))
    mostly = covered.groupBy("_item", "_size").agg(F.sum("_words").alias("_words")).where(F.col("_words") >= min_score * F.col("_size"))
    whole = marked.where("_common").join(mostly.select("_item"), "_item", "left_semi")
    return marked.where("NOT _common").union(whole.select(*marked.columns)).select("_item", "_hash").distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 4,
    min_score: float = 0.5,
    max_items: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents that hold a copy of a benchmark item (``item_id``, ``text``), edited or not.

    Returns one row per document and item: ``id_col``, ``item_id``, ``score`` (1 for an
    exact copy), ``start`` and ``end``, the range of the passage in the document's
    words.  Words are runs of letters and digits, compared without case.

    A copy is found where it keeps at least one run of ``seed_words`` words that at most
    ``max_items`` items hold, however many documents hold the copy or the run.  In an item
    that consists mostly of more common runs, those count too.

    * Missing and empty texts, and items shorter than a seed, match nothing.
    * Items with the same text are all reported; rows that repeat an id count as one
      document or item.  Documents without a match have no row.
    """

    def item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            words = [WORD.findall((t or "").lower()) for t in batch["_text"]]
            yield pd.DataFrame({"_item": batch["_item"], "_size": [len(w) for w in words], "_runs": [_seeds(w, seed_words, hashes).view(np.int64) for w in words]})

    items = benchmark.select(id_key("item_id").alias("_item"), F.col("text").cast("string").alias("_text"))
    seeded = items.mapInPandas(item_seeds, "_item long, _size int, _runs array<long>").checkpoint()
    placed = seeded.select("_item", "_size", F.posexplode("_runs").alias("_place", "_hash"))
    seeds = _rare_seeds(placed, seed_words, min_score, max_items).checkpoint()
    longest = seeded.agg(F.coalesce(F.max("_size"), F.lit(0))).first()[0]
    known = docs.sparkSession.sparkContext.broadcast(_seed_filter(seeds))

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = known.value
        for batch in batches:
            hashes, out = _WordHashes(), []
            for doc, text in zip(batch["_doc"], batch["_text"]):
                words = WORD.findall((text or "").lower())
                found = _seeds(words, seed_words, hashes)
                hits = _possible(found, bits)
                if len(hits):
                    for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * longest) + 1):
                        start = max(0, int(part[0]) - longest)
                        near = " ".join(words[start : int(part[-1]) + seed_words + longest])
                        out.append((doc, start, near, part - start, found[part].view(np.int64)))
            yield pd.DataFrame(out, columns=["_doc", "_start", "_near", "_places", "_hashes"])

    texts = docs.select(id_key(id_col).alias("_doc"), F.col(text_col).cast("string").alias("_text"))
    marked = texts.mapInPandas(passages, "_doc long, _start long, _near string, _places array<long>, _hashes array<long>")
    marked = marked.withColumn("_passage", F.unhex(F.sha2("_near", 256))).checkpoint()
    distinct = marked.select("_passage", "_near", "_places", "_hashes").dropDuplicates(["_passage"])
    hits = distinct.select("_passage", F.inline(F.arrays_zip(F.col("_places").alias("_place"), F.col("_hashes").alias("_hash"))))
    pairs = hits.join(seeds.select("_hash", "_item"), "_hash").groupBy("_passage", "_item").agg(F.min("_place").alias("_from"), F.max("_place").alias("_to"))
    texts_of = items.groupBy("_item").agg(F.min("_text").alias("_text"))
    candidates = pairs.join(distinct.select("_passage", "_near"), "_passage").join(texts_of, "_item")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                item = tuple(WORD.findall(row["_text"].lower()))
                first = max(0, row["_from"] - len(item))
                near = tuple(row["_near"].split(" ")[first : row["_to"] + seed_words + len(item)])
                # The score is at most the share of the item's words that the passage has.
                if sum(map(set(near).__contains__, item)) < min_score * len(item):
                    continue
                share, start, end = align(near, item)
                if share >= min_score:
                    out.append((row["_passage"], row["_item"], share, first + start, first + end))
            yield pd.DataFrame(out, columns=["_passage", "_item", "score", "_begin", "_end"])

    scored = candidates.mapInPandas(score, "_passage binary, _item long, score double, _begin long, _end long")
    found = join_hot(marked.select("_passage", "_doc", "_start"), scored, ["_passage"])
    found = found.select("_doc", "_item", "score", (F.col("_start") + F.col("_begin")).alias("start"), (F.col("_start") + F.col("_end")).alias("end"))
    best = found.groupBy("_doc", "_item").agg(F.max(F.struct("score", (-F.col("start")).alias("_back"), "end")).alias("_best"))
    return best.select(
        key_to_id("_doc", id_col), key_to_id("_item", "item_id"), "_best.score", (-F.col("_best._back")).alias("start"), F.col("_best.end").alias("end")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
