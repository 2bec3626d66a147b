"""Stretches of samples that different series share, at any offset.

Samples become 64-bit codes, kept in strips.  Anchors are picked by content: of every run of
neighbouring code windows the one with the smallest hash.  Two series that share a long
stretch therefore pick the same anchors in it.  Equal anchors give candidate offsets, and
the strips are compared code by code at each of them, across strip borders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def anchors(codes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of windows such that any two equal stretches of ``shortest`` codes share one.

    Windows of a single repeated code are left out; a stretch that holds such windows
    only is flat.  Hashes are rolling sums modulo 2^64.
    """
    width = shortest // 2
    n = len(codes) - width + 1
    if len(codes) < shortest:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    sums[1:] = np.cumsum(codes.view(np.uint64) * _powers(MULTIPLIER, len(codes)))
    hashes = (sums[width:] - sums[:n]) * _powers(INVERSE, n)
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(MULTIPLIER)
    changes = np.concatenate([[0], np.cumsum(codes[1:] != codes[:-1])])
    flat = changes[width - 1 :] == changes[:n]
    # 52 bits, so that they stay exact in floating point; flat windows come last.
    order = pd.Series(np.where(flat, 2.0**53, (hashes >> np.uint64(12)).astype(float)))
    reach = shortest - width + 1
    least = order.rolling(reach).min()
    # The windows that a place belongs to end at it or behind it.
    highest = least[::-1].rolling(reach, min_periods=1).max()[::-1]
    places = np.flatnonzero((order == highest) & ~flat)
    return places, hashes[places].view(np.int64)


def equal_runs(a: np.ndarray, b: np.ndarray, shortest: int) -> list[tuple[int, int, bool, int]]:
    """Runs of equal codes: start, end, whether they hold different codes, and their last code.

    Runs inside are left out where they are short or flat; those at either end may go on.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], a == b, [0]])))
    starts, ends = edges[::2], edges[1::2]
    changes = np.concatenate([[0], np.cumsum(a[1:] != a[:-1])]) if len(a) else np.zeros(1)
    varied = changes[ends - 1] > changes[starts]
    keep = (starts == 0) | (ends == len(a)) | (varied & (ends - starts >= shortest))
    return [(int(s), int(e), bool(v), int(a[s]), int(a[e - 1])) for s, e, v in zip(starts[keep], ends[keep], varied[keep])]


def _longest(runs: pd.DataFrame, shortest: int) -> int:
    """The longest varied run after joining those that touch; 0 if none is long enough."""
    best, start, end, varied, last = 0, None, None, False, None
    for r in runs.sort_values("start").itertuples(index=False):
        if r.start == end:
            varied, end = varied or r.varied or r.first != last, r.end
        else:
            start, end, varied = r.start, r.end, r.varied
        last = r.last
        if varied and end - start >= shortest:
            best = max(best, end - start)
    return best


def _strips(samples: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str], margin: int, size: int) -> DataFrame:
    """``_codes`` of every strip as bytes, with ``margin`` codes of its neighbours on both sides.

    Places without a sample get codes that equal no other.
    """
    # NULL and 0 hash alike, so the columns that are NULL are part of the code.
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in values])
    code = F.xxhash64(missing, *[F.col(c) for c in values])
    near = F.array_distinct(F.transform(F.array(F.lit(-margin), F.lit(0), F.lit(margin)), lambda d: F.floor((F.col(order_col) + d) / size)))
    rows = samples.select(*keys, F.col(order_col).alias("_seq"), code.alias("_code"), F.explode(near).alias("_strip")).where("_strip >= 0")
    grouped = rows.groupBy(*keys, "_strip").agg(F.sort_array(F.collect_list(F.struct("_seq", "_code"))).alias("_rows"))
    split = grouped.select(*keys, "_strip", F.col("_rows._seq").alias("_seqs"), F.col("_rows._code").alias("_codes"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng()
        for batch in batches:
            packed, first, home = [], [], []
            for strip, seqs, codes in zip(batch["_strip"], batch.pop("_seqs"), batch["_codes"]):
                row = random.integers(-(2**63), 2**63 - 1, seqs[-1] - seqs[0] + 1)
                row[seqs - seqs[0]] = codes
                packed.append(row.tobytes())
                first.append(seqs[0])
                home.append(bool(seqs[-1] >= strip * size and seqs[0] < (strip + 1) * size))
            yield batch.assign(_codes=packed, _first=first)[home]

    return split.mapInPandas(pack, T.StructType([*split.select(*keys, "_strip").schema, T.StructField("_codes", T.BinaryType()), T.StructField("_first", T.LongType())]))


def _home(size: int, strip: int, first: int, codes: bytes) -> tuple[int, np.ndarray]:
    """The codes of a strip without its margins, and the place of the first."""
    row = np.frombuffer(codes, np.int64)
    start = max(first, strip * size)
    return start, row[start - first : max(0, (strip + 1) * size - first)]


def _mark(shortest: int, size: int):
    """A row per anchor of each strip."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for series, strip, first, codes in zip(batch["_series"], batch["_strip"], batch["_first"], batch["_codes"]):
                places, hashes = anchors(np.frombuffer(codes, np.int64), shortest)
                home = (places + first) // size == strip
                yield pd.DataFrame({"_series": series, "_hash": hashes[home], "_at": places[home] + first})

    return mark


def _compare(shortest: int, size: int):
    """The equal runs of two strips that face each other at some offset."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, found = [], []
            columns = ["_strip", "_first_a", "_codes_a", "_strip_b", "_first_b", "_codes_b", "_shift"]
            for k, (strip, first_a, codes_a, strip_b, first_b, codes_b, shift) in enumerate(zip(*[batch[c] for c in columns])):
                at, a = _home(size, strip, first_a, codes_a)
                at_b, b = _home(size, strip_b, first_b, codes_b)
                at_b += shift
                start, end = max(at, at_b), min(at + len(a), at_b + len(b))
                if start < end:
                    runs = equal_runs(a[start - at : end - at], b[start - at_b : end - at_b], shortest)
                    found += [(start + s, start + e, *rest) for s, e, *rest in runs]
                    rows += [k] * len(runs)
            pairs = batch[["_a", "_b", "_shift"]].iloc[rows].reset_index(drop=True)
            yield pd.concat([pairs, pd.DataFrame(found, columns=["start", "end", "varied", "first", "last"])], axis=1)

    return compare


def shared_stretches(samples: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str], shortest: int = 500, strip: int = 1 << 14) -> DataFrame:
    """Pairs of series that share a stretch of at least ``shortest`` samples which are not all equal.

    Returns the ``keys`` of both series with the endings ``_a`` (the smaller) and ``_b``, and
    ``shared``, the length of the longest such stretch.  Samples are equal when all ``values``
    are, NULL equal to NULL; ``order_col`` numbers them, and a stretch has no gaps.

    Equal series take part once and are paired at the end.  Tasks work on strips of ``strip``
    samples, however long a series is.
    """
    strips = _strips(samples, keys, order_col, values, shortest, strip).withColumn("_series", F.to_json(F.struct(*keys))).drop(*keys).checkpoint()
    whole = F.sort_array(F.collect_list(F.struct("_strip", "_first", F.sha2("_codes", 256))))
    groups = strips.groupBy("_series").agg(F.sha2(F.to_json(whole), 256).alias("_whole"))
    members = groups.select("_series", F.min("_series").over(Window.partitionBy("_whole")).alias("_group")).checkpoint()
    kept = strips.join(members.where("_series = _group").select("_series"), "_series")

    marks = kept.mapInPandas(_mark(shortest, strip), "_series string, _hash long, _at long").checkpoint()
    left, right = (marks.select("_hash", F.col("_series").alias(f"_{x}"), F.col("_at").alias(f"_at_{x}")) for x in "ab")
    offsets = left.join(right, "_hash").where("_a < _b").select("_a", "_b", (F.col("_at_a") - F.col("_at_b")).alias("_shift")).distinct()
    # A group of equal series is compared with itself, which shows how much its members share.
    repeated = members.where("_series > _group").select(F.col("_group").alias("_a"), F.col("_group").alias("_b"), F.lit(0).cast("long").alias("_shift")).distinct()
    offsets = offsets.union(repeated).checkpoint()

    first = kept.select(F.col("_series").alias("_a"), "_strip", F.col("_first").alias("_first_a"), F.col("_codes").alias("_codes_a"))
    second = kept.select(F.col("_series").alias("_b"), F.col("_strip").alias("_strip_b"), F.col("_first").alias("_first_b"), F.col("_codes").alias("_codes_b"))
    places = offsets.join(kept.select(F.col("_series").alias("_a"), "_strip"), "_a")
    across = F.floor((F.col("_strip") * strip - F.col("_shift")) / strip)
    places = places.withColumn("_strip_b", F.explode(F.array(across, across + 1)))
    facing = places.join(second, ["_b", "_strip_b"]).join(first, ["_a", "_strip"])
    runs = facing.mapInPandas(_compare(shortest, strip), "_a string, _b string, _shift long, start long, end long, varied boolean, first long, last long")

    def join_runs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1)[["_a", "_b"]].assign(shared=_longest(rows, shortest))

    joined = runs.groupBy("_a", "_b", "_shift").applyInPandas(join_runs, "_a string, _b string, shared long")
    longest = joined.groupBy("_a", "_b").agg(F.max("shared").alias("shared")).where("shared > 0")
    named = F.from_json("_series", samples.select(*keys).schema)
    of = lambda x: members.select(F.col("_group").alias(f"_{x}"), named.alias(f"_own_{x}"))
    pairs = longest.join(of("a"), "_a").join(of("b"), "_b").where("_a <> _b OR _own_a < _own_b")
    ordered = pairs.select(F.least("_own_a", "_own_b").alias("_a"), F.greatest("_own_a", "_own_b").alias("_b"), "shared")
    return ordered.select(*[F.col(f"_{x}.{k}").alias(f"{k}_{x}") for x in "ab" for k in keys], "shared")
