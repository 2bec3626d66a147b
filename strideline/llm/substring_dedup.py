"""Removal of passages that repeat earlier ones, found by difference-cover anchors.

A passage of ``window`` words is removed where the same words also start earlier
in the corpus.  Comparing all windows would move a hash per word, so a first pass
hashes short anchors at cover positions only: those whose index modulo 13 is in
{0, 1, 3, 9}.  Every residue is a difference of two of these, so any two equal
windows share an anchor at the same offset.  Only windows around an anchor that
occurs more than once are then extended to full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import WordRuns, id_key, key_to_id, word_bytes
from strideline.sources.tables import read_table

# A perfect difference set: each residue modulo the period is a difference of two members.
PERIOD = 13
COVER = (0, 1, 3, 9)

# Packed places on their way to the bucket of their hashes, or marks that are already known.
PLACES = "_bucket int, _hashes binary, _docs binary, _counts binary, _positions binary, _doc long, _marks binary"
FLUSH_WORDS = 2_000_000


def _to_planes(values: np.ndarray, kind: str) -> bytes:
    """Numbers as bytes, all lowest bytes first; the higher ones hardly differ, so the shuffle compresses them away."""
    return values.astype(kind).view("u1").reshape(len(values), -1).T.tobytes()


def _from_planes(parts: Iterable[bytes], kind: str) -> np.ndarray:
    """The inverse of :func:`_to_planes` for several parts, end to end."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(p, "u1").reshape(size, -1).T.copy().view(kind).ravel() for p in parts)])


def _pack_by_doc(docs: np.ndarray, positions: np.ndarray) -> list[tuple[int, bytes]]:
    """One row per document with its positions; ``docs`` is sorted."""
    if not len(docs):
        return []
    edges = [0, *(np.flatnonzero(docs[1:] != docs[:-1]) + 1).tolist(), len(docs)]
    return [(int(docs[a]), positions[a:b].astype("<i4").tobytes()) for a, b in zip(edges[:-1], edges[1:])]


def _pack_by_part(docs: np.ndarray, positions: np.ndarray, parts: int) -> pd.DataFrame:
    """One row per part of the documents with all their positions in it."""
    part = docs % parts
    rows = [(int(p), docs[part == p].astype("<i8").tobytes(), positions[part == p].astype("<i4").tobytes()) for p in np.unique(part)]
    return pd.DataFrame(rows, columns=["_part", "_docs", "_places"], dtype=object)


def _repeats(hashes: np.ndarray, docs: np.ndarray, positions: np.ndarray, earlier: bool) -> tuple[np.ndarray, ...]:
    """Order places by hash and place; mark those that repeat, and the first place of each hash.

    With ``earlier`` a place repeats when an equal one comes before it, else when
    there is any other.  A place given twice counts once.
    """
    order = np.lexsort((positions, docs, *hashes.T))
    h, d, p = hashes[order], docs[order], positions[order]
    new_hash = np.ones(len(d), bool)
    new_hash[1:] = (h[1:] != h[:-1]).any(axis=1)
    new_place = new_hash.copy()
    new_place[1:] |= (d[1:] != d[:-1]) | (p[1:] != p[:-1])
    first = np.flatnonzero(new_hash)
    run = np.cumsum(new_hash) - 1
    places = np.cumsum(new_place)
    rank = places - places[first][run]
    if earlier:
        repeated = rank > 0
    else:
        last = np.append(first[1:], len(d)) - 1 if len(first) else first
        repeated = (rank[last] > 0)[run]
    return order, repeated, first


class _Places:
    """Collects hashed places of many documents and packs them for the shuffle.

    Equal hashes within one flush are settled here, and only the first place of
    each goes on.  However frequent a passage, a task sends it once per flush.
    """

    def __init__(self, width: int, earlier: bool, buckets: int):
        self.width, self.earlier, self.buckets = width, earlier, buckets
        self.clear()

    def clear(self) -> None:
        self.hashes: list[bytes] = []
        self.docs: list[int] = []
        self.positions: list[np.ndarray] = []
        self.size = 0

    def add(self, doc: int, positions: np.ndarray, hashes: bytes) -> None:
        self.hashes.append(hashes)
        self.docs.append(doc)
        self.positions.append(positions)
        self.size += len(positions)

    def flush(self) -> pd.DataFrame:
        """Packed rows for the buckets, and marks of the places already known to repeat."""
        counts = [len(p) for p in self.positions]
        docs = np.repeat(np.array(self.docs, np.int64), counts)
        positions = np.concatenate([np.empty(0, np.int64), *self.positions]).astype(np.int64)
        hashes = np.frombuffer(b"".join(self.hashes), "<u8").reshape(-1, self.width)
        self.clear()
        order, repeated, first = _repeats(hashes, docs, positions, self.earlier)
        marked = np.sort(order[repeated])
        by_doc = np.argsort(docs[marked], kind="stable")
        known = _pack_by_doc(docs[marked][by_doc], positions[marked][by_doc])
        rows = [(doc % self.buckets, None, None, None, None, doc, marks) for doc, marks in known]
        sent = order[first]
        bucket = (hashes[sent, 0] % np.uint64(self.buckets)).astype(np.int64)
        sent = sent[np.lexsort((positions[sent], docs[sent], bucket))]
        bucket = (hashes[sent, 0] % np.uint64(self.buckets)).astype(np.int64)
        edges = np.searchsorted(bucket, np.arange(self.buckets + 1))
        for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
            if hi > lo:
                part = sent[lo:hi]
                d = docs[part]
                starts = np.flatnonzero(np.append(True, d[1:] != d[:-1]))
                lengths = np.diff(np.append(starts, len(d)))
                packed = (hashes[part].tobytes(), _to_planes(d[starts], "<i8"), _to_planes(lengths, "<i4"), _to_planes(positions[part], "<i4"))
                rows.append((b, *packed, None, None))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PLACES.split(", ")]).astype({"_bucket": "int32", "_doc": "Int64"})


def _settle(places: DataFrame, width: int, earlier: bool) -> DataFrame:
    """Marks per document of all places that repeat across the corpus."""
    parts_of_docs = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[tuple[bytes, ...]] = []
        for batch in batches:
            known = batch["_hashes"].isna()
            marks = [np.frombuffer(m, "<i4") for m in batch.loc[known, "_marks"]]
            owners = np.repeat(batch.loc[known, "_doc"].to_numpy(np.int64), [len(m) for m in marks])
            yield _pack_by_part(owners, np.concatenate([np.empty(0, np.int32), *marks]), parts_of_docs)
            parts += zip(*(batch.loc[~known, c] for c in ("_hashes", "_docs", "_counts", "_positions")))
        hashes, ids, counts, positions = zip(*parts) if parts else [()] * 4
        hashes = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, width)
        docs = np.repeat(_from_planes(ids, "<i8"), _from_planes(counts, "<i4"))
        positions = _from_planes(positions, "<i4")
        order, repeated, _ = _repeats(hashes, docs, positions, earlier)
        marked = order[repeated]
        yield _pack_by_part(docs[marked], positions[marked], parts_of_docs)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = [pair for batch in batches for pair in zip(batch["_docs"], batch["_places"])]
        docs, positions = (b"".join(column) for column in zip(*packed)) if packed else [b""] * 2
        docs, positions = np.frombuffer(docs, "<i8"), np.frombuffer(positions, "<i4")
        order = np.argsort(docs, kind="stable")
        rows = _pack_by_doc(docs[order], positions[order])
        yield pd.DataFrame([(doc, [marks]) for doc, marks in rows], columns=["_doc", "_marks"], dtype=object)

    # Marks travel packed for many documents, so their rows do not multiply with the buckets.
    found = places.repartition("_bucket").mapInPandas(settle, "_part int, _docs binary, _places binary")
    return found.repartition("_part").mapInPandas(gather, "_doc long, _marks array<binary>")


def _marks(parts) -> np.ndarray:
    """The positions in the packed parts of one document."""
    return np.frombuffer(b"".join(parts) if parts is not None else b"", "<i4").astype(np.int64)


def _covered(n: int, starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """Which of ``n`` positions lie in [start - before, start + after) of any start."""
    steps = np.zeros(n + 1, np.int64)
    starts = starts[starts < n]
    np.add.at(steps, np.maximum(starts - before, 0), 1)
    np.add.at(steps, np.minimum(starts + after, n), -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the words of every ``window``-word passage that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or further up in the same
    one.  All passages are judged on the input, not on what is left of it.
    Returns ``id_col``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining
    words joined by one space) and ``removed``, the word ranges [start, end) that
    went.  Other input columns are ignored.

    * A missing text has no words; texts shorter than the window lose nothing.
    * Rows that repeat an id count as the same document and do not repeat each
      other; a missing id stays missing and comes before all others.
    * ``window`` must be at least 14, so that anchors have two words or more.
    """
    anchor = window - PERIOD + 1
    if anchor < 2:
        raise ValueError("window must be at least 14 words")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(id_key(id_col).alias("_doc"), F.col(text_col).cast("string").alias("_text"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = _Places(1, False, buckets)
        for batch in batches:
            for doc, text in zip(batch["_doc"], batch["_text"]):
                words = word_bytes(text)
                if len(words) >= window:
                    positions = np.arange(len(words) - anchor + 1)
                    positions = positions[np.isin(positions % PERIOD, COVER)]
                    places.add(doc, positions, WordRuns(words).digests(positions, anchor, xxhash.xxh3_64_digest))
                if places.size > FLUSH_WORDS:
                    yield places.flush()
        yield places.flush()

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = _Places(2, True, buckets)
        for batch in batches:
            for doc, text, marks in zip(batch["_doc"], batch["_text"], batch["_marks"]):
                words = word_bytes(text)
                if len(words) >= window:
                    near = _covered(len(words), _marks(marks), window - anchor, 1)[: len(words) - window + 1]
                    positions = np.flatnonzero(near)
                    places.add(doc, positions, WordRuns(words).digests(positions, window, xxhash.xxh3_128_digest))
                if places.size > FLUSH_WORDS:
                    yield places.flush()
        yield places.flush()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, marks in zip(batch["_text"], batch["_marks"]):
                words = word_bytes(text)
                gone = _covered(len(words), _marks(marks), 0, window)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if len(edges) else words
                out.append((len(words), int(gone.sum()), b" ".join(kept).decode("utf-8", "surrogatepass"), [{"start": a, "end": b} for a, b in edges.tolist()]))
            yield pd.concat([batch[["_doc"]], pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text", "removed"], index=batch.index)], axis=1)

    seeds = _settle(rows.mapInPandas(anchors, PLACES), 1, False)
    touched = rows.join(seeds.hint("shuffle_hash"), "_doc")
    repeated = _settle(touched.mapInPandas(windows, PLACES), 2, True)
    judged = rows.join(repeated.hint("shuffle_hash"), "_doc", "left")
    schema = "_doc long, n_words long, n_removed long, kept_text string, removed array<struct<start:int,end:int>>"
    return judged.mapInPandas(cut, schema).select(key_to_id("_doc", id_col), "n_words", "n_removed", "kept_text", "removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occurred before are removed."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
