"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.operators.ranking import top_k_per_group

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Stands for a missing id inside the operators; it sorts before every other id.
NULL_ID = -(2**63)


def id_key(column: str) -> Column:
    """An id as a non-null long, so that pandas keeps it an integer."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID))


def key_to_id(column: str, name: str) -> Column:
    """The inverse of :func:`id_key`."""
    return F.when(F.col(column) != NULL_ID, F.col(column)).alias(name)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; the cheaper built-in serves texts that are pure ASCII."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def count_words(text: Column) -> Column:
    """Number of words, 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def join_hot(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a table whose keys may be very frequent with one that has a row per key.

    The hash of the keys joins as one more key.  Both sides are then shuffled for
    the join itself, which lets adaptive execution split the partition of a hot
    key, even where ``right`` comes straight from an aggregate on the same keys.
    """
    both = [*keys, "_hot"]
    tag = F.xxhash64(*keys)
    return left.withColumn("_hot", tag).join(right.withColumn("_hot", tag), both, how).drop("_hot")


def sample_classes(rows: DataFrame, class_col: str, each: int) -> DataFrame:
    """At most ``each`` ids of every class, those with the smallest hashes: ``class_col`` and ``_id``.

    The size of a class tells below which hash they lie, so that hardly more than
    the wanted ids are sorted, however large the class.  Repeated rows count once.
    """
    order = F.xxhash64("_id")
    known = rows.select(class_col, "_id").distinct()
    below = F.lit(False)
    for value, size in known.groupBy(class_col).agg(F.count(F.lit(1))).collect():
        # Eight standard deviations above the wanted number, so that enough ids remain.
        share = min(1.0, (each + 8 * each**0.5 + 16) / size)
        below |= (F.col(class_col) == value) & (order <= min(int(share * 2**64) - 2**63, 2**63 - 1))
    return top_k_per_group(known.where(below).withColumn("_order", order), [class_col], ["_order", "_id"], each).select(class_col, "_id")


def word_bytes(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; bytes.split() cuts at exactly the ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordRuns:
    """A word sequence joined by single spaces, from which runs of words are cut as bytes."""

    def __init__(self, words: list[bytes]):
        self.text = b" ".join(words)
        self.n = len(words)
        sizes = np.fromiter(map(len, words), np.int64, self.n)
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def digests(self, positions: np.ndarray, width: int, digest: Callable[[bytes], bytes]) -> bytes:
        """The digests of the ``width``-word runs that start at ``positions``, end to end."""
        text = self.text
        starts, ends = self.starts[positions].tolist(), self.ends[positions + width - 1].tolist()
        return b"".join([digest(text[a:b]) for a, b in zip(starts, ends)])


def runs_by_key(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches into runs of equal keys; a run may span batches."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        edges = [0, *cuts.tolist()]
        for start, end in zip(edges[:-1], edges[1:]):
            yield batch.iloc[start:end]
        rest = batch.iloc[edges[-1]:]
    if rest is not None and len(rest):
        yield rest
