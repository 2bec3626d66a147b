"""Byte-level BPE: texts to token ids and back, and exact new ids after an edit.

For every prefix of a piece of text, exactly one token can stand last in its encoding.
These last tokens are found from left to right: a token may follow another one if no merge
across their border would have come before the merges that made them.  The encoding is
read off from the end.  As a prefix keeps its last token whatever follows, stored last
tokens make an append or an edit cost only the bytes near it.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import id_key, key_to_id
from strideline.sources.tables import read_table

# Pieces of text are encoded one by one: English clitics, words, numbers, other marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A match depends on at most two characters behind it.
LOOKAHEAD = 2
NEVER = 1 << 30
# Pieces up to this size are remembered, and as many of them.
CACHED_CHARS, CACHED = 64, 1 << 19


@dataclass
class Vocabulary:
    """Tokens by rank, which is also their id and the order of merges."""

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN
    ids: dict[bytes, int] = field(init=False)
    left: list[tuple[int, ...]] = field(init=False)
    right: list[tuple[int, ...]] = field(init=False)
    lengths: dict[bytes, tuple[int, ...]] = field(init=False)

    def __post_init__(self) -> None:
        self.ids = {t: i for i, t in enumerate(self.tokens)}
        self.splitter = regex.compile(self.pattern)
        self.fits: dict[int, bool] = {}
        self.pieces = _Pieces(self)
        # The parts that make up a token's first and last bytes in the course of the merges.
        self.left, self.right = [], []
        for rank, token in enumerate(self.tokens):
            if len(token) == 1:
                self.left.append((rank,))
                self.right.append((rank,))
                continue
            first, last = self._parts(token, rank)
            self.left.append((*self.left[first], rank))
            self.right.append((*self.right[last], rank))
        # How long the tokens are that begin with up to three given bytes.
        starts = defaultdict(set)
        for token in self.tokens:
            starts[token[:3]].add(len(token))
        self.lengths = {s: tuple(sorted({1} | ({2} if s[:2] in self.ids else set()) | n)) for s, n in starts.items()}

    def _parts(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens whose merge gives this one."""
        for cut in range(1, len(token)):
            first, last = self.ids.get(token[:cut], NEVER), self.ids.get(token[cut:], NEVER)
            if first < rank and last < rank and self._compatible(first, last, rank):
                return first, last
        raise ValueError(f"token {rank} is not a merge of two earlier ones")

    def _compatible(self, first: int, last: int, before: int = NEVER) -> bool:
        """Whether merges with a rank below ``before`` leave a border between two tokens.

        Follows the parts on both sides of the border through time.  A merge across it
        happens if it comes before the next merge on either side; of equal ones the
        leftmost comes first.
        """
        tokens, ids, ends, starts = self.tokens, self.ids, self.right[first], self.left[last]
        i = j = 0
        while True:
            across = ids.get(tokens[ends[i]] + tokens[starts[j]], NEVER)
            grow = ends[i + 1] if i + 1 < len(ends) else NEVER
            follow = starts[j + 1] if j + 1 < len(starts) else NEVER
            if across < before and across < grow and across <= follow:
                return False
            if grow == follow == NEVER:
                return True
            if grow <= follow:
                i += 1
            else:
                j += 1

    def last_tokens(self, piece: bytes) -> list[int]:
        """For each prefix of a piece, the last token of its encoding."""
        size, ids, fits, lengths = len(piece), self.ids, self.fits, self.lengths
        found, before = [-1] * size, -1
        for start in range(size):
            for length in lengths.get(piece[start : start + 3]) or lengths[piece[start : start + 1]]:
                end = start + length
                if end > size:
                    break
                if found[end - 1] >= 0:
                    continue
                token = ids.get(piece[start:end])
                if token is None:
                    continue
                if before >= 0:
                    pair = before << 32 | token
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) >= CACHED:
                            fits.clear()
                        fit = fits[pair] = self._compatible(before, token)
                    if not fit:
                        continue
                found[end - 1] = token
            before = found[start]
        return found

    def prefixes(self, pieces: Sequence[str]) -> np.ndarray:
        """Last tokens of all prefixes of some pieces; the end of a piece is marked by its token's complement."""
        lasts = []
        for piece in pieces:
            lasts += self.last_tokens(piece.encode("utf-8", "surrogatepass"))
            lasts[-1] = ~lasts[-1]
        return np.array(lasts, np.int32)

    def read_back(self, lasts: list[int]) -> list[int]:
        """The ids that last tokens stand for, from the last prefix to the first."""
        ids, at = [], len(lasts) - 1
        while at >= 0:
            token = lasts[at]
            token = ~token if token < 0 else token
            ids.append(token)
            at -= len(self.tokens[token])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.splitter.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Pieces(dict):
    """Ids of pieces, worked out once per piece while they are short and few enough to keep."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.vocabulary.read_back(self.vocabulary.last_tokens(piece.encode("utf-8", "surrogatepass"))))
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED:
                self.clear()
            self[piece] = ids
        return ids


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens by rank from a ranks file: lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


@lru_cache(maxsize=4)
def _built(tokens: tuple[bytes, ...]) -> Vocabulary:
    """The tables of a vocabulary, built once per Python worker."""
    return Vocabulary(tokens)


def revise_prefixes(vocabulary: Vocabulary, text: str, lasts: np.ndarray, start: int, end: int, replacement: str) -> tuple[str, np.ndarray, int]:
    """Replace the characters [start, end) of a text whose last tokens are known.

    Returns the new text, its last tokens and how many of them were worked out anew.  Pieces
    well before the edit stay, and so does all that follows the first place behind it where
    the old text and the new one both begin a piece.
    """
    revised = text[:start] + replacement + text[end:]
    size = lambda part: len(part.encode("utf-8", "surrogatepass"))
    ends = np.flatnonzero(lasts[: size(text[: max(0, start - LOOKAHEAD)])] < 0)
    kept = int(ends[-1]) + 1 if len(ends) else 0
    first = len(text.encode("utf-8", "surrogatepass")[:kept].decode("utf-8", "surrogatepass"))
    changed, at, shift = [], kept, size(revised) - len(lasts)
    for match in vocabulary.splitter.finditer(revised, first):
        same_tail = match.start() >= start + len(replacement)
        if same_tail and (at == shift or lasts[at - shift - 1] < 0):
            break
        changed.append(match.group())
        at += size(match.group())
    else:
        at = len(lasts) + shift
    return revised, np.concatenate([lasts[:kept], vocabulary.prefixes(changed), lasts[at - shift :]]).astype(np.int32), at - kept


def encode_texts(docs: DataFrame, tokens: Sequence[bytes], keep_prefixes: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col`` and ``token_ids``, without special tokens.

    ``keep_prefixes`` adds ``text`` and ``last_tokens``, a number per byte, from which
    :func:`revise_texts` works out the ids of an edited text.

    * A missing text is empty and has no tokens.  Strings that look like special tokens are
      ordinary text.  Repeated rows and missing ids stay as they are; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _built(shared.value)
        for batch in batches:
            if keep_prefixes:
                batch["last_tokens"] = [vocabulary.prefixes(vocabulary.splitter.findall(t)) for t in batch["text"]]
                batch["token_ids"] = [vocabulary.read_back(lasts.tolist()) for lasts in batch["last_tokens"]]
            else:
                batch["token_ids"] = [vocabulary.encode(t) for t in batch.pop("text")]
            yield batch

    texts = docs.select(id_key(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    more = "text string, last_tokens array<int>, " if keep_prefixes else ""
    return texts.mapInPandas(encode, f"_id long, {more}token_ids array<int>").select(key_to_id("_id", id_col), "*").drop("_id")


def decode_texts(encoded: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """The bytes that ``token_ids`` stand for, as ``decoded``; the other columns stay."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(tokens))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(shared.value.__getitem__, row.tolist())) for row in ids], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))


def revise_texts(edits: DataFrame, tokens: Sequence[bytes], id_col: str = "doc_id") -> DataFrame:
    """Encode edited texts anew from their stored last tokens.

    ``edits`` has the columns of :func:`encode_texts` with ``keep_prefixes``, and ``start``, ``end``
    and ``replacement``: the characters [start, end) of the text give way to the replacement.
    At the end of the text this appends.  Returns ``id_col``, ``text``, ``last_tokens``, ``token_ids``
    and ``n_revised``, the number of bytes that were worked out anew.

    * A missing replacement is empty, a missing start or end is the end of the text.
    """
    shared = edits.sparkSession.sparkContext.broadcast(tuple(tokens))

    def revise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _built(shared.value)
        for batch in batches:
            rows = zip(batch["text"], batch["last_tokens"], batch["start"], batch["end"], batch["replacement"])
            found = [revise_prefixes(vocabulary, *row) for row in rows]
            ids = [vocabulary.read_back(lasts.tolist()) for _, lasts, _ in found]
            yield pd.DataFrame({"_id": batch["_id"], "text": [f[0] for f in found], "last_tokens": [f[1] for f in found], "token_ids": ids, "n_revised": [f[2] for f in found]})

    at = lambda name: F.coalesce(F.col(name).cast("long"), F.length("text").cast("long")).alias(name)
    rows = edits.select(id_key(id_col).alias("_id"), "text", "last_tokens", at("start"), at("end"), F.coalesce("replacement", F.lit("")).alias("replacement"))
    schema = "_id long, text string, last_tokens array<int>, token_ids array<int>, n_revised long"
    return rows.mapInPandas(revise, schema).select(key_to_id("_id", id_col), "*").drop("_id")


def tokenized_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; per document the number of ids and digests of both results.

    ``ranks_path`` defaults to the multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokens = read_vocabulary(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode_texts(encode_texts(read_table(spark, tables_dir, "documents"), tokens), tokens)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
