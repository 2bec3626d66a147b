"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words whose form or
beginning is far more frequent in toxic documents than in others label the tokens.
A chain of two states, neutral and toxic, learns from them how strongly each form
speaks for a toxic token and how toxic tokens follow each other.  Forward-backward
marginals mark offending spans and add up to the score of a document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import WORD_PATTERN, id_key, key_to_id, sample_classes
from strideline.sources.tables import read_table

PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
PREFIXES = (2, 3, 4, 5, 6)
STRIDE = 64
SLICE = 500_000
NEUTRAL_START = np.zeros((2, 2))


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; words of punctuation alone are left out."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split()


def forms(token: bytes) -> list[str]:
    """What the chain sees of a token: the word and its beginnings."""
    word = token.decode("utf-8", "replace")
    return [word, *[word[:n] + "-" for n in PREFIXES if len(word) > n]]


def _scan(m: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Normalised running products ``first @ m[0] @ ... @ m[t]`` for matrices ``m`` of shape (2, 2, n).

    Products inside strides are taken for all strides at once, and the strides are
    then linked by a shorter scan.
    """
    n = m.shape[2]
    if n <= STRIDE:
        out = np.empty((2, n))
        for t in range(n):
            first = first @ m[:, :, t]
            first = first / first.sum()
            out[:, t] = first
        return out
    rows = -(-n // STRIDE)
    padded = np.empty((2, 2, rows * STRIDE))
    padded[:, :, :n] = m
    padded[:, :, n:] = np.eye(2)[:, :, None]
    p = np.ascontiguousarray(padded.reshape(2, 2, rows, STRIDE).transpose(3, 0, 1, 2))
    for k in range(1, STRIDE):
        a, b = p[k - 1], p[k].copy()
        p[k] = a[:, :1] * b[0] + a[:, 1:] * b[1]
        p[k] /= p[k].sum(axis=(0, 1))
    ends = _scan(p[-1], first)
    starts = np.concatenate([first[:, None], ends[:, :-1]], axis=1)
    out = starts[0] * p[:, 0] + starts[1] * p[:, 1]
    out /= out.sum(axis=1, keepdims=True)
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def chain_marginals(evidence: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts laid end to end.

    ``evidence`` is each token's log odds of being toxic, ``begins`` marks the first
    token of each text and ``moves`` holds the log weights from state to state.
    Returns the chance of each token to be toxic, and the expected moves.
    """
    odds = np.exp(np.clip(evidence, -30, 30))
    m = np.exp(np.where(begins, NEUTRAL_START[:, :, None], moves[:, :, None]))
    m[:, 1] *= odds
    ahead = _scan(m, np.full(2, 0.5))
    back = np.concatenate([np.eye(2)[:, :, None], m[:, :, :0:-1].transpose(1, 0, 2)], axis=2)
    behind = _scan(back, np.full(2, 0.5))[:, ::-1]
    both = ahead * behind
    inner = np.flatnonzero(~begins)
    steps = ahead[:, None, inner - 1] * m[:, :, inner] * behind[None, :, inner]
    steps /= steps.sum(axis=(0, 1))
    return both[1] / both.sum(axis=0), steps.sum(axis=2)


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    # Intercept and weights of the document score.
    document: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0.0, 0.0]))


class _Evidence(dict):
    """Log odds of tokens, computed once per token."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: bytes) -> float:
        self[token] = value = self.model.bias + sum(self.model.weights.get(f, 0.0) for f in forms(token))
        return value


def document_signs(chances: list[np.ndarray]) -> np.ndarray:
    """Per text: a constant, the log of the expected number of toxic tokens plus one, and the largest chance."""
    return np.array([(1.0, np.log1p(c.sum()), c.max(initial=0.0)) for c in chances]).reshape(-1, 3)


def _chances(evidence: list[np.ndarray], model: ToxicityModel) -> list[np.ndarray]:
    """Token marginals of each text."""
    sizes = [len(e) for e in evidence]
    if not sum(sizes):
        return evidence
    begins = np.zeros(sum(sizes), bool)
    begins[[at for at, size in zip(np.cumsum([0, *sizes[:-1]]), sizes) if size]] = True
    chances, _ = chain_marginals(np.concatenate(evidence), begins, model.moves)
    return np.split(chances, np.cumsum(sizes[:-1]))


def _climb(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size per coordinate (Adam)."""
    x, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def _speaks_for_toxic(toxic: Column, clean: Column, toxic_docs: int, clean_docs: int) -> Column:
    """Likelihood-ratio statistic of a form that is much more frequent in toxic documents, else 0."""
    share = toxic_docs / (toxic_docs + clean_docs)
    pure = clean * toxic_docs <= 0.1 * toxic * clean_docs
    ratio = 2 * (toxic * F.log(toxic / ((toxic + clean) * share)) + F.when(clean > 0, clean * F.log(clean / ((toxic + clean) * (1 - share)))).otherwise(0.0))
    return F.when(pure, ratio).otherwise(0.0)


def train_toxicity_model(
    train: DataFrame, labels: DataFrame, sample_rows: int = 6000, max_forms: int = 4096, chain_tokens: int = 400_000, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Learn toxic word forms and the chain from texts and their ``labels`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labelled documents, half of them toxic where there are
    enough, are learned from; the weights of the chain come from about
    ``chain_tokens`` of their tokens.  Rows without a label are ignored.  Without
    toxic examples the model scores every text low.
    """
    marked = labels.where("toxic IN (0, 1)").select(id_key(id_col).alias("_id"), F.col("toxic").cast("int").alias("_toxic")).join(
        train.select(id_key(id_col).alias("_id")).distinct(), "_id", "left_semi"
    )
    ranked = sample_classes(marked, "_toxic", sample_rows // 2)
    chosen = F.broadcast(ranked.groupBy("_id").agg(F.max("_toxic").alias("_toxic")))
    texts = train.select(id_key(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(chosen, "_id").checkpoint()
    counts = dict(texts.groupBy("_toxic").count().collect())
    toxic_docs, clean_docs = counts.get(1, 0), counts.get(0, 0)
    if not toxic_docs:
        return ToxicityModel()

    def count_forms(wanted: frozenset[str] | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: Counter[str] = Counter()
            for batch in batches:
                for text in batch["_text"]:
                    found = {f for token in set(tokens(text)) for f in forms(token)}
                    seen.update(found if wanted is None else found & wanted)
            yield pd.DataFrame(list(seen.items()), columns=["_form", "_docs"], dtype=object)

        return count

    def frequencies(label: int, wanted: frozenset[str] | None = None) -> DataFrame:
        rows = texts.where(F.col("_toxic") == label).select("_text").coalesce(8)
        return rows.mapInPandas(count_forms(wanted), "_form string, _docs long").groupBy("_form").agg(F.sum("_docs").alias("_docs"))

    frequent = frequencies(1).where(F.col("_docs") >= 3).orderBy(F.desc("_docs"), "_form").limit(16 * max_forms).checkpoint()
    clean = frequencies(0, frozenset(r[0] for r in frequent.select("_form").collect())).withColumnRenamed("_docs", "_clean")
    evidence = _speaks_for_toxic(F.col("_docs"), F.coalesce("_clean", F.lit(0)), toxic_docs, clean_docs)
    strong = frequent.join(clean, "_form", "left").withColumn("_g", evidence).where("_g >= 24").orderBy(F.desc("_g"), "_form").limit(max_forms)
    index = {r[0]: i for i, r in enumerate(strong.select("_form").collect())}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for label, text in zip(batch["_toxic"], batch["_text"]):
                words = tokens(text)
                hits = [(i, index[f]) for i, token in enumerate(words) for f in forms(token) if f in index]
                out.append((label, len(words), np.array(hits, "<i4").tobytes()))
            yield pd.DataFrame(out, columns=["_toxic", "_size", "_hits"])

    rows = texts.orderBy(F.xxhash64("_id"), "_id").mapInPandas(read, "_toxic int, _size int, _hits binary").collect()
    return _fit(index, [(r[0], r[1], np.frombuffer(r[2], "<i4").reshape(-1, 2)) for r in rows], chain_tokens)


def _fit(index: dict[str, int], rows: list[tuple[int, int, np.ndarray]], chain_tokens: int) -> ToxicityModel:
    """Fit the chain to token labels, then the document score to its marginals."""
    some, total = [], 0
    for row in rows:
        if row[1] and total + row[1] <= chain_tokens:
            some.append(row)
            total += row[1]
    if not some:
        return ToxicityModel()
    offsets = np.cumsum([0, *[size for _, size, _ in some[:-1]]])
    at = np.concatenate([hits[:, 0] + start for (_, _, hits), start in zip(some, offsets)])
    form = np.concatenate([hits[:, 1] for _, _, hits in some])
    from_toxic = np.concatenate([np.full(len(hits), label) for label, _, hits in some])
    truth = np.zeros(total, np.int64)
    truth[at[from_toxic == 1]] = 1
    begins = np.zeros(total, bool)
    begins[offsets] = True
    inner = np.flatnonzero(~begins)
    moved = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4)

    def unpack(x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        return x[:-5], x[-5], x[-4:].reshape(2, 2)

    def gradient(x: np.ndarray) -> np.ndarray:
        weights, bias, moves = unpack(x)
        evidence = bias + np.bincount(at, weights[form], minlength=total)
        chance, steps = chain_marginals(evidence, begins, moves)
        error = truth - chance
        by_form = np.bincount(form, error[at], minlength=len(index))
        return np.concatenate([by_form, [error.sum()], moved - steps.ravel()]) - 0.1 * x

    start = np.zeros(len(index) + 5)
    start[-5] = -4.0
    weights, bias, moves = unpack(_climb(gradient, start, 80, 0.2))
    model = ToxicityModel({f: float(weights[i]) for f, i in index.items()}, float(bias), moves)

    signs = []
    for _, size, hits in rows:
        evidence = bias + np.bincount(hits[:, 0], weights[hits[:, 1]], minlength=size)
        signs.append(document_signs(_chances([evidence], model)))
    signs, labels = np.concatenate(signs), np.array([label for label, _, _ in rows])
    slope = lambda w: signs.T @ (labels - 1 / (1 + np.exp(-signs @ w))) - 0.01 * w
    model.document = _climb(slope, np.array([-2.0, 1.0, 1.0]), 400, 0.05)
    return model


def _spans(text: str, chances: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of neighbouring tokens that are likelier toxic than not."""
    flagged = chances > 0.5
    if not flagged.any():
        return []
    places = [m.span() for m in re.finditer(WORD_PATTERN, text) if m[0].encode("utf-8", "surrogatepass").translate(None, PUNCTUATION)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flagged, [False]]).astype(np.int8))).reshape(-1, 2)
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.tolist()]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Score every text: ``id_col``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``spans``.

    ``spans`` are the offending parts as ``start`` and ``end`` in characters.
    ``keep`` names further expressions over ``docs`` to return.  Missing and empty
    texts get the score of a text without toxic words.  Rows that repeat an id each
    get a row.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            evidence, waiting, size, done = _Evidence(known), [], 0, 0
            for i, text in enumerate(batch["_text"]):
                words = tokens(text)
                waiting.append(np.fromiter(map(evidence.__getitem__, words), float, len(words)))
                size += len(words)
                if size >= SLICE or i == len(batch) - 1:
                    part = batch.iloc[done : i + 1]
                    chances = _chances(waiting, known)
                    scores = 1 / (1 + np.exp(-document_signs(chances) @ known.document))
                    spans = [_spans(t or "", c) for t, c in zip(part["_text"], chances)]
                    yield part.drop(columns="_text").assign(score=scores, predicted=(scores >= 0.5).astype(np.int32), spans=spans)
                    waiting, size, done = [], 0, i + 1

    rows = docs.select(id_key(id_col).alias("_id"), *[c.alias(n) for n, c in keep.items()], F.col(text_col).cast("string").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:-1])
    schema = ", ".join(filter(None, ["_id long", kept, "score double, predicted int, spans array<struct<start:int,end:int>>"]))
    return rows.mapInPandas(score, schema).select(key_to_id("_id", id_col), *keep, "score", "predicted", "spans")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, that is never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from the labels that are not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_toxicity_model(docs.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(docs, model, keep={"held_out": held_out()})
