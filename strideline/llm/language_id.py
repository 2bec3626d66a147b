"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Texts become weighted counts of their one- to three-letter runs.  Document
frequencies come from all labelled training texts.  The classifier is fitted to a
bounded sample with the follow-the-regularised-leader rule, whose L1 part leaves
most weights at zero, and its scores are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import id_key, key_to_id, sample_classes
from strideline.sources.tables import read_table

FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
LONGEST_RUN = 3
MIXER = np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter runs of a text; None where it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return None
    # Anything between letters counts as one space.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.where(letter, points, 32)[keep].astype(np.uint64)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(points), SLICE):
        part = points[start : start + SLICE + LONGEST_RUN - 1]
        mixed = np.zeros(len(part), np.uint64)
        for n in range(LONGEST_RUN):
            size = min(SLICE, len(part) - n)
            if size > 0:
                mixed = (mixed[:size] + part[n : n + size] + np.uint64(1)) * MIXER
                counts += np.bincount((mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), minlength=FEATURES)
    return counts


def _weigh(index: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of length one."""
    values = (1 + np.log(counts)) * idf[index]
    return values / (np.sqrt((values**2).sum()) or 1.0)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        index = np.flatnonzero(counts)
        return (self.weights[:, index] @ _weigh(index, counts[index], self.idf) + self.bias) / self.temperature


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _fit(
    rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader per coordinate with an elastic net; the last feature is the bias."""
    z = np.zeros((classes, FEATURES + 1))
    n = np.zeros_like(z)

    def current(at) -> np.ndarray:
        shrunk = np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[:, at])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            label, index, values = rows[i]
            at, x = np.append(index, FEATURES), np.append(values, 1.0)
            w = current(at)
            error = _softmax(w @ x)
            error[label] -= 1
            gradient = np.outer(error, x)
            old = n[:, at]
            new = old + gradient**2
            z[:, at] += gradient - (np.sqrt(new) - np.sqrt(old)) / alpha * w
            n[:, at] = new
    weights = current(slice(None))
    return weights[:, :-1], weights[:, -1]


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores with the least log loss."""
    tried = np.geomspace(0.05, 5, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def train_language_model(train: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the classifier to labelled texts.

    All rows give the document frequencies.  At most ``sample_rows`` of them,
    as many of each language, chosen by a hash of the id, fit the weights.  A tenth
    of the sample sets the temperature.  Rows without language or letters are
    ignored; without any other, the model knows no language.
    """
    labelled = train.where(F.col(lang_col).isNotNull()).select(id_key(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"), F.col(lang_col).alias("_lang"))
    languages = sorted(r[0] for r in labelled.select("_lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((0, FEATURES)), np.zeros(0))
    each = max(1, sample_rows // len(languages))
    chosen = sample_classes(labelled, "_lang", each).select("_id").distinct().withColumn("_chosen", F.lit(True))
    rows = labelled.join(F.broadcast(chosen), "_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequency, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            kept = []
            for text, lang, is_chosen in zip(batch["_text"], batch["_lang"], batch["_chosen"]):
                counts = ngram_counts(text)
                if counts is not None:
                    index = np.flatnonzero(counts)
                    frequency[index] += 1
                    total += 1
                    if is_chosen is True:
                        kept.append((lang, index.astype("<i4").tobytes(), counts[index].astype("<i4").tobytes(), None, None))
            yield pd.DataFrame(kept, columns=["_lang", "_index", "_counts", "_feature", "_texts"], dtype=object)
        sums = [(None, None, None, int(i), int(frequency[i])) for i in np.flatnonzero(frequency)]
        yield pd.DataFrame([*sums, (None, None, None, FEATURES, total)], columns=["_lang", "_index", "_counts", "_feature", "_texts"], dtype=object)

    found = rows.mapInPandas(count, "_lang string, _index binary, _counts binary, _feature int, _texts long").checkpoint()
    frequency = np.zeros(FEATURES + 1)
    for feature, texts in found.where("_feature IS NOT NULL").groupBy("_feature").agg(F.sum("_texts")).collect():
        frequency[feature] = texts
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    sample = []
    for lang, packed, counts in sorted(found.where("_lang IS NOT NULL").select("_lang", "_index", "_counts").collect()):
        index = np.frombuffer(packed, "<i4")
        sample.append((languages.index(lang), index, _weigh(index, np.frombuffer(counts, "<i4"), idf)))
    held = sample[::10] if len(sample) >= 50 else []
    fitted = [row for i, row in enumerate(sample) if i % 10 or not held]
    weights, bias = _fit(fitted, len(languages))
    model = LanguageModel(languages, idf, weights, bias)
    if held:
        scores = np.array([weights[:, index] @ values + bias for _, index, values in held])
        model.temperature = _temperature(scores, np.array([label for label, _, _ in held]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The language of every text from the text alone: ``id_col``, ``lang_pred`` and ``score``.

    ``keep`` names further expressions over ``docs`` to return.  Missing texts and
    texts without letters get ``und`` and score 0, and so does every text where the
    model knows no language.  Rows that repeat an id each get a row.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            found = []
            for text in batch.pop("_text"):
                counts = ngram_counts(text) if known.languages else None
                if counts is None:
                    found.append((UNKNOWN, 0.0))
                else:
                    chances = _softmax(known.scores(counts))
                    found.append((known.languages[int(chances.argmax())], float(chances.max())))
            batch[["lang_pred", "score"]] = pd.DataFrame(found, columns=["lang_pred", "score"], index=batch.index)
            yield batch

    rows = docs.select(id_key(id_col).alias("_id"), *[c.alias(n) for n, c in keep.items()], F.col(text_col).cast("string").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:-1])
    schema = ", ".join(filter(None, ["_id long", kept, "lang_pred string, score double"]))
    return rows.mapInPandas(identify, schema).select(key_to_id("_id", id_col), *keep, "lang_pred", "score")


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of the id, that is never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from the part that is not held out."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, train_language_model(docs.where(~held_out())), keep={"held_out": held_out()})
