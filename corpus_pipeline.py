"""A training corpus from raw documents: identify, deduplicate, decontaminate and mix.

Each stage works on all documents that the stage before it kept, and hands on
documents with their own columns; the last adds what the mix takes of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.decontamination import find_leaks
from strideline.llm.exact_dedup import exact_duplicates
from strideline.llm.language_id import UNKNOWN, identify_languages, train_language_model
from strideline.llm.mixing import mix_sources
from strideline.llm.simhash import simhash_groups
from strideline.sources.tables import read_table


ROW = "_pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own per row, stored so that it never changes; ids may be missing or repeated."""
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def _with_rows(keyed: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents whose row key is in ``rows`` (``left_semi``) or not (``left_anti``), without the key."""
    return keyed.join(rows.select(ROW), ROW, how).drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: missing ones and those without letters.

    Where no document names its language, none can be learned, and all texts with letters stay.
    """
    keyed = _keyed(docs)
    model = train_language_model(keyed, id_col=ROW)
    if not model.languages:
        return keyed.where(F.col("text").rlike(r"\p{L}")).drop(ROW)
    found = identify_languages(keyed, model, id_col=ROW)
    return _with_rows(keyed, found.where(F.col("lang_pred") == UNKNOWN), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the largest id."""
    keyed = _keyed(docs)
    found = exact_duplicates(keyed.select(F.struct("doc_id", ROW).alias("_key"), "text"), id_col="_key")
    return _with_rows(keyed, found.where("kept").select(f"_key.{ROW}"), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    keyed = _keyed(docs)
    groups = simhash_groups(keyed, id_col=ROW).select(ROW, "component_id").join(keyed.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", ROW)).alias("_first"))
    return _with_rows(keyed, first.select(f"_first.{ROW}"), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    keyed = _keyed(docs)
    return _with_rows(keyed, find_leaks(keyed, read_table(spark, sf_dir, "benchmark"), id_col=ROW), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the training mix takes, with the number of words of each in ``mix_words``, repeats counted."""
    keyed = _keyed(docs)
    taken = mix_sources(keyed, row_col=ROW).where("taken > 0").select(ROW, F.col("taken").alias("mix_words"))
    return keyed.join(taken, ROW).select(*docs.columns, "mix_words")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_benchmark_leaks),
    ("mix_sources", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored, so a lost executor costs one stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir).checkpoint()
    return docs
