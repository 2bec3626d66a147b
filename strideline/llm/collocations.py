"""Words that stand together more often than chance explains, per language.

Phrases are counted level by level: a phrase can only be frequent if its parts are.  Texts
become word numbers, and a phrase the numbers of its words packed into integers, which NumPy
counts by portion and Spark sums.  A bitmap of limited size tells the tasks which phrases
of one length are frequent.  It may let some others through, whose counts then drop them, so
each length takes one pass over the texts however many phrases there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.common import join_hot
from strideline.operators.ranking import dense_positions
from strideline.sources.tables import read_table

# Marks that no phrase crosses; "." stands for all of them in a list of tokens.
MARKS = [b".", b",", b";", b":", b"!", b"?", b"\n", b"\v", b"\f", b"\r"]
PORTION = 1 << 22
# The bitmap of frequent phrases is put together from blocks of this many bits (binary logarithm).
BLOCK_BITS = 20
UNKNOWN_LANGUAGE = "und"


def _tokens(texts: list[str]) -> list[bytes]:
    """Words and marks of some texts, A-Z lower-cased; a mark ends each text."""
    data = " . ".join([*texts, ""]).encode("utf-8", "surrogatepass").lower()
    for mark in MARKS:
        data = data.replace(mark, b" . ")
    # Only blanks and tabs are left of what split() cuts at.
    return data.split()


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Tokens by language, of a few million characters at a time."""
    for batch in batches:
        for lang, rows in batch.groupby("_lang"):
            texts, size = [], 0
            for text in rows["_text"]:
                texts.append(text)
                size += len(text)
                if size > PORTION:
                    yield lang, _tokens(texts)
                    texts, size = [], 0
            if texts:
                yield lang, _tokens(texts)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = defaultdict(Counter)

    def rows() -> pd.DataFrame:
        found = [(lang, word.decode("utf-8", "surrogatepass"), n) for lang, words in counts.items() for word, n in words.items() if word != b"."]
        counts.clear()
        return pd.DataFrame(found, columns=["lang", "word", "n"])

    for lang, tokens in _portions(batches):
        counts[lang].update(tokens)
        if sum(map(len, counts.values())) > PORTION // 8:
            yield rows()
    yield rows()


def _coded(texts: DataFrame, lexicon: DataFrame, max_lexicon: int) -> DataFrame:
    """The texts as word numbers in ``_codes`` (int32 as bytes); marks and rare words are 0.

    A lexicon of up to ``max_lexicon`` words goes to all tasks; a larger one is joined.
    """
    if lexicon.count() <= max_lexicon:

        def join_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    words = " ".join(rows["word"]).encode("utf-8", "surrogatepass")
                    yield pd.DataFrame({"lang": [lang], "words": [words], "codes": [rows["code"].to_numpy(np.int32).tobytes()]})

        # Many words in each row, as a row per word would take the driver far more memory.
        lists = lexicon.select("lang", "word", "code").mapInPandas(join_words, "lang string, words binary, codes binary")
        shared = texts.sparkSession.sparkContext.broadcast([(lang, bytes(words), bytes(codes)) for lang, words, codes in lists.toLocalIterator()])

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = defaultdict(dict)
            for lang, words, codes in shared.value:
                known[lang].update(zip(words.split(b" "), np.frombuffer(codes, np.int32).tolist()))
            for lang, tokens in _portions(batches):
                codes = np.fromiter(map(known[lang].get, tokens, repeat(0)), np.int32, len(tokens))
                yield pd.DataFrame({"_codes": [codes.tobytes()]})

        return texts.mapInPandas(encode, "_codes binary").checkpoint()

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, tokens in _portions(batches):
            own, words = pd.factorize(np.array(tokens, object))
            yield pd.DataFrame({"lang": [lang], "_words": [[w.decode("utf-8", "surrogatepass") for w in words]], "_own": [own.astype(np.int32).tobytes()]})

    def renumber(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [np.asarray(c, np.int32)[np.frombuffer(own, np.int32)].tobytes() for c, own in zip(batch["_all"], batch["_own"])]
            yield pd.DataFrame({"_codes": codes})

    # Each portion numbers its own words first, so that only its distinct words are joined.
    portions = texts.mapInPandas(number, "lang string, _words array<string>, _own binary").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    words = portions.select("_row", "lang", F.posexplode("_words").alias("_place", "word"))
    found = join_hot(words, lexicon.select("lang", "word", "code"), ["lang", "word"], "left")
    ordered = F.sort_array(F.collect_list(F.struct("_place", F.coalesce("code", F.lit(0)).alias("code"))))
    codes = found.groupBy("_row").agg(F.transform(ordered, lambda x: x["code"]).alias("_all"))
    return portions.select("_row", "_own").join(codes, "_row").select("_all", "_own").mapInPandas(renumber, "_codes binary").checkpoint()


def _packed(codes: np.ndarray, places: np.ndarray, length: int, bits: int) -> list[np.ndarray]:
    """The ``length`` word numbers from each place on, of ``bits`` bits each, in as few integers as hold them."""
    keys = []
    for k in range(length):
        if k % (63 // bits) == 0:
            keys.append(np.zeros(len(places), np.int64))
        keys[-1] = keys[-1] << bits | codes[places + k]
    return keys


def _unpacked(length: int, bits: int) -> Column:
    """The word numbers of a phrase as an array, from its columns ``_k0``, ``_k1`` and so on."""
    each = 63 // bits
    words = []
    for k in range(length):
        last = min(length, (k // each + 1) * each) - 1
        words.append(F.shiftright(f"_k{k // each}", bits * (last - k)).bitwiseAND(F.lit((1 << bits) - 1)).cast("int"))
    return F.array(*words)


def _slots(keys: list[np.ndarray], size: int) -> np.ndarray:
    """The place of each phrase in a bitmap of 2 ** ``size`` bits."""
    mixed = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        mixed = (mixed ^ key.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - size)).astype(np.int64)


def _bitmap(phrases: DataFrame, max_phrases: int) -> tuple[Broadcast, int]:
    """A bitmap in which the bits of all given phrases are set, and the binary logarithm of its size."""
    size = max(BLOCK_BITS, (16 * min(phrases.count(), max_phrases)).bit_length())
    names = [c for c in phrases.columns if c.startswith("_k")]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = np.unique(_slots([batch[c].to_numpy(np.int64) for c in names], size))
            yield pd.DataFrame({"_block": slots >> BLOCK_BITS, "_bit": slots & (1 << BLOCK_BITS) - 1})

    def fill(block: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[block["_bit"]] = True
        return pd.DataFrame({"_block": block["_block"].iloc[:1], "_bits": [np.packbits(bits).tobytes()]})

    blocks = phrases.select(*names).mapInPandas(place, "_block long, _bit long").distinct().groupBy("_block").applyInPandas(fill, "_block long, _bits binary")
    bitmap = np.zeros(1 << size - 3, np.uint8)
    for block, bits in blocks.toLocalIterator():
        bitmap[block << BLOCK_BITS - 3 : block + 1 << BLOCK_BITS - 3] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bitmap), size


def _tally(keys: list[np.ndarray]) -> pd.DataFrame:
    """Each distinct phrase and how often it occurs."""
    if len(keys) == 1:
        values, counts = np.unique(keys[0], return_counts=True)
        return pd.DataFrame({"_k0": values, "n": counts})
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    starts = np.flatnonzero(np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))[: len(order)])
    return pd.DataFrame({**{f"_k{i}": key[starts] for i, key in enumerate(keys)}, "n": np.diff(np.append(starts, len(order)))})


def _frequent_phrases(coded: DataFrame, shorter: DataFrame | None, length: int, bits: int, min_count: int, max_phrases: int) -> DataFrame:
    """Phrases of ``length`` words with ``min_count`` or more occurrences ``n``, given those one word shorter."""
    shared, size = (None, 0) if shorter is None else _bitmap(shorter, max_phrases)
    names = [f"_k{i}" for i in range(-(-length // (63 // bits)))]

    def phrases_in(codes: np.ndarray) -> list[np.ndarray]:
        codes = np.append(codes, np.zeros(length, np.int32))
        places = np.flatnonzero(codes)
        for k in range(1, length):
            places = places[codes[places + k] > 0]
            if shared is not None and k == length - 2:
                slots = _slots(_packed(codes, places, length - 1, bits), size)
                frequent = np.zeros(len(codes) + 1, bool)
                frequent[places] = shared.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1
                places = places[frequent[places] & frequent[places + 1]]
        return _packed(codes, places, length, bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for batch in batches:
            for data in batch["_codes"]:
                found.append(phrases_in(np.frombuffer(data, np.int32)))
                held += len(found[-1][0])
                if held > PORTION:
                    yield _tally([np.concatenate(key) for key in zip(*found)])
                    found, held = [], 0
        if found:
            yield _tally([np.concatenate(key) for key in zip(*found)])

    seen = coded.mapInPandas(count, ", ".join(f"{c} long" for c in names) + ", n long")
    return seen.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()


def _score(a: Column, left: Column, right: Column) -> Column:
    """a² / (left · right) in millionths, rounded down; exact for counts of up to 15 digits."""
    a, left, right = (n.cast("decimal(15,0)") for n in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _weakest_cuts(counts: DataFrame) -> DataFrame:
    """For phrases of several words, the cut into two parts with the lowest score: ``l``, ``r``, ``score``."""
    part = counts.select(F.col("phrase").alias("_part"), F.col("n").alias("_n"))
    cuts = counts.where(F.size("phrase") > 1).select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("_k"))
    heads = join_hot(cuts.withColumn("_part", F.expr("slice(phrase, 1, _k)")), part, ["_part"]).withColumnRenamed("_n", "l")
    both = join_hot(heads.withColumn("_part", F.expr("slice(phrase, _k + 1, size(phrase))")), part, ["_part"]).withColumnRenamed("_n", "r")
    scored = both.select("phrase", "a", F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "_k", "l", "r").alias("_cut"))
    return scored.groupBy("phrase", "a").agg(F.min("_cut").alias("_cut")).select("phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def _most_frequent_around(counts: DataFrame) -> DataFrame:
    """The count of the most frequent longer phrase around each phrase of several words: ``phrase``, ``around``."""
    longer = counts.where(F.size("phrase") > 2).select("phrase", "n", F.explode(F.sequence(F.lit(2), F.size("phrase") - 1)).alias("_size"))
    inside = longer.select("n", F.expr("explode(transform(sequence(1, size(phrase) - _size + 1), i -> slice(phrase, i, _size)))").alias("phrase"))
    return inside.groupBy("phrase").agg(F.max("n").alias("around"))


def collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    per_language: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    max_lexicon: int = 1 << 20,
    max_phrases: int = 1 << 24,
) -> DataFrame:
    """The phrases of 2 to ``max_words`` words that hold together best in each language.

    Words are runs of characters other than blanks, tabs and the marks ``.,;:!?`` or line
    breaks, with A-Z in lower case; a phrase never crosses a mark.  A phrase of ``a`` >=
    ``min_count`` occurrences, overlapping ones included, scores a² / (l · r) for the counts
    of its two parts, in millionths and at the cut that scores lowest.  It is left out where
    a longer phrase around it makes up ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``, best first; ties go to the larger ``a``, then to the phrase.

    * A missing text is empty; texts without a language count as ``und``.  Repeated rows
      count each time.  Other columns are ignored.  An empty table gives no rows.
    * The bitmap that all tasks hold has two to four bytes per frequent phrase, for up to
      ``max_phrases``.  With more phrases it spares less counting; the result is the same.
      A lexicon of over ``max_lexicon`` frequent words is joined instead of sent to all tasks.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("_lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    words = texts.mapInPandas(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # All rare words of a language share one row from here on.
    words = words.groupBy("lang", F.when(F.col("n") >= min_count, F.col("word")).alias("word")).agg(F.sum("n").alias("n")).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    lexicon = dense_positions(words.where("word IS NOT NULL"), [], [F.desc("n"), "lang", "word"]).withColumn("code", F.col("position").cast("int") + 1)
    coded = _coded(texts, lexicon, max_lexicon)

    bits = max(1, lexicon.count().bit_length())
    levels, found = [lexicon.select(F.array("code").alias("phrase"), "n")], None
    for length in range(2, max_words + 1):
        found = _frequent_phrases(coded, found, length, bits, min_count, max_phrases)
        levels.append(found.select(_unpacked(length, bits).alias("phrase"), "n"))
    counts = reduce(DataFrame.union, levels)

    found = _weakest_cuts(counts).join(_most_frequent_around(counts), "phrase", "left")
    found = found.where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    spelled = join_hot(found.select("*", F.posexplode("phrase").alias("_place", "code")), lexicon.select("code", "lang", "word"), ["code"])
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("_place", "word"))), lambda x: x["word"])
    named = spelled.groupBy("phrase", "a", "l", "r", "score", "lang").agg(F.array_join(in_order, " ").alias("_text"))
    ranked = dense_positions(named.select("lang", "a", "l", "r", "score", F.col("_text").alias("phrase")), ["lang"], [F.desc("score"), F.desc("a"), "phrase"])
    best = ranked.where(F.col("position") < per_language)
    return best.join(sizes, "lang").select("lang", (F.col("position") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language over the whole ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))
