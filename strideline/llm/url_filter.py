"""URL filtering by a blocked Bloom filter and an exact join, with built-in functions only.

Listed addresses and rules for hosts and paths share one table of keys.  A small
Bloom filter over the keys goes to every task.  Only URLs with a possible hit are
joined with the table, which removes the filter's false positives; all others get
their verdict where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.common import join_hot, lower_ascii

# The filter has 16 bits per key in 64-bit blocks, and at most 1 MB.
KEYS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 17
# Marks the key of a whole listed address; a space cannot occur in a host.
LISTED = " "


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """Four bits of a 64-bit block, chosen by a second hash."""
    mark = F.xxhash64(F.lit(1), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(mark, s).bitwiseAND(F.lit(63)).cast("int")) for s in (0, 6, 12, 18)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _bloom_filter(keys: DataFrame) -> tuple[Column, int]:
    """The filter's blocks as one constant array, and their number.

    The driver receives at most ``MAX_BLOCKS`` numbers, however long the list.
    """
    blocks = max(1, min(MAX_BLOCKS, keys.count() // KEYS_PER_BLOCK + 1))
    words = [0] * blocks
    for block, word in keys.groupBy(_block(F.col("_key"), blocks)).agg(F.bit_or(_mask(F.col("_key")))).collect():
        words[block] = word
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>"), blocks


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest wins, and
    of equal ones "block".  Where no rule fits, a URL is blocked if its host and
    path are in ``listed`` (``host``, ``path``), else allowed.  Returns ``id_col``,
    ``host``, ``path``, ``rule`` (host and path of the rule, else null) and ``verdict``.

    * A missing URL, or one without ``://``, has an empty host and path.
    * Missing values in the lists and repeated entries change nothing.
    * Repeated pages each get a row.  Other input columns are ignored.
    """
    rule_keys = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat("host", "path").alias("_key"), F.length("path").alias("_size"), F.length(F.concat("host", "path")).alias("_long"), "verdict"
    )
    listed_keys = listed.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.concat("host", F.lit(LISTED), "path").alias("_key"), F.lit(0).alias("_size"), F.lit(0).alias("_long"), F.lit("block").alias("verdict")
    )
    # A rule's length is positive, so it outranks the listing; "block" sorts after "allow".
    keys = rule_keys.union(listed_keys).groupBy("_key", "_size", "_long").agg(F.max("verdict").alias("verdict"))
    bloom, blocks = _bloom_filter(keys)
    sizes = sorted(r[0] for r in rule_keys.select("_size").distinct().collect())

    host, path = host_and_path(F.col(url_col))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes]).cast("array<string>"), lambda p: p.isNotNull())
    wanted = F.concat(
        F.flatten(F.transform("_suffixes", lambda s: F.transform("_prefixes", lambda p: F.concat(s, p)))),
        F.array(F.concat("host", F.lit(LISTED), "path")),
    )
    parsed = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumns({"_suffixes": suffixes, "_prefixes": prefixes}).withColumn("_wanted", wanted)
    possible = F.filter("_wanted", lambda k: F.get(bloom, _block(k, blocks)).bitwiseAND(_mask(k)) == _mask(k))
    checked = parsed.select("_id", "host", "path", possible.alias("_possible"))

    passed = checked.where(F.size("_possible") == 0).select("_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    suspects = checked.where(F.size("_possible") > 0)
    probes = suspects.select("host", "path", F.explode("_possible").alias("_key")).distinct()
    best = F.max(F.struct("_long", "verdict", "_key"))
    found = join_hot(probes, keys, ["_key"]).groupBy("host", "path").agg(best.alias("_best"))
    judged = join_hot(suspects, found, ["host", "path"], "left").select(
        "_id", "host", "path", F.when(F.col("_best._long") > 0, F.col("_best._key")).alias("rule"), F.coalesce("_best.verdict", F.lit("allow")).alias("verdict")
    )
    return passed.union(judged).withColumnRenamed("_id", id_col)
