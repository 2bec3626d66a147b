"""Chat transcripts as training windows of limited length, with built-in functions only.

Prefix sums of turn tokens choose spans of whole turns.  Each later window repeats
the system turn and some history before its own turns.  The loss mask covers every
assistant text once: where it is new, not where it is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN_PATTERN = r"(?s)<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n"
TOKEN_PATTERN = r"\w+|[^\w\s]"
MARKER_TOKENS = 4


def escape(text: Column) -> Column:
    """Break every control string in a text by a backslash; :func:`unescape` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(conversations: DataFrame, budget_tokens: int = 1024, history_tokens: int = 256) -> DataFrame:
    """Cut conversations (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows.

    Returns ``conv_id``, ``window`` (rising, not always by one), ``formatted``,
    ``context_chars`` (how much of its start repeats earlier turns) and ``loss``, the
    parts under the loss mask as ``start`` and ``length`` in code points.

    A window holds at most ``budget_tokens`` words, punctuation marks and turn
    markers: the system turn, up to ``history_tokens`` of whole earlier turns, and
    its own turns.  A turn that does not fit is never cut and gets a window alone.

    * Missing roles and texts count as empty.  Turns with equal numbers are ordered
      by role and text, and those without a number come last; all are kept.
    * Only a system turn at the start of a conversation is repeated.
    * Other input columns are ignored.
    """
    blank = F.lit("")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", blank).alias("_role"), F.coalesce("text", blank).alias("_text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "_role", "_text")
    tokens = (F.regexp_count("_text", F.lit(TOKEN_PATTERN)) + MARKER_TOKENS).cast("long")
    header = F.concat(F.lit(START), F.replace(escape(F.col("_role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    placed = turns.withColumns({"_place": F.row_number().over(order), "_tokens": tokens, "_header": header, "_body": escape(F.col("_text"))})
    placed = placed.withColumns({
        "_system": (F.col("_place") == 1) & (F.col("_role") == "system"),
        "_rendered": F.concat("_header", "_body", F.lit(END + "\n")),
    })
    # Tokens of the turns before, without the system turn.
    in_order = Window.partitionBy("conv_id").orderBy("_place")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    counted = F.when(F.col("_system"), F.lit(0)).otherwise(F.col("_tokens"))
    first = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumns({
        "_begin": F.coalesce(F.sum(counted).over(before), F.lit(0)).cast("long"),
        "_head": F.first(F.when(F.col("_system"), F.col("_rendered")).otherwise(blank)).over(first),
        "_room": F.greatest(F.lit(1), budget_tokens - history_tokens - F.first(F.when(F.col("_system"), F.col("_tokens")).otherwise(0)).over(first)),
    })
    # Turns inside one multiple of the room form a span; a turn across a border is one by itself.
    placed = placed.withColumns({"_cell": F.expr("_begin div _room"), "_last": F.expr("(_begin + _tokens - 1) div _room")})
    span = 2 * F.col("_cell") + (F.col("_last") > F.col("_cell")).cast("long")
    placed = placed.withColumn("window", span)
    placed = placed.withColumn("window", F.when(F.col("_system"), F.coalesce(F.lead("window").over(in_order), F.lit(0))).otherwise(F.col("window")))
    recent = Window.partitionBy("conv_id").orderBy("_begin").rangeBetween(-history_tokens, -1)
    inside = Window.partitionBy("conv_id", "window").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumns({
        "_history": F.array_join(F.collect_list(F.when(~F.col("_system"), F.col("_rendered"))).over(recent), ""),
        "_offset": F.coalesce(F.sum(F.length("_rendered")).over(inside), F.lit(0)),
    })
    target = F.when(F.col("_role") == "assistant", F.struct((F.col("_offset") + F.length("_header")).alias("start"), F.length("_body").alias("length")))
    windows = placed.groupBy("conv_id", "window").agg(
        F.min(F.struct("_place", "_head", "_history")).alias("_first"),
        F.sort_array(F.collect_list(F.struct("_place", "_rendered"))).alias("_own"),
        F.sort_array(F.collect_list(target)).alias("_targets"),
    )
    context = F.when(F.col("_first._place") == 1, blank).otherwise(F.concat("_first._head", "_first._history"))
    windows = windows.withColumn("_context", context).withColumn("context_chars", F.length("_context"))
    return windows.select(
        "conv_id",
        "window",
        F.concat("_context", F.array_join(F.transform("_own", lambda t: t["_rendered"]), "")).alias("formatted"),
        "context_chars",
        F.transform("_targets", lambda t: F.struct((t["start"] + F.col("context_chars")).alias("start"), t["length"].alias("length"))).alias("loss"),
    )


def read_chats(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows.

    Returns ``conv_id``, ``turns`` (an array of ``role`` and ``text``, each turn
    once), ``loss_text`` (all text under the loss mask) and ``formatted_chars``.
    """
    own = F.expr("substring(formatted, context_chars + 1)")
    parts = [F.transform(F.regexp_extract_all(own, F.lit(TURN_PATTERN), F.lit(group)), unescape) for group in (1, 2)]
    turns = F.zip_with(*parts, lambda role, text: F.struct(role.alias("role"), text.alias("text")))
    under = F.transform("loss", lambda x: unescape(F.substring(F.col("formatted"), x["start"] + 1, x["length"])))
    read = windows.select("conv_id", F.struct("window", turns.alias("turns"), F.array_join(under, "").alias("loss")).alias("_part"), F.length("formatted").alias("_chars"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("_part")).alias("_parts"), F.sum("_chars").alias("formatted_chars"))
    return whole.select(
        "conv_id",
        F.flatten(F.transform("_parts", lambda p: p["turns"])).alias("turns"),
        F.array_join(F.transform("_parts", lambda p: p["loss"]), "").alias("loss_text"),
        "formatted_chars",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe, from the formatted output alone, what it holds."""
    read = read_chats(format_chats(conversations))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
