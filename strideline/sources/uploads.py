"""Uploaded CSV files, received as raw text lines: header resolution and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.config import DEFAULT_SIGNAL, SignalParams
from strideline.functions import csvline, headers
from strideline.operators.ranking import rank_in_blocks

KEY = ("upload_id",)


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 0).select("upload_id", F.col("line").alias("header"))


def resolve_columns(lines: DataFrame) -> DataFrame:
    """Map each upload's header names to time and the three axes by the alias rules.

    Header names are exploded to one row per name and resolved by an ordinary
    aggregate per upload, so the rules run once per name in generated code.
    """
    names = header_lines(lines).select("upload_id", F.posexplode(headers.header_names(F.col("header"))).alias("pos", "name"))
    targets = names.withColumn("target", headers.alias_target(F.col("name")))
    agg = targets.groupBy("upload_id").agg(
        *[F.min(F.when(F.col("target") == t, F.col("pos"))).cast("int").alias(f"{t}_col") for t in headers.TARGETS],
        *[F.count(F.when(F.col("target") == t, 1)).alias(f"_n_{t}") for t in headers.TARGETS],
    )
    any_missing = F.lit(False)
    any_double = F.lit(False)
    for t in headers.TARGETS:
        any_missing = any_missing | (F.col(f"_n_{t}") == 0)
        any_double = any_double | (F.col(f"_n_{t}") >= 2)
    status = F.when(any_missing, F.lit("missing")).when(any_double, F.lit("ambiguous")).otherwise(F.lit("ok"))
    missing = F.filter(
        F.array(*[F.when(F.col(f"_n_{t}") == 0, F.lit(t)) for t in headers.TARGETS]), lambda v: v.isNotNull()
    )
    return agg.select(
        "upload_id", status.alias("status"), "time_col", "ax_col", "ay_col", "az_col", missing.alias("missing")
    )


def scan_uploads(lines: DataFrame, resolved: DataFrame | None = None, params: SignalParams = DEFAULT_SIGNAL) -> DataFrame:
    """Typed samples of every upload whose header resolves.

    Empty and blank lines are skipped; ``seq`` is the rank of a line among its
    upload's data lines.  The resolved-header table has one row per upload and is
    joined on ``upload_id`` (broadcast by the planner when small).
    """
    resolved = resolve_columns(lines) if resolved is None else resolved
    ok = resolved.where(F.col("status") == "ok").select("upload_id", "time_col", "ax_col", "ay_col", "az_col")
    data = lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(r"^\s*$"))
    data = data.join(ok, "upload_id")
    fields = csvline.split_fields(F.col("line"))
    parsed = data.withColumn("_f", fields).select(
        "upload_id",
        "line_no",
        *[
            csvline.parse_number(csvline.field_at(F.col("_f"), F.col(f"{t}_col"))).alias(t)
            for t in ("time", "ax", "ay", "az")
        ],
    )
    ranked = rank_in_blocks(parsed, KEY, "line_no", "seq", params.block_samples)
    return ranked.select("upload_id", "seq", "time", "ax", "ay", "az")


def check_length(lines: DataFrame, samples: DataFrame | None = None, resolved: DataFrame | None = None,
                 params: SignalParams = DEFAULT_SIGNAL) -> DataFrame:
    """Whether each upload can be scored, with the first failing reason.

    Reasons in order: 'missing_columns', 'ambiguous_columns', 'too_short'
    (fewer samples than one window), 'empty_axis' (an axis NULL on every row).
    """
    resolved = resolve_columns(lines) if resolved is None else resolved
    samples = scan_uploads(lines, resolved, params) if samples is None else samples
    stats = samples.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(f"_nn_{c}") for c in ("ax", "ay", "az")]
    )
    j = resolved.select("upload_id", "status").join(stats, "upload_id", "left")
    samples_col = F.when(F.col("status") == "ok", F.coalesce(F.col("_n"), F.lit(0))).cast("long")
    empty = (F.coalesce(F.col("_nn_ax"), F.lit(0)) == 0) | (F.coalesce(F.col("_nn_ay"), F.lit(0)) == 0) | (
        F.coalesce(F.col("_nn_az"), F.lit(0)) == 0
    )
    reason = (
        F.when(F.col("status") == "missing", F.lit("missing_columns"))
        .when(F.col("status") == "ambiguous", F.lit("ambiguous_columns"))
        .when(samples_col < params.window_samples, F.lit("too_short"))
        .when(empty, F.lit("empty_axis"))
        .otherwise(F.lit(None).cast("string"))
    )
    return j.select(
        "upload_id", samples_col.alias("samples"), reason.isNull().alias("accepted"), reason.alias("reason")
    )


def header_profile(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploaded files per distinct header layout, with status and app versions."""
    heads = header_lines(lines).select("upload_id", headers.layout(F.col("header")).alias("layout"))
    j = heads.join(resolve_columns(lines).select("upload_id", "status"), "upload_id")
    j = j.join(uploads.select("upload_id", "app_version"), "upload_id", "left")
    return j.groupBy("layout").agg(
        F.first("status").alias("status"),
        F.count(F.lit(1)).alias("uploads"),
        F.array_sort(F.array_distinct(F.collect_set("app_version"))).alias("app_versions"),
    )
