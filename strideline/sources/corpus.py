"""Corpus files: names, header checks, current versions and the raw signal layer.

A corpus file is a received file at ``rawData/<member>/<name>.csv``.  A path can
be received several times; the version with the latest ``received_at`` counts
(ties go to the larger ``recording_id``).  Its lines arrive in ``readings``, where
a line may be delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.functions import headers, names

KEY = ("member", "recording")
LINES_PER_BLOCK = 1_000_000
SHARE = "_share"
RECORDINGS_PER_SHARE = 64
SAMPLE_COLUMNS = ("member", "recording", "seq", "time", "ax", "ay", "az")


def recording_names(recordings: DataFrame) -> DataFrame:
    """Member, recording name, corpus membership and export name of every received file."""
    path = F.col("file_path")
    fname = names.file_name(path)
    return recordings.select(
        "recording_id",
        names.member_of(path).alias("member"),
        names.recording_of(fname).alias("recording"),
        names.is_corpus_file(path).alias("is_corpus"),
        names.export_name(fname).alias("export_name"),
    )


def current_versions(recordings: DataFrame) -> DataFrame:
    """The version that counts for every corpus path, with member and recording.

    One aggregate per path keeps the latest ``received_at`` (then the larger
    ``recording_id``); it combines map-side, so no path's history is sorted.
    """
    path = F.col("file_path")
    corpus = recordings.where(names.is_corpus_file(path))
    latest = corpus.groupBy("file_path").agg(
        F.max_by(
            F.struct("recording_id", "header", "device", "recorded_at", "received_at"),
            F.struct("received_at", "recording_id"),
        ).alias("v")
    )
    return latest.select(
        F.col("v.recording_id").alias("recording_id"),
        "file_path",
        F.col("v.header").alias("header"),
        F.col("v.device").alias("device"),
        F.col("v.recorded_at").alias("recorded_at"),
        F.col("v.received_at").alias("received_at"),
        names.member_of(path).alias("member"),
        names.recording_of(names.file_name(path)).alias("recording"),
    )


def select_axes(current: DataFrame) -> DataFrame:
    """Positions of the four exact training column names in each current header."""
    hn = headers.header_names(F.col("header"))
    required = list(headers.TRAINING_HEADER.values())
    pos = {t: headers.exact_position(hn, name) for t, name in headers.TRAINING_HEADER.items()}
    accepted = F.lit(True)
    for t in headers.TARGETS:
        accepted = accepted & pos[t].isNotNull()
    extra = F.size(F.filter(hn, lambda x: ~x.isin(*required)))
    return current.select(
        "recording_id",
        pos["time"].alias("time_col"),
        pos["ax"].alias("ax_col"),
        pos["ay"].alias("ay_col"),
        pos["az"].alias("az_col"),
        accepted.alias("accepted"),
        extra.cast("int").alias("extra_columns"),
    )


def classify_files(recordings: DataFrame) -> DataFrame:
    """Current corpus versions with ``reason`` NULL when accepted.

    Reasons: 'missing_columns' when the header lacks a training column, else
    'duplicate_name' when two accepted files share member and recording.
    """
    current = current_versions(recordings)
    checked = current.join(select_axes(current).select("recording_id", "accepted"), "recording_id")
    ok = checked.where("accepted")
    dup = ok.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    checked = checked.join(dup, list(KEY), "left")
    reason = (
        F.when(~F.col("accepted"), F.lit("missing_columns"))
        .when(F.col("_copies").isNotNull(), F.lit("duplicate_name"))
        .otherwise(F.lit(None).cast("string"))
    )
    return checked.select(
        "recording_id", "file_path", "member", "recording", "header", "device", "recorded_at", "received_at",
        reason.alias("reason"),
    )


def file_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit("file").alias("kind"), F.col("file_path").alias("ref"), "reason"
    )


def with_shares(accepted: DataFrame) -> DataFrame:
    """Accepted files with ``_share``, the part of the member's recordings that each belongs to.

    Layers are stored by member.  Rows that are dealt out by member and share leave one
    file per member, and a member with very many recordings is still spread over many tasks.
    """
    shares = accepted.groupBy("member").agg(F.ceil(F.count(F.lit(1)) / RECORDINGS_PER_SHARE).alias("_shares"))
    place = F.pmod(F.xxhash64("recording"), F.col("_shares"))
    return accepted.join(shares, "member").withColumn(SHARE, place).drop("_shares")


def samples_of(accepted: DataFrame, readings: DataFrame) -> DataFrame:
    """One sample per distinct line of each accepted file version.

    Copies of a line (same ``recording_id`` and ``row_no``) count once; NaN
    becomes NULL.  The accepted-file table has one row per file, thousands of times
    fewer than lines, so it is broadcast and the lines move only once: to the share of
    their member (see :func:`with_shares`) and their block of lines, which spreads a
    very long recording over many tasks.
    """
    place = ["member", SHARE, "_block"]
    lines = readings.join(F.broadcast(with_shares(accepted).select("recording_id", *KEY, SHARE)), "recording_id")
    lines = lines.withColumn("_block", F.expr(f"row_no div {LINES_PER_BLOCK}")).repartition(*place)
    # The name follows from the id; as a key it lets Spark drop the copies by hashing instead of sorting all lines.
    lines = lines.dropDuplicates([*place, "recording", "recording_id", "row_no"])
    return lines.select(
        "member",
        "recording",
        F.col("row_no").alias("seq"),
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("time", "ax", "ay", "az")],
    )


def ingest(recordings: DataFrame, readings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw signal layer of the current corpus.

    Returns ``(samples, files, rejects)``: the samples, the classified current
    files (accepted ones have a NULL reason), and the file rejects.
    """
    files = classify_files(recordings)
    accepted = files.where(F.col("reason").isNull())
    return samples_of(accepted, readings), files, file_rejects(files)


def read_layer(layer_df: DataFrame, member: str | None = None, recording: str | None = None) -> DataFrame:
    """Rows of a stored layer for all recordings, one member or one recording.

    Filters on the partition column ``member`` prune folders at the scan.
    """
    out = layer_df
    if member is not None:
        out = out.where(F.col("member") == F.lit(member))
    if recording is not None:
        out = out.where(F.col("recording") == F.lit(recording))
    return out.select(*SAMPLE_COLUMNS)
