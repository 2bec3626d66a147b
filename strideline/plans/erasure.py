"""Removing one person's data from everything the jobs have stored.

The input tables stay as they are; remove the person there too, or the next ingest of
changed tables brings the data back.  Models keep what they learned until they are trained anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.functions.names import member_of
from strideline.plans import classify, training
from strideline.plans.workspace import Workspace, locked, workspace_for
from strideline.sources.store import replace_dir

# The tables that are accounted for, with the columns that their folders are made of.
REPORTED = {"raw": ("member",), "preprocessed": ("member",), "segments": ("split",), "features": ("split",), "predictions": ()}
# What the jobs derive on the way; built only if a query asked for it.
DERIVED = {"resampled": ("member",)} | dict.fromkeys(
    ("files", "splits", "window_features", "recording_features", "upload_headers", "upload_samples", "upload_checks", "upload_preprocessed", "upload_window_features"), ()
)
QUARANTINES = ("rejects/file", "rejects/recording", "rejects/window", "rejects/upload", "rejects/upload_window")


def largest_member(ws: Workspace) -> str | None:
    """The member with the most recordings; of several, the first by bytes."""
    counts = training.raw_layer(ws).groupBy("member").agg(F.count_distinct("recording").alias("recordings"))
    first = counts.orderBy(F.desc("recordings"), "member").first()
    return first and first["member"]


def _of_member(name: str, rows: DataFrame, uploads: DataFrame, member: str) -> DataFrame:
    """``rows`` of a stored table with ``_gone``, whether each belongs to the member."""

    def in_uploads(upload: Column) -> DataFrame:
        own = uploads.select(F.col("upload_id").alias("_own"))
        return rows.join(own, upload == F.col("_own"), "left").withColumn("_gone", F.col("_own").isNotNull()).drop("_own")

    if name in ("rejects/upload", "rejects/upload_window"):
        return in_uploads(F.substring_index("ref", "/", 1).cast("long"))
    if "upload_id" in rows.columns:
        return in_uploads(F.col("upload_id"))
    if name == "rejects/file":
        owner = member_of(F.col("ref"))
    elif name.startswith("rejects/"):
        owner = F.substring_index("ref", "/", 1)
    else:
        owner = F.col("member")
    return rows.withColumn("_gone", owner.eqNullSafe(F.lit(member)))


def _erase(ws: Workspace, name: str, folders: tuple[str, ...], uploads: DataFrame, member: str) -> tuple[int, int]:
    """Rewrite one stored table without the member's rows; returns its rows before and those removed.

    The remaining rows are written once, beside the table, and then take its place.  A run
    that stops between the two leaves no table, and the next run puts them there.
    """
    aside = f"erasing/{name}"
    if ws.has(aside) and not ws.has(name):
        replace_dir(ws.spark, ws.path(aside), ws.path(name))
    marked = _of_member(name, ws.read(name), uploads, member)
    before, removed = marked.agg(F.count(F.lit(1)), F.count_if("_gone")).first()
    if removed:
        # Without rows there would be no folders to read the columns from.
        ws.write(marked.where(~F.col("_gone")).drop("_gone"), aside, folders if removed < before else ())
        replace_dir(ws.spark, ws.path(aside), ws.path(name))
    return before, removed


@locked
def erase_from(ws: Workspace, member: str) -> DataFrame:
    """Remove a member from all tables, quarantines, summaries and exports of a workspace.

    Returns ``layer``, ``rows_before``, ``rows_removed`` and ``rows_after`` for the five tables
    that other jobs build on.  Members are compared exactly; anonymous uploads belong to
    nobody.  Only tables that hold rows of the member are written anew.  A stopped run can
    be repeated, and a member without data changes nothing.
    """
    uploads = ws.table("uploads").where(F.col("member") == member).select("upload_id").checkpoint()
    counts = {name: _erase(ws, name, folders, uploads, member) for name, folders in REPORTED.items()}
    for name in (*DERIVED, *QUARANTINES):
        if ws.has(name) or ws.has(f"erasing/{name}"):
            _erase(ws, name, DERIVED.get(name, ()), uploads, member)
    # These follow from the predictions; a stopped run may have left them behind.
    if not uploads.isEmpty():
        classify.publish(ws)
    rows = [(name, before, removed, before - removed) for name, (before, removed) in counts.items()]
    return ws.spark.createDataFrame(rows, "layer string, rows_before long, rows_removed long, rows_after long")


def build_all(ws: Workspace) -> None:
    """Build every table that the report counts."""
    training.segments(ws)
    training.feature_table(ws)
    classify.run(ws)


def erase_member(spark: SparkSession, tables_dir: str, member: str | None = None) -> DataFrame:
    """Erase a member, by default the one with the most recordings, from what the jobs stored for ``tables_dir``."""
    ws = workspace_for(spark, tables_dir)
    build_all(ws)
    member = largest_member(ws) if member is None else member
    return erase_from(ws, member)
