"""Access to the input tables, stored as Parquet under one folder.

Each table lives at ``<root>/<name>.parquet``.  Readers return lazy DataFrames so
that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

# Schemas of the input tables, used by the batch and streaming readers.
SCHEMAS = {
    "recordings": T.StructType([
        T.StructField("recording_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "readings": T.StructType([
        T.StructField("recording_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("ax", T.DoubleType()),
        T.StructField("ay", T.DoubleType()),
        T.StructField("az", T.DoubleType()),
    ]),
    "uploads": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "upload_lines": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "upload_manifests": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("closed_at", T.TimestampType()),
    ]),
    "model_weights": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]),
}

# Device trials have the same form as the corpus.
SCHEMAS |= {f"trial_{name}": SCHEMAS[name] for name in ("recordings", "readings")}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; the declared schema avoids a footer scan for inference."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    The table may be a file or a folder of part files.  New Parquet files in the
    folder, or next to the file (``<name>*.parquet``), are picked up as they arrive.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(root, f"{name}*.parquet"))
