"""File-level helpers for stored layers: listing, replacing and removing partitions.

These only move or remove folders that the calling job wrote itself; partition
folders are swapped in with renames, so readers see either the old or the new
version of a partition.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

RENAMES_AT_ONCE = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_dir(spark: SparkSession, column: str, value: str) -> str:
    """Folder name Spark uses for ``column=value``."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{utils.escapePathName(column)}={utils.escapePathName(value)}"


def replace_partitions(
    spark: SparkSession, table: str, staging: str, column: str, values: list[str]
) -> None:
    """Make ``table``'s partitions ``values`` equal to those written under ``staging``.

    A value with no folder under ``staging`` loses its partition in ``table``.
    The old partition is first moved aside (outside the table folder), so a
    run stopped between the two renames can be repaired by
    :func:`restore_partitions` instead of losing the partition.
    """
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, table)
    aside = f"{table.rstrip('/')}_replaced"
    restore_partitions(spark, table)
    for value in values:
        name = partition_dir(spark, column, value)
        target = jvm.org.apache.hadoop.fs.Path(f"{table}/{name}")
        source = jvm.org.apache.hadoop.fs.Path(f"{staging}/{name}")
        backup = jvm.org.apache.hadoop.fs.Path(f"{aside}/{name}")
        if fs.exists(target):
            fs.mkdirs(backup.getParent())
            fs.rename(target, backup)
        if fs.exists(source):
            fs.mkdirs(target.getParent())
            fs.rename(source, target)
        if fs.exists(backup):
            fs.delete(backup, True)


def restore_partitions(spark: SparkSession, table: str) -> None:
    """Put back partitions that a stopped replacement moved aside and never replaced."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, table)
    aside = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}_replaced")
    if not fs.exists(aside):
        return
    for status in fs.listStatus(aside):
        moved = status.getPath()
        target = jvm.org.apache.hadoop.fs.Path(f"{table}/{moved.getName()}")
        if fs.exists(target):
            fs.delete(moved, True)
        else:
            fs.rename(moved, target)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically (write then rename)."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def markers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the markers in a folder, in order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(int(f.getPath().getName()) for f in fs.listStatus(p) if f.getPath().getName().isdigit())


def replace_dir(spark: SparkSession, staging: str, target: str) -> None:
    """Put the folder ``staging`` in place of ``target`` (both written by the caller)."""
    jvm = spark.sparkContext._jvm
    fs, t = _fs(spark, target)
    s = jvm.org.apache.hadoop.fs.Path(staging)
    if fs.exists(t):
        fs.delete(t, True)
    fs.mkdirs(t.getParent())
    fs.rename(s, t)


def rename_single_files(spark: SparkSession, root: str, names: Iterable[tuple[str, str]]) -> None:
    """Give the one part file in each folder below ``root`` the name that goes with the folder."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, root)

    def rename(item: tuple[str, str]) -> None:
        folder, name = item
        for found in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}/part-*")):
            # Built from two parts, so that a colon in a name is no scheme.
            fs.rename(found.getPath(), jvm.org.apache.hadoop.fs.Path(found.getPath().getParent(), jvm.org.apache.hadoop.fs.Path(None, None, name)))

    # Each call waits for the file system, so many run at a time.
    with ThreadPoolExecutor(max_workers=RENAMES_AT_ONCE) as pool:
        for _ in pool.map(rename, names):
            pass
