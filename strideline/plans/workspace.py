"""Where the jobs keep their layers: a folder per corpus under the checkpoint folder.

Jobs write every layer (raw and preprocessed signals, splits, segments, features,
model, metrics, predictions, rejects) as Parquet, so later jobs read a short
plan instead of recomputing a long lineage, and a lost executor never forces a
recomputation from the input tables.  The folder lives under the shared folder
named by the session's ``spark.checkpoint.dir``; the library never invents a
machine-local folder.
"""

from __future__ import annotations

import functools
import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strideline.config import DEFAULT_MODEL, DEFAULT_SIGNAL, DEFAULT_SPLIT, ModelParams, SignalParams, SplitParams
from strideline.sources.tables import read_table

# Columns that layers are partitioned by, all text.
TEXT_FOLDERS = {"member", "split"}


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def input_version(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the names, sizes and times of all files under ``tables_dir``; it changes when a table does."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


class Workspace:
    """Stored layers of one corpus (one folder of input tables) for one application run."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        root: str | None = None,
        signal: SignalParams = DEFAULT_SIGNAL,
        split: SplitParams = DEFAULT_SPLIT,
        model: ModelParams = DEFAULT_MODEL,
        table_prefix: str = "",
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        if root is None:
            digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
            root = f"{checkpoint_base(spark)}/strideline/{spark.sparkContext.applicationId}/{digest}"
        self.root = root.rstrip("/")
        self.signal = signal
        self.split = split
        self.model = model
        self.table_prefix = table_prefix
        self.memo: dict[str, object] = {}
        self._locks: dict[str, threading.RLock] = {}
        self._locks_guard = threading.Lock()

    def lock_for(self, name: str) -> threading.RLock:
        """The lock of one layer or job step; different layers can be built at the same time."""
        with self._locks_guard:
            return self._locks.setdefault(name, threading.RLock())

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, f"{self.table_prefix}{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return _fs_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """Read a layer; folder names such as ``member=007`` stay strings."""
        found = self.spark.read.parquet(self.path(name))
        if all(found.schema[c].dataType == T.StringType() for c in TEXT_FOLDERS & set(found.columns)):
            return found
        fields = [T.StructField(f.name, T.StringType() if f.name in TEXT_FOLDERS else f.dataType) for f in found.schema]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path(name))

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as layer ``name``, replacing a previous version, and read it back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def layer(self, name: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Read layer ``name``, building and writing it first when absent.

        Building holds the layer's lock, so queries run from several threads
        never write the same layer twice at once.
        """
        with self.lock_for(f"layer:{name}"):
            if not self.has(name):
                self.write(build(), name, partition_by)
        return self.read(name)


def locked(fn):
    """Run a job step that takes the workspace first while holding that step's lock."""

    @functools.wraps(fn)
    def run(ws: Workspace, *args, **kwargs):
        with ws.lock_for(f"step:{fn.__module__}.{fn.__name__}"):
            return fn(ws, *args, **kwargs)

    return run


_WORKSPACES: dict[tuple[str, ...], Workspace] = {}
_WORKSPACES_LOCK = threading.Lock()


def workspace_for(spark: SparkSession, tables_dir: str, incremental: bool = False) -> Workspace:
    """The workspace of ``tables_dir`` for this application.

    A change of the input files leads to a new workspace, so no job reads layers of
    older input.  Incremental jobs and streams keep one workspace and merge the changes into
    it, also when a later application goes on with them.
    """
    version = "incremental" if incremental else input_version(spark, tables_dir)
    key = (spark.sparkContext.applicationId, tables_dir, version)
    with _WORKSPACES_LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None or ws.spark is not spark:
            digest = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
            run = "" if incremental else f"{spark.sparkContext.applicationId}/"
            root = f"{checkpoint_base(spark)}/strideline/{run}{digest}-{version}"
            ws = Workspace(spark, tables_dir, root)
            _WORKSPACES[key] = ws
    return ws
