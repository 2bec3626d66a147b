"""Incremental maintenance of the corpus layers.

* :class:`CorpusStore` merges files received after a cutoff into a stored raw
  layer and refreshes the preprocessed layer, rewriting only the member
  partitions that hold a changed recording.  Untouched recordings inside those
  partitions are copied from the stored layer, not re-read from the input.
* :class:`ResumableIngest` ingests the corpus in arrival-ordered batches with a
  commit record per batch, so a stopped run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.operators.ranking import dense_positions
from strideline.plans.training import preprocess_by_member
from strideline.plans.workspace import Workspace, workspace_for
from strideline.sources import corpus, store

KEY = list(corpus.KEY)
FILE_COLUMNS = ["recording_id", "file_path", "header", "device", "recorded_at", "received_at"]
SAMPLE_SCHEMA = "member string, recording string, seq long, time double, ax double, ay double, az double"
# Every batch of a resumable ingest reads the lines once, so their number is fixed and not their size.
BATCHES = 8


def default_cutoff(recordings: DataFrame, share: float = 0.7):
    """A cutoff that leaves about ``1 - share`` of the received files for the merge."""
    q = recordings.select(F.percentile_approx(F.unix_micros("received_at"), share, 10000).alias("q")).collect()[0]["q"]
    return recordings.sparkSession.createDataFrame([(int(q),)], "q long").select(
        F.timestamp_micros("q").alias("t")
    ).collect()[0]["t"]


def with_line_versions(files: DataFrame, readings: DataFrame) -> DataFrame:
    """Files with the number and a checksum of their lines, which tell whether lines were added or corrected."""
    checksum = F.sum(F.xxhash64("row_no", "time", "ax", "ay", "az").cast("decimal(38,0)"))
    lines = readings.groupBy("recording_id").agg(F.count(F.lit(1)).alias("lines"), checksum.alias("checksum"))
    return files.join(lines, "recording_id", "left")


class CorpusStore:
    """A raw and a preprocessed layer kept current by merging newly received files."""

    def __init__(self, ws: Workspace, name: str):
        self.ws = ws
        self.spark = ws.spark
        self.root = ws.path(name)
        self.raw_path = f"{self.root}/raw"
        self.pre_path = f"{self.root}/preprocessed"
        self.files_path = f"{self.root}/files"
        self.pre_files_path = f"{self.root}/files_preprocessed"
        self.batches_path = f"{self.root}/batches"
        self.rejects_path = f"{self.root}/rejects"

    # -- state -------------------------------------------------------------
    def files(self) -> DataFrame:
        return self.spark.read.parquet(self.files_path)

    def _layer(self, path: str) -> DataFrame:
        return self.spark.read.schema(SAMPLE_SCHEMA).parquet(path).select(*corpus.SAMPLE_COLUMNS)

    def raw(self) -> DataFrame:
        return self._layer(self.raw_path)

    def preprocessed(self) -> DataFrame:
        return self._layer(self.pre_path)

    def _log_batch(self, cutoff, changed_files: int) -> None:
        row = self.spark.createDataFrame([(cutoff, changed_files)], "cutoff timestamp, changed_files long")
        row.withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(self.batches_path)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/staging/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # -- initial load ------------------------------------------------------
    def loaded(self) -> bool:
        return store.exists(self.spark, f"{self.files_path}/_SUCCESS")

    def load(self, recordings: DataFrame, readings: DataFrame, cutoff, with_preprocessed: bool = False) -> None:
        """Build the layers from the files received at or before ``cutoff``.

        The list of files is written last and marks the load as complete.
        """
        first = recordings.where(F.col("received_at") <= F.lit(cutoff))
        files = self._stage(with_line_versions(corpus.classify_files(first), readings), "files")
        corpus.samples_of(files.where(F.col("reason").isNull()), readings).write.mode("overwrite").partitionBy("member").parquet(self.raw_path)
        if with_preprocessed:
            processed, _ = preprocess_by_member(self.raw(), files.where(F.col("reason").isNull()), self.ws.signal)
            processed = processed.select(*corpus.SAMPLE_COLUMNS)
            processed.write.mode("overwrite").partitionBy("member").parquet(self.pre_path)
            files.write.mode("overwrite").parquet(self.pre_files_path)
        self._log_batch(cutoff, 0)
        store.replace_dir(self.spark, f"{self.root}/staging/files", self.files_path)

    # -- merge -------------------------------------------------------------
    def _changed(self, new: DataFrame, old: DataFrame, name: str) -> DataFrame:
        """Recordings whose file version, lines or acceptance differ between two lists of files, stored."""
        compared = ("recording_id", "reason", "lines", "checksum")
        o = old.select("file_path", *[F.col(c).alias(f"o_{c}") for c in compared])
        differs = F.lit(False)
        for c in compared:
            differs |= ~F.col(f"o_{c}").eqNullSafe(F.col(c))
        return self._stage(new.join(o, "file_path", "left").where(differs).select(*KEY).distinct(), name)

    def _rewrite(self, path: str, changed: DataFrame, fresh: DataFrame, name: str) -> None:
        """Replace the changed recordings of a layer; only the folders of their members are written."""
        members = changed.select("member").distinct()
        kept = self._layer(path).join(F.broadcast(members), "member", "left_semi").join(F.broadcast(changed), KEY, "left_anti")
        staging = f"{self.root}/staging/{name}"
        kept.unionByName(fresh.select(*corpus.SAMPLE_COLUMNS)).write.mode("overwrite").partitionBy("member").parquet(staging)
        # Folder names only, for the renames.
        store.replace_partitions(self.spark, path, staging, "member", [r["member"] for r in members.collect()])

    def merge(self, recordings: DataFrame, readings: DataFrame, cutoff) -> int:
        """Merge the files received after ``cutoff`` and changed lines of known ones; returns the number of changed recordings.

        The list of files is replaced last: a merge stopped before that is repeated as a whole.
        """
        store.restore_partitions(self.spark, self.raw_path)
        batch = recordings.where(F.col("received_at") > F.lit(cutoff)).select(*FILE_COLUMNS)
        current = corpus.classify_files(self.files().select(*FILE_COLUMNS).unionByName(batch))
        new = self._stage(with_line_versions(current, readings), "files")
        changed = self._changed(new, self.files(), "changed")
        n = changed.count()
        if n:
            accepted = new.where(F.col("reason").isNull()).join(changed, KEY, "left_semi")
            self._rewrite(self.raw_path, changed, corpus.samples_of(accepted, readings), "raw")
        self._log_batch(cutoff, n)
        store.replace_dir(self.spark, f"{self.root}/staging/files", self.files_path)
        return n

    def refresh_preprocessed(self) -> int:
        """Bring the preprocessed layer up to the raw one; returns the number of recomputed recordings.

        The layer keeps its own list of the files it was made from.  What differs from
        the raw layer's list is recomputed, whichever merges came in between.
        """
        store.restore_partitions(self.spark, self.pre_path)
        files = self.files()
        known = store.exists(self.spark, f"{self.pre_files_path}/_SUCCESS")
        changed = self._changed(files, self.spark.read.parquet(self.pre_files_path) if known else files.limit(0), "changed-preprocessed")
        n = changed.count()
        if n:
            accepted = files.where(F.col("reason").isNull()).join(changed, KEY, "left_semi")
            processed, rejected = preprocess_by_member(self.raw(), accepted, self.ws.signal)
            self._rewrite(self.pre_path, changed, processed, "preprocessed")
            self._replace_rejects(changed, rejected)
            self._stage(files, "files-preprocessed")
            store.replace_dir(self.spark, f"{self.root}/staging/files-preprocessed", self.pre_files_path)
        return n

    def _replace_rejects(self, changed: DataFrame, rejected: DataFrame) -> None:
        """Put the rejects of the changed recordings in place of their earlier ones."""
        ref = F.concat_ws("/", "member", "recording").alias("ref")
        rows = rejected.select(F.lit("recording").alias("kind"), ref, "reason")
        path = f"{self.rejects_path}/recording"
        if store.exists(self.spark, path):
            rows = self.spark.read.parquet(path).join(changed.select(ref), "ref", "left_anti").unionByName(rows)
        self._stage(rows, "rejects")
        store.replace_dir(self.spark, f"{self.root}/staging/rejects", path)


def upsert_corpus(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Raw layer after merging the files received after ``cutoff`` into a layer built before it."""
    ws = workspace_for(spark, tables_dir, incremental=True)
    recordings, readings = ws.table("recordings"), ws.table("readings")
    cutoff = cutoff or default_cutoff(recordings)
    st = CorpusStore(ws, f"upsert-{int(cutoff.timestamp() * 1e6)}")
    if not st.loaded():
        st.load(recordings, readings, cutoff)
    st.merge(recordings, readings, cutoff)
    ws.write(corpus.file_rejects(st.files()), f"upsert-{int(cutoff.timestamp() * 1e6)}-rejects")
    return st.raw()


def refresh_preprocessed_layer(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Preprocessed layer after a merge, recomputing only recordings whose raw rows changed."""
    ws = workspace_for(spark, tables_dir, incremental=True)
    recordings, readings = ws.table("recordings"), ws.table("readings")
    cutoff = cutoff or default_cutoff(recordings)
    tag = f"refresh-{int(cutoff.timestamp() * 1e6)}"
    st = CorpusStore(ws, tag)
    if not st.loaded():
        st.load(recordings, readings, cutoff, with_preprocessed=True)
    st.merge(recordings, readings, cutoff)
    st.refresh_preprocessed()
    return st.preprocessed()


class ResumableIngest:
    """Arrival-ordered batch ingest with a commit record per batch.

    A batch has ``batch_files`` files, by default an eighth of all new ones.  Each
    ``run`` plans further batches for files that are new or whose lines changed.
    ``run`` processes batches in order, skipping committed ones; a batch writes
    its file versions and their distinct lines to its own folder, then commits.
    ``finish`` builds the raw layer from committed batches only.
    """

    def __init__(self, ws: Workspace, name: str = "resume-ingest", batch_files: int | None = None):
        self.ws = ws
        self.spark = ws.spark
        self.root = ws.path(name)
        self.batch_files = batch_files

    def _plans(self) -> list[str]:
        """Folders of the plan, one per run that found something to do."""
        paths = []
        while store.exists(self.spark, f"{self.root}/plan/{len(paths)}/_SUCCESS"):
            paths.append(f"{self.root}/plan/{len(paths)}")
        return paths

    def _extend_plan(self) -> None:
        """Plan batches for the files that no batch holds as they are now."""
        paths = self._plans()
        new = with_line_versions(self.ws.table("recordings").select(*FILE_COLUMNS), self.ws.table("readings"))
        first = 0
        if paths:
            first = self.batches() + 1
            version = F.struct("lines", "checksum")
            known = self._plan().groupBy("recording_id").agg(F.max_by(version, "batch").alias("_known")).select(F.col("recording_id").alias("_id"), "_known")
            same = (F.col("recording_id") == F.col("_id")) & F.col("lines").eqNullSafe(F.col("_known.lines")) & F.col("checksum").eqNullSafe(F.col("_known.checksum"))
            new = new.join(known, same, "left_anti")
        n = new.count()
        if n or not paths:
            size = self.batch_files or -(-n // BATCHES) or 1
            ranked = dense_positions(new, [], ["received_at", "recording_id"], out="arrival")
            ranked.withColumn("batch", F.expr(f"{first} + arrival div {int(size)}")).write.mode("overwrite").parquet(f"{self.root}/plan/{len(paths)}")

    def _plan(self) -> DataFrame:
        if not self._plans():
            self._extend_plan()
        return self.spark.read.parquet(*self._plans())

    def committed(self, batch: int) -> bool:
        return store.exists(self.spark, f"{self.root}/commits/{batch}")

    def batches(self) -> int:
        row = self._plan().agg(F.max("batch").alias("b")).collect()[0]
        return -1 if row["b"] is None else int(row["b"])

    def run(self, stop_after: int | None = None) -> int:
        """Process uncommitted batches in order; stop after ``stop_after`` of them if given."""
        done = 0
        self._extend_plan()
        readings = self.ws.table("readings")
        for b in range(self.batches() + 1):
            if self.committed(b):
                continue
            if stop_after is not None and done >= stop_after:
                break
            files = self._plan().where(F.col("batch") == b).select(*FILE_COLUMNS)
            files.withColumn("batch", F.lit(b)).write.mode("overwrite").parquet(f"{self.root}/data/{b}/files")
            lines = readings.join(files.select("recording_id"), "recording_id", "left_semi").dropDuplicates(
                ["recording_id", "row_no"]
            )
            lines.withColumn("batch", F.lit(b)).write.mode("overwrite").parquet(f"{self.root}/data/{b}/lines")
            store.write_marker(self.spark, f"{self.root}/commits/{b}", str(b))
            done += 1
        return done

    def finish(self) -> DataFrame:
        """Raw layer from the committed batches; fails while a batch is uncommitted."""
        n = self.batches()
        missing = [b for b in range(n + 1) if not self.committed(b)]
        if missing:
            raise RuntimeError(f"batches {missing[:5]} are not committed yet")
        paths = [f"{self.root}/data/{b}" for b in range(n + 1)]
        # A file whose lines changed counts as its last batch has it.
        last = self._plan().groupBy("recording_id").agg(F.max("batch").alias("batch"))
        files, lines = (
            self.spark.read.parquet(*[f"{p}/{part}" for p in paths]).join(last, ["recording_id", "batch"], "left_semi").drop("batch")
            for part in ("files", "lines")
        )
        accepted = corpus.classify_files(files).where(F.col("reason").isNull())
        layer = corpus.samples_of(accepted, lines)
        return self.ws.layer(f"resume-ingest-layer/{n + 1}", lambda: layer, ("member",)).select(*corpus.SAMPLE_COLUMNS)


def resume_corpus_ingest(spark: SparkSession, tables_dir: str, batch_files: int | None = None) -> DataFrame:
    """Raw layer built by resumable, arrival-ordered batches."""
    job = ResumableIngest(workspace_for(spark, tables_dir, incremental=True), batch_files=batch_files)
    job.run()
    return job.finish()
