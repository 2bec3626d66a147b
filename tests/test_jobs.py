"""End-to-end jobs on the sample tables: stored layers, the laws each job keeps, incremental and streaming runs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline.config import FEATURE_NAMES
from strideline.operators import iir
from strideline.plans import incremental, modeling, signals, uploads
from strideline.plans.incremental import ResumableIngest
from strideline.plans.workspace import Workspace
from strideline.sources import store
from tests.conftest import rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preprocess_matches_numpy_chain(spark, data_root, folder):
    """The preprocessed layer equals fill, moving average and filter done per recording in NumPy."""
    tables = os.path.join(data_root, folder)
    raw = signals.ingest_corpus(spark, tables).toPandas()
    pre = signals.preprocess_corpus(spark, tables).toPandas().set_index(["member", "recording", "seq"]).sort_index()
    checked = 0
    for (m, r), g in raw.sort_values("seq").groupby(["member", "recording"]):
        g = g.ffill().bfill()
        if len(g) <= 15 or g[["ax", "ay", "az"]].isna().all().any():
            assert (m, r) not in pre.index.droplevel(2)
            continue
        for c in ("ax", "ay", "az"):
            sm = g[c].rolling(5, center=True).mean().ffill().bfill().to_numpy()
            exp = iir.filtfilt_highpass(sm) + sm.mean()
            got = pre.loc[(m, r), c].to_numpy()
            assert np.allclose(got, exp, rtol=1e-6, atol=1e-6)
        assert np.array_equal(pre.loc[(m, r), "time"].to_numpy(), g["time"].to_numpy())
        checked += 1
    assert checked > 0


def test_split_and_feature_laws(spark, tables):
    sp = modeling.stratified_split(spark, tables).toPandas()
    for label, g in sp.groupby("label"):
        n = len(g)
        counts = g.split.value_counts()
        assert counts.get("train", 0) == int(0.8 * n)
        assert counts.get("val", 0) == int(0.9 * n) - int(0.8 * n)
    ft = modeling.build_feature_table(spark, tables).toPandas()
    assert ft[list(FEATURE_NAMES)].notna().all().all()
    seg = modeling.build_segments(spark, tables)
    assert seg.where(F.size("samples") != 500).count() == 0
    counts = {r["split"]: r for r in modeling.split_counts(spark, tables).collect()}
    assert sum(r["windows"] for r in counts.values()) == seg.count()


def test_upload_outputs(spark, tables):
    preds = uploads.classify_uploads(spark, tables)
    summary = uploads.activity_summary(spark, tables).collect()
    assert sum(r["total_windows"] for r in summary) == preds.count()
    assert all(r["walking_windows"] + r["jumping_windows"] == r["total_windows"] for r in summary)
    bouts = uploads.activity_bouts(spark, tables).collect()
    assert sum(r["windows"] for r in bouts) == preds.count()


def test_resume_after_stops(spark, tables):
    ws = Workspace(spark, tables, root=f"{spark.conf.get('spark.checkpoint.dir', '/tmp/checkpoints')}/resume-test-{os.getpid()}")
    job = ResumableIngest(ws, batch_files=3)
    total = job.batches() + 1
    assert job.run(stop_after=1) == 1
    with pytest.raises(RuntimeError):
        job.finish()
    job2 = ResumableIngest(ws, batch_files=3)
    assert job2.run() == total - 1
    assert rows(job2.finish().collect()) == rows(signals.ingest_corpus(spark, tables).collect())


def test_refresh_equals_full_preprocess(spark, tables):
    got = rows(incremental.refresh_preprocessed_layer(spark, tables).collect(), places=5)
    assert got == rows(signals.preprocess_corpus(spark, tables).collect(), places=5)


def test_upload_quality_matches_pandas(spark, tables):
    from strideline.plans import reports

    samples = uploads.scan_uploads(spark, tables).toPandas().sort_values(["upload_id", "seq"])
    got = {r["upload_id"]: r for r in reports.upload_signal_quality(spark, tables).collect()}
    assert set(got) == set(samples.upload_id)
    for uid, g in samples.groupby("upload_id"):
        prev = g["time"].shift(1)
        both = g["time"].notna() & prev.notna()
        r = got[uid]
        assert r["samples"] == len(g)
        assert r["missing_ax"] == int(g["ax"].isna().sum())
        assert r["repeated_time"] == int((both & (g["time"] == prev)).sum())
        assert r["backward_time"] == int((both & (g["time"] < prev)).sum())


def test_partition_swap_recovers(spark, tmp_path):
    from strideline.sources import store

    table = str(tmp_path / "layer")
    staging = str(tmp_path / "staging")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "member string, v int")
    df.write.partitionBy("member").parquet(table)
    spark.createDataFrame([("a", 10)], "member string, v int").write.partitionBy("member").parquet(staging)
    # a replacement stopped after moving partition b aside
    name_b = store.partition_dir(spark, "member", "b")
    os_aside = tmp_path / "layer_replaced"
    os_aside.mkdir()
    (tmp_path / "layer" / name_b).rename(os_aside / name_b)
    store.replace_partitions(spark, table, staging, "member", ["a"])
    got = sorted(map(tuple, spark.read.parquet(table).select("member", "v").collect()))
    assert got == [("a", 10), ("b", 2)]


def test_refresh_after_a_stop_between_merge_and_refresh(spark, tables):
    ws = Workspace(spark, tables, root=f"{spark.conf.get('spark.checkpoint.dir', '/tmp/checkpoints')}/refresh-stop-{os.getpid()}")
    recordings, readings = ws.table("recordings"), ws.table("readings")
    cutoff = incremental.default_cutoff(recordings)
    incremental.CorpusStore(ws, "stopped").load(recordings, readings, cutoff, with_preprocessed=True)
    assert incremental.CorpusStore(ws, "stopped").merge(recordings, readings, cutoff) > 0
    restarted = incremental.CorpusStore(ws, "stopped")
    assert restarted.merge(recordings, readings, cutoff) == 0
    assert restarted.refresh_preprocessed() > 0
    assert restarted.refresh_preprocessed() == 0
    assert rows(restarted.preprocessed().collect(), places=5) == rows(signals.preprocess_corpus(spark, tables).collect(), places=5)


def test_calibration_counts_all_windows(spark, tables):
    whole = modeling.model_calibration(spark, tables)
    assert whole.agg(F.sum("windows")).first()[0] == modeling.predict_proba(spark, tables).count()
    parts = [modeling.model_calibration(spark, tables, split=s).agg(F.sum("windows")).first()[0] for s in ("train", "val", "test")]
    assert sum(parts) == whole.agg(F.sum("windows")).first()[0]
