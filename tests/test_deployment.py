"""Model promotion, penalty search, relabelling, resampling, delivery tracking and dropped windows."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime

import pytest

from strideline.config import DEFAULT_SIGNAL
from strideline.operators.resample import resample
from strideline.plans import modeling, reports, uploads
from strideline.plans.workspace import Workspace, workspace_for
from strideline.sources.model_store import  load_model
from strideline.streaming.delivery_stream import DeliveryStream, stream_upload_delivery


def _grid(samples, max_gap=1.0):
    """Grid values of one recording by a plain loop."""
    kept = []
    for time, value in samples:
        if time is not None and (not kept or time > kept[-1][0]):
            kept.append((time, value))
    out = {}
    for (t0, v0), (t1, v1) in zip(kept, kept[1:]):
        if t1 - t0 <= max_gap + 1e-9:
            for k in range(math.floor(t0 * 100), math.ceil(t1 * 100) + 1):
                if t0 <= k / 100 <= t1:
                    out[k] = v0 + (v1 - v0) * (k / 100 - t0) / (t1 - t0)
    return out


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_resampling_matches_a_loop(spark, block):
    """Made-up recordings with repeated, backward and missing times, gaps and negative times."""
    recordings = {
        "plain": [(0.0, 1.0), (0.02, 3.0)],
        "odd": [(-0.035, 0.0), (-0.011, 2.0), (0.0, 1.0), (0.0, 9.0), (None, 5.0), (-1.0, 7.0), (0.034, 4.0), (1.5, 2.0), (1.51, 3.0), (2.51, 8.0), (9.0, 1.0)],
        "alone": [(0.5, 1.0)],
        "late": [(5.0, 1.0), *[(i / 70, float(i)) for i in range(8)], (5.013, 2.0), (5.2, 0.0)],
    }
    data = [(name, i, t, v, -v, None) for name, samples in recordings.items() for i, (t, v) in enumerate(samples)]
    df = spark.createDataFrame(data, "recording string, seq long, time double, ax double, ay double, az double")
    found = resample(df, ["recording"], params=replace(DEFAULT_SIGNAL, block_samples=block)).collect()
    expected = {(name, k): v for name, samples in recordings.items() for k, v in _grid(samples).items()}
    assert len(found) == len(expected)
    for r in found:
        value = expected[r["recording"], r["k"]]
        assert r["ax"] == pytest.approx(value) and r["ay"] == pytest.approx(-value) and r["az"] is None


def test_delivery_in_any_order_and_with_replays(spark, sf001):
    """Made-up deliveries: notes before lines, a replayed batch, and lines without an upload."""
    job = DeliveryStream(Workspace(spark, sf001, workspace_for(spark, sf001).path("delivery-test")))
    lines = "upload_id long, line_no long, line string"
    note = "upload_id long, line_count long, closed_at timestamp"
    job.on_batch("upload_manifests", spark.createDataFrame([(1, 3, datetime(2024, 1, 1)), (2, 1, None), (4, 2, None), (9, 1, None)], note), 0)
    job.on_batch("upload_lines", spark.createDataFrame([(1, 0, "a"), (1, 1, ""), (2, 0, "a"), (2, 1, "b"), (8, 0, "x")], lines), 0)
    job.on_batch("uploads", spark.createDataFrame([(1,), (2,), (3,), (4,)], "upload_id long"), 0)
    assert {r[0]: r[1:] for r in job.refresh().collect()}[1] == (2, 3, "incomplete")
    for _ in range(2):
        job.on_batch("upload_lines", spark.createDataFrame([(1, 2, "c")], lines), 1)
    assert {r[0]: r[1:] for r in job.refresh().collect()} == {
        1: (3, 3, "complete"), 2: (2, 1, "surplus"), 3: (0, None, "unannounced"), 4: (0, 2, "incomplete"),
    }


def test_delivery_of_the_tables(spark, sf001):
    ws = workspace_for(spark, sf001)
    lines = {r[0]: r[1] for r in ws.table("upload_lines").groupBy("upload_id").count().collect()}
    for _ in range(2):
        found = {r["upload_id"]: r["received_lines"] for r in stream_upload_delivery(spark, sf001).collect()}
        assert found == {r[0]: lines.get(r[0], 0) for r in ws.table("uploads").select("upload_id").collect()}


def test_dropped_windows_by_channel(spark, sf001):
    found = reports.window_reject_profile(spark, sf001).toPandas()
    assert set(found["source"]) == {"corpus", "trial"}
    assert (found.groupby(["source", "member", "recording"]).size() == 4).all()
    assert (found.null_windows <= found.dropped_windows).all() and (found.dropped_windows <= found.windows).all()
    kept = modeling.classify_windows(spark, sf001).count()
    corpus = found[(found.source == "corpus") & (found.channel == "ax")]
    assert (corpus.windows - corpus.dropped_windows).sum() == kept
    assert found[found.source == "trial"].null_windows.sum() > 0
