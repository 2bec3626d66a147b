"""Queries without reference SQL, checked against brute-force NumPy/pandas versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from strideline.config import FEATURE_NAMES
from strideline.plans import modeling, signals, uploads
from strideline.plans.classify import current_model
from strideline.plans.workspace import workspace_for


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_recording_features_brute_force(spark, tables):
    pre = signals.preprocess_corpus(spark, tables).toPandas()
    got = {(r["member"], r["recording"]): r for r in signals.recording_features(spark, tables).collect()}
    for (m, r), g in pre.groupby(["member", "recording"]):
        row = got[(m, r)]
        assert row["samples"] == len(g)
        mag = np.sqrt(g.ax ** 2 + g.ay ** 2 + g.az ** 2)
        for name, x in (("ax", g.ax), ("magnitude", mag)):
            x = x.to_numpy()
            d = x - x.mean()
            m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
            assert row[f"{name}_median"] == pytest.approx(np.median(x), rel=1e-12, abs=1e-12)
            assert row[f"{name}_std"] == pytest.approx(x.std(ddof=1), rel=1e-9)
            assert row[f"{name}_rms"] == pytest.approx(np.sqrt((x ** 2).mean()), rel=1e-9)
            assert row[f"{name}_skew"] == pytest.approx(m3 / m2 ** 1.5, rel=1e-6, abs=1e-9)
            assert row[f"{name}_kurtosis"] == pytest.approx(m4 / m2 ** 2 - 3, rel=1e-6, abs=1e-9)


def test_upload_labels_rescored(spark, tables):
    """Every window's class equals the sign of the margin recomputed from its features."""
    ws = workspace_for(spark, tables)
    model = current_model(ws)
    from strideline.plans.classify import window_features_of_uploads

    feats = window_features_of_uploads(ws).toPandas().set_index(["upload_id", "window_index"])
    preds = uploads.classify_uploads(spark, tables).toPandas()
    assert len(preds) == len(feats.dropna())
    for _, p in preds.iterrows():
        f = feats.loc[(p.upload_id, p.window_index)]
        z = np.array([(f[n] - model.mean[i]) / model.scale[i] for i, n in enumerate(model.features)])
        margin = model.intercept + float(np.dot(model.weight, z))
        if abs(margin) > 1e-4:
            assert p.label_numeric == int(margin > 0)
        assert p.label == ("jumping" if p.label_numeric == 1 else "walking")


def test_label_samples_brute_force(spark, tables):
    ws = workspace_for(spark, tables)
    from strideline.plans.classify import upload_preprocessed

    samples = upload_preprocessed(ws).toPandas()
    wins = uploads.classify_uploads(spark, tables).toPandas()
    expected = set()
    for uid, g in samples.groupby("upload_id"):
        w = wins[wins.upload_id == uid]
        for _, s in g.iterrows():
            if pd.isna(s.time):
                continue
            hit = w[(w.start_time_s <= s.time) & (s.time <= w.end_time_s)]
            expected |= {(uid, int(s.seq), int(k)) for k in hit.window_index}
    got = {(r["upload_id"], r["seq"], r["window_index"]) for r in uploads.label_samples(spark, tables).collect()}
    assert got == expected


def test_activity_bouts_brute_force(spark, tables):
    wins = uploads.classify_uploads(spark, tables).toPandas().sort_values(["upload_id", "window_index"])
    expected = []
    for uid, g in wins.groupby("upload_id"):
        bouts = []
        for _, w in g.iterrows():
            if bouts and bouts[-1][1] == w.label:
                bouts[-1][3] = w.window_index
                bouts[-1][4] += 1
                bouts[-1][6] = w.end_time_s
            else:
                bouts.append([uid, w.label, w.window_index, w.window_index, 1, w.start_time_s, w.end_time_s])
        expected += [(b[0], i, *b[1:]) for i, b in enumerate(bouts)]
    got = sorted(tuple(r) for r in uploads.activity_bouts(spark, tables).collect())
    assert got == sorted(tuple(e) for e in expected)


def test_approximations_within_bounds(spark, tables):
    ft = modeling.build_feature_table(spark, tables).toPandas()
    n = len(ft)
    for r in signals.approx_feature_quantiles(spark, tables).collect():
        values = np.sort(ft[r["feature"]].to_numpy())
        rank_lo = np.searchsorted(values, r["value"], side="left")
        rank_hi = np.searchsorted(values, r["value"], side="right")
        target = r["q"] * n
        assert rank_lo - 0.01 * n - 1 <= target <= rank_hi + 0.01 * n + 1
    up = workspace_for(spark, tables).table("uploads").toPandas()
    up["day"] = pd.to_datetime(up.submitted_at, utc=True).dt.date
    exact = up.groupby("day").agg(uploads=("upload_id", "size"), members=("member", "nunique"))
    for r in uploads.approx_daily_active_members(spark, tables).collect():
        assert r["uploads"] == exact.loc[r["day"], "uploads"]
        assert abs(r["members"] - exact.loc[r["day"], "members"]) <= 0.05 * exact.loc[r["day"], "members"]


def test_feature_drift_exact_parts(spark, tables):
    ft = modeling.build_feature_table(spark, tables).toPandas()
    got = {r["feature"]: r for r in uploads.feature_drift(spark, tables).collect()}
    assert set(got) == set(FEATURE_NAMES)
    for name in ("ax_mean", "magnitude_std"):
        x = ft[name].dropna().to_numpy()
        assert got[name]["corpus_mean"] == pytest.approx(x.mean(), rel=1e-9)
        assert got[name]["corpus_std"] == pytest.approx(x.std(), rel=1e-9)


def test_member_holdout_laws(spark, tables):
    ft = modeling.build_feature_table(spark, tables).toPandas()
    rows = modeling.member_holdout_evaluation(spark, tables).collect()
    sizes = ft.groupby("member").size()
    assert {r["member"] for r in rows} == set(sizes.index)
    for r in rows:
        assert r["windows"] == sizes[r["member"]] and 0 <= r["correct"] <= r["windows"]
