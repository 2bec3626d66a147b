"""Scoring, metrics, the logistic fit and the gradient-descent curves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline.config import FEATURE_NAMES, ModelParams
from strideline.operators import metrics
from strideline.operators.holdout import leave_one_out
from strideline.operators.model import (
    LinearModel, fit_scaler, margin, objective_gradient, sigmoid, train_logistic, train_penalties, training_history,
)


def _features(spark, n=300, seed=11):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, size=n)
    x = rng.normal(size=(n, len(FEATURE_NAMES))) + y[:, None] * np.linspace(0.1, 1.0, len(FEATURE_NAMES))
    split = np.where(np.arange(n) % 5 == 0, "val", "train")
    rows = [(str(split[i]), int(y[i]), *map(float, x[i])) for i in range(n)]
    schema = "split string, label int, " + ", ".join(f"{f} double" for f in FEATURE_NAMES)
    return spark.createDataFrame(rows, schema), x, y, split


def test_zero_model(spark):
    df, _, _, _ = _features(spark, 20)
    zero = LinearModel(FEATURE_NAMES, (0.0,) * 40, (1.0,) * 40, (0.0,) * 40, 0.0)
    scored = df.select("label", sigmoid(margin(zero)).alias("probability"),
                       (margin(zero) > 0).cast("int").alias("prediction"))
    assert {r["probability"] for r in scored.collect()} == {0.5}
    assert metrics.log_loss(scored).collect()[0]["log_loss"] == pytest.approx(0.693147, rel=1e-6)
    assert {r["prediction"] for r in scored.collect()} == {0}


def test_report_from_published_matrix(spark):
    counts = spark.createDataFrame([(132, 0, 5, 94)], "c00 long, c01 long, c10 long, c11 long")
    rep = {r["name"]: r for r in metrics.classification_report(counts).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.978355, rel=1e-6)
    assert rep["Walking"]["f1"] == pytest.approx(0.981413, rel=1e-6)
    assert rep["Jumping"]["f1"] == pytest.approx(0.974093, rel=1e-6)
    assert rep["Jumping"]["support"] == 99 and rep["macro avg"]["support"] == 231
    empty = spark.createDataFrame([(3, 0, 0, 0)], "c00 long, c01 long, c10 long, c11 long")
    e = {r["name"]: r for r in metrics.classification_report(empty).collect()}
    assert (e["Jumping"]["precision"], e["Jumping"]["recall"], e["Jumping"]["f1"]) == (0.0, 0.0, 0.0)


def test_scaler_uses_population_deviation(spark):
    df, x, _, split = _features(spark)
    means, scales = fit_scaler(df.where("split = 'train'"))
    xt = x[split == "train"]
    assert np.allclose(means, xt.mean(axis=0), rtol=1e-12)
    assert np.allclose(scales, xt.std(axis=0), rtol=1e-12)


def test_logistic_fit_reaches_stationary_point(spark):
    df, _, _, _ = _features(spark)
    train = df.where("split = 'train'")
    model, _ = train_logistic(train, ModelParams())
    grad = objective_gradient(train, model, 1e-4)
    assert max(abs(g) for g in grad) <= 1e-4


def test_penalties_share_a_scaler_and_fit_like_single_models(spark):
    df, _, _, _ = _features(spark)
    train = df.where("split = 'train'")
    for penalty, model in zip((1e-3, 1.0), train_penalties(train, ModelParams(), (1e-3, 1.0))):
        single, _ = train_logistic(train, ModelParams(reg_param=penalty))
        assert (model.mean, model.scale) == (single.mean, single.scale)
        assert np.allclose(model.weight, single.weight, atol=1e-3)


def test_history_matches_numpy(spark):
    df, x, y, split = _features(spark)
    means, scales = fit_scaler(df.where("split = 'train'"))
    hist, w, b = training_history(df, means, scales, ModelParams(epochs=3))
    z = (x - np.array(means)) / np.array(scales)
    wt, bt = np.zeros(40), 0.0
    tr = split == "train"
    for epoch in range(3):
        p = 1 / (1 + np.exp(-(z[tr] @ wt + bt)))
        gw = z[tr].T @ (p - y[tr]) / tr.sum() + 1e-4 * wt
        gb = np.mean(p - y[tr])
        wt, bt = wt - 0.1 * gw, bt - 0.1 * gb
        pv = np.clip(1 / (1 + np.exp(-(z[~tr] @ wt + bt))), 2.220446049250313e-16, 1 - 2.220446049250313e-16)
        loss = -np.mean(np.where(y[~tr] == 1, np.log(pv), np.log(1 - pv)))
        assert hist[epoch]["val_loss"] == pytest.approx(loss, rel=1e-9)
        assert hist[epoch]["val_acc"] == pytest.approx(np.mean(((z[~tr] @ wt + bt) > 0) == y[~tr]), rel=1e-12)
    assert np.allclose(w, wt, rtol=1e-9) and b == pytest.approx(bt, rel=1e-9)


def test_confusion_matrix_zero_filled(spark):
    scored = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, prediction int")
    got = {(r["actual"], r["predicted"]): r["windows"] for r in metrics.confusion_matrix(scored).collect()}
    assert got == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    assert metrics.accuracy(scored).collect()[0]["accuracy"] == pytest.approx(2 / 3)
    assert F is not None


def test_calibration_bins(spark):
    from strideline.operators.metrics import calibration

    scored = spark.createDataFrame([(0, 0.0), (1, 0.2), (0, 0.24), (1, 0.5), (1, 1.0), (1, 0.8)], "label int, probability double")
    got = {r.bin: tuple(r)[1:] for r in calibration(scored, bins=4).collect()}
    assert got[0] == (0.0, 0.25, 3, 1, pytest.approx(0.44 / 3), pytest.approx(1 / 3))
    assert got[1] == (0.25, 0.5, 0, 0, None, None)
    assert got[2] == (0.5, 0.75, 1, 1, 0.5, 1.0)
    assert got[3] == (0.75, 1.0, 2, 2, pytest.approx(0.9), 1.0)


def test_leave_one_out_fits_all_groups_in_few_jobs(spark):
    df, *_ = _features(spark, 600)
    df = df.withColumn("member", F.concat(F.lit("m"), F.pmod(F.xxhash64("ax_mean"), F.lit(5)).cast("string"))).persist()
    spark.sparkContext.setJobGroup("folds", "all folds")
    got = {r["member"]: (r["windows"], r["correct"]) for r in leave_one_out(df, "member").collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("folds"))
    spark.sparkContext.setJobGroup("single", "one fold at a time")
    for member in got:
        model, _ = train_logistic(df.where(F.col("member") != member))
        mine = df.where(F.col("member") == member).select("label", (margin(model) > 0).cast("int").alias("prediction"))
        assert got[member] == (mine.count(), mine.where("label = prediction").count())
    assert len(got) == 5
    assert jobs < len(spark.sparkContext.statusTracker().getJobIdsForGroup("single")) / 2
    df.unpersist()
