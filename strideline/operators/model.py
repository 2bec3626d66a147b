"""Standardisation, the logistic classifier, its training curves and scoring.

A model is a small table with one row per feature: ``position, feature, mean,
scale, weight, intercept``.  Scoring turns the model into literal column
expressions, so windows are scored map-side inside generated code, with no
join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.config import DEFAULT_MODEL, FEATURE_NAMES, PROB_EPS, ModelParams
from strideline.operators.shipping import ship_by_value

MODEL_SCHEMA = "position int, feature string, mean double, scale double, weight double, intercept double"


@dataclass(frozen=True)
class LinearModel:
    """Scaler and logistic weights in feature order."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weight: tuple[float, ...]
    intercept: float

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, f, float(m), float(s), float(w), float(self.intercept))
            for i, (f, m, s, w) in enumerate(zip(self.features, self.mean, self.scale, self.weight))
        ]
        return spark.createDataFrame(rows, MODEL_SCHEMA)

    def to_weights_df(self, spark: SparkSession, model_id: int, created_at) -> DataFrame:
        """The model as rows of a model-version table (``model_id``, ``created_at`` and the model table)."""
        rows = [
            (int(model_id), created_at, i, f, float(m), float(s), float(w), float(self.intercept))
            for i, (f, m, s, w) in enumerate(zip(self.features, self.mean, self.scale, self.weight))
        ]
        return spark.createDataFrame(
            rows,
            "model_id bigint, created_at timestamp, position int, feature string, mean double, scale double, "
            "weight double, intercept double",
        )

    @staticmethod
    def from_rows(rows) -> "LinearModel":
        rows = sorted(rows, key=lambda r: r["position"])
        return LinearModel(
            tuple(r["feature"] for r in rows),
            tuple(float(r["mean"]) for r in rows),
            tuple(float(r["scale"]) for r in rows),
            tuple(float(r["weight"]) for r in rows),
            float(rows[0]["intercept"]),
        )


def standardized(model: LinearModel, name: str) -> Column:
    i = model.features.index(name)
    return (F.col(name) - F.lit(model.mean[i])) / F.lit(model.scale[i])


def margin(model: LinearModel) -> Column:
    """intercept + sum of weight * (feature - mean) / scale, features matched by name."""
    expr = F.lit(model.intercept)
    for i, name in enumerate(model.features):
        expr = expr + F.lit(model.weight[i]) * ((F.col(name) - F.lit(model.mean[i])) / F.lit(model.scale[i]))
    return expr


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def predicted_class(m: Column) -> Column:
    return F.when(m > 0, F.lit(1)).otherwise(F.lit(0))


def true_class_log_loss(label: Column, prob: Column) -> Column:
    """-ln p(true class), with p clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(prob, F.lit(PROB_EPS)), F.lit(1.0 - PROB_EPS))
    return -F.log(F.when(label == 1, p).otherwise(F.lit(1.0) - p))


def fit_scaler(train: DataFrame, features=FEATURE_NAMES) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Mean and population standard deviation of each feature; a zero deviation becomes 1.

    One aggregate over the training rows; only 2 x 40 numbers reach the Spark driver.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).collect()[0]
    means = tuple(float(row[f"m_{f}"]) if row[f"m_{f}"] is not None else 0.0 for f in features)
    scales = []
    for f in features:
        s = row[f"s_{f}"]
        scales.append(1.0 if s is None or s == 0.0 else float(s))
    return means, tuple(scales)


def scaler_table(spark: SparkSession, means, scales, features=FEATURE_NAMES) -> DataFrame:
    rows = [(i, f, float(m), float(s)) for i, (f, m, s) in enumerate(zip(features, means, scales))]
    return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")


def scaled_vector(model: LinearModel) -> Column:
    return F.array(*[standardized(model, f) for f in FEATURE_NAMES])


def _linear(w: list[float], b: float) -> Column:
    m = F.lit(b)
    for i in range(len(w)):
        m = m + F.lit(w[i]) * F.col(f"z{i}")
    return m


EPOCH_STATS = ("n_train", "n_val", "loss_train", "loss_val", "ok_train", "ok_val")


def _partition_stats(w: np.ndarray, b: float):
    """Per-partition sums for one epoch: gradient over train rows, loss and hits over both splits."""
    d = len(w)
    names = [f"z{i}" for i in range(d)]

    def run(batches):
        acc = np.zeros(d + 1 + len(EPOCH_STATS))
        for pdf in batches:
            z = pdf[names].to_numpy(dtype=np.float64)
            y = pdf["label"].to_numpy(dtype=np.float64)
            split = pdf["split"].to_numpy()
            m = z @ w + b
            p = 1.0 / (1.0 + np.exp(-m))
            pc = np.clip(p, PROB_EPS, 1.0 - PROB_EPS)
            loss = -np.log(np.where(y == 1.0, pc, 1.0 - pc))
            ok = ((m > 0).astype(np.float64) == y).astype(np.float64)
            tr = split == "train"
            va = split == "val"
            r = p[tr] - y[tr]
            acc[:d] += z[tr].T @ r
            acc[d] += r.sum()
            acc[d + 1:] += [tr.sum(), va.sum(), loss[tr].sum(), loss[va].sum(), ok[tr].sum(), ok[va].sum()]
        yield pd.DataFrame({"stats": [acc.tolist()]})

    return run


def _gradient_and_metrics(rows: DataFrame, w: list[float], b: float) -> dict:
    """One pass over the rows: gradient sums over train rows, loss and accuracy over train and val.

    Each partition reduces its rows with NumPy to one vector of sums, so only
    one small vector per partition reaches the Spark driver.
    """
    ship_by_value(__name__)
    d = len(FEATURE_NAMES)
    parts = rows.mapInPandas(_partition_stats(np.asarray(w, dtype=np.float64), float(b)), "stats array<double>")
    total = np.zeros(d + 1 + len(EPOCH_STATS))
    for r in parts.collect():
        total += np.asarray(r["stats"])
    out = {f"g{i}": float(total[i]) for i in range(d)}
    out["gb"] = float(total[d])
    stats = {k: float(v) for k, v in zip(EPOCH_STATS, total[d + 1:])}
    n_tr, n_va = stats["n_train"], stats["n_val"]
    out["n_train"], out["n_val"] = int(n_tr), int(n_va)
    out["train_loss"] = stats["loss_train"] / n_tr if n_tr else None
    out["val_loss"] = stats["loss_val"] / n_va if n_va else None
    out["train_acc"] = stats["ok_train"] / n_tr if n_tr else None
    out["val_acc"] = stats["ok_val"] / n_va if n_va else None
    return out


def standardized_rows(features: DataFrame, means, scales, label: str = "label") -> DataFrame:
    cols = [((F.col(f) - F.lit(means[i])) / F.lit(scales[i])).alias(f"z{i}") for i, f in enumerate(FEATURE_NAMES)]
    return features.select("split", F.col(label).alias("label"), *cols)


def training_history(
    features: DataFrame, means, scales, params: ModelParams = DEFAULT_MODEL
) -> tuple[list[dict], list[float], float]:
    """Full-batch gradient descent from zero weights, with metrics after each epoch.

    Each epoch is one aggregate over the train and val rows that yields both the
    metrics of the current weights and the gradient for the next step, so E
    epochs take E + 1 passes.  The objective is mean log loss plus
    (reg / 2) * |w|^2 with an unpenalised intercept.
    """
    rows = standardized_rows(features.where(F.col("split").isin("train", "val")), means, scales).persist()
    try:
        return _descend(rows, params)
    finally:
        rows.unpersist()


def _descend(rows: DataFrame, params: ModelParams):
    d = len(FEATURE_NAMES)
    w = [0.0] * d
    b = 0.0
    history = []
    r = _gradient_and_metrics(rows, w, b)
    for epoch in range(1, params.epochs + 1):
        n = r["n_train"] or 0
        if n == 0:
            raise ValueError("no training windows")
        grad_w = [(r[f"g{i}"] or 0.0) / n + params.reg_param * w[i] for i in range(d)]
        grad_b = (r["gb"] or 0.0) / n
        w = [w[i] - params.step_size * grad_w[i] for i in range(d)]
        b = b - params.step_size * grad_b
        r = _gradient_and_metrics(rows, w, b)
        history.append(
            {
                "epoch": epoch,
                "train_loss": r["train_loss"],
                "val_loss": r["val_loss"] if (r["n_val"] or 0) > 0 else None,
                "train_acc": r["train_acc"],
                "val_acc": r["val_acc"] if (r["n_val"] or 0) > 0 else None,
            }
        )
    return history, w, b


def objective_gradient(features: DataFrame, model: LinearModel, reg_param: float) -> list[float]:
    """Gradient of the training objective at ``model`` over train rows (last entry: intercept)."""
    rows = standardized_rows(features, model.mean, model.scale)
    z = [f"z{i}" for i in range(len(FEATURE_NAMES))]
    rows = rows.select("label", *z, _linear(list(model.weight), model.intercept).alias("_m"))
    rows = rows.select("label", *z, sigmoid(F.col("_m")).alias("_p"))
    resid = F.col("_p") - F.col("label").cast("double")
    r = rows.agg(
        *[F.avg(resid * F.col(f"z{i}")).alias(f"g{i}") for i in range(len(FEATURE_NAMES))],
        F.avg(resid).alias("gb"),
    ).collect()[0]
    g = [r[f"g{i}"] + reg_param * model.weight[i] for i in range(len(FEATURE_NAMES))]
    return g + [r["gb"]]


def train_logistic(train: DataFrame, params: ModelParams = DEFAULT_MODEL) -> tuple[LinearModel, str]:
    """Fit the binary logistic model on standardised train windows; returns it and the optimizer's name."""
    return train_penalties(train, params, [params.reg_param])[0], "mllib_lbfgs"


def train_penalties(train: DataFrame, params: ModelParams, penalties: Sequence[float]) -> list[LinearModel]:
    """Fit one binary logistic model per penalty on the same standardised train windows with MLlib.

    MLlib minimises mean log loss + penalty * (1/2)|w|^2 with L-BFGS and an
    unpenalised intercept when ``elasticNetParam`` is 0; inputs are already
    standardised, so its own standardisation is off.  The windows are read and
    standardised once, and the fits, which are many short passes, run side by side.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    means, scales = fit_scaler(train)
    z = standardized_rows(train, means, scales)
    data = z.select(
        array_to_vector(F.array(*[F.col(f"z{i}") for i in range(len(FEATURE_NAMES))])).alias("features"),
        F.col("label").cast("double").alias("label"),
    )

    def fit(penalty: float) -> LinearModel:
        tol = params.tol
        while True:
            lr = LogisticRegression(
                featuresCol="features",
                labelCol="label",
                regParam=penalty,
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                maxIter=params.max_iter,
                tol=tol,
                family="binomial",
            )
            fitted = lr.fit(data)
            model = LinearModel(
                FEATURE_NAMES, means, scales, tuple(float(v) for v in fitted.coefficients.toArray()),
                float(fitted.intercept),
            )
            worst = max(abs(g) for g in objective_gradient(train, model, penalty))
            if worst <= params.gradient_tolerance or tol < 1e-14:
                return model
            tol /= 100.0

    data = data.persist()
    try:
        with ThreadPoolExecutor(max_workers=len(penalties)) as pool:
            # Each fit keeps the caller's job group, so that it can be followed and cancelled with it.
            fits = [pool.submit(inheritable_thread_target(train.sparkSession)(fit), p) for p in penalties]
            return [f.result() for f in fits]
    finally:
        data.unpersist()
