"""Leave-one-group-out evaluation of the logistic classifier, all folds fitted together.

Every fold trains on the rows of all other groups, so the folds share nearly all rows.
One pass over the rows gives the loss, gradient and Hessian of all folds at once, and a few
Newton steps, each damped where it would not lower the loss, bring every fold to its optimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.config import DEFAULT_MODEL, FEATURE_NAMES, ModelParams
from strideline.operators.shipping import ship_by_value

D = len(FEATURE_NAMES)
ROWS_AT_ONCE = 2048


def _merge(a: tuple, b: tuple) -> tuple:
    """Row count, means and sums of squared deviations of two sets of rows taken together."""
    (n, mean, squares), (m, other, more) = a, b
    if not n or not m:
        return b if m else a
    delta = other - mean
    return n + m, mean + delta * (m / (n + m)), squares + more + delta**2 * (n * m / (n + m))


def _scaler(stats: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Means and population deviations; a deviation that is zero but for rounding becomes 1."""
    n, mean, squares = stats
    scale = np.sqrt(squares / n)
    return mean, np.where(scale > 1e-13 * np.abs(mean), scale, 1.0)


def _scalers(parts: list[tuple]) -> tuple[tuple, list[tuple]]:
    """The statistics of all rows, and of all rows but those of each part."""
    none = (0, np.zeros(D), np.zeros(D))
    before, after = [none], [none]
    for part in parts:
        before.append(_merge(before[-1], part))
    for part in reversed(parts):
        after.append(_merge(after[-1], part))
    return before[-1], [_merge(before[i], after[len(parts) - 1 - i]) for i in range(len(parts))]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group number, label and scaled features with a last column of ones, for some rows at a time."""
    for batch in batches:
        for own, y, x in zip(batch["own"], batch["y"], batch["x"]):
            own, y, x = np.frombuffer(own, np.int32), np.frombuffer(y), np.frombuffer(x).reshape(-1, D + 1)
            for i in range(0, len(y), ROWS_AT_ONCE):
                yield own[i : i + ROWS_AT_ONCE], y[i : i + ROWS_AT_ONCE], x[i : i + ROWS_AT_ONCE]


def _newton(rows: DataFrame, folds: np.ndarray, start: np.ndarray, bases: np.ndarray, sizes: np.ndarray, params: ModelParams) -> np.ndarray:
    """The optimal weights and intercept of each fold, on features scaled by its own training rows.

    ``folds`` holds the group that each fold leaves out, ``bases`` the matrices that turn the
    common features into those of the fold.
    """
    upper = np.triu_indices(D + 1)
    penalty = np.append(np.full(D, params.reg_param), 0.0)
    best, step, share = start.copy(), np.zeros_like(start), np.ones(len(folds))
    loss, slope = np.full(len(folds), np.inf), np.zeros(len(folds))
    active = np.arange(len(folds))
    for _ in range(params.max_iter):
        trial = best[active] + share[active, None] * step[active]
        common = np.einsum("fij,fi->jf", bases[active], trial)
        left_out = folds[active]

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((1 + D + 1 + len(upper[0]), len(left_out)))
            for own, y, x in _chunks(batches):
                used = own[:, None] != left_out
                m = x @ common
                p = 1.0 / (1.0 + np.exp(-np.clip(m, -700, 700)))
                total[0] += ((np.logaddexp(0.0, m) - y[:, None] * m) * used).sum(axis=0)
                total[1 : D + 2] += x.T @ ((p - y[:, None]) * used)
                total[D + 2 :] += (x[:, upper[0]] * x[:, upper[1]]).T @ (p * (1.0 - p) * used)
            yield pd.DataFrame({"fold": range(len(left_out)), "sums": list(total.T)})

        def solve(parts: pd.DataFrame) -> pd.DataFrame:
            i = int(parts["fold"].iloc[0])
            f = active[i]
            total = np.sum(np.stack(parts["sums"]), axis=0) / sizes[f]
            hessian = np.zeros((D + 1, D + 1))
            hessian[upper] = hessian.T[upper] = total[D + 2 :]
            gradient = bases[f] @ total[1 : D + 2] + penalty * trial[i]
            hessian = bases[f] @ hessian @ bases[f].T + np.diag(penalty + 1e-12)
            value = total[0] + (penalty * trial[i] ** 2).sum() / 2
            return pd.DataFrame({"fold": [i], "loss": [value], "gradient": [gradient], "step": [-np.linalg.solve(hessian, gradient)]})

        schema = "fold int, loss double, gradient array<double>, step array<double>"
        going = []
        for r in rows.mapInPandas(sums, "fold int, sums array<double>").groupBy("fold").applyInPandas(solve, schema).collect():
            f, gradient = active[r["fold"]], np.array(r["gradient"])
            done = np.abs(gradient).max() <= params.gradient_tolerance
            if done or r["loss"] <= loss[f] + 1e-4 * share[f] * slope[f]:
                best[f], loss[f], step[f], share[f] = trial[r["fold"]], r["loss"], r["step"], 1.0
                slope[f] = gradient @ step[f]
            else:
                share[f] /= 2
            if not done:
                going.append(f)
        active = np.array(sorted(going), np.int64)
        if not len(active):
            return best
    raise RuntimeError(f"{len(active)} folds did not reach the gradient tolerance in {params.max_iter} steps")


def leave_one_out(features: DataFrame, group: str, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Rows and right predictions of each group under a model trained on all other groups.

    ``features`` has the forty features and ``label``.  Each model minimises the objective of
    :func:`strideline.operators.model.train_logistic` to the same gradient tolerance, with the
    scaler of its own training rows.  Returns ``group``, ``windows`` and ``correct``.
    """
    ship_by_value(__name__)
    spark = features.sparkSession
    aggs = [F.struct(F.avg(f).alias("mean"), F.var_pop(f).alias("var")).alias(f) for f in FEATURE_NAMES]
    found = features.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), *aggs).orderBy(group).collect()
    schema = f"{group} string, windows long, correct long"
    if not found:
        return spark.createDataFrame([], schema)
    if len(found) == 1:
        raise ValueError(f"no training rows: all belong to {group} {found[0][group]}")
    parts = [(r["_n"], np.array([r[f]["mean"] for f in FEATURE_NAMES]), r["_n"] * np.array([r[f]["var"] for f in FEATURE_NAMES])) for r in found]
    everything, others = _scalers(parts)
    mean, scale = _scaler(everything)
    names = [r[group] for r in found]
    number = {name: i for i, name in enumerate(names)}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.column_stack([(batch[list(FEATURE_NAMES)].to_numpy(np.float64) - mean) / scale, np.ones(len(batch))])
            own = batch[group].map(number).to_numpy(np.int32)
            yield pd.DataFrame({"own": [own.tobytes()], "y": [batch["label"].to_numpy(np.float64).tobytes()], "x": [x.tobytes()]})

    bases = np.zeros((len(names), D + 1, D + 1))
    for base, rest in zip(bases, others):
        own_mean, own_scale = _scaler(rest)
        base[range(D), range(D)] = scale / own_scale
        base[:D, D] = (mean - own_mean) / own_scale
        base[D, D] = 1.0

    rows = features.select(group, "label", *FEATURE_NAMES).mapInPandas(pack, "own binary, y binary, x binary").persist()
    try:
        # The model of all rows is a good start for every fold.
        start = _newton(rows, np.array([-1]), np.zeros((1, D + 1)), np.eye(D + 1)[None], np.array([everything[0]]), params)[0]
        starts = np.stack([np.linalg.solve(base.T, start) for base in bases])
        models = _newton(rows, np.arange(len(names)), starts, bases, np.array([n for n, _, _ in others]), params)
        common = np.einsum("fij,fi->fj", bases, models)

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            windows, correct = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
            for own, y, x in _chunks(batches):
                right = ((x * common[own]).sum(axis=1) > 0) == (y == 1)
                windows += np.bincount(own, minlength=len(names))
                correct += np.bincount(own[right], minlength=len(names))
            yield pd.DataFrame({group: names, "windows": windows, "correct": correct})

        scored = rows.mapInPandas(score, schema).groupBy(group).agg(F.sum("windows").alias("windows"), F.sum("correct").alias("correct"))
        return spark.createDataFrame(scored.collect(), schema)
    finally:
        rows.unpersist()
