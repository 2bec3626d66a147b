"""The stored model table: loading one version with its checks, and saving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.config import FEATURE_NAMES
from strideline.operators.model import LinearModel


class ModelError(ValueError):
    """A stored model version is missing or incomplete."""


def _versions(weights: DataFrame) -> DataFrame:
    return weights.dropDuplicates(["model_id", "position"])


def latest_model_ids(weights: DataFrame, n: int) -> list[int]:
    """The ``n`` latest versions, newest first."""
    versions = weights.where("model_id IS NOT NULL").groupBy("model_id").agg(F.max("created_at").alias("created_at"))
    found = versions.orderBy(F.desc("created_at"), F.desc("model_id")).limit(n).collect()
    if not found:
        raise ModelError("the model table holds no model")
    return [int(r["model_id"]) for r in found]


def latest_model_id(weights: DataFrame) -> int:
    return latest_model_ids(weights, 1)[0]


def model_rows(weights: DataFrame, model_id: int | None = None) -> list:
    """Rows of one version (default: latest ``created_at``), validated, ordered by position."""
    mid = latest_model_id(weights) if model_id is None else int(model_id)
    version = _versions(weights).where(F.col("model_id") == F.lit(mid))
    rows = version.limit(len(FEATURE_NAMES) + 1).collect()
    if not rows:
        raise ModelError(f"unknown model_id {mid}")
    validate(rows, mid)
    return sorted(rows, key=lambda r: r["position"])


def validate(rows, model_id) -> None:
    problems = []
    if len(rows) != len(FEATURE_NAMES):
        problems.append(f"has {len(rows)} rows instead of {len(FEATURE_NAMES)}")
    positions = sorted(r["position"] for r in rows)
    if positions != list(range(len(FEATURE_NAMES))):
        problems.append("positions are not 0 to 39 each once")
    names = sorted(r["feature"] for r in rows)
    if names != sorted(FEATURE_NAMES):
        problems.append("feature names are not the forty feature names each once")
    if any(r["scale"] is None or not (r["scale"] > 0) for r in rows):
        problems.append("a scale is not positive")
    if len({r["intercept"] for r in rows}) != 1:
        problems.append("the intercept is not the same on every row")
    if problems:
        raise ModelError(f"model {model_id} is invalid: " + "; ".join(problems))


def load_model(weights: DataFrame, model_id: int | None = None) -> LinearModel:
    """Load and check one model version; features keep the stored names and order."""
    return LinearModel.from_rows(model_rows(weights, model_id))


def model_table(weights: DataFrame, model_id: int | None = None) -> DataFrame:
    """The checked rows of one version as a DataFrame ordered by position."""
    rows = model_rows(weights, model_id)
    spark = weights.sparkSession
    data = [(r["position"], r["feature"], r["mean"], r["scale"], r["weight"], r["intercept"]) for r in rows]
    return spark.createDataFrame(
        data, "position int, feature string, mean double, scale double, weight double, intercept double"
    )


def all_models(weights: DataFrame) -> list[tuple[int, object, LinearModel]]:
    """Every stored version with its creation time, each checked."""
    versions: dict[int, list] = {}
    for row in _versions(weights).orderBy("model_id", "position").collect():
        versions.setdefault(int(row["model_id"]), []).append(row)
    for mid, rows in versions.items():
        validate(rows, mid)
    return [(mid, rows[0]["created_at"], LinearModel.from_rows(rows)) for mid, rows in versions.items()]
