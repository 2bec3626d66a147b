"""Split, model and evaluation queries over the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.config import FEATURE_NAMES, SPLITS
from strideline.functions.features import all_features_present
from strideline.functions.names import class_name, label_of
from strideline.operators import metrics as met
from strideline.operators.holdout import leave_one_out
from strideline.operators.model import (
    LinearModel,
    margin,
    predicted_class,
    scaler_table,
    scaled_vector,
    sigmoid,
    fit_scaler as fit_scaler_op,
    true_class_log_loss,
)
from strideline.operators.splits import combine_splits as combine_op, seeded_shuffle as shuffle_op
from strideline.plans import training
from strideline.plans.classify import current_model
from strideline.plans.workspace import workspace_for
from strideline.sources import model_store

KEY = list(training.KEY)


def _labelled_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    keys = training.preprocessed_layer(ws).select(*KEY).distinct()
    return keys.select(*KEY, label_of(F.col("recording")).alias("label")).where(F.col("label").isNotNull())


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = 42, scope: str = "per_label") -> DataFrame:
    """Reproducible pseudo-random position of each labelled recording."""
    return shuffle_op(_labelled_recordings(spark, tables_dir), KEY, seed, scope).select(*KEY, "label", "position")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/val/test assignment of labelled recordings, 80/10/10 within each class."""
    return training.split_table(workspace_for(spark, tables_dir)).select(*KEY, "label", "split")


def combine_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list per split: walking recordings first, then jumping ones, in shuffled order."""
    sp = training.split_table(workspace_for(spark, tables_dir))
    return combine_op(sp).select("split", *KEY, "label", "list_position")


def attach_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessed samples of labelled recordings with their split and label."""
    ws = workspace_for(spark, tables_dir)
    sp = training.split_table(ws).select(*KEY, "label", "split")
    return training.preprocessed_layer(ws).join(F.broadcast(sp), KEY).select(*training.corpus.SAMPLE_COLUMNS, "label", "split")


def _all_splits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings and windows per split, empty splits included."""
    ws = workspace_for(spark, tables_dir)
    recs = training.split_table(ws).groupBy("split").agg(F.count(F.lit(1)).alias("recordings"))
    wins = training.segments(ws).groupBy("split").agg(F.count(F.lit(1)).alias("windows"))
    out = _all_splits(spark).join(recs, "split", "left").join(wins, "split", "left")
    return out.select(
        "split", F.coalesce("recordings", F.lit(0)).cast("long").alias("recordings"),
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
    )


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows per split and class, zeros included."""
    ft = training.feature_table(workspace_for(spark, tables_dir))
    aggs = [
        F.count(F.when((F.col("split") == s) & (F.col("label") == c), 1)).alias(f"{s}_{c}")
        for s in SPLITS
        for c in (0, 1)
    ]
    pairs = ", ".join(f"'{s}', {c}, `{s}_{c}`" for s in SPLITS for c in (0, 1))
    counts = ft.agg(*aggs).selectExpr(f"stack({len(SPLITS) * 2}, {pairs}) as (split, label, windows)")
    return counts.select(
        "split", F.col("label").cast("int"), class_name(F.col("label")).alias("class_name"),
        F.col("windows").cast("long"),
    )


def build_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full window of a labelled recording with split, label and samples."""
    return training.segments(workspace_for(spark, tables_dir)).select(
        *KEY, "window_index", "split", "label", "samples"
    )


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored training input: forty features of every window with split and label."""
    return training.feature_table(workspace_for(spark, tables_dir))


def fit_scaler(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Mean and population deviation of each feature over one split's windows."""
    ft = training.feature_table(workspace_for(spark, tables_dir)).where(F.col("split") == split)
    means, scales = fit_scaler_op(ft)
    return scaler_table(spark, means, scales)


def apply_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored window's features standardised with the deployed model's scaler."""
    ws = workspace_for(spark, tables_dir)
    model = current_model(ws)
    ft = training.feature_table(ws)
    return ft.select(*KEY, "window_index", "split", "label", scaled_vector(model).alias("scaled"))


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic model fitted on standardised train windows, as a model table."""
    model, _ = training.trained_model(workspace_for(spark, tables_dir))
    return model.to_df(spark)


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy on train and val after each of twelve gradient steps."""
    hist, _ = training.history(workspace_for(spark, tables_dir))
    rows = [(h["epoch"], h["train_loss"], h["val_loss"], h["train_acc"], h["val_acc"]) for h in hist]
    return spark.createDataFrame(
        rows, "epoch int, train_loss double, val_loss double, train_acc double, val_acc double"
    )


def _scored(spark: SparkSession, tables_dir: str, model: LinearModel | None = None) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    model = model or current_model(ws)
    m = margin(model)
    return training.feature_table(ws).select(
        *KEY, "window_index", "split", "label", m.alias("margin"), sigmoid(m).alias("probability"),
        predicted_class(m).alias("prediction"),
    )


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin and probability of jumping of every stored window under the deployed model."""
    return _scored(spark, tables_dir).select(*KEY, "window_index", "margin", "probability")


def predict_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every stored window under the deployed model."""
    return _scored(spark, tables_dir).select(*KEY, "window_index", "prediction")


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log loss of the deployed model over all labelled stored windows."""
    return met.log_loss(_scored(spark, tables_dir))


def model_calibration(spark: SparkSession, tables_dir: str, bins: int = 10, split: str | None = None) -> DataFrame:
    """Whether the deployed model's probabilities can be trusted, over all stored windows or one split."""
    scored = _scored(spark, tables_dir)
    return met.calibration(scored if split is None else scored.where(F.col("split") == split), bins)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored windows the deployed model classifies correctly."""
    return met.accuracy(_scored(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled 2 x 2 counts of actual against predicted class."""
    return met.confusion_matrix(_scored(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with accuracy and averages."""
    return met.classification_report(met.confusion_counts(_scored(spark, tables_dir)))


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's metrics: test accuracy, four per-epoch curves, confusion matrix and model kind."""
    m = training.evaluation(workspace_for(spark, tables_dir))
    row = (
        m["test_accuracy"], m["train_loss_history"], m["val_loss_history"], m["train_acc_history"],
        m["val_acc_history"], m["confusion_matrix"], m["model_kind"],
    )
    return spark.createDataFrame(
        [row],
        "test_accuracy double, train_loss_history array<double>, val_loss_history array<double>, "
        "train_acc_history array<double>, val_acc_history array<double>, confusion_matrix array<array<bigint>>, "
        "model_kind string",
    )


def train_activity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train end to end from the corpus files and report the held-out test metrics."""
    return training.run(workspace_for(spark, tables_dir))


def load_model(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """One checked stored model version (default: the latest) in feature order."""
    return model_store.model_table(workspace_for(spark, tables_dir).table("model_weights"), model_id)


def classify_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every full window of every preprocessed recording with the deployed model."""
    ws = workspace_for(spark, tables_dir)
    model = current_model(ws)
    feats = training.window_feature_layer(ws)
    m = margin(model)
    scored = feats.where(all_features_present()).withColumn("label_numeric", predicted_class(m))
    return scored.select(
        *KEY, "window_index", "start_time_s", "end_time_s", class_name(F.col("label_numeric")).alias("label"),
        "label_numeric",
    )


def compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, log loss and jumping F1 of every stored model version over all stored windows.

    All versions are scored in one pass: each version becomes a set of literal
    aggregate expressions, so the windows are read once whatever the number of
    versions.
    """
    ws = workspace_for(spark, tables_dir)
    versions = model_store.all_models(ws.table("model_weights"))
    ft = training.feature_table(ws)
    aggs = [F.count(F.lit(1)).alias("windows")]
    y = F.col("label")
    for i, (_, _, model) in enumerate(versions):
        m = margin(model)
        pred = predicted_class(m)
        aggs += [
            F.count(F.when(pred == y, 1)).alias(f"ok{i}"),
            F.avg(true_class_log_loss(y, sigmoid(m))).alias(f"ll{i}"),
            F.count(F.when((pred == 1) & (y == 1), 1)).alias(f"tp{i}"),
            F.count(F.when((pred == 1) & (y == 0), 1)).alias(f"fp{i}"),
            F.count(F.when((pred == 0) & (y == 1), 1)).alias(f"fn{i}"),
        ]
    row = ft.agg(*aggs).collect()[0]
    out = []
    for i, (mid, created, _) in enumerate(versions):
        n = row["windows"]
        tp, fp, fn = row[f"tp{i}"], row[f"fp{i}"], row[f"fn{i}"]
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * p * r / (p + r) if p + r else 0.0
        out.append((mid, created, n, row[f"ok{i}"] / n if n else None, row[f"ll{i}"], f1))
    return spark.createDataFrame(
        out, "model_id bigint, created_at timestamp, windows bigint, accuracy double, log_loss double, jumping_f1 double"
    )


def corpus_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, how often the deployed model agrees with the activity in the file names."""
    sc = _scored(spark, tables_dir)
    return sc.groupBy("member").agg(
        F.count_distinct("recording").alias("recordings"),
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("agree"),
    ).withColumn("agreement", F.col("agree") / F.col("windows"))


def member_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-member-out accuracy: each member scored by a model trained on everyone else."""
    ws = workspace_for(spark, tables_dir)
    scored = leave_one_out(training.feature_table(ws), "member", ws.model)
    return scored.select("member", "windows", "correct", (F.col("correct") / F.col("windows")).alias("accuracy"))


# Reference SQL (DuckDB dialect, input tables as views): the deployed model version.

LATEST_MODEL_SQL = r"""
SELECT DISTINCT position, feature, mean, scale, weight, intercept
FROM model_weights
WHERE model_id = (SELECT model_id FROM model_weights ORDER BY created_at DESC, model_id DESC LIMIT 1)
"""
