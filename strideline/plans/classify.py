"""The classification job: uploaded CSV lines and the stored model to labelled windows.

Stages, each a layer of the workspace:

1. ``upload_checks``: header resolution and length checks of every upload
   (rejected uploads go to ``rejects/upload``).
2. ``upload_preprocessed``: samples of accepted uploads, gap-filled, smoothed and
   high-pass filtered exactly like corpus recordings.
3. ``predictions``: one row per full window with its time bounds and class (windows with
   a NULL feature have no class and go to ``rejects/upload_window``).
4. ``exports`` (one CSV per upload) and ``summaries`` (window counts per upload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.functions.features import all_features_present
from strideline.functions.names import class_name, export_name
from strideline.operators.features import window_features
from strideline.operators.highpass import preprocess
from strideline.operators.model import LinearModel, margin, predicted_class
from strideline.plans.workspace import Workspace, locked
from strideline.sources import uploads as up
from strideline.sources.model_store import latest_model_id, load_model
from strideline.sources.store import rename_single_files

KEY = ["upload_id"]
PREDICTION_COLUMNS = ("upload_id", "window_index", "start_time_s", "end_time_s", "label", "label_numeric")


@locked
def current_model(ws: Workspace) -> LinearModel:
    """The deployed model: the stored version with the latest ``created_at``."""
    if "current_model" not in ws.memo:
        ws.memo["current_model"] = load_model(ws.table("model_weights"))
    return ws.memo["current_model"]


def resolved_headers(ws: Workspace) -> DataFrame:
    return ws.layer("upload_headers", lambda: up.resolve_columns(ws.table("upload_lines")))


def upload_samples(ws: Workspace) -> DataFrame:
    """Typed samples of every upload whose header resolves, stored once for the later stages."""
    return ws.layer("upload_samples", lambda: up.scan_uploads(ws.table("upload_lines"), resolved_headers(ws), ws.signal))


@locked
def upload_checks(ws: Workspace) -> DataFrame:
    """Scoring decision per upload, with rejected uploads written to ``rejects/upload``."""

    def build():
        checks = up.check_length(ws.table("upload_lines"), upload_samples(ws), resolved_headers(ws), ws.signal)
        return checks

    checks = ws.layer("upload_checks", build)
    if not ws.has("rejects/upload"):
        rejected = checks.where(~F.col("accepted")).select(
            F.lit("upload").alias("kind"), F.col("upload_id").cast("string").alias("ref"), "reason"
        )
        ws.write(rejected, "rejects/upload")
    return checks


def upload_preprocessed(ws: Workspace) -> DataFrame:
    """Preprocessed samples of every accepted upload."""

    def build():
        accepted = upload_checks(ws).where("accepted").select("upload_id")
        samples = upload_samples(ws).join(accepted, "upload_id", "left_semi")
        processed, _ = preprocess(samples, KEY, "seq", ws.signal)
        return processed

    return ws.layer("upload_preprocessed", build)


def label_windows(windows: DataFrame, model: LinearModel) -> DataFrame:
    """Class of every window whose forty features are all present."""
    m = margin(model)
    scored = windows.where(all_features_present()).withColumn("label_numeric", predicted_class(m))
    return scored.withColumn("label", class_name(F.col("label_numeric")))


def window_features_of_uploads(ws: Workspace) -> DataFrame:
    """Forty features and time bounds of every full window of each accepted upload."""
    return ws.layer(
        "upload_window_features",
        lambda: window_features(upload_preprocessed(ws), KEY, "seq", ws.signal, with_bounds=True),
    )


def scorable_windows(ws: Workspace) -> DataFrame:
    """Windows of uploads that a model can score."""
    return window_features_of_uploads(ws).where(all_features_present())


def _labelled(ws: Workspace, model: LinearModel, model_id: int) -> DataFrame:
    found = label_windows(window_features_of_uploads(ws), model)
    return found.select(*PREDICTION_COLUMNS, F.lit(model_id).cast("long").alias("model_id"))


def unscored_windows(ws: Workspace) -> DataFrame:
    """Windows of uploads that no model can label, as a constant channel leaves a feature NULL."""

    def build():
        missing = window_features_of_uploads(ws).where(~all_features_present())
        ref = F.concat_ws("/", F.col("upload_id").cast("string"), F.col("window_index").cast("string"))
        return missing.select(F.lit("upload_window").alias("kind"), ref.alias("ref"), F.lit("null_feature").alias("reason"))

    return ws.layer("rejects/upload_window", build)


def predictions(ws: Workspace) -> DataFrame:
    """One labelled row per full window of each accepted upload, stored with the model version that labelled it."""
    unscored_windows(ws)
    stored = ws.layer("predictions", lambda: _labelled(ws, current_model(ws), latest_model_id(ws.table("model_weights"))))
    return stored.select(*PREDICTION_COLUMNS)


def refresh_predictions(ws: Workspace, model_id: int) -> None:
    """Replace the stored predictions if another model version than ``model_id`` made any of them."""
    with ws.lock_for("layer:predictions"):
        if ws.has("predictions") and not ws.read("predictions").where(F.col("model_id") != model_id).isEmpty():
            ws.write(_labelled(ws, load_model(ws.table("model_weights"), model_id), model_id), "predictions")
            publish(ws)
    predictions(ws)


def activity_summary(preds: DataFrame, window_seconds: int) -> DataFrame:
    return preds.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_windows"),
        F.count(F.when(F.col("label") == "walking", 1)).alias("walking_windows"),
        F.count(F.when(F.col("label") == "jumping", 1)).alias("jumping_windows"),
    ).withColumn("window_seconds", F.lit(int(window_seconds)))


def rows_by_upload(preds: DataFrame) -> DataFrame:
    """Predictions with each upload's rows in one task, sorted by window.

    The number of tasks is given, as Spark would else put these few bytes, and so the
    writing of all files, into one.
    """
    tasks = int(preds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return preds.repartition(tasks, "upload_id").sortWithinPartitions("upload_id", "window_index")


def export_csvs(ws: Workspace, preds: DataFrame) -> str:
    """Write ``exports/upload_id=<id>/<name>_labelled.csv`` per upload (header, five prediction columns, window order).

    Each upload's rows go to one task, sorted by window.  Spark names the files it writes
    itself, so each is then renamed, which takes two calls to the file system per upload.
    """
    names = ws.table("uploads").select("upload_id", export_name(F.col("file_name")).alias("export_name"))
    rows = rows_by_upload(preds)
    path = ws.path("exports")
    rows.select(*PREDICTION_COLUMNS).write.mode("overwrite").partitionBy("upload_id").option("header", True).csv(path)
    exported = preds.select("upload_id").distinct().join(names, "upload_id")
    rename_single_files(ws.spark, path, ((f"upload_id={r.upload_id}", r.export_name) for r in exported.toLocalIterator()))
    return path


def publish(ws: Workspace) -> None:
    """Write the summaries and exports of the stored predictions, replacing older ones."""
    preds = ws.read("predictions").select(*PREDICTION_COLUMNS)
    ws.write(activity_summary(preds, ws.signal.window_seconds), "summaries")
    ws.memo["exports"] = export_csvs(ws, preds)


@locked
def run(ws: Workspace) -> DataFrame:
    """Classify every upload, write exports and per-upload summaries; return the predictions."""
    preds = predictions(ws)
    if "exports" not in ws.memo or not ws.has("summaries"):
        publish(ws)
    return preds
