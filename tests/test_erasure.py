"""Erasing a member, and what classifying uploads leaves behind; uploads and samples are made up."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline.plans import classify, erasure, signals, uploads
from strideline.plans.workspace import Workspace, workspace_for

TABLES = ("recordings", "readings", "model_weights")


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    """The corpus tables with four uploads: two named alike, one of them of a flat phone, and one far too short."""
    folder = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        shutil.copy(f"{sf001}/{name}.parquet", folder)
    member = erasure.largest_member(workspace_for(spark, sf001))
    rng = np.random.default_rng(1)
    files = [(1, member, "walk.csv"), (2, "someone", "walk.csv"), (3, member, "flat: one.CSV"), (4, None, "short.csv")]
    lines = []
    for upload, _, _ in files:
        lines.append((upload, 0, "time,ax,ay,az"))
        for i in range(20 if upload == 4 else 1100):
            x, y, z = rng.normal(0, 1, 3)
            lines.append((upload, i + 1, f"{i / 100},{x},{y},{100.0 if upload == 3 else z}"))
    made = [(u, m, f, "1", None, None) for u, m, f in files]
    spark.createDataFrame(made, "upload_id long, member string, file_name string, app_version string, recorded_at timestamp, submitted_at timestamp").write.parquet(f"{folder}/uploads.parquet")
    spark.createDataFrame(lines, "upload_id long, line_no long, line string").write.parquet(f"{folder}/upload_lines.parquet")
    return str(folder), member


def built(spark, folder):
    ws = workspace_for(spark, folder)
    erasure.build_all(ws)
    return ws


def files_below(root):
    return {os.path.relpath(os.path.join(d, f), root) for d, _, names in os.walk(root) for f in names if not f.startswith((".", "_"))}


def local(ws):
    return ws.root.removeprefix("file:")


def test_exports_have_their_names_and_flat_windows_are_set_aside(spark, tables):
    ws = built(spark, tables[0])
    assert files_below(f"{local(ws)}/exports") == {"upload_id=1/walk_labelled.csv", "upload_id=2/walk_labelled.csv"}
    with open(f"{local(ws)}/exports/upload_id=1/walk_labelled.csv") as csv:
        head, *rows = csv.read().splitlines()
    assert head == "window_index,start_time_s,end_time_s,label,label_numeric" and [r.split(",")[0] for r in rows] == ["0", "1"]
    assert {tuple(r) for r in ws.read("rejects/upload_window").collect()} == {("upload_window", f"3/{i}", "null_feature") for i in (0, 1)}
    assert {r.upload_id for r in classify.predictions(ws).collect()} == {1, 2}


def test_drift_compares_classified_windows_only(spark, tables):
    drift = {r.feature: r for r in uploads.feature_drift(spark, tables[0]).collect()}
    assert abs(drift["az_mean"].upload_mean) < 1


def copy_of(ws, tmp_path, missing=()):
    target = tmp_path / "copy"
    shutil.copytree(local(ws), target, ignore=lambda d, names: [n for n in names if n in missing and d == local(ws)])
    return Workspace(ws.spark, ws.tables_dir, str(target))


def stored_rows(ws, name):
    return sorted(map(str, ws.read(name).collect()))


def test_nothing_of_an_erased_member_is_left(spark, tables, tmp_path):
    ws = built(spark, tables[0])
    member = tables[1]
    copy = copy_of(ws, tmp_path)
    report = {r.layer: r for r in erasure.erase_from(copy, member).collect()}
    assert list(report) == ["raw", "preprocessed", "segments", "features", "predictions"]
    assert all(r.rows_before == r.rows_removed + r.rows_after and r.rows_removed > 0 for r in report.values())
    for name in ("raw", "preprocessed", "segments", "features"):
        others = sorted(str(r) for r in ws.read(name).where(f"member <> '{member}'").collect())
        assert stored_rows(copy, name) == others and len(others) == report[name].rows_after
    assert {r.upload_id for r in copy.read("predictions").collect()} == {2}
    assert files_below(f"{local(copy)}/exports") == {"upload_id=2/walk_labelled.csv"}
    found = files_below(local(copy))
    assert not any(member in f for f in found)
    for folder in {os.path.dirname(f) for f in found if f.endswith(".parquet") and "=" not in f}:
        rows = spark.read.parquet(f"{local(copy)}/{folder}")
        assert not any(member in str(r) for r in rows.select(*[c for c, t in rows.dtypes if t == "string"] or "*").collect()), folder
    assert all(r.rows_removed == 0 for r in erasure.erase_from(copy, member).collect())


def test_each_changed_table_is_written_once(spark, tables, tmp_path, monkeypatch):
    copy = copy_of(built(spark, tables[0]), tmp_path)
    written = []
    write = copy.write
    monkeypatch.setattr(copy, "write", lambda df, name, *rest: written.append(name.removeprefix("erasing/")) or write(df, name, *rest))
    erasure.erase_from(copy, tables[1])
    assert set(erasure.REPORTED) <= set(written) and len(written) == len(set(written))


def test_a_stopped_run_is_finished_by_the_next(spark, tables, tmp_path):
    ws = built(spark, tables[0])
    member = tables[1]
    copy = copy_of(ws, tmp_path, missing=("features",))
    # As if the last run had stopped while it wrote the features anew.
    copy.write(ws.read("features").where(f"member <> '{member}'"), "erasing/features")
    report = {r.layer: r for r in erasure.erase_from(copy, member).collect()}
    assert report["features"].rows_removed == 0 and report["raw"].rows_removed > 0
    assert stored_rows(copy, "features") == sorted(str(r) for r in ws.read("features").where(f"member <> '{member}'").collect())


def test_a_member_without_data_changes_nothing(spark, tables, tmp_path):
    ws = built(spark, tables[0])
    copy = copy_of(ws, tmp_path)
    assert all(r.rows_removed == 0 for r in erasure.erase_from(copy, "nobody").collect())
    assert files_below(local(copy)) == files_below(local(ws))


def test_strict_jobs_name_what_is_wrong(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="^upload 4: too_short$"):
        uploads.classify_uploads(spark, tables[0], strict=True)
    recordings = spark.read.parquet(f"{tables[0]}/recordings.parquet").limit(2)
    recordings.withColumns({"header": F.lit("a,b"), "file_path": F.lit("rawData/ann/walk.csv")}).write.parquet(f"{tmp_path}/recordings.parquet")
    with pytest.raises(ValueError, match="^file rawData/ann/walk.csv: missing_columns$"):
        signals.ingest_corpus(spark, str(tmp_path), strict=True)
