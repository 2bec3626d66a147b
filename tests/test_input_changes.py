"""Results that must not depend on how tables are stored, cut into blocks or changed between runs."""

from __future__ import annotations

import csv
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline.config import SignalParams
from strideline.functions.csvline import split_fields, unquote
from strideline.operators.highpass import highpass
from strideline.operators.ordered import moving_average
from strideline.operators.splits import combine_splits, stratified_split
from strideline.plans import incremental, modeling, signals
from strideline.plans.workspace import Workspace, workspace_for
from strideline.sources import corpus, model_store
from strideline.sources.tables import SCHEMAS, read_stream


def test_lines_split_like_the_csv_module(spark):
    lines = [",1,2,3", ",,,", '"a,b",2,"c ""d"" e"', "", "x", "1,,3,", ',"q",']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in rows.select("i", F.transform(split_fields(F.col("line")), unquote).alias("f")).collect()}
    assert got == {i: next(csv.reader([x]), []) or [""] for i, x in enumerate(lines)}


@pytest.mark.parametrize("extra", [1, 2, 5, 100])
def test_short_last_blocks_equal_the_whole_signal(spark, extra):
    n = 2 * 6500 + extra
    values = np.random.default_rng(extra).normal(size=(n, 3)).cumsum(axis=0)
    rows = [("r", i, i / 100, *map(float, v)) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "rec string, seq long, time double, ax double, ay double, az double")
    cut, whole = SignalParams(block_samples=6500, halo_samples=6000), SignalParams()
    for job in (highpass, moving_average):
        a, b = (np.array([r[2:] for r in job(table, ["rec"], params=p).orderBy("seq").collect()], float) for p in (cut, whole))
        assert len(a) == n and np.abs(a - b).max() < 1e-6


def test_list_positions_are_complete(spark):
    labelled = spark.range(3000).select(F.concat(F.lit("m"), F.col("id") % 50).alias("member"), F.col("id").cast("string").alias("recording"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    rows = combine_splits(stratified_split(labelled)).collect()
    for split in ("train", "val", "test"):
        mine = sorted((r.list_position, r.label, r.position) for r in rows if r.split == split)
        assert [p for p, _, _ in mine] == list(range(len(mine)))
        assert [x[1:] for x in mine] == sorted(x[1:] for x in mine)


def recordings(spark, names):
    time = datetime(2024, 1, 1)
    return spark.createDataFrame([(i, n, "Time (s),Acceleration x (m/s^2),Acceleration y (m/s^2),Acceleration z (m/s^2)", None, time, time) for i, n in enumerate(names)], SCHEMAS["recordings"])


def test_layers_follow_their_input_and_members_stay_text(spark, tmp_path):
    names = ["rawData/007/walk_1.csv", "rawData/010/jump_1.csv"]
    readings = spark.createDataFrame([(i, k, k / 100, 1.0, 2.0, 3.0) for i in range(2) for k in range(5)], SCHEMAS["readings"])
    readings.write.parquet(str(tmp_path / "readings.parquet"))
    recordings(spark, names).write.parquet(str(tmp_path / "recordings.parquet"))
    first = signals.ingest_corpus(spark, str(tmp_path))
    if first.count():
        assert {r.member for r in first.collect()} == {"007", "010"}
    recordings(spark, names[:1]).write.mode("overwrite").parquet(str(tmp_path / "recordings.parquet"))
    assert signals.ingest_corpus(spark, str(tmp_path)).count() == first.count() / 2 == 5


def test_incremental_jobs_follow_added_and_corrected_lines(spark, tmp_path):
    names = [f"rawData/m{i}/walk_{i}.csv" for i in range(3)]
    cutoff = datetime(2024, 6, 1)

    def store(files, lines, value):
        rows = [(i, k, k / 100, value if i == 0 else 1.0, 2.0, 3.0) for i in range(files) for k in range(lines)]
        spark.createDataFrame(rows, SCHEMAS["readings"]).write.mode("overwrite").parquet(str(tmp_path / "readings.parquet"))
        recordings(spark, names[:files]).write.mode("overwrite").parquet(str(tmp_path / "recordings.parquet"))

    def layers(*jobs):
        return [sorted((r.member, r.seq, r.ax) for r in job.collect()) for job in jobs]

    def expected(files, lines, value):
        return sorted((f"m{i}", k, value if i == 0 else 1.0) for i in range(files) for k in range(lines))

    for files, lines, value in ((2, 5, 1.0), (2, 5, 9.0), (2, 7, 9.0)):
        store(files, lines, value)
        found = layers(incremental.upsert_corpus(spark, str(tmp_path), cutoff), incremental.resume_corpus_ingest(spark, str(tmp_path)))
        assert found == [expected(files, lines, value)] * 2
    store(3, 7, 9.0)
    assert layers(incremental.resume_corpus_ingest(spark, str(tmp_path))) == [expected(3, 7, 9.0)]
    assert spark.sparkContext.applicationId not in workspace_for(spark, str(tmp_path), incremental=True).root


def test_text_folders_keep_their_zeros(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path), str(tmp_path / "layers"))
    stored = ws.write(spark.createDataFrame([("007", 1), ("010", 2)], "member string, x int"), "raw", ("member",))
    assert {r.member for r in stored.collect()} == {"007", "010"}


def test_streams_read_files_and_folders(spark, tmp_path):
    rows = recordings(spark, [f"rawData/m/walk_{i}.csv" for i in range(6)])
    rows.repartition(3).write.parquet(str(tmp_path / "recordings.parquet"))
    query = read_stream(spark, str(tmp_path), "recordings").writeStream.format("memory").queryName("streamed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("streamed").count() == 6


def test_curves_leave_a_model_and_versions_are_unbounded(spark, sf001):
    modeling.training_history(spark, sf001)
    saved = model_store.load_model(workspace_for(spark, sf001).read("history_model"))
    assert any(saved.weight)
    weights = spark.read.parquet(f"{sf001}/model_weights.parquet")
    stored = model_store.all_models(weights)
    for model_id, _, model in stored:
        assert model == model_store.load_model(weights, model_id)
    assert len(stored) == weights.select("model_id").distinct().count()


def test_copies_of_lines_are_dropped_without_sorting(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("recordings", "readings")]
    samples, _, _ = corpus.ingest(*tables)
    plan = samples._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "row_no" in line]
