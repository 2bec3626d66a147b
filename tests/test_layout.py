"""Where rows go: few files per member, bounded groups, and no task that takes all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strideline.config import DEFAULT_SIGNAL
from strideline.operators.median import exact_medians
from strideline.operators.ordered import GROUP, attach_halo
from strideline.plans.classify import rows_by_upload
from strideline.sources import corpus


@pytest.fixture
def plain_shuffles(spark):
    """Shuffles as large tables have them: no small partitions to merge, no table small by estimate."""
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _corpus(spark):
    accepted = spark.range(40).selectExpr("id AS recording_id", "concat('m', id div 10) AS member", "concat('walk_', id) AS recording")
    readings = accepted.select("recording_id").join(spark.range(30).selectExpr("id AS row_no"))
    wave = F.sin(F.col("row_no") + F.col("recording_id"))
    return accepted, readings.select("*", (F.col("row_no") / 100).alias("time"), *[(wave * k).alias(c) for k, c in enumerate(("ax", "ay", "az"), 1)])


def _tasks_per_member(df):
    return df.groupBy("member").agg(F.count_distinct("_task").alias("n")).agg(F.max("n")).first()[0]


def test_a_member_with_many_recordings_is_spread(spark):
    many = spark.range(1000).selectExpr("'m' AS member", "concat('walk_', id) AS recording")
    sizes = corpus.with_shares(many).groupBy(corpus.SHARE).count().collect()
    assert len(sizes) == 16 and sum(r["count"] for r in sizes) == 1000


def test_a_long_recording_is_cut_into_groups_that_fit_a_worker(spark):
    long = spark.range(700_000).selectExpr("1 AS rec", "id AS seq")
    groups = attach_halo(long, ["rec"], "seq", DEFAULT_SIGNAL.block_samples, DEFAULT_SIGNAL.halo_samples)
    assert groups.groupBy(GROUP).count().agg(F.max("count")).first()[0] < 300_000


def test_medians_do_not_move_whole_groups(spark, plain_shuffles):
    values = spark.range(1000).selectExpr("id % 3 AS k", "double(id) AS v")
    plan = exact_medians(values, ["k"], ["v"])._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert {r["k"]: r["v_median"] for r in exact_medians(values, ["k"], ["v"]).collect()} == {0: 499.5, 1: 499.0, 2: 500.0}


def test_exports_of_many_uploads_are_written_by_many_tasks(spark):
    preds = spark.range(400).selectExpr("id div 4 AS upload_id", "id % 4 AS window_index")
    used = rows_by_upload(preds).select("upload_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(used) == 100 and len({r["task"] for r in used}) > 4
