"""Seeded shuffles, exact split sizes and the distributed ranking helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from strideline.operators.ranking import dense_positions, rank_in_blocks, top_k_per_group
from strideline.operators.splits import combine_splits, seeded_shuffle, stratified_split


def _labelled(spark, sizes):
    rows = [(f"m{i % 3}", f"rec{label}_{i}", label) for label, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "member string, recording string, label int")


def test_split_sizes(spark):
    expected = {1: (0, 0, 1), 5: (4, 0, 1), 6: (4, 1, 1), 10: (8, 1, 1), 75: (60, 7, 8)}
    for n, (tr, va, te) in expected.items():
        out = stratified_split(_labelled(spark, [n, 0]))
        counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        assert (counts.get("train", 0), counts.get("val", 0), counts.get("test", 0)) == (tr, va, te)


def test_shuffle_ignores_layout(spark):
    df = _labelled(spark, [40, 33])
    a = sorted(map(tuple, seeded_shuffle(df).collect()))
    b = sorted(map(tuple, seeded_shuffle(df.repartition(5).orderBy(F.rand(3))).collect()))
    assert a == b
    for label, n in ((0, 40), (1, 33)):
        assert sorted(r[3] for r in a if r[2] == label) == list(range(n))
    other = sorted(map(tuple, seeded_shuffle(df, seed=7).collect()))
    assert other != a


def test_combine_splits_order(spark):
    sp = stratified_split(_labelled(spark, [10, 10]))
    out = combine_splits(sp).collect()
    for split in ("train", "val", "test"):
        part = sorted((r for r in out if r["split"] == split), key=lambda r: r["list_position"])
        assert [r["list_position"] for r in part] == list(range(len(part)))
        labels = [r["label"] for r in part]
        assert labels == sorted(labels)


def test_dense_positions_and_blocks(spark):
    rows = [(g, i) for g in ("a", "b") for i in range(0, 900, 3)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(4)
    pos = dense_positions(df, ["g"], ["v"], partitions=5).collect()
    assert all(r["position"] == r["v"] // 3 for r in pos)
    blk = rank_in_blocks(df, ["g"], "v", "rank", block=64).collect()
    assert all(r["rank"] == r["v"] // 3 for r in blk)


def test_top_k(spark):
    rows = [("m", f"r{i:03d}") for i in range(200)] + [("n", "B"), ("n", "a")]
    top = top_k_per_group(spark.createDataFrame(rows, "member string, recording string"), ["member"], ["recording"], 6)
    got = sorted((r["member"], r["rank"], r["recording"]) for r in top.collect())
    assert [x[2] for x in got if x[0] == "m"] == [f"r{i:03d}" for i in range(6)]
    assert [x[2] for x in got if x[0] == "n"] == ["B", "a"]
