"""Window cutting, the forty statistics, exact medians and per-record normalisation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline.config import SignalParams
from strideline.functions.features import normalize_minmax, normalize_zscore
from strideline.operators.features import window_features
from strideline.operators.median import exact_medians
from strideline.operators.windows import segment_windows, window_bounds

SCHEMA = "rec string, seq long, time double, ax double, ay double, az double"


def test_windows_count_rows(spark):
    rows = [(name, i, i / 100.0, 1.0, 1.0, 1.0) for name, n in (("a", 499), ("b", 500), ("c", 1499)) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    seg = segment_windows(df, ["rec"])
    counts = {r["rec"]: r["n"] for r in seg.groupBy("rec").agg(F.countDistinct("window_index").alias("n")).collect()}
    assert counts == {"b": 1, "c": 2}


def test_window_bounds_use_first_and_last_sample(spark):
    rows = [("r", i, i / 100.0, 0.0, 0.0, 0.0) for i in range(1000)]
    b = window_bounds(spark.createDataFrame(rows, SCHEMA), ["rec"]).orderBy("window_index").collect()
    assert [(r["start_time_s"], r["end_time_s"]) for r in b] == [(0.0, 4.99), (5.0, 9.99)]


def test_statistics_hand_case(spark):
    params = SignalParams(window_samples=4)
    rows = [("r", i, float(i), v, 0.0, 0.0) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    f = window_features(spark.createDataFrame(rows, SCHEMA), ["rec"], "seq", params).collect()[0]
    assert f["ax_mean"] == pytest.approx(4.0)
    assert f["ax_median"] == pytest.approx(2.5)
    assert f["ax_std"] == pytest.approx(4.082483, rel=1e-6)
    assert f["ax_var"] == pytest.approx(16.666667, rel=1e-6)
    assert (f["ax_max"], f["ax_min"], f["ax_range"]) == (10.0, 1.0, 9.0)
    assert f["ax_rms"] == pytest.approx(5.338539, rel=1e-6)
    assert f["ax_skew"] == pytest.approx(1.018234, rel=1e-6)
    assert f["ax_kurtosis"] == pytest.approx(-0.7696, rel=1e-4)
    assert f["ay_skew"] is None and f["ay_kurtosis"] is None and f["ay_std"] == 0.0


def test_magnitude_feature(spark):
    params = SignalParams(window_samples=1)
    df = spark.createDataFrame([("r", 0, 0.0, 3.0, 4.0, 12.0)], SCHEMA)
    assert window_features(df, ["rec"], "seq", params).collect()[0]["magnitude_mean"] == pytest.approx(13.0)


def test_exact_medians_large_groups(spark):
    rng = np.random.default_rng(5)
    rows = []
    data = {"big": rng.normal(size=5001), "even": np.concatenate([rng.normal(size=3000), np.full(1000, 0.25)]),
            "small": rng.normal(size=7)}
    for k, vals in data.items():
        rows += [(k, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["v_median"] for r in exact_medians(df, ["k"], ["v"], accuracy=100).collect()}
    for k, vals in data.items():
        assert got[k] == pytest.approx(float(np.median(vals)), abs=0, rel=1e-15)


def test_medians_of_columns_of_unequal_length(spark):
    rng = np.random.default_rng(9)
    long, short = rng.normal(size=900), rng.normal(size=4)
    rows = [("g", float(v), float(short[i]) if i < 4 else None, None) for i, v in enumerate(long)]
    got = exact_medians(spark.createDataFrame(rows, "k string, x double, y double, z double"), ["k"], ["x", "y", "z"], accuracy=50).collect()
    assert got[0].asDict() == {"k": "g", "x_median": float(np.median(long)), "y_median": float(np.median(short)), "z_median": None}


def test_per_record_normalisation(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 10.0],), ([5.0, 5.0],), ([1.0, None, 3.0],)], "v array<double>")
    mm = [r[0] for r in df.select(normalize_minmax(F.col("v"))).collect()]
    assert mm[0] == pytest.approx([0.0, 1 / 9, 2 / 9, 1.0])
    assert mm[1] == [0.0, 0.0]
    assert mm[2] == [0.0, None, 1.0]
    z = [r[0] for r in df.select(normalize_zscore(F.col("v"))).collect()]
    assert z[0] == pytest.approx([-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6)
    assert z[1] == [None, None]
    assert z[2] == [None, None, None]


def test_window_features_move_samples_once(spark):
    found = window_features(spark.createDataFrame([], SCHEMA), ["rec"], with_bounds=True)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_windows_without_spread_or_values_have_missing_features(spark):
    rows = [("r", i, i / 100.0, 0.1, None, float(i % 2)) for i in range(500)]
    row = window_features(spark.createDataFrame(rows, SCHEMA), ["rec"]).first()
    assert (row.ax_mean, row.ax_std, row.ax_skew, row.ax_kurtosis) == (pytest.approx(0.1), 0.0, None, None)
    assert row.ay_mean is None and row.magnitude_median is None and row.az_median == 0.5
