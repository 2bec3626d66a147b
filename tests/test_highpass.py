"""The Butterworth design, the zero-phase filter and its blocked Spark job."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strideline.config import SignalParams
from strideline.operators import iir
from strideline.operators.highpass import _across, highpass, preprocess

# Section coefficients (b0, a1, a2) of the order-4, 0.25 Hz high-pass at 100 Hz.
EXPECTED_SECTIONS = [
    (0.9939636700958228, -1.9878047097960425, 0.9880499705872484),
    (0.9856351058544804, -1.971148608851042, 0.9713918145668797),
]


def test_section_coefficients():
    sections = iir.butter_highpass_sections(0.25, 100.0, 4)
    for (b, a), (b0, a1, a2) in zip(sections, EXPECTED_SECTIONS):
        assert b[0] == pytest.approx(b0, rel=1e-14)
        assert list(b / b[0]) == [1.0, -2.0, 1.0]
        assert a[1] == pytest.approx(a1, rel=1e-14)
        assert a[2] == pytest.approx(a2, rel=1e-14)


def _direct(x):
    y = x - x[0]
    for b, a in iir.butter_highpass_sections(0.25, 100.0, 4):
        y = iir._run_section(b, a, y)
    return y


def test_fft_filter_equals_recursion():
    x = np.random.default_rng(1).normal(size=2500) + 3.0
    h = iir.impulse_response(0.25, 100.0, 4)
    assert np.max(np.abs(iir.filter_steady(x, h) - _direct(x))) < 1e-10


@pytest.mark.parametrize("freq, gain", [(0.05, 2.56e-6), (0.25, 0.5), (1.0, 0.999985)])
def test_zero_phase_gain(freq, gain):
    t = np.arange(60000) / 100.0
    x = np.sin(2 * math.pi * freq * t)
    y = iir.filtfilt_highpass(x)
    mid = slice(20000, 40000)
    measured = np.sqrt(np.mean(y[mid] ** 2) / np.mean(x[mid] ** 2))
    assert measured == pytest.approx(gain, rel=1e-2)
    # zero phase: output is in phase with the input
    assert np.dot(y[mid], x[mid]) > 0


def test_constant_stays_constant():
    y = iir.filtfilt_highpass(np.full(100, 9.81))
    assert np.max(np.abs(y)) < 1e-12


def test_too_short_rejected():
    with pytest.raises(ValueError):
        iir.filtfilt_highpass(np.ones(15))
    assert len(iir.filtfilt_highpass(np.arange(16.0))) == 16


def _signal_df(spark, n_by_key, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    signals = {}
    for key, n in n_by_key.items():
        t = np.arange(n) / 100.0
        sig = {c: np.sin(2 * math.pi * f * t) * a + rng.normal(size=n) * 0.3 + 0.02 * t
               for c, f, a in (("ax", 1.8, 2.0), ("ay", 2.5, 5.0), ("az", 0.7, 1.0))}
        signals[key] = sig
        for i in range(n):
            rows.append((key, i, float(t[i]), float(sig["ax"][i]), float(sig["ay"][i]), float(sig["az"][i])))
    df = spark.createDataFrame(rows, "rec string, seq long, time double, ax double, ay double, az double")
    return df, signals


def test_blocked_job_equals_whole_signal(spark):
    df, signals = _signal_df(spark, {"long": 20000, "short": 40})
    params = SignalParams(block_samples=7000, halo_samples=6000)
    out = highpass(df, ["rec"], "seq", ("ax", "ay", "az"), params).toPandas().sort_values(["rec", "seq"])
    assert len(out) == 20040
    for key, sig in signals.items():
        part = out[out.rec == key]
        for c in ("ax", "ay", "az"):
            expected = iir.filtfilt_highpass(sig[c]) + sig[c].mean()
            assert np.max(np.abs(part[c].to_numpy() - expected)) < 1e-6


def test_preprocess_rejects_and_partitioning(spark):
    rows = [("few", i, i / 100.0, 1.0, 2.0, 3.0) for i in range(15)]
    rows += [("empty", i, i / 100.0, None, 2.0, 3.0) for i in range(40)]
    rows += [("ok", i, i / 100.0, float(i % 7), 2.0, float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "rec string, seq long, time double, ax double, ay double, az double")
    out, rejected = preprocess(df, ["rec"], "seq", SignalParams())
    reasons = {r["rec"]: r["reason"] for r in rejected.collect()}
    assert reasons == {"few": "too_short_to_filter", "empty": "empty_axis"}
    a = sorted(map(tuple, out.collect()))
    b = sorted(map(tuple, preprocess(df.repartition(7), ["rec"], "seq", SignalParams())[0].collect()))
    assert len(a) == 60
    assert all(x[:4] == y[:4] and all(abs(p - q) < 1e-9 for p, q in zip(x[4:], y[4:])) for x, y in zip(a, b))
    # a constant axis stays constant
    assert {r[4] for r in a} == {2.0}


def test_gaps_are_filled_alike_in_one_and_in_several_blocks_without_sorting_frames(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(20_000, 3)) + 2.0
    rows = [("r", i, None if i < 9000 else i / 100.0, *(None if i % 7 == j or i < 3 else float(x[i, j]) for j in range(3))) for i in range(len(x))]
    df = spark.createDataFrame(rows, "rec string, seq long, time double, ax double, ay double, az double")
    whole, _ = preprocess(df, ["rec"])
    blocks, _ = preprocess(df, ["rec"], params=SignalParams(block_samples=8000, halo_samples=6000))
    a, b = (np.array(d.orderBy("seq").select("time", "ax", "ay", "az").collect(), dtype=float) for d in (whole, blocks))
    assert a.shape == (20_000, 4) and np.max(np.abs(a - b)) < 1e-6
    # Frames over samples are left for the means of long recordings only.
    assert "FlatMapGroupsInArrow" in whole._jdf.queryExecution().optimizedPlan().toString()


def test_blocks_of_whole_recordings_carry_empty_lists(spark):
    rows = spark.createDataFrame([(None, None, None), (0, 9, 1.5)], "_first_seq long, _last_seq long, _mean_ax double")
    assert sorted(r[0] for r in rows.select(_across(["ax"])).collect()) == [[], [0.0, 9.0, 1.5]]


def test_rejected_recordings_need_no_second_pass_over_the_samples(spark):
    samples = spark.range(40).selectExpr("id div 30 AS rec", "id % 30 AS seq", *[f"double(id) AS {c}" for c in ("time", "ax", "ay", "az")])
    _, rejected = preprocess(samples, ["rec"])
    assert "Range" not in rejected._jdf.queryExecution().toString()
    assert [tuple(r) for r in rejected.collect()] == [(1, "too_short_to_filter")]
