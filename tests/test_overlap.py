"""Shared stretches against comparing all offsets; the signals are made up."""

from __future__ import annotations

import numpy as np
import pytest

from strideline.operators import overlap


def longest_run(a, b, shortest):
    """The longest varied run of equal values over all offsets."""
    best = 0
    for shift in range(-len(b) + 1, len(a)):
        x, y = a[max(0, shift) :], b[max(0, -shift) :]
        run = 0
        for i in range(min(len(x), len(y)) + 1):
            if i < min(len(x), len(y)) and x[i] == y[i]:
                run += 1
                continue
            if run >= shortest and len(set(x[i - run : i])) > 1:
                best = max(best, run)
            run = 0
    return best


def signals():
    rng = np.random.default_rng(6)
    noise = lambda n: [None if v == 0 else float(v) for v in rng.integers(0, 40, n)]
    base, long = noise(150), noise(400)
    flat = [7.0] * 90
    return {
        ("a", "whole"): base,
        ("b", "copy"): base,
        ("B", "copy"): base,
        ("a", "trimmed"): base[30:-13],
        ("c", "excerpt"): noise(77) + base[40:85] + noise(20),
        ("c", "too short"): noise(20) + base[40:79] + noise(20),
        ("d", "long"): long,
        ("d", "middle of long"): noise(5) + long[17:333] + noise(9),
        ("e", "flat"): flat,
        ("e", "flat too"): flat[:60] + noise(3),
        ("f", "flat ends"): noise(9) + [1.0] + flat + [2.0] + noise(4),
        ("g", "flat ends"): noise(3) + [1.0] + flat[:70] + noise(4),
        ("h", "swings"): [1.0, 2.0] * 60,
        ("i", "swings"): [2.0, 1.0, 2.0] + [1.0, 2.0] * 40,
        ("j", "tiny"): [1.0],
    }


@pytest.mark.parametrize("strip", [64, 1 << 14])
def test_shared_stretches_equal_comparing_all_offsets(spark, strip):
    series = signals()
    rows = [(*k, i, v, None, 1.0) for k, values in series.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "member string, recording string, seq long, ax double, ay double, az double").repartition(5)
    found = overlap.shared_stretches(df, ["member", "recording"], "seq", ["ax", "ay", "az"], shortest=40, strip=strip).collect()
    keys = sorted(series, key=lambda k: (k[0].encode(), k[1].encode()))
    want = {(*a, *b): n for i, a in enumerate(keys) for b in keys[i + 1 :] if (n := longest_run(series[a], series[b], 40))}
    assert {(r.member_a, r.recording_a, r.member_b, r.recording_b): r.shared for r in found} == want
    assert len(found) == len(want) >= 12


def test_null_and_zero_differ_and_gaps_end_a_stretch(spark):
    rng = np.random.default_rng(7)
    x = [float(v) for v in rng.integers(1, 99, 60)]
    rows = [("a", "x", i, v, 0.0) for i, v in enumerate(x)] + [("b", "x", i, v, None) for i, v in enumerate(x)]
    rows += [("c", "x", i + (i > 30), v, -0.0) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "member string, recording string, seq long, ax double, ay double")
    found = overlap.shared_stretches(df, ["member", "recording"], "seq", ["ax", "ay"], shortest=20).collect()
    assert [tuple(r) for r in found] == [("a", "x", "c", "x", 31)]


def test_anchors_are_sparse_and_follow_the_content():
    codes = np.random.default_rng(8).integers(-(2**63), 2**63 - 1, 50_000)
    places, hashes = overlap.anchors(codes, 500)
    assert 200 < len(places) < 800 and len(set(hashes.tolist())) == len(places)
    shifted, same = overlap.anchors(codes[1234:9000], 500)
    inside = (places > 1234 + 500) & (places < 9000 - 500)
    assert set(zip(places[inside] - 1234, hashes[inside])) <= set(zip(shifted, same))
