"""Gap fill, moving average and their block-wise execution."""

from __future__ import annotations

import numpy as np
import pandas as pd

from strideline.config import SignalParams
from strideline.operators.ordered import fill_missing, moving_average

SCHEMA = "rec string, seq long, time double, ax double, ay double, az double"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _col(df, c, rec="r"):
    return [r[c] for r in df.where(f"rec = '{rec}'").orderBy("seq").collect()]


def test_fill_hand_case(spark):
    values = [None, 1.0, None, 3.0, None]
    df = _df(spark, [("r", i, float(i), v, None, 1.0) for i, v in enumerate(values)])
    out = fill_missing(df, ["rec"], "seq", ("time", "ax", "ay", "az"))
    assert _col(out, "ax") == [1.0, 1.0, 1.0, 3.0, 3.0]
    assert _col(out, "ay") == [None] * 5


def test_fill_never_crosses_recordings(spark):
    rows = [("a", 0, 0.0, 5.0, 1.0, 1.0), ("b", 0, 0.0, None, 1.0, 1.0), ("b", 1, 0.1, 7.0, 1.0, 1.0)]
    out = fill_missing(_df(spark, rows), ["rec"], "seq", ("time", "ax", "ay", "az"))
    assert _col(out, "ax", "b") == [7.0, 7.0]


def test_moving_average_hand_cases(spark):
    df = _df(spark, [("r", i, float(i), float(i + 1), 0.0, 0.0) for i in range(7)]
             + [("s", i, float(i), float(i), 0.0, 0.0) for i in range(4)])
    out = moving_average(df, ["rec"])
    assert _col(out, "ax") == [3.0, 3.0, 3.0, 4.0, 5.0, 5.0, 5.0]
    assert _col(out, "ax", "s") == [None] * 4
    assert _col(out, "time") == [float(i) for i in range(7)]


def _pandas_reference(pdf):
    out = []
    for _, g in pdf.sort_values("seq").groupby("rec"):
        f = g.ffill().bfill()
        for c in ("ax", "ay", "az"):
            f[c] = f[c].rolling(5, center=True).mean()
        out.append(f.ffill().bfill())
    return pd.concat(out)


def test_blocks_match_whole_recording(spark):
    rng = np.random.default_rng(7)
    rows = []
    for rec, n in (("long", 3000), ("mid", 700), ("tiny", 3)):
        for i in range(n):
            v = [None if rng.random() < 0.2 else float(rng.normal()) for _ in range(3)]
            if rec == "long" and 900 <= i < 1400:
                v[0] = None
            rows.append((rec, i, float(i) / 100.0, *v))
    df = _df(spark, rows)
    small = SignalParams(block_samples=256)
    filled = fill_missing(df, ["rec"], "seq", ("time", "ax", "ay", "az"), small)
    got = moving_average(filled, ["rec"], params=small).toPandas().sort_values(["rec", "seq"]).reset_index(drop=True)
    ref = _pandas_reference(pd.DataFrame(rows, columns=["rec", "seq", "time", "ax", "ay", "az"]))
    ref = ref.sort_values(["rec", "seq"]).reset_index(drop=True)
    ok = ref["rec"] != "tiny"
    for c in ("ax", "ay", "az"):
        assert np.allclose(got.loc[ok, c].to_numpy(float), ref.loc[ok, c].to_numpy(float), rtol=1e-9, atol=1e-12)
    assert got.loc[~ok, "ax"].isna().all()
