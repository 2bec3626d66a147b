"""Window features of the preprocessed layer against DuckDB over the same stored layer."""

from __future__ import annotations

import os

import duckdb
import numpy as np

from strideline.config import STATISTICS
from strideline.plans import signals
from strideline.plans.workspace import workspace_for


def test_window_features_match_duckdb(spark, sf001):
    ws = workspace_for(spark, sf001)
    pre = signals.preprocess_corpus(spark, sf001)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW preprocessed AS SELECT * FROM read_parquet('{ws.path('preprocessed')}/**/*.parquet', hive_partitioning = true)")
    assert con.execute("SELECT count(*) FROM preprocessed").fetchall()[0][0] == pre.count()
    expected = {}
    for r in con.execute(signals.WINDOW_FEATURES_SQL).fetchall():
        member, recording, w, channel = r[:4]
        for stat, value in zip(STATISTICS, r[5:]):
            expected[(member, recording, w, f"{channel}_{stat}")] = value
    got = signals.segment_features(spark, sf001).collect()
    assert len(got) * 40 == len(expected)
    for row in got:
        d = row.asDict()
        for name, value in d.items():
            if name in ("member", "recording", "window_index"):
                continue
            exp = expected[(d["member"], d["recording"], d["window_index"], name)]
            if exp is None or value is None:
                assert exp is None and value is None, name
                continue
            tol = 1e-4 if name.endswith(("_skew", "_kurtosis")) else 1e-9
            assert np.isclose(value, exp, rtol=tol, atol=1e-9), (name, value, exp)
    assert os.path.isdir(ws.path("preprocessed").replace("file:", ""))
