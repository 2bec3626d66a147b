"""Change points, cadence, earlier recordings and strict modes; the signals are made up."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from strideline.operators.asof import latest_before
from strideline.operators.neighbours import nearest_in_other_groups
from strideline.operators.segmentation import cheapest_runs
from strideline.plans import curation, signals, uploads


def division_cost(values, starts, penalty):
    ends = [*starts[1:], len(values)]
    return sum(penalty + ((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends))


def least_cost(values, shortest, penalty):
    """The least cost over all divisions, place by place."""
    cost = [0.0] + [math.inf] * len(values)
    for end in range(shortest, len(values) + 1):
        for start in [0, *range(shortest, end - shortest + 1)]:
            part = values[start:end]
            cost[end] = min(cost[end], cost[start] + penalty + ((part - part.mean()) ** 2).sum())
    return cost[-1]


def test_runs_are_the_cheapest_division():
    rng = np.random.default_rng(3)
    for n in [1, 5, 9, 10, 11, 14, 15, *rng.integers(16, 120, 60)]:
        steps = np.repeat(rng.normal(0, 1.5, n // 7 + 1), 7)[:n]
        values = steps + rng.normal(0, rng.choice([0.05, 0.5]), n)
        starts = cheapest_runs(values, 5, 1.0)
        ends = [*starts[1:], n]
        assert starts[0] == 0 and (len(starts) == 1 or min(b - a for a, b in zip(starts, ends)) >= 5)
        if n >= 10:
            assert division_cost(values, starts, 1.0) == pytest.approx(least_cost(values, 5, 1.0), abs=1e-6)


def test_change_points_of_a_calm_and_a_wild_part(spark):
    rng = np.random.default_rng(4)
    wild = [rng.normal(0, 0.1 if i < 1200 else 9, 3).tolist() for i in range(2550)]
    rows = [("m", "r", i, *map(float, v)) for i, v in enumerate(wild)] + [("m", "short", i, 1.0, 1.0, 1.0) for i in range(250)]
    df = spark.createDataFrame(rows, "member string, recording string, seq long, ax double, ay double, az double").repartition(4)
    found = {(r.recording, r.run): (r.first_seq, r.last_seq) for r in curation.intensity_runs(df, ["member", "recording"]).collect()}
    assert found == {("r", 0): (0, 1199), ("r", 1): (1200, 2499), ("short", 0): (0, 199)}


def test_latest_earlier_event_equals_a_loop(spark):
    rng, start = random.Random(5), datetime(2024, 1, 1)
    moment = lambda: start + timedelta(hours=rng.randint(0, 24 * 9))
    key = lambda: rng.choice(["hot", "hot", "hot", "Hot", "a ", "a", "rare"])
    events = [(key(), moment(), i) for i in range(200)]
    asked = [(i, key() if i else None, moment() if i != 1 else None) for i in range(300)] + [(900, "nobody", start)]
    rows = spark.createDataFrame(asked, "ask long, who string, at timestamp").repartition(3)
    known = spark.createDataFrame(events, "who string, at timestamp, id long").repartition(3)
    found = {r.ask: r.last and r.last.id for r in latest_before(rows, known, ["who"], "at", "id", "last").collect()}
    before = lambda who, at: [(t, i) for w, t, i in events if w == who and at is not None and t <= at]
    assert found == {i: max(before(who, at), default=(0, None))[1] for i, who, at in asked}


def test_reports_keep_their_laws(spark, sf001):
    near = curation.uploads_near_recordings(spark, sf001).collect()
    assert len(near) == spark.read.parquet(f"{sf001}/uploads.parquet").where("member IS NOT NULL").count()
    assert any(r.recording_id for r in near) and all(r.age_hours is None or r.age_hours >= 0 for r in near)
    cadence = uploads.step_cadence(spark, sf001).collect()
    assert len(cadence) == uploads.classify_uploads(spark, sf001).count()
    assert all(0.5 <= r.cadence_hz <= 5 and 0 <= r.rhythm <= 1.1 for r in cadence)
    runs = curation.activity_change_points(spark, sf001).toPandas().sort_values(["member", "recording", "run"])
    blocks = {(r.member, r.recording): r.n // 100 * 100 for r in signals.preprocess_corpus(spark, sf001).groupBy("member", "recording").agg({"seq": "count"}).withColumnRenamed("count(seq)", "n").collect()}
    for recording, g in runs.groupby(["member", "recording"]):
        assert g.first_seq.tolist() == [0, *(g.last_seq[:-1] + 1)] and g.last_seq.iloc[-1] == blocks[recording] - 1


def test_neighbours_are_found_at_a_recall_of_nine_tenths(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(0, 4, (60, 12))[rng.integers(0, 60, 3000)] + rng.normal(0, 1, (3000, 12))
    groups = rng.integers(0, 150, 3000)
    groups[:900] = 0
    rows = [(i, int(g), p.tolist()) for i, (g, p) in enumerate(zip(groups, points))]
    stored = spark.createDataFrame(rows, "_id long, _group long, _vector array<double>").repartition(4).checkpoint()
    found = nearest_in_other_groups(stored, k=5, lot=100).toPandas()
    assert (found.groupby("_id").size() == 5).all() and found._id.nunique() == 3000 and not found.duplicated(["_id", "_other"]).any()
    assert (groups[found._id] != groups[found._other]).all()
    assert np.allclose(found.distance, np.linalg.norm(points[found._id] - points[found._other], axis=1))
    apart = np.linalg.norm(points[:, None] - points[None], axis=2)
    apart[groups[:, None] == groups[None]] = np.inf
    limit = np.sort(apart, axis=1)[:, 4]
    assert (found.distance <= limit[found._id] + 1e-9).mean() >= 0.9


def test_few_other_windows_give_few_neighbours(spark):
    rows = [(i, int(i > 2), [float(i), 0.0]) for i in range(6)]
    stored = spark.createDataFrame([*rows, (9, 0, [1.0, 0.0])], "_id long, _group long, _vector array<double>").checkpoint()
    assert {r._id: r["count"] for r in nearest_in_other_groups(stored).groupBy("_id").count().collect()} == {0: 3, 1: 3, 2: 3, 9: 3, 3: 4, 4: 4, 5: 4}
    assert nearest_in_other_groups(stored.limit(0)).count() == 0
