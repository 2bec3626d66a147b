"""Queries with an exact result, compared with their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from strideline.plans import modeling, reports, signals, uploads
from tests.conftest import duck, rows

CASES = [
    (signals.ingest_corpus, signals.CURRENT_CORPUS_SAMPLES_SQL),
    (signals.recording_names, signals.RECEIVED_FILE_NAMES_SQL),
    (signals.select_axes, signals.TRAINING_HEADER_POSITIONS_SQL),
    (signals.label_recordings, signals.RECORDING_CLASSES_SQL),
    (signals.fill_missing, signals.GAP_FILLED_SAMPLES_SQL),
    (signals.moving_average, signals.SMOOTHED_SAMPLES_SQL),
    (signals.recording_catalog, signals.RECORDING_SHAPES_SQL),
    (signals.preview_recordings, signals.PREVIEW_RECORDINGS_SQL),
    (reports.dedupe_readings, reports.LINE_DELIVERIES_SQL),
    (reports.signal_quality, reports.RECORDING_QUALITY_SQL),
    (reports.device_quality_summary, reports.DEVICE_COMPLETENESS_SQL),
    (reports.estimate_sample_rate, reports.SAMPLE_RATE_SQL),
    (uploads.resolve_columns, uploads.HEADER_RESOLUTION_SQL),
    (uploads.upload_header_profile, uploads.HEADER_LAYOUTS_SQL),
    (uploads.late_arrivals, uploads.LATE_ARRIVALS_SQL),
    (modeling.load_model, modeling.LATEST_MODEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    expected = rows(duck(tables).execute(sql).fetchall())
    got = rows(query(spark, tables).collect())
    assert got == expected
