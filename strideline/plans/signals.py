"""Corpus signal queries: ingest, each preprocessing step, windows and features.

Every function takes the Spark session and the folder of input tables and
returns a DataFrame.  Stored layers of the training job are built on first use
and shared by later queries of the same application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.config import FEATURE_NAMES
from strideline.functions.features import feature_vector, magnitude as magnitude_of
from strideline.functions.features import normalize_minmax as minmax_of
from strideline.functions.features import normalize_zscore as zscore_of
from strideline.operators import features as feat
from strideline.operators import ordered, windows
from strideline.operators.highpass import filter_eligibility, highpass as highpass_op
from strideline.operators.ranking import top_k_per_group
from strideline.operators.resample import resample
from strideline.plans import training
from strideline.plans.workspace import Workspace, workspace_for
from strideline.sources import corpus
from strideline.sources.csv_folder import read_corpus_folder

KEY = list(corpus.KEY)
SAMPLES = list(corpus.SAMPLE_COLUMNS)


def ingest_corpus(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Raw signal layer of the current, accepted corpus files.

    With ``strict`` a rejected file stops the job with a ``ValueError`` that names it and the reason.
    """
    ws = workspace_for(spark, tables_dir)
    if strict:
        training.stop_on(corpus.file_rejects(training.files(ws)))
    return training.raw_layer(ws)


def ingest_corpus_folder(ws: Workspace, root: str, strict: bool = False) -> DataFrame:
    """Raw signal layer of a corpus folder with a subfolder per member, replacing that of the last run.

    The layer is ``scanned``, by member; files set aside are in ``rejects/scanned_file``.
    """
    samples, aside = read_corpus_folder(ws.spark, root, strict, ws.signal)
    ws.write(aside, "rejects/scanned_file")
    return ws.write(samples.hint("rebalance", "member"), "scanned", ("member",)).select(*SAMPLES)


def recording_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member, recording, corpus membership and export name of every received file."""
    return corpus.recording_names(workspace_for(spark, tables_dir).table("recordings"))


def select_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the exact training columns in each current corpus header."""
    ws = workspace_for(spark, tables_dir)
    return corpus.select_axes(corpus.current_versions(ws.table("recordings")))


def label_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of each ingested recording from its name."""
    return training.recording_labels(workspace_for(spark, tables_dir))


def read_signal_layer(
    spark: SparkSession, tables_dir: str, layer: str = "raw", member: str | None = None, recording: str | None = None
) -> DataFrame:
    """Stored samples of the 'raw' or 'preprocessed' layer, optionally of one member or recording."""
    ws = workspace_for(spark, tables_dir)
    if layer == "raw":
        training.raw_layer(ws)
    elif layer == "preprocessed":
        training.preprocessed_layer(ws)
    else:
        raise ValueError(f"unknown layer {layer!r}; use 'raw' or 'preprocessed'")
    return corpus.read_layer(ws.read(layer), member, recording)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled raw recordings."""
    ws = workspace_for(spark, tables_dir)
    return ordered.fill_missing(training.raw_layer(ws), KEY, "seq", ordered.SIGNAL_COLUMNS, ws.signal)


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed axes of the gap-filled recordings."""
    ws = workspace_for(spark, tables_dir)
    return ordered.moving_average(fill_missing(spark, tables_dir), KEY, "seq", ordered.AXES, ws.signal)


def highpass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-pass filtered smoothed axes of the recordings that can be filtered."""
    ws = workspace_for(spark, tables_dir)
    raw = training.raw_layer(ws)
    ok = filter_eligibility(raw, KEY, "seq", ws.signal).where(F.col("reason").isNull()).select(*KEY)
    smoothed = moving_average(spark, tables_dir).join(ok, KEY, "left_semi")
    return highpass_op(smoothed, KEY, "seq", ordered.AXES, ws.signal).select(*SAMPLES)


def preprocess_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessed signal layer (fill, moving average, high-pass)."""
    return training.preprocessed_layer(workspace_for(spark, tables_dir))


def magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceleration magnitude of every preprocessed sample."""
    pre = preprocess_corpus(spark, tables_dir)
    return pre.select(*KEY, "seq", "time", magnitude_of(F.col("ax"), F.col("ay"), F.col("az")).alias("magnitude"))


def head_seconds(spark: SparkSession, tables_dir: str, seconds: float = 5.0) -> DataFrame:
    """Preprocessed samples whose time is at most ``seconds``."""
    return preprocess_corpus(spark, tables_dir).where(F.col("time") <= F.lit(float(seconds)))


def segment_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessed samples of every full window, with the window index."""
    ws = workspace_for(spark, tables_dir)
    return windows.segment_windows(preprocess_corpus(spark, tables_dir), KEY, "seq", ws.signal)


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end time of every full window."""
    ws = workspace_for(spark, tables_dir)
    return windows.window_bounds(preprocess_corpus(spark, tables_dir), KEY, "seq", ws.signal)


def compare_stages(spark: SparkSession, tables_dir: str, seconds: float = 5.0) -> DataFrame:
    """Gap-filled next to fully preprocessed axes over the first seconds."""
    limit = F.lit(float(seconds))
    filled = fill_missing(spark, tables_dir).where(F.col("time") <= limit)
    final = preprocess_corpus(spark, tables_dir).where(F.col("time") <= limit)
    f = filled.select(*KEY, "seq", *[F.col(c).alias(f"filled_{c}") for c in ordered.AXES])
    p = final.select(*KEY, "seq", "time", *[F.col(c).alias(f"final_{c}") for c in ordered.AXES])
    out = p.join(f, [*KEY, "seq"])
    return out.select(
        *KEY, "seq", "time", *[f"filled_{c}" for c in ordered.AXES], *[f"final_{c}" for c in ordered.AXES]
    )


def preview_recordings(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` recordings of each member by name (byte order)."""
    keys = ingest_corpus(spark, tables_dir).select(*KEY).distinct()
    return top_k_per_group(keys, ["member"], ["recording"], n, out="rank").select(*KEY, F.col("rank").cast("int"))


def signal_preview(spark: SparkSession, tables_dir: str, seconds: float = 5.0) -> DataFrame:
    """Raw axes and magnitude over the first seconds of each preview recording, with its size."""
    raw = ingest_corpus(spark, tables_dir)
    chosen = preview_recordings(spark, tables_dir).select(*KEY)
    sizes = raw.join(chosen, KEY, "left_semi").groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    head = raw.join(chosen, KEY, "left_semi").where(F.col("time") <= F.lit(float(seconds)))
    out = head.join(sizes, KEY)
    return out.select(
        *SAMPLES,
        magnitude_of(F.col("ax"), F.col("ay"), F.col("az")).alias("magnitude"),
        "rows",
        (F.col("rows") * 4 * 8 / 1024.0).alias("size_kb"),
    )


def segment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty features of every full window of every preprocessed recording."""
    wf = training.window_feature_layer(workspace_for(spark, tables_dir))
    return wf.select(*KEY, "window_index", *FEATURE_NAMES)


def resample_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled recordings on an even time grid, stored by member."""
    ws = workspace_for(spark, tables_dir)
    stored = ws.layer("resampled", lambda: resample(fill_missing(spark, tables_dir), KEY, "seq", params=ws.signal).hint("rebalance", "member"), ("member",))
    return stored.select(*KEY, "k", "time", *ordered.AXES)


def recording_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty features over each whole preprocessed recording."""
    ws = workspace_for(spark, tables_dir)
    return ws.layer("recording_features", lambda: feat.recording_features(preprocess_corpus(spark, tables_dir), KEY))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored window's forty features as one vector in model order."""
    ft = training.feature_table(workspace_for(spark, tables_dir))
    return ft.select(*KEY, "window_index", "split", "label", feature_vector().alias("features"))


def normalize_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's forty-feature profile rescaled to 0..1 within the record."""
    rf = recording_features(spark, tables_dir)
    return rf.select(*KEY, minmax_of(feature_vector()).alias("scaled"))


def normalize_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's forty-feature profile standardised within the record."""
    rf = recording_features(spark, tables_dir)
    return rf.select(*KEY, zscore_of(feature_vector()).alias("scaled"))


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recording and feature with its value and min-max rescaled value."""
    rf = recording_features(spark, tables_dir)
    vec = feature_vector()
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES])
    zipped = F.arrays_zip(names.alias("feature"), vec.alias("value"), minmax_of(vec).alias("scaled"))
    exploded = rf.select(*KEY, F.posexplode(zipped).alias("position", "z"))
    return exploded.select(
        *KEY,
        F.col("position").cast("int"),
        F.col("z.feature").alias("feature"),
        F.col("z.value").alias("value"),
        F.col("z.scaled").alias("scaled"),
    )


def recording_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw recording with its shape, storage size and duration."""
    raw = ingest_corpus(spark, tables_dir)
    agg = raw.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("time", "seq").alias("_t0"),
        F.max_by("time", "seq").alias("_t1"),
    )
    return agg.select(
        *KEY,
        "rows",
        F.lit(4).alias("columns"),
        (F.col("rows") * 4 * 8 / 1024.0).alias("size_kb"),
        (F.col("_t1") - F.col("_t0")).alias("duration_s"),
    )


def approx_feature_quantiles(
    spark: SparkSession, tables_dir: str, quantiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Percentiles of each window feature over the whole corpus from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per feature and merges sketches
    across tasks; with ``accuracy`` 10,000 the rank error is at most 0.01 % of N.
    """
    ft = training.feature_table(workspace_for(spark, tables_dir))
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in FEATURE_NAMES]))
    long = ft.select(pairs.alias("p")).select("p.feature", "p.value")
    qs = [float(q) for q in quantiles]
    agg = long.groupBy("feature").agg(F.percentile_approx("value", qs, accuracy).alias("values"))
    z = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return agg.select("feature", F.explode(z).alias("z")).select("feature", "z.q", "z.value")



# Reference SQL (DuckDB dialect, input tables as views) stating the exact result
# of the corpus queries above; the test suite compares the Spark jobs with it.

CURRENT_CORPUS_FILES_SQL = r"""
WITH corpus AS (
    SELECT *, regexp_extract(file_path, '^rawData/([^/]+)/([^/]+)$', 1) AS member,
           regexp_extract(file_path, '([^/]*)$', 1) AS file_name
    FROM recordings
    WHERE regexp_matches(file_path, '^rawData/[^/]+/[^/]+$') AND ends_with(file_path, '.csv')
), current_version AS (
    SELECT * FROM corpus
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, recording_id DESC) = 1
), checked AS (
    SELECT *, replace(file_name, '.csv', '') AS recording,
           list_contains(string_split(header, ','), 'Time (s)')
           AND list_contains(string_split(header, ','), 'Acceleration x (m/s^2)')
           AND list_contains(string_split(header, ','), 'Acceleration y (m/s^2)')
           AND list_contains(string_split(header, ','), 'Acceleration z (m/s^2)') AS has_columns
    FROM current_version
)
SELECT recording_id, file_path, member, recording, device,
       CASE WHEN NOT has_columns THEN 'missing_columns'
            WHEN count(*) FILTER (WHERE has_columns) OVER (PARTITION BY member, recording) > 1 THEN 'duplicate_name'
       END AS reason
FROM checked
"""

CURRENT_CORPUS_SAMPLES_SQL = rf"""
WITH files AS ({CURRENT_CORPUS_FILES_SQL}),
lines AS (SELECT DISTINCT ON (recording_id, row_no) * FROM readings)
SELECT f.member, f.recording, l.row_no AS seq,
       CASE WHEN isnan(l.time) THEN NULL ELSE l.time END AS time,
       CASE WHEN isnan(l.ax) THEN NULL ELSE l.ax END AS ax,
       CASE WHEN isnan(l.ay) THEN NULL ELSE l.ay END AS ay,
       CASE WHEN isnan(l.az) THEN NULL ELSE l.az END AS az
FROM lines l JOIN files f USING (recording_id)
WHERE f.reason IS NULL
"""

RECEIVED_FILE_NAMES_SQL = r"""
SELECT recording_id,
       CASE WHEN regexp_matches(file_path, '^rawData/[^/]+/[^/]+$')
            THEN regexp_extract(file_path, '^rawData/([^/]+)/', 1) END AS member,
       replace(regexp_extract(file_path, '([^/]*)$', 1), '.csv', '') AS recording,
       regexp_matches(file_path, '^rawData/[^/]+/[^/]+$') AND ends_with(file_path, '.csv') AS is_corpus,
       regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.[^.]*$', '') || '_labelled.csv' AS export_name
FROM recordings
"""

TRAINING_HEADER_POSITIONS_SQL = r"""
WITH current_version AS (
    SELECT * FROM recordings
    WHERE regexp_matches(file_path, '^rawData/[^/]+/[^/]+$') AND ends_with(file_path, '.csv')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, recording_id DESC) = 1
), named AS (SELECT recording_id, string_split(header, ',') AS names FROM current_version)
SELECT recording_id,
       CAST(list_position(names, 'Time (s)') - 1 AS INTEGER) AS time_col,
       CAST(list_position(names, 'Acceleration x (m/s^2)') - 1 AS INTEGER) AS ax_col,
       CAST(list_position(names, 'Acceleration y (m/s^2)') - 1 AS INTEGER) AS ay_col,
       CAST(list_position(names, 'Acceleration z (m/s^2)') - 1 AS INTEGER) AS az_col,
       list_position(names, 'Time (s)') IS NOT NULL AND list_position(names, 'Acceleration x (m/s^2)') IS NOT NULL
       AND list_position(names, 'Acceleration y (m/s^2)') IS NOT NULL
       AND list_position(names, 'Acceleration z (m/s^2)') IS NOT NULL AS accepted,
       CAST(len(list_filter(names, lambda x: x NOT IN ('Time (s)', 'Acceleration x (m/s^2)', 'Acceleration y (m/s^2)',
                                                  'Acceleration z (m/s^2)'))) AS INTEGER) AS extra_columns
FROM named
"""

RECORDING_CLASSES_SQL = rf"""
SELECT DISTINCT member, recording,
       CASE WHEN contains(lower(recording), 'walk') THEN 0 WHEN contains(lower(recording), 'jump') THEN 1 END AS label
FROM ({CURRENT_CORPUS_SAMPLES_SQL})
"""

GAP_FILLED_SAMPLES_SQL = rf"""
SELECT member, recording, seq,
       coalesce(time, last_value(time IGNORE NULLS) OVER run, first_value(time IGNORE NULLS) OVER whole) AS time,
       coalesce(ax, last_value(ax IGNORE NULLS) OVER run, first_value(ax IGNORE NULLS) OVER whole) AS ax,
       coalesce(ay, last_value(ay IGNORE NULLS) OVER run, first_value(ay IGNORE NULLS) OVER whole) AS ay,
       coalesce(az, last_value(az IGNORE NULLS) OVER run, first_value(az IGNORE NULLS) OVER whole) AS az
FROM ({CURRENT_CORPUS_SAMPLES_SQL})
WINDOW run AS (PARTITION BY member, recording ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       whole AS (PARTITION BY member, recording ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

SMOOTHED_SAMPLES_SQL = rf"""
WITH centred AS (
    SELECT member, recording, seq, time,
           CASE WHEN count(*) OVER k = 5 THEN avg(ax) OVER k END AS ax,
           CASE WHEN count(*) OVER k = 5 THEN avg(ay) OVER k END AS ay,
           CASE WHEN count(*) OVER k = 5 THEN avg(az) OVER k END AS az
    FROM ({GAP_FILLED_SAMPLES_SQL})
    WINDOW k AS (PARTITION BY member, recording ORDER BY seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT member, recording, seq, time,
       coalesce(ax, last_value(ax IGNORE NULLS) OVER back, first_value(ax IGNORE NULLS) OVER ahead) AS ax,
       coalesce(ay, last_value(ay IGNORE NULLS) OVER back, first_value(ay IGNORE NULLS) OVER ahead) AS ay,
       coalesce(az, last_value(az IGNORE NULLS) OVER back, first_value(az IGNORE NULLS) OVER ahead) AS az
FROM centred
WINDOW back AS (PARTITION BY member, recording ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       ahead AS (PARTITION BY member, recording ORDER BY seq ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
"""

RECORDING_SHAPES_SQL = rf"""
SELECT member, recording, count(*) AS rows, 4 AS columns, count(*) * 4 * 8 / 1024.0 AS size_kb,
       arg_max(time, seq) - arg_min(time, seq) AS duration_s
FROM ({CURRENT_CORPUS_SAMPLES_SQL})
GROUP BY member, recording
"""

PREVIEW_RECORDINGS_SQL = rf"""
SELECT member, recording, CAST(rank AS INTEGER) AS rank FROM (
    SELECT member, recording, row_number() OVER (PARTITION BY member ORDER BY CAST(recording AS BLOB)) AS rank
    FROM (SELECT DISTINCT member, recording FROM ({CURRENT_CORPUS_SAMPLES_SQL}))
) WHERE rank <= 6
"""

# Window features over a table ``preprocessed`` holding the preprocessed layer (DuckDB dialect).
# DuckDB's skewness and kurtosis are sample estimators; these are the population moments.
WINDOW_FEATURES_SQL = r"""
WITH s AS (
    SELECT member, recording, seq // 500 AS window_index, ax, ay, az,
           sqrt(ax * ax + ay * ay + az * az) AS magnitude
    FROM preprocessed
), long AS (
    SELECT member, recording, window_index, 'ax' AS channel, ax AS v FROM s
    UNION ALL SELECT member, recording, window_index, 'ay', ay FROM s
    UNION ALL SELECT member, recording, window_index, 'az', az FROM s
    UNION ALL SELECT member, recording, window_index, 'magnitude', magnitude FROM s
), m AS (
    SELECT *, avg(v) OVER (PARTITION BY member, recording, window_index, channel) AS mu FROM long
)
SELECT member, recording, window_index, channel, count(*) AS n,
       avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std, var_samp(v) AS var, max(v) AS max,
       min(v) AS min, max(v) - min(v) AS range, sqrt(avg(v * v)) AS rms,
       CASE WHEN avg((v - mu) ^ 2) > 0 THEN avg((v - mu) ^ 3) / avg((v - mu) ^ 2) ^ 1.5 END AS skew,
       CASE WHEN avg((v - mu) ^ 2) > 0 THEN avg((v - mu) ^ 4) / avg((v - mu) ^ 2) ^ 2 - 3 END AS kurtosis
FROM m GROUP BY ALL HAVING count(*) = 500
"""
