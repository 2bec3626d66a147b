"""Data-quality and operations reports over the corpus tables and the job layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline.config import CHANNELS, STATISTICS
from strideline.operators.median import exact_medians
from strideline.operators.ordered import GROUP, attach_halo, home_rows
from strideline.plans import classify, signals, training
from strideline.plans.workspace import Workspace, workspace_for

KEY = list(training.KEY)


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file, recording, window and upload set aside by the jobs, with the reason."""
    ws = workspace_for(spark, tables_dir)
    training.feature_table(ws)
    classify.upload_checks(ws)
    parts = [ws.read(f"rejects/{kind}") for kind in ("file", "recording", "window", "upload")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "ref", "reason")


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows, distinct lines and repeated deliveries per received file version."""
    readings = workspace_for(spark, tables_dir).table("readings")
    agg = readings.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_distinct("row_no").alias("lines")
    )
    return agg.withColumn("repeated", F.col("delivered") - F.col("lines"))


def _with_previous_time(df: DataFrame, keys, block_samples: int) -> DataFrame:
    """Each sample with the time and seq of the sample before it in its recording.

    The last sample of each block is lent to the next block, so the lag runs in
    bounded block groups rather than over a whole recording.
    """
    gdf = attach_halo(df, keys, "seq", block_samples, 1)
    w = Window.partitionBy(*keys, GROUP).orderBy("seq")
    gdf = gdf.withColumn("prev_time", F.lag("time").over(w)).withColumn("prev_seq", F.lag("seq").over(w))
    return home_rows(gdf)


def quality_profile(df: DataFrame, keys, block_samples: int) -> DataFrame:
    """Gaps, repeated and backward times, and empty axes per recording of a sample table."""
    rows = _with_previous_time(df, keys, block_samples)
    both = F.col("time").isNotNull() & F.col("prev_time").isNotNull()
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"missing_{c}") for c in ("time", "ax", "ay", "az")],
        F.count(F.when(both & (F.col("time") == F.col("prev_time")), 1)).alias("repeated_time"),
        F.count(F.when(both & (F.col("time") < F.col("prev_time")), 1)).alias("backward_time"),
        *[F.count(c).alias(f"_nn_{c}") for c in ("ax", "ay", "az")],
    )
    empty = (F.col("_nn_ax") == 0) | (F.col("_nn_ay") == 0) | (F.col("_nn_az") == 0)
    return agg.select(
        *keys, "samples", "missing_time", "missing_ax", "missing_ay", "missing_az", "repeated_time", "backward_time",
        empty.alias("empty_axis"),
    )


def signal_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, repeated and backward times, and empty axes of every raw corpus recording."""
    ws = workspace_for(spark, tables_dir)
    return quality_profile(training.raw_layer(ws), KEY, ws.signal.block_samples)


def upload_signal_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile for every parsed upload, to tell device faults from unusable files."""
    ws = workspace_for(spark, tables_dir)
    return quality_profile(classify.upload_samples(ws), ["upload_id"], ws.signal.block_samples)


def _null_windows(ws: Workspace, source: str) -> DataFrame:
    """Per recording and channel of one source, its windows and those with a missing feature."""
    missing = {c: F.greatest(*[F.col(f"{c}_{s}").isNull() for s in STATISTICS]) for c in CHANNELS}
    flags = training.window_feature_layer(ws).select(*KEY, *[m.alias(c) for c, m in missing.items()])
    counts = flags.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.greatest(*CHANNELS)).alias("dropped_windows"),
        *[F.count_if(c).alias(f"_{c}") for c in CHANNELS],
    )
    devices = training.files(ws).where(F.col("reason").isNull()).select(*KEY, "device")
    channels = F.inline(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"_{c}").alias("null_windows")) for c in CHANNELS]))
    each = counts.join(devices, KEY, "left").select(*KEY, "device", "windows", "dropped_windows", channels)
    return each.select(F.lit(source).alias("source"), *KEY, "channel", "device", "windows", "null_windows", "dropped_windows")


def window_reject_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows dropped for a missing feature, by channel, in the corpus and in device trials."""
    ws = workspace_for(spark, tables_dir)
    trials = Workspace(spark, tables_dir, ws.path("trials"), ws.signal, table_prefix="trial_")
    return _null_windows(ws, "corpus").unionByName(_null_windows(trials, "trial"))


def device_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of accepted corpus recordings per recording device."""
    ws = workspace_for(spark, tables_dir)
    per_rec = training.raw_layer(ws).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        sum(F.count(F.when(F.col(c).isNull(), 1)) for c in ("ax", "ay", "az")).alias("missing"),
        *[F.count(c).alias(f"_nn_{c}") for c in ("ax", "ay", "az")],
    )
    devices = training.files(ws).where(F.col("reason").isNull()).select(*KEY, "device")
    j = per_rec.join(devices, KEY)
    empty = (F.col("_nn_ax") == 0) | (F.col("_nn_ay") == 0) | (F.col("_nn_az") == 0)
    agg = j.groupBy("device").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.sum("samples").alias("samples"),
        F.sum("missing").alias("missing_values"),
        F.count(F.when(empty, 1)).alias("empty_axis_recordings"),
    )
    share = F.col("missing_values") / (F.lit(3.0) * F.col("samples"))
    return agg.select("device", "recordings", "samples", "missing_values", share.alias("missing_share"), "empty_axis_recordings")


def estimate_sample_rate(spark: SparkSession, tables_dir: str, nominal_hz: float = 100.0, tolerance_hz: float = 5.0) -> DataFrame:
    """Real sample rate of each raw recording from the median positive time step."""
    ws = workspace_for(spark, tables_dir)
    raw = training.raw_layer(ws)
    rows = _with_previous_time(raw, KEY, ws.signal.block_samples)
    step = F.col("time") - F.col("prev_time")
    ok = F.col("time").isNotNull() & F.col("prev_time").isNotNull() & (F.col("seq") - F.col("prev_seq") == 1) & (step > 0)
    steps = rows.where(ok).select(*KEY, step.alias("step"))
    counts = steps.groupBy(*KEY).agg(F.count(F.lit(1)).alias("steps"))
    med = exact_medians(steps, KEY, ["step"])
    keys = raw.select(*KEY).distinct()
    out = keys.join(counts, KEY, "left").join(med, KEY, "left")
    rate = F.when(F.col("step_median") > 0, 1.0 / F.col("step_median"))
    return out.select(
        *KEY,
        F.coalesce(F.col("steps"), F.lit(0)).cast("long").alias("steps"),
        "step_median",
        rate.alias("rate_hz"),
        (rate.isNull() | (F.abs(rate - F.lit(nominal_hz)) > F.lit(tolerance_hz))).alias("off_rate"),
    )


# Reference SQL (DuckDB dialect, input tables as views) for the reports with an exact result.

LINE_DELIVERIES_SQL = r"""
SELECT recording_id, count(*) AS delivered, count(DISTINCT row_no) AS lines,
       count(*) - count(DISTINCT row_no) AS repeated
FROM readings GROUP BY recording_id
"""

RECORDING_QUALITY_SQL = rf"""
WITH s AS (
    SELECT *, lag(time) OVER (PARTITION BY member, recording ORDER BY seq) AS prev_time
    FROM ({signals.CURRENT_CORPUS_SAMPLES_SQL})
)
SELECT member, recording, count(*) AS samples,
       count(*) FILTER (WHERE time IS NULL) AS missing_time,
       count(*) FILTER (WHERE ax IS NULL) AS missing_ax,
       count(*) FILTER (WHERE ay IS NULL) AS missing_ay,
       count(*) FILTER (WHERE az IS NULL) AS missing_az,
       count(*) FILTER (WHERE time = prev_time) AS repeated_time,
       count(*) FILTER (WHERE time < prev_time) AS backward_time,
       count(ax) = 0 OR count(ay) = 0 OR count(az) = 0 AS empty_axis
FROM s GROUP BY member, recording
"""

DEVICE_COMPLETENESS_SQL = rf"""
WITH files AS ({signals.CURRENT_CORPUS_FILES_SQL}),
per_recording AS (
    SELECT member, recording, count(*) AS samples,
           count(*) FILTER (WHERE ax IS NULL) + count(*) FILTER (WHERE ay IS NULL)
           + count(*) FILTER (WHERE az IS NULL) AS missing,
           count(ax) = 0 OR count(ay) = 0 OR count(az) = 0 AS empty
    FROM ({signals.CURRENT_CORPUS_SAMPLES_SQL}) GROUP BY member, recording
)
SELECT f.device, count(*) AS recordings, sum(samples) AS samples, sum(missing) AS missing_values,
       sum(missing) / (3.0 * sum(samples)) AS missing_share, count(*) FILTER (WHERE empty) AS empty_axis_recordings
FROM per_recording p JOIN files f ON f.member = p.member AND f.recording = p.recording AND f.reason IS NULL
GROUP BY f.device
"""

SAMPLE_RATE_SQL = rf"""
WITH s AS (
    SELECT member, recording, seq, time,
           lag(time) OVER (PARTITION BY member, recording ORDER BY seq) AS prev_time,
           lag(seq) OVER (PARTITION BY member, recording ORDER BY seq) AS prev_seq
    FROM ({signals.CURRENT_CORPUS_SAMPLES_SQL})
), steps AS (
    SELECT member, recording, time - prev_time AS step FROM s
    WHERE time IS NOT NULL AND prev_time IS NOT NULL AND seq - prev_seq = 1 AND time - prev_time > 0
), keys AS (SELECT DISTINCT member, recording FROM s),
agg AS (SELECT member, recording, count(*) AS steps, median(step) AS step_median FROM steps GROUP BY ALL)
SELECT k.member, k.recording, coalesce(a.steps, 0) AS steps, a.step_median,
       1.0 / a.step_median AS rate_hz,
       a.step_median IS NULL OR abs(1.0 / a.step_median - 100) > 5 AS off_rate
FROM keys k LEFT JOIN agg a USING (member, recording)
"""
