"""Upload queries: parsing, checks, classification and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideline.config import FEATURE_NAMES
from strideline.functions.features import magnitude
from strideline.functions.names import class_name, utc_date
from strideline.operators.spectrum import strongest_frequency
from strideline.operators.windows import window_index
from strideline.plans import classify, training
from strideline.plans.workspace import workspace_for
from strideline.sources import uploads as up

# Shortest time bucket for matching samples with windows: 2**-14 s, below the rounding of window bounds.
SHORTEST_BUCKET = -14


def classify_uploads(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Walking/jumping label of every full window of every accepted upload.

    With ``strict`` a rejected upload stops the job with a ``ValueError`` that names it and the reason.
    """
    ws = workspace_for(spark, tables_dir)
    if strict:
        classify.upload_checks(ws)
        training.stop_on(ws.read("rejects/upload"))
    return classify.run(ws)


def step_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps or jumps per second in every classified window: the strongest frequency from 0.5 to 5 Hz."""
    ws = workspace_for(spark, tables_dir)
    size = ws.signal.window_samples
    samples = classify.upload_preprocessed(ws).withColumn("window_index", window_index("seq", size))
    labelled = classify.predictions(ws).select("upload_id", "window_index", "label")
    strength = magnitude(F.col("ax"), F.col("ay"), F.col("az")).alias("magnitude")
    moves = samples.join(labelled, ["upload_id", "window_index"]).select("upload_id", "window_index", "label", "seq", strength)
    found = strongest_frequency(moves, ["upload_id", "window_index", "label"], "seq", "magnitude", ws.signal.sample_rate_hz, [k / 20 for k in range(10, 101)])
    return found.select("upload_id", "window_index", "label", F.col("frequency").alias("cadence_hz"), F.col("share").alias("rhythm"))


def scan_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed samples of every upload whose header resolves."""
    return classify.upload_samples(workspace_for(spark, tables_dir))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header resolution of every upload: positions, status and missing targets."""
    return classify.resolved_headers(workspace_for(spark, tables_dir))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each upload can be scored, and why not."""
    return classify.upload_checks(workspace_for(spark, tables_dir))


def decode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class names of the predicted windows."""
    preds = classify_uploads(spark, tables_dir)
    return preds.select("upload_id", "window_index", "label_numeric", class_name(F.col("label_numeric")).alias("label"))


def activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, walking and jumping windows of each classified upload."""
    ws = workspace_for(spark, tables_dir)
    classify.run(ws)
    return ws.read("summaries").select(
        "upload_id", "total_windows", "walking_windows", "jumping_windows", "window_seconds"
    )


def label_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each preprocessed upload sample paired with every window whose rounded bounds contain its time.

    An interval join: each window is laid over time buckets whose width is the
    next power of two above its own length, so it covers two of them at most, and
    samples meet only the windows of their bucket.  That holds for any unit of time.
    """
    ws = workspace_for(spark, tables_dir)
    preds = classify_uploads(spark, tables_dir).select("upload_id", "window_index", "start_time_s", "end_time_s", "label")
    samples = classify.upload_preprocessed(ws).select("upload_id", "seq", "time").where(F.col("time").isNotNull())
    length = F.col("end_time_s") - F.col("start_time_s")
    level = F.when(length > 0, F.greatest(F.ceil(F.log2(length)).cast("int"), F.lit(SHORTEST_BUCKET))).otherwise(SHORTEST_BUCKET)
    valid = preds.where(length >= 0).withColumn("level", level)
    width = F.pow(F.lit(2.0), F.col("level"))
    covered = F.sequence(F.floor(F.col("start_time_s") / width), F.floor(F.col("end_time_s") / width))
    windows = valid.withColumn("bucket", F.explode(covered))
    placed = samples.join(valid.select("upload_id", "level").distinct(), "upload_id").withColumn("bucket", F.floor(F.col("time") / width))
    inside = (F.col("time") >= F.col("start_time_s")) & (F.col("time") <= F.col("end_time_s"))
    joined = placed.join(windows, ["upload_id", "level", "bucket"]).where(inside)
    return joined.select("upload_id", "seq", "time", "window_index", "label")


def activity_bouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive windows with the same label in each classified upload."""
    preds = classify_uploads(spark, tables_dir)
    w_all = Window.partitionBy("upload_id").orderBy("window_index")
    w_lab = Window.partitionBy("upload_id", "label").orderBy("window_index")
    runs = preds.withColumn("_run", F.row_number().over(w_all) - F.row_number().over(w_lab))
    bouts = runs.groupBy("upload_id", "label", "_run").agg(
        F.min("window_index").alias("first_window"),
        F.max("window_index").alias("last_window"),
        F.count(F.lit(1)).alias("windows"),
        F.min_by("start_time_s", "window_index").alias("start_time_s"),
        F.max_by("end_time_s", "window_index").alias("end_time_s"),
    )
    idx = F.row_number().over(Window.partitionBy("upload_id").orderBy("first_window")) - 1
    return bouts.select(
        "upload_id", idx.cast("long").alias("bout_index"), "label", "first_window", "last_window", "windows",
        "start_time_s", "end_time_s",
    )


def _preds_with_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    preds = classify_uploads(spark, tables_dir)
    return preds.join(ws.table("uploads").select("upload_id", "member", "recorded_at"), "upload_id")


def member_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's classified walking and jumping time per recording day."""
    ws = workspace_for(spark, tables_dir)
    seconds = ws.signal.window_seconds
    j = _preds_with_uploads(spark, tables_dir).withColumn("day", utc_date(F.col("recorded_at")))
    agg = j.groupBy("member", "day").agg(
        F.count_distinct("upload_id").alias("uploads"),
        F.count(F.when(F.col("label") == "walking", 1)).alias("walking_windows"),
        F.count(F.when(F.col("label") == "jumping", 1)).alias("jumping_windows"),
    )
    minutes = (F.col("walking_windows") + F.col("jumping_windows")) * seconds / 60.0
    return agg.withColumn("active_minutes", minutes)


def top_active_members(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k members with the most classified jumping windows."""
    j = _preds_with_uploads(spark, tables_dir).where(F.col("member").isNotNull())
    agg = j.groupBy("member").agg(
        F.count(F.when(F.col("label") == "jumping", 1)).alias("jumping_windows"),
        F.count(F.when(F.col("label") == "walking", 1)).alias("walking_windows"),
    )
    top = agg.orderBy(F.desc("jumping_windows"), F.asc("member")).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.desc("jumping_windows"), F.asc("member")))
    return top.select(rank.cast("int").alias("rank"), "member", "jumping_windows", "walking_windows")


def upload_header_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads per header layout and resolution outcome, with their app versions."""
    ws = workspace_for(spark, tables_dir)
    return up.header_profile(ws.table("upload_lines"), ws.table("uploads"))


def feature_drift(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """How far each feature of uploaded windows sits from the training corpus."""
    ws = workspace_for(spark, tables_dir)
    corpus_ft = training.feature_table(ws).select(*FEATURE_NAMES).withColumn("_src", F.lit("corpus"))
    upload_ft = classify.scorable_windows(ws).select(*FEATURE_NAMES).withColumn("_src", F.lit("upload"))
    both = corpus_ft.unionByName(upload_ft)
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in FEATURE_NAMES]))
    long = both.select("_src", pairs.alias("p")).select("_src", "p.feature", "p.value")
    is_c = F.col("_src") == "corpus"
    is_u = F.col("_src") == "upload"
    agg = long.groupBy("feature").agg(
        F.avg(F.when(is_c, F.col("value"))).alias("corpus_mean"),
        F.avg(F.when(is_u, F.col("value"))).alias("upload_mean"),
        F.stddev_pop(F.when(is_c, F.col("value"))).alias("corpus_std"),
        F.percentile_approx(F.when(is_c, F.col("value")), 0.5, accuracy).alias("corpus_p50"),
        F.percentile_approx(F.when(is_u, F.col("value")), 0.5, accuracy).alias("upload_p50"),
    )
    shift = F.when(F.col("corpus_std") != 0, (F.col("upload_mean") - F.col("corpus_mean")) / F.col("corpus_std"))
    return agg.select("feature", "corpus_mean", "upload_mean", "corpus_std", shift.alias("mean_shift"), "corpus_p50", "upload_p50")


def approx_daily_active_members(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Uploads per submission day (exact) and distinct submitting members (HyperLogLog estimate)."""
    uploads = workspace_for(spark, tables_dir).table("uploads")
    return uploads.groupBy(utc_date(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.approx_count_distinct("member", rsd).alias("members"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str, days: float = 2.0) -> DataFrame:
    """Corpus files and uploads that arrived more than ``days`` after they were recorded."""
    ws = workspace_for(spark, tables_dir)
    limit_us = int(days * 24 * 3600 * 1_000_000)

    def delayed(df: DataFrame, source: str, id_col: str, arrival: str) -> DataFrame:
        delay = F.unix_micros(F.col(arrival)) - F.unix_micros(F.col("recorded_at"))
        return df.where(delay > F.lit(limit_us)).select(
            F.lit(source).alias("source"), F.col(id_col).alias("id"), "recorded_at",
            F.col(arrival).alias("arrived_at"), (delay / 3.6e9).alias("delay_hours"),
        )

    rec = delayed(ws.table("recordings"), "recording", "recording_id", "received_at")
    upl = delayed(ws.table("uploads"), "upload", "upload_id", "submitted_at")
    return rec.unionByName(upl)


# Reference SQL (DuckDB dialect, input tables as views) for the upload queries with an exact result.

_ALIAS_TARGET = r"""CASE
        WHEN contains(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 'time') THEN 'time'
        WHEN contains(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 'acceleration x')
          OR contains(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 'accel x')
          OR lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) = 'ax' THEN 'ax'
        WHEN contains(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 'acceleration y')
          OR contains(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 'accel y')
          OR lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) = 'ay' THEN 'ay'
        WHEN contains(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 'acceleration z')
          OR contains(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 'accel z')
          OR lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) = 'az' THEN 'az'
    END"""

HEADER_RESOLUTION_SQL = rf"""
WITH t AS (
    SELECT upload_id, list_transform(string_split(line, ','), lambda x: {_ALIAS_TARGET}) AS targets
    FROM upload_lines WHERE line_no = 0
), c AS (
    SELECT upload_id, targets,
           len(list_filter(targets, lambda x: x = 'time')) AS n_time, len(list_filter(targets, lambda x: x = 'ax')) AS n_ax,
           len(list_filter(targets, lambda x: x = 'ay')) AS n_ay, len(list_filter(targets, lambda x: x = 'az')) AS n_az
    FROM t
)
SELECT upload_id,
       CASE WHEN n_time = 0 OR n_ax = 0 OR n_ay = 0 OR n_az = 0 THEN 'missing'
            WHEN n_time > 1 OR n_ax > 1 OR n_ay > 1 OR n_az > 1 THEN 'ambiguous' ELSE 'ok' END AS status,
       CAST(list_position(targets, 'time') - 1 AS INTEGER) AS time_col,
       CAST(list_position(targets, 'ax') - 1 AS INTEGER) AS ax_col,
       CAST(list_position(targets, 'ay') - 1 AS INTEGER) AS ay_col,
       CAST(list_position(targets, 'az') - 1 AS INTEGER) AS az_col,
       list_filter(['time', 'ax', 'ay', 'az'],
                   lambda g: (CASE g WHEN 'time' THEN n_time WHEN 'ax' THEN n_ax WHEN 'ay' THEN n_ay ELSE n_az END) = 0)
           AS missing
FROM c
"""

HEADER_LAYOUTS_SQL = rf"""
WITH h AS (
    SELECT l.upload_id, u.app_version,
           array_to_string(list_transform(string_split(l.line, ','),
                                          lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), ',') AS layout
    FROM upload_lines l LEFT JOIN uploads u USING (upload_id) WHERE l.line_no = 0
)
SELECT h.layout, any_value(r.status) AS status, count(*) AS uploads,
       list_sort(list_distinct(list(h.app_version))) AS app_versions
FROM h JOIN ({HEADER_RESOLUTION_SQL}) r USING (upload_id)
GROUP BY h.layout
"""

LATE_ARRIVALS_SQL = r"""
SELECT 'recording' AS source, recording_id AS id, recorded_at, received_at AS arrived_at,
       (epoch_us(received_at) - epoch_us(recorded_at)) / 3.6e9 AS delay_hours
FROM recordings WHERE epoch_us(received_at) - epoch_us(recorded_at) > 172800000000
UNION ALL
SELECT 'upload', upload_id, recorded_at, submitted_at,
       (epoch_us(submitted_at) - epoch_us(recorded_at)) / 3.6e9
FROM uploads WHERE epoch_us(submitted_at) - epoch_us(recorded_at) > 172800000000
"""
