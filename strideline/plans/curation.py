"""Checks of the corpus beside the model: copies that leak between splits, changes of activity, known members."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.config import FEATURE_NAMES
from strideline.functions.features import magnitude
from strideline.functions.names import label_of
from strideline.operators.asof import latest_before
from strideline.operators.neighbours import nearest_in_other_groups
from strideline.operators.ordered import AXES
from strideline.operators.overlap import shared_stretches
from strideline.operators.segmentation import cheapest_runs
from strideline.plans import training
from strideline.plans.workspace import workspace_for

KEY = list(training.KEY)


def overlapping_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of raw recordings that hold the same stretch of signal, a window long or longer, at any offset."""
    ws = workspace_for(spark, tables_dir)
    pairs = shared_stretches(training.raw_layer(ws), KEY, "seq", AXES, ws.signal.window_samples)
    labels = [label_of(F.col(f"recording_{x}")).alias(f"label_{x}") for x in "ab"]
    return pairs.select("member_a", "recording_a", "member_b", "recording_b", F.col("shared").alias("shared_samples"), *labels)


def uploads_near_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each upload of a known member, the latest training recording that the member made before it."""
    ws = workspace_for(spark, tables_dir)
    label = label_of(F.col("recording"))
    known = training.files(ws).where(F.col("reason").isNull() & label.isNotNull())
    known = known.select("member", "recorded_at", "recording_id", "recording", label.alias("label"))
    asked = ws.table("uploads").where("member IS NOT NULL").select("upload_id", "member", "recorded_at")
    found = latest_before(asked, known, ["member"], "recorded_at", "recording_id", "_last")
    age = (F.unix_micros("recorded_at") - F.unix_micros("_last.recorded_at")) / 3.6e9
    return found.select("upload_id", "member", "recorded_at", "_last.recording_id", "_last.recording", "_last.label", age.alias("age_hours"))


def intensity_runs(samples: DataFrame, keys: list[str], penalty: float = 1.0, block: int = 100, shortest: int = 5) -> DataFrame:
    """Runs of about equal intensity of movement: ``keys``, ``run``, ``first_seq``, ``last_seq``, ``intensity``.

    The intensity of ``block`` samples is ln(1 + the distance between the quartiles of their
    magnitudes); a shorter rest at the end is left out.  A run has at least ``shortest``
    blocks, except in recordings too short for two.  A task sees one number per block of a recording.
    """
    strengths = F.sort_array(F.collect_list(magnitude(F.col("ax"), F.col("ay"), F.col("az"))))
    blocks = samples.groupBy(*keys, F.expr(f"seq div {block}").alias("_block")).agg(strengths.alias("_m")).where(F.size("_m") == block)
    spread = F.log1p(F.col("_m")[block * 3 // 4 - 1] - F.col("_m")[block // 4 - 1])
    series = blocks.select(*keys, F.struct("_block", spread.alias("_v")).alias("_b")).groupBy(*keys).agg(F.sort_array(F.collect_list("_b")).alias("_b"))
    series = series.select(*keys, F.col("_b._v").alias("_values"))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, values in enumerate(batch["_values"]):
                starts = np.array(cheapest_runs(values, shortest, penalty))
                ends = np.append(starts[1:], len(values))
                means = [values[a:b].mean() for a, b in zip(starts, ends)]
                runs = pd.DataFrame({"run": range(len(starts)), "first_seq": starts * block, "last_seq": ends * block - 1, "intensity": means})
                yield runs.assign(**{c: batch[c].iloc[k] for c in keys})[[*keys, *runs.columns]]

    names = ", ".join(f"`{c}` string" for c in keys)
    return series.mapInPandas(divide, f"{names}, run long, first_seq long, last_seq long, intensity double")


def activity_change_points(spark: SparkSession, tables_dir: str, penalty: float = 1.0) -> DataFrame:
    """Where each preprocessed recording changes from one intensity of movement to another."""
    runs = intensity_runs(training.preprocessed_layer(workspace_for(spark, tables_dir)), KEY, penalty)
    return runs.select("*", label_of(F.col("recording")).alias("label"))


def similar_windows(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar windows of other recordings for every labelled window.

    Windows are compared by their standardized features.  Neighbours with another label
    point to recordings whose name gives the wrong activity.
    """
    windows = training.feature_table(workspace_for(spark, tables_dir))
    spread = windows.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in FEATURE_NAMES]).first()
    scaled = [(F.col(c) - spread[c][0]) / spread[c][1] if spread[c][1] else F.lit(0.0) for c in FEATURE_NAMES]
    name = F.struct(*KEY, "window_index", "label").alias("_name")
    stored = windows.select(F.monotonically_increasing_id().alias("_id"), F.xxhash64(*KEY).alias("_group"), name, F.array(*scaled).alias("_vector")).checkpoint()
    near = nearest_in_other_groups(stored.drop("_name"), k)
    names = stored.select("_id", "_name")
    both = near.join(names, "_id").join(names.select(F.col("_id").alias("_other"), F.col("_name").alias("_near")), "_other")
    own, other = ([f"{s}.{c}" for c in (*KEY, "window_index")] for s in ("_name", "_near"))
    return both.select(*own, "rank", "_name.label", *[F.col(c).alias(f"near_{c[6:]}") for c in other], F.col("_near.label").alias("near_label"), "distance")
