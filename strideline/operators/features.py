"""Statistical features of windows and of whole recordings."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.config import DEFAULT_SIGNAL, FEATURE_NAMES, SignalParams
from strideline.functions.features import feature_aggregates, magnitude
from strideline.operators.median import exact_medians
from strideline.operators.shipping import ship_by_value
from strideline.operators.windows import round_half_even, window_index

WINDOWS_TOGETHER = 128


def with_magnitude(df: DataFrame) -> DataFrame:
    return df.withColumn("magnitude", magnitude(F.col("ax"), F.col("ay"), F.col("az")))


def _statistics(v: np.ndarray) -> list[np.ndarray]:
    """The ten statistics of each row, in the order of the feature names; missing values do not count."""
    some = "nan" if np.isnan(v).any() else ""
    mean, median, lowest, highest = (getattr(np, some + f) for f in ("mean", "median", "min", "max"))
    lo, hi = lowest(v, axis=1), highest(v, axis=1)
    # Measured from the lowest value, so that a constant row has exactly no spread.
    d = v - lo[:, None]
    centre = mean(d, axis=1)
    d -= centre[:, None]
    square = d * d
    m2, m3, m4 = mean(square, axis=1), mean(square * d, axis=1), mean(square * square, axis=1)
    n = np.count_nonzero(~np.isnan(v), axis=1)
    var = m2 * n / (n - 1)
    rms = np.sqrt(mean(v * v, axis=1))
    return [lo + centre, median(v, axis=1), np.sqrt(var), var, hi, lo, hi - lo, rms, m3 / m2**1.5, m4 / m2**2 - 3.0]


def _group_windows(keys: Sequence[str], seq: str, size: int, with_bounds: bool):
    def run(table: pa.Table) -> pa.Table:
        s = table[seq].to_numpy()
        if (np.diff(s) < 0).any():
            table = table.take(np.argsort(s, kind="stable"))
            s = table[seq].to_numpy()
        index, counts = np.unique(s // size, return_counts=True)
        table = table.filter(pa.array(np.repeat(counts == size, counts)))
        index = index[counts == size]
        out = {k: pa.repeat(table[k][0], len(index)) if len(index) else table[k] for k in keys}
        out["window_index"] = pa.array(index, pa.int64())
        if with_bounds:
            out["start_time_s"], out["end_time_s"] = table["time"].take(np.arange(len(index)) * size), table["time"].take(np.arange(1, len(index) + 1) * size - 1)
        axes = [table[c].to_numpy().reshape(-1, size) for c in ("ax", "ay", "az")]
        with warnings.catch_warnings(), np.errstate(all="ignore"):
            # A window without any value has missing features, which NumPy warns of.
            warnings.simplefilter("ignore", RuntimeWarning)
            found = [v for x in (*axes, np.sqrt(sum(a * a for a in axes))) for v in _statistics(x)]
        return pa.table(out | {name: pa.array(v, pa.float64(), from_pandas=True) for name, v in zip(FEATURE_NAMES, found)})

    return run


def window_features(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    params: SignalParams = DEFAULT_SIGNAL,
    with_bounds: bool = False,
) -> DataFrame:
    """Forty features of every full window, one row per ``(keys, window_index)``.

    Samples move once, in groups of ``WINDOWS_TOGETHER`` consecutive windows of a
    recording, and NumPy takes the statistics of all windows of a group at once.  A
    group is bounded, however long the recording is.
    """
    ship_by_value(__name__)
    size = params.window_samples
    fields = {f.name: f for f in df.schema.fields}
    bounds = ["start_time_s", "end_time_s"] if with_bounds else []
    numbers = [T.StructField(c, T.DoubleType()) for c in (*bounds, *FEATURE_NAMES)]
    schema = T.StructType([*[T.StructField(k, fields[k].dataType) for k in keys], T.StructField("window_index", T.LongType()), *numbers])
    rows = df.select(*keys, window_index(seq, size * WINDOWS_TOGETHER).alias("_part"), F.col(seq).cast("long").alias(seq), *["time"][:with_bounds], "ax", "ay", "az")
    found = rows.groupBy(*keys, "_part").applyInArrow(_group_windows(keys, seq, size, with_bounds), schema)
    return found.select(*keys, "window_index", *[round_half_even(F.col(b)).alias(b) for b in bounds], *FEATURE_NAMES)


def recording_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same forty features over each whole recording.

    All statistics but the median are algebraic and combine map-side.  The
    median of a long recording does not fit one task's memory, so it comes from
    :func:`strideline.operators.median.exact_medians`, which sorts only the
    values near the middle.
    """
    channels = ("ax", "ay", "az", "magnitude")
    medians = tuple(f"{c}_median" for c in channels)
    mdf = with_magnitude(df)
    stats = mdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), *feature_aggregates(exclude=medians))
    med = exact_medians(mdf, keys, channels)
    out = stats.join(med, list(keys), "left")
    return out.select(*keys, "samples", *FEATURE_NAMES)
