"""Spark job for the zero-phase high-pass filter, and the full preprocessing chain.

The filter is recursive and runs both ways over a recording, so no window frame
expresses it.  It runs as a grouped Arrow function over block groups of
``(keys, _group)`` (see :mod:`strideline.operators.ordered`): each group holds one
block of a recording plus ``halo_samples`` neighbours on each side, which warm
the filter up so the block's own rows come out as if the whole recording had
been filtered at once.  True recording ends get the odd-reflection padding.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideline.config import DEFAULT_SIGNAL, SignalParams
from strideline.operators import iir
from strideline.operators.shipping import ship_by_value
from strideline.operators.ordered import (
    AXES,
    GROUP,
    HOME,
    SIGNAL_COLUMNS,
    attach_halo,
    block_summary,
    fill_in_groups,
    group_means,
    join_group_table,
    smooth_in_groups,
)

ACROSS = "_across"


def _output_schema(df: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    out = [T.StructField(k, fields[k].dataType) for k in keys]
    out.append(T.StructField(seq, T.LongType()))
    out.append(T.StructField("time", T.DoubleType()))
    out += [T.StructField(c, T.DoubleType()) for c in cols]
    return T.StructType(out)


def _filled(x: np.ndarray, valid: np.ndarray, lead: float | None) -> np.ndarray:
    """Values with each gap taking the one before it; leading gaps take ``lead``, or the first value if that is None."""
    if valid.all():
        return x
    last = np.maximum.accumulate(np.where(valid, np.arange(len(x)), -1))
    if lead is None:
        lead = x[valid.argmax()] if valid.any() else np.nan
    return np.where(last >= 0, x[last], lead)


def _smoothed(x: np.ndarray, width: int) -> np.ndarray:
    """Centred moving average whose edges copy the nearest full-window value."""
    full = len(x) - width + 1
    if full < 1:
        return np.full(len(x), np.nan)
    mean = sum(x[i:i + full] for i in range(width)) / width
    return np.pad(mean, (width // 2, (width - 1) // 2), mode="edge")


def _group_filter(keys: Sequence[str], seq: str, cols: Sequence[str], params: SignalParams, raw: bool):
    pad = params.min_filter_samples
    cutoff, rate, order = params.highpass_cutoff_hz, params.sample_rate_hz, params.highpass_order
    h = iir.impulse_response(cutoff, rate, order)

    def run(table: pa.Table) -> pa.Table:
        s = table[seq].to_numpy()
        if (np.diff(s) < 0).any():
            table = table.take(np.argsort(s, kind="stable"))
            s = table[seq].to_numpy()
        home = table[HOME].to_numpy()
        across = table[ACROSS][0].as_py()
        whole = not across
        # A true end may lie in the halo: a short last block gives the one before it its end as well.
        at_start = whole or s[0] == across[0]
        at_end = whole or s[-1] == across[1]
        offset = pad if at_start else 0
        signal = {}
        for i, c in enumerate(("time", *cols)):
            x = table[c].to_numpy()
            if raw:
                lead = None if whole else across[2 + len(cols) + i]
                x = _filled(x, table[c].is_valid().to_numpy(), np.nan if lead is None and not whole else lead)
            if c != "time":
                x = _smoothed(x, params.smoothing_width) if raw else x
                y = iir.zero_phase(iir.reflect_pad(x, pad, at_start, at_end), h)[offset:offset + len(x)]
                x = y + (np.mean(x) if whole else across[1 + i])
            signal[c] = pa.array(x[home], pa.float64(), from_pandas=True)
        same = {k: pa.repeat(table[k][0], int(home.sum())) for k in keys}
        return pa.table({**same, seq: pa.array(s[home], pa.int64()), **signal})

    return run


def highpass_in_groups(
    gdf: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str], params: SignalParams, raw: bool = False
) -> DataFrame:
    """Filter block groups that carry halo rows and ``_across``; ``raw`` ones are gap-filled and smoothed first.

    ``_across`` is what a block must know of its recording: the first and last ``seq``, the
    mean of each smoothed axis and, for raw groups, the value that fills a leading gap of
    ``time`` and of each axis.  It is empty for a group that holds a whole recording; NULL
    would do as well, but Spark walks over all NULL lists of a batch again for every row it adds.
    """
    ship_by_value(__name__, iir.__name__)
    schema = _output_schema(gdf, keys, seq, cols)
    needed = [*keys, GROUP, HOME, seq, "time", *cols, ACROSS]
    return gdf.select(*needed).groupBy(*keys, GROUP).applyInArrow(_group_filter(keys, seq, cols, params, raw), schema)


def _across(cols: Sequence[str], fills: Sequence[str] = ()) -> Column:
    known = [F.col("_first_seq"), F.col("_last_seq"), *[F.col(f"_mean_{c}") for c in cols]]
    known += [F.coalesce(f"_carry_{c}", f"_head_{c}") for c in fills]
    none = F.array().cast("array<double>")
    return F.when(F.col("_first_seq").isNotNull(), F.array(*[k.cast("double") for k in known])).otherwise(none).alias(ACROSS)


def highpass(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    cols: Sequence[str] = AXES,
    params: SignalParams = DEFAULT_SIGNAL,
) -> DataFrame:
    """Zero-phase Butterworth high-pass of each axis, adding back the axis mean.

    Input rows are smoothed samples of recordings that are long enough to filter
    and have no all-NULL axis.  ``time`` passes through unchanged.
    """
    gdf = attach_halo(df.select(*keys, seq, "time", *cols), keys, seq, params.block_samples, params.halo_samples)
    gdf = join_group_table(gdf, group_means(gdf, keys, ("time", *cols), seq), keys).withColumn(ACROSS, _across(cols))
    return highpass_in_groups(gdf, keys, seq, cols, params)


def filter_eligibility(df: DataFrame, keys: Sequence[str], seq: str = "seq", params: SignalParams = DEFAULT_SIGNAL) -> DataFrame:
    """One row per recording with its sample count and the reason it cannot be filtered."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), *[F.count(c).alias(f"_nn_{c}") for c in AXES])
    return stats.select(*keys, "samples", _reject_reason(F.col("samples"), [F.col(f"_nn_{c}") for c in AXES], params).alias("reason"))


def _reject_reason(n, non_null, params: SignalParams):
    empty = F.lit(False)
    for c in non_null:
        empty = empty | (c == 0)
    return (
        F.when(n <= params.min_filter_samples, F.lit("too_short_to_filter"))
        .when(empty, F.lit("empty_axis"))
        .otherwise(F.lit(None).cast("string"))
    )


def preprocess(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "seq",
    params: SignalParams = DEFAULT_SIGNAL,
    place: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fill, smooth and high-pass filter every recording in one exchange.

    Returns ``(processed, rejected)``: processed samples with the input's key,
    ``seq`` and signal columns, and one row per rejected recording with its keys
    and ``reason`` ('too_short_to_filter' before 'empty_axis').  Recordings that agree
    in the key columns ``place`` come out in the same partition, one per block.
    """
    halo = params.halo_samples
    summary = block_summary(df, keys, seq, SIGNAL_COLUMNS, AXES, params, halo=halo)
    reason = _reject_reason(F.col("_n"), [F.col(f"_nn_{c}") for c in AXES], params)
    # Kept, as three steps use these few rows and each would else read all samples again.
    summary = summary.withColumn("_reason", reason).checkpoint()
    rejected = (
        summary.where(F.col("_reason").isNotNull())
        .select(*keys, F.col("_reason").alias("reason"))
        .dropDuplicates(list(keys))
    )
    carry = summary.where(F.col("_reason").isNull()).select(
        *keys, GROUP, "_blocks", *[f"_carry_{c}" for c in SIGNAL_COLUMNS], *[f"_head_{c}" for c in SIGNAL_COLUMNS]
    )
    gdf = attach_halo(df.select(*keys, seq, *SIGNAL_COLUMNS), keys, seq, params.block_samples, halo, place)
    # Only recordings of several blocks need means from elsewhere.
    filled = fill_in_groups(join_group_table(gdf, carry.where("_blocks > 1"), keys), keys, seq, SIGNAL_COLUMNS)
    smoothed = smooth_in_groups(filled.select(*keys, GROUP, HOME, seq, *SIGNAL_COLUMNS), keys, seq, AXES, params.smoothing_width)
    means = group_means(smoothed, keys, SIGNAL_COLUMNS, seq)
    # Joined with each other first, so that every sample gets a single column, mostly empty.
    known = carry.join(F.broadcast(means), [*keys, GROUP], "left").select(*keys, GROUP, _across(AXES, SIGNAL_COLUMNS))
    return highpass_in_groups(join_group_table(gdf, known, keys), keys, seq, AXES, params, raw=True), rejected
