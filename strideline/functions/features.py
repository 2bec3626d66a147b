"""Feature definitions: the forty statistics and per-record normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strideline.config import CHANNELS, FEATURE_NAMES, STATISTICS


def magnitude(ax: Column, ay: Column, az: Column) -> Column:
    """Euclidean norm of the three axes; NULL when any axis is NULL."""
    return F.sqrt(ax * ax + ay * ay + az * az)


def statistic(stat: str, x: Column) -> Column:
    """One of the ten statistics of a channel as an aggregate expression.

    std and var are sample statistics (divisor n - 1); skew and kurtosis are
    population moments m3 / m2^1.5 and m4 / m2^2 - 3, NULL when m2 = 0; the median
    is exact, the mean of the two middle values for an even count.
    """
    if stat == "mean":
        return F.avg(x)
    if stat == "median":
        return F.median(x)
    if stat == "std":
        return F.stddev_samp(x)
    if stat == "var":
        return F.var_samp(x)
    if stat == "max":
        return F.max(x)
    if stat == "min":
        return F.min(x)
    if stat == "range":
        return F.max(x) - F.min(x)
    if stat == "rms":
        return F.sqrt(F.avg(x * x))
    if stat == "skew":
        return F.skewness(x)
    if stat == "kurtosis":
        return F.kurtosis(x)
    raise ValueError(f"unknown statistic {stat!r}")


def feature_aggregates(exclude: tuple[str, ...] = ()) -> list[Column]:
    """The forty feature aggregates, in model order, over columns ax, ay, az and magnitude."""
    return [
        statistic(s, F.col(c)).alias(f"{c}_{s}")
        for c in CHANNELS
        for s in STATISTICS
        if f"{c}_{s}" not in exclude
    ]


def feature_vector() -> Column:
    """The forty feature columns packed into one array in model order."""
    return F.array(*[F.col(n).cast("double") for n in FEATURE_NAMES])


def all_features_present() -> Column:
    cond = F.lit(True)
    for n in FEATURE_NAMES:
        cond = cond & F.col(n).isNotNull()
    return cond


def normalize_minmax(values: Column) -> Column:
    """(v - lo) / (hi - lo) within one array; NULLs stay NULL and are ignored; 0 when hi = lo."""
    present = F.filter(values, lambda v: v.isNotNull())
    lo = F.array_min(present)
    hi = F.array_max(present)
    return F.transform(
        values,
        lambda v: F.when(v.isNull(), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.0))
        .otherwise((v - lo) / (hi - lo)),
    )


def normalize_zscore(values: Column) -> Column:
    """(v - mean) / population std within one array; all NULL if a value is NULL or std is 0."""
    n = F.size(values).cast("double")
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    mean = total / n
    ss = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean))
    std = F.sqrt(ss / n)
    has_null = F.exists(values, lambda v: v.isNull())
    return F.when(
        ~has_null & (std > 0),
        F.transform(values, lambda v: (v - mean) / std),
    ).otherwise(F.array_repeat(F.lit(None).cast("double"), F.size(values)))
