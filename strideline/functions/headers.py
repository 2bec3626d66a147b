"""Header handling: exact training column names and the upload alias rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact header names of the four training columns, in target order.
TRAINING_HEADER = {
    "time": "Time (s)",
    "ax": "Acceleration x (m/s^2)",
    "ay": "Acceleration y (m/s^2)",
    "az": "Acceleration z (m/s^2)",
}
TARGETS = ("time", "ax", "ay", "az")


def header_names(header: Column) -> Column:
    """Header line split on commas, names kept exactly as written."""
    return F.split(header, ",", -1)


def exact_position(names: Column, name: str) -> Column:
    """0-based position of the first name equal to ``name``, NULL when absent."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, (pos - 1).cast("int"))


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def alias_target(name: Column) -> Column:
    """Target of one upload header name by the alias rules; the first rule that matches wins."""
    n = F.lower(strip_ws(name))
    expr = F.when(n.contains("time"), F.lit("time"))
    for axis in ("x", "y", "z"):
        expr = expr.when(
            n.contains(f"acceleration {axis}") | n.contains(f"accel {axis}") | (n == F.lit(f"a{axis}")),
            F.lit(f"a{axis}"),
        )
    return expr.otherwise(F.lit(None).cast("string"))


def layout(header: Column) -> Column:
    """Header names lower-cased and trimmed, joined by ','."""
    return F.array_join(F.transform(header_names(header), lambda x: F.lower(strip_ws(x))), ",")
