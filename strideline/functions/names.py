"""Names derived from corpus file paths, and class labels derived from names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strideline.config import CLASS_NAMES

# A corpus file sits exactly one folder below the corpus root folder.
CORPUS_ROOT = "rawData"
CORPUS_PATH_PATTERN = r"^rawData/([^/]+)/([^/]+)$"
CORPUS_SUFFIX = ".csv"
EXPORT_SUFFIX = "_labelled.csv"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def member_of(path: Column) -> Column:
    """Member folder of ``rawData/<member>/<file>``; NULL for any other shape."""
    return F.when(path.rlike(CORPUS_PATH_PATTERN), F.regexp_extract(path, CORPUS_PATH_PATTERN, 1))


def recording_of(name: Column) -> Column:
    """File name with every '.csv' removed (case-sensitive); case and spaces kept."""
    return F.regexp_replace(name, r"\.csv", "")


def is_corpus_file(path: Column) -> Column:
    return member_of(path).isNotNull() & file_name(path).endswith(CORPUS_SUFFIX)


def export_name(name: Column) -> Column:
    """Export file name: the name without its last extension, then '_labelled.csv'."""
    return F.concat(F.regexp_replace(name, r"\.[^.]*$", ""), F.lit(EXPORT_SUFFIX))


def label_of(name: Column) -> Column:
    """0 when the lower-cased name contains 'walk', else 1 for 'jump', else NULL."""
    low = F.lower(name)
    return (
        F.when(low.contains("walk"), F.lit(0))
        .when(low.contains("jump"), F.lit(1))
        .otherwise(F.lit(None).cast("int"))
    )


def class_name(code: Column) -> Column:
    """'walking' for 0, 'jumping' for 1, NULL otherwise."""
    expr = F.lit(None).cast("string")
    for value in sorted(CLASS_NAMES, reverse=True):
        expr = F.when(code == F.lit(value), F.lit(CLASS_NAMES[value])).otherwise(expr)
    return expr


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(hour_us)) * F.lit(hour_us)).cast("long"))
