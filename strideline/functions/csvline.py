"""Parsing single CSV lines into fields and numbers with column expressions.

A line is split on its own: commas separate fields; a field that starts with a
double quote may hold commas and doubled quotes, and an unclosed quote runs to
the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strideline.functions.headers import strip_ws

# One field: after a comma, either a quoted field or plain text.  A comma is put before
# the line, so that no match is empty and an empty first field is found like any other.
# The quoted part is written as runs of non-quote characters joined by doubled
# quotes, with possessive repeats, so long quoted notes never make the regex
# engine recurse once per character.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"?|[^,]*+)'
QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?$'
# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def split_fields(line: Column) -> Column:
    """Array of the raw (still quoted) fields of one CSV line; only lines with a quote need the pattern."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Field value without its surrounding quotes and with doubled quotes undone."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED_PATTERN, 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def parse_number(field: Column) -> Column:
    """Double value of a field that reads as a decimal number once trimmed, else NULL."""
    text = strip_ws(unquote(field))
    # Most fields are bare numbers and need neither unquoting nor trimming.
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double")).when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 0-based position; NULL when the position is NULL or past the end."""
    return F.when(position.isNotNull(), F.try_element_at(fields, (position + 1).cast("int")))
