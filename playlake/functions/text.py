"""Column helpers for text, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """The model treats an empty text as NULL; any other text stays byte for byte."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def plain_number(c: Column | str) -> Column:
    """Print a decimal the way the service's reports do: no padding zeros.

    10.50 prints as 10.5, 7.00 as 7, 0.50 as .5 and -0.50 as -.5.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = c.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)
    s = F.regexp_replace(s, r"^(-?)0\.", "$1.")
    return s


def text_of(c: Column | str) -> Column:
    """Text of a value where NULL concatenates as empty text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def labelled_line(label: str, value: Column) -> Column:
    """'<label padded to 15>: <value>' as in the listening-stats printout."""
    return F.concat(F.lit(label.ljust(15) + ": "), text_of(value))
