"""Text forms used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_string(c: Column) -> Column:
    """Render a double the way the reports print numbers.

    Spark's cast uses the JVM's ``Double.toString``: the shortest decimal that
    reads back to the same double, at least one fractional digit, and the
    ``1.25E-4`` form below 0.001 or from 10,000,000 up.
    """
    return c.cast("double").cast("string")


def escaped(c: Column, codes: dict[str, str]) -> Column:
    """Replace characters by their codes; ``codes`` starts with the mark that codes begin with."""
    for char, code in codes.items():
        c = F.replace(c, F.lit(char), F.lit(code))
    return c


def restored(c: Column, codes: dict[str, str]) -> Column:
    """The text that :func:`escaped` was given."""
    for char, code in reversed(codes.items()):
        c = F.replace(c, F.lit(code), F.lit(char))
    return c


def java_trim(c: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020 (blank and controls)."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
