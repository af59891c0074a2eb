"""Sparse matrices as ``i, j, v`` cell lines and as ``i TAB (j,v)~(j,v)`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("v", T.DoubleType()),
])


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read ``i, j, v`` lines; blanks around the commas are allowed."""
    return (spark.read.schema(CELL_SCHEMA)
            .option("ignoreLeadingWhiteSpace", "true")
            .option("ignoreTrailingWhiteSpace", "true")
            .csv(path))


def write_matrix(cells: DataFrame, path: str) -> None:
    """Write ``i,j,v`` lines ordered by row then column across the part files."""
    (cells.select("i", "j", "v")
     .orderBy("i", "j")
     .write.mode("overwrite").csv(path))


def format_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(i, cells)`` to ``i TAB (j,v)~(j,v)`` lines in column ``value``, next to the columns in ``keep``.

    Missing numbers are written as nothing.
    """
    text = lambda number: F.coalesce(number.cast("string"), F.lit(""))
    cell_text = F.transform(
        "cells", lambda c: F.concat(F.lit("("), text(c["j"]), F.lit(","), text(c["v"]), F.lit(")")))
    return rows.select(F.concat_ws("\t", text(F.col("i")), F.array_join(cell_text, "~")).alias("value"), *keep)


def write_matrix_rows(rows: DataFrame, path: str) -> None:
    """Write rows as ``i TAB (j,v)~(j,v)`` lines."""
    format_rows(rows).write.mode("overwrite").text(path)


def parse_rows(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``i TAB (j,v)~(j,v)`` lines back to ``(*keep, i, cells)``."""
    parts = F.split(F.col(col), "\t", 2)
    pairs = F.filter(F.split(F.get(parts, 1), "~"), lambda s: s != F.lit(""))
    cells = F.transform(pairs, lambda s: F.struct(
        F.regexp_extract(s, r"^\((-?\d+),", 1).try_cast("long").alias("j"),
        F.regexp_extract(s, r",([^,]*)\)$", 1).try_cast("double").alias("v")))
    return lines.select(*keep, F.get(parts, 0).try_cast("long").alias("i"), cells.alias("cells"))


def read_matrix_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read rows written by :func:`write_matrix_rows`."""
    return parse_rows(spark.read.text(path))


def format_vector(vec: DataFrame, key: str = "i", value: str = "v") -> DataFrame:
    """``(key, value)`` rows to ``key TAB value`` lines."""
    return vec.select(F.concat_ws("\t", F.col(key).cast("string"),
                                  F.col(value).cast("string")).alias("value"))


def parse_vector(lines: DataFrame, key: str = "i", value: str = "v",
                 key_type: str = "long") -> DataFrame:
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(F.get(parts, 0).cast(key_type).alias(key),
                        F.get(parts, 1).cast("double").alias(value))
