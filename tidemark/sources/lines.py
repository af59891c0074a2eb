"""Line-oriented text input and output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files or folders, plain or compressed (codec from the suffix), as lines.

    Returns ``(text)``. Spark splits plain and bzip2 input into parallel splits;
    gzip files are read one task per file.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).withColumnRenamed("value", "text")


def write_lines(df: DataFrame, path: str, column: str = "text", compression: str | None = None) -> None:
    """Write one string column as text part files (one line per row)."""
    writer = df.select(F.col(column).alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
