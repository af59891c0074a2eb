"""Page dumps: one ``name:xhtml`` line per page, plain or bzip2."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formats import java_trim


def split_page_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at its first colon into ``page`` (trimmed) and ``html``.

    Lines without a colon are dropped. Other columns are kept.
    """
    pos = F.instr(F.col(line_col), ":")
    return (lines.where(pos > 0)
            .withColumn("page", java_trim(F.substring_index(F.col(line_col), ":", 1)))
            .withColumn("html", F.expr(f"substr({line_col}, instr({line_col}, ':') + 1)")))


def read_page_dump(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read dump files as lines and split them into ``(page, html)``."""
    if isinstance(paths, str):
        paths = [paths]
    lines = spark.read.text(list(paths)).withColumnRenamed("value", "line")
    return split_page_lines(lines).select("page", "html")
