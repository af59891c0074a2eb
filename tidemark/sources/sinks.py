"""Generic text sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Write every column as delimited text part files (key/value or tuple output)."""
    (df.write.mode("overwrite").option("sep", sep).option("header", str(header).lower())
     .csv(path))


def write_named_outputs(outputs: Mapping[str, DataFrame], path: str, fmt: str = "text") -> None:
    """Write each named result to its own folder ``path/name``.

    Use this when one job produces several datasets with different schemas; a
    single dataset split by a tag column is better written with
    ``partitionBy`` in one pass.
    """
    for name, df in outputs.items():
        writer = df.write.mode("overwrite")
        getattr(writer, fmt)(f"{path}/{name}")


def write_text_by_tag(df: DataFrame, path: str, tag: str, text: str = "value") -> None:
    """Write a text column in one pass, one sub-folder ``tag=...`` per tag value."""
    (df.select(F.col(tag), F.col(text).alias("value"))
     .write.mode("overwrite").partitionBy(tag).text(path))
