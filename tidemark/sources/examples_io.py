"""Sparse labelled examples as ``0:label,idx:val,...`` lines (ascending indexes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def format_examples(df: DataFrame, label: str = "label", features: str = "features",
                    keep=()) -> DataFrame:
    """``(label, features map)`` to ``0:label,idx:val,...`` text in column ``value``."""
    entries = F.array_sort(F.map_entries(F.col(features)))
    pairs = F.transform(entries, lambda e: F.concat(e["key"].cast("string"), F.lit(":"),
                                                    e["value"].cast("string")))
    head = F.concat(F.lit("0:"), F.col(label).cast("string"))
    body = F.when(F.size(pairs) > 0, F.concat(F.lit(","), F.array_join(pairs, ","))).otherwise(F.lit(""))
    return df.select(*keep, F.concat(head, body).alias("value"))


def parse_examples(lines: DataFrame, col: str = "value") -> DataFrame:
    """Parse example lines to ``(label, features map<int,double>)``.

    A label written as ``X`` reads as 1.
    """
    pairs = F.split(F.col(col), ",")
    label_text = F.substring_index(F.get(pairs, 0), ":", -1)
    label = F.when(label_text == F.lit("X"), F.lit(1.0)).otherwise(label_text.cast("double"))
    rest = F.slice(pairs, 2, F.greatest(F.size(pairs) - 1, F.lit(0)))
    entries = F.transform(rest, lambda p: F.struct(
        F.substring_index(p, ":", 1).cast("int").alias("key"),
        F.substring_index(p, ":", -1).cast("double").alias("value")))
    return lines.select(label.alias("label"),
                        F.map_from_entries(entries).alias("features"))


def write_examples(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    format_examples(df, label, features).write.mode("overwrite").text(path)


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    return parse_examples(spark.read.text(path))
