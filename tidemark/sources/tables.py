"""Headed CSV tables read by field position, and Parquet tables: by key, or not there yet."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, paths: str | Sequence[str],
               columns: Mapping[str, tuple[int, str]]) -> DataFrame:
    """Read headed CSV and pick columns by zero-based position, casting each.

    ``columns`` maps an output name to ``(position, spark type)``. Lines are
    split at every comma. The header line is recognised by value (it equals
    the first line of the input) and dropped; lines too short to hold every
    requested position are dropped; values that do not parse become null.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths))
    header = raw.limit(1).collect()
    fields = F.split(F.col("value"), ",", -1)
    needed = max(pos for pos, _ in columns.values()) + 1
    out = raw.where(F.size(fields) >= needed)
    if header:
        out = out.where(F.col("value") != F.lit(header[0][0]))
    return out.select(*[
        (F.when(F.get(fields, pos) != F.lit(""), F.get(fields, pos))
         .cast(dtype) if dtype == "string"
         else F.expr(f"try_cast(nullif(get(split(value, ',', -1), {pos}), '') as {dtype})"))
        .alias(name)
        for name, (pos, dtype) in columns.items()
    ])


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV (one header line per part file)."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing is there. Other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_by_key(df: DataFrame, key: str, buckets: int, path: str, in_order: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` with its rows dealt to ``buckets`` by ``key``, and read it back.

    Joins and groupings on ``key`` then start from the files as they lie: two
    tables with the same number of buckets meet without a shuffle. Rows that come
    partitioned by ``key`` give one file a bucket. ``in_order`` sorts each file by ``key``, so
    that keys with many rows take little space. The name that Spark needs for such a
    table is dropped again at once; the files stay.
    """
    spark = df.sparkSession
    name = f"tidemark_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(buckets, key)
    (writer.sortBy(key) if in_order else writer).options(path=path, compression="zstd").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
