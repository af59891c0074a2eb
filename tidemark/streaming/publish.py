"""Versioned publication of a streaming result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_if_there


def publisher(out: str, finish=None):
    """A ``foreachBatch`` function writing each batch's full result to ``out/batch=<id>``.

    Re-running a batch after a failure rewrites the same version with the
    same rows, so publication is idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def latest(spark: SparkSession, out: str) -> DataFrame | None:
    """The most recent published version, or None before the first batch."""
    versions = read_if_there(spark, out)
    if versions is None:
        return None
    last = versions.agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{out}/batch={last}")
