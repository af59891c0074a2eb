"""Writing an intermediate result once and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder, read back.

    Later steps then start from files that every executor sees: nothing is
    computed twice, and a lost executor costs only its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
