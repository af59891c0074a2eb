"""From raw documents to a tokenised training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes
what a stage returns and gives it to the next one, so a failed run can be taken up
at the last finished stage and no stage is computed twice. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import line_duplicates, mixing, near_duplicates, pieces, quality
from tidemark.llm.steps import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier line matches; drop documents of which nothing is left."""
    return line_duplicates.without_repeated_lines(docs).where(r"text rlike '[^\\x20\\x09-\\x0D]'")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mixing.mix(docs)


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids."""
    return pieces.encode(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
