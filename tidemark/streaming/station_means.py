"""Running station low/high means over arriving observation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.measures import TMAX, TMIN, filter_elements
from tidemark.sources.observations import OBSERVATION_SCHEMA
from tidemark.streaming.publish import latest, publisher

STREAM_SCHEMA = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def running_totals(obs: DataFrame) -> DataFrame:
    """Per station: sums and counts of TMIN and TMAX values (streaming-safe aggregates)."""
    kept = filter_elements(obs, (TMIN, TMAX))
    is_min, is_max = F.col("element") == TMIN, F.col("element") == TMAX
    return kept.groupBy("station_id").agg(
        F.sum(F.when(is_min, F.col("value"))).alias("sum_min"),
        F.count(F.when(is_min, F.col("value"))).alias("n_min"),
        F.sum(F.when(is_max, F.col("value"))).alias("sum_max"),
        F.count(F.when(is_max, F.col("value"))).alias("n_max"))


def means_of(totals: DataFrame) -> DataFrame:
    return totals.select(
        "station_id",
        F.when(F.col("n_min") > 0, F.col("sum_min") / F.col("n_min")).alias("mean_min"),
        F.when(F.col("n_max") > 0, F.col("sum_max") / F.col("n_max")).alias("mean_max"))


def run(spark: SparkSession, source: str, checkpoint: str, out: str, fmt: str = "parquet",
        files_per_batch: int = 1) -> DataFrame | None:
    """Process every file now in ``source`` (in batches), then stop; return the published means.

    Calling it again after more files land continues from the checkpoint:
    files already processed are not read again.
    """
    reader = (spark.readStream.schema(STREAM_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch))
    if fmt == "csv":
        stream = reader.option("header", "false").csv(source).withColumn(
            "source_file", F.col("_metadata.file_name"))
    else:
        stream = reader.format(fmt).load(source)
    query = (running_totals(stream).writeStream
             .outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publisher(out, means_of))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest(spark, out)
