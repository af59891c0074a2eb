"""Running word counts over arriving text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.words import tokenize, word_count
from tidemark.streaming.publish import latest, publisher

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def run(spark: SparkSession, source: str, checkpoint: str, out: str, fmt: str = "parquet",
        files_per_batch: int = 1) -> DataFrame | None:
    """Count words of every file now in ``source``, then stop; return the published counts.

    With ``fmt="text"`` each file is plain text and every line counts. The lines of a
    batch are dealt to all cores first: few large files may arrive at a time, and
    splitting lines into words is most of the work.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "text":
        lines = reader.text(source).withColumnRenamed("value", "text")
    else:
        lines = reader.schema(LINE_SCHEMA).format(fmt).load(source)
    dealt = lines.select("text").repartition(spark.sparkContext.defaultParallelism)
    query = (word_count(tokenize(dealt)).writeStream
             .outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publisher(out))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest(spark, out)
