from pyspark.sql import functions as F

from tests.helpers import same_rows
from tidemark.operators import words
from tidemark.streaming import word_counts


def test_word_stream_matches_batch(spark, scratch):
    lines = spark.createDataFrame([(i, "s", i, f"The cat {i % 5} sat'") for i in range(40)],
                                  "line_id long, source string, line_no int, text string")
    lines.where("line_id < 20").coalesce(1).write.mode("append").parquet(scratch + "/in")
    word_counts.run(spark, scratch + "/in", scratch + "/ck", scratch + "/out")
    lines.where("line_id >= 20").coalesce(1).write.mode("append").parquet(scratch + "/in")
    final = word_counts.run(spark, scratch + "/in", scratch + "/ck", scratch + "/out")
    assert same_rows(final.collect(), words.word_count(words.tokenize(lines)).collect()) is None


def test_lines_of_one_file_are_split_by_many_tasks(spark, scratch, monkeypatch):
    spark.range(0, 1000, 1, 1).selectExpr("id line_id", "'s' source", "int(id) line_no", "'a b' text").write.parquet(scratch + "/in")
    monkeypatch.setattr(word_counts, "tokenize", lambda lines: lines.select(F.spark_partition_id().alias("word")))
    tasks = word_counts.run(spark, scratch + "/in", scratch + "/ck", scratch + "/out")
    assert tasks.count() == spark.sparkContext.defaultParallelism
