"""The text outputs the jobs write, read back."""

import logging

from pyspark.sql import functions as F

from tidemark.operators import words as W
from tidemark.plans import graph, presence, text


def test_word_list_in_position_order(spark, scratch):
    lines = spark.createDataFrame([("b a b c c c",)], "text string")
    ranked = W.words_by_frequency(W.word_count(W.tokenize(lines)))
    text.write_word_list(ranked, scratch + "/list")
    got = [r.value for r in spark.read.text(scratch + "/list").collect()]
    assert sorted(got) == ["a\t1", "b\t2", "c\t3"]
    text.write_bands(W.frequency_bands(W.word_count(W.tokenize(lines)), (2,)), scratch + "/bands")
    bands = {r.band: r.value for r in spark.read.text(scratch + "/bands").collect()}
    assert bands[0] == "a\t1"


def test_clean_outputs_and_aligned_csv(spark, sf01, scratch):
    cleaned = presence.clean_checklists(spark, sf01)
    presence.write_clean_outputs(cleaned, scratch + "/clean")
    back = spark.read.text(scratch + "/clean")
    assert {r.split for r in back.select("split").distinct().collect()} == {"TRAIN", "TEST"}
    assert back.count() == cleaned.count()
    assert back.where(~F.col("value").startswith("0:")).count() == 0
    aligned = spark.createDataFrame([(2, "S2", None), (1, "S1", 1)], "row_id long, event_id string, prediction int")
    presence.write_aligned(aligned, scratch + "/aligned")
    rows = spark.read.option("header", "true").csv(scratch + "/aligned").collect()
    assert [(r.event_id, r.prediction) for r in rows] == [("S1", "1"), ("S2", None)]


def test_dump_stats_counts_drops(spark):
    lines = spark.createDataFrame(  # invented dump lines
        [("A:<p/>",), ("nocolon",), ("T~x:<p/>",), ("B:<p>",), (":<p/>",)], "line string")
    row = graph.dump_stats(lines).first()
    assert (row.lines, row.no_colon, row.bad_name, row.ill_formed) == (5, 1, 2, 1)


def test_links_are_parsed_once_and_drops_are_logged(spark, caplog, odd):
    lines = spark.read.parquet(f"{odd}/page_dump.parquet")
    with caplog.at_level(logging.INFO, "tidemark.plans.graph"):
        links = graph.page_links(spark, odd)
    texts = [r.line for r in lines.collect()]
    colon = [text for text in texts if text and ":" in text]
    names = [text.split(":")[0].strip() for text in colon]
    good = [name for name in names if name and not set(name) & set("~?|")]
    message = caplog.messages[-1]
    assert f"{len(texts)} lines" in message and f"{len(names) - len(good)} with a name" in message
    assert f"{len(good) - links.count()} that are not well-formed" in message
    # What comes back is the stored result, so nothing parses the pages again.
    assert "MapInArrow" not in links._jdf.queryExecution().executedPlan().toString()


def test_no_lines_drop_nothing(spark):
    links, dropped = graph.stored_links(spark.createDataFrame([], "line string"))
    assert links.count() == 0 and set(dropped.values()) <= {0}
