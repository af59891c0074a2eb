import pytest
from pyspark.sql import functions as F
from tidemark.sources.ensemble_io import load_ensemble, save_ensemble
from tidemark.sources.lines import read_lines, write_lines
from tidemark.sources.pages import read_page_dump


def test_lines_and_dump_read_bzip2(spark, scratch):
    df = spark.createDataFrame([("Name one :<p/>",), ("nocolon",), ("B:<a>x:y</a>",)], "text string")
    write_lines(df, scratch + "/dump", compression="bzip2")
    assert sorted(r.text for r in read_lines(spark, scratch + "/dump").collect()) == \
        sorted(r.text for r in df.collect())
    pages = sorted(tuple(r) for r in read_page_dump(spark, scratch + "/dump").collect())
    assert pages == [("B", "<a>x:y</a>"), ("Name one", "<p/>")]


def test_ensemble_round_trip_and_missing_model(spark, scratch):
    weights = spark.createDataFrame([(0, 1, 0.5), (1, 2, -1.0)], "bag int, feature int, weight double")
    save_ensemble(weights, scratch + "/ok", {"bags": 2, "c": 1.0})
    back, settings = load_ensemble(spark, scratch + "/ok")
    assert sorted(tuple(r) for r in back.collect()) == [(0, 1, 0.5), (1, 2, -1.0)]
    assert settings["bags"] == 2
    save_ensemble(weights.where(F.col("bag") == 0), scratch + "/bad", {"bags": 2})
    with pytest.raises(ValueError):
        load_ensemble(spark, scratch + "/bad")
