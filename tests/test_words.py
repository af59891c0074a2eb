import pytest
from pyspark.sql import functions as F

from tests.helpers import moved_rows
from tidemark.operators import words as W
from tidemark.plans import text

LINES = [("The eye, the 'EYE' of ma'am!",), ("A doubled-up 42 tot",), ("",), ("\t sí  ",)]


def words(spark):
    return W.tokenize(spark.createDataFrame(LINES, "text string"))


def test_tokenize_and_count(spark):
    counts = {r.word: r.n for r in W.word_count(words(spark)).collect()}
    assert counts == {"the": 2, "eye": 2, "of": 1, "ma'am": 1, "a": 1, "doubledup": 1, "tot": 1, "s": 1}


def test_frequent_and_short_words(spark):
    freq = {r.word for r in W.frequent_words(W.word_count(words(spark)), 2).collect()}
    assert freq == {"the", "eye"}
    short = sorted(r.word for r in W.divisible_length_words(words(spark)).collect())
    assert short == ["a", "of", "s"]


def test_longest_per_letter_and_palindromes(spark):
    w = words(spark)
    per = {r.letter: r.word for r in W.longest_word_per_letter(w.distinct()).collect()}
    assert per["t"] == "the"
    pals = [r.word for r in W.longest_palindromes(w).orderBy("position").collect()]
    assert pals == ["ma'am", "eye", "tot", "a", "s"]


def test_bands_and_positions(spark):
    counts = W.word_count(words(spark))
    ranked = sorted((r.position, r.word) for r in W.words_by_frequency(counts).collect())
    assert [p for p, _ in ranked] == list(range(1, 9))
    assert ranked[0][1] == "eye" and ranked[1][1] == "the"
    bands = W.frequency_bands(counts, (2,)).collect()
    by_band = {}
    for r in bands:
        by_band.setdefault(r.band, []).append((r.position, r.word))
    assert sorted(by_band[1]) == [(1, "eye"), (2, "the")]
    assert [w for _, w in sorted(by_band[0])] == ["a", "doubledup", "ma'am", "of", "s", "tot"]


def test_approx_distinct_close(spark):
    est = W.approx_distinct_words(words(spark)).first()[0]
    assert abs(est - 8) <= 0.16


def test_word_index_is_built_in_blocks(spark):
    lines = spark.range(250_001).select(
        F.lit("book").alias("source"), F.col("id").cast("int").alias("line_no"), F.lit("the end the").alias("text"))
    blocks = {(r.word, r.block): (r.n, len(r.lines)) for r in W.word_index_blocks(lines).collect()}
    sizes = [100_000, 100_000, 50_001]
    assert blocks == {(w, b): (k * n, n) for w, k in (("the", 2), ("end", 1)) for b, n in enumerate(sizes)}
    assert {r.word: (r.n, r.lines == list(range(250_001))) for r in W.word_index(lines).collect()} == {
        "the": (500_002, True), "end": (250_001, True)}


def test_word_index_takes_two_shuffles(spark, sf01):
    """One brings the occurrences of a block together, one the finished blocks of neighbouring words."""
    index = W.word_index(spark.read.parquet(f"{sf01}/text_lines.parquet"))
    assert index._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2


def test_word_index_of_repeated_and_missing_values(spark):
    rows = [("a", 2, "to be"), ("a", 2, "to be"), ("a", 1, "be"), ("a", None, "be"), (None, 7, "to to"), ("b", 3, None), ("b", 4, "")]
    lines = spark.createDataFrame(rows, "source string, line_no int, text string")
    assert {(r.word, r.source): (r.n, r.lines) for r in W.word_index(lines).collect()} == {
        ("to", "a"): (2, [2]), ("be", "a"): (4, [1, 2]), ("to", None): (2, [7])}


def test_stored_word_index_is_clustered_by_word(spark, sf01):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        files = text.word_index(spark, sf01).groupBy(F.input_file_name()).agg(
            F.min(F.struct("word", "source")).alias("first"), F.max(F.struct("word", "source")).alias("last"))
        ranges = sorted((tuple(r.first), tuple(r.last)) for r in files.select("first", "last").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("most", [W.MOST_COUNTERS, 1])
def test_sketch_keeps_all_frequent_words_and_moves_less(spark, monkeypatch, most):
    """Mostly words that occur once, and some that occur up to 200 times."""
    monkeypatch.setattr(W, "MOST_COUNTERS", most)
    occurrences = spark.range(400_000, numPartitions=4).selectExpr(
        "if(id % 20 = 0, concat('common', int(sqrt(id / 20)) ), concat('single', id)) as word")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plain, sketched = W.frequent_words(W.word_count(occurrences), 100), W.frequent_words_sketched(occurrences, 4e5, 100)
        expected, got = sorted(plain.collect()), sorted(sketched.collect())
        moved = [moved_rows(df, "shuffleBytesWritten") for df in (plain, sketched)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == expected and 50 < len(got) < 150
    assert moved[1] < moved[0] / 3 if most > 1 else moved[1] == moved[0]
