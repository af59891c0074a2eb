"""Word statistics over lines of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import words_of
from tidemark.operators.ordering import number_rows, top_k

# Counters in one row of a sketch; both rows take a few dozen megabytes at most.
MOST_COUNTERS = 1 << 19


def tokenize(lines: DataFrame, text: str = "text") -> DataFrame:
    """One row per word occurrence: ``(word)``."""
    return lines.select(F.explode(words_of(F.col(text))).alias("word"))


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences per word, ``(word, n)``; partial counts are combined map-side."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(counts: DataFrame, min_count: int = 100) -> DataFrame:
    return counts.where(F.col("n") >= min_count)


def frequent_words_sketched(words: DataFrame, expected: float, min_count: int = 100) -> DataFrame:
    """The same rows as counting all ``words`` and keeping :func:`frequent_words`, with a smaller shuffle.

    A count-min sketch comes first: every word adds to one counter in each of two
    rows, and a word can only be frequent if both of its counters are. The others
    are dropped before their exact counts would move, which pays if most of the
    vocabulary is rare. ``expected`` is about how many words there are; it sets the
    size of the sketch. Where a useful sketch would be too large to copy to all
    tasks, the words are counted without one.
    """
    width = int(2 * expected / min_count) + 1
    if width > MOST_COUNTERS:
        return frequent_words(word_count(words), min_count)
    code = F.xxhash64("word")
    counters = [F.pmod(code, F.lit(width)), F.pmod(F.shiftrightunsigned(code, 32), F.lit(width)) + width]
    busy = words.select(F.explode(F.array(*counters)).alias("counter")).groupBy("counter").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).select("counter")
    for counter in counters:
        words = words.withColumn("counter", counter).join(F.broadcast(busy), "counter", "left_semi").select("word")
    return frequent_words(word_count(words), min_count)


def words_by_frequency(counts: DataFrame) -> DataFrame:
    """The vocabulary with ``position`` 1.. by descending count, then word."""
    return number_rows(counts, [F.col("n").desc(), F.col("word")], out="position")


def frequency_bands(counts: DataFrame, cuts: Sequence[int] = (10,)) -> DataFrame:
    """Band words by count (band b holds counts in [cuts[b-1], cuts[b])) and number
    each band by ascending count, then word."""
    band = F.lit(len(cuts))
    for b, cut in reversed(list(enumerate(cuts))):
        band = F.when(F.col("n") < cut, F.lit(b)).otherwise(band)
    banded = counts.withColumn("band", band.cast("int"))
    return number_rows(banded, ["n", "word"], group=["band"], out="position")


def longest_word_per_letter(words: DataFrame) -> DataFrame:
    """Longest word for each first letter; equal lengths go to the first in code-point order."""
    best = F.min(F.struct((-F.length("word")).alias("neg_len"), F.col("word").alias("w")))
    return (words.groupBy(F.substring("word", 1, 1).alias("letter"))
            .agg(best.alias("b"))
            .select("letter", F.col("b.w").alias("word"), (-F.col("b.neg_len")).alias("length")))


def longest_palindromes(words: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest distinct palindromes, longest first, ties by code point."""
    pal = (words.where(F.col("word") == F.reverse("word")).distinct()
           .withColumn("length", F.length("word")))
    top = top_k(pal, [F.col("length").desc(), F.col("word")], k, position="position")
    return top.select(F.col("position").cast("int"), "word", F.col("length").cast("int"))


def divisible_length_words(words: DataFrame) -> DataFrame:
    """Occurrences whose length is divisible by every prime smaller than it.

    For a length L >= 3, L - 1 >= 2 has a prime factor p < L and p cannot divide
    L (L and L - 1 are coprime), so only lengths 1 and 2 qualify.
    """
    return words.where(F.length("word") <= 2).select("word")


def approx_distinct_words(words: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (one row)."""
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def word_index_blocks(lines: DataFrame, size: int = 100_000) -> DataFrame:
    """``(word, source, block, n, lines)``: the word index, cut after every ``size`` line numbers.

    Occurrences are dealt out by block, so those of a frequent word are spread over tasks. Nearly every
    word stands once on its line: counting per line first would cost a shuffle and save few rows.
    """
    found = lines.select("source", "line_no", F.floor(F.col("line_no") / size).alias("block"),
                         F.explode(words_of(F.col("text"))).alias("word"))
    return found.repartition("word", "source", "block").groupBy("word", "source", "block").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("lines"))


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, source, n, lines)``: occurrences and distinct line numbers of each word in each source.

    Each partition holds a range of words, ready to be stored. Finished blocks are dealt out by
    these ranges and then only strung together, so an entry takes the few bytes of its numbers.
    """
    blocks = F.array_sort(F.collect_list(F.struct("block", "lines")))
    return word_index_blocks(lines).repartitionByRange("word", "source").groupBy("word", "source").agg(
        F.sum("n").alias("n"), F.flatten(F.transform(blocks, lambda x: x["lines"])).alias("lines"))


def distinctive_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best words of each source by ``n * ln(sources / sources with the word)``.

    Words found in every source score 0 and are left out; ties go by word. Sources
    without any word still count among the sources.
    """
    counts = (lines.select("source", F.explode(words_of(F.col("text"))).alias("word"))
              .groupBy("source", "word").agg(F.count(F.lit(1)).alias("n")))
    books = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    total = lines.agg((F.count_distinct("source") + F.max(F.col("source").isNull().cast("int"))).alias("total"))
    scored = counts.join(books, "word").crossJoin(F.broadcast(total)).withColumn(
        "score", F.round(F.col("n") * F.log(F.col("total") / F.col("books")), 6)).where("score > 0")
    best = Window.partitionBy("source").orderBy(F.desc("score"), "word")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "source", F.col("position").cast("int"), "word", "n", "books", "score")
