"""Word jobs over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import words as W
from tidemark.plans.tables import table
from tidemark.session import cut_lineage, work_dir


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.tokenize(table(spark, data_dir, "text_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.word_count(_words(spark, data_dir))


def word_counts_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary in order of frequency, also written as a word list."""
    ranked = cut_lineage(W.words_by_frequency(word_count(spark, data_dir)).select("word", "n", "position"))
    write_word_list(ranked, work_dir(spark, "word_list"))
    return ranked


def write_word_list(ranked: DataFrame, out: str) -> None:
    """Write ``word TAB n`` lines in position order (range-partitioned files)."""
    (ranked.orderBy("position")
     .select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
     .write.mode("overwrite").text(out))


def word_frequency_bands(spark: SparkSession, data_dir: str, cuts=(10,)) -> DataFrame:
    """Rare and common words, each band ordered by count and also written to a folder of its own."""
    banded = cut_lineage(W.frequency_bands(word_count(spark, data_dir), cuts).select("band", "word", "n", "position"))
    write_bands(banded, work_dir(spark, "word_bands"))
    return banded


def write_bands(banded: DataFrame, out: str) -> None:
    """Write each band to its own folder ``band=b``, ordered by position."""
    (banded.repartitionByRange("band", "position").sortWithinPartitions("band", "position")
     .select("band", F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
     .write.mode("overwrite").partitionBy("band").text(out))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word and book: how often it occurs and on which lines.

    The index is stored in files clustered by word, so a lookup reads few of them;
    the operator hands it on in ranges of words.
    """
    lines = table(spark, data_dir, "text_lines")
    found = W.word_index(lines)
    out = work_dir(spark, "word_index")
    found.sortWithinPartitions("word", "source").write.parquet(out)
    return spark.read.parquet(out)


def distinctive_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For each book the ``k`` words that set it apart from the others."""
    return W.distinctive_words(table(spark, data_dir, "text_lines"), k)


def frequent_words(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Words seen ``min_count`` times or more."""
    # A word and the blank after it take about six bytes.
    size = table(spark, data_dir, "text_lines").agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return W.frequent_words_sketched(_words(spark, data_dir), size / 6, min_count)


def longest_word_per_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.longest_word_per_letter(_words(spark, data_dir).distinct())


def longest_palindromes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return W.longest_palindromes(_words(spark, data_dir), k)


def divisible_length_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.divisible_length_words(_words(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_distinct_words(_words(spark, data_dir))


# Reference SQL (DuckDB). WORDS_SQL is the shared word extraction.

WORDS_SQL = """
words AS (
  SELECT w AS word FROM (
    SELECT lower(regexp_replace(regexp_replace(piece, '[^A-Za-z'']', '', 'g'), '^''+|''+$', '', 'g')) AS w
    FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS piece FROM text_lines))
  WHERE w <> '')
"""

WORD_COUNT_SQL = f"WITH {WORDS_SQL} SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"

WORDS_BY_FREQUENCY_SQL = f"""
WITH {WORDS_SQL}, counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::BIGINT AS position FROM counts
"""

WORD_FREQUENCY_BANDS_SQL = f"""
WITH {WORDS_SQL}, counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word),
banded AS (SELECT CASE WHEN n < 10 THEN 0 ELSE 1 END AS band, word, n FROM counts)
SELECT band::INTEGER AS band, word, n,
       row_number() OVER (PARTITION BY band ORDER BY n, word)::BIGINT AS position
FROM banded
"""

FREQUENT_WORDS_SQL = f"""
WITH {WORDS_SQL} SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word HAVING count(*) >= 100
"""

LONGEST_WORD_PER_LETTER_SQL = f"""
WITH {WORDS_SQL}, d AS (SELECT DISTINCT word FROM words),
r AS (SELECT substr(word, 1, 1) AS letter, word, length(word)::INTEGER AS length,
             row_number() OVER (PARTITION BY substr(word, 1, 1) ORDER BY length(word) DESC, word) AS k
      FROM d)
SELECT letter, word, length FROM r WHERE k = 1
"""

LONGEST_PALINDROMES_SQL = f"""
WITH {WORDS_SQL}, p AS (SELECT DISTINCT word FROM words WHERE word = reverse(word))
SELECT row_number() OVER (ORDER BY length(word) DESC, word)::INTEGER AS position, word,
       length(word)::INTEGER AS length
FROM p ORDER BY length(word) DESC, word LIMIT 5
"""

SHORT_WORD_OCCURRENCES_SQL = f"WITH {WORDS_SQL} SELECT word FROM words WHERE length(word) <= 2"

SOURCE_WORDS_SQL = """
words AS (
  SELECT source, line_no, w AS word FROM (
    SELECT source, line_no,
           lower(regexp_replace(regexp_replace(piece, '[^A-Za-z'']', '', 'g'), '^''+|''+$', '', 'g')) AS w
    FROM (SELECT source, line_no, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS piece FROM text_lines))
  WHERE w <> '')
"""

WORD_INDEX_SQL = f"""
WITH {SOURCE_WORDS_SQL}
SELECT word, source, count(*)::BIGINT AS n, list_sort(list(DISTINCT line_no)) AS lines FROM words GROUP BY ALL
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH {SOURCE_WORDS_SQL}, c AS (SELECT source, word, count(*)::BIGINT AS n FROM words GROUP BY ALL),
b AS (SELECT word, count(*)::BIGINT AS books FROM c GROUP BY word),
t AS (SELECT count(DISTINCT source) + max(CAST(source IS NULL AS INTEGER)) AS total FROM text_lines),
s AS (SELECT source, word, n, books, round(n * ln(total / books), 6) AS score FROM c JOIN b USING (word), t)
SELECT * FROM (SELECT source, row_number() OVER (PARTITION BY source ORDER BY score DESC, word)::INTEGER AS position,
                      word, n, books, score FROM s WHERE score > 0) WHERE position <= 20
"""
