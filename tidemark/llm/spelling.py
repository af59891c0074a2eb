"""Grouping spelling variants: words that differ by one letter, pointing to the commoner form.

1. Words are counted inside the tasks first, so a frequent word costs a row per task.
2. The vocabulary goes into Bloom filters, one for each word length. A filter is
   cut into blocks of 64 bits and every word sets its bits in one block.
3. Every word probes the filters with its one-letter edits, trying only letters
   that words of its length hold. A letter's share in the hash of a word depends
   only on its place, so an edit costs one step however long the word is, and no
   edited word is spelled out unless a filter holds it.
   Insertions need no probes: they are another word's deletions.
4. Only positive probes are shuffled. An exact join with the vocabulary removes
   the false ones.

One broadcast holds at most ``MAX_BLOCKS`` blocks. A larger filter is probed in
several passes, so neither its size nor its error rate grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.steps import written
from tidemark.llm.words import mix

ship_by_value(__name__)

MIN_LETTERS, MIN_COUNT = 5, 3
RUN = re.compile("[A-Za-zÀ-ÿ]+")
BITS_PER_WORD = 24
MAX_BLOCKS = 1 << 21  # 16 MB
# Words of this length and longer ones share a filter.
LONGEST = 64
# Words that a task counts before it hands them on.
HELD_WORDS = 200_000
STRETCH_CHARS = 1 << 20
CELLS = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all runs of letters; only A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def handed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                             ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                text, at = (text.as_py() or b"").lower().decode("utf-8", "replace"), 0
                while at < len(text):
                    cut = re.compile("[^a-zÀ-ÿ]").search(text, at + STRETCH_CHARS)
                    end = cut.start() if cut else len(text)
                    held.update(RUN.findall(text, at, end))
                    at = end
                    if len(held) > HELD_WORDS:
                        yield handed_on()
        yield handed_on()

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of equally long words in the list, and their letters as a table."""
    sizes = np.array([len(word) for word in words], np.int64)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        for start in range(0, len(same), max(1, CELLS // int(size))):
            at = same[start:start + max(1, CELLS // int(size))]
            letters = np.frombuffer("".join([words[k] for k in at]).encode("utf-32-le"), np.uint32)
            yield at, letters.reshape(len(at), size).astype(np.uint64)


def _shares(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each place, and what each letter adds to the hash of its word."""
    weights = np.multiply.accumulate(np.full(letters.shape[1], BASE, np.uint64))
    return weights, letters * weights


class Filters:
    """Where in the blocks of all filters a word's bits lie."""

    def __init__(self, words_by_length: dict[int, int]):
        self.blocks = np.zeros(LONGEST + 1, np.uint64)
        for size, n in words_by_length.items():
            self.blocks[size] = n * BITS_PER_WORD // 64 + 1
        self.start = np.cumsum(self.blocks) - self.blocks
        self.total = int(self.blocks.sum())

    def block(self, hashes: np.ndarray, size: int) -> np.ndarray:
        size = min(size, LONGEST)
        return self.start[size] + ((hashes >> np.uint64(32)) * self.blocks[size] >> np.uint64(32))

    @staticmethod
    def bits(hashes: np.ndarray) -> np.ndarray:
        places = [np.left_shift(np.uint64(1), hashes >> np.uint64(6 * k) & np.uint64(63)) for k in range(5)]
        return reduce(np.bitwise_or, places)


def _filled(words: DataFrame, filters: Filters) -> DataFrame:
    """``block`` and its ``bits`` for every block that holds a word."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"].to_pylist()):
                hashes = mix(_shares(letters)[1].sum(axis=1))
                block, bits = filters.block(hashes, letters.shape[1]), filters.bits(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))],
                                                 ["block", "bits"])

    return words.select("word").mapInArrow(fill, "block long, bits long").groupBy("block").agg(
        F.bit_or("bits").alias("bits"))


def _letters_by_length(words: DataFrame) -> dict[int, list[int]]:
    """The letters that occur in words of each length; words of ``LONGEST`` letters and more count as one length."""
    found = words.select(F.least(F.length("word"), F.lit(LONGEST)).alias("size"),
                         F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()
    letters = {}
    for size, letter in found:
        letters.setdefault(size, []).append(ord(letter))
    return letters


def _probed(words: DataFrame, filters: Filters, first: int, table, shortest: int, used: dict[int, list[int]]) -> DataFrame:
    """``word``, ``n`` and each ``edited`` word that the blocks from ``first`` on seem to hold.

    ``used`` has the letters that can replace another in a word of each length.
    """

    def held(values: np.ndarray, size: int) -> np.ndarray:
        """Places in ``values`` of the hashes that the filter holds."""
        hashes = mix(values.ravel())
        block = filters.block(hashes, size) - np.uint64(first)
        known = table.value
        at = np.flatnonzero(block < len(known))  # blocks of other passes wrap round to large numbers
        one = np.left_shift(np.uint64(1), hashes[at] & np.uint64(63))
        at = at[known[block[at]] & one != 0]
        bits = filters.bits(hashes[at])
        return at[known[block[at]] & bits == bits]

    def edits(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        """Rows, places and new letters of those edits that are held."""
        n, size = letters.shape
        weights, shares = _shares(letters)
        upto = np.cumsum(shares, axis=1)
        whole = upto[:, -1:]
        if size > shortest:
            shorter = upto - shares + (whole - upto) * INVERSE
            found = held(shorter, size - 1)
            row, place = found // size, found % size
            # Of equal neighbours only the first is deleted.
            new = (place == 0) | (letters[row, place] != letters[row, place - 1])
            yield row[new], place[new], ""
        for letter in used[min(size, LONGEST)]:
            # The other direction is found from the other word.
            row, place = np.nonzero(letters < letter)
            found = held(whole[row, 0] + (np.uint64(letter) - letters[row, place]) * weights[place], size)
            yield row[found], place[found], chr(letter)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for at, letters in _by_length(words):
                for rows, places, letter in edits(letters):
                    source = at[rows]
                    edited = [words[k][:place] + letter + words[k][place + 1:] for k, place in zip(source, places)]
                    yield pa.RecordBatch.from_arrays(
                        [batch["word"].take(pa.array(source)), batch["n"].take(pa.array(source)),
                         pa.array(edited, pa.string())], ["word", "n", "edited"])

    return words.select("word", "n").mapInArrow(probe, "word string, n long, edited string")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Both orders of a pair are given, as ``word``, ``n``, ``other``, ``other_n``.
    Words are distinct runs of lower-case letters.
    """
    spark = words.sparkSession
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("size")).agg(
        F.count("*").alias("n"), F.min(F.length("word")).alias("shortest")).collect()
    filters = Filters({row["size"]: row["n"] for row in lengths})
    shortest = min((row["shortest"] for row in lengths), default=0)
    used = _letters_by_length(words)
    blocks = written(_filled(words, filters), "spelling-filters")
    tasks = max(spark.sparkContext.defaultParallelism, sum(row["n"] for row in lengths) // 20_000)
    spread = words.repartition(tasks, "word")
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    passes = []
    for first in range(0, max(filters.total, 1), MAX_BLOCKS):
        end = min(first + MAX_BLOCKS, filters.total)
        part = blocks.where((F.col("block") >= first) & (F.col("block") < end)).toPandas()
        table = np.zeros(end - first, np.uint64)
        table[part["block"].to_numpy(np.int64) - first] = part["bits"].to_numpy(np.int64).view(np.uint64)
        shared = spark.sparkContext.broadcast(table)
        probed = _probed(spread, filters, first, shared, shortest, used)
        passes.append(written(probed.join(known, F.col("edited") == F.col("other")).drop("edited"), "near-words"))
        shared.unpersist()
    pairs = reduce(DataFrame.union, passes)
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of ``docs`` with the commoner word that each is probably a variant of.

    Words are runs of letters (A-Z as a-z) with ``min_letters`` letters that occur
    ``min_count`` times. Returns ``word``, ``form`` (the most frequent word one
    letter away, the alphabetically first of equals, if it is at least twice as
    frequent; else null), ``root`` (where following the forms ends), ``n``,
    ``n_near`` (words one letter away) and ``form_n``. Null and empty texts have no
    words, repeated rows count each time, other columns are ignored, and an empty
    table gives an empty one.
    """
    words = written(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    common = -F.col("best.col1") >= 2 * F.col("n")
    forms = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.col1")).alias("form_n")), "spelling-forms")
    roots = _followed(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """``links`` (``word``, ``root``) followed to their ends; each round doubles the steps taken."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links
