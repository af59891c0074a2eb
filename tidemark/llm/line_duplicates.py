"""Removing lines that repeat an earlier line, exactly or nearly.

A line stands for the set of its words. It goes if an earlier line (smaller
``doc_id``, or the same document and a smaller line number) has the same set or
one that is at least ``percent`` % similar (Jaccard). Lines are judged on the
input, not on what is left of it. Lines without a word stay: they part paragraphs.

Equal sets are grouped first, with partial counts in each task, so a line found
in a third of all documents costs one row per task. Near matches come from an
exact set-similarity join of the distinct lines and are confirmed on their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.set_join import BITS, Places, described, more_bits, rarest_first, rarity
from tidemark.llm.steps import written
from tidemark.llm.words import mix, overlap, word_hashes

ship_by_value(__name__)

PERCENT = 80
# The list of lines to be compared goes to all tasks up to this size; beyond it the texts are joined with it.
BROADCAST_BYTES = 64 << 20


def _line_words(texts: list[str | None], counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row and number of each line that has a word; owner and hash of each distinct word, rarest first."""
    lines = [(row, number, line.split()) for row, text in enumerate(texts)
             for number, line in enumerate((text or "").encode("utf-8", "replace").lower().split(b"\n"))]
    sizes = np.array([len(words) for _, _, words in lines], np.int64)
    flat = chain.from_iterable(words for _, _, words in lines)
    hashes, at = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, sizes.sum()), return_inverse=True)
    order = rarest_first(hashes, counts)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    # One number holds a word's line and rank, so a single sort orders all lines.
    words = np.repeat(np.arange(len(lines)) << 32, sizes) | rank[at]
    words.sort()
    words = words[np.diff(words, prepend=-1) != 0]
    owner = words >> 32
    kept = np.bincount(owner, minlength=len(lines)) > 0
    inside = kept[owner]
    places = np.array([line[:2] for line in lines], np.int64).reshape(-1, 2)[kept]
    return (places[:, 0], places[:, 1], (np.cumsum(kept) - 1)[owner[inside]],
            hashes[order][words[inside] & 0xFFFFFFFF])


def described_lines(docs: DataFrame, percent: int) -> DataFrame:
    """One row per line that has a word.

    ``doc_id``, ``line`` (from 0), ``same`` (128 bits that stand for the word set),
    ``n`` (its size), ``sketch``, ``bits_1``, ``bits_2`` and ``prefix``, which holds half of each hash: there are
    far fewer words than lines.
    """
    counts = docs.sparkSession.sparkContext.broadcast(rarity(docs, lambda texts: word_hashes("\n".join(text or "" for text in texts))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                row, line, owner, words = _line_words(batch["text"].to_pylist(), counts.value)
                begin = np.flatnonzero(np.diff(owner, prepend=-1))
                sums = [np.add.reduceat(mix(words ^ np.uint64(salt)), begin) if len(begin) else words
                        for salt in (0, 77)]
                same = np.stack(sums, axis=1).tobytes()
                n, sketch, prefix = described(owner, words, len(row), percent)
                halves = pa.array((prefix.values.to_numpy() >> 32).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(line.astype(np.int32)),
                     pa.array([same[k:k + 16] for k in range(0, len(same), 16)], pa.binary()),
                     n, sketch, *more_bits(owner, words, len(row)), pa.ListArray.from_arrays(prefix.offsets, halves)],
                    ["doc_id", "line", "same", "n", *BITS, "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, line int, same binary, n int, sketch long, bits_1 long, bits_2 long, prefix array<int>")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that an earlier one matches.

    Lines without a word are never removed. Null texts have no lines. Rows with a null ``doc_id`` count as the earliest;
    repeated rows with one ``doc_id`` count as one document.
    """
    # In shorter lines, a single other word makes a set too different.
    is_longer = F.col("n") * (100 - percent) >= percent
    lines = written(described_lines(docs, percent).withColumn("prefix", F.when(is_longer, F.col("prefix"))), "lines")
    first = F.struct(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc_id"), "line")
    counts = [F.min(first).alias("id"), F.count("*").alias("copies")]
    longer = lines.where(is_longer).groupBy("same", "n").agg(
        *counts, *[F.first(c).alias(c) for c in (*BITS, "prefix")])
    places = Places(longer.select("id.*", "n", *BITS, "copies", "prefix"), ["doc_id", "line"], percent)
    # Most variants of a line are near its most frequent form, so each line first tries one such
    # form, the earliest; only lines for which that fails are compared with all.
    tried = places.hub_pairs().groupBy("a").agg(F.min("b").alias("b"))
    close = written(_confirmed(tried, docs, percent), "lines-near-hubs")
    near = close.union(_confirmed(places.other_pairs(close.select("id.*")).distinct(), docs, percent)).withColumn("near", F.lit(True))
    gone = lines.groupBy("same", "n").agg(*counts).join(near, "id", "left").where("copies > 1 or near")
    return lines.select("doc_id", "line", "same", "n").join(gone, ["same", "n"]).where(
        F.col("near").isNotNull() | (first != F.col("id"))).select("doc_id", "line")


def _confirmed(candidate_pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``id`` of the later lines of those pairs that are similar on their full word sets."""
    pairs = written(candidate_pairs, "line-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = written(ends.groupBy("id.doc_id").agg(F.collect_set("id.line").alias("lines")), "wanted-lines")
    wanted = _copied_if_small(wanted, "lines")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc_id"), "text")
    found = keyed.join(wanted, "doc_id").withColumn("_all", F.split("text", "\n", -1)).select(
        "doc_id", "_all", F.explode("lines").alias("line")).select(
        F.struct("doc_id", "line").alias("id"), F.get("_all", F.col("line")).alias("text"))
    texts = written(found, "line-texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.unique(word_hashes(x.as_py())), np.unique(word_hashes(y.as_py()))
                both = overlap(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a"]).filter(pa.array(keep, pa.bool_()))

    end = lambda name, text: texts.select(F.col("id").alias(name), F.col("text").alias(text))
    return pairs.join(end("a", "x"), "a").join(end("b", "y"), "b").select("a", "x", "y").mapInArrow(
        check, "a struct<doc_id: long, line: int>").select(F.col("a").alias("id")).distinct()


def _copied_if_small(lists: DataFrame, numbers: str) -> DataFrame:
    """``lists`` of line ``numbers`` by document, marked to go to all tasks if they are small enough."""
    size = lists.agg(F.sum(4 * F.size(numbers) + 48)).first()[0] or 0
    return F.broadcast(lists) if size <= BROADCAST_BYTES else lists


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; a document left empty stays, empty.

    ``n_chars``, if there is one, follows the new text. Other columns stay.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    gone = _copied_if_small(written(gone.select(F.col("doc_id").alias("_id"), "_gone"), "removed-lines"), "_gone")
    rows = docs.withColumn("_lines", F.split("text", "\n", -1))
    joined = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # What lies between two removed lines stays, so a text with very many lines takes one pass.
    joined = joined.withColumn("_ends", F.sort_array(F.concat(F.array(F.lit(-1)), "_gone", F.array(F.size("_lines")))))
    text = F.array_join(F.flatten(F.transform(F.slice("_ends", 1, F.size("_ends") - 1), lambda end, i: F.slice(
        "_lines", end + 2, F.get("_ends", i + 1) - end - 1))), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(
            F.length("text")))
    return cleaned.select(docs.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document that loses lines: ``doc_id``, ``n_removed`` and their numbers.

    Documents that stay whole have an empty list.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    gone = repeated_lines(docs).withColumn("is_line", F.lit(True))
    every = docs.select("doc_id", F.lit(None).cast("int").alias("line"), F.lit(False).alias("is_line"))
    return every.union(gone).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")).select(
        "doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines")
