"""Near-duplicate documents by SimHash fingerprints.

1. Every shingle of a text votes on 64 bits; the majority is the fingerprint.
   Equal fingerprints are collapsed before anything is compared.
2. Fingerprints are cut into five blocks. Two that differ in at most two bits
   agree on three blocks, so they meet in the join on some choice of three and
   are then verified by their Hamming distance.
3. Where very many fingerprints agree on three blocks, comparing all of them
   would grow with the square of their number. There each fingerprint is filed
   under itself and its 64 one-bit neighbours instead. Two fingerprints share
   such a place exactly if they differ in at most two bits, so linking every
   place to its smallest member loses nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.components import components
from tidemark.llm.steps import written

ship_by_value(__name__)

SEED = 42
NEAR_BITS = 2
# First bit of each block, and the end of the last one.
BLOCKS = [0, 13, 26, 39, 52, 64]
# Up to so many fingerprints that agree on three blocks are compared one by one.
CROWDED = 64
# Texts are cut into words a stretch at a time, so a very long one needs little memory.
STRETCH_BYTES = 1 << 20


def _word_runs(raw: bytes, size: int) -> Iterator[list[bytes]]:
    """Lists of words that hold every run of ``size`` words of a text exactly once.

    A text with fewer words gives them all in one list.
    """
    carried, at, found = [], 0, False
    while at < len(raw):
        gap = re.compile(rb"[\x20\x09-\x0D]").search(raw, at + STRETCH_BYTES)
        end = gap.start() if gap else len(raw)
        carried += raw[at:end].lower().split()
        if len(carried) >= size:
            yield carried
            carried, found = carried[len(carried) - size + 1:], True
        at = end
    if carried and not found:
        yield carried


def fingerprint(raw: bytes | None, size: int = 3) -> int:
    """64 majority bits over the XXH64 of all runs of ``size`` words, as a signed number.

    A-Z count as a-z. A shorter sequence of words is one run; without words the
    fingerprint is 0. A bit is set if more than half of the hashes have it.
    """
    votes, total = np.zeros(64, np.int64), 0
    for words in _word_runs(raw or b"", size):
        length = min(size, len(words))
        runs = map(b" ".join, zip(*(words[k:] for k in range(length))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(words) - length + 1)
        for start in range(0, len(hashes), 1 << 16):
            part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
            votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (long) of every row of ``docs``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        mark, "doc_id long, simhash long")


def near_pairs(marks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``marks`` (``simhash``, distinct) within two bits.

    Every value that is near another one is linked to it directly, or, in a
    crowded block, over a third one that is near both.
    """
    bits = [((1 << end) - 1) ^ ((1 << start) - 1) for start, end in zip(BLOCKS, BLOCKS[1:])]
    masks = [sum(kept) for kept in combinations(bits, len(bits) - NEAR_BITS)]
    signed = lambda value: F.lit(value - (1 << 64) if value >> 63 else value)
    places = marks.select("simhash", F.explode(F.array(*[
        F.struct(F.lit(number).alias("choice"), F.col("simhash").bitwiseAND(signed(mask)).alias("blocks"))
        for number, mask in enumerate(masks)])).alias("place")).select("simhash", "place.*")
    shared = places.groupBy("choice", "blocks").agg(F.count("*").alias("size")).where("size > 1")
    members = written(places.join(shared, ["choice", "blocks"]), "simhash-blocks")

    few = members.where(F.col("size") <= CROWDED)
    compared = few.alias("l").join(few.alias("r"), ["choice", "blocks"]).where(
        "l.simhash < r.simhash and bit_count(l.simhash ^ r.simhash) <= " + str(NEAR_BITS)).select(
        F.col("l.simhash").alias("a"), F.col("r.simhash").alias("b"))

    around = F.array(F.col("simhash"), *[F.col("simhash").bitwiseXOR(signed(1 << bit)) for bit in range(64)])
    filed = members.where(F.col("size") > CROWDED).select("simhash").distinct().select(
        "simhash", F.explode(around).alias("centre"))
    lowest = filed.groupBy("centre").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high")).where("low < high")
    return compared.union(filed.join(lowest, "centre").where("simhash != low").select("low", "simhash")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Returns one row per input row: ``doc_id``, ``simhash`` and ``component_id``,
    the smallest ``doc_id`` reachable. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows with a null ``doc_id`` take
    part; a group in which no row has an id has a null ``component_id``. Repeated
    rows stay. Other columns are ignored, and an empty table gives an empty one.
    """
    rows = written(with_simhash(docs, shingle_words), "simhash")
    marks = written(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-values")
    groups = components(written(near_pairs(marks.select("simhash")), "simhash-links"))
    labelled = marks.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = labelled.select("simhash", "component").join(lowest, "component").select("simhash", "component_id")
    return rows.join(ids, "simhash").select("doc_id", "simhash", "component_id")


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return simhash_groups(docs).select("doc_id", digits.alias("fingerprint"), "component_id")
