"""Near-duplicate documents by one-permutation MinHash.

1. Every text gets one hash per word shingle. The hash range is cut into equal
   bins; the signature holds the smallest hash of each bin, and an empty bin
   borrows from the first bin that was filled at first in a random order of its
   own (optimal densification), so that similar texts borrow alike.
2. Runs of signature bins form bands. Texts that agree on a band share a bucket.
3. In each bucket every text is paired with one centre only, the text that has
   most company over all its buckets, so a bucket of n texts gives n - 1 pairs.
4. Pairs are confirmed on the full shingle sets of the whole texts.
5. Buckets that still hold several groups go through an exact set-similarity
   join, so no link is lost to the star shape.

Exact copies are collapsed before step 2 and so never make pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.components import components
from tidemark.llm.set_join import candidates, described, rarest_first, rarity
from tidemark.llm.steps import written
from tidemark.llm.words import mix, overlap, shingle_set

ship_by_value(__name__)

BANDS = 32
BAND_ROWS = 5


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` %.

    Two documents are linked if 100 * |A and B| >= percent * |A or B|. Returns
    one row per input row: ``doc_id``, ``text_key`` (MD5 of the text),
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links),
    ``kept`` (``doc_id`` is that smallest one) and ``group_key`` (the same for all
    texts of a group, null for texts without words).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null ``doc_id`` take part, take the id of their group and are
    never kept; their ``component_id`` is null if the whole group has no id.
    Repeated rows are grouped like any copies. Other columns are ignored.
    """
    rows = written(signatures(docs, shingle_words), "signatures")
    texts = rows.where("n_shingles > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = written(_shared_buckets(texts), "buckets")
    wanted = members.select("text_key").distinct().join(texts.drop("bands"), "text_key")
    bodies = written(_bodies(docs, wanted), "texts")

    stars = members.join(_centres(members), "bucket").select(
        F.col("text_key").alias("a"), F.col("centre").alias("b")).where("a != b").distinct()
    links = written(confirm(stars, bodies, shingle_words, percent), "links")
    groups = components(links)
    rest = written(_left_over(members, groups, bodies, shingle_words, percent), "rest")
    links = links.union(written(confirm(rest, bodies, shingle_words, percent), "links"))
    groups = components(links)

    labelled = rows.drop("bands").join(
        groups.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key"))
    grouped = labelled.where("n_shingles > 0")
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"),
                                              F.count("*").alias("size")).where("size > 1")
    with_group = labelled.withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.col("component"))).join(
        lowest.drop("size"), "component", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return with_group.select(
        "doc_id", "text_key", "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
        F.col("component").alias("group_key"))


def keep_first(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    The document with the smallest ``doc_id`` stays (without ids: the one whose
    text has the smallest MD5), and only once if its row is repeated. Documents
    without words all stay. Columns are those of ``docs``.
    """
    found = near_duplicates(docs, shingle_words, percent)
    winners = found.where("n_shingles > 0").groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    ).select(F.coalesce("first.doc_id", F.lit(-1)).alias("_id"), F.col("first.text_key").alias("_key"))
    keyed = docs.withColumns({"_key": text_key(), "_id": F.coalesce("doc_id", F.lit(-1)),
                              "_blank": ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")})
    kept = keyed.where("not _blank").join(winners, ["_id", "_key"], "left_semi").dropDuplicates(
        ["_id", "_key"])
    return kept.select(docs.columns).union(keyed.where("_blank").select(docs.columns))


def text_key():
    """16 bytes that stand for a text; null texts count as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit(""))))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and the hashes of all ``bands``."""
    edges, donors = _bins(BANDS * BAND_ROWS)

    def bands_of(found: np.ndarray) -> np.ndarray:
        at = np.searchsorted(found, edges)
        filled = at[:-1] < at[1:]
        lowest = found[np.minimum(at[:-1], len(found) - 1)]
        if not filled.all():
            lowest = lowest[donors[np.arange(len(filled)), filled[donors].argmax(axis=1)]]
        band = np.arange(BANDS, dtype=np.uint64)
        for row in lowest.reshape(BANDS, BAND_ROWS).T:
            band = mix(band) + row
        return mix(band).view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, bands = [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), shingle_words)
                counts.append(len(found))
                bands.append(bands_of(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "bands"])

    return docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key binary, n_shingles long, bands array<long>")


def _bins(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of ``n`` equal hash ranges, and for each bin the bins it asks one after the other.

    Every bin asks itself first and then all others in a random order of its own.
    """
    edges = np.array([min(k * (2 ** 64 // n), 2 ** 64 - 1) for k in range(n)] + [2 ** 64 - 1],
                     dtype=np.uint64)
    rng = np.random.default_rng(n)
    own = np.arange(n)[:, None]
    others = rng.permuted(np.broadcast_to(np.arange(1, n), (n, n - 1)), axis=1)
    return edges, np.concatenate([own, (own + others) % n], axis=1)


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Texts in buckets that hold more than one text, with the bucket's size."""
    members = texts.select("text_key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(shared, "bucket")


def _centres(members: DataFrame) -> DataFrame:
    """For each bucket the text with the most company over all its buckets."""
    company = members.groupBy("text_key").agg(F.sum("size").alias("company"))
    return members.join(company, "text_key").groupBy("bucket").agg(
        F.max(F.struct("company", "text_key"))["text_key"].alias("centre"))


def _left_over(members: DataFrame, groups: DataFrame, bodies: DataFrame, shingle_words: int,
               percent: int) -> DataFrame:
    """Pairs that the stars may have missed: texts of different groups that share a bucket.

    These texts go through an exact set-similarity join, whose bounds rule out
    most pairs without looking at them.
    """
    labelled = members.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "bucket", "text_key", F.coalesce("component", "text_key").alias("part"))
    mixed = labelled.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where(
        "low != high").select("bucket")
    texts = written(labelled.join(mixed, "bucket").select("text_key", "part").distinct().join(
        bodies, "text_key"), "open-texts")
    items_of = lambda text: shingle_set(text, shingle_words)
    counts = texts.sparkSession.sparkContext.broadcast(rarity(
        texts, lambda texts: np.concatenate([*map(items_of, texts), np.empty(0, np.uint64)])))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [items[rarest_first(items, counts.value)] for items in map(items_of, batch["text"].to_pylist())]
            owner = np.repeat(np.arange(len(found)), [len(items) for items in found])
            items = np.concatenate([*found, np.empty(0, np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], batch["part"], *described(owner, items, len(found), percent)],
                ["text_key", "part", "n", "sketch", "prefix"])

    sets = texts.select("text_key", "part", "text").mapInArrow(
        describe, "text_key binary, part binary, n int, sketch long, prefix array<long>")
    pairs = candidates(sets.withColumn("id", F.struct("text_key", "part")), percent)
    return pairs.where("a.part != b.part").select(
        F.col("a.text_key").alias("a"), F.col("b.text_key").alias("b")).distinct()


def _bodies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text behind each wanted key, taken from one of its documents."""
    same = lambda column: F.coalesce(column.cast("long"), F.lit(-1))
    keyed = docs.select(text_key().alias("text_key"), same(F.col("doc_id")).alias("_id"), "text")
    return keyed.join(wanted.select("text_key", same(F.col("doc_id")).alias("_id")),
                      ["text_key", "_id"]).dropDuplicates(["text_key", "_id"]).drop("_id")


def confirm(pairs: DataFrame, bodies: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b.as_py() != last:  # rows come sorted by b, so its set is made once
                    last, centre = b.as_py(), shingle_set(text_b.as_py(), shingle_words)
                other = shingle_set(text_a.as_py(), shingle_words)
                both = overlap(other, centre)
                keep.append(100 * both >= percent * (len(other) + len(centre) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs.join(bodies.select(F.col("text_key").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(bodies.select(F.col("text_key").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a binary, b binary")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=4).select(
        "doc_id", "n_shingles", "component_id", "kept")
