"""Mixing sources to target weights.

Each source gets a target number of words. Its documents, in a repeatable random
order, are cut into blocks; the target becomes a quota of blocks, counted over
repeated passes if the source is smaller than its target. A splitting tree deals
the quotas to output shards: each node halves its shards and draws, from a
multivariate hypergeometric distribution, how many blocks of each source go left.
So every block is dealt exactly once, and every shard looks like a random draw
from the whole mix. A shard finds its own quotas by walking from the root, with
no table of all shards anywhere. Documents are then shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.steps import written

ship_by_value(__name__)

WEIGHTS = (5.0, 2.0, 1.0)
LEAST_BLOCKS = 1024
LEAST_SHARDS = 16
# Blocks around the end of a source's last pass among which the best are chosen.
CHOICE = 64


def word_count() -> Column:
    """Words of ``text``; null texts have none."""
    parts = F.split(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+", -1)
    return F.size(F.filter(parts, lambda word: word != "")).cast("long")


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> list[float]:
    """Target of each source: its share of the total by weight, ``most`` times its size at most.

    ``weights`` repeat along the sources. What a full source can't take is
    shared among the others by weight, until none is above its limit.
    """
    size = np.array(sizes, float)
    weight = np.array([weights[i % len(weights)] for i in range(len(size))])
    target, is_open, left = np.zeros(len(size)), size > 0, size.sum()
    while is_open.any() and left > 0:
        share = np.where(is_open, left * weight / weight[is_open].sum(), 0)
        full = is_open & (share > most * size)
        if not full.any():
            return (target + share).tolist()
        target[full] = most * size[full]
        left -= target[full].sum()
        is_open &= ~full
    return target.tolist()


def plan_mix(docs: DataFrame, block_words: int = 1_000_000, shard_words: int = 100_000_000,
             seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Sized documents, sources with targets, moved blocks, and the blocks that each shard takes.

    The source table has one row per distinct source and passes through the
    driver with up to ``CHOICE`` + 1 blocks each, as a mix's list of sources does;
    everything else stays in Spark.
    """
    sized = written(docs.select(
        "doc_id", "source", word_count().alias("size"), _place(seed).alias("place")), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda row: (row["source"] is None, (row["source"] or "").encode("utf-8", "replace")))
    wanted = targets([row["n"] for row in found])
    table = pd.DataFrame({
        "_source": [row["source"] for row in found], "number": range(len(found)),
        "source_size": [row["n"] for row in found], "target": wanted,
        "n_blocks": [max(LEAST_BLOCKS, -(-row["n"] // block_words)) for row in found]})
    sources = docs.sparkSession.createDataFrame(
        list(table.itertuples(index=False, name=None)), "_source string, number long, source_size long, target double, n_blocks long")

    blocks = _placed(sized, sources).groupBy(
        "number", "n_blocks", "source_size", "target", "block").agg(
        F.sum("size").alias("words"))
    # A whole pass takes every block. The last pass takes blocks in order up to a few before
    # its end, and of the next ones those that bring it nearest to the target.
    order = Window.partitionBy("number").orderBy("block")
    rest = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    counted = blocks.where("source_size > 0 and words > 0").withColumns({
        "upto": F.sum("words").over(order), "n": F.row_number().over(order), "rest": rest})
    end = F.count_if(F.col("upto") <= F.col("rest")).over(Window.partitionBy("number"))
    around = counted.withColumn("at", F.col("n") - end).where(F.abs("at") <= CHOICE // 2).select(
        "number", "block", "words", "upto", "rest").collect()
    choice: dict[int, list] = {}
    for row in sorted(around):
        choice.setdefault(row["number"], []).append(row)
    partial, moved = {}, []
    for number, rows in choice.items():
        ids = [row["block"] for row in rows]
        chosen = nearest([row["words"] for row in rows], rows[0]["rest"] - rows[0]["upto"] + rows[0]["words"])
        partial[number] = ids[len(chosen) - 1] + 1 if chosen else ids[0]
        # The chosen blocks change places with those that come first, so a source's share stays one run.
        left = [k for k in range(len(ids)) if k not in chosen]
        moved += [(number, ids[k], slot) for k, slot in zip([*chosen, *left], ids)]
    quotas = [int(t // n) * b + partial.get(i, 0) if n else 0 for i, (t, n, b) in enumerate(
        zip(table["target"], table["source_size"], table["n_blocks"]))]
    slots = docs.sparkSession.createDataFrame(moved, "number long, block long, slot long")
    n_shards = max(LEAST_SHARDS, round(sum(wanted) / shard_words))
    return sized, sources, slots, deal(docs.sparkSession, quotas, n_shards, seed)


def nearest(sizes: list[int], wanted: float) -> list[int]:
    """Indexes of those ``sizes`` whose sum comes nearest to ``wanted``, in ascending order.

    Sums are told apart to a millionth of what is wanted, exactly below a million.
    """
    unit = max(1, int(wanted) >> 20)
    scaled = [size // unit for size in sizes]
    goal = max(0, round(wanted / unit))
    reached, useful = [1], (1 << 2 * goal + 1) - 1  # beyond twice the goal, nothing at all is nearer
    for size in scaled:  # bit s of entry k: some of the first k sizes add up to s
        reached.append(reached[-1] | (reached[-1] << size & useful if size <= 2 * goal else 0))
    above, below = reached[-1] >> goal, reached[-1] & ((1 << goal) - 1)
    sums = [goal + (above & -above).bit_length() - 1] * (above > 0) + [below.bit_length() - 1] * (below > 0)
    left, chosen = min(sums, key=lambda s: abs(s * unit - wanted)), []
    for k in reversed(range(len(scaled))):
        if not reached[k] >> left & 1:
            chosen.append(k)
            left -= scaled[k]
    return chosen[::-1]


def deal(spark: SparkSession, quotas: list[int], n_shards: int, seed: int) -> DataFrame:
    """``number``, ``first``, ``n``, ``shard``: the run of each source's blocks that a shard takes.

    The runs of one source are disjoint and cover its quota exactly.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                low, high = 0, n_shards
                have, first = np.array(quotas, np.int64), np.zeros(len(quotas), np.int64)
                while high - low > 1:
                    middle = (low + high) // 2
                    rng = np.random.default_rng([seed, low, high])
                    take = int(have.sum()) * (middle - low) // (high - low)
                    left = rng.multivariate_hypergeometric(have, take, method="marginals")
                    if shard < middle:
                        have, high = left, middle
                    else:
                        first, have, low = first + left, have - left, middle
                yield pd.DataFrame({"number": np.arange(len(quotas)), "first": first, "n": have,
                                    "shard": shard}).query("n > 0")

    return spark.range(n_shards).mapInPandas(walk, "number long, first long, n long, shard long")


def _place(seed: int) -> Column:
    """Where a document stands in its source's random order, from 0 to 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)) / F.lit(float(2 ** 53))


def _placed(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``place``), their source's figures and their ``block``."""
    return rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "block", F.least(F.floor(F.col("place") * F.col("n_blocks")), F.col("n_blocks") - 1))


def _with_shards(rows: DataFrame, sources: DataFrame, slots: DataFrame, dealt: DataFrame) -> DataFrame:
    """``rows`` and the ``shards`` that take each, one entry for each time."""
    turns = dealt.select("number", "shard", F.explode(
        F.sequence("first", F.col("first") + F.col("n") - 1)).alias("turn"))
    taken = turns.join(F.broadcast(sources.select("number", "n_blocks")), "number").groupBy(
        "number", (F.col("turn") % F.col("n_blocks")).alias("slot")).agg(F.collect_list("shard").alias("shards"))
    placed = _placed(rows, sources).join(F.broadcast(slots), ["number", "block"], "left").withColumn(
        "slot", F.coalesce("slot", "block"))
    return placed.join(taken, ["number", "slot"], "left")


def taken_words(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``taken`` (words taken, repeats counted), one row per input row.
    No document is taken more than three times. Sources come as near their target as
    the documents around the end of their last pass allow. Texts without words count nothing; a null
    source is a source of its own. The same input gives the same mix.
    """
    sized, sources, slots, dealt = plan_mix(docs)
    return _with_shards(sized, sources, slots, dealt).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.coalesce(F.array_size("shards"), F.lit(0))).cast("long").alias("taken"))


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: ``docs`` rows as often as the mix takes them, shuffled by shard.

    Rows without a word, null texts included, are taken like any others of their
    block; repeated rows are taken each; a null source is a source of its own. Columns
    are those of ``docs``, whatever their names. Each shard's rows lie together in random order.
    """
    _, sources, slots, dealt = plan_mix(docs, seed=seed)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "source", _place(seed).alias("place"))
    dealt_rows = _with_shards(rows, sources, slots, dealt).select(
        "_row", "place", F.posexplode("shards").alias("turn", "shard"))
    order = F.xxhash64(F.lit(seed), "shard", "turn", "place")
    return dealt_rows.withColumn("_order", order).repartition("shard", F.pmod("_order", F.lit(64))).sortWithinPartitions(
        "shard", "_order").select("_row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken of each."""
    return taken_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
