"""Candidates of an exact set-similarity self-join (Jaccard), without comparing all pairs.

Items of a set are ordered by rarity over all sets. Two sets that are similar
enough share an item among their first, rarest ones (the prefix). Sets that meet
on such an item must also fit in size, must have enough items left behind the
shared place, and may differ in few bits of a parity sketch. All four
tests are exact bounds: a similar pair always passes.

Rarity comes from counters in a fixed number of slots, so its table has one size
whatever the input; items that share a slot still have one common order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.session import work_dir
from tidemark.sources.tables import stored_by_key

ship_by_value(__name__)

SLOTS = 1 << 18
# From so many items on, 64 bits say little about a set, and it gets 128 more.
LONG_SET = 96
BITS = ("sketch", "bits_1", "bits_2")
# Sets that share an item with no more than so many are tested against each other before they are stored.
FEW = 1000


def rarity(rows: DataFrame, items_of: Callable) -> np.ndarray:
    """How many items fall in each slot.

    ``items_of`` gives all items (64-bit hashes) behind a list of ``text`` values.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                items = items_of(batch["text"].slice(start, 500).to_pylist())
                total += np.bincount(slot(items), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = rows.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toPandas()
    out = np.zeros(SLOTS, np.int64)
    out[found["slot"]] = found["n"]
    return out


def slot(items: np.ndarray) -> np.ndarray:
    """The counter of each item."""
    return (items & np.uint64(SLOTS - 1)).astype(np.int64)


def rarest_first(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places of the items in ascending order of rarity, the order that all sets share."""
    return np.lexsort((items, counts[slot(items)]))


def described(owner: np.ndarray, items: np.ndarray, n_sets: int, percent: int) -> tuple:
    """``n``, ``sketch`` and ``prefix`` of many sets at once.

    ``owner`` (ascending) tells the set of each of the distinct ``items``, which
    come in the order of :func:`rarest_first` within their set. The
    prefix holds the rarest items, enough to meet every set that is ``percent`` %
    similar. In the sketch, an item that only one set has changes one bit at most.
    """
    size = np.bincount(owner, minlength=n_sets)
    begin = np.cumsum(size) - size
    bits = np.left_shift(np.uint64(1), (items >> np.uint64(20)) & np.uint64(63))
    sketches = np.zeros(n_sets, np.uint64)
    sketches[size > 0] = np.bitwise_xor.reduceat(bits, begin[size > 0]) if len(items) else 0
    length = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
    taken = np.arange(len(items)) - begin[owner] < length[owner]
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    return (pa.array(size.astype(np.int32)), pa.array(sketches.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(items[taken].view(np.int64))))


def more_bits(owner: np.ndarray, items: np.ndarray, n_sets: int) -> list[pa.Array]:
    """``bits_1`` and ``bits_2`` of many sets, given as in :func:`described`; null for sets below ``LONG_SET``.

    They split the bits of ``sketch`` in three: what it holds beyond these two is the third part.
    """
    size = np.bincount(owner, minlength=n_sets)
    begin = (np.cumsum(size) - size)[size > 0]
    bits, part = np.left_shift(np.uint64(1), (items >> np.uint64(20)) & np.uint64(63)), (items >> np.uint64(26)) % np.uint64(3)
    found = []
    for k in (1, 2):
        sketches = np.zeros(n_sets, np.uint64)
        sketches[size > 0] = np.bitwise_xor.reduceat(np.where(part == k, bits, np.uint64(0)), begin) if len(items) else 0
        found.append(pa.array(sketches.view(np.int64), mask=size < LONG_SET))
    return found


def _places(sets: DataFrame) -> DataFrame:
    return sets.select("id", "n", "sketch", F.posexplode("prefix").alias("place", "item"))


def _fits(percent: int) -> Column:
    """Whether the sets ``l`` and ``r``, which meet on an item, can be similar enough."""
    both = F.col("l.n") + F.col("r.n")
    # Whole numbers only: very many pairs are tested. ``share`` is 100 + percent times the words they must share.
    share = percent * both
    return ((100 * F.col("l.n") >= percent * F.col("r.n")) & (100 * F.col("r.n") >= percent * F.col("l.n"))
            & ((100 + percent) * F.bit_count(F.col("l.sketch").bitwiseXOR(F.col("r.sketch"))) <= (100 + percent) * both - 2 * share)
            & ((100 + percent) * (F.col("l.n") - F.col("l.place")) >= share)
            & ((100 + percent) * (F.col("r.n") - F.col("r.place")) >= share))


def _long_sets_fit(percent: int) -> Column:
    """Whether ``l`` and ``r`` differ in few enough of all 192 bits; true if one of them has 64 only."""
    apart = [F.col(f"l.{c}").bitwiseXOR(F.col(f"r.{c}")) for c in ("bits_1", "bits_2", "sketch")]
    apart[2] = apart[2].bitwiseXOR(apart[0]).bitwiseXOR(apart[1])
    both = F.col("l.n") + F.col("r.n")
    return F.coalesce((100 + percent) * (F.bit_count(apart[0]) + F.bit_count(apart[1]) + F.bit_count(apart[2]))
                      <= (100 - percent) * both, F.lit(True))


def candidates(sets: DataFrame, percent: int, of: DataFrame | None = None) -> DataFrame:
    """Pairs of ``sets`` rows that may be similar, as columns ``a`` and ``b``.

    ``sets`` has ``id`` (unique, comparable), ``n`` (size), ``sketch`` and
    ``prefix``. ``a`` is the larger id, taken from ``of`` if that is given. A pair
    may come more than once.
    """
    left, right = _places(sets if of is None else of).alias("l"), _places(sets).alias("r")
    return left.join(right, (F.col("l.item") == F.col("r.item")) & (F.col("l.id") > F.col("r.id")) & _fits(percent)
                     ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def _fits_another(rows: pa.RecordBatch, percent: int) -> np.ndarray:
    """Which of ``rows`` meet another on their item and pass the tests of :func:`_fits` and :func:`_long_sets_fit` with it."""
    item, n, place = (rows[c].to_numpy().astype(np.int64) for c in ("item", "n", "place"))
    # By item and size, the sets that a set can be similar to follow it without a gap.
    key = (item << 32) | n
    order = np.argsort(key)
    key, n, left = key[order], n[order], (100 + percent) * (n - place)[order]
    follow = np.searchsorted(key, key - n + 100 * n // percent, "right") - np.arange(len(key)) - 1
    long_set = rows["bits_1"].is_valid().to_numpy(zero_copy_only=False)[order]
    bits = [rows[c].fill_null(0).to_numpy().view(np.uint64)[order] for c in ("bits_1", "bits_2", "sketch")]
    found = np.zeros(len(key), bool)
    for start in range(0, len(key), 1000):
        many = follow[start:start + 1000]
        one = np.repeat(np.arange(start, start + len(many)), many)
        other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(many) - many, many)
        fits = np.minimum(left[one], left[other]) >= percent * (n[one] + n[other])
        one, other = one[fits], other[fits]
        first, second, whole = (b[one] ^ b[other] for b in bits)
        both_long = long_set[one] & long_set[other]
        first[~both_long], second[~both_long] = 0, 0
        apart = sum(np.bitwise_count(x).astype(np.int64) for x in (first, second, whole ^ first ^ second))
        fits = (100 + percent) * apart <= (100 - percent) * (n[one] + n[other])
        found[one[fits]] = found[other[fits]] = True
    out = np.empty(len(key), bool)
    out[order] = found
    return out


def _without_lone(places: DataFrame, percent: int) -> DataFrame:
    """``places``, which come sorted by ``item``, without those that fit no other on their item.

    Items of more than ``FEW`` sets keep all their places, so a task holds few rows at a time.
    """
    few = FEW

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, passed_on = [], None
        for batch in chain(batches, [None]):
            parts = waiting + ([] if batch is None else [batch])
            if not sum(part.num_rows for part in parts):
                continue
            rows = pa.concat_batches(parts)
            item = rows["item"].to_numpy()
            begin = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]]))
            size = np.diff(begin, append=len(item))
            many = (size > few) | (item[begin] == passed_on)
            # The last item may go on in the next batch. If it has many sets already, its rows need not wait.
            end = len(item) if many[-1] or batch is None else begin[-1]
            waiting, passed_on = [rows.slice(end)], item[-1] if many[-1] else None
            rows, keep = rows.slice(0, end), np.repeat(many, size)[:end]
            tested = np.flatnonzero(~keep & (np.repeat(size, size)[:end] > 1))
            keep[tested] = _fits_another(rows.take(pa.array(tested)), percent)
            yield rows.filter(pa.array(keep))

    return places.mapInArrow(sift, places.schema)


class Places:
    """The prefixes of many sets, stored once in buckets by item, for several joins on them.

    ``sets`` has the columns of ``id_columns`` (unique together, comparable), ``n``,
    ``sketch``, ``bits_1``, ``bits_2``, ``prefix`` and ``copies``. Both joins then find equal items where they lie.
    Most places fit no other and are dropped before they are stored.
    """

    def __init__(self, sets: DataFrame, id_columns: Sequence[str], percent: int):
        spark = sets.sparkSession
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        places = sets.select(*id_columns, "n", *BITS, "copies", F.posexplode("prefix").alias("place", "item"))
        met = _without_lone(places.repartition(buckets, "item").sortWithinPartitions("item"), percent)
        # The rows lie in the right partitions already, but Spark cannot tell after a Python step.
        self.rows = stored_by_key(met, "item", buckets, work_dir(spark, "set-places"), in_order=True)
        self.id_columns, self.percent = list(id_columns), percent

    def _joined(self, left: DataFrame, right: DataFrame) -> DataFrame:
        one, other = (F.struct(*[F.col(f"{side}.{c}").alias(c) for c in self.id_columns]) for side in "lr")
        later = F.lit(False)
        for c in reversed(self.id_columns):
            later = (F.col(f"l.{c}") > F.col(f"r.{c}")) | ((F.col(f"l.{c}") == F.col(f"r.{c}")) & later)
        return left.alias("l").join(right.alias("r"), (F.col("l.item") == F.col("r.item")) & _fits(
            self.percent) & _long_sets_fit(self.percent) & later).select(one.alias("a"), other.alias("b"))

    def hub_pairs(self) -> DataFrame:
        """Pairs that may be similar, each item only pairing its most frequent set with later ones.

        One pair per place in a prefix at most, so a large group of variants of one
        set stays linear. ``a`` is the larger id.
        """
        fields = ["copies", *self.id_columns, "n", *BITS, "place"]
        hubs = self.rows.groupBy("item").agg(F.max(F.struct(*fields)).alias("hub"), F.count("*").alias("sets")).where(
            "sets > 1").select("item", "hub.*")
        return self._joined(self.rows, hubs)

    def other_pairs(self, done: DataFrame) -> DataFrame:
        """All pairs that may be similar whose larger id ``a`` is not in ``done``."""
        return self._joined(self.rows.join(done, self.id_columns, "left_anti"), self.rows)
