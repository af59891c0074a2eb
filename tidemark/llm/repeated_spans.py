"""Cutting every passage that repeats earlier text, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier
(in a document with a smaller id, or further up in the same one). Strings never
cross documents and are judged on the input.

A full suffix array would sort one suffix per byte. Here only anchors are sorted:
each string of ``LENGTH`` bytes is represented by its inner run of ``K`` bytes
with the smallest hash, and neighbouring strings mostly share one, so there is an
anchor for about every 35 bytes. Spark's sort, which spills to disk, brings equal
anchors together with what surrounds them:

* an anchor whose whole surroundings came earlier makes all its strings repeats;
* an anchor seen with different surroundings marks the edge of a repeat. Its
  strings are compared again in stretches of up to ``STRETCH``, and where these
  differ too, one by one;
* every other string is unique.

Equal strings always choose the same anchor and the same stretch, so nothing is
missed. Repeats within one batch are settled inside the task, so a passage found
in a third of all documents sends one row per batch, not one per document, to its
sort partition. Texts travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.steps import written
from tidemark.llm.words import mix

ship_by_value(__name__)

LENGTH = 100
K = 36
STRETCH = 8
# One row per run of neighbouring strings. From the top, ``place`` holds the document's tie (24 bits),
# the first string's start (32), how many strings follow (7) and whether they are known repeats (1).
PLACES = "key long, around long, id long, place long"


def run_hashes(raw: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each length a 64-bit hash of every run of that many bytes."""
    power, size = mix(raw.astype(np.uint64) + np.uint64(1)), 1
    found = {n: (np.empty(0, np.uint64), 0) for n in lengths}
    while size <= max(lengths):
        for n in lengths:
            if n & size:
                found[n] = (power, size) if not found[n][1] else (
                    _joined(found[n][0], power, found[n][1], n_after=size), found[n][1] + size)
        power, size = _joined(power, power, size, n_after=size), 2 * size
    return [found[n][0] for n in lengths]


def _joined(first: np.ndarray, second: np.ndarray, shift: int, n_after: int) -> np.ndarray:
    """Hashes of runs made of a run in ``first`` and the one in ``second`` that follows it."""
    n = max(0, min(len(first), len(second) - shift))
    left = first[:n] * np.uint64(0x9E3779B97F4A7C15 + 2 * n_after)
    return (left ^ (left >> np.uint64(29))) + second[shift:shift + n]


def _surroundings(strings: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of all bytes under the strings from first to last, and of where ``at`` lies in them."""
    inside = ((at - first) * 128 + last - first).astype(np.uint64)
    return mix(mix(strings[first] + inside) + strings[last])


def anchors(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """``key``, ``around``, ``start``, ``last`` of each anchor: strings from start to last share it."""
    runs, strings = run_hashes(raw, [K, LENGTH])
    low, at, size, reach = mix(runs), np.arange(len(runs)), 1, LENGTH - K + 1
    while size < reach:  # leftmost smallest run in windows of doubling size
        step = min(size, reach - size)
        n = len(low) - step
        later = low[step:] < low[:n]
        low, at = np.where(later, low[step:], low[:n]), np.where(later, at[step:], at[:n])
        size += step
    start = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(start[1:], len(at)) - 1
    return low[start], _surroundings(strings, start, last, at[start]), start, last


def _strings_of(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of every string in the places, and the index of its place."""
    start, count = (places >> 8) & 0xFFFFFFFF, ((places >> 1) & 127) + 1
    place = np.repeat(np.arange(len(places)), count)
    return start[place] + np.arange(len(place)) - (np.cumsum(count) - count)[place], place


def stretches(raw: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like :func:`anchors`, for stretches of the strings in ``places``, cut at fixed distances from the anchor.

    All strings of a stretch share an inner run of ``LENGTH - STRETCH + 1`` bytes, which is its key.
    """
    runs, cores, strings = run_hashes(raw, [K, LENGTH - STRETCH + 1, LENGTH])
    low, start = mix(runs), (places >> 8) & 0xFFFFFFFF
    window = np.arange(LENGTH - K + 1)
    anchor = np.concatenate([part + low[part[:, None] + window].argmin(1)
                             for part in np.array_split(start, len(start) // 50_000 + 1)])
    string, place = _strings_of(places)
    cell = (anchor[place] - string) // STRETCH
    first = np.flatnonzero((np.diff(cell, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    last = np.append(first[1:], len(string)) - 1
    at, cell = anchor[place[first]], cell[first]
    key = mix(cores[at - cell * STRETCH] + cell.astype(np.uint64))
    return key, _surroundings(strings, string[first], string[last], at), string[first], string[last]


def single_strings(raw: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like :func:`anchors`, for each string in ``places`` by itself."""
    at = np.unique(_strings_of(places)[0])
    key = run_hashes(raw, [LENGTH])[0][at]
    return key, key, at, at


def _bytes(text) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _unpacked(text) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(text.as_buffer()), np.uint8)


def _identity() -> tuple[Column, Column]:
    """Order of documents: by id (null last), equal ids by a hash of the text."""
    return (F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("id"),
            F.shiftright(F.hash("text"), 8).alias("tie"))


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``id``, ``tie`` and the compressed ``text`` (null: empty) of each document."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            texts = pa.array([packer.compress(text.as_buffer() or b"") for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["id"], batch["tie"], texts],
                                             ["doc_id", "id", "tie", "text"])

    return docs.select(F.col("doc_id").cast("long"), *_identity(), "text").mapInArrow(
        pack, "doc_id long, id long not null, tie int not null, text binary")


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of ``PLACES``; what repeats an earlier row of this batch is known and dealt anywhere."""
    key, around, id_, place = columns
    order = np.lexsort((place, id_, around))
    same = np.diff(around[order], prepend=~around[order[:1]]) == 0
    group = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    first, known = order[group], np.zeros(len(order), bool)
    known[order] = (id_[order] != id_[first]) | (place[order] != place[first])
    around = np.where(key == around, np.uint64(0), around)  # single strings have no surroundings to send
    key = np.where(known, mix(key + id_.view(np.uint64) + place.view(np.uint64)), key)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(around.view(np.int64)), pa.array(id_), pa.array(place | known)],
        ["key", "around", "id", "place"])


def _gathered(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Batches of about a million rows from the rows of single documents."""
    held, size = [], 0
    for id_, tie, (key, around, start, last) in found:
        if len(key):
            held.append((key, around, np.full(len(key), id_), (tie << 40) + (start << 8) + ((last - start) << 1)))
            size += len(key)
        if size >= 1_000_000:
            yield _batch([np.concatenate(column) for column in zip(*held)])
            held, size = [], 0
    if held:
        yield _batch([np.concatenate(column) for column in zip(*held)])


def _settled(places: DataFrame) -> DataFrame:
    """``id`` and ``place`` of known repeats, and of places whose key has different surroundings."""
    here = F.struct("id", F.shiftright("place", 1))
    first = F.first(here).over(Window.partitionBy("key", "around").orderBy("id", "place"))
    alike = Window.partitionBy("key")
    edge = F.min("around").over(alike) != F.max("around").over(alike)
    return places.select("id", "place", edge.alias("edge"), (here != first).alias("late")).select(
        "id", F.when(F.col("late"), F.col("place").bitwiseOR(F.lit(1))).otherwise(F.col("place")).alias("place"),
        "edge").where("edge or place & 1 = 1").select("id", "place")


def _by_document(places: DataFrame, known: bool) -> DataFrame:
    """``id``, ``tie`` and the ``places`` of each document that are known repeats, or are not."""
    return places.where(F.col("place").bitwiseAND(F.lit(1)) == int(known)).groupBy(
        "id", F.shiftright("place", 40).cast("int").alias("tie")).agg(F.collect_set("place").alias("places"))


def _compared(texts: DataFrame, settled: DataFrame, describe) -> DataFrame:
    """The places still open in ``settled``, described anew from the texts and settled."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gathered((id_, tie, describe(_unpacked(text), places.values.to_numpy()))
                         for batch in batches for id_, tie, text, places in zip(
                             batch["id"].to_pylist(), batch["tie"].to_pylist(), batch["text"], batch["places"]))

    return _settled(texts.join(_by_document(settled, known=False), ["id", "tie"]).select(
        "doc_id", "id", "tie", "text", "places").mapInArrow(find, PLACES))


def repeated_places(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``id``, ``tie`` and the repeated ``places`` of each document; they may overlap.

    Documents without a repeat have no row. Repeated rows count as one document.
    Texts under ``LENGTH`` bytes have no repeats. ``texts`` holds the same
    documents as :func:`_packed` returns them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gathered((id_, tie, anchors(_bytes(text))) for batch in batches for id_, tie, text in zip(
            batch["id"].to_pylist(), batch["tie"].to_pylist(), batch["text"]))

    long_texts = docs.select(*_identity(), "text").where(F.octet_length("text") >= LENGTH)
    by_anchor = written(_settled(long_texts.mapInArrow(find, PLACES)), "anchors")
    by_stretch = _compared(texts, by_anchor, stretches)
    by_string = _compared(texts, by_stretch, single_strings)
    return _by_document(by_anchor.union(by_stretch).union(by_string), known=True)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document with its repeats cut: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    ``n_spans`` counts maximal removed runs; ``kept`` holds the remaining bytes,
    which may start or end inside a character. Null texts count as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, places in zip(batch["text"], batch["places"]):
                raw = _unpacked(text)
                change = np.zeros(len(raw) + 1, np.int64)
                if places.is_valid:
                    place = places.values.to_numpy()
                    start = (place >> 8) & 0xFFFFFFFF
                    np.add.at(change, start, 1)
                    np.add.at(change, start + ((place >> 1) & 127) + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes.append(len(raw))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(raw[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = _packed(docs)
    return texts.join(repeated_places(docs, texts), ["id", "tie"], "left").select(
        "doc_id", "id", "tie", "text", "places").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and the SHA-256 of what is left."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
