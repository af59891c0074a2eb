"""Document fingerprints from closed syncmers.

A window of ``K`` characters is an anchor if the smallest of its inner runs of
``S`` characters is the first or the last one. That depends on the window alone,
never on its surroundings, so two texts that share a passage share its anchors.
A fingerprint keeps the anchors with the smallest hashes, each with its place.
Comparing two fingerprints matches anchors by hash and then by place: anchors
count as common if they follow each other in the same order in both texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.words import mix

ship_by_value(__name__)

K, S = 24, 12
KEPT = 128
STRETCH = 1 << 15  # windows of a text that are hashed at a time
SLICE = 256        # rows whose texts are Python strings at a time


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places (in characters) of all anchors; a text under ``K`` characters is one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return codes, np.empty(0, np.int64)
    if len(codes) < K:
        return mix(np.array([_runs(codes, len(codes))[0]], np.uint64)), np.zeros(1, np.int64)
    inner = mix(_runs(codes, S))
    n, lowest, size = len(codes) - K + 1, inner, 1
    while size <= K - S:  # smallest of K - S + 1 neighbours, by windows of doubling size
        step = min(size, K - S + 1 - size)
        lowest, size = np.minimum(lowest[:len(lowest) - step], lowest[step:]), size + step
    at = np.flatnonzero((lowest == inner[:n]) | (lowest == inner[K - S:K - S + n]))
    # K is twice S, so the two halves' hashes stand for the whole window.
    return mix(mix(inner[at]) + inner[at + S]), at


def _runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of ``length`` characters, put together from runs of doubling size."""
    power, size, found, have = codes + np.uint64(1), 1, None, 0
    join = lambda x, y, gap: x[:len(y) - gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) + y[gap:]
    while size <= length:
        if length & size:
            found, have = (power, size) if found is None else (join(found, power, have), have + size)
        if 2 * size <= length:
            power = join(power, power, size)
        size *= 2
    return found


def fingerprint_of(text: str | None) -> str:
    """Anchors as ``hash.place`` in hexadecimal, smallest hash first; empty for an empty text."""
    text = text or ""
    hashes, places = np.empty(0, np.uint64), np.empty(0, np.int64)
    for start in range(0, max(len(text) - K + 1, 1), STRETCH):
        found, at = syncmers(text[start:start + STRETCH + K - 1])
        hashes, first = np.unique(np.concatenate([hashes, found]), return_index=True)
        hashes, places = hashes[:KEPT], np.concatenate([places, at + start])[first[:KEPT]]
    return " ".join(f"{h:016x}.{p:x}" for h, p in zip(hashes.tolist(), places.tolist()))


def likeness_of(a: str, b: str) -> float:
    """Estimated share of anchors that two texts have in common, in the same order (0 to 1).

    Equal fingerprints give 1, also two empty ones; an empty and a filled one 0.
    """
    if a == b:
        return 1.0
    x, y = (dict((h, int(p, 16)) for h, p in (item.split(".") for item in f.split())) for f in (a, b))
    if not x or not y:
        return 0.0
    low = sorted(x.keys() | y.keys())[:KEPT]
    ends = []  # least last place of an increasing run of 1, 2, ... anchors
    for _, place in sorted((x[h], y[h]) for h in low if h in x and h in y):
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends) / len(low)


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``texts`` maps a column to its fingerprint's name.

    Null counts as empty; all other columns stay. Texts become Python strings a few
    rows at a time, and a text that comes again within these is hashed once.
    """
    others = [c for c in docs.columns if c not in texts and c not in texts.values()]
    rows = docs.select(*others, *texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch, known = whole.slice(start, SLICE), {}
                found = []
                for column in batch.columns[len(others):]:
                    values = column.to_pylist()
                    for text in values:
                        if text not in known:
                            known[text] = fingerprint_of(text)
                    found.append(pa.array([known[text] for text in values], pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], *found], [*others, *texts.values()])

    return rows.mapInArrow(run, docs.select(*others, *(F.lit("").alias(name) for name in texts.values())).schema)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of each pair of fingerprints."""
    return pd.Series([likeness_of(x or "", y or "") for x, y in zip(a, b)], dtype=float)
