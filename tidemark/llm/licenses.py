"""Finding licence notices with a trained paragraph classifier.

Multinomial logistic regression on hashed words and word pairs tells licence
families from ordinary text. It learns from short notices, varied at random, and
from a bounded sample of the corpus as the unknown class. The least probability
that a family needs is set on held-out text of that class, so that one stretch in
a hundred passes by mistake. A known notice of the predicted family must then
confirm and place it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.words import overlap, shingles, word_hashes

ship_by_value(__name__)

FEATURES = 1 << 14
STRETCH = 40  # words in which a notice must lie
UNKNOWN = "unknown"

# Short notices by which works name their licence, by family.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation."],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License."],
    "bsd": ["Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met."],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "cc": ["Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc0": ["Licensed under CC0 1.0 Universal.",
            "To the extent possible under law, the author has dedicated all copyright and related and neighboring "
            "rights to this software to the public domain worldwide."],
    "epl": ["Licensed under the Eclipse Public License, version 2.0.",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0 which is available at"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation."],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the "
             "authors be held liable for any damages arising from the use of this software."],
}

# Ordinary sentences that share words with notices.
LOOKALIKES = [
    "She got her driving license last week.", "The film was released under a new title.",
    "This work is hard but free of charge.", "The general public may visit the garden.",
    "The version of the story told here is under review.", "He studied at MIT for four years.",
    "Permission to enter was granted by the owner.", "The apache helicopter landed at noon.",
]


def features(text: str | bytes | None) -> np.ndarray:
    """Feature numbers of all words and word pairs, repeats included."""
    words = word_hashes(text)
    return (np.concatenate([words, shingles(words, 2)]) % np.uint64(FEATURES)).astype(np.int64)


def _varied(notice: str, filler: list[str], rng: random.Random) -> str:
    """A notice as found in the wild: a word may be missing, other words may surround it."""
    words = notice.split()
    if len(words) > 6 and rng.random() < 0.5:
        del words[rng.randrange(len(words))]
    around = [rng.choice(filler) for _ in range(rng.choice([0, 0, 2, 6]))] if filler else []
    cut = rng.randint(0, len(around))
    return " ".join([*around[:cut], *words, *around[cut:]])


def train(docs: DataFrame, sample: int = 2000, seed: int = 7) -> tuple[list[str], np.ndarray, np.ndarray, float]:
    """Class names, weights, intercepts and the least probability of a family.

    ``sample`` bounds the stretches of ``STRETCH`` words that stand for ordinary text.
    They come from anywhere in about twice as many documents; those that contain
    three words in a row of a notice are left out.
    """
    rng = random.Random(seed)
    notice_pairs = np.unique(np.concatenate([shingles(word_hashes(n), 3) for all_ in NOTICES.values() for n in all_]))
    place = lambda *columns: F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 32))
    # First a bound on the hash, so that no task sorts or sends more than its few rows.
    few = docs.where(place("doc_id", "text") < int(2 ** 33 * sample / max(docs.count(), 1)))
    words = few.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select(
        "doc_id", F.filter(F.split("line", r"[\x20\x09-\x0D]+"), lambda word: word != "").alias("words")).where("size(words) > 0")
    stretches = words.select("doc_id", "words", F.explode(F.expr(f"sequence(1, size(words), {STRETCH})")).alias("start")).select(
        "doc_id", F.array_join(F.slice("words", F.col("start"), STRETCH), " ").alias("text"))
    rows = stretches.orderBy(place("doc_id", "text"), "text").limit(sample).collect()
    plain = [row["text"] for row in rows
             if not overlap(np.unique(shingles(word_hashes(row["text"]), 3)), notice_pairs)]
    filler = [word for line in plain[:200] for word in line.split()]
    held, plain = plain[::3], [line for i, line in enumerate(plain) if i % 3] + LOOKALIKES * 5
    names = [UNKNOWN, *sorted(NOTICES)]
    examples = [(0.0, line) for line in plain] + [
        (float(names.index(family)), _varied(notice, filler, rng))
        for family, notices in NOTICES.items() for notice in notices for _ in range(60)]

    def vector(text):
        at, n = np.unique(features(text), return_counts=True)
        return Vectors.sparse(FEATURES, at, n / n.sum() ** 0.5)

    table = docs.sparkSession.createDataFrame(
        [(label, vector(text)) for label, text in examples],
        T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])).coalesce(2)
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, standardization=False).fit(table)
    weights, start = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    mistaken = [1 - probabilities(features(line), weights, start)[0] for line in held]
    return names, weights, start, float(np.quantile(mistaken, 0.99)) if mistaken else 0.5


def probabilities(found: np.ndarray, weights: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Probability of each class for a paragraph's feature numbers."""
    score = start + weights[:, found].sum(axis=1) / max(1, len(found)) ** 0.5
    score = np.exp(score - score.max())
    return score / score.sum()


def _confirmed(pairs: np.ndarray, stop: np.ndarray, near: np.ndarray, known: tuple, confirm: float) -> list[tuple]:
    """First and last word pair, number and match of the known notices in a text, best first, without overlaps.

    ``stop`` holds the end of each word's paragraph; a notice only counts pairs marked in its row of ``near``.
    """
    listed, member = known
    code = np.minimum(np.searchsorted(listed, pairs), len(listed) - 1)
    at = np.flatnonzero((listed[code] == pairs) & near.any(axis=0)[:len(pairs)] & (np.arange(len(pairs)) + 1 < stop[:len(pairs)]))
    options = []
    for number, size in enumerate(member.sum(axis=0)):
        places = at[member[code[at], number] & near[number, at]]
        ends = np.searchsorted(places, np.minimum(places + STRETCH, stop[places]))
        for i in np.flatnonzero(ends - np.arange(len(places)) >= confirm * size):
            distinct, first = np.unique(code[places[i:ends[i]]], return_index=True)
            if len(distinct) >= confirm * size:
                last = places[i + first.max()]
                options.append((-len(distinct) / size, -size, last - places[i], places[i], last, number))
    taken, found = np.zeros(len(pairs), bool), []
    for match, _, _, start, last, number in sorted(options):
        if not taken[start:last + 1].any():
            taken[start:last + 1] = True
            found.append((start, last, number, -match))
    return found


def scan(docs: DataFrame, confirm: float = 0.6) -> DataFrame:
    """Licence notices in each document, paragraph by paragraph.

    A paragraph is a run of lines with a word, so a notice may be wrapped. Returns
    ``doc_id``, ``n_paragraphs`` and ``notices``: number of the line on which the
    notice starts (from 0), ``family``, ``probability`` and ``match``, the share of the
    nearest known notice's word pairs found there (``confirm`` or more); the classifier
    must predict the family of that notice nearby. Paragraphs are judged in overlapping stretches of 10, 20 and 40 words. Null and empty texts have
    none. One row per input row.
    """
    names, weights, start, least = train(docs)
    spec = docs.sparkSession.sparkContext.broadcast((np.ascontiguousarray(weights.T), start))
    family = [name for name, notices in NOTICES.items() for _ in notices]
    class_of = np.array([names.index(name) for name in family])
    sets = [np.unique(shingles(word_hashes(n), 2)) for notices in NOTICES.values() for n in notices]
    listed = np.unique(np.concatenate(sets))
    known = listed, np.stack([np.isin(listed, x) for x in sets], axis=1)
    kind = "doc_id long, n_paragraphs long, notices array<struct<line: int, family: string, probability: double, match: double>>"

    def notices_of(text: str) -> tuple[int, list[dict]]:
        weight, intercept = spec.value
        raw = text.encode("utf-8", "replace")
        words = word_hashes(raw)
        if not len(words):
            return 0, []
        pairs = shingles(words, 2)[:len(words) - 1]
        size = np.array([len(line.split()) for line in raw.split(b"\n")])
        ends = np.cumsum(size)
        last = np.flatnonzero((size > 0) & (np.append(size[1:], 0) == 0))  # last line of each paragraph
        stop = np.repeat(ends[last], np.diff(ends[last], prepend=0))
        lines = (ends - size)[size > 0]
        begin, end = [lines], [np.minimum(ends[size > 0], lines + STRETCH)]
        for width in (STRETCH // 4, STRETCH // 2, STRETCH):
            begin.append(np.union1d(np.arange(0, len(words), width // 2), lines))
            end.append(np.minimum(begin[-1] + width, stop[begin[-1]]))
        begin, end = np.concatenate(begin), np.concatenate(end)
        sums = [np.concatenate([np.zeros((1, len(intercept))), weight[(x % np.uint64(FEATURES)).astype(np.int64)].cumsum(axis=0)])
                for x in (words, pairs)]
        score = (sums[0][end] - sums[0][begin] + sums[1][end - 1] - sums[1][begin]) / np.sqrt(
            2 * (end - begin) - 1)[:, None] + intercept
        score = np.exp(score - score.max(axis=1, keepdims=True))
        probability = 1 - score[:, 0] / score.sum(axis=1)
        likely = np.flatnonzero(probability >= least)
        near = np.zeros((len(family), len(words)), bool)
        for at, predicted in zip(likely, 1 + score[likely, 1:].argmax(axis=1)):
            near[class_of == predicted, max(0, begin[at] - STRETCH):end[at] + STRETCH] = True
        found = _confirmed(pairs, stop, near, known, confirm) if len(likely) else []
        return len(last), [
            {"line": int(np.searchsorted(ends, first, side="right")), "family": family[number],
             "probability": float(probability[(begin <= final + 1) & (end > first)].max()), "match": float(match)}
            for first, final, number, match in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [notices_of(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([notices for _, notices in found], pa.list_(pa.struct(
                     [("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                      ("match", pa.float64())])))], ["doc_id", "n_paragraphs", "notices"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
