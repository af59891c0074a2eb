"""SimHash fingerprints and groups against plain definitions, on small made-up documents."""

import random

import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash

COLUMNS = "doc_id long, text string, simhash string, component long, node string"


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(marks):
    group = {mark: mark for mark in marks}
    ordered = sorted(group)
    for k, a in enumerate(ordered):
        for b in ordered[:k]:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {mark: new if g == old else g for mark, g in group.items()}
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for n in range(40):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 2, 3, 60, 400]))]
        for _ in range(4):
            rows.append((1000 - len(rows), " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = "É"
    rows += rows[:5] + [(3, None), (4, ""), (5, " \t\n"), (None, rows[0][1]), (None, "alone without an id"),
                        (6, "Upper Case Words"), (7, "upper case words"), (8, "long " * 300_000)]
    marks = [plain_fingerprint(text) for _, text in rows[:-1]] + [plain_fingerprint("long long long")]
    group = smallest_reachable(marks)
    assert len(set(group.values())) < len(set(marks))
    ids = {}
    for (doc_id, _), mark in zip(rows, marks):
        if doc_id is not None:
            ids[group[mark]] = min(doc_id, ids.get(group[mark], doc_id))
    expected = [(doc_id, mark, ids.get(group[mark])) for (doc_id, _), mark in zip(rows, marks)]
    docs = spark.createDataFrame([(i, text, "x", 0, "y") for i, text in rows], COLUMNS)
    got = [(r.doc_id, r.simhash % 2 ** 64, r.component_id) for r in simhash.simhash_groups(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_crowded_blocks_keep_every_link(spark):
    """Thousands of fingerprints that agree on most blocks, some near each other and some not."""
    rng = random.Random(1)
    marks = {rng.getrandbits(16) for _ in range(800)} | {rng.getrandbits(11) << 52 for _ in range(300)}
    marks |= {rng.getrandbits(63) for _ in range(200)}
    links = simhash.near_pairs(spark.createDataFrame([(m,) for m in marks], "simhash long"))
    pairs = [(r.a, r.b) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
    group = {mark: mark for mark in marks}
    for a, b in pairs:
        if group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {mark: new if g == old else g for mark, g in group.items()}
    assert group == smallest_reachable(marks)


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "Some words\nof  a longer text that fills many stretches éé " * 3
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "STRETCH_BYTES", 5)
    assert simhash.fingerprint(text.encode()) == whole
    assert whole % 2 ** 64 == plain_fingerprint(text)
    for short in ("one", "one two", " one  two ", "a b c", "a b c d"):
        monkeypatch.setattr(simhash, "STRETCH_BYTES", 1)
        assert simhash.fingerprint(short.encode()) % 2 ** 64 == plain_fingerprint(short), short


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert simhash.simhash_groups(docs).count() == 0
    assert simhash.simhash_groups(docs).where(F.col("doc_id").isNull()).columns == ["doc_id", "simhash", "component_id"]
