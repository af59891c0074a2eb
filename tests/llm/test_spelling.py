"""Spelling variants against all pairs of words, on made-up words."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm import spelling

COLUMNS = "doc_id long, text string, word string, n long, other string"


def one_letter_away(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_all_pairs(texts):
    lower = lambda run: "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_letter_away(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    expected = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return expected


@pytest.fixture(scope="module")
def texts():
    rng, words = random.Random(2), []
    for _ in range(60):
        word = "".join(rng.choice("abéÉz") for _ in range(rng.choice([4, 5, 6, 9, 80])))
        for n in (40, 18, 8, 3, 3, 2):  # each variant is derived from the one before
            words += [word] * n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", word[at] * 2, rng.choice("abéz") + word[at], rng.choice("abéÿ")]) + word[at + 1:]
    rng.shuffle(words)
    rows = [rng.choice([" ", ", ", "-", "1", "\n"]).join(words[k:k + 40]) for k in range(0, len(words), 40)]
    return rows + rows[:4] + [None, "", " \t", "WORDS Words words wordss Wordß", "x" * 3000, "X" * 3000, "x" * 3000]


@pytest.mark.parametrize("most_blocks", [spelling.MAX_BLOCKS, 7])
def test_variants_match_all_pairs(spark, texts, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", most_blocks)
    monkeypatch.setattr(spelling, "STRETCH_CHARS", 50)
    expected = by_all_pairs(texts)
    assert any(row[1] != row[2] and row[1] for row in expected)
    docs = spark.createDataFrame([(k % 50, text, "x", 1, "y") for k, text in enumerate(texts)], COLUMNS)
    assert {tuple(row) for row in spelling.spelling_variants(docs).collect()} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.count() == 0


def test_only_letters_of_equally_long_words_are_tried(spark):
    long = "é" * spelling.LONGEST
    words = spark.createDataFrame([("abcab", 3), ("abcaé", 4), ("zzzzzz", 5), (long, 3), (long + "ÿ", 3)], "word string, n long")
    letters = {size: {chr(letter) for letter in found} for size, found in spelling._letters_by_length(words).items()}
    assert letters == {5: set("abcé"), 6: {"z"}, spelling.LONGEST: set("éÿ")}
    assert {(r.word, r.other) for r in spelling.near_words(words).collect()} == {
        ("abcab", "abcaé"), ("abcaé", "abcab"), (long, long + "ÿ"), (long + "ÿ", long)}
