"""Duplicate operators against brute force, on small made-up documents with odd rows."""

import random

import pytest

from tidemark.llm import line_duplicates, near_duplicates, repeated_spans, set_join
from tidemark.llm.components import components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, bucket string, id string"


def table(spark, rows):
    """Documents with two extra columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, t, "en", "s", None if t is None else len(t), "x", "y") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def made_up():
    """Invented prose: originals, edited copies in chains, exact copies, odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    rows, n = [], 100
    for _ in range(12):
        words = [word() for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(6):
            rows.append((n, " ".join(words)))
            n -= 1
            words = list(words)
            words[rng.randrange(len(words))] = word()
    rows += rows[:3]  # repeated rows
    rows += [(200, rows[0][1]), (5, None), (6, ""), (7, " \n\t"), (None, rows[0][1]), (8, "One"), (9, "one"),
             (10, "very long " * 5000), (5, "another text under an id that is taken")]
    return rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_all_pairs(spark, made_up, size):
    sets = [shingles(t, size) for _, t in made_up]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expected = []
    for (doc_id, _), found, g in zip(made_up, sets, group):
        ids = [i for (i, _), h in zip(made_up, group) if h == g and i is not None]
        low = min(ids) if found and ids else doc_id
        expected.append((doc_id, len(found), low, doc_id is not None and doc_id == low))
    got = near_duplicates.near_duplicates(table(spark, made_up), size).drop("text_key", "group_key").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_one_document_of_each_group_stays(spark, made_up):
    docs = table(spark, made_up)
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    groups = near_duplicates.near_duplicates(docs).where("n_shingles > 0").select("group_key").distinct().count()
    assert kept.where("trim(translate(text, '\n\t', '')) != ''").count() == groups
    assert kept.where("doc_id in (6, 7)").count() == 2


def test_group_of_copies_that_only_the_original_links(spark):
    """Edited copies are too far from each other but near the original."""
    words = [f"w{i}" for i in range(200)]
    rows = [(50, " ".join(words))]
    for k in range(20):
        copy = list(words)
        for j in range(3):
            copy[k * 9 + j * 3] = f"new{k}-{j}"
        rows.append((k, " ".join(copy)))
    got = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert {row.component_id for row in got} == {0}


def test_removed_lines_match_all_pairs(spark, made_up):
    rows = [(i, None if t is None else t.replace(" a", "\na")) for i, t in made_up]
    lines = sorted({(-2 ** 63 if i is None else i, k, frozenset(line.encode().lower().split()))
                    for i, t in rows for k, line in enumerate((t or "").split("\n"))}, key=lambda x: x[:2])
    lines = [x for x in lines if x[2]]
    expected = {(i, k) for i, k, x in lines if any(
        100 * len(x & y) >= 80 * len(x | y) for j, m, y in lines if (j, m) < (i, k))}
    got = {(-2 ** 63 if r.doc_id is None else r.doc_id, r.line)
           for r in line_duplicates.repeated_lines(table(spark, rows)).collect()}
    assert got == expected


def test_cleaned_documents_keep_their_other_lines(spark):
    line = "this line has more than five words"
    docs = table(spark, [(1, f"first\n{line}"), (2, f"{line}\nsecond\n"), (3, None), (4, "")])
    cleaned = line_duplicates.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()} == {
        1: (f"first\n{line}", 6 + len(line)), 2: ("second\n", 7), 3: (None, None), 4: ("", 0)}


def test_repeated_bytes_match_all_strings(spark, made_up):
    passage = "ä passage that many documents share, " * 4
    rows = [(i, f"{t[:90]}{passage}{t[90:]}" if t and i and i % 3 == 0 else t) for i, t in made_up]
    rows = sorted({r for r in rows if r[0] not in (None, 5)}) + [(5, None), (300, "ab" * 300)]
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(raw[i:i + 100])
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected[doc_id] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_spans.without_repeats(table(spark, rows)).collect()}
    assert got == expected


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(1, 31)}, **{100 + i: 100 for i in range(1, 40)}}


def test_empty_tables(spark):
    docs = table(spark, [])
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert near_duplicates.keep_first(docs).count() == 0
    assert line_duplicates.without_repeated_lines(docs).count() == 0
    assert repeated_spans.without_repeats(docs).count() == 0


def test_short_texts_at_the_limit_keep_their_links(spark):
    """1,500 pairs of a text with five shingles and the same text without its last word: 4 of 5 shared."""
    rows = []
    for k in range(1500):
        words = [f"w{k}-{n}" for n in range(8)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:-1]))]
    got = near_duplicates.near_duplicates(table(spark, rows), 4).select("doc_id", "n_shingles", "component_id").collect()
    assert {r.n_shingles for r in got} == {4, 5}
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_a_text_with_very_many_removed_lines(spark):
    lines = [f"line number {k // 2 if k % 4 < 2 else k} of a long list" for k in range(60_000)]
    docs = table(spark, [(1, "\n".join(lines))])
    gone = {r.line for r in line_duplicates.repeated_lines(docs, 100).collect()}
    assert len(gone) > 10_000
    cleaned = line_duplicates.without_repeated_lines(docs, 100).first()
    assert cleaned.text == "\n".join(line for k, line in enumerate(lines) if k not in gone)


def test_lines_are_the_same_if_their_list_is_too_long_to_copy(spark, made_up, monkeypatch):
    rows = [(i, None if t is None else t.replace(" a", "\na")) for i, t in made_up]
    found = []
    for most in (line_duplicates.BROADCAST_BYTES, 0):
        monkeypatch.setattr(line_duplicates, "BROADCAST_BYTES", most)
        found.append(sorted(map(str, line_duplicates.repeated_lines(table(spark, rows)).collect())))
    assert found[0] == found[1] and found[0]


def test_long_lines_that_share_a_few_rare_words_are_not_compared(spark, monkeypatch):
    draw, words, pairs, write = random.Random(4), [f"w{k}" for k in range(500)], [], line_duplicates.written
    docs = table(spark, [(k, " ".join(draw.sample(words, 150))) for k in range(200)])

    def counted(df, name):
        out = write(df, name)
        if name == "line-pairs":
            pairs.append(out.count())
        return out

    monkeypatch.setattr(line_duplicates, "written", counted)
    assert line_duplicates.repeated_lines(docs).count() == 0
    assert pairs and sum(pairs) < 10


def test_only_places_that_fit_another_are_stored(spark, monkeypatch):
    """Invented lines that share single words with the next ones; only the last two are similar."""
    made, places = [], set_join.Places
    monkeypatch.setattr(line_duplicates, "Places", lambda *args: made.append(places(*args)) or made[-1])
    lines = [" ".join(f"w{k * 7 + j}" for j in range(9)) for k in range(200)]
    docs = table(spark, list(enumerate([*lines, lines[-1] + " more"])))
    assert [tuple(r) for r in line_duplicates.repeated_lines(docs).collect()] == [(200, 0)]
    assert {r.doc_id for r in made[0].rows.collect()} == {199, 200}


@pytest.mark.parametrize("few", [0, 3])
def test_lines_are_the_same_if_many_share_a_word(spark, made_up, monkeypatch, few):
    docs = table(spark, made_up + [(300 + k, f"a line that many documents hold with number {k}") for k in range(30)])
    found = lambda: sorted(map(str, line_duplicates.repeated_lines(docs).collect()))
    expected = found()
    monkeypatch.setattr(set_join, "FEW", few)
    assert found() == expected
