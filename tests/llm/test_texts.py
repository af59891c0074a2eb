"""Filters, mixing, tokens, archives and fingerprints on small made-up rows."""

import base64
import hashlib
import random
import re
import struct
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import archives, fingerprints, licenses, mixing, pieces, quality, url_filter

PROSE = "the cat sat on the mat and looked at the rain for a while with some interest in it".split()


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, 9) for i, t, lang, s in rows],
                                 "doc_id long, text string, lang string, source string, n_words long")


def test_counts_match_plain_python(spark):
    texts = [None, "", " \n ", "one", "a b c d e\na b c d e\n\n \nx", "x " * 40, "é#*$ %&|<> 😀 y\x0bz\x1cq",
             " ".join(PROSE * 3), "a b c d e f a b c d e", "long " * 20000]
    found = quality.measure(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in found:
        text = texts[row.doc_id] or ""
        words = word.findall(text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_symbols_go_and_prose_stays(spark):
    prose = [" ".join(PROSE[i % 7:] + [f"w{i}x{k}" for k in range(90)] + PROSE[:i % 9 + 5]) for i in range(30)]
    junk = " ".join(f"#{k}$$ %%{k}%" for k in range(80))
    rows = [(i, t, "en", "s") for i, t in enumerate(prose)] + [(99, junk, "en", "s"), (98, None, None, None)]
    docs = documents(spark, rows)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(30))
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_short_texts_are_judged_by_their_characters(spark):
    made_up = lambda i: [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + i % 26)}" for k in range(100)]
    prose = [(1, " ".join(PROSE[:12]), "en", "s"), (2, " ".join(PROSE[:12]) + " 555 010 4477 1999", "en", "s")]
    prose += [(i, " ".join([*PROSE[i % 7:], *made_up(i)]), "en", "s") for i in range(10, 40)]
    junk = [(50, "$$$ %%% the ### $$$$ cat &&& *** %%%% ||| <<<>>> ###", "en", "s"),
            (51, " ".join(str(k * k) for k in range(100, 120)), "en", "s")]
    kept = {r.doc_id for r in quality.keep_good(documents(spark, prose + junk)).collect()}
    assert kept == {1, 2, *range(10, 40)}
    only_short = [(i, " ".join(PROSE[i:i + 11]), "fr", "s") for i in range(8)]
    assert {r.doc_id for r in quality.keep_good(documents(spark, only_short + junk)).collect()} >= set(range(8))


def test_digits_are_judged_alike_at_every_length(spark):
    """The same share of made-up numbers just below and just above a hundred words."""
    prose = [(i, " ".join(PROSE[(i + k) % len(PROSE)] for k in range(150 + i)), "en", "s") for i in range(60)]
    mixed = lambda n: " ".join(f"{k * 7919 % 99991:05d}" if k % 2 else f"{PROSE[k % len(PROSE)]}{chr(97 + k % 26)}" for k in range(n))
    rows = prose + [(900, mixed(98), "xx", "s"), (901, mixed(102), "xx", "s"),
                    (902, " ".join(PROSE[:12]) + " +1 (555) 555-0100", "en", "s")]
    docs = spark.createDataFrame([row[:3] for row in rows], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.judge(quality.measure(docs)).collect()}
    assert abs(found[900].char_distance - found[901].char_distance) < 0.02
    assert found[902].kept


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 100, 100]) == pytest.approx([187.5, 75, 37.5])
    found = mixing.targets([10, 1000, 1000, 0])
    assert found[0] == 30 and sum(found) == pytest.approx(2010) and found[3] == 0
    assert mixing.targets([]) == [] and mixing.targets([0]) == [0]


def test_shards_take_disjoint_blocks_and_the_whole_quota(spark):
    quotas = [5000, 0, 37, 1024]
    dealt = mixing.deal(spark, quotas, 7, seed=1).collect()
    for number, quota in enumerate(quotas):
        runs = sorted((r["first"], r["n"]) for r in dealt if r["number"] == number)
        assert [first for first, _ in runs] == [sum(n for _, n in runs[:k]) for k in range(len(runs))]
        assert sum(n for _, n in runs) == quota
    sizes = Counter()
    for r in dealt:
        sizes[r["shard"]] += r["n"]
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 13 + 1), "en", None if i % 5 == 0 else f"s{i % 5 % 3}") for i in range(3000)]
    docs = documents(spark, [*rows, (9001, None, None, None), (9002, "", None, "only empty")])
    found = mixing.taken_words(docs).collect()
    assert len(found) == 3002 and sorted(found) == sorted(mixing.taken_words(docs).collect())
    taken = Counter()
    for r in found:
        taken[r.source_size, r.target] += r.taken
        assert r.taken <= 3 * r.size
    assert all(abs(n - target) <= 14 for (_, target), n in taken.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.size(F.split(F.trim("text"), " ")))).where("1=1").first()[0] >= sum(taken.values())
    assert mixing.taken_words(docs.limit(0)).count() == 0 and mixing.mix(docs.limit(0)).count() == 0


def test_nearest_sum_matches_all_choices():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 5, 40, 900, 5_000_000]) * rng.randint(1, 9) for _ in range(rng.randint(0, 9))]
        wanted = rng.choice([0, 3.4, 77, 2500.5, 1_000_000, sum(sizes)])
        chosen = mixing.nearest(sizes, wanted)
        sums = [sum(size for k, size in enumerate(sizes) if mask >> k & 1) for mask in range(1 << len(sizes))]
        best = min(abs(total - wanted) for total in sums)
        assert chosen == sorted(set(chosen))
        assert abs(sum(sizes[k] for k in chosen) - wanted) <= best + 1 + wanted / 50_000


def test_long_documents_do_not_push_a_source_off_its_target(spark):
    """Sources of a few documents each, one of them very long."""
    rows = [(100 * s + k, "w " * (900 if k == 5 else 7 * k + s + 1), "en", f"s{s}") for s in range(9) for k in range(12)]
    found = mixing.taken_words(documents(spark, rows)).collect()
    for s in range(9):
        own = [r for r in found if r.doc_id // 100 == s]
        sizes, target = [r.size for r in own], own[0].target
        passes = int(target // sum(sizes)) * sum(sizes)
        sums = {0}
        for size in sizes:
            sums |= {total + size for total in sums}
        best = min(abs(passes + total - target) for total in sums)
        assert abs(sum(r.taken for r in own) - target) <= best + 1
        assert all(r.taken <= 3 * r.size for r in own)
    _, _, _, dealt = mixing.plan_mix(documents(spark, rows))
    assert dealt.select("shard").distinct().count() > 1


def test_tokens_match_the_original_library_and_decode_back(spark):
    odd = ["", "  two  blanks ", "<s> </s> <unk>", "\n\n", "▁▁a", "\t\0x", "日本語 😀 ñ", "a" * 5000, None, "same", "same"]
    data = pieces.model_bytes()
    assert pieces.differences([t for t in odd if t is not None], data) == []
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate(odd)]).withColumn("tokens", F.lit("taken"))
    found = {r.doc_id: r for r in pieces.encode(docs).collect()}
    assert {i for i, r in found.items() if not r.restored} == {4}
    assert found[0].tokens == [] and found[8].n_tokens == 0 and found[9].tokens == found[10].tokens


def test_archives_read_back_whatever_the_split(spark, scratch):
    payloads = [b"", b"same page" * 50, b"\x1f\x8b\x08 WARC/1.1 inside", None, b"same page" * 50, bytes(range(256)) * 900]
    rows = [(i, None if i == 2 else f"http://a.org/{i}\r\nX: y", p, "extra") for i, p in enumerate(payloads)]
    rows += [rows[1], (None, "u", payloads[1], "extra")]
    records = archives.mark_revisits(spark.createDataFrame(
        rows, "record_id long, url string, payload binary, file string"))
    files = archives.write_archives(records.repartition(2), f"file://{scratch}/archives")
    for split in (97, 1 << 26):
        found = archives.read_archives(files, split).collect()
        assert sorted((r.record_id or "", r.record_type, r.refers_to or "") for r in found) == sorted([
            ("0", "response", ""), ("1", "response", ""), ("1", "response", ""), ("2", "response", ""),
            ("3", "revisit", "0"), ("4", "revisit", "1"), ("5", "response", ""), ("", "revisit", "1")])
        for r in found:
            whole = (payloads[int(r.record_id)] if r.record_id else payloads[1]) or b""
            assert r.problem is None and r.payload_bytes == len(whole)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(whole).digest()).decode()
            assert r.payload is None if r.refers_to else bytes(r.payload) == whole


def test_a_damaged_record_is_reported_and_the_next_one_read(spark, scratch):
    good = [archives._record(i, "u", b"page %d" % i * 99, None) for i in range(3)]
    broken = bytearray(good[1])
    broken[-6] ^= 255  # deliberately wrong checksum
    with open(f"{scratch}/x.warc.gz", "wb") as out:
        out.write(good[0] + bytes(broken) + good[2])
    found = list(archives.records_between(f"file://{scratch}/x.warc.gz", 0, 1 << 20))
    assert [r["record_id"] for r in found if not r["problem"]] == ["0", "2"]
    assert sum(r["problem"] is not None for r in found) == 1


def test_fingerprints_follow_shared_text():
    text = " ".join(f"word{i * i % 977}" for i in range(900))
    edited = text[:4000] + "".join(reversed(text[4000:]))
    other = " ".join(f"else{i * 7 % 991}" for i in range(900))
    of = fingerprints.fingerprint_of
    near, far = (fingerprints.likeness_of(of(text), of(x)) for x in (edited, other))
    assert near > 0.25 > 0.05 > far and fingerprints.likeness_of(of(text), of(text)) == 1
    assert of(None) == of("") == "" and fingerprints.likeness_of("", of(text)) == 0 and of("short")
    hashes, places = fingerprints.syncmers(text)
    inside, at = fingerprints.syncmers(text[100:3000])
    assert dict(zip(at + 100, inside)).items() <= dict(zip(places, hashes)).items()


def test_insertions_leave_texts_alike():
    words = [f"word{i * i % 977}" for i in range(900)]
    one = [*words[:450], *"a whole new sentence stands in the middle of this text".split(), *words[450:]]
    many = [w for i, word in enumerate(words) for w in ([word, "inserted"] if i % 90 == 0 else [word])]
    moved = [*words[600:], *words[:600]]
    of = lambda x: fingerprints.fingerprint_of(" ".join(x))
    assert fingerprints.likeness_of(of(words), of(one)) > 0.9 and fingerprints.likeness_of(of(words), of(many)) > 0.8
    assert 0.5 < fingerprints.likeness_of(of(words), of(moved)) < 0.8


def test_fingerprints_of_long_texts_do_not_depend_on_stretches(monkeypatch):
    text = " ".join(f"word{i * i % 9973}" for i in range(9000))
    whole = fingerprints.fingerprint_of(text)
    for stretch in (997, len(text) - fingerprints.K, len(text) - fingerprints.K + 1, 1 << 30):
        monkeypatch.setattr(fingerprints, "STRETCH", stretch)
        assert fingerprints.fingerprint_of(text) == whole


def test_fingerprints_of_columns(spark):
    rows = [(1, "one text", None), (2, None, "one text"), (3, "", "x" * 50), (3, "", "x" * 50)]
    docs = spark.createDataFrame(rows, "fingerprint long, text string, other string")
    found = fingerprints.with_fingerprints(docs.withColumnRenamed("fingerprint", "doc_id"), {"text": "a", "other": "b"})
    of = fingerprints.fingerprint_of
    assert sorted(map(tuple, found.collect())) == sorted((i, of(a), of(b)) for i, a, b in rows)
    empty = fingerprints.with_fingerprints(docs, {"text": "fingerprint"})
    assert empty.columns == ["other", "fingerprint"] and empty.limit(0).count() == 0


def test_notices_are_found_and_ordinary_text_is_not(spark):
    prose = [(i, " ".join(PROSE[i % 5:] + [f"w{i}"]), "en", "s") for i in range(200)]
    rows = prose + [(500, "intro text here\nReleased under the MIT License.\n", "en", "s"), (501, None, None, None),
                    (502, "He took the driving license test under the old rules.", "en", "s"), (503, "", "en", "s")]
    found = {r.doc_id: r for r in licenses.scan(documents(spark, rows)).collect()}
    assert {i for i, r in found.items() if r.notices} == {500}
    assert [(n.line, n.family) for n in found[500].notices] == [(1, "mit")]
    assert found[501].n_paragraphs == 0 and len(found) == 204


def test_wrapped_notices_are_found_whole(spark):
    """Each known notice, wrapped as in a source file's header, between made-up lines."""
    prose = [(i, " ".join(PROSE[i % 5:] + [f"w{i}"]), "en", "s") for i in range(200)]
    notices = [(family, n) for family, all_ in licenses.NOTICES.items() for n in all_]
    rows = [(1000 + i, "a file\n\nby someone\n" + textwrap.fill(n, 72) + "\nand more of it\n", "en", "s")
            for i, (_, n) in enumerate(notices)]
    two = "Released under the MIT License.\nLicensed under the MIT License.\nLicensed under CC BY 4.0."
    found = {r.doc_id: r for r in licenses.scan(documents(spark, [*prose, *rows, (999, two, "en", "s")])).collect()}
    assert [[(n.line, n.family) for n in found[1000 + i].notices] for i in range(len(notices))] == [
        [(3, family)] for family, _ in notices]
    assert [(n.line, n.family) for n in found[999].notices] == [(0, "mit"), (1, "mit"), (2, "cc")]
    assert found[1000].n_paragraphs == 2 and not any(found[i].notices for i in range(200))


def test_notices_match_a_plain_scan_for_their_words(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    docs = docs.union(docs.limit(40)).union(docs.limit(1).withColumn("text", F.concat(
        F.repeat(F.lit("plain words of a long text "), 100_000), F.lit("\n\nReleased under the BSD License."))))
    words = lambda text: " " + " ".join((text or "").lower().split()) + " "
    expected = sorted((r.doc_id, family) for r in docs.select("doc_id", "text").collect() for family, notices in
                      licenses.NOTICES.items() if any(words(notice)[:-2] in words(r.text) for notice in notices))
    found = licenses.scan(docs).collect()
    assert sorted((r.doc_id, family) for r in found for family in {n.family for n in r.notices}) == expected
    assert len(expected) > 5 and len(found) == docs.count()


def test_no_documents_have_no_notices(spark):
    assert licenses.scan(documents(spark, [])).count() == 0


def test_urls_take_the_longest_rule(spark):
    urls = {1: "HTTP://A.Example.ORG/es/1?x=1", 2: "http://example.org/en/12", 3: "http://b.org/", 4: "http://b.org",
            5: "http://notexample.org/es/1", 6: None, 7: "no scheme", 8: "http://x.com/fr/2#a", 9: "http://x.com/de/?q"}
    rows = [*urls.items(), *[(100 + i, f"http://s{i}.com/de/{i}") for i in range(50)],
            *[(200 + i, f"http://s{i}.com/fr/{i}") for i in range(50)], (300, "http://s1.net/de/5"), (301, "http://s1.net/fr/5")]
    docs = spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit("taken"))
    found = {r.page_id: r for r in url_filter.judge(docs).collect()}
    assert [found[i].rule for i in range(1, 10)] == [
        "example.org/es/", "example.org/en/1", "org/", None, "org/", None, None, "com/fr/", "com/de/"]
    assert (found[1].host, found[1].path, found[7].host, found[7].path) == ("a.example.org", "/es/1", "", "")
    assert {found[i].verdict for i in (4, 6, 7, 300, 301)} == {"allow"}  # a host's rule says nothing about others
    assert url_filter.judge(docs.limit(0)).count() == 0


def test_spam_is_blocked_wherever_it_shows_in_a_url(spark):
    """Made-up addresses; ``lucky`` comes with a listed word and then without one."""
    urls = [f"http://s{i}.net/en/of/the/lucky-casino/{i}" for i in range(40)] + [f"http://s{i}.net/es/{i}" for i in range(200)]
    urls += ["http://x.net/en/of/the/lucky-wheel", "http://x.net/es/?a=1&b=2&Cheap-PILLS=1", "http://x.net/alphabets/spills"]
    # Many parts that always come together must not multiply the rules.
    steps = "/".join(f"p{k}" for k in range(40))
    urls += [f"http://poker.net/{steps}/{i}" for i in range(20)] + [f"http://other.net/{steps}"]
    docs = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge(docs).collect()}
    assert {i for i, r in found.items() if r.verdict == "allow"} == {*range(40, 240), 242}
    assert found[240].mined and found[241].mined is None


def test_mined_rules_match_all_sets_of_parts(spark):
    """Made-up addresses in which some parts, alone or in pairs, nearly always come with a listed word."""
    rng = random.Random(9)
    urls = []
    for n in range(600):
        host = rng.choice(["red", "blue", "green"]) + "." + rng.choice(["one", "two", "lucky"])
        step = rng.choice(["a", "b", "c"])
        bad = rng.random() < (0.97 if "lucky" in host and step == "a" else 0.02)
        urls.append(f"http://{host}.net/{step}/{'casino' if bad else 'news'}/{n}")
    known = url_filter.with_parts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).select(
        "page_id", url_filter.url_items().alias("items"), url_filter.is_spam().alias("spam"))
    rows = [(set(r["items"]), r.spam) for r in known.collect()]
    counts = Counter((parts, spam) for items, spam in rows for size in range(1, len(items) + 1)
                     for parts in combinations(sorted(items), size))
    rules = {parts for parts, spam in counts if spam and counts[parts, True] >= 0.01 * len(rows)
             and counts[parts, True] >= 0.9 * (counts[parts, True] + counts[parts, False])}
    fires = lambda rules, items: any(items.issuperset(parts) for parts in rules)
    mined = [tuple(r.parts) for r in url_filter.mine_rules(known, 0.01).collect()]
    assert ("host:lucky", "path:a") in mined and ("path:casino",) in mined
    assert set(mined) <= rules and not any(set(a) < set(b) for a in mined for b in mined)
    assert [fires(mined, items) for items, _ in rows] == [fires(rules, items) for items, _ in rows]


def unigram_model(pieces_with_scores, byte_fallback):
    """A small made-up unigram model as the fields of a SentencePiece file."""

    def number(value):
        out = b""
        while value > 127:
            out, value = out + bytes([value & 127 | 128]), value >> 7
        return out + bytes([value])

    field = lambda n, data: number(n << 3 | 2) + number(len(data)) + data
    flag = lambda n, value: number(n << 3) + number(value)
    listed = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    listed += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256)] if byte_fallback else []
    listed += [(piece, score, 1) for piece, score in pieces_with_scores]
    body = b"".join(field(1, field(1, piece.encode()) + number(2 << 3 | 5) + struct.pack("<f", score) + flag(3, kind))
                    for piece, score, kind in listed)
    trainer = flag(3, 1) + flag(35, byte_fallback) + flag(40, 0) + flag(41, 1) + flag(42, 2)
    return body + field(2, trainer) + field(3, field(1, b"identity") + flag(3, 1) + flag(4, 0) + flag(5, 1))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("spanning", [False, True])
def test_unigram_models_match_the_original_library(spark, scratch, byte_fallback, spanning):
    rng = random.Random(5)
    letters = "abcdeé"
    # Letters ascend within a piece, so no two ways to cut a text use the same pieces and tie.
    known = {*letters, "▁"} | {"".join(sorted(rng.sample(letters, rng.randint(2, 4)))) for _ in range(40)}
    known |= {"▁" + piece for piece in sorted(known)[::2] if piece != "▁"} | ({"a▁b", "e▁"} if spanning else set())
    data = unigram_model([(piece, -1.0 - rng.random() * 9) for piece in sorted(known)], byte_fallback)
    texts = [" ".join("".join(rng.choices(letters + "xß", [9] * 6 + [1] * 2, k=rng.randint(1, 9))) for _ in range(20))
             for _ in range(200)] + ["", " a", "a  b ", "日本"]
    assert pieces.differences(texts, data) == []
    with open(scratch + "/unigram.model", "wb") as file:
        file.write(data)
    import sentencepiece
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    docs = documents(spark, [(i, text, "en", "s") for i, text in enumerate(texts)])
    for row in pieces.encode(docs, scratch + "/unigram.model").collect():
        ids = original.encode(texts[row.doc_id])
        assert list(row.tokens) == ids
        if byte_fallback:
            assert row.restored == (original.decode(ids) == texts[row.doc_id])


def test_words_are_the_same_after_the_table_starts_anew(monkeypatch):
    tokenizer = pieces.build_tokenizer(pieces.model_bytes())
    texts = ["The  cat sat ▁ on the mat.", "the cat, the hat", "", "x" * 300, "The  cat sat ▁ on the mat."]
    monkeypatch.setattr(pieces, "MOST_CHARS", 10)
    table = pieces.WordTable(tokenizer)
    for text in texts:
        ids, _ = table.encode([text])
        assert np.frombuffer(ids[0], np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_no_documents_have_no_tokens(spark):
    assert pieces.encode(documents(spark, [])).count() == 0
