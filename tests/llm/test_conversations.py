"""Conversation repair against a search over all edits, on made-up chat turns."""

import random
import re
from hashlib import sha256

import pytest

from tidemark.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, step long, again string"
SOUND = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\r\x0b\x0c")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else
                     None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, edits and repaired turns by trying all edits with at most two inserts in a row."""
    faults, best = faults_of(turns), None
    todo = [(0, 0, "", [])]
    while todo:
        at, cost, audit, out = todo.pop()
        roles = "".join(role[:1] or "-" for role, _ in out)
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        if best and cost > best[0]:
            continue
        if at == len(turns) and SOUND.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, out
        if not audit.endswith("II"):
            todo += [(at, cost + 2, audit + "I", out + [(role, "")]) for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            todo.append((at + 1, cost + 3, audit + "D", out))
            if faults[at] not in ("blank", "duplicate"):
                stays = faults[at] == "truncated"
                todo += [(at + 1, cost + 2 + stays, audit + "R", out + [(new, text)]) for new in ("user", "assistant")]
                todo.append((at + 1, cost + stays, audit + "K", out + [(role, text)]))
    return best


def made_up(rng, length):
    texts = ["Yes.", "No!", "", " \n", "cut off", "Why?", "é ist gut.  "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return sorted([(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts)) for _ in range(length)],
                  key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def digest(out):
    return sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(8)
    return {conv_id: made_up(rng, 1 + conv_id % 7) for conv_id in range(120)}


def test_cheapest_edits_match_all_edits(spark, chats):
    rows = [(conv_id, *turn, 5, "x") for conv_id, turns in chats.items() for turn in turns]
    rows += [(None, 1, None, None, 5, "x"), (None, 2, "user", "Hello.", 5, "x")]
    turns = spark.createDataFrame(rows, COLUMNS)
    chats = {**chats, None: [(1, "", ""), (2, "user", "Hello.")]}
    expected = {}
    for conv_id, known in chats.items():
        cost, audit, out = cheapest(known)
        faults, numbers = faults_of(known), {turn for turn, _, _ in known} - {None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(known, known[1:])]
        expected[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, digest(out))
    got = {row.conv_id: tuple(row)[1:] for row in conversations.repair_summary(turns).collect()}
    assert got == expected

    steps = {}
    for row in sorted(conversations.repair_steps(turns).collect(), key=lambda row: row.step):
        steps.setdefault(row.conv_id, []).append(row)
    for conv_id, found in steps.items():
        assert "".join(row.edit for row in found) == expected[conv_id][6]
        assert sum(row.cost for row in found) == expected[conv_id][5]
        assert digest([(row.role, row.text) for row in found if row.edit != "D"]) == expected[conv_id][7]


@pytest.mark.parametrize("prime, every", [(3, 1), (3, 10 ** 9), ((1 << 61) - 1, 1), ((1 << 61) - 1, 7)])
def test_passing_turns_on_early_and_equal_hashes_change_nothing(monkeypatch, prime, every):
    rng = random.Random(4)
    for _ in range(30):
        turns = made_up(rng, 60)
        known = []
        for prime_used, every_used in (((1 << 61) - 1, 10 ** 9), (prime, every)):
            monkeypatch.setattr(conversations, "HASH_PRIME", prime_used)
            repair, found = conversations.Repair(), []
            for turn, fault in zip(turns, faults_of(turns)):
                repair.add(turn[1][:1], fault, turn)
                if repair.fresh >= every_used:
                    found += repair.settled()
            repair.finish()
            known.append(found + list(repair.settled()))
        assert known[0] == known[1]


def test_long_conversations_keep_only_undecided_turns():
    repair, most = conversations.Repair(), 0
    for n in range(20_000):
        repair.add("ua"[n % 2], None, (n, ("user", "assistant")[n % 2], b"Yes."))
        if repair.fresh >= 100:
            assert all(edit == "K" for edit, _, _ in repair.settled())
            most = max(most, len(repair.waiting))
    assert most < 5


def test_empty_table(spark):
    turns = spark.createDataFrame([], COLUMNS)
    assert conversations.repair_steps(turns).count() == 0
    assert conversations.repair_summary(turns).count() == 0
