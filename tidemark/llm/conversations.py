"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or has at most one system turn at its start and
then pairs of a user and an assistant turn. Turns may be kept (free), given the
role of user or assistant (2), deleted (3) or inserted with an empty text (2).
Blank and repeated turns must go; a turn that is cut off costs 1 if it stays.

The turns of a conversation pass through one task in order. For each role that
the repaired conversation can end with, the cheapest edits so far are a linked
list; the lists share their beginnings. Of equally cheap edits the first in
alphabetical order win (D, I, K, R). Where two lists part is found over ancestors
1, 2, 4, ... steps back and hashes of everything before them. As soon as all
lists share a beginning it is final: its turns are passed on and forgotten, so
only the undecided stretch of a conversation is in memory, however long that is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)

RETAG, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# The role that must follow the last one, by initials; a system turn may also start.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
HASH_PRIME, HASH_BASE = (1 << 61) - 1, 1_000_003
# After so many turns at least (half of those that wait), it is tried to pass decided ones on.
SETTLE_TURNS = 1000
BATCH_ROWS = 1000


class Edits:
    """The last of a list of edits, linked to the ones before it."""

    __slots__ = ("edit", "length", "hash", "ups")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit, self.length, self.hash, self.ups = edit, 0, 0, []
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * HASH_BASE + ord(edit)) % HASH_PRIME
            while before:  # ancestors 1, 2, 4, ... steps back
                self.ups.append(before)
                known = len(self.ups) - 1
                before = before.ups[known] if len(before.ups) > known else None

    def first(self, length: int) -> Edits:
        """The first ``length`` edits of the list."""
        found = self
        while found.length > length:
            found = found.ups[(found.length - length).bit_length() - 1]
        return found


def parting(x: Edits, y: Edits) -> tuple[Edits, str, str]:
    """What two lists share, and the next edit of each ("" if there is none)."""
    length = min(x.length, y.length)
    a, b = x.first(length), y.first(length)
    if a is b:
        after = lambda end: end.first(length + 1).edit if end.length > length else ""
        return a, after(x), after(y)
    for k in reversed(range(len(a.ups))):
        if k < len(a.ups) and a.ups[k].hash != b.ups[k].hash:
            a, b = a.ups[k], b.ups[k]
    while a.ups[0] is not b.ups[0]:  # different lists with one hash
        a, b = a.ups[0], b.ups[0]
    return a.ups[0], a.edit, b.edit


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.best = {"": (0, Edits())}
        self.waiting, self.fresh, self.last = [], 0, ""
        self._insert(self.best)

    @staticmethod
    def _offer(best: dict, role: str, cost: int, before: Edits, edit: str) -> None:
        if role not in best or cost < best[role][0]:
            best[role] = cost, Edits(before, edit)
        elif cost == best[role][0]:
            new = Edits(before, edit)
            _, mine, other = parting(new, best[role][1])
            if mine < other:
                best[role] = cost, new

    def _insert(self, best: dict) -> None:
        for end in ("", "s", "a", "u"):  # at most two in a row are of use
            if end in best:
                self._offer(best, FOLLOWS[end], best[end][0] + INSERT, best[end][1], "I")

    def add(self, initial: str, fault: str | None, turn: tuple) -> None:
        """Take the next turn; ``turn`` comes back with its edit."""
        best, stays = {}, CUT_OFF * (fault == "truncated")
        for end, (cost, edits) in self.best.items():
            self._offer(best, end, cost + DELETE, edits, "D")
            if fault not in ("blank", "duplicate"):
                if initial == FOLLOWS[end] or (initial == "s" and end == ""):
                    self._offer(best, initial, cost + stays, edits, "K")
                self._offer(best, FOLLOWS[end], cost + stays + RETAG, edits, "R")
        self._insert(best)
        # Whatever could follow these two can follow an assistant turn more cheaply.
        for end, lead in (("", DELETE), ("s", 0)):
            if end in best and best[end][0] > best["a"][0] + lead:
                del best[end]
        self.best = best
        self.waiting.append(turn)
        self.fresh += 1

    def finish(self) -> None:
        """Decide the rest: a sound conversation is empty or ends with an assistant turn."""
        ends = [self.best[end] for end in ("", "a") if end in self.best]
        cost, edits = min(ends, key=lambda end: end[0])
        for other_cost, other in ends:
            _, mine, theirs = parting(edits, other)
            if other_cost == cost and theirs < mine:
                edits = other
        self.best = {"a": (cost, edits)}

    def settled(self) -> Iterator[tuple[str, str, tuple | None]]:
        """Edit, new role ("" for deleted or kept turns) and turn of all that is decided."""
        self.fresh = 0
        lists = [edits for _, edits in self.best.values()]
        shared = lists[0]
        for other in lists[1:]:
            shared = parting(shared, other)[0]
        decided, at = [], shared
        while at.length:
            decided.append(at.edit)
            at = at.ups[0]
        turns = iter(self.waiting)
        for edit in reversed(decided):
            turn = None if edit == "I" else next(turns)
            if edit == "K":
                self.last = turn[1][:1]
            elif edit != "D":
                self.last = FOLLOWS[self.last]
            yield edit, NAMES[self.last] if edit in "IR" else "", turn
        self.waiting = list(turns)
        moved = {shared.length: {id(shared): Edits()}}
        for end, (cost, edits) in self.best.items():
            for length in range(shared.length + 1, edits.length + 1):
                old = edits.first(length)
                known = moved.setdefault(length, {})
                if id(old) not in known:
                    known[id(old)] = Edits(moved[length - 1][id(old.ups[0])], old.edit)
            self.best[end] = cost, moved[edits.length][id(edits)]


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, number and edit of every step, with the turn as it was and as it becomes."""
    repair, current, step = None, None, 0

    def passed_on() -> Iterator[tuple]:
        nonlocal step
        for edit, role, turn in repair.settled():
            yield current, step, edit, role, turn
            step += 1

    for batch in batches:
        for conv_id, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conv_id != current:
                if repair:
                    repair.finish()
                    yield from passed_on()
                repair, current, step, last_turn, last_role = Repair(), conv_id, 0, None, None
            end = text.rstrip()[-1:]
            fault = "blank" if not end else "duplicate" if again else None if end in b".!?" else "truncated"
            missing = max(0, turn - last_turn - 1) if None not in (turn, last_turn) else 0
            illegal = last_role is not None and last_role[:1] + role[:1] not in ("su", "ua", "au")
            repair.add(role[:1], fault, (turn, role, text, fault, missing, illegal))
            last_turn, last_role = turn, role
            if repair.fresh >= max(SETTLE_TURNS, len(repair.waiting) // 2):
                yield from passed_on()
    if repair:
        repair.finish()
        yield from passed_on()


def _cost(edit: str, fault: str | None) -> int:
    return {"K": 0, "R": RETAG, "I": INSERT, "D": DELETE}[edit] + CUT_OFF * (edit in "KR" and fault == "truncated")


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns of a conversation in one task, in order; ``again`` marks repeated ones.

    One shuffle serves both the search for repeats and the order.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long"), filled("role"), filled("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.withColumn("again", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", "turn", "role", "text").withColumn("text", F.col("text").cast("binary"))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _mapped(turns: DataFrame, rows_of, columns: str) -> DataFrame:
    """Run ``rows_of`` over the ordered turns; its rows have ``conv_id`` and ``columns``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    id_type = turns.schema["conv_id"].dataType.simpleString()
    empty = turns.sparkSession.createDataFrame([], f"conv_id {id_type}, {columns}")
    schema = to_arrow_schema(empty.schema)
    return _in_order(turns).mapInArrow(lambda batches: _batches(rows_of(batches), schema), empty.schema)


def repair_steps(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, with the texts they leave.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by number (missing ones first), then role and text.
    Missing roles and texts count as empty, and turns without ``conv_id`` as one
    conversation. One row per edit: ``conv_id``, ``step`` (from 0), ``edit`` (K
    keep, R new role, D delete, I insert), ``fault`` (blank, duplicate, truncated
    or null), ``cost``, ``turn``, ``role`` and ``text``. The rows other than D, by
    ``step``, are the repaired conversation. An empty table gives an empty one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, step, edit, role, turn in _edited(batches):
            number, old_role, text, fault, _, _ = turn or (None, "", b"", None, 0, False)
            yield conv_id, step, edit, fault, _cost(edit, fault), number, role or old_role, text

    found = _mapped(turns, rows, "step long, edit string, fault string, cost long, turn long, role string, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and what :func:`repair_steps` does to it.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns
    by first fault), ``illegal`` (neighbours whose roles may not follow each other),
    ``cost``, ``audit`` (the edits in order) and ``repaired_sha256`` (of the repaired
    turns as ``role:text`` lines).
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv_id, audit = None, None

        def summary() -> tuple:
            return (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], breaks, cost,
                    audit.decode(), digest.hexdigest())

        for found, step, edit, role, turn in _edited(batches):
            if step == 0:
                if audit is not None:
                    yield summary()
                conv_id, audit, digest, gaps, breaks, cost, kept = found, bytearray(), sha256(), 0, 0, 0, 0
                faults = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
            _, old_role, text, fault, missing, illegal = turn or (None, "", b"", None, 0, False)
            audit += edit.encode()
            cost += _cost(edit, fault)
            faults[fault] += 1
            gaps, breaks = gaps + missing, breaks + illegal
            if edit != "D":
                digest.update(b"\n" * (kept > 0) + (role or old_role).encode() + b":" + text)
                kept += 1
        if audit is not None:
            yield summary()

    return _mapped(turns, rows, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                "audit string, repaired_sha256 string")
