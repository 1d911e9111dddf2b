"""Repair the structure of conversations by generalised LR parsing with edits.

A sound conversation is empty, or an optional system turn followed by exchanges
of a user and an assistant turn. A left-to-right parser for this grammar shifts
one turn after the other; where several edits are possible it follows them all
at once. Parses whose stacks have the same top expect the same turns from there
on, so they are merged and only the cheapest lives on: the graph-structured
stack never has more than four tops, however long the conversation is.

Edits are written as letters: K keep, R give the turn the role user or
assistant, D delete, I insert an empty turn. Of equally cheap repairs the one
whose letters come first in ASCII order is taken.

As soon as all living parses agree on their first edits, those turns are
finished and leave memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.llm.arrow import map_batches

#: The top of the stack after shifting a role initial; an ``x`` is a finished exchange.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "x", ("x", "u"): "u"}
FINAL = ("", "x")
RETURNED = {"u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_BLANK = " \t\n\v\f\r"
#: Turns after which parses are compared for edits they agree on.
SETTLE = 64

REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _wanted(top: str) -> str:
    """The only role that can be given to a turn, or inserted, on this top."""
    return "a" if top == "u" else "u"


def _put(tops: dict, top: str, cost: int, audit: str) -> bool:
    """Merge a parse into the stack's tops; whether it is the cheapest with that top."""
    if top in tops and tops[top] <= (cost, audit):
        return False
    tops[top] = cost, audit
    return True


def _insertions(tops: dict) -> dict:
    """Follow insertions from every top; each new turn costs, so this ends after a few."""
    open_tops = list(tops)
    while open_tops:
        top = open_tops.pop()
        cost, audit = tops[top]
        after = SHIFT[top, _wanted(top)]
        if _put(tops, after, cost + INSERT, audit + "I"):
            open_tops.append(after)
    return tops


def shift(tops: dict, initial: str, fault: str) -> dict:
    """All parses after one more turn with this role initial and fault."""
    after: dict = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for top, (cost, audit) in _insertions(tops).items():
        _put(after, top, cost + DELETE, audit + "D")
        if fault not in ("blank", "duplicate"):
            if (top, initial) in SHIFT:
                _put(after, SHIFT[top, initial], cost + extra, audit + "K")
            _put(after, SHIFT[top, _wanted(top)], cost + extra + RENAME, audit + "R")
    # The cheapest parse can do all that another does if it inserts one turn and deletes a system turn.
    most = min(after.values())[0] + INSERT + DELETE
    return {top: parse for top, parse in after.items() if parse[0] <= most}


class Conversation:
    """The parse of one conversation, fed with its turns in order."""

    def __init__(self):
        self.tops = {"": (0, "")}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.seen: set[bytes] = set()
        self.before: str | None = None
        self.numbers: list[int] = []
        self.waiting: list[tuple[str, str]] = []
        self.settled_top, self.settled, self.check_at = "", [], SETTLE
        self.digest, self.size = sha256(), 0

    def fault(self, role: str, text: str) -> str:
        """The first fault of the next turn, or an empty text."""
        body = text.rstrip(_BLANK)
        if not body:
            return "blank"
        key = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if key in self.seen:
            return "duplicate"
        self.seen.add(key)
        return "" if body[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> list[tuple[str, str, str]]:
        """Take the next turn; returns what is finished of the repaired conversation, as ``settle`` does."""
        if turn is not None and turn not in self.numbers[1:]:
            # Turns come in order: the first, the last and how many there are tell the gaps.
            self.numbers = [self.numbers[0] if self.numbers else turn, turn]
            self.counts["turns"] = self.counts.get("turns", 0) + 1
        initial, fault = role[:1], self.fault(role, text)
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        self.tops = shift(self.tops, initial, fault)
        self.waiting.append((role, text))
        if len(self.waiting) < self.check_at:
            return []
        done = self.settle(commonprefix([audit for _, audit in self.tops.values()]))
        self.check_at = SETTLE + 2 * len(self.waiting)
        return done

    def settle(self, edits: str) -> list[tuple[str, str, str]]:
        """Carry out edits that all parses begin with: (edit, role, text) of each turn that stays or is new."""
        done, at = [], 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting[at]
            at += edit != "I"
            if edit == "D":
                continue
            if edit != "K":
                role = RETURNED[_wanted(self.settled_top)]
            self.settled_top = SHIFT[self.settled_top, role[:1]]
            self.digest.update(f"{chr(10) if self.size else ''}{role}:{text}".encode())
            self.size += 1
            done.append((edit, role, text))
        del self.waiting[:at]
        self.settled.append(edits)
        self.tops = {top: (cost, audit[len(edits) :]) for top, (cost, audit) in self.tops.items()}
        return done

    def finish(self) -> tuple[list[tuple[str, str, str]], dict]:
        """The rest of the repaired conversation, and the ``REPORT`` on the whole."""
        cost, audit = min(found for top, found in _insertions(self.tops).items() if top in FINAL)
        done = self.settle(audit)
        turns = self.counts.pop("turns", 0)
        gaps = self.numbers[1] - self.numbers[0] + 1 - turns if turns else 0
        report = {"gaps": gaps, **self.counts, "cost": cost, "audit": "".join(self.settled)}
        return done, report | {"repaired_sha256": self.digest.hexdigest()}


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema, turns: bool) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    place = 0

    def emit(conv, done: list[tuple[str, str, str]]) -> None:
        nonlocal place
        if turns:
            for edit, role, text in done:
                rows.append({"conv_id": conv, "place": place, "edit": edit, "role": role, "text": text})
                place += 1

    def close(conv, state: Conversation) -> None:
        nonlocal place
        done, report = state.finish()
        emit(conv, done)
        place = 0
        if not turns:
            rows.append({"conv_id": conv, **report})

    conv, state = None, None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if state is None or row[0] != conv:
                if state:
                    close(conv, state)
                conv, state = row[0], Conversation()
            emit(conv, state.add(*row[1:]))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
    if state:
        close(conv, state)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parse(conversations: DataFrame, columns: str, turns: bool) -> DataFrame:
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    order = ("conv_id", "turn", "role", "text")
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "bigint": pa.int64()}
    fields = [("conv_id", kind), *(tuple(c.split()) for c in columns.split(", "))]
    schema = pa.schema([(name, types[type_]) for name, type_ in fields])
    # Only sorted rows pass through a task: a conversation is never held whole.
    ordered = rows.repartition("conv_id").sortWithinPartitions(*order)
    return map_batches(ordered, partial(_repair, schema=schema, turns=turns), f"conv_id {kind}, {columns}")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with the columns of ``REPORT``: faults found, cost and letters of the repair.

    Turns are taken by ``turn``, nulls first, then by role and text. A null role
    or text counts as one space; rows without a ``conv_id`` are one
    conversation. ``repaired_sha256`` is that of the repaired turns as
    ``role:text``, joined by newlines. An empty table gives an empty result.
    """
    return _parse(conversations, REPORT, turns=False)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``place``, ``edit``, ``role``, ``text``): the turns of the repaired conversations.

    ``place`` counts from 0. Conversations with no turn left have no row. Odd
    values are treated as in ``repair_report``.
    """
    return _parse(conversations, "place int, edit string, role string, text string", turns=True)
