"""Repaired conversations against an exhaustive search; all turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from mergewise.llm import dialogues

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and result of the best repair with at most three insertions, by trying all."""
    seen: set = set()
    faults = []
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("gone" if not body or (role, text) in seen else "cut" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    best = []

    def go(at: int, cost: int, edits: str, out: list) -> None:
        if best and cost > best[0][0]:
            return
        if at == len(turns) and SOUND.fullmatch("".join(role[:1] or "-" for role, _ in out)):
            best[:] = [min([*best, (cost, edits, out)])]
        if edits.count("I") < 3:
            for role in ("user", "assistant"):
                go(at, cost + 3, edits + "I", [*out, (role, "")])
        if at < len(turns):
            go(at + 1, cost + 4, edits + "D", out)
            if faults[at] != "gone":
                extra = 3 if faults[at] else 0
                go(at + 1, cost + extra, edits + "K", [*out, turns[at]])
                for role in ("user", "assistant"):
                    go(at + 1, cost + extra + 3, edits + "R", [*out, (role, turns[at][1])])

    go(0, 0, "", [])
    return best[0]


def made_up(r: random.Random, n: int) -> list[tuple[str, str]]:
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", " "]
    return [(r.choice(roles), r.choice([f"Turn {r.randrange(9)}.", "Cut off", " \n", "Why? ", "Same."])) for _ in range(n)]


@pytest.mark.parametrize("settle", [1, 2, 64])
def test_repair_is_the_cheapest(monkeypatch, settle):
    monkeypatch.setattr(dialogues, "SETTLE", settle)
    r = random.Random(settle)
    for _ in range(250):
        turns = made_up(r, r.randint(0, 5))
        conversation, out = dialogues.Conversation(), []
        for number, turn in enumerate(turns):
            out += conversation.add(number, *turn)
        rest, report = conversation.finish()
        cost, edits, repaired = cheapest(turns)
        assert (report["cost"], report["audit"]) == (cost, edits)
        assert [(role, text) for _, role, text in out + rest] == repaired
        assert report["repaired_sha256"] == sha256("\n".join(":".join(t) for t in repaired).encode()).hexdigest()


def test_long_conversations_stay_small():
    r, conversation, most = random.Random(2), dialogues.Conversation(), 0
    for number, turn in enumerate(made_up(r, 20_000)):
        conversation.add(number, turn[0], f"{number} {turn[1]}")
        most = max(most, len(conversation.waiting))
    assert most < 1_000
    assert len(conversation.finish()[1]["audit"]) >= 20_000


def test_tables_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day."), (1, 5, "user", "And"), (1, 5, "user", "And"),
        (2, None, None, None), (2, 3, "assistant", "Only an answer."),
        (None, 0, "user", "No conversation id."), (None, 1, "assistant", "Still one conversation."),
        (3, 0, "assistant", ""),
    ]
    table = spark.createDataFrame([(*row, "x", 7) for row in rows], "conv_id long, turn long, role string, text string, audit string, place int")
    found = {r["conv_id"]: r for r in dialogues.repair_report(table.repartition(3)).collect()}
    assert set(found) == {1, 2, 3, None}
    first = found[1]
    assert (first["gaps"], first["blank"], first["duplicate"], first["truncated"], first["illegal"]) == (3, 0, 1, 1, 1)
    assert (first["cost"], first["audit"]) == (8, "KKDD")
    assert (found[2]["gaps"], found[2]["blank"], found[2]["cost"], found[2]["audit"]) == (0, 1, 7, "DIK")
    assert (found[None]["cost"], found[None]["audit"]) == (0, "KK")
    assert found[3]["repaired_sha256"] == sha256(b"").hexdigest()
    turns = dialogues.repaired_turns(table).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(t) for t in turns] == [(2, 0, "I", "user", ""), (2, 1, "K", "assistant", "Only an answer.")]
    assert dialogues.repair_report(table.where("false")).count() == 0
