"""Repaired conversations against a search of all edits. All turns are made up, damage included."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fimkit.llm import conversation_repair
from fimkit.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn int, role string, text string, part string, edit int"
FULL = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns) -> tuple[int, str, tuple]:
    """Tries every edit of every turn; keeps the best way to each last role."""

    def better(found, last, option):
        if last not in found or option[:2] < found[last][:2]:
            found[last] = option

    def inserted(found):
        found = dict(found)
        for _ in range(3):
            for last, (cost, audit, out) in list(found.items()):
                role = NEXT[last][-1]
                better(found, role, (cost + 3, audit + "I", (*out, f"{FULL[role]}:")))
        return found

    found = {"": (0, "", ())}
    for role, text, must_go, cut_off in turns:
        now = {}
        for last, (cost, audit, out) in inserted(found).items():
            better(now, last, (cost + 4, audit + "D", out))
            if not must_go:
                if role[:1] and role[0] in NEXT[last]:
                    better(now, role[0], (cost + 3 * cut_off, audit + "K", (*out, f"{role}:{text}")))
                new = NEXT[last][-1]
                better(now, new, (cost + 3 + 3 * cut_off, audit + "R", (*out, f"{FULL[new]}:{text}")))
        found = now
    return min((way for last, way in inserted(found).items() if last in ("", "a")), key=lambda way: way[:2])


def _expected(rows) -> tuple:
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, turns, seen = [], [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        faults.append(fault)
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = _cheapest(turns)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    pick = random.Random(8)
    texts = ["Yes.", "No!", "And then", "Why?", "", " \n", "Sure. ", None, "漢。", "Well."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    turn = lambda i: (pick.choice([i, i, i, i + 1, None]), pick.choice(roles), f"{pick.choice(texts)}" if pick.random() < 0.3 else f"{i} {pick.choice(texts)}")
    made = {i: [turn(k) for k in range(pick.randint(1, 12))] for i in range(150)}
    return made | {900: [turn(k) for k in range(3000)], None: [turn(k) for k in range(5)], 901: [(1, "user", "Hi. " * 50_000)], 902: [(None, "user", None)]}


@pytest.mark.parametrize("parts", [3, 40])
def test_against_all_edits(spark, conversations, parts, monkeypatch):
    monkeypatch.setattr(conversation_repair.sieve, "block_count", lambda *_: parts)
    rows = [(i, *turn, "x", 1) for i, turns in conversations.items() for turn in turns]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).checkpoint()
    if parts == 40:
        assert edits.where("id = 900").select("part").distinct().count() > 3
    found = {row[0]: tuple(row[1:]) for row in repair_report(edits).collect()}
    assert found == {i: _expected(turns) for i, turns in conversations.items()}


def test_edits_of_one_conversation(spark):
    turns = [(1, 1, "assistant", "Hello."), (1, 2, "user", "Hi."), (1, 3, "user", "Hi."), (1, 4, "assistant", "Bye")]
    edits = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).orderBy("part", "place").collect()
    assert [(e["edit"], e["role"], e["text"], e["cost"], e["fault"]) for e in edits] == [
        ("I", "user", "", 3, None),
        ("K", "assistant", "Hello.", 0, None),
        ("K", "user", "Hi.", 0, None),
        ("D", "user", "Hi.", 4, "duplicate"),
        ("K", "assistant", "Bye", 3, "truncated"),
    ]


def test_empty_table(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
