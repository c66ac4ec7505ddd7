"""Repairs against a search through all edits. All conversations here are made up."""

from __future__ import annotations

import random

import pytest

from tablefit.llm import conversation_repair
from tablefit.llm.conversation_repair import audits, plan_repair, repaired_turns

SPACES = " \t\n\x0b\x0c\r"


def plain_repair(rows: list[tuple]) -> dict:
    """Faults, and of all edits up to the least cost those with the least letters. Rows are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(SPACES)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = (4 * len(rows) + 1, "", [])

    def search(i, cost, audit, turns):
        nonlocal best
        if cost > best[0]:
            return
        roles = "".join(role[:1] for role, _ in turns)
        pairs = roles[1:] if roles.startswith("s") else roles
        if any(x != "ua"[k % 2] for k, x in enumerate(pairs)):
            return
        if i == len(rows) and (not turns or (pairs and len(pairs) % 2 == 0)):
            best = min(best, (cost, audit, turns))
        for role in ("user", "assistant"):
            search(i, cost + 3, audit + "I", [*turns, (role, "")])
        if i < len(rows):
            _, role, text = rows[i]
            search(i + 1, cost + 4, audit + "D", turns)
            if faults[i] in (None, "truncated"):
                more = cost + 3 * (faults[i] == "truncated")
                search(i + 1, more, audit + "K", [*turns, (role, text)])
                for new in ("user", "assistant"):
                    search(i + 1, more + 3, audit + "R", [*turns, (new, text)])

    search(0, 0, "", [])
    numbers = [turn for turn, _, _ in rows if turn is not None]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": best[0], "audit": best[1], "turns": best[2],
    }


def made_up(rng: random.Random) -> list[tuple]:
    rows, turn = [], rng.randint(-2, 3)
    for k in range(rng.randint(1, 6)):
        role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]) if rng.random() < 0.5 else ["user", "assistant"][k % 2]
        text = rng.choice(["Yes.", "No?\n", f"Well {k}.", "cut off", " \t", "", f"so {k}"])
        rows += [(turn if turn > 0 or k else None, role, text)] * rng.choice([1, 1, 1, 1, 2])
        turn += rng.choice([1, 1, 1, 3])
    return rows[:7]


@pytest.mark.parametrize("bits", [1, 13])
def test_repairs_equal_the_search_through_all_edits(spark, bits, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    chats = {i: made_up(rng) for i in range(250)} | {None: [(1, "assistant", "Hm."), (2, "user", "Eh.")]}
    rows = [(conv, turn, role, text, "x") for conv, chat in chats.items() for turn, role, text in chat]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    plan = plan_repair(table)
    turns: dict = {}
    for r in sorted(repaired_turns(table, plan).collect(), key=lambda r: (r.place, r.step)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: r.asDict() for r in audits(plan).collect()}
    assert got.keys() == chats.keys()
    for conv, chat in chats.items():
        expected = plain_repair(chat)
        assert {**got[conv], "turns": turns.get(conv, [])} == {"conv_id": conv, **expected}, chat


def test_a_long_conversation_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 4)
    rows = [(7, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(1, 401) if t != 200] + [(7, 401, "user", "Turn 3.")] * 50
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = audits(plan_repair(table)).collect()
    assert (row.gaps, row.duplicate, row.illegal, row.cost) == (1, 50, 1 + 49, 3 + 4 * 50)
    assert row.audit == "K" * 199 + "I" + "K" * 200 + "D" * 50


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    (row,) = audits(plan_repair(spark.createDataFrame([(1, None, None, None)] * 2, schema))).collect()
    assert (row.gaps, row.blank, row.duplicate, row.illegal, row.cost, row.audit) == (0, 2, 0, 1, 8, "DD")
    empty = spark.createDataFrame([], schema)
    plan = plan_repair(empty)
    assert audits(plan).count() == 0 and repaired_turns(empty, plan).count() == 0
