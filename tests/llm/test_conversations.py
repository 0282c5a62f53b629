"""Conversation repair against a search over all repairs, on short made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from kontora.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place long, same string, line long, conversation string"


def table(spark, rows):
    """Turns with extra columns whose names the repair uses itself."""
    return spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows], SCHEMA)


def cheapest_repair(turns):
    """Edits in order of (cost, letters) until a sound conversation is complete: a plain best-first search.

    ``turns`` holds (role, text, fault) in order. Gives cost, letters and the repaired lines.
    """
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, edits, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, lines
        if len(roles) > len(turns) + 2 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, roles + (role or "-")[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, edits + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def plain_report(turns):
    seen, marked, numbers = set(), [], [turn for turn, _, _ in turns if turn is not None]
    for _, role, text in sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0)):
        bare = (text or "").strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role, text, fault))
    cost, edits, lines = cheapest_repair(marked)
    initials = [(role or "-")[:1] for role, _, _ in marked]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(fault == name for _, _, fault in marked) for name in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def repairs(spark, rows):
    report, repaired = conversations.repair_conversations(table(spark, rows))
    digests = {row.conv_id: row.repaired_sha256 for row in conversations.conversation_digests(repaired).collect()}
    return {row.conv_id: (*row[1:], digests.get(row.conv_id, hashlib.sha256(b"").hexdigest())) for row in report.collect()}


@pytest.mark.parametrize("span", [conversations.SPAN, 2])
def test_repairs_match_a_search_over_all_repairs(spark, monkeypatch, span):
    monkeypatch.setattr(conversations, "SPAN", span)
    pick = random.Random(11)
    # Made-up turns: some are out of turn, empty, cut short or repeated.
    texts = ["Yes.", "No!", "Why?", "And then", "", None, " \n", "é. ", "Done.\t\n"]
    groups = {conv: [(turn * pick.choice([1, 1, 1, 2]) + 10 * turn, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                      pick.choice(texts) if pick.random() < .5 else f"Text {turn}.") for turn in range(pick.randint(1, 6))] for conv in range(150)}
    groups[None] = [(None, "user", "No id."), (1, "assistant", "Fine.")]
    groups[200] = [(None, "system", "No numbers.")]
    got = repairs(spark, [(conv, *turn) for conv, turns in groups.items() for turn in turns])
    assert got == {conv: plain_report(turns) for conv, turns in groups.items()}


def test_long_conversation_is_put_together_from_spans(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPAN", 64)
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"Line {turn}.") for turn in range(1000)] + [(1, 500, "user", "Line 500.")]
    lines = "\n".join(f"{role}:{text}" for _, _, role, text in rows[:1000])
    assert repairs(spark, rows)[1] == (0, 0, 1, 0, 1, 2, "K" * 501 + "D" + "K" * 499, hashlib.sha256(lines.encode()).hexdigest())


def test_empty_table_needs_no_repair(spark):
    report, repaired = conversations.repair_conversations(table(spark, []))
    assert report.count() == repaired.count() == conversations.conversation_digests(repaired).count() == 0
