"""Conversation repair against a plain search; all turns are made up for these tests."""

import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from casefunnel.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, copies string"


def plain_report(rows):
    """The report of one conversation by trying all edits; rows are (turn, role, text)."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        words = text.strip(" \t\n\v\f\r")
        seen = any(row[1:] == (role, text) for row in rows[:i])
        faults.append("blank" if not words else "duplicate" if seen else "truncated" if words[-1] not in ".!?" else None)

    @lru_cache(None)
    def best(i, last, inserted=0):
        """(cost, letters, turns) from row i on; ``last`` is the initial written last."""
        turn = "assistant" if last == "u" else "user"
        found = [(0, "", ())] if i == len(rows) and last in "a" else []
        if inserted < 2:
            cost, letters, turns = best(i, turn[0], inserted + 1)
            found.append((cost + 2, "I" + letters, (turn + ":", *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, turns = best(i + 1, last)
            found.append((cost + 3, "D" + letters, turns))
            if faults[i] in (None, "truncated"):
                more = faults[i] == "truncated"
                if role[:1] and last + role[:1] in ("s", "u", "su", "ua", "au"):
                    cost, letters, turns = best(i + 1, role[0])
                    found.append((cost + more, "K" + letters, (f"{role}:{text}", *turns)))
                cost, letters, turns = best(i + 1, turn[0])
                found.append((cost + more + 2, "R" + letters, (f"{turn}:{text}", *turns)))
        return min(found, default=(1 << 30, "", ()))

    cost, audit, turns = best(0, "")
    assert re.fullmatch("(s?(ua)+)?", "".join(t[0] for t in turns))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(turns).encode()).hexdigest(),
    )


def report(spark, conversations):
    rows = [(i, *row, 1, "x") for i, own in conversations.items() for row in own]
    found = repair.report_repairs(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)))
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return {row.conv_id: tuple(row[c] for c in columns) for row in found.collect()}


def made_up(draw, turns):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why? \n", "cut off", "and", "", " \t", None, "é 😀."]
    return [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(turns)]


def test_matches_plain_search(spark):
    draw = random.Random(6)
    conversations = {i: made_up(draw, draw.randint(1, 9)) for i in [None, *range(400)]}
    conversations[400] = made_up(draw, 1) * 30
    found = report(spark, conversations)
    assert found == {i: plain_report(rows) for i, rows in conversations.items()}


def test_a_conversation_can_span_partitions(spark):
    """Eight partitions share three conversations, one of which fills most of them."""
    draw = random.Random(7)
    long = [(k, draw.choice(["user", "user", "assistant"]), draw.choice([f"Turn {k}.", f"turn {k}", "Yes."])) for k in range(300)]
    conversations = {1: made_up(draw, 5), 2: long, 3: made_up(draw, 5), 4: [(k, "user", f"{k}!") for k in range(100)]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(i, *row, 1, "x") for i, own in conversations.items() for row in own]
        edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
        parts = edits.where("conv_id = 2").select(F.shiftright("place", 33)).distinct().count()
        assert parts > 2
        assert report(spark, conversations) == {i: plain_report(rows) for i, rows in conversations.items()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_runs_and_nothing(spark):
    runs = [("u", 3), ("gone", 10**12), ("a", 1), ("u", 1 << 12), ("a!", 1)]
    letters, state = repair.edits_of(runs)
    assert len(letters[3].replace("I", "")) == 1 << 12 and state == repair.ASSISTANT and letters[1] == ""
    assert report(spark, {}) == {}
