"""Conversation repair against a search over all edits, on turns made up for these tests."""

import hashlib
import heapq
import random

import pytest

from eventlens.llm.conversations import cheapest_edits, conversation_report, find_faults, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, edit string, cost string"


def _search(turns):
    """Cheapest edits by plain uniform-cost search over (cost, letters)."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        if (at, last) in done:
            continue
        done.add((at, last))
        want = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 3, letters + "I", at, want))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, last))
            if fault > 1:
                extra = 3 if fault == 2 else 0
                if role == want or (role == "s" and last == ""):
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, role))
                if role != want:
                    heapq.heappush(queue, (cost + 3 + extra, letters + "R", at + 1, want))


def test_cheapest_edits_equal_search():
    random.seed(9)
    for _ in range(4000):
        turns = [(random.choice("suaauax "), random.choice([0, 1, 2, 3, 3, 3])) for _ in range(random.randrange(12))]
        assert cheapest_edits(turns) == _search(turns), turns


def test_long_conversation_costs_its_faults():
    turns = [("s", 3)] + [("u", 3), ("a", 3)] * 100_000
    turns[50_001] = ("u", 0)
    cost, letters = cheapest_edits(turns)
    assert cost == 7 and len(letters) == len(turns) + 1


@pytest.fixture(scope="module")
def rows():
    random.seed(4)
    texts = ["Yes.", "No", "Why?", "", " \t", "So it is. ", None, "Sure!\n", "é.", " "]
    out = [
        (conv, random.choice([None, *range(9)]), random.choice(["user", "assistant", "assistant", "system", None, "tool"]), random.choice(texts))
        for conv in range(60) for _ in range(random.randrange(1, 9))]
    return [*out, *out[:5], (60, 3, "user", "Long. " * 50_000), (60, 9, "assistant", "word " * 50_000)]


def test_reports_and_repaired_turns_agree(spark, rows):
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(6)
    report = {r.conv_id: r for r in conversation_report(table).collect()}
    repaired = {conv: [] for conv in report}
    for r in repair_conversations(table).orderBy("conv_id", "position").collect():
        repaired[r.conv_id].append(r)
    assert set(report) == {row[0] for row in rows}
    for conv, r in report.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conv),
                     key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        seen, turns = set(), []
        for _, role, text in own:
            end = text.strip(" \t\n\v\f\r")[-1:]
            turns.append((role[:1], 0 if not end else 1 if (role, text) in seen else 3 if end in ".!?" else 2))
            seen.add((role, text))
        assert (r.cost, r.audit) == _search(turns)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == k for _, f in turns) for k in range(3)]
        numbers = {t for t, _, _ in own if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        lines = "\n".join(f"{t.role}:{t.text}" for t in repaired[conv])
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        roles = "".join(t.role[0] for t in repaired[conv]).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2) and [t.edit for t in repaired[conv]] == [x for x in r.audit if x != "D"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_report(empty).count() == 0 and repair_conversations(empty).count() == 0


def test_turn_numbers_count_once():
    counts, _ = find_faults([(None, "user", "a."), (2, "user", "b."), (2, "user", "c."), (5, "user", "d.")])
    assert counts["gaps"] == 2 and counts["illegal"] == 3
