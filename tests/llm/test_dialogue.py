"""Conversation repair against a search over all edit sequences."""

from __future__ import annotations

import heapq
import random

from kasira.llm import dialogue
from kasira.llm.dialogue import DELETE, INSERT, REROLE, ROLES

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}   # which role may follow which
ENDS = ("", "a")


def cheapest(turns):
    """The least ``(cost, audit, repaired)``, by trying edits in order of cost."""
    queue, found, tried = [(0, "", (), 0, "")], [], set()
    while queue:
        cost, audit, out, i, last = heapq.heappop(queue)
        if found and cost > found[0][0]:
            break
        if (audit, out) in tried:
            continue
        tried.add((audit, out))
        if i == len(turns) and last in ENDS:
            found.append((cost, audit, list(out)))
        for role in FOLLOW[last].replace("s", ""):
            heapq.heappush(queue, (cost + INSERT, audit + "I", (*out, (ROLES[role], "")), i, role))
        if i < len(turns):
            turn = turns[i]
            heapq.heappush(queue, (cost + DELETE, audit + "D", out, i + 1, last))
            for role in () if turn.lost else FOLLOW[last]:
                if role == turn.role[:1]:
                    said = (*out, (turn.role, turn.text))
                    heapq.heappush(queue, (cost + turn.surcharge, audit + "K", said, i + 1, role))
                elif role != "s":
                    said = (*out, (ROLES[role], turn.text))
                    heapq.heappush(queue, (cost + turn.surcharge + REROLE, audit + "R", said, i + 1, role))
    return min(found)


def test_repairs_equal_search_over_all_edits():
    draw = random.Random(8)
    for _ in range(400):
        # Made-up turns, many of them damaged.
        said = [(draw.choice(["system", "user", "assistant", "user", "assistant", " "]),
                 draw.choice(["a.", "b", "c!", "", "d.", "e?"])) for _ in range(draw.randint(0, 5))]
        turns = dialogue.judged(said)
        assert dialogue.repair(turns) == cheapest(turns)


def test_long_conversation_widens_its_band():
    turns = dialogue.judged([("user", f"{i}.") for i in range(60)])
    cost, audit, repaired = dialogue.repair(turns)
    assert cost == 30 * REROLE and audit == "KR" * 30 and len(repaired) == 60


def test_reports(spark):
    # Made-up conversations: a whole one, one with every fault, one without any words.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, None, "user", "cut"), (2, 4, "user", "Again."), (2, 4, "user", "Again."), (2, 7, "user", " \n"),
            (3, None, None, None)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id int, turn int, role string, text string, cost string")
    got = {r.conv_id: r for r in dialogue.repair_conversations(turns).collect()}
    assert (got[1].cost, got[1].audit, got[1].gaps, got[1].illegal) == (0, "KKK", 0, 0)
    assert got[1].turns[0].role == "system"
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal) == (2, 1, 1, 1, 3)
    assert (got[3].blank, got[3].cost, got[3].audit, got[3].turns) == (1, DELETE, "D", [])
    assert dialogue.repair_conversations(turns.limit(0)).count() == 0
