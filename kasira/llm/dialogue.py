"""Repair of the turn structure of conversations, at the least cost and with an audit.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant; it may also be empty. For every
length there is one such sequence of roles. The turns are aligned to all of them
by Wagner and Fischer's table of edit costs. Sequences differ only at their
front, so one table, read from the end, serves every length.

Only cells near the diagonal are filled: an alignment that strays w turns from it
inserts or deletes that many, so a repair cheaper than that (Ukkonen's rule) lies
within the band. The band is widened until its best repair is cheap enough.
Among the cheapest repairs of all lengths the audits are traced back and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
FAR = 1 << 60

TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
REPAIRED_TYPE = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, turns array<struct<role: string, text: string>>")


@dataclass(frozen=True)
class Turn:
    """One turn with its first fault, if it has any."""

    role: str
    text: str
    fault: str | None

    @property
    def lost(self) -> bool:
        """Blank and repeated turns can only be deleted."""
        return self.fault in ("blank", "duplicate")

    @property
    def surcharge(self) -> int:
        return TRUNCATED if self.fault == "truncated" else 0


def judged(turns: list[tuple[str, str]]) -> list[Turn]:
    """Find each turn's first fault: blank, a duplicate of an earlier one, or without an end of sentence."""
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip(SPACE)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        found.append(Turn(role, text, fault))
    return found


def wanted(left: int) -> str:
    """The role's initial where ``left`` turns are still to come, this one included."""
    return "a" if left % 2 else "u"


class Band:
    """Least costs of making the turns from i on into the last r turns of the alternation."""

    def __init__(self, turns: list[Turn], width: int) -> None:
        self.turns = turns
        live = [0]
        for turn in reversed(turns):
            live.append(live[-1] + (not turn.lost))
        live.reverse()
        self.low = [max(0, n - width) for n in live]
        self.rows: list[list[int]] = [[] for _ in live]
        for i in range(len(turns), -1, -1):
            row = self.rows[i]
            for r in range(self.low[i], live[i] + width + 1):
                cost = 0 if i == len(turns) and r == 0 else row[-1] + INSERT if row else FAR
                if i < len(turns):
                    cost = min(cost, DELETE + self.cost(i + 1, r), self.use(i, r))
                row.append(cost)

    def cost(self, i: int, r: int) -> int:
        at = r - self.low[i]
        return self.rows[i][at] if 0 <= at < len(self.rows[i]) else FAR

    def use(self, i: int, r: int) -> int:
        """Cost if turn i becomes the first of the last r turns."""
        turn = self.turns[i]
        if r == 0 or turn.lost:
            return FAR
        return turn.surcharge + (0 if turn.role[:1] == wanted(r) else REROLE) + self.cost(i + 1, r - 1)

    def openings(self, r: int) -> list[int]:
        """Costs of making the turns from i on into a system turn and r further ones, for every i."""
        costs = [FAR]
        for i in range(len(self.turns) - 1, -1, -1):
            turn = self.turns[i]
            kept = turn.surcharge + self.cost(i + 1, r) if turn.role[:1] == "s" and not turn.lost else FAR
            costs.append(min(kept, DELETE + costs[-1]))
        return costs[::-1]

    def trace(self, r: int, opening: list[int] | None) -> tuple[str, list[tuple[str, str]]]:
        """The audit that sorts first among the cheapest ones for this length, and the repaired turns."""
        audit, repaired, i = [], [], 0
        while opening is not None:
            turn = self.turns[i]
            i += 1
            if DELETE + opening[i] == opening[i - 1]:
                audit.append("D")
            else:
                audit.append("K")
                repaired.append((turn.role, turn.text))
                opening = None
        while i < len(self.turns) or r:
            cost = self.cost(i, r)
            if i < len(self.turns) and DELETE + self.cost(i + 1, r) == cost:
                audit.append("D")
                i += 1
                continue
            if r and INSERT + self.cost(i, r - 1) == cost:
                audit.append("I")
                repaired.append((ROLES[wanted(r)], ""))
            else:
                turn = self.turns[i]
                same = turn.role[:1] == wanted(r)
                audit.append("K" if same else "R")
                repaired.append((turn.role if same else ROLES[wanted(r)], turn.text))
                i += 1
            r -= 1
        return "".join(audit), repaired


def repair(turns: list[Turn]) -> tuple[int, str, list[tuple[str, str]]]:
    """``(cost, audit, repaired turns)`` of the cheapest repair; of several, the audit that sorts first."""
    forced = DELETE * sum(turn.lost for turn in turns)
    width = 2
    while True:
        band = Band(turns, width)
        ends = range(band.low[0] + band.low[0] % 2, band.low[0] + len(band.rows[0]), 2)
        found = [(band.cost(0, r), r, None) for r in ends]
        if any(turn.role[:1] == "s" for turn in turns):
            found += [(costs[0], r, costs) for r in range(max(2, ends.start - 2), ends.stop, 2)
                      for costs in [band.openings(r)]]
        least = min(cost for cost, _, _ in found)
        if least - forced < INSERT * (width + 1):
            return least, *min(band.trace(r, costs) for cost, r, costs in found if cost == least)
        width *= 2


def _report(turns: list[tuple[int | None, str, str]]) -> tuple:
    found = judged([(role, text) for _, role, text in turns])
    numbers = {number for number, _, _ in turns if number is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [turn.fault for turn in found]
    initials = [turn.role[:1] for turn in found]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *repair(found)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults, and its repair with an audit.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbouring roles
    that must not follow each other. ``audit`` has one letter per edit: Keep,
    Rerole, Delete or Insert. ``turns`` is the repaired conversation.

    Turns are taken by number, null first, then by role and text. Null roles and
    texts count as empty, so such a text is blank. Other columns are ignored. A
    conversation is repaired as a whole by one task, since it comes out as one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []

        def flush() -> pa.RecordBatch:
            *counts, audit, repaired = zip(*done, strict=True)
            done.clear()
            made = [[{"role": role, "text": text} for role, text in turns] for turns in repaired]
            names = [column.split()[0] for column in REPAIRED_TYPE.split(", ")[:8]]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in counts), pa.array(audit, pa.string()), pa.array(made, TURNS)],
                [*names, "turns"])

        key, rows = None, []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and conv_id != key:
                    done.append((key, *_report(rows)))
                    rows = []
                key = conv_id
                rows.append(turn)
            if done:
                yield flush()
        if rows:
            done.append((key, *_report(rows)))
            yield flush()

    ordered = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, REPAIRED_TYPE)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The reports of ``repair_conversations`` with a digest in place of the repaired turns."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
