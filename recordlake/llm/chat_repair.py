"""Repair the turn structure of conversations with the cheapest edits.

A conversation should read system (or not), then user and assistant in turn.
Its turns are aligned with that string at every length that could still be
cheapest, in one Wagner-Fischer table from the last turn backwards: an entry is
the least cost of making turns from there on the last so many of the string. A
quick repair gives a cost to beat, and the table keeps to Ukkonen's band around
its diagonal, since further off it would cost more. Of equally cheap audits,
traced back for every length, the least in ASCII order is taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.llm.tables import ASCII_SPACE

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
ROLE = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
_NEVER = 1 << 28


def turn_faults(roles: list[str], texts: list[str]) -> list[str | None]:
    """The first fault of every turn: blank, duplicate (role and text came before), truncated (ends without ``.!?``)."""
    seen, out = set(), []
    for turn in zip(roles, texts):
        end = turn[1].rstrip(ASCII_SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if turn in seen else None if end in ".!?" else "truncated")
        seen.add(turn)
    return out


def cheapest_audit(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """(cost, audit): the edits, in order, that make roles with these initials read ``(s?(ua)+)?``.

    K keeps a turn, R gives it the role user or assistant, D deletes it (blank
    and duplicate ones always), I inserts an empty turn. Memory grows with the
    number of turns times the cost.
    """
    n = len(initials)
    usable = np.array([f not in ("blank", "duplicate") for f in faults], bool)
    extra = np.array([TRUNCATED_COST if f == "truncated" else 0 for f in faults], np.int64)
    least = int(np.where(usable, extra, DELETE_COST).sum())
    # The cost to beat: keep all usable turns in place, with new roles where they differ.
    kept = [initials[i] for i in np.flatnonzero(usable)]
    quick = least + REROLE_COST * sum(role != "ua"[i % 2] for i, role in enumerate(kept)) + INSERT_COST * (len(kept) % 2)
    half = (min(quick, DELETE_COST * n) - least) // 2 + 1
    after = np.append(np.cumsum(usable[::-1])[::-1], 0)

    # left[i, j - after[i] + half]: turns from i on become the last j of the string.
    left = np.full((n + 1, 2 * half + 2), _NEVER, np.int32)
    offsets = np.arange(-half, half + 1)
    left[n, :-1] = np.where(offsets >= 0, INSERT_COST * offsets, _NEVER)
    for i in range(n - 1, -1, -1):
        j, below = offsets + after[i], left[i + 1]
        if usable[i]:
            role = np.where(initials[i] == "u", j % 2 == 0, (j % 2 == 1) & (initials[i] == "a"))
            best = np.where(j > 0, below[:-1] + np.where(role, 0, REROLE_COST) + extra[i], _NEVER)
            best = np.minimum(best, below[1:] + DELETE_COST)
        else:
            best = below[:-1] + DELETE_COST
        best = np.where(j >= 0, best, _NEVER)
        best = np.minimum.accumulate(best - INSERT_COST * j) + INSERT_COST * j
        left[i, :-1] = np.where(j >= 0, np.minimum(best, _NEVER), _NEVER)

    def cost(i: int, j: int) -> int:
        at = j - after[i] + half
        return int(left[i, at]) if 0 <= at <= 2 * half else _NEVER

    def trace(i: int, j: int) -> str:
        out = []
        while i < n or j:
            now = cost(i, j)
            if i < n and cost(i + 1, j) + DELETE_COST == now:
                out.append("D")
                i += 1
            elif j and cost(i, j - 1) + INSERT_COST == now:
                out.append("I")
                j -= 1
            else:
                out.append("K" if initials[i] == "au"[j % 2 == 0] else "R")
                i, j = i + 1, j - 1
        return "".join(out)

    # (cost, turns deleted before a system turn that stays or -1, first aligned turn, length)
    ends = [(cost(0, j), -1, 0, j) for j in range(0, after[0] + half + 1, 2)]
    for i in range(n):
        if DELETE_COST * i > quick:
            break
        if usable[i] and initials[i] == "s":
            ends += [(DELETE_COST * i + int(extra[i]) + cost(i + 1, j), i, i + 1, j) for j in range(2, after[i + 1] + half + 1, 2)]
    cheapest = min(e[0] for e in ends)
    return cheapest, min(("D" * before + "K" if before >= 0 else "") + trace(i, j) for c, before, i, j in ends if c == cheapest)


def apply_audit(audit: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The turns (role, text) that the edits of an audit leave."""
    out: list[tuple[str, str]] = []
    at = 0
    for edit in audit:
        due = ROLE["a" if out and out[-1][0][:1] == "u" else "u"]
        if edit != "D":
            out.append((due if edit in "IR" else roles[at], "" if edit == "I" else texts[at]))
        at += edit != "I"
    return out


_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role:string,text:string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repair(table: pa.Table) -> pa.Table:
    keys = [(name, "ascending") for name in ("turn", "role", "text")]
    table = table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))
    roles, texts = table["role"].to_pylist(), table["text"].to_pylist()
    numbers = {t for t in table["turn"].to_pylist() if t is not None}
    faults = turn_faults(roles, texts)
    initials = [r[:1] for r in roles]
    cost, audit = cheapest_audit(initials, faults)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    turns = [{"role": role, "text": text} for role, text in apply_audit(audit, roles, texts)]
    counts = [gaps, *(faults.count(f) for f in FAULTS), illegal, cost]
    arrays = [table["conv_id"].slice(0, 1).combine_chunks(), *(pa.array([c], pa.int64()) for c in counts), pa.array([audit]), pa.array([turns], _TURNS)]
    return pa.table(arrays, ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "turns"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns).

    ``turns`` has conv_id, turn, role and text. The counts are of turn numbers
    missing in between, of turns by their first fault, and of neighbours whose
    roles may not follow one another; ``cost`` and ``audit`` are the cheapest
    edits, ``turns`` what they leave. Turns go by number, those without one
    first; equal numbers by role and text. Null roles and texts count as empty,
    rows with a null conv_id are one conversation, other columns are ignored.
    Conversations named in ``conversations`` (conv_id) that have no turns come
    with zeros, an empty audit and no turns. One task holds a conversation whole.
    """
    clean = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    repaired = clean.groupBy("conv_id").applyInArrow(_repair, _SCHEMA)
    if conversations is None:
        return repaired
    named = conversations.select(F.col("conv_id").cast("long").alias("_named")).distinct()
    joined = named.join(repaired, F.col("_named").eqNullSafe(F.col("conv_id")), "left")
    none = F.array().cast("array<struct<role:string,text:string>>")
    filled = joined.fillna(0, ["gaps", *FAULTS, "illegal", "cost"]).fillna("", ["audit"]).withColumn("turns", F.coalesce("turns", none))
    return filled.withColumn("conv_id", F.col("_named")).drop("_named")


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_conversations`` with a digest of the repaired ``role:text`` lines in place of the turns."""
    repaired = repair_conversations(turns, conversations)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
