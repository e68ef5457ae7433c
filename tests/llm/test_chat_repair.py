"""The cheapest repair of conversations, against a search over all edits. All chats are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random
import re

from recordlake.llm import chat_repair
from recordlake.llm.chat_repair import apply_audit, cheapest_audit

GRAMMAR = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit int, cost string"


def _search(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Try edits in order of cost, then ASCII, until one gives a well-formed conversation."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(initials) and GRAMMAR.fullmatch(roles):
            return cost, audit
        if not (GRAMMAR.fullmatch(roles) or GRAMMAR.fullmatch(roles + "a") or roles == "s"):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (initials[at] or "?")))
                for role in "ua":
                    heapq.heappush(heap, (more + 2, audit + "R", at + 1, roles + role))


def test_audits_are_the_cheapest_and_the_least():
    for n in range(4):
        for initials in itertools.product("suat", repeat=n):
            assert cheapest_audit(list(initials), [None] * n) == _search(list(initials), [None] * n), initials
    draw = random.Random(5)
    for _ in range(400):
        n = draw.randrange(1, 7)
        initials = draw.choices(["s", "u", "a", "t", ""], [1, 4, 4, 1, 1], k=n)
        faults = draw.choices([None, "blank", "duplicate", "truncated"], [5, 1, 1, 2], k=n)
        assert cheapest_audit(initials, faults) == _search(initials, faults), (initials, faults)


def test_long_conversations_are_repaired():
    draw = random.Random(6)
    initials = [draw.choice("ua") if i % 9 == 0 else "ua"[i % 2] for i in range(3000)]
    faults = [draw.choice(["blank", "truncated"]) if i % 11 == 0 else None for i in range(3000)]
    cost, audit = cheapest_audit(initials, faults)
    roles = "".join(r[:1] for r, _ in apply_audit(audit, initials, [""] * 3000))
    assert GRAMMAR.fullmatch(roles)
    assert cost == 3 * audit.count("D") + 2 * audit.count("I") + 2 * audit.count("R") + sum(f == "truncated" and e != "D" for f, e in zip(faults, audit.replace("I", "")))


def test_whole_conversations(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "user", "Still there?"), (2, 6, "assistant", "I was cut"),
        (3, None, "system", "Be kind."), (3, 4, "assistant", " \n"),
        (4, None, None, None), (None, 1, "user", "Who am I?"), (None, None, "system", "x" * 500_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    named = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 9, None)], "conv_id long")
    found = {r.conv_id: r for r in chat_repair.repair_conversations(turns, named).collect()}
    assert set(found) == {1, 2, 3, 4, 9, None}
    facts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert facts(found[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert facts(found[2]) == (3, 0, 1, 1, 2, 6, "KDIKK")
    assert [tuple(t) for t in found[2].turns] == [("user", "Hi."), ("assistant", ""), ("user", "Still there?"), ("assistant", "I was cut")]
    assert facts(found[3]) == (0, 1, 0, 0, 1, 6, "DD")
    assert facts(found[4]) == (0, 1, 0, 0, 0, 3, "D")
    assert facts(found[9]) == (0, 0, 0, 0, 0, 0, "") and found[9].turns == []
    assert found[None].audit == "KKI" and [t.role for t in found[None].turns] == ["system", "user", "assistant"]
    assert chat_repair.repair_conversations(turns.limit(0)).count() == 0
