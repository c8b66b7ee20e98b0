import hashlib
import heapq
import random
import re
from collections import Counter

import pytest

from daybatch.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, number int, kind string"


def plain_search(kinds):
    """Cheapest (cost, audit) by trying edit sequences in the order of cost and initials."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if (at, roles) in seen:  # came here before, as cheaply and with lesser initials
            continue
        seen.add((at, roles))
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(kinds):
            kind = kinds[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if kind != "-":
                extra = 3 if kind in repair.CUT else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + kind.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + role))


def test_cheapest_edits_match_a_plain_search():
    rnd = random.Random(5)
    for kinds in ["", "s", "uu", "sa", "-", "auau", "ssua"] + ["".join(rnd.choices("suaSUA?!-", k=rnd.randrange(6))) for _ in range(300)]:
        cost, audit, turns = repair.cheapest_edits(kinds)
        assert (cost, audit) == plain_search(kinds), kinds
        assert [at for at, _ in turns if at >= 0] == [i for i, e in enumerate(audit.replace("I", "")) if e != "D"]


def test_long_conversations():
    cost, audit, turns = repair.cheapest_edits("ua" * 20_000 + "u" * 3001)
    assert cost == 3 * 1501 and len(turns) == 43_002 and audit.startswith("KK")


def faults_by_hand(rows):
    """Facts of one conversation's rows, as plain loops."""
    said = [(r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows]
    rows = sorted(said, key=lambda r: (*r[:3], r[3][:32], hashlib.sha256(r[3].encode()).hexdigest()))
    seen, kinds, counts = set(), "", Counter()
    for _, _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] += 1
        kind = role[:1] if role[:1] in set("sua") else "?"
        kinds += "-" if fault in ("blank", "duplicate") else dict(zip(repair.WHOLE, repair.CUT))[kind] if fault else kind
    initials = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {r[1] for r in rows if r[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, turns = repair.cheapest_edits(kinds)
    lines = [f"{repair.ROLES.get(role) or rows[at][2]}:{rows[at][3] if at >= 0 else ''}" for at, role in turns]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest)


def test_report_matches_plain_loops(spark):
    rnd = random.Random(7)  # the turns are made up for this test
    texts = ["Yes.", "No!\n", "Well", " \t", "", None, "Why?", "é.", "a longer text that goes on for more than thirty-two letters 1.", "a longer text that goes on for more than thirty-two letters 2."]
    rows = [
        (rnd.choice([None, 1, 2, 3, 4, 5, 6]), rnd.choice([None, *range(12)]), rnd.choice(["user", "assistant", "system", "tool", None]), rnd.choice(texts), 1, "x")
        for _ in range(90)
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    named = spark.createDataFrame([(i,) for i in [None, 1, 2, 3, 4, 5, 6, 77, 77]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, named).collect()}
    want = {i: faults_by_hand([r for r in rows if r[0] == i]) for i in [None, 1, 2, 3, 4, 5, 6, 77]}
    assert got == want


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "Made up."), (1, 1, "assistant", "Yes.")]])
def test_sound_and_empty_tables_stay(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    facts, repaired = repair.repair(turns)
    assert [tuple(r) for r in repaired.orderBy("place").collect()] == [(i, n, role, text) for i, n, role, text in rows]
    assert facts.filter("cost > 0").count() == 0
