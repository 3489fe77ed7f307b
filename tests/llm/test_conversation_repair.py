"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tarja.llm import conversation_repair as repair

GOOD = re.compile(r"(s?(ua)+)?")


def best_edits(turns):
    """Cost and letters of the cheapest edits, by trying them all in order of cost and letters."""
    queue = [(0, "", 0, "")]
    done = set()
    while True:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, letters
        if (at, roles) in done or not GOOD.fullmatch(roles) and not any(GOOD.fullmatch(roles + x) for x in ("a", "ua")):
            continue
        done.add((at, roles))
        steps = [(5, "I", at, x) for x in "ua"] if len(roles) < len(turns) + 3 else []
        if at < len(turns):
            fault, initial = turns[at]
            steps.append((2, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                steps += [(1 + extra, "R", at + 1, x) for x in "ua"] + [(extra, "K", at + 1, initial or "?")]
        for more, letter, then, role in steps:
            heapq.heappush(queue, (cost + more, letters + letter, then, roles + role))


def random_turns(rng, n):
    return [(rng.choice([None, None, None, "blank", "duplicate", "truncated"]), rng.choice("ssuuuaaax")) for _ in range(n)]


def test_cheapest_repair_equals_a_full_search(monkeypatch):
    rng = random.Random(1)
    cases = [random_turns(rng, rng.randint(0, 7)) for _ in range(400)]
    expected = [best_edits(turns) for turns in cases]
    for block in (128, 2, 1):
        monkeypatch.setattr(repair, "BLOCK", block)
        assert [repair.cheapest_repair(turns) for turns in cases] == expected


def test_blocks_do_not_change_long_repairs(monkeypatch):
    rng = random.Random(2)
    turns = random_turns(rng, 3000)
    found = repair.cheapest_repair(turns)
    monkeypatch.setattr(repair, "BLOCK", 4000)
    assert repair.cheapest_repair(turns) == found


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))
    codes, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        codes.append((fault, role[:1]))
    cost, audit = best_edits(codes)
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    kinds = [sum(f == kind for f, _ in codes) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1] + b[1] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:], strict=False))
    repaired, rest = [], iter(turns)
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(rest)
        expected = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
        if letter != "D":
            repaired.append((role if letter == "K" else expected, text))
    return (gaps, *kinds, illegal, cost, audit), repaired


def test_reports_and_repaired_turns_equal_a_plain_model(spark):
    rng = random.Random(3)
    # Made-up turns, some of them deliberately broken.
    texts = ["Yes.", "No!", "What?", "cut off", "", " \n", "a. \t", "Ende　", "x" * 5000 + "."]
    table = {}
    for i in [None, *(2**60 + i for i in range(40))]:
        table[i] = [(rng.choice([None, *range(8)]), rng.choice(["system", "user", "assistant", "assistant", "", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 7))]
        table[i] += table[i][:1] * rng.randint(0, 1)
    rows = [(i, *turn, 9) for i, turns in table.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    reports = repair.repair_reports(turns)
    expected = {i: plain_report(t) for i, t in table.items()}
    assert {r["conv_id"]: tuple(r)[1:] for r in reports.collect()} == {i: e[0] for i, e in expected.items()}
    repaired = repair.repaired_turns(turns, reports).collect()
    found = {i: [(r["role"], r["text"]) for r in sorted((r for r in repaired if r["conv_id"] == i), key=lambda r: r["place"])] for i in table}
    assert found == {i: e[1] for i, e in expected.items()}
    lines = {i: "\n".join(f"{role}:{text}" for role, text in e[1]) for i, e in expected.items()}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.repair_digests(turns, reports).collect()}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in lines.items()}


def test_nulls_and_an_empty_table(spark):
    schema = "conv_id string, turn long, role string, text string"
    turns = spark.createDataFrame([("a", None, None, None)], schema)
    assert [tuple(r) for r in repair.repair_reports(turns).collect()] == [("a", 0, 1, 0, 0, 0, 2, "D")]
    nothing = spark.createDataFrame([], schema)
    assert repair.repair_digests(nothing, repair.repair_reports(nothing)).count() == 0
