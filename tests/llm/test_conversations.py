"""Cheapest repairs of conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from tabcourier.llm import conversations

COLUMNS = "conv_id long, turn int, role string, text string, same int, audit string"


def plain(rows: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) by a search over single edits, cheapest first."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda q: (q[0] is not None, q[0] or 0, *q[1:]))
    turns = [t for t, *_ in rows if t is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.sub("[\x20\x09-\x0d]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(3, "I", 0, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((4, "D", 1, "", ""))
            if faults[at] in ("", "truncated"):
                more = 3 if faults[at] else 0
                steps += [(more, "K", 1, role, text), *((3 + more, "R", 1, r, text) for r in ("user", "assistant"))]
        for price, edit, taken, role, text in steps:
            after = roles + (role[:1] or "?") if edit != "D" else roles
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(heap, (cost + price, audit + edit, at + taken, after, lines if edit == "D" else (*lines, f"{role}:{text}")))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed: int, n: int) -> list[tuple]:
    """Made-up turns with every fault, odd roles and nulls."""
    r = random.Random(seed)
    texts = ["Fine.", "Is it?", "Yes!  \n", "cut off", "", " \t", None, "Ünï 漢字", "a" * 40 + "1.", "a" * 40 + "2."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "unknown"]
    return [(r.choice([None, k, k, k, k + 2]), r.choice(roles), r.choice(texts) if r.random() < 0.6 else f"Line {k}.") for k in range(n)]


def test_repairs_match_a_plain_search(spark):
    talks = {c: made_up(c, c % 12) for c in range(150)}
    talks[151], talks[152] = talks[150 - 3] * 2, [(0, "user", "Hello."), (1, "assistant", "Hello!")]
    rows = [(c, *row, 1, "x") for c, talk in talks.items() for row in talk] + [(None, 0, "user", "No conversation.", 1, "x")]
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(df, ids).collect()}
    assert found == {c: plain(talk) for c, talk in talks.items()}


def test_a_conversation_over_many_tasks(spark):
    turns = [(7, k, ("user", "assistant")[k % 2], f"Line {k % 9000}{'.' if k % 1000 else ''}", 1, "x") for k in range(20_000)]
    plan = conversations.plan_repairs(spark.createDataFrame(turns, COLUMNS).repartition(5)).collect()
    assert [(r.blank, r.duplicate, r.truncated, r.illegal, len(r.audit)) for r in plan] == [(0, 11_000, 9, 0, 20_000)]
    assert plan[0].cost == 11_000 * 4 + 9 * 3 and plan[0].audit == "K" * 9000 + "D" * 11_000


def test_rules_change_no_repair():
    r = random.Random(5)
    sequences = [np.array([r.choice([1, 2, 2, 1, 0, 3, 5, 9, 13, 14]) for _ in range(r.randrange(1, 40))]) for _ in range(60)] + [np.array([1] * 33)]
    grammar = conversations.Grammar()
    short = conversations.compress(sequences, grammar)
    assert sum(map(len, short)) < sum(map(len, sequences)) / 2

    def spelled(x: int) -> list[int]:
        return [x] if grammar._parts[x] is None else spelled(grammar._parts[x][0]) + spelled(grammar._parts[x][1])

    assert [[y for x in s.tolist() for y in spelled(x)] for s in short] == [s.tolist() for s in sequences]
    single = conversations.Grammar()
    assert [grammar.cheapest(s.tolist()) for s in short] == [single.cheapest(s.tolist()) for s in sequences]


def test_no_rows(spark):
    ids = spark.createDataFrame([(1,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in conversations.repair_report(spark.createDataFrame([], COLUMNS), ids).collect()] == [(1, 0, 0, 0, 0, 0, 0, "", empty)]
