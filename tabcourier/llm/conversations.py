"""Repair of damaged conversations with the fewest edits.

A good conversation is an optional system turn, then user and assistant turns in
alternation, or nothing at all.  Rows are kept, given another role or deleted, and
empty turns are inserted; the cheapest such edits are found for every conversation.

Only a conversation's roles and faults matter for that, one symbol for each row, and
few such sequences are different.  They are compressed by Re-Pair: pairs of symbols
that repeat become rules.  A symbol has a transfer matrix that tells, for every state
before and after it, the least cost and the edits behind it.  The matrix of a rule is
the min-plus product of its two parts, so each rule is worked out once for all
conversations that use it.  Edits are ropes: a rule keeps the state between its parts,
and the text is joined where it is asked for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcourier.llm.stored import stored
from tabcourier.llm.texts import rows_in_tasks
from tabcourier.runtime import broadcast_if_small

SPACES = " \t\n\x0b\x0c\r"
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
COMPLETE = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NEVER = 1 << 60

# A row's symbol: its role (system, user, assistant, other) and its first fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_ROLES = "suao"
# Rows joined in one step when a conversation's symbols are put in a row.
SEGMENT_BITS = 12


def _after_turn(state: int, role: str) -> int | None:
    """The state after a turn of ``role``, or None where it must not stand."""
    if role == "s":
        return SYSTEM if state == START else None
    if role == "u":
        return USER if state != USER else None
    return ASSISTANT if role == "a" and state == USER else None


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


def _symbol_edits(role: str, fault: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest (cost, edits) of one row from state to state, turns inserted before it included; ties to the least text."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state, cost, text = before, 0, ""
        for _ in range(3):
            options = [(DELETE, state)]
            if fault in (SOUND, TRUNCATED):
                options += [(KEEP, _after_turn(state, role)), (REROLE, _after_turn(state, _next_role(state)))]
            for edit, after in options:
                if after is not None:
                    extra = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
                    best[before, after] = min(best.get((before, after), (NEVER, "")), (cost + COST[edit] + extra, text + edit))
            state, cost, text = _after_turn(state, _next_role(state)), cost + COST[INSERT], text + INSERT
    return best


class Grammar:
    """Transfer matrices of symbols and rules: ``cost[x][p][q]`` and, for rules, the state between the parts."""

    def __init__(self):
        symbols = [_symbol_edits(role, fault) for fault in range(4) for role in _ROLES]
        self.cost = [[[s.get((p, q), (NEVER, ""))[0] for q in STATES] for p in STATES] for s in symbols]
        self._text = {(x, p, q): text for x, s in enumerate(symbols) for (p, q), (_, text) in s.items()}
        self._parts: list[tuple[int, int] | None] = [None] * len(symbols)
        self._between: list[list[list[int]] | None] = [None] * len(symbols)

    def edits(self, x: int, p: int, q: int) -> str:
        """The edits of symbol or rule ``x`` from state ``p`` to ``q``."""
        open_, key = [(x, p, q)], (x, p, q)
        while open_:
            x, p, q = open_[-1]
            if (x, p, q) not in self._text:
                (left, right), middle = self._parts[x], self._between[x][p][q]
                one, two = (left, p, middle), (right, middle, q)
                missing = [k for k in (one, two) if k not in self._text]
                if missing:
                    open_ += missing
                    continue
                self._text[x, p, q] = self._text[one] + self._text[two]
            open_.pop()
        return self._text[key]

    def _join(self, costs: Sequence[int], p: int, left, right: int, q: int) -> tuple[int, int]:
        """(cost, middle state) of the cheapest way over any middle state, ties to the least text."""
        totals = [min(NEVER, costs[m] + self.cost[right][m][q]) for m in STATES]
        least = min(totals)
        ways = [m for m in STATES if totals[m] == least]
        if least < NEVER and len(ways) > 1:
            ways.sort(key=lambda m: left(m) + self.edits(right, m, q))
        return least, ways[0]

    def rule(self, left: int, right: int) -> int:
        """A new rule for ``left`` followed by ``right``: the min-plus product of their matrices."""
        found = [[self._join(self.cost[left][p], p, lambda m, p=p: self.edits(left, p, m), right, q) for q in STATES] for p in STATES]
        self.cost.append([[c for c, _ in row] for row in found])
        self._between.append([[m for _, m in row] for row in found])
        self._parts.append((left, right))
        return len(self.cost) - 1

    def cheapest(self, sequence: Sequence[int]) -> tuple[int, str]:
        """(cost, edits) that make a whole conversation good."""
        costs, texts = [0, NEVER, NEVER, NEVER], [[""], [], [], []]
        for x in sequence:
            found = [self._join(costs, START, lambda m: "".join(texts[m]), x, q) for q in STATES]
            texts = [[*texts[m], self.edits(x, m, q)] if c < NEVER else [] for q, (c, m) in enumerate(found)]
            costs = [c for c, _ in found]
        missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        return min((costs[q] + n * COST[INSERT], "".join(texts[q]) + n * INSERT) for q, n in missing.items() if costs[q] < NEVER)


def _disjoint(pairs: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The most frequent repeated pairs, as far as no two can overlap in a sequence."""
    firsts, seconds, chosen = set(), set(), []
    for k in np.argsort(-counts, kind="stable"):
        if counts[k] < 2:
            break
        one, two = divmod(int(pairs[k]), size)
        if one not in seconds and two not in firsts and (one != two or one not in firsts):
            chosen.append((one, two))
            firsts.add(one)
            seconds.add(two)
    return chosen


def compress(sequences: list[np.ndarray], grammar: Grammar) -> list[np.ndarray]:
    """Re-Pair: replace repeated pairs of symbols by rules of ``grammar`` until no pair repeats within all sequences."""
    flat = np.concatenate([np.append(s, -1) for s in sequences]).astype(np.int64)
    while True:
        size = len(grammar.cost)
        inside = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
        pairs = flat[inside] * size + flat[inside + 1]
        # Of equal symbols in a run, every second pair counts, so that pairs don't overlap.
        same = flat[inside] == flat[inside + 1]
        begins = np.flatnonzero(np.diff(flat, prepend=-2) != 0)
        offset = inside - begins[np.searchsorted(begins, inside, side="right") - 1]
        usable = ~same | (offset % 2 == 0)
        inside, pairs = inside[usable], pairs[usable]
        distinct, counts = np.unique(pairs, return_counts=True)
        chosen = _disjoint(distinct, counts, size)
        if not chosen:
            return [s[:-1] for s in np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]]
        known = np.array(sorted(one * size + two for one, two in chosen))
        rules = np.array([grammar.rule(*divmod(int(k), size)) for k in known])
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hit = known[at] == pairs
        flat[inside[hit]] = rules[at[hit]]
        flat = np.delete(flat, inside[hit] + 1)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of every distinct sequence of symbols."""
    for batch in batches:
        names = batch.column(0).to_pylist()
        sequences = [np.frombuffer(s.encode(), dtype=np.uint8) - ord("A") for s in names]
        grammar = Grammar()
        solved = [grammar.cheapest(s.tolist()) for s in compress(sequences, grammar)]
        good = np.array([(one, two) in (("s", "u"), ("u", "a"), ("a", "u")) for one in _ROLES for two in _ROLES])
        faults = [np.bincount(s // 4, minlength=4)[1:] for s in sequences]
        illegal = [int((~good[(s[:-1] % 4) * 4 + s[1:] % 4]).sum()) for s in sequences]
        numbers = [*np.array(faults).reshape(-1, 3).T, illegal, [c for c, _ in solved]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), *(pa.array(n, pa.int64()) for n in numbers), pa.array([t for _, t in solved], pa.string())],
            names=["symbols", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )


def _turns(df: DataFrame) -> DataFrame:
    """The columns that matter; a null role or text is one space, and rows without a conversation are left out.

    Rows of one turn are ordered by role and text (texts that begin alike, by their hash).
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    turns = df.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return turns.select("*", F.left("text", F.lit(32)).alias("begin"), F.xxhash64("role", "text").alias("same"))


_ORDER = ["conv_id", "turn", "role", "begin", "same"]


def _symbol(first: Column) -> Column:
    """A letter for a row's role and first fault."""
    fault = F.when(F.col("blank"), BLANK).when(~first, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    role = F.instr(F.lit(_ROLES[:3]), F.col("initial"))
    return F.char(fault * 4 + F.when((role > 0) & (F.col("initial") != ""), role - 1).otherwise(3) + ord("A"))


def plan_repairs(df: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation in ``df`` (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers that are missing between the first and the
    last), blank, duplicate, truncated (rows by their first fault), illegal (turns that
    must not follow each other), cost and audit, the initials of the edits in order.
    """
    end = F.rtrim("text", F.lit(SPACES))
    rows = _turns(df).select(*_ORDER, F.left("role", F.lit(1)).alias("initial"), (end == "").alias("blank"), F.right(end, F.lit(1)).isin(".", "!", "?").alias("ended"))
    # Rows are ordered over all tasks, so a conversation may be of any length.
    ordered = rows.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    numbered = stored(ordered.select("conv_id", "turn", "same", "initial", "blank", "ended", F.monotonically_increasing_id().alias("n")), "conversation-rows")

    repeated = numbered.groupBy("conv_id", "same").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    marked = numbered.join(broadcast_if_small(repeated), ["conv_id", "same"], "left")
    symbol = _symbol(F.coalesce(F.col("n") == F.col("first"), F.lit(True)))

    def in_order(place: str, text: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, text))), lambda x: x[text]), "")

    segments = marked.select("conv_id", "n", symbol.alias("symbol"), F.shiftright("n", SEGMENT_BITS).alias("segment")).groupBy("conv_id", "segment").agg(in_order("n", "symbol").alias("symbols"))
    sequences = stored(segments.groupBy("conv_id").agg(in_order("segment", "symbols").alias("symbols")), "conversation-symbols")
    solved = "symbols string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    solutions = stored(rows_in_tasks(sequences.select("symbols").distinct(), _solve, solved), "conversation-repairs")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = numbered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    found = sequences.join(broadcast_if_small(solutions), "symbols").join(gaps, "conv_id")
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns; each conversation's edits come before its rows."""
    names = {"u": "user", "a": "assistant"}
    conv, audit, at, state, place = None, "", 0, START, 0
    out: list[tuple] = []

    def inserted() -> None:
        nonlocal at, state, place
        while audit[at : at + 1] == INSERT:
            role = _next_role(state)
            out.append((conv, place, names[role], ""))
            at, state, place = at + 1, _after_turn(state, role), place + 1

    for batch in batches:
        kind = batch.schema.field(0).type
        for own, edits, role, text in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
            if edits is not None:
                inserted()
                conv, audit, at, state, place = own, edits, 0, START, 0
                continue
            inserted()
            edit, at = audit[at], at + 1
            if edit != DELETE:
                initial = role[:1] if edit == KEEP else _next_role(state)
                out.append((conv, place, role if edit == KEEP else names[initial], text))
                state, place = _after_turn(state, initial), place + 1
        if out:
            yield _turn_rows(out, kind)
            out.clear()
    inserted()
    if out:
        yield _turn_rows(out, kind)


def _turn_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), (kind, pa.int64(), pa.string(), pa.string()), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["conv_id", "turn", "role", "text"])


def repair(df: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations (conv_id, turn, role, text), turns counted from 0.

    ``plan`` is what ``plan_repairs`` returns for ``df``.  A conversation's turns follow each other in one partition.
    """
    heads = plan.select("conv_id", "audit")
    rows = _turns(df).unionByName(heads, allowMissingColumns=True)
    key = dict(df.dtypes)["conv_id"]
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])
    return rows_in_tasks(placed.select("conv_id", "audit", "role", "text"), _apply, f"conv_id {key}, turn long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for own, turn, role, text in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
            if turn == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = own, hashlib.sha256()
            digest.update(f"{'' if turn == 0 else chr(10)}{role}:{text}".encode())
        kind = batch.schema.field(0).type
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done])], names=["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def repair_report(df: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conv_id of ``conversations``.

    The text is ``role:text`` of all turns, joined by line feeds.  Conversations without rows in ``df`` are good as they are.
    """
    plan = stored(plan_repairs(df), "conversation-plans")
    digests = rows_in_tasks(repair(df, plan), _digest, f"conv_id {dict(df.dtypes)['conv_id']}, sha256 string")
    found = conversations.select("conv_id").dropna().distinct().join(plan, "conv_id", "left").join(digests, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
