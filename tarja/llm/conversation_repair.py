"""Cheapest repair of conversations with lost, blank, repeated or cut-off turns.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns in
pairs. Turns may be kept, deleted or given to the other speaker, and empty turns may be inserted, at
different costs. The first letters of the edits form the conversation's audit. Of all cheapest repairs,
the one with the alphabetically least audit is chosen.

A graph decides both at once. Its nodes are a place between two turns and what the repaired conversation needs next; its
edges edit one turn. An edge's weight is one integer: the cost in the high digits, and the edit's letters at their
place in the low ones, with zeros where there is no letter. The smallest sum is the cheapest repair, and its low
digits spell the audit.

Turns are compared in blocks, so integers stay short in conversations of any length. A block starts
from the order of the repairs that may follow it. Texts are never gathered: a
conversation's turns stream past in order, and only a letter per turn is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarja.llm.common import whole

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
BLOCK = 128

# What a conversation so far needs next, and what each role's turn then leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
SPEAKER = {AFTER_USER: ("a", "assistant")}  # every other state needs a user
COMPLETE = {START, AFTER_ASSISTANT}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = [*((name, pa.int64()) for name in COUNTS), ("audit", pa.string())]
AUDIT = len(REPORT)  # its place in a row, behind the id
# Characters that a task returns at a time.
HELD_CHARS = 2_000_000


def needed(state: int) -> tuple[str, str]:
    """Initial and role of the speaker whose turn it is."""
    return SPEAKER.get(state, ("u", "user"))


def edits(fault: str | None, initial: str) -> list[tuple[int, int, int, int]]:
    """The ways to edit a turn, an inserted turn before it included: (state before, state after, cost, two octal digits).

    Two insertions in a row lead back to what was needed before, so no cheapest repair has them.
    """
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for before in FOLLOWS:
        inserted = FOLLOWS[before][needed(before)[0]]
        for state, cost, first in ((before, 0, ""), (inserted, INSERT, "I")):
            ways = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = CUT_OFF if fault == "truncated" else 0
                ways.append((FOLLOWS[state][needed(state)[0]], REROLE + extra, "R"))
                if initial in FOLLOWS[state]:
                    ways.append((FOLLOWS[state][initial], KEEP + extra, "K"))
            for after, more, letter in ways:
                digits = [LETTERS[x] for x in first + letter] + [0]
                way = cost + more, digits[0] * 8 + digits[1]
                best[before, after] = min(way, best.get((before, after), way))
    return [(before, after, *way) for (before, after), way in best.items()]


def cheapest_repair(turns: list[tuple[str | None, str]]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns given as (fault, role initial)."""
    ways: dict[tuple[str | None, str], list[tuple[int, int, int, int]]] = {}
    # Behind the last turn, one insertion may complete a pair. Rank orders the audits that may follow.
    cost, rank, audits = {s: 0 for s in COMPLETE} | {AFTER_USER: INSERT}, {s: 0 for s in COMPLETE} | {AFTER_USER: 1}, []
    blocks = [turns[at : at + BLOCK] for at in range(0, len(turns), BLOCK)]
    for block in reversed(blocks):
        high = 6 * len(block) + 2
        weight = {s: (cost[s] << high) + rank[s] for s in cost}
        for place, turn in enumerate(reversed(block)):
            if turn not in ways:
                ways[turn] = edits(*turn)
            before: dict[int, int] = {}
            for state, after, more, digits in ways[turn]:
                if after in weight:
                    total = weight[after] + (more << high) + (digits << 6 * place + 2)
                    before[state] = min(total, before.get(state, total))
            weight = before
        ends = {rank[s]: s for s in rank}
        spelled = {s: w & (1 << high) - 1 for s, w in weight.items()}
        audits.append({s: (format(w >> 2, f"0{2 * len(block)}o"), ends[w & 3]) for s, w in spelled.items()})
        cost = {s: w >> high for s, w in weight.items()}
        order = sorted(set(spelled.values()))
        rank = {s: order.index(w) for s, w in spelled.items()}
    audit, state = [], START
    for choices in reversed(audits):
        digits, state = choices[state]
        audit.append(digits)
    letters = "".join(audit).translate(str.maketrans("1234", "DIKR", "0"))
    return cost[START], letters + "I" * (state == AFTER_USER)


def _faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``body`` (a digest of the text), ``fault``, ``initial`` and ``seen`` of each turn."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = turns.select("conv_id", "turn", "role", _body(), last.alias("last"), F.left("role", F.lit(1)).alias("initial"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "body").orderBy("turn"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("seen") > 1, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return rows.withColumn("seen", seen).withColumn("fault", fault).drop("last")


def _body() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("body")


def _over_rows(work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: list[tuple[str, pa.DataType]]):
    """``work``, from ordered rows to rows that start with the conversation's id, as a function over record batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), *columns])
        arrive = (zip(*(c.to_pylist() for c in b.columns), strict=True) for b in chain([first], batches))
        held, size = [], 0
        for row in work(chain.from_iterable(arrive)):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size > HELD_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    return run


def _reported(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its turns' (conv_id, turn, fault, initial) in order."""
    known: dict[tuple, tuple] = {}
    for conv_id, turns in groupby(rows, itemgetter(0)):
        codes, low, high, numbers = [], None, None, 0
        for _, turn, *code in turns:
            codes.append(known.setdefault(tuple(code), tuple(code)))
            if turn is not None and turn != high:
                low, high, numbers = turn if low is None else low, turn, numbers + 1
        gaps = high - low + 1 - numbers if numbers else 0
        faults = [sum(fault == kind for fault, _ in codes) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a + b not in ("su", "ua", "au") for (_, a), (_, b) in pairwise(codes))
        yield conv_id, gaps, *faults, illegal, *cheapest_repair(codes)


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), whole("role").alias("role"), whole("text").alias("text"))


def _ddl(turns: DataFrame, columns: list[tuple[str, pa.DataType]]) -> str:
    names = [f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in columns]
    return ", ".join([f"conv_id {turns.schema['conv_id'].dataType.simpleString()}", *names])


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns count in order of ``turn``
    (nulls first), role and the text's digest. Null roles and texts are empty, and rows without a conversation id form one conversation.

    ``gaps`` counts missing turn numbers. A turn has one fault: ``blank``, ``duplicate`` of an earlier one, or ``truncated``, without a
    closing mark. ``illegal`` counts neighbours in an order that no good conversation has. ``cost`` and ``audit`` describe the repair.
    """
    ordered = _faults(_clean(turns)).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "body", "seen")
    return ordered.select("conv_id", "turn", "fault", "initial").mapInArrow(_over_rows(_reported, REPORT), _ddl(turns, REPORT))


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits; ``turns`` end in role and text."""
    state = START
    for letter in audit:
        role, text = needed(state)[1], ""
        if letter != "I":
            *_, own, text = next(turns)
            role = own if letter == "K" else role
        if letter != "D":
            state = FOLLOWS[state][role[:1]]
            yield role, text


def _with_reports(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Each conversation's report, then its turns in order. Texts are shuffled once and never joined."""
    heads = reports.withColumns({"head": F.lit(0), "turn": F.lit(0).cast("long"), "body": F.lit(b""), "role": F.lit(""), "text": F.lit("")})
    rows = _clean(turns).withColumns({"head": F.lit(1), "body": _body()})
    ordered = heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "head", "turn", "role", "body").select(*reports.columns, "role", "text")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``role`` and ``text`` of the repaired conversations, places counted from 0.

    ``reports`` are those of the same turns.
    """

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            audit = next(conversation)[AUDIT]
            yield from ((conv_id, place, *turn) for place, turn in enumerate(_edited(audit, conversation)))

    columns = [("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    return _with_reports(turns, reports).mapInArrow(_over_rows(repaired, columns), _ddl(turns, columns))


def repair_digests(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``reports`` with ``repaired_sha256``, a digest of each conversation's repaired turns as lines ``role:text``."""

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, conversation in groupby(rows, itemgetter(0)):
            report, digest, mark = next(conversation)[: AUDIT + 1], hashlib.sha256(), ""
            for role, text in _edited(report[AUDIT], conversation):
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            yield *report, digest.hexdigest()

    columns = [*REPORT, ("repaired_sha256", pa.string())]
    return _with_reports(turns, reports).mapInArrow(_over_rows(digested, columns), _ddl(turns, columns))
