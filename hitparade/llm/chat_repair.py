"""Repair the structure of conversations at the least cost, by parsing their turns.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Turns can be kept, given to the other speaker, deleted or inserted,
each at a price.  The parser is a weighted CYK over spans of turns.  Its grammar in
Chomsky normal form has a symbol (p, q) for the turns that lead from state p to state
q, the rules (p, r) -> (p, q) (q, r), and (p, q) -> turn for each edit of one turn.
A cell holds the least (cost, audit) of a symbol over a span, the audit being the
initials of the edits.  Insertions need no turn, so every cell of one turn is closed
under them on both sides.

Whatever the point at which a span is split, these symbols give the same best cell.
One split is therefore enough, and spans of doubling length replace the cubic table:
turns are parsed in chunks of bounded length, and the chunks of a conversation are
combined in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitparade.llm.staging import written

STATES = range(4)
BEGIN, SYSTEM, USER, ASSISTANT = STATES
#: Where a role leads from each state in which it may stand.
STEPS = {"s": {BEGIN: SYSTEM}, "u": {BEGIN: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SOUND = (BEGIN, ASSISTANT)
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: A letter for each turn: its role (x: any other), in upper case if its text is cut off, or a digit if it has to go.
ROLES = "suax"
GONE = "0123"
LEGAL = ("su", "ua", "au")
#: Turns in one chunk of a conversation, as a power of two.
CHUNK_BITS = 12

Cell = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """Cells of two neighbouring spans give the cell of both."""
    best: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for r in STATES:
            if (q, r) in right:
                more, rest = right[q, r]
                found = (cost + more, audit + rest)
                if (p, r) not in best or found < best[p, r]:
                    best[p, r] = found
    return best


def _least(*cells: Cell) -> Cell:
    return {key: min(c[key] for c in cells if key in c) for key in {k for c in cells for k in c}}


NOTHING: Cell = {(p, p): (0, "") for p in STATES}
_ONE: Cell = {(p, q): (INSERT, "I") for role in "ua" for p, q in STEPS[role].items()}
#: The cheapest insertions from state to state; a third one never pays, as it returns to a state already met.
INSERTED = _least(NOTHING, _ONE, _join(_ONE, _ONE))


@lru_cache(maxsize=None)
def _letter(letter: str) -> Cell:
    """The cell of one turn."""
    edits = [{(p, p): (DELETE, "D") for p in STATES}]
    if letter not in GONE:
        extra = CUT_OFF if letter.isupper() else 0
        edits.append({(p, q): (extra, "K") for p, q in STEPS.get(letter.lower(), {}).items()})
        edits += [{(p, q): (extra + REROLE, "R") for p, q in STEPS[role].items()} for role in "ua"]
    return _join(_join(INSERTED, _least(*edits)), INSERTED)


def _combine(cells: list[Cell]) -> Cell:
    """Combine neighbouring spans until one is left."""
    while len(cells) > 1:
        pairs = [_join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0] if cells else NOTHING


@lru_cache(maxsize=20_000)
def _parse_short(letters: str) -> Cell:
    return _combine([_letter(x) for x in letters])


def parse(letters: str) -> Cell:
    """The cell of a span of turns; spans of eight turns recur, so they are remembered."""
    return _combine([_parse_short(letters[i:i + 8]) for i in range(0, len(letters), 8)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest sound conversation, ties to the least audit."""
    return min(cell[BEGIN, end] for end in SOUND if (BEGIN, end) in cell)


def repaired_roles(audit: str) -> Iterator[tuple[str, str | None]]:
    """Every edit with the role of the turn that it leaves, null for a deletion."""
    left = len(audit) - audit.count("D")
    place = 0
    for edit in audit:
        if edit == "D":
            yield edit, None
        else:
            yield edit, "system" if left % 2 and not place else ("user", "assistant")[(place - left % 2) % 2]
            place += 1


def _illegal(roles: str) -> int:
    return sum(roles[i:i + 2] not in LEGAL for i in range(len(roles) - 1))


def _fault(first: Column) -> Column:
    last = F.regexp_extract(F.col("text"), r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return (F.when(last == "", "blank").when(~first, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated"))


def faults(turns: DataFrame, order: Sequence[str] = ("turn",)) -> DataFrame:
    """Write (conv_id, turn, role, text, place, fault) with places that follow conversation and ``order``.

    The fault of a turn is the first of: ``blank`` (no character but white space),
    ``duplicate`` (role and text stand earlier in the conversation) and ``truncated``
    (the last such character is not ``.``, ``!`` or ``?``).  Rows of one conversation
    take neighbouring places, except from one part of the sorted table to the next.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = written(turns.orderBy("conv_id", *order).select("conv_id", "turn", *filled)
                   .withColumn("place", F.monotonically_increasing_id()), "turns")
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    return written(rows.join(first, "place", "left")
                   .select(*rows.columns, _fault(F.col("first").isNotNull()).alias("fault")), "faults")


def _letters() -> Column:
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    return (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, ROLES, GONE))
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))


def _schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(types.items())


LONG, TEXT = pa.int64(), pa.string()
CELLS = pa.list_(pa.struct({"p": LONG, "q": LONG, "cost": LONG, "audit": TEXT}))
SPAN = _schema(conv_id=LONG, chunk=LONG, place=LONG, n=LONG, head=TEXT, tail=TEXT, illegal=LONG, cells=CELLS)
PARSED = _schema(conv_id=LONG, chunks=pa.list_(pa.struct({"place": LONG, "n": LONG})), illegal=LONG, cost=LONG,
                 audit=TEXT)
EDITS = _schema(conv_id=LONG, position=LONG, place=LONG, edit=TEXT, new_role=TEXT)


def _parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for span in batch.to_pylist():
            letters = span.pop("letters")
            roles = letters.lower().translate(str.maketrans(GONE, ROLES))
            span |= {"n": len(letters), "head": roles[0], "tail": roles[-1], "illegal": _illegal(roles),
                     "cells": [{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in parse(letters).items()]}
            rows.append(span)
        yield pa.RecordBatch.from_pylist(rows, schema=SPAN)


def _parse_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            spans = row["spans"]
            cell = _combine([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in s["cells"]} for s in spans])
            cost, audit = cheapest(cell)
            seams = sum(a["tail"] + b["head"] not in LEGAL for a, b in zip(spans, spans[1:]))
            rows.append({"conv_id": row["conv_id"], "chunks": [{"place": s["place"], "n": s["n"]} for s in spans],
                         "illegal": seams + sum(s["illegal"] for s in spans), "cost": cost, "audit": audit})
        yield pa.RecordBatch.from_pylist(rows, schema=PARSED)


def repair(rows: DataFrame) -> DataFrame:
    """Write (conv_id, chunks, illegal, cost, audit) for every conversation of ``faults``.

    ``illegal`` counts neighbouring turns whose roles may not follow each other.
    ``chunks`` tells the places that the audit goes through.  A chunk holds at most
    4096 turns; of a longer conversation one task combines the cells of its chunks,
    whose size is that of the audit and not of the texts.
    """
    chunk = F.shiftrightunsigned("place", CHUNK_BITS).alias("chunk")
    letters = F.array_sort(F.collect_list(F.struct("place", _letters().alias("letter"))))
    spans = (rows.groupBy("conv_id", chunk).agg(F.min("place").alias("place"), letters.alias("found"))
             .select("conv_id", "chunk", "place", F.array_join("found.letter", "").alias("letters"))
             .mapInArrow(_parse_chunks, from_arrow_schema(SPAN)))
    whole = spans.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "chunk", "place", "n", "head", "tail", "illegal", "cells"))).alias("spans"))
    return written(whole.mapInArrow(_parse_whole, from_arrow_schema(PARSED)), "repairs")


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDITS)], schema=EDITS)


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            places = (c["place"] + i for c in row["chunks"] for i in range(c["n"]))
            position = 0
            for edit, role in repaired_roles(row["audit"]):
                place = None if edit == "I" else next(places)
                if role:
                    rows.append((row["conv_id"], position, place, edit, role))
                    position += 1
                if len(rows) == 50_000:
                    yield _columns(rows)
                    rows = []
        if rows:
            yield _columns(rows)


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, position, edit, role, text) of the turns that stand after the repair, counted from 0."""
    edits = repairs.select("conv_id", "chunks", "audit").mapInArrow(_explode, from_arrow_schema(EDITS))
    return (edits.join(rows.select("place", "role", "text"), "place", "left")
            .select("conv_id", "position", "edit",
                    F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def report(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, turns of each fault, illegal, cost and audit."""
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    turn = F.col("turn")
    runs = rows.groupBy("conv_id", "turn").agg(*[count(f) for f in ("blank", "duplicate", "truncated")])
    found = runs.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count(turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    return found.join(repairs.select("conv_id", "illegal", "cost", "audit"), "conv_id")
