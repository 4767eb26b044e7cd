"""Bring prompts, instructions and message lists of many layouts to one form: turns of a role and a text.

Corpora of chats come as records with fields such as ``prompt`` and
``completion``, ``instruction``, ``input`` and ``output``, or a list of messages.
A record's fingerprint is the hash of the nested field paths that it holds, and it
selects a mapping declared in ``LAYOUTS``.  A new layout is a new entry there, not
new code.  Fields that no layout names are passed over, so ids and notes beside the
texts do not change a fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Said(NamedTuple):
    """One turn of a fixed role; the texts of ``fields`` are joined by a blank line, absent and empty ones left out."""

    role: str
    fields: tuple[str, ...]


class Each(NamedTuple):
    """One turn for every member of the list ``members``, or for the record itself where that is empty."""

    members: str
    role: str
    text: str


class Layout(NamedTuple):
    name: str
    turns: tuple[Said | Each, ...]

    def paths(self) -> list[str]:
        """The nested field paths that records of this layout hold."""
        found = []
        for turn in self.turns:
            if isinstance(turn, Said):
                found += turn.fields
            else:
                inside = f"{turn.members}[0]." if turn.members else ""
                found += [inside + turn.role, inside + turn.text]
        return sorted(found)


LAYOUTS = (
    Layout("message", (Each("", "role", "text"),)),
    Layout("messages", (Each("messages", "role", "content"),)),
    Layout("system_messages", (Said("system", ("system",)), Each("messages", "role", "content"))),
    Layout("conversations", (Each("conversations", "from", "value"),)),
    Layout("prompt_completion", (Said("user", ("prompt",)), Said("assistant", ("completion",)))),
    Layout("prompt_response", (Said("user", ("prompt",)), Said("assistant", ("response",)))),
    Layout("question_answer", (Said("user", ("question",)), Said("assistant", ("answer",)))),
    Layout("instruction", (Said("user", ("instruction",)), Said("assistant", ("output",)))),
    Layout("instruction_input", (Said("user", ("instruction", "input")), Said("assistant", ("output",)))),
)
#: Names that corpora give to the two speakers.
SPEAKERS = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURN = "array<struct<role: string, text: string>>"


def _text(record: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))


def _turns(record: Column, turn: Said | Each) -> Column:
    if isinstance(turn, Said):
        texts = F.filter(F.array(*[_text(record, f) for f in turn.fields]), lambda t: t != "")
        return F.array(F.struct(F.lit(turn.role).alias("role"), F.array_join(texts, "\n\n").alias("text")))

    def message(one: Column) -> Column:
        role = _text(one, turn.role)
        known = F.create_map(*[F.lit(x) for pair in SPEAKERS.items() for x in pair])
        return F.struct(F.coalesce(F.try_element_at(known, role), role).alias("role"),
                        _text(one, turn.text).alias("text"))

    if not turn.members:
        return F.array(message(record))
    listed = F.try_variant_get(record, f"$.{turn.members}", "array<variant>")
    return F.coalesce(F.transform(listed, message), F.array().cast(TURN))


def fingerprint(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Hash of the nested field paths named in ``layouts`` that the variant ``record`` holds, null fields included."""
    known = sorted({p for layout in layouts for p in layout.paths()})
    held = [F.when(F.try_variant_get(record, f"$.{p}", "variant").isNotNull(), F.lit(p)) for p in known]
    return F.xxhash64(F.concat_ws("\n", *held))


def canonical_turns(records: DataFrame, record: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Replace the variant column ``record`` by ``layout`` and ``turns``, an array of (role, text).

    JSON lines become variants with ``try_parse_json``, rows of a table with
    ``to_variant_object``.  Null roles and texts are empty.  A record that fits no
    layout, or is null, keeps its row with null in both columns, so that callers can
    count and declare what is missing.  An empty list of messages tells nothing of its
    members and fits none.
    """
    value, mark = F.col(record), F.col("_fingerprint")
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURN)
    for layout in layouts:
        fits = mark == F.xxhash64(F.lit("\n".join(layout.paths())))
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, F.concat(*[_turns(value, t) for t in layout.turns])).otherwise(turns)
    return (records.withColumn("_fingerprint", fingerprint(value, layouts))
            .withColumns({"layout": name, "turns": turns}).drop(record, "_fingerprint"))
