"""Write chat turns as training text with a loss mask, and read both back.

A turn becomes ``### role: text</turn>`` and a line end.  Where a role or text holds
one of these control strings, a backslash breaks it, and a backslash of its own is
doubled; taking one backslash before any character away restores the text.  So a
user who types a control string cannot open a turn, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, COLON, CLOSE = "### ", ": ", "</turn>"


def _escape(text: Column, controls: Sequence[str]) -> Column:
    """Break every control string before its last character; none of them overlaps itself or holds a backslash."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in controls:
        text = F.replace(text, F.lit(control), F.lit(f"{control[:-1]}\\{control[-1]}"))
    return text


def unescape(text: Column) -> Column:
    """The text as it was before it was escaped."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """Replace ``role`` and ``text`` by ``piece``, ``loss_start`` and ``loss_length``.

    The pieces of a conversation, in its order, are its training text.  The loss mask
    covers ``loss_length`` code points from ``loss_start`` (from 0) of a piece: the text
    of roles in ``trained``, else nothing.  Null roles and texts are empty.  Pieces stay
    rows of their own, so a conversation may have any number of turns.
    """
    role = _escape(F.coalesce("role", F.lit("")), (OPEN, COLON, CLOSE))
    head = F.concat(F.lit(OPEN), role, F.lit(COLON))
    text = _escape(F.coalesce("text", F.lit("")), (OPEN, CLOSE))
    learned = F.coalesce(F.col("role").isin(*trained), F.lit(False))
    return turns.withColumns({
        "piece": F.concat(head, text, F.lit(CLOSE + "\n")), "loss_start": F.length(head).cast("long"),
        "loss_length": F.when(learned, F.length(text)).otherwise(0).cast("long")}).drop("role", "text")


def read_turns(pieces: DataFrame) -> DataFrame:
    """Add ``role``, ``text`` and ``loss_text``, read from ``piece`` and its loss mask alone."""
    piece = F.col("piece")
    body = F.substring_index(piece, CLOSE, 1)
    begin = F.locate(COLON, piece) + len(COLON)
    masked = F.substring(piece, F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int"))
    return pieces.withColumns({
        "role": unescape(F.substring(piece, F.lit(len(OPEN) + 1), begin - len(COLON) - len(OPEN) - 1)),
        "text": unescape(F.substring(body, begin, F.length(body))), "loss_text": unescape(masked)})
