"""Validity intervals of row versions, from a table and the ordered changes made to it.

A deletion ends all rows of its key, so the deletions of a key cut its time into
spans, and a row is touched exactly by the later updates of its own span.  One join on
(key, span) therefore makes every version once and compares nothing else.  Places in
the order of a key come from windows over short stretches of it, with one row per
stretch carried over, so a key with a third of all changes is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cdc import ACTIONS, _key_present

#: Changes numbered within one stretch; a key's stretch is one window partition.
STRETCH = 10_000


def _placed(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``span``, the deletions of the key before a line, and ``next``, the update or deletion after it."""
    change = F.when(F.col("action").isin("U", "D"), F.struct("seq", "file"))
    deletion = (F.col("action") == "D").cast("long")
    lines = lines.withColumns({"stretch": F.floor(F.col("seq") / STRETCH), "change": change, "deletion": deletion})
    before = lambda *by: Window.partitionBy(*key, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    after = lambda *by: (Window.partitionBy(*key, *by[:-1]).orderBy(F.desc(by[-1]))
                         .rowsBetween(Window.unboundedPreceding, -1))
    stretches = (lines.groupBy(*key, "stretch").agg(F.sum("deletion").alias("deleted"), F.min("change").alias("first"))
                 .select(*key, "stretch", F.coalesce(F.sum("deleted").over(before("stretch")), F.lit(0)).alias("spans"),
                         F.min("first").over(after("stretch")).alias("following")))
    inside = F.coalesce(F.sum("deletion").over(before("stretch", "seq")), F.lit(0))
    return (lines.withColumns({"inside": inside, "near": F.min("change").over(after("stretch", "seq"))})
            .join(stretches, [*key, "stretch"])
            .withColumns({"span": F.col("spans") + F.col("inside"), "next": F.coalesce("near", "following")})
            .drop("stretch", "change", "deletion", "inside", "near", "spans", "following"))


def row_history(base: DataFrame, changes: DataFrame, key: Sequence[str], update_cols: Sequence[str],
                file_col: str = "file_name") -> DataFrame:
    """Every version of every row: the columns of ``base``, from_seq, to_seq, from_file and to_file.

    ``changes`` holds those columns, ``seq`` (from 1), ``action`` and ``file_col``.  Rows
    of ``base`` begin at 0, an ``I`` begins a row, a ``U`` ends the current version of
    every row with its key and begins one with its ``update_cols``, a ``D`` only ends
    them.  ``to_seq`` is null for current versions.  A null key part matches nothing.
    """
    columns = base.columns
    values = F.struct(*[c for c in columns if c not in key]).alias("row")
    lines = base.select(*key, values, F.lit(0).cast("long").alias("seq"), F.lit(None).cast("string").alias("file"),
                        F.lit("I").alias("action")).unionByName(
        changes.where(F.col("action").isin(*ACTIONS)).select(*key, values, "seq", F.col(file_col).alias("file"), "action"))
    placed = _placed(lines.where(_key_present(key)), key)
    loose = lines.where(~_key_present(key) & (F.col("action") == "I"))
    rows = placed.where("action = 'I'")
    updates = placed.where("action = 'U'").select(
        *key, "span", F.struct(*[F.col(f"row.{c}").alias(c) for c in update_cols]).alias("new"),
        F.col("seq").alias("at"), F.col("file").alias("by"), F.col("next").alias("then"))
    later = rows.join(updates, [*key, "span"]).where("at > seq")

    def version(frame: DataFrame, new: str | None, seq: str, file: str, until: str | None) -> DataFrame:
        value = lambda c: F.col(c) if c in key else F.col(f"{new if new and c in update_cols else 'row'}.{c}")
        end = lambda field, kind: F.col(until)[field] if until else F.lit(None).cast(kind)
        return frame.select(*[value(c).alias(c) for c in columns], F.col(seq).alias("from_seq"),
                            end("seq", "long").alias("to_seq"), F.col(file).alias("from_file"),
                            end("file", "string").alias("to_file"))

    return (version(rows, None, "seq", "file", "next").unionByName(version(later, "new", "at", "by", "then"))
            .unionByName(version(loose, None, "seq", "file", None)))
