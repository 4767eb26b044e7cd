"""Remove lines that repeat, or nearly repeat, an earlier line, without Python.

Exact copies go whatever their length.  Other lines may differ by a number of edits
that grows with the length of the shorter one, so that short lines with different
words stay apart.  Two lines within ``edits`` edits share one of ``edits + 1`` segments,
at a place that is shifted by no more than the edits.  Every line is indexed by its own
segments with its length, and probes the segments that lines of its length or a
little shorter could have.  A blocked Bloom filter of the index drops most
probes before they are shuffled.  Lines that meet and agree in their letter
counts are compared by Spark's edit distance, which fills only a band around the
main diagonal.  Each line is held against the earliest one it meets under a key
first; this settles most copies, and only the others are held against every
earlier line they meet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm import bloom
from hitparade.llm.staging import keyed, passing, written

EDITS = 2
#: A line may differ by one edit for each so many characters, up to EDITS; shorter lines only repeat exactly.
CHARS_PER_EDIT = 10
#: Characters of lines that count as blank; these part paragraphs and always stay.
BLANK = " \t\r\f\v"
INDEX_BLOCKS = 1 << 18
#: Letters whose counts tell most lines apart before they are paired.
LETTERS = "etaoinsrhldu"


def _allowed(length: Column, edits: int) -> Column:
    """How many edits a line of ``length`` characters may differ by from a longer one."""
    return F.least(F.lit(edits), F.floor(length / CHARS_PER_EDIT).cast("int"))


def _segment(line: Column, length: Column, number: Column, shift: Column, edits: Column) -> Column:
    """Key of the text where a line of ``length`` characters has segment ``number``, moved by ``shift``."""
    cut = lambda i: F.floor(length * i / (edits + 1)).cast("int")
    return F.xxhash64(length, number, F.substring(line, cut(number) + shift + 1, cut(number + 1) - cut(number)))


def index_keys(line: Column, length: Column, edits: int) -> Column:
    """Keys of the line's own segments; none for a line that may not differ at all."""
    allowed = _allowed(length, edits)
    numbers = F.when(allowed > 0, F.sequence(F.lit(0), allowed)).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda i: _segment(line, length, i, F.lit(0), allowed))


def probe_keys(line: Column, length: Column, edits: int) -> Column:
    """Segments that a line shorter by no more than its edits may share; the line's own segments are left out."""
    moves = [(most, less, i, shift) for most in range(1, edits + 1) for less in range(most + 1) for i in range(most + 1)
             for shift in range(max(-i, less - most + i), min(i, less + most - i) + 1) if less or shift]
    names = "edits", "less", "number", "shift"
    moves = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(names, m)]) for m in moves])
    return F.transform(F.filter(moves, lambda m: m["edits"] == _allowed(length - m["less"], edits)),
                       lambda m: _segment(line, length - m["less"], m["number"], m["shift"], m["edits"]))


def letters(text: Column) -> Column:
    """How often each of LETTERS occurs; one edit changes two of these counts by one at most."""
    return F.struct(*[(F.length(text) - F.length(F.translate(text, x, ""))).alias(x) for x in LETTERS])


def _near_lines(docs: DataFrame, lines: DataFrame, firsts: DataFrame, edits: int, min_chars: int,
                kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Lines (h, g) that nearly repeat a different line that occurs first; ``kept`` writes intermediate tables."""
    entries = lines.select("h", "g", F.explode("keys").alias("key"))
    crowded = (entries.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high"))
               .where("low <> high").select("key"))
    same_place = bloom.possible(entries, "key", bloom.build(kept(crowded, "crowded_keys"), "key"))
    text = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    text = text.where(F.length("line") >= max(min_chars, CHARS_PER_EDIT))
    text = text.select("line", F.length("line").alias("n"), F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    probes = text.select("h", "g", F.explode(probe_keys(F.col("line"), F.col("n"), edits)).alias("key"))
    moved = bloom.possible(probes, "key", bloom.build(entries, "key", INDEX_BLOCKS), INDEX_BLOCKS)
    seekers = kept(same_place.withColumn("both_seek", F.lit(True))
                   .unionByName(moved.withColumn("both_seek", F.lit(False))).distinct(), "seekers")
    sought = kept(bloom.possible(entries, "key", bloom.build(seekers, "key")).distinct(), "sought")
    wanted = seekers.select("h").unionByName(sought.select("h"))
    text = (bloom.possible(text.select("line", "h", "g"), "h", bloom.build(wanted, "h")).groupBy("h", "g")
            .agg(F.first("line").alias("line")).join(firsts.select("h", "g", "first"), ["h", "g"])
            .select("h", "g", F.struct("first", "h", "g", _allowed(F.length("line"), edits).alias("edits"),
                                       letters(F.col("line")).alias("letters"), "line").alias("l")))
    met = kept(seekers.unionByName(sought.withColumn("both_seek", F.lit(None).cast("boolean")))
               .join(text, ["h", "g"]), "meeting_lines")

    earliest = met.groupBy("key").agg(F.min("l").alias("e"))
    settled = kept(met.join(earliest, "key").where(_near("l", "e", edits)).select("h", "g").distinct(), "settled_lines")

    met = (met.join(settled.withColumn("settled", F.lit(True)), ["h", "g"], "left")
           .select("key", "both_seek", "l", F.col("settled").isNull().alias("open")))
    s, o = met.where("both_seek is not null").alias("s"), met.where("both_seek is null").alias("o")
    later = F.col("s.l.first") > F.col("o.l.first")
    pairs = s.join(o, (F.col("s.key") == F.col("o.key")) & (~F.col("s.both_seek") | later)
                   & F.when(later, F.col("s.open")).otherwise(F.col("o.open")) & _near("s.l", "o.l", edits))
    rest = pairs.select(F.when(later, F.col("s.l")).otherwise(F.col("o.l")).alias("l")).select("l.h", "l.g")
    return settled.unionByName(rest.distinct())


def _near(one: str, two: str, edits: int) -> Column:
    """Whether two different lines are within the shorter one's edits; letter counts rule most pairs out first."""
    allowed = F.least(f"{one}.edits", f"{two}.edits")
    differ = reduce(add, [F.abs(F.col(f"{one}.letters.{x}") - F.col(f"{two}.letters.{x}")) for x in LETTERS])
    return ((F.col(f"{one}.first") != F.col(f"{two}.first")) & (differ <= 2 * allowed)
            & (F.levenshtein(F.col(f"{one}.line"), F.col(f"{two}.line"), edits).between(0, allowed)))


def _removed_lines(docs: DataFrame, edits: int, min_chars: int, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Places of the lines to drop: (at, row, removed); ``kept`` writes intermediate tables."""
    lines = kept(docs.select("at", "row", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
                 .where((F.length("line") >= min_chars) & (F.ltrim("line", F.lit(BLANK)) != ""))
                 .withColumn("n", F.length("line"))
                 .select("at", "row", "pos", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"),
                         index_keys(F.col("line"), F.col("n"), edits).alias("keys")), "lines")
    place = F.struct("at", "row", "pos")
    firsts = kept(lines.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n")), "first_lines")
    near = _near_lines(docs, lines, firsts, edits, min_chars, kept).withColumn("near", F.lit(True))
    verdicts = kept(firsts.join(near, ["h", "g"], "left").where("n > 1 or near")
                    .select("h", "g", "first", F.coalesce("near", F.lit(False)).alias("near")), "line_verdicts")
    return (lines.join(verdicts, ["h", "g"]).where(F.col("near") | (place != F.col("first")))
            .groupBy("at", "row").agg(F.sort_array(F.collect_set("pos")).alias("removed")))


def _with_removed(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Add to ``docs`` the places ``removed`` of lines to drop; only texts that may lose a line are shuffled."""
    removed = written(removed.withColumn("key", F.xxhash64("at", "row")), "removed")
    held = bloom.build(removed, "key", INDEX_BLOCKS)
    marked = bloom.mark(docs.withColumn("key", F.xxhash64("at", "row")), "key", held, INDEX_BLOCKS).drop("key")
    losing = marked.where("possible").join(removed.drop("key"), ["at", "row"], "left")
    whole = marked.where("not possible").withColumn("removed", F.lit(None).cast("array<int>"))
    return losing.unionByName(whole)


def dedup_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = 0,
                carry: list[str] | None = None) -> DataFrame:
    """Remove each line of ``docs`` (doc_id, text) that repeats or nearly repeats an earlier line.

    Lines nearly repeat if they differ by one edit at most for every CHARS_PER_EDIT
    characters of the shorter one, and by no more than ``edits``.
    Earlier means a smaller doc_id, or higher up in the same text; lines are
    judged on the input.  Blank lines stay, and so do lines under ``min_chars``
    characters, by default none.  Returns
    doc_id, n_lines, n_removed and text for every row.  Null texts become empty
    and have one empty line.  A null doc_id comes before all others.  Rows that
    repeat both doc_id and text count as one document and lose the same lines.
    The columns named in ``carry`` come back in the struct ``others``.
    """
    docs, others = keyed(docs, carry), ["others"] if carry else []
    with passing() as kept:
        # The places are written here; nothing reads the tables before them after that.
        docs = _with_removed(docs, _removed_lines(docs, edits, min_chars, kept))
    parts = F.split("text", "\n")
    edges = F.concat(F.array(F.lit(-1)), F.coalesce("removed", F.array().cast("array<int>")), F.array(F.size(parts)))
    runs = F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda i: F.slice(
        F.col("parts"), F.get("edges", i - 1) + 2, F.get("edges", i) - F.get("edges", i - 1) - 1))
    return (docs.select("doc_id", "text", *others, parts.alias("parts"), edges.alias("edges"))
            .select("doc_id", F.size("parts").cast("long").alias("n_lines"),
                    (F.size("edges") - 2).cast("long").alias("n_removed"),
                    F.when(F.size("edges") == 2, F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
                    .alias("text"), *others))
