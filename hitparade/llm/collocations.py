"""Phrases whose parts keep company more often than they would by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.phrase_counts import frequent_phrases

SCALE = 1_000_000


def _cut(phrase: Column, after: Column) -> tuple[Column, Column]:
    """The first ``after`` words of a phrase and the rest."""
    words = F.split(phrase, " ")
    return (F.array_join(F.slice(words, F.lit(1), after), " "),
            F.array_join(F.slice(words, after + 1, F.size(words) - after), " "))


def _score(a: Column, left: Column, right: Column) -> Column:
    """``SCALE`` * a * a / (left * right), rounded down; exact for counts of up to 16 digits."""
    whole = lambda c: c.cast("decimal(16,0)")
    square = (whole(a) * whole(a)).cast("decimal(31,0)") * F.lit(SCALE).cast("decimal(7,0)")
    return F.call_function("div", square, (whole(left) * whole(right)).cast("decimal(38,0)"))


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, absorbed_percent: int = 50, top: int = 2000,
                 shards: int = 2) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n and score.

    A phrase of 2 to ``longest`` words that occurs a >= ``at_least`` times is cut in two
    where a * a / (l * r) is smallest, l and r being the counts of its parts.  A phrase is
    dropped if a longer one that holds it occurs ``absorbed_percent`` as often or more.
    A-Z count as lower case; n counts the words of the language.  Null texts are empty and
    a null lang is ``und``.  Repeated rows count each time; an empty table gives no row.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    counts, totals = frequent_phrases(docs, longest, at_least, shards)
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    first, rest = _cut(F.col("phrase"), F.col("after"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (phrases.withColumn("after", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"first": first, "rest": rest})
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))))
    lowest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"),
                                                F.min(F.struct("score", "after", "l", "r")).alias("cut"))
    # What holds a phrase holds it in a phrase of one word more, which occurs at least as often.
    holders = (phrases.where("words > 2")
               .select("lang", "a", F.explode(F.array(_cut(F.col("phrase"), F.col("words") - 1)[0],
                                                      _cut(F.col("phrase"), F.lit(1))[1])).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("holder")))
    kept = (lowest.join(holders, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("holder") * 100 < F.col("a") * absorbed_percent, F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
