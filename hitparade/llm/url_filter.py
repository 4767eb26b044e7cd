"""Filter web addresses by host rules and by a list of addresses, without Python.

Addresses are compared in canonical form.  A blocked Bloom filter of the list
passes every listed address and few others; an exact hash join then removes the
false positives, so only possible hits are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm import bloom

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for addresses that lead to one page: no scheme, ``www.``, query, fragment or closing slash."""
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/+\z", ""))


def _longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        choice = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(choice)
    return choice


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` and the addresses of ``listed`` (url).

    The longest fitting rule decides; without one, a listed address is blocked
    and any other is allowed.  Returns page_id, host, path, rule and verdict.  A
    null url, or one without ``://``, has an empty host and path, fits no rule
    and is allowed.  Repeated rows and ids are judged one by one.  Rules are few
    and written by hand, so they stand in the plan.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          canonical(F.col("url")).alias("address"))
    judged = judged.withColumn("fit", _longest_rule(F.col("host"), F.col("path"), rules))
    listed = listed.select(canonical(F.col("url")).alias("address")).where("address <> ''").distinct()
    filtered = bloom.mark(judged, "address", bloom.build(listed, "address"))
    open_question = F.col("possible") & F.col("fit").isNull()
    hits = filtered.where(open_question).join(listed.withColumn("hit", F.lit(True)), "address", "left")
    rest = filtered.where(~open_question).withColumn("hit", F.lit(None).cast("boolean"))
    return hits.unionByName(rest).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("hit"), "block").otherwise("allow")).alias("verdict"))
