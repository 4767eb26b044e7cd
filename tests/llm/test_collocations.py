"""Phrase mining against plain counting, on small rows made up for these tests."""

import collections
import random
import re

import pytest

from hitparade.llm.collocations import collocations
from hitparade.llm.phrase_counts import _within_reach

SCHEMA = "doc_id long, lang string, text string, phrase string, n int"


def plain(rows, longest, at_least, top):
    """The same result from counters of all phrases."""
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1)
                          for i in range(len(words) - k + 1))
    often = {k: v for k, v in counts.items() if v >= at_least}
    found = collections.defaultdict(list)
    for (lang, p), a in often.items():
        held = any(g == lang and len(q) > len(p) and 2 * b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for (g, q), b in often.items())
        if len(p) > 1 and not held:
            score, k = min((10**6 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
            for lang, all_ in found.items() for i, (score, a, p, left, right) in enumerate(sorted(all_)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that phrases recur; one text stands in a third of the rows."""
    rng = random.Random(3)
    words = ["a", "B", "b", "née", "en", "de", "x=1", "\x00", "long" * 40]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ", ", ".\n"]) for _ in range(rng.randrange(40)))
             for _ in range(120)]
    odd = [(None, None), ("en", ""), ("en", " \t"), (None, "a b a b a b"), ("und", "a b"), ("en", "b " * 30_000)]
    return odd + [(rng.choice(["en", "de", None]), t) for t in texts] + [("en", texts[7])] * 60


@pytest.mark.parametrize("longest,shards,at_least,top", [(3, 2, 10, 2000), (4, 3, 4, 25), (2, 1, 2, 2000)])
def test_collocations(spark, rows, longest, shards, at_least, top):
    docs = spark.createDataFrame([(1, lang, text, "other", 0) for lang, text in rows], SCHEMA).repartition(3)
    got = {tuple(r) for r in collocations(docs, longest, at_least, 50, top, shards).collect()}
    assert got == plain(rows, longest, at_least, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_phrases_are_not_added_up(spark):
    """Of two counts of a phrase one must be 5 for a sum of 10; the smaller one is kept with it."""
    counts = [(1, 5), (1, 5), (2, 9), (2, 1), (3, 12)] + [(key, 4) for key in range(10, 2000)] * 2
    kept = {(r.key, r.n) for r in _within_reach(spark.createDataFrame(counts, "key long, n long"), 10, 2).collect()}
    assert {(1, 5), (2, 9), (2, 1), (3, 12)} <= kept
    assert len(kept) < 20
