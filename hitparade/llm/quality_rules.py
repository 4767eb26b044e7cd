"""Reject junk documents by rules that run in the cheapest order.

A sample tells what each rule costs and how many documents it rejects.  The rule
with the most rejections for its cost runs first, and later rules see only the
documents that are left.  A document is kept if no rule rejects it, so the order
changes the time and never the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm import measures, textbytes
from hitparade.llm.textbytes import Texts

#: Blocks of whole texts on which costs and rejections are estimated.
SAMPLE_BLOCKS = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


class Rule(NamedTuple):
    """``rejects`` returns true for every text of a block that must go."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _many_symbols(texts: Texts) -> np.ndarray:
    return measures.count(texts, measures.SYMBOLS) * 10 > measures.n_words(texts) * 3


def _mostly_capitals(texts: Texts) -> np.ndarray:
    upper = measures.count(texts, measures.UPPER)
    return upper > measures.count(texts, measures.LOWER)


def _long_words(texts: Texts) -> np.ndarray:
    return measures.word_chars(texts) > 15 * measures.n_words(texts)


def _mostly_digits(texts: Texts) -> np.ndarray:
    return measures.count(texts, measures.DIGITS) * 2 > measures.word_chars(texts)


def _repeated_lines(texts: Texts) -> np.ndarray:
    every = measures.per_row(texts, texts.data == 10) + 1
    return (measures.n_dup_lines(texts) * 2 > every) & (every > 3)


RULES = [Rule("many symbols", _many_symbols), Rule("mostly capitals", _mostly_capitals),
         Rule("long words", _long_words), Rule("mostly digits", _mostly_digits),
         Rule("repeated lines", _repeated_lines)]


def cheapest_order(docs: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by falling rejections per second on the first SAMPLE_BLOCKS blocks.

    Tasks measure the rules; only their figures, one row for each block, reach the driver.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                rejected, seconds = [], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected.append(int(rule.rejects(texts).sum()))
                    seconds.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_pydict({"rejected": pa.array([rejected], pa.list_(pa.int64())),
                                                  "seconds": pa.array([seconds], pa.list_(pa.float64()))})

    figures = (docs.select(F.col("text").cast("string"))
               .mapInArrow(measure, "rejected array<long>, seconds array<double>").take(SAMPLE_BLOCKS))
    worth = [sum(f.rejected[i] for f in figures) / max(sum(f.seconds[i] for f in figures), 1e-6) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=worth.__getitem__, reverse=True)]


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measure and judge every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or more than half of them in repeated runs of
    three) and kept.  A null or empty text has zeros and fails.  Rows with a
    null or repeated doc_id are judged like any other.
    """
    order = cheapest_order(docs, RULES if rules is None else rules)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                values = (measures.n_words(texts), measures.word_chars(texts),
                          measures.count(texts, measures.SYMBOLS), measures.n_dup_lines(texts),
                          measures.n_repeat_words(texts))
                failed = (values[0] < MIN_WORDS) | (values[4] * 100 > values[0] * MAX_REPEAT_PERCENT)
                left = np.flatnonzero(~failed)
                for rule in order:
                    if len(left):
                        left = left[~rule.rejects(texts.take(left))]
                kept = np.zeros(len(texts), bool)
                kept[left] = True
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(texts.first, len(texts))}
                    | {k: pa.array(v.astype(np.int64)) for k, v in zip(names, values)}
                    | {"base_failed": pa.array(failed), "kept": pa.array(kept)})

    schema = f"doc_id long, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
