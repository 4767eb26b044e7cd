"""Count the phrases of a corpus that occur often, by dynamic itemset counting.

The texts are dealt into shards, which are scanned in a cycle.  Words are counted from
the start.  A longer phrase joins in as soon as both phrases that it is made of, its
words but the last and its words but the first, have reached the threshold, in the
middle of a cycle if need be, and stays for one full cycle.  Every phrase that reaches
the threshold is thus counted over all texts, and most others are never counted.

After each scan the phrases that reached the threshold in it go into a Bloom filter
of their own, from which tasks read when a longer phrase began.  A false positive
starts a phrase that cannot get there, which costs a count and changes no result.

Phrases are counted under hashes of 64 bits, together with the first text that holds
them.  A last scan reads each frequent phrase from that text alone, so the words of
all the others never leave their task.  Among a billion counted phrases, the chance
that any two share a hash is 3%.

Most counted phrases are rare.  A phrase has one count for each shard, so it can reach
the threshold only if one of these is at least the threshold divided by the shards.
The counts of all others are set aside before Spark deals them out again to add them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm import bloom, textbytes
from hitparade.llm.measures import byte_set
from hitparade.llm.staging import written
from hitparade.llm.tokens import ragged

CUTS = byte_set(b".,;:!?\n\v\f\r")
GAPS = CUTS | byte_set(b" \t")
#: Text that a task counts before it hands over what it found.
BLOCK_BYTES = 1 << 20
#: A filter has 12 bits for each phrase, in words of 64 bits, and 128 MB at most; a fuller one passes more.
BITS_EACH, MOST_SLOTS = 12, 1 << 24
PROBES = 4

Layer = dict[int, tuple[int, "Broadcast[np.ndarray]"]]


def _probe(hashes: np.ndarray, i: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and bit of the ``i``-th probe of a filter of ``slots`` words, a power of two."""
    h = textbytes.mix(hashes + np.uint64(i))
    return (h & np.uint64(slots - 1)).astype(np.int64), np.uint64(1) << (h >> np.uint64(58))


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that the filter holds."""
    left = np.arange(len(hashes))
    for i in range(PROBES):
        slot, bit = _probe(hashes[left], i, len(bits))
        left = left[(bits[slot] & bit) != 0]
    return left


def _group_hashes(groups: pa.Array) -> np.ndarray:
    """One hash for each row's group, to be added to those of its phrases; mixed again, as a group may be named like a word."""
    texts = next(textbytes.blocks(groups, 1 << 62), None)
    if texts is None:
        return np.zeros(0, np.uint64)
    return textbytes.mix(textbytes.RangeHash(texts.data)(texts.offsets[:-1], texts.offsets[1:]))


def _filter(keys: DataFrame, count: int) -> np.ndarray:
    """A Bloom filter of the hashes in column ``key``, sized by their ``count``."""
    slots = min(MOST_SLOTS, 1 << max(4, (count * BITS_EACH // 64).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(PROBES):
                slot, bit = _probe(batch.column("key").to_numpy().view(np.uint64), i, slots)
                yield pa.RecordBatch.from_pydict({"slot": slot, "bits": bit.view(np.int64)})

    found = (keys.select("key").mapInArrow(run, "slot long, bits long")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(slots, np.uint64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


class _Words:
    """The words of a block with one space between them, so that a phrase is one range of bytes."""

    def __init__(self, texts: textbytes.Texts, langs: pa.Array):
        texts = texts.lowered()
        words = textbytes.words(texts, GAPS)
        gap = GAPS[texts.data]
        keep = ~gap
        keep[words.ends[words.ends < len(keep)]] = True
        place = np.concatenate([[0], np.cumsum(keep)])
        self.data = np.where(gap, np.uint8(32), texts.data)[keep]
        self.starts, self.ends, self.rows = place[words.starts], place[words.ends], words.rows
        piece = np.cumsum(CUTS[texts.data])[words.starts]
        self.joined = (piece[1:] == piece[:-1]) & (words.rows[1:] == words.rows[:-1])
        self.groups, self.hashes = _group_hashes(langs), textbytes.RangeHash(self.data)

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words that begin at the words ``at``."""
        return textbytes.mix(self.hashes(self.starts[at], self.ends[at + size - 1]) + self.groups[self.rows[at]])


def _count(words: _Words, step: int, cycle: int, longest: int,
           layers: list[Layer]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(words, hashes, first rows, counts) of the phrases of each length that take part in this step."""
    at = np.arange(len(words.starts))
    begun = np.zeros(len(at), np.int64)
    for size in range(1, longest + 1):
        if size > 1:
            # A phrase begins after both of its parts, of which ``reached`` tells the step, or 0.
            at = np.flatnonzero(words.joined[size - 2:] & (reached[:-1] > 0) & (reached[1:] > 0))
            begun = np.maximum(reached[:-1], reached[1:])[at]
        keys, active = words.keys(at, size), np.flatnonzero(begun + cycle >= step)
        found, first, counts = np.unique(keys[active], return_index=True, return_counts=True)
        yield size, found, words.rows[at[active[first]]], counts
        if size < longest:
            level = np.zeros(len(keys), np.int64)
            for number, layer in enumerate(layers, 1):
                if size in layer:
                    unknown = np.flatnonzero(level == 0)
                    level[unknown[_held(layer[size].value, keys[unknown])]] = number
            reached = np.zeros(max(0, len(words.starts) - size + 1), np.int64)
            reached[at] = level


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array, np.ndarray]]:
    """The words, languages and row numbers of whole texts."""
    for batch in batches:
        for texts in textbytes.blocks(batch.column("text"), BLOCK_BYTES):
            langs, rows = (batch.column(c).slice(texts.first, len(texts)) for c in ("lang", "row"))
            yield _Words(texts, langs), langs, rows.to_numpy()


def _scan(step: int, cycle: int, longest: int, layers: list[Layer]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, rows in _blocks(batches):
            for size, keys, first, counts in _count(words, step, cycle, longest, layers):
                yield pa.RecordBatch.from_pydict({"words": np.full(len(keys), size, np.int32), "key": keys.view(np.int64),
                                                  "row": rows[first], "n": counts})

    return run


def _witness(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for a phrase in one text."""
    return textbytes.mix(keys + textbytes.mix(rows.view(np.uint64)))


def _read_back(longest: int, wanted: Broadcast):
    """Phrases that ``wanted`` holds for their text, and under 0 words how many words each language has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, rows in _blocks(batches):
            every = np.bincount(words.rows, minlength=len(langs))
            yield pa.RecordBatch.from_pydict({
                "lang": langs, "words": np.zeros(len(langs), np.int32), "phrase": pa.nulls(len(langs), pa.string()),
                "key": every, "row": rows})
            at = np.arange(len(words.starts))
            for size in range(1, longest + 1):
                if size > 1:
                    at = at[at < len(words.starts) - size + 1]
                    at = at[words.joined[at + size - 2]]
                keys = words.keys(at, size)
                row = rows[words.rows[at]]
                hit = _held(wanted.value, _witness(keys, row))
                hit = hit[np.unique(keys[hit] + row[hit].view(np.uint64), return_index=True)[1]]
                starts, ends = words.starts[at[hit]], words.ends[at[hit] + size - 1]
                offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "lang": langs.take(pa.array(words.rows[at[hit]])), "words": np.full(len(hit), size, np.int32),
                    "phrase": pa.Array.from_buffers(pa.string(), len(hit), [
                        None, pa.py_buffer(offsets), pa.py_buffer(words.data[ragged(starts, ends - starts)])]),
                    "key": keys[hit].view(np.int64), "row": row[hit]})

    return run


def _within_reach(counts: DataFrame, at_least: int, shards: int) -> DataFrame:
    """All counts (key, n) of each phrase whose counts may add up to ``at_least``, and of few others.

    A phrase has ``shards`` counts at most.
    """
    ample = counts.where(F.col("n") * shards >= at_least).select("key")
    blocks = bloom.blocks_for(ample.count())
    return bloom.possible(counts, "key", bloom.build(ample, "key", blocks), blocks)


def frequent_phrases(docs: DataFrame, longest: int, at_least: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """Write how often every phrase of up to ``longest`` words occurs in ``docs`` (lang, text), if ``at_least`` so often.

    Returns (lang, words, phrase, n), and (lang, n) with the number of all words.
    Counts are exact; phrases never cross a punctuation mark or a line end.
    """
    spark = docs.sparkSession
    row = F.monotonically_increasing_id()
    texts = written(docs.select("lang", "text", row.alias("row")).withColumn("shard", (F.col("row") % shards).cast("int")),
                    "shards", by=("shard",))
    add = [F.min("row").alias("row"), F.sum("n").alias("n")]
    # Tasks have added up their own phrases, most of which are rare, so rows are dealt out before Spark adds the rest.
    by_phrase = lambda rows: rows.repartition("key").groupBy("words", "key")
    layers: list[Layer] = []
    counted: list[DataFrame] = []
    step, last = 1, shards
    while step <= last:
        shard = texts.where(F.col("shard") == (step - 1) % shards).select("lang", "text", "row")
        found = shard.mapInArrow(_scan(step, shards, longest, layers), "words int, key long, row long, n long")
        counted.append(written(by_phrase(found).agg(*add), "counts").withColumn("step", F.lit(step)))
        layer: Layer = {}
        # A length is counted from the step after the one below it, and for one cycle more at most.
        lengths = [size for size in range(1, longest) if size <= step <= size * shards]
        if lengths:
            so_far = reduce(DataFrame.unionByName, counted).where(F.col("words").isin(lengths))
            now = F.sum(F.when(F.col("step") == step, F.col("n")).otherwise(0))
            reached = written(by_phrase(_within_reach(so_far, at_least, shards)).agg(F.sum("n").alias("n"), now.alias("now"))
                              .where((F.col("n") >= at_least) & (F.col("n") - F.col("now") < at_least)), "reached")
            for size, count in sorted(reached.groupBy("words").count().collect()):
                layer[size] = spark.sparkContext.broadcast(_filter(reached.where(F.col("words") == size), count))
                last = max(last, step + shards)
        layers.append(layer)
        step += 1
    frequent = written(by_phrase(_within_reach(reduce(DataFrame.unionByName, counted), at_least, shards)).agg(*add)
                       .where(F.col("n") >= at_least), "frequent")

    def witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = (batch.column(c).to_numpy() for c in ("key", "row"))
            yield pa.RecordBatch.from_pydict({"key": _witness(keys.view(np.uint64), rows).view(np.int64)})

    wanted = _filter(frequent.select("key", "row").mapInArrow(witnesses, "key long"), frequent.count())
    read = written(texts.select("lang", "text", "row").mapInArrow(
        _read_back(longest, spark.sparkContext.broadcast(wanted)),
        "lang string, words int, phrase string, key long, row long"), "phrases")
    totals = read.where("words = 0").groupBy("lang").agg(F.sum("key").alias("n"))
    return written(read.join(frequent, ["words", "key", "row"]).select("lang", "words", "phrase", "n"), "named"), totals
