"""Remove long passages that occur earlier in the corpus, byte by byte.

1. Texts are cut into stretches that carry one name wherever they stand (see
   ``anchors``).  Only names that occur twice can hold a repeated passage.  They
   are counted first, and a second pass fetches their stretches.
2. Stretches with equal contents need no closer look: all but the first repeat.
3. What is left are stretches that overlap in part, at the edges of repeated
   passages.  Hashes drop the passages that occur once, and a suffix array of the
   rest brings equal passages together.

A name that many different stretches share, or one long stretch of repetitive text,
is split first: its passages agree in the bytes that gave the name, so they are named
anew by these and half of the bytes that are still free.  Each split halves the free
bytes, and passages without any are equal, so every name ends up small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm import anchors, textbytes
from hitparade.llm.staging import keyed, written
from hitparade.llm.suffix_array import suffix_array
from hitparade.llm.tokens import ragged

#: A filter of names has 2^25 bits, 4 MB, whatever the corpus; false positives cost time only.
FILTER_WORDS = 1 << 19
#: Text of one suffix-array task, and of one name before it is split.
TASK_BYTES, NAME_BYTES = 2 << 20, 1 << 20

STRETCH = "name long, content long, at long, row long, start long, end long, text binary"
SPAN = ["at", "row", "start", "end"]


def _name_filter(names: DataFrame) -> np.ndarray:
    """A bit map over the column ``name``, joined by Spark; at most FILTER_WORDS rows reach the driver."""
    word = F.shiftrightunsigned("name", 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("name").bitwiseAND(F.lit(63)).cast("int"))
    rows = names.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(FILTER_WORDS, np.uint64)
    out[rows["word"].to_numpy(int)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _held(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    word = (names >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)
    return (bits[word.astype(np.int64)] >> (names & np.uint64(63))) & np.uint64(1) > 0


def _names(docs: DataFrame, length: int) -> DataFrame:
    """Names that occur twice or may hold a passage twice; ``open`` if their stretches differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                s = anchors.stretches(texts, length)
                yield pa.RecordBatch.from_pydict({"name": pa.array(s.names.view(np.int64)), "repeats": pa.array(s.repeats),
                                                  "content": pa.array(s.contents.view(np.int64))})

    found = docs.select("text").mapInArrow(run, "name long, repeats boolean, content long")
    return (found.groupBy("name").agg(F.count("*").alias("n"), F.max("repeats").alias("repeats"),
                                      F.min("content").alias("low"), F.max("content").alias("high"))
            .where("n > 1 or repeats").select("name", F.expr("repeats or low <> high").alias("open")))


def _stretches(docs: DataFrame, names: DataFrame, length: int) -> DataFrame:
    """STRETCH rows of the given names; only open ones bring their text."""
    context = docs.sparkSession.sparkContext
    filters = context.broadcast((_name_filter(names), _name_filter(names.where("open"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, unsure = filters.value
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                s = anchors.stretches(texts, length)
                keep = np.flatnonzero(_held(shared, s.names))
                rows, starts, ends = s.rows[keep], s.starts[keep], s.ends[keep]
                bring = _held(unsure, s.names[keep])
                sizes = np.where(bring, ends - starts, 0)
                cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(keep), [
                    None, pa.py_buffer(cuts), pa.py_buffer(texts.data[ragged(starts, sizes)])])
                own = pa.array(rows + texts.first)
                yield pa.RecordBatch.from_pydict({
                    "name": pa.array(s.names[keep].view(np.int64)), "content": pa.array(s.contents[keep].view(np.int64)),
                    "at": batch.column("at").take(own), "row": batch.column("row").take(own),
                    "start": pa.array(starts - texts.offsets[rows]), "end": pa.array(ends - texts.offsets[rows]),
                    "text": text})

    return docs.select("at", "row", "text").mapInArrow(run, STRETCH).join(names, "name")


def _runs(keep: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of kept, neighbouring passages of one owner."""
    chosen = np.flatnonzero(keep)
    new = np.ones(len(chosen) + 1, bool)
    new[1:-1] = (np.diff(chosen) != 1) | (np.diff(owner[chosen]) != 0) | (np.diff(place[chosen]) != 1)
    return chosen[new[:-1]], chosen[new[1:]]


def _shared(hashes: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which passages have an equal one under the same name."""
    _, back, times = np.unique(textbytes.mix(hashes + names), return_inverse=True, return_counts=True)
    return times[back] > 1


def repeated_passages(names: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of what repeats an earlier passage of ``length`` bytes among texts of the same name.

    Texts of one name stand together, earlier ones first.
    """
    sizes = np.array([len(t) for t in texts])
    data = b"".join(texts)
    begins = np.cumsum(sizes) - sizes
    hashed = textbytes.RangeHash(np.frombuffer(data, np.uint8))

    def passages(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = ends - starts - length + 1
        at = ragged(starts, counts)
        return np.repeat(np.arange(len(starts)), counts), at, hashed(at, at + length)

    owner, at, hashes = passages(begins, begins + sizes)
    first, last = _runs(_shared(hashes, names[owner]), owner, at)
    piece_owner, starts, ends = owner[first], at[first], at[last] + length
    content = textbytes.mix(hashed(starts, ends) + names[piece_owner])
    _, earliest = np.unique(content, return_index=True)
    copied = np.ones(len(starts), bool)
    copied[earliest] = False
    out = [(piece_owner[copied], starts[copied], ends[copied])]

    piece_owner, starts, ends = piece_owner[~copied], starts[~copied], ends[~copied]
    owner, at, hashes = passages(starts, ends)
    first, last = _runs(_shared(hashes, names[piece_owner[owner]]), owner, at)
    piece_owner, starts, ends = piece_owner[owner[first]], at[first], at[last] + length
    for group in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(names[piece_owner])) + 1) if len(starts) else []:
        a, b = starts[group], ends[group]
        text = b"".join(data[i:j] for i, j in zip(a.tolist(), b.tolist()))
        cuts = np.cumsum(b - a)
        order = np.array(suffix_array(text))
        piece = np.searchsorted(cuts, order, "right")
        order = order[order + length <= cuts[piece]]
        starts_at = order.tolist()
        equal = [text[i:i + length] == text[j:j + length] for i, j in zip(starts_at[:-1], starts_at[1:])]
        kind = np.cumsum(np.concatenate([[0], ~np.array(equal, bool)]))
        earliest = np.full(kind[-1] + 1, len(text))
        np.minimum.at(earliest, kind, order)
        later = np.sort(order[order != earliest[kind]])
        piece = np.searchsorted(cuts, later, "right")
        first, last = _runs(np.ones(len(later), bool), piece, later)
        shift = a[piece] - (cuts - (b - a))[piece]
        out.append((piece_owner[group][piece[first]], (later + shift)[first], (later + shift)[last] + length))
    owner, start, end = (np.concatenate(x).astype(np.int64) for x in zip(*out))
    return owner, start - begins[owner], end - begins[owner]


def narrowed(texts: list[bytes], names: np.ndarray, cores: np.ndarray, width: int, length: int) -> dict[str, np.ndarray]:
    """Cut stretches where their passages differ in what lies beside the ``width`` bytes that they share.

    ``cores`` tells where the shared bytes begin; -1 stands for the first run of GRAM bytes in a passage whose
    hash is the name.  Returns ``owner``, ``start`` and ``end`` of the parts (places in the joined texts), their
    ``name``, ``content`` and ``core``.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashed = textbytes.RangeHash(data)
    counts = sizes - length + 1
    owner, at = np.repeat(np.arange(len(sizes)), counts), ragged(begins, counts)
    core = (begins + cores)[owner]
    if width == anchors.GRAM:
        place = np.arange(len(data) - width + 1)
        named = anchors.grams(hashed) == np.repeat(names, sizes)[:len(place)]
        core = np.minimum.accumulate(np.where(named, place, len(data))[::-1])[::-1][at]
    half = (length - width + 1) // 2
    core = np.where(length - width - (core - at) >= half, core, core - half)
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(owner) != 0) | (np.diff(core) != 0)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    start, end, core = at[first], at[last] + length, core[first]
    return {"owner": owner[first], "start": start, "end": end, "core": core - start,
            "name": hashed(core, core + width + half), "content": hashed(start, end)}


def _split(crowded: DataFrame, width: int, length: int) -> DataFrame:
    """STRETCH rows with ``core`` for the parts of crowded stretches.

    Parts that repeat an earlier one of the same batch come back without a name, neighbours as one span.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(c, "ascending") for c in ("at", "row", "start")])
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            low = 0
            while low < len(ends):
                before = ends[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(ends, before + textbytes.BLOCK_BYTES, "right")))
                rows = batch.slice(low, high - low)
                low = high
                texts = rows.column("text").to_pylist()
                part = narrowed(texts, rows.column("name").to_numpy().view(np.uint64), rows.column("core").to_numpy(),
                                width, length)
                _, fresh = np.unique(textbytes.mix(part["name"]) + part["content"], return_index=True)
                copied = np.ones(len(part["start"]), bool)
                copied[fresh] = False
                fresh.sort()
                copies = np.flatnonzero(copied)
                joined = np.zeros(len(copies) + 1, bool)
                joined[1:-1] = (np.diff(copies) == 1) & (np.diff(part["owner"][copies]) == 0)
                first, last = copies[~joined[:-1]], copies[~joined[1:]]
                data = b"".join(texts)
                spans = list(zip(part["start"][fresh].tolist(), part["end"][fresh].tolist()))
                owner = np.concatenate([part["owner"][fresh], part["owner"][first]])
                sizes = np.array([len(t) for t in texts])
                shift = rows.column("start").to_numpy()[owner] - (np.cumsum(sizes) - sizes)[owner]
                nameless = pa.nulls(len(first), pa.int64())
                known = lambda c: pa.concat_arrays([pa.array(part[c][fresh].view(np.int64)), nameless])
                yield pa.RecordBatch.from_pydict({
                    "name": known("name"), "content": known("content"),
                    "at": rows.column("at").take(pa.array(owner)), "row": rows.column("row").take(pa.array(owner)),
                    "start": pa.array(np.concatenate([part["start"][fresh], part["start"][first]]) + shift),
                    "end": pa.array(np.concatenate([part["end"][fresh], part["end"][last]]) + shift),
                    "text": pa.array([data[a:b] for a, b in spans] + [None] * len(first), pa.binary()),
                    "core": known("core")})

    return crowded.select("name", "at", "row", "start", "text", "core").mapInArrow(run, STRETCH + ", core long")


def _resolve(firsts: DataFrame, length: int, tasks: int) -> DataFrame:
    """Repeats among stretches that have one name and differ."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("name", "at", "row", "start")])
        owner, start, end = repeated_passages(group.column("name").to_numpy().view(np.uint64),
                                              group.column("text").to_pylist(), length)
        begin = group.column("start").to_numpy()[owner]
        own = pa.array(owner)
        return pa.table({"at": group.column("at").take(own), "row": group.column("row").take(own),
                         "start": pa.array(begin + start), "end": pa.array(begin + end)})

    return (firsts.select("name", "at", "row", "start", "text", F.pmod(F.xxhash64("name"), F.lit(tasks)).alias("task"))
            .groupBy("task").applyInArrow(run, "at long, row long, start long, end long"))


def repeated_spans(docs: DataFrame, length: int, name_bytes: int = NAME_BYTES) -> DataFrame:
    """(at, row, start, end): parts of ``keyed`` documents that repeat earlier passages; they may overlap."""
    names = written(_names(docs, length), "names")
    found = written(_stretches(docs, names, length).withColumn("core", F.lit(-1).cast("long")), "stretches")
    spans, width = [], anchors.GRAM
    while True:
        firsts = written(found.where("name is not null").groupBy("name", "content", "open")
                         .agg(F.min(F.struct(*SPAN)).alias("first")).select("name", "content", "open", "first.*"), "firsts")
        least = firsts.select("name", "content", F.struct("at", "row", "start").alias("least"))
        spans.append(found.join(least, ["name", "content"]).where(F.struct("at", "row", "start") != F.col("least"))
                     .select(*SPAN))
        sizes = written(firsts.groupBy("name").agg(F.count("*").alias("n"), F.max("open").alias("open"),
                                                   F.sum(F.col("end") - F.col("start")).alias("bytes"))
                        .where("n > 1 or open").select("name", "bytes"), "sizes")
        unsure = (firsts.select("name", "content", "at", "row", "start").join(sizes, "name")
                  .join(found.select("name", "content", "at", "row", "start", "text", "core"),
                        ["name", "content", "at", "row", "start"]))
        small = F.col("bytes") <= name_bytes
        total = sizes.agg(F.sum(F.when(small, F.col("bytes"))), F.max("bytes")).first()
        if total[0]:
            spans.append(_resolve(unsure.where(small), length, math.ceil(total[0] / TASK_BYTES)))
        if (total[1] or 0) <= name_bytes:
            return reduce(DataFrame.unionByName, spans)
        found = written(_split(unsure.where(~small), width, length).withColumn("open", F.lit(False)), "parts")
        spans.append(found.where("name is null").select(*SPAN))
        width += (length - width + 1) // 2


def drop_repeats(docs: DataFrame, length: int = 100, name_bytes: int = NAME_BYTES,
                 carry: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) that a repeated passage of ``length`` bytes covers.

    A passage repeats if it also starts earlier: in a smaller doc_id, or earlier
    in its own text.  All passages are judged on the input.  Returns doc_id,
    n_bytes, n_removed, n_spans and ``kept``, the remaining bytes, for every row.
    Null texts are empty.  A null doc_id comes before all others.  Rows that
    repeat both doc_id and text count as one document and lose the same bytes.
    The columns named in ``carry`` come back in the struct ``others``.  With
    ``whole_characters`` a character goes whole if any of its bytes goes, so
    ``kept`` is valid UTF-8.  Names with more than ``name_bytes`` of text are split.
    """
    docs, others = keyed(docs, carry), ["others"] if carry else []
    spans = (repeated_spans(docs, length, name_bytes).groupBy("at", "row")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs, sizes = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                raw = text.as_py().encode()
                gone = np.zeros(len(raw) + 1, np.int32)
                if spans.is_valid:
                    edges = spans.values
                    np.add.at(gone, edges.field("start").to_numpy(), 1)
                    np.add.at(gone, edges.field("end").to_numpy(), -1)
                gone = np.cumsum(gone[:-1]) > 0
                if whole_characters and gone.any():
                    character = np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80) - 1
                    gone = (np.bincount(character, gone) > 0)[character]
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                sizes.append(len(raw))
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ["doc_id", *others]} | {
                "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
                "kept": pa.array(kept, pa.binary())})

    schema = docs.select("doc_id", *others).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return (docs.join(spans, ["at", "row"], "left").select("doc_id", "text", "spans", *others)
            .mapInArrow(cut, schema.add("kept", "binary")))
