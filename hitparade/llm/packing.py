"""Pack tokenised documents into sequences of one length: concatenate and cut.

The first pass writes every document's ids with the number of ids before it in
its partition.  Prefix sums over the partition totals, one row for each task,
place every document in one global token stream.  The second pass cuts the
stream at multiples of the sequence length; a document that crosses a cut gives
one record on each side.  Only the last sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm import textbytes
from hitparade.llm.staging import written
from hitparade.llm.tokens import ChunkEncoder

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=1)
def _encoder(source: str) -> ChunkEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found, sizes = [], []
        for at in range(0, len(chunks), 20_000):
            texts = [c.decode("utf-8", "replace") for c in chunks[at:at + 20_000]]
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                ids = encoding.ids
                found += ids
                sizes.append(len(ids))
        return np.array(found, np.uint32), np.array(sizes, np.int64)

    return ChunkEncoder(encode, with_space=False)


def encoded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """The columns doc_id, part, before, n_tokens and ids for every row.

    ``ids`` holds little-endian unsigned 32-bit numbers and ends with ``end_id``;
    ``before`` counts the ids of earlier rows in the same partition ``part``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(source.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                ids, per_row = encoder(texts)
                ends = np.cumsum(per_row)
                ids = np.insert(ids.astype("<u4"), ends, end_id)
                ends = np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                    "part": pa.array(np.full(len(texts), part, np.int32)),
                    "before": pa.array(before + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids": _binary(ids, ends)})
                before += int(ends[-1])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, part int, before long, n_tokens long, ids binary"))


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive slices of ``ids``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                 [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids, doc_tokens, sequence_id and offset (its place there).  A null
    or empty text still gives its ``end_id``.  Rows with a null or repeated
    doc_id are packed like any other.  An empty table gives no piece.
    """
    tokens = written(encoded(docs, tokenizer_path, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    base = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                first, n = (part.column(c).to_numpy() for c in ("first", "n_tokens"))
                pieces = (first + n - 1) // length - first // length + 1
                row = np.repeat(np.arange(len(n)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = first[row] // length + nth
                begin = np.maximum(sequence * length, first[row])
                size = np.minimum((sequence + 1) * length, (first + n)[row]) - begin
                ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "start": pa.array(begin - first[row]),
                    "length": pa.array(size), "ids": _binary(ids, np.concatenate([[0], np.cumsum(size)])),
                    "doc_tokens": pa.array(n[row]), "sequence_id": pa.array(sequence),
                    "offset": pa.array(begin % length)})

    return (tokens.join(F.broadcast(base), "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("first"), "n_tokens", "ids")
            .mapInArrow(cut, PIECES))
