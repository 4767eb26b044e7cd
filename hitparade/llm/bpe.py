"""Byte-level byte-pair encoding and decoding over a contiguous rank array.

A word is a row of part ids beside a row of ranks, one for each pair of
neighbouring parts.  The smallest rank is merged, one boundary is deleted, and
only the ranks beside it are looked up again.  Words of one length are handled
together as a matrix, which loses one column for each merge; words without a
rank left drop out.  Long words go through a heap, so no word takes quadratic time.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm import textbytes
from hitparade.llm.tokens import ChunkEncoder, ragged

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
NO_RANK = np.iinfo(np.int32).max
SHORT_WORD = 64


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The vocabulary and merges of a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocabulary, letters = spec["model"]["vocab"], _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        pieces = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        pieces |= {i: t.encode() for t, i in self.special.items()}
        self.piece_lengths = np.zeros(max(pieces) + 1, np.int64)
        self.piece_lengths[list(pieces)] = [len(p) for p in pieces.values()]
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces[i] for i in sorted(pieces)), np.uint8)
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.pairs = dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def merge_short(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row numbers, final part ids) for a matrix of words of one length."""
        rows, ranks = np.arange(len(parts)), self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            if parts.shape[1] == 1:
                yield rows, parts
                return
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            done = least == NO_RANK
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
            n, width = parts.shape
            each = np.arange(n)
            parts[each, at] = self.merged[least]
            parts = parts[np.arange(width) != (at + 1)[:, None]].reshape(n, width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
            before, after = at > 0, at < width - 2
            i = each[before]
            ranks[i, at[before] - 1] = self.rank(parts[i, at[before] - 1], parts[i, at[before]])
            i = each[after]
            ranks[i, at[after]] = self.rank(parts[i, at[after]], parts[i, at[after] + 1])

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """The same merges for one long word, by a heap of ranks and links between parts."""
        ids, after, before = parts.tolist(), list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        pairs = self.pairs
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
                if (r := pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] == left else len(ids)
            if j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := pairs.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], np.int64)

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in order, and how many each has."""
        words, owners, fixed = [], [], {}
        for n, chunk in enumerate(chunks):
            text, at = chunk.decode("utf-8", "replace"), 0
            for mark in self.special_split.finditer(text) if self.special_split and b"<" in chunk else ():
                words += (found := SPLIT.findall(text[at:mark.start()]))
                fixed[len(words)] = self.special[mark[0]]
                words.append("")
                owners += [n] * (len(found) + 1)
                at = mark.end()
            words += (found := SPLIT.findall(text[at:]))
            owners += [n] * len(found)
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(raw), np.uint8)
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        sizes, out_ids, out_words = np.zeros(len(raw), np.int64), [], []

        def keep(which: np.ndarray, parts: np.ndarray) -> None:
            sizes[which] = parts.shape[1]
            out_ids.append(parts.ravel())
            out_words.append(np.repeat(which, parts.shape[1]))

        for same in np.split(order, cuts[1:]) if len(order) else []:
            width = int(lengths[same[0]])
            if width > SHORT_WORD:
                for w in same:
                    keep(np.array([w]), self.merge_long(self.byte_ids[data[starts[w]:starts[w] + width]])[None, :])
            elif width:
                for rows, parts in self.merge_short(self.byte_ids[data[starts[same][:, None] + np.arange(width)]]):
                    keep(same[rows], parts)
        for w, i in fixed.items():
            keep(np.array([w]), np.array([[i]]))
        if not out_ids:
            return np.zeros(0, np.int64), np.zeros(len(chunks), np.int64)
        order = np.argsort(np.concatenate(out_words), kind="stable")
        counts = np.bincount(np.array(owners, np.int64), weights=sizes, minlength=len(chunks))
        return np.concatenate(out_ids)[order], counts.astype(np.int64)

    def decode(self, ids: np.ndarray, per_row: np.ndarray) -> list[str]:
        """The text of each row; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.piece_lengths[ids]
        raw = self.piece_bytes[ragged(self.piece_starts[ids], lengths)].tobytes()
        token_ends = np.concatenate([[0], np.cumsum(lengths)])
        ends = token_ends[np.concatenate([[0], np.cumsum(per_row)])].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def _loaded(source: str) -> tuple[BytePairs, ChunkEncoder]:
    pairs = BytePairs(source)
    return pairs, ChunkEncoder(pairs.encode, with_space=True)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids array<int>) of every row of ``docs`` (doc_id, text); a null text has no ids.

    ``tokenizer_path`` is read once by the driver, and tasks get the file's text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _loaded(source.value)
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                ids, per_row = encoder(texts)
                ends = np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                    "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text``, what the ids of each row stand for, to a table with doc_id and ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        source = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = _loaded(source.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("ids")
                per_row = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                text = pairs.decode(ids.flatten().to_numpy(zero_copy_only=False), per_row)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": ids,
                                                  "text": pa.array(text, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
