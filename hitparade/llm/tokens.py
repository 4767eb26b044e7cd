"""Token ids of whole texts, with each distinct word encoded once per worker.

Words repeat far more often than they differ.  A text is cut at white space into
chunks that a tokenizer treats independently, the distinct chunks of a block are
looked up in a bounded cache, and only new ones are encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from hitparade.llm import textbytes

#: Entries after which the cache starts anew; about 40 bytes each.
CACHE_ENTRIES = 2_000_000

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Marks that never join a letter, nor belong to a contraction or a special token.
MARK = np.zeros(256, bool)
MARK[np.frombuffer(b'!"#$%&()*+,-./:;=?@[]^_`{}~', np.uint8)] = True

Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class ChunkEncoder:
    """Encodes blocks of texts; ``encode`` turns chunks into (all ids, number of ids of each chunk)."""

    def __init__(self, encode: Encoder, with_space: bool):
        self.encode, self.with_space = encode, with_space
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _chunks(self, texts: textbytes.Texts) -> textbytes.Runs:
        words = textbytes.words(texts)
        return with_leading_space(texts, words) if self.with_space else between_marks(texts, words)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        ids, lengths = self.encode([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.used += len(ids)

    def __call__(self, texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block and the number of ids of each row."""
        chunks = self._chunks(texts)
        hashes, first, back = np.unique(textbytes.RangeHash(texts.data)(chunks.starts, chunks.ends),
                                        return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            if len(self.hashes) + new.sum() > CACHE_ENTRIES:
                self._clear()
                new[:] = True
            self._learn(texts.data, hashes[new], chunks.starts[first[new]], chunks.ends[first[new]])
            at = np.searchsorted(self.hashes, hashes)
        entry = at[back]
        lengths = self.lengths[entry]
        per_row = np.bincount(chunks.rows, weights=lengths, minlength=len(texts)).astype(np.int64)
        return self.pool[ragged(self.starts[entry], lengths)], per_row


def between_marks(texts: textbytes.Texts, words: textbytes.Runs) -> textbytes.Runs:
    """Words cut where a letter meets a mark, so that ``word,`` and ``word`` are encoded once.

    Only for tokenizers that drop white space and never join letters with marks.
    """
    data = texts.data
    letter, mark = LETTER[data], MARK[data]
    after = letter.copy()
    after[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    inside = np.ones(len(data), bool)
    inside[words.starts] = False
    cuts = np.flatnonzero(((after[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) & inside[1:]) + 1
    starts = np.sort(np.concatenate([words.starts, cuts]))
    word = np.searchsorted(words.starts, starts, "right") - 1
    return textbytes.Runs(starts, np.minimum(np.append(starts[1:], len(data)), words.ends[word]), words.rows[word])


def with_leading_space(texts: textbytes.Texts, words: textbytes.Runs) -> textbytes.Runs:
    """Each word with the white space before it; white space that ends a text stands alone.

    A word that may end in a white-space character outside ASCII keeps the
    following chunk attached, since a tokenizer joins the two runs of space.
    """
    data = texts.data
    last = np.maximum(words.ends - 1, 0)
    lead = lambda back: data[np.maximum(last - back, 0)]
    unsure = (data[last] >= 0x80) & ((lead(1) == 0xC2) | np.isin(lead(2), (0xE1, 0xE2, 0xE3)))
    first_of_row = np.diff(words.rows, prepend=-1) != 0
    begin = np.where(first_of_row, texts.offsets[words.rows], np.concatenate([[0], words.ends[:-1]]))
    keep = first_of_row | ~np.concatenate([[False], unsure[:-1]])
    starts, rows = begin[keep], words.rows[keep]
    filled = np.zeros(len(texts), bool)
    filled[words.rows] = True
    last_of_row = np.diff(words.rows, append=len(texts)) != 0
    tail_from, tail_rows = words.ends[last_of_row & ~unsure], words.rows[last_of_row & ~unsure]
    blank = np.flatnonzero(~filled)
    tail_from = np.concatenate([tail_from, texts.offsets[blank]])
    tail_rows = np.concatenate([tail_rows, blank])
    real = tail_from < texts.offsets[tail_rows + 1]
    starts, rows = np.concatenate([starts, tail_from[real]]), np.concatenate([rows, tail_rows[real]])
    order = np.argsort(starts, kind="stable")
    starts, rows = starts[order], rows[order]
    ends = np.append(starts[1:], len(data))
    return textbytes.Runs(starts, np.minimum(ends, texts.offsets[rows + 1]), rows)
