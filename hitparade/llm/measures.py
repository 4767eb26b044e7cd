"""Countable properties of whole texts, one value for each row of a block."""

from __future__ import annotations

import numpy as np

from hitparade.llm.textbytes import RangeHash, Texts, lines, mix, per_row, windows, words


def byte_set(members: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


SYMBOLS = byte_set(b"#*$%&|<>")
UPPER, LOWER, DIGITS = (byte_set(bytes(range(a, b))) for a, b in ((65, 91), (97, 123), (48, 58)))
INK = ~byte_set(b"\t\n\v\f\r ")


def count(texts: Texts, table: np.ndarray) -> np.ndarray:
    return per_row(texts, table[texts.data])


def n_words(texts: Texts) -> np.ndarray:
    return words(texts).counts(len(texts))


def word_chars(texts: Texts) -> np.ndarray:
    """Code points inside words."""
    return per_row(texts, INK[texts.data] & ((texts.data & 0xC0) != 0x80))


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    every = lines(texts)
    ink = np.concatenate([[0], np.cumsum(INK[texts.data])])
    full = ink[every.ends] > ink[every.starts]
    rows = every.rows[full]
    hashes = RangeHash(texts.data)(every.starts[full], every.ends[full])
    _, first = np.unique(mix(hashes + rows.astype(np.uint64)), return_index=True)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[first], minlength=len(texts))


def n_repeat_words(texts: Texts, size: int = 3) -> np.ndarray:
    """Words in runs of ``size`` words that their text holds twice or more."""
    found = words(texts)
    runs, first = windows(RangeHash(texts.data)(found.starts, found.ends), found.rows, size)
    _, back, times = np.unique(mix(runs + found.rows[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = first[times[back] > 1]
    change = np.zeros(len(found.rows) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + size, -1)
    return np.bincount(found.rows[np.cumsum(change[:-1]) > 0], minlength=len(texts))
