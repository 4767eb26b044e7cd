"""Cut texts into overlapping stretches that equal passages share, wherever they stand.

Every passage of ``length`` bytes is named by the smallest hash among the runs of
GRAM bytes inside it.  Equal passages have equal names, and neighbouring
passages mostly share one, so a stretch of passages with one name stands for
about thirty of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hitparade.llm.textbytes import RangeHash, Texts, mix, row_of

GRAM = 40


class Stretches(NamedTuple):
    """Stretches of passages with one name: bytes ``starts[i]`` to ``ends[i]`` of the block."""

    names: np.ndarray
    contents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    repeats: np.ndarray


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    done, out = 1, values
    while 2 * done <= width:
        out = pick(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return pick(out[:-rest], out[rest:]) if rest else out


def grams(hashed: RangeHash) -> np.ndarray:
    """Hash of the run of GRAM bytes that starts at each byte."""
    return mix((hashed.sums[GRAM:] - hashed.sums[:-GRAM]) * hashed.down[:len(hashed.sums) - GRAM])


def stretches(texts: Texts, length: int) -> Stretches:
    """All stretches of a block.  ``repeats`` marks those that may hold one passage twice."""
    n, width = len(texts.data), length - GRAM + 1
    sizes = np.diff(texts.offsets)
    if not (sizes >= length).any():
        none = np.zeros(0, np.int64)
        return Stretches(none.view(np.uint64), none.view(np.uint64), none, none, none, none.astype(bool))
    hashed = RangeHash(texts.data)
    hashes = grams(hashed)
    names = _sliding(hashes, width, np.minimum)
    inside = np.zeros(n + 1, np.int8)
    long = sizes >= length
    np.add.at(inside, texts.offsets[:-1][long], 1)
    np.add.at(inside, texts.offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:len(names)], dtype=np.int8) > 0

    shown = np.concatenate([np.zeros(width - 1, np.uint64), np.where(inside, names, 0), np.zeros(width - 1, np.uint64)])
    anchors = np.flatnonzero(hashes == _sliding(shown, width, np.maximum))
    again = (hashes[anchors[1:]] == hashes[anchors[:-1]]) & (np.diff(anchors) <= width)
    twice = np.unique(hashes[anchors[1:][again]])

    first = inside.copy()
    first[1:] &= (names[1:] != names[:-1]) | ~inside[:-1]
    edge = texts.offsets[:-1][long]
    first[edge] = True
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + length
    return Stretches(names[starts], hashed(starts, ends), starts, ends, row_of(texts, starts),
                     np.isin(names[starts], twice))
