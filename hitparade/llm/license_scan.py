"""Find licence notices inside documents, also when a few words were changed.

Texts are cut into overlapping windows twice as long as a template, so a notice
always lies whole in one window.  A window and a template that share a MinHash
sample are candidates; the number of samples follows from the smallest
similarity that a true match can have, so that at most MISS of them are lost.
Candidates are confirmed by the exact share of the template's shingles.  Texts
without any shingle of a template are passed over.  Licences of one family have
much the same notice, so where finds overlap only the closest one counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm import textbytes
from hitparade.llm.textbytes import Texts

SHINGLE, PERCENT, MISS = 5, 80, 1e-6


def _gnu(licence: str, name: str, version: str) -> dict[str, list[str]]:
    """The notices of a GNU licence, for any later version and for this version only."""
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    return {f"{licence}-or-later": [f"{terms} as published by the Free Software Foundation, either version {version} of the "
                                    "License, or (at your option) any later version."],
            f"{licence}-only": [f"{terms} version {version} as published by the Free Software Foundation.",
                                f"This work is licensed under the GNU {name}, version {version}."]}


def _creative_commons() -> dict[str, list[str]]:
    """The notices of the six Creative Commons licences in their two latest versions."""
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    return {f"CC-{kind}-{version}": [
        f"Licensed under CC {kind} {version}.",
        f"This work is licensed under a Creative Commons {'-'.join(words[x] for x in kind.split('-'))} {version} {area} License."]
        for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version, area in (("4.0", "International"), ("3.0", "Unported"))}


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")

#: Notices in common use, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so",
        "Licensed under the MIT License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."],
    "ISC": [
        "Licensed under the ISC License.",
        f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [f"{_ISC}."],
    **_gnu("GPL-1.0", "General Public License", "1"),
    **_gnu("GPL-2.0", "General Public License", "2"),
    **_gnu("GPL-3.0", "General Public License", "3"),
    **_gnu("LGPL-2.0", "Library General Public License", "2"),
    **_gnu("LGPL-2.1", "Lesser General Public License", "2.1"),
    **_gnu("LGPL-3.0", "Lesser General Public License", "3"),
    **_gnu("AGPL-3.0", "Affero General Public License", "3"),
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use "
        "this file except in compliance with the License."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": [
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work."],
    **_creative_commons(),
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

#: Letters, digits and bytes outside ASCII are parts of words; A-Z become a-z.
_PLAIN = np.full(256, 32, np.uint8)
for _part in (range(48, 58), range(97, 123), range(128, 256)):
    _PLAIN[list(_part)] = list(_part)
_PLAIN[65:91] = np.arange(97, 123)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word."""
    plain = Texts(texts.first, _PLAIN[texts.data], texts.offsets)
    words = textbytes.words(plain)
    return textbytes.RangeHash(plain.data)(words.starts, words.ends), words.rows


def _apart(labels: np.ndarray, places: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """Split a template's shingles, in text order, into single notices: (first, last, number of different ones)."""
    todo = [(0, len(labels))]
    while todo:
        begin, end = todo.pop()
        n = len(np.unique(labels[begin:end]))
        if not n or n < least:
            continue
        tight, seen = (begin, end - 1), {}
        if n < end - begin:
            for i in range(begin, end):
                seen.pop(labels[i], None)
                seen[labels[i]] = i
                if len(seen) == n and places[i] - places[first := next(iter(seen.values()))] < places[tight[1]] - places[tight[0]]:
                    tight = first, i
        yield *tight, n
        todo += [(begin, tight[0]), (tight[1] + 1, end)]


def _closest(matches: list[tuple]) -> Iterator[tuple[int, str, int, int, float]]:
    """Of overlapping matches the one with most shingles found, then with the highest share, then the shortest."""
    taken = {}
    for n, share, row, first, size, name in sorted(matches, key=lambda m: (-m[0], -m[1], m[4], *m[2:])):
        others = taken.setdefault(row, [])
        i = bisect_left(others, (first,))
        if (not i or sum(others[i - 1][:2]) <= first) and (i == len(others) or first + size <= others[i][0]):
            others.insert(i, (first, size, name, share))
    for row, found in sorted(taken.items()):
        for first, size, name, share in found:
            yield row, name, first, size, share


class Templates:
    """The shingle sets of all notices, in classes of one shingle size and window length.

    A notice of fewer than SHINGLE words is one shingle of all its words.
    """

    def __init__(self, notices: dict[str, list[str]]):
        self.names, self.sets, self.classes = [], [], {}
        for name, texts in notices.items():
            for text in texts:
                (block,) = textbytes.blocks(pa.array([text]))
                words, rows = _words(block)
                if not len(words):
                    raise ValueError(f"a notice needs a word: {text!r}")
                size = min(SHINGLE, len(words))
                found = np.unique(textbytes.windows(words, rows, size)[0])
                stride = 1 << (len(found) - 1).bit_length()
                self.classes.setdefault(size, {}).setdefault(stride, []).append(len(self.sets))
                self.names.append(name)
                self.sets.append(found)
        self.known = {size: np.unique(np.concatenate([self.sets[t] for members in strides.values() for t in members]))
                      for size, strides in self.classes.items()}

    def samples(self, stride: int, members: list[int]) -> int:
        """Samples after which a true match is missed with probability MISS at most."""
        least = min(math.ceil(len(self.sets[t]) * PERCENT / 100) / (2 * stride + len(self.sets[t]) * (1 - PERCENT / 100))
                    for t in members)
        return math.ceil(math.log(MISS) / math.log(1 - least))

    def _shingles(self, words: np.ndarray, word_rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, row and number of the first word for every shingle of the texts that have one of a template."""
        found, first = textbytes.windows(words, word_rows, size)
        known = self.known[size]
        prefixes = np.zeros(1 << 16, bool)
        prefixes[known >> np.uint64(48)] = True
        maybe = np.flatnonzero(prefixes[found >> np.uint64(48)])
        wanted = np.zeros(int(word_rows[-1]) + 1 if len(word_rows) else 0, bool)
        wanted[word_rows[first[maybe[np.isin(found[maybe], known)]]]] = True
        keep = wanted[word_rows[first]]
        found, first = found[keep], first[keep]
        rows = word_rows[first]
        return found, rows, first - np.searchsorted(word_rows, rows)

    def find(self, texts: Texts) -> Iterator[tuple[int, str, int, int, float]]:
        """Yield (row, notice name, first word, number of words, share of shingles found)."""
        words, word_rows = _words(texts)
        matches = []
        for size, strides in self.classes.items():
            found, rows, place = self._shingles(words, word_rows, size)
            if len(found):
                for stride, members in strides.items():
                    matches += self._matches(found, rows, place, size, stride, members)
        return _closest(matches)

    def _matches(self, found: np.ndarray, rows: np.ndarray, place: np.ndarray, size: int, stride: int,
                 members: list[int]) -> Iterator[tuple]:
        """Yield (shingles found, their share, row, first word, number of words, notice name), overlaps included."""
        begin = np.flatnonzero((place % stride == 0) | (np.diff(rows, prepend=-1) != 0))
        joined = np.append(rows[begin[1:]] == rows[begin[:-1]], False)
        candidates = np.zeros((len(members), len(begin)), bool)
        for k in range(self.samples(stride, members)):
            factor = np.uint64(pow(0x9E3779B97F4A7C15, 2 * k + 1, 2**64))
            least = np.minimum.reduceat(found * factor, begin) if stride > 1 else found * factor
            least = np.where(joined, np.minimum(least, np.append(least[1:], least[-1:])), least)
            for i, t in enumerate(members):
                candidates[i] |= least == (self.sets[t] * factor).min()
        for i, t in enumerate(members):
            for b in np.flatnonzero(candidates[i]):
                row = rows[begin[b]]
                end = np.searchsorted(rows, row, "right")
                window = slice(begin[b], min(begin[b] + 2 * stride, end))
                hits = np.flatnonzero(np.isin(found[window], self.sets[t])) + begin[b]
                for first, last, n in _apart(found[hits], hits, len(self.sets[t]) * PERCENT / 100):
                    yield (n, n / len(self.sets[t]), int(row), int(place[hits[first]]),
                           int(hits[last] - hits[first]) + size, self.names[t])


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each notice found in ``docs`` (doc_id, text).

    Returns doc_id, license, first_word, n_words and containment, the share of
    the notice's shingles found (0.8 or more).  Words are runs of letters and
    digits in any case.  Of overlapping finds only the closest counts.  Null and
    empty texts have no notice; rows with a null or repeated doc_id are scanned
    like any other.
    """
    templates = Templates(NOTICES if notices is None else notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for texts in textbytes.blocks(batch.column("text")):
                found = list(templates.find(texts))
                row, name, first, n, share = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array([r + texts.first for r in row], pa.int64())),
                    "license": pa.array(name, pa.string()), "first_word": pa.array(first, pa.int64()),
                    "n_words": pa.array(n, pa.int64()), "containment": pa.array(share, pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, license string, first_word long, n_words long, containment double")
