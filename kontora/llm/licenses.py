"""Licence notices in documents, found by patience alignment with known wordings.

A document's words that also occur in some wording mark where to look: stretches with
enough of them close together. There, text and wording are aligned. Words that occur
once in both are anchors, the longest run of anchors in the same order is kept, and the
gaps between anchors are aligned the same way; a gap without anchors gets its longest
common subsequence. The share of the wording's words that found a partner is its coverage.

Every place where a notice can begin is tried by itself, so neither stray words nor
another notice nearby hide one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.tables import read_table, source_columns
from kontora.llm.words import hash_words

#: Least share of a wording's words that a notice has.
COVERAGE = 0.85
#: Foreign words in a row that may interrupt a notice, such as names and years.
GAP = 12

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as
    published by the Free Software Foundation, {}"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. """
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
_BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
    purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect,
    incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of
    liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
    the use of this software, even if advised of the possibility of such damage."""

#: Usual wordings of licence notices.
WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *[(name, _GNU.format(title, version)) for name, title, number in [
        ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"), ("LGPL-2.1", "Lesser General Public", "2.1"),
        ("LGPL-3.0", "Lesser General Public", "3"), ("AGPL-3.0", "Affero General Public", "3")]
      for version in (f"version {number} of the License.",
                      f"either version {number} of the License, or (at your option) any later version.")],
    ("BSD-2-Clause", _BSD), ("BSD-2-Clause", _BSD + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD + _BSD_NAMES), ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_WARRANTY),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions:"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
#: Words that tell a licence from its siblings: a notice needs all of them that its wording has.
TELLING = {"GPL-2.0": "2", "GPL-3.0": "3", "LGPL-2.1": "lesser 2 1", "LGPL-3.0": "lesser 3", "AGPL-3.0": "affero 3",
           "BSD-3-Clause": "endorse promote", "CC-BY-SA-4.0": "sa", "CC-BY-NC-4.0": "nc", "CC-BY-ND-4.0": "nd",
           "CC-BY-NC-SA-4.0": "nc sa", "CC-BY-NC-ND-4.0": "nc nd"}

#: Between words: everything but letters and digits of ASCII, and characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

FOUND = "doc_id long, license string, coverage double, first_word long, last_word long"


def align(left: list, right: list) -> list[tuple[int, int]]:
    """Index pairs of equal items, increasing on both sides, by patience alignment."""
    pairs: list[tuple[int, int]] = []
    pending = [(0, len(left), 0, len(right))]
    while pending:
        a, b, c, d = pending.pop()
        while a < b and c < d and left[a] == right[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once, there = Counter(left[a:b]), Counter(right[c:d])
        place = {right[at]: at for at in range(c, d) if there[right[at]] == 1}
        anchors = [(at, place[left[at]]) for at in range(a, b) if once[left[at]] == 1 and left[at] in place]
        kept = _longest_increasing(anchors)
        pairs += kept
        bounds = [(a - 1, c - 1), *kept, (b, d)]
        if kept:
            pending += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(bounds, bounds[1:])]
        else:
            pairs += [(a + at, c + place) for at, place in _common_subsequence(left[a:b], right[c:d])]
    return sorted(pairs)


def _common_subsequence(left: list, right: list) -> list[tuple[int, int]]:
    """Index pairs of the longest common subsequence, as early in ``left`` as possible."""
    # best[i][j]: its length for left[i:] and right[j:]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if left[i] == right[j] else max(best[i + 1][j], best[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i][j + 1] >= best[i + 1][j]:
            j += 1
        else:
            i += 1
    return pairs


def _longest_increasing(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence with increasing second parts."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(anchors)
    for at, (_, place) in enumerate(anchors):
        pile = bisect_left(tops, place)
        before[at] = last[pile - 1] if pile else -1
        tops[pile:pile + 1], last[pile:pile + 1] = [place], [at]
    chain, at = [], last[-1] if last else -1
    while at >= 0:
        chain.append(anchors[at])
        at = before[at]
    return chain[::-1]


def _scanner(wordings: list[tuple[str, str]], coverage: float, gap: int):
    plain = pa.array([re.sub(BETWEEN, " ", text) for _, text in wordings])
    words, offsets = hash_words(plain)
    known = [words[offsets[i]:offsets[i + 1]] for i in range(len(wordings))]
    vocabulary = np.unique(words)
    telling = [set(np.flatnonzero(np.isin(wording, hash_words(pa.array([TELLING.get(name, "")]))[0])).tolist())
               for (name, _), wording in zip(wordings, known)]
    # How often each wording has each known word.
    uses = np.stack([np.bincount(np.searchsorted(vocabulary, wording), minlength=len(vocabulary)) for wording in known])
    reach = np.ceil(coverage * np.array([len(wording) for wording in known]) - 1e-9).astype(int)

    def scan(hits: np.ndarray, found: np.ndarray, number: int) -> Iterator[tuple[int, str, float, int, int]]:
        """Notices of one wording in one document with known words ``found`` at places ``hits``."""
        wording = np.searchsorted(vocabulary, known[number])
        mine = np.flatnonzero(uses[number][found])
        cuts = np.flatnonzero(np.diff(hits[mine]) > gap + 1) + 1
        for stretch in np.split(mine, cuts):
            counts = np.bincount(found[stretch], minlength=len(vocabulary))
            if np.minimum(counts, uses[number]).sum() < reach[number]:
                continue
            # The first aligned word of a notice is one of these, as too many would be missing before any other.
            opening = np.isin(found[stretch], wording[:len(wording) - reach[number] + 1])
            places, size = hits[stretch], len(wording)
            ends = np.searchsorted(places, places + 2 * (size + gap), side="right")
            past = 0
            for at in np.flatnonzero(opening):
                if at < past:
                    continue
                if np.array_equal(found[stretch[at:at + size]], wording):  # a whole notice: no better one begins inside it
                    past = at + size
                    yield size, wordings[number][0], 1.0, int(places[at]), int(places[past - 1])
                    continue
                wide = found[stretch[at:ends[at]]]
                if np.minimum(np.bincount(wide, minlength=len(vocabulary)), uses[number]).sum() < reach[number]:
                    continue
                # As many words as the wording has, then more, for notices with other words between their own.
                pairs = align(wide[:size].tolist(), wording.tolist())
                more = align(wide.tolist(), wording.tolist())
                last = places[at + pairs[-1][0]] if len(pairs) >= reach[number] else None
                # What follows a found notice belongs to it only if it is too short for another one.
                if len(more) > len(pairs) and (last is None or places[at + more[-1][0]] - last < reach[number]):
                    pairs = more
                if len(pairs) >= reach[number] and telling[number].issubset(place for _, place in pairs):
                    yield (len(pairs), wordings[number][0], len(pairs) / size,
                           int(places[at + pairs[0][0]]), int(places[at + pairs[-1][0]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts, offsets = hash_words(part.column("text"))
                nearest = np.minimum(np.searchsorted(vocabulary, texts), len(vocabulary) - 1)
                hits = np.flatnonzero(vocabulary[nearest] == texts)
                bounds = np.searchsorted(hits, offsets)
                there = np.zeros((part.num_rows, len(vocabulary)), dtype=np.int64)
                there[np.repeat(np.arange(part.num_rows), np.diff(bounds)), nearest[hits]] = 1
                notices: dict[int, list] = {}
                # A document without most of a wording's words cannot hold it.
                for at, number in zip(*np.nonzero(there @ uses.T >= reach)):
                    mine = hits[bounds[at]:bounds[at + 1]]
                    notices.setdefault(int(at), []).extend(scan(mine - offsets[at], nearest[mine], number))
                for at, found in notices.items():
                    doc_id = part.column("doc_id")[at].as_py()
                    rows += [(doc_id, *one[1:]) for one in _best(found)]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.record_batch({name.split()[0]: pa.array(column, kind)
                                   for name, column, kind in zip(FOUND.split(", "), columns, types)})
    return run


def _best(notices: list[tuple]) -> list[tuple]:
    """Of overlapping notices, the one with most aligned words, then the best covered, then the shortest, in order of place."""
    kept: list[tuple] = []
    for one in sorted(set(notices), key=lambda notice: (-notice[0], -notice[2], notice[4] - notice[3], notice)):
        if all(one[4] < other[3] or one[3] > other[4] for other in kept):
            kept.append(one)
    return sorted(kept, key=lambda notice: notice[3])


def find_licenses(documents: DataFrame, wordings: list[tuple[str, str]] = WORDINGS, coverage: float = COVERAGE,
                  gap: int = GAP, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each licence notice: ``doc_id``, ``license``, ``coverage``, ``first_word`` and ``last_word``.

    Words are runs of letters and digits, counted from 0, and A-Z count as a-z. NULL,
    empty and notice-free texts give no row; repeated rows are each scanned.
    """
    texts = source_columns(documents, {"doc_id": id_column, "text": text_column}).select(
        F.col("doc_id").cast("long"), F.regexp_replace("text", BETWEEN, " ").alias("text"))
    return texts.mapInArrow(_scanner(wordings, coverage, gap), FOUND)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of the whole ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"))
