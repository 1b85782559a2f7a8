"""Find licence notices in documents and name the licence."""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.sources.tables import read_table

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} General Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
#: All BSD licences open alike; what follows this clause tells them apart.
_BSD = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution. "
)

#: Usual wordings of licence notices, by SPDX identifier.
NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _GNU.format("GNU Affero", "3"),
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        _BSD + "This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
        "warranties",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format("GNU", "2"),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU.format("GNU", "3"),
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _GNU.format("GNU Lesser", "2.1"),
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _GNU.format("GNU Lesser", "3"),
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}

#: Words are looked at if one of these is near.
_CLUE = re.compile(r"licen|permission\W{1,20}is\b|public\W{1,20}domain|redistribut")
#: A word or version number; the number of a list item is skipped.
_WORD = re.compile(r"[.:;]\W{0,12}[0-9][.)](?=\s)|([a-z0-9]+(?:\.[0-9]+)?)")
#: What tells a licence from its sisters: version numbers and these words may not differ.
_TELLING = re.compile(
    r"\b(?:v?([0-9]+(?:\.[1-9][0-9]*)?)(?:\.0)?|affero|lesser|library(?= general)|nc|sa|nd|noncommercial|sharealike|noderiv\w*)\b"
)
#: Bytes by which chance can make a block longer although it holds the notice.
CHANCE_BYTES = 8
#: Low bits of a cell in ``_Notices.places``: where the match starts.  The rest counts edits.
_EDIT = 1 << 20


def wording(text: str) -> list[str]:
    """Lower-case words and version numbers; punctuation is no difference."""
    return [m[1] for m in _WORD.finditer(text.lower()) if m[1]]


def telling(words: list[str]) -> list[str]:
    """The words that must be the same in a notice and in a text; 2.0 is the same version as 2."""
    return [m[1] or m[0] for m in _TELLING.finditer(" ".join(words))]


class _Notices:
    """Every notice, as a dictionary for compression and as numbered words."""

    def __init__(self, notices: dict[str, tuple[str, ...]], changed_share: float):
        self.all = []
        self.numbers: dict[str, int] = {}
        options = {"level": 19, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.plain = zstandard.ZstdCompressor(**options)
        for name, texts in notices.items():
            for text in (*texts, f"SPDX-License-Identifier: {name}"):
                words = wording(text)
                content = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                numbers = [self.numbers.setdefault(w, len(self.numbers)) for w in words]
                given = zstandard.ZstdCompressor(dict_data=content, **options)
                self.all.append((name, numbers, telling(words), int(len(words) * changed_share), given))
        #: Words that the longest notice can take up in a text.
        self.reach = max(len(numbers) + budget for _, numbers, _, budget, _ in self.all)

    @staticmethod
    def places(notice: list[int], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every end in ``words``: the fewest words that differ from ``notice``, and where that match starts."""
        size = len(words)
        along = np.arange(size + 1) * _EDIT
        cells = size - np.arange(size + 1)  # a match may start anywhere, at no cost
        for word in notice:
            after = cells + _EDIT
            np.minimum(after[1:], cells[:-1] + (words != word) * _EDIT, out=after[1:])
            cells = np.minimum.accumulate(after - along) + along
        return cells // _EDIT, size - cells % _EDIT

    def named(self, block: str) -> list[tuple[int, int, int, int, str]]:
        """Places in ``block`` worded like a notice: differing words, minus its length, start, end, licence."""
        packed, words = block.encode(), block.split(" ")
        alone = len(self.plain.compress(packed))
        numbers = np.array([self.numbers.get(w, -1) for w in words])
        found = []
        for name, notice, exact, budget, given in self.all:
            if len(given.compress(packed)) < alone + CHANCE_BYTES:
                changed, starts = self.places(notice, numbers)
                for end in np.flatnonzero(changed <= budget).tolist():
                    start = int(starts[end])
                    if telling(words[start:end]) == exact:
                        found.append((int(changed[end]), -len(notice), start, end, name))
        return found


def _blocks(low: str, reach: int) -> Iterator[tuple[list[int], str]]:
    """Where words begin, and the words, for all text within ``reach`` words of a clue.

    Long stretches come in blocks that overlap by ``reach`` words, so every
    notice lies whole in one of them.
    """
    clues = [m.start() for m in _CLUE.finditer(low)]
    if not clues:
        return
    found = [m for m in _WORD.finditer(low) if m[1]]
    begins = [m.start(1) for m in found]
    stretches: list[list[int]] = []
    for clue in clues:
        at = max(0, bisect_right(begins, clue) - 1)
        first, last = max(0, at - reach), min(len(found), at + reach + 1)
        if stretches and first <= stretches[-1][1]:
            stretches[-1][1] = last
        else:
            stretches.append([first, last])
    for first, last in stretches:
        for at in range(first, max(first + 1, last - reach), reach):
            part = slice(at, min(last, at + 2 * reach))
            yield begins[part], " ".join(m[1] for m in found[part])


def _apart(places: set[tuple[int, int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Start, differing words and licence of the closest matches that do not overlap, in text order."""
    taken: list[tuple[int, int, int, str]] = []
    for changed, _, first, last, name in sorted(places):
        at = bisect_right(taken, (last + 1,))
        if not at or taken[at - 1][1] < first:
            taken.insert(at, (first, last, changed, name))
    return [(first, changed, name) for first, _, changed, name in taken]


def find_licenses(
    docs: DataFrame,
    changed_share: float = 0.15,
    notices: dict[str, tuple[str, ...]] | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document and licence it names: ``license``, the first ``line`` and ``changed``.

    The words around each clue, across line breaks, are compressed with every
    known notice as a dictionary.  The notices that shrink them are compared
    word by word and count if no more than ``changed_share`` of their words
    differ, none of them a version number or another word that tells sister
    licences apart.  Where matches overlap, the closest wins; ``changed`` counts its
    differing words.  Documents without a notice, null and empty texts have no
    row.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = notices or NOTICES

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Notices(known, changed_share)
        named = functools.lru_cache(maxsize=10_000)(templates.named)

        for batch in batches:
            found: dict[tuple[int, str], tuple[int, int]] = {}
            for row, value in enumerate(batch.column("text")):
                low = (value.as_py() or "").lower()
                places = {
                    (changed, length, begins[start], begins[end - 1], name)
                    for begins, block in _blocks(low, templates.reach)
                    for changed, length, start, end, name in named(block)
                }
                for first, changed, name in _apart(places):
                    found.setdefault((row, name), (low.count("\n", 0, first), changed))
            if found:
                at, names = zip(*found, strict=True)
                line, changed = zip(*found.values(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(at)), pa.array(names), pa.array(line, pa.int32()), pa.array(changed, pa.int32())],
                    ["key", "license", "line", "changed"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"key {kind}, license string, line int, changed int").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that each document declares, for every document that declares one."""
    return find_licenses(read_table(spark, tables, "documents"))
