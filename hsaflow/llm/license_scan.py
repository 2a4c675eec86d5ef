"""License notices in documents: MinHash retrieval of templates over text blocks, then exact shingle containment.

Templates are the usual notices and the full texts of common licenses, several
for each license. Long ones are cut into passages, so that a part of a license
text is found too. Passages and texts are compared by shingles of five words
(letters and digits, case ignored). A text is cut into blocks no longer than a
passage; a passage is retrieved where its lowest shingle in one of 32 MinHash
bands is also the lowest of a block. It is confirmed if a stretch of the text
around that shingle, at most twice as long as the passage, holds at least 80 % of
its shingles, so chance matches don't stay. Templates of fewer than five words, such as
"under the MIT License", are looked for as they stand; inside a longer notice of
another license they don't count.

Licenses share wording, and versions of one license often differ in a word or
two. Where matches of several licenses overlap, the one that explains most of
that place counts. If they explain it equally well, it goes to a license that the
text shows elsewhere without doubt, or else to all of them.

Results for odd input: null and empty texts have no notices; exact repeats of a
row give the same notices; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.text_arrays import chunks, column, hash_runs, hash_spans, mix, stretches, words

SHINGLE = 5
BANDS = 32
PASSAGE = 64             # shingles of a passage, about
_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free "
        "Software Foundation, either version {2} of the License, or (at your option) any later version")
_GNU_ONLY = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} version {2} as published "
             "by the Free Software Foundation")
_GNU_SHORT = "This work is licensed under the GNU {1}, version {2}"


def _gnu(name: str, *versions: str) -> list[str]:
    return [text.format(work, name, version) for version in versions for work in ("program", "library") for text in (_GNU, _GNU_ONLY, _GNU_SHORT)]


def _mentions(name: str, version: str) -> list[str]:
    return [f"under the {gnu}{name}{space}v{version}" for gnu in ("", "GNU ") for space in ("", " ")]


# Common license notices, by the licenses' usual short names.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3") + _mentions("AGPL", "3"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
                   "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met",
            "under the BSD License", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                "software to the public domain worldwide",
                "This work is licensed under the CC0 1.0 Universal Public Domain Dedication"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
                "accompanies this distribution"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                "available at https://www.eclipse.org/legal/epl-2.0"],
    "GPL-2.0": _gnu("General Public License", "2") + _mentions("GPL", "2"),
    "GPL-3.0": _gnu("General Public License", "3") + _mentions("GPL", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1") + _mentions("LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3") + _mentions("LGPL", "3"),
    "MIT": ["under the MIT License",
            "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "ISC": ["under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["under the MPL 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
} | {
    f"CC-{code}-{version}": [f"Licensed under CC {code} {version}",
                             f"This work is licensed under a Creative Commons {name} {version} {scope} License",
                             f"Text is available under the Creative Commons {name} License {version}"]
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}


def common_licenses() -> dict[str, list[str]]:
    """The notices and SPDX lines of common licenses, and full texts from the package's folder ``license_texts``."""
    def line(name: str) -> list[str]:
        return [] if name == "BSD" else [f"SPDX-License-Identifier: {name}"]  # BSD stands for several licenses
    templates = {name: [*texts, *line(name)] for name, texts in NOTICES.items()}
    for file in sorted(files("hsaflow.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        templates.setdefault(name, line(name)).append(file.read_text(encoding="utf-8"))
    return templates


def _plain() -> np.ndarray:
    """Letters in lower case, digits and bytes beyond ASCII as they are, everything else as a space."""
    table = np.full(256, 32, np.uint8)
    for byte in range(256):
        if chr(byte).isalnum() and byte < 128 or byte > 127:
            table[byte] = ord(chr(byte).lower()) if byte < 128 else byte
    return table


PLAIN = _plain()


class Hashed(NamedTuple):
    """Hashes of all shingles and words of some texts, each with their boundaries by text."""

    shingles: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray


def shingles(data: np.ndarray, bounds: np.ndarray) -> Hashed:
    """The shingles and words of some texts; a text of fewer than five words has no shingle."""
    data = PLAIN[data]
    starts, ends, word_bounds = words(data, bounds)
    codes, sizes = hash_spans(data, starts, ends), np.diff(word_bounds)
    number = np.maximum(0, sizes - SHINGLE + 1)
    owner, within = stretches(number)
    return Hashed(hash_runs(codes, SHINGLE)[word_bounds[owner] + within], np.concatenate([[0], np.cumsum(number)]), codes, word_bounds)


def band_values(hashes: np.ndarray, band: int) -> np.ndarray:
    """The shingles' values in one MinHash band: a different order of all shingles for each."""
    return (hashes ^ KEYS[band]) * KEYS[BANDS + band]


KEYS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


class Match(NamedTuple):
    """A passage found in a text."""

    license: int
    places: np.ndarray       # the text's shingles that are in the passage
    share: float             # of the passage's shingles


class Templates:
    """Shingles and MinHash values of the templates' passages."""

    def __init__(self, texts: dict[str, str | Iterable[str]], share: float):
        self.names, self.share = list(texts), share
        self.parts, self.license = [], []
        self.phrases = []  # short templates: number of words, their hash and the license
        for number, own in enumerate(texts.values()):
            for text in [own] if isinstance(own, str) else own:
                data = np.frombuffer(text.encode(), np.uint8)
                found, _, codes, _ = shingles(data, np.array([0, len(data)]))
                if 0 < len(codes) < SHINGLE:
                    self.phrases.append((len(codes), hash_runs(codes, len(codes))[0], number))
                passages = np.array_split(found, max(1, round(len(found) / PASSAGE))) if len(found) else []
                self.parts += map(np.unique, passages)
                self.license += [number] * len(passages)
        self.shingles = [np.unique(np.concatenate([np.zeros(0, np.uint64), *(p for p, i in zip(self.parts, self.license) if i == number)]))
                         for number in range(len(self.names))]
        # By level, where blocks have 2 ** level shingles: for each band the lowest values in order, and whose they are.
        self.levels = {}
        for level in sorted({len(part).bit_length() - 1 for part in self.parts}):
            own = np.array([i for i, part in enumerate(self.parts) if len(part).bit_length() - 1 == level])
            hashes = np.concatenate([self.parts[i] for i in own])
            first = np.cumsum([0, *(len(self.parts[i]) for i in own[:-1])])
            self.levels[level] = []
            for band in range(BANDS if level else 1):  # all bands agree on blocks of one shingle
                lowest = np.minimum.reduceat(band_values(hashes, band), first)
                order = np.argsort(lowest)
                some = np.zeros(1 << 16, bool)
                some[lowest >> np.uint64(48)] = True
                self.levels[level].append((lowest[order], own[order], some))

    def _retrieve(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Passages and the shingles of the texts by which they were retrieved."""
        sizes, pairs, joined = np.diff(bounds), set(), []
        for level in range(1, max(self.levels, default=0) + 1):  # each block joins two of the level below, or a text's last one
            below = -(-sizes // (1 << level - 1))
            text, step = stretches(-(-sizes // (1 << level)))
            joined.append(((np.cumsum(below) - below)[text] + 2 * step, bounds[text] + (step << level)))
        for band in range(BANDS if len(hashes) else 0):
            values = lowest = band_values(hashes, band)
            starts = np.arange(len(hashes))
            for level in range(len(joined) + 1):
                if level:
                    below, starts = joined[level - 1]
                    lowest = np.minimum.reduceat(lowest, below)
                if level not in self.levels or band >= len(self.levels[level]):
                    continue
                known, owner, some = self.levels[level][band]
                same = np.flatnonzero(some[lowest >> np.uint64(48)])
                first, last = np.searchsorted(known, lowest[same], "left"), np.searchsorted(known, lowest[same], "right")
                for at, a, b in zip(*(x[first < last].tolist() for x in (same, first, last))):
                    place = int(starts[at] + np.argmax(values[starts[at]:starts[at] + (1 << level)] == lowest[at]))
                    pairs.update((i, place) for i in owner[a:b].tolist())
        return pairs

    def _confirm(self, part: np.ndarray, hashes: np.ndarray, anchor: int) -> np.ndarray | None:
        """Places of a passage's shingles in the shortest stretch around a shingle that holds most of them, if those are enough."""
        reach = 2 * len(part)
        first = max(0, anchor - reach + 1)
        near = hashes[first:anchor + reach]
        which = np.minimum(np.searchsorted(part, near), len(part) - 1)
        places = np.flatnonzero(part[which] == near)
        which, places = which[places], places + first
        if len(np.unique(which)) < self.share * len(part):
            return None
        order = np.argsort(which, kind="stable")
        before = np.full(len(which), -1)  # where the same shingle stood last
        before[order[1:]] = np.where(which[order[1:]] == which[order[:-1]], order[:-1], -1)
        start, end = np.arange(len(which))[:, None], np.arange(len(which))
        number = np.cumsum((before < start) & (end >= start), axis=1)  # different shingles from start to end
        extent = places - places[:, None]
        allowed = (extent < reach) & (places[:, None] <= anchor) & (places >= anchor)
        start, end = divmod(int(np.argmax(np.where(allowed, number * 2 * reach - extent, -1))), len(which))
        return places[start:end + 1] if number[start, end] >= self.share * len(part) else None

    def _mentioned(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Short templates in the texts: text, license and first word."""
        runs = {length: hash_runs(words, length) for length in {length for length, _, _ in self.phrases}}
        for length, phrase, number in self.phrases:
            for at in np.flatnonzero(runs[length] == phrase).tolist():
                row = int(np.searchsorted(bounds, at, "right")) - 1
                if at + length <= bounds[row + 1]:
                    yield row, number, at - int(bounds[row])

    def search(self, hashes: np.ndarray, bounds: np.ndarray, words: np.ndarray, word_bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """For each text and license, the highest containment of a passage and the first word of that place."""
        found, ends = {}, {}
        for i, anchor in sorted(self._retrieve(hashes, bounds)):
            if anchor < ends.get(i, 0):
                continue  # inside the passage's last match
            row = int(np.searchsorted(bounds, anchor, "right")) - 1
            places = self._confirm(self.parts[i], hashes[bounds[row]:bounds[row + 1]], anchor - int(bounds[row]))
            if places is not None:
                ends[i] = int(bounds[row] + places[-1]) + 1
                share = len(np.unique(hashes[bounds[row] + places])) / len(self.parts[i])
                found.setdefault(row, []).append(Match(self.license[i], places, share))
        best = {}
        for row, matches in found.items():
            found[row] = self._settled(matches, hashes[bounds[row]:bounds[row + 1]])
            for match in found[row]:
                if match.share > best.get((row, match.license), (0, 0))[0]:
                    best[row, match.license] = match.share, int(match.places[0])
        for row, number, word in self._mentioned(words, word_bounds):
            within = any(m.license != number and m.places[0] <= word < m.places[-1] + SHINGLE for m in found.get(row, []))
            if not within and best.get((row, number), (0, 0))[0] < 1:
                best[row, number] = 1.0, word
        return dict(sorted(best.items()))

    def _settled(self, matches: list[Match], hashes: np.ndarray) -> list[Match]:
        """A text's matches without those that another license explains better, in order of place."""
        licenses = {m.license for m in matches}
        if len(licenses) > 1:
            covered = {i: np.cumsum(np.append(0, np.isin(hashes, self.shingles[i]))) for i in licenses}
            groups = [], [], []  # explained best by one license, by several equally well, or better by another
            for match in matches:
                number = {i: int(c[match.places[-1] + 1] - c[match.places[0]]) for i, c in covered.items()}
                own = number.pop(match.license)
                rivals = {i for i, n in number.items() if n >= own}
                groups[(len(rivals) > 0) + (max(number.values()) > own)].append((match, rivals))
            matches, shown = [], set()
            for group in groups:
                kept = [match for match, rivals in group if not rivals & shown]
                matches += kept
                shown |= {m.license for m in kept}
        return sorted(matches, key=lambda m: int(m.places[0]))


def find_notices(documents: DataFrame, templates: dict[str, str | Iterable[str]] | None = None, share: float = 0.8) -> DataFrame:
    """License notices: the document's row (``document``), ``license``, ``first_word`` of the notice and ``containment``.

    One row per document and license, for the place that holds most of one of its
    passages (the first one if several do). `templates` maps names to one or more
    texts, by default those of `common_licenses`; a license is reported if a place
    has at least `share` of a passage's shingles and no other license explains it better.
    """
    frame = documents.select(F.struct("*").alias("document"))
    known = Templates(templates or common_licenses(), share)
    schema = T.StructType([*frame.schema.fields, T.StructField("license", T.StringType()), T.StructField("first_word", T.LongType()),
                           T.StructField("containment", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = column(batch, "document")
            for first, _, data, bounds in chunks(pc.struct_field(rows, "text")):
                best = known.search(*shingles(data, bounds))
                if best:
                    yield pa.record_batch([rows.take(pa.array([first + text for text, _ in best])), pa.array([known.names[i] for _, i in best]),
                                           pa.array([word for _, word in best.values()]), pa.array([share for share, _ in best.values()])],
                                          names=schema.names)
    return frame.mapInArrow(run, schema)
