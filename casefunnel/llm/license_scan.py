"""Licence notices in texts: MinHash of small windows finds templates, containment confirms.

A window is five words: three shingles of three words.  Windows start at every word,
in documents and templates alike, so five words in a row that agree with a template
give equal windows, and those collide in every band.  A template of three or four words
is one shorter window.  A match must then hold most of the template's shingles within
about its length.  Identifiers that an SPDX line joins with "or" or "and" are read on
from the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefunnel.llm.shingles import BASE, mix, shingle_hashes, text_blocks, word_hashes
from casefunnel.sources.tables import read_table

SHINGLE, WINDOW, BANDS = 3, 3, 2
LEAST = 0.8


def _gnu_notices(title: str, version: str = "") -> list[str]:
    """The usual notices of a GNU licence, of one version or without any."""
    program = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
    publisher = "as published by the Free Software Foundation"
    if not version:
        return [f"licensed under the GNU {title}", f"{program} {publisher}"]
    return [
        f"licensed under the GNU {title}, version {version}",
        f"{program} {publisher}, either version {version} of the License",
        f"{program} {publisher}, version {version}",
        f"{program}, version {version}, {publisher}",
    ]


def _creative_commons(kind: str, title: str) -> list[str]:
    return [f"Licensed under CC {kind} 4.0", f"Creative Commons {title} 4.0 International"]


def _versions(title: str, version: str) -> list[str]:
    """A licence's name with its version, as it is usually written."""
    return [f"{title} {mark}{version}" for mark in ("", "v", "v ", "version ")]


#: Common licence notices by SPDX name.  GNU licences differ in few words, so each version has its
#: own, and those that name no version stand under the family's name.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        *_versions("Apache License", "2.0"),
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        "The MIT License (MIT)",
        "MIT License Copyright (c)",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "GPL": _gnu_notices("General Public License"),
    "GPL-1.0": _gnu_notices("General Public License", "1"),
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "LGPL": _gnu_notices("Lesser General Public License"),
    "LGPL-2.0": _gnu_notices("Library General Public License", "2"),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3"),
    "AGPL": _gnu_notices("Affero General Public License"),
    "AGPL-3.0": _gnu_notices("Affero General Public License", "3"),
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        *_versions("Mozilla Public License", "2.0"),
    ],
    "EPL-1.0": _versions("Eclipse Public License", "1.0"),
    "EPL-2.0": _versions("Eclipse Public License", "2.0"),
    "BSL-1.0": _versions("Boost Software License", "1.0"),
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "All rights reserved": ["All rights reserved"],
}
#: Identifiers in SPDX lines where they aren't the name above; none for what isn't a licence.
IDENTIFIERS = {
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    **dict.fromkeys(["GPL", "LGPL", "AGPL", "All rights reserved"], []),
}
SPDX = "SPDX-License-Identifier:"
for _name, _texts in TEMPLATES.items():
    _texts += [f"{SPDX} {_id}" for _id in IDENTIFIERS.get(_name, [_name])]
#: What may follow an identifier, and what joins it with the next.
SUFFIXES, JOINTS = ("or later", "only"), ("or", "and")

NOT_WORD = np.ones(256, dtype=bool)
for _first, _end in ((48, 58), (65, 91), (97, 123), (128, 256)):
    NOT_WORD[_first:_end] = False


def _text_words(text: str) -> list[int]:
    (_, data, bounds), = text_blocks(pa.array([text]))
    return word_hashes(data, bounds, NOT_WORD)[0].tolist()


def _window_keys(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per band and width up to WINDOW, the width and the least hash of each run of so many shingles."""
    for band in range(BANDS):
        hashed = least = mix(shingles + np.uint64(band) * BASE)
        for width in range(1, min(WINDOW, len(shingles)) + 1):
            if width > 1:
                least = np.minimum(least[:-1], hashed[width - 1 :])
            yield width, least


class LicenseIndex:
    """Windows of all templates by width and band."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names, self.sets = [], []
        self.spdx = _text_words(SPDX)
        self.suffixes = [_text_words(suffix) for suffix in SUFFIXES]
        self.joints = {_text_words(joint)[0] for joint in JOINTS}
        #: Names by the words of their SPDX identifier.
        self.identifiers: dict[tuple[int, ...], str] = {}
        self.by_key: list[dict[int, set[int]]] = [{} for _ in range(WINDOW + 1)]
        for name, texts in templates.items():
            for text in texts:
                words = _text_words(text)
                if len(words) < SHINGLE:
                    raise ValueError(f"a template of {name} has fewer than {SHINGLE} words")
                shingles = shingle_hashes(np.array(words, dtype=np.uint64), SHINGLE)
                for width, keys in _window_keys(shingles):
                    for key in keys.tolist() if width == min(WINDOW, len(shingles)) else ():
                        self.by_key[width].setdefault(key, set()).add(len(self.sets))
                self.names.append(name)
                self.sets.append(np.unique(shingles))
                if words[: len(self.spdx)] == self.spdx:
                    self.identifiers[tuple(words[len(self.spdx) :])] = name
        #: Which low 16 bits occur at all by width, to pass over most windows quickly.
        self.seen = np.zeros((WINDOW + 1, 1 << 16), dtype=bool)
        for width, found in enumerate(self.by_key):
            self.seen[width, np.array([key & 0xFFFF for key in found], dtype=np.int64)] = True

    def candidates(self, shingles: np.ndarray) -> dict[int, list[int]]:
        """Shingle positions of colliding windows by template."""
        found: dict[int, list[int]] = {}
        for width, keys in _window_keys(shingles):
            for at in np.flatnonzero(self.seen[width][(keys & np.uint64(0xFFFF)).astype(np.int64)]).tolist():
                for template in self.by_key[width].get(int(keys[at]), ()):
                    found.setdefault(template, []).append(at)
        return found

    def joined(self, words: np.ndarray, at: int) -> Iterator[tuple[int, int, float, str]]:
        """Matches of the identifiers that follow the one ending before word ``at``."""
        longest = max(map(len, self.identifiers), default=0)
        while True:
            here = words[at : at + longest + 3].tolist()
            skipped = next((len(suffix) for suffix in self.suffixes if here[: len(suffix)] == suffix), 0)
            if here[skipped : skipped + 1] == [] or here[skipped] not in self.joints:
                return
            first = skipped + 1
            sizes = range(min(longest, len(here) - first), 0, -1)
            size = next((k for k in sizes if tuple(here[first : first + k]) in self.identifiers), 0)
            if not size:
                return
            yield at + first, at + first + size - 1, 1.0, self.identifiers[tuple(here[first : first + size])]
            at += first + size

    def matches(self, words: np.ndarray) -> list[tuple[int, int, float, str]]:
        """(first word, last word, containment, name); of several that overlap, the one
        with most shingles found, then with the fullest containment."""
        found, shingles = [], shingle_hashes(words, SHINGLE)
        for template, places in self.candidates(shingles).items():
            wanted, done = self.sets[template], -1
            for at in sorted(places):
                if at <= done:
                    continue
                first = max(0, at - len(wanted) // 5)
                stretch = shingles[first : at + len(wanted) * 6 // 5 + 1]
                here = np.flatnonzero(np.isin(stretch, wanted))
                held = len(np.unique(stretch[here]))
                if held / len(wanted) >= LEAST:
                    done = first + int(here[-1])
                    match = (first + int(here[0]), done, held / len(wanted), self.names[template])
                    found.append((-held, -match[2], match))
        best: list[tuple[int, int, float, str]] = []
        for _, _, match in sorted(found):
            if all(match[1] < other[0] or other[1] < match[0] for other in best):
                best.append(match)
        best = [(first, last + SHINGLE - 1, share, name) for first, last, share, name in best]
        for first, last, *_ in best[:]:
            if words[first : first + len(self.spdx)].tolist() == self.spdx:
                best += self.joined(words, last + 1)
        return sorted(best)


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(shared.value)
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, data, bounds in text_blocks(batch.column(0)):
                words, before = word_hashes(data, bounds, NOT_WORD)
                for i, (a, b) in enumerate(zip(before[:-1].tolist(), before[1:].tolist())):
                    for start, end, share, name in index.matches(words[a:b]):
                        found[first + i].append(
                            {"license": name, "first_word": start, "last_word": end, "containment": share}
                        )
            kind = pa.struct(
                {"license": pa.string(), "first_word": pa.int32(), "last_word": pa.int32(), "containment": pa.float64()}
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found, pa.list_(kind))], [*batch.schema.names[1:], "matches"]
            )

    return scan


def scan_licenses(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licence notices in every whole text, compared without case and punctuation.

    Returns one row per document: the id and ``matches`` in order, each with the
    licence, its first and last word (counted from 0) and the share of the
    template's shingles found.  Null and empty texts have none.  Templates need three
    words or more.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(templates or TEMPLATES)
    id_type = docs.schema[id_col].dataType.simpleString()
    kind = "array<struct<license:string,first_word:int,last_word:int,containment:double>>"
    return docs.select(text_col, id_col).mapInArrow(_scan(shared), f"`{id_col}` {id_type}, matches {kind}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in the documents."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
