"""Licence notices in documents: winnowed fingerprints, then banded alignment.

Texts are reduced to lower-case letters and digits.  Every run of ``GRAM`` characters is
hashed, and winnowing keeps the least hash of each ``WINDOW`` neighbours, so a shared
passage of ``GRAM + WINDOW - 1`` characters always shares a fingerprint.  An inverted index
from the templates' fingerprints to their places proposes where a template may start in
a document.  A banded alignment of the words there gives the matched share of the
template and the span of the match.  The words that name the licence must stand in the span as they
are, so one licence is not taken for another of like wording, and of overlapping matches the longest counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import ALPHANUMERIC, Words, run_hashes, text_blocks, words_of
from tessera.session import table_path

GRAM = 12
WINDOW = 4
#: How many words the document may have more or fewer than the template up to any point; at most half of the
#: template's own words, so that a short notice is not taken for the next one beside it.
BAND = 8

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

#: Notices by which works state their licence, each with the words in it that must match exactly.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", ["Apache License", "2.0"]),
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ["Apache License", "2.0"]),
    "MIT": ("Released under the MIT License", ["MIT License"]),
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so", []),
    "ISC": ("Released under the ISC License", ["ISC License"]),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.", ["provided that the above copyright notice"]),
    "BSD": ("Released under the BSD License", ["BSD License"]),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License", ["BSD 2-Clause"]),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License", ["BSD 3-Clause"]),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", []),
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0", ["Mozilla Public License", "2.0"]),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.", ["Mozilla Public License", "2.0"]),
    "EPL-2.0": ("Licensed under the Eclipse Public License, version 2.0", ["Eclipse Public License", "2.0"]),
    "Unlicense": ("This is free and unencumbered software released into the public domain.", ["unencumbered"]),
    "CC0-1.0": ("Licensed under CC0 1.0 Universal", ["CC0 1.0"]),
}
for _name, _title, _version in (
        ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3")):
    _exact = [_title, f"version {_version}"]
    NOTICES[_name] = (f"This work is licensed under the {_title}, version {_version}", _exact)
    NOTICES[f"{_name} header"] = (GNU_HEADER.format(_title, _version), _exact)
for _terms, _title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NOTICES[f"CC-{_terms}-4.0"] = (f"Licensed under CC {_terms} 4.0", [f"CC {_terms} 4.0"])
    NOTICES[f"CC-{_terms}-4.0 title"] = (
        f"This work is licensed under a Creative Commons {_title} 4.0 International License", [f"Creative Commons {_title} 4.0"])

TEMPLATES = {name: text for name, (text, _) in NOTICES.items()}
EXACT = {name: exact for name, (_, exact) in NOTICES.items()}


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of GRAM letters and digits, and where each starts in the text's bytes."""
    places = np.flatnonzero(ALPHANUMERIC[words.data])
    return run_hashes(words.data[places], GRAM), places


def _winnowed(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the hashes ``at`` are the least of some window of WINDOW neighbours."""
    near = hashes[np.clip(at[:, None] + np.arange(1 - WINDOW, WINDOW), 0, len(hashes) - 1)]
    least = np.stack([near[:, i:i + WINDOW].min(axis=1) for i in range(WINDOW)], axis=1)
    return (least == hashes[at][:, None]).any(axis=1)


class TemplateIndex:
    """Fingerprints of the templates, each with its places (template, word)."""

    def __init__(self, templates: dict[str, str], exact: dict[str, list[str]]) -> None:
        self.names = list(templates)
        self.exact = [[words_of(pa.array([phrase]), ALPHANUMERIC).hashes.tolist() for phrase in exact.get(name, ())] for name in templates]
        self.words: list[list[int]] = []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, text in enumerate(templates.values()):
            words = words_of(pa.array([text]), ALPHANUMERIC)
            self.words.append(words.hashes.tolist())
            hashes, starts = _grams(words)
            for i in np.flatnonzero(_winnowed(hashes, np.arange(len(hashes)))):
                self.places[int(hashes[i])].append((number, int(np.searchsorted(words.starts, starts[i], "right")) - 1))
        self.known = np.zeros(1 << 16, bool)
        self.known[[h & 0xFFFF for h in self.places]] = True


def align(template: list[int], text: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words in common order, and the first and last of them in ``text``.

    Word i of the template may match words ``i + shift - band`` to ``i + shift + band`` of the text.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by last text word used: matches, first, last
    for i, word in enumerate(template):
        new = []
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            if text[j] == word:
                n, first, _ = max((v for k, v in best.items() if k < j), default=(0, j, j))
                new.append((j, (n + 1, first, j)))
        for j, found in new:
            best[j] = max(best.get(j, found), found)
    n, first, last = max(best.values(), default=(0, 0, -1))
    return n, first, last


def _holds(words: list[int], phrase: list[int]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def _longest(words: Words, matches: Iterable[tuple[int, int, float, int, int]], index: TemplateIndex) -> list[tuple[int, int, float, int, int]]:
    """The matches in the order of the text, without those that overlap one with more words in common."""
    taken, kept = np.zeros(len(words.hashes), bool), []
    for match in sorted(matches, key=lambda m: (-m[2] * len(index.words[m[1]]), -m[2], m[3], m[1])):
        span = slice(match[3], match[4] + 1)
        if not taken[span].any():
            taken[span] = True
            kept.append(match)
    return sorted(kept, key=lambda m: m[3])


def _matches(index: TemplateIndex, words: Words, least: float) -> Iterator[tuple[int, int, float, int, int]]:
    """text, template, coverage, first and last word of every match."""
    hashes, places = _grams(words)
    at = np.flatnonzero(index.known[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = at[_winnowed(hashes, at)] if len(at) else at
    word_at = np.searchsorted(words.starts, places[at], "right") - 1
    starts = defaultdict(set)
    for h, word in zip(hashes[at].tolist(), word_at.tolist()):
        for template, offset in index.places.get(h, ()):
            text = int(np.searchsorted(words.offsets, word, "right")) - 1
            starts[text, template].add(word - offset)
    for (text, template), found in starts.items():
        last_end, own = -1, index.words[template]
        band = min(BAND, len(own) // 2)
        low, high = int(words.offsets[text]), int(words.offsets[text + 1])
        for start in sorted(found):
            if start + band < last_end:
                continue
            begin = max(low, start - band)
            n, first, last = align(own, words.hashes[begin:min(high, start + len(own) + band)].tolist(), start - begin, band)
            span = words.hashes[begin + first:begin + last + 1].tolist()
            if n >= least * len(own) and all(_holds(span, phrase) for phrase in index.exact[template]):
                last_end = begin + last + 1
                yield text, template, n / len(own), begin + first, begin + last


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8,
                  exact: dict[str, list[str]] | None = None) -> DataFrame:
    """doc_id and matches (license, coverage, start and end in code points) for each row of ``docs``.

    A match covers at least the share ``least`` of a template's words and holds each of the template's phrases in ``exact``
    unchanged.  Of matches that overlap, the one with most words in common is returned.  Null and empty texts have no
    matches; repeated rows match alike; other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(TEMPLATES, EXACT) if templates is None else TemplateIndex(templates, exact or {}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                words = words_of(block.column("text"), ALPHANUMERIC)
                rows: list[list[dict]] = [[] for _ in range(block.num_rows)]
                found = _longest(words, _matches(index.value, words, least), index.value) if len(words.data) >= GRAM else []
                points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if found else None
                for text, template, coverage, first, last in found:
                    origin = points[words.texts[text]]
                    rows[text].append({"license": index.value.names[template], "coverage": coverage,
                                       "start": int(points[words.starts[first]] - origin), "end": int(points[words.ends[last]] - origin)})
                kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.record_batch({"doc_id": block.column("doc_id"), "matches": pa.array(rows, kind)})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, matches array<struct<license: string, coverage: double, start: long, end: long>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of licence notices found and the notices themselves."""
    found = scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.size("matches").cast("long").alias("n_matches"), "matches")
