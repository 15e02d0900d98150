"""Licences that documents name or quote, found by conditional compression.

A passage compresses well given the licence that it quotes. Every passage around a
word like "licence" is compressed on its own and then with each licence's usual
wordings as a raw zstandard dictionary. Licences that save bytes are compared with
the passage's surroundings word by word, those that save most first: a wording is confirmed if the
text has all its words in order and differs from it in none that tell licences apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: SPDX identifiers and the names that notices use for these licences.
NAMES: dict[str, list[str]] = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3", "LGPLv3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}
_GNU = (
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation,"
    " either version {} of the License"
)
#: Sentences of licences and of their standard headers. The first BSD sentence is in all of that family.
SENTENCES: dict[str, list[str]] = {
    "AGPL-3.0": [_GNU.format("GNU Affero General Public License", "3")],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "GPL-2.0": [_GNU.format("GNU General Public License", "2")],
    "GPL-3.0": [_GNU.format("GNU General Public License", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": [_GNU.format("GNU Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("GNU Lesser General Public License", "3")],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "LicenseRef-BSD": ["Redistribution and use in source and binary forms"],
    "LicenseRef-all-rights-reserved": ["All rights reserved"],
}
#: Parts of Creative Commons licences, short and in full.
CC_PARTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Every wording has one of these words, and so has every passage that is compared.
CANDIDATE = r"(?i)licen[sc]e|permission|public domain|redistribut|all rights|gpl|mpl|\bcc0?\b|creative commons"
#: Words in which a notice may depart from a wording; all others tell licences apart.
FREE_WORDS = frozenset("a an the this that it its of in to under and or terms version v file program software work".split())
#: A wording has fewer words than this, so words are compared this far around a candidate word.
REACH = 50
#: Words on either side of a candidate word that are compressed with it.
NEAR = 6
#: Compression level; lower ones overlook short names.
LEVEL = 12
#: A reference into the dictionary takes about three bytes, so a name as short as "GPLv3" may save less than nothing.
LEAST_SAVED = -3
_CANDIDATE = re.compile(CANDIDATE)
_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*", re.IGNORECASE)
#: What turns the notice after it into its opposite.
_NEGATED = re.compile(r"(?:\b(?:not|never|no longer)|n['\u2019]t)(?:\s+\w+){0,4}\s*$", re.IGNORECASE)
#: A longer identifier, such as MIT-0, is another licence.
_LONGER = re.compile(r"-(?!only|or-later)\w", re.IGNORECASE)


def licence_wordings() -> dict[str, list[str]]:
    """The usual wordings of every licence."""
    wordings = {name: [*NAMES.get(name, ()), *SENTENCES.get(name, ())] for name in [*NAMES, *SENTENCES]}
    for short, full in CC_PARTS.items():
        for version in CC_VERSIONS:
            wordings[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {full} {version}"]
    for name, known in wordings.items():
        if not name.startswith("LicenseRef"):
            known += [f"SPDX-License-Identifier: {name}", f"Licensed under {name}"]
    return wordings


def _telling(words: list[str]) -> list[tuple[int, str]]:
    """Place and normal form of the words that tell licences apart."""
    normal = [re.sub(r"\.0$", "", word.lower()).replace("licence", "license") for word in words]
    return [(i, word) for i, word in enumerate(normal) if word not in FREE_WORDS]


@dataclass(frozen=True)
class Notice:
    """A confirmed wording: where it stands, what it saves, and how many words it has more or less than the usual."""

    licence: str
    start: int
    end: int
    bytes_saved: int
    differing_words: int


class LicenceMatcher:
    """Ranks licences for a passage by compression and confirms them by wording."""

    def __init__(self, wordings: dict[str, list[str]]) -> None:
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.licences = []
        for name, known in wordings.items():
            raw = zstandard.ZstdCompressionDict("\n".join(known).lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = [_WORD.findall(wording) for wording in known]
            telling = [([word for _, word in _telling(w)], len(w)) for w in words]
            self.licences.append((name, telling, zstandard.ZstdCompressor(level=LEVEL, dict_data=raw)))

    def notices(self, text: str) -> list[Notice]:
        """All notices of a text in order; of those that overlap, the one with the longest wording."""
        places = [match.span() for match in _WORD.finditer(text)]
        starts = [start for start, _ in places]
        telling = _telling([text[start:end] for start, end in places])
        order = [i for i, _ in telling]
        gains: dict[str, list[tuple[int, int]]] = {}
        found: set[Notice] = set()
        for match in _CANDIDATE.finditer(text):
            at = max(bisect_right(starts, match.start()) - 1, 0)
            near = places[max(at - NEAR, 0) : at + NEAR + 1]
            passage = text[near[0][0] : near[-1][1]].lower()
            if passage not in gains:
                gains[passage] = self._ranked(passage)
            around = telling[bisect_left(order, at - REACH) : bisect_right(order, at + REACH)]
            found.update(self._confirmed(text, places, around, gains[passage]))
        chosen: list[Notice] = []
        end = 0
        for notice in sorted(found, key=lambda n: (n.start, -n.end, -n.bytes_saved, n.licence)):
            if notice.start >= end:
                chosen.append(notice)
            elif notice.end - notice.start > chosen[-1].end - chosen[-1].start:
                chosen[-1] = notice
            end = chosen[-1].end
        return chosen

    def _ranked(self, passage: str) -> list[tuple[int, int]]:
        """(bytes saved, licence) of the licences that a passage may quote, best first."""
        data = passage.encode("utf-8", "surrogatepass")
        alone = len(self.plain.compress(data))
        saved = [(alone - len(compressor.compress(data)), i) for i, (_, _, compressor) in enumerate(self.licences)]
        return sorted(((gain, i) for gain, i in saved if gain >= LEAST_SAVED), reverse=True)

    def _confirmed(
        self, text: str, places: list[tuple[int, int]], telling: list[tuple[int, str]], ranked: list[tuple[int, int]]
    ) -> Iterator[Notice]:
        words = [word for _, word in telling]
        present = set(words)
        for gain, i in ranked:
            name, wordings, _ = self.licences[i]
            for wording, length in wordings:
                if not present.issuperset(wording):
                    continue
                for first in range(len(words) - len(wording) + 1):
                    if words[first] == wording[0] and words[first : first + len(wording)] == wording:
                        begin, last = telling[first][0], telling[first + len(wording) - 1][0]
                        start, end = places[begin][0], places[last][1]
                        if not _NEGATED.search(text[max(start - 60, 0) : start]) and not _LONGER.match(text, end):
                            yield Notice(name, start, end, gain, abs(last + 1 - begin - length))


def find_licences(docs: DataFrame, wordings: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence notices of every document.

    ``docs`` has doc_id and text. Returns one row per document: doc_id and
    notices, an array with one entry per confirmed notice in text order: licence,
    wording (as in the text), bytes_saved and differing_words. Notices may run over
    several lines. The array is empty for NULL and empty texts and where nothing is
    a notice. ``wordings`` replaces the usual ones; each needs a word of CANDIDATE.
    """
    known = wordings or licence_wordings()
    fields = [("licence", pa.string()), ("wording", pa.string()), ("bytes_saved", pa.int64()), ("differing_words", pa.int64())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(known)
        for batch in batches:
            notices = [
                [(n.licence, text[n.start : n.end], n.bytes_saved, n.differing_words) for n in matcher.notices(text)]
                if text
                else []
                for text in batch.column(1).to_pylist()
            ]
            named = [[dict(zip((name for name, _ in fields), n, strict=True)) for n in row] for row in notices]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named, pa.list_(pa.struct(fields)))], ["doc_id", "notices"]
            )

    candidates = F.when(F.col("text").rlike(CANDIDATE), F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), candidates.alias("text")).mapInArrow(
        scan, "doc_id long, notices array<struct<licence:string,wording:string,bytes_saved:long,differing_words:long>>"
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names, in order and each once, and how many notices it has."""
    found = find_licences(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct("notices.licence")).alias("licences"),
        F.size("notices").cast("long").alias("n_notices"),
    )
