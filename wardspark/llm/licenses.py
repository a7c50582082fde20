"""Find license notices and say how their wording differs from the known ones.

Sentences that speak of licenses or rights are candidates.  Each one is compressed
with every known wording as a raw zstandard dictionary; the wordings that save most
bytes come first.  The first whose words the sentence really has is its license:
some words may differ, but none that tells licenses apart (a name, a version, ``NC``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import chain, takewhile

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspark.llm.common import corpus_table, text_slices

_GPL_NOTICE = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the "
               "Free Software Foundation, either version {} of the License, or (at your option) any later version.")

#: Names and standard notices of each license; its SPDX line is known by the key.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Permission is hereby granted, free of charge",
    ),
    "ISC": ("ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "BSD": ("Released under the BSD License", "BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "BSL-1.0": ("Boost Software License 1.0",),
    "Zlib": ("zlib License",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0"),
    "reserved": ("All rights reserved", "Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados"),
    **{f"{short}GPL-{v}.0": (f"GNU {kind}General Public License, version {v}", f"GNU {kind}GPL {v}", f"{short}GPLv{v}", _GPL_NOTICE.format(kind, v))
       for short, kind, v in (("", "", 2), ("", "", 3), ("A", "Affero ", 3), ("L", "Lesser ", 3))},
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1", _GPL_NOTICE.format("Lesser ", 2.1)),
    **{f"CC-{terms}-{v}": (f"CC {terms} {v}", "Creative Commons " + "-".join(names[t] for t in terms.split("-")) + f" {v}")
       for names in [{"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}]
       for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("3.0", "4.0")},
}
#: A notice has this part of the known wording's words, and they make up as much of it.
LEAST_SHARED = 0.6
#: A sentence is compared within this many characters around the word that made it a candidate.
REACH = 1000

_HINT = re.compile(r"licen[cs]e|spdx|rights reserved|rechte vorbehalten|droits réservés|derechos reservados|hereby granted|"
                   r"redistribution and use|redistribute it|\bcc[ -]?(?:by\b|0)|creative commons|gpl|unencumbered", re.I)
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
#: A sentence ends at a stop before white space, at an empty line, or where a line ends in front of a capital.
_END = re.compile(r"(?<!\bv)[.!?](?=\s)|\n\s*\n|\n(?=\s*[A-Z#*/])")
_VERSION = re.compile(r"\d(?:\.\d)?")
#: Words that narrow a license down, also when they stand beside its name; some stand between such words.
_NARROWING = frozenset("affero lesser library sa nc nd noncommercial noderivatives sharealike clause".split())
_BETWEEN = frozenset("version v gnu".split())
#: Words of names that don't tell licenses apart.
_PLAIN = frozenset("license licence public general software the all and of by creative commons free into in is this to".split()) | _BETWEEN


def _words(text: str) -> list[str]:
    return [w.removesuffix(".0") for w in _WORD.findall(text.lower())]


class Matcher:
    """Finds the notices of known wordings in texts."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]]):
        texts = [(name, t) for name, own in templates.items()
                 for t in (*([own] if isinstance(own, str) else own), f"SPDX-License-Identifier: {name}")]
        self._names = [name for name, _ in texts]
        self._words = [_words(t) for _, t in texts]
        # Short wordings are names: each of their words that isn't plain tells them apart.
        self._telling = frozenset(w for words in self._words if len(words) <= 9 for w in words) - _PLAIN
        plain = zstandard.ZstdCompressor(level=3)
        packed = []
        for _, t in texts:
            known = zstandard.ZstdCompressionDict(t.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            packed.append(zstandard.ZstdCompressor(level=3, dict_data=known))

        @lru_cache(100_000)
        def best(sentence: str) -> tuple | None:
            data = sentence.lower().encode()
            whole = len(plain.compress(data))
            saved = [whole - len(p.compress(data)) for p in packed]
            own = _words(sentence)
            # Equal savings go to the longer wording.
            for k in sorted(range(len(saved)), key=lambda k: (-saved[k], -len(self._words[k]), k)):
                if found := self._confirmed(k, own):
                    return self._names[k], saved[k], *found
            return None

        self._best = best

    def _tells(self, word: str) -> bool:
        return word in self._telling or bool(_VERSION.fullmatch(word))

    def _confirmed(self, k: int, own: list[str]) -> tuple[int, int, str, str] | None:
        """Begin and end among the words ``own`` of wording ``k``, and the words left out and added; None if it isn't there."""
        known = self._words[k]
        if len(set(known) & set(own)) < LEAST_SHARED * len(set(known)):
            return None
        blocks = SequenceMatcher(None, known, own, autojunk=False).get_matching_blocks()[:-1]
        longest = max(range(len(blocks)), key=lambda i: blocks[i].size)
        first = last = longest  # neighbours join as long as the span stays mostly shared
        while first and blocks[first].b - blocks[first - 1].b - blocks[first - 1].size <= blocks[first - 1].size:
            first -= 1
        while last + 1 < len(blocks) and blocks[last + 1].b - blocks[last].b - blocks[last].size <= blocks[last + 1].size:
            last += 1
        blocks = blocks[first : last + 1]
        begin, end = blocks[0].b, blocks[-1].b + blocks[-1].size
        shared = sum(b.size for b in blocks)
        if shared < LEAST_SHARED * max(len(known), end - begin):
            return None

        def narrows(word: str) -> bool:
            return word in _NARROWING or word in _BETWEEN or bool(_VERSION.fullmatch(word))

        beside = chain(takewhile(narrows, own[begin - 1 :: -1] if begin else ()), takewhile(narrows, own[end:]))
        if {w for w in chain(own[begin:end], beside) if self._tells(w)} != {w for w in known if self._tells(w)}:
            return None
        theirs = {i for b in blocks for i in range(b.a, b.a + b.size)}
        ours = {i for b in blocks for i in range(b.b, b.b + b.size)}
        return begin, end, " ".join(w for i, w in enumerate(known) if i not in theirs), " ".join(own[i] for i in range(begin, end) if i not in ours)

    def find(self, text: str) -> list[tuple[int, str, int, str, str, bool, str]]:
        """Line, license, bytes saved, words left out, words added, whether the wording is exact, and sentence of each notice."""
        found, done = [], 0
        while hint := _HINT.search(text, done):
            low, high = max(done, hint.start() - REACH), min(len(text), hint.end() + REACH)
            low = max([low, *(m.end() for m in _END.finditer(text, low, hint.start()))])
            stop = _END.search(text, hint.end(), high)
            high = stop.end() if stop else high
            found += [(text.count("\n", 0, at), *rest) for at, *rest in self._notices(text, low, high)]
            done = high
        return found

    def _notices(self, text: str, low: int, high: int) -> Iterator[tuple]:
        """Place and details of the notices between two places: the best one, and those on both sides of it."""
        while low < high and text[low].isspace():
            low += 1
        sentence = text[low:high].rstrip()
        if not _HINT.search(sentence) or not (best := self._best(sentence)):
            return
        name, saved, begin, end, left_out, added = best
        places = [m.span() for m in _WORD.finditer(sentence)]
        yield from self._notices(text, low, low + places[begin][0])
        yield low, name, saved, left_out, added, not left_out and not added, sentence
        yield from self._notices(text, low + places[end - 1][1], high)


def scan_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] = TEMPLATES) -> DataFrame:
    """One row per license notice: doc_id, line (from 0) where it begins, license, saved_bytes, left_out, added, exact and the notice.

    Whole texts are scanned.  A null or empty text has no notices; repeated notices and rows are all reported.
    """
    templates = dict(templates)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        names = ["doc_id", "line", "license", "saved_bytes", "left_out", "added", "exact", "notice"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.string()]
        for rows in text_slices(batches):
            out = []
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                out += [(doc, line, *rest) for line, *rest in matcher.find(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    return texts.mapInArrow(found, "doc_id long, line int, license string, saved_bytes int, left_out string, "
                                   "added string, exact boolean, notice string")


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document of the corpus."""
    return scan_licenses(corpus_table(spark, root, "documents"))
