"""Licence texts and notices within documents, with how much of each is there and where.

Winnowed fingerprints of the known texts form an inverted index.  A document's
phrases are looked up in it, and around the finds the text's words are matched in
order with the document's, so that changed, missing and added words lower the
coverage but don't hide a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import Words, strings, winnow

#: Words in a fingerprint, and consecutive ones of which one is kept.
PHRASE, CHOOSE = 3, 2
#: Share of a text's words that a document must hold in order.
LEAST_COVERAGE = 0.75

# Standard notices and opening clauses by licence (SPDX identifiers where there are any).  Whole texts are in license_texts.
LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Licensed under the BSD License."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC", "This work is licensed under a Creative Commons Attribution International License"),
    ("proprietary", "All rights reserved."),
]


def known_texts() -> list[tuple[str, str]]:
    """The notices above and the whole texts in the folder ``license_texts``, where each file is named after its licence."""
    texts = sorted((files(__package__) / "license_texts").iterdir(), key=lambda file: file.name)
    return [*LICENSES, *((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts if file.name.endswith(".txt"))]


_PLAIN = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()


class Known:
    """A known text's number of words, and the places of each word as bits, from the start and from the end."""

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        self.bits: dict[bytes, int] = {}
        self.reverse: dict[bytes, int] = {}
        for i, word in enumerate(words):
            self.bits[word] = self.bits.get(word, 0) | 1 << i
            self.reverse[word] = self.reverse.get(word, 0) | 1 << self.size - 1 - i


class Index:
    """The known texts, and for each fingerprint where it occurs in them."""

    def __init__(self, licenses: Iterable[tuple[str, str]]):
        self.names = [name for name, _ in licenses]
        texts = [Words(text.encode().translate(_PLAIN)) for _, text in licenses]
        self.known = [Known(text.words) for text in texts]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for known, text in enumerate(texts):
            hashes = text.hashes(PHRASE)
            for at in winnow(hashes, min(CHOOSE, len(hashes))).tolist():
                self.places.setdefault(int(hashes[at]), []).append((known, at))
        self.fingerprints = np.array(sorted(self.places), dtype=np.uint64)


@lru_cache(maxsize=2)
def _index(licenses: tuple[tuple[str, str], ...]) -> Index:
    return Index(licenses)


def _places(bits: dict[bytes, int], size: int, words: Iterable[bytes]) -> tuple[int, int]:
    """Most words of a known text that are in order in ``words``, and how many of these it takes to hold that many.

    ``bits`` has the places of each word of the known text (the bit-parallel method of Hyyrö, 2004).
    """
    missing = every = (1 << size) - 1
    held = end = 0
    for at, word in enumerate(words, 1):
        both = missing & bits.get(word, 0)
        if both:
            missing = (missing + both | missing - both) & every
            if size - missing.bit_count() > held:
                held, end = held + 1, at
    return held, end


def _aligned(known: Known, words: list[bytes], start: int, end: int) -> tuple[int, int, int]:
    """Most words of a known text found in order in ``words[start:end]``; and the first and last place, close together."""
    held, length = _places(known.bits, known.size, words[start:end])
    _, back = _places(known.reverse, known.size, reversed(words[start : start + length]))
    return held, start + length - back, start + length - 1


def _stretches(index: Index, hits: list[tuple[int, int]], count: int) -> Iterator[tuple[int, int, int]]:
    """Where known texts may be, as (known, start, end): around finds that would lie on nearly the same copy."""
    at = 0
    while at < len(hits):
        known, shift = hits[at]
        size = index.known[known].size
        band, after = 2 + size // 8, at
        while after < len(hits) and hits[after][0] == known and hits[after][1] - shift < band:
            after += 1
        start, end = max(0, shift - band), min(count, hits[after - 1][1] + size + band)
        # A text of which a fourth is missing, however spread, keeps more phrases than this.
        if end - start >= LEAST_COVERAGE * size and after - at >= size // 32:
            yield known, start, end
        at = after


def scan(text: str, index: Index) -> list[tuple[str, float, int, int]]:
    """Licences in a text as (name, coverage, start, end), in characters; of those that overlap, the one that holds most words."""
    data = text.encode()
    plain = data.translate(_PLAIN)
    words = Words(plain)
    hashes = words.hashes(PHRASE)
    if not len(hashes):
        return []
    at = np.searchsorted(index.fingerprints, hashes).clip(max=len(index.fingerprints) - 1)
    hits = []
    for place in np.flatnonzero(index.fingerprints[at] == hashes).tolist():
        hits += [(known, place - own) for known, own in index.places[int(hashes[place])]]
    found = []
    for known, start, end in _stretches(index, sorted(hits), len(words)):
        size = index.known[known].size
        held, first, last = _aligned(index.known[known], words.words, start, end)
        if held >= LEAST_COVERAGE * size:
            found.append((held, held / size, known, first, last))
    if not found:
        return []
    bounds = [m.span() for m in re.finditer(rb"\S+", plain)]
    # Characters before each byte; all bytes of a character but the first are 10xxxxxx.
    chars = np.concatenate([[0], np.cumsum(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)])
    spans, taken = [], np.zeros(len(words), dtype=bool)
    for held, coverage, known, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
        if not taken[first : last + 1].any():
            taken[first : last + 1] = True
            spans.append((index.names[known], coverage, int(chars[bounds[first][0]]), int(chars[bounds[last][1]])))
    return sorted(spans, key=lambda s: s[2:])


def license_spans(
    docs: DataFrame, licenses: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every licence found: ``id, license, coverage, start, end``; a text without one, null or empty, has no row.

    ``licenses`` are names and texts to look for, by default those of ``known_texts``.
    """
    known = tuple(known_texts() if licenses is None else licenses)

    def find(texts: pa.Array) -> pa.Array:
        index = _index(known)
        rows = [[dict(zip(("license", "coverage", "start", "end"), span)) for span in scan(text, index)] for text in strings(texts)]
        fields = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    found = F.arrow_udf(find, "array<struct<license string, coverage double, start int, end int>>")
    return docs.select(F.col(id_col).alias("id"), F.explode(found(text_col)).alias("s")).select(F.col("id").alias(id_col), "s.*")
