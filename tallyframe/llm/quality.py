"""Rules that reject repetitive or incompressible text by how well zstandard packs it.

A whole text is compressed once, and again in fixed chunks.  Natural prose
packs within a band that widens with length; repeated phrases pack far better,
random strings hardly at all.  A text fails when its own ratio leaves the band
of its length, or when chunks outside their band hold more than half of it, so
neither a long junk tail nor one odd paragraph decides wrongly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.words import SPACE, Words, covered, strings

# Bytes from which a band holds, then the least and greatest ratio of text bytes
# to packed bytes.  Shorter texts pack too irregularly to judge.
BANDS = [
    (0, 0.0, float("inf")),
    (256, 1.05, 3.0),
    (1024, 1.3, 3.5),
    (4096, 1.45, 4.5),
    (16384, 1.5, 6.0),
]
# Bytes beyond the first that UTF-8 spends on a letter of an alphabet other than
# Latin, by the letter's first byte: Greek to Arabic, then the alphabets of India
# to Georgia.  Such bytes say little and pack away, also in clean prose.  Signs
# that stand for syllables or words say more and need all of theirs.
_EXTRA = np.zeros(256, dtype=np.uint8)
_EXTRA[0xCD:0xE0], _EXTRA[0xE0:0xE2] = 1, 2
CHUNK_BYTES = 4096
LEVEL = 3

MEASURES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("pack_ratio", pa.float64()),
        ("odd_share", pa.float64()),
    ]
)


def _repeat_words(words: Words, size: int = 8) -> int:
    """Words that lie in a window of ``size`` words which the text holds twice or more."""
    hashes = words.hashes(size)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return int(covered(order[twice], size, len(words)).sum())


def _ratio(data: bytes | memoryview, packer: zstandard.ZstdCompressor) -> float:
    return len(data) / len(packer.compress(data))


def _outside(data: bytes | memoryview, ratio: float) -> bool:
    """Whether a ratio leaves the band; the greatest one holds for letters of one byte, and is higher for longer ones."""
    _, least, greatest = max(band for band in BANDS if band[0] <= len(data))
    if ratio <= greatest:
        return ratio < least
    extra = int(_EXTRA[np.frombuffer(data, dtype=np.uint8)].sum())
    return ratio * (len(data) - extra) > greatest * len(data)


def measure(text: str, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of MEASURES for one text; an empty text fails the length rule."""
    words = Words(text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    n_repeat = _repeat_words(words)
    failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    data = memoryview(text.encode())
    ratio = _ratio(data, packer) if data else 1.0
    odd = 0
    for at in range(0, len(data), CHUNK_BYTES):
        chunk = data[at : at + CHUNK_BYTES]
        odd += len(chunk) * _outside(chunk, ratio if len(chunk) == len(data) else _ratio(chunk, packer))
    share = odd / len(data) if data else 0.0
    return (
        len(words),
        len(text) - sum(text.count(c) for c in SPACE),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
        not failed and not _outside(data, ratio) and share <= 0.5,
        ratio,
        share,
    )


def _measure(texts: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False)
    rows = list(zip(*(measure(text, packer) for text in strings(texts)), strict=True))
    return pa.StructArray.from_arrays(
        [pa.array(values, field.type) for values, field in zip(rows or [[]] * len(MEASURES), MEASURES, strict=True)],
        fields=list(MEASURES),
    )


def quality(text: Column | str) -> Column:
    """Struct of the measures and the verdict ``kept`` for a text column; a null counts as empty."""
    types = {"int64": "long", "bool": "boolean", "double": "double"}
    return F.arrow_udf(_measure, ", ".join(f"{f.name} {types[str(f.type)]}" for f in MEASURES))(text)
