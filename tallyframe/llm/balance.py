"""Packing texts into sequences that cost a model about the same to train on.

A sequence costs as much as its tokens, plus attention, which grows with the
square of each text in it.  The costliest texts are placed first, each in the
cheapest sequence with enough room.  A text is cut only where no sequence has
room for all of it.

Each task packs the texts it reads, some millions of tokens at a time, so token
ids are never shuffled.  Together the sequences of a task have room for its
tokens exactly: all are full, but for a few whose size is a smaller power of two.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.tokens import Pieces
from tallyframe.llm.words import strings

#: Tokens packed together; a longer text is packed with those before it.
TOGETHER = 4_000_000
#: Sequences numbered apart for each task.
NUMBERS = 1 << 36

COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def room(tokens: int, size: int) -> list[int]:
    """Sizes of the fewest sequences that hold exactly this many tokens: full ones, then powers of two."""
    return [size] * (tokens // size) + [1 << b for b in reversed(range(size.bit_length())) if tokens % size >> b & 1]


def place(lengths: np.ndarray, size: int, attention: float) -> list[tuple[int, int, int, int, int]]:
    """Places for texts of some lengths, as (text, start, length, sequence, offset).

    A piece of n tokens costs n + ``attention`` * n * n.
    """
    sizes = room(int(lengths.sum()), size)
    used, cost = [0] * len(sizes), [0.0] * len(sizes)
    # Sequences by the room they have left, each time as a heap, and the least cost for each room.
    left: list[list[tuple[float, int]]] = [[] for _ in range(size + 1)]
    cheapest = np.full(size + 1, np.inf)

    def offer(sequence: int) -> None:
        free = sizes[sequence] - used[sequence]
        if free:
            heappush(left[free], (cost[sequence], sequence))
            cheapest[free] = left[free][0][0]

    for sequence in range(len(sizes)):
        offer(sequence)
    # Texts longer than a sequence come in full pieces and a rest.
    pieces = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), pieces)
    starts = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
    ends = np.minimum(starts + size, lengths[text])
    found = []
    for i in np.argsort(starts - ends, kind="stable").tolist():
        start, end = int(starts[i]), int(ends[i])
        while start < end:
            # Searched backwards, so that of equally cheap ones the one with most room comes first.
            free = size - int(np.argmin(cheapest[end - start :][::-1]))
            if cheapest[free] == np.inf:
                free = size - int(np.argmin(cheapest[::-1]))
            _, sequence = heappop(left[free])
            cheapest[free] = left[free][0][0] if left[free] else np.inf
            length = min(free, end - start)
            found.append((int(text[i]), start, length, sequence, used[sequence]))
            start += length
            used[sequence] += length
            cost[sequence] += length + attention * length * length
            offer(sequence)
    return found


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _ids(path: str) -> Pieces:
    return Pieces(path, _id_bytes)


def pack_evenly(
    docs: DataFrame,
    path: str,
    size: int = 1024,
    end_id: int = 0,
    attention: float = 1 / 1024,
    together: int = TOGETHER,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every text, ended by ``end_id``, in sequences of ``size`` tokens, a power of two.

    Returns ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` for
    each piece.  A piece of n tokens costs n + ``attention`` * n * n.
    A task packs ``together`` tokens at a time or a few more.
    A null text counts as empty: one piece that holds only the end.  Each row is a
    text of its own, also where ids repeat or are null; no rows give no sequences.
    """
    if size & (size - 1):
        raise ValueError("the size of a sequence must be a power of two")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, first = _ids(path), _id_bytes([end_id]), TaskContext.get().partitionId() * NUMBERS
        keys, texts, waiting = [], [], 0

        def sequences() -> pa.RecordBatch:
            lengths = np.array([len(t) // 4 for t in texts], dtype=np.int64)
            rows = [
                (start, length, zlib.crc32(memoryview(texts[i])[4 * start : 4 * (start + length)]), lengths[i], first + sequence, offset, i)
                for i, start, length, sequence, offset in place(lengths, size, attention)
            ]
            *columns, text = np.array(rows, dtype=np.int64).T
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type).take(pa.array(text)), *map(pa.array, columns)], names=[id_col, *COLUMNS])

        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0), strings(batch.column(1)), strict=True):
                keys.append(key.as_py())
                texts.append(b"".join([*ids.values_of(text), end]))
                waiting += len(texts[-1]) // 4
                if waiting >= together:
                    yield sequences()
                    first += len(room(waiting, size))
                    keys, texts, waiting = [], [], 0
        if texts:
            yield sequences()

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *[StructField(c, LongType()) for c in COLUMNS]])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(packed, schema)
