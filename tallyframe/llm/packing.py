"""Packing tokenized texts into sequences of fixed length.

Texts longer than a sequence are cut into full pieces and a rest.  How to
combine the pieces is decided on the histogram of their lengths alone, whose
size does not depend on the number of texts: patterns of a few lengths that fill
a sequence exactly are listed, non-negative least squares finds how often to
repeat each, repeats are rounded down, and what is left is packed best-fit.
Spark numbers the pieces of each length and gives each its place in the plan.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tokens import Pieces
from tallyframe.llm.words import strings
from tallyframe.session import new_work_dir

PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
#: Pieces of one length numbered by one task.
NUMBERED_TOGETHER = 500_000


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _ids(path: str) -> Pieces:
    return Pieces(path, _id_bytes)


def token_pieces(text: Column | str, path: str, size: int, end_id: int) -> Column:
    """Array with a struct for each piece of at most ``size`` tokens of a text that ends in ``end_id``.

    A null text counts as empty: one piece that holds only the end.
    """

    @F.arrow_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def cut(texts: pa.Array) -> pa.Array:
        ids, rows, offsets = _ids(path), [], [0]
        for text in strings(texts):
            data = memoryview(b"".join([*ids.values_of(text), _id_bytes([end_id])]))
            for piece, at in enumerate(range(0, len(data), 4 * size)):
                part = data[at : at + 4 * size]
                rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            offsets.append(len(rows))
        table = np.array(rows, dtype=np.int64).reshape(-1, 4)
        items = pa.StructArray.from_arrays(
            [pa.array(table[:, i].astype(f.type.to_pandas_dtype())) for i, f in enumerate(PIECE)], fields=list(PIECE)
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)

    return cut(text)


def _patterns(counts: np.ndarray, size: int, choices: int = 16) -> np.ndarray:
    """Rows of up to four lengths, zeros last, that add up to ``size`` and occur in ``counts``.

    All pairs are listed.  Longer patterns combine every length with lengths
    spread evenly over the shorter pieces, so that common ones come up more.
    """
    present = np.flatnonzero(counts)
    share = np.cumsum(counts[present]) / max(1, counts.sum())
    picks = np.unique(present[np.searchsorted(share, (np.arange(choices) + 0.5) / choices).clip(max=len(present) - 1)])
    a = present[present < size]
    two = np.stack([a, size - a], axis=1)
    ab = np.stack([x.ravel() for x in np.meshgrid(a, picks, indexing="ij")], axis=1)
    three = np.column_stack([ab, size - ab.sum(axis=1)])
    small = picks[picks <= size // 3]
    pairs = np.stack([x.ravel() for x in np.meshgrid(small, small, indexing="ij")], axis=1)
    pairs = pairs[pairs[:, 0] <= pairs[:, 1]][:: max(1, len(small) ** 2 // 400)]
    four = np.column_stack([np.repeat(a, len(pairs)), np.tile(pairs, (len(a), 1))])
    four = np.column_stack([four, size - four.sum(axis=1)])
    found = np.concatenate([np.pad(x, ((0, 0), (0, 4 - x.shape[1]))) for x in (two, three, four)])
    used = np.array([2] * len(two) + [3] * len(three) + [4] * len(four))
    last = found[np.arange(len(found)), used - 1]
    ok = (last > 0) & (counts[last.clip(min=0)] > 0)
    return np.unique(-np.sort(-found[ok], axis=1), axis=0)


def _repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative repeats of each pattern that fit ``counts`` best by least squares.

    Accelerated projected gradient steps; each length is weighed by its count.
    """
    weight = 1.0 / np.sqrt(np.maximum(counts, 1.0))
    weight[0] = 0.0
    slots, size = patterns.ravel(), len(counts)
    width = patterns.shape[1]
    total = lambda x: np.bincount(slots, weights=np.repeat(x, width), minlength=size)
    back = lambda r: r[patterns].sum(axis=1)
    # Columns are scaled so that one step size suits rare and common lengths.
    scale = 1.0 / np.maximum(back(weight**2 * total(np.ones(len(patterns)))), 1e-12)
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        step = np.maximum(0.0, y - scale * back(weight**2 * (total(y) - counts)))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y, x, momentum = step + (momentum - 1) / after * (step - x), step, after
    return x


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack what ``counts`` holds, longest first, each into the fullest sequences with room; alike sequences stay one entry."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for free in sorted(r for r in room if r >= length):
            while left and room[free] and free >= length:
                repeats, content = room[free].pop()
                fits = free // length
                whole = min(repeats, left // fits)
                if whole:
                    room[free - fits * length].append((whole, content + (length,) * fits))
                    left -= whole * fits
                    if repeats > whole:
                        room[free].append((repeats - whole, content))
                else:
                    room[free - left * length].append((1, content + (length,) * left))
                    if repeats > 1:
                        room[free].append((repeats - 1, content))
                    left = 0
            if not left:
                break
        fits = size // length
        if left // fits:
            room[size - fits * length].append((left // fits, (length,) * fits))
        if left % fits:
            room[size - left % fits * length].append((1, (length,) * (left % fits)))
    return [entry for entries in room.values() for entry in entries]


def plan(counts: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (repeats, lengths) that together hold ``counts[n]`` pieces of each length n."""
    left = counts.astype(np.int64).copy()
    found = [(int(left[size]), (size,))] if left[size] else []
    left[size] = 0
    if left.any():
        patterns = _patterns(left, size)
        fitted = _repeats(patterns, left.astype(float)) if len(patterns) else np.zeros(0)
        for p in np.argsort(-fitted, kind="stable"):
            if fitted[p] < 1:
                break
            lengths = [n for n in patterns[p].tolist() if n]
            times = min(int(fitted[p]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times > 0:
                found.append((times, tuple(lengths)))
                for n in lengths:
                    left[n] -= times
    return found + _best_fit(left, size)


def _slots(sequences: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of each length go, by rank."""
    rows, used, first = [], defaultdict(int), 0
    for repeats, lengths in sequences:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], first, offset))
            used[length] += repeats
            offset += length
        first += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _place(length: Column, rank: Column, slots: np.ndarray) -> Column:
    """Struct of the sequence and offset planned for the piece of a length with a rank.  ``slots`` has at most a few
    entries for each length, so it travels with the function."""
    key = slots[:, 0] << 40 | slots[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, r = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        slot = slots[np.searchsorted(key, n << 40 | r, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(slot[:, 2] + r - slot[:, 1]), pa.array(slot[:, 3])], names=["sequence_id", "offset"]
        )

    return place(length, rank)


def pack(docs: DataFrame, path: str, size: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every text in a sequence: ``id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each row of ``docs`` is a text of its own, also where ids repeat or are null;
    no rows give no sequences.  The pieces, without their ids' values, are kept in
    the session's work folder while they are numbered.
    """
    spark = docs.sparkSession
    kept = new_work_dir(spark, "pieces")
    cut = docs.select(F.col(id_col).alias("id"), F.explode(token_pieces(F.col(text_col), path, size, end_id)).alias("p"))
    cut.select("id", "p.*", F.monotonically_increasing_id().alias("row")).write.parquet(kept)
    pieces = spark.read.parquet(kept)

    # At most ``size`` rows reach the driver.
    histogram = np.zeros(size + 1, dtype=np.int64)
    for n, count in pieces.groupBy("length").count().collect():
        histogram[n] = count
    slots = _slots(plan(histogram, size))

    # One length may hold much of all pieces, so it is numbered in several groups.
    groups = int(histogram.max()) // NUMBERED_TOGETHER + 16
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        pieces.groupBy("length", "group")
        .count()
        .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1
    placed = (
        pieces.withColumn("within", within)
        .join(first, ["length", "group"])
        .withColumn("at", _place(F.col("length"), F.col("first") + F.col("within"), slots))
    )
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
