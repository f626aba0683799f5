"""Drawing documents that resemble a target collection, by importance resampling.

Features of a text are its runs of consecutive words, hashed into a fixed number
of buckets.  An array holds how much more common each bucket is in the target
than in the documents; a document's weight is the mean over its features.  Random
noise drawn from its id makes the best scores a sample without replacement whose
odds follow the weights (Gumbel top-k).

The worst score drawn is found by a weighted median of medians over the
partitions: each names the median of the scores it still has, and the median of
these, weighted by how many each has left, rules out a quarter of all scores at
least.  So no task and no shuffle ever orders what is not drawn.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import strings
from tallyframe.operators.ids import dense_ids
from tallyframe.session import new_work_dir

#: Lower-cases A-Z and turns every other ASCII character but digits and small letters into a space.
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
#: Distinct features remembered by a task; beyond that it starts afresh.
REMEMBERED = 500_000


class _Buckets(dict):
    """The bucket of each feature."""

    def __init__(self, buckets: int):
        super().__init__()
        self._buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[feature] = crc32(feature) % self._buckets
        return found


def featurizer(buckets: int, longest: int) -> Callable[[str], tuple[int, list[int]]]:
    """A function giving a text's number of words and the buckets of its runs of up to ``longest`` words."""
    known = _Buckets(buckets)

    def features(text: str) -> tuple[int, list[int]]:
        words = text.encode().translate(_PLAIN).split()
        found = [known[word] for word in words]
        for size in range(2, longest + 1):
            found += [known[b" ".join(words[i : i + size])] for i in range(len(words) - size + 1)]
        return len(words), found

    return features


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features of all texts of a one-column table in each bucket.  Tasks add up their own before anything is sent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = featurizer(buckets, longest), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in strings(batch.column(0)):
                total += np.bincount(features(text)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "features"])

    counts = np.zeros(buckets, dtype=np.int64)
    # At most one row for each bucket reaches the driver.
    for bucket, n in texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more common it is in the target, one added to every count."""
    size, t, s = len(target), float(target.sum()), float(source.sum())
    ratio = lambda a, b: (a + 1.0) * (s + size) / ((b + 1.0) * (t + size))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(target.tolist(), source.tolist(), strict=True)], dtype=np.int64)


def _weights(text: Column, gain: np.ndarray, longest: int) -> Column:
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        features, rows = featurizer(len(gain), longest), []
        for text in strings(texts):
            words, found = features(text)
            rows.append((words, len(found), int(gain[found].sum()) // len(found) if found else 0))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n_words", "n_features", "weight"])

    return weigh(text)


def noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that depends only on the seed and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def _median(loss: np.ndarray, key: np.ndarray, side: int) -> dict:
    """The middle one of the pairs (loss, key), and how many there are."""
    middle = np.lexsort((key, loss))[(len(loss) - 1) // 2]
    return {"side": side, "left": len(loss), "loss": int(loss[middle]), "key": int(key[middle])}


def _around(pivot: tuple[int, int]) -> Callable:
    """For each partition, the median of its pairs below ``pivot`` (side -1), of those equal to it (0) and of those above (1)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if parts:
            loss, key = (np.concatenate(c) for c in zip(*parts, strict=True))
            above = (loss > pivot[0]) | (loss == pivot[0]) & (key > pivot[1])
            side = above.astype(int) - ((loss < pivot[0]) | (loss == pivot[0]) & (key < pivot[1]))
            found = [_median(loss[side == s], key[side == s], s) for s in (-1, 0, 1) if (side == s).any()]
            yield from pa.Table.from_pylist(found, pa.schema([(n, pa.int64()) for n in ("side", "left", "loss", "key")])).to_batches()

    return split


def cutoff(pairs: DataFrame, count: int) -> tuple[int, int] | None:
    """The ``count``-th least pair of a table with two columns of whole numbers, or None if ``count`` is 0."""
    if count < 1:
        return None
    loss, key = pairs.columns
    low = high = None
    pivot = (-(1 << 63), -(1 << 63))
    while True:
        left = pairs
        if low:
            left = left.filter((F.col(loss) > low[0]) | (F.col(loss) == low[0]) & (F.col(key) > low[1]))
        if high:
            left = left.filter((F.col(loss) < high[0]) | (F.col(loss) == high[0]) & (F.col(key) < high[1]))
        # Three rows a partition reach the driver.
        found = left.mapInArrow(_around(pivot), "side long, left long, loss long, key long").collect()
        sizes = {side: sum(r.left for r in found if r.side == side) for side in (-1, 0, 1)}
        if sizes[-1] < count <= sizes[-1] + sizes[0]:
            return pivot
        side = -1 if count <= sizes[-1] else 1
        if side == -1:
            high = pivot
        else:
            count, low = count - sizes[-1] - sizes[0], pivot
        medians = sorted((r.loss, r.key, r.left) for r in found if r.side == side)
        if not medians:
            raise ValueError("there are fewer pairs than that")
        half = np.searchsorted(np.cumsum([n for *_, n in medians]), sizes[side] / 2)
        pivot = medians[half][:2]


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    buckets: int = 10_000,
    longest: int = 1,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those like the texts of ``target``.

    Returns ``id, n_features, weight, score, rank`` for every row of ``docs``; the
    rank is null if a row is not drawn.  Texts with fewer than ``least_words``
    words take no part.  Ties go to the lesser id; a row without an id comes after
    all others, and of rows with equal scores and ids any may be drawn.  Texts
    that are null or have no words have no features and weight 0.
    """
    spark = docs.sparkSession
    gain = gains(*(bucket_counts(t.select(F.col(text_col).cast("string")), buckets, longest) for t in (target, docs)))
    path = new_work_dir(spark, "scores")
    weighed = docs.select(F.col(id_col).alias("id"), _weights(F.col(text_col), gain, longest).alias("w")).select("id", "w.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    last = F.lit((1 << 63) - 1)
    scored.withColumn("loss", -F.col("score")).withColumn("key", F.coalesce(F.col("id").cast("long"), last)).write.parquet(path)
    scored = spark.read.parquet(path)

    able = F.col("n_words") >= least_words
    drawn = scored.filter(able).count() * percent // 100
    worst = cutoff(scored.filter(able).select("loss", "key"), drawn)
    best = F.lit(False)
    if worst:
        best = able & ((F.col("loss") < worst[0]) | (F.col("loss") == worst[0]) & (F.col("key") <= worst[1]))
    ranked = dense_ids(scored.filter(best), [F.col("loss"), F.col("key")], 1, "place")
    ranked = ranked.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    others = scored.filter(~best).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(others.select(columns))
